"""Determine which hour folders are ready for downstream jobs, based on the messages still pending in the log."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, broadcast_if_small
from logwharf.functions.messages import APPENDED_MS, PARTITION_KEY


def compute_hour_readiness(
    messages: DataFrame,
    start_offsets: DataFrame,
    now_ms: int,
    required_percent: float = 99,
) -> DataFrame:
    """Count consumed and pending valid messages per ``folder``, and flag whether the folder is ``ready``.

    A message is pending if it is at or after its partition's ``start_offset``. A folder is ready once at least
    ``required_percent`` of its messages are consumed and all of its event times are before ``now_ms``.
    """
    is_pending = "msg_offset >= start_offset"
    by_partition = aggregate(
        messages.join(
            broadcast_if_small(
                start_offsets.selectExpr(*PARTITION_KEY, "start_offset")
            ),
            list(PARTITION_KEY),
        ),
        ["folder", *PARTITION_KEY],
        done=f"count_if(NOT {is_pending})",
        waiting=f"count_if({is_pending})",
        appended_ms=f"max({APPENDED_MS}) FILTER (WHERE {is_pending})",
        event_ms="max(event_ms)",
    )
    threshold = Fraction(str(required_percent)) / 100
    meets_threshold = f"sum(done) * {threshold.denominator} >= sum(done + waiting) * {threshold.numerator}"
    return aggregate(
        by_partition,
        ["folder"],
        consumed="sum(done)",
        pending="sum(waiting)",
        pending_partitions="count_if(waiting > 0)",
        last_pending_ms="max(appended_ms)",
        ready=f"{meets_threshold} AND max(event_ms) < {now_ms}L",
    )
