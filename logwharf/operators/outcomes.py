"""Classify each message a run reads by outcome, and derive counters and error reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, with_columns
from logwharf.functions.messages import APPENDED_MS, PARTITION_KEY
from logwharf.operators.ordered import block_id_sql, over, preceding_sum_sql

OUTCOMES = ("corrupt", "undecodable", "skipped_old", "landed")
COUNTERS = {
    "events_read": "count(*)",
    "bytes_read": "sum(payload_bytes)",
    **{outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES},
}


def with_outcome(decoded_df: DataFrame, cutoff_ms: int | None = None) -> DataFrame:
    """Add ``outcome``, one of ``OUTCOMES``. Valid messages strictly before the cutoff are marked 'skipped_old'."""
    is_too_old = "FALSE" if cutoff_ms is None else f"event_ms < {cutoff_ms}L"
    return with_columns(
        decoded_df,
        outcome=f"""CASE WHEN reason = 'corrupt' THEN 'corrupt' WHEN reason IS NOT NULL THEN 'undecodable'
                         WHEN {is_too_old} THEN 'skipped_old' ELSE 'landed' END""",
    )


def compute_partition_counters(
    outcomes_df: DataFrame, *keys: str, **metrics: str
) -> DataFrame:
    """Compute ``COUNTERS`` and the offset after the last message, grouped by partition and any additional keys."""
    return aggregate(
        outcomes_df,
        [*PARTITION_KEY, *keys],
        **COUNTERS,
        next_offset="max(msg_offset) + 1",
        **metrics,
    )


def summarize_errors(outcomes_df: DataFrame) -> DataFrame:
    """Count rejected ``messages`` per topic and ``reason``, with the partition and offset of the ``first`` one."""
    rejected_df = outcomes_df.filter("reason IS NOT NULL")
    return aggregate(
        rejected_df,
        ["topic", "reason"],
        messages="count(*)",
        first="min(struct(partition_id, msg_offset))",
    )


def compute_topic_counters(plan_df: DataFrame, counters_df: DataFrame) -> DataFrame:
    """Sum the counters for every planned topic, with zeros for topics where nothing was read."""
    totals = {name: f"coalesce(sum({name}), 0)" for name in COUNTERS}
    return aggregate(
        counters_df.unionByName(plan_df.selectExpr("topic"), allowMissingColumns=True),
        ["topic"],
        **totals,
    )


def age_limit_report(decoded_df: DataFrame, cutoff_ms: int) -> DataFrame:
    """Count the messages kept and skipped by an age limit per partition. Skipped messages still advance the offset."""
    return aggregate(
        with_outcome(decoded_df, cutoff_ms),
        PARTITION_KEY,
        kept="count_if(outcome = 'landed')",
        skipped_old="count_if(outcome = 'skipped_old')",
        skipped_late=f"count_if(outcome = 'skipped_old' AND {APPENDED_MS} >= {cutoff_ms}L)",
        oldest_kept_ms="min(event_ms) FILTER (WHERE outcome = 'landed')",
        next_offset="max(msg_offset) + 1",
    )


def get_first_errors(decoded_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each partition's first ``limit`` decode errors, numbered by offset, with the count of ``suppressed`` ones.

    Each block of offsets is pre-aggregated to its error count and first errors, so a partition in which
    every message fails does not cause skew.
    """
    blocks_df = aggregate(
        decoded_df.filter("reason <> 'corrupt'"),
        [*PARTITION_KEY, f"{block_id_sql('msg_offset')} AS block"],
        errors="count(*)",
        offsets=f"slice(sort_array(collect_list(msg_offset)), 1, {limit})",
    )
    partition_window = over(
        PARTITION_KEY,
        ["block"],
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
    )
    cumulative_df = with_columns(
        blocks_df,
        earlier=preceding_sum_sql("errors", PARTITION_KEY, ["block"]),
        suppressed=f"greatest(sum(errors) {partition_window} - {limit}, 0)",
    )
    errors_df = cumulative_df.selectExpr(
        "*", "posexplode(offsets) AS (place, msg_offset)"
    ).filter(f"earlier + place < {limit}")
    return errors_df.selectExpr(
        *PARTITION_KEY,
        "msg_offset",
        "int(earlier + place + 1) AS error_no",
        "suppressed",
    )
