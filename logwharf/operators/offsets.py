"""Track partition offsets, plan the next run's offset ranges and compute the offsets it commits.

Every result has one row per partition or topic. The log itself is only ever aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, broadcast_if_small, union_all, with_columns
from logwharf.functions.messages import APPENDED_MS, PARTITION_KEY, PAYLOAD_BYTES
from logwharf.operators.ordered import with_previous_position
from logwharf.sources.catalog import Catalog


def get_partition_bounds(log_df: DataFrame) -> DataFrame:
    """Return each partition's ``earliest`` and ``latest`` (exclusive) offsets, current leader and volume."""
    return aggregate(
        log_df,
        PARTITION_KEY,
        earliest="min(msg_offset)",
        latest="max(msg_offset) + 1",
        leader_id="max_by(leader_id, msg_offset)",
        messages="count(*)",
        payload_bytes=f"sum({PAYLOAD_BYTES})",
    )


def get_last_committed_offsets(runs_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return each partition's highest offset in the latest successful run as ``resume_offset``."""
    latest_run_df = runs_df.filter("status = 'succeeded'").selectExpr(
        "max(run_name) AS run_name"
    )
    return aggregate(
        offsets_df.join(latest_run_df, "run_name", "left_semi"),
        PARTITION_KEY,
        resume_offset="max(next_offset)",
    )


def with_resume_offset(log_df: DataFrame, resume: DataFrame) -> DataFrame:
    """Add the partition's ``resume_offset`` and a ``waiting`` flag for messages that have not been consumed."""
    joined_df = log_df.join(broadcast_if_small(resume), list(PARTITION_KEY), "left")
    return with_columns(
        joined_df, waiting="resume_offset IS NULL OR msg_offset >= resume_offset"
    )


def summarize_resume_positions(log_df: DataFrame, resume: DataFrame) -> DataFrame:
    """Count each partition's consumed messages, pending messages and offsets that expired before being read."""
    counts_df = aggregate(
        with_resume_offset(log_df, resume),
        PARTITION_KEY,
        earliest="min(msg_offset)",
        consumed="count_if(NOT waiting)",
        waiting="count_if(waiting)",
    )
    return counts_df.join(resume, list(PARTITION_KEY), "full").selectExpr(
        *PARTITION_KEY,
        "resume_offset",
        "coalesce(consumed, 0) AS consumed",
        "coalesce(waiting, 0) AS waiting",
        "greatest(earliest - resume_offset, 0) AS expired_offsets",
    )


def plan_offsets(
    bounds_df: DataFrame,
    resume: DataFrame,
    catalog: Catalog,
    move_all_to_latest: bool = False,
) -> DataFrame:
    """Plan each partition's range for the next run, from ``start_offset`` to ``end_offset`` (exclusive).

    A run starts at the resume offset, or at the latest offset for topics that skip their backlog. An out-of-range
    start is reset to the earliest offset, and ``reset`` records whether it was below or above the log. The topic's
    ``max_rows`` caps the range.
    """
    skips_backlog = (
        "TRUE" if move_all_to_latest else catalog.setting("move_to_latest", "BOOLEAN")
    )
    requested_df = with_columns(
        bounds_df.join(resume, list(PARTITION_KEY), "left"),
        wanted=f"IF({skips_backlog}, latest, coalesce(resume_offset, 0))",
    )
    start_offsets_df = with_columns(
        requested_df,
        start_offset="IF(wanted BETWEEN earliest AND latest, wanted, earliest)",
    )
    return start_offsets_df.selectExpr(
        *PARTITION_KEY,
        "earliest",
        "latest",
        "start_offset",
        f"start_offset + least(latest - start_offset, {catalog.setting('max_rows', 'BIGINT')}) AS end_offset",
        "CASE WHEN wanted < earliest THEN 'below' WHEN wanted > latest THEN 'above' ELSE 'none' END AS reset",
    )


def with_read_positions(messages_df: DataFrame) -> DataFrame:
    """Add the consumer position before (``begin_offset``) and after (``next_offset``) each message in a range."""
    return with_columns(
        with_previous_position(
            messages_df, "previous_offset", PARTITION_KEY, "msg_offset"
        ),
        begin_offset="coalesce(previous_offset + 1, start_offset)",
        next_offset="msg_offset + 1",
    ).drop("previous_offset")


def merge_offsets(
    resume: DataFrame, plan_df: DataFrame, progress_df: DataFrame
) -> DataFrame:
    """Compute the offsets to commit, preferring read progress, then the planned end offset, then the previous offset.

    Empty ranges still advance the offset; otherwise a gap wider than the row limit would stall the partition forever.
    ``progress_df`` may have any number of ``next_offset`` rows per partition.
    """
    candidate_dfs = [
        resume.selectExpr(
            *PARTITION_KEY,
            "resume_offset AS offer",
            "'carried' AS origin",
            "1 AS weight",
        ),
        plan_df.selectExpr(
            *PARTITION_KEY, "end_offset AS offer", "'planned' AS origin", "2 AS weight"
        ),
        progress_df.selectExpr(
            *PARTITION_KEY, "next_offset AS offer", "'read' AS origin", "3 AS weight"
        ),
    ]
    return aggregate(
        union_all(candidate_dfs),
        PARTITION_KEY,
        old_offset="max(offer) FILTER (WHERE origin = 'carried')",
        next_offset="max_by(offer, struct(weight, offer))",
        origin="max_by(origin, weight)",
    )


def rank_backlog(log_df: DataFrame, resume: DataFrame) -> DataFrame:
    """Compute each topic's ingestion backlog and rank topics by pending offsets.

    An out-of-range resume offset can only be detected after the scan, so a single scan computes metrics
    for both pending messages and all messages.
    """
    metrics = {
        "messages": "count(*)",
        "bytes": f"sum({PAYLOAD_BYTES})",
        "oldest_ms": f"min({APPENDED_MS})",
    }
    partitions_df = aggregate(
        with_resume_offset(log_df, resume),
        [*PARTITION_KEY, "resume_offset"],
        earliest="min(msg_offset)",
        latest="max(msg_offset) + 1",
        **{f"all_{name}": sql for name, sql in metrics.items()},
        **{
            f"waiting_{name}": f"{sql} FILTER (WHERE waiting)"
            for name, sql in metrics.items()
        },
    )
    can_resume = "resume_offset BETWEEN earliest AND latest"
    pending_df = with_columns(
        partitions_df,
        offsets=f"latest - IF({can_resume}, resume_offset, earliest)",
        **{name: f"IF({can_resume}, waiting_{name}, all_{name})" for name in metrics},
    )
    topics_df = aggregate(
        pending_df,
        ["topic"],
        pending_offsets="sum(offsets)",
        pending_messages="sum(messages)",
        pending_bytes="coalesce(sum(bytes), 0)",
        oldest_pending_ms="min(oldest_ms)",
        largest_partition="min_by(partition_id, struct(-messages, partition_id))",
    )
    return with_columns(
        topics_df,
        backlog_rank="row_number() OVER (ORDER BY pending_offsets DESC, topic)",
    )
