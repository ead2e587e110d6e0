"""Queries that report read progress under each pull limit and the number of runs needed to clear a backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwharf.formats.dispatch import decode_envelopes
from logwharf.frames import aggregate, create_local_df, pinned, union_all, with_columns
from logwharf.functions.clock import HOUR_MS
from logwharf.functions.messages import PARTITION_KEY, MESSAGE_ID_COLUMNS
from logwharf.functions.paths import hour_folder
from logwharf.functions.sql import is_in
from logwharf.jobs.pull import OffsetRangeSlicer, PullLimits
from logwharf.operators import pull_limits
from logwharf.operators.catch_up import split_runs_by_event_time, split_runs_by_row_cap
from logwharf.operators.outcomes import age_limit_report, with_outcome
from logwharf.plans.common import CUTOFF_MS, route_ad_messages
from logwharf.sources.catalog import AD_TSV
from logwharf.sources.tables import Tables
from logwharf.sources.workspace import Workspace, materialize, write_table

OPEN_FILE_LIMITS = (1300, 100)

_SLICE_SCHEMA = """topic string, partition_id bigint, first_fresh_ms bigint, messages bigint, fresh bigint,
    next_offset bigint, stopped boolean"""


def _get_fresh_event_times(tables: Tables) -> DataFrame:
    return pull_limits.get_fresh_event_times(
        decode_envelopes(tables.log, tables.catalog), CUTOFF_MS
    )


def pull_hours_window(spark: SparkSession, folder: str) -> DataFrame:
    """Report read progress per partition for a run limited to one hour of event time.

    Messages are decoded in slices of increasing size until every partition reaches the limit or its last offset.
    The remaining messages are counted but not decoded.
    """
    tables = Tables(spark, folder)
    limits = PullLimits(window_ms=HOUR_MS)
    is_fresh = "outcome = 'landed'"
    bounds = tables.log_table.bounds(tables.catalog.known_topics)
    slicer = OffsetRangeSlicer(
        tables.log_table,
        with_columns(bounds, start_offset="earliest", end_offset="latest"),
    )
    slice_stats = [create_local_df(spark, [], _SLICE_SCHEMA)]
    for messages, topics in slicer:
        decoded = with_outcome(
            decode_envelopes(messages, tables.catalog.of_topics(topics)), CUTOFF_MS
        )
        outcomes = materialize(
            decoded.selectExpr(*MESSAGE_ID_COLUMNS, "outcome", "event_ms")
        )
        slice_aggs = {
            "first_fresh_ms": f"min_by(event_ms, msg_offset) FILTER (WHERE {is_fresh})",
            "messages": "count(*)",
            "fresh": f"count_if({is_fresh})",
            "next_offset": "max(msg_offset) + 1",
            "stopped": "bool_or(stopped)",
        }
        slice_stats.append(
            pinned(aggregate(limits.within(outcomes), PARTITION_KEY, **slice_aggs))
        )
        slicer.advance(slice_stats[-1])
    progress = aggregate(
        union_all(slice_stats),
        PARTITION_KEY,
        window_start_ms="min_by(first_fresh_ms, next_offset) FILTER (WHERE fresh > 0)",
        messages_read="sum(messages)",
        landed="sum(fresh)",
        next_offset="max(next_offset)",
    )
    return progress.join(bounds, list(PARTITION_KEY)).selectExpr(
        *progress.columns, "messages - messages_read AS unread"
    )


def checksum_stop_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report read progress when each partition stops at its first corrupt message, and quarantine that message."""
    log = Tables(spark, folder).log
    path = Workspace.scratch(spark, "run").path("quarantine")
    quarantine = write_table(pull_limits.get_first_corrupt_messages(log), path)
    stop_offsets = quarantine.selectExpr(
        *PARTITION_KEY, "msg_offset AS last_offset", "corrupt"
    )
    return pull_limits.summarize_read_progress(log, stop_offsets).selectExpr(
        *PARTITION_KEY,
        "last_offset AS first_corrupt_offset",
        "messages_read - int(last_offset IS NOT NULL) AS accepted",
        "next_offset",
        "unread AS deferred",
        "coalesce(corrupt, 0) AS corrupt",
    )


def open_file_capped_pull(spark: SparkSession, folder: str) -> DataFrame:
    """Report read progress per ad partition under each limit on open output files."""
    tables = Tables(spark, folder)
    routed = with_columns(
        route_ad_messages(tables), folder=hour_folder("table_name", "output_ms")
    )
    messages = tables.log.filter(
        is_in("topic", tables.settings.of_formats(AD_TSV).known_topics)
    )
    progress = pull_limits.summarize_read_progress(
        pull_limits.with_file_limits(messages, OPEN_FILE_LIMITS),
        pull_limits.find_open_file_stops(routed, OPEN_FILE_LIMITS),
        by=[*PARTITION_KEY, "file_limit"],
    )
    return progress.selectExpr(
        *PARTITION_KEY,
        "file_limit",
        "messages_read",
        "coalesce(files, 0) AS files",
        "next_offset",
    )


def old_record_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the records kept and skipped by the age limit in each partition."""
    tables = Tables(spark, folder)
    return age_limit_report(decode_envelopes(tables.log, tables.catalog), CUTOFF_MS)


def catch_up_by_pull_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Split each partition's backlog into consecutive runs limited to one hour of event time each."""
    return split_runs_by_event_time(
        _get_fresh_event_times(Tables(spark, folder)), HOUR_MS
    )


def catch_up_by_row_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Split each partition's backlog into consecutive runs limited by its topic's row cap."""
    tables = Tables(spark, folder)
    return split_runs_by_row_cap(tables.log, tables.settings)
