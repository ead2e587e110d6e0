"""Monitoring tables maintained by streaming queries: audit counts, offset progress and days pending compaction.

The results are independent of micro-batch boundaries and row arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logwharf.formats.dispatch import decode_valid_envelopes
from logwharf.frames import aggregate
from logwharf.functions.clock import date_of
from logwharf.functions.messages import APPENDED_MS, PARTITION_KEY
from logwharf.operators.audit import AUDIT_KEY, count_events, with_audit_source
from logwharf.operators.day_folders import (
    DAY_KEY,
    IS_DAILY,
    IS_HOURLY,
    filter_data_files,
)
from logwharf.operators.offsets import with_resume_offset
from logwharf.sources.catalog import Catalog
from logwharf.sources.count_files import (
    parse_count_files,
    tallies,
    get_unreadable_files,
)
from logwharf.sources.staging import Staging
from logwharf.streaming.sinks import KeyedTable, StoreSink

_AUDIT_COLUMNS = (
    "topic string, server string, service string, bucket_ms bigint, event_count bigint"
)
_BY_BUCKET_DAY = f"string({date_of('bucket_ms')})"

AUDIT_COUNTS = KeyedTable(_AUDIT_COLUMNS, AUDIT_KEY, _BY_BUCKET_DAY)
AUDIT_TOTALS = KeyedTable(
    f"{_AUDIT_COLUMNS}, first_run string, last_run string", AUDIT_KEY, _BY_BUCKET_DAY
)
OFFSET_PROGRESS = KeyedTable(
    """topic string, partition_id bigint, next_offset bigint, messages bigint, last_appended_ms bigint,
    lag_messages bigint""",
    PARTITION_KEY,
    "'progress'",
)
PENDING_DAYS = KeyedTable(
    "topic string, day date, action string, hourly_files bigint, newest_hourly_ms bigint",
    DAY_KEY,
    "'waiting'",
)


def start_audit_counts(
    messages: DataFrame, sink: StoreSink, catalog: Catalog, cutoff_ms: int
) -> StreamingQuery:
    """Maintain ``AUDIT_COUNTS`` for valid messages with an event time at or after the cutoff.

    No watermark is used, because a single future-dated event would advance it past all correctly dated events.
    """
    merge_counts = AUDIT_COUNTS.accumulating(event_count="sum(event_count)")

    def write_batch(batch_df: DataFrame, staging: Staging, batch_id: int) -> None:
        recent_df = decode_valid_envelopes(batch_df, catalog).filter(
            f"event_ms >= {cutoff_ms}L"
        )
        merge_counts(
            count_events(with_audit_source(recent_df, catalog)).selectExpr(
                *AUDIT_KEY, "event_count"
            ),
            staging,
            batch_id,
        )

    return sink.start(messages, write_batch)


def start_count_file_merge(count_files: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Merge the count files of all runs into ``AUDIT_TOTALS``. Unreadable files are recorded in the quarantine."""
    agg_exprs = {
        "event_count": "sum(event_count)",
        "first_run": "min(first_run)",
        "last_run": "max(last_run)",
    }
    merge_totals = AUDIT_TOTALS.accumulating(**agg_exprs)

    def write_batch(batch_df: DataFrame, staging: Staging, batch_id: int) -> None:
        parsed_df = parse_count_files(batch_df).persist()
        try:
            staging.quarantine(get_unreadable_files(parsed_df))
            counts_df = tallies(parsed_df).selectExpr(
                "*", "run_name AS first_run", "run_name AS last_run"
            )
            merge_totals(
                aggregate(counts_df, AUDIT_KEY, **agg_exprs), staging, batch_id
            )
        finally:
            parsed_df.unpersist()

    return sink.start(count_files, write_batch)


def start_offset_progress(
    messages: DataFrame, sink: StoreSink, resume: DataFrame
) -> StreamingQuery:
    """Track each partition's end offset and lag in ``OFFSET_PROGRESS``. The state is one row per partition."""
    progress_df = aggregate(
        with_resume_offset(messages, resume),
        PARTITION_KEY,
        next_offset="max(msg_offset) + 1",
        messages="count(*)",
        last_appended_ms=f"max_by({APPENDED_MS}, msg_offset)",
        lag_messages="count_if(waiting)",
    )
    return sink.start_updates(progress_df, OFFSET_PROGRESS.replacing())


def start_compaction_trigger(
    listing: DataFrame, sink: StoreSink, ending: str = "avro"
) -> StreamingQuery:
    """Maintain ``PENDING_DAYS`` from a stream of new files. The state is one row per topic and day."""
    day_stats_df = aggregate(
        filter_data_files(listing, ending),
        DAY_KEY,
        hourly_files=f"count_if({IS_HOURLY})",
        hourly_at=f"max(IF({IS_HOURLY}, modified_at, NULL))",
        daily_at=f"max(IF({IS_DAILY}, modified_at, NULL))",
    )
    action = """CASE WHEN hourly_files > 0 AND daily_at IS NULL THEN 'create'
                     WHEN hourly_at > daily_at THEN 'redo' END AS action"""
    actions_df = day_stats_df.selectExpr(
        *DAY_KEY, action, "hourly_files", "unix_millis(hourly_at) AS newest_hourly_ms"
    )
    return sink.start_updates(
        actions_df, PENDING_DAYS.replacing(keep="action IS NOT NULL")
    )
