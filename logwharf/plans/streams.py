"""Queries that run a table through a streaming job, restart it after the first micro-batch, and read its output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwharf.frames import aggregate, broadcast_if_small
from logwharf.functions.clock import DAY_MS
from logwharf.functions.messages import APPENDED_MS
from logwharf.functions.paths import segment
from logwharf.functions.text import lower_hex
from logwharf.jobs.ingest import IngestSettings
from logwharf.operators.day_folders import (
    DAY_KEY,
    IS_HOURLY,
    filter_data_files,
    filter_day_folders,
)
from logwharf.plans.common import (
    CUTOFF_MS,
    DAILY_FOLDER,
    GUID_KEY,
    MAX_AGE_HOURS,
    NOW,
    committed,
    landed,
)
from logwharf.sources.catalog import AD_TSV, Catalog
from logwharf.sources.snapshot import with_record
from logwharf.sources.store import Store
from logwharf.sources.tables import Tables
from logwharf.sources.workspace import Workspace
from logwharf.streaming import monitors
from logwharf.streaming.audit_windows import AuditWindows
from logwharf.streaming.landing import start_daily_upsert, start_landing
from logwharf.streaming.sinks import StoreSink
from logwharf.streaming.sources import (
    BATCH_BYTES,
    replay_in_order,
    split_by_arrival,
    read_table_stream,
)

_MIN_BATCHES = 3


def _stream_table(
    tables: Tables,
    table_name: str,
    arrival_expr: str,
    start_query: Callable[[DataFrame, StoreSink], StreamingQuery],
) -> Store:
    """Stream a table in place. A single-file table is split first so that it spans multiple micro-batches."""
    spark, df = tables.spark, tables.read(table_name)
    is_single_file = len(df.inputFiles()) == 1
    source_path = (
        split_by_arrival(df, arrival_expr, _MIN_BATCHES)
        if is_single_file
        else tables.path(table_name)
    )
    stream = read_table_stream(
        spark,
        source_path,
        df.schema,
        min(BATCH_BYTES, tables.size_bytes(table_name) // _MIN_BATCHES + 1),
    )
    workspace = Workspace.scratch(spark, "stream")
    sink = StoreSink(Store.inside(workspace), workspace.path("state"))
    sink.run(partial(start_query, stream), max_batches=1)
    sink.run(partial(start_query, stream))
    return sink.store


def _run_streaming_ingest(
    tables: Tables, catalog: Catalog, settings: IngestSettings
) -> Store:
    start_query = partial(
        start_landing,
        load_catalog=lambda: catalog,
        settings=settings,
        clock=lambda: NOW,
    )
    return _stream_table(tables, "log_messages", APPENDED_MS, start_query)


def stream_ad_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad server topics into their routed tables, and summarize each hour folder."""
    tables = Tables(spark, data_dir)
    settings = IngestSettings(
        formats=[AD_TSV], max_age_hours=MAX_AGE_HOURS, route_ads=True
    )
    return aggregate(
        landed(
            _run_streaming_ingest(tables, tables.settings, settings),
            "bucket int, record_text string",
        ),
        ["folder", f"{segment('folder', 1)} AS table_name"],
        records="count(*)",
        buckets="int(count(DISTINCT bucket))",
        payload_bytes="sum(octet_length(record_text))",
    )


def stream_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every known topic into its hour folders, and return counts for verifying exactly-once delivery."""
    tables = Tables(spark, data_dir)
    return aggregate(
        landed(_run_streaming_ingest(tables, tables.catalog, IngestSettings())),
        ["folder"],
        records="count(*)",
        distinct_messages="count(DISTINCT topic, partition_id, msg_offset)",
        first_event_ms="min(event_ms)",
        last_event_ms="max(event_ms)",
    )


def stream_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the audit counts per ten-minute window."""
    tables = Tables(spark, data_dir)
    start_query = partial(
        monitors.start_audit_counts, catalog=tables.catalog, cutoff_ms=CUTOFF_MS
    )
    return monitors.AUDIT_COUNTS.read(
        _stream_table(tables, "log_messages", APPENDED_MS, start_query)
    )


def stream_audit_window_close(
    spark: SparkSession, data_dir: str, windows: AuditWindows = AuditWindows()
) -> DataFrame:
    """Replay the log one arrival day at a time, restarting after each, and reconcile the counts per audit window."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(spark, "stream")
    sink = StoreSink(Store.inside(workspace), workspace.path("state"))
    for stream in replay_in_order(tables.log, APPENDED_MS, DAY_MS):
        sink.run(partial(windows.start, stream, catalog=tables.catalog))
    return windows.balance(sink.store)


def stream_offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return each partition's end offset and lag."""
    tables = Tables(spark, data_dir)
    start_query = partial(
        monitors.start_offset_progress, resume=broadcast_if_small(committed(tables))
    )
    return monitors.OFFSET_PROGRESS.read(
        _stream_table(tables, "log_messages", APPENDED_MS, start_query)
    )


def stream_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of hourly files into daily folders, and return the deduplicated records."""

    def start_query(records: DataFrame, sink: StoreSink) -> StreamingQuery:
        hourly_records = with_record(filter_data_files(records).filter(IS_HOURLY))
        return start_daily_upsert(
            hourly_records.selectExpr(f"{DAILY_FOLDER} AS folder", "record"),
            sink,
            GUID_KEY,
        )

    store = _stream_table(
        Tables(spark, data_dir),
        "landed_records",
        "unix_millis(file_modified_at)",
        start_query,
    )
    daily_records = store.read("header struct<guid: binary, time: bigint>, page string")
    daily_records = filter_day_folders(
        daily_records.selectExpr("folder AS day_folder", "record.*")
    )
    return daily_records.selectExpr(
        *DAY_KEY,
        f"{lower_hex('header.guid')} AS guid",
        "header.time AS event_ms",
        "page",
    )


def stream_count_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the count files in arbitrary order and return the audit totals across all runs."""
    store = _stream_table(
        Tables(spark, data_dir),
        "count_files",
        "hash(file_name)",
        monitors.start_count_file_merge,
    )
    return monitors.AUDIT_TOTALS.read(store)


def stream_compaction_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the store's file listing and return the days pending compaction."""
    store = _stream_table(
        Tables(spark, data_dir),
        "store_files",
        "modified_at",
        monitors.start_compaction_trigger,
    )
    return monitors.PENDING_DAYS.read(store)
