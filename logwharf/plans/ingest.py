"""Queries that run the ingest jobs against a temporary store and report on the output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from logwharf.frames import (
    aggregate,
    collect_distinct,
    create_local_df,
    union_all,
    with_columns,
)
from logwharf.functions.clock import date_of
from logwharf.functions.messages import APPENDED_MS, PARTITION_KEY, MESSAGE_ID_COLUMNS
from logwharf.functions.paths import (
    DAILY,
    escape_path_segment,
    hour_folder,
    strip_internal_subfolders,
    parent_folder,
    segment,
)
from logwharf.functions.sql import literal
from logwharf.functions.text import lower_hex
from logwharf.jobs.backfill import BackfillJob
from logwharf.jobs.bulk_load import append_to_topic, bulk_load
from logwharf.jobs.compact import CompactionJob, CompactionSettings
from logwharf.jobs.ingest import IngestJob, IngestSettings
from logwharf.jobs.landing import Landing
from logwharf.jobs.publish_audit import AuditPublisher
from logwharf.jobs.replay import replay_errors
from logwharf.jobs.retract import RetractionJob
from logwharf.operators.offsets import get_partition_bounds
from logwharf.operators.partitioning import by_hour
from logwharf.operators.reports import timing_report, write_report
from logwharf.plans.common import MAX_AGE_HOURS, NOW, TODAY, committed, landed
from logwharf.sources.catalog import AD_TSV, AVRO, AVRO_JSON, JSON, Catalog
from logwharf.sources.count_files import entries, parse_count_files
from logwharf.sources.history import RunHistory
from logwharf.sources.log_files import IndexedLog
from logwharf.sources.staging import changing
from logwharf.sources.store import FILE_PATH, ORIGIN, Store
from logwharf.sources.tables import TABLE_COLUMNS, Tables
from logwharf.sources.workspace import Workspace, materialize, write_table

# Settings for a run that reads every partition up to its latest offset.
UNLIMITED_SETTINGS = IngestSettings(
    topic_limits=False, stop_at_corrupt=False, audit_minutes=0
)
TIME_PATTERNS = {"web.access": "yyyy-MM-dd'T'HH:mm:ssXXX"}

_EVENT_SPAN = {"first_event_ms": "min(event_ms)", "last_event_ms": "max(event_ms)"}


def create_ingest_job(
    tables: Tables,
    catalog: Catalog,
    settings: IngestSettings,
    initial_offsets: DataFrame | None = None,
    log: str = "log_messages",
) -> IngestJob:
    """Create an ingest job for the ``log`` table, with an empty store, index and history in the shared folder."""
    workspace = Workspace.scratch(tables.spark, "ingest")
    history = RunHistory(
        tables.spark, workspace.path("history"), initial_offsets, workspace.remove
    )
    publisher = AuditPublisher(tables.spark, workspace.path("audit"))
    indexed_log = IndexedLog(
        tables.spark, tables.path(log), workspace.path("log_index")
    )
    store = Store.inside(workspace, write_folders=True)
    return IngestJob(
        indexed_log, catalog, store, history, settings, publisher=publisher
    )


def _run_once(tables: Tables, catalog: Catalog, payload_format: str) -> Store:
    settings = IngestSettings(
        formats=[payload_format], max_age_hours=MAX_AGE_HOURS, route_ads=True
    )
    job = create_ingest_job(tables, catalog, settings, committed(tables))
    job.run(NOW)
    return job.destination


def _join_to_plan(
    plan: DataFrame,
    metric_dfs: list[DataFrame],
    join_keys: tuple[str, ...] = PARTITION_KEY,
) -> DataFrame:
    for metric_df in metric_dfs:
        plan = plan.join(metric_df, list(join_keys), "left")
    return plan


def ad_log_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest the ad server topics into their routed tables and aggregate by folder and bucket."""
    tables = Tables(spark, folder)
    return aggregate(
        landed(
            _run_once(tables, tables.settings, AD_TSV), "bucket int, record_text string"
        ),
        ["folder", "bucket", f"{segment('folder', 1)} AS table_name"],
        records="count(*)",
        payload_bytes="sum(octet_length(record_text))",
        **_EVENT_SPAN,
    )


def json_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest the JSON topics, partitioned by their timestamp fields, and return the records."""
    tables = Tables(spark, folder)
    records = landed(_run_once(tables, tables.settings, JSON), "record_text string")
    return records.selectExpr("folder", "event_ms", "record_text")


def avro_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest the framed Avro topics using their latest schemas and return the records."""
    tables = Tables(spark, folder)
    fields = "header struct<guid: binary>, page string, duration_ms bigint, locale string, reading double"
    return landed(_run_once(tables, tables.catalog, AVRO), fields).selectExpr(
        "folder",
        "event_ms",
        f"{lower_hex('header.guid')} AS guid",
        "page",
        "duration_ms",
        "locale",
        "reading",
    )


def avro_json_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest the JSON-encoded Avro topics, partitioned by arrival time, and return the typed records."""
    tables = Tables(spark, folder)
    fields = "id bigint, name string, note string, attrs map<string, string>"
    return landed(_run_once(tables, tables.catalog, AVRO_JSON), fields).selectExpr(
        "folder",
        "event_ms",
        "id",
        "name",
        "note",
        "IF(attrs IS NULL, NULL, size(attrs)) AS attr_count",
    )


def first_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load of all known topics from their earliest offsets and count messages by outcome."""
    tables = Tables(spark, folder)
    job = create_ingest_job(
        tables, tables.catalog, replace(UNLIMITED_SETTINGS, stop_at_corrupt=True)
    )
    run_name = job.run(NOW)
    counter_aggs = {
        name: f"sum({name})" for name in ("events_read", "undecodable", "corrupt")
    }
    metric_dfs = [
        job.history.read(run_name, "offsets"),
        aggregate(
            job.history.read(run_name, "counters"), PARTITION_KEY, **counter_aggs
        ),
        get_partition_bounds(tables.log).selectExpr(*PARTITION_KEY, "messages"),
        aggregate(landed(job.destination), PARTITION_KEY, landed="count(*)"),
    ]
    return _join_to_plan(job.history.read(run_name, "plan"), metric_dfs).selectExpr(
        *PARTITION_KEY,
        "start_offset",
        "next_offset",
        "coalesce(landed, 0) AS landed",
        "undecodable",
        "corrupt",
        "messages - events_read AS unread",
    )


def ingest_restart_after_crash(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash between publish and commit, run twice more, and report record counts per partition."""
    tables = Tables(spark, folder)
    crashed_job = create_ingest_job(
        tables, tables.catalog, UNLIMITED_SETTINGS, committed(tables)
    )
    crashed_job.publish(crashed_job.stage(NOW))

    job = replace(crashed_job)
    job.run(NOW)
    third_run = job.run(NOW)
    metric_dfs = [
        job.history.read(third_run, "offsets"),
        aggregate(
            job.destination.quarantine("topic string, partition_id bigint"),
            PARTITION_KEY,
            quarantined="count(*)",
        ),
        aggregate(
            landed(job.destination),
            PARTITION_KEY,
            records="count(*)",
            distinct_offsets="count(DISTINCT msg_offset)",
            added_by_third_run=f"count_if(run_name = {literal(third_run)})",
        ),
    ]
    columns = [
        "records",
        "distinct_offsets",
        "quarantined",
        "next_offset",
        "added_by_third_run",
    ]
    return (
        _join_to_plan(job.history.read(third_run, "plan"), metric_dfs)
        .selectExpr(*PARTITION_KEY, *columns)
        .fillna(0)
    )


def time_boxed_pull(
    spark: SparkSession,
    folder: str,
    max_minutes: float = 2,
    clock: Callable[[], float] | None = None,
) -> DataFrame:
    """Incrementally ingest all known topics under a time limit, then ingest the remainder in a second run.

    Returns one row per partition and ``run_no`` with the planned range, the read and landed message counts, the
    committed offset and the number of remaining offsets. Slices start at 64 offsets and grow. The default ``clock``
    advances one minute per slice so that the result is deterministic; pass ``time.monotonic`` to use real time.
    """
    tables = Tables(spark, folder)
    job = create_ingest_job(
        tables, tables.catalog, UNLIMITED_SETTINGS, committed(tables)
    )
    settings = replace(
        UNLIMITED_SETTINGS, max_minutes=max_minutes, first_slice_offsets=64
    )
    time_limited_job = replace(
        job, settings=settings, clock=clock or partial(next, count(step=60))
    )
    reports = []
    for run_no, run_name in enumerate(
        [time_limited_job.run(NOW), job.run(NOW)], start=1
    ):
        plan, offsets, counters = (
            job.history.read(run_name, table)
            for table in ("plan", "offsets", "counters")
        )
        read_counts = aggregate(
            counters,
            PARTITION_KEY,
            messages_read="sum(events_read)",
            landed="sum(landed)",
        )
        report = _join_to_plan(plan, [offsets, read_counts]).selectExpr(
            *PARTITION_KEY,
            f"{run_no} AS run_no",
            "start_offset",
            "end_offset",
            "messages_read",
            "landed",
            "next_offset",
            "end_offset - next_offset AS offsets_left",
        )
        reports.append(report.fillna(0))
    return union_all(reports)


def audited_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all known topics with audit publishing enabled, retry the publish, and reconcile counts per topic."""
    tables = Tables(spark, folder)
    settings = replace(
        UNLIMITED_SETTINGS,
        max_age_hours=MAX_AGE_HOURS,
        audit_minutes=10,
        publish_audit=True,
    )
    job = create_ingest_job(tables, tables.catalog, settings)
    run_name = job.run(NOW)
    count_files = job.history.count_files(run_name)
    job.publisher.publish(count_files)

    event_aggs = {"audit_events": "count(*)", "event_count": "sum(event_count)"}
    bucket_aggs = {
        "first_bucket_ms": "min(bucket_ms)",
        "last_bucket_ms": "max(bucket_ms)",
    }
    error_aggs = {
        "corrupt": "sum(messages) FILTER (WHERE reason = 'corrupt')",
        "undecodable": "sum(messages) FILTER (WHERE reason <> 'corrupt')",
    }
    metric_dfs = [
        aggregate(landed(job.destination), ["topic"], landed="count(*)"),
        aggregate(job.publisher.events(), ["topic"], **event_aggs, **bucket_aggs),
        aggregate(
            entries(parse_count_files(count_files)),
            ["topic"],
            error_count="sum(error_count)",
        ),
        aggregate(job.history.read(run_name, "errors"), ["topic"], **error_aggs),
    ]
    report = _join_to_plan(
        job.history.read(run_name, "plan").select("topic").distinct(),
        metric_dfs,
        ("topic",),
    )
    return report.fillna(
        0, [name for name in report.columns if name not in bucket_aggs]
    )


def timed_ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run two consecutive ingests and report their counters, task timings and phase timings from the run history."""
    tables = Tables(spark, folder)
    job = create_ingest_job(
        tables,
        tables.catalog,
        replace(UNLIMITED_SETTINGS, stop_at_corrupt=True, task_metrics=True),
    )
    runs = create_local_df(
        spark,
        [(job.run(NOW), run_no) for run_no in (1, 2)],
        "run_name string, run_no int",
    )
    tasks = job.history.task_reports()
    metric_dfs = [
        aggregate(
            tasks,
            ["run_name"],
            events_read="sum(events_read)",
            bytes_read="sum(bytes_read)",
        ),
        timing_report(tasks, job.history.runs()).select(
            "run_name", "tasks", "min_run_s", "mean_run_s", "max_run_s"
        ),
        job.history.phase_times(),
    ]
    return (
        _join_to_plan(runs, metric_dfs, ("run_name",))
        .drop("run_name")
        .fillna(0, ["events_read", "bytes_read", "tasks"])
    )


def ad_ingest_task_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ad server topics with task metrics enabled and return one row per table plus a 'total' row.

    All metrics come from the run history except ``files_found``, which is counted in the destination store.
    """
    tables = Tables(spark, folder)
    settings = replace(
        UNLIMITED_SETTINGS,
        formats=[AD_TSV],
        max_age_hours=MAX_AGE_HOURS,
        route_ads=True,
        task_metrics=True,
    )
    job = create_ingest_job(tables, tables.settings, settings)
    run_name = job.run(NOW)
    total_label = {"table_name": "coalesce(table_name, 'total')"}
    write_metrics = write_report(
        job.history.read(run_name, "tasks"), job.history.runs()
    )
    files = (
        job.destination.read("bucket int")
        .selectExpr(f"{segment('folder', 1)} AS table_name", FILE_PATH)
        .distinct()
    )
    counters = ["events_read", "skipped_old", "corrupt + undecodable AS quarantined"]
    metric_dfs = [
        with_columns(files.rollup("table_name").count(), **total_label),
        job.history.totals(run_name).selectExpr("'total' AS table_name", *counters),
    ]
    return _join_to_plan(
        with_columns(write_metrics, **total_label), metric_dfs, ("table_name",)
    ).selectExpr(
        *(
            "table_name",
            "writes",
            "payload_bytes",
            "files",
            "coalesce(count, 0) AS files_found",
            "tasks",
        ),
        *(
            "min_run_s",
            "mean_run_s",
            "max_run_s",
            "mean_wait_s",
            "skew",
            "events_read",
            "skipped_old",
            "quarantined",
        ),
    )


def ingest_run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ad server topics into single-bucket files and reconcile the run's manifest with those files."""
    tables = Tables(spark, folder)
    settings = replace(
        UNLIMITED_SETTINGS,
        formats=[AD_TSV],
        route_ads=True,
        bucket_files=True,
        manifest=True,
    )
    job = create_ingest_job(tables, tables.settings, settings)
    manifest = job.history.read(job.run(NOW), "manifest")
    join_keys = ["file_path", *PARTITION_KEY]
    hour_folder_expr = strip_internal_subfolders(parent_folder("file_path"))
    records = job.destination.read(ORIGIN, collect_distinct(manifest, hour_folder_expr))
    origins = records.selectExpr(f"{FILE_PATH} AS file_path", "record._origin.*")
    return aggregate(
        manifest.join(
            aggregate(origins, join_keys, found="count(*)"), join_keys, "left"
        ),
        [f"{hour_folder_expr} AS folder", "bucket", *PARTITION_KEY],
        files="count(*)",
        records="sum(records)",
        next_offset="max(next_offset)",
        records_found="coalesce(sum(found), 0)",
    )


def json_time_pattern_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON topics, one with ISO 8601 timestamps, and flag whether each event time came from the payload."""
    tables = Tables(spark, folder)
    job = create_ingest_job(
        tables,
        tables.settings,
        replace(UNLIMITED_SETTINGS, formats=[JSON], time_patterns=TIME_PATTERNS),
    )
    job.run(NOW)
    records = landed(job.destination, "_time_stated boolean")
    return records.selectExpr(
        *MESSAGE_ID_COLUMNS, "folder", "event_ms", "_time_stated AS stated"
    )


def per_topic_partitioning(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid messages using each topic's partition interval and time zone, and count records per interval."""
    tables = Tables(spark, folder)
    job = create_ingest_job(
        tables, tables.catalog, replace(UNLIMITED_SETTINGS, topic_partitioning=True)
    )
    job.run(NOW)
    group_keys = ["topic", "_bucket_ms AS bucket_ms", "folder"]
    return aggregate(
        landed(job.destination, "_bucket_ms bigint"), group_keys, records="count(*)"
    )


def custom_decoder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ``events`` table, which is not a message log, using a custom decoder and partitioner."""

    def decode(events: DataFrame) -> DataFrame:
        reason = "CASE WHEN ts IS NULL THEN 'no_time' WHEN coalesce(event_type, '') = '' THEN 'no_type' END"
        envelope_columns = [
            "event_type AS topic",
            "unix_millis(ts) AS event_ms",
            f"{reason} AS reason",
        ]
        return events.selectExpr(
            *envelope_columns,
            "struct(*) AS record",
            f"IF({reason} IS NULL, NULL, struct(*)) AS evidence",
        )

    def partition_by_utc_day(records: DataFrame) -> DataFrame:
        return with_columns(
            records,
            folder=f"concat({escape_path_segment('topic')}, '/', string({date_of('event_ms')}))",
        )

    # Reading the timezone-naive column as TIMESTAMP interprets it as UTC regardless of the session time zone.
    schema = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"
    pipeline = Landing(decode, {"record": partition_by_utc_day}, caches=False)
    store = Store.scratch(spark)
    with changing(store) as staging:
        pipeline.stage(Tables(spark, folder).read("events", schema), staging, "all")
    return aggregate(
        landed(store, "user_id bigint"),
        ["topic", f"date({segment('folder', 2)}) AS day"],
        records="count(*)",
        users="count(DISTINCT user_id)",
        **_EVENT_SPAN,
    )


def log_file_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk load the spooled ad server lines into a new topic and return its messages."""
    lines = Tables(spark, folder).read("spool_lines")
    log = bulk_load(
        lines,
        "ads.bulk",
        Workspace.scratch(spark, "log").path("log_messages.parquet"),
        NOW,
    )
    return log.selectExpr(
        "partition_id", "msg_offset", "string(payload) AS payload_text", "checksum"
    )


def bulk_load_existing_topic(
    spark: SparkSession, folder: str, topic: str = "ads.beacon"
) -> DataFrame:
    """Append spooled lines to a topic in a copy of the log and return its messages, flagging new ones as ``loaded``."""
    tables = Tables(spark, folder)
    path = Workspace.scratch(spark, "log").path("log_messages.parquet")
    write_table(tables.log, path)
    start_offsets = append_to_topic(tables.read("spool_lines"), topic, path, NOW)
    log = spark.read.schema(TABLE_COLUMNS["log_messages"]).parquet(path)
    messages = log.filter(f"topic = {literal(topic)}").join(
        start_offsets, "partition_id"
    )
    loaded_flag = "msg_offset >= start_offset AS loaded"
    return messages.selectExpr(
        "partition_id", "msg_offset", loaded_flag, "payload", "checksum"
    )


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the messages that failed in previous runs and return the outcome of each."""
    tables = Tables(spark, folder)
    outcomes = replay_errors(
        tables.read("error_records"), tables.log, tables.catalog, Store.scratch(spark)
    )
    folder_expr = f"{hour_folder('topic', 'event_ms')} AS folder"
    return outcomes.selectExpr(
        *MESSAGE_ID_COLUMNS, "reports", "last_run", "outcome", folder_expr
    )


def _ingest_by_arrival_time(tables: Tables) -> IngestJob:
    """Ingest the JSON topics, partitioned by arrival time instead of their timestamp fields, and return the job."""
    job = create_ingest_job(
        tables, tables.settings, replace(UNLIMITED_SETTINGS, formats=[JSON])
    )
    replace(
        job,
        landing=partial(
            Landing.standard, partitioner=partial(by_hour, time_ms=APPENDED_MS)
        ),
    ).run(NOW)
    return job


def backfill_day_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Compact JSON topics partitioned by arrival time, then backfill by event time, retract, and compact again.

    Returns one row per daily folder with its record counts before and after, and the number moved to another day.
    """
    job = _ingest_by_arrival_time(Tables(spark, folder))
    store = job.destination

    def compact_and_count(count_column: str) -> DataFrame:
        report = CompactionJob(store, store, CompactionSettings(days=0)).run(TODAY)
        if failure := report.filter("error IS NOT NULL").first():
            raise RuntimeError(failure.error)
        records = store.read(ORIGIN, [f"{topic}/{DAILY}" for topic in store.topics()])
        return materialize(aggregate(records, ["folder"], **{count_column: "count(*)"}))

    counts_before = compact_and_count("records_before")
    backfill_run = BackfillJob(
        job.log, job.catalog, store, job.history, job.settings
    ).run(NOW)
    retracted = RetractionJob(store, store).run(backfill_run)
    return (
        counts_before.join(retracted, "folder", "left")
        .join(compact_and_count("records_after"), "folder", "full")
        .fillna(0)
    )


def rewind_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON topics by arrival time, backfill by event time, and compare folder counts before and after."""
    job = _ingest_by_arrival_time(Tables(spark, folder))
    old_locations = materialize(
        landed(job.destination).selectExpr(*MESSAGE_ID_COLUMNS, "folder AS old_folder")
    )

    BackfillJob(job.log, job.catalog, job.destination, job.history, job.settings).run(
        NOW
    )
    locations = landed(job.destination).join(
        old_locations, list(MESSAGE_ID_COLUMNS), "full"
    )
    move_counts = aggregate(locations, ["old_folder", "folder"], records="count(*)")
    unpivot_expr = """stack(2, old_folder, records, 0L, 0L, folder, 0L, records, IF(folder = old_folder, 0L, records))
               AS (folder, before, after, moved)"""
    return aggregate(
        move_counts.selectExpr(unpivot_expr).filter("folder IS NOT NULL"),
        ["folder"],
        records_before="sum(before)",
        records_after="sum(after)",
        moved_in="sum(moved)",
    )
