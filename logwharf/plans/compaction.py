"""Queries that plan and run compaction and read across the store's hourly and daily layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logwharf.frames import (
    aggregate,
    create_local_df,
    create_lookup_table,
    union_all,
    with_columns,
)
from logwharf.functions.paths import DAILY, HOURLY
from logwharf.functions.sql import struct_of
from logwharf.functions.text import lower_hex
from logwharf.jobs.compact import (
    CompactionJob,
    CompactionSettings,
    compact_table,
    merge_into_daily_folders,
)
from logwharf.operators import layers
from logwharf.operators.compaction import DayWindow, FileSizing, compute_day_states
from logwharf.operators.day_folders import (
    DAY_KEY,
    IS_DAILY,
    IS_HOURLY,
    filter_data_files,
    filter_day_folders,
)
from logwharf.operators.dedup import RecordKey, deduplicate
from logwharf.operators.topics import is_selected
from logwharf.plans.common import (
    DAILY_FOLDER,
    GUID_KEY,
    TODAY,
    stored_records,
    aggregate_day_folders,
)
from logwharf.sources.avro_files import avro_format
from logwharf.sources.catalog import Catalog
from logwharf.sources.snapshot import (
    restore_dated_files,
    restore_day_folders,
    restore_directory_tree,
    with_record,
)
from logwharf.sources.store import SCHEMA_ID, Store
from logwharf.sources.tables import ACTIVITY_FIELDS, Tables
from logwharf.sources.workspace import materialize

NESTED_KEY = RecordKey(("header.member_id", "header.time", "entity.kind"))
PER_TOPIC_SETTINGS = CompactionSettings(
    key=GUID_KEY.fields,
    keys={
        "search_query": ("header.member_id", "header.time"),
        "feed_update": ("header.guid", "entity.kind"),
        "profile_edit": (),
    },
    schema_ids={"page_view_test": "404"},
    days=0,
    strict=True,
)

_GUID_AND_TIME = "header struct<guid: binary, time: bigint>"
_RECORDS_AND_GUIDS = {
    "records": "count(*)",
    "distinct_guids": "count(DISTINCT header.guid)",
}
_EVENT_SPAN = {
    "first_event_ms": "min(header.time)",
    "last_event_ms": "max(header.time)",
}


def create_compaction_job(
    store: Store, catalog: Catalog, days: int = CompactionSettings.days
) -> CompactionJob:
    """Create a job that compacts a store of activity records in place, deduplicating by GUID."""
    settings = CompactionSettings(key=GUID_KEY.fields, days=days)
    return CompactionJob(
        store, store, settings, catalog, StructType.fromDDL(ACTIVITY_FIELDS)
    )


def create_merge_job(source: Store, destination: Store) -> CompactionJob:
    """Create a job that merges all days of activity records into another store without deduplication."""
    record_type = StructType.fromDDL(ACTIVITY_FIELDS)
    return CompactionJob(
        source, destination, CompactionSettings(days=0), record_type=record_type
    )


def compaction_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of the last 15 days need compaction or recompaction, excluding test topics."""
    files = filter_data_files(Tables(spark, folder).read("store_files")).filter(
        DayWindow.ending(TODAY).holds_day
    )
    day_states = compute_day_states(files).filter(is_selected(deny=[".*_test"]))
    return day_states.selectExpr(
        *DAY_KEY, "source_files", "source_modified_ms", "daily_modified_ms", "action"
    )


def compaction_file_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's output file count from its input size or a per-topic override."""
    tables = Tables(spark, folder)
    day_states = compute_day_states(
        filter_data_files(tables.read("store_files"), ending="")
    )
    sized = FileSizing().with_output_files(day_states, tables.settings)
    return sized.selectExpr(
        *DAY_KEY, "input_files", "input_bytes", "output_files", "overridden"
    )


def daily_compaction_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the last 15 days of a copy of the store, and report each rebuilt day."""
    tables = Tables(spark, folder)
    store = Store.scratch(spark)
    restore_dated_files(stored_records(tables), store)
    report = create_compaction_job(store, Catalog(registry=tables.registry)).run(TODAY)
    recent_paths = [
        entry.path
        for entry in store.day_folders(DAILY)
        if entry.day in DayWindow.ending(TODAY)
    ]
    output_counts = aggregate_day_folders(
        store, _GUID_AND_TIME, recent_paths, written="count(*)"
    )
    return report.join(output_counts, list(DAY_KEY), "left").selectExpr(
        *DAY_KEY,
        "action",
        "records_in",
        "IF(error IS NULL, written, raise_error(error)) AS records_out",
        "repeated_keys",
    )


def compaction_restart_after_crash(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a crash during a full compaction's folder swap, rerun the job, and summarize the daily folders."""
    store = Store.scratch(spark)
    restore_dated_files(stored_records(Tables(spark, folder)), store)

    interrupted_job = create_compaction_job(store, Catalog(), days=0)
    staging = interrupted_job.stage(interrupted_job.plan(TODAY))
    crash_candidates = [
        name for name in staging.folders if store.files.exists(store.path(name))
    ] or staging.folders
    for name in staging.folders:
        staging.set_aside(name)
        if name == crash_candidates[len(crash_candidates) // 2]:
            break
        staging.publish_folder(name)

    rerun_report = create_compaction_job(store, Catalog(), days=0).run(TODAY)
    staged_days = filter_day_folders(
        create_local_df(
            spark, [(name,) for name in staging.folders], "day_folder string"
        )
    )
    rebuilt = aggregate(
        union_all([staged_days, rerun_report], fill_missing=True),
        DAY_KEY,
        attempts="count(*)",
    )
    counts = aggregate_day_folders(
        store,
        _GUID_AND_TIME,
        [f"{topic}/{DAILY}" for topic in store.topics()],
        **_RECORDS_AND_GUIDS,
    )
    report = counts.join(rebuilt, list(DAY_KEY), "left")
    return report.selectExpr(
        *DAY_KEY, "attempts IS NOT NULL AS rebuilt", *_RECORDS_AND_GUIDS
    )


def keyless_compaction_run(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all hourly files into a new store's daily folders without deduplication, and summarize the output."""
    tables = Tables(spark, folder)
    source = Store.scratch(spark)
    destination = Store.scratch(spark)
    restore_day_folders(stored_records(tables).filter(IS_HOURLY), source)
    if (
        failure := create_merge_job(source, destination)
        .run(TODAY)
        .filter("error IS NOT NULL")
        .first()
    ):
        raise RuntimeError(failure.error)
    files = layers.summarize_data_files(tables.read("landed_records")).filter(IS_HOURLY)
    files_in = aggregate(files, DAY_KEY, source_files="count(DISTINCT file_path)")
    stats = aggregate_day_folders(
        destination, _GUID_AND_TIME, **_RECORDS_AND_GUIDS, **_EVENT_SPAN
    ).drop("day_folder", "layer")
    files_out = aggregate(
        filter_data_files(destination.listing(), destination.format.ending),
        DAY_KEY,
        files_out="int(count(*))",
    )
    return files_in.join(stats, list(DAY_KEY)).join(files_out, list(DAY_KEY))


def per_topic_key_compaction(
    spark: SparkSession, folder: str, settings: CompactionSettings = PER_TOPIC_SETTINGS
) -> DataFrame:
    """Compact all hourly files into a new store with per-topic deduplication keys, and report each day's outcome."""
    tables = Tables(spark, folder)
    source = Store.scratch(spark)
    destination = Store.scratch(spark)
    restore_dated_files(stored_records(tables).filter(IS_HOURLY), source)
    catalog = Catalog(registry=tables.registry)
    record_type = StructType.fromDDL(ACTIVITY_FIELDS)
    report = CompactionJob(source, destination, settings, catalog, record_type).run(
        TODAY
    )
    input_counts = aggregate_day_folders(source, SCHEMA_ID, held="count(*)")
    output_counts = aggregate_day_folders(destination, SCHEMA_ID, written="count(*)")
    stats = report.join(input_counts, list(DAY_KEY)).join(
        output_counts, list(DAY_KEY), "left"
    )
    return stats.selectExpr(
        *DAY_KEY,
        "outcome",
        "held AS records_in",
        "written AS records_out",
        "repeated_keys",
    ).fillna(0)


def late_arrival_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving hourly records into a copy of the daily folders, and report each event's merge outcome."""
    records = stored_records(Tables(spark, folder))
    store = Store.scratch(spark)
    daily = records.filter(IS_DAILY)
    late = materialize(layers.get_late_records(records))
    restore_day_folders(daily, store)
    merged_folders = merge_into_daily_folders(
        store, with_columns(with_record(late), folder=DAILY_FOLDER), GUID_KEY
    )

    folder_lookup = create_lookup_table(
        spark, [(name,) for name in merged_folders], "folder string"
    )
    inputs = with_columns(daily.unionByName(late), folder=DAILY_FOLDER).join(
        folder_lookup, "folder"
    )
    event_key = ["folder AS day_folder", "header.guid AS guid"]
    input_stats = aggregate(
        inputs,
        event_key,
        late_copies=f"count_if({IS_HOURLY})",
        known=f"bool_or({IS_DAILY})",
    )
    merged = store.read(
        f"{_GUID_AND_TIME}, duration_ms bigint", merged_folders
    ).selectExpr("folder", "record.*")
    merged_events = merged.selectExpr(
        *event_key, "header.time AS event_ms", "duration_ms"
    )
    return filter_day_folders(
        merged_events.join(input_stats, ["guid", "day_folder"])
    ).selectExpr(
        *DAY_KEY,
        f"{lower_hex('guid')} AS guid",
        "CASE WHEN NOT known THEN 'inserted' WHEN late_copies = 0 THEN 'kept' ELSE 'matched' END AS outcome",
        "late_copies",
        "event_ms",
        "duration_ms",
    )


def nested_key_dedup(
    spark: SparkSession, folder: str, key: RecordKey = NESTED_KEY
) -> DataFrame:
    """Deduplicate each day's hourly records on a composite key spanning several nullable nested structs."""
    hourly = with_record(stored_records(Tables(spark, folder)).filter(IS_HOURLY))
    return deduplicate(hourly, key, within=DAY_KEY).selectExpr(
        *DAY_KEY,
        "record.header IS NOT NULL AS has_header",
        "record.header.member_id",
        "record.header.time AS event_ms",
        "record.entity IS NOT NULL AS has_entity",
        "record.entity.kind AS entity_kind",
        "copies",
        f"{lower_hex('record.header.guid')} AS guid",
        "record.page",
        "record.duration_ms",
    )


def custom_key_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact ``lineitem`` into ship-year partitions, deduplicating by order line, and report row counts."""
    tables = Tables(spark, folder)
    store = Store.scratch(spark)
    line_items = tables.read("lineitem")
    year_expr = "coalesce(lpad(string(year(l_shipdate)), 4, '0'), 'undated')"
    records = line_items.selectExpr(
        f"{year_expr} AS folder", f"{struct_of(line_items.columns)} AS record"
    )
    order_line_key = RecordKey(("l_orderkey", "l_linenumber"))
    counts = compact_table(
        records, store, order_line_key, tables.size_bytes("lineitem")
    )
    output_counts = aggregate(
        store.read("l_orderkey bigint"), ["folder"], written="count(*)"
    )
    return counts.join(output_counts, "folder").selectExpr(
        "folder",
        "records_in",
        "written AS records_out",
        "repeated_keys",
        "records_in - written AS removed",
    )


def newest_schema_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's target schema for compaction and the number of records that need conversion."""
    return layers.get_latest_schemas(
        layers.summarize_data_files(Tables(spark, folder).read("landed_records"))
    )


def recursive_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the directory tree as Avro, including leftover and misplaced files, and summarize a scan of each day."""
    store = Store.scratch(spark, avro_format("snappy"))
    restore_directory_tree(Tables(spark, folder).read("landed_records"), store)
    metrics = {"records": "count(*)", "with_locale": "count(locale)", **_EVENT_SPAN}
    day_folders = [
        entry.path for layer in (HOURLY, DAILY) for entry in store.day_folders(layer)
    ]
    stats = aggregate_day_folders(
        store, "header struct<time: bigint>, locale string", day_folders, **metrics
    )
    return stats.selectExpr("topic", "layer", "day", *metrics)


def merged_layer_view(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each day's merged view of daily records and newer hourly records, counting each event once."""
    return aggregate(
        layers.get_current_records(stored_records(Tables(spark, folder))),
        DAY_KEY,
        from_daily=f"count_if({IS_DAILY})",
        from_hourly=f"count_if({IS_HOURLY})",
        events="count(DISTINCT header.guid) + count_if(header.guid IS NULL)",
        members="count(DISTINCT header.member_id)",
    )
