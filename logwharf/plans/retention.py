"""Queries for storage usage and retention."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logwharf.frames import aggregate, pinned, union_all
from logwharf.functions.paths import Layers, day_folder, leading_segments
from logwharf.functions.sql import literal
from logwharf.functions.text import lower_hex
from logwharf.jobs.expire import expire_daily, expire_hourly
from logwharf.jobs.upkeep import run_maintenance
from logwharf.operators import layers
from logwharf.operators.day_folders import DAY_KEY, IS_HOURLY, filter_day_folders
from logwharf.operators.retention import (
    DEFAULT_HISTORY_QUOTA,
    DailyRetention,
    HourlyRetention,
    find_expired_folders,
    summarize_folder_contents,
    plan_history_cleanup,
)
from logwharf.plans.common import (
    GLOBAL_RETENTION_DAYS,
    MAX_AGE_HOURS,
    NOW,
    TODAY,
    stored_records,
    aggregate_day_folders,
)
from logwharf.plans.compaction import create_compaction_job, create_merge_job
from logwharf.plans.ingest import UNLIMITED_SETTINGS, create_ingest_job
from logwharf.sources.catalog import AVRO, Catalog
from logwharf.sources.snapshot import restore_dated_files, restore_day_folders
from logwharf.sources.staging import recover
from logwharf.sources.store import SCHEMA_ID, Store
from logwharf.sources.tables import Tables
from logwharf.sources.versioned_store import VersionedStore
from logwharf.sources.workspace import Workspace, materialize, write_table

HISTORY_QUOTAS = (DEFAULT_HISTORY_QUOTA, 2000)

_DAY_FOLDER_KEY = ["topic", "layer", "day"]
_RETENTION_OUTCOME = "CASE WHEN deleted THEN 'deleted' WHEN action = 'blocked' THEN 'blocked' ELSE 'kept' END"


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total bytes and small-file count for each store folder, down to day level."""
    return layers.compute_folder_usage(Tables(spark, data_dir).read("store_files"))


def daily_retention_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the day, month and year folders that daily retention would delete, with the space reclaimed."""
    tables = Tables(spark, data_dir)
    folder_stats = summarize_folder_contents(tables.read("store_files"))
    return find_expired_folders(
        DailyRetention(GLOBAL_RETENTION_DAYS).judge(
            folder_stats, tables.settings, TODAY
        )
    )


def hourly_retention_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly folders due for deletion and the retention action for each, with and without force."""
    due_days = summarize_folder_contents(
        Tables(spark, data_dir).read("store_files")
    ).filter(HourlyRetention().is_due(TODAY))
    return union_all(
        HourlyRetention(force=force)
        .judge(due_days, TODAY)
        .selectExpr(
            *DAY_KEY,
            f"{literal(force)} AS forced",
            "has_daily",
            "action",
            "files",
            "total_bytes",
        )
        for force in (False, True)
    )


def hourly_deletion_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that exist only in a compacted day's hourly files and would be lost if those were deleted."""
    events = layers.find_hourly_only_events(
        stored_records(Tables(spark, data_dir)), "header.guid", TODAY, HourlyRetention()
    )
    return events.selectExpr(
        *DAY_KEY, f"{lower_hex('event_key')} AS guid", "copies", "first_file", "due"
    )


def _compare_record_counts(tables: Tables, store: Store) -> DataFrame:
    """Compare record counts per day folder between the snapshot and the store."""
    before = aggregate(
        layers.summarize_data_files(tables.read("landed_records")),
        _DAY_FOLDER_KEY,
        records_before="sum(records)",
    )
    after = aggregate_day_folders(store, SCHEMA_ID, records_after="count(*)")
    return before.join(after, _DAY_FOLDER_KEY, "left").fillna(0)


def daily_retention_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily retention on a copy of the store, and count each day folder's records before and after."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    restore_day_folders(stored_records(tables), store)
    report = expire_daily(
        store, NOW, DailyRetention(GLOBAL_RETENTION_DAYS), tables.settings
    )
    folders = _compare_record_counts(tables, store).join(
        report, _DAY_FOLDER_KEY, "left"
    )
    return folders.selectExpr(
        *_DAY_FOLDER_KEY,
        "deleted IS TRUE AS deleted",
        "records_before",
        "records_after",
    )


def hourly_retention_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hourly retention on a copy of the store, and count each day's hourly records before and after."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    restore_day_folders(stored_records(tables), store)
    report = expire_hourly(store, NOW, HourlyRetention())
    folders = _compare_record_counts(tables, store).join(report, _DAY_FOLDER_KEY)
    return folders.selectExpr(
        *DAY_KEY, f"{_RETENTION_OUTCOME} AS action", "records_before", "records_after"
    )


def run_history_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run history cleanup plan for each quota, and write the retained runs to scratch tables."""
    runs = Tables(spark, data_dir).read("ingest_runs")
    cleanup_plan = materialize(
        plan_history_cleanup(runs, HISTORY_QUOTAS).drop("status")
    )
    for quota in HISTORY_QUOTAS:
        retained_runs = runs.join(
            cleanup_plan.filter(f"quota = {quota} AND NOT removed"),
            "run_name",
            "left_semi",
        )
        write_table(
            retained_runs,
            Workspace.scratch(spark, "history").path("ingest_runs.parquet"),
        )
    return cleanup_plan


def ingest_compact_expire_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily maintenance for the framed Avro topics on a copy of the store, and list the remaining day folders."""
    tables = Tables(spark, data_dir)
    ingest_job = create_ingest_job(
        tables,
        tables.catalog,
        replace(UNLIMITED_SETTINGS, formats=[AVRO], max_age_hours=MAX_AGE_HOURS),
    )
    store = ingest_job.destination
    restore_dated_files(stored_records(tables), store)
    compaction_job = create_compaction_job(store, tables.catalog)
    run_maintenance(
        ingest_job,
        compaction_job,
        HourlyRetention(),
        DailyRetention(GLOBAL_RETENTION_DAYS),
        NOW,
    )
    agg_exprs = {"records": "count(*)", "distinct_guids": "count(DISTINCT header.guid)"}
    return aggregate_day_folders(
        store, "header struct<guid: binary>", **agg_exprs
    ).selectExpr(*_DAY_FOLDER_KEY, *agg_exprs)


def repeated_upkeep_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact three batches of hourly files, with their original modification times, into a separate daily store.

    Compaction runs after each batch. Retention runs just before the last compaction, when it must skip days with
    new files, and again after it. Returns the final record counts per day in both stores.
    """
    layer_names = Layers(hourly="incoming", daily="merged")
    source = Store.scratch(spark, layers=layer_names)
    destination = Store.scratch(spark, layers=layer_names)
    hourly_records = stored_records(Tables(spark, data_dir)).filter(IS_HOURLY)
    run_retention = partial(
        expire_hourly, source, NOW, HourlyRetention(), daily_store=destination
    )
    compaction_reports = []
    for batch_index in range(3):
        restore_dated_files(
            hourly_records.filter(f"crc32(binary(file_path)) % 3 = {batch_index}"),
            source,
        )
        if batch_index == 2:
            first_retention_report = run_retention()
        compaction_reports.append(create_merge_job(source, destination).run(TODAY))
    run_retention()

    agg_exprs = {
        "daily_records": "count(*)",
        "distinct_guids": "count(DISTINCT header.guid)",
    }
    report = aggregate(
        union_all(compaction_reports), DAY_KEY, builds="int(count_if(error IS NULL))"
    )
    for day_stats in (
        first_retention_report.selectExpr(
            *DAY_KEY, f"{_RETENTION_OUTCOME} AS first_retention"
        ),
        aggregate_day_folders(source, SCHEMA_ID, source_records="count(*)"),
        aggregate_day_folders(destination, "header struct<guid: binary>", **agg_exprs),
    ):
        report = report.join(
            day_stats.drop("day_folder", "layer"), list(DAY_KEY), "left"
        )
    daily_folder = f"{day_folder('topic', layer_names.daily, 'day')} AS folder"
    return report.selectExpr(
        *DAY_KEY,
        daily_folder,
        "builds",
        "first_retention",
        "source_records",
        *agg_exprs,
    ).fillna(0)


def versioned_store_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run compaction and retention on a versioned copy of the store, and summarize the day folders readers see.

    The store is read four times: after a compaction interrupted before its commit, after a completed compaction,
    at version 1 once retention has committed version 3, and at the current version after cleanup.
    """
    store = VersionedStore.scratch(spark)
    agg_exprs = {
        "records": "count(*)",
        "distinct_guids": "count(DISTINCT record.header.guid)",
    }

    def summarize_snapshot(label: str, snapshot: VersionedStore) -> DataFrame:
        records = snapshot.read("header struct<guid: binary>")
        day_stats = filter_day_folders(
            aggregate(
                records, [f"{leading_segments('folder', 5)} AS day_folder"], **agg_exprs
            )
        )
        key_exprs = [
            f"{literal(label)} AS reading",
            "topic",
            "layer",
            "day",
            f"{snapshot.number} AS version",
        ]
        return pinned(day_stats.selectExpr(*key_exprs, *agg_exprs))

    restore_dated_files(stored_records(Tables(spark, data_dir)), store)
    first_snapshot = store.at()
    interrupted_job = create_compaction_job(store, Catalog(), days=0)
    interrupted_job.stage(interrupted_job.plan(TODAY))
    summaries = [summarize_snapshot("interrupted", store.at())]
    recover(store)
    summaries.append(summarize_snapshot("compacted", store.at()))
    expire_hourly(store, NOW, HourlyRetention())
    summaries.append(summarize_snapshot("pinned", first_snapshot))
    store.clean()
    return union_all([*summaries, summarize_snapshot("cleaned", store.at())])
