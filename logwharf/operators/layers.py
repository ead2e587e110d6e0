"""Query the hourly and daily storage layers from a file listing or a table of stored records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, broadcast_if_small, with_columns
from logwharf.functions.paths import folder_depth, is_hidden, leading_segments
from logwharf.operators.day_folders import (
    DAY_KEY,
    IS_DAILY,
    IS_HOURLY,
    filter_data_files,
)
from logwharf.operators.retention import HourlyRetention

# Files below this size are worth combining into one read.
COMBINED_READ_BYTES = 450 * 2**20


def summarize_data_files(records_df: DataFrame) -> DataFrame:
    """Return one row per data file and schema version, with its ``records`` count and ``modified_at``.

    Aggregating first means each path is parsed once per file rather than once per record.
    """
    files_df = aggregate(
        records_df,
        ["file_path", "schema_id"],
        records="count(*)",
        modified_at="max(file_modified_at)",
    )
    return filter_data_files(files_df)


def with_compaction_time(stored_df: DataFrame) -> DataFrame:
    """Add ``compacted_at``, the latest daily file modification time for the topic and day, or null if there is none."""
    compaction_times_df = aggregate(
        stored_df.filter(IS_DAILY), DAY_KEY, compacted_at="max(file_modified_at)"
    )
    return stored_df.join(
        broadcast_if_small(compaction_times_df), list(DAY_KEY), "left"
    )


def get_late_records(stored_df: DataFrame) -> DataFrame:
    """Return the hourly records that arrived after their day was compacted."""
    return (
        with_compaction_time(stored_df)
        .filter(f"{IS_HOURLY} AND file_modified_at > compacted_at")
        .drop("compacted_at")
    )


def get_current_records(stored_df: DataFrame) -> DataFrame:
    """Return all daily records plus the hourly records that have not been compacted yet."""
    is_uncompacted = "compacted_at IS NULL OR file_modified_at > compacted_at"
    return (
        with_compaction_time(stored_df)
        .filter(f"{IS_DAILY} OR {is_uncompacted}")
        .drop("compacted_at")
    )


def find_hourly_only_events(
    stored_df: DataFrame, key: str, today: date, retention: HourlyRetention
) -> DataFrame:
    """Find events missing from a compacted day's daily folder, and flag those ``due`` for deletion by retention."""
    keyed_df = with_columns(with_compaction_time(stored_df), event_key=key)
    events_df = aggregate(
        keyed_df.filter("compacted_at IS NOT NULL AND event_key IS NOT NULL"),
        [*DAY_KEY, "event_key"],
        in_daily=f"bool_or({IS_DAILY})",
        copies="count(*)",
        first_file="min(file_path)",
    )
    return with_columns(
        events_df.filter("NOT in_daily").drop("in_daily"), due=retention.is_due(today)
    )


def get_latest_schemas(files_df: DataFrame) -> DataFrame:
    """Return the latest file's schema for each topic and day, and the number of records in other schema versions."""
    latest_file_sql = "max(struct(modified_at, file_path, schema_id))"
    versions_df = aggregate(
        files_df,
        [*DAY_KEY, "schema_id"],
        newest=latest_file_sql,
        in_version="sum(records)",
    )
    return aggregate(
        versions_df,
        DAY_KEY,
        newest_file="max(newest).file_path",
        schema_id="max(newest).schema_id",
        versions="int(count(*))",
        records="sum(in_version)",
        records_to_convert="sum(in_version) - max_by(in_version, newest)",
    )


def compute_folder_usage(
    listing_df: DataFrame,
    max_depth: int = 5,
    small_file_bytes: int = COMBINED_READ_BYTES,
) -> DataFrame:
    """Roll up visible files per folder down to ``max_depth``: count, bytes, small files and last modification time."""
    files_df = with_columns(
        listing_df.filter(f"NOT {is_hidden('file_path')}"),
        deepest=folder_depth("file_path"),
    )
    capped_depth = f"least(deepest, {max_depth})"
    leaf_folders_df = aggregate(
        files_df.filter("deepest > 0"),
        [
            f"{leading_segments('file_path', capped_depth)} AS leaf",
            f"{capped_depth} AS leaf_depth",
        ],
        files="count(*)",
        total_bytes="sum(size_bytes)",
        small_files=f"count_if(size_bytes < {small_file_bytes})",
        newest_ms="unix_millis(max(modified_at))",
    )
    return aggregate(
        leaf_folders_df.selectExpr("*", "explode(sequence(1, leaf_depth)) AS depth"),
        [f"{leading_segments('leaf', 'depth')} AS folder", "depth"],
        files="sum(files)",
        total_bytes="sum(total_bytes)",
        small_files="sum(small_files)",
        newest_ms="max(newest_ms)",
    )
