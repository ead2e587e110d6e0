"""Merge manifests: each compacted folder stores the list of hourly files it was built from.

Modification times cannot provide this, because a file keeps its write time no matter how much later it is published.
The manifest is published together with its folder, so the two are always consistent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logwharf.frames import with_columns
from logwharf.functions.paths import day_folder, leading_segments
from logwharf.operators.day_folders import (
    DAY_KEY,
    IS_DAILY,
    IS_HOURLY,
    filter_data_files,
    with_day,
)
from logwharf.sources.staging import Staging
from logwharf.sources.store import DayFolder, Store

MERGED_FILES = "_merged_files"

_DAY_RELATIVE_PATH = (
    f"substring(file_path, length({leading_segments('file_path', 5)}) + 2)"
)


def list_day_files(
    source: Store, destination: Store, days: Sequence[DayFolder]
) -> DataFrame:
    """List the data files in the given hourly day folders and their corresponding daily folders.

    ``merged`` indicates whether an hourly file was compacted into the daily folder. It is null if that folder has no
    manifest, e.g. when another tool wrote it. ``is_new`` is its negation, falling back to modification times in that
    case. ``sources_gone`` flags days where some merged files no longer exist, e.g. after a backfill.
    """
    daily_folders = [day._replace(layer=destination.layers.daily).path for day in days]
    files = _data_files(source, [day.path for day in days]).union(
        _data_files(destination, daily_folders)
    )
    manifests = destination.read_table(
        "name string", [f"{folder}/{MERGED_FILES}" for folder in daily_folders]
    )
    entries = with_day(manifests, "folder", destination.layers).selectExpr(
        *DAY_KEY, "record.name", "TRUE AS is_entry"
    )

    day_window = f"OVER (PARTITION BY {', '.join(DAY_KEY)})"
    combined_df = with_columns(
        with_columns(files, name=_DAY_RELATIVE_PATH).unionByName(
            entries, allowMissingColumns=True
        ),
        compacted_at=f"max(IF({IS_DAILY}, modified_at, NULL)) {day_window}",
        has_record=f"bool_or(is_entry) {day_window}",
        is_recorded=f"bool_or(is_entry) OVER (PARTITION BY {', '.join(DAY_KEY)}, name)",
    )
    merged = f"IF({IS_HOURLY} AND has_record AND compacted_at IS NOT NULL, is_recorded IS TRUE, NULL)"
    is_new = f"{IS_HOURLY} AND coalesce(NOT {merged}, modified_at > compacted_at, TRUE)"
    sources_gone = f"count(is_entry) {day_window} > count_if({IS_HOURLY} AND is_recorded) {day_window}"
    flagged_df = with_columns(
        combined_df, merged=merged, is_new=is_new, sources_gone=sources_gone
    )
    return flagged_df.filter("is_entry IS NULL").select(
        *files.columns, "merged", "is_new", "sources_gone"
    )


def write_merge_manifest(staging: Staging, files: DataFrame) -> None:
    """Attach a manifest of the day's hourly files to each staged daily folder, given ``list_day_files`` output."""
    folder = f"{day_folder('topic', staging.store.layers.daily, 'day')} AS folder"
    staging.attach(
        MERGED_FILES,
        files.filter(IS_HOURLY).selectExpr(
            folder, f"struct({_DAY_RELATIVE_PATH} AS name) AS record"
        ),
    )


def keep_merged(staging: Staging, daily_folders: Sequence[str]) -> None:
    """Carry over the existing manifests of daily folders that are restaged without new hourly files."""
    manifests = staging.store.read_table(
        "name string", [f"{folder}/{MERGED_FILES}" for folder in daily_folders]
    )
    staging.attach(
        MERGED_FILES, with_columns(manifests, folder=leading_segments("folder", 5))
    )


def _data_files(store: Store, folders: Sequence[str]) -> DataFrame:
    return filter_data_files(store.listing(folders), store.format.ending, store.layers)
