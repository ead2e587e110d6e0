"""Apply retention policies by finding expired folders and runs and passing them to the store's remover.

If a store has no remover, nothing is deleted and the report lists what its owner should delete. A versioned store
drops the folders from its next version and keeps their files until cleanup.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, collect_bounded, create_local_df, with_columns
from logwharf.functions.clock import DEFAULT_ZONE, local_day
from logwharf.functions.sql import literal
from logwharf.operators.retention import (
    DailyRetention,
    HistoryRetention,
    HourlyRetention,
    plan_history_cleanup,
)
from logwharf.sources.catalog import Catalog
from logwharf.sources.history import RunHistory
from logwharf.sources.merged_files import MERGED_FILES, list_day_files
from logwharf.sources.store import DayFolder, Store

_log = logging.getLogger(__name__)


def expire_daily(
    store: Store,
    now: datetime,
    retention: DailyRetention,
    catalog: Catalog,
    simulate: bool = False,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Remove daily folders past their topic's retention period. Returns ``expired`` and ``deleted`` per folder."""
    folders_df = _build_folder_table(store, daily=store.day_folders(store.layers.daily))
    plan_df = retention.judge(folders_df, catalog, local_day(now, zone))
    return _expire_folders(store, plan_df, "expired", simulate)


def expire_hourly(
    store: Store,
    now: datetime,
    retention: HourlyRetention,
    simulate: bool = False,
    zone: str = DEFAULT_ZONE,
    daily_store: Store | None = None,
) -> DataFrame:
    """Remove expired hourly folders of compacted days. Returns each folder's ``action`` and ``deleted`` flag.

    Daily folders are looked up in ``daily_store``, which defaults to ``store``. An expired day that was never
    compacted, or has a file that was not merged into its daily folder, is kept and reported with an ``error``.
    """
    daily_store = daily_store or store
    today = local_day(now, zone)
    hourly_folders = store.day_folders(store.layers.hourly)
    oldest_day = min((folder.day for folder in hourly_folders), default=today)
    daily_folders = daily_store.day_folders(
        daily_store.layers.daily, store.topics(), oldest_day
    )
    unmerged_folders = _find_uncompacted_folders(
        store,
        daily_store,
        [
            folder
            for folder in hourly_folders
            if folder.day in retention.due_days(today)
        ],
    )
    unmerged_df = create_local_df(
        store.spark,
        [(folder, True) for folder in unmerged_folders],
        "folder string, unmerged boolean",
    )
    plan_df = retention.judge(
        _build_folder_table(store, hourly=hourly_folders, daily=daily_folders).join(
            unmerged_df, "folder", "left"
        ),
        today,
    )
    reason_expr = (
        "IF(has_daily, 'has files that were not compacted', 'has no daily folder')"
    )
    report_df = with_columns(
        plan_df,
        error=f"IF(action = 'blocked', folder || ' is due but ' || {reason_expr}, NULL)",
    )
    for row in collect_bounded(report_df.filter("error IS NOT NULL"), "folders"):
        _log.error("%s", row.error)
    return _expire_folders(
        store, report_df.drop("unmerged"), "action = 'delete'", simulate
    )


def expire_history(
    history: RunHistory, retention: HistoryRetention, simulate: bool = False
) -> DataFrame:
    """Remove old runs until the history fits its quota. Returns ``removed`` (planned) and ``deleted`` per run."""
    files = history.folders.files
    root = history.folders.root
    quota = retention.limit(files.usage(root).name_quota if files.exists(root) else -1)
    plan_df = with_columns(
        plan_history_cleanup(history.runs(), [quota]),
        folder="status || '/' || run_name",
    )
    return _expire_folders(history.folders, plan_df, "removed", simulate)


def _build_folder_table(
    store: Store, **folders_by_layer: Sequence[DayFolder]
) -> DataFrame:
    rows = [
        (folder.topic, layer, folder.day, folder.path)
        for layer, folders in folders_by_layer.items()
        for folder in folders
    ]
    return create_local_df(
        store.spark, rows, "topic string, layer string, day date, folder string"
    )


def _find_uncompacted_folders(
    store: Store, daily_store: Store, days: Sequence[DayFolder]
) -> list[str]:
    """Return the hourly day folders containing a data file that is missing from their daily folder's merge manifest."""
    days_by_manifest = {
        f"{day._replace(layer=daily_store.layers.daily).path}/{MERGED_FILES}": day
        for day in days
    }
    if not (
        tracked_days := [
            days_by_manifest[folder]
            for folder in daily_store.existing(days_by_manifest)
        ]
    ):
        return []
    unmerged_df = aggregate(
        list_day_files(store, daily_store, tracked_days).filter("NOT merged"),
        ["day_folder"],
        files="count(*)",
    )
    return [row.day_folder for row in collect_bounded(unmerged_df, "folders")]


def _expire_folders(
    store: Store, plan_df: DataFrame, predicate: str, simulate: bool
) -> DataFrame:
    deleted = not simulate and store.drop(
        [row.folder for row in collect_bounded(plan_df.filter(predicate), "folders")]
    )
    return with_columns(plan_df, deleted=f"{predicate} AND {literal(deleted)}")
