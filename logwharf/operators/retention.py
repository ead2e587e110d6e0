"""Retention policies for daily folders, hourly folders and run history. Nothing is deleted here."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, with_columns
from logwharf.functions.paths import folder_depth, leading_segments, has_hidden_prefix
from logwharf.functions.sql import literal
from logwharf.operators.compaction import DayWindow
from logwharf.operators.day_folders import IS_DAILY, IS_HOURLY, with_day
from logwharf.operators.ordered import with_preceding_sum
from logwharf.sources.catalog import Catalog

DEFAULT_HISTORY_QUOTA = 50_000

_DATE_LEVELS = {3: "year", 4: "month", 5: "day"}


@dataclass(frozen=True)
class DailyRetention:
    """Retain daily folders for their topic's ``retention_days``, defaulting to ``days``; negative means forever."""

    days: int = -1

    def judge(self, folders: DataFrame, catalog: Catalog, today: date) -> DataFrame:
        """Return daily folders with ``retention_days`` and ``expired``; requires ``topic``, ``layer`` and ``day``."""
        retention = f"coalesce({catalog.setting('retention_days', 'INT')}, {self.days})"
        daily = with_columns(folders.filter(IS_DAILY), retention_days=retention)
        is_past_retention = f"datediff({literal(today)}, day) >= retention_days"
        return with_columns(
            daily,
            expired=f"day IS NOT NULL AND retention_days >= 0 AND {is_past_retention}",
        )


@dataclass(frozen=True)
class HourlyRetention:
    """Expire hourly folders older than ``keep_days`` if their day was compacted or ``force`` is set.

    Days older than ``lookback_days`` are not considered for deletion.
    """

    keep_days: int = 14
    lookback_days: int = 30
    force: bool = False

    def due_days(self, today: date) -> DayWindow:
        """Return the days that are past the retention period but within the lookback window."""
        oldest = today - timedelta(min(self.lookback_days, (today - date.min).days))
        return DayWindow(oldest, today - timedelta(self.keep_days + 1))

    def is_due(self, today: date) -> str:
        """Return a SQL predicate that checks whether ``day`` is in ``due_days``."""
        return self.due_days(today).holds_day

    def judge(self, folders: DataFrame, today: date) -> DataFrame:
        """Return the hourly layer's day folders with ``has_daily`` and an ``action``: keep, delete or blocked.

        A day flagged as having ``unmerged`` files is blocked, just like one without a daily folder.
        """
        is_compacted = (
            "has_daily AND unmerged IS NOT TRUE"
            if "unmerged" in folders.columns
            else "has_daily"
        )
        flagged = with_columns(
            folders, has_daily=f"bool_or({IS_DAILY}) OVER (PARTITION BY topic, day)"
        )
        action = f"""CASE WHEN NOT {self.is_due(today)} THEN 'keep'
                          WHEN {is_compacted} OR {literal(self.force)} THEN 'delete' ELSE 'blocked' END"""
        return with_columns(flagged.filter(IS_HOURLY), action=action)


@dataclass(frozen=True)
class HistoryRetention:
    """Limit run history to ``max_entries`` files and folders or, if unset, to a fraction of its folder's quota."""

    max_entries: int | None = None
    quota_share: float = 0.5

    def limit(self, name_quota: int) -> int:
        """Return the maximum number of entries allowed; a negative ``name_quota`` means the folder has no quota."""
        if self.max_entries is not None:
            return self.max_entries
        return (
            int(name_quota * self.quota_share)
            if name_quota > 0
            else DEFAULT_HISTORY_QUOTA
        )


def summarize_folder_contents(listing: DataFrame) -> DataFrame:
    """Compute ``files`` and ``total_bytes`` for each folder of a non-hidden topic, down to day level.

    Hidden files are included. ``day`` is null for folders that are not day folders.
    """
    depth = f"least({folder_depth('file_path')}, 5)"
    folders = aggregate(
        listing.filter(f"NOT {has_hidden_prefix('file_path')}"),
        [f"{leading_segments('file_path', depth)} AS folder", f"{depth} AS depth"],
        files="count(*)",
        total_bytes="sum(size_bytes)",
    )
    return with_day(folders, "folder || '/'")


def find_expired_folders(folders: DataFrame) -> DataFrame:
    """Return expired day folders, plus the month and year folders whose contents have all expired."""
    levels = ", ".join(
        f"struct({depth}, '{name}')" for depth, name in _DATE_LEVELS.items()
    )
    exploded = folders.selectExpr(
        "*", f"inline(array({levels})) AS (level, folder_level)"
    ).filter("level <= depth")
    subtrees = aggregate(
        exploded,
        [
            f"{leading_segments('folder', 'level')} AS folder",
            "folder_level",
            "retention_days",
        ],
        files="sum(files)",
        total_bytes="sum(total_bytes)",
        expired="bool_and(expired)",
    )
    return subtrees.filter("expired").drop("expired")


def plan_history_cleanup(
    runs: DataFrame, quotas: Sequence[int] = (DEFAULT_HISTORY_QUOTA,)
) -> DataFrame:
    """Flag the runs that must be ``removed`` to meet each ``quota`` of files and folders.

    Successful runs are removed first, oldest first, then failed runs, which are kept longer for debugging. The
    latest successful run is never removed because it holds the offsets that ingest resumes from.
    """
    run_sizes = runs.selectExpr(
        "run_name",
        "status",
        "file_count + dir_count AS entries",
        "status <> 'succeeded' AS failed",
        "left(run_name, 10) AS run_day",
        f"explode(array({', '.join(map(literal, quotas))})) AS quota",
    )
    totals = aggregate(
        run_sizes,
        ["quota"],
        total="sum(entries)",
        resumed="max(run_name) FILTER (WHERE NOT failed)",
    )
    flagged = with_columns(
        run_sizes.join(totals, "quota"), removable="run_name IS DISTINCT FROM resumed"
    )
    cumulative = with_preceding_sum(
        flagged,
        "freed",
        "IF(removable, entries, 0)",
        group=["quota"],
        block=["failed", "run_day"],
        order=["run_name"],
    )
    return cumulative.selectExpr(
        "quota",
        "run_name",
        "status",
        "entries",
        "removable AND total - freed > quota AS removed",
    )
