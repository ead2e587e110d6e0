"""Plan compaction from a file listing: which days to compact and how many output files to write."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, with_columns
from logwharf.functions.sql import literal
from logwharf.operators.day_folders import DAY_KEY, IS_DAILY, IS_HOURLY
from logwharf.sources.catalog import Catalog


@dataclass(frozen=True)
class DayWindow:
    """An inclusive date range from ``first`` to ``last``, unbounded by default."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def ending(cls, today: date, days: int = 15, days_ago: int = 0) -> DayWindow:
        end_date = today - timedelta(days_ago)
        return cls(end_date - timedelta(days - 1), end_date)

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    @property
    def holds_day(self) -> str:
        """SQL predicate that checks whether ``day`` is within the window."""
        return f"(day BETWEEN {literal(self.first)} AND {literal(self.last)})"


@dataclass(frozen=True)
class FileSizing:
    """Output file count per folder: ``input_bytes // file_bytes + 1``, capped at ``max_files`` if set."""

    file_bytes: int = 1536 * 2**20
    max_files: int | None = 24

    def with_output_files(
        self, folders: DataFrame, catalog: Catalog | None = None
    ) -> DataFrame:
        """Add ``output_files`` based on ``input_bytes``, and ``overridden`` to flag per-topic file count overrides."""
        count_override = (catalog or Catalog()).setting("file_count", "INT")
        count_by_size = f"int(least(input_bytes DIV {self.file_bytes} + 1, {literal(self.max_files)}))"
        return with_columns(
            folders,
            output_files=f"coalesce({count_override}, {count_by_size})",
            overridden=f"{count_override} IS NOT NULL",
        )


def compute_day_states(files: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute hourly and daily file statistics and the compaction ``action`` for each day with hourly files.

    The action is 'create' if the day has no daily files, 'redo' if an hourly file ``is_new``, and 'skip' otherwise.
    If ``is_new`` is missing or null, a file counts as new when it is strictly newer than all of the day's daily files.
    """
    day_stats = aggregate(
        files,
        DAY_KEY,
        input_files="count(*)",
        input_bytes="sum(size_bytes)",
        newest_file="max_by(file_path, struct(modified_at, file_path))",
        source_files=f"count_if({IS_HOURLY})",
        source_modified_ms=f"unix_millis(max(modified_at) FILTER (WHERE {IS_HOURLY}))",
        daily_modified_ms=f"unix_millis(max(modified_at) FILTER (WHERE {IS_DAILY}))",
        has_new_files=(
            "bool_or(is_new)" if "is_new" in files.columns else "boolean(NULL)"
        ),
        **extra_aggs,
    )
    action = """CASE WHEN daily_modified_ms IS NULL THEN 'create'
                     WHEN coalesce(has_new_files, source_modified_ms > daily_modified_ms) THEN 'redo' ELSE 'skip' END"""
    return with_columns(day_stats.filter("source_files > 0"), action=action)
