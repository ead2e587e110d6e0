"""Merge per-task audit count files and publish them as monitoring events."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple
from urllib.parse import quote, unquote_to_bytes

from pyspark.sql import DataFrame, SparkSession

from logwharf.functions.sql import literal
from logwharf.operators.audit import build_monitoring_events
from logwharf.session import run_concurrently
from logwharf.sources.count_files import (
    entries,
    parse_count_files,
    get_unreadable_files,
)
from logwharf.sources.filesystem import file_system
from logwharf.sources.workspace import Workspace, materialize, write_table

MONITORING_TOPIC = "TrackingMonitoringEvent"
AUDIT_EVENT_SCHEMA = """run_name string, topic string, server string, service string, bucket_ms bigint,
    event_count bigint, granularity_ms bigint, tier string"""
_MANIFEST_SCHEMA = "file_name string, run_name string"
# The run name prefix used in folder names. Prefixes preserve the sort order of the full names.
_RUN_NAME_PREFIX = "substring(binary(run_name), 1, 24)"


class _RunPrefixRange(NamedTuple):
    """The minimum and maximum name prefix of a set of runs."""

    first: bytes
    last: bytes

    @property
    def label(self) -> str:
        return "+".join(["runs", *(quote(prefix, safe="") for prefix in self)])

    def may_be_in(self, folder_name: str) -> bool:
        """Return True if this range overlaps the one encoded in the folder name, or if the name has no range."""
        bounds = list(map(unquote_to_bytes, folder_name.split("+")[1:3]))
        return not bounds or bounds[0] <= self.last and self.first <= bounds[-1]


@dataclass(frozen=True)
class AuditSettings:
    """Settings for publishing audit counts.

    Attributes:
        tier: the name of this pipeline stage, used to reconcile its counts with those of other tiers.
        keep_count_files: archive the merged count files with the publication; otherwise no copy is kept.
        encoding: a SQL expression that serializes an event's columns into the binary message value.
    """

    tier: str = "store"
    keep_count_files: bool = False
    encoding: str = "binary(to_json(struct(*)))"


@dataclass(frozen=True)
class AuditPublisher:
    """Publishes count files idempotently, skipping those that have already been published.

    Each publication is a folder under ``root``, committed by a single rename. It lists the ``consumed`` and
    ``unreadable`` files, and may include an ``archive``. Messages (``topic``, ``key``, ``value``) are written exactly
    once to its ``outbox`` table. If ``send`` is set, it receives them instead, at least once: they are resent if the
    job fails before the rename. Folder names encode their first and last run, so publishing can prune the folders
    of unrelated runs.
    """

    spark: SparkSession
    root: str
    settings: AuditSettings = AuditSettings()
    send: Callable[[DataFrame], object] | None = None

    def publish(self, count_files: DataFrame) -> DataFrame:
        """Publish one message per run, topic, source and window in the new files, and return the unreadable files."""
        bounds = (
            f"coalesce({agg_func}({_RUN_NAME_PREFIX}), X'')"
            for agg_func in ("min", "max")
        )
        run_range = _RunPrefixRange(
            *map(bytes, count_files.selectExpr(*bounds).first())
        )
        consumed = self.read("consumed", _MANIFEST_SCHEMA, run_range.may_be_in)
        new_files = count_files.join(consumed, consumed.columns, "left_anti")
        parsed = materialize(parse_count_files(new_files))
        if parsed.isEmpty():
            return get_unreadable_files(parsed)
        events = build_monitoring_events(entries(parsed), self.settings.tier)
        encoded = events.selectExpr(
            "binary(topic) AS key", f"{self.settings.encoding} AS value"
        )
        messages = encoded.selectExpr(
            f"{literal(MONITORING_TOPIC)} AS topic", "key", "value"
        )

        tables = {
            "consumed": parsed.select(consumed.columns).distinct(),
            "unreadable": get_unreadable_files(parsed),
        }
        if self.settings.keep_count_files:
            tables["archive"] = new_files
        draft = Workspace(self.spark, self.root, "_draft")
        send = self.send or partial(write_table, path=draft.path("outbox"))
        writes = [
            partial(write_table, df, draft.path(name)) for name, df in tables.items()
        ]
        run_concurrently(self.spark, [partial(send, messages), *writes])
        parent, _, unique_suffix = draft.root.rpartition("/_draft-")
        file_system(self.spark, self.root).rename(
            draft.root, f"{parent}/{run_range.label}+{unique_suffix}"
        )
        return get_unreadable_files(parsed)

    def read(
        self,
        table: str,
        schema: str,
        folder_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read ``table`` with the given schema from all publications, optionally filtered by folder name."""
        fs = file_system(self.spark, self.root)
        names = filter(
            folder_filter,
            (name for name in fs.names(self.root) if not name.startswith("_")),
        )
        paths = [f"{self.root}/{name}/{table}" for name in names]
        return self.spark.read.schema(schema).parquet(
            *compress(paths, fs.for_each(fs.exists, paths))
        )

    def events(self) -> DataFrame:
        """Read and parse the events from all outbox tables. Assumes the default JSON encoding."""
        event_expr = f"from_json(string(value), {literal(AUDIT_EVENT_SCHEMA)})"
        return self.read("outbox", "value binary").selectExpr(
            f"inline(array({event_expr}))"
        )
