"""Delete records from the daily folders after a backfill has moved them to a different day.

Compaction processes one day at a time. It replaces a record that was re-ingested into the same day, but cannot detect
that one moved to another day, especially after the day's hourly files have expired. That would leave a duplicate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from logwharf.formats.avro_schema import merge_struct_types
from logwharf.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    with_columns,
)
from logwharf.functions.messages import MESSAGE_ID_COLUMNS
from logwharf.functions.paths import leading_segments, segment
from logwharf.functions.sql import literal
from logwharf.session import run_concurrently
from logwharf.sources.merged_files import keep_merged
from logwharf.sources.registry import SchemaRegistry
from logwharf.sources.staging import Staging, changing, recover
from logwharf.sources.store import ORIGIN, SCHEMA_ID, Store

_DAY_FOLDER = leading_segments("folder", 5)
# A message may be routed to several tables, and can fall on a different day in each.
_RECORD_KEY = ["table_name", *MESSAGE_ID_COLUMNS]


@dataclass(frozen=True)
class RetractionJob:
    """Maintenance job to run between a backfill and the next compaction. ``destination`` holds the daily folders.

    A record is deleted only if an earlier run wrote it and the store holds a backfilled record for the same message in
    a different day of the same table. Records without an origin are therefore retained, as are those whose messages
    are no longer in the log, and the job is idempotent. Only origin metadata is shuffled to find the stale records.
    """

    source: Store
    destination: Store
    registry: SchemaRegistry = field(default_factory=SchemaRegistry)

    def run(self, backfill_run: str, tables: Sequence[str] | None = None) -> DataFrame:
        """Rewrite the daily folders that contain stale records, for the given tables (all by default).

        Returns the ``retracted`` count per ``folder``. Each folder's schema, modification time and merged-file
        metadata are preserved. Folders that end up empty are deleted.
        """
        if not (
            self.source.format.keeps_fields and self.destination.format.keeps_fields
        ):
            raise ValueError(
                "retracting needs a file format that keeps each record's origin"
            )
        recover(self.destination)
        moved_df = broadcast_if_small(self.moved(backfill_run, tables))
        report = collect_bounded(
            aggregate(moved_df, ["folder"], retracted="count(*)"), "folders"
        )
        if report:
            self._rewrite([row.folder for row in report], moved_df)
        return create_local_df(
            self.source.spark, sorted(report), "folder string, retracted bigint"
        )

    def moved(
        self, backfill_run: str, tables: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the daily ``folder``, message ID columns and ``run_name`` of each record ``run`` would delete."""
        tables = self.destination.topics() if tables is None else tables
        run_sql = literal(backfill_run)
        daily_df = _read_origins(
            self.destination, self.destination.layers.daily, tables
        )
        backfill_df = (
            _read_origins(self.source, self.source.layers.hourly, tables)
            .union(daily_df)
            .filter(f"run_name = {run_sql}")
        )
        # Runs are named by start time. Streaming micro-batches are not, but they never re-ingest a message.
        earlier_df = daily_df.filter(
            f"run_name < {run_sql} OR run_name NOT RLIKE '^[0-9]'"
        )
        joined_df = earlier_df.join(
            aggregate(backfill_df, _RECORD_KEY, new_days="collect_set(day)"),
            _RECORD_KEY,
        )
        return joined_df.filter("NOT array_contains(new_days, day)").select(
            "folder", *MESSAGE_ID_COLUMNS, "run_name"
        )

    def _rewrite(self, folders: Sequence[str], moved_df: DataFrame) -> None:
        store = self.destination
        stats_df = aggregate(
            store.listing(folders).filter(
                f"endswith(file_path, {literal(store.format.ending)})"
            ),
            [f"{leading_segments('file_path', 5)} AS folder"],
            files="count(*)",
            modified_ms="unix_millis(max(modified_at))",
        )
        days = collect_bounded(stats_df, "folders")
        schema_texts = self._schema_texts(folders)
        days_by_schema = defaultdict(list)
        record_types = run_concurrently(
            store.spark, [partial(self._record_type, day.folder) for day in days]
        )
        for day, record_type in zip(days, record_types):
            days_by_schema[record_type, schema_texts.get(day.folder)].append(day)
        with changing(
            store, folders, {day.folder: day.modified_ms for day in days}
        ) as staging:
            writes = [
                partial(self._write, staging, moved_df, group, *schema)
                for schema, group in days_by_schema.items()
            ]
            run_concurrently(
                store.spark, [*writes, partial(keep_merged, staging, folders)]
            )

    def _record_type(self, folder: str) -> StructType:
        store = self.destination
        files = (
            row.file_path for row in collect_bounded(store.listing([folder]), "files")
        )
        return merge_struct_types(
            store.record_types(
                [path for path in files if path.endswith(store.format.ending)]
            )
        )

    def _schema_texts(self, folders: Sequence[str]) -> dict[str, str]:
        """Return the registered schema text for each folder whose records all share one schema."""
        if not self.registry.topics:
            return {}
        stored_df = self.destination.read(f"{ORIGIN}, {SCHEMA_ID}", folders)
        schema_ids_df = stored_df.selectExpr(
            _DAY_FOLDER, "record._origin.topic", "record._schema_id"
        ).distinct()
        texts_by_folder = defaultdict(set)
        for folder, topic, schema_id in collect_bounded(
            schema_ids_df, "schemas of folders"
        ):
            version = schema_id and self.registry.find(topic, schema_id)
            texts_by_folder[folder].add(version and version.text)
        return {
            folder: texts.pop()
            for folder, texts in texts_by_folder.items()
            if len(texts) == 1 and all(texts)
        }

    def _write(
        self,
        staging: Staging,
        moved_df: DataFrame,
        days: Sequence[Row],
        record_type: StructType,
        schema_text: str | None,
    ) -> None:
        file_counts = {day.folder: day.files for day in days}
        stored_df = with_columns(
            self.destination.read(record_type, list(file_counts)), folder=_DAY_FOLDER
        )
        df = stored_df.selectExpr(
            "folder",
            "record",
            "record._origin.*",
            "hash(file_name, record._origin) AS spread",
        )
        staging.write(
            df.join(moved_df, moved_df.columns, "left_anti"), file_counts, schema_text
        )


def _read_origins(store: Store, layer: str, tables: Sequence[str]) -> DataFrame:
    path_exprs = (
        f"{_DAY_FOLDER} AS folder",
        f"{segment('folder', 1)} AS table_name",
        f"right({_DAY_FOLDER}, 10) AS day",
    )
    return store.read(ORIGIN, [f"{table}/{layer}" for table in tables]).selectExpr(
        *path_exprs, "record._origin.*"
    )
