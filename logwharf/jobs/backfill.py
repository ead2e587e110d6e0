"""Re-ingest topics from their earliest offsets, replacing the records previously written from those messages."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logwharf.formats.avro_schema import merge_struct_types
from logwharf.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    create_lookup_table,
    with_columns,
)
from logwharf.functions.messages import PARTITION_KEY
from logwharf.jobs.ingest import IngestJob
from logwharf.sources.catalog import Catalog
from logwharf.sources.staging import Staging
from logwharf.sources.store import ORIGIN, QUARANTINE


@dataclass
class BackfillJob(IngestJob):
    """An ingest job that replays the selected topics, for example after fixing their timestamp field.

    It reads each topic in full, ignoring configured limits, and overwrites every hourly folder that contains a
    replayed message. Records whose messages have expired from the log cannot be replayed, so they are copied
    over. Other topics keep their folders and offsets. Daily folders are not modified: use a ``RetractionJob``
    to remove records that have moved to another day.
    """

    def __post_init__(self) -> None:
        self.settings = replace(
            self.settings,
            topic_limits=False,
            move_all_to_latest=False,
            max_age_hours=None,
            stop_at_corrupt=False,
            pull_hours=None,
            max_open_files=None,
            max_minutes=None,
        )

    def _start_from(self) -> DataFrame:
        return super()._start_from().filter("FALSE")

    def _seal(self, staging: Staging, plan_df: DataFrame, catalog: Catalog) -> None:
        topic_folders = {
            folder.partition("/")[0] for folder in staging.written_folders()
        } - {QUARANTINE}
        registry_schemas = catalog.registry.record_types(catalog.known_topics)
        schema = merge_struct_types(
            [*staging.record_types, *registry_schemas, StructType.fromDDL(ORIGIN)]
        )
        existing_df = self.destination.read(
            schema,
            [f"{name}/{self.destination.layers.hourly}" for name in topic_folders],
        )
        origins_df = existing_df.selectExpr("folder", "record", "record._origin.*")
        flagged_df = with_columns(
            origins_df.join(broadcast_if_small(plan_df), list(PARTITION_KEY), "left"),
            read_again="coalesce(msg_offset >= start_offset AND msg_offset < end_offset, FALSE)",
        )
        folders_df = aggregate(
            flagged_df,
            ["folder"],
            outdated="bool_or(read_again)",
            wholly="bool_and(read_again)",
        )
        stale_folders = collect_bounded(folders_df.filter("outdated"), "folders")
        if partially_stale := [
            (row.folder,) for row in stale_folders if not row.wholly
        ]:
            partially_stale_df = create_lookup_table(
                plan_df.sparkSession, partially_stale, "folder string"
            )
            staging.write(
                flagged_df.filter("NOT read_again").join(partially_stale_df, "folder")
            )
        staging.seal(replace=[row.folder for row in stale_folders])
