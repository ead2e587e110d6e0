"""A folder of Parquet tables: the message log, its settings, and snapshots of the store and of past runs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logwharf.sources.catalog import Catalog
from logwharf.sources.filesystem import file_system
from logwharf.sources.log_files import LogFiles
from logwharf.sources.message_log import MESSAGE_COLUMNS
from logwharf.sources.registry import REGISTRATION_COLUMNS, SchemaRegistry

# Union of the fields across all schema versions of the activity topics in the store snapshot.
ACTIVITY_FIELDS = """
    header struct<member_id: bigint, time: bigint, server: string, service: string, guid: binary>,
    page string, entity struct<kind: string, id: string>, tags array<string>, attrs map<string, string>,
    duration_ms bigint, locale string"""

TABLE_COLUMNS = {
    "log_messages": MESSAGE_COLUMNS,
    "topic_settings": """topic string, payload_format string, time_field string, time_format string,
        max_rows bigint, move_to_latest boolean, ignore_source boolean, partition_minutes int, time_zone string,
        retention_days int, file_count int, time_pattern string""",
    "schema_versions": REGISTRATION_COLUMNS,
    "ingest_runs": "run_name string, status string, submitted_at timestamp, file_count bigint, dir_count bigint",
    "committed_offsets": """run_name string, file_name string, topic string, partition_id bigint, leader_id bigint,
        next_offset bigint""",
    "error_records": "run_name string, topic string, partition_id bigint, msg_offset bigint, error_text string",
    "task_reports": """task_id bigint, run_name string, started_at timestamp, finished_at timestamp,
        events_read bigint, bytes_read bigint, request_ms bigint, decode_ms bigint, output_ms bigint""",
    "count_files": "file_name string, run_name string, content string",
    "store_files": "file_path string, size_bytes bigint, modified_at timestamp",
    "landed_records": f"file_path string, file_modified_at timestamp, schema_id string, {ACTIVITY_FIELDS}",
    "spool_lines": "file_name string, line_no bigint, line_text string",
    "evolving_messages": MESSAGE_COLUMNS,
    "evolving_schemas": REGISTRATION_COLUMNS,
}


class Tables:
    """Lazily loaded tables stored at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return file_system(self.spark, self.folder).exists(self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with the given schema, falling back to ``TABLE_COLUMNS`` and then to schema inference."""
        read_schema = schema or TABLE_COLUMNS.get(name)
        reader = self.spark.read.schema(read_schema) if read_schema else self.spark.read
        return reader.parquet(self.path(name))

    def size_bytes(self, name: str) -> int:
        """Return a table's size on disk in bytes."""
        return file_system(self.spark, self.folder).usage(self.path(name)).size_bytes

    @cached_property
    def log(self) -> DataFrame:
        return self.read("log_messages")

    @cached_property
    def log_table(self) -> LogFiles:
        """The message log, for reading by offset range."""
        return LogFiles(self.spark, self.path("log_messages"))

    @cached_property
    def registry(self) -> SchemaRegistry:
        return SchemaRegistry.load(self.read("schema_versions"))

    @cached_property
    def settings(self) -> Catalog:
        """Topic settings without the schema registry, which only the Avro formats need."""
        return Catalog.load(self.read("topic_settings"))

    @cached_property
    def catalog(self) -> Catalog:
        """Topic settings with the schema registry."""
        return Catalog(self.settings.topics, self.registry)
