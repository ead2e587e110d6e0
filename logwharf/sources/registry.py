"""A table-backed schema registry holding every schema version of every topic."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logwharf.formats.avro_schema import (
    AvroType,
    InvalidSchema,
    parse_schema,
    get_max_depth,
)
from logwharf.frames import (
    aggregate,
    collect_bounded,
    create_local_df,
    create_lookup_table,
    with_columns,
)
from logwharf.sources.filesystem import file_system

REGISTRATION_COLUMNS = (
    "registered_seq bigint, topic string, schema_id string, schema_text string"
)

_log = logging.getLogger(__name__)


class SchemaNotFound(LookupError):
    """Raised when a topic has no schema, or none with the requested id."""


@dataclass(frozen=True)
class SchemaVersion:
    """A registered version of a topic's schema."""

    topic: str
    schema_id: str
    text: str

    @cached_property
    def schema(self) -> AvroType | None:
        """The parsed schema, or None if it is invalid, so that one bad entry does not block other topics."""
        return self._parsed()

    def schema_for(self, reader: SchemaVersion) -> AvroType | None:
        """Return the schema to decode this version for ``reader``. Recursive schemas expand to at least its depth."""
        is_recursive = self.schema and reader.schema and self.schema.is_recursive
        return (
            self._parsed(max(get_max_depth(self.text), get_max_depth(reader.text)))
            if is_recursive
            else self.schema
        )

    def _parsed(self, max_depth: int | None = None) -> AvroType | None:
        try:
            return parse_schema(self.text, max_depth)
        except InvalidSchema as error:
            _log.warning(
                "schema %s of topic %s is ignored: %s",
                self.schema_id,
                self.topic,
                error,
            )
            return None


class SchemaRegistry:
    """A snapshot of the registry at job start. Schemas determine the query plan, so they are held in memory."""

    def __init__(self, versions_oldest_first: Iterable[SchemaVersion] = ()):
        self._by_id: dict[tuple[str, str], SchemaVersion] = {}
        self._latest: dict[str, SchemaVersion] = {}
        for version in versions_oldest_first:
            self._by_id[version.topic, version.schema_id] = self._latest[
                version.topic
            ] = version

    @classmethod
    def load(cls, registrations: DataFrame) -> SchemaRegistry:
        """Load the registry from a DataFrame with the ``REGISTRATION_COLUMNS`` schema."""
        rows = sorted(
            collect_bounded(registrations, "schema versions"),
            key=lambda row: row.registered_seq,
        )
        return cls(
            SchemaVersion(row.topic, row.schema_id, row.schema_text) for row in rows
        )

    @property
    def topics(self) -> list[str]:
        return list(self._latest)

    def find(self, topic: str, schema_id: str | None = None) -> SchemaVersion | None:
        """Return the topic's version with ``schema_id`` (the latest if omitted), or None if not found."""
        return (
            self._latest.get(topic)
            if schema_id is None
            else self._by_id.get((topic, schema_id))
        )

    def by_id(self, topic: str, schema_id: str) -> SchemaVersion:
        """Return the topic's version with ``schema_id``. Lookups are scoped to the topic."""
        if version := self.find(topic, schema_id):
            return version
        raise SchemaNotFound(f"topic {topic!r} has no schema {schema_id!r}")

    def latest(self, topic: str) -> SchemaVersion:
        """Return the topic's most recently registered version."""
        if version := self.find(topic):
            return version
        raise SchemaNotFound(f"topic {topic!r} has no schema")

    def versions(self, topics: Iterable[str] | None = None) -> list[SchemaVersion]:
        """Return all versions of the given topics (all topics by default)."""
        selected_topics = set(self._latest if topics is None else topics)
        return [
            version
            for version in self._by_id.values()
            if version.topic in selected_topics
        ]

    def record_types(self, topics: Iterable[str]) -> list[StructType]:
        """Return the Spark types of all valid schema versions of the topics."""
        return [
            version.schema.spark_type
            for version in self.versions(topics)
            if version.schema
        ]

    def with_schema_number(
        self, records: DataFrame
    ) -> tuple[DataFrame, list[AvroType]]:
        """Return the records with ``schema_number`` looked up by ``topic`` and ``schema_id``, and the distinct schemas.

        ``schema_number`` is an index into the returned list, or null if no valid schema is registered.
        """
        schema_numbers: dict[AvroType, int] = {}
        rows = [
            (
                version.topic,
                version.schema_id,
                schema_numbers.setdefault(version.schema, len(schema_numbers)),
            )
            for version in self.versions()
            if version.schema
        ]
        lookup = create_lookup_table(
            records.sparkSession,
            rows,
            "topic string, schema_id string, schema_number int",
        )
        return records.join(lookup, ["topic", "schema_id"], "left"), list(
            schema_numbers
        )


@dataclass(frozen=True)
class RegistryTable:
    """A persistent registry in which a schema's id is the SHA-1 of its text.

    The table is append-only, so versions are never overwritten. Re-registering an existing schema text
    does not create a new version, but makes it the topic's latest.
    """

    spark: SparkSession
    path: str

    def register_all(self, schemas: DataFrame) -> None:
        """Append registrations with the columns ``registered_seq``, ``topic`` and ``schema_text``."""
        df = schemas.selectExpr(
            "registered_seq", "topic", "sha1(schema_text) AS schema_id", "schema_text"
        )
        df.write.mode("append").parquet(self.path)

    def register(self, topic: str, schema_text: str) -> str:
        """Register a schema with the next sequence number and return its id."""
        last_seq = (
            self.registrations()
            .selectExpr("coalesce(max(registered_seq), 0)")
            .first()[0]
        )
        columns = "registered_seq bigint, topic string, schema_text string"
        self.register_all(
            create_local_df(self.spark, [(last_seq + 1, topic, schema_text)], columns)
        )
        return self.snapshot().latest(topic).schema_id

    def registrations(self) -> DataFrame:
        """Read all registrations."""
        paths = (
            [self.path] if file_system(self.spark, self.path).exists(self.path) else []
        )
        return self.spark.read.schema(REGISTRATION_COLUMNS).parquet(*paths)

    def versions(self) -> DataFrame:
        """Return one row per topic and distinct schema text, with registration statistics and an ``is_latest`` flag."""
        versions = aggregate(
            self.registrations(),
            ["topic", "schema_id"],
            registrations="count(*)",
            first_seq="min(registered_seq)",
            last_seq="max(registered_seq)",
            schema_text="first(schema_text)",
        )
        return with_columns(
            versions, is_latest="last_seq = max(last_seq) OVER (PARTITION BY topic)"
        )

    def snapshot(self) -> SchemaRegistry:
        """Load an in-memory snapshot for lookups by id and by topic."""
        return SchemaRegistry.load(self.registrations())
