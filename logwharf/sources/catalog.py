"""Per-topic configuration: payload format, limits, partitioning and retention."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, fields, replace
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame

from logwharf.frames import collect_bounded
from logwharf.functions.clock import DEFAULT_ZONE
from logwharf.functions.sql import case_when, literal, is_in
from logwharf.functions.time_text import get_pattern_error
from logwharf.sources.registry import SchemaRegistry

AD_TSV, JSON, AVRO, AVRO_JSON = PAYLOAD_FORMATS = (
    "ad_tsv",
    "json",
    "avro",
    "avro_json",
)

# Milliseconds per unit for the numeric time formats. Any other format is parsed with the pattern below.
UNIX_FORMATS = {"unix_seconds": 1000, "unix": 1000, "unix_milliseconds": 1}
# Web server access log timestamp, such as [04/Nov/2024:09:15:02 -0800].
ACCESS_LOG_PATTERN = "[dd/MMM/yyyy:HH:mm:ss Z]"


def _is_valid_timezone(name: str) -> bool:
    try:
        ZoneInfo(name)
    except (ZoneInfoNotFoundError, ValueError, OSError):
        return False
    return True


_SETTING_VALIDATORS: dict[str, Callable[[object], bool]] = {
    "max_rows": lambda max_rows: max_rows >= 0,
    "partition_minutes": lambda minutes: minutes > 0,
    "time_zone": _is_valid_timezone,
    "file_count": lambda file_count: file_count > 0,
}


@dataclass(frozen=True)
class Topic:
    """Settings for one topic. The defaults also apply to unconfigured topics.

    A ``time_pattern`` such as ``yyyy-MM-dd'T'HH:mm:ssXXX`` overrides the ``time_format`` of a JSON topic.
    """

    name: str = ""
    payload_format: str | None = None
    time_field: str = "timestamp"
    time_format: str | None = None
    max_rows: int | None = None
    move_to_latest: bool = False
    ignore_source: bool = False
    partition_minutes: int = 60
    time_zone: str = DEFAULT_ZONE
    retention_days: int | None = None
    file_count: int | None = None
    time_pattern: str | None = None

    @classmethod
    def from_row(cls, row: dict) -> Topic:
        """Build a topic from a settings row, using defaults for missing, null or invalid values."""
        provided = {
            field.name: row[field.name]
            for field in fields(cls)
            if row.get(field.name) is not None
        }
        valid = {
            name: value
            for name, value in provided.items()
            if name not in _SETTING_VALIDATORS or _SETTING_VALIDATORS[name](value)
        }
        return cls(**valid | {"name": row["topic"]})

    @property
    def time_reading(self) -> str:
        """The effective timestamp format of a JSON topic: one of the ``UNIX_FORMATS``, or a datetime pattern."""
        return self.time_pattern or (
            self.time_format if self.time_format in UNIX_FORMATS else ACCESS_LOG_PATTERN
        )

    @property
    def time_problem(self) -> str | None:
        """The validation error for the topic's time pattern, if any."""
        return (
            None
            if self.time_reading in UNIX_FORMATS
            else get_pattern_error(self.time_reading)
        )


class Catalog:
    """Topic settings and schemas, held in memory because they determine a job's query plan."""

    def __init__(
        self, topics: Iterable[Topic] = (), registry: SchemaRegistry | None = None
    ):
        self.topics = sorted(topics, key=lambda topic: topic.name)
        self.registry = registry or SchemaRegistry()

    @classmethod
    def load(
        cls, settings: DataFrame, registry: SchemaRegistry | None = None
    ) -> Catalog:
        """Load the catalog from a settings table with one row per topic."""
        return cls(
            (
                Topic.from_row(row.asDict())
                for row in collect_bounded(settings, "topics")
            ),
            registry,
        )

    def of_formats(self, *formats: str) -> Catalog:
        """Return a catalog filtered to the given payload formats."""
        return Catalog(
            (topic for topic in self.topics if topic.payload_format in formats),
            self.registry,
        )

    def of_topics(self, names: Iterable[str]) -> Catalog:
        """Return a catalog filtered to the given topic names."""
        selected_names = set(names)
        return Catalog(
            (topic for topic in self.topics if topic.name in selected_names),
            self.registry,
        )

    def with_time_patterns(self, patterns: Mapping[str, str]) -> Catalog:
        """Return a catalog with ``time_pattern`` overridden for the given topics."""
        topics = (
            replace(topic, time_pattern=patterns.get(topic.name, topic.time_pattern))
            for topic in self.topics
        )
        return Catalog(topics, self.registry)

    @property
    def names(self) -> list[str]:
        return [topic.name for topic in self.topics]

    @property
    def known_topics(self) -> list[str]:
        """The topics a built-in decoder can read: those with a supported format and any schema or pattern it needs."""
        pattern_errors = self.time_problems
        return [
            topic.name
            for topic in self.topics
            if self._is_known(topic) and topic.name not in pattern_errors
        ]

    @property
    def time_problems(self) -> dict[str, str]:
        """Validation errors for JSON topics with a malformed time pattern, keyed by topic name."""
        return {
            topic.name: error
            for topic in self.of_formats(JSON).topics
            if (error := topic.time_problem)
        }

    def _is_known(self, topic: Topic) -> bool:
        if topic.payload_format in (AVRO, AVRO_JSON):
            latest = self.registry.find(topic.name)
            return latest is not None and latest.schema is not None
        return topic.payload_format in PAYLOAD_FORMATS

    def per_topic(self, build_expr: Callable[[Topic], str]) -> str:
        """Return SQL that evaluates the expression built for each row's ``topic``.

        Topics with the same expression share one CASE branch, so time zones and patterns remain literals.
        """
        default = build_expr(Topic())
        topics_by_expr = defaultdict(list)
        for topic in self.topics:
            topics_by_expr[build_expr(topic)].append(topic.name)
        return case_when(
            (
                (is_in("topic", topics_by_expr[sql]), sql)
                for sql in topics_by_expr
                if sql != default
            ),
            default,
        )

    @property
    def latest_schema_id(self) -> str:
        """SQL for the latest schema ID of each row's ``topic``; null if it has no schema."""
        schema_ids = {
            topic: self.registry.latest(topic).schema_id
            for topic in self.registry.topics
        }
        return f"string({self.per_topic(lambda topic: literal(schema_ids.get(topic.name)))})"

    def setting(self, name: str, sql_type: str) -> str:
        """Return SQL that looks up a setting for each row's ``topic`` and casts it to ``sql_type``."""
        return f"CAST({self.per_topic(lambda topic: literal(getattr(topic, name)))} AS {sql_type})"
