"""Application settings, loaded from TOML files with command-line overrides."""

from __future__ import annotations

import tomllib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path

from logwharf.functions.paths import DAILY, HOURLY
from logwharf.jobs.compact import CompactionSettings
from logwharf.jobs.ingest import IngestSettings
from logwharf.jobs.publish_audit import AuditSettings
from logwharf.operators.retention import (
    DailyRetention,
    HistoryRetention,
    HourlyRetention,
)
from logwharf.operators.time_formats import TimeFormatPreflight
from logwharf.sources.avro_files import avro_format
from logwharf.sources.file_formats import JSON_LINES, PARQUET, StoreFormat, text_format
from logwharf.sources.sequence_files import SequenceFiles
from logwharf.streaming.audit_windows import AuditWindows
from logwharf.streaming.sources import BATCH_BYTES


class SettingsError(ValueError):
    """Raised when a setting is unknown, malformed or missing."""


@dataclass(frozen=True)
class Paths:
    """Input, output and state locations.

    Attributes:
        tables: the folder containing ``topic_settings``, ``schema_versions`` and, without a broker, ``log_messages``.
        store: the root of the ingested data.
        daily_store: the compaction output root, if different from ``store``.
        user_tables: the root of the named ad tables.
        state: the folder for offsets, run history, the log index and stream checkpoints; on the store's file system.
        hourly_layer, daily_layer: the folder names of the two layers under each topic.
    """

    tables: str | None = None
    store: str | None = None
    daily_store: str | None = None
    user_tables: str | None = None
    state: str | None = None
    hourly_layer: str = HOURLY
    daily_layer: str = DAILY

    def require(self, name: str) -> str:
        if path := getattr(self, name):
            return path
        raise SettingsError(f"paths.{name} is not set")


@dataclass(frozen=True)
class FileSettings:
    """File format and layout settings for the store.

    Attributes:
        format: parquet, avro, json, text or sequence. Only the first three can be compacted or backfilled.
        codec: deflate or snappy for avro, text and sequence files; the last two also accept none.
        delimiter: the record terminator for text files (default: line feed) and sequence files (default: empty).
        write_folders: keep each write's files in a subfolder, so that publishing never moves them individually.
        versioned: keep numbered versions of the store. This changes the layout, so set it while the store is empty.
    """

    format: str = "parquet"
    codec: str = "deflate"
    deflate_level: int = 6
    delimiter: str = ""
    write_folders: bool = False
    versioned: bool = False

    @property
    def file_format(self) -> StoreFormat:
        match self.format:
            case "parquet":
                return PARQUET
            case "json":
                return JSON_LINES
            case "avro":
                return avro_format(self.codec, self.deflate_level)
            case "text":
                return text_format(self.delimiter or "\n", self.codec)
            case "sequence":
                return SequenceFiles(self.delimiter, self.codec)
        raise SettingsError(f"files.format {self.format!r} is unknown")


@dataclass(frozen=True)
class BrokerSettings:
    """Settings for a Kafka cluster that replaces the ``log_messages`` table as the source and receives audit events."""

    servers: str | None = None
    client: Mapping[str, str] = field(default_factory=dict)
    max_messages_per_batch: int | None = None


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size for streaming the ``log_messages`` table."""

    batch_bytes: int = BATCH_BYTES


@dataclass(frozen=True)
class Settings:
    """Top-level settings, with one field per TOML section. ``spark`` holds the session configuration."""

    paths: Paths = field(default_factory=Paths)
    files: FileSettings = field(default_factory=FileSettings)
    broker: BrokerSettings = field(default_factory=BrokerSettings)
    ingest: IngestSettings = field(default_factory=IngestSettings)
    preflight: TimeFormatPreflight = field(default_factory=TimeFormatPreflight)
    stream: StreamSettings = field(default_factory=StreamSettings)
    compaction: CompactionSettings = field(default_factory=CompactionSettings)
    hourly_retention: HourlyRetention = field(default_factory=HourlyRetention)
    daily_retention: DailyRetention = field(default_factory=DailyRetention)
    history_retention: HistoryRetention = field(default_factory=HistoryRetention)
    audit: AuditSettings = field(default_factory=AuditSettings)
    audit_windows: AuditWindows = field(default_factory=AuditWindows)
    spark: dict[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, files: Iterable[str] = (), overrides: Iterable[str] = ()) -> Settings:
        """Load files in order, then apply overrides such as ``ingest.max_age_hours=72``. Later values take precedence.

        Override values are parsed as TOML, falling back to plain strings. Unknown names raise an error, so that a
        misspelt limit is not silently ignored.
        """
        sections = defaultdict(dict)
        for file in files:
            for section, values in tomllib.loads(
                Path(file).read_text(encoding="utf-8")
            ).items():
                if not isinstance(values, dict):
                    raise SettingsError(
                        f"{section} in {file} stands outside any section"
                    )
                sections[section].update(values)
        for override in overrides:
            name, separator, raw_value = override.partition("=")
            section, _, key = name.strip().partition(".")
            if not separator or not key:
                raise SettingsError(
                    f"{override!r} is not of the form section.name=value"
                )
            sections[section][key] = _parse_value(raw_value)

        section_types = {
            section.name: section.default_factory for section in fields(cls)
        }
        if unknown := sorted(sections.keys() - section_types.keys()):
            raise SettingsError(f"unknown sections: {', '.join(unknown)}")
        return cls(
            **{
                name: _build_section(name, section_types[name], values)
                for name, values in sections.items()
            }
        )


def _parse_value(raw_value: str) -> object:
    try:
        return tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return raw_value


def _build_section(section: str, section_type: type, values: dict) -> object:
    if section_type is dict:
        return values
    defaults = {setting.name: setting.default for setting in fields(section_type)}
    for name, value in values.items():
        if name not in defaults:
            raise SettingsError(f"{section}.{name} is unknown")
        if isinstance(defaults[name], bool) and not isinstance(value, bool):
            raise SettingsError(f"{section}.{name} must be true or false")
        if isinstance(defaults[name], tuple):
            values[name] = (value,) if isinstance(value, str) else tuple(value)
    return section_type(**values)
