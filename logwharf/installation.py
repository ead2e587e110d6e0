"""Application context that builds stores and jobs from settings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logwharf.functions.paths import Layers
from logwharf.jobs.compact import CompactionJob
from logwharf.jobs.ingest import IngestJob
from logwharf.jobs.publish_audit import AuditPublisher
from logwharf.settings import Settings, SettingsError
from logwharf.sources.broker import Broker
from logwharf.sources.catalog import Catalog
from logwharf.sources.history import RunHistory
from logwharf.sources.log_files import IndexedLog
from logwharf.sources.message_log import MessageLog
from logwharf.sources.store import Store
from logwharf.sources.tables import TABLE_COLUMNS, Tables
from logwharf.sources.versioned_store import VersionedStore, is_versioned
from logwharf.streaming.sources import read_table_stream


@dataclass(frozen=True)
class AppContext:
    """Builds components lazily, so a job requires only the settings it uses."""

    spark: SparkSession
    settings: Settings

    @property
    def tables(self) -> Tables:
        return Tables(self.spark, self.settings.paths.require("tables"))

    @cached_property
    def store(self) -> Store:
        return self._store_at(self.settings.paths.require("store"))

    @cached_property
    def daily_store(self) -> Store:
        root = self.settings.paths.daily_store
        return self._store_at(root) if root else self.store

    def _store_at(self, root: str) -> Store:
        layers = Layers(
            self.settings.paths.hourly_layer, self.settings.paths.daily_layer
        )
        config = self.settings.files
        if is_versioned(Store(self.spark, root)) not in (None, config.versioned):
            raise SettingsError(
                f"files.versioned does not fit the layout that {root} already has"
            )
        store_cls = VersionedStore if config.versioned else Store
        return store_cls(
            self.spark,
            root,
            config.file_format,
            layers=layers,
            write_folders=config.write_folders,
        )

    @cached_property
    def history(self) -> RunHistory:
        return RunHistory(self.spark, self.state("runs"))

    @property
    def broker(self) -> Broker | None:
        config = self.settings.broker
        return (
            Broker(self.spark, config.servers, config.client)
            if config.servers
            else None
        )

    @property
    def log(self) -> MessageLog:
        """The broker if configured, otherwise the ``log_messages`` table with its offset index in the state folder."""
        return self.broker or IndexedLog(
            self.spark, self.tables.path("log_messages"), self.state("log_index")
        )

    @property
    def publisher(self) -> AuditPublisher:
        """The audit publisher. Writes to the broker if configured, otherwise to outbox tables in the state folder."""
        return AuditPublisher(
            self.spark,
            self.state("audit"),
            self.settings.audit,
            self.broker and self.broker.send,
        )

    def state(self, name: str) -> str:
        """Return the path of a job's state folder."""
        return f"{self.settings.paths.require('state')}/{name}"

    def load_catalog(self) -> Catalog:
        """Load the current topic settings, including schemas if a schema registry exists."""
        if not self.settings.paths.tables:
            return Catalog()
        tables = self.tables
        return tables.catalog if tables.exists("schema_versions") else tables.settings

    def ingest_job(self, job_cls: type[IngestJob] = IngestJob) -> IngestJob:
        dependencies = self.log, self.load_catalog(), self.store, self.history
        return job_cls(*dependencies, self.settings.ingest, publisher=self.publisher)

    def compaction_job(self) -> CompactionJob:
        return CompactionJob(
            self.store, self.daily_store, self.settings.compaction, self.load_catalog()
        )

    def message_stream(self) -> DataFrame:
        """Stream from the broker's topics if configured, otherwise from new files in the ``log_messages`` table."""
        if self.broker:
            return self.broker.stream(
                self.settings.ingest.allow, self.settings.broker.max_messages_per_batch
            )
        folder = self.tables.path("log_messages")
        schema = TABLE_COLUMNS["log_messages"]
        return read_table_stream(
            self.spark, folder, schema, self.settings.stream.batch_bytes
        )
