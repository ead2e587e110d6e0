"""Core ingest pipeline: decode messages once, then write records, quarantined messages and run metadata."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logwharf.formats.ad_tsv import AdLogDecoder
from logwharf.formats.decoder import Decoder, decode_messages, record_column
from logwharf.formats.dispatch import build_record_decoders
from logwharf.formats.framed_avro import FramedAvroDecoder
from logwharf.formats.json_text import JsonDecoder
from logwharf.frames import union_all, with_columns
from logwharf.functions.messages import MESSAGE_ID_COLUMNS
from logwharf.functions.sql import identifier, literal, struct_of
from logwharf.metering import TaskMeter
from logwharf.operators.outcomes import COUNTERS, with_outcome
from logwharf.operators.partitioning import by_hour, with_record_fields
from logwharf.session import run_concurrently, session_setting, limit_arrow_batch_size
from logwharf.sources.catalog import Catalog
from logwharf.sources.file_formats import PARQUET
from logwharf.sources.staging import Staging

Step = Callable[[DataFrame], DataFrame]

_QUARANTINE_EXCLUDED_COLUMNS = (
    "outcome",
    "event_ms",
    "time_origin",
    "server",
    "service",
    "stopped",
    "read_by",
)


@dataclass(frozen=True)
class _CompositeDecoder:
    """Combines several decoders into one step, optionally collecting task metrics from its scans."""

    decoders: Sequence[Decoder]

    def __call__(
        self, messages: DataFrame, meter: TaskMeter | None = None
    ) -> DataFrame:
        return decode_messages(messages, self.decoders, meter)


@dataclass(frozen=True)
class Landing:
    """Decodes messages and stages the records in partition folders.

    Each step can be any DataFrame transformation. The store determines the file format.

    Attributes:
        decoder: adds ``event_ms``, a rejection ``reason`` (null for valid messages) and the decoded record, with
            one struct column per record type. Its other columns are quarantined along with rejected messages.
        partitioners: one step per record column. It receives that column as ``record`` and assigns each row a
            ``folder``, emitting several rows for a record that belongs in several folders.
        schemas: the registered Avro schema of each record column that has one.
        rejects: an optional filter applied to rejected rows before they are quarantined.
        caches: whether to cache decoded messages. Can be disabled if the decoder is cheap enough to run per output.
    """

    decoder: Step
    partitioners: Mapping[str, Step] = field(
        default_factory=lambda: {"record": by_hour}
    )
    schemas: Mapping[str, str] = field(default_factory=dict)
    rejects: Step | None = None
    caches: bool = True

    @classmethod
    def of_decoders(
        cls,
        decoders: Sequence[Decoder],
        partitioner_factory: Callable[[Decoder], Step] = lambda decoder: by_hour,
    ) -> Landing:
        """Build a pipeline from one decoder per record type."""
        partitioners = {
            record_column(index): partitioner_factory(decoder)
            for index, decoder in enumerate(decoders)
        }
        schemas = {
            column: decoder.schema_text
            for column, decoder in zip(partitioners, decoders)
            if decoder.schema_text
        }
        return cls(_CompositeDecoder(decoders), partitioners, schemas)

    @classmethod
    def standard(
        cls,
        catalog: Catalog,
        partitioner: Step = by_hour,
        ad_partitioner: Step | None = None,
        keep_versions: bool = False,
    ) -> Landing:
        """Build a pipeline for the known topics using the built-in decoders.

        Ad server topics use ``ad_partitioner`` if it is given. Framed Avro is written in its topic's latest schema,
        or in its writer schema if ``keep_versions`` is set.
        """

        def partition_records(decoder: Decoder, records: DataFrame) -> DataFrame:
            registry = (
                decoder.registry
                if isinstance(decoder, FramedAvroDecoder)
                else catalog.registry
            )
            decoder_catalog = Catalog(
                catalog.of_topics(decoder.topics).topics, registry
            )
            versioned = with_record_fields(
                records, _schema_id=decoder_catalog.latest_schema_id
            )
            if isinstance(decoder, JsonDecoder):
                versioned = with_record_fields(
                    versioned, _time_stated="time_origin <> 'append'"
                )
            return (
                ad_partitioner
                if ad_partitioner and isinstance(decoder, AdLogDecoder)
                else partitioner
            )(versioned)

        return cls.of_decoders(
            build_record_decoders(catalog, keep_versions),
            lambda decoder: partial(partition_records, decoder),
        )

    def outputs(self, classified: DataFrame, column: str) -> DataFrame:
        """Return the output rows for one record type, given decoded messages with an ``outcome`` column."""
        envelope = [
            identifier(name)
            for name in classified.columns
            if name not in self.partitioners
        ]
        records = classified.filter(f"outcome = 'landed' AND {column} IS NOT NULL")
        return self.partitioners[column](
            records.selectExpr(*envelope, f"{column} AS record")
        )

    def files_written(self, classified: DataFrame) -> DataFrame:
        """Return the message ID columns, ``folder`` and ``bucket`` of every row that would be written."""
        return union_all(
            outputs.selectExpr(
                *MESSAGE_ID_COLUMNS,
                "folder",
                "bucket" if "bucket" in outputs.columns else "0 AS bucket",
            )
            for outputs in (
                self.outputs(classified, column) for column in self.partitioners
            )
        )

    def stage(
        self,
        messages: DataFrame,
        staging: Staging,
        run_name: str,
        cutoff_ms: int | None = None,
        bookkeeping: Sequence[Callable[[DataFrame], object]] = (),
    ) -> None:
        """Decode messages and ``write`` them. With caching enabled, pass a very large log in slices."""
        if self.partitioners:
            with self.decoded(messages, cutoff_ms) as classified:
                self.write(classified, staging, run_name, bookkeeping)

    @contextmanager
    def decoded(
        self,
        messages: DataFrame,
        cutoff_ms: int | None = None,
        meter: TaskMeter | None = None,
    ) -> Iterator[DataFrame]:
        """Yield the decoded messages with their ``outcome``. Events before ``cutoff_ms`` are marked as too old.

        With caching enabled, they are persisted for the ``with`` block. Lineage is preserved, so losing an executor
        only recomputes its partitions. If a ``meter`` is given, the decode tasks report to it, and ``read_by``
        identifies the task that read each message.
        """
        no_record = " AND ".join(f"{column} IS NULL" for column in self.partitioners)
        reason = f"coalesce(reason, IF({no_record}, 'no_record', NULL))"
        decoded = with_columns(
            self._metered(messages, meter) if meter else self.decoder(messages),
            reason=reason,
        )
        if not self.caches:
            yield with_outcome(decoded, cutoff_ms)
            return
        spark = messages.sparkSession
        # Record structs make up most of the data, and columnar cache compression adds overhead without shrinking them.
        with session_setting(
            spark, "spark.sql.inMemoryColumnarStorage.compressed", False
        ), limit_arrow_batch_size(spark):
            decoded.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                decoded.count()
                yield with_outcome(decoded, cutoff_ms)
            finally:
                decoded.unpersist()

    def write(
        self,
        classified: DataFrame,
        staging: Staging,
        run_name: str,
        bookkeeping: Sequence[Callable[[DataFrame], object]] = (),
        observation: Observation | None = None,
    ) -> list:
        """Stage valid records in their partition folders and rejected messages in the quarantine.

        Each ``bookkeeping`` callback receives one row per message with its ``outcome``; their results are returned.
        ``observation`` collects the ``COUNTERS`` over all messages as part of the quarantine write.
        Nothing is visible until the caller seals and publishes the staging area.
        """
        classified = classified.selectExpr("*", f"{literal(run_name)} AS run_name")
        outcomes = classified.drop(*self.partitioners)
        writes = [
            partial(self._stage_records, classified, column, staging)
            for column in self.partitioners
        ]
        writes.append(partial(self._stage_rejects, outcomes, staging, observation))
        results = run_concurrently(
            classified.sparkSession,
            [*writes, *(partial(fn, outcomes) for fn in bookkeeping)],
        )
        return results[len(writes) :]

    def _metered(self, messages: DataFrame, meter: TaskMeter) -> DataFrame:
        # Without caching, every output reruns the decoder, so only the one that selects ``read_by`` should report.
        if self.caches and isinstance(self.decoder, _CompositeDecoder):
            return self.decoder(messages, meter)
        return self.decoder(messages).withColumn("read_by", meter.task_no("topic"))

    def _stage_rejects(
        self, outcomes: DataFrame, staging: Staging, observation: Observation | None
    ) -> None:
        if observation:
            outcomes = outcomes.observe(
                observation,
                *(F.expr(f"{sql} AS {name}") for name, sql in COUNTERS.items()),
            )
        rejected = outcomes.filter("reason IS NOT NULL").drop(
            *_QUARANTINE_EXCLUDED_COLUMNS
        )
        # Spark deduplicates metrics from retried tasks only in a job's final stage, so observed writes avoid a shuffle.
        file_format = PARQUET.for_few_folders() if observation else PARQUET
        staging.quarantine(
            self.rejects(rejected) if self.rejects else rejected, file_format
        )

    def _stage_records(
        self, classified: DataFrame, column: str, staging: Staging
    ) -> None:
        origin = struct_of(
            name
            for name in (*MESSAGE_ID_COLUMNS, "event_ms", "run_name")
            if name in classified.columns
        )
        rows = with_record_fields(self.outputs(classified, column), _origin=origin)
        staging.write(rows, schema_text=self.schemas.get(column))
