"""Exactly-once writes of streaming micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logwharf.frames import aggregate, collect_distinct
from logwharf.functions.sql import struct_of
from logwharf.session import session_setting
from logwharf.sources.staging import Staging
from logwharf.sources.store import Store
from logwharf.sources.workspace import Workspace

BatchWriter = Callable[[DataFrame, Staging, int], None]


class BatchLimitReached(Exception):
    """Raised to stop a query between micro-batches. On restart, the query resumes from the unprocessed batch."""


@dataclass(frozen=True)
class StoreSink:
    """Streaming sink that writes to ``store`` and checkpoints to ``state``, a directory on the same file system.

    With a trigger ``interval`` such as '5 minutes', the query runs until it is stopped. Without one, it
    processes the available data and terminates, which suits scheduled jobs.
    """

    store: Store
    state: str
    interval: str | None = None
    max_batches: int | None = None
    _delivered: list[int] = field(default_factory=list, init=False)
    _journals: dict[int, Workspace] = field(default_factory=dict, init=False)

    def run(
        self,
        start_query: Callable[[StoreSink], StreamingQuery],
        max_batches: int | None = None,
    ) -> None:
        """Start a query on this sink and block until it terminates or has written ``max_batches`` batches."""
        try:
            start_query(replace(self, max_batches=max_batches)).awaitTermination()
        except StreamingQueryException as error:
            if f"{BatchLimitReached.__name__}: " not in str(error):
                raise

    def start(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query. ``write_batch`` stages and seals each batch, and the sink publishes it."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(
            lambda df, batch_id: self.deliver(df, batch_id, write_batch)
        )
        return writer.trigger(**trigger).start(
            outputMode=output_mode, checkpointLocation=f"{self.state}/checkpoint"
        )

    def start_updates(
        self, agg_df: DataFrame, write_batch: BatchWriter, state_partitions: int = 4
    ) -> StreamingQuery:
        """Start a low-cardinality streaming aggregation in update mode, so each batch holds only changed rows.

        Every state partition writes a checkpoint in every batch, so a small state should use few partitions.
        """
        with session_setting(
            agg_df.sparkSession, "spark.sql.shuffle.partitions", state_partitions
        ):
            return self.start(agg_df, write_batch, "update")

    def deliver(
        self, batch_df: DataFrame, batch_id: int, write_batch: BatchWriter
    ) -> None:
        """Write a batch idempotently. A sealed batch replayed after a restart finishes publishing without a rewrite."""
        if self.max_batches is not None:
            self._delivered.append(batch_id)
            if len(self._delivered) > self.max_batches:
                raise BatchLimitReached(f"stopping as planned before batch {batch_id}")
        staging = Staging(self.store, self._journal_folder(batch_id))
        if staging.sealed:
            # Spark commits aggregation state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, staging, batch_id)
        staging.publish()

    def _journal_folder(self, batch_id: int) -> str:
        """Return a batch's staging directory, deleting those this sink created for earlier, now committed, batches."""
        for committed in [
            self._journals.pop(prev_id)
            for prev_id in list(self._journals)
            if prev_id < batch_id
        ]:
            committed.remove(committed.root)
        staging_dir = f"{self.state}/batches/{batch_id}"
        if not self.store.files.exists(staging_dir):
            self._journals[batch_id] = Workspace(
                self.store.spark, f"{self.state}/batches", str(batch_id), unique=False
            )
        return staging_dir


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, where each batch overwrites only the affected partitions.

    ``folder`` is a SQL expression over the key columns that assigns each row to a partition directory.
    """

    columns: str
    key: Sequence[str]
    folder: str

    def read(self, store: Store, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions."""
        return store.read(self.columns, partitions).selectExpr("record.*")

    def accumulating(self, **measures: str) -> BatchWriter:
        """Return a writer that merges each batch into the table using aggregates such as sums.

        The table is the only state, so keys never expire no matter how late their rows arrive, and
        executors hold no unbounded state.
        """
        return self._writer(
            lambda target_df, updates_df: aggregate(
                target_df.unionByName(updates_df), self.key, **measures
            )
        )

    def replacing(self, keep: str = "TRUE") -> BatchWriter:
        """Return an update-mode writer that upserts rows matching ``keep`` and deletes the keys of the other rows."""

        def merge(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            upserts_df = updates_df.filter(keep).selectExpr(*target_df.columns)
            return target_df.join(updates_df, list(self.key), "left_anti").unionByName(
                upserts_df
            )

        return self._writer(merge)

    def _writer(
        self, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> BatchWriter:
        def write_batch(updates_df: DataFrame, staging: Staging, batch_id: int) -> None:
            updates_df = updates_df.persist()
            try:
                affected_partitions = collect_distinct(updates_df, self.folder)
                merged_df = merge(
                    self.read(staging.store, affected_partitions), updates_df
                )
                staging.write(
                    merged_df.selectExpr(
                        f"{self.folder} AS folder",
                        f"{struct_of(merged_df.columns)} AS record",
                    )
                )
                staging.seal(replace=affected_partitions)
            finally:
                updates_df.unpersist()

        return write_batch
