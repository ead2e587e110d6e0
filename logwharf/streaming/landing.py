"""Stream messages into hourly partitions, and hourly records into deduplicated daily partitions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logwharf.jobs.ingest import IngestSettings
from logwharf.jobs.upsert import exclude_existing_keys
from logwharf.operators.dedup import RecordKey, deduplicate
from logwharf.sources.catalog import Catalog
from logwharf.sources.staging import Staging
from logwharf.streaming.sinks import StoreSink


def start_landing(
    messages: DataFrame,
    sink: StoreSink,
    load_catalog: Callable[[], Catalog],
    settings: IngestSettings = IngestSettings(),
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Ingest a message stream like the batch job, committing each micro-batch's records and quarantine together.

    The catalog is reloaded for every batch, so new topics and schemas need no restart. The pull limits in
    ``settings`` do not apply: the source controls the batch size, and corrupt messages never stop the query.
    """

    def write_batch(batch_df: DataFrame, staging: Staging, batch_id: int) -> None:
        catalog = settings.selected(batch_df.sparkSession, load_catalog())
        landing = settings.landing(catalog, sink.store.layers.hourly)
        landing.stage(
            batch_df, staging, f"batch-{batch_id}", settings.cutoff_ms(clock())
        )
        staging.seal()

    return sink.start(messages, write_batch)


def start_daily_upsert(
    rows: DataFrame, sink: StoreSink, key: RecordKey
) -> StreamingQuery:
    """Deduplicate a stream of ``folder`` and ``record`` rows by key within each folder, however late they arrive.

    The target folders serve as the state. Each batch looks up its keys in their index, opens only the matching files
    and appends the new records. No files are rewritten, and no watermark is needed to expire keys.
    """

    def write_batch(batch_df: DataFrame, staging: Staging, batch_id: int) -> None:
        deduplicated_df = deduplicate(batch_df, key).persist()
        try:
            staging.write(exclude_existing_keys(sink.store, deduplicated_df, key))
            staging.seal()
        finally:
            deduplicated_df.unpersist()

    return sink.start(rows, write_batch)
