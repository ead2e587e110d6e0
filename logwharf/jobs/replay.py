"""Reprocess messages that previous runs failed to ingest."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from logwharf.formats.decoder import Decoder
from logwharf.frames import (
    aggregate,
    broadcast_if_small,
    collect_distinct,
    create_local_df,
    union_all,
    with_columns,
)
from logwharf.functions.messages import PARTITION_KEY, MESSAGE_ID_COLUMNS
from logwharf.jobs.landing import Landing, Step
from logwharf.sources.catalog import Catalog
from logwharf.sources.message_log import MessageLog
from logwharf.sources.staging import Staging, recover
from logwharf.sources.store import FILE_PATH, ORIGIN, QUARANTINE, Store
from logwharf.sources.workspace import materialize

_RUN_NAME = "replay"
_MESSAGE_ID_SCHEMA = "topic string, partition_id bigint, msg_offset bigint"


class _RejectAllDecoder(Decoder):
    """Rejects every message from topics that have no decoder, so those messages also stay quarantined."""

    def parse(self, messages: DataFrame) -> DataFrame:
        problem = "'the topic has no payload format or no schema'"
        return with_columns(
            messages, record="struct(body)", failure="'no_decoder'", problem=problem
        )


def replay_errors(
    errors: DataFrame,
    log: DataFrame,
    catalog: Catalog,
    destination: Store,
    pipeline_factory: Callable[[Catalog], Landing] = Landing.standard,
) -> DataFrame:
    """Re-read failed messages from the log, write those that now decode, and keep the rest quarantined.

    Returns one row per message with its ``reports`` count, ``last_run``, ``outcome`` (recovered, still_bad or gone)
    and, if recovered, ``event_ms``. Replay is idempotent: messages already in their target folder or the quarantine
    are not written again, and recovered messages are removed from the quarantine. It must not run concurrently with
    an ingest run. Committed offsets are left unchanged, as they are already past these messages.
    """
    recover(destination)
    # Materialize the error reports so Spark knows their size and can choose between a broadcast and a shuffle join.
    reported = materialize(
        aggregate(
            errors, MESSAGE_ID_COLUMNS, reports="count(*)", last_run="max(run_name)"
        )
    )
    messages = materialize(log.join(reported, list(MESSAGE_ID_COLUMNS), "left_semi"))

    topics = collect_distinct(messages, "topic")
    base_pipeline = pipeline_factory(catalog.of_topics(topics))
    steps = {
        column: partial(_exclude_landed_records, destination, step)
        for column, step in base_pipeline.partitioners.items()
    }
    pipelines = [replace(base_pipeline, partitioners=steps)]
    if unknown_topics := set(topics) - set(catalog.known_topics):
        pipelines.append(Landing.of_decoders([_RejectAllDecoder(unknown_topics)]))

    attempts = [
        create_local_df(log.sparkSession, [], f"{_MESSAGE_ID_SCHEMA}, event_ms bigint")
    ]
    quarantined = destination.quarantine(_MESSAGE_ID_SCHEMA)

    def exclude_quarantined(rejected: DataFrame) -> DataFrame:
        new_rejects = rejected.join(
            quarantined, list(MESSAGE_ID_COLUMNS), "left_anti"
        ).drop("run_name")
        return new_rejects.join(
            reported.selectExpr(*MESSAGE_ID_COLUMNS, "last_run AS run_name"),
            list(MESSAGE_ID_COLUMNS),
        )

    def record_attempts(outcomes: DataFrame) -> None:
        attempts.append(
            materialize(
                outcomes.selectExpr(
                    *MESSAGE_ID_COLUMNS,
                    "IF(outcome = 'landed', event_ms, NULL) AS event_ms",
                )
            )
        )

    with Staging.begin(destination).discarded_on_failure() as staging:
        for pipeline in pipelines:
            replace(pipeline, rejects=exclude_quarantined).stage(
                messages, staging, _RUN_NAME, bookkeeping=[record_attempts]
            )
        staging.seal(
            replace=_stage_quarantine_rewrite(
                staging, union_all(attempts).filter("event_ms IS NOT NULL")
            )
        )
    staging.publish()

    replay_outcomes = with_columns(
        union_all(attempts), outcome="IF(event_ms IS NULL, 'still_bad', 'recovered')"
    )
    return reported.join(replay_outcomes, list(MESSAGE_ID_COLUMNS), "left").fillna(
        {"outcome": "gone"}
    )


def filter_to_error_ranges(log: MessageLog, errors: DataFrame) -> DataFrame:
    """Read the messages the log still retains between each partition's first and last error offset, inclusive."""
    topics = collect_distinct(errors, "topic")
    error_bounds = aggregate(
        errors, PARTITION_KEY, first="min(msg_offset)", last="max(msg_offset)"
    )
    ranges = error_bounds.join(log.bounds(topics), list(PARTITION_KEY)).selectExpr(
        *PARTITION_KEY,
        "greatest(first, earliest) AS start_offset",
        "least(last + 1, latest) AS end_offset",
    )
    return log.read(
        broadcast_if_small(ranges.filter("start_offset < end_offset")), topics
    )


def _stage_quarantine_rewrite(staging: Staging, recovered: DataFrame) -> list[str]:
    """Stage a rewrite of only the affected quarantine files, dropping recovered messages, and return their paths."""
    store = staging.store
    join_keys = list(MESSAGE_ID_COLUMNS)
    entries = store.read_table(_MESSAGE_ID_SCHEMA, [QUARANTINE]).selectExpr(
        f"{FILE_PATH} AS file_path", "record.*"
    )
    if files := collect_distinct(
        entries.join(recovered, join_keys, "left_semi"), "file_path"
    ):
        staging.quarantine(
            store.quarantine(files=files).join(recovered, join_keys, "left_anti")
        )
    return files


def _exclude_landed_records(
    store: Store, partitioner: Step, records: DataFrame
) -> DataFrame:
    outputs = partitioner(records)
    existing = store.read(ORIGIN, collect_distinct(outputs, "folder")).selectExpr(
        "folder", "record._origin.*"
    )
    return outputs.join(existing, ["folder", *MESSAGE_ID_COLUMNS], "left_anti")
