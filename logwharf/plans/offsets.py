"""Queries for topic discovery, committed offsets and the offset ranges of the next ingest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwharf.frames import aggregate, broadcast_if_small
from logwharf.functions.messages import PARTITION_KEY, PAYLOAD_BYTES, MESSAGE_ID_COLUMNS
from logwharf.functions.sql import is_in
from logwharf.operators import offsets
from logwharf.operators.topics import discover_topics
from logwharf.plans.common import committed, plan_next_run, read_planned_messages
from logwharf.sources.tables import Tables
from logwharf.sources.workspace import Workspace, write_table

ALLOWED_TOPICS = (
    "ads[._].*",
    "page_view",
    r"web\.access",
    ".*_(query|update|edit|telemetry|events|tmp|log)",
)
DENIED_TOPICS = (".*_test", "profile.*")


def topic_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List the log's topics, showing whether each is ingested or why it is excluded."""
    tables = Tables(spark, folder)
    return discover_topics(tables.log, tables.catalog, ALLOWED_TOPICS, DENIED_TOPICS)


def partition_offset_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partition's offset range, leader and data volume."""
    return offsets.get_partition_bounds(Tables(spark, folder).log)


def resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partition's resume offset, consumed and pending message counts, and expired offset count."""
    tables = Tables(spark, folder)
    return offsets.summarize_resume_positions(tables.log, committed(tables))


def offset_plan(
    spark: SparkSession, folder: str, move_all_to_latest: bool = False
) -> DataFrame:
    """Write and return the next run's planned offset range for each partition."""
    tables = Tables(spark, folder)
    bounds = offsets.get_partition_bounds(
        tables.log.filter(is_in("topic", tables.catalog.known_topics))
    )
    plan = offsets.plan_offsets(
        bounds, committed(tables), tables.catalog, move_all_to_latest
    )
    return write_table(plan, Workspace.scratch(spark, "run").path("plan"))


def planned_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages in the planned ranges, with the reader's offset before and after each one."""
    tables = Tables(spark, folder)
    messages = tables.log_table.read(
        broadcast_if_small(plan_next_run(tables)), tables.catalog.known_topics
    )
    message_sizes = messages.selectExpr(
        *MESSAGE_ID_COLUMNS, "start_offset", f"{PAYLOAD_BYTES} AS payload_bytes"
    )
    return offsets.with_read_positions(message_sizes).selectExpr(
        *MESSAGE_ID_COLUMNS, "begin_offset", "next_offset", "payload_bytes"
    )


def offset_commit_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the offsets that the next run commits, alongside the previously committed offsets."""
    tables = Tables(spark, folder)
    plan = broadcast_if_small(plan_next_run(tables))
    progress = aggregate(
        read_planned_messages(tables, plan),
        PARTITION_KEY,
        next_offset="max(msg_offset) + 1",
    )
    merged = offsets.merge_offsets(committed(tables), plan, progress)
    return write_table(merged, Workspace.scratch(spark, "run").path("offsets"))


def topic_backlog_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank topics by the size of their ingest backlog."""
    tables = Tables(spark, folder)
    return offsets.rank_backlog(tables.log, committed(tables))
