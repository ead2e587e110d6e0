"""Audit event counts per source and time bucket, for reconciliation across pipeline tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, with_columns
from logwharf.functions.clock import MINUTE_MS, floor_to
from logwharf.functions.paths import hour_folder, leading_segments
from logwharf.functions.sql import literal
from logwharf.operators.day_folders import IS_DAILY, IS_HOURLY, with_day
from logwharf.sources.catalog import Catalog

AUDIT_BUCKET_MS = 10 * MINUTE_MS
AUDIT_KEY = ("topic", "server", "service", "bucket_ms")

# Name suffix of an ingested file: leader, partition, record count, next offset, hour, bucket and optional extension.
_FILE_NAME_PATTERN = r"\.(\d+)\.(\d+)\.(\d+)\.(\d+)\.\d+\.\d+(?:\.[a-z]+)?\z"


def with_audit_source(
    decoded: DataFrame, catalog: Catalog, ignore_all_sources: bool = False
) -> DataFrame:
    """Set ``server`` and ``service`` to the literals 'server' and 'service' for topics not audited by source."""
    ignore_source = (
        "TRUE" if ignore_all_sources else catalog.setting("ignore_source", "BOOLEAN")
    )
    return with_columns(
        decoded,
        **{
            name: f"IF({ignore_source}, '{name}', {name})"
            for name in ("server", "service")
        },
    )


def count_events(events: DataFrame, bucket_ms: int = AUDIT_BUCKET_MS) -> DataFrame:
    """Compute ``event_count`` and the first and last event times per topic, source and time bucket."""
    return aggregate(
        with_columns(events, bucket_ms=floor_to("event_ms", bucket_ms)),
        AUDIT_KEY,
        event_count="count(*)",
        first_event_ms="min(event_ms)",
        last_event_ms="max(event_ms)",
    )


def count_routed(outputs: DataFrame, bucket_ms: int = AUDIT_BUCKET_MS) -> DataFrame:
    """Count output rows and their source messages per topic and time bucket.

    Each message has exactly one non-copy output, so counting those avoids a distinct count over offsets.
    """
    table_counts = aggregate(
        outputs,
        ["topic", f"{floor_to('event_ms', bucket_ms)} AS bucket_ms", "table_name"],
        outputs="count(*)",
        finals="count_if(NOT is_copy)",
    )
    return aggregate(
        table_counts,
        ["topic", "bucket_ms"],
        writes="sum(outputs)",
        messages="sum(finals)",
        tables_written="int(count(*))",
        error_writes="sum(IF(table_name = 'Errors', outputs, 0))",
        bot_writes="sum(IF(table_name = 'Bots', outputs, 0))",
    )


def summarize_topics(entries: DataFrame) -> DataFrame:
    """Aggregate count file entries into one summary per run and topic."""
    once_per_entry = "FILTER (WHERE coalesce(tally_no, 0) = 0)"
    return aggregate(
        entries.selectExpr("*", "posexplode_outer(tallies) AS (tally_no, tally)"),
        ["run_name", "topic"],
        entries=f"count(*) {once_per_entry}",
        event_count="coalesce(sum(tally.event_count), 0)",
        error_count=f"sum(error_count) {once_per_entry}",
        start_ms="min(start_ms)",
        end_ms="max(end_ms)",
        first_event_ms="min(first_event_ms)",
        last_event_ms="max(last_event_ms)",
        sources="count(DISTINCT tally.server, tally.service)",
    )


def build_monitoring_events(entries: DataFrame, tier: str) -> DataFrame:
    """Build one event per run, topic, source and time bucket, using the topic's last reported granularity."""
    counts = entries.selectExpr("run_name", "topic", "inline(tallies)")
    events = aggregate(counts, ["run_name", *AUDIT_KEY], event_count="sum(event_count)")
    granularity_expr = "max_by(granularity_ms, struct(file_name, entry_no))"
    latest_granularity = aggregate(
        entries, ["run_name", "topic"], granularity_ms=granularity_expr
    )
    return with_columns(
        events.join(latest_granularity, ["run_name", "topic"]), tier=literal(tier)
    )


def reconcile(audit_counts: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Reconcile task-reported event counts with the ``records`` in stored data files, per hourly folder.

    The ``verdict`` is 'match', 'swept' (the hourly data is gone but its day was compacted), 'short' or 'excess'.
    """
    expected = audit_counts.selectExpr(
        f"{hour_folder('topic', 'bucket_ms')} AS folder", "event_count", "0L AS records"
    )
    hourly_files = stored_files.filter(IS_HOURLY)
    actual = hourly_files.selectExpr(
        f"{leading_segments('file_path', 6)} AS folder", "0L AS event_count", "records"
    )
    folders = aggregate(
        expected.union(actual),
        ["folder"],
        counted="sum(event_count)",
        stored="sum(records)",
    )
    compacted = aggregate(
        stored_files.filter(IS_DAILY), ["topic", "day"], daily_records="sum(records)"
    )
    folders_with_day = with_day(folders, "folder")
    verdict = """CASE WHEN stored = counted THEN 'match' WHEN stored = 0 AND daily_records > 0 THEN 'swept'
                      WHEN stored < counted THEN 'short' ELSE 'excess' END AS verdict"""
    return folders_with_day.join(compacted, ["topic", "day"], "left").selectExpr(
        "folder", "counted", "stored", verdict
    )


def check_file_names(stored_files: DataFrame) -> DataFrame:
    """Compare each hourly data file's ``records`` with the record count encoded in its name.

    The ``verdict`` is 'match', 'short', 'excess', or 'unnamed' if the name contains no count.
    """
    files = aggregate(
        stored_files.filter(IS_HOURLY), ["file_path"], records="sum(records)"
    )
    parsed_fields = {
        name: f"try_cast(regexp_extract(file_path, {literal(_FILE_NAME_PATTERN)}, {group}) AS BIGINT)"
        for group, name in enumerate(
            ("leader_id", "partition_id", "named_records", "next_offset"), start=1
        )
    }
    verdict = """CASE WHEN named_records IS NULL THEN 'unnamed' WHEN records = named_records THEN 'match'
                      WHEN records < named_records THEN 'short' ELSE 'excess' END AS verdict"""
    return with_columns(files, **parsed_fields).selectExpr(
        "file_path", *parsed_fields, "records", verdict
    )
