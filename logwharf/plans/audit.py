"""Queries for audit counts, reports on past runs, and approximations of expensive metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwharf.formats.dispatch import decode_envelopes, decode_valid_envelopes
from logwharf.frames import broadcast_if_small
from logwharf.functions.clock import epoch_ms
from logwharf.jobs.publish_audit import AuditPublisher, AuditSettings
from logwharf.operators import audit, estimates, forecasts, reports
from logwharf.operators.day_folders import IS_HOURLY
from logwharf.operators.layers import summarize_data_files
from logwharf.operators.offsets import plan_offsets
from logwharf.operators.outcomes import (
    compute_partition_counters,
    compute_topic_counters,
    with_outcome,
)
from logwharf.operators.partitioning import by_hour
from logwharf.operators.readiness import compute_hour_readiness
from logwharf.plans.common import (
    CUTOFF_MS,
    NOW,
    route_ad_messages,
    committed,
    plan_next_run,
    read_planned_messages,
    stored_records,
)
from logwharf.sources.catalog import Catalog
from logwharf.sources.count_files import (
    entries,
    parse_count_files,
    tallies,
    write_count_files,
)
from logwharf.sources.tables import Tables
from logwharf.sources.workspace import Workspace, materialize, write_table


def audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid messages per topic, server, service and 10-minute bucket. Also writes the result as count files."""
    tables = Tables(spark, folder)
    events = audit.with_audit_source(
        decode_valid_envelopes(tables.log, tables.catalog), tables.catalog
    )
    counts = materialize(audit.count_events(events))
    write_count_files(
        counts,
        Workspace.scratch(spark, "run").path("counts"),
        audit.AUDIT_BUCKET_MS,
        epoch_ms(NOW),
    )
    return counts


def routed_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows written and messages read per ad topic and 10-minute bucket, to tell fan-out from duplicates."""
    return audit.count_routed(route_ad_messages(Tables(spark, folder)))


def audit_counts_publish(
    spark: SparkSession, folder: str, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Publish the count files as monitoring events to an outbox table, and read the events back from it."""
    publisher = AuditPublisher(spark, Workspace.scratch(spark, "audit").root, settings)
    publisher.publish(Tables(spark, folder).read("count_files"))
    return publisher.events()


def audit_topic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the count files into one summary per run and topic."""
    return audit.summarize_topics(
        entries(parse_count_files(Tables(spark, folder).read("count_files")))
    )


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile task-reported counts with the stored records for each hour folder."""
    tables = Tables(spark, folder)
    reported_counts = tallies(parse_count_files(tables.read("count_files")))
    return audit.reconcile(
        reported_counts, summarize_data_files(tables.read("landed_records"))
    )


def file_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the origin and record count from each hourly file's name, and check the count against its contents."""
    return audit.check_file_names(
        summarize_data_files(Tables(spark, folder).read("landed_records"))
    )


def hour_readiness_report(
    spark: SparkSession, folder: str, required_percent: float = 99
) -> DataFrame:
    """Report each hour folder's completeness at the committed offsets. Also writes the list of ready folders."""
    tables = Tables(spark, folder)
    start_offsets = plan_offsets(
        tables.log_table.bounds(tables.catalog.known_topics),
        committed(tables),
        Catalog(),
    )
    messages = by_hour(decode_valid_envelopes(tables.log, tables.catalog))
    report = materialize(
        compute_hour_readiness(messages, start_offsets, epoch_ms(NOW), required_percent)
    )
    write_table(
        report.filter("ready").selectExpr("folder"),
        Workspace.scratch(spark, "readiness").path("ready_folders"),
    )
    return report


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the next run's counters per topic: messages read, bytes read and message outcomes."""
    tables = Tables(spark, folder)
    plan = broadcast_if_small(plan_next_run(tables))
    classified = with_outcome(
        decode_envelopes(read_planned_messages(tables, plan), tables.catalog), CUTOFF_MS
    )
    return compute_topic_counters(plan, compute_partition_counters(classified))


def run_timing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report task durations, wait times, skew and a per-phase breakdown for every past run."""
    tables = Tables(spark, folder)
    return reports.timing_report(
        tables.read("task_reports"), tables.read("ingest_runs")
    )


def error_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize errors from past runs by topic and error class."""
    return reports.error_report(Tables(spark, folder).read("error_records"))


def approx_daily_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct events in the hourly files and the savings from deduplication."""
    return estimates.estimate_distinct_events(
        stored_records(Tables(spark, folder)).filter(IS_HOURLY), "header.guid"
    )


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival delay percentiles per topic, to help choose the maximum event age."""
    tables = Tables(spark, folder)
    return estimates.estimate_arrival_delays(
        decode_valid_envelopes(tables.log, tables.catalog), (50, 90, 95, 99)
    )


def approx_hot_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that account for at least 1% of their topic and therefore cause partition skew."""
    return estimates.find_hot_keys(Tables(spark, folder).log)


def task_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each task's actual duration with the duration predicted from its message and byte counts."""
    tables = Tables(spark, folder)
    return forecasts.predict_task_times(
        tables.read("task_reports"), tables.read("ingest_runs")
    )


def volume_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each topic's volume in the last 72 audited hours with its baseline, and alert below 50%."""
    reported_counts = tallies(
        parse_count_files(Tables(spark, folder).read("count_files"))
    )
    return forecasts.detect_volume_drops(
        materialize(forecasts.compute_hourly_volumes(reported_counts))
    )
