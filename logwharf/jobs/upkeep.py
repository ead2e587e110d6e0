"""Daily maintenance: ingest, compaction, hourly retention and daily retention, in that order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from logwharf.functions.clock import local_day
from logwharf.jobs.compact import CompactionJob
from logwharf.jobs.expire import expire_daily, expire_hourly
from logwharf.jobs.ingest import IngestJob
from logwharf.operators.retention import DailyRetention, HourlyRetention


@dataclass(frozen=True)
class MaintenanceReport:
    """The ingest run name and the reports from the compaction and retention jobs."""

    run_name: str
    compaction: DataFrame
    hourly_retention: DataFrame
    daily_retention: DataFrame


def run_maintenance(
    ingest: IngestJob,
    compaction: CompactionJob,
    hourly: HourlyRetention,
    daily: DailyRetention,
    now: datetime,
) -> MaintenanceReport:
    """Run the four jobs in sequence against the ingest and compaction destinations.

    Order matters: a day must be compacted before its hourly folders can expire, and those must expire while the
    daily folder that proves they were compacted still exists.
    """
    store = ingest.destination
    daily_store = compaction.destination
    zone = ingest.settings.zone
    return MaintenanceReport(
        ingest.run(now),
        compaction.run(local_day(now, zone)),
        expire_hourly(store, now, hourly, zone=zone, daily_store=daily_store),
        expire_daily(daily_store, now, daily, ingest.catalog, zone=zone),
    )
