"""Shared query helpers: the snapshot timestamp, the maximum event age, and common views of the snapshot's tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from logwharf.formats.dispatch import build_ad_decoder
from logwharf.frames import aggregate, broadcast_if_small
from logwharf.functions.clock import epoch_ms, local_day
from logwharf.functions.paths import DAILY, leading_segments
from logwharf.operators.ad_tables import route_ads
from logwharf.operators.day_folders import filter_data_files, filter_day_folders
from logwharf.operators.dedup import RecordKey
from logwharf.operators.offsets import get_last_committed_offsets, plan_offsets
from logwharf.operators.pull_limits import find_corruption_stops, truncate_ranges
from logwharf.sources.store import ORIGIN, Store
from logwharf.sources.tables import Tables

NOW = datetime(2024, 11, 5, 20, tzinfo=UTC)
TODAY = local_day(NOW)
MAX_AGE_HOURS = 72
CUTOFF_MS = epoch_ms(NOW - timedelta(hours=MAX_AGE_HOURS))
GLOBAL_RETENTION_DAYS = 90

GUID_KEY = RecordKey(("header.guid",), keep_keyless=True)
DAILY_FOLDER = f"concat(topic, '/{DAILY}/', right(day_folder, 10))"


def stored_records(tables: Tables) -> DataFrame:
    """Return the rows of the store's data files, with their topic, layer and day."""
    return filter_data_files(tables.read("landed_records"))


def committed(tables: Tables) -> DataFrame:
    """Return the committed offset to resume from for each partition."""
    return get_last_committed_offsets(
        tables.read("ingest_runs"), tables.read("committed_offsets")
    )


def plan_next_run(tables: Tables) -> DataFrame:
    """Plan the next run's offset ranges for all known topics, to be read through ``tables.log_table``."""
    bounds = tables.log_table.bounds(tables.catalog.known_topics)
    return plan_offsets(bounds, committed(tables), tables.catalog)


def read_planned_messages(tables: Tables, plan: DataFrame) -> DataFrame:
    """Read each planned offset range, up to and including its first corrupt message."""
    log = tables.log_table
    topics = tables.catalog.known_topics
    return log.read(
        broadcast_if_small(
            truncate_ranges(plan, find_corruption_stops(log.read(plan, topics)))
        ),
        topics,
    )


def route_ad_messages(tables: Tables) -> DataFrame:
    """Return each valid ad server message once per destination table."""
    return route_ads(build_ad_decoder(tables.settings).good(tables.log))


def landed(store: Store, *fields: str) -> DataFrame:
    """Read a store's records with their ``folder``, origin columns and the declared fields."""
    return store.read(", ".join([ORIGIN, *fields])).selectExpr(
        "folder", "record._origin.*", "record.*"
    )


def aggregate_day_folders(
    store: Store, fields: str, folders: list[str] | None = None, **measures: str
) -> DataFrame:
    """Aggregate the declared record fields per day folder, and add the folder's topic, layer and day."""
    records = store.read(fields, folders).selectExpr(
        f"{leading_segments('folder', 5)} AS day_folder", "record.*"
    )
    return filter_day_folders(
        aggregate(records, ["day_folder"], **measures), store.layers
    )
