"""Partitioners that assign each decoded record an output ``folder``, and local-time bucket counts."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.formats.ad_tsv import with_ad_columns
from logwharf.frames import aggregate, with_columns
from logwharf.functions.clock import (
    DEFAULT_ZONE,
    MINUTE_MS,
    floor_to,
    to_utc_ms,
    format_minute,
    to_local_ms,
)
from logwharf.functions.paths import HOURLY, hour_folder, local_hour_folder
from logwharf.operators.ad_tables import route_ads
from logwharf.sources.catalog import Catalog


def with_record_fields(rows: DataFrame, **fields: str) -> DataFrame:
    """Add or replace fields of the ``record`` struct."""
    record = F.expr("record")
    for name, sql in fields.items():
        record = record.withField(name, F.expr(sql))
    return rows.withColumn("record", record)


def by_hour(
    records: DataFrame,
    zone: str = DEFAULT_ZONE,
    time_ms: str = "event_ms",
    layer: str = HOURLY,
) -> DataFrame:
    """Partition records by topic and the local hour of ``time_ms``, which defaults to the event time."""
    return with_columns(records, folder=hour_folder("topic", time_ms, zone, layer))


def by_topic_settings(
    records: DataFrame, catalog: Catalog, layer: str = HOURLY
) -> DataFrame:
    """Partition records using each topic's partition interval and time zone; ``bucket_ms`` is the interval start."""
    # Only the time zone conversions branch by topic, which keeps the generated code small enough to compile.
    wall_ms = catalog.per_topic(lambda topic: to_local_ms("event_ms", topic.time_zone))
    start_ms = floor_to(
        "wall_ms", f"{catalog.setting('partition_minutes', 'BIGINT')} * {MINUTE_MS}"
    )
    floored = with_columns(with_columns(records, wall_ms=wall_ms), wall_ms=start_ms)
    bucketed = with_columns(
        floored,
        bucket_ms=catalog.per_topic(
            lambda topic: to_utc_ms("wall_ms", topic.time_zone)
        ),
    )
    localized = with_columns(
        bucketed,
        wall_ms=catalog.per_topic(
            lambda topic: to_local_ms("bucket_ms", topic.time_zone)
        ),
    )
    partitioned = with_columns(
        localized, folder=local_hour_folder("topic", "wall_ms", layer)
    )
    return with_record_fields(partitioned, _bucket_ms="bucket_ms")


def by_ad_table(
    records: DataFrame,
    zone: str = DEFAULT_ZONE,
    layer: str = HOURLY,
    bucket_files: bool = False,
) -> DataFrame:
    """Emit each ad server line once per destination table, with its output folder and user bucket.

    Files are sorted by bucket so that readers can use file statistics to skip other buckets. With ``bucket_files``,
    each bucket is written to its own subfolder instead, which produces up to 64 times as many files.
    """
    routed = route_ads(with_ad_columns(records, "record.record_text"))
    layout = {"file_bucket" if bucket_files else "file_order": "bucket"}
    partitioned = with_columns(
        routed, folder=hour_folder("table_name", "output_ms", zone, layer), **layout
    )
    return with_record_fields(partitioned, bucket="bucket")


def count_by_wall_clock(
    records: DataFrame, widths_minutes: Sequence[int], zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count records per topic and local-time bucket for each width, rolling up from a common base granularity."""
    base_bucket = floor_to(
        to_local_ms("event_ms", zone), gcd(*widths_minutes) * MINUTE_MS
    )
    base_counts = aggregate(
        records, ["topic", f"{base_bucket} AS wall_ms"], records="count(*)"
    )
    exploded = base_counts.selectExpr(
        "*", f"explode(array({', '.join(map(str, widths_minutes))})) AS width_minutes"
    )
    bucket_start = floor_to("wall_ms", f"width_minutes * {MINUTE_MS}L")
    counts = aggregate(
        exploded,
        ["topic", "width_minutes", f"{bucket_start} AS start_ms"],
        records="sum(records)",
    )
    return counts.selectExpr(
        "topic",
        "width_minutes",
        f"{format_minute('start_ms')} AS local_start",
        f"{to_utc_ms('start_ms', zone)} AS bucket_ms",
        "records",
    )
