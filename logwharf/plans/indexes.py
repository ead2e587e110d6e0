"""Queries that maintain sidecar indexes and use them for file pruning."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logwharf.frames import (
    aggregate,
    broadcast_if_small,
    collect_distinct,
    union_all,
    with_columns,
)
from logwharf.functions.clock import DAY_MS, HOUR_MS, epoch_ms, floor_to
from logwharf.functions.messages import APPENDED_MS, PARTITION_KEY, PAYLOAD_BYTES
from logwharf.functions.paths import DAILY, leading_segments
from logwharf.functions.text import lower_hex
from logwharf.operators.day_folders import IS_DAILY, IS_HOURLY
from logwharf.operators.layers import get_current_records
from logwharf.plans.common import GUID_KEY, NOW, stored_records
from logwharf.session import run_concurrently, preserve_write_parallelism
from logwharf.sources.filesystem import file_system
from logwharf.sources.key_index import KeyIndex
from logwharf.sources.log_files import IndexedLog
from logwharf.sources.snapshot import restore_day_folders
from logwharf.sources.store import Store
from logwharf.sources.tables import Tables
from logwharf.sources.workspace import Workspace, materialize

_SLICES = 10


def log_offset_index(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the log into hourly segments in two batches, indexing after each, then read ten slices via the index.

    Returns one row per partition and slice with its offset range, overlapping segment counts and messages read.
    """
    workspace = Workspace.scratch(spark, "log")
    slice_key = [*PARTITION_KEY, "slice_no"]
    log = IndexedLog(spark, workspace.path("segments"), workspace.path("index"))
    messages = with_columns(
        Tables(spark, folder).log, segment=floor_to(APPENDED_MS, HOUR_MS)
    )
    is_old = f"segment < {epoch_ms(NOW) - DAY_MS}L"
    _append_segments(messages.filter(is_old), log.path)
    log.update()
    initial_passes = log.passes
    _append_segments(messages.filter(f"NOT {is_old}"), log.path)
    topics = collect_distinct(log.update(), "topic")
    offset_ranges = _slice_offset_ranges(log.bounds(topics))
    slices = broadcast_if_small(offset_ranges)

    def read_slice(slice_no: int) -> DataFrame:
        df = log.read(slices.filter(f"slice_no = {slice_no}"), topics)
        return df.selectExpr(
            *PARTITION_KEY, f"{slice_no} AS slice_no", f"{PAYLOAD_BYTES} AS size"
        )

    message_sizes = union_all(
        run_concurrently(
            spark, [partial(read_slice, slice_no) for slice_no in range(_SLICES)]
        )
    )
    message_stats = aggregate(
        message_sizes, slice_key, messages="count(*)", payload_bytes="sum(size)"
    )
    metrics = {
        "earliest": "min(earliest)",
        "latest": "max(latest)",
        "is_new": f"max(pass_no) > {initial_passes}",
    }
    segments = aggregate(
        log.spans(topics), [*PARTITION_KEY, "hour_ms"], **metrics
    ).join(slices, list(PARTITION_KEY))
    overlapping = segments.filter("earliest < end_offset AND latest > start_offset")
    segment_counts = aggregate(
        overlapping, slice_key, segments="count(*)", new_segments="count_if(is_new)"
    )
    return (
        offset_ranges.join(segment_counts, slice_key, "left")
        .join(message_stats, slice_key, "left")
        .fillna(0)
    )


def _append_segments(messages: DataFrame, path: str) -> None:
    spark = messages.sparkSession
    writer = messages.hint("rebalance", "segment").write.options(
        **file_system(spark, path).write_options
    )
    with preserve_write_parallelism(spark):
        writer.partitionBy("segment").mode("append").parquet(path)


def _slice_offset_ranges(bounds: DataFrame) -> DataFrame:
    with_width = with_columns(
        bounds, width=f"(latest - 1 - earliest) DIV {_SLICES} + 1"
    )
    starts = with_width.selectExpr(
        "*",
        "posexplode(sequence(earliest, latest - 1, width)) AS (slice_no, start_offset)",
    )
    end_offset = "start_offset + least(width, latest - start_offset) AS end_offset"
    return starts.selectExpr(*PARTITION_KEY, "slice_no", "start_offset", end_offset)


def daily_key_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index a copy of the daily folders by GUID, and look up the GUIDs of hourly records pending compaction.

    Returns one row per topic and pending GUID with the days that contain it and the number of candidate days
    left after index pruning.
    """
    records = stored_records(Tables(spark, folder))
    store = Store.scratch(spark)
    restore_day_folders(records.filter(IS_DAILY), store)
    hourly = get_current_records(records).filter(
        f"{IS_HOURLY} AND header.guid IS NOT NULL"
    )
    pending = materialize(
        aggregate(hourly, ["topic", "header.guid AS guid"], waiting="count(*)")
    )

    index = KeyIndex(store, GUID_KEY, "header struct<guid: binary>")
    lookup_keys = pending.selectExpr(
        "topic AS folder", "struct(struct(guid) AS header) AS record"
    )
    result = index.look_up(
        lookup_keys,
        [entry.path for entry in store.day_folders(DAILY)],
        leading_segments("folder", 1),
    )
    event_key = ["scope AS topic", "record_key.key_0 AS guid"]
    days_expr = "sort_array(collect_set(replace(right(folder, 10), '/', '-')))"
    matches = aggregate(result.held, event_key, held="count(*)", held_days=days_expr)
    candidates = aggregate(
        result.candidates, event_key, candidate_days="int(count(DISTINCT folder))"
    )
    report = (
        pending.join(matches, ["topic", "guid"], "left")
        .join(candidates, ["topic", "guid"], "left")
        .fillna(0)
    )
    return with_columns(
        report, guid=lower_hex("guid"), held_days="coalesce(held_days, array())"
    )
