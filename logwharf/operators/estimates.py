"""Single-pass approximate aggregations using mergeable sketches whose size is independent of the data volume."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from logwharf.frames import aggregate
from logwharf.functions.messages import APPENDED_MS
from logwharf.functions.text import lower_hex
from logwharf.operators.day_folders import DAY_KEY


def estimate_distinct_events(
    stored_df: DataFrame, key: str, log2_registers: int = 14
) -> DataFrame:
    """Compute an exact ``records`` count and a key's ``distinct_estimate`` per topic and ``period`` (a day or 'all').

    The daily HyperLogLog sketches are merged for 'all'. The standard error is under 1% at the default precision.
    """
    keyed_df = stored_df.filter(f"{key} IS NOT NULL")
    daily_df = aggregate(
        keyed_df,
        DAY_KEY,
        day_records="count(*)",
        sketch=f"hll_sketch_agg({key}, {log2_registers})",
    )
    return aggregate(
        daily_df.selectExpr("*", "explode(array(string(day), 'all')) AS period"),
        ["topic", "period"],
        records="sum(day_records)",
        distinct_estimate="greatest(1, least(hll_sketch_estimate(hll_union_agg(sketch)), sum(day_records)))",
    )


def estimate_arrival_delays(
    valid_df: DataFrame, percentiles: Sequence[int], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of the delay between event time and log append time for each topic."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    topics_df = aggregate(
        valid_df.filter("time_origin <> 'append'"),
        ["topic"],
        messages="count(*)",
        delays=f"percentile_approx({APPENDED_MS} - event_ms, array({fractions}), {ceil(1 / rank_error)})",
    )
    explode_sql = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), delays)) AS (percentile, delay_ms)"
    return topics_df.selectExpr("topic", "messages", explode_sql).selectExpr(
        "topic", "percentile", "messages", "delay_ms"
    )


def find_hot_keys(log_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all keys with at least ``min_share`` of their topic's keyed messages, and none with under half that share.

    The frequent-items sketch is sized to keep its error below a tenth of ``min_share``, and keys are
    reported when their estimated share reaches 75% of ``min_share``.
    """
    threshold = 0.75 * min_share
    topics_df = aggregate(
        log_df.filter("octet_length(msg_key) > 0"),
        ["topic"],
        keyed_messages="count(*)",
        top=f"approx_top_k({lower_hex('msg_key')}, {ceil(2 / min_share)}, {ceil(40 / min_share)})",
    )
    top_keys_df = topics_df.selectExpr(
        "topic", "keyed_messages", "inline(top) AS (key_hex, count_estimate)"
    )
    hot_keys_df = top_keys_df.filter(f"count_estimate >= {threshold}D * keyed_messages")
    return hot_keys_df.selectExpr(
        "topic", "key_hex", "keyed_messages", "count_estimate"
    )
