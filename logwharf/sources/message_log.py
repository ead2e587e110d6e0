"""The ingest job's interface to the message log: offset bounds for planning and reads by offset range."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, Row

from logwharf.frames import aggregate, collect_bounded, pinned, with_columns
from logwharf.functions.clock import HOUR_MS, floor_to
from logwharf.functions.messages import APPENDED_MS, PARTITION_KEY
from logwharf.functions.sql import is_in

MESSAGE_COLUMNS = """topic string, partition_id bigint, msg_offset bigint, leader_id bigint, msg_key binary,
    payload binary, checksum bigint, appended_at timestamp"""

_MAX_CONDITIONS = 6


class MessageLog(Protocol):
    """A partitioned log whose messages can be mapped to the ``log_messages`` table schema."""

    def bounds(self, topics: Sequence[str]) -> DataFrame:
        """Return the ``earliest`` and ``latest`` (exclusive) offsets for each partition of the topics."""

    def read(self, ranges: DataFrame, topics: Sequence[str]) -> DataFrame:
        """Read each topic partition from ``start_offset`` (inclusive) to ``end_offset`` (exclusive)."""


@runtime_checkable
class SegmentedLog(MessageLog, Protocol):
    """A log whose partitions are stored together, making it cheapest to read in storage order."""

    def oldest_part(
        self, ranges: DataFrame, topics: Sequence[str], offset_count: int
    ) -> DataFrame:
        """Return an earlier ``end_offset`` for some of the ranges, covering about ``offset_count`` co-located offsets."""


def compute_offset_spans(messages: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``earliest`` and ``latest`` (exclusive) offsets per partition, append hour and any extra ``keys``."""
    return aggregate(
        messages,
        [*keys, *PARTITION_KEY, f"{floor_to(APPENDED_MS, HOUR_MS)} AS hour_ms"],
        earliest="min(msg_offset)",
        latest="max(msg_offset) + 1",
        messages="count(*)",
        arrived_ms=f"min({APPENDED_MS})",
    )


class SpanPrunedLog(ABC):
    """A table-backed log that prunes reads by append time.

    Storage that mixes partitions cannot be pruned by offset, but it can by broker timestamp. The narrow scan that
    computes the bounds therefore also records which offsets arrived in each hour, and reads query only the hours
    that contain planned offsets. This lets incremental runs skip payloads that earlier runs have consumed.
    """

    def __init__(self) -> None:
        self._known_topics: frozenset[str] = frozenset()
        self._known_spans: DataFrame | None = None

    def bounds(self, topics: Sequence[str]) -> DataFrame:
        """Return each partition's offset bounds and message count (``messages``)."""
        self._known_spans = None
        aggregations = {
            "earliest": "min(earliest)",
            "latest": "max(latest)",
            "messages": "sum(messages)",
        }
        return aggregate(self.spans(topics), PARTITION_KEY, **aggregations)

    def read(self, ranges: DataFrame, topics: Sequence[str]) -> DataFrame:
        ranges = ranges.selectExpr(*PARTITION_KEY, "start_offset", "end_offset")
        spans = self._overlapping(ranges, topics)
        hour_aggs = {"first": "min(hour_ms)", "last": "max(hour_ms)"}
        bounds = collect_bounded(
            aggregate(
                spans, PARTITION_KEY, **hour_aggs, low="min(low)", high="max(high)"
            ),
            "partitions",
        )
        pruned_df = (
            self._holding(spans)
            .filter(_build_range_predicate(bounds))
            .join(ranges, list(PARTITION_KEY))
        )
        return pruned_df.filter(
            "msg_offset >= start_offset AND msg_offset < end_offset"
        )

    def spans(self, topics: Sequence[str]) -> DataFrame:
        """Return the topics' cached offset spans, refreshed by ``bounds`` or when a topic is not cached."""
        if self._known_spans is None or not self._known_topics.issuperset(topics):
            self._known_spans, self._known_topics = pinned(
                self._find_spans(topics)
            ), frozenset(topics)
        return self._known_spans.filter(is_in("topic", topics))

    def _overlapping(self, ranges: DataFrame, topics: Sequence[str]) -> DataFrame:
        """Return the spans that overlap their partition's range, with the intersection as [``low``, ``high``)."""
        joined_df = self.spans(topics).join(ranges, list(PARTITION_KEY))
        overlap_df = with_columns(
            joined_df,
            low="greatest(earliest, start_offset)",
            high="least(latest, end_offset)",
        )
        return overlap_df.filter("low < high")

    @abstractmethod
    def _find_spans(self, topics: Sequence[str]) -> DataFrame:
        """Return the topics' current offset spans (see ``compute_offset_spans``)."""

    @abstractmethod
    def _holding(self, spans: DataFrame) -> DataFrame:
        """Return a subset of the log that contains every message in the spans."""


class LogTable(SpanPrunedLog):
    """A log backed by an arbitrary DataFrame."""

    def __init__(self, messages: DataFrame):
        super().__init__()
        self.messages = messages

    def _find_spans(self, topics: Sequence[str]) -> DataFrame:
        return compute_offset_spans(self.messages.filter(is_in("topic", topics)))

    def _holding(self, spans: DataFrame) -> DataFrame:
        return self.messages


def _build_range_predicate(bounds: Sequence[Row]) -> str:
    """Build a SQL predicate on hours and offsets. Partitions with similar start hours share a condition to keep it short."""
    bounds, conditions = sorted(bounds, key=lambda row: row.first), []
    gaps = {
        index: current.first - previous.first
        for index, (previous, current) in enumerate(pairwise(bounds), 1)
    }
    split_points = sorted(filter(gaps.get, gaps), key=gaps.get, reverse=True)[
        : _MAX_CONDITIONS - 1
    ]
    for group in (
        bounds[start:stop]
        for start, stop in pairwise(sorted({0, *split_points, len(bounds)}))
    ):
        start_ms = min(row.first for row in group)
        end_ms = max(row.last for row in group) + HOUR_MS
        time_filter = f"appended_at >= timestamp_millis({start_ms}) AND appended_at < timestamp_millis({end_ms})"
        offset_filter = f"msg_offset BETWEEN {min(row.low for row in group)}L AND {max(row.high for row in group) - 1}L"
        conditions.append(
            f"{is_in('topic', sorted({row.topic for row in group}))} AND {time_filter} AND {offset_filter}"
        )
    return " OR ".join(conditions) or "FALSE"
