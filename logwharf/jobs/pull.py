"""Read planned offset ranges in slices, so a run's cost scales with the data it reads rather than the backlog."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from logwharf.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    create_lookup_table,
    pinned,
    union_all,
    with_columns,
)
from logwharf.functions.messages import PARTITION_KEY
from logwharf.operators.pull_limits import find_open_file_stops, find_window_stops
from logwharf.sources.message_log import MessageLog, SegmentedLog

FIRST_SLICE_OFFSETS = 2**20
# A few hundred GB of typical messages: enough to saturate a large cluster while still fitting in its cache.
SLICE_OFFSETS = 2**28
_SLICE_GROWTH_FACTOR = 4

# Maps (topic, partition) to an offset range.
_OffsetRanges = dict[tuple[str, int], range]


class OffsetRangeSlicer:
    """Splits planned offset ranges into slices with a bounded number of offsets.

    Each slice takes the same fraction of every range, rounded up, so a hot partition does not lag the others. For a
    ``SegmentedLog``, ranges are first clipped to the oldest files, so each file is read about once even if backlogs
    are skewed. Slices start at ``initial_size`` offsets and grow 4x up to ``max_size``, so a run that stops early
    reads at most a few times the data before the stop offset. The caller must call ``advance`` after each slice.
    """

    def __init__(
        self,
        log: MessageLog,
        ranges: DataFrame,
        initial_size: int = FIRST_SLICE_OFFSETS,
        max_size: int = SLICE_OFFSETS,
    ):
        if min(initial_size, max_size) < 1:
            raise ValueError("a slice must span at least one offset")
        self._log = log
        self._size = min(initial_size, max_size)
        self._max_size = max_size
        self._spark = ranges.sparkSession
        planned = _collect_by_partition(
            ranges.filter("start_offset < end_offset"), "start_offset", "end_offset"
        )
        self._open: _OffsetRanges = {
            partition: range(*bounds) for partition, bounds in planned.items()
        }
        self._stopped: _OffsetRanges = {}
        self._front: _OffsetRanges = {}
        self._slice: _OffsetRanges = {}

    def __iter__(self) -> Iterator[tuple[DataFrame, list[str]]]:
        """Yield the messages and topic names of each slice."""
        while self._open:
            self._front = self._oldest_part() or dict(self._open)
            backlog = _count_offsets(self._front)
            self._slice = {
                key: offsets[: -(-len(offsets) * self._size // backlog)]
                for key, offsets in self._front.items()
            }
            yield self._read(self._slice), _get_topics(self._slice)
            self._size = min(_SLICE_GROWTH_FACTOR * self._size, self._max_size)

    def advance(self, progress: DataFrame) -> None:
        """Advance past the slice, given ``next_offset`` and ``stopped`` for each partition that had messages.

        A partition missing from ``progress`` skips the offset gap to its next message. If that message was in the
        slice, no decoder handled it, so the partition stops at its current offset.
        """
        reported = _collect_by_partition(progress, "next_offset", "stopped")
        first_offsets = self._first_messages(
            {
                key: offsets
                for key, offsets in self._front.items()
                if key not in reported
            }
        )
        for partition, slice_range in self._slice.items():
            end = self._open.pop(partition).stop
            if partition in reported:
                next_offset, is_stopped = reported[partition]
                start = next_offset if is_stopped else slice_range.stop
            else:
                [first_offset] = first_offsets.get(
                    partition, [self._front[partition].stop]
                )
                is_stopped = first_offset in slice_range
                start = slice_range.start if is_stopped else first_offset
            if start < end:
                (self._stopped if is_stopped else self._open)[partition] = range(
                    start, end
                )

    def unread(self) -> DataFrame | None:
        """Return the remaining offset ranges, or None if everything has been read."""
        return (
            self._table(remaining)
            if (remaining := self._open | self._stopped)
            else None
        )

    def _oldest_part(self) -> _OffsetRanges:
        if _count_offsets(self._open) <= self._size or not isinstance(
            self._log, SegmentedLog
        ):
            return {}
        ends = self._log.oldest_part(
            self._table(self._open), _get_topics(self._open), self._size
        )
        return {
            key: range(self._open[key].start, end)
            for key, [end] in _collect_by_partition(ends, "end_offset").items()
        }

    def _first_messages(self, ranges: _OffsetRanges) -> dict[tuple[str, int], tuple]:
        if not ranges:
            return {}
        return _collect_by_partition(
            aggregate(self._read(ranges), PARTITION_KEY, first="min(msg_offset)"),
            "first",
        )

    def _read(self, ranges: _OffsetRanges) -> DataFrame:
        return self._log.read(self._table(ranges), _get_topics(ranges))

    def _table(self, ranges: _OffsetRanges) -> DataFrame:
        rows = [
            (*partition, offsets.start, offsets.stop)
            for partition, offsets in ranges.items()
        ]
        schema = (
            "topic string, partition_id bigint, start_offset bigint, end_offset bigint"
        )
        return create_lookup_table(self._spark, rows, schema)


def _collect_by_partition(df: DataFrame, *columns: str) -> dict[tuple[str, int], tuple]:
    return {
        row[:2]: row[2:]
        for row in collect_bounded(df.select(*PARTITION_KEY, *columns), "partitions")
    }


def _count_offsets(ranges: _OffsetRanges) -> int:
    return sum(map(len, ranges.values()))


def _get_topics(ranges: _OffsetRanges) -> list[str]:
    return sorted({topic for topic, _ in ranges})


@dataclass
class PullLimits:
    """Limits that stop reading a partition early, applied to each slice in order.

    Only the state needed to find later stop offsets is carried between slices: each partition's first landed
    message, and the first offset it wrote to each output file.
    """

    stop_at_corrupt: bool = False
    window_ms: int | None = None
    max_open_files: int | None = None
    _first_fresh: list[DataFrame] = field(default_factory=list, init=False)
    _opened: list[DataFrame] = field(default_factory=list, init=False)

    def within(
        self,
        classified: DataFrame,
        files_written: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return a slice's messages up to each partition's stop offset, with a per-partition ``stopped`` flag.

        ``classified`` must have an ``outcome`` column and is scanned several times. ``files_written`` returns the
        message ID columns, ``folder`` and ``bucket`` of the rows that would be written for those messages.
        """
        stops = []
        if self.stop_at_corrupt:
            stops.append(
                classified.filter("outcome = 'corrupt'").selectExpr(
                    *PARTITION_KEY, "msg_offset AS last_offset"
                )
            )
        if self.window_ms:
            stops.append(
                self._past_window(classified).selectExpr(*PARTITION_KEY, "last_offset")
            )
        if self.max_open_files:
            stops.append(
                self._out_of_files(files_written(classified)).selectExpr(
                    *PARTITION_KEY, "last_offset"
                )
            )
        if not stops:
            return with_columns(classified, stopped="FALSE")
        first_stops = broadcast_if_small(
            aggregate(union_all(stops), PARTITION_KEY, last_offset="min(last_offset)")
        )
        within_limits = classified.join(
            first_stops, list(PARTITION_KEY), "left"
        ).filter("(msg_offset > last_offset) IS NOT TRUE")
        return with_columns(within_limits, stopped="last_offset IS NOT NULL").drop(
            "last_offset"
        )

    def _past_window(self, classified: DataFrame) -> DataFrame:
        landed = classified.filter("outcome = 'landed'").selectExpr(
            *PARTITION_KEY, "msg_offset", "event_ms AS fresh_ms"
        )
        earliest_exprs = {
            "msg_offset": "min(msg_offset)",
            "fresh_ms": "min_by(fresh_ms, msg_offset)",
        }
        candidates = union_all([landed, *self._first_fresh])
        self._first_fresh = [
            broadcast_if_small(aggregate(candidates, PARTITION_KEY, **earliest_exprs))
        ]
        return find_window_stops(landed, self._first_fresh[0], self.window_ms)

    def _out_of_files(self, outputs: DataFrame) -> DataFrame:
        file_key = [*PARTITION_KEY, "folder", "bucket"]
        self._opened = [
            pinned(
                aggregate(
                    union_all([outputs, *self._opened]),
                    file_key,
                    msg_offset="min(msg_offset)",
                )
            )
        ]
        return find_open_file_stops(self._opened[0], [self.max_open_files])
