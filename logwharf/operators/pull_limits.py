"""Limits that stop reading a partition early: corrupt messages, the event-time window, and open file count.

None of these requires sorting the messages. Each rule computes the ``last_offset`` to read as a per-partition
minimum, which is partially aggregated before the shuffle, and the offset range is then truncated there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logwharf.formats.decoder import CORRUPT_DETAIL
from logwharf.frames import aggregate, broadcast_if_small, with_columns
from logwharf.functions.messages import (
    IS_CHECKSUM_VALID,
    PARTITION_KEY,
    MESSAGE_ID_COLUMNS,
)
from logwharf.functions.sql import struct_of
from logwharf.operators.ordered import over
from logwharf.operators.outcomes import with_outcome

_IS_READ = "(last_offset IS NULL OR msg_offset <= last_offset)"


def truncate_ranges(ranges: DataFrame, stop_offsets: DataFrame) -> DataFrame:
    """Truncate each offset range after its partition's ``last_offset``, if there is one."""
    joined = ranges.join(
        stop_offsets.selectExpr(*PARTITION_KEY, "last_offset"),
        list(PARTITION_KEY),
        "left",
    )
    return with_columns(joined, end_offset="least(end_offset, last_offset + 1)").drop(
        "last_offset"
    )


def find_corruption_stops(messages: DataFrame) -> DataFrame:
    """Return the first corrupt offset as ``last_offset`` and the ``corrupt`` count for each affected partition."""
    return aggregate(
        messages.filter(f"NOT {IS_CHECKSUM_VALID}"),
        PARTITION_KEY,
        last_offset="min(msg_offset)",
        corrupt="count(*)",
    )


def get_first_corrupt_messages(messages: DataFrame) -> DataFrame:
    """Return each partition's first corrupt message as a quarantine row, with the partition's ``corrupt`` count."""
    message_struct = struct_of(
        name for name in messages.columns if name not in PARTITION_KEY
    )
    first_corrupt = aggregate(
        messages.filter(f"NOT {IS_CHECKSUM_VALID}"),
        PARTITION_KEY,
        message=f"min_by({message_struct}, msg_offset)",
        corrupt="count(*)",
    )
    return first_corrupt.selectExpr(
        *PARTITION_KEY,
        "message.*",
        "'corrupt' AS reason",
        f"{CORRUPT_DETAIL} AS detail",
        "corrupt",
    )


def summarize_read_progress(
    messages: DataFrame, stop_offsets: DataFrame, by: Sequence[str] = PARTITION_KEY
) -> DataFrame:
    """Compute ``messages_read``, ``unread`` and ``next_offset`` for each partition, given its stop offset.

    The other columns of ``stop_offsets`` are preserved.
    """
    stop_columns = [name for name in stop_offsets.columns if name not in by]
    return aggregate(
        messages.join(broadcast_if_small(stop_offsets), list(by), "left"),
        [*by, *stop_columns],
        messages_read=f"count_if({_IS_READ})",
        unread=f"count_if(NOT {_IS_READ})",
        next_offset="coalesce(last_offset, max(msg_offset)) + 1",
    )


def get_fresh_event_times(decoded: DataFrame, cutoff_ms: int | None) -> DataFrame:
    """Return each message's ID columns and ``fresh_ms``: its event time if it would be landed, otherwise null."""
    classified = with_outcome(decoded, cutoff_ms)
    return classified.selectExpr(
        *MESSAGE_ID_COLUMNS, "IF(outcome = 'landed', event_ms, NULL) AS fresh_ms"
    )


def find_window_stops(
    event_times: DataFrame, first_event_times: DataFrame, window_ms: int
) -> DataFrame:
    """Find the first offset per partition whose ``fresh_ms`` is over ``window_ms`` after its first fresh event.

    The message at that offset is still read.
    """
    window_starts = first_event_times.selectExpr(
        *PARTITION_KEY, "fresh_ms AS window_start_ms"
    )
    after_window = event_times.join(window_starts, list(PARTITION_KEY)).filter(
        f"fresh_ms > window_start_ms + {window_ms}L"
    )
    return aggregate(after_window, PARTITION_KEY, last_offset="min(msg_offset)")


def find_open_file_stops(outputs: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Find the offset that opens the last allowed file and the ``files`` open by then, per partition and limit.

    Each distinct ``folder`` and ``bucket`` pair counts as one file. The message at the stop offset writes all
    of its outputs, so the file count may exceed ``file_limit``.
    """
    files = aggregate(
        outputs, [*PARTITION_KEY, "folder", "bucket"], opened_by="min(msg_offset)"
    )
    running_counts = with_columns(
        files, open_files=f"count(*) {over(PARTITION_KEY, ['opened_by'])}"
    )
    return aggregate(
        with_file_limits(running_counts, limits),
        [*PARTITION_KEY, "file_limit"],
        last_offset="min(opened_by) FILTER (WHERE open_files >= file_limit)",
        files="coalesce(min(open_files) FILTER (WHERE open_files >= file_limit), max(open_files))",
    )


def with_file_limits(df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Explode each row into one row per ``file_limit``."""
    return df.selectExpr(
        "*", f"explode(array({', '.join(map(str, limits))})) AS file_limit"
    )
