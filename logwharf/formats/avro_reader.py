"""Vectorized decoding of Avro binary to Arrow, one field at a time across a batch of messages.

Spark's ``from_avro`` is not bundled with PySpark and supports only a single writer schema.
This reader tracks a position per message and advances all positions with numpy as it traverses the schema.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type

from logwharf.formats.avro_scanner import (
    TRUNCATED_RECORD_ERROR,
    Scanner,
    ScanError,
    is_zero_width,
)
from logwharf.formats.avro_schema import MAX_DEPTH_ERROR, AvroType

_FIXED_WIDTH = {"boolean": "u1", "float": "<f4", "double": "<f8"}
_TYPE_PROMOTIONS = (
    (pa.int32(), pa.int64(), pa.float32(), pa.float64()),
    (pa.string(), pa.large_string()),
    (pa.binary(), pa.large_binary()),
)
# Items such as nulls are zero-width, so a tiny malicious payload could declare an array that exhausts task memory.
MAX_EMPTY_ITEMS = 2**20
# One vectorized numpy step costs about as much as scanning this many items sequentially.
_SMALL_BATCH_ROWS = 64


class BatchTooLarge(Exception):
    """The batch's combined zero-width item count exceeds the per-message limit. Retry with a smaller batch."""


class _Cursor:
    """Tracks read positions in a batch. Methods take ascending row indices; failed rows read as zero or empty."""

    def __init__(
        self,
        data: np.ndarray,
        position: np.ndarray,
        end: np.ndarray,
        max_empty_items: int,
    ):
        self.data = data
        self.position = position
        self.end = end
        self.max_empty_items = max_empty_items
        self.empty_items = 0
        self.failed = np.zeros(len(position), bool)
        self.problem = np.full(len(position), None, object)

    def fail(self, rows: np.ndarray, error: str) -> None:
        if len(rows):
            self.problem[rows[~self.failed[rows]]] = error
            self.failed[rows] = True

    def remaining_items(
        self, rows: np.ndarray, collection: AvroType, block_remaining: np.ndarray
    ) -> tuple[_Cursor, np.ndarray]:
        """Scan to the end of each row's collection. Return a cursor with one row per item, and per-row item counts."""
        starts, counts = [], np.zeros(len(rows), np.int64)
        for index, row in enumerate(rows):
            scanner = Scanner(
                self.data.data,
                int(self.position[row]),
                int(self.end[row]),
                self.max_empty_items,
            )
            try:
                item_starts = scanner.item_starts(
                    collection, int(block_remaining[index])
                )
            except ScanError as error:
                self.fail(rows[[index]], str(error))
            else:
                self.empty_items += scanner.empty_items
                if self.empty_items > self.max_empty_items and len(self.position) > 1:
                    raise BatchTooLarge
                starts += item_starts
                counts[index], self.position[row] = len(item_starts), scanner.position
        ends = np.repeat(self.end[rows], counts)
        return (
            _Cursor(self.data, np.array(starts, np.int64), ends, self.max_empty_items),
            counts,
        )

    def advance(self, rows: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Advance each row by the given number of bytes and return the previous positions."""
        start = self.position[rows]
        self.fail(
            rows[(lengths < 0) | (lengths > self.end[rows] - start)],
            TRUNCATED_RECORD_ERROR,
        )
        self.position[rows] = start + np.where(self.failed[rows], 0, lengths)
        return start

    def longs(self, rows: np.ndarray) -> np.ndarray:
        """Read one zigzag-encoded varint per row."""
        values = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 64, 7):
            if not len(pending):
                break
            byte = self.data[self.advance(rows[pending], 1)]
            values[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte > (0x7F if shift < 63 else 1)]
        self.fail(rows[pending], "a number is longer than 64 bits")
        values[self.failed[rows]] = 0
        return (values >> np.uint64(1)).astype(np.int64) ^ -(
            values & np.uint64(1)
        ).astype(np.int64)

    def longs_within(
        self, rows: np.ndarray, low: int, high: int, label: str
    ) -> np.ndarray:
        values = self.longs(rows)
        out_of_range = (values < low) | (values >= high)
        self.fail(rows[out_of_range], f"{label} is out of range")
        return np.where(out_of_range, 0, values)

    def numbers(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        width = np.dtype(dtype).itemsize
        return (
            self.data[self.advance(rows, width)[:, None] + np.arange(width)]
            .ravel()
            .view(dtype)
        )

    def binaries(self, rows: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Read byte strings by taking every other element of a buffer view that alternates gaps and values."""
        start = self.advance(rows, lengths)
        offsets = np.append(0, np.column_stack([start, self.position[rows]]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        view = pa.Array.from_buffers(pa.large_binary(), 2 * len(rows), buffers)
        return view.take(np.arange(1, len(view), 2)).cast(pa.binary())

    def texts(self, rows: np.ndarray) -> pa.Array:
        raw = self.binaries(rows, self.longs(rows))
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            valid = _valid_utf8_mask(raw)
            self.fail(rows[~valid], "a string is not valid UTF-8")
            return pc.if_else(valid, raw, b"").cast(pa.string())


def decode_batch(
    bodies: pa.Array,
    writer: AvroType,
    reader: AvroType,
    max_empty_items: int = MAX_EMPTY_ITEMS,
) -> tuple[pa.Array, pa.Array]:
    """Decode messages into the reader schema. Return the records and an error per record (null on success)."""
    bodies = bodies.cast(pa.large_binary())
    _, offsets, data = bodies.buffers()
    bounds = np.frombuffer(offsets, np.int64)[bodies.offset :][: len(bodies) + 1]
    padded = np.append(np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8))
    cursor = _Cursor(padded, bounds[:-1].copy(), bounds[1:], max_empty_items)
    records = _read(cursor, np.arange(len(bodies)), writer, reader)
    return records, pa.array(cursor.problem, pa.string())


def interleave(parts: list[pa.Array], part_ids: np.ndarray) -> pa.Array:
    """Merge parts back into the original row order, given each row's part id. Parts must be in ascending id order."""
    order = np.empty(len(part_ids), np.int64)
    order[np.argsort(part_ids, kind="stable")] = np.arange(len(order))
    return pa.concat_arrays(parts).take(order)


def project(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Project onto the target type by field name, widening numeric types. Missing or incompatible fields are null."""
    source_type = values.type
    if source_type == target_type:
        return values
    if pa.types.is_struct(source_type) and pa.types.is_struct(target_type):
        children = dict(zip((field.name for field in source_type), values.flatten()))
        columns = [
            project(children.get(field.name, pa.nulls(len(values))), field.type)
            for field in target_type
        ]
        return pa.StructArray.from_arrays(
            columns, fields=list(target_type), mask=values.is_null()
        )
    if pa.types.is_map(source_type) and pa.types.is_map(target_type):
        keys = project(values.keys, target_type.key_type)
        items = project(values.items, target_type.item_type)
        return pa.MapArray.from_arrays(
            _get_offsets(values), keys, items, type=target_type, mask=values.is_null()
        )
    if pa.types.is_list(source_type) and pa.types.is_list(target_type):
        items = project(values.values, target_type.value_type)
        return pa.ListArray.from_arrays(
            _get_offsets(values), items, type=target_type, mask=values.is_null()
        )
    if any(
        source_type in chain and target_type in chain[chain.index(source_type) :]
        for chain in _TYPE_PROMOTIONS
    ):
        return values.cast(target_type, safe=False)
    return pa.nulls(len(values), target_type)


def _get_offsets(collections: pa.Array) -> pa.Array:
    return pa.array(np.asarray(collections.offsets))


def _read(
    cursor: _Cursor, rows: np.ndarray, writer: AvroType, reader: AvroType
) -> pa.Array:
    if writer.kind == "union":
        branch_ids = cursor.longs_within(
            rows, 0, len(writer.branches), "a union branch"
        )
        parts = [
            _read(cursor, rows[branch_ids == i], branch, reader)
            for i, branch in enumerate(writer.branches)
        ]
        return interleave(parts, branch_ids)
    resolved = reader.option_for(writer)
    target_type = to_arrow_type(reader.spark_type)
    if writer.is_stump:
        cursor.fail(rows, MAX_DEPTH_ERROR)
    elif resolved is None:
        cursor.fail(
            rows,
            f"the latest schema cannot read a written {writer.name or writer.kind}",
        )
    if resolved is None or resolved.kind == "null" or writer.is_stump:
        return pa.nulls(len(rows), target_type)
    values = _read_values(cursor, rows, writer, resolved)
    if len(reader.members) == 1:
        return values
    columns = [
        values if member is resolved else pa.nulls(len(rows), field.type)
        for member, field in zip(reader.members, target_type)
    ]
    return pa.StructArray.from_arrays(columns, fields=list(target_type))


def _read_values(
    cursor: _Cursor, rows: np.ndarray, writer: AvroType, reader: AvroType
) -> pa.Array:
    target_type = to_arrow_type(reader.spark_type)
    if writer.kind == "record":
        return _read_record(cursor, rows, writer, reader, target_type)
    if writer.kind in ("array", "map"):
        return _read_collection(cursor, rows, writer, reader, target_type)
    if writer.kind == "enum":
        lookup = [
            symbol if symbol in reader.symbols else reader.default_symbol
            for symbol in writer.symbols
        ]
        symbols = pa.array(lookup, pa.string()).take(
            cursor.longs_within(rows, 0, len(lookup), "an enum symbol")
        )
        cursor.fail(
            rows[np.asarray(symbols.is_null())],
            f"the latest schema lacks a symbol of {writer.name}",
        )
        return symbols
    if writer.kind == "fixed":
        return cursor.binaries(rows, writer.size)
    if "string" in (writer.kind, reader.kind):
        return cursor.texts(rows).cast(target_type)
    if writer.kind == "bytes":
        return cursor.binaries(rows, cursor.longs(rows))
    if writer.kind == "long":
        numbers = cursor.longs(rows)
    elif writer.kind == "int":
        numbers = cursor.longs_within(rows, -(2**31), 2**31, "an int")
    else:
        numbers = cursor.numbers(rows, _FIXED_WIDTH[writer.kind])
    if writer.kind == "boolean":
        cursor.fail(rows[numbers > 1], "a boolean is neither 0 nor 1")
    return pa.array(numbers).cast(target_type, safe=False)


def _read_record(
    cursor: _Cursor, rows: np.ndarray, writer: AvroType, reader: AvroType, target_type
) -> pa.Array:
    field_mapping = {
        writer_field.name: field
        for field in reader.fields
        if (writer_field := writer.field_for(field))
    }
    columns = {}
    for field in writer.fields:
        reader_field = field_mapping.get(field.name)
        values = _read(cursor, rows, field.type, (reader_field or field).type)
        if reader_field:
            columns[reader_field.name] = values
    for field, arrow_field in zip(reader.fields, target_type):
        if field.name not in columns:
            if not field.has_default:
                cursor.fail(
                    rows, f"field {field.name} was not written and has no default"
                )
            columns[field.name] = pa.array([field.default], arrow_field.type).take(
                np.zeros(len(rows), np.int64)
            )
    return pa.Array.from_buffers(
        target_type,
        len(rows),
        [None],
        children=[columns[field.name] for field in reader.fields],
    )


def _read_collection(
    cursor: _Cursor, rows: np.ndarray, writer: AvroType, reader: AvroType, target_type
) -> pa.Array:
    """Decode arrays or maps, reading one item from every active row per iteration.

    Once only a few rows are active, or if the items are zero-width, scan for all remaining item offsets and decode
    those items in one step.
    """
    parent_chunks = []
    key_chunks = []
    item_chunks = []

    def read_items(
        source: _Cursor, item_rows: np.ndarray, parent_indices: np.ndarray
    ) -> None:
        parent_chunks.append(parent_indices)
        if writer.kind == "map":
            key_chunks.append(source.texts(item_rows))
        item_chunks.append(_read(source, item_rows, writer.item, reader.item))

    block_remaining = np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))
    while (
        not item_chunks
        or len(active) > _SMALL_BATCH_ROWS
        and not is_zero_width(writer.item)
    ):
        at_block_start = active[block_remaining[active] == 0]
        block_remaining[at_block_start] = _read_block_counts(
            cursor, rows[at_block_start]
        )
        active = active[(block_remaining[active] > 0) & ~cursor.failed[rows[active]]]
        block_remaining[active] -= 1
        read_items(cursor, rows[active], active)
    if len(active := active[~cursor.failed[rows[active]]]):
        item_cursor, counts = cursor.remaining_items(
            rows[active], writer, block_remaining[active]
        )
        read_items(item_cursor, np.arange(counts.sum()), np.repeat(active, counts))
        for error in dict.fromkeys(item_cursor.problem[item_cursor.failed]):
            cursor.fail(rows[parent_chunks[-1][item_cursor.problem == error]], error)

    parents = np.concatenate(parent_chunks)
    items = pa.concat_arrays(item_chunks)
    indices = np.arange(len(parents))
    if writer.kind == "map":
        keys = pa.concat_arrays(key_chunks)
        indices = _last_occurrence_indices(
            parents * len(keys) + np.asarray(keys.dictionary_encode().indices)
        )
    indices = indices[np.argsort(parents[indices], kind="stable")]
    offsets = pa.array(
        np.searchsorted(parents[indices], np.arange(len(rows) + 1)), pa.int32()
    )
    if writer.kind == "map":
        return pa.MapArray.from_arrays(
            offsets, keys.take(indices), items.take(indices), type=target_type
        )
    return pa.ListArray.from_arrays(offsets, items.take(indices), type=target_type)


def _read_block_counts(cursor: _Cursor, rows: np.ndarray) -> np.ndarray:
    """Read the item count from each row's next block header. A negative count is followed by a size in bytes."""
    counts = cursor.longs_within(rows, -(2**31), 2**31, "an item count")
    cursor.longs(rows[counts < 0])
    return np.abs(counts)


def _valid_utf8_mask(raw: pa.Array) -> np.ndarray:
    """Return a mask of the valid UTF-8 values. Only invalid slices are bisected, so a few bad values add little cost."""
    try:
        raw.cast(pa.string())
    except pa.ArrowInvalid:
        mid = len(raw) // 2
        return (
            np.concatenate([_valid_utf8_mask(raw[:mid]), _valid_utf8_mask(raw[mid:])])
            if mid
            else np.array([False])
        )
    return np.ones(len(raw), bool)


def _last_occurrence_indices(values: np.ndarray) -> np.ndarray:
    return np.sort(len(values) - 1 - np.unique(values[::-1], return_index=True)[1])
