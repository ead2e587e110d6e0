"""Vectorized Arrow-to-Avro binary encoding, processing one field at a time across a batch of records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type

from logwharf.formats.avro_schema import AvroType

_TEXT = (pa.types.is_string, pa.types.is_large_string)
_BYTES = (pa.types.is_binary, pa.types.is_large_binary)
_NUMBER = (pa.types.is_integer, pa.types.is_floating)
# Predicates for the Arrow types that can be encoded as each Avro type.
_ARROW_TYPE_CHECKS = {
    "boolean": (pa.types.is_boolean,),
    "int": (pa.types.is_integer,),
    "long": (pa.types.is_integer,),
    "float": _NUMBER,
    "double": _NUMBER,
    "bytes": _BYTES,
    "fixed": _BYTES,
    "string": _TEXT,
    "enum": _TEXT,
    "array": (pa.types.is_list,),
    "map": (pa.types.is_map,),
    "record": (pa.types.is_struct,),
}


def encode_batch(values: pa.Array, schema: AvroType) -> pa.Array:
    """Each value in Avro binary, or null where it does not fit the schema.

    The bytes are canonical: a collection is one block, and map entries stand in key order.
    """
    if schema.kind == "union":
        return _encode_union(values, schema)
    if schema.kind == "null":
        return _mask_invalid(values.is_null(), b"")
    if not any(
        type_check(values.type) for type_check in _ARROW_TYPE_CHECKS[schema.kind]
    ):
        return pa.nulls(len(values), pa.binary())
    if schema.kind == "record":
        return _encode_record(values, schema)
    if schema.kind in ("array", "map"):
        return _encode_collection(values, schema)
    if schema.kind == "boolean":
        return pc.if_else(values, b"\x01", b"\x00")
    if schema.kind == "long":
        return _encode_longs(values)
    if schema.kind == "int":
        return _mask_invalid(
            pc.equal(values, values.cast(pa.int32(), safe=False)), _encode_longs(values)
        )
    if schema.kind in ("float", "double"):
        numbers = values.cast(to_arrow_type(schema.spark_type), safe=False)
        return numbers.view(pa.binary(numbers.type.byte_width)).cast(pa.binary())
    if schema.kind == "enum":
        return _encode_longs(pc.index_in(values, pa.array(schema.symbols, values.type)))
    if schema.kind == "fixed":
        return _mask_invalid(
            pc.equal(pc.binary_length(values), schema.size), values.cast(pa.binary())
        )
    return _concat_binary(
        _encode_longs(pc.binary_length(values)), values.cast(pa.binary())
    )


def _mask_invalid(is_valid: pa.Array, encoded: pa.Array | bytes) -> pa.Array:
    return pc.if_else(is_valid, encoded, pa.scalar(None, pa.binary()))


def _concat_binary(*parts: pa.Array | pa.Scalar | bytes) -> pa.Array:
    """Concatenate the parts element-wise, returning null where any part is null."""
    return pc.binary_join_element_wise(*parts, b"")


def _encode_longs(values: pa.Array) -> pa.Array:
    """Encode integers as zigzag varints."""
    numbers = np.asarray(values.cast(pa.int64()).fill_null(0))
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    data = (shifted.astype(np.uint8) & 0x7F) | ((shifted > 0x7F).astype(np.uint8) << 7)
    offsets = np.append(0, byte_mask.sum(axis=1).cumsum()).astype(np.int32)
    encoded = pa.Array.from_buffers(
        pa.binary(),
        len(values),
        [None, pa.py_buffer(offsets), pa.py_buffer(data[byte_mask])],
    )
    return _mask_invalid(values.is_valid(), encoded)


def _get_struct_field(values: pa.Array, name: str) -> pa.Array:
    if (
        pa.types.is_struct(values.type)
        and (index := values.type.get_field_index(name)) >= 0
    ):
        return pc.struct_field(values, index)
    return pa.nulls(len(values))


def _encode_union(values: pa.Array, schema: AvroType) -> pa.Array:
    tags = _encode_longs(pa.array(range(len(schema.branches))))
    encoded_branches = []
    for tag, branch in zip(tags, schema.branches):
        is_struct_member = len(schema.members) > 1 and branch.kind != "null"
        source = (
            _get_struct_field(values, f"member{schema.members.index(branch)}")
            if is_struct_member
            else values
        )
        encoded_branches.append(_concat_binary(tag, encode_batch(source, branch)))
    return pc.coalesce(*encoded_branches)


def _encode_record(values: pa.Array, schema: AvroType) -> pa.Array:
    parts = [_mask_invalid(values.is_valid(), b"")]
    for field in schema.fields:
        column = _get_struct_field(values, field.name)
        encoded = encode_batch(column, field.type)
        if field.has_default and not field.type.nullable:
            default = encode_batch(
                pa.array([field.default], to_arrow_type(field.type.spark_type)),
                field.type,
            )
            encoded = pc.if_else(column.is_null(), default[0], encoded)
        parts.append(encoded)
    return _concat_binary(*parts)


def _encode_collection(values: pa.Array, schema: AvroType) -> pa.Array:
    offsets = np.asarray(values.offsets)
    counts = np.diff(offsets)
    entries = values.values[offsets[0] : offsets[-1]]
    if schema.kind == "map":
        sort_keys = pa.table(
            {"row": np.repeat(np.arange(len(values)), counts), "key": entries.field(0)}
        )
        entries = entries.take(
            pc.sort_indices(sort_keys, [("row", "ascending"), ("key", "ascending")])
        )
        items = _concat_binary(
            encode_batch(entries.field(0), AvroType("string")),
            encode_batch(entries.field(1), schema.item),
        )
    else:
        items = encode_batch(entries, schema.item)
    block = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), items), b""
    )
    encoded = pc.if_else(
        counts > 0,
        _concat_binary(_encode_longs(pa.array(counts)), block, b"\x00"),
        b"\x00",
    )
    return _mask_invalid(values.is_valid(), encoded)
