"""Find the item offsets in a large Avro array or map so that all items can be decoded in one vectorized step."""

from __future__ import annotations

from logwharf.formats.avro_schema import MAX_DEPTH_ERROR, AvroType

TRUNCATED_RECORD_ERROR = "the record is cut short"

_BYTE_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}


class ScanError(ValueError):
    """The encoded data does not match the schema."""


def is_zero_width(schema: AvroType) -> bool:
    """Return whether every value of the type is encoded as zero bytes, as with null."""
    if schema.kind == "record":
        return all(is_zero_width(field.type) for field in schema.fields)
    return schema.kind in ("null", "fixed") and not schema.size


class Scanner:
    """Skips over the values in a single message without deserializing them."""

    def __init__(self, data: memoryview, position: int, end: int, max_empty_items: int):
        self.position, self.empty_items = position, 0
        self._data = data
        self._end = end
        self._max_empty_items = max_empty_items

    def item_starts(self, collection: AvroType, block_remaining: int = 0) -> list[int]:
        """Scan to the end of an array or map and return the start offsets of its remaining items."""
        starts: list[int] = []
        has_zero_width_items = collection.kind == "array" and is_zero_width(
            collection.item
        )
        while count := block_remaining or self._block_count():
            block_remaining = 0
            if has_zero_width_items:
                self.empty_items += count
                if self.empty_items > self._max_empty_items:
                    raise ScanError(
                        "an array states more empty items than spark.logwharf.maxEmptyAvroItems allows"
                    )
                starts += [self.position] * count
                continue
            for _ in range(count):
                starts.append(self.position)
                if collection.kind == "map":
                    self._advance(self._long())
                self._skip(collection.item)
        return starts

    def _skip(self, schema: AvroType) -> None:
        kind = schema.kind
        if kind in ("string", "bytes"):
            self._advance(self._long())
        elif schema.is_stump:
            raise ScanError(MAX_DEPTH_ERROR)
        elif kind in ("int", "long", "enum"):
            self._long()
        elif kind == "record":
            for field in schema.fields:
                self._skip(field.type)
        elif kind == "union":
            if not 0 <= (branch_index := self._long()) < len(schema.branches):
                raise ScanError("a union branch is out of range")
            self._skip(schema.branches[branch_index])
        elif kind in ("array", "map"):
            self.item_starts(schema)
        else:
            self._advance(_BYTE_WIDTHS.get(kind, schema.size))

    def _block_count(self) -> int:
        if (count := self._long()) < 0:
            self._long()
        return abs(count)

    def _advance(self, length: int) -> None:
        if not 0 <= length <= self._end - self.position:
            raise ScanError(TRUNCATED_RECORD_ERROR)
        self.position += length

    def _long(self) -> int:
        value = 0
        for shift in range(0, 64, 7):
            self._advance(1)
            byte = self._data[self.position - 1]
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return (value >> 1) ^ -(value & 1)
        raise ScanError("a number is longer than 64 bits")
