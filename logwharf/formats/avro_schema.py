"""Avro schema parsing, Spark type mapping, and schema resolution as defined by the Avro specification."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

# Spark type for each Avro leaf type, matching Spark's built-in Avro reader.
_SPARK_TYPES = {
    "null": NullType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
    "enum": StringType(),
    "fixed": BinaryType(),
}
# Writer-to-reader type promotions allowed by the Avro specification.
_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}
_NAMED_KINDS = ("record", "enum", "fixed")
_NUMBERS_BY_WIDTH = [IntegerType(), LongType(), FloatType(), DoubleType()]

# Optional top-level schema attribute that sets the maximum nesting depth of recursive records.
DEPTH_ATTRIBUTE = "maxDepth"
MAX_DEPTH_ERROR = (
    f"a record is nested more deeply than the {DEPTH_ATTRIBUTE} of its schema"
)
_USUAL_DEPTH, _GREATEST_DEPTH = 5, 12
_MAX_REPEATS = 500


class InvalidSchema(ValueError):
    """Raised when the text is not a valid Avro record schema, or a recursive schema expands to too many columns."""


@dataclass(frozen=True)
class AvroField:
    """A field of a record. ``default_json`` is its default as JSON text, if it has one."""

    name: str
    type: AvroType
    default_json: str | None = None
    aliases: tuple[str, ...] = ()

    @property
    def has_default(self) -> bool:
        return self.default_json is not None

    @property
    def default(self) -> object:
        """The default as a Python value of the field's Spark type; None if there is none."""
        return self.type.value_of(json.loads(self.default_json or "null"))


@dataclass(frozen=True)
class AvroType:
    """A node in an Avro schema tree. Logical types are read as their underlying type."""

    kind: str
    name: str = ""
    aliases: tuple[str, ...] = ()
    fields: tuple[AvroField, ...] = ()
    branches: tuple[AvroType, ...] = ()
    item: AvroType | None = None
    symbols: tuple[str, ...] = ()
    default_symbol: str | None = None
    size: int = 0

    @property
    def options(self) -> tuple[AvroType, ...]:
        """The branches of a union, or the type itself if it is not a union."""
        return self.branches if self.kind == "union" else (self,)

    @property
    def members(self) -> tuple[AvroType, ...]:
        """The non-null options. Multiple members map to a struct of ``member0``, ``member1``, ..."""
        return tuple(option for option in self.options if option.kind != "null")

    @property
    def nullable(self) -> bool:
        return len(self.members) < len(self.options)

    @property
    def is_stump(self) -> bool:
        """Whether this is the recursion limit placeholder: an enum with no symbols, which no value can match."""
        return self.kind == "enum" and not self.symbols

    @property
    def is_recursive(self) -> bool:
        children = (
            *self.branches,
            *(field.type for field in self.fields),
            *filter(None, [self.item]),
        )
        return self.is_stump or any(child.is_recursive for child in children)

    @property
    def spark_type(self) -> DataType:
        if self.kind == "record":
            return StructType(
                [
                    StructField(field.name, field.type.spark_type)
                    for field in self.fields
                ]
            )
        if self.kind == "array":
            return ArrayType(self.item.spark_type)
        if self.kind == "map":
            return MapType(StringType(), self.item.spark_type)
        if self.kind != "union":
            return _SPARK_TYPES[self.kind]
        if len(self.members) > 1:
            return StructType(
                [
                    StructField(f"member{i}", member.spark_type)
                    for i, member in enumerate(self.members)
                ]
            )
        return self.members[0].spark_type if self.members else NullType()

    def value_of(self, default: object) -> object:
        """Convert a default from the schema JSON to a Python value of the corresponding Spark type."""
        if default is None:
            return None
        if self.kind == "union":
            value = self.members[0].value_of(default)
            return {"member0": value} if len(self.members) > 1 else value
        if self.kind == "record":
            return {
                field.name: (
                    field.type.value_of(default[field.name])
                    if field.name in default
                    else field.default
                )
                for field in self.fields
            }
        if self.kind == "array":
            return [self.item.value_of(item) for item in default]
        if self.kind == "map":
            return {key: self.item.value_of(item) for key, item in default.items()}
        if self.kind in ("float", "double"):
            return float(default)
        return default.encode("latin-1") if self.kind in ("bytes", "fixed") else default

    def option_for(self, writer: AvroType) -> AvroType | None:
        """Return the option that a non-union writer type resolves to, or None if there is no match."""
        for option in self.options:
            names = {name.rpartition(".")[2] for name in (option.name, *option.aliases)}
            if (option.kind, option.size) == (
                writer.kind,
                writer.size,
            ) and writer.name.rpartition(".")[2] in names:
                return option
        return next(
            (
                option
                for option in self.options
                if option.kind in _PROMOTIONS.get(writer.kind, ())
            ),
            None,
        )

    def field_for(self, reader_field: AvroField) -> AvroField | None:
        """Return the field of this record that matches a reader field by name, falling back to its aliases."""
        by_name = {field.name: field for field in self.fields}
        return next(
            (
                by_name[name]
                for name in (reader_field.name, *reader_field.aliases)
                if name in by_name
            ),
            None,
        )

    def can_read(self, writer: AvroType) -> bool:
        """Return whether every value of the writer type resolves to this type."""
        if writer.kind == "union":
            return all(self.can_read(branch) for branch in writer.branches)
        reader = self.option_for(writer)
        if reader is None:
            return writer.is_stump
        if reader.kind == "record":
            field_pairs = [(field, writer.field_for(field)) for field in reader.fields]
            return all(
                field.type.can_read(source.type) if source else field.has_default
                for field, source in field_pairs
            )
        if reader.kind == "enum":
            return reader.default_symbol is not None or set(writer.symbols) <= set(
                reader.symbols
            )
        return reader.item is None or reader.item.can_read(writer.item)


def parse_schema(schema_text: str, max_depth: int | None = None) -> AvroType:
    """Parse an Avro record schema from JSON text.

    Spark does not support recursive types, so recursive records are expanded to ``max_depth`` levels, which defaults
    to the result of ``get_max_depth``. The next level is replaced by an empty enum placeholder.
    """
    try:
        schema = _NamedTypes(max_depth or get_max_depth(schema_text)).parse(
            json.loads(schema_text), "", ()
        )
    except (ValueError, KeyError, TypeError, AttributeError, RecursionError) as error:
        raise InvalidSchema(f"unusable Avro schema: {error!r}") from error
    if schema.kind != "record":
        raise InvalidSchema(f"expected a record schema, found {schema.kind}")
    return schema


def get_max_depth(schema_text: str) -> int:
    """Return the recursion depth limit. It is stored in the schema text because it determines the file schema."""
    depth = json.loads(schema_text).get(DEPTH_ATTRIBUTE, _USUAL_DEPTH)
    if depth not in range(1, _GREATEST_DEPTH + 1):
        raise InvalidSchema(
            f"{DEPTH_ATTRIBUTE} must be a number from 1 to {_GREATEST_DEPTH}"
        )
    return depth


class _NamedTypes:
    """Schema parser that tracks the JSON node and namespace of each named type defined so far."""

    def __init__(self, max_depth: int):
        self._max_depth, self._repeats = max_depth, 0
        self._named: dict[str, tuple[dict, str]] = {}

    def parse(
        self, node: str | list | dict, namespace: str, ancestors: tuple[str, ...]
    ) -> AvroType:
        """Parse a schema node. ``ancestors`` contains the names of its enclosing records."""
        if isinstance(node, list):
            return AvroType(
                "union",
                branches=tuple(
                    self.parse(branch, namespace, ancestors) for branch in node
                ),
            )
        if isinstance(node, str):
            if node in _SPARK_TYPES and node not in _NAMED_KINDS:
                return AvroType(node)
            return self._parse_named(
                *(self._named.get(f"{namespace}.{node}") or self._named[node]),
                ancestors,
            )
        kind = node["type"]
        if kind in ("array", "map"):
            return AvroType(
                kind,
                item=self.parse(
                    node["items" if kind == "array" else "values"], namespace, ancestors
                ),
            )
        if kind in _NAMED_KINDS:
            return self._parse_named(node, namespace, ancestors)
        return self.parse(kind, namespace, ancestors)

    def _parse_named(
        self, node: dict, namespace: str, ancestors: tuple[str, ...]
    ) -> AvroType:
        qualifier, _, short_name = node["name"].rpartition(".")
        namespace = qualifier or node.get("namespace", namespace)
        name = f"{namespace}.{short_name}" if namespace else short_name
        aliases = tuple(node.get("aliases", ()))
        self._named[name] = node, namespace
        if ancestors.count(name) == self._max_depth:
            return AvroType("enum", name, aliases)
        self._repeats += name in ancestors
        if self._repeats > _MAX_REPEATS:
            raise InvalidSchema(
                f"{name} unfolds to over {_MAX_REPEATS} records; state a smaller {DEPTH_ATTRIBUTE}"
            )
        fields = tuple(
            AvroField(
                field["name"],
                self.parse(field["type"], namespace, (*ancestors, name)),
                json.dumps(field["default"]) if "default" in field else None,
                tuple(field.get("aliases", ())),
            )
            for field in node.get("fields", ())
        )
        return AvroType(
            node["type"],
            name,
            aliases,
            fields,
            symbols=tuple(node.get("symbols", ())),
            default_symbol=node.get("default") if node["type"] == "enum" else None,
            size=node.get("size", 0),
        )


def merge_struct_types(record_types: Iterable[StructType]) -> StructType:
    """Merge struct types into one that contains every field, widening numeric types as needed.

    If a field has incompatible types, the first one is used.
    """
    return reduce(_merge_types, record_types, StructType())


def _merge_types(left: DataType, right: DataType) -> DataType:
    if isinstance(left, StructType) and isinstance(right, StructType):
        field_types = {field.name: field.dataType for field in left}
        for field in right:
            field_types[field.name] = _merge_types(
                field_types.get(field.name, field.dataType), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(_merge_types(left.elementType, right.elementType))
    if isinstance(left, MapType) and isinstance(right, MapType):
        return MapType(left.keyType, _merge_types(left.valueType, right.valueType))
    if left in _NUMBERS_BY_WIDTH and right in _NUMBERS_BY_WIDTH:
        return max(left, right, key=_NUMBERS_BY_WIDTH.index)
    return left
