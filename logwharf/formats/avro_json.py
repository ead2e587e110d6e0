"""Validate and decode JSON-encoded Avro using SQL expressions generated from the schema."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from logwharf.formats.avro_schema import AvroType, parse_schema
from logwharf.formats.decoder import Decoder
from logwharf.frames import with_columns
from logwharf.functions.sql import identifier, literal, named_struct, is_in
from logwharf.functions.strict_json import (
    is_json_integer,
    is_json_number,
    is_json_string,
    deduplicate_map_keys,
    parse_strict_json,
)
from logwharf.functions.text import try_decode_utf8


class _ParseResult(NamedTuple):
    """SQL expressions over parsed JSON: a schema validity check (never null) and the typed value if valid."""

    fits: str
    value: str


def _json_parse_type(schema: AvroType) -> str:
    """Return the DDL type for parsing JSON: the schema's structure, with variant leaves to preserve JSON types."""
    if schema.kind == "record":
        return f"struct<{_fields_ddl(schema)}>"
    if schema.kind == "array":
        return f"array<{_json_parse_type(schema.item)}>"
    if schema.kind == "map":
        return f"map<string, {_json_parse_type(schema.item)}>"
    return "variant"


def _fields_ddl(schema: AvroType) -> str:
    return ", ".join(
        f"{identifier(field.name)}: {_json_parse_type(field.type)}"
        for field in schema.fields
    )


def _read(node: str, schema: AvroType, depth: int = 0) -> _ParseResult:
    if schema.kind == "union":
        return _read_union(node, schema, depth)
    if schema.kind == "record":
        fields = {
            field.name: _read(f"{node}.{identifier(field.name)}", field.type, depth)
            for field in schema.fields
        }
        is_valid = " AND ".join(
            [f"{node} IS NOT NULL", *(field.fits for field in fields.values())]
        )
        return _ParseResult(
            f"({is_valid})",
            named_struct({name: field.value for name, field in fields.items()}),
        )
    if schema.item is None:
        return _read_leaf(node, schema)
    name = f"item{depth}"
    item = _read(name, schema.item, depth + 1)
    if schema.kind == "array":
        items_expr = node
        value_expr = f"transform({node}, {name} -> {item.value})"
    else:
        items_expr = f"map_values({deduplicate_map_keys(node)})"
        value_expr = f"transform_values({deduplicate_map_keys(node)}, (key{depth}, {name}) -> {item.value})"
    return _ParseResult(
        f"coalesce(forall({items_expr}, {name} -> {item.fits}), FALSE)", value_expr
    )


def _read_union(node: str, schema: AvroType, depth: int) -> _ParseResult:
    """Parse a union, encoded as either a plain null or a single-entry object keyed by the branch name."""
    wrapper = f"try_cast({node} AS map<string, variant>)"
    conditions = [f"is_variant_null({node})"] if schema.nullable else []
    member_exprs = {}
    for index, branch in enumerate(schema.members):
        tag = literal(branch.name or branch.kind)
        is_selected = f"map_keys({wrapper}) <=> array({tag})"
        member = _read(
            f"try_cast({wrapper}[{tag}] AS {_json_parse_type(branch)})", branch, depth
        )
        conditions.append(f"({is_selected} AND {member.fits})")
        member_exprs[f"member{index}"] = f"IF({is_selected}, {member.value}, NULL)"
    struct_expr = f"IF(is_variant_null({node}), NULL, {named_struct(member_exprs)})"
    return _ParseResult(
        f"({' OR '.join(conditions)})",
        struct_expr if len(member_exprs) > 1 else member_exprs.get("member0", "NULL"),
    )


def _read_leaf(node: str, schema: AvroType) -> _ParseResult:
    if schema.kind == "null":
        return _ParseResult(f"is_variant_null({node})", "NULL")
    if schema.kind in ("bytes", "fixed"):
        text_expr = f"try_cast({node} AS STRING)"
        quantifier = f"{{{schema.size}}}" if schema.kind == "fixed" else "*"
        is_byte_string = rf"{text_expr} RLIKE r'\A[\x00-\xff]{quantifier}\z'"
        return _ParseResult(
            f"({is_json_string(node)} AND {is_byte_string})",
            f"encode({text_expr}, 'ISO-8859-1')",
        )
    value_expr = f"try_cast({node} AS {schema.spark_type.simpleString()})"
    type_checks = {
        "boolean": f"(schema_of_variant({node}) <=> 'BOOLEAN')",
        "int": f"({is_json_integer(node)} AND {value_expr} IS NOT NULL)",
        "long": is_json_integer(node),
        "float": is_json_number(node),
        "double": is_json_number(node),
        "string": is_json_string(node),
        "enum": f"({is_json_string(node)} AND {is_in(value_expr, schema.symbols)})",
    }
    return _ParseResult(type_checks[schema.kind], value_expr)


class AvroJsonDecoder(Decoder):
    """Decodes JSON-encoded records with a single schema. All fields are required; defaults are not applied."""

    def __init__(self, topics: Iterable[str], schema_text: str):
        super().__init__(topics, schema_text)
        self.schema = parse_schema(schema_text)

    def parse(self, messages_df: DataFrame) -> DataFrame:
        result = _read("document", self.schema)
        text_df = with_columns(messages_df, text=try_decode_utf8("body"))
        parsed_df = with_columns(
            text_df, document=parse_strict_json("text", _fields_ddl(self.schema))
        )
        return with_columns(
            with_columns(parsed_df, fits=result.fits),
            record=f"IF(fits, {result.value}, NULL)",
            problem=f"IF(fits, NULL, {literal(f'the payload is not a JSON-encoded {self.schema.name}')})",
        )
