"""Strict JSON parsing inside the JVM, with no partial results."""

from __future__ import annotations

from logwharf.functions.sql import literal

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"
_SENTINEL = "_logwharf_seal"


def parse_strict_json(text: str, fields_ddl: str, in_array: bool = False) -> str:
    """Parse a string into a struct, or null unless it is exactly one JSON object matching ``fields_ddl``.

    With ``in_array`` it must be one array of such objects instead. Declare a field as ``variant`` to inspect its
    JSON type, or to distinguish missing from null. Each struct has an extra sentinel field that should be ignored.

    ``from_json`` alone ignores trailing content and returns partial results. The input is therefore parsed as
    the middle element of an array, between two sentinels that contain its hash so that it cannot forge them.
    Both sentinels appear at the expected indexes only if the input is exactly one JSON value.
    """
    element_type = f"struct<{fields_ddl}, {_SENTINEL}: string>"
    prefix = f'{{"{_SENTINEL}":'
    suffix = "}"
    sentinels = [f"get(doc.body, {index})" for index in (0, 2)]
    if in_array:
        element_type = f"array<{element_type}>"
        prefix = f"[{prefix}"
        suffix = f"{suffix}]"
        sentinels = [f"get({sentinel}, 0)" for sentinel in sentinels]
    digest = f"string(xxhash64({text}))"
    sentinel = f"""'{prefix}"', {digest}, '"{suffix}'"""
    wrapped = (
        f"""concat('{{"body":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    )
    parsed = f"from_json({wrapped}, {literal(f'body array<{element_type}>, bad string')}, {_OPTIONS})"
    hashes_match = f"{sentinels[0]}.{_SENTINEL} = {sentinels[1]}.{_SENTINEL} AND {sentinels[0]}.{_SENTINEL} = {digest}"
    validated = f"transform(array({parsed}), doc -> IF(doc.bad IS NULL AND {hashes_match}, doc.body[1], NULL))[0]"
    return f"IF({text} IS NULL, NULL, {validated})"


def is_json_string(variant: str) -> str:
    """Check whether a variant is a JSON string."""
    return f"(schema_of_variant({variant}) <=> 'STRING')"


def is_json_integer(variant: str) -> str:
    """Check whether a variant is a JSON number that has no fraction or exponent and fits in 64 bits."""
    return f"(schema_of_variant({variant}) <=> 'BIGINT')"


def is_json_number(variant: str) -> str:
    """Check whether a variant is a JSON number."""
    return f"coalesce(substring_index(schema_of_variant({variant}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE'), FALSE)"


def deduplicate_map_keys(parsed_map: str) -> str:
    """Deduplicate the keys of a map parsed from JSON, keeping the last value for each key."""
    keys = f"map_keys({parsed_map})"
    is_last = f"NOT array_contains(slice({keys}, place + 2, size({keys})), pair.key)"
    deduplicated = f"map_from_entries(filter(map_entries({parsed_map}), (pair, place) -> {is_last}))"
    return (
        f"IF(size(array_distinct({keys})) < size({keys}), {deduplicated}, {parsed_map})"
    )
