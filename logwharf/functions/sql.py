"""Quoting and small building blocks for SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Quotes and backslashes end or alter a literal; a dollar sign may start a variable substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def literal(value: str | bytes | bool | int | float | date | None) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, bytes):
        return f"X'{value.hex()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def typed_literal(value: object, data_type: DataType) -> str:
    """Render a possibly nested Python value as a SQL literal cast to the given type."""
    if value is None:
        sql = "NULL"
    elif isinstance(data_type, StructType):
        sql = f"struct({', '.join(typed_literal(value.get(field.name), field.dataType) for field in data_type)})"
    elif isinstance(data_type, ArrayType):
        sql = f"array({', '.join(typed_literal(item, data_type.elementType) for item in value)})"
    elif isinstance(data_type, MapType):
        pairs = (
            f"{literal(key)}, {typed_literal(item, data_type.valueType)}"
            for key, item in value.items()
        )
        sql = f"map({', '.join(pairs)})"
    else:
        sql = literal(value)
    return f"CAST({sql} AS {data_type.simpleString()})"


def identifier(name: str) -> str:
    """Quote a column or field name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable) -> str:
    """Build an ``IN`` predicate, or ``FALSE`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "FALSE"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ordered ``(condition, result)`` pairs."""
    cases = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {cases} ELSE {otherwise} END" if cases else otherwise


def named_struct(fields: dict[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the named columns."""
    return named_struct({name: identifier(name) for name in columns})
