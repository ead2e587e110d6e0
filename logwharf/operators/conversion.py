"""Convert stored records with mixed schema versions to one schema, using Avro schema resolution in SQL expressions.

Fields and named types are matched by name or alias, union branches are matched by type regardless of position,
and missing fields take their defaults. These rules apply recursively to nested records, arrays and maps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from logwharf.formats.avro_schema import AvroField, AvroType
from logwharf.formats.avro_versions import (
    widen_reader_schema,
    align_to_stored_type,
    are_merge_compatible,
)
from logwharf.functions.sql import (
    case_when,
    identifier,
    literal,
    named_struct,
    is_in,
    typed_literal,
)

UNREGISTERED_SCHEMA_ERROR = "the schema of the record is not registered"


def field_type(record_type: DataType, path: str) -> DataType | None:
    """Return the type of the struct field at a dotted path, or None if the field does not exist."""
    for name in path.split("."):
        if not isinstance(record_type, StructType) or name not in record_type.names:
            return None
        record_type = record_type[name].dataType
    return record_type


def field_or_null(
    rows: DataFrame, columns: Iterable[str], path: str, sql_type: str
) -> str:
    """Build SQL that coalesces a field across the record columns, treating it as null where a schema lacks it."""
    field_paths = [
        f"{column}.{path}"
        for column in columns
        if field_type(rows.schema[column].dataType, path)
    ]
    return f"coalesce({', '.join(f'CAST({value} AS {sql_type})' for value in field_paths or ['NULL'])})"


@dataclass(frozen=True)
class SchemaConversion:
    """Builds SQL to convert a ``record`` of Spark type ``held`` from ``writers[schema_number]`` to ``reader``."""

    writers: Mapping[int, AvroType]
    reader: AvroType
    held: StructType

    @property
    def fields(self) -> dict[str, str]:
        """SQL for each reader field. The values are undefined for rows where ``problem`` is not null."""
        compatible = {
            version: writer
            for version, writer in self.writers.items()
            if self.reader.option_for(writer)
        }
        return {
            field.name: _case_by_version(
                {
                    n: _field("record", w, field, "record").value
                    for n, w in compatible.items()
                }
            )
            or _typed_null(field.type)
            for field in self.reader.fields
        }

    @property
    def record(self) -> str:
        return named_struct(self.fields)

    @property
    def problem(self) -> str:
        """SQL for a record's resolution error, or null. Unused enum symbols and union branches cause no errors."""
        errors = {
            version: _error_sql(
                _resolve_union_member("record", writer, self.reader, "record")
            )
            for version, writer in self.writers.items()
        }
        fallback = f"IF(schema_number IS NULL, {literal(UNREGISTERED_SCHEMA_ERROR)}, 'the columns cannot hold a record of its schema')"
        return _case_by_version(errors, fallback)

    def stored(self, path: str) -> str:
        """Build SQL for the stored value at a dotted reader path, resolving aliases, for use in comparing records.

        Defaults are not applied to missing fields or unknown enum symbols, as that would make distinct records equal.
        """
        names = path.split(".")
        fallback = (
            ".".join(["record", *map(identifier, names)])
            if field_type(self.held, path)
            else "NULL"
        )
        sql_by_version = {
            n: _stored_field_sql("record", writer, self.reader, names)
            for n, writer in self.writers.items()
        }
        if target_type := field_type(self.reader.spark_type, path):
            is_compatible = fallback != "NULL" and are_merge_compatible(
                target_type, field_type(self.held, path)
            )
            fallback = (
                fallback
                if is_compatible and not isinstance(target_type, StructType)
                else typed_literal(None, target_type)
            )
        return _case_by_version(
            {version: sql for version, sql in sql_by_version.items() if sql}, fallback
        )


def conversion_to(
    target: AvroType, schemas: Sequence[AvroType], stored_type: StructType
) -> SchemaConversion:
    """Build the conversion of a ``record`` of ``stored_type`` from ``schemas[schema_number]`` to the target's fields.

    Shared fields keep their values, including nulls, and their column type, so types are never narrowed.
    """
    writers = {
        n: align_to_stored_type(schema, stored_type)
        for n, schema in enumerate(schemas)
        if are_merge_compatible(schema.spark_type, stored_type)
    }
    return SchemaConversion(
        writers, widen_reader_schema(target, list(writers.values())), stored_type
    )


def _case_by_version(
    sql_by_version: Mapping[int, str], otherwise: str | None = None
) -> str | None:
    """Build a CASE on schema version. Versions with identical SQL share a branch, so unchanged fields need no CASE."""
    versions_by_sql = defaultdict(list)
    for version, sql in sql_by_version.items():
        versions_by_sql[sql].append(version)
    otherwise = otherwise or next(iter(versions_by_sql), None)
    return case_when(
        (
            (is_in("schema_number", versions_by_sql[sql]), sql)
            for sql in versions_by_sql
            if sql != otherwise
        ),
        otherwise,
    )


class _Resolved(NamedTuple):
    """SQL for a value converted to the reader type, and for its error message if the conversion can fail."""

    value: str
    problem: str | None = None


def _error_sql(resolved: _Resolved) -> str:
    return resolved.problem or "string(NULL)"


def _typed_null(schema: AvroType) -> str:
    return typed_literal(None, schema.spark_type)


def _resolve(value: str, writer: AvroType, reader: AvroType, path: str) -> _Resolved:
    """Resolve a value of any writer type to the reader type. ``path`` identifies it in error messages."""
    has_multiple_members = len(writer.members) > 1
    value_cases, error_cases = [], []
    for index, member in enumerate(writer.members):
        member_sql = f"{value}.member{index}" if has_multiple_members else value
        resolved = _resolve_union_member(member_sql, member, reader, path)
        value_cases.append((f"{member_sql} IS NOT NULL", resolved.value))
        error_cases += (
            [(f"{member_sql} IS NOT NULL", resolved.problem)]
            if resolved.problem
            else []
        )
    if writer.nullable and not reader.nullable:
        error_cases.append(
            (
                f"{value} IS NULL",
                literal(f"{path} is null, which the schema does not allow"),
            )
        )
    propagates_null = len(value_cases) == 1 and not isinstance(
        reader.spark_type, StructType
    )
    value_sql = (
        value_cases[0][1]
        if propagates_null
        else case_when(value_cases, _typed_null(reader))
    )
    return _Resolved(value_sql, case_when(error_cases) if error_cases else None)


def _resolve_union_member(
    value: str, writer: AvroType, reader: AvroType, path: str
) -> _Resolved:
    """Resolve a non-null, non-union value to the matching branch of the reader type."""
    branch = reader.option_for(writer)
    if branch is None:
        return _Resolved(
            _typed_null(reader),
            literal(f"{path} has no place for a written {writer.name or writer.kind}"),
        )
    resolved = _convert_to_branch(value, writer, branch, path)
    if len(reader.members) == 1:
        return resolved
    members = {
        f"member{n}": resolved.value if member is branch else _typed_null(member)
        for n, member in enumerate(reader.members)
    }
    return resolved._replace(value=named_struct(members))


def _convert_to_branch(
    value: str, writer: AvroType, branch: AvroType, path: str
) -> _Resolved:
    if branch.kind == "record":
        fields = {
            field.name: _field(value, writer, field, path) for field in branch.fields
        }
        errors = ", ".join(field.problem for field in fields.values() if field.problem)
        record = named_struct({name: field.value for name, field in fields.items()})
        return _Resolved(record, f"coalesce({errors})" if errors else None)
    if branch.item:
        return _resolve_collection(value, writer, branch, path)
    if removed_symbols := [
        symbol for symbol in writer.symbols if symbol not in branch.symbols
    ]:
        if branch.default_symbol is not None:
            return _Resolved(
                f"IF({is_in(value, removed_symbols)}, {literal(branch.default_symbol)}, {value})"
            )
        return _Resolved(
            value,
            f"IF({is_in(value, removed_symbols)}, {literal(f'{path} has no symbol ')} || {value}, NULL)",
        )
    if (writer.kind, branch.kind) == ("bytes", "string"):
        utf8_error = literal(f"{path} is not valid UTF-8")
        return _Resolved(
            _cast(value, branch),
            f"IF(is_valid_utf8({_cast(value, branch)}), NULL, {utf8_error})",
        )
    return _Resolved(_cast(value, branch))


def _cast(value: str, schema: AvroType) -> str:
    return f"CAST({value} AS {schema.spark_type.simpleString()})"


def _field(record: str, writer: AvroType, field: AvroField, path: str) -> _Resolved:
    path = f"{path}.{field.name}"
    if writer_field := writer.field_for(field):
        return _resolve(
            f"{record}.{identifier(writer_field.name)}",
            writer_field.type,
            field.type,
            path,
        )
    error = (
        None if field.has_default else literal(f"{path} is missing and has no default")
    )
    return _Resolved(typed_literal(field.default, field.type.spark_type), error)


def _resolve_collection(
    value: str, writer: AvroType, branch: AvroType, path: str
) -> _Resolved:
    """Resolve an array or map. Prefer a plain cast, since a lambda disables whole-stage code generation."""
    item = _resolve("item", writer.item, branch.item, f"{path}[]")
    function, items = (
        ("transform_values", f"map_values({value})")
        if branch.kind == "map"
        else ("transform", value)
    )
    transform_sql = f"{function}({value}, {'(name, item)' if branch.kind == 'map' else 'item'} -> {item.value})"
    return _Resolved(
        (
            _cast(value, branch)
            if item.value == _cast("item", branch.item)
            else transform_sql
        ),
        item.problem and f"array_max(transform({items}, item -> {item.problem}))",
    )


def _stored_field_sql(
    value: str, writer: AvroType, reader: AvroType, names: Sequence[str]
) -> str | None:
    """Build the ``SchemaConversion.stored`` SQL for one version, or return None if either schema lacks the field."""
    kinds = [member.kind for member in (*writer.members, *reader.members)]
    if names and kinds == ["record", "record"]:
        field = next(
            (field for field in reader.members[0].fields if field.name == names[0]),
            None,
        )
        writer_field = field and writer.members[0].field_for(field)
        return writer_field and _stored_field_sql(
            f"{value}.{identifier(writer_field.name)}",
            writer_field.type,
            field.type,
            names[1:],
        )
    if names and not field_type(reader.spark_type, ".".join(names)):
        return None
    value_sql = (
        value
        if kinds == ["enum", "enum"]
        else _resolve(value, writer, reader, "").value
    )
    return ".".join([f"({value_sql})", *map(identifier, names)])
