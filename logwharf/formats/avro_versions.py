"""Schema evolution helpers for Avro records stored in columnar files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from logwharf.formats.avro_schema import AvroField, AvroType

# Lossless numeric widenings that are supported when reading files.
_WIDER_TYPES = {"int": AvroType("long"), "float": AvroType("double")}


def are_merge_compatible(left: DataType, right: DataType) -> bool:
    """Return whether files of two record types can be read in one scan using their ``merge_struct_types`` schema."""
    if isinstance(left, StructType) and isinstance(right, StructType):
        if "member0" in left.names + right.names and left.names != right.names:
            return False
        field_pairs = [
            (a, b) for a in left for b in right if a.name.lower() == b.name.lower()
        ]
        return all(
            a.name == b.name and are_merge_compatible(a.dataType, b.dataType)
            for a, b in field_pairs
        )
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return are_merge_compatible(left.elementType, right.elementType)
    if isinstance(left, MapType) and isinstance(right, MapType):
        return are_merge_compatible(left.valueType, right.valueType)
    widenings = (
        {AvroType(kind).spark_type, wider.spark_type}
        for kind, wider in _WIDER_TYPES.items()
    )
    return left == right or {left, right} in widenings


def align_to_stored_type(schema: AvroType, stored_type: DataType) -> AvroType:
    """Align a schema to a stored column type by dropping fields the column lacks and widening numeric types."""
    if schema.kind == "record":
        common_fields = [
            field for field in schema.fields if field.name in stored_type.names
        ]
        return replace(
            schema,
            fields=tuple(
                replace(
                    f, type=align_to_stored_type(f.type, stored_type[f.name].dataType)
                )
                for f in common_fields
            ),
        )
    if schema.kind == "union" and len(schema.members) > 1:
        member_types = {
            member: field.dataType
            for member, field in zip(schema.members, stored_type)
            if member.kind not in _WIDER_TYPES
        }
        return replace(
            schema,
            branches=tuple(
                align_to_stored_type(b, member_types[b]) if b in member_types else b
                for b in schema.branches
            ),
        )
    if schema.kind == "union":
        return replace(
            schema,
            branches=tuple(
                align_to_stored_type(branch, stored_type) for branch in schema.branches
            ),
        )
    if schema.item:
        return replace(
            schema,
            item=align_to_stored_type(
                schema.item,
                (
                    stored_type.valueType
                    if schema.kind == "map"
                    else stored_type.elementType
                ),
            ),
        )
    return (
        wider
        if (wider := _WIDER_TYPES.get(schema.kind)) and wider.spark_type == stored_type
        else schema
    )


def widen_reader_schema(reader: AvroType, writers: Sequence[AvroType]) -> AvroType:
    """Widen a reader schema to accept values that Avro resolution would reject or drop, e.g. from newer writers.

    The result keeps the reader's fields and branches, is nullable wherever a writer is, and uses the writers' wider
    numeric types. Renames are mapped back to the reader's names using the aliases that the writers declare.
    """
    writer_members = [member for writer in writers for member in writer.members]
    options = [
        _widen_union_branch(option, reader, writer_members) for option in reader.options
    ]
    if not reader.nullable and any(writer.nullable for writer in writers):
        options.append(AvroType("null"))
    return (
        AvroType("union", branches=tuple(options))
        if reader.kind == "union" or len(options) > 1
        else options[0]
    )


def _widen_union_branch(
    branch: AvroType, reader: AvroType, writer_members: Sequence[AvroType]
) -> AvroType:
    if wider := _WIDER_TYPES.get(branch.kind):
        return (
            wider
            if wider in writer_members and not reader.option_for(wider)
            else branch
        )
    if branch.name:
        branch = _with_aliases(
            branch,
            [member.name for member in writer_members if member.option_for(branch)],
        )
    matches = [
        member
        for member in writer_members
        if member.kind == branch.kind and branch.option_for(member)
    ]
    item = branch.item and widen_reader_schema(
        branch.item, [member.item for member in matches]
    )
    return replace(
        branch,
        item=item,
        fields=tuple(_widen_field(field, matches) for field in branch.fields),
    )


def _widen_field(field: AvroField, writers: Sequence[AvroType]) -> AvroField:
    field = _with_aliases(
        field,
        [
            f.name
            for writer in writers
            for f in writer.fields
            if field.name in f.aliases
        ],
    )
    source_types = [
        source.type for writer in writers if (source := writer.field_for(field))
    ]
    return replace(field, type=widen_reader_schema(field.type, source_types))


def _with_aliases[Named: (AvroType, AvroField)](
    node: Named, aliases: Sequence[str]
) -> Named:
    return replace(
        node,
        aliases=(*node.aliases, *sorted(set(aliases) - {node.name, *node.aliases})),
    )
