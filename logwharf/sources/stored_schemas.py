"""Read files written with different schema versions, each with a read schema that preserves all its data.

Versions that only add, drop or rename fields share a scan. Incompatible versions, such as one that changes a numeric
field to a union, need separate scans. In that case the narrow schema ID column is read first to group the files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logwharf.formats.avro_schema import AvroType, merge_struct_types
from logwharf.formats.avro_versions import (
    widen_reader_schema,
    align_to_stored_type,
    are_merge_compatible,
)
from logwharf.frames import aggregate, collect_bounded, with_columns
from logwharf.functions.paths import leading_segments
from logwharf.functions.sql import case_when, is_in
from logwharf.operators.conversion import SchemaConversion
from logwharf.sources.registry import SchemaVersion
from logwharf.sources.store import FILE_PATH, SCHEMA_ID, Store

_VERSION_NAME = f"{leading_segments('folder', 1)} || '/' || record._schema_id"


def widen_schema(
    schema: AvroType,
    versions: Iterable[SchemaVersion],
    declared: StructType | None = None,
) -> AvroType:
    """Widen a schema to fit all versions of its topic and any wider numeric types in the declared record type."""
    writer_schemas = [version.schema for version in versions if version.schema]
    if declared and are_merge_compatible(schema.spark_type, declared):
        writer_schemas.append(align_to_stored_type(schema, declared))
    return widen_reader_schema(schema, writer_schemas)


class Scan(NamedTuple):
    """Rows from ``Store.read`` plus ``schema_number``, the index of their writer schema (null if unregistered)."""

    rows: DataFrame
    writers: Mapping[int, AvroType]

    def conversion_to(self, reader_schema: AvroType) -> SchemaConversion:
        return SchemaConversion(
            self.writers, reader_schema, self.rows.schema["record"].dataType
        )


@dataclass
class _ScanGroup:
    """Files that can share a scan, with their schema versions and merged record type."""

    record_type: StructType
    versions: set[str] = field(default_factory=set)
    files: list[str] = field(default_factory=list)


class StoredSchemas:
    """The possible schema versions of each topic folder's files, plus the metadata fields added by jobs."""

    def __init__(
        self,
        versions: Mapping[str, Sequence[SchemaVersion]],
        added: StructType,
        declared: StructType | None = None,
    ):
        usable = {
            f"{topic}/{v.schema_id}": (v, topic)
            for topic in versions
            for v in versions[topic]
            if v.schema
        }
        self._added = (
            merge_struct_types([added, StructType.fromDDL(SCHEMA_ID)])
            if usable
            else added
        )
        self._writers = {name: version.schema for name, (version, _) in usable.items()}
        # Compaction may have widened the numeric types in a version's files to fit the other versions.
        self._types = {
            name: widen_schema(version.schema, versions[topic], declared).spark_type
            for name, (version, topic) in usable.items()
        }

    def scans(self, store: Store, folders: Sequence[str]) -> list[Scan]:
        """Return as few scans as schema compatibility allows, and at least one. Each file is in exactly one scan."""
        if all(
            are_merge_compatible(*pair)
            for pair in combinations(set(self._types.values()), 2)
        ):
            return [self.scan_together(store, folders)]
        groups = self._layouts(store, folders) or [_ScanGroup(self._added)]
        return [
            self._numbered(
                store.read(group.record_type, group.files), sorted(group.versions)
            )
            for group in groups
        ]

    def scan_together(
        self, store: Store, folders: Sequence[str], declared: StructType | None = None
    ) -> Scan:
        """Return a single scan using the merged schema of all versions. It fails on files with incompatible types."""
        record_type = merge_struct_types(
            [*filter(None, [declared]), self._added, *self._types.values()]
        )
        compatible = [
            name
            for name, spark_type in self._types.items()
            if are_merge_compatible(spark_type, record_type)
        ]
        return self._numbered(store.read(record_type, folders), compatible)

    def _layouts(self, store: Store, folders: Sequence[str]) -> list[_ScanGroup]:
        ids_expr = f"sort_array(collect_set({_VERSION_NAME}))"
        files_by_versions = defaultdict(list)
        for path, names in collect_bounded(
            aggregate(store.read(self._added, folders), [FILE_PATH], ids=ids_expr),
            "files",
        ):
            files_by_versions[
                tuple(name for name in names if name in self._types)
            ].append(path)
        groups: list[_ScanGroup] = []
        for names, files in sorted(files_by_versions.items()):
            record_type = merge_struct_types(
                [self._added, *map(self._types.get, names)]
            )
            if not (
                group := next(
                    (
                        g
                        for g in groups
                        if are_merge_compatible(record_type, g.record_type)
                    ),
                    None,
                )
            ):
                groups.append(group := _ScanGroup(record_type))
            group.record_type = merge_struct_types([group.record_type, record_type])
            group.versions.update(names)
            group.files += sorted(files)
        return groups

    def _numbered(self, df: DataFrame, version_names: Iterable[str]) -> Scan:
        names_by_writer = defaultdict(list)
        for name in version_names:
            names_by_writer[self._writers[name]].append(name)
        index_expr = case_when(
            (is_in("version", names), str(i))
            for i, names in enumerate(names_by_writer.values())
        )
        versioned_df = (
            with_columns(df, version=_VERSION_NAME) if names_by_writer else df
        )
        indexed_df = with_columns(
            versioned_df, schema_number=f"int({index_expr})"
        ).drop("version")
        return Scan(indexed_df, dict(enumerate(names_by_writer)))
