"""A file-skipping index for looking up records by key.

The index is a per-file membership filter, like a Bloom filter, but stored as sorted 48-bit key fingerprints. It takes
three or four bytes per key, is probed with an ordinary join, and has a much lower false positive rate: a Bloom filter
of that size would match every file for a batch of a million keys. Such a batch is too large to broadcast, so a Bloom
filter built from its keys is sent to the tasks instead.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logwharf.frames import (
    broadcast_if_small,
    collect_bounded,
    collect_distinct,
    create_lookup_table,
    pinned,
    get_small_table_row_limit,
    with_columns,
)
from logwharf.functions.paths import strip_internal_subfolders, parent_folder
from logwharf.functions.sql import literal
from logwharf.operators.bloom_filter import BloomFilter
from logwharf.operators.dedup import RecordKey
from logwharf.sources.file_formats import PARQUET
from logwharf.sources.staging import changing, recover
from logwharf.sources.store import FILE_PATH, Store

_FILE_COLUMNS = "file_path string, folder string, file_id bigint"
# The Parquet v2 writer uses delta encoding, which stores sorted integers compactly.
_DELTA_ENCODED_PARQUET = replace(PARQUET, options={"parquet.writer.version": "v2"})


class LookupResult(NamedTuple):
    """Result of a key lookup. Both DataFrames include the requested ``scope`` and ``record_key``.

    ``candidates`` adds each ``folder`` and ``file_path`` that the index alone cannot rule out. ``held`` adds the
    ``folder`` and ``record`` of each confirmed match.
    """

    candidates: DataFrame
    held: DataFrame


@dataclass(frozen=True)
class KeyIndex:
    """A key index stored as a hidden table in each folder, so replacing or deleting a folder also drops its index.

    Files are identified by path, size and modification time. Like compaction, an index update is a maintenance job,
    and only one may run per store at a time. ``record_type`` only needs the key fields and any fields to be returned.
    """

    store: Store
    key: RecordKey
    record_type: str | StructType
    bits: int = 48

    def update(self, folders: Iterable[str]) -> list[str]:
        """Index new or replaced data files in the folders and return their paths. No other data files are opened."""
        return self._index_new(self._data_files(folders))

    def look_up(
        self, df: DataFrame, folders: Iterable[str], scope: str = "folder"
    ) -> LookupResult:
        """Update the folders' index, then search them for the keys in ``df`` (rows of ``folder`` and ``record``).

        A key is searched for where ``scope``, a SQL expression over ``folder``, has the same value; by default, in its
        own folder. Keyless records are skipped. If the keys are small enough to broadcast, stored data is not
        shuffled. Otherwise, only rows that pass the keys' ``BloomFilter`` are shuffled.
        """
        files = self._data_files(folders)
        self._index_new(files)
        key_exprs = {"scope": scope, "record_key": self.key.as_struct}
        keyed_df = with_columns(
            df.filter(f"NOT {self.key.is_keyless}"),
            **key_exprs,
            fingerprint=self._fingerprint,
        )
        keys_df = broadcast_if_small(
            keyed_df.select(*key_exprs, "fingerprint").distinct()
        )
        key_count = keys_df.count()
        exceeds_broadcast_limit = key_count > get_small_table_row_limit(
            self.store.spark
        )
        bloom_filter = (
            BloomFilter.of(keys_df, "fingerprint", key_count)
            if exceeds_broadcast_limit
            else None
        )

        def prefilter(stored_df: DataFrame, fingerprint: str) -> DataFrame:
            return (
                bloom_filter.passing(stored_df, fingerprint)
                if bloom_filter
                else stored_df
            )

        entries = prefilter(self._entries(files), "fingerprint")
        hits = entries.join(keys_df, "fingerprint").join(self._table(files), "file_id")
        candidates = pinned(
            hits.filter(f"scope = {scope}")
            .select(*key_exprs, "folder", "file_path")
            .distinct()
        )
        records = with_columns(
            self.store.read(
                self.record_type, collect_distinct(candidates, "file_path")
            ),
            **key_exprs,
        )
        return LookupResult(
            candidates,
            prefilter(records, self._fingerprint).join(
                keys_df, list(key_exprs), "left_semi"
            ),
        )

    @property
    def _name(self) -> str:
        """The index table name. Each key definition has its own index."""
        return f"_keys-{zlib.crc32(self._fingerprint.encode()):08x}"

    @property
    def _fingerprint(self) -> str:
        """SQL for the key fingerprint. Fields are hashed as strings so that numeric type widening preserves it."""
        hash_args = ", ".join(f"string({part})" for part in self.key.parts)
        return f"shiftrightunsigned(xxhash64({hash_args}), {64 - self.bits})"

    def _data_files(self, folders: Iterable[str]) -> list[tuple[str, str, int]]:
        recover(self.store)
        listing = self.store.listing(folders).filter(
            f"endswith(file_path, {literal(self.store.format.ending)})"
        )
        columns = (
            "file_path",
            strip_internal_subfolders(parent_folder("file_path")),
            "xxhash64(file_path, size_bytes, modified_at)",
        )
        return collect_bounded(listing.selectExpr(*columns), "files")

    def _table(self, files: list[tuple[str, str, int]]) -> DataFrame:
        return create_lookup_table(self.store.spark, files, _FILE_COLUMNS)

    def _entries(self, files: list[tuple[str, str, int]]) -> DataFrame:
        """Read the index entries: ``file_id`` and fingerprint pairs, plus one null-fingerprint marker per file."""
        tables = sorted({f"{folder}/{self._name}" for _, folder, _ in files})
        return self.store.read_table(
            "file_id bigint, fingerprint bigint", tables
        ).selectExpr("record.*")

    def _index_new(self, files: list[tuple[str, str, int]]) -> list[str]:
        indexed_ids = set(
            collect_distinct(
                self._entries(files).filter("fingerprint IS NULL"), "file_id"
            )
        )
        new_files = [file for file in files if file[-1] not in indexed_ids]
        if paths := [path for path, _, _ in new_files]:
            records = self.store.read(self.record_type, paths).filter(
                f"NOT {self.key.is_keyless}"
            )
            fingerprints = records.selectExpr(
                f"{FILE_PATH} AS file_path", f"{self._fingerprint} AS fingerprint"
            )
            entries = fingerprints.join(
                self._table(new_files), "file_path"
            ).unionByName(self._table(new_files), True)
            columns = (
                f"folder || '/{self._name}' AS folder",
                "struct(file_id, fingerprint) AS record",
            )
            with changing(self.store) as staging:
                staging.write_table(
                    entries.selectExpr(*columns, "fingerprint AS file_order"),
                    _DELTA_ENCODED_PARQUET,
                )
        return paths
