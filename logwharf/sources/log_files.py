"""A Parquet-backed message log that prunes files using an interval index of the offsets in each file."""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from logwharf.frames import (
    aggregate,
    create_local_df,
    create_lookup_table,
    pinned,
    with_columns,
)
from logwharf.functions.messages import PARTITION_KEY
from logwharf.functions.paths import decode_file_uri
from logwharf.functions.sql import is_in
from logwharf.session import limit_listing_parallelism
from logwharf.sources.filesystem import file_system, literal_pattern
from logwharf.sources.message_log import (
    MESSAGE_COLUMNS,
    SpanPrunedLog,
    compute_offset_spans,
)
from logwharf.sources.workspace import write_table

# Maximum file paths per batch. Above this, indexing takes multiple passes and reads fall back to the whole path.
FILES_AT_ONCE = 100_000

_FILE_COLUMNS = "file_path string, size_bytes bigint, modified_ms bigint"
_FILE_COLUMN_NAMES = ["file_path", "size_bytes", "modified_ms"]
_INDEX_ENTRY_COLUMNS = f"""{_FILE_COLUMNS}, pass_no int, topic string, partition_id bigint, hour_ms bigint, earliest bigint, latest bigint,
    messages bigint, arrived_ms bigint"""
_FULL_INDEX_SUFFIX = "-whole"


class LogFiles(SpanPrunedLog):
    """A log stored in a Parquet file or folder. A read opens only the files whose spans overlap its offset ranges.

    Spans are computed with a column-pruned scan whenever bounds are requested. ``IndexedLog`` persists them instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__()
        self.spark, self.path = spark, path

    def oldest_part(
        self, ranges: DataFrame, topics: Sequence[str], offsets: int
    ) -> DataFrame:
        """Return each partition's ``end_offset`` for the oldest data that fits within the ``offsets`` limit.

        Files are selected in arrival order, in hourly chunks. At least one chunk is selected even if it is too large.
        """
        spans = self._overlapping(ranges, topics)
        chunk_key = ["file_path", "hour_ms"]
        chunks = aggregate(
            spans,
            chunk_key,
            size="sum(double(high - low))",
            arrived_ms="min(arrived_ms)",
        )
        # Take a file's arrival time from its largest chunk, so a few bad timestamps cannot distort it.
        timestamped_df = with_columns(
            chunks,
            file_ms="max_by(arrived_ms, (size, hour_ms)) OVER (PARTITION BY file_path)",
        )
        oldest_chunks = (
            timestamped_df.orderBy("file_ms", *chunk_key).limit(FILES_AT_ONCE).collect()
        )
        num_chunks = bisect_right(
            list(accumulate(row.size for row in oldest_chunks)), offsets
        )
        selected_df = create_lookup_table(
            self.spark,
            oldest_chunks[: max(num_chunks, 1)],
            "file_path string, hour_ms bigint",
        )
        return aggregate(
            spans.join(selected_df, chunk_key), PARTITION_KEY, end_offset="max(high)"
        )

    def _find_spans(self, topics: Sequence[str]) -> DataFrame:
        return _file_spans(self._open().filter(is_in("topic", topics)))

    def _holding(self, spans: DataFrame) -> DataFrame:
        files = [
            row.file_path
            for row in spans.select("file_path")
            .distinct()
            .limit(FILES_AT_ONCE + 1)
            .collect()
        ]
        return self._open(sorted(files) if len(files) <= FILES_AT_ONCE else None)

    def _open(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the given files, or all files by default. Partition columns are populated in both cases."""
        reader = self.spark.read.schema(MESSAGE_COLUMNS)
        if files and files != [file_system(self.spark, self.path).qualified(self.path)]:
            reader = reader.option("basePath", self.path)
        with limit_listing_parallelism(self.spark):
            df = reader.parquet(
                *map(literal_pattern, [self.path] if files is None else files)
            )
        return df.select(StructType.fromDDL(MESSAGE_COLUMNS).names)


class IndexedLog(LogFiles):
    """A log that persists its offset spans in a separate folder, so each file is scanned for spans only once.

    Each indexing pass adds a table, committed with a single rename. Replaced files are reindexed and deleted files
    are ignored. After ``max_passes``, the next pass compacts all live entries into a full snapshot, and earlier
    tables are no longer read. The log itself is never modified. Only one job may update an index at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, index_folder: str, max_passes: int = 32
    ):
        super().__init__(spark, path)
        self._folder = index_folder
        self._max_passes = max_passes
        self._files = file_system(spark, index_folder)

    @property
    def passes(self) -> int:
        """The latest ``pass_no``, or 0 if there have been no passes."""
        return int(max(self._tables(), default="0").removesuffix(_FULL_INDEX_SUFFIX))

    def update(self) -> DataFrame:
        """Index new files and return the offset spans of every current file (see ``compute_offset_spans``)."""
        listing = pinned(self._listing())
        while (
            new_files := listing.join(self._entries(), _FILE_COLUMN_NAMES, "left_anti")
            .limit(FILES_AT_ONCE)
            .collect()
        ):
            spans = _file_spans(self._open([file.file_path for file in new_files]))
            # Files without messages get a placeholder entry so they are not rescanned.
            self._add_pass(
                create_local_df(self.spark, new_files, _FILE_COLUMNS).join(
                    spans, "file_path", "left"
                ),
                listing,
            )
            if len(new_files) < FILES_AT_ONCE:
                break
        return (
            self._entries()
            .filter("topic IS NOT NULL")
            .join(listing, _FILE_COLUMN_NAMES, "left_semi")
        )

    def _find_spans(self, topics: Sequence[str]) -> DataFrame:
        return self.update().filter(is_in("topic", topics))

    def _listing(self) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            files = _with_recursive_lookup(self.spark.read.format("binaryFile")).load(
                literal_pattern(self.path)
            )
        path = decode_file_uri("_metadata.file_path")
        modified_ms = "unix_millis(modificationTime)"
        return files.selectExpr(path, "length", modified_ms).toDF(*_FILE_COLUMN_NAMES)

    def _tables(self) -> list[str]:
        """List the index tables from the latest full snapshot onward."""
        names = [
            name
            for name in self._files.names(self._folder, folders_only=True)
            if name[0].isdigit()
        ]
        return names[
            max(
                (
                    i
                    for i, name in enumerate(names)
                    if name.endswith(_FULL_INDEX_SUFFIX)
                ),
                default=0,
            ) :
        ]

    def _entries(self) -> DataFrame:
        paths = (literal_pattern(f"{self._folder}/{name}") for name in self._tables())
        return _with_recursive_lookup(
            self.spark.read.schema(_INDEX_ENTRY_COLUMNS)
        ).parquet(*paths)

    def _add_pass(self, entries: DataFrame, listing: DataFrame) -> None:
        pass_no = self.passes + 1
        is_snapshot = len(self._tables()) >= self._max_passes
        entries = with_columns(entries, pass_no=str(pass_no))
        if is_snapshot:
            entries = entries.unionByName(
                self._entries().join(listing, _FILE_COLUMN_NAMES, "left_semi")
            )
        staging_path = f"{self._folder}/_{uuid.uuid4().hex}"
        write_table(entries, staging_path)
        self._files.rename(
            staging_path,
            f"{self._folder}/{pass_no:09}{_FULL_INDEX_SUFFIX if is_snapshot else ''}",
        )


def _with_recursive_lookup(reader: DataFrameReader) -> DataFrameReader:
    return reader.option("recursiveFileLookup", True)


def _file_spans(messages: DataFrame) -> DataFrame:
    return with_columns(
        compute_offset_spans(messages, "_metadata.file_path AS file_path"),
        file_path=decode_file_uri("file_path"),
    )
