"""File formats supported by a store.

A format writes rows of ``folder`` and a ``record`` struct in a single Spark job, regardless of the folder count.
Each folder becomes a partition directory ``_folder=<escaped folder>``, which publishing moves to its final path.
If present, ``file_bucket`` selects a bucket subfolder and ``file_order`` sets the sort order within each file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logwharf.frames import create_lookup_table
from logwharf.functions.paths import (
    BUCKET_COLUMN,
    strip_internal_subfolders,
    strip_path_prefix,
    decode_file_uri,
)
from logwharf.functions.text import byte_slice
from logwharf.metering import Meter
from logwharf.session import preserve_write_parallelism
from logwharf.sources.filesystem import file_system

_FOLDER_COLUMN = "_folder"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each task commits its own files. The output is not published until the whole job has succeeded.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Target file count per folder; None lets the data size determine it.
FileCounts = Mapping[str, int] | None


class StoreFormat(Protocol):
    """File format interface for a store. ``keeps_fields`` is true if it stores record fields, not just text."""

    ending: str
    keeps_fields: bool

    def for_schema(self, schema_text: str) -> StoreFormat:
        """Return this format configured for a registered Avro schema, which its files may be able to embed."""

    def write(
        self,
        df: DataFrame,
        path: str,
        files: FileCounts = None,
        meter: Meter | None = None,
    ) -> None:
        """Write rows to a new path, partitioned by folder, with the file counts given in ``files``.

        Write tasks report metrics to ``meter``, if given, and each file name includes its task number.
        """

    def read(
        self,
        spark: SparkSession,
        root: str,
        paths: Sequence[str],
        record_type: str | StructType,
    ) -> DataFrame:
        """Read the data files in ``paths`` as rows of ``folder``, folder-relative ``file_name`` and ``record``."""

    def record_types(
        self, spark: SparkSession, paths: Sequence[str]
    ) -> list[StructType]:
        """Return schemas that together cover all fields in the given files."""


def folder_to_partition_dir(folder: str) -> str:
    """Return the name of the partition directory that holds a folder's files."""
    return f"{_FOLDER_COLUMN}={quote(folder, safe='')}"


def partition_dir_to_folder(name: str) -> str | None:
    """Return the folder for a partition directory name, or None for marker files and other entries."""
    column, _, escaped = name.partition("=")
    if column != _FOLDER_COLUMN:
        return None
    return "" if escaped == _NULL_PARTITION else unquote(escaped)


def with_file_number(df: DataFrame, files: Mapping[str, int]) -> DataFrame:
    """Number files consecutively across folders, and assign each row to one of its folder's files by ``spread``."""
    file_ranges = list(
        zip(files, files.values(), accumulate(files.values(), initial=0))
    )
    ranges_df = create_lookup_table(
        df.sparkSession, file_ranges, "folder string, files int, first int"
    )
    file_number = (
        "int(first + pmod(spread, files))"
        if max(files.values(), default=1) > 1
        else "first"
    )
    return df.join(ranges_df, "folder").selectExpr(
        *df.drop("spread").columns, f"{file_number} AS file_number"
    )


def record_as_text(df: DataFrame) -> str:
    """Return SQL that serializes a record: its original text if it has a ``record_text`` field, otherwise JSON."""
    return (
        "record.record_text"
        if "record_text" in df.schema["record"].dataType.names
        else "to_json(record)"
    )


@dataclass(frozen=True)
class FileFormat:
    """A Spark file data source with its file extension and options."""

    source: str
    ending: str
    options: Mapping[str, str] = field(default_factory=dict)
    gathers_folders: bool = True
    keeps_fields: bool = True

    def for_schema(self, schema_text: str) -> FileFormat:
        return self

    def for_few_folders(self) -> FileFormat:
        """Return a copy that skips the shuffle by folder, so each task writes its own file per folder."""
        return replace(self, gathers_folders=False)

    def write(
        self,
        df: DataFrame,
        path: str,
        files: FileCounts = None,
        meter: Meter | None = None,
    ) -> None:
        """Write rows to a new path, partitioned by folder.

        By default, adaptive query execution sizes the files: it coalesces small folders into one task and
        splits a skewed folder across many. Passing ``files`` instead fixes each folder's file count, and
        rows are distributed among those files by the ``spread`` column.
        """
        spark = df.sparkSession
        options = self._write_options(df)
        bucket_cols, sort_cols = (
            [name] if name in df.columns else []
            for name in ("file_bucket", "file_order")
        )
        columns = [
            "folder",
            *bucket_cols,
            *sort_cols,
            *(meter.columns if meter else ()),
            f"{self._record(df)} AS record",
        ]
        if files is not None:
            total_files = sum(files.values())
            max_files = max(files.values(), default=1)
            # One task per full file, and at most one file per folder in each task; small folders share tasks.
            num_tasks = max(
                max_files,
                total_files - len(files),
                min(total_files, spark.sparkContext.defaultParallelism),
            )
            df = with_file_number(
                df.selectExpr(*columns, "spread"), files
            ).repartitionById(num_tasks, "file_number")
        elif self.gathers_folders:
            df = df.selectExpr(*columns).hint("rebalance", "folder", *bucket_cols)
        else:
            df = df.selectExpr(*columns)
        if meter:
            max_records_per_file = options.get(
                "maxRecordsPerFile", spark.conf.get("spark.sql.files.maxRecordsPerFile")
            )
            df = meter.watching(
                df,
                " || '/' || ".join(["folder", *bucket_cols]),
                int(max_records_per_file),
            )
        partition_cols = dict(
            zip([_FOLDER_COLUMN, BUCKET_COLUMN], ["folder", *bucket_cols])
        )
        sorted_df = (
            df.sortWithinPartitions("folder", *bucket_cols, *sort_cols)
            if sort_cols
            else df
        )
        output_df = sorted_df.selectExpr(
            *(f"{column} AS {name}" for name, column in partition_cols.items()),
            "record.*",
        )
        writer = output_df.write.partitionBy(*partition_cols).options(
            **_COMMITTER_V2_OPTIONS
        )
        with preserve_write_parallelism(spark):
            writer.format(self.source).options(
                **file_system(spark, path).write_options, **options
            ).save(path)

    def _write_options(self, df: DataFrame) -> Mapping[str, str]:
        return self.options

    def _record(self, df: DataFrame) -> str:
        return "record"

    def read(
        self,
        spark: SparkSession,
        root: str,
        paths: Sequence[str],
        record_type: str | StructType,
    ) -> DataFrame:
        """Recursively read the non-hidden files with this format's extension."""
        reader = (
            spark.read.format(self.source).schema(record_type).options(**self.options)
        )
        df = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{self.ending}"
        ).load(list(paths))
        # This runs for every row, so extract the folder by byte offsets rather than a string search.
        prefix_length = (
            len(file_system(spark, root).hadoop_path(root).toUri().toString().encode())
            + 1
        )
        folder_length = f"octet_length(_metadata.file_path) - octet_length(_metadata.file_name) - {prefix_length + 1}"
        folder = strip_internal_subfolders(
            byte_slice("_metadata.file_path", prefix_length, folder_length)
        )
        file_name = decode_file_uri(
            strip_path_prefix(
                "_metadata.file_path", f"{prefix_length} + octet_length({folder})"
            )
        )
        return df.selectExpr(
            f"{decode_file_uri(folder)} AS folder",
            f"{file_name} AS file_name",
            "struct(*) AS record",
        )

    def record_types(
        self, spark: SparkSession, paths: Sequence[str]
    ) -> list[StructType]:
        reader = spark.read.format(self.source).options(
            mergeSchema=True, **self.options
        )
        return [reader.load(list(paths)).schema] if paths else []


PARQUET = FileFormat("parquet", "parquet")
JSON_LINES = FileFormat(
    "json", "json", {"lineSep": "\n", "encoding": "UTF-8", "mode": "FAILFAST"}
)


class _TextFileFormat(FileFormat):
    def _record(self, df: DataFrame) -> str:
        return f"named_struct('record_text', {record_as_text(df)})"


def text_format(delimiter: str = "\n", codec: str = "deflate") -> FileFormat:
    """Return a format that writes unquoted, delimiter-terminated text and reads it back as ``record_text``."""
    if not delimiter:
        raise ValueError(
            "text files need a delimiter, or their records could not be told apart"
        )
    extensions = {"none": "txt", "deflate": "deflate", "snappy": "snappy", "gzip": "gz"}
    return _TextFileFormat(
        "text",
        extensions[codec],
        {"lineSep": delimiter, "compression": codec},
        keeps_fields=False,
    )
