"""Streaming sources over Parquet tables, for backfilling from existing data or tailing a growing table."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logwharf.functions.clock import floor_to
from logwharf.sources.filesystem import file_system
from logwharf.sources.workspace import Workspace, write_table

BATCH_BYTES = 64 * 2**30


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a directory's existing and new Parquet files in place, in batches of at most ``max_batch_bytes``.

    A file that exceeds the limit is read as its own batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def split_by_arrival(df: DataFrame, arrival_expr: str, num_partitions: int) -> str:
    """Write a copy range-partitioned by arrival and return its path, so a single-file table can span batches."""
    output_dir = Workspace.scratch(df.sparkSession, "split").path("files")
    write_table(df.repartitionByRange(num_partitions, F.expr(arrival_expr)), output_dir)
    return output_dir


def replay_in_order(
    df: DataFrame, arrival_ms_expr: str, period_ms: int
) -> Iterator[DataFrame]:
    """Replay a copy of a table in arrival order, yielding the same stream after each period's rows are added.

    Processing all available data after each yield produces one batch per period. Use this for jobs that depend on
    arrival order, since a table's files are not guaranteed to be ordered.
    """
    spark = df.sparkSession
    workspace = Workspace.scratch(df.sparkSession, "replay")
    fs = file_system(spark, workspace.root)
    pending_dir = workspace.path("waiting")
    source_dir = workspace.path("arrived")
    periods_df = df.selectExpr("*", f"{floor_to(arrival_ms_expr, period_ms)} AS period")
    periods_df.write.options(**fs.write_options).partitionBy("period").parquet(
        pending_dir
    )
    fs.make_folder(source_dir)
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )
    for start_ms in sorted(
        int(name.partition("=")[2]) for name in fs.names(pending_dir, folders_only=True)
    ):
        fs.rename(f"{pending_dir}/period={start_ms}", f"{source_dir}/{start_ms}")
        yield stream_df
