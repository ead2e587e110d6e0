"""Replay a DataFrame as an ordered stream, restarting the query before each batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logwharf.functions.sql import literal
from logwharf.sources.filesystem import file_system
from logwharf.sources.workspace import Workspace


def replay(
    df: DataFrame,
    arrival_expr: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = 3,
) -> None:
    """Replay ``df`` through a streaming job in roughly equal batches, ordered by the numeric ``arrival_expr``.

    ``start_query`` must return a query that terminates once all available data is processed. The query
    is restarted for each batch and resumes from its checkpoint alone.
    """
    spark = df.sparkSession
    workspace = Workspace.scratch(spark, "replay")
    fs = file_system(spark, workspace.root)
    staging_dir = workspace.path("waiting")
    input_dir = workspace.path("inbox")

    percentiles = ", ".join(f"{i / batches}D" for i in range(1, batches + 1))
    upper_bounds = (
        df.selectExpr(
            f"percentile_approx(double({arrival_expr}), array({percentiles}), 100)"
        ).first()[0]
        or []
    )
    batch_expr = " + ".join(
        [
            "0",
            *(
                f"int(double({arrival_expr}) > {literal(bound)})"
                for bound in upper_bounds[:-1]
            ),
        ]
    )
    batched_df = df.selectExpr("*", f"{batch_expr} AS batch")
    batched_df.write.options(**fs.write_options).partitionBy("batch").parquet(
        staging_dir
    )

    fs.make_folder(input_dir)
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    for i, partition_dir in enumerate(fs.names(staging_dir, folders_only=True)):
        fs.rename(f"{staging_dir}/{partition_dir}", f"{input_dir}/{i}")
        start_query(stream_df).awaitTermination()
    workspace.remove(workspace.root)
