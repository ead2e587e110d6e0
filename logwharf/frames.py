"""General DataFrame helpers shared by the whole library."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logwharf.functions.sql import named_struct
from logwharf.sources.workspace import materialize

# Spark config key and default for the maximum rows to collect or broadcast. The default is tens of MB of narrow rows.
SMALL_TABLE_SETTING = "spark.logwharf.smallTableRows"
SMALL_TABLE_ROWS = 500_000


def with_columns(frame: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns defined by SQL expressions."""
    return frame.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def with_columns_evaluated_once(frame: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown copies a regular column's expression into each filter on it, which would
    re-parse a payload for every predicate. Filters on a generator's output are not pushed down.
    """
    return frame.selectExpr("*", f"inline(array({named_struct(columns)}))")


def aggregate(frame: DataFrame, keys: Iterable[str], **agg_exprs: str) -> DataFrame:
    """Group by columns or aliased expressions and compute the given SQL aggregations."""
    return frame.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def union_all(frames: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null if ``fill_missing`` is set."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), frames)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few Python rows. Its size is known and reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def create_lookup_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a lookup DataFrame from Python rows, with a broadcast hint unless it exceeds the row limit."""
    lookup_df = create_local_df(spark, rows, schema)
    return (
        F.broadcast(lookup_df)
        if len(rows) <= get_small_table_row_limit(spark)
        else lookup_df
    )


def collect_bounded(frame: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame, such as settings or folders, raising ``ValueError`` if it exceeds the row limit."""
    max_rows = get_small_table_row_limit(frame.sparkSession)
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"more than {max_rows} {description}; split the job, or raise {SMALL_TABLE_SETTING}"
        )
    return rows


def collect_distinct(frame: DataFrame, expression: str) -> list:
    """Collect the distinct values of a low-cardinality expression, such as topic or folder."""
    return [
        row[0]
        for row in collect_bounded(
            frame.selectExpr(expression).distinct(), f"values of {expression}"
        )
    ]


def pinned(frame: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame, keeping it in memory if small and materializing it as a table otherwise."""
    return _to_local_df_if_small(frame) or materialize(frame)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow join input and add a broadcast hint if it is within the row limit.

    Spark cannot tell that an aggregate of a large table is small until it has started shuffling the other
    side. An input over the limit is materialized as a table and uses a shuffle join with AQE skew handling.
    """
    local_df = _to_local_df_if_small(frame)
    return F.broadcast(local_df) if local_df else materialize(frame)


def _to_local_df_if_small(frame: DataFrame) -> DataFrame | None:
    max_rows = get_small_table_row_limit(frame.sparkSession)
    head = frame.limit(max_rows + 1).toArrow()
    return (
        None
        if head.num_rows > max_rows
        else frame.sparkSession.createDataFrame(head, frame.schema)
    )


def get_small_table_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows this session may collect or broadcast."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_ROWS)))
