"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"

ResultColumns = Callable[[Column], dict[str, Column]]


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    name = "_result"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: ResultColumns
) -> DataFrame:
    """Add or replace the columns that ``derive_columns`` computes from ``value``."""
    temp_name = unused_column_name(df)
    return (
        df.withColumn(temp_name, value)
        .withColumns(derive_columns(F.col(temp_name)))
        .drop(temp_name)
    )


def with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: dict[str, Column],
    derive_columns: ResultColumns,
) -> DataFrame:
    """Left join a lookup table, then add or replace the columns derived from the matching row.

    ``join_keys`` maps each key column of ``lookup_df`` to an expression on ``df``; the comparison is null-safe.
    ``derive_columns`` receives the matching row as a struct, or null if there is no match.
    """
    temp_name = unused_column_name(df)
    match = F.col(temp_name)
    condition = reduce(
        and_, (value.eqNullSafe(match[key]) for key, value in join_keys.items())
    )
    joined_df = df.join(
        lookup_df.select(F.struct("*").alias(temp_name)), condition, "left"
    )
    return joined_df.withColumns(derive_columns(match)).drop(temp_name)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Aggregate by key, for joining back to rows whose keys may be heavily skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Returning the keys
    as aggregates hides the output partitioning, which forces the join to shuffle this small side too.
    """
    group_exprs = {f"_{key}": F.col(key) for key in keys}
    agg_exprs = {key: F.any_value(key) for key in keys} | aggregations
    grouped = df.groupBy(*(value.alias(name) for name, value in group_exprs.items()))
    return grouped.agg(*(value.alias(name) for name, value in agg_exprs.items())).drop(
        *group_exprs
    )
