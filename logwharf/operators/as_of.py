"""A skew-tolerant as-of join.

An equi-join with a time filter is quadratic for hot keys, and a window partitioned by key sends each hot key to a
single task. Instead, each key's rows are split into time blocks. Windows run within blocks, and only each block's
last row and row count are carried forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, union_all, with_columns
from logwharf.functions.clock import floor_to
from logwharf.operators.ordered import over


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Returns each left row once, adding ``match`` (the right row as a struct, or null) and ``matches`` (the number of
    right rows for the key up to that time). For equal times, the greatest ``tiebreakers`` win. Null keys and times
    never match. Times must be integers. ``block_size`` is the time span of a key's rows that one task sorts; it does
    not affect the result.
    """
    common_exprs = [
        f"{key} AS key",
        f"{floor_to(time_col, block_size)} AS block",
        f"{time_col} AS time",
    ]
    block_key = ["key", "block"]
    left_rows = left.selectExpr(*common_exprs, "struct(*) AS asker")
    rank_expr = f"struct({', '.join([time_col, *tiebreakers])}) AS rank"
    right_rows = right.selectExpr(
        *common_exprs, rank_expr, "struct(*) AS match", "1L AS matches"
    ).dropna(subset=["key", "time"])

    combined = union_all([left_rows.select(block_key), right_rows], fill_missing=True)
    blocks = aggregate(
        combined,
        block_key,
        match="max_by(match, rank)",
        matches="sum(matches)",
        asked="any(rank IS NULL)",
    )
    prior_matches = _forward_fill_matches(
        blocks,
        over(["key"], ["block"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"),
    )
    # Rows carried over from earlier blocks have a null time, so they sort first within their block.
    carryover = prior_matches.filter("asked AND matches > 0").drop("asked")

    all_rows = union_all([left_rows, right_rows, carryover], fill_missing=True)
    filled = _forward_fill_matches(
        all_rows,
        over(block_key, ["time", "rank NULLS LAST"], "ROWS UNBOUNDED PRECEDING"),
    )
    return filled.filter("asker IS NOT NULL").selectExpr(
        "asker.*", "match", "coalesce(matches, 0) AS matches"
    )


def _forward_fill_matches(df: DataFrame, window: str) -> DataFrame:
    return with_columns(
        df, match=f"last(match, TRUE) {window}", matches=f"sum(matches) {window}"
    )
