"""Ordered window calculations that scale to groups of any size.

A window over an entire log partition would run in a single task. Instead, each group is split into blocks
of bounded size. Windows run within each block, and cross-block calculations use one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logwharf.frames import aggregate, with_columns

# Positions are unique within a group, so a block of 2**16 positions holds at most that many rows.
BLOCK_BITS = 16


def block_id_sql(position_col: str, block_bits: int = BLOCK_BITS) -> str:
    """Build SQL for the block ID of an offset or line number."""
    return f"shiftright({position_col}, {block_bits})"


def over(group: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    return f"OVER (PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)} {frame})"


def preceding_sum_sql(value: str, group: Sequence[str], order: Sequence[str]) -> str:
    """Build SQL for a running total that excludes the current row and is 0 for the first row."""
    return f"coalesce(sum({value}) {over(group, order, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}, 0)"


def repartition_by_block(df: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Repartition by ``block_keys`` for a join with the block summaries, dropping rows with null join keys.

    Making the join's implicit filter explicit gives both sides the same plan, so they share one scan and one shuffle.
    """
    return df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in block_keys)
    ).repartition(*block_keys)


def with_previous_position(
    df: DataFrame,
    output_col: str,
    group: Sequence[str],
    position_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the previous position within each row's group, or null for the first row.

    Rows are read and shuffled once, so they should be narrow. All columns must be orderable.
    """
    block_keys = [*group, "block"]
    repartitioned_df = repartition_by_block(
        with_columns(df, block=block_id_sql(position_col, block_bits)), block_keys
    )
    # Aggregate whole rows; otherwise column pruning would give the summary its own scan and shuffle.
    last_rows_df = aggregate(
        repartitioned_df,
        block_keys,
        last_row=f"max(struct({position_col} AS position, struct(*) AS columns))",
    )
    previous_block_df = last_rows_df.selectExpr(
        *block_keys, f"lag(last_row.position) {over(group, ['block'])} AS carried"
    )
    lagged_df = with_columns(
        repartitioned_df,
        **{output_col: f"lag({position_col}) {over(block_keys, [position_col])}"},
    )
    return with_columns(
        lagged_df.join(previous_block_df, block_keys),
        **{output_col: f"coalesce({output_col}, carried)"},
    ).drop("block", "carried")


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: str,
    group: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, ordered by the ``block`` columns, then ``order``."""
    block_keys = [*group, *block]
    block_totals_df = aggregate(df, block_keys, total=f"sum({value})")
    cumulative_df = block_totals_df.selectExpr(
        *block_keys, f"{preceding_sum_sql('total', group, block)} AS carried"
    )
    partial_sums_df = with_columns(
        df, **{output_col: preceding_sum_sql(value, block_keys, order)}
    )
    return with_columns(
        partial_sums_df.join(cumulative_df, block_keys),
        **{output_col: f"{output_col} + carried"},
    ).drop("carried")
