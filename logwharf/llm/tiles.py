"""Tiled pairwise comparison of rows within buckets that may be too large for a single task.

Rows in the same class are already known to match and need no comparison. A bucket's heaviest class is partitioned into
dedicated blocks and its remaining rows into other blocks, each of bounded weight. A tile is a pair of blocks, at most
one of which belongs to the heaviest class. Every pair of rows from different classes is thus compared in exactly one
tile, a bucket's tiles are distributed across the cluster, and work grows only linearly with the size of a huge class.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.llm.columns import aggregate_for_skew_join

# Takes a tile's rows and the row indices of its two blocks, which are equal when a block is paired with itself.
TileFunction = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def block_counts(df: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Return the ``main_class`` of each ``bucket`` and the number of ``main_blocks`` and ``other_blocks`` it needs.

    Rows with a null ``class_id`` are treated as singletons.
    """
    class_weights = df.groupBy("bucket", "class_id").agg(F.sum(weight).alias("weight"))
    heaviest_class = F.max(
        F.when(F.col("class_id").isNotNull(), F.struct("weight", "class_id"))
    )
    main_weight = F.coalesce(heaviest_class["weight"], F.lit(0))
    return aggregate_for_skew_join(
        class_weights,
        ["bucket"],
        main_class=heaviest_class["class_id"],
        main_blocks=F.ceil(main_weight / block_weight),
        other_blocks=F.ceil((F.sum("weight") - main_weight) / block_weight),
    )


def with_blocks(df: DataFrame, row_hash: Column) -> DataFrame:
    """Add a hash-assigned ``block`` and its partner block count, ``partners``, to rows joined with ``block_counts``.

    A bucket with null counts is a single block. Rows in buckets that contain only one class are dropped.
    """
    in_main_class = F.col("class_id") == F.col("main_class")
    other_blocks = F.coalesce("other_blocks", F.lit(1))
    main_blocks = F.coalesce("main_blocks", F.lit(0))
    block_cols = {
        "block": F.when(
            in_main_class, other_blocks + F.pmod(row_hash, main_blocks)
        ).otherwise(F.pmod(row_hash, other_blocks)),
        "partners": F.when(in_main_class, other_blocks).otherwise(
            other_blocks + main_blocks
        ),
    }
    return (
        df.filter(other_blocks > 0)
        .withColumns(block_cols)
        .drop("main_class", "main_blocks", "other_blocks")
    )


def compare_in_tiles(df: DataFrame, compare: TileFunction, schema: str) -> DataFrame:
    """Apply ``compare`` to each tile of the output of ``with_blocks`` and return the combined results."""

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        blocks = tile["block"].to_numpy()
        return compare(
            tile, *(np.flatnonzero(blocks == block.as_py()) for block in key[1:])
        )

    paired = df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    tiled = paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return (
        tiled.drop("partner", "partners")
        .groupBy("bucket", "low", "high")
        .applyInArrow(compare_tile, schema)
    )
