"""Pre-filter rows at scan time, before a join whose other side has too many keys to broadcast.

Implements a split-block Bloom filter (Putze et al., 2007) stored as a table. Each key sets one bit in every word of
one block, so the filter is built with an aggregation and probed with a broadcast join on the block index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.frames import aggregate, get_small_table_row_limit
from logwharf.sources.workspace import materialize

_WORD_COLUMNS = [f"bloom_word_{index}" for index in range(8)]
# With 512-bit blocks, this gives a false positive rate of about 1 in 5,000.
_KEYS_PER_BLOCK = 24


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``block_count`` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, key_count: int) -> BloomFilter:
        """Build a filter sized for about ``key_count`` values of the SQL expression ``key``. Null is a regular value.

        The block count is capped at the broadcast row limit, which suits 12 million keys by default. Beyond that, the
        false positive rate rises, reaching about 1 in 6 at four times as many keys.
        """
        block_count = max(
            1,
            min(
                math.ceil(key_count / _KEYS_PER_BLOCK),
                get_small_table_row_limit(df.sparkSession),
            ),
        )
        word_aggs = {word: f"bit_or({mask})" for word, mask in _bit_masks(key).items()}
        return cls(
            materialize(
                aggregate(
                    df,
                    [f"{_block_index(key, block_count)} AS bloom_block"],
                    **word_aggs,
                )
            ),
            block_count,
        )

    def passing(self, df: DataFrame, key: str) -> DataFrame:
        """Keep rows whose key is in the filter, plus false positives. The key type must match the filter's key type."""
        bit_checks = (
            f"({word} & {mask}) <> 0" for word, mask in _bit_masks(key).items()
        )
        condition = " AND ".join(
            [f"bloom_block = {_block_index(key, self.block_count)}", *bit_checks]
        )
        return df.join(F.broadcast(self.blocks), F.expr(condition), "left_semi")


def _block_index(key: str, block_count: int) -> str:
    return f"pmod(xxhash64(0, {key}), {block_count})"


def _bit_masks(key: str) -> dict[str, str]:
    """Return SQL for the key's single-bit mask in each word of its block, chosen by six bits of a second hash."""
    return {
        word: f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * index}) & 63))"
        for index, word in enumerate(_WORD_COLUMNS)
    }
