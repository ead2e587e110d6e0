"""A minimal perfect hash function for 128-bit keys, using about 3.3 bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Keys that do not collide set their bit, and colliding keys move on to the next
level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

from logwharf.llm.batches import mix64

_BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash:
    """Maps n distinct keys, each a row of two unsigned 64-bit integers, to the slots 0 to n - 1."""

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        """Initialize from each level's size in bits and the bit arrays of all levels, packed into 64-bit words."""
        self.level_sizes = level_sizes
        self.words = words
        popcounts = np.bitwise_count(words)
        self._set_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a minimal perfect hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = -(-len(keys) * _BITS_PER_KEY_AND_LEVEL // 64) * 64
            positions = _hash_positions(keys, len(levels), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            if not is_singleton.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys are not distinct")
            levels.append(is_singleton)
            keys = keys[~is_singleton[positions]]
        packed = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls(
            np.array(list(map(len, levels)), np.int64), np.frombuffer(packed, "<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key outside the original key set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word_index, bit_offset = np.divmod(
                level_start + _hash_positions(keys[pending], level, size), 64
            )
            prefix_bits = self.words[word_index] << (63 - bit_offset).astype(np.uint64)
            is_set = prefix_bits >= 2**63
            slots[pending[is_set]] = (
                self._set_before[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)
