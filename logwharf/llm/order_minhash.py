"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_digest

from logwharf.llm.batches import list_array, mix64

_HASH_BATCH_SIZE = 2**21
# An odd constant with well-distributed bits: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15


def word_symbols(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words and hash them to 32 bits. A text with no words yields one empty word."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    hashes = np.frombuffer(
        b"".join(map(xxh32_digest, encoded.dictionary.cast(pa.binary()).to_pylist())),
        "<i4",
    )
    return list_array(
        hashes[encoded.indices.to_numpy()], words.value_lengths().to_numpy()
    )


def hash_with_occurrence_index(values: np.ndarray) -> np.ndarray:
    """Hash each (value, occurrence index) pair to 64 bits, so that repeated values get distinct hashes."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    occurrence_indices = np.empty(len(values), np.uint64)
    occurrence_indices[order] = np.arange(len(values)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return mix64(values.astype(np.uint64) + occurrence_indices * _MULTIPLIER)


@dataclass(frozen=True)
class OrderMinHash:
    """A family of ``tables`` hash functions, each selecting a text's ``sampled`` k-mers with the smallest hashes.

    A k-mer is ``kmer_words`` consecutive words, and a signature hashes the selected k-mers in text order. Two texts
    whose k-mers have Jaccard similarity J and appear in the same order share a signature with probability
    ``1 - (1 - J**sampled)**tables``.
    """

    kmer_words: int = 5
    sampled: int = 3
    tables: int = 48
    seed: int = 0

    @classmethod
    def finding(
        cls,
        similarity: float,
        miss_probability: float,
        kmer_words: int = 5,
        sampled: int = 2,
    ) -> OrderMinHash:
        """Create an instance with enough tables for a false negative rate of ``miss_probability`` at ``similarity``.

        Assumes scattered edits, which change more k-mers than adjacent edits do: only a fraction
        ``similarity ** kmer_words`` remain intact.
        """
        intact_fraction = similarity**kmer_words
        collision_prob = (intact_fraction / (2 - intact_fraction)) ** sampled
        num_tables = (
            math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        return cls(kmer_words, sampled, num_tables)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One multiplier per table. Each is odd, so multiplying by it permutes the hash space."""
        return (
            mix64(
                (np.arange(1, self.tables + 1, dtype=np.uint64) + (self.seed << 32))
                * _MULTIPLIER
            )
            | 1
        )

    def signatures(self, symbols: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit signature per table. A text shorter than ``kmer_words`` is a single k-mer."""
        symbols = symbols.astype(np.uint64)
        kmer_length = min(self.kmer_words, len(symbols))
        kmers = np.zeros(len(symbols) - kmer_length + 1, np.uint64)
        for offset in range(kmer_length):
            kmers = (kmers + symbols[offset : offset + len(kmers)]) * _MULTIPLIER
        kmer_hashes = hash_with_occurrence_index(mix64(kmers))

        batch_size = math.ceil(_HASH_BATCH_SIZE / len(kmer_hashes))
        min_positions = [
            self._least(kmer_hashes, self._multipliers[i : i + batch_size])
            for i in range(0, self.tables, batch_size)
        ]
        signatures = self._multipliers
        for positions in np.sort(np.hstack(min_positions), axis=0):
            signatures = mix64(signatures + kmer_hashes[positions])
        return signatures.view(np.int64)

    def _least(self, kmer_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the positions of the smallest hashes under each permutation, with one column per permutation."""
        permuted = multipliers[:, None] * kmer_hashes
        positions = []
        for _ in range(min(self.sampled, len(kmer_hashes))):
            positions.append(permuted.argmin(axis=1))
            permuted[np.arange(len(multipliers)), positions[-1]] = 2**64 - 1
        return np.array(positions)
