"""One-permutation MinHash document fingerprints, built from column expressions with no shuffle or Python UDF.

Shingles are hashed once and binned (Li, Owen and Zhang, 2012), empty bins are filled by optimal densification
(Shrivastava, 2017), and only the low bits of each bin are kept (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.llm.columns import let, words

_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins`` values of ``bits`` bits each, packed into 64-bit integers."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit integers, bits at most 32"
            )

    def fingerprint(self, text: Column) -> Column:
        """Fingerprint a text's set of word shingles. A text shorter than ``shingle_words`` counts as one shingle."""
        return reduce(
            let,
            [self._sorted_hashes, self._bin_minima, self._densified, self._packed],
            words(text),
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null.

        The estimate is corrected for chance collisions in the low bits of unrelated bins.
        """
        lsb_mask = (
            sum(1 << position for position in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(x: Column, y: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(x.bitwiseXOR(y), shift)
                for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda acc, bit: acc.bitwiseOR(bit), shifted).bitwiseAND(
                    lsb_mask
                )
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches),
            F.lit(0),
            lambda acc, count: acc + count,
        )
        random_baseline = self.bins * (1 - 2.0**-self.bits)
        return let(
            1 - mismatches / random_baseline,
            lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate),
        )

    def _bin(self, shingle_hash: Column) -> Column:
        """Map a hash's high bits to a zero-based bin index, preserving sort order."""
        return (
            F.shiftright(shingle_hash, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _sorted_hashes(self, tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - (self.shingle_words - 1), F.lit(1))
        )
        return F.sort_array(
            F.transform(
                starts,
                lambda start: F.xxhash64(
                    F.lit(self.seed), F.slice(tokens, start, self.shingle_words)
                ),
            )
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return a map from each non-empty bin to its minimum hash."""
        minima = F.filter(
            hashes,
            lambda value, i: (i == 0)
            | (self._bin(value) != self._bin(F.get(hashes, i - 1))),
        )
        return let(
            minima,
            lambda min_hashes: F.map_from_arrays(
                F.transform(min_hashes, self._bin), min_hashes
            ),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins from non-empty ones, rehashing with the target bin index to keep low bits independent."""

        def fill_empty_bins(values: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.coalesce(
                    value, F.xxhash64(i, self._borrowed(i, values, F.map_keys(minima)))
                ),
            )

        bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))
        return let(
            F.transform(bin_indices, lambda i: F.try_element_at(minima, i)),
            fill_empty_bins,
        )

    def _borrowed(
        self, empty_bin: Column, bin_values: Column, non_empty_bins: Column
    ) -> Column:
        """Return the value of the first non-empty bin in a random probe sequence seeded only by ``empty_bin``.

        The order in which random probes first visit the bins is a random permutation. So if all direct probes
        miss, picking the non-empty bin with the lowest hash rank is equivalent to probing further.
        """
        bin_mask = self.bins - 1

        def get_bin_value(probe_hash: Column) -> Column:
            return F.get(bin_values, probe_hash.bitwiseAND(bin_mask).cast("int"))

        def rank_bin(candidate: Column) -> Column:
            return (
                F.xxhash64(empty_bin, candidate)
                .bitwiseAND(~bin_mask)
                .bitwiseOR(candidate)
            )

        probes = [
            get_bin_value(F.xxhash64(empty_bin, F.lit(-attempt)))
            for attempt in range(1, _DIRECT_PROBES + 1)
        ]
        return F.coalesce(
            *probes, get_bin_value(F.array_min(F.transform(non_empty_bins, rank_bin)))
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits
        value_mask = 2**self.bits - 1

        def append_bits(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(value.bitwiseAND(value_mask))

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long))
        zero = F.lit(0).cast("long")
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_long), zero, append_bits
            ),
        )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``.

    Rows are processed independently and never truncated, so identical texts and duplicate rows get the same
    fingerprint. Null and blank texts are treated as the empty string. Empty input gives an empty result.
    An existing ``fingerprint`` column is overwritten.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(F.col("text")))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )
