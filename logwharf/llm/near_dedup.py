"""Near-duplicate detection using Order MinHash, with candidate pairs verified by banded alignment.

Two documents form an edge if they share a signature and meet the word-level edit similarity threshold. The clusters
are exactly the connected components of that graph, but most pairs in a bucket are never compared:

1. Exact duplicates are collapsed before any comparison.
2. Each text is aligned with the leader of each of its buckets, which connects a near-duplicate group of any size.
3. In buckets that still span multiple clusters, only cross-cluster pairs are compared, in tiles of bounded size and
   after pruning with a cheap lower bound on edit distance. A pair is aligned only in its first shared bucket, and a
   tile returns only the edges that merge two clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from logwharf.frames import broadcast_if_small
from logwharf.llm.alignment import max_edit_distance, are_similar
from logwharf.llm.batches import map_chunks
from logwharf.llm.columns import (
    aggregate_for_skew_join,
    unused_column_name,
    text_or_empty,
)
from logwharf.llm.components import connected_components, with_component
from logwharf.llm.order_minhash import (
    OrderMinHash,
    hash_with_occurrence_index,
    word_symbols,
)
from logwharf.llm.tiles import block_counts, compare_in_tiles, with_blocks
from logwharf.sources.workspace import materialize

_SKETCH_TYPE = pa.struct(
    [("digest", pa.binary()), ("signatures", pa.list_(pa.int64()))]
)
# Per-row overhead in words, which limits the number of very short texts in a block.
_WORDS_PER_ROW = 64
_PARITY_BITS_PER_WORD = 8


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    ``similarity`` is the minimum edit similarity: 1 - word edit distance / word count of the longer text. Unless
    ``hashing`` is set, the number of hash tables is chosen so that pairs at the threshold, with randomly placed edits,
    have a false negative rate of about ``miss_probability``. The rate is much lower for more similar pairs. Each task
    holds two blocks of about ``block_words`` words; that setting does not affect the result.
    """

    similarity: float = 0.8
    miss_probability: float = 0.04
    hashing: OrderMinHash | None = None
    block_words: int = 2**19

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("similarity and miss_probability must lie between 0 and 1")

    @property
    def min_hash(self) -> OrderMinHash:
        return self.hashing or OrderMinHash.finding(
            self.similarity, self.miss_probability
        )


def with_duplicate_clusters(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` in each duplicate cluster, and ``kept``, which flags that document.

    Full texts are compared word by word, ignoring case and whitespace. Null, empty and blank texts are duplicates of
    each other. Rows with the same ID count as one document, which can match on any of their texts. Rows with a null ID
    are not compared, have no cluster and are kept. Empty input produces empty output. Output columns overwrite input
    columns of the same name. Aligning a pair takes O(length * edit distance) time: a few seconds for 200,000 words
    where every seventh word differs.
    """
    return with_component(
        docs, _find_duplicate_clusters(docs, config), "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one unmodified row per cluster of ``with_duplicate_clusters``, plus all rows with a null ID.

    If multiple rows share the cluster's lowest ID, the one with the longest text is kept. Ties are broken by text
    hash, so the selected text does not depend on partitioning.
    """
    duplicate_id_col = unused_column_name(docs)
    duplicates = (
        _find_duplicate_clusters(docs, config)
        .filter("node <> component")
        .select(F.col("node").alias(duplicate_id_col))
    )
    canonical_docs = docs.filter(F.col("doc_id").isNotNull()).join(
        duplicates, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )
    longest_row = F.max_by(
        F.struct("*"), F.struct(F.octet_length("text"), F.xxhash64("text"))
    )
    deduplicated = (
        canonical_docs.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def _find_duplicate_clusters(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return the connected components of the documents that have an exact or near duplicate."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    # Rows with the same ID may have different texts, so bucket members are keyed by (doc_id, version).
    texts = texts.withColumn("version", F.hash("text"))
    sketch = map_chunks(
        F.col("text"), lambda: partial(_compute_sketches, config.min_hash), _SKETCH_TYPE
    )
    sketches = materialize(
        texts.withColumn("sketch", sketch).select("doc_id", "version", "sketch.*")
    )

    member_key = F.struct("doc_id", "version")
    originals = aggregate_for_skew_join(
        sketches, ["digest"], original=F.min(member_key), rows=F.count("*")
    ).filter("rows > 1")
    exact_duplicates = materialize(
        sketches.join(originals, "digest")
        .filter(member_key != F.col("original"))
        .select("doc_id", "version", F.col("original.doc_id").alias("original_id"))
    )
    memberships = _find_candidate_buckets(
        sketches.join(exact_duplicates, ["doc_id", "version"], "left_anti")
    )

    candidate_keys = broadcast_if_small(memberships.select("member.*").distinct())
    symbols = map_chunks(F.col("text"), lambda: word_symbols, pa.list_(pa.int32()))
    candidate_texts = texts.join(candidate_keys, ["doc_id", "version"], "left_semi")
    words = materialize(
        candidate_texts.select(
            member_key.alias("member"), symbols.alias("words")
        ).dropDuplicates(["member"])
    )

    leader_clusters = materialize(
        connected_components(_find_leader_edges(memberships, words, config))
    )
    cross_cluster_edges = _find_cross_cluster_edges(
        memberships, words, leader_clusters, config
    )
    return connected_components(
        leader_clusters.union(cross_cluster_edges).union(
            exact_duplicates.select("doc_id", "original_id")
        )
    )


def _compute_sketches(hashing: OrderMinHash, texts: pa.Array) -> pa.Array:
    sequences = _to_numpy_arrays(word_symbols(texts))
    digests = pa.array([xxh3_128_digest(symbols) for symbols in sequences], pa.binary())
    signatures = pa.array(
        [hashing.signatures(symbols) for symbols in sequences], pa.list_(pa.int64())
    )
    return pa.StructArray.from_arrays([digests, signatures], type=_SKETCH_TYPE)


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return each ``member`` of every non-singleton ``bucket``, with the bucket's minimum member as ``leader``."""
    entries = sketches.select(
        F.struct("doc_id", "version").alias("member"),
        F.explode("signatures").alias("bucket"),
    )
    candidate_buckets = aggregate_for_skew_join(
        entries, ["bucket"], size=F.count("*")
    ).filter("size > 1")
    members = materialize(entries.join(candidate_buckets, "bucket", "left_semi"))
    return materialize(
        members.join(
            aggregate_for_skew_join(members, ["bucket"], leader=F.min("member")),
            "bucket",
        )
    )


def _find_leader_edges(
    memberships: DataFrame, words: DataFrame, config: NearDedupConfig
) -> DataFrame:
    def verify_pairs(pairs: pa.StructArray) -> pa.Array:
        sequence_pairs = zip(
            _to_numpy_arrays(pairs.field("words")),
            _to_numpy_arrays(pairs.field("leader_words")),
        )
        return pa.array(
            [
                are_similar(left, right, config.similarity)
                for left, right in sequence_pairs
            ],
            pa.bool_(),
        )

    pairs = (
        memberships.filter("member <> leader")
        .select("member", "leader")
        .distinct()
        .join(words, "member")
        .join(words.toDF("leader", "leader_words"), "leader")
    )
    is_similar = map_chunks(
        F.struct("words", "leader_words"), lambda: verify_pairs, pa.bool_()
    )
    return pairs.filter(is_similar).selectExpr(
        "member.doc_id", "leader.doc_id AS leader_id"
    )


def _find_cross_cluster_edges(
    memberships: DataFrame,
    words: DataFrame,
    clusters: DataFrame,
    config: NearDedupConfig,
) -> DataFrame:
    """Find the edges that the leader pass missed, between texts in the same bucket but different clusters."""
    weights = words.select("member", (F.size("words") + _WORDS_PER_ROW).alias("weight"))
    assignments = weights.join(
        clusters, F.col("member.doc_id") == F.col("node"), "left"
    ).select(
        "member", "weight", F.coalesce("component", "member.doc_id").alias("class_id")
    )
    members = materialize(
        memberships.filter("member <> leader")
        .drop("leader")
        .join(assignments, "member")
    )
    members_with_counts = members.join(
        block_counts(members, F.col("weight"), config.block_words), "bucket"
    )
    texts = (
        with_blocks(members_with_counts, F.xxhash64("member"))
        .join(words, "member")
        .drop("member", "weight")
    )
    return compare_in_tiles(
        texts,
        partial(_link_clusters_in_tile, config.similarity, config.min_hash),
        "one long, other long",
    )


def _link_clusters_in_tile(
    similarity: float,
    hashing: OrderMinHash,
    tile: pa.Table,
    first: np.ndarray,
    second: np.ndarray,
) -> pa.Table:
    """Return the pairs of clusters to merge within a tile, skipping pairs that are already connected.

    An edit removes at most one word from a text's multiset and adds at most one. Candidates can therefore be pruned:
    the Hamming distance between two texts' word parities plus their length difference is at most twice their edit
    distance.
    """
    sequences = _to_numpy_arrays(tile["words"].combine_chunks())
    lengths = np.array([len(symbols) for symbols in sequences])
    parities = _compute_word_parities(
        sequences, 64 * (1 + _PARITY_BITS_PER_WORD * int(lengths.mean()) // 64)
    )
    cluster_ids = tile["class_id"].to_numpy().copy()
    edges = []
    signatures = cache(lambda row: hashing.signatures(sequences[row]))

    def is_first_shared_bucket(left: int, right: int) -> bool:
        return (
            signatures(left)[(signatures(left) == signatures(right)).argmax()]
            == tile["bucket"][0].as_py()
        )

    for row in first:
        candidates = second[(second > row) & (cluster_ids[second] != cluster_ids[row])]
        length_diffs = np.abs(lengths[candidates] - lengths[row])
        max_edits = max_edit_distance(
            np.maximum(lengths[candidates], lengths[row]), similarity
        )
        candidates = candidates[length_diffs <= max_edits]
        max_hamming = (2 * max_edits - length_diffs)[length_diffs <= max_edits]
        for candidate in candidates[
            np.bitwise_count(parities[candidates] ^ parities[row]).sum(axis=1)
            <= max_hamming
        ]:
            should_align = cluster_ids[candidate] != cluster_ids[
                row
            ] and is_first_shared_bucket(row, candidate)
            if should_align and are_similar(
                sequences[row], sequences[candidate], similarity
            ):
                edges.append((cluster_ids[row], cluster_ids[candidate]))
                cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[row]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": dst})


def _compute_word_parities(sequences: list[np.ndarray], num_bits: int) -> np.ndarray:
    """Hash each text's (word, occurrence index) pairs into ``num_bits`` bins and pack the parity of each bin's count."""
    bins_per_text = (
        (hash_with_occurrence_index(symbols) % num_bits).astype(np.int64)
        for symbols in sequences
    )
    return np.array(
        [
            np.packbits(np.bincount(bins, minlength=num_bits) % 2)
            for bins in bins_per_text
        ]
    ).view(np.uint64)
