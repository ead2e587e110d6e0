"""Embedding deduplication with random-hyperplane LSH (Charikar, 2002), cosine similarity and connected components.

Exact duplicates are collapsed first. Each hash table buckets the remaining vectors by the signs of a few random
projections. Only an id and a 128-bit sign sketch are shuffled to every table. A full vector is sent only to buckets
where its sketch is close to another, and exact cosine similarities are computed there as matrix products in tiles of
bounded size. A pair is counted only in the first table where it collides, and each tile emits one row per linked
vector rather than one per pair.

Vectors within half the threshold angle of the same centroid are all linked to each other. A large group of
near-duplicates is therefore treated as a clique, and its members are compared only with vectors outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.llm.batches import list_array, map_chunks
from logwharf.llm.columns import (
    aggregate_for_skew_join,
    unused_column_name,
    with_lookup,
)
from logwharf.llm.components import connected_components, with_component
from logwharf.llm.tiles import block_counts, compare_in_tiles, with_blocks
from logwharf.sources.workspace import materialize

_MIN_SIGNATURE_BITS = 4
_SKETCH_BITS = 128
# Fraction of the false-negative budget allocated to the sketch filter; the hash tables get the rest.
_SKETCH_SHARE = 0.1
# Only the largest hot buckets get a centroid. The rest fall back to pairwise comparison, with the same result.
_MAX_CENTROIDS = 256


@dataclass(frozen=True)
class CosineDedupSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``miss_probability`` is the false-negative rate for a pair exactly at the threshold. Signature length grows with
    the data so that a bucket holds about ``bucket_rows`` unrelated vectors, and hash tables are added to maintain
    that rate. Each task holds two blocks of about ``block_rows`` vectors.
    """

    threshold: float = 0.93
    miss_probability: float = 1e-4
    bucket_rows: int = 256
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    def layout(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and hyperplanes per table for ``n_vectors`` vectors with the same label."""
        bits = max(_MIN_SIGNATURE_BITS, (n_vectors // self.bucket_rows).bit_length())
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(
                math.log((1 - _SKETCH_SHARE) * self.miss_probability)
                / math.log1p(-collision_prob)
            ),
            bits,
        )

    @property
    def sketch_radius(self) -> int:
        """The Hamming distance cutoff that keeps the sketch filter within its false-negative budget."""
        p_flip = math.acos(self.threshold) / math.pi
        bits = _SKETCH_BITS
        tail_probs = accumulate(
            math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n)
            for n in range(bits, 0, -1)
        )
        return bits - sum(
            prob <= _SKETCH_SHARE * self.miss_probability for prob in tail_probs
        )


@dataclass(frozen=True)
class _SearchPlan:
    """Deduplication settings together with LSH parameters sized for the input."""

    rules: CosineDedupSettings
    tables: int
    bits: int

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each hash table."""
        signs = self._signs(unit_vectors, self.tables * self.bits, [self.rules.seed])
        return signs.reshape(-1, self.tables, self.bits) @ (1 << np.arange(self.bits))

    def hashes(self) -> Column:
        """Return an array of each ``embedding``'s ``signatures``, followed by the two 64-bit halves of its sketch."""
        return map_chunks(
            F.col("embedding"), lambda: self._hashes, pa.list_(pa.int64())
        )

    def _hashes(self, vectors: pa.ListArray) -> pa.Array:
        hashes = np.empty((len(vectors), self.tables + _SKETCH_BITS // 64), np.int64)
        for rows, unit_vectors in _group_by_dimension(vectors):
            sketches = np.packbits(
                self._signs(unit_vectors, _SKETCH_BITS, [self.rules.seed, 1]), axis=1
            ).view(np.int64)
            hashes[rows] = np.hstack([self.signatures(unit_vectors), sketches])
        return list_array(hashes.ravel(), [hashes.shape[1]] * len(vectors))

    @staticmethod
    def _signs(unit_vectors: np.ndarray, n_planes: int, seed: list[int]) -> np.ndarray:
        return (
            unit_vectors
            @ np.random.default_rng(seed).standard_normal(
                (unit_vectors.shape[1], n_planes)
            )
            > 0
        )


def with_embedding_components(
    vectors: DataFrame, settings: CosineDedupSettings = CosineDedupSettings()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a DataFrame with ``vec_id``, ``embedding`` and ``label``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the minimum id in the connected component,
    and ``kept`` is true for the vector with that id. Only vectors with the same dimension and label are compared,
    in double precision, and the threshold is inclusive. A row has no links if its id, label or vector is null, or if
    the vector is empty, all zeros or has a null or non-finite element. Duplicate rows count as separate vectors, and
    rows with the same id share a component. Empty input gives an empty result. Output columns overwrite input columns
    of the same name.
    """
    vec_id = F.col("vec_id")
    embedding = F.col("embedding")
    valid = vectors.filter(_is_valid_embedding()).select(
        vec_id.cast("long"), _digest().alias("digest"), "label", embedding
    )
    distinct = materialize(
        valid.groupBy("digest").agg(
            F.min(vec_id).alias("first_id"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in ("label", "embedding")),
        )
    )
    links = materialize(_find_links(distinct, settings))

    duplicates = distinct.filter("copies > 1")
    duplicate_links = valid.join(
        duplicates.select("digest", "first_id"), "digest"
    ).select(vec_id, "first_id")
    components = connected_components(
        links.select("first_id", "anchor_id").union(duplicate_links)
    )
    link_counts = links.select("digest", "n_links").union(
        duplicates.selectExpr("digest", "copies - 1")
    )
    digest_col = unused_column_name(vectors)
    with_link_counts = with_lookup(
        vectors.withColumn(digest_col, F.when(_is_valid_embedding(), _digest())),
        aggregate_for_skew_join(link_counts, ["digest"], n_links=F.sum("n_links")),
        {"digest": F.col(digest_col)},
        lambda row: {"n_links": F.coalesce(row["n_links"], F.lit(0))},
    )
    return with_component(
        with_link_counts.drop(digest_col), components, "vec_id", "component_id"
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return (
        has_id_and_label & is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _digest() -> Column:
    """Return a 128-bit hash of the label and embedding, used as the exact deduplication key."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )


def _find_links(distinct: DataFrame, settings: CosineDedupSettings) -> DataFrame:
    """Return ``digest``, ``first_id``, ``n_links`` and ``anchor_id`` for each linked vector, per tile or clique."""
    group_keys = ["label", F.size("embedding")]
    max_group_size = (
        distinct.groupBy(*group_keys).count().agg(F.max("count")).first()[0] or 0
    )
    search = _SearchPlan(settings, *settings.layout(max_group_size))

    first_table = distinct.select(
        F.struct(*group_keys, search.hashes()[0]).alias("bucket"), "embedding"
    )
    vectors = _with_cliques(
        distinct,
        _hot_bucket_centroids(first_table, settings.block_rows),
        settings.threshold,
    )
    candidates = materialize(
        vectors.join(_filter_by_sketch(vectors, search), "first_id").withColumn(
            "hashes", search.hashes()
        )
    )
    entries = candidates.withColumn("table", F.explode("tables")).select(
        F.struct(
            *group_keys, "table", F.get("hashes", F.col("table")).alias("signature")
        ).alias("bucket"),
        *("table", "digest", "first_id", "copies", "class_id", "embedding"),
    )
    blocked = _assign_blocks(entries, F.col("digest.low"), settings.block_rows)
    schema = "digest struct<high: long, low: long>, first_id long, n_links long, anchor_id long"
    return compare_in_tiles(blocked, partial(_link_tile, search), schema).union(
        _links_in_cliques(vectors)
    )


def _filter_by_sketch(vectors: DataFrame, search: _SearchPlan) -> DataFrame:
    """Return each ``first_id`` with the ``tables`` where its sketch is close to that of a vector outside its clique."""
    signatures = F.posexplode(F.slice("hashes", 1, search.tables)).alias(
        "table", "signature"
    )
    entries = (
        vectors.withColumn("hashes", search.hashes())
        .withColumns(
            {
                "space": F.xxhash64("label", F.size("embedding")),
                "front": F.col("hashes")[search.tables],
            }
        )
        .select(
            "first_id",
            "class_id",
            "space",
            "front",
            F.col("hashes")[search.tables + 1].alias("back"),
            signatures,
        )
        .withColumn(
            "bucket", F.xxhash64("space", "table").bitwiseXOR(F.col("signature"))
        )
        .drop("space", "signature")
    )
    blocked = _assign_blocks(
        entries, F.xxhash64("first_id", "front", "back"), search.rules.block_rows
    )
    matches = compare_in_tiles(
        blocked,
        partial(_filter_tile_by_sketch, search.rules.sketch_radius),
        "first_id long, table int",
    )
    return materialize(
        matches.groupBy("first_id").agg(F.collect_set("table").alias("tables"))
    )


def _assign_blocks(entries: DataFrame, row_hash: Column, block_rows: int) -> DataFrame:
    hot_buckets = block_counts(entries, F.lit(1), block_rows).filter(
        "greatest(main_blocks, other_blocks) > 1"
    )
    return with_blocks(
        entries.join(materialize(hot_buckets), "bucket", "left"), row_hash
    )


def _hot_bucket_centroids(bucketed: DataFrame, size_threshold: int) -> list[np.ndarray]:
    """Return unnormalized centroids of the largest buckets with more than ``size_threshold`` vectors."""
    sizes = bucketed.groupBy("bucket").count().filter(F.col("count") > size_threshold)
    hot_buckets = materialize(
        sizes.orderBy(F.desc("count"), "bucket").limit(_MAX_CENTROIDS)
    )
    if hot_buckets.isEmpty():
        return []
    scale = F.array_max(F.transform("embedding", lambda value: F.abs(value)))
    axis_sums = (
        bucketed.join(F.broadcast(hot_buckets), "bucket")
        .withColumn("scale", scale)
        .select(
            "bucket", "count", "scale", F.posexplode("embedding").alias("axis", "value")
        )
        .groupBy("bucket", "count", "axis")
        .agg(F.expr("sum(bigint(value / scale * 1e6)) AS total"))
    )
    centroids = axis_sums.groupBy("bucket", "count").agg(
        F.expr("sort_array(collect_list(struct(axis, total))).total")
    )
    return [
        np.array(row[-1], np.float64)
        for row in centroids.orderBy(F.desc("count"), "bucket").collect()
    ]


def _with_cliques(
    distinct: DataFrame, centroids: list[np.ndarray], threshold: float
) -> DataFrame:
    """Add ``class_id``: the index of the first centroid within half the threshold angle, or null if there is none."""
    if not centroids:
        return distinct.withColumn("class_id", F.lit(None).cast("long"))
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def assign_clique_ids(vectors: pa.ListArray) -> pa.Array:
        clique_ids = np.full(len(vectors), -1)
        for rows, unit_vectors in _group_by_dimension(vectors):
            for clique_id, centroid in reversed(list(enumerate(centroids))):
                if len(centroid) == unit_vectors.shape[1]:
                    clique_ids[
                        rows[
                            unit_vectors @ centroid
                            > min_cosine * np.linalg.norm(centroid)
                        ]
                    ] = clique_id
        return pa.array(clique_ids, mask=clique_ids < 0)

    clique_expr = map_chunks(F.col("embedding"), lambda: assign_clique_ids, pa.int64())
    return materialize(distinct.withColumn("class_id", clique_expr))


def _links_in_cliques(vectors: DataFrame) -> DataFrame:
    members = vectors.filter("class_id IS NOT NULL")
    clique_keys = ["label", "class_id"]
    cliques = aggregate_for_skew_join(
        members, clique_keys, size=F.sum("copies"), anchor_id=F.min("first_id")
    )
    return members.join(cliques, clique_keys).selectExpr(
        "digest", "first_id", "size - copies AS n_links", "anchor_id"
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and L2-normalized vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _normalize_rows(vectors.take(rows))


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension. Dividing by the maximum absolute value first avoids overflow."""
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _candidate_pair_mask(
    tile: pa.Table, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return a mask that selects each pair from the two blocks once, excluding pairs within the same clique."""
    cliques = tile["class_id"].fill_null(-1).to_numpy()
    return (first[:, None] < second) & (
        (cliques[first, None] != cliques[second]) | (cliques[second] < 0)
    )


def _filter_tile_by_sketch(
    radius: int, tile: pa.Table, first: np.ndarray, second: np.ndarray
) -> pa.Table:
    halves = (tile[name].to_numpy().view(np.uint64) for name in ("front", "back"))
    hamming_distances = sum(
        np.bitwise_count(half[first, None] ^ half[second]) for half in halves
    )
    matches = (hamming_distances <= radius) & _candidate_pair_mask(tile, first, second)
    return tile.select(["first_id", "table"]).take(
        np.union1d(first[matches.any(axis=1)], second[matches.any(axis=0)])
    )


def _link_tile(
    search: _SearchPlan, tile: pa.Table, first: np.ndarray, second: np.ndarray
) -> pa.Table:
    unit_vectors = _normalize_rows(tile["embedding"].combine_chunks())
    is_similar = unit_vectors[first] @ unit_vectors[second].T >= search.rules.threshold
    rows, columns = np.nonzero(is_similar & _candidate_pair_mask(tile, first, second))
    src, dst = first[rows], second[columns]
    for earlier_buckets in (
        search.signatures(unit_vectors).T[: tile["table"][0].as_py()]
        if len(src)
        else ()
    ):
        is_new_pair = earlier_buckets[src] != earlier_buckets[dst]
        src, dst = src[is_new_pair], dst[is_new_pair]

    copies = tile["copies"].to_numpy()
    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    result = {
        "digest": tile["digest"],
        "first_id": tile["first_id"],
        "n_links": n_links.astype(np.int64),
        "anchor_id": tile["first_id"].take(_find_component_roots(len(tile), src, dst)),
    }
    return pa.table(result).filter(n_links > 0)


def _find_component_roots(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the minimum index in each row's connected component, given ``size`` rows and edges ``zip(one, other)``."""
    parents = np.arange(size)
    while len(one):
        np.minimum.at(parents, np.maximum(one, other), np.minimum(one, other))
        while np.any(parents != parents[parents]):
            parents = parents[parents]
        unmerged = parents[one] != parents[other]
        one = parents[one[unmerged]]
        other = parents[other[unmerged]]
    return parents
