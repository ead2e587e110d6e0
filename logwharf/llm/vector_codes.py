"""Product quantization (Jégou et al., 2011) to one byte per subvector, trained with dual-tree Lloyd iterations.

Every iteration uses the full dataset. K-d trees are built once per batch of vectors and materialized to shared
storage with their bounding boxes and sums. Each iteration reads the trees and shuffles only one codebook's worth of
partial sums per task. All arithmetic is on integers, so the result does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.frames import create_local_df
from logwharf.llm.batches import list_array, set_default_arrow_batch_size
from logwharf.llm.columns import with_derived_columns
from logwharf.llm.dual_tree import CodebookTree, KdTree, build_tree, squared_norms
from logwharf.sources.workspace import materialize, write_table

# Storage dtype of each tree array. Components are clipped to fit in 32 bits.
_TREE_DTYPES = KdTree(points="<i4", counts="<i4", low="<i4", high="<i4", sums="<i8")
_TREE_SCHEMA = ", ".join(["part long", *(f"{name} binary" for name in KdTree._fields)])


@dataclass(frozen=True)
class QuantizationConfig:
    """Product quantization settings.

    Each component x is converted to ``floor(scale * x)``, and each vector is split into ``parts`` equal subvectors.
    Each subspace has a codebook of ``entries`` centroids, trained for ``rounds`` iterations. ``leaf_points`` is the
    minimum number of subvectors per tree leaf and does not affect the result.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    leaf_points: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.scale, self.leaf_points) < 1
            or not 1 <= self.entries <= 256
        ):
            raise ValueError(
                "parts, scale and leaf_points must be positive, and an entry's index must fit a byte"
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids, stored in ``components`` and indexed by subspace, centroid and dimension."""

    components: np.ndarray
    rules: QuantizationConfig

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new single-row Parquet table that other jobs can load to decode codes and encode new vectors."""
        config_schema = ", ".join(
            f"{field.name} long" for field in fields(QuantizationConfig)
        )
        row = (
            list(self.components.shape),
            self.components.ravel().tolist(),
            *astuple(self.rules),
        )
        write_table(
            create_local_df(
                spark,
                [row],
                f"shape array<long>, components array<long>, {config_schema}",
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by ``save``."""
        saved = spark.read.parquet(path).first().asDict()
        components = np.array(saved.pop("components"), np.int64).reshape(
            saved.pop("shape")
        )
        return cls(components, QuantizationConfig(**saved))

    def split(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into integer subvectors, indexed by subspace, vector and dimension.

        Vectors are zero-padded or truncated to the codebooks' total dimension. Components are clipped so that a
        vector's squared error fits in 64 bits; the bound is about 46,000 for 64 dimensions at scale 4096.
        """
        num_subspaces, _, sub_dim = self.components.shape
        dim = num_subspaces * sub_dim
        vectors = pc.list_slice(vectors, 0, dim)
        matrix = np.zeros((len(vectors), dim))
        matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        limit = (math.isqrt(2**61 // dim) - 2) / self.rules.scale
        scaled = np.floor(matrix.clip(-limit, limit) * self.rules.scale).astype(
            np.int64
        )
        return np.ascontiguousarray(
            scaled.reshape(-1, num_subspaces, sub_dim).swapaxes(0, 1)
        )


def is_encodable() -> Column:
    """Check that ``embedding`` is non-null and contains only non-null, finite values."""
    return F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    ).eqNullSafe(True)


def learn_codebooks(
    vectors: DataFrame, config: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Train codebooks on all encodable (``vec_id``, ``embedding``) rows. Other columns are ignored.

    Centroids are initialized from the vectors with the smallest ids, with ties broken by embedding and null ids last.
    Too few vectors yield fewer centroids, and an empty input yields none. Each iteration assigns every subvector to
    its nearest centroid (lowest index on ties) and updates each non-empty cluster's centroid to its mean, rounded
    down. Rows are not deduplicated. The dimension is the longest vector's, rounded up to a multiple of ``parts``.
    """
    set_default_arrow_batch_size(vectors.sparkSession)
    valid_vectors = vectors.select("vec_id", "embedding").filter(is_encodable())
    max_dim = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    codebooks = Codebooks(
        np.zeros((config.parts, 0, math.ceil(max_dim / config.parts)), np.int64), config
    )
    seeds = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(config.entries)
        .toArrow()
    )
    if not seeds.num_rows:
        return codebooks
    codebooks = replace(
        codebooks, components=codebooks.split(seeds["embedding"].combine_chunks())
    )
    trees = materialize(_build_trees(valid_vectors, codebooks))
    for _ in range(config.rounds):
        codebooks = _refine_codebooks(codebooks, trees)
    return codebooks


def with_codes(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (the nearest centroid's index, one byte per subvector) and ``error`` (sum of squared distances).

    The lowest index wins ties. Both columns are null if the vector is not encodable or the codebooks are empty. All
    rows are kept, including duplicates. Output columns overwrite same-named input columns; others pass through.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codebook_trees = [
            CodebookTree(centroids)
            for centroids in codebooks.components
            if len(centroids)
        ]
        for batch in batches:
            is_valid = np.asarray(batch.is_valid()) & bool(codebook_trees)
            indexes, errors = _encode_vectors(
                batch.filter(is_valid), codebooks, codebook_trees
            )
            codes = pa.array(map(bytes, indexes), pa.binary())
            encoded = pa.StructArray.from_arrays(
                [codes, pa.array(errors)], ["code", "error"]
            )
            yield encoded.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    set_default_arrow_batch_size(vectors.sparkSession)
    # The UDF is pure. Marking it nondeterministic stops the optimizer copying it into filters and running it twice.
    encode_udf = F.arrow_udf(encode, "code binary, error long").asNondeterministic()
    encoded = encode_udf(F.when(is_encodable(), F.col("embedding")))
    return with_derived_columns(
        vectors,
        encoded,
        lambda result: {name: result[name] for name in ("code", "error")},
    )


def with_decoded(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from ``code`` at the original scale, or null if the code is null."""
    num_subspaces, _, sub_dim = codebooks.components.shape

    def decode(codes: pa.Array) -> pa.Array:
        is_valid = np.asarray(codes.is_valid())
        indexes = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, num_subspaces)
        values = (
            codebooks.components[np.arange(num_subspaces), indexes].ravel()
            / codebooks.rules.scale
        )
        return list_array(values, [num_subspaces * sub_dim] * len(indexes)).take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    return encoded.withColumn("decoded", F.arrow_udf(decode, "array<double>")("code"))


def _encode_vectors(
    vectors: pa.ListArray, codebooks: Codebooks, codebook_trees: list[CodebookTree]
) -> tuple[np.ndarray, np.ndarray]:
    indexes = np.zeros((len(vectors), len(codebook_trees)), np.uint8)
    errors = np.zeros(len(vectors), np.int64)
    for subspace, points in enumerate(codebooks.split(vectors) if len(vectors) else ()):
        tree, order = build_tree(points, codebooks.rules.leaf_points)
        indexes[order, subspace] = codebook_trees[subspace].nearest(tree)
        errors += squared_norms(
            points - codebooks.components[subspace, indexes[:, subspace]]
        )
    return indexes, errors


def _build_trees(valid_vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Build one serialized k-d tree row per Arrow batch and subspace (``part``)."""

    def build_batch_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for subspace, points in enumerate(codebooks.split(batch["embedding"])):
                tree, _ = build_tree(points, codebooks.rules.leaf_points)
                arrays = [
                    [array.astype(dtype).tobytes()]
                    for array, dtype in zip(tree, _TREE_DTYPES)
                ]
                yield pa.record_batch([[subspace], *arrays], ["part", *KdTree._fields])

    return valid_vectors.select("embedding").mapInArrow(build_batch_trees, _TREE_SCHEMA)


def _deserialize_tree(row: dict, sub_dim: int) -> KdTree:
    arrays = {
        name: np.frombuffer(row[name], dtype).astype(np.int64)
        for name, dtype in _TREE_DTYPES._asdict().items()
    }
    return KdTree(
        counts=arrays.pop("counts"),
        **{name: array.reshape(-1, sub_dim) for name, array in arrays.items()},
    )


def _refine_codebooks(codebooks: Codebooks, trees: DataFrame) -> Codebooks:
    """Run one Lloyd iteration. The data collected to the driver is bounded by the codebook size, not the input size."""
    centroids = codebooks.components

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codebook_trees = list(map(CodebookTree, centroids))
        counts = np.zeros_like(centroids)
        sums = np.zeros_like(centroids)
        for row in (row for batch in batches for row in batch.to_pylist()):
            tree_counts, tree_sums = codebook_trees[row["part"]].totals(
                _deserialize_tree(row, centroids.shape[2])
            )
            counts[row["part"]] += tree_counts[:, None]
            sums[row["part"]] += tree_sums
        yield pa.record_batch(
            [np.arange(sums.size), counts.ravel(), sums.ravel()],
            ["place", "members", "total"],
        )

    partial_sums = trees.mapInArrow(
        compute_partial_sums, "place long, members long, total long"
    ).filter("members > 0")
    totals = partial_sums.groupBy("place").agg(
        F.sum("members"), F.sum(F.col("total").cast("decimal(38, 0)"))
    )
    new_centroids = centroids.copy()
    for flat_index, cluster_size, total in totals.collect():
        new_centroids.flat[flat_index] = int(total) // cluster_size
    return replace(codebooks, components=new_centroids)
