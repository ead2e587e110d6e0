"""Line-level deduplication across documents, using a sharded minimal perfect hash index.

Lines are normalized by stripping ASCII whitespace and lowercasing A-Z. Only 128-bit hashes of the normalized lines
are shuffled. Each shard's hash function indexes three arrays: a fingerprint to reject lines that are not in the
index, the line's document frequency, and the minimum ID of the documents that contain it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from logwharf.llm.batches import ChunkFunction, list_array, map_chunks
from logwharf.llm.columns import let, text_or_empty, with_derived_columns, with_lookup
from logwharf.llm.perfect_hash import PerfectHash
from logwharf.sources.workspace import materialize

_HASHED_LINE_TYPE = pa.struct(
    [("line_no", pa.int32()), ("high", pa.int64()), ("low", pa.int64())]
)

# Names and dtypes of the arrays in a shard. Counts saturate at the maximum value of their dtype.
_ARRAY_DTYPES = {
    "level_sizes": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u2",
    "owners": "<i8",
}
_MAX_COUNT = 2**16 - 1
_BYTES_PER_LINE = 19


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line deduplication.

    A normalized line is a duplicate if it has at least ``min_length`` code points and occurs in at least ``min_docs``
    documents. The other settings limit per-task memory and do not affect the result.
    """

    min_length: int = 10
    min_docs: int = 2
    lines_per_shard: int = 2**18
    probes_per_task: int = 2**20
    max_broadcast_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if not 1 <= self.min_docs <= _MAX_COUNT:
            raise ValueError(f"min_docs must be from 1 to {_MAX_COUNT}")


@dataclass(frozen=True)
class LineIndex:
    """An index of ``line_count`` distinct lines, materialized in shared storage with one row of arrays per ``shard``."""

    shards: DataFrame
    shard_count: int
    line_count: int
    min_length: int


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the document with the lowest ``doc_id`` that has it.

    Replaces ``text`` with its remaining lines and adds ``n_lines`` (the original count) and ``n_dropped``. Texts of
    any length are split on line feeds; null or empty text counts as one empty line and is returned as an empty string.
    A line repeated only within one document is not a duplicate. Rows with the same ID count as one document, and rows
    with a null ID are neither counted nor deduplicated. Empty input produces empty output. Output columns overwrite
    input columns of the same name.
    """
    return drop_indexed_lines(docs, build_line_index(docs, config), config)


def build_line_index(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> LineIndex:
    """Index the distinct lines that occur in at least ``min_docs`` documents. ``min_docs=1`` indexes all of them."""
    lines = materialize(
        _explode_line_hashes(docs, config.min_length)
        .groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("count"), F.min("doc_id").alias("owner"))
        .filter(F.col("count") >= config.min_docs)
    )
    line_count = lines.count()
    shard_count = max(1, math.ceil(line_count / config.lines_per_shard))
    schema = ", ".join(["shard bigint", *(f"{name} binary" for name in _ARRAY_DTYPES)])
    shards = lines.withColumn("shard", F.pmod("high", F.lit(shard_count))).groupBy(
        "shard"
    )
    return LineIndex(
        materialize(shards.applyInArrow(_build_shard, schema)),
        shard_count,
        line_count,
        config.min_length,
    )


def drop_indexed_lines(
    docs: DataFrame, index: LineIndex, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, using a prebuilt index.

    The index may have been built from other documents or with a lower ``min_docs``. If it fits in
    ``max_broadcast_bytes``, it is broadcast to avoid a shuffle. Otherwise, the probes are shuffled to its shards.
    """
    if index.line_count * _BYTES_PER_LINE <= config.max_broadcast_bytes:
        return with_derived_columns(
            docs, _probe_broadcast_index(index, config), _line_removal_columns
        )
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    return with_lookup(
        docs,
        _probe_sharded_index(docs, index, config),
        join_keys,
        lambda row: _line_removal_columns(row["dropped"]),
    )


def _line_removal_columns(dropped: Column) -> dict[str, Column]:
    dropped = F.coalesce(dropped, F.array().cast("array<int>"))

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        return F.array_join(
            F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    lines = F.split(text_or_empty(), "\n")
    return {
        "text": F.when(F.size(dropped) > 0, let(lines, join_remaining_lines)).otherwise(
            text_or_empty()
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.size(dropped).cast("long"),
    }


def _probe_broadcast_index(index: LineIndex, config: LineDedupConfig) -> Column:
    """Broadcast the index and return a column of the line numbers to drop from each document."""
    broadcast_index = index.shards.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    shard_count = index.shard_count
    min_length = index.min_length
    min_docs = config.min_docs

    def make_probe_fn() -> ChunkFunction:
        shards = {row["shard"]: _Shard(row) for row in broadcast_index.value}

        def find_lines_to_drop(docs: pa.StructArray) -> pa.Array:
            line_hashes = _hash_lines(docs.field("text"), min_length)
            lines = line_hashes.flatten()
            row_indices = pc.list_parent_indices(line_hashes).to_numpy()
            keys = _to_hash_keys(lines.field("high"), lines.field("low"))
            shard_ids = lines.field("high").to_numpy() % shard_count
            doc_ids = docs.field("doc_id").fill_null(0).to_numpy()[row_indices]
            drop_mask = np.zeros(len(lines), bool)
            for shard_id, shard in shards.items():
                in_shard = shard_ids == shard_id
                drop_mask[in_shard] = shard.drops(
                    keys[in_shard], doc_ids[in_shard], min_docs
                )
            return list_array(
                lines.field("line_no").filter(drop_mask),
                np.bincount(row_indices[drop_mask], minlength=len(docs)),
            )

        return find_lines_to_drop

    doc = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return F.when(
        F.col("doc_id").isNotNull(),
        map_chunks(doc, make_probe_fn, pa.list_(pa.int32())),
    )


def _probe_sharded_index(
    docs: DataFrame, index: LineIndex, config: LineDedupConfig
) -> DataFrame:
    """Return the ``dropped`` line numbers for each ``doc_id`` and ``text_hash``.

    To handle skew, such as from a very frequent line, probes are salted and hot shards are replicated across tasks.
    """
    min_docs = config.min_docs

    def probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        for row in shard_table.to_pylist():
            drop_mask = _Shard(row).drops(
                _to_hash_keys(probes["high"], probes["low"]),
                probes["doc_id"].to_numpy(),
                min_docs,
            )
        return probes.select(["doc_id", "text_hash", "line_no"]).filter(drop_mask)

    line_hashes = _explode_line_hashes(docs, index.min_length)
    probes = materialize(
        line_hashes.withColumn("shard", F.pmod("high", F.lit(index.shard_count)))
    )
    salt_counts = materialize(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / config.probes_per_task).alias("parts")
        )
    )
    salted_probes = probes.join(salt_counts, "shard").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "line_no"), "parts")
    )
    replicas = index.shards.join(salt_counts, "shard").withColumn(
        "part", F.explode(F.expr("sequence(0L, parts - 1)"))
    )
    cogrouped = (
        salted_probes.drop("parts")
        .groupBy("shard", "part")
        .cogroup(replicas.drop("parts").groupBy("shard", "part"))
    )
    dropped = cogrouped.applyInArrow(
        probe_shard, "doc_id bigint, text_hash bigint, line_no int"
    )
    return dropped.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("dropped")
    )


def _explode_line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    line_hashes = map_chunks(
        text_or_empty(),
        lambda: lambda texts: _hash_lines(texts, min_length),
        pa.list_(_HASHED_LINE_TYPE),
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    hashed_docs = docs_with_id.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        line_hashes.alias("lines"),
    )
    return hashed_docs.select("doc_id", "text_hash", F.inline("lines"))


def _hash_lines(texts: pa.Array, min_length: int) -> pa.ListArray:
    """Return each text's line numbers and hashes, skipping normalized lines shorter than ``min_length``."""
    line_numbers, digests, line_counts = [], [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        normalized_lines = enumerate(map(bytes.strip, text.lower().split(b"\n")))
        eligible_lines = {
            line_no: line
            for line_no, line in normalized_lines
            if len(line.decode()) >= min_length
        }
        line_numbers += eligible_lines
        digests += map(xxh3_128_digest, eligible_lines.values())
        line_counts.append(len(eligible_lines))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    columns = [pa.array(line_numbers, pa.int32()), pa.array(high), pa.array(low)]
    return list_array(
        pa.StructArray.from_arrays(columns, type=_HASHED_LINE_TYPE), line_counts
    )


def _to_hash_keys(high: pa.Array, low: pa.Array) -> np.ndarray:
    return np.column_stack([high.to_numpy(), low.to_numpy()]).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _to_hash_keys(lines["high"], lines["low"])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "level_sizes": perfect_hash.level_sizes,
        "words": perfect_hash.words,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(lines["count"].to_numpy()[slot_order], _MAX_COUNT),
        "owners": lines["owner"].to_numpy()[slot_order],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


class _Shard:
    """A zero-copy view of one row of the index."""

    def __init__(self, row: dict):
        self._arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        self._function = PerfectHash(self._arrays["level_sizes"], self._arrays["words"])

    def drops(self, keys: np.ndarray, doc_ids: np.ndarray, min_docs: int) -> np.ndarray:
        """Return a mask of the lines that are indexed, meet ``min_docs`` and are owned by a different document."""
        slots = self._function.slots(keys)
        fingerprints, counts, owners = (
            self._arrays[name][slots] for name in ("fingerprints", "counts", "owners")
        )
        return (
            (slots >= 0)
            & (fingerprints == keys[:, 1])
            & (counts >= min_docs)
            & (owners != doc_ids)
        )
