"""Build a distributed prefix trie of conversation turns using the splitter-skeleton method.

Each conversation is a path of turn digests. Paths are range-partitioned into sorted shards by a few splitters, so a
node's conversations are contiguous, and a node can span shards only if it lies on a splitter's path. The trie of the
splitter paths (the skeleton) is broadcast. In one pass, each shard computes partial aggregates for skeleton nodes and
final aggregates for all other nodes.

Splitters include a conversation id, so even duplicates of one conversation are spread across many shards.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logwharf.llm.batches import map_chunks
from logwharf.sources.workspace import materialize

NODE_KEY = ["conv_id", "depth"]

_DIGEST_BYTES = 16
_SAMPLES_PER_SHARD = 16
_BATCH_ROWS = 4096
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            *NODE_KEY,
            "parent_conv_id",
            *_SUM_COLUMNS,
            "skeleton_no",
            "parent_skeleton_no",
        )
    ]
    + [("ends", pa.list_(pa.int64()))]
)

# A shard's inclusive lower bound, as (path, conversation id).
_Splitter = tuple[bytes, int]
# A map from (parent node id, turn digest) to node id, with the root as 0, and the shard that owns each node.
_Skeleton = tuple[dict[tuple[int, bytes], int], list[int]]


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings, which do not affect the result.

    A shard has about ``shard_turns`` turns, and there are at least as many shards as shuffle partitions. Splitters are
    truncated if the skeleton could otherwise exceed ``skeleton_nodes``, which bounds the broadcast size.
    """

    shard_turns: int = 2**18
    skeleton_nodes: int = 2**20


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by the minimum ``conv_id`` sharing a prefix and the prefix length, ``depth``.

    ``nodes`` also has ``parent_conv_id`` (null for the root), the conversation count ``n_convs``, ``n_children``, the
    subtree's leaf count ``n_leaves``, and ``saved_tokens``: the tokens saved by storing each turn of the subtree once.
    ``endings`` lists the ids of conversations that end at each node in ``ends``, as ascending chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, with an empty root at depth 0.

    Turns are compared by role and full text, regardless of length; nulls are treated as empty. A null ``turn`` sorts
    first, ties are broken by digest, and a duplicate row counts as another turn. Rows with a null id are dropped and
    other columns are ignored. ``conv_ids`` may list additional conversations that have no turns.
    ``tokens`` computes a turn's size from its role and text, and defaults to the text length in code points. If there
    are no conversations, the trie has no nodes, not even a root.
    """
    spark = turns.sparkSession
    paths = materialize(
        _build_paths(turns, conv_ids, F.length("text") if tokens is None else tokens)
    )
    splitters = _sample_splitters(paths, sharding)
    broadcast_splitters, broadcast_skeleton = map(
        spark.sparkContext.broadcast, (splitters, _build_skeleton(splitters))
    )

    def assign_shards(keys: pa.StructArray) -> pa.Array:
        return pa.array(
            [
                bisect_right(broadcast_splitters.value, key)
                for key in _iter_rows(keys.flatten())
            ],
            pa.int32(),
        )

    def walk_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(
            (row for batch in batches for row in _iter_rows(batch.columns)),
            itemgetter(0),
        ):
            for nodes in batched(
                _walk_shard(shard, (row[1:] for row in rows), broadcast_skeleton.value),
                _BATCH_ROWS,
            ):
                columns = [
                    [getattr(node, name) for node in nodes]
                    for name in _SHARD_SCHEMA.names
                ]
                yield pa.record_batch(columns, schema=_SHARD_SCHEMA)

    shard = map_chunks(F.struct("path", "conv_id"), lambda: assign_shards, pa.int32())
    partitioned = paths.select(
        shard.alias("shard"), "path", "conv_id", "tokens"
    ).repartitionById(len(splitters) + 1, "shard")
    sorted_paths = partitioned.sortWithinPartitions("shard", "path", "conv_id")
    return _merge_shards(
        materialize(
            sorted_paths.mapInArrow(walk_shards, from_arrow_schema(_SHARD_SCHEMA))
        )
    )


def with_ends_digest(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the ascending, comma-separated ids that end at each node.

    Partial SHA-256 digests cannot be merged, so each node's id chunks are streamed through a single hasher.
    """

    def hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_by_node = groupby(
            (row for batch in batches for row in _iter_rows(batch.columns)),
            itemgetter(0, 1),
        )
        digests = (
            (*node_key, _joined_sha256(map(itemgetter(2), node_rows)))
            for node_key, node_rows in rows_by_node
        )
        for rows in batched(digests, _BATCH_ROWS):
            yield pa.record_batch(
                list(map(list, zip(*rows))), [*NODE_KEY, "ends_sha256"]
            )

    sorted_endings = trie.endings.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, F.col("ends")[0]
    )
    serialized = sorted_endings.selectExpr(
        *NODE_KEY, "binary(array_join(CAST(ends AS array<string>), ','))"
    )
    digests = serialized.mapInArrow(
        hash_endings, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        {"ends_sha256": _joined_sha256([])}
    )


def find_conversation_forks(trie: PrefixTrie) -> DataFrame:
    """Return each conversation's ``n_turns`` and ``shared_turns``, the longest prefix it shares with a smaller id.

    ``forks_from`` is the minimum id with that prefix, or null if no turns are shared. Storing or training on only the
    remaining turns covers each node exactly once. A duplicate or prefix of an earlier conversation shares all turns.
    """
    endings = trie.endings.selectExpr(
        "explode(ends) AS conv_id", "depth AS n_turns", "conv_id AS smallest"
    )
    # A conversation's id keys the nodes on its path from where it diverges from all smaller ids to its last turn.
    fork_points = trie.nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own"), F.min("parent_conv_id").alias("parent")
    )
    shared_expr = "IF(own IS NULL, n_turns, greatest(own - 1, 0))"
    fork_expr = f"IF({shared_expr} > 0, coalesce(parent, smallest), NULL) AS forks_from"
    return endings.join(fork_points, "conv_id", "left").selectExpr(
        "conv_id", "n_turns", f"{shared_expr} AS shared_turns", fork_expr
    )


def _joined_sha256(chunks: Iterable[bytes]) -> str:
    hasher = hashlib.sha256()
    for index, chunk in enumerate(chunks):
        hasher.update(b"," + chunk if index else chunk)
    return hasher.hexdigest()


def _iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))


def _build_paths(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column
) -> DataFrame:
    """Build each conversation's ``path`` of digests and per-turn ``tokens`` without shuffling any text."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256).substr(
            1, 2 * _DIGEST_BYTES
        )
    )
    step = F.struct(
        "turn",
        digest.alias("digest"),
        F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"),
    )
    conv_id = F.col("conv_id").cast("long")
    steps = turns.select(conv_id, step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    sorted_steps = F.sort_array(F.collect_list("step"))
    conversations = (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sorted_steps.alias("steps"))
    )
    path = "unhex(array_join(transform(steps, step -> hex(step.digest)), ''))"
    return conversations.selectExpr(f"{path} AS path", "conv_id", "steps.tokens")


def _sample_splitters(paths: DataFrame, sharding: ShardingConfig) -> list[_Splitter]:
    """Select evenly spaced splitters from a deterministic sample of conversations, weighted by turn count."""
    weight = F.size("tokens") + 1
    required_shards = math.ceil(
        (paths.agg(F.sum(weight)).first()[0] or 0) / sharding.shard_turns
    )
    n_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = min(max(required_shards, n_partitions), sharding.skeleton_nodes)
    key = F.struct(
        F.substring("path", 1, sharding.skeleton_nodes // n_shards * _DIGEST_BYTES),
        "conv_id",
    )
    candidates = paths.select(
        key.alias("key"),
        (F.shiftrightunsigned(F.xxhash64("conv_id"), 1) / weight).alias("draw"),
    )
    sample = candidates.orderBy("draw").limit(n_shards * _SAMPLES_PER_SHARD)
    ranked = sample.agg(F.sort_array(F.collect_list("key")).alias("keys")).select(
        F.posexplode("keys")
    )
    splitters = ranked.where(f"pos > 0 AND pos % {_SAMPLES_PER_SHARD} = 0").select(
        "col.*"
    )
    return sorted((bytes(path), conv_id) for path, conv_id in splitters.collect())


def _split_turn_digests(path: bytes) -> list[bytes]:
    return [
        path[start : start + _DIGEST_BYTES]
        for start in range(0, len(path), _DIGEST_BYTES)
    ]


def _build_skeleton(splitters: list[_Splitter]) -> _Skeleton:
    """Build the trie of splitter paths. Each node is owned by the last shard that holds any of its conversations.

    Only the owner counts the node itself, so per-shard aggregates can be summed. Conversations that end at a node sort
    before those that continue, so the owner also knows whether the node has children.
    """
    node_ids, owners = {}, [len(splitters)]
    for shard, (path, _) in enumerate(splitters, start=1):
        node_id = 0
        for turn in _split_turn_digests(path):
            node_id = node_ids.setdefault((node_id, turn), len(owners))
            owners[node_id : node_id + 1] = [shard]
    return node_ids, owners


@dataclass(slots=True)
class _Node:
    """Shard-local state of a trie node. ``waiting`` buffers its closed children until its ``conv_id`` is final."""

    turn: bytes
    depth: int
    tokens: int
    skeleton_no: int | None
    parent_skeleton_no: int | None
    owned: bool
    conv_id: int = 2**63 - 1
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list[_Node] = field(default_factory=list)


def _walk_shard(
    shard: int,
    conversations: Iterable[tuple[bytes, int, list[int]]],
    skeleton: _Skeleton,
) -> Iterator[_Node]:
    """Yield the trie nodes for a shard's sorted conversations, keeping only the current path on the stack."""
    node_ids, owners = skeleton
    stack = [_Node(b"", 0, 0, 0, None, owners[0] == shard)]
    for path, conv_id, tokens in conversations:
        turns, prefix_len = _split_turn_digests(path), 0
        while (
            prefix_len < min(len(turns), len(stack) - 1)
            and turns[prefix_len] == stack[prefix_len + 1].turn
        ):
            prefix_len += 1
        while len(stack) > prefix_len + 1:
            yield from _close_node(stack)
        for turn, n_tokens in zip(turns[prefix_len:], tokens[prefix_len:]):
            parent_id = stack[-1].skeleton_no
            node_id = node_ids.get((parent_id, turn))
            stack.append(
                _Node(
                    turn,
                    len(stack),
                    n_tokens,
                    node_id,
                    parent_id,
                    node_id is None or owners[node_id] == shard,
                )
            )
        stack[-1].ends.append(conv_id)
    while stack:
        yield from _close_node(stack)


def _close_node(stack: list[_Node]) -> Iterator[_Node]:
    """Pop the deepest node, roll its aggregates up to its parent, and yield the nodes that are final in this shard."""
    node = stack.pop()
    if not node.n_convs:
        node.n_leaves = int(node.owned)
    node.conv_id = min([node.conv_id, *node.ends[:1]])
    node.n_convs += len(node.ends)
    node.saved_tokens += (node.n_convs - node.owned) * node.tokens
    while node.waiting:
        node.waiting[-1].parent_conv_id = node.conv_id
        yield node.waiting.pop()
    if stack:
        parent = stack[-1]
        parent.conv_id = min(parent.conv_id, node.conv_id)
        parent.n_convs += node.n_convs
        parent.n_children += node.owned
        parent.n_leaves += node.n_leaves
        parent.saved_tokens += node.saved_tokens
        if parent.skeleton_no is None:
            parent.waiting.append(node)
            return
    yield node


def _merge_shards(shard_nodes: DataFrame) -> PrefixTrie:
    """Merge the skeleton nodes' partial aggregates and propagate their minimum ``conv_id`` to children and endings."""
    complete = shard_nodes.where("skeleton_no IS NULL")
    partial = shard_nodes.where("skeleton_no IS NOT NULL")
    agg_exprs = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    ]
    merged = partial.groupBy("skeleton_no", "parent_skeleton_no", "depth").agg(
        *agg_exprs
    )
    min_conv_ids = F.broadcast(
        merged.selectExpr("skeleton_no AS number", "conv_id AS smallest")
    )

    all_nodes = complete.unionByName(merged, allowMissingColumns=True)
    nodes = all_nodes.join(min_conv_ids, F.expr("parent_skeleton_no = number"), "left")
    endings = shard_nodes.where("size(ends) > 0").join(
        min_conv_ids, F.expr("skeleton_no = number"), "left"
    )
    return PrefixTrie(
        nodes.selectExpr(
            *NODE_KEY,
            "coalesce(smallest, parent_conv_id) AS parent_conv_id",
            *_SUM_COLUMNS,
        ),
        endings.selectExpr("coalesce(smallest, conv_id) AS conv_id", "depth", "ends"),
    )
