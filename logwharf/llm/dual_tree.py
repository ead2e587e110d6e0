"""Dual-tree nearest-neighbour search that assigns integer points to codebook entries.

For each query node, a reference (codebook) node is pruned if its minimum bounding-box distance exceeds the maximum
distance to another. If one entry remains, the whole query node is assigned to it. Per-point distances are computed
only for unresolved leaves. All arithmetic is in integers, so results match a brute-force search exactly (Curtin, 2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_DISTANCE = np.iinfo(np.int64).max


class KdTree(NamedTuple):
    """A complete binary tree over ``points``, in which node n has children 2n + 1 and 2n + 2.

    Each node covers ``counts`` contiguous points and stores their bounding box (``low``, ``high``) and ``sums``.
    """

    points: np.ndarray
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.counts).bit_length() - 1

    def per_point(self, node_values: np.ndarray) -> np.ndarray:
        """Return the value of each point's leaf node."""
        first_leaf = len(self.counts) // 2
        return np.repeat(node_values[first_leaf:], self.counts[first_leaf:])


def build_tree(points: np.ndarray, leaf_size: int) -> tuple[KdTree, np.ndarray]:
    """Build a k-d tree by median splits on each node's widest axis. Return it with each point's original index."""
    depth = max((len(points) // leaf_size).bit_length() - 1, 0)
    order, levels = np.arange(len(points)), []
    for level in range(depth + 1):
        starts = np.arange(2**level) * len(points) >> level
        counts = np.diff(starts, append=len(points))
        low, high, sums = (
            ufunc.reduceat(points, starts) for ufunc in (np.minimum, np.maximum, np.add)
        )
        levels.append((counts, low, high, sums))
        if level < depth:
            split_coords = points[
                np.arange(len(points)), np.repeat((high - low).argmax(axis=1), counts)
            ]
            split_order = np.argsort(
                np.repeat(starts, counts) * (np.ptp(split_coords) + 1) + split_coords
            )
            points, order = points.take(split_order, axis=0), order[split_order]
    return KdTree(points, *map(np.concatenate, zip(*levels))), order


class _Assignment(NamedTuple):
    """Entry indices for nodes assigned as a whole and for points outside those nodes; -1 everywhere else."""

    of_nodes: np.ndarray
    of_points: np.ndarray


class CodebookTree:
    """A k-d tree over a codebook, with one entry per leaf. Distance ties go to the lower index."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        # Deduplicate, since ties go to the first occurrence, then repeat entries to pad the leaves to a power of two.
        unique_ids = np.unique(entries, axis=0, return_index=True)[1]
        padded_ids = np.resize(unique_ids, 1 << (len(unique_ids) - 1).bit_length())
        self._tree, order = build_tree(entries[padded_ids], 1)
        ids_by_node = [
            ids
            for level in range(self._tree.depth + 1)
            for ids in padded_ids[order].reshape(2**level, -1)
        ]
        self._least, self._greatest = np.array(
            [(ids.min(), ids.max()) for ids in ids_by_node]
        ).T

    def nearest(self, tree: KdTree) -> np.ndarray:
        """Return the index of the nearest entry for each point in ``tree``."""
        node_labels, point_labels = self._assign(tree)
        for level in range(1, tree.depth + 1):
            nodes = np.arange(2**level - 1, 2 ** (level + 1) - 1)
            node_labels[nodes] = np.maximum(
                node_labels[nodes], node_labels[(nodes - 1) // 2]
            )
        return np.maximum(tree.per_point(node_labels), point_labels)

    def totals(self, tree: KdTree) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points nearest to each entry, using cached aggregates for whole nodes."""
        node_labels, point_labels = self._assign(tree)
        # An extra row absorbs the -1 sentinel and is dropped from the result.
        sums = np.zeros((len(self._entries) + 1, self._entries.shape[1]), np.int64)
        counts = np.zeros(len(sums), np.int64)
        for labels, sizes, values in (
            (node_labels, tree.counts, tree.sums),
            (point_labels, 1, tree.points),
        ):
            np.add.at(counts, labels, sizes)
            for total, column in zip(sums.T, values.T):
                np.add.at(total, labels, column)
        return counts[:-1], sums[:-1]

    def _assign(self, tree: KdTree) -> _Assignment:
        ref_tree = self._tree
        node_labels = np.full(len(tree.counts), -1)
        queries = refs = np.zeros(1, np.int64)
        for level in range(max(tree.depth, ref_tree.depth) + 1):
            gap_hi = tree.low.take(queries, axis=0) - ref_tree.high.take(refs, axis=0)
            gap_lo = ref_tree.low.take(refs, axis=0) - tree.high.take(queries, axis=0)
            d_min = squared_norms(np.maximum(gap_hi, gap_lo).clip(0))
            d_max = squared_norms(np.minimum(gap_hi, gap_lo))
            is_candidate = d_min <= _min_per_node(queries, d_max)
            queries = queries[is_candidate]
            refs = refs[is_candidate]

            resolved = _min_per_node(queries, self._least[refs]) == -_min_per_node(
                queries, -self._greatest[refs]
            )
            node_labels[queries[resolved]] = self._least[refs[resolved]]
            queries = queries[~resolved]
            refs = refs[~resolved]
            if level < tree.depth:
                queries = _children(queries)
                refs = np.repeat(refs, 2)
            if level < ref_tree.depth:
                queries = np.repeat(queries, 2)
                refs = _children(refs)
        return _Assignment(node_labels, self._measure(tree, queries, self._least[refs]))

    def _measure(
        self, tree: KdTree, leaves: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Find the nearest entry for each point in an unresolved leaf, searching only that leaf's candidates."""
        nearest = np.full(len(tree.points), -1)
        min_distances = np.full(len(tree.points), _MAX_DISTANCE)
        # Score unpruned leaves in one matrix product. A point's norm is constant across entries, so it is omitted.
        unpruned = np.bincount(leaves, minlength=len(tree.counts)) == len(
            self._tree.points
        )
        rows = np.flatnonzero(tree.per_point(unpruned))
        scores = np.einsum(
            "ij,kj->ik", tree.points.take(rows, axis=0), -2 * self._entries
        )
        scores += squared_norms(self._entries)
        nearest[rows] = scores.argmin(axis=1)

        leaves, candidates = leaves[~unpruned[leaves]], candidates[~unpruned[leaves]]
        for index in np.unique(candidates):
            rows = np.flatnonzero(
                tree.per_point(
                    np.bincount(leaves[candidates == index], minlength=len(tree.counts))
                )
            )
            distances = squared_norms(tree.points[rows] - self._entries[index])
            is_closer = distances < min_distances[rows]
            nearest[rows[is_closer]], min_distances[rows[is_closer]] = (
                index,
                distances[is_closer],
            )
        return nearest


def squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _children(nodes: np.ndarray) -> np.ndarray:
    return (2 * nodes[:, None] + (1, 2)).ravel()


def _min_per_node(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each (node, value) pair, the minimum value over all pairs with the same node."""
    minima = np.full(nodes.max(initial=0) + 1, _MAX_DISTANCE)
    np.minimum.at(minima, nodes, values)
    return minima[nodes]
