"""Vectorized byte pair encoding using speculative tokenization and verification.

Greedy longest match proposes candidate tokens for each word. They are the correct encoding if and only if every
adjacent pair is compatible, meaning its concatenated bytes encode to the same two tokens (Berglund and van der Merwe,
2023). Only words with an incompatible pair fall back to step-by-step merging.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Each merge pass scans the whole word, so words longer than this are merged with a heap instead.
_LONG_WORD_BYTES = 256

# Parallel arrays of token IDs and the index of the word each token belongs to.
Tokens = tuple[np.ndarray, np.ndarray]


class MergeRules:
    """Array-backed merge rules and trie for a vocabulary. Each merge must create a new token from earlier ones."""

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self._byte_tokens = np.array([ids[bytes([byte])] for byte in range(256)])
        table = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges],
            np.int64,
        )
        self._lefts, self._rights, self._merged = table.reshape(-1, 3).T
        self._pairs = pd.Index(self._lefts << 32 | self._rights)
        ranks = np.arange(len(merges))
        self._made_at = np.full(max(ids.values()) + 1, -1)
        self._made_at[self._merged] = ranks
        max_input_ranks = np.maximum(
            self._made_at[self._lefts], self._made_at[self._rights]
        )
        if np.any(self._made_at[self._merged] != ranks) or np.any(
            max_input_ranks >= ranks
        ):
            raise ValueError(
                "every merge must make a new token from tokens that were made before"
            )
        self._build_trie(self._reachable(ids))

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Encode words given as concatenated bytes and per-word lengths. All lengths must be nonzero."""
        tokens, word_ids = self.propose(data, lengths)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(lengths), bool)
        failed[
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True
        merged, merged_word_ids = self.merge(
            data[np.repeat(failed, lengths)], lengths[failed]
        )
        passed = ~failed[word_ids]
        return _by_word(
            [
                (tokens[passed], word_ids[passed]),
                (merged, np.flatnonzero(failed)[merged_word_ids]),
            ]
        )

    def propose(self, data: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Tokenize each word by greedy longest match, from left to right."""
        ends = np.cumsum(lengths)
        longest, match_ends = self._longest_matches(data, np.repeat(ends, lengths))
        word_ids = np.arange(len(lengths))
        positions = ends - lengths
        is_token_start = np.zeros(len(data), bool)
        while len(word_ids):
            is_token_start[positions] = True
            active = match_ends[positions] < ends[word_ids]
            word_ids = word_ids[active]
            positions = match_ends[positions[active]]
        return (
            longest[is_token_start],
            np.repeat(np.arange(len(lengths)), lengths)[is_token_start],
        )

    def compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs for which no merge would cross the boundary between the two tokens.

        The merges that created the tokens are undone in reverse order. After each step, the tokens at the boundary
        must not merge earlier than the step just undone. Merges of equal rank are applied leftmost first.
        """
        is_compatible = np.ones(len(lefts), bool)
        pending = np.arange(len(lefts))
        rank_limits = np.full(len(lefts), _NO_MERGE_RANK)
        while len(pending):
            crosses_boundary = self._ranks(lefts, rights) < rank_limits
            is_compatible[pending[crosses_boundary]] = False
            left_ranks = self._made_at[lefts]
            right_ranks = self._made_at[rights]
            active = ~crosses_boundary & (np.maximum(left_ranks, right_ranks) >= 0)
            pending = pending[active]
            left_ranks = left_ranks[active]
            right_ranks = right_ranks[active]
            undo_left = left_ranks > right_ranks
            rank_limits = np.where(undo_left, left_ranks, right_ranks + 1)
            lefts = np.where(undo_left, self._rights[left_ranks], lefts[active])
            rights = np.where(undo_left, rights[active], self._lefts[right_ranks])
        return is_compatible

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> Tokens:
        """Encode each word by applying merges in rank order."""
        tokens = self._byte_tokens[data]
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        is_long = lengths > _LONG_WORD_BYTES
        ends = np.cumsum(lengths)
        results = self._merge_in_passes(
            tokens[~is_long[word_ids]], word_ids[~is_long[word_ids]]
        )
        for word_id in np.flatnonzero(is_long):
            merged = self._merge_by_heap(
                tokens[ends[word_id] - lengths[word_id] : ends[word_id]].tolist()
            )
            results.append((merged, np.full(len(merged), word_id)))
        return _by_word(results)

    def _ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(lefts << 32 | rights)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _merge_in_passes(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> list[Tokens]:
        """Merge in vectorized passes, each applying every word's lowest-rank merge at its leftmost position."""
        results = [(tokens[:0], word_ids[:0])]
        ranks = np.full(len(tokens), _NO_MERGE_RANK)
        changed = np.arange(len(tokens))
        while len(tokens):
            has_next = np.append(word_ids[1:] == word_ids[:-1], False)
            changed = changed[has_next[changed]]
            ranks[changed] = self._ranks(tokens[changed], tokens[changed + 1])
            starts = np.flatnonzero(~np.roll(has_next, 1))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), starts
            )
            mergeable = best_merges >> 32 != _NO_MERGE_RANK
            active = np.repeat(mergeable, np.diff(starts, append=len(tokens)))
            results.append((tokens[~active], word_ids[~active]))

            indices = best_merges[mergeable] & 0xFFFFFFFF
            tokens[indices], ranks[indices], active[indices + 1] = (
                self._merged[ranks[indices]],
                _NO_MERGE_RANK,
                False,
            )
            indices = np.cumsum(active)[indices] - 1
            changed = np.concatenate([indices - 1, indices])
            tokens = tokens[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
        return results

    def _merge_by_heap(self, tokens: list[int]) -> np.ndarray:
        """Merge one word using a min-heap and a linked list. The sentinel -1 marks the end and removed tokens."""
        tokens.append(-1)
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        heap: list[tuple[int, int]] = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (pair := tokens[pos] << 32 | tokens[next_pos[pos]]) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos))

        for pos in range(len(tokens) - 1):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (
                tokens[pos] == self._lefts[rank]
                and tokens[right_pos] == self._rights[rank]
            ):
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([token for token in tokens if token >= 0])

    def _reachable(self, ids: dict[bytes, int]) -> dict[bytes, int]:
        """Return the tokens whose bytes encode back to the same token. No others can appear in an encoding."""
        _, word_ids = self.merge(
            np.frombuffer(b"".join(ids), np.uint8), np.array(list(map(len, ids)))
        )
        return {
            piece: token
            for (piece, token), count in zip(ids.items(), np.bincount(word_ids))
            if count == 1
        }

    def _build_trie(self, ids: dict[bytes, int]) -> None:
        """Build a trie of token prefixes. Each node is keyed by its parent's index and last byte; the root is -1."""
        prefixes = list(
            dict.fromkeys(
                piece[:end] for piece in ids for end in range(1, len(piece) + 1)
            )
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes], -1)}
        self._children = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._node_tokens = np.array([ids.get(prefix, -1) for prefix in prefixes])

    def _longest_matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token starting at each position, within its word, and its exclusive end offset."""
        longest, match_ends = np.empty((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        depth = 0
        while len(starts):
            nodes = self._children.get_indexer(nodes * 256 + data[starts + depth])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            tokens = self._node_tokens[nodes]
            matched = starts[tokens >= 0]
            longest[matched], match_ends[matched] = tokens[tokens >= 0], matched + depth
            within_word = starts + depth < word_ends[starts]
            starts = starts[within_word]
            nodes = nodes[within_word]
        return longest, match_ends


def _by_word(parts: list[Tokens]) -> Tokens:
    tokens, word_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(word_ids, kind="stable")
    return tokens[order], word_ids[order]
