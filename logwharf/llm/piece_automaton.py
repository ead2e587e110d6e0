"""A vectorized Aho-Corasick automaton that processes a batch of words one character at a time."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

_CODE_POINT_BITS = 21
_NO_PIECE = -1


class PieceAutomaton:
    """Matches pieces. Each state is the longest suffix of the input that is a prefix of a piece; state 0 is the root."""

    def __init__(self, pieces: Sequence[str]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        state_ids, piece_ids = (
            {text: i for i, text in enumerate(texts)} for texts in (prefixes, pieces)
        )
        # The edge at position i leads to state i + 1.
        self._edges = pd.Index(
            [
                state_ids[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._fallback = np.array(
            [_longest_suffix_id(prefix[1:], state_ids, 0) for prefix in prefixes]
        )
        self._longest_piece = np.array(
            [_longest_suffix_id(prefix, piece_ids, _NO_PIECE) for prefix in prefixes]
        )
        self._shorter_piece = np.array(
            [_longest_suffix_id(piece[1:], piece_ids, _NO_PIECE) for piece in pieces]
        )

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, code point) pair, following failure links as needed."""
        next_states = (
            self._edges.get_indexer(states << _CODE_POINT_BITS | code_points) + 1
        )
        unmatched = np.flatnonzero((next_states == 0) & (states > 0))
        if len(unmatched):
            next_states[unmatched] = self.advance(
                self._fallback[states[unmatched]], code_points[unmatched]
            )
        return next_states

    def matches(self, states: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``states`` and the IDs of the pieces that end at those states, longest match first."""
        indices = np.arange(len(states))
        piece_ids = self._longest_piece[states]
        while (has_match := piece_ids != _NO_PIECE).any():
            indices = indices[has_match]
            piece_ids = piece_ids[has_match]
            yield indices, piece_ids
            piece_ids = self._shorter_piece[piece_ids]


def _longest_suffix_id(text: str, text_to_id: Mapping[str, int], default: int) -> int:
    """Return the ID of the longest non-empty suffix of ``text`` in ``text_to_id``, or ``default`` if there is none."""
    while text and text not in text_to_id:
        text = text[1:]
    return text_to_id[text] if text else default
