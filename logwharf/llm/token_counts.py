"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds the pieces that occur in a word, and the Viterbi recurrence tracks only the best score
and its piece count, with no lattice or backtracking. Each distinct word in a chunk is counted once, and the recurrence
is vectorized across thousands of words.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from logwharf.llm.batches import ChunkFunction, code_points, map_chunks
from logwharf.llm.columns import text_or_empty
from logwharf.llm.piece_automaton import PieceAutomaton

# Unigram tokenizers' whitespace marker, and their penalty for an unknown character relative to the lowest piece score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_CODE_POINT_BYTES = 4
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0, 0x80, 0x800, 0x10000)
_WORD_BATCH_SIZE = 2**13
_SHORT_WORD_LENGTH = 32


@dataclass(frozen=True)
class UnigramVocabulary:
    """A unigram vocabulary of pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per byte; otherwise a run of them counts as one.
    ``normalizer`` is a serialized SentencePiece model used to normalize texts before counting.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        """Load the non-special pieces, scores and normalizer from a SentencePiece model file of any type."""
        serialized = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=serialized)
        ids = range(len(model))
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), serialized)


class TokenCounter:
    """Counts the tokens in the best segmentation, matching the Unigram model of the ``tokenizers`` library.

    Scores are summed in double precision. Ties between segmentations of a prefix are broken by the longest final
    piece, and a character is treated as unknown only if no single-character piece matches it.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        if not vocabulary.scores:
            raise ValueError("the vocabulary has no pieces")
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._lengths = np.array(list(map(len, vocabulary.scores)))
        self._scores = np.array(list(vocabulary.scores.values()), np.float64)
        self._many_words = PieceAutomaton(list(vocabulary.scores))
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._normalize: Callable[[str], str] = str
        if vocabulary.normalizer:
            self._normalize = SentencePieceProcessor(
                model_proto=vocabulary.normalizer
            ).normalize
        # Words can be counted independently if no piece or run of unknown characters can cross a word boundary.
        self._by_word = _SPACE in self._characters and all(
            map(_WORD.fullmatch, vocabulary.scores)
        )

    def count(self, text: str) -> int:
        return int(self.counts([text])[0])

    def counts(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = list(map(self._normalize, texts))
        points = code_points("".join(normalized))
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.zeros(len(points) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (points[1:] == ord(_SPACE)) & (
                points[:-1] != ord(_SPACE)
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(_CODE_POINT_BYTES * word_offsets),
            pa.py_buffer(points),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        token_offsets = np.append(
            0, np.cumsum(self._word_counts(words.dictionary)[words.indices.to_numpy()])
        )
        return np.diff(token_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _word_counts(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in each UTF-32 word. Long words are too rare to vectorize and are processed individually."""
        word_lengths = pc.binary_length(words).to_numpy() // _CODE_POINT_BYTES
        points = np.frombuffer(words.buffers()[2] or b"", "<u4")
        starts = np.cumsum(word_lengths) - word_lengths
        longest_first = np.argsort(
            -np.minimum(word_lengths, _SHORT_WORD_LENGTH + 1).astype(np.int8),
            kind="stable",
        )
        long_ids, short_ids = np.split(
            longest_first, [np.count_nonzero(word_lengths > _SHORT_WORD_LENGTH)]
        )
        counts = np.zeros(len(words), np.int64)
        counts[long_ids] = [
            self._best_count(word.decode("utf-32-le"))
            for word in words.take(long_ids).to_pylist()
        ]
        for offset in range(0, len(short_ids), _WORD_BATCH_SIZE):
            batch = short_ids[offset : offset + _WORD_BATCH_SIZE]
            counts[batch] = self._best_counts(
                points, starts[batch], word_lengths[batch]
            )
        return counts

    def _best_counts(
        self, points: np.ndarray, starts: np.ndarray, word_lengths: np.ndarray
    ) -> np.ndarray:
        """Vectorized ``_best_count`` over code point slices sorted longest first, advancing one character per step."""
        shape = (word_lengths[0] + 1, len(word_lengths))
        best_scores = np.full(shape, -math.inf)
        counts = np.zeros(shape, np.int32)
        best_scores[0] = 0
        states = np.zeros(len(word_lengths), np.int64)
        ends_unknown = np.zeros(shape, bool)
        for end in range(1, word_lengths[0] + 1):
            characters = points[starts[word_lengths >= end] + end - 1]
            states = self._many_words.advance(states[: len(characters)], characters)
            is_unknown = np.ones(len(characters), bool)
            for word_ids, piece_ids in self._many_words.matches(states):
                piece_lengths = self._lengths[piece_ids]
                is_unknown[word_ids[piece_lengths == 1]] = False
                prev_indices = (end - piece_lengths) * len(word_lengths) + word_ids
                candidates = best_scores.take(prev_indices) + self._scores[piece_ids]
                improved = np.flatnonzero(candidates > best_scores[end][word_ids])
                (
                    best_scores[end][word_ids[improved]],
                    counts[end][word_ids[improved]],
                ) = (candidates[improved], counts.take(prev_indices[improved]) + 1)

            word_ids = np.flatnonzero(is_unknown)
            word_ids = word_ids[
                best_scores[end - 1, word_ids] + self._unknown_score
                > best_scores[end, word_ids]
            ]
            if self._vocabulary.byte_fallback:
                increments = np.searchsorted(
                    _UTF8_LENGTH_THRESHOLDS, characters[word_ids], side="right"
                )
            else:
                increments, ends_unknown[end, word_ids] = (
                    ~ends_unknown[end - 1, word_ids],
                    True,
                )
            best_scores[end, word_ids] = (
                best_scores[end - 1, word_ids] + self._unknown_score
            )
            counts[end, word_ids] = counts[end - 1, word_ids] + increments
        return counts[word_lengths, np.arange(len(word_lengths))]

    def _best_count(self, text: str) -> int:
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = (
                (i, (1, self._unknown_score, True))
                for i, c in enumerate(text)
                if c not in self._characters
            )
            matches = heapq.merge(matches, unknown_matches, key=lambda match: match[0])

        # Matches are ordered by end position, longest first, so a strict comparison implements the tie-breaking rule.
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        ends_unknown = set()
        for last_index, (length, score, is_unknown) in matches:
            start = last_index + 1 - length
            end = last_index + 1
            if (candidate := best_scores[start] + score) > best_scores[end]:
                best_scores[end] = candidate
                if not is_unknown:
                    counts[end] = counts[start] + 1
                elif self._vocabulary.byte_fallback:
                    counts[end] = counts[start] + len(text[last_index].encode())
                else:
                    counts[end] = counts[start] + (start not in ends_unknown)
                    ends_unknown.add(end)
        return counts[-1]


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of unigram tokens in the full ``text``; ties are broken as in ``TokenCounter``.

    Null and empty texts have 0 tokens. Each row is counted independently, regardless of length, with no shuffle. Empty
    input gives empty output. An existing ``n_tokens`` column is overwritten.
    """

    def make_count_fn() -> ChunkFunction:
        counter = TokenCounter(vocabulary)
        return lambda texts: pa.array(counter.counts(texts.to_pylist()), pa.int64())

    return docs.withColumn(
        "n_tokens", map_chunks(text_or_empty(), make_count_fn, pa.int64())
    )
