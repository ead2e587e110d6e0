"""Byte-level BPE conventions: the byte-to-Unicode mapping and pre-tokenization of text into words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwharf.llm.batches import code_points, map_code_points

# Bytes that map to themselves in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

# Contraction suffixes, each of which forms a separate word with its leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def token_to_bytes(token: str) -> bytes:
    """Convert a token string from a vocabulary file to its raw bytes."""
    return token.translate(_REMAPPED_BYTES).encode("latin-1")


def split_words(
    segments: list[str], is_atomic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    r"""Pre-tokenize segments. Return the words as bytes, and each segment's word offset followed by the total count.

    A segment flagged in ``is_atomic`` is kept as one word. The others are split as if by the regex
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    text = "".join(segments)
    boundaries = np.cumsum([0, *map(len, segments)])
    is_start = _word_start_mask(code_points(text), boundaries)
    is_start[:-1] &= ~np.repeat(is_atomic, np.diff(boundaries))
    is_start[boundaries] = True

    encoded = text.encode()
    character_offsets = np.flatnonzero(
        np.frombuffer(encoded + b" ", np.uint8) & 0xC0 != 0x80
    )
    offsets = character_offsets[is_start]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(offsets, character_offsets[boundaries])


def _word_start_mask(points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, with one entry per character plus one for the end of the text."""
    char_classes = map_code_points(points, _classify_characters)
    is_boundary = np.zeros(len(points) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to that word if it is a plain space.
    is_whitespace = char_classes == _BLANK
    before_word = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[before_word] = True
    is_start[before_word + 1] = points[before_word] != ord(" ")

    apostrophes = np.flatnonzero((points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _classify_characters(characters: pa.Array) -> np.ndarray:
    masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _BLANK: pc.match_substring_regex(characters, _WHITE_SPACE),
    }
    return np.select(
        [np.asarray(mask, bool) for mask in masks.values()], list(masks), _OTHER
    ).astype(np.uint8)
