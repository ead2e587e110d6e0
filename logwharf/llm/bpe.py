"""Encode text to byte-level BPE token IDs and decode it back. Neither requires a shuffle."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.llm.batches import list_array, map_chunks
from logwharf.llm.bpe_merges import MergeRules
from logwharf.llm.byte_level import split_words, token_to_bytes
from logwharf.llm.columns import text_or_empty, with_derived_columns

# Each distinct word is encoded once per chunk, so larger chunks save work.
_CHUNK_BYTES = 3 * 2**20

_IDS = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("token_ids", _IDS), ("decoded_text", pa.string())])

# Unsupported tokenizer options that would change the token IDs.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class ByteBpe:
    """A byte-level BPE tokenizer. Added tokens, such as an end-of-text marker, are matched verbatim in the input."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        added: dict[str, int],
    ):
        self.rules = MergeRules(ids, merges)
        self._added = added
        longest_first = sorted(added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pieces = {token: piece for piece, token in ids.items()} | {
            token: t.encode() for t, token in added.items()
        }
        self._pieces = pa.array(
            [pieces.get(token, b"") for token in range(max(pieces) + 2)], pa.binary()
        )

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Load a JSON file saved by the ``tokenizers`` library. Truncation and padding settings are ignored."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added = config.get("added_tokens", [])
        if (
            (
                model.get("type"),
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(model.get(option) for option in _MODEL_OPTIONS)
            or any(
                token.get(option) for token in added for option in _ADDED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        added_ids = {token["content"]: token["id"] for token in added}
        ids = {
            token_to_bytes(text): token_id
            for text, token_id in model["vocab"].items()
            if text not in added_ids
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            ids,
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
            added_ids,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        parts = [self._added_pattern.split(text) for text in texts.to_pylist()]
        is_added = np.array(
            [position % 2 == 1 for part in parts for position in range(len(part))], bool
        )
        words, segment_word_offsets = split_words(
            [segment for part in parts for segment in part], is_added
        )
        dict_array = words.dictionary_encode()
        encoded = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        text_word_offsets = segment_word_offsets[np.cumsum([0, *map(len, parts)])]
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_word_offsets), encoded.values
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text. Unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._pieces) - 1
        pieces = self._pieces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        joined = pc.binary_join(
            list_array(pieces, token_ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as token IDs. An added token is always a separate word, and no regular word equals one."""
        lengths = pc.binary_length(words).to_numpy()
        tokens, word_ids = self.rules.encode(
            np.frombuffer(words.buffers()[2], np.uint8, lengths.sum()), lengths
        )
        offsets = np.searchsorted(word_ids, np.arange(len(words) + 1))
        merged = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.astype(np.int32)
        )
        added_indices = pc.index_in(
            words, pa.array([text.encode() for text in self._added], words.type)
        )
        return pc.coalesce(
            pa.array([[token] for token in self._added.values()], _IDS).take(
                added_indices
            ),
            merged,
        )


def with_token_ids(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full ``text``, without adding special tokens.

    Null and empty texts produce no tokens, and nothing is truncated. Merges of equal rank are applied leftmost first.
    Rows are encoded independently, and an empty input returns an empty result.
    An existing ``token_ids`` column is overwritten.
    """
    return docs.withColumn(
        "token_ids",
        map_chunks(text_or_empty(), lambda: tokenizer.encode, _IDS, _CHUNK_BYTES),
    )


def with_decoded_text(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, including special tokens. Null decodes to an empty string."""
    token_ids = F.col("token_ids").cast("array<bigint>")
    return docs.withColumn(
        "decoded_text", map_chunks(token_ids, lambda: tokenizer.decode, pa.string())
    )


def with_round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text`` in one UDF to avoid sending the IDs back to Python."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, tokenizer.decode(token_ids)], type=_ROUND_TRIP_TYPE
        )

    round_trip = map_chunks(
        text_or_empty(), lambda: encode_and_decode, _ROUND_TRIP_TYPE, _CHUNK_BYTES
    )
    return with_derived_columns(
        docs,
        round_trip,
        lambda result: {name: result[name] for name in _ROUND_TRIP_TYPE.names},
    )
