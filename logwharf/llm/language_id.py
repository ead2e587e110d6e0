"""Language identification by rank-order profiles and out-of-place distance (Cavnar and Trenkle, 1994).

Character n-grams of length 1 to 3 are extracted from lowercased words padded with a space on each side.
A text's profile lists its most frequent n-grams, with ties broken by code point order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwharf.frames import collect_bounded
from logwharf.llm.batches import (
    iter_chunks,
    code_points,
    map_chunks,
    map_code_points,
    set_default_arrow_batch_size,
)
from logwharf.llm.columns import unused_column_name, text_or_empty, with_derived_columns

UNDETERMINED = "und"

# Maps each language to its n-grams in descending order of frequency.
Profiles = dict[str, list[str]]
# Parallel arrays of keys and their counts.
_KeyCounts = tuple[np.ndarray, np.ndarray]

# Every letter's code point fits in 18 bits, so an n-gram and a chunk-local row index pack into one 64-bit key.
_CHARACTER_BITS = 18
_NGRAM_BITS = 3 * _CHARACTER_BITS
_SHIFTS = (2 * _CHARACTER_BITS, _CHARACTER_BITS, 0)
_SPACE = ord(" ")
_CHUNK_CHARACTERS = 2**18

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def learn_profiles(docs: DataFrame, size: int = 1000) -> Profiles:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over the full text of its documents.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            labels = chunk["lang"].dictionary_encode()
            lang_ids, ngrams, counts = _count_ngrams(
                chunk["text"], labels.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": labels.dictionary.take(lang_ids),
                    "ngram": ngrams,
                    "count": counts,
                }
            )

    set_default_arrow_batch_size(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    ranked = (
        labelled.mapInArrow(
            count_by_language, "lang string, ngram bigint, count bigint"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
            ),
        )
        .where(F.col("rank") <= size)
    )
    profiles: Profiles = {}
    for lang, _, ngram in sorted(
        collect_bounded(ranked.select("lang", "rank", "ngram"), "profile entries")
    ):
        profiles.setdefault(lang, []).append(_decode_ngram(ngram))
    return profiles


def with_language(
    docs: DataFrame, profiles: Profiles, document_ngrams: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile best matches the full ``text``, and its ``score``.

    The score is 1 if the text's top n-grams have the same ranks in the language profile, and 0 if the profile
    contains none of them. Ties go to the first language in code point order. Texts that are null or have no letters
    get 'und' with score 0, as do all texts if ``profiles`` is empty. Rows are classified independently, and empty
    input gives an empty result. Output columns overwrite input columns of the same name.
    """
    prediction = _predict_language(profiles, document_ngrams)
    return with_derived_columns(
        docs,
        prediction,
        lambda pred: {name: pred[name] for name in _PREDICTION_TYPE.names},
    )


def filter_by_language_score(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float = 0.2,
    document_ngrams: int = 300,
) -> DataFrame:
    """Keep documents for which ``with_language`` detects a language with a score of at least ``min_score``.

    A null ``lang`` is filled with the prediction. If ``profiles`` is empty, only texts with no letters are dropped.
    """
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction_col = unused_column_name(docs)
    language = F.col(prediction_col)["lang_pred"]
    score = F.col(prediction_col)["score"]
    scored = docs.withColumn(
        prediction_col, _predict_language(profiles, document_ngrams)
    )
    filtered = scored.where((language != UNDETERMINED) & (score >= min_score))
    return filtered.withColumn("lang", F.coalesce("lang", language)).drop(
        prediction_col
    )


def _predict_language(profiles: Profiles, document_ngrams: int) -> Column:
    if not profiles:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    return map_chunks(
        text_or_empty(),
        lambda: _Classifier(profiles, document_ngrams).predict,
        _PREDICTION_TYPE,
    )


class _Classifier:
    def __init__(self, profiles: Profiles, document_ngrams: int):
        self.document_ngrams = document_ngrams
        self.languages = sorted(profiles)
        self.penalty = max(map(len, profiles.values()))
        self.known = pd.Index(
            sorted(
                {
                    _encode_ngram(ngram)
                    for profile in profiles.values()
                    for ngram in profile
                }
            )
        )
        # The last column is for out-of-vocabulary n-grams. The default rank is large enough to incur the full penalty.
        self.ranks = np.full(
            (len(profiles), len(self.known) + 1), self.penalty + document_ngrams
        )
        for ranks, language in zip(self.ranks, self.languages):
            ranks[
                self.known.get_indexer(list(map(_encode_ngram, profiles[language])))
            ] = range(len(profiles[language]))

    def predict(self, texts: pa.Array) -> pa.Array:
        rows = np.arange(len(texts))
        row_ids, ngrams, counts = _count_ngrams(texts, rows)
        by_count = np.argsort((row_ids << 32) - counts, kind="stable")
        ranks = np.arange(len(row_ids)) - np.searchsorted(row_ids, rows)[row_ids]
        in_top_k = ranks < self.document_ngrams
        row_ids, ranks, columns = (
            row_ids[in_top_k],
            ranks[in_top_k],
            self.known.get_indexer(ngrams[by_count[in_top_k]]),
        )

        out_of_place = np.minimum(np.abs(self.ranks[:, columns] - ranks), self.penalty)
        distances = np.array(
            [np.bincount(row_ids, weights, len(texts)) for weights in out_of_place]
        )
        max_distances = np.bincount(row_ids, minlength=len(texts)) * self.penalty
        lang_ids = np.where(
            max_distances > 0, distances.argmin(axis=0), len(self.languages)
        )
        scores = (max_distances - distances.min(axis=0)) / np.maximum(max_distances, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores, pa.float64())], type=_PREDICTION_TYPE
        )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group ids, encoded n-grams and counts, sorted by the first two. Each text has a chunk-local group id."""
    keys, counts = _concat_and_sort_counts(_count_trigrams(texts, group_ids))

    # Sorted trigrams are also sorted by prefix, so shorter n-grams can be counted by summing adjacent counts.
    first_is_letter, second_is_letter = (
        (keys >> shift) % 2**_CHARACTER_BITS != _SPACE for shift in _SHIFTS[:2]
    )
    counts_by_length = []
    for shift, in_word in zip(
        _SHIFTS, (first_is_letter, first_is_letter | second_is_letter, second_is_letter)
    ):
        prefixes = keys[in_word] >> shift << shift
        starts = np.flatnonzero(np.diff(prefixes, prepend=np.uint64(0)))
        counts_by_length.append(
            (prefixes[starts], np.add.reduceat(counts[in_word], starts))
        )
    keys, counts = _concat_and_sort_counts(counts_by_length)
    return (
        (keys >> _NGRAM_BITS).view(np.int64),
        (keys & (2**_NGRAM_BITS - 1)).view(np.int64),
        counts,
    )


def _count_trigrams(texts: pa.Array, group_ids: np.ndarray) -> Iterator[_KeyCounts]:
    """Yield character trigram keys and counts in chunks to limit memory use on very long texts."""
    joined = " ".join(["", *texts.to_pylist(), " "])
    bounds = np.cumsum([0, *(pc.utf8_length(texts).to_numpy() + 1)])
    for start in range(0, bounds[-1], _CHUNK_CHARACTERS):
        characters = map_code_points(
            code_points(joined[start : start + _CHUNK_CHARACTERS + 2]),
            _normalize_characters,
        )
        keys = np.repeat(
            group_ids.astype(np.uint64) << _NGRAM_BITS,
            np.diff(bounds.clip(start, start + _CHUNK_CHARACTERS)),
        )
        for position, shift in enumerate(_SHIFTS):
            keys |= characters[position : position + len(keys)] << shift
        yield np.unique(keys, return_counts=True)


def _concat_and_sort_counts(parts: Iterable[_KeyCounts]) -> _KeyCounts:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    return keys[order], counts[order]


def _normalize_characters(characters: pa.Array) -> np.ndarray:
    normalized = pc.if_else(
        pc.utf8_is_alpha(characters), pc.utf8_lower(characters), " "
    )
    return code_points("".join(normalized.to_pylist())).astype(np.uint64)


def _encode_ngram(ngram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(ngram, _SHIFTS))


def _decode_ngram(code: int) -> str:
    return "".join(
        chr((code >> shift) % 2**_CHARACTER_BITS) for shift in _SHIFTS
    ).rstrip("\0")
