"""Deduplicate passages using sliding spans of consecutive sentences.

Every span is hashed, the hashes are grouped across the corpus to find each span's first occurrence, and sentences
covered by any later occurrence are removed. Texts are hashed once, into a narrow table of spans, and shuffled once,
to join with the ranges to remove.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from logwharf.llm.batches import list_array, map_chunks
from logwharf.llm.columns import text_or_empty, with_lookup
from logwharf.sources.workspace import materialize

# A sentence ends at a line feed or terminal punctuation, including any closing quotes and trailing whitespace.
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[\n。！？]\s*""")

_SPAN_TYPE = pa.struct(
    [
        ("high", pa.int64()),
        ("low", pa.int32()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("seen", pa.bool_()),
    ]
)
_RANGES_TYPE = "array<struct<start: int, end: int>>"

# About three sentences of prose: too long to recur by chance, and short enough to fit in a passage of 50 words.
SPAN_WORDS = 20


def dedup_substrings(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """Remove every sentence covered by a duplicate span, keeping the span's first occurrence.

    A span is the shortest run of consecutive sentences that reaches ``span_words`` words. A few stock phrases in a
    row therefore do not count as a duplicate, while a passage of a few long sentences does.

    Replaces ``text`` with the deduplicated text and adds ``removed``: the sorted, zero-based, half-open code point
    ranges that were removed. Spans are compared word by word, including case and punctuation. The first occurrence is
    the earliest one in the minimum ``doc_id``, so duplicates within a document are also removed. Texts are never
    truncated; null texts become empty, and texts shorter than a span are unchanged. Rows that share an id are not
    deduplicated against each other, and rows with a null id are neither compared nor changed. Empty input gives empty
    output. Output columns overwrite input columns of the same name.
    """
    span_hashes = map_chunks(
        text_or_empty(),
        lambda: lambda texts: _hash_spans(texts, span_words),
        pa.list_(_SPAN_TYPE),
    )
    spans = materialize(
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.hash("text").alias("text_hash"), span_hashes.alias("spans"))
        .select("doc_id", "text_hash", F.inline("spans"))
    )
    # Materialize this side so its size is known and join partitions skewed by very frequent spans can be split.
    shared_spans = materialize(
        spans.groupBy("high", "low")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .filter("first_doc < last_doc")
        .drop("last_doc")
    )
    duplicate_spans = spans.join(shared_spans, ["high", "low"], "left").filter(
        "seen OR doc_id > first_doc"
    )
    docs_with_ranges = with_lookup(
        docs,
        _merge_ranges(duplicate_spans),
        {"doc_id": F.col("doc_id"), "text_hash": F.hash("text")},
        lambda row: {
            "removed": F.coalesce(row["removed"], F.array().cast(_RANGES_TYPE))
        },
    )
    deduped_text = map_chunks(
        F.struct(text_or_empty().alias("text"), "removed"),
        lambda: _remove_ranges,
        pa.string(),
    )
    return docs_with_ranges.withColumn("text", deduped_text)


def find_sentence_boundaries(text: str) -> list[int]:
    """Return each sentence's start offset and the last one's end. Whitespace belongs to the preceding sentence."""
    start = len(text) - len(text.lstrip())
    bounds = [start, *(match.end() for match in _SENTENCE_END.finditer(text, start))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def find_sentence_spans(
    word_counts: list[int], span_words: int
) -> list[tuple[int, int]]:
    """Return the spans that start or end at each sentence, as sorted, half-open ranges of sentence indices."""
    word_offsets = np.cumsum([0, *word_counts])
    ends = np.searchsorted(word_offsets, word_offsets + span_words).tolist()
    starts = (
        np.searchsorted(word_offsets, word_offsets - span_words, side="right") - 1
    ).tolist()
    spans = {*enumerate(ends), *zip(starts, range(len(starts)))}
    return sorted(
        (start, end) for start, end in spans if 0 <= start < end <= len(word_counts)
    )


def _hash_spans(texts: pa.Array, span_words: int) -> pa.Array:
    """Return each text's spans: a 96-bit hash, the range, and whether it was ``seen`` earlier in the same text."""
    digests = []
    starts = []
    ends = []
    seen = []
    span_counts = []
    for text in texts.to_pylist():
        bounds = find_sentence_boundaries(text)
        sentences = [
            " ".join(text[start:end].split()).encode()
            for start, end in pairwise(bounds)
        ]
        spans = find_sentence_spans(
            [sentence.count(b" ") + 1 for sentence in sentences], span_words
        )
        span_digests = [
            xxh3_128_digest(b" ".join(sentences[start:end])) for start, end in spans
        ]
        first_seen: dict[bytes, int] = {}
        seen += [
            first_seen.setdefault(digest, position) < position
            for position, digest in enumerate(span_digests)
        ]
        starts += [bounds[start] for start, _ in spans]
        ends += [bounds[end] for _, end in spans]
        digests += span_digests
        span_counts.append(len(spans))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    columns = (high, low.astype(np.int32), starts, ends, seen)
    arrays = [
        pa.array(values, field.type) for values, field in zip(columns, _SPAN_TYPE)
    ]
    return list_array(pa.StructArray.from_arrays(arrays, type=_SPAN_TYPE), span_counts)


def _merge_ranges(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into disjoint ``removed`` ranges."""
    doc_key = ["doc_id", "text_hash"]
    window = Window.partitionBy(*doc_key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("range_no", F.count_if("after_gap").over(window))
        .groupBy(*doc_key, "range_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy(*doc_key)
        .agg(F.sort_array(F.collect_list("range")).alias("removed"))
    )


def _remove_ranges(docs: pa.StructArray) -> pa.Array:
    def get_remaining_text(text: str, removed: list[dict]) -> str:
        bounds = [
            0,
            *(bound for span in removed for bound in (span["start"], span["end"])),
            len(text),
        ]
        return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

    return pa.array(
        [get_remaining_text(**doc) for doc in docs.to_pylist()], pa.string()
    )
