import random
from collections import Counter
from itertools import pairwise

import pytest

from logwharf.llm.substring_dedup import dedup_substrings, find_sentence_boundaries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_and_check_passthrough,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "sentences",
    [
        [],
        ["No mark"],
        ["One.  ", "Two?! ", '"Three." ', "3.5 is\n\n ", "中文。", "End."],
        ["." * 99_999],
    ],
)
def test_splits_sentences_on_punctuation_and_newlines(sentences):
    text = " \n" + "".join(sentences)
    assert [
        text[start:end] for start, end in pairwise(find_sentence_boundaries(text))
    ] == sentences


def reference_substring_dedup(docs, span_words):
    """Yield the text of each document (a list of sentences) with previously seen spans removed.

    A span is a run of sentences with at least ``span_words`` words that would fall below that
    threshold without the longer of its first and last sentences.
    """
    seen = set()
    for sentences in docs:
        removed, word_counts = set(), [len(sentence.split()) for sentence in sentences]
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                if (
                    span_words
                    <= sum(word_counts[start:end])
                    < span_words + max(word_counts[start], word_counts[end - 1])
                ):
                    span = tuple("".join(sentences[start:end]).split())
                    removed.update(range(start, end) if span in seen else ())
                    seen.add(span)
        yield "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )


def test_removes_only_sentences_in_previously_seen_spans(spark):
    rng = random.Random(4)
    pool = [" ".join([f"é{i}"] * (1 + i % 7)) + "." for i in range(12)]
    docs = [
        [text + rng.choice([" ", "\n", "  "]) for text in rng.choices(pool, k=9)]
        for _ in range(80)
    ]
    texts = list(map("".join, docs))
    rows = (
        dedup_substrings(documents(spark, texts).repartition(3), 9)
        .sort("doc_id")
        .collect()
    )
    assert (
        [row.text for row in rows] == list(reference_substring_dedup(docs, 9)) != texts
    )
    for text, row in zip(texts, rows):
        assert (
            "".join(
                c
                for pos, c in enumerate(text)
                if not any(a <= pos < b for a, b in row.removed)
            )
            == row.text
        )
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in pairwise(row.removed)
        )


def test_deduplicates_passages_and_preserves_short_boilerplate_and_edge_case_rows(
    spark,
):
    passage = generate_text(0, 55)
    boilerplate = "\nAll rights reserved. Yes. No.\n"
    long_text = generate_text(9, 150_000)
    partial_duplicates = [
        (
            n,
            f"{generate_text(n, 30)} own{n} {passage[:-1]} own{n}. {generate_text(-n - 999, 30)}",
        )
        for n in range(101, 140)
    ]
    unchanged = [
        (100, passage),
        (100, passage),
        (None, passage),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    unchanged += [
        (n, generate_text(n, 60) + boilerplate + generate_text(n + 500, 60))
        for n in range(200, 220)
    ]
    shortened = {
        (300, f"{long_text} {passage}"): f"{long_text} ",
        (301, f"{generate_text(7, 40)}\n" * 2): f"{generate_text(7, 40)}\n",
    }
    docs = documents(spark, [*partial_duplicates, *unchanged, *shortened]).selectExpr(
        "*", "text AS original"
    )
    rows = collect_and_check_passthrough(
        dedup_substrings(with_conflicting_columns(docs, "removed"))
    )

    assert Counter(
        (row.doc_id, row.original) for row in rows if not row.removed
    ) == Counter(unchanged)
    assert all(row.text == (row.original or "") for row in rows if not row.removed)
    deduped_texts = {
        (row.doc_id, row.original): row.text for row in rows if row.removed
    }
    inner_sentences = passage.split(". ", 1)[1].rsplit(". ", 1)[0] + ". "
    assert deduped_texts == shortened | {
        (n, text): text.replace(inner_sentences, "") for n, text in partial_duplicates
    }


def test_empty_table_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []
