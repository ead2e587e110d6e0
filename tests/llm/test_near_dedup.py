from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logwharf.llm.alignment import are_similar, within_edits
from logwharf.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    with_duplicate_clusters,
)
from logwharf.llm.order_minhash import OrderMinHash, word_symbols
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    find_connected_components,
    generate_text,
    collect_and_check_passthrough,
    with_conflicting_columns,
)


def edit_distance(left, right):
    offsets = row = np.arange(len(right) + 1)
    for symbol in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def symbols(text):
    return word_symbols(pa.array([text])).flatten().to_numpy()


def find_similar_pairs(texts):
    """Yield all index pairs with an edit similarity of at least 0.8, pruning with word overlap as an upper bound."""
    words = [np.array(text.split()) for text in texts]
    word_counts = [Counter(text.split()) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        max_length = max(len(words[i]), len(words[j]))
        if (
            5 * (word_counts[i] & word_counts[j]).total()
            >= 4 * max_length
            >= 20 * edit_distance(words[i], words[j])
        ):
            yield i, j


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(-1, 1), max_size=90), min_size=2, max_size=2),
    st.integers(-3, 3),
)
def test_banded_alignment_matches_full_edit_distance(sequences, slack):
    longer, shorter = (
        np.array(sequence, np.int32)
        for sequence in sorted(sequences, key=len, reverse=True)
    )
    assert within_edits(
        longer, shorter, int(edit_distance(longer, shorter)) + slack
    ) == (slack >= 0)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(-1, 1), max_size=40), min_size=4, max_size=4))
def test_similarity_matches_reference_with_common_prefix_and_suffix(parts):
    left, right = (
        np.array(parts[0] + middle + parts[3], np.int32) for middle in parts[1:3]
    )
    assert are_similar(left, right, 0.8) == (
        5 * edit_distance(left, right) <= max(len(left), len(right))
    )


def test_rejects_long_partially_overlapping_texts_without_widening_band():
    left = np.arange(10**6, dtype=np.int32)
    right = np.where((left > 200_000) & (left < 900_000), left, -1 - left)
    with patch(
        "logwharf.llm.alignment.within_edits", wraps=within_edits
    ) as within_edits_spy:
        assert not are_similar(left, right, 0.8)
    assert within_edits_spy.call_count == 1


@pytest.mark.parametrize("length", [5, 100, 3000])
def test_similarity_threshold_is_inclusive(length):
    original = np.arange(length, dtype=np.int32)
    at_threshold = np.where(original % 5 == 0, -1, original)
    assert are_similar(original, at_threshold, 0.8) and not are_similar(
        original, at_threshold[:-1], 0.8
    )


def test_signatures_are_sensitive_to_order_and_repetition():
    def compute_match_rate(left, right):
        minhash = OrderMinHash(tables=2000)
        return np.mean(
            minhash.signatures(symbols(left)) == minhash.signatures(symbols(right))
        )

    parts = [generate_text(seed, 300) for seed in range(6)]
    assert compute_match_rate(" ".join(parts), "\n".join(parts).upper()) == 1
    assert compute_match_rate(" ".join(parts), " ".join(parts[:5])) == pytest.approx(
        (5 / 6) ** 3, abs=0.05
    )
    assert compute_match_rate(" ".join(parts), " ".join(reversed(parts))) < 0.05
    assert compute_match_rate(f"{parts[0]} " * 2, f"{parts[0]} " * 6) < 0.07


def test_clusters_match_brute_force(spark):
    texts = [
        apply_random_edits(generate_text(n // 3, 30 + n), n % 3 * (1 + n // 60), n)
        for n in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(777, 120), 3, seed) for seed in range(40)
    ] + [generate_text(778, 90)] * 30
    texts += [
        " ".join(generate_text(779, 300).split()[start : start + 100])
        for start in range(0, 60, 6)
    ]
    texts += [
        f"{generate_text(780, 100)} {generate_text(781, 100)}",
        f"{generate_text(781, 100)} {generate_text(780, 100)}",
    ]
    rows = with_duplicate_clusters(documents(spark, texts)).collect()
    assert {row.doc_id: row.class_id for row in rows} == find_connected_components(
        range(len(texts)), find_similar_pairs(texts)
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


@pytest.mark.parametrize(("edits", "least_recall"), [(60, 0.9), (45, 0.99)])
def test_recall_of_duplicates_with_scattered_edits_near_threshold(
    spark, edits, least_recall
):
    rng, texts = np.random.default_rng(edits), []
    for pair_id in range(500):
        words, edit_positions = generate_text(pair_id, 300).split(), set(
            rng.choice(300, edits, replace=False)
        )
        texts += [
            " ".join(words),
            " ".join(
                f"new{i}" if i in edit_positions else word
                for i, word in enumerate(words)
            ),
        ]
    duplicates = (
        with_duplicate_clusters(documents(spark, texts))
        .filter("NOT kept")
        .select("doc_id", "class_id")
        .collect()
    )
    assert len(duplicates) >= least_recall * 500 and all(
        row.class_id == row.doc_id - 1 for row in duplicates
    )


def test_finds_all_matches_in_bucket_skewed_by_shared_passage(spark):
    """With one hash table and one sample, most near-duplicates collide only in a bucket whose leader matches none."""
    config = NearDedupConfig(
        hashing=OrderMinHash(sampled=1, tables=1, seed=4), block_words=1500
    )
    texts = [
        f"{generate_text(1, 60)} {apply_random_edits(generate_text(min(2 + n // 2, 45), 40), 2, n)}"
        for n in range(1, 120)
    ]
    buckets = [config.hashing.signatures(symbols(text))[0] for text in texts]
    edges = [(i, j) for i, j in find_similar_pairs(texts) if buckets[i] == buckets[j]]
    assert Counter(buckets).most_common(1)[0][1] > 40
    rows = with_duplicate_clusters(documents(spark, texts), config).collect()
    assert {row.doc_id: row.class_id for row in rows} == find_connected_components(
        range(len(texts)), edges
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    text = generate_text(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "x"),
        (5, "X "),
        (6, "y"),
        (7, text),
        (7, text),
        (7, "y"),
        (None, text),
    ]
    rows += [
        (None, text),
        (8, apply_random_edits(text, 1)),
        (9, long_text),
        (10, apply_random_edits(long_text, 300)),
        (11, long_text[: len(long_text) * 3 // 4]),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "class_id", "kept")
    actual = [
        (row.doc_id, row.class_id, row.kept)
        for row in collect_and_check_passthrough(with_duplicate_clusters(docs_df))
    ]
    expected_cluster_ids = [1, 1, 1, 4, 4, 6, 6, 6, 6, None, None, 6, 9, 9, 11]
    assert Counter(actual) == Counter(
        (row[0], cluster_id, row[0] == cluster_id)
        for row, cluster_id in zip(rows, expected_cluster_ids)
    )


def test_keeps_one_row_per_cluster(spark):
    rows = [(2, "a b"), (1, "A b"), (3, "c"), (3, "c"), (None, "c"), (None, "c")]
    actual = collect_and_check_passthrough(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert Counter((row.doc_id, row.text) for row in actual) == {
        (1, "A b"): 1,
        (3, "c"): 1,
        (None, "c"): 2,
    }


def test_tie_break_for_duplicate_ids_is_independent_of_row_order(spark):
    rows = [(1, None), (1, "short"), (1, "the longest"), (2, "tie a"), (2, "tie b")]
    forward_df, reversed_df = (
        drop_near_duplicates(documents(spark, input_rows).coalesce(1))
        for input_rows in (rows, rows[::-1])
    )
    text_by_id = dict(forward_df.collect())
    assert (
        text_by_id == dict(reversed_df.collect())
        and text_by_id[1] == "the longest"
        and len(text_by_id) == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_clusters(documents(spark, [])).collect() == []
