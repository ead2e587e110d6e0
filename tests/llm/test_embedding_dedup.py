import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from logwharf.frames import create_local_df
from logwharf.llm import embedding_dedup
from logwharf.llm.embedding_dedup import CosineDedupSettings, with_embedding_components
from tests.llm.corpora import (
    find_connected_components,
    collect_and_check_passthrough,
    with_conflicting_columns,
)

COLUMNS = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(ids, vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def count_result_rows(rows):
    return Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in rows
    )


def test_links_and_components_match_brute_force_with_oversized_buckets(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(120, 32))
    cluster_ids = np.append(np.zeros(300, int), rng.integers(0, 120, 600))
    vectors = centroids[cluster_ids] + rng.normal(size=(900, 32)) * rng.choice(
        [0, 0.1, 0.2, 0.3], (900, 1)
    )
    ids = rng.permutation(900)
    labels = rng.choice([0, 0, 0, 1], 900)
    df = create_local_df(
        spark, zip(ids.tolist(), vectors.tolist(), labels.tolist()), COLUMNS
    )
    actual = with_embedding_components(
        df, CosineDedupSettings(miss_probability=1e-7, block_rows=60)
    ).collect()
    assert count_result_rows(actual) == Counter(brute_force_dedup(ids, vectors, labels))


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(spark):
    size, rng = 20_000, np.random.default_rng(6)
    vectors = np.vstack([1 + 0.05 * rng.normal(size=(size, 16)), -np.ones(16)])
    df = create_local_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        COLUMNS,
    )

    def link_tile_with_size_check(
        threshold, tile, first, second, link_tile=embedding_dedup._link_tile
    ):
        assert len(first) == 1 or len(tile) <= 1024
        return link_tile(threshold, tile, first, second)

    with patch.object(embedding_dedup, "_link_tile", link_tile_with_size_check):
        actual = (
            with_embedding_components(df)
            .groupBy("n_links", "component_id")
            .count()
            .collect()
        )
    assert sorted(actual) == [(0, size, 1), (size - 1, 0, size)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    isolated_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    linked_rows = [
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1.1e-300], 1),
        *[(33, [2, 2], 1)] * 2,
    ]
    df = with_conflicting_columns(
        create_local_df(
            spark, [*isolated_rows, *linked_rows, (None, [1.0, 1.0], 1)], COLUMNS
        ),
        "n_links",
    )
    expected = [(row[0], 0, row[0], True) for row in isolated_rows] + [
        (row[0], 4, 30, row[0] == 30) for row in linked_rows
    ]
    actual = collect_and_check_passthrough(with_embedding_components(df))
    assert count_result_rows(actual) == Counter([*expected, (None, 0, None, True)])


def test_empty_input_returns_no_rows(spark):
    assert (
        with_embedding_components(create_local_df(spark, [], COLUMNS)).collect() == []
    )


@pytest.mark.parametrize("vectors", [0, 10**4, 10**9])
def test_lsh_layout_bounds_bucket_size_and_miss_probability(vectors):
    num_tables, num_bits = CosineDedupSettings().layout(vectors)
    assert (
        vectors / 2**num_bits <= 256
        and (1 - (1 - math.acos(0.93) / math.pi) ** num_bits) ** num_tables <= 1e-4
    )
