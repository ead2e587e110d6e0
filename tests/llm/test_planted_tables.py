"""The corpus queries against brute force, on tables that are made up for the tests and full of what they look for."""

import random
import zlib
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from logwharf.llm import queries
from logwharf.llm.substring_dedup import SPAN_WORDS
from tests.llm import test_line_dedup, test_substring_dedup
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    SYLLABLES,
    find_connected_components,
    generate_text,
)
from tests.llm.test_embedding_dedup import brute_force_dedup
from tests.llm.test_fingerprints import spark_hash
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import write_rows


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query, rows, table_name="documents", schema=DOCUMENT_COLUMNS):
        data_dir = tmp_path_factory.mktemp("planted")
        write_rows(data_dir / f"{table_name}.parquet", rows, schema)
        return sorted(collect_rows(query(spark, str(data_dir))))

    return run_query


def test_source_mix_matches_water_filling_with_hash_ordered_sampling(run):
    counts = {"a": 9, "b": 30, "c": 70, "é": 45, None: 90}
    weights = {"a": 5, "b": 2, "c": 1, "é": 5, None: 2}
    sources = [source for source, count in counts.items() for _ in range(count)]
    sizes = [doc_id % 23 for doc_id in range(len(sources))]
    rows = run(
        queries.source_mix,
        [
            (n, "w " * sizes[n] or None, None, source)
            for n, source in enumerate(sources)
        ],
    )

    totals = {
        name: sum(size for size, source in zip(sizes, sources) if source == name)
        for name in counts
    }
    targets = {
        name: Fraction(3 * sum(sizes) * weights[name], 2 * sum(weights.values()))
        for name in counts
    }
    while excess := sum(max(targets[name] - 2 * totals[name], 0) for name in counts):
        uncapped = {
            name: weights[name] for name in counts if targets[name] < 2 * totals[name]
        }
        shares = {
            name: targets[name]
            + Fraction(excess * uncapped[name], sum(uncapped.values()))
            for name in uncapped
        }
        targets = {name: shares.get(name, 2 * totals[name]) for name in counts}
    for name, target in targets.items():
        source_rows = [row for row in rows if row[5] == name]
        epochs, remaining_tokens = divmod(target, totals[name])
        remaining_tokens = round(remaining_tokens)
        for row in sorted(
            source_rows,
            key=lambda row: spark_hash(0, np.int64(row[0]).tobytes()) % 2**64,
        ):
            size = sizes[row[0]]
            assert row[1:5] == (
                size,
                totals[name],
                pytest.approx(target),
                size * (epochs + (2 * remaining_tokens > size)),
            )
            remaining_tokens -= size


def test_embedding_components_match_brute_force(run):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(150, 64))[rng.integers(0, 150, 500)] + 0.27 * rng.normal(
        size=(500, 64)
    )
    columns = (
        np.arange(500),
        vectors.astype(np.float32).astype(float),
        rng.integers(0, 2, 500),
    )
    schema = "vec_id bigint, embedding array<float>, label int"
    rows = run(
        queries.embedding_components,
        zip(*(column.tolist() for column in columns)),
        "embeddings",
        schema,
    )
    assert_same_rows(rows, brute_force_dedup(*columns))
    assert sum(row[1] for row in rows) > 200


def test_substring_and_line_dedup_match_reference(run):
    rng = random.Random(2)
    pool = [" ".join([f"é{i}"] * (5 + i)) + "." for i in range(9)]
    docs = [
        [sentence + rng.choice(" \n") for sentence in rng.choices(pool, k=8)]
        for _ in range(60)
    ]
    rows = list(enumerate(map("".join, docs)))
    expected_texts = list(
        test_substring_dedup.reference_substring_dedup(docs, SPAN_WORDS)
    )
    assert (
        [row[-1] for row in run(queries.repeated_passages, rows)]
        == expected_texts
        != [text for _, text in rows]
    )

    deduped_rows = test_line_dedup.reference_line_dedup(rows)
    expected = [
        (doc_id, *counts, sha256(text.encode()).hexdigest())
        for doc_id, text, *counts in deduped_rows
    ]
    assert_same_rows(run(queries.repeated_lines, rows), expected)


def test_held_out_labels_do_not_affect_predictions(run):
    languages = [list(SYLLABLES)[doc_id % 3] for doc_id in range(90)]
    labeled = [
        (doc_id, generate_text(doc_id, 40, language), language)
        for doc_id, language in enumerate(languages)
    ]
    mislabeled = [
        (n, text, "zz" if zlib.crc32(str(n).encode()) % 5 == 0 else language)
        for n, text, language in labeled
    ]
    predictions = run(queries.predicted_languages, mislabeled)
    assert (
        predictions == run(queries.predicted_languages, labeled)
        and [row[2] for row in predictions] == languages
    )


def test_block_propagation_to_url_aliases_matches_reference(run):
    rng = random.Random(3)
    site_rules = {
        "http://plain.test/": None,
        "http://bad.net/": "block",
        "http://example.net/en/": "allow",
    }
    page_sites = rng.choices(list(site_rules), [20, 1, 1], k=300)
    urls = [f"{site}{page_id}" for page_id, site in enumerate(page_sites)]
    links = {page_id: rng.randrange(300) for page_id in rng.sample(range(300), 200)}
    tags = [
        '<link rel="canonical" href="{}">',
        '<meta http-equiv="refresh" content="0; url={}">',
    ]
    pages = [
        (n, url, tags[n % 2].format(urls[links[n]]) if n in links else None)
        for n, url in enumerate(urls)
    ]
    rows = run(
        queries.url_verdicts, pages, "pages", "page_id bigint, url string, html string"
    )

    components = find_connected_components(range(300), links.items())
    blocked = {
        components[page_id]
        for page_id, site in enumerate(page_sites)
        if site_rules[site] == "block"
    }
    expected = [
        site_rules[site] or ("block" if components[n] in blocked else "allow")
        for n, site in enumerate(page_sites)
    ]
    assert [row[4] for row in rows] == expected and 50 < expected.count("block") < 250
