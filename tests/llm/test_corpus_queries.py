"""Check each corpus query against an independent reference result, using the smallest sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from logwharf.llm import queries
from logwharf.llm.queries_sql import REPEATED_LINES
from logwharf.llm.token_counts import UnigramVocabulary
from tests.llm.corpora import find_connected_components
from tests.llm.test_embedding_dedup import brute_force_dedup
from tests.llm.test_near_dedup import find_similar_pairs
from tests.llm.test_token_counts import reference_token_counts
from tests.support.compare import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pydict()


def run_and_check_query(query, spark, folder, schema_prefix):
    """Run a query, check the names and types of its leading columns, and return its rows sorted by the first column."""
    result_df = query(spark, folder)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
    return sorted(result_df.collect())


def test_source_mix(spark, folder, docs):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = run_and_check_query(queries.source_mix, spark, folder, schema)
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in docs["text"]]
    targets = {row.source: row.target for row in rows}
    assert [row.size for row in rows] == sizes and sum(
        targets.values()
    ) == pytest.approx(1.5 * sum(sizes))
    weights = dict(zip(sorted(targets), [5, 2, 1] * len(targets)))
    scale = max(target / weights[source] for source, target in targets.items())
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert target == pytest.approx(
            min(scale * weights[source], 2 * sum(row.size for row in source_rows))
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max(row.size for row in source_rows) + 1) / 2
        )


def test_bpe_round_trip(spark, folder, docs):
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    reference_tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.BPE_FILE)
    )
    for row, text in zip(
        run_and_check_query(queries.bpe_round_trip, spark, folder, schema),
        docs["text"],
        strict=True,
    ):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert row[1:] == (
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )


def test_embedding_components(spark, folder):
    schema = "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    column_arrays = map(
        np.array, pq.read_table(f"{folder}/embeddings.parquet").to_pydict().values()
    )
    assert_same_rows(
        run_and_check_query(queries.embedding_components, spark, folder, schema),
        brute_force_dedup(*column_arrays),
    )


def test_repeated_passages(spark, folder, docs):
    rows = run_and_check_query(
        queries.repeated_passages,
        spark,
        folder,
        "doc_id bigint, n_removed_chars bigint",
    )
    first_seen = {}
    for row, text in zip(rows, docs["text"], strict=True):
        words, repeat_counts = text.split(), Counter()
        for length, pos in (
            (length, pos)
            for length in (20, 51)
            for pos in range(len(words) - length + 1)
        ):
            first_doc_id, first_pos = first_seen.setdefault(
                ngram := tuple(words[pos : pos + length]), (row.doc_id, pos)
            )
            is_passage = first_doc_id != row.doc_id and len(set(ngram)) > 25
            repeat_counts[length] += (
                is_passage
                if length > 50
                else (first_doc_id, first_pos) != (row.doc_id, pos)
            )
        assert bool(repeat_counts[51]) <= bool(row.removed) <= bool(repeat_counts[20])
        assert (
            row.n_removed_chars
            == len(text) - len(row.text)
            == sum(end - start for start, end in row.removed)
        )


def test_predicted_languages(spark, folder, docs):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = run_and_check_query(queries.predicted_languages, spark, folder, schema)
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs["doc_id"]
    ]
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, docs["lang"])
                if row.held_out
            ]
        )
        >= 0.95
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_unigram_token_counts(spark, folder, docs):
    rows = run_and_check_query(
        queries.unigram_token_counts, spark, folder, "doc_id bigint, n_tokens bigint"
    )
    vocabulary = UnigramVocabulary.load(queries.get_tokenizer_path(queries.PIECES_FILE))
    assert [row.n_tokens for row in rows] == reference_token_counts(
        vocabulary, docs["text"]
    )


def test_url_verdicts(spark, folder):
    schema = "page_id bigint, host string, path string, rule string, verdict string"
    urls = (
        pq.read_table(f"{folder}/pages.parquet").sort_by("page_id")["url"].to_pylist()
    )
    for row, url in zip(
        run_and_check_query(queries.url_verdicts, spark, folder, schema),
        urls,
        strict=True,
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host, decision = host.lower(), (None, "allow")
        for rule in sorted(
            queries.URL_RULES, key=lambda rule: len(rule.host + rule.path)
        ):
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path):
                decision = rule.host + rule.path, rule.verdict
        assert row[1:5] == (host, path, *decision)


def test_repeated_lines(spark, folder):
    schema = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    rows = run_and_check_query(queries.repeated_lines, spark, folder, schema)
    assert_same_rows(rows, collect_rows(run_sql(REPEATED_LINES, folder)))


def test_near_duplicate_classes(spark, folder, docs):
    rows = run_and_check_query(
        queries.near_duplicate_classes,
        spark,
        folder,
        "doc_id bigint, class_id bigint, kept boolean",
    )
    expected = find_connected_components(
        range(len(rows)), find_similar_pairs([text.lower() for text in docs["text"]])
    )
    assert [row.class_id for row in rows] == [
        docs["doc_id"][expected[i]] for i in range(len(docs["text"]))
    ]
