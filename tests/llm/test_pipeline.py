from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logwharf.frames import create_local_df
from logwharf.llm.queries import BPE_FILE, get_tokenizer_path
from logwharf.sources.workspace import materialize, write_table
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "kalo minu tape kohi"


def test_each_stage_processes_previous_stage_output(spark):
    texts = {n: generate_text(n, 100) for n in range(20)}
    texts |= {
        0: f"{texts[0]}\n{FOOTER}",
        1: f"{texts[1]}\n{FOOTER}",
        20: apply_random_edits(texts[2], 2),
        21: "1 2 3",
        22: None,
    }
    rows = [
        (n, text, "aa" if n else None, "ab"[n >= 10], len(text or ""))
        for n, text in texts.items()
    ]
    docs = create_local_df(spark, rows, DOCUMENT_COLUMNS)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_local_df(spark, [], DOCUMENT_COLUMNS).dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = docs.sort("doc_id").collect()

    assert [(row.doc_id, row.lang) for row in outputs["language_id"]] == [
        (n, "aa") for n in range(21)
    ]
    texts[1] = generate_text(1, 100)
    assert [(row.text, row.n_chars) for row in outputs["line_dedup"]] == [
        (texts[n], len(texts[n])) for n in range(21)
    ]
    assert outputs["near_dedup"] == outputs["line_dedup"][:20]
    assert Counter(outputs["source_mixing"]) == {
        row: 2 if row.source == "a" else 1 for row in outputs["near_dedup"]
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    expected = [
        (row.doc_id, tokenizer.encode(row.text).ids, True)
        for row in outputs["source_mixing"]
    ]
    assert [
        (row.doc_id, row.token_ids, row.round_trips) for row in outputs["bpe_encoding"]
    ] == expected


@pytest.mark.parametrize(
    ("name", "remaining"),
    [
        ("language_id", [7, 8, 8]),
        ("line_dedup", [0, 1, 2, 3, 4, None, 7, 8, 8]),
        ("near_dedup", [0, None, 7, 8]),
        ("source_mixing", [7, 8, 8, 8, 8]),
        ("bpe_encoding", [0, 1, 2, 3, 4, None, 7, 8, 8]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, remaining):
    rows = [
        (doc_id, text, None, "blank", None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS[:5]), (None, None)]
    ]
    rows += [
        (7, generate_text(1, 50_000), "aa", None, 0),
        (8, generate_text(2, 20), "aa", "s", 0),
        (8, generate_text(2, 20), "aa", "s", 0),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_COLUMNS),
        "kept",
        "n_tokens",
        "token_ids",
        "score",
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert Counter(row.doc_id for row in result.collect()) == Counter(remaining)
    assert result.columns == corpus_pipeline.DOCUMENT_COLUMNS or name == "bpe_encoding"


def test_pipeline_handles_empty_table(spark, tmp_path):
    write_table(
        create_local_df(spark, [], DOCUMENT_COLUMNS), f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
