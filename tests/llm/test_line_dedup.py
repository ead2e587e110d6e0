import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from logwharf.llm.line_dedup import (
    LineDedupConfig,
    build_line_index,
    dedup_lines,
    drop_indexed_lines,
)
from logwharf.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_and_check_passthrough,
    with_conflicting_columns,
)

BROADCAST_RULES = LineDedupConfig(lines_per_shard=40)
SHUFFLE_RULES = LineDedupConfig(
    lines_per_shard=40, probes_per_task=3000, max_broadcast_bytes=-1
)
parametrize_strategies = pytest.mark.parametrize(
    "rules", [BROADCAST_RULES, SHUFFLE_RULES], ids=["in place", "at the shards"]
)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (2 * count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert all(-1 <= slot < count for slot in perfect_hash.slots(keys[count:]))
    assert perfect_hash.words.nbytes * 8 <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.array([[1, 2], [3, 4], [1, 2]], np.uint64))


def reference_line_dedup(rows):
    def normalize(line):
        return "".join(
            c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r")
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= dict.fromkeys(
            (k for k in map(normalize, (text or "").split("\n")) if len(k) >= 10),
            doc_id,
        )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or first_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@parametrize_strategies
def test_keeps_duplicate_lines_only_in_first_document(spark, rules):
    rng = random.Random(3)
    line_pool = [f"shared line {i}" for i in range(300)] + [
        "",
        "too short",
        "ééééééééé",
        "éééééééééé",
    ]
    line_pool += [
        "A Line Everywhere",
        " \ta line everywhere\r",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "\u00a0a line everywhere",
    ] * 30
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=6))) for doc_id in range(-5, 200)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        rows[0],
        rows[9],
        (4, rows[30][1]),
        (None, rows[1][1]),
    ]
    rows += [(2000, "twice in one text\ntwice in one text")]
    rows += [(2001, "\n".join(f"shared line {n}" for n in range(50_000)))]
    deduped_df = dedup_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines", "dropped"), rules
    )
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_dropped)
        for row in collect_and_check_passthrough(deduped_df)
    ]
    assert Counter(actual) == Counter(reference_line_dedup(rows))


@parametrize_strategies
def test_full_line_index_is_reusable_across_thresholds_and_documents(spark, rules):
    lines = ["in one document", "in two documents", "in all documents"]
    texts = ["\n".join(lines[start:]) for start in range(3)]
    index = build_line_index(documents(spark, texts), replace(rules, min_docs=1))
    new_docs_df = documents(spark, [(9, texts[0] + "\nin no document")])
    remaining = [
        drop_indexed_lines(new_docs_df, index, replace(rules, min_docs=n)).first().text
        for n in (1, 3)
    ]
    assert remaining == [
        "in no document",
        "in one document\nin two documents\nin no document",
    ]


@parametrize_strategies
def test_handles_empty_input_and_input_without_duplicates(spark, rules):
    assert dedup_lines(documents(spark, []), rules).collect() == []
    assert tuple(dedup_lines(documents(spark, ["the only line"]), rules).first()) == (
        0,
        "the only line",
        1,
        0,
    )
