"""Classify document quality with two fixed rules, followed by a decision list learned from labelled documents.

Statistics and verdicts use built-in expressions, so classification is a single scan with no shuffle or Python UDFs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwharf.llm.decision_list import SequentialCovering, DecisionList
from logwharf.llm.text_statistics import RATIOS, with_text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LABELLED = 20_000
STATISTICS = (*RATIOS, "n_words")


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    learner: SequentialCovering = SequentialCovering(),
) -> DecisionList:
    """Learn rules over ``STATISTICS`` that separate good documents (nonzero ``quality`` label) from bad ones.

    Training uses at most ``max_labelled`` rows with the lowest ``doc_id`` hashes, which also bounds the broadcast and
    collect sizes. Null labels, null ids and documents that fail the base rules are excluded. If an id has several
    labels, the worst is used, and each row with that id is a training example. With no examples, the learned rules
    keep every document.
    """
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    doc_labels = _aggregate_labels(labels)
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(doc_labels.orderBy(*hash_order).limit(max_labelled)), "doc_id"
    )
    columns = ["good", "base_failed", *STATISTICS]
    examples = (
        _with_base_rules(labelled)
        .select("doc_id", *columns)
        .orderBy(*hash_order, *columns)
        .limit(max_labelled)
    )
    good, base_failed, *features = (
        np.array([row[1:] for row in examples.collect()], float)
        .reshape(-1, len(columns))
        .T
    )
    train_mask = base_failed == 0
    return learner.learn(
        {name: values[train_mask] for name, values in zip(STATISTICS, features)},
        good[train_mask] == 1,
    )


def with_quality_verdicts(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``with_text_statistics`` columns, ``base_failed``, ``kept``, and the learned ``rule`` that matched.

    A text fails the base rules if it has fewer than 10 words (including null and empty texts) or over 20% of its words
    are in repeated windows. Otherwise the decision list applies. Every row, including duplicates, is classified
    independently on its full text. Output columns overwrite input columns of the same name, other columns pass
    through, and empty input gives empty output.
    """
    base_passed = ~F.col("base_failed")
    verdicts = {
        "kept": base_passed & rules.verdict(),
        "rule": F.when(base_passed, rules.deciding_rule()),
    }
    return _with_base_rules(docs).withColumns(verdicts)


def summarize_rule_effects(classified: DataFrame, labels: DataFrame) -> DataFrame:
    """Summarize the output of ``with_quality_verdicts`` for the base rules, each learned rule and the default.

    Groups by ``base_failed``, ``rule`` and ``kept``, and returns ``n_docs``, ``n_words``, the ``labelled`` count, and
    ``agreeing``: the fraction of labelled rows whose label matches the verdict, or null if there are none. Duplicate
    rows are counted separately, and rows with a null id or label count as unlabelled. Use held-out labels for an
    unbiased estimate. No text is shuffled.
    """
    group_cols = ["base_failed", "rule", "kept"]
    joined = classified.select("doc_id", "n_words", *group_cols).join(
        _aggregate_labels(labels), "doc_id", "left"
    )
    agg_exprs = (
        "count(*) n_docs",
        "sum(n_words) n_words",
        "count(good) labelled",
        "avg(int(good = kept)) agreeing",
    )
    return joined.groupBy(group_cols).agg(*map(F.expr, agg_exprs))


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.expr("every(quality <> 0) AS good"))
    )


def _with_base_rules(docs: DataFrame) -> DataFrame:
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_text_statistics(docs).withColumn("base_failed", F.expr(failed_expr))
