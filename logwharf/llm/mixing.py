"""Mix sources to target weights using capped water-filling, implemented entirely with DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwharf.frames import aggregate
from logwharf.llm.columns import unused_column_name, with_lookup, words
from logwharf.sources.workspace import materialize

# Number of radix digits in a document's sampling key. Each window partition has at most 4,096 rows.
_DRAW_DIGITS = 3
_DIGIT_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget_share`` times the corpus size, with at most ``max_epochs`` passes per source."""

    budget_share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 0:
            raise ValueError("budget_share and max_epochs must not be negative")

    def draw(self) -> Column:
        """Return the sampling key, a seeded hash of ``doc_id`` that orders the documents within a source."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id"), 64 - _DRAW_DIGITS * _DIGIT_BITS
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` in words (0 for null text) to shared storage."""
    return materialize(
        docs.select(
            "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")
        )
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        source_index % len(weight_cycle),
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and its ``target`` size in the mix.

    The budget is allocated by weight. Sources that reach their cap are fixed at it, and the excess is redistributed
    to the others by weight until no more sources are capped. If all are capped, the mix falls short of the budget.
    A source without a positive, finite weight gets a target of 0. Multiple weights for one source are summed.
    """
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    sources = materialize(
        with_lookup(
            aggregate(sizes, ["source"], source_size="sum(greatest(size, 0))"),
            aggregate(valid_weights, ["source"], weight="sum(double(weight))"),
            {"source": F.col("source")},
            lambda row: {"weight": F.coalesce(row["weight"], F.lit(0.0))},
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= cap
        corpus_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * size_per_weight, cap).alias("target"),
            )
        remaining_budget = config.budget_share * corpus_size - (capped_size or 0)
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build a sampling plan by adding ``epochs`` and ``cut`` to the output of ``compute_source_targets``.

    Each source gets ``epochs`` full passes, plus a partial pass over the documents with a sampling key below ``cut``.
    ``sizes`` has ``doc_id``, ``source`` and ``size`` in any unit, such as words or tokens; null or negative sizes
    count as 0. The cutoff is a weighted quantile of the sampling keys, so each source is within half a document of
    its target. It is found by radix selection over partial sums, so no task sorts or holds a source's documents.
    """
    keyed_sizes = sizes.select(
        "source",
        F.greatest("size", F.lit(0)).alias("size"),
        config.draw().alias("draw"),
    )
    search_state = (
        compute_source_targets(sizes, weights, config)
        .withColumn(
            "epochs", F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .withColumns(
            {
                "wanted": F.expr("bigint(round(target - epochs * source_size))"),
                "prefix": F.lit(0),
            }
        )
    )
    for digits_left in reversed(range(_DRAW_DIGITS)):
        search_state = materialize(
            _extend_cutoff_prefix(search_state, keyed_sizes, digits_left * _DIGIT_BITS)
        )
    return search_state.selectExpr(
        "source",
        "source_size",
        "target",
        "epochs",
        "prefix + int(2 * wanted > size) AS cut",
    )


def _extend_cutoff_prefix(
    search_state: DataFrame, keyed_sizes: DataFrame, shift: int
) -> DataFrame:
    """Extend each source's ``prefix`` with the first digit at which the cumulative size reaches ``wanted``."""
    state_cols = ["source_size", "target", "epochs", "wanted"]
    joined = with_lookup(
        keyed_sizes,
        search_state,
        {"source": F.col("source")},
        lambda row: {name: row[name] for name in [*state_cols, "prefix"]},
    )
    histogram = (
        joined.filter(F.shiftright("draw", shift + _DIGIT_BITS) == F.col("prefix"))
        .groupBy("source", *state_cols, F.shiftright("draw", shift).alias("prefix"))
        .agg(F.sum("size").alias("size"))
    )
    window = Window.partitionBy("source").orderBy("prefix")
    return (
        histogram.withColumn(
            "wanted", F.col("wanted") - (F.sum("size").over(window) - F.col("size"))
        )
        .filter("wanted <= size")
        .withColumn("position", F.row_number().over(window))
        .filter("position = 1")
        .drop("position")
    )


def with_repeats(
    docs: DataFrame, plan: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``repeats``, each document's number of copies in the mix, and its source's ``source_size`` and ``target``.

    A null source is treated as its own source. Null and empty texts are sampled like any other, but nothing is
    sampled from a source of size 0. Rows with the same ID, or with a null ID, share a sampling key, and each counts
    toward the size. The result depends only on the seed and the rows. Empty input produces empty output. Documents
    are never truncated. Output columns overwrite input columns of the same name.
    """
    return with_lookup(
        docs,
        plan,
        {"source": F.col("source")},
        lambda row: {
            "source_size": row["source_size"],
            "target": row["target"],
            "repeats": _repeats(row, config),
        },
    )


def mix_sources(
    docs: DataFrame, plan: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Apply the sampling plan, emitting each document unchanged as many times as ``with_repeats`` specifies."""
    repeats_col = unused_column_name(docs) + "copies"
    docs_with_repeats = with_lookup(
        docs,
        plan,
        {"source": F.col("source")},
        lambda row: {repeats_col: _repeats(row, config)},
    )
    return docs_with_repeats.withColumn(
        repeats_col, F.explode(F.array_repeat(F.lit(0), F.col(repeats_col)))
    ).drop(repeats_col)


def _repeats(plan_row: Column, config: MixConfig) -> Column:
    return F.coalesce(
        plan_row["epochs"] + (config.draw() < plan_row["cut"]).cast("int"), F.lit(0)
    )
