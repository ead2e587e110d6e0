"""Topic discovery and allowlist/denylist filtering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from logwharf.frames import aggregate, collect_bounded, create_local_df, with_columns
from logwharf.functions.sql import case_when, is_in
from logwharf.functions.text import matches_any
from logwharf.sources.catalog import Catalog


def _exclusion_cases(
    allow: Sequence[str], deny: Sequence[str]
) -> list[tuple[str, str]]:
    not_allowed = (
        [(f"NOT {matches_any('topic', allow)}", "'not_allowed'")] if allow else []
    )
    return [*not_allowed, (matches_any("topic", deny), "'denied'")]


def is_selected(allow: Sequence[str] = (), deny: Sequence[str] = ()) -> str:
    """Return a SQL predicate: ``topic`` fully matches an allow pattern (if any are given) and no deny pattern."""
    return f"({case_when(_exclusion_cases(allow, deny))} IS NULL)"


def select_topics(
    spark: SparkSession, names: Iterable[str], allow: Sequence[str], deny: Sequence[str]
) -> list[str]:
    """Filter topic names by allow and deny patterns. Matching runs in Spark so that it is consistent across jobs."""
    if not allow and not deny:
        return list(names)
    topics = create_local_df(spark, [(name,) for name in names], "topic string")
    return [
        row.topic
        for row in collect_bounded(topics.filter(is_selected(allow, deny)), "topics")
    ]


def discover_topics(
    log: DataFrame,
    catalog: Catalog,
    allow: Sequence[str] = (),
    deny: Sequence[str] = (),
) -> DataFrame:
    """List the log's topics with ``partitions`` and ``messages`` counts and a ``verdict``: pulled, or why excluded."""
    topics = aggregate(
        log, ["topic"], partitions="count(DISTINCT partition_id)", messages="count(*)"
    )
    undecodable = (f"NOT {is_in('topic', catalog.known_topics)}", "'no_decoder'")
    return with_columns(
        topics,
        verdict=case_when([*_exclusion_cases(allow, deny), undecodable], "'pulled'"),
    )
