"""Filter URLs with allow/block rules and propagate blocks to URL aliases, using only DataFrame operations.

Redirects and canonical links mark two URLs as aliases of the same page. Aliases are grouped by connected component.
If any URL in a component is blocked, all of its URLs are blocked except those that a rule explicitly allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwharf.llm.columns import aggregate_for_skew_join, with_lookup
from logwharf.llm.components import connected_components
from logwharf.llm.urls import (
    normalize_url,
    extract_alias_targets,
    extract_host,
    extract_path,
    resolve_link,
)
from logwharf.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def create_rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Build the rules DataFrame for ``with_url_verdicts`` from a short list. Read large blocklists from files."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return one (``url``, ``target``) row per canonical link or meta refresh redirect in each page's ``html``."""
    return pages.select(
        "url", F.explode(extract_alias_targets(F.col("html"))).alias("target")
    )


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``verdict`` and ``blocked_alias`` for each ``url``.

    ``rules`` has the fields of ``UrlRule``. The longest match wins, and allow beats block on ties. A page with no
    matching rule is allowed unless one of its aliases is blocked, in which case ``blocked_alias`` is the
    lexicographically smallest such alias. ``links`` has a ``url`` and a possibly relative ``target``, taken from
    ``extract_page_links``, a crawler's HTTP redirects, or both. Chains and cycles of any length are followed,
    including through URLs that are not in ``pages``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Links with such an endpoint are
    ignored, as are rules with a null field or an unknown verdict. Duplicate pages, rules and links do not affect
    verdicts, and any input may be empty. URLs are never truncated. Output columns overwrite same-named input columns.
    """
    url = F.col("url")
    components = materialize(
        connected_components(
            links.select(normalize_url(url), resolve_link(url, F.col("target")))
        )
    )
    addresses = pages.select(normalize_url(url).alias("address")).union(
        components.select("node")
    )
    rule_matches = materialize(
        _match_longest_rules(addresses.filter("address IS NOT NULL"), rules)
    )

    members = components.withColumnRenamed("node", "address")
    blocked = members.join(rule_matches.filter(F.col("verdict") == BLOCK), "address")
    propagated = members.join(
        aggregate_for_skew_join(blocked, ["component"], blocked_alias=F.min("address")),
        "component",
    )
    decisions = materialize(
        rule_matches.join(propagated.drop("component"), "address", "full")
    )

    def build_verdict_columns(decision: Column) -> dict[str, Column]:
        alias = F.when(
            decision["rule"].isNull(),
            F.substr(decision["blocked_alias"], F.lit(len("://") + 1)),
        )
        return {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": decision["rule"],
            "verdict": F.coalesce(
                decision["verdict"], F.when(alias.isNotNull(), BLOCK), F.lit(ALLOW)
            ),
            "blocked_alias": alias,
        }

    return with_lookup(
        pages, decisions, {"address": normalize_url(url)}, build_verdict_columns
    )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``address`` that has a match.

    Each address is joined on its host suffixes, then on its path prefixes at the lengths used by that host's rules.
    The cost per address therefore does not grow with the number of rules, even if they are skewed to one host.
    """
    valid_rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("host").isNotNull()
        & F.col("path").isNotNull()
    )
    valid_rules = valid_rules.select(
        "verdict", extract_host(F.concat(F.lit("://"), "host")).alias("host"), "path"
    ).distinct()
    hosts = materialize(
        valid_rules.groupBy("host").agg(
            F.collect_set(F.length("path")).alias("lengths")
        )
    )
    max_labels = hosts.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1

    address = F.col("address")
    url_host = F.col("own_host")
    url_path = F.col("own_path")
    host_suffixes = F.array(
        *(
            F.substring_index(url_host, ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        )
    )
    path_prefixes = F.transform("lengths", lambda length: F.left(url_path, length))
    matches = (
        addresses.select(
            address,
            extract_host(address).alias("own_host"),
            extract_path(address).alias("own_path"),
        )
        .withColumn("host", F.explode(F.array_distinct(host_suffixes)))
        .join(hosts, "host")
        .withColumn("path", F.explode(F.array_distinct(path_prefixes)))
        .join(valid_rules, ["host", "path"])
        .withColumn("rule", F.concat("host", "path"))
    )
    priority = F.struct(F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict")
    return (
        matches.groupBy(address)
        .agg(F.max(priority).alias("best"))
        .select(address, "best.rule", "best.verdict")
    )
