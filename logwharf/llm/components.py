"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step computes a per-node minimum with map-side aggregation, followed by a skew join that splits high-degree
nodes. The number of edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwharf.llm.columns import aggregate_for_skew_join, with_lookup
from logwharf.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return every ``node`` that has a neighbour, with the smallest node in its component as ``component``.

    ``input_edges`` has two columns of the same orderable type. Direction, duplicates, self-loops and edges with a
    null endpoint are ignored. Edges are materialized to the shared folder after each iteration.
    """
    valid_edges = input_edges.toDF("one", "other").filter("one <> other")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def with_component(
    df: DataFrame, components: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add each row's component ID as ``output_column``, and a ``kept`` flag for the smallest ID in each component.

    A row with no edges uses its own ID as the component ID.
    """
    row_id = F.col(id_column)

    def derive_columns(node: Column) -> dict[str, Column]:
        return {
            output_column: F.coalesce(node["component"], row_id),
            "kept": node.isNull() | (node["component"] == row_id),
        }

    return with_lookup(df, components, {"node": row_id}, derive_columns)


def _min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], least=F.min("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one."""
    joined_df = edges.join(
        _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined_df.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    joined_df = edges.join(_min_parents(edges), "node")
    return joined_df.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(has_parent) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
