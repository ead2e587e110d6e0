import random

from pyspark.sql import functions as F

from logwharf.frames import create_local_df
from logwharf.llm.columns import aggregate_for_skew_join
from logwharf.llm.components import connected_components
from tests.llm.corpora import find_connected_components


def test_labels_chains_stars_and_cycles_with_min_node(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        (800, 801),
        (801, 802),
        (802, 800),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    degenerate_edges = [(900, 900), (901, None), (None, None), (801, 800), (800, 801)]
    actual = connected_components(
        create_local_df(spark, edges + degenerate_edges, "a bigint, b bigint")
    ).collect()
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    assert sorted(map(tuple, actual)) == sorted(
        find_connected_components(
            connected_nodes, [x for x in edges if x[0] != x[1]]
        ).items()
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(create_local_df(spark, [], "a string, b string")).collect()
        == []
    )


def test_joining_aggregate_back_splits_skewed_partition(spark):
    session = spark.newSession()
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "1k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(0, 20_000, 1, 4).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS key"
    )
    joined_df = skewed_df.join(
        aggregate_for_skew_join(skewed_df, ["key"], least=F.min("id")), "key"
    ).filter("id <= least")
    assert len(joined_df.collect()) == 2001
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
