from logwharf.frames import create_local_df
from logwharf.operators.routing import RoutingRule, route
from logwharf.operators.topics import select_topics


def get_routed_tables(spark, values, *rules, **options):
    routed_rows = route(
        create_local_df(spark, [(value,) for value in values], "x int"),
        rules,
        **options
    ).collect()
    return [
        [row.table_name for row in routed_rows if row.x == value] for value in values
    ]


def test_routing_stops_at_first_matching_non_copy_rule(spark):
    rules = (
        RoutingRule("a", "x > 0", copy=True),
        RoutingRule("b", "x > 1"),
        RoutingRule("c", "x > 0", copy=True),
        RoutingRule("d", "x > -1"),
    )
    assert get_routed_tables(spark, [2, 1, 0, -1, None], *rules) == [
        ["a", "b"],
        ["a", "c", "d"],
        ["d"],
        [],
        [],
    ]


def test_copy_rules_do_not_require_terminal_rule(spark):
    assert get_routed_tables(
        spark, [1, 0], RoutingRule("a", copy=True), RoutingRule("b", "x = 1", copy=True)
    ) == [["a", "b"], ["a"]]


def test_null_bucket_routes_row_to_fallback_and_keeps_earlier_copies(spark):
    rules = (
        RoutingRule("first", copy=True),
        RoutingRule("keyed", bucket="x", copy=True),
        RoutingRule("later", copy=True),
        RoutingRule("last"),
    )
    routed_tables = get_routed_tables(
        spark, [1, None], *rules, on_null_bucket=RoutingRule("errors")
    )
    assert routed_tables == [["first", "keyed", "later", "last"], ["first", "errors"]]


def test_denylist_overrides_allowlist_and_empty_lists_do_not_filter(spark):
    topics = ["ads", "ads_test", "web"]
    assert select_topics(spark, topics, [], []) == topics
    assert select_topics(spark, topics, [], [".*_test"]) == ["ads", "web"]
    assert select_topics(spark, topics, ["ads.*"], [".*_test"]) == ["ads"]
