"""Tests for physical plan properties that keep jobs fast at scale and can be verified on a small log."""

import re

import pytest

from logwharf.frames import create_local_df
from logwharf.plans import compaction, decoding, offsets, outputs, pull_limits
from logwharf.session import session_setting
from logwharf.sources.tables import Tables
from tests.support.model import HOUR_MS
from tests.support.odd_tables import RECENT_MS, message, write_tables


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_all_formats_are_decoded_in_two_scans_without_shuffle(spark, odd_folder):
    plan = get_final_plan(decoding.source_stamping(spark, odd_folder))
    assert plan.count("FileScan") == plan.count("PushedFilters: [In(topic") == 2
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(r"\bExchange|BatchEvalPython", plan)


def test_routing_splits_each_line_once_and_does_not_shuffle(spark, odd_folder):
    plan = get_final_plan(outputs.ad_record_routing(spark, odd_folder))
    assert (plan.count("split("), plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        1,
        0,
    )


def test_offset_range_read_pushes_down_append_time_filters(spark, tmp_path):
    rows = [
        message("t", 0, offset, "{}", appended_ms=RECENT_MS + hours * HOUR_MS)
        for offset, hours in enumerate([0, 3, 2, 4])
    ]
    log = Tables(spark, write_tables(tmp_path, {"log_messages": rows})).log_table
    schema = "topic string, partition_id bigint, start_offset bigint, end_offset bigint"
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
        messages_df = log.read(create_local_df(spark, [("t", 0, 1, 3)], schema), ["t"])
        pushed_filters = re.findall(
            r"(GreaterThanOrEqual|LessThan)\(appended_at", get_final_plan(messages_df)
        )
    assert sorted(row.msg_offset for row in messages_df.collect()) == [1, 2]
    assert pushed_filters == ["GreaterThanOrEqual", "LessThan"]


def test_resume_offsets_prunes_payload_column(spark, odd_folder):
    assert "payload" not in get_final_plan(offsets.resume_offsets(spark, odd_folder))


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (offsets.planned_range_scan, 1),
        (decoding.resent_message_report, 1),
        (pull_limits.catch_up_by_row_cap, 1),
        (pull_limits.catch_up_by_pull_hours, 2),
    ],
)
def test_two_pass_block_queries_reuse_scans_and_exchange(
    spark, odd_folder, query, scans
):
    plan = get_final_plan(query(spark, odd_folder))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (scans, 1)


@pytest.mark.parametrize(
    "query",
    [
        offsets.planned_range_scan,
        decoding.resent_message_report,
        decoding.first_decode_errors,
    ],
)
def test_no_window_spans_all_messages_in_log_partition(spark, odd_folder, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_final_plan(query(spark, odd_folder)),
    )
    assert windows and all("block#" in window for window in windows)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, odd_folder):
    pre_shuffle_plan = get_final_plan(
        compaction.nested_key_dedup(spark, odd_folder)
    ).partition("Exchange")[2]
    assert "partial_first(record" in pre_shuffle_plan
