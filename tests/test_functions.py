import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import StructType

from logwharf.frames import (
    SMALL_TABLE_SETTING,
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from logwharf.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    epoch_ms,
    format_minute,
    to_local_ms,
    zoned_bucket,
)
from logwharf.functions.paths import (
    escape_path_segment,
    hour_folder,
    is_hidden,
    parent_folder,
)
from logwharf.functions.sql import literal, typed_literal
from logwharf.functions.strict_json import parse_strict_json
from logwharf.functions.text import integer, matches_any
from logwharf.functions.time_text import parse_epoch_ms
from logwharf.operators.day_folders import with_day
from logwharf.session import session_setting
from tests.support import model


def evaluate(spark, expression, values, sql_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_literals_preserve_quotes_escapes_and_variable_syntax(spark):
    values = [
        "it's",
        "a\\'b",
        "${spark.master}",
        "line\nbreak\0",
        "é📦",
        "",
        b"\0\xff",
        -(2**63),
        0.1,
        True,
        date.min,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_nested_literals_use_specified_type(spark):
    schema = StructType.fromDDL(
        "a array<int>, m map<string, struct<f: float>>, e array<string>, n string"
    )
    df = spark.range(1).selectExpr(
        typed_literal({"a": [1], "m": {"k": {"f": 0.5}}, "e": []}, schema)
    )
    assert df.schema[0].dataType == schema
    assert df.first()[0].asDict(True) == {
        "a": [1],
        "m": {"k": {"f": 0.5}},
        "e": [],
        "n": None,
    }


def test_integer_parsing_accepts_only_optional_sign_and_ascii_digits(spark):
    texts = [
        "7",
        "+7",
        "-007",
        str(-(2**63)),
        str(2**63),
        " 7",
        "7\n",
        "7.0",
        "7L",
        "",
        "-",
        "٧",
    ]
    assert evaluate(spark, integer("x"), texts) == [7, 7, -7, -(2**63), *[None] * 8]


def test_patterns_must_match_the_whole_name(spark):
    names = ["a", "ab", "xab", "ab\n", "A", "c"]
    assert evaluate(spark, matches_any("x", ["a|ab", "(?i)C"]), names) == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert evaluate(spark, matches_any("x", []), [""]) == [False]


@pytest.mark.parametrize(
    "zone", ["America/Los_Angeles", "Asia/Kolkata", "Australia/Lord_Howe"]
)
@pytest.mark.parametrize("minutes", [10, 60, 120, 1440])
def test_zoned_buckets_match_python_across_dst_transitions(spark, zone, minutes):
    days = [(2024, 3, 10), (2024, 11, 3), (2024, 4, 6), (2024, 10, 5), (1969, 12, 31)]
    timestamps_ms = [
        epoch_ms(datetime(*day, tzinfo=UTC)) + step * 17 * MINUTE_MS + 1
        for day in days
        for step in range(100)
    ]
    buckets = evaluate(
        spark, zoned_bucket("x", minutes * MINUTE_MS, zone), timestamps_ms, "bigint"
    )
    assert buckets == [model.local_period(ms, minutes, zone)[1] for ms in timestamps_ms]


def test_hour_folder_uses_local_time_and_replaces_dots(spark):
    folders = evaluate(
        spark,
        hour_folder("'topic.name'", "x"),
        [1361656800000, 1361577600000],
        "bigint",
    )
    assert folders == [
        "topic_name/hourly/2013/02/23/14",
        "topic_name/hourly/2013/02/22/16",
    ]


def test_formats_local_time_within_session_time_zone_dst_gap(spark):
    dst_gap_ms = epoch_ms(datetime(2024, 3, 10, 2, 30, tzinfo=UTC))
    texts = evaluate(
        spark,
        format_minute(to_local_ms("x", "Europe/Paris")),
        [dst_gap_ms - HOUR_MS],
        "bigint",
    )
    assert texts == ["2024-03-10 02:30"]


def test_day_folders_require_valid_date_and_layer(spark):
    paths = [
        "t/daily/2024/02/29",
        "t/hourly/2024/02/29/07/f",
        "t/daily/2023/02/29",
        "t/weekly/2024/02/29",
    ]
    paths += [
        "a/t/daily/2024/02/29",
        "t/daily/2024/2/29",
        "t/daily/2024/02/291",
        "t/daily/0000/01/01",
    ]
    parsed_df = with_day(
        create_local_df(spark, [(path,) for path in paths], "x string"),
        "'é' || x || '/'",
    )
    assert [row.day for row in parsed_df.collect()] == [date(2024, 2, 29)] * 2 + [
        None
    ] * 6


def test_detects_hidden_paths_and_extracts_parent_folder(spark):
    paths = ["a/b_c/d.e", "_a/b", "a/.b/c", "é"]
    assert evaluate(spark, is_hidden("x"), paths) == [False, True, True, False]
    assert evaluate(spark, parent_folder("x"), paths) == ["a/b_c", "_a", "a/.b", ""]


def test_escaped_name_is_single_visible_path_segment_and_round_trips(spark):
    names = ["plain.name", "..", "_hidden", "a/b c+%41", "é"]
    assert not any(
        "/" in name or name[0] in "._"
        for name in evaluate(spark, escape_path_segment("x"), names)
    )
    assert evaluate(spark, f"url_decode({escape_path_segment('x')})", names) == names


def test_strict_json_matches_python_on_corrupt_documents(spark):
    # Generate documents with synthetic corruption.
    rng = random.Random(1)
    valid_json = (
        '{"t": -1.5e3, "s": "a\\"\\u00e9", "o": {"k": [true, null, {}]}, "t": "x"}'
    )
    texts = [valid_json, '{}],"body":[{},{}', '{},{"_logwharf_seal":"0"}]}']
    for _ in range(4000):
        position = rng.randrange(len(valid_json) + 1)
        inserted = "".join(rng.choices("{}[],:\"\\ \n0e.-/'", k=rng.randrange(3)))
        texts.append(
            valid_json[:position] + inserted + valid_json[position + rng.randrange(3) :]
        )

    def is_json_object(text):
        try:
            return isinstance(model.strict_loads(text), dict)
        except json.JSONDecodeError:
            return False

    accepted = evaluate(
        spark, f"{parse_strict_json('x', 't: variant')} IS NOT NULL", texts
    )
    assert [
        text
        for text, is_accepted in zip(texts, accepted)
        if is_accepted != is_json_object(text)
    ] == []


@pytest.mark.parametrize(
    ("pattern", "fitting", "misfits"),
    [
        (
            "yyyy-MM-dd'T'HH:mm:ssXXX",
            "2024-11-04T09:15:02-08:00",
            ["2024-11-04t17:15:02Z", "+12024-11-04T17:15:02Z"],
        ),
        (
            "yyyy-MM-dd'T'HH:mm:ss[.SSS]X",
            "2024-11-04T17:15:02.0Z",
            ["2024-11-31T17:15:02Z", "2024-11-04T17:15:02Z\n"],
        ),
        (
            "d MMM yyyy 'at' h:mm:ss a",
            "4 Nov 2024 at 6:15:02 PM",
            ["4 Nov 2024 at 18:15:02 PM", "", None],
        ),
    ],
)
def test_timestamp_must_fully_match_pattern(spark, pattern, fitting, misfits):
    parsed_ms = evaluate(
        spark, parse_epoch_ms("x", pattern, "Europe/Berlin"), [fitting, *misfits]
    )
    assert parsed_ms == [
        epoch_ms(datetime(2024, 11, 4, 17, 15, 2, tzinfo=UTC)),
        *[None] * len(misfits),
    ]


@pytest.mark.parametrize("bound", [9, 10])
def test_dataframe_is_broadcast_within_row_limit_and_otherwise_materialized(
    spark, bound
):
    with session_setting(spark, SMALL_TABLE_SETTING, bound):
        df = broadcast_if_small(spark.range(10))
    is_broadcast = "broadcast" in df._jdf.queryExecution().analyzed().toString()
    assert (is_broadcast, not df.inputFiles(), df.count()) == (
        bound == 10,
        bound == 10,
        10,
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with session_setting(spark, SMALL_TABLE_SETTING, 3), pytest.raises(
        ValueError, match="more than 3 folders"
    ):
        collect_bounded(spark.range(4), "folders")


def test_session_setting_is_restored_when_last_context_exits(spark):
    key = "spark.sql.shuffle.partitions"
    with session_setting(spark, key, 3):
        with session_setting(spark, key, 3):
            pass
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == "8"
