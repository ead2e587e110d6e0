"""Tests for parsing timestamps with SimpleDateFormat patterns."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

import pytest

from logwharf.functions.clock import epoch_ms
from logwharf.functions.time_text import parse_epoch_ms, get_pattern_error
from logwharf.jobs.landing import Landing
from logwharf.operators.time_formats import TimeFormatPreflight
from logwharf.plans.common import landed
from logwharf.session import session_setting
from logwharf.sources.catalog import Catalog, Topic
from logwharf.sources.staging import changing
from tests.support.folders import create_test_store
from tests.support.odd_tables import make_log
from tests.test_functions import evaluate

MOMENT_MS = epoch_ms(datetime(2024, 11, 4, 17, 15, tzinfo=UTC))
MAIL = "EEE, dd MMM yyyy HH:mm:ss Z"
ACCESS_LOG = "[dd/MMM/yyyy:HH:mm:ss Z]"
MAIL_TEXT = "Mon, 04 Nov 2024 09:15:00 -0800"
ACCESS_LOG_TEXT = "[04/Nov/2024:18:45:00 +0130]"


@pytest.mark.parametrize(
    ("pattern", "python_pattern"),
    [
        (MAIL, "%a, %d %b %Y %H:%M:%S %z"),
        (ACCESS_LOG, "[%d/%b/%Y:%H:%M:%S %z]"),
        ("EEEE, MMMM d, ''yy {h:m:s a} #XXX", "%A, %B %-d, '%y {%-I:%-M:%-S %p} #%:z"),
        ("yyyyMMddHHmmssSSSSSSxx", "%Y%m%d%H%M%S%f%z"),
        (
            "G yyyy.DDD u 'o''clock $1\\' HH-mm-ss z",
            "AD %Y.%j %u o'clock $1\\ %H-%M-%S GMT%:z",
        ),
    ],
)
def test_python_formatted_timestamps_round_trip(spark, pattern, python_pattern):
    rng = random.Random(pattern)
    zones = (timezone(timedelta(minutes=15 * rng.randint(-48, 56))) for _ in range(300))
    timestamps = [
        datetime.fromtimestamp(rng.randint(10**9, 4 * 10**9), zone) for zone in zones
    ]
    texts = [timestamp.strftime(python_pattern) for timestamp in timestamps]
    assert evaluate(spark, parse_epoch_ms("x", pattern, "UTC"), texts) == list(
        map(epoch_ms, timestamps)
    )


@pytest.mark.parametrize(
    ("pattern", "fitting", "changes"),
    [
        (
            MAIL,
            MAIL_TEXT,
            {
                "Mon": "Tue",
                "Nov": "nov",
                "Mon, 04": "Sun, 31",
                "09": "24",
                ":00": ":60",
                "-08": "-19",
            },
        ),
        (
            ACCESS_LOG,
            ACCESS_LOG_TEXT,
            {"[": "", "]": "] ", "04": "4", "2024": "٢٠٢٤", "30": "60"},
        ),
        (
            "yyyy-MM-dd HH:mm z",
            "2024-11-04 09:15 PST",
            {"PST": "Nowhere", "11": "13", "04": "00"},
        ),
        ("yyyy-MM-dd HH:mm VV", "2024-11-05 02:15 Asia/Tokyo", {"Tokyo": "Oslo"}),
        ("yyyy-DDD kk:mm", "2024-309 18:15", {"18": "00", "2024-309": "2023-366"}),
        (
            "YYYY-'W'ww-u HH:mm",
            "2024-W45-1 18:15",
            {"45": "53", "W45": "W00", "-1": "-8", "2024": "0000"},
        ),
        ("yyyy-MM W EEE HH:mm", "2024-11 2 Mon 18:15", {" 2 ": " 1 ", " 2 M": " 6 M"}),
        ("yyyy-MM F EEE HH:mm", "2024-11 1 Mon 18:15", {" 1 ": " 5 "}),
        ("yyyy-MM-dd (ww) HH:mm", "2024-11-04 (45) 18:15", {"45": "44"}),
    ],
)
def test_invalid_timestamps_parse_to_null_without_raising(
    spark, pattern, fitting, changes
):
    texts = [
        fitting,
        *(fitting.replace(*replacement) for replacement in changes.items()),
    ]
    with session_setting(
        spark,
        "spark.sql.legacy.timeParserPolicy",
        "LEGACY" if pattern == MAIL else "CORRECTED",
    ):
        assert evaluate(
            spark, parse_epoch_ms("x", pattern, "Europe/Berlin"), texts
        ) == [MOMENT_MS, *[None] * len(changes)]


@pytest.mark.parametrize(
    "pattern",
    ["yyyy-MM-dd'T", "yyyy'''", "yyyy-MM-ddTHH", "YYYY", "XXXX", "HH:MM MM", "'only'"],
)
def test_detects_malformed_patterns_without_reading_data(pattern):
    assert get_pattern_error(pattern)


@pytest.mark.parametrize(
    "pattern",
    ["YYYY-'W'ww-u", "EEE w YY", "yyyy-MM W EEEE", "F EEE MMM yyyy", "y D Y w W F u"],
)
def test_java_formatted_week_dates_round_trip(spark, pattern):
    java = spark._jvm.java
    formatter = java.text.SimpleDateFormat(pattern, java.util.Locale.US)
    formatter.setTimeZone(java.util.TimeZone.getTimeZone("UTC"))
    # Across these years, January 1 falls on every day of the week.
    days = [
        datetime(year, 1, 1, tzinfo=UTC) + timedelta(n)
        for year in range(2019, 2029)
        for n in range(-8, 62, 3)
    ]
    texts = [formatter.format(java.util.Date(epoch_ms(day))) for day in days]
    assert evaluate(spark, parse_epoch_ms("x", pattern, "UTC"), texts) == list(
        map(epoch_ms, days)
    )


@pytest.mark.parametrize("pattern", ["YYYY-MM-dd", "yyyy-ww", "yyyy-MM W", "yyyy-MM F"])
def test_rejects_incomplete_week_date_patterns(pattern):
    assert "names no date" in get_pattern_error(pattern)


def test_best_preflight_format_partitions_events_by_event_hour(spark, tmp_path):
    log_df = make_log(
        spark,
        a=[json.dumps({"timestamp": MAIL_TEXT})],
        b=[json.dumps({"timestamp": ACCESS_LOG_TEXT})],
    )
    catalog = Catalog(Topic(name, "json", time_pattern="'") for name in "ab")
    store = create_test_store(spark, tmp_path)
    best_formats = dict(
        TimeFormatPreflight()
        .report(log_df, catalog)
        .filter("best")
        .select("topic", "time_format")
        .collect()
    )
    assert best_formats == {"a": MAIL, "b": ACCESS_LOG}
    with changing(store) as staging:
        Landing.standard(catalog.with_time_patterns(best_formats)).stage(
            log_df, staging, "run"
        )
    assert sorted(row.folder for row in landed(store).collect()) == [
        f"{name}/hourly/2024/11/04/09" for name in "ab"
    ]
