"""Small synthetic tables and hand-computed expected results for queries otherwise validated only against SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_tables import at, write_tables
from tests.support.queries import QUERIES, SQL

NOV_5 = date(2024, 11, 5)
NOV_4 = date(2024, 11, 4)
OCT_16 = date(2024, 10, 16)
OCT_15 = date(2024, 10, 15)
FIRST_RUN, LAST_RUN, FAILED_RUN = (f"2024-11-0{day}-00-00-00" for day in (1, 2, 3))
SHA_A = "86f7e437faa5a7fce15d1ddcb9eaeaea377667b8"
SHA_B = "e9d71f5ee7c92d6dc9e92ffdad17b8bd49418f98"
HUGE = 2**31

LATE = "page_view/hourly/2024/11/04/00/page_view.4.2.3.900.0.0.avro"
SAME_MTIME_AS_DAILY_FILE = "page_view/hourly/2024/11/04/01/c.avro"
CURRENT_DAY_FILE = "page_view/hourly/2024/11/05/00/page_view.4.2.3.950.0.0.avro"
DUE_FILE = "page_view/hourly/2024/10/16/00/e.avro"
NEVER_COMPACTED_FILE = "geo/hourly/2024/10/15/00/g.avro"

# File path -> (modification time, schema ID, event IDs).
# Event n has guid n, member_id n and time 10 * n; None produces a record with a null header.
FILES = {
    "page_view/daily/2024/11/04/a.avro": (100, "1", [1]),
    LATE: (200, "2", [1, 2, None]),
    SAME_MTIME_AS_DAILY_FILE: (100, "1", [3]),
    CURRENT_DAY_FILE: (300, "2", [4, 4]),
    DUE_FILE: (50, "1", [5]),
    "page_view/daily/2024/10/16/f.avro": (50, "2", [6]),
    NEVER_COMPACTED_FILE: (10, "1", [7]),
    "page_view/hourly/2024/11/05/00/.hidden.avro": (999, "3", [8]),
}
MESSAGES = [
    ("page_view", 0, 10, 1, b"ab", 3000),
    ("page_view", 0, 11, 1, None, 2000),
    ("page_view", 0, 15, 2, b"abcd", 1000),
    ("page_view", 0, 16, 2, b"a", 500),
    ("page_view", 1, 5, 1, b"abc", 4000),
    ("web.access", 0, 0, 3, b"{}", 5000),
    ("profile_edit", 0, 7, 3, b"", 6000),
    ("orphan_events", 0, 1, 3, b"x", 7000),
    ("Page_view", 0, 1, 3, b"x", 8000),
]


def make_stored_record(path, event_id):
    header = event_id and {
        "guid": bytes([event_id]),
        "member_id": event_id,
        "time": 10 * event_id,
    }
    optional_fields = {
        "page": ' "é"',
        "entity": {"kind": "POST"},
        "tags": ["b", ""],
        "attrs": {"k": "v"},
        "locale": "de",
    }
    file_metadata = {
        "file_path": path,
        "file_modified_at": at(FILES[path][0]),
        "schema_id": FILES[path][1],
    }
    return (
        file_metadata | {"header": header} | (optional_fields if event_id == 4 else {})
    )


TABLES = {
    "log_messages": [
        (*position, None, payload, 0, at(ms)) for *position, payload, ms in MESSAGES
    ],
    "topic_settings": [
        {
            "topic": "page_view",
            "payload_format": "json",
            "max_rows": 5,
            "retention_days": 20,
        },
        {"topic": "web.access", "payload_format": "json", "move_to_latest": True},
        {"topic": "geo", "file_count": 30},
    ],
    "schema_versions": [
        (1, "t", "1", "a"),
        (2, "t", "2", "b"),
        (3, "t", "3", "a"),
        (4, "u", "1", "b"),
    ],
    "ingest_runs": [
        (FIRST_RUN, "succeeded", at(0), 1000, 0),
        (LAST_RUN, "succeeded", None, 1500, 1),
        (FAILED_RUN, "failed", None, 400, 0),
    ],
    "committed_offsets": [
        (LAST_RUN, "a", "page_view", 0, 1, 10),
        (LAST_RUN, "b", "page_view", 0, 2, 11),
        (LAST_RUN, "a", "page_view", 1, 1, 99),
        (LAST_RUN, "a", "profile_edit", 0, 1, 4),
        (LAST_RUN, "a", "gone", 0, 1, 8),
        (FAILED_RUN, "a", "page_view", 0, 1, 17),
    ],
    "landed_records": [
        make_stored_record(path, event_id)
        for path in FILES
        for event_id in FILES[path][2]
    ],
    "store_files": [
        (path, HUGE if path == LATE else 100, at(FILES[path][0])) for path in FILES
    ],
    "task_reports": [
        (1, FIRST_RUN, at(1000), at(3000), 5, 2**20, 1000, 2000, None),
        (2, FIRST_RUN, at(3000), at(9000), 5, 2**19, 1000, 2000, 1000),
        (3, LAST_RUN, at(0), None, 5, 5, 5, 5, 5),
    ],
    "events": [
        (1, datetime(2024, 1, 1, 23, 59, 59, 999999), -130, "purchase"),
        (2, datetime(2024, 1, 1), 7, "click"),
        (3, None, 7, "click"),
        (4, datetime(2024, 1, 1), 0, ""),
    ],
    "lineitem": [
        (1, 1, 1.0, datetime(1995, 1, 1)),
        (1, 1, 2.0, datetime(1995, 12, 31)),
        (1, 1, 3.0, datetime(1996, 1, 1)),
        (2, None, 4.0, None),
        (2, None, 5.0, None),
    ],
}

EXPECTED_RESULTS = {
    "topic_discovery": [
        ("page_view", 2, 5, "pulled"),
        ("web.access", 1, 1, "pulled"),
        ("profile_edit", 1, 1, "denied"),
        ("orphan_events", 1, 1, "no_decoder"),
        ("Page_view", 1, 1, "not_allowed"),
    ],
    "partition_offset_bounds": [
        ("page_view", 0, 10, 17, 2, 4, 7),
        ("page_view", 1, 5, 6, 1, 1, 3),
        ("web.access", 0, 0, 1, 3, 1, 2),
        ("profile_edit", 0, 7, 8, 3, 1, 0),
        ("orphan_events", 0, 1, 2, 3, 1, 1),
        ("Page_view", 0, 1, 2, 3, 1, 1),
    ],
    "resume_offsets": [
        ("page_view", 0, 11, 1, 3, 0),
        ("page_view", 1, 99, 1, 0, 0),
        ("profile_edit", 0, 4, 0, 1, 3),
        ("gone", 0, 8, 0, 0, 0),
        *(
            (topic, 0, None, 0, 1, 0)
            for topic in ("web.access", "orphan_events", "Page_view")
        ),
    ],
    "offset_plan": [
        ("page_view", 0, 10, 17, 11, 16, "none"),
        ("page_view", 1, 5, 6, 5, 6, "above"),
        ("web.access", 0, 0, 1, 1, 1, "none"),
    ],
    "planned_range_scan": [
        ("page_view", 0, 11, 11, 12, 0),
        ("page_view", 0, 15, 12, 16, 4),
        ("page_view", 1, 5, 5, 6, 3),
    ],
    "topic_backlog_ranking": [
        ("page_view", 7, 4, 8, 500, 0, 1),
        ("Page_view", 1, 1, 1, 8000, 0, 2),
        ("orphan_events", 1, 1, 1, 7000, 0, 3),
        ("profile_edit", 1, 1, 0, 6000, 0, 4),
        ("web.access", 1, 1, 2, 5000, 0, 5),
    ],
    "stream_offset_progress": [
        ("page_view", 0, 17, 4, 500, 3),
        ("page_view", 1, 6, 1, 4000, 0),
        ("web.access", 0, 1, 1, 5000, 1),
        ("profile_edit", 0, 8, 1, 6000, 1),
        ("orphan_events", 0, 2, 1, 7000, 1),
        ("Page_view", 0, 2, 1, 8000, 1),
    ],
    "schema_registration": [
        ("t", SHA_A, 2, 1, 3, True, "a"),
        ("t", SHA_B, 1, 2, 2, False, "b"),
        ("u", SHA_B, 1, 4, 4, True, "b"),
    ],
    "daily_compaction_run": [
        ("page_view", NOV_4, "redo", 5, 4, 1),
        ("page_view", NOV_5, "create", 2, 1, 1),
    ],
    "compaction_restart_after_crash": [
        ("page_view", NOV_4, True, 4, 3),
        ("page_view", NOV_5, True, 1, 1),
        ("page_view", OCT_16, False, 1, 1),
        ("geo", OCT_15, True, 1, 1),
    ],
    "versioned_store_upkeep": [
        (stage, topic, layer, day, version, *counts)
        for stage, version in {
            "interrupted": 1,
            "compacted": 2,
            "pinned": 1,
            "cleaned": 3,
        }.items()
        for versions, topic, layer, day, *counts in [
            ((1,), "page_view", "daily", NOV_4, 1, 1),
            ((2, 3), "page_view", "daily", NOV_4, 4, 3),
            ((2, 3), "page_view", "daily", NOV_5, 1, 1),
            ((2, 3), "geo", "daily", OCT_15, 1, 1),
            ((1, 2, 3), "page_view", "daily", OCT_16, 1, 1),
            ((1, 2, 3), "page_view", "hourly", NOV_4, 4, 3),
            ((1, 2, 3), "page_view", "hourly", NOV_5, 2, 1),
            ((1, 2), "page_view", "hourly", OCT_16, 1, 1),
            ((1, 2), "geo", "hourly", OCT_15, 1, 1),
        ]
        if version in versions
    ],
    "newest_schema_per_day": [
        ("page_view", NOV_4, LATE, "2", 2, 5, 2),
        ("page_view", NOV_5, CURRENT_DAY_FILE, "2", 1, 2, 0),
        ("page_view", OCT_16, DUE_FILE, "1", 2, 2, 1),
        ("geo", OCT_15, NEVER_COMPACTED_FILE, "1", 1, 1, 0),
    ],
    "recursive_data_scan": [
        ("page_view", "daily", NOV_4, 1, 0, 10, 10),
        ("page_view", "hourly", NOV_4, 4, 0, 10, 30),
        ("page_view", "hourly", NOV_5, 2, 2, 40, 40),
        ("page_view", "hourly", OCT_16, 1, 0, 50, 50),
        ("page_view", "daily", OCT_16, 1, 0, 60, 60),
        ("geo", "hourly", OCT_15, 1, 0, 70, 70),
    ],
    "merged_layer_view": [
        ("page_view", NOV_4, 1, 3, 3, 2),
        ("page_view", NOV_5, 0, 2, 1, 1),
        ("page_view", OCT_16, 1, 0, 1, 1),
        ("geo", OCT_15, 0, 1, 1, 1),
    ],
    "hourly_deletion_loss_check": [
        ("page_view", NOV_4, "02", 1, LATE, False),
        ("page_view", NOV_4, "03", 1, SAME_MTIME_AS_DAILY_FILE, False),
        ("page_view", OCT_16, "05", 1, DUE_FILE, True),
    ],
    "daily_retention_run": [
        ("page_view", "daily", NOV_4, False, 1, 1),
        ("page_view", "hourly", NOV_4, False, 4, 4),
        ("page_view", "hourly", NOV_5, False, 2, 2),
        ("page_view", "hourly", OCT_16, False, 1, 1),
        ("page_view", "daily", OCT_16, True, 1, 0),
        ("geo", "hourly", OCT_15, False, 1, 1),
    ],
    "hourly_retention_run": [
        ("page_view", NOV_4, "kept", 4, 4),
        ("page_view", NOV_5, "kept", 2, 2),
        ("page_view", OCT_16, "deleted", 1, 0),
        ("geo", OCT_15, "blocked", 1, 1),
    ],
    "file_name_audit": [
        (LATE, 4, 2, 3, 900, 3, "match"),
        (CURRENT_DAY_FILE, 4, 2, 3, 950, 2, "short"),
        *(
            (path, None, None, None, None, 1, "unnamed")
            for path in (SAME_MTIME_AS_DAILY_FILE, DUE_FILE, NEVER_COMPACTED_FILE)
        ),
    ],
    "json_line_export": [
        *[("page_view", "hourly", "04", 40, ' "é"', "POST", ["b", ""], 1)] * 2,
        *(
            ("page_view", "hourly", f"0{n}", 10 * n, None, None, None, None)
            for n in (1, 2, 3, 5)
        ),
        *(
            ("page_view", "daily", f"0{n}", 10 * n, None, None, None, None)
            for n in (1, 6)
        ),
        ("page_view", "hourly", None, None, None, None, None, None),
        ("geo", "hourly", "07", 70, None, None, None, None),
    ],
    "compaction_plan": [
        ("page_view", NOV_4, 2, 200, 100, "redo"),
        ("page_view", NOV_5, 1, 300, None, "create"),
    ],
    "compaction_file_sizing": [
        ("page_view", NOV_4, 3, HUGE + 200, 2, False),
        ("page_view", NOV_5, 1, 100, 1, False),
        ("page_view", OCT_16, 2, 200, 1, False),
        ("geo", OCT_15, 1, 100, 30, True),
    ],
    "stream_compaction_trigger": [
        ("page_view", NOV_4, "redo", 2, 200),
        ("page_view", NOV_5, "create", 1, 300),
        ("geo", OCT_15, "create", 1, 10),
    ],
    "storage_usage": [
        *(
            ("/".join(NEVER_COMPACTED_FILE.split("/")[:depth]), depth, 1, 100, 1, 10)
            for depth in range(1, 6)
        ),
        ("page_view", 1, 6, HUGE + 500, 5, 300),
        ("page_view/daily", 2, 2, 200, 2, 100),
        ("page_view/daily/2024", 3, 2, 200, 2, 100),
        ("page_view/daily/2024/10", 4, 1, 100, 1, 50),
        ("page_view/daily/2024/10/16", 5, 1, 100, 1, 50),
        ("page_view/daily/2024/11", 4, 1, 100, 1, 100),
        ("page_view/daily/2024/11/04", 5, 1, 100, 1, 100),
        ("page_view/hourly", 2, 4, HUGE + 300, 3, 300),
        ("page_view/hourly/2024", 3, 4, HUGE + 300, 3, 300),
        ("page_view/hourly/2024/10", 4, 1, 100, 1, 50),
        ("page_view/hourly/2024/10/16", 5, 1, 100, 1, 50),
        ("page_view/hourly/2024/11", 4, 3, HUGE + 200, 2, 300),
        ("page_view/hourly/2024/11/04", 5, 2, HUGE + 100, 1, 200),
        ("page_view/hourly/2024/11/05", 5, 1, 100, 1, 300),
    ],
    "daily_retention_dry_run": [
        ("page_view/daily/2024/10/16", "day", 20, 1, 100),
        ("page_view/daily/2024/10", "month", 20, 1, 100),
    ],
    "hourly_retention_dry_run": [
        ("page_view", OCT_16, False, True, "delete", 1, 100),
        ("page_view", OCT_16, True, True, "delete", 1, 100),
        ("geo", OCT_15, False, False, "blocked", 1, 100),
        ("geo", OCT_15, True, False, "delete", 1, 100),
    ],
    "run_history_cleanup": [
        *((quota, FIRST_RUN, 1000, quota == 2000) for quota in (2000, 50_000)),
        *((quota, LAST_RUN, 1501, False) for quota in (2000, 50_000)),
        *((quota, FAILED_RUN, 400, False) for quota in (2000, 50_000)),
    ],
    "run_timing_report": [
        (FIRST_RUN, 2, 2, 4, 6, 4 / 6, 1, 2, 3, 0.25, 0.5, 0.125, 0.125, 1)
    ],
    "custom_rule_routing": [
        (1, "actions", 2),
        (2, "click_copies", 0),
        (2, "impressions", 0),
        (3, "errors", 0),
        (4, "testers", 0),
    ],
    "custom_decoder_ingest": [
        ("purchase", date(2024, 1, 1), 1, 1, 1704153599999, 1704153599999),
        ("click", date(2024, 1, 1), 1, 1, 1704067200000, 1704067200000),
    ],
    "custom_key_compaction": [
        ("1995", 2, 1, 1, 1),
        ("1996", 1, 1, 0, 0),
        ("undated", 2, 1, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query=QUERIES[name]: collect_rows(query(spark, data_dir))
            )
            for name in SQL
        }


@pytest.mark.parametrize("name", SQL)
def test_query_matches_hand_computed_results(name, results):
    assert_same_rows(results[name].result(), EXPECTED_RESULTS[name])
