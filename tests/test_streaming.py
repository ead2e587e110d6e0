import json
from collections import Counter
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from logwharf.frames import create_local_df
from logwharf.functions.clock import MINUTE_MS
from logwharf.functions.text import lower_hex
from logwharf.operators.day_folders import (
    IS_HOURLY,
    filter_data_files,
    filter_day_folders,
)
from logwharf.plans.common import CUTOFF_MS, DAILY_FOLDER, GUID_KEY, committed, landed
from logwharf.sources.catalog import Catalog, Topic
from logwharf.sources.snapshot import with_record
from logwharf.sources.staging import Staging
from logwharf.sources.tables import ACTIVITY_FIELDS, Tables
from logwharf.streaming import monitors
from logwharf.streaming.audit_windows import (
    PENDING,
    PUBLISHED,
    AuditWindows,
    read_watermark_ms,
)
from logwharf.streaming.landing import start_daily_upsert, start_landing
from logwharf.streaming.sinks import StoreSink
from logwharf.streaming.sources import read_table_stream
from tests.support.deliveries import replay
from tests.support.folders import list_store_files, create_test_store
from tests.support.model import ReferenceModel, parse_count_entries
from tests.support.odd_tables import COLUMNS, RECENT_MS, make_log, message
from tests.support.queries import check_result


@pytest.fixture
def sink(spark, tmp_path):
    return StoreSink(create_test_store(spark, tmp_path), str(tmp_path / "state"))


@pytest.fixture
def tables(spark, odd_folder):
    return Tables(spark, odd_folder)


def replay_with_crashes(df, arrival_order, sink, start_query):
    """Replay the input in two micro-batches, each of which crashes after publishing and is then reprocessed."""

    def crash_and_restart(stream_df):
        with patch.object(
            Staging, "finish", side_effect=OSError("made up for the test")
        ):
            with pytest.raises(StreamingQueryException):
                start_query(stream_df, sink).awaitTermination()
        return start_query(stream_df, sink)

    replay(df, arrival_order, crash_and_restart, batches=2)


def test_landing_recovers_from_crashes_and_discovers_new_topics(spark, sink):
    log_df = make_log(spark, early=["{}", "{"], late=["{}", "{}"])
    catalogs = iter(
        [
            Catalog([Topic("early", "json")]),
            Catalog([Topic("early", "json"), Topic("late", "json")]),
        ]
    )
    replay_with_crashes(
        log_df,
        "int(topic = 'late')",
        sink,
        partial(start_landing, load_catalog=lambda: next(catalogs)),
    )
    assert sorted(
        (row.topic, row.msg_offset, row.run_name)
        for row in landed(sink.store).collect()
    ) == [
        ("early", 0, "batch-0"),
        ("late", 0, "batch-1"),
        ("late", 1, "batch-1"),
    ]
    assert [
        tuple(row)
        for row in sink.store.quarantine("topic string, msg_offset bigint").collect()
    ] == [("early", 1)]


def test_multi_file_table_is_streamed_in_place_in_bounded_batches(
    spark, sink, tmp_path
):
    log_df = make_log(spark, t=["{}"] * 8)
    folder = tmp_path / "log"
    log_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(str(folder))
    stream_df = read_table_stream(
        spark,
        str(folder),
        log_df.schema,
        2 * max(file.stat().st_size for file in folder.iterdir()),
    )
    start_query = partial(
        start_landing, stream_df, load_catalog=lambda: Catalog([Topic("t", "json")])
    )
    sink.run(start_query, max_batches=1)
    assert landed(sink.store).count() == 2
    sink.run(start_query)
    assert Counter(row.run_name for row in landed(sink.store).collect()) == {
        f"batch-{n}": 2 for n in range(4)
    }
    assert sorted(path.name for path in (tmp_path / "state" / "batches").iterdir()) == [
        "0",
        "3",
    ]


def test_audit_counts_tolerate_crashes_and_out_of_order_messages(tables, sink):
    start_query = partial(
        monitors.start_audit_counts, catalog=tables.catalog, cutoff_ms=CUTOFF_MS
    )
    replay_with_crashes(tables.log, "hash(msg_offset)", sink, start_query)
    check_result(
        "stream_audit_counts",
        monitors.AUDIT_COUNTS.read(sink.store).toArrow(),
        tables.folder,
    )


def test_audit_windows_publish_exactly_once_and_count_all_messages_across_crashes(
    spark, sink
):
    def make_message(offset, event_minute, arrival_minute):
        payload = json.dumps({"timestamp": RECENT_MS + event_minute * MINUTE_MS})
        return message(
            "t", 0, offset, payload, appended_ms=RECENT_MS + arrival_minute * MINUTE_MS
        )

    # The first batch advances the watermark just enough to close window 0; the future-dated event (900) closes none.
    first_batch = [(0, 1), (9, 9), (10, 11), (40, 41), (900, 41)]
    second_batch = [(5, 42), (19, 43), (-70, 44), (55, 50), (56, 50)]
    rows = [
        make_message(offset, *minutes)
        for offset, minutes in enumerate(first_batch + second_batch)
    ]
    windows = AuditWindows(delay_minutes=30, lead_minutes=5)
    published_files = []

    def start_query(stream_df, sink):
        published_files.append(
            {
                item
                for item in list_store_files(sink.store).items()
                if item[0].startswith(PUBLISHED)
            }
        )
        return windows.start(
            stream_df,
            sink,
            Catalog([Topic("t", "json", time_format="unix_milliseconds")]),
        )

    replay_with_crashes(
        create_local_df(spark, rows, COLUMNS["log_messages"]),
        "msg_offset",
        sink,
        start_query,
    )
    balance = {
        (row.bucket_ms - RECENT_MS) // MINUTE_MS: row[4:]
        for row in windows.balance(sink.store).collect()
    }
    # Window start minute -> (closed, messages, ahead, pending, published, late).
    assert balance == {
        -70: (True, 1, 0, 0, 0, 1),
        0: (True, 3, 0, 0, 2, 1),
        10: (True, 2, 0, 0, 2, 0),
        40: (False, 1, 0, 1, 0, 0),
        50: (False, 2, 1, 1, 0, 0),
        900: (False, 1, 1, 0, 0, 0),
    }
    assert [
        windows.counts(sink.store, status).count() for status in (PUBLISHED, PENDING)
    ] == [2, 2]
    assert read_watermark_ms(sink.store) == RECENT_MS + 25 * MINUTE_MS
    assert published_files[1] and published_files[1] < set(
        list_store_files(sink.store).items()
    )


def test_offset_progress_is_monotonic_across_crashes(tables, sink):
    start_query = partial(monitors.start_offset_progress, resume=committed(tables))
    replay_with_crashes(tables.log, "-msg_offset", sink, start_query)
    check_result(
        "stream_offset_progress",
        monitors.OFFSET_PROGRESS.read(sink.store).toArrow(),
        tables.folder,
    )


def test_count_file_merge_recovers_from_crashes_and_quarantines_unreadable_files_once(
    tables, sink
):
    replay_with_crashes(
        tables.read("count_files"),
        "-hash(content)",
        sink,
        monitors.start_count_file_merge,
    )
    check_result(
        "stream_count_file_merge",
        monitors.AUDIT_TOTALS.read(sink.store).toArrow(),
        tables.folder,
    )
    unreadable_files = [
        file.file_name
        for file in ReferenceModel(tables.folder).table("count_files")
        if parse_count_entries(file.content) is None
    ]
    assert (
        sorted(
            row.file_name for row in sink.store.quarantine("file_name string").collect()
        )
        == unreadable_files
    )


def test_day_is_removed_from_pending_days_when_daily_file_arrives(tables, sink):
    daily_files_last = "int(contains(file_path, '/daily/'))"
    replay_with_crashes(
        tables.read("store_files"),
        daily_files_last,
        sink,
        monitors.start_compaction_trigger,
    )
    check_result(
        "stream_compaction_trigger",
        monitors.PENDING_DAYS.read(sink.store).toArrow(),
        tables.folder,
    )


def test_daily_upsert_recovers_from_crashes_and_deduplicates_across_batches(
    tables, sink
):
    hourly_df = with_record(
        filter_data_files(tables.read("landed_records")).filter(IS_HOURLY)
    )
    input_df = hourly_df.selectExpr(
        f"{DAILY_FOLDER} AS folder",
        "record",
        "row_number() OVER (ORDER BY file_path) AS place",
    )
    replay_with_crashes(
        input_df,
        "place % 2 * 1000 + place",
        sink,
        partial(start_daily_upsert, key=GUID_KEY),
    )
    stored_df = filter_day_folders(
        sink.store.read(ACTIVITY_FIELDS).selectExpr("folder AS day_folder", "record.*")
    )
    result_df = stored_df.selectExpr(
        "topic", "day", lower_hex("header.guid"), "header.time", "page"
    )
    check_result("stream_daily_upsert", result_df.toArrow(), tables.folder)
