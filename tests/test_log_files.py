"""Tests for seeking by offset in a multi-file log."""

from pathlib import Path
from unittest.mock import patch

import pytest

from logwharf.frames import aggregate, create_local_df
from logwharf.functions.messages import PARTITION_KEY
from logwharf.jobs.ingest import IngestJob, IngestSettings
from logwharf.jobs.pull import OffsetRangeSlicer
from logwharf.plans.common import NOW, landed
from logwharf.session import session_setting
from logwharf.sources import log_files
from logwharf.sources.catalog import Catalog, Topic
from logwharf.sources.history import RunHistory
from logwharf.sources.log_files import IndexedLog, LogFiles
from tests.support.folders import create_test_store
from tests.support.model import HOUR_MS
from tests.support.odd_tables import COLUMNS, RECENT_MS, make_log, message, write_rows

RANGE_COLUMNS = (
    "topic string, partition_id bigint, start_offset bigint, end_offset bigint"
)


@pytest.fixture
def folder(tmp_path):
    """Create a log directory whose name contains glob and URI special characters."""
    (path := tmp_path / "a log [100%+]").mkdir()
    return path


def add_segment(folder, segment_id, offsets=None, partitions=(0, 1)):
    """Write a ten-minute log segment. Offsets differ widely by partition, and file names do not sort in offset order."""
    offsets = range(5 * segment_id, 5 * segment_id + 5) if offsets is None else offsets
    appended_ms = RECENT_MS + segment_id * HOUR_MS // 6
    rows = [
        message(
            "t", partition, partition * 2**33 + offset, "{}", appended_ms=appended_ms
        )
        for partition in partitions
        for offset in offsets
    ]
    write_rows(
        path := folder / f"{37 * segment_id % 101}-{segment_id}.parquet",
        rows,
        COLUMNS["log_messages"],
    )
    return path


def get_input_segments(df):
    return sorted(int(Path(path).stem.partition("-")[2]) for path in df.inputFiles())


def get_segments_scanned_by_update(log):
    with patch.object(
        log_files, "_file_spans", wraps=log_files._file_spans
    ) as scan_spy:
        log.update()
    return [get_input_segments(call.args[0]) for call in scan_spy.call_args_list]


@pytest.mark.parametrize("stored", [False, True])
def test_read_opens_only_files_overlapping_offset_ranges(
    spark, folder, tmp_path, stored
):
    for segment_id in range(12):
        add_segment(folder, segment_id)
    log = (
        IndexedLog(spark, str(folder), str(tmp_path / "index"))
        if stored
        else LogFiles(spark, str(folder))
    )
    messages_df = log.read(
        create_local_df(
            spark, [("t", 0, 9, 15), ("t", 1, 2**33 + 50, 2**33 + 51)], RANGE_COLUMNS
        ),
        ["t"],
    )
    assert get_input_segments(messages_df) == [1, 2, 10]
    assert sorted(row.msg_offset for row in messages_df.collect()) == [
        *range(9, 15),
        2**33 + 50,
    ]
    assert (
        log.read(
            create_local_df(spark, [("t", 0, 60, 99)], RANGE_COLUMNS), ["t"]
        ).collect()
        == []
    )


def test_update_indexes_only_new_and_replaced_files_and_excludes_deleted_files(
    spark, folder, tmp_path
):
    def open_log():
        return IndexedLog(spark, str(folder), str(tmp_path / "index"), max_passes=2)

    oldest_segment, *_ = (
        add_segment(folder, 0),
        add_segment(folder, 1),
        add_segment(folder, 2, offsets=[]),
    )
    assert (
        get_segments_scanned_by_update(open_log()),
        get_segments_scanned_by_update(open_log()),
    ) == ([[0, 1, 2]], [])
    add_segment(folder, 3)
    assert get_segments_scanned_by_update(open_log()) == [[3]]
    oldest_segment.unlink()
    add_segment(folder, 3, range(15, 30))
    mtimes_before = {path: path.stat().st_mtime_ns for path in folder.iterdir()}
    assert (
        get_segments_scanned_by_update(open_log()),
        get_segments_scanned_by_update(open_log()),
    ) == ([[3]], [])
    assert ("t", 0, 5, 30, 20) in open_log().bounds(["t"]).collect()
    assert {Path(path).parent.name for path in open_log().update().inputFiles()} == {
        "000000003-whole"
    }
    assert {path: path.stat().st_mtime_ns for path in folder.iterdir()} == mtimes_before


def test_all_files_are_indexed_and_read_when_file_count_exceeds_batch_size(
    spark, folder, tmp_path
):
    for segment_id in range(5):
        add_segment(folder, segment_id)
    log = IndexedLog(spark, str(folder), str(tmp_path / "index"))
    with patch.object(log_files, "FILES_AT_ONCE", 2):
        assert list(map(len, get_segments_scanned_by_update(log))) == [2, 2, 1]
        assert (
            log.read(
                create_local_df(spark, [("t", 0, 1, 24)], RANGE_COLUMNS), ["t"]
            ).count()
            == 23
        )


def test_seek_preserves_partition_columns(spark, tmp_path):
    make_log(spark, a=["{}"] * 3, b=["{}"]).write.partitionBy("topic").parquet(
        str(tmp_path / "log")
    )
    log = IndexedLog(spark, str(tmp_path / "log"), str(tmp_path / "index"))
    messages_df = log.read(
        create_local_df(spark, [("a", 0, 2, 3)], RANGE_COLUMNS), ["a"]
    )
    assert messages_df.select("topic", "msg_offset").collect() == [("a", 2)]


def test_fifty_slices_scan_at_most_twice_the_planned_rows_with_uneven_backlogs(
    spark, folder
):
    for segment_id in range(100):
        add_segment(folder, segment_id, partitions=range(4))
    offset_ranges = [
        ("t", partition, partition * 2**33 + consumed, partition * 2**33 + 500)
        for partition, consumed in enumerate([0, 3, 102, 201])
    ]
    slicer = OffsetRangeSlicer(
        LogFiles(spark, str(folder)),
        create_local_df(spark, offset_ranges, RANGE_COLUMNS),
        35,
        35,
    )
    scanned_row_counts = []
    read_offsets = []
    with session_setting(spark, "spark.sql.adaptive.enabled", False):
        for messages_df, _ in slicer:
            scanned_row_counts.append(20 * len(messages_df.inputFiles()))
            partition_offsets = aggregate(
                messages_df, PARTITION_KEY, offsets="collect_list(msg_offset)"
            ).collect()
            read_offsets += [
                offset for row in partition_offsets for offset in row.offsets
            ]
            progress = [
                (*row[:2], max(row.offsets) + 1, False) for row in partition_offsets
            ]
            schema = (
                "topic string, partition_id bigint, next_offset bigint, stopped boolean"
            )
            slicer.advance(create_local_df(spark, progress, schema))
    assert sorted(read_offsets) == [
        offset for *_, start, end in offset_ranges for offset in range(start, end)
    ]
    assert len(scanned_row_counts) >= 50 and sum(scanned_row_counts) <= 2 * len(
        read_offsets
    )


def test_ingest_picks_up_new_segments_through_log_index(spark, folder, tmp_path):
    store = create_test_store(spark, tmp_path)
    history = RunHistory(spark, str(tmp_path / "history"))
    log = IndexedLog(spark, str(folder), str(tmp_path / "index"))
    catalog = Catalog([Topic("t", "json")])
    job = IngestJob(
        log, catalog, store, history, IngestSettings(slice_offsets=8, audit_minutes=0)
    )
    for segment_id, offsets in enumerate([[0, 1, 2], [3, 2**20]]):
        add_segment(folder, segment_id, offsets, partitions=[0])
        job.run(NOW)
    assert sorted(row.msg_offset for row in landed(store).collect()) == [
        0,
        1,
        2,
        3,
        2**20,
    ]
    assert log.passes == 2
