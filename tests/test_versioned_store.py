"""Tests that VersionedStore readers always see a consistent snapshot, whichever job writes to the store."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from logwharf.jobs.compact import CompactionJob, CompactionSettings
from logwharf.jobs.expire import expire_daily, expire_hourly
from logwharf.jobs.ingest import IngestJob
from logwharf.jobs.upsert import insert_new_records
from logwharf.operators.dedup import RecordKey
from logwharf.operators.retention import DailyRetention, HourlyRetention
from logwharf.plans.common import NOW
from logwharf.sources.avro_files import avro_format
from logwharf.sources.catalog import Catalog
from logwharf.sources.history import RunHistory
from logwharf.sources.message_log import LogTable
from logwharf.sources.staging import Staging, recover, write_folders
from logwharf.sources.versioned_store import VersionedStore
from logwharf.sources.workspace import Workspace
from logwharf.streaming.landing import start_landing
from logwharf.streaming.sinks import StoreSink
from tests import test_schema_resolution as resolution
from tests.support.folders import SimulatedCrash, crash_at_rename, list_store_files
from tests.support.model import TODAY
from tests.support.odd_tables import make_log
from tests.test_compaction_job import add, folder, rows
from tests.test_ingest_job import CATALOG, event, held, quarantined
from tests.test_streaming import replay_with_crashes

RECORD_COLUMNS = "id bigint, text string"
SPECIAL_CHARS_NAME = "odd name=100%+é/[x]"
OLD_HOUR, OLD_DAY, NEW_HOUR, NEW_DAY = (
    folder(layer, days) for days in (20, 0) for layer in ("hourly", "daily")
)


@pytest.fixture
def store(spark, tmp_path):
    return VersionedStore.inside(Workspace(spark, str(tmp_path), "test"))


def compact(store):
    return CompactionJob(store, store, CompactionSettings(key=["id"], days=0)).run(
        TODAY
    )


def group_by_folder(records_df):
    ids_by_folder = {}
    for row in sorted(records_df.select("folder", "record").collect(), key=str):
        ids_by_folder.setdefault(row.folder, []).append(row.record.id)
    return ids_by_folder


def read_contents(store):
    return group_by_folder(store.read(RECORD_COLUMNS))


def test_commit_is_atomic_for_readers_at_every_crash_point(spark, store):
    old_contents = {
        OLD_HOUR: [1, 1],
        NEW_HOUR: [2],
        SPECIAL_CHARS_NAME: [3],
        OLD_DAY: [4],
    }
    add(store, OLD_DAY, 4)
    first_snapshot = store.at()
    write_folders(
        store,
        rows(spark, OLD_HOUR, 1, 1)
        .union(rows(spark, NEW_HOUR, 2))
        .union(rows(spark, SPECIAL_CHARS_NAME, 3)),
    )
    files_before = list_store_files(store)
    with pytest.raises(SimulatedCrash), patch.object(
        Staging, "publish", side_effect=SimulatedCrash
    ):
        compact(store)
    for crash_count in count():
        assert read_contents(store) == old_contents
        try:
            with crash_at_rename(store, 1):
                recover(store)
        except SimulatedCrash:
            continue
        break
    assert (crash_count, store.numbers()) == (2, [1, 2, 3])
    assert read_contents(store) == old_contents | {OLD_DAY: [1, 4], NEW_DAY: [2]}
    assert (read_contents(first_snapshot), read_contents(store.at(2))) == (
        {OLD_DAY: [4]},
        old_contents,
    )
    assert files_before.items() <= list_store_files(store).items()


@pytest.mark.parametrize(
    "step",
    [(VersionedStore, "_advance"), (Staging, "finish"), (VersionedStore, "settle")],
)
def test_ingest_is_exactly_once_after_commit_crash_and_cleanup(
    spark, store, tmp_path, step
):
    log = LogTable(make_log(spark, a=[event(), "{", event(1)]))
    job = IngestJob(log, CATALOG, store, RunHistory(spark, str(tmp_path / "history")))
    with pytest.raises(SimulatedCrash), patch.object(*step, side_effect=SimulatedCrash):
        job.run(NOW)
    store.drop(["other"])
    store.clean()
    job.recover()
    assert (held(store), quarantined(store)) == (
        [("a", 0), ("a", 2)],
        [("a", 1, "malformed")],
    )
    store.clean()
    assert store.numbers() == [2]


def test_stream_commits_one_version_per_batch_despite_replays(spark, store, tmp_path):
    log = make_log(spark, a=[event(), "{"], b=[event()])
    sink = StoreSink(store, str(tmp_path / "state"))
    replay_with_crashes(
        log,
        "int(topic = 'b')",
        sink,
        partial(start_landing, load_catalog=lambda: CATALOG),
    )
    assert (store.numbers(), held(store.at(1)), held(store)) == (
        [1, 2],
        [("a", 0)],
        [("a", 0), ("b", 0)],
    )


def test_compaction_resolves_avro_schema_versions(spark, tmp_path):
    fixture = resolution.StoreFixture(
        spark, tmp_path, resolution.OLD_SCHEMA, resolution.NEW_SCHEMA
    )
    fixture.store = VersionedStore(
        spark, str(tmp_path / "versioned"), avro_format(), write_folders=True
    )
    fixture.land(
        resolution.event(1, 1),
        resolution.event(1, 2, resolution.BOX),
        resolution.event(2, 1),
    )
    assert (
        fixture.job(key=["user", "event_no"]).run(TODAY).first().outcome == "compacted"
    )
    assert fixture.daily("event_no", "to.member1.zip", "to.member0.slot") == [
        (1, "89073", None),
        (2, None, 7),
    ]


def test_late_files_block_hourly_expiry_until_compacted_and_expired_folders_can_be_restored(
    store,
):
    add(store, OLD_HOUR, 1, None)
    compact(store)
    add(store, OLD_HOUR, 1, 2, None)
    assert expire_hourly(store, NOW, HourlyRetention()).first().action == "blocked"
    compact(store)
    assert (
        not expire_hourly(store, NOW, HourlyRetention(), simulate=True).first().deleted
    )
    assert expire_hourly(store, NOW, HourlyRetention()).first().deleted
    expire_daily(store, NOW, DailyRetention(21), Catalog())
    assert read_contents(store) == {OLD_DAY: [1, 2, None, None]}
    expire_daily(store, NOW, DailyRetention(20), Catalog())
    assert (read_contents(store), store.topics()) == ({}, [])
    store.restore(store.number - 1, ["t", OLD_DAY])
    assert read_contents(store) == {OLD_DAY: [1, 2, None, None]}


def test_incremental_read_returns_only_added_records_and_excludes_key_index(
    spark, store
):
    add(store, NEW_DAY, 1, 2)
    insert_new_records(store, rows(spark, NEW_DAY, 2, 3), RecordKey(("id",)))
    assert group_by_folder(store.read_added(RECORD_COLUMNS, since=1)) == {NEW_DAY: [3]}
    assert (
        group_by_folder(store.read_added(RECORD_COLUMNS, since=0))
        == read_contents(store)
        == {NEW_DAY: [1, 2, 3]}
    )
    history = (
        store.history()
        .sort("version")
        .select("version", "files", "new_files")
        .collect()
    )
    assert history == [(1, 1, 1), (2, 2, 1), (3, 3, 1)]


def test_reads_single_bucket(spark, store):
    write_folders(
        store,
        rows(spark, NEW_HOUR, 1, 11, 21).selectExpr(
            "*", "int(record.id % 20) AS file_bucket"
        ),
    )
    assert group_by_folder(
        store.read(RECORD_COLUMNS, store.bucket_folders(NEW_HOUR, 1))
    ) == {NEW_HOUR: [1, 21]}


def test_clean_keeps_only_files_of_retained_versions_and_requires_remover(spark, store):
    write_folders(store, rows(spark, OLD_HOUR, 1).union(rows(spark, NEW_HOUR, 2)))
    first_snapshot = store.at()
    store.drop([OLD_HOUR])
    add(store, NEW_HOUR, 3)
    files_before = list_store_files(store)

    dry_run_result = VersionedStore(spark, store.root).clean(keep=2)
    assert (
        list_store_files(store) == files_before
        and store.clean(keep=2) == dry_run_result
    )
    data_files = {
        path
        for path in list_store_files(store)
        if path.startswith("data/") and path.endswith("parquet")
    }
    assert {path.split("/", 2)[2] for path in data_files} == {
        row.file_path for row in store.listing().collect()
    }
    assert (store.numbers(), read_contents(store.at(2))) == ([2, 3], {NEW_HOUR: [2]})
    with pytest.raises(LookupError):
        store.at(1)
    with pytest.raises(PermissionError):
        store.at().drop([NEW_HOUR])
    store.remove(max(data_files))
    for incomplete_store in (first_snapshot, store):
        with pytest.raises(AnalysisException):
            read_contents(incomplete_store)


def test_concurrent_commits_are_all_applied(store):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(partial(add, store, NEW_HOUR), range(4)))
    assert (store.numbers(), read_contents(store)) == (
        [1, 2, 3, 4],
        {NEW_HOUR: [0, 1, 2, 3]},
    )


@pytest.mark.parametrize("nests", [False, True])
def test_commit_conflict_retries_with_next_version_number(spark, store, nests):
    original_rename = store.files.rename
    concurrent_writer = VersionedStore(spark, store.root)

    def rename_with_conflict(source, target):
        if not target.endswith("/versions/000000000001"):
            return original_rename(source, target)
        add(concurrent_writer, NEW_HOUR, 1)
        return (shutil.move if nests else original_rename)(
            source.removeprefix("file:"), target.removeprefix("file:")
        )

    with patch.object(store.files, "rename", rename_with_conflict):
        add(store, NEW_HOUR, 2)
    assert (read_contents(store.at(1)), read_contents(store.at(2))) == (
        {NEW_HOUR: [1]},
        {NEW_HOUR: [1, 2]},
    )
