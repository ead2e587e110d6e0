import json
from dataclasses import replace
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from logwharf.formats.avro_schema import parse_schema
from logwharf.formats.decoder import Decoder
from logwharf.frames import create_local_df
from logwharf.jobs.backfill import BackfillJob
from logwharf.jobs.compact import CompactionJob
from logwharf.jobs.expire import expire_history
from logwharf.jobs.ingest import IngestJob, IngestSettings
from logwharf.jobs.landing import Landing
from logwharf.jobs.publish_audit import MONITORING_TOPIC, AuditPublisher, AuditSettings
from logwharf.jobs.replay import replay_errors, filter_to_error_ranges
from logwharf.operators.partitioning import by_hour
from logwharf.operators.retention import HistoryRetention
from logwharf.plans.common import NOW, TODAY, landed
from logwharf.session import session_setting
from logwharf.sources.avro_files import avro_format, read_container_headers
from logwharf.sources.catalog import Catalog, Topic
from logwharf.sources.count_files import read_count_files
from logwharf.sources.file_formats import PARQUET, text_format
from logwharf.sources.history import FAILED, RUNNING, SUCCEEDED, RunHistory
from logwharf.sources.message_log import LogTable
from logwharf.sources.sequence_files import SequenceFiles
from logwharf.sources.staging import Staging
from logwharf.sources.store import QUARANTINE, Store
from logwharf.sources.tables import Tables
from logwharf.sources.versioned_store import VersionedStore
from logwharf.sources.workspace import Workspace
from tests.support.folders import (
    SimulatedCrash,
    crash_at_rename,
    list_store_files,
    local_path,
    create_test_store,
)
from tests.support.model import HOUR_MS, hour_folder
from tests.support.odd_tables import (
    ACTIVITY_3,
    COLUMNS,
    NOTICE,
    RECENT_MS,
    make_activity,
    make_ad_line,
    encode_framed_record,
    make_log,
    message,
)
from tests.support.python_steps import python_steps_by_slice

CATALOG = Catalog(
    [
        *(Topic(name, "json", time_format="unix_milliseconds") for name in "abc"),
        Topic("ads", "ad_tsv"),
    ]
)


def event(hours=0):
    return json.dumps({"timestamp": RECENT_MS + hours * HOUR_MS})


@pytest.fixture
def new_job(spark, tmp_path):
    def build_job(
        log, catalog=CATALOG, file_format=PARQUET, write_folders=False, **settings
    ):
        workspace = Workspace(spark, str(tmp_path), "site")
        history = RunHistory(spark, workspace.path("history"), remover=workspace.remove)
        store = Store.inside(workspace, file_format, write_folders=write_folders)
        return IngestJob(
            LogTable(log), catalog, store, history, IngestSettings(**settings)
        )

    return build_job


def held(store):
    return sorted((row.topic, row.msg_offset) for row in landed(store).collect())


def quarantined(store):
    return sorted(
        map(
            tuple,
            store.quarantine(
                "topic string, msg_offset bigint, reason string"
            ).collect(),
        )
    )


def resume(job):
    return {
        row.topic: row.resume_offset for row in job.history.resume_offsets().collect()
    }


def test_repeated_runs_ingest_each_message_exactly_once(spark, new_job):
    job = new_job(
        make_log(spark, a=[event()] * 10, b=[event(1)] * 10, c=[event(2)] * 10)
    )
    first_run = job.run(NOW)
    files = list_store_files(job.destination)
    assert held(job.destination) == [
        (topic, offset) for topic in "abc" for offset in range(10)
    ]

    second_run = job.run(NOW)
    assert list_store_files(job.destination) == files

    third_run = replace(job, log=LogTable(make_log(spark, a=[event()] * 12))).run(NOW)
    assert len(held(job.destination)) == len(set(held(job.destination))) == 32
    assert resume(job) == {"a": 12, "b": 10, "c": 10}
    assert job.history.names(SUCCEEDED) == [first_run, second_run, third_run]


@pytest.mark.parametrize(
    ("renames", "statuses"), [(0, (1, 1)), (2, (2, 0)), (99, (2, 0))]
)
def test_crash_before_during_or_after_publish_causes_no_data_loss_or_duplicates(
    spark, new_job, renames, statuses
):
    job = new_job(make_log(spark, a=[event(), "{", event(1), event(2)]))
    with pytest.raises(SimulatedCrash), crash_at_rename(job.destination, renames):
        job.publish(job.stage(NOW))
        raise SimulatedCrash
    assert resume(job) == {} and job.history.names(SUCCEEDED) == []

    job.run(NOW)
    assert held(job.destination) == [("a", 0), ("a", 2), ("a", 3)]
    assert quarantined(job.destination) == [("a", 1, "malformed")]
    assert resume(job) == {"a": 4}
    assert tuple(
        len(job.history.names(status)) for status in (SUCCEEDED, FAILED, RUNNING)
    ) == (*statuses, 0)


def test_task_retries_do_not_create_duplicates(spark, new_job):
    def fail_on_first_attempt(folder):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")
        return folder

    def flaky_partitioner(records):
        return by_hour(records).withColumn(
            "folder", F.udf(fail_on_first_attempt)("folder")
        )

    job = replace(
        new_job(make_log(spark, a=[event()] * 20)),
        landing=partial(Landing.standard, partitioner=flaky_partitioner),
    )
    job.run(NOW)
    assert held(job.destination) == [("a", offset) for offset in range(20)]


def test_corrupt_message_stops_run_and_next_run_resumes_after_it(spark, new_job):
    rows = [
        message("a", 0, offset, event(), corrupt=offset == 1) for offset in range(4)
    ]
    job = new_job(create_local_df(spark, rows, COLUMNS["log_messages"]))
    job.run(NOW)
    assert (held(job.destination), resume(job)) == ([("a", 0)], {"a": 2})
    job.run(NOW)
    assert held(job.destination) == [("a", 0), ("a", 2), ("a", 3)]
    assert quarantined(job.destination) == [("a", 1, "corrupt")]


def test_offset_gap_larger_than_max_rows_does_not_stall_partition(spark, new_job):
    log = create_local_df(
        spark,
        [message("a", 0, offset, event()) for offset in (0, 15)],
        COLUMNS["log_messages"],
    )
    job = new_job(log, Catalog([Topic("a", "json", max_rows=10)]))
    committed_offsets = []
    for _ in range(3):
        job.run(NOW)
        committed_offsets.append(resume(job)["a"])
    assert (committed_offsets, held(job.destination)) == (
        [1, 11, 16],
        [("a", 0), ("a", 15)],
    )


def test_custom_format_is_ingested_and_topic_without_decoder_is_not_consumed(
    spark, new_job
):
    class UppercaseDecoder(Decoder):
        def parse(self, messages):
            return messages.selectExpr(
                "*",
                "struct(upper(string(body)) AS word) AS record",
                "string(NULL) AS problem",
            )

    catalog = Catalog([Topic("a", "words"), Topic("b", "words")])
    job = new_job(
        make_log(spark, a=["x"], b=["y"]), catalog, formats=["words"], pull_hours=1
    )
    replace(
        job, landing=lambda catalog: Landing.of_decoders([UppercaseDecoder(["a"])])
    ).run(NOW)
    assert [row.word for row in landed(job.destination, "word string").collect()] == [
        "X"
    ]
    assert resume(job) == {"a": 1, "b": 0}


@pytest.mark.parametrize(
    ("settings", "offsets", "committed"),
    [
        ({"max_age_hours": 72}, [1, 2, 3, 4, 5], 6),
        ({"max_age_hours": 72, "pull_hours": 1}, [1, 2, 3], 4),
        ({"max_open_files": 3}, [0, 1, 2], 3),
        ({"max_minutes": 0, "slice_offsets": 2}, [0, 1], 2),
        ({"max_age_hours": 72, "pull_hours": 1, "slice_offsets": 1}, [1, 2, 3], 4),
        ({"max_open_files": 3, "slice_offsets": 2}, [0, 1, 2], 3),
        ({"max_minutes": 60, "slice_offsets": 3}, [0, 1, 2, 3, 4, 5], 6),
        ({"move_all_to_latest": True}, [], 6),
        ({"deny": ["a"]}, [], None),
    ],
)
def test_limits_determine_ingested_and_committed_offsets(
    spark, new_job, settings, offsets, committed
):
    job = new_job(
        make_log(spark, a=[event(hours) for hours in (-100, 0, 1, 2, 0, 3)]), **settings
    )
    job.run(NOW)
    assert held(job.destination) == [("a", offset) for offset in offsets]
    assert resume(job).get("a") == committed


def test_run_decodes_few_messages_past_its_limit_despite_large_backlog(spark, new_job):
    decoded_counts = []

    def make_counting_pipeline(catalog):
        pipeline = Landing.standard(catalog)
        return replace(
            pipeline,
            decoder=lambda messages: decoded_counts.append(messages.count())
            or pipeline.decoder(messages),
        )

    job = new_job(
        make_log(spark, a=[event(offset // 6) for offset in range(3000)]),
        pull_hours=1,
        first_slice_offsets=4,
    )
    replace(job, landing=make_counting_pipeline).run(NOW)
    assert (resume(job), decoded_counts) == ({"a": 13}, [4, 16])
    assert sorted(row.events_read for row in job.history.task_reports().collect()) == [
        4,
        9,
    ]


def test_time_limit_stops_run_after_current_slice(spark, new_job):
    job = new_job(make_log(spark, a=[event()] * 9), max_minutes=1, slice_offsets=2)
    replace(job, clock=partial(next, iter([100, 159, 160]))).run(NOW)
    assert (resume(job), len(held(job.destination))) == ({"a": 4}, 4)


@pytest.mark.parametrize("write_folders", [False, True])
def test_reading_one_bucket_of_hourly_partition_prunes_other_buckets(
    spark, new_job, write_folders
):
    log = make_log(
        spark, ads=[make_ad_line("BeaconView", user) for user in (7, 8, 71, 7)]
    )
    settings = {"route_ads": True, "bucket_files": True, "manifest": True}
    job = new_job(log.filter("msg_offset < 3"), write_folders=write_folders, **settings)
    first_manifest = {
        row.file_path: row
        for row in job.history.read(job.run(NOW), "manifest").collect()
    }
    [new_entry] = job.history.read(
        replace(job, log=LogTable(log)).run(NOW), "manifest"
    ).collect()
    assert {*first_manifest, new_entry.file_path} == set(
        list_store_files(job.destination)
    ) and new_entry.file_path not in first_manifest

    bucket_paths = job.destination.bucket_folders(hour_folder("Actions", RECENT_MS), 7)
    bucket_df = job.destination.read("bucket int", bucket_paths)
    assert [row.record.bucket for row in bucket_df.collect()] == [7, 7, 7]
    assert len(bucket_df.inputFiles()) == sum(
        row.bucket == 7 for row in [*first_manifest.values(), new_entry]
    )


def test_hourly_partition_without_bucket_files_is_sorted_by_bucket(spark, new_job):
    job = new_job(
        make_log(
            spark, ads=[make_ad_line("BeaconView", 37 * user) for user in range(200)]
        ),
        route_ads=True,
    )
    job.run(NOW)
    [path] = list_store_files(job.destination)
    buckets = pq.read_table(local_path(job.destination) / path)["bucket"].to_pylist()
    assert buckets == sorted(37 * user % 64 for user in range(200))


def test_write_folders_avoids_file_renames_across_slices_runs_and_crash_recovery(
    spark, new_job
):
    log = make_log(spark, a=[event()] * 40)
    job = new_job(
        log.filter("msg_offset < 10"),
        write_folders=True,
        slice_offsets=15,
        audit_minutes=0,
    )
    store = job.destination
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", 1):
        with patch.object(
            store.files, "rename", wraps=store.files.rename
        ) as rename_spy:
            job.run(NOW)
            with pytest.raises(SimulatedCrash), crash_at_rename(store, 4):
                replace(job, log=LogTable(log)).run(NOW)
            job.recover()
    assert (held(store), len(list_store_files(store))) == (
        [("a", offset) for offset in range(40)],
        40,
    )
    assert {row.folder for row in landed(store).collect()} == {
        hour_folder("a", RECENT_MS)
    }
    assert rename_spy.call_count == 8 and not any(
        call.args[0].endswith("parquet") for call in rename_spy.call_args_list
    )


@pytest.mark.parametrize("subfolders", [False, True])
@pytest.mark.parametrize(
    "file_format",
    [avro_format(), text_format(), SequenceFiles()],
    ids=lambda fmt: fmt.ending,
)
def test_routed_records_are_written_unchanged_in_any_file_format(
    spark, new_job, file_format, subfolders
):
    line = make_ad_line("AdClick", cookies="c")
    job = new_job(
        make_log(spark, ads=[line]),
        CATALOG,
        file_format,
        subfolders,
        route_ads=True,
        bucket_files=subfolders,
    )
    job.run(NOW)
    rows = job.destination.read("record_text string").collect()
    assert {f"{row.folder}/{row.file_name}" for row in rows} == set(
        list_store_files(job.destination)
    )
    assert hour_folder("Cookies", RECENT_MS) in {row.folder for row in rows}
    written = sorted(
        (row.folder.partition("/")[0], row.record.record_text) for row in rows
    )
    assert written == [("Clicks", line), ("Cookies", line), ("impression_draft", line)]


def test_hourly_and_daily_avro_files_embed_registered_schema(
    spark, new_job, odd_folder
):
    tables = Tables(spark, odd_folder)
    job = new_job(
        tables.log, tables.catalog, avro_format(), allow=["page_view", "notice_log"]
    )
    job.run(NOW)
    store = job.destination
    assert (
        CompactionJob(store, store, catalog=tables.catalog)
        .run(TODAY)
        .filter("error IS NOT NULL")
        .isEmpty()
    )
    headers = read_container_headers(store).collect()
    assert {row.folder.split("/")[1] for row in headers} == {"hourly", "daily"}
    for row in headers:
        writer_schema = json.loads(row.schema_text)
        data_fields = [
            field
            for field in writer_schema["fields"]
            if field["name"] not in ("_origin", "_schema_id")
        ]
        registered_schema = ACTIVITY_3 if row.folder.startswith("page_view") else NOTICE
        assert parse_schema(
            json.dumps(writer_schema | {"fields": data_fields})
        ) == parse_schema(json.dumps(registered_schema))


def test_message_decoded_to_null_record_is_quarantined(spark, tmp_path):
    def decode(log):
        record_expr = "IF(msg_offset = 0, struct(payload), NULL) AS record"
        return log.selectExpr(
            "topic",
            "msg_offset",
            f"{RECENT_MS} AS event_ms",
            "string(NULL) AS reason",
            record_expr,
        )

    staging = Staging.begin(create_test_store(spark, tmp_path))
    Landing(decode).stage(make_log(spark, a=["x", "y"]), staging, "run")
    staging.seal()
    staging.publish()
    assert (held(staging.store), quarantined(staging.store)) == (
        [("a", 0)],
        [("a", 1, "no_record")],
    )


def test_audit_counts_are_published_and_archived_once(spark, new_job, tmp_path):
    job = new_job(make_log(spark, a=[event(), event(), "{"], b=[event(1)]))
    run_name = job.run(NOW)
    count_files_df = read_count_files(
        spark, [job.history.path(run_name, "counts", SUCCEEDED)], run_name
    )
    count_files_df = count_files_df.union(
        create_local_df(spark, [("cut", run_name, "[{")], COLUMNS["count_files"])
    )
    sent_rows = []
    settings = AuditSettings(tier="archive", keep_count_files=True)
    publisher = AuditPublisher(
        spark,
        str(tmp_path / "report"),
        settings,
        lambda df: sent_rows.extend(df.collect()),
    )
    unreadable_df = publisher.publish(count_files_df)
    assert publisher.publish(count_files_df).isEmpty()

    events = sorted(
        (json.loads(row.value) for row in sent_rows), key=lambda e: e["topic"]
    )
    assert [(e["bucket_ms"], e["event_count"], e["tier"]) for e in events] == [
        (RECENT_MS, 2, "archive"),
        (RECENT_MS + HOUR_MS, 1, "archive"),
    ]
    assert {row.topic for row in sent_rows} == {MONITORING_TOPIC}
    assert [row.file_name for row in unreadable_df.collect()] == ["cut"]
    assert (
        publisher.read("archive", "content string").count()
        == count_files_df.count()
        == 5
    )


def test_backfill_moves_only_records_still_in_log(spark, new_job):
    log = make_log(spark, a=[event(-30), event(-30), event(-31), "{"], b=[event(-30)])
    job = new_job(
        log, Catalog(Topic(name, "json", time_field="wrong") for name in "ab")
    )
    job.run(NOW)
    other_topic_files = {
        path: mtime
        for path, mtime in list_store_files(job.destination).items()
        if path.startswith("b/")
    }

    truncated_log = LogTable(
        log.filter("msg_offset > 0").union(make_log(spark, b=[event()] * 2))
    )
    BackfillJob(
        truncated_log,
        CATALOG,
        job.destination,
        job.history,
        IngestSettings(allow=["a"]),
    ).run(NOW)
    folders = sorted(
        (row.msg_offset, row.folder)
        for row in landed(job.destination).filter("topic = 'a'").collect()
    )
    assert folders == [
        (offset, hour_folder("a", RECENT_MS + hours * HOUR_MS))
        for offset, hours in enumerate([0, -30, -31])
    ]
    assert (
        landed(job.destination, "record_text string")
        .filter("record_text IS NULL")
        .isEmpty()
    )
    assert other_topic_files.items() <= list_store_files(job.destination).items()
    assert resume(job) == {"a": 4, "b": 1}


def test_replay_is_idempotent(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    log = make_log(spark, a=[event(), "{"], unknown=["?"])
    error_rows = [
        ("run", topic, 0, offset, "")
        for topic, offset in [("a", 0), ("a", 0), ("a", 1), ("a", 9), ("unknown", 0)]
    ]
    errors_df = create_local_df(spark, error_rows, COLUMNS["error_records"])
    for _ in range(2):
        report_df = replay_errors(errors_df, log, CATALOG, store).sort(
            "topic", "msg_offset"
        )
        assert [row.outcome for row in report_df.collect()] == [
            "recovered",
            "still_bad",
            "gone",
            "still_bad",
        ]
        assert held(store) == [("a", 0)]
        assert quarantined(store) == [
            ("a", 1, "malformed"),
            ("unknown", 0, "no_decoder"),
        ]


def test_replay_removes_only_recovered_messages_from_quarantine(spark, new_job):
    job = new_job(make_log(spark, a=[event(), "{"]), Catalog([Topic("a", "ad_tsv")]))
    run_name, store = job.run(NOW), job.destination
    for outcomes in (["recovered", "still_bad"], ["still_bad"]):
        errors_df = store.quarantine(
            "run_name string, topic string, partition_id bigint, msg_offset bigint"
        )
        report_df = replay_errors(
            errors_df, filter_to_error_ranges(job.log, errors_df), CATALOG, store
        ).sort("msg_offset")
        assert report_df.select("outcome", "reports", "last_run").collect() == [
            (outcome, 1, run_name) for outcome in outcomes
        ]
        assert (held(store), quarantined(store)) == (
            [("a", 0)],
            [("a", 1, "malformed")],
        )
    assert store.quarantine().first().evidence.payload == b"{"


@pytest.mark.parametrize("kind", [Store, VersionedStore])
def test_replay_rewrites_only_quarantine_files_with_recovered_messages(
    spark, new_job, tmp_path, kind
):
    log = make_log(spark, a=["{", event(), "["])
    store = kind(spark, str(tmp_path / "store"), write_folders=True)
    job = replace(
        new_job(log.filter("msg_offset = 0"), Catalog([Topic("a", "ad_tsv")])),
        destination=store,
    )
    job.run(NOW)
    [unaffected_file] = store.listing([QUARANTINE]).collect()
    replace(job, log=LogTable(log)).run(NOW)

    replay_errors(store.quarantine(), log, CATALOG, store)
    assert (held(store), quarantined(store)) == (
        [("a", 1)],
        [("a", 0, "malformed"), ("a", 2, "malformed")],
    )
    assert unaffected_file in store.listing([QUARANTINE]).collect()


def test_history_retains_latest_successful_run_regardless_of_quota(spark, new_job):
    history = new_job(make_log(spark)).history
    for status in (SUCCEEDED, FAILED, SUCCEEDED, FAILED):
        history.end(history.begin(NOW), status)
    latest_succeeded = history.names(SUCCEEDED)[-1:]
    failed_runs = history.names(FAILED)
    expire_history(history, HistoryRetention(max_entries=3))
    assert (history.names(SUCCEEDED), history.names(FAILED)) == (
        latest_succeeded,
        failed_runs,
    )
    expire_history(history, HistoryRetention(max_entries=0))
    assert (history.names(SUCCEEDED), history.names(FAILED)) == (latest_succeeded, [])
    assert [HistoryRetention().limit(quota) for quota in (-1, 1000)] == [50_000, 500]


def test_restart_decodes_all_formats_and_avro_record_types_in_one_python_operator(
    spark, new_job, odd_folder
):
    schema_ids = {"page_view": "17", "search_query": "3", "host.metrics": "12"}
    fields = make_activity(id=1, timestamp=RECENT_MS, name="load", reading=0.5)
    payloads = {
        topic: [encode_framed_record(topic, schema_id, fields)] * 2
        for topic, schema_id in schema_ids.items()
    }
    payloads |= {"app_telemetry": [event()] * 2, "ads_sync": [make_ad_line()] * 2}
    log = make_log(spark, **payloads)
    interrupted_job = new_job(
        log.filter("msg_offset = 0"), Tables(spark, odd_folder).catalog, audit_minutes=0
    )
    with python_steps_by_slice() as operator_counts:
        interrupted_job.publish(interrupted_job.stage(NOW))
        replace(interrupted_job, log=LogTable(log)).run(NOW)
    assert held(interrupted_job.destination) == [
        (topic, offset) for topic in sorted(payloads) for offset in (0, 1)
    ]
    assert operator_counts == [1, 1]
