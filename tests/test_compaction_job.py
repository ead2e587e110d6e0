import json
from datetime import timedelta
from unittest.mock import patch

import pytest

from logwharf.frames import create_local_df
from logwharf.functions.paths import Layers
from logwharf.jobs.compact import (
    CompactionJob,
    CompactionSettings,
    compact_table,
    merge_into_daily_folders,
)
from logwharf.jobs.expire import expire_hourly
from logwharf.jobs.export import export_in_schema
from logwharf.operators.compaction import FileSizing
from logwharf.operators.dedup import RecordKey, deduplicate
from logwharf.operators.retention import HourlyRetention
from logwharf.plans.common import NOW
from logwharf.sources.avro_files import avro_format
from logwharf.sources.catalog import Catalog, Topic
from logwharf.sources.file_formats import JSON_LINES, PARQUET
from logwharf.sources.registry import SchemaRegistry, SchemaVersion
from logwharf.sources.staging import Staging, changing, write_folders
from logwharf.sources.store import ORIGIN, DayFolder
from logwharf.sources.workspace import write_table
from tests.support.folders import (
    SimulatedCrash,
    crash_at_rename,
    list_store_files,
    local_path,
    create_test_store,
)
from tests.support.model import TODAY
from tests.support.odd_tables import record_schema

DEDUP_BY_ID_SETTINGS = CompactionSettings(key=["id"])
OLD_SCHEMA = record_schema(
    "R",
    ("id", "int"),
    ("gone", "string"),
    ("inner", ["null", record_schema("I", ("a", "int"))], None),
)
NEW = record_schema(
    "R",
    ("id", "long"),
    ("added", "string", "default"),
    ("inner", ["null", record_schema("I", ("a", "int"), ("b", "int", 7))], None),
)
REGISTRY = SchemaRegistry(
    [
        SchemaVersion("t.x", "1", json.dumps(OLD_SCHEMA)),
        SchemaVersion("t.x", "2", json.dumps(NEW)),
    ]
)


def folder(layer, days_ago=0, topic="t"):
    return DayFolder(topic, layer, TODAY - timedelta(days_ago)).path + "/00" * (
        layer == "hourly"
    )


def rows(spark, name, *ids):
    records = [(name, {"id": record_id, "text": "kept"}) for record_id in ids]
    return create_local_df(
        spark, records, "folder string, record struct<id: bigint, text: string>"
    )


def add(store, name, *ids):
    write_folders(store, rows(store.spark, name, *ids))


def ids(store, name):
    records = [
        row.record for row in store.read("id bigint, text string", [name]).collect()
    ]
    assert all(record.text == "kept" for record in records)
    return sorted((record.id for record in records), key=str)


def actions(report_df):
    return [
        (row.topic, row.action, row.records_in, row.records_out, row.repeated_keys)
        for row in report_df.collect()
    ]


@pytest.mark.parametrize(
    "file_format", [PARQUET, avro_format(), JSON_LINES], ids=lambda fmt: fmt.ending
)
def test_day_is_compacted_once_and_recompacted_for_late_file(
    spark, tmp_path, file_format
):
    store = create_test_store(spark, tmp_path, file_format)
    add(store, folder("hourly"), 1, 1, 2)
    hourly_files = list_store_files(store)
    job = CompactionJob(store, store, DEDUP_BY_ID_SETTINGS)
    assert actions(job.run(TODAY)) == [("t", "create", 3, 2, 1)]
    assert actions(job.run(TODAY)) == []
    add(store, folder("hourly"), 3)
    assert actions(job.run(TODAY)) == [("t", "redo", 6, 3, 2)]
    assert ids(store, folder("daily")) == [1, 2, 3]
    assert hourly_files.items() <= list_store_files(store).items()
    assert [path.name for path in local_path(store).iterdir()] == ["t"]


def test_counts_are_collected_during_write_even_for_empty_input(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    add(store, folder("hourly"), 1, 1, 1, 2, None, None)
    add(store, folder("hourly", 1), 1, 2, 2, 3, 3)
    write_table(
        rows(spark, "").select("record.id"), store.path(folder("hourly", topic="u"))
    )
    with patch.object(CompactionJob, "_inspect", side_effect=AssertionError):
        report_df = CompactionJob(store, store, DEDUP_BY_ID_SETTINGS).run(TODAY)
    assert actions(report_df) == [
        ("t", "create", 5, 3, 2),
        ("t", "create", 6, 4, 1),
        ("u", "create", 0, 0, 0),
    ]


def test_compacts_only_selected_topics_in_date_range_to_separate_destination(
    spark, tmp_path
):
    source = create_test_store(spark, tmp_path)
    destination = create_test_store(spark, tmp_path)
    for days_ago, topic in [
        (0, "t"),
        (1, "t"),
        (2, "t"),
        (3, "t"),
        (1, "t_test"),
        (1, "other"),
        (1, "_t"),
    ]:
        add(source, folder("hourly", days_ago, topic), 1, 1)
    settings = CompactionSettings(days=2, days_ago=1, allow=["_?t.*"], deny=[".*_test"])
    CompactionJob(source, destination, settings).run(TODAY)
    assert [day_folder.path for day_folder in destination.day_folders("daily")] == [
        folder("daily", 2),
        folder("daily", 1),
    ]
    assert ids(destination, folder("daily", 1)) == [1, 1]
    assert source.day_folders("daily") == []


def test_file_count_is_size_based_and_capped_unless_topic_overrides_it(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    for topic in ("t", "fixed"):
        add(store, folder("hourly", topic=topic), *range(300))
    settings = CompactionSettings(file_bytes=1, max_files=3)
    catalog = Catalog([Topic("fixed", file_count=5)])
    CompactionJob(store, store, settings, catalog).run(TODAY)
    assert [
        store.listing([folder("daily", topic=topic)]).count()
        for topic in ("t", "fixed")
    ] == [3, 5]


@pytest.mark.parametrize(("cores", "full_files"), [(2, 0), (8, 0), (2, 29)])
def test_table_file_count_depends_only_on_input_size(
    spark, tmp_path, cores, full_files
):
    store = create_test_store(spark, tmp_path)
    input_bytes = int((full_files + 0.5) * FileSizing.file_bytes)
    with patch.object(type(spark.sparkContext), "defaultParallelism", cores):
        compact_table(
            rows(spark, "all", *range(2000)), store, RecordKey(("id",)), input_bytes
        )
    assert len(list_store_files(store)) == full_files + 1


@pytest.mark.parametrize(
    "settings",
    [CompactionSettings(), DEDUP_BY_ID_SETTINGS],
    ids=["no key", "records without the key"],
)
def test_recompaction_does_not_duplicate_records(spark, tmp_path, settings):
    store = create_test_store(spark, tmp_path)
    for batch in ([1, 2, None], [3], [4, None]):
        add(store, folder("hourly"), *batch)
        CompactionJob(store, store, settings).run(TODAY)
    assert ids(store, folder("daily")) == [1, 2, 3, 4, None, None]


@pytest.mark.parametrize(
    "settings", [CompactionSettings(), DEDUP_BY_ID_SETTINGS], ids=["no key", "key"]
)
def test_reingested_message_replaces_its_compacted_record(spark, tmp_path, settings):
    store = create_test_store(spark, tmp_path)
    schema = f"folder string, record struct<id: bigint, text: string, {ORIGIN}>"
    for ids_by_offset in ({None: 9, 0: 10, 1: 11, 2: None}, {1: 21, 2: None, 3: 23}):
        records = [
            (
                folder("hourly"),
                {
                    "id": record_id,
                    "text": "kept",
                    "_origin": {"topic": "t", "msg_offset": offset},
                },
            )
            for offset, record_id in ids_by_offset.items()
        ]
        with changing(store, replace=[folder("hourly")]) as staging:
            staging.write(create_local_df(spark, records, schema))
        CompactionJob(store, store, settings).run(TODAY)
    assert ids(store, folder("daily")) == [10, 21, 23, 9, None]


def test_merges_only_newer_files_into_externally_written_daily_folder(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    for layer, record_id in [("hourly", 1), ("daily", 1), ("hourly", 2)]:
        add(store, folder(layer), record_id)
    CompactionJob(store, store).run(TODAY)
    assert ids(store, folder("daily")) == [1, 2]


def test_late_published_file_blocks_expiration_until_compacted(spark, tmp_path):
    source, destination = (
        create_test_store(spark, tmp_path, layers=Layers("in", "out")) for _ in range(2)
    )
    job = CompactionJob(source, destination, CompactionSettings(days=0))
    slow_writer = Staging.begin(source)
    slow_writer.write(rows(spark, folder("in", 20), 1))
    slow_writer.seal()
    add(source, folder("in", 20), 2)
    plan = job.plan(TODAY)
    slow_writer.publish()
    job.stage(plan).publish()
    assert ids(destination, folder("out", 20)) == [2]

    assert (
        expire_hourly(source, NOW, HourlyRetention(), daily_store=destination)
        .first()
        .action
        == "blocked"
    )
    assert actions(job.run(TODAY)) == [("t", "redo", 2, 2, 0)]
    assert (
        expire_hourly(source, NOW, HourlyRetention(), daily_store=destination)
        .first()
        .deleted
    )
    assert (list_store_files(source), ids(destination, folder("out", 20))) == (
        {},
        [1, 2],
    )


def test_dedup_key_requires_all_fields_to_exist(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    for topic in ("a_own", "misspelt", "none", "partial"):
        add(store, folder("hourly", topic=topic), 1, 1, 2)
    settings = CompactionSettings(
        ["header.guid", "text"], keys={"a.own": ["id"], "misspelt": ["di"], "none": []}
    )
    report_rows = CompactionJob(store, store, settings).run(TODAY).collect()
    outcomes = [
        (row.outcome, row.error is None, ids(store, folder("daily", topic=row.topic)))
        for row in report_rows
    ]
    bad_key_outcome = ("bad_key", False, [])
    assert outcomes == [
        ("compacted", True, [1, 2]),
        bad_key_outcome,
        ("compacted", True, [1, 1, 2]),
        bad_key_outcome,
    ]


def test_unknown_schema_or_unconvertible_record_fails_only_affected_days(
    spark, tmp_path
):
    store = create_test_store(spark, tmp_path)
    days = [(1, "t_x", "2"), (0, "t_x", "1"), (0, "u", "1")]
    records = [
        (folder("hourly", *day), {"id": 1, "_schema_id": schema_id})
        for *day, schema_id in days
    ]
    write_folders(
        store,
        create_local_df(
            spark, records, "folder string, record struct<id: int, _schema_id: string>"
        ),
    )
    settings = CompactionSettings(schema_ids={"t.x": "1", "u": "404"})
    report_df = CompactionJob(store, store, settings, Catalog(registry=REGISTRY)).run(
        TODAY
    )
    assert [row.outcome for row in report_df.collect()] == [
        "unconvertible",
        "compacted",
        "unknown_schema",
    ]
    assert [day_folder.path for day_folder in store.day_folders("daily")] == [
        folder("daily", 0, "t_x")
    ]


def test_reports_day_with_unreadable_file_and_compacts_other_days(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    add(store, folder("daily", 1), 9)
    for days_ago in range(3):
        add(store, folder("hourly", days_ago), days_ago)
    (local_path(store) / folder("hourly", 1) / "bad.parquet").write_text(
        "damage that is made up for the test"
    )
    report_rows = (
        CompactionJob(store, store, DEDUP_BY_ID_SETTINGS)
        .run(TODAY)
        .sort("day")
        .collect()
    )
    assert [row.error is not None for row in report_rows] == [False, True, False]
    assert [ids(store, folder("daily", days_ago)) for days_ago in range(3)] == [
        [0],
        [9],
        [2],
    ]


@pytest.mark.parametrize("renames", [0, 2, 3])
def test_crash_recovery_does_not_lose_or_duplicate_records(spark, tmp_path, renames):
    store = create_test_store(spark, tmp_path)
    for layer in ("daily", "hourly"):
        write_folders(
            store,
            rows(spark, folder(layer), 1, None).union(
                rows(spark, folder(layer, 1), 1, None)
            ),
        )
    with pytest.raises(SimulatedCrash), crash_at_rename(store, renames):
        CompactionJob(store, store, DEDUP_BY_ID_SETTINGS).run(TODAY)
    CompactionJob(store, store, DEDUP_BY_ID_SETTINGS).run(TODAY)
    assert (
        ids(store, folder("daily")) == ids(store, folder("daily", 1)) == [1, None, None]
    )
    assert [path.name for path in local_path(store).iterdir()] == ["t"]


def test_day_is_compacted_with_schema_of_its_latest_file(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    records = {
        "1": {"id": 1, "gone": "x", "inner": {"a": 1}},
        "2": {"id": 2**40, "added": None, "inner": None},
    }
    for days_ago, schema_id in [(0, "1"), (0, "2"), (1, "2"), (1, "1")]:
        record_type = (
            REGISTRY.by_id("t.x", schema_id)
            .schema.spark_type.add("_schema_id", "string")
            .simpleString()
        )
        row = (
            folder("hourly", days_ago, "t_x"),
            records[schema_id] | {"_schema_id": schema_id},
        )
        write_folders(
            store, create_local_df(spark, [row], f"folder string, record {record_type}")
        )
    # Newer records can only be converted to the old schema if it makes their missing field optional.
    relaxed_schema = record_schema(
        "R",
        ("id", "int"),
        ("gone", ["null", "string"], None),
        OLD_SCHEMA["fields"][2].values(),
    )
    registry = SchemaRegistry(
        [SchemaVersion("t.x", "1", json.dumps(relaxed_schema)), REGISTRY.latest("t.x")]
    )
    CompactionJob(store, store, DEDUP_BY_ID_SETTINGS, Catalog(registry=registry)).run(
        TODAY
    )

    def read_daily_records(days_ago):
        daily_df = spark.read.parquet(store.path(folder("daily", days_ago, "t_x")))
        return [
            row.asDict(True) for row in daily_df.drop("_origin").sort("id").collect()
        ]

    assert read_daily_records(0) == [
        {"id": 1, "added": "default", "inner": {"a": 1, "b": 7}, "_schema_id": "2"},
        {"id": 2**40, "added": None, "inner": None, "_schema_id": "2"},
    ]
    assert read_daily_records(1) == [
        {"id": 1, "gone": "x", "inner": {"a": 1}, "_schema_id": "1"},
        {"id": 2**40, "gone": None, "inner": None, "_schema_id": "1"},
    ]


def test_compaction_schema_can_be_pinned_per_topic(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    row = (folder("hourly", topic="t_x"), {"id": 1, "_schema_id": "1"})
    write_folders(
        store,
        create_local_df(
            spark, [row], "folder string, record struct<id: int, _schema_id: string>"
        ),
    )
    CompactionJob(
        store,
        store,
        CompactionSettings(schema_ids={"t.x": "2"}),
        Catalog(registry=REGISTRY),
    ).run(TODAY)
    compacted_row = spark.read.parquet(store.path(folder("daily", topic="t_x"))).first()
    assert (compacted_row.added, compacted_row._schema_id) == ("default", "2")


def test_deduplicate_keeps_preferred_record_and_handles_null_ordering_field(spark):
    duplicates = [
        ("f", {"id": key, "at": at})
        for key, at in [(1, 5), (1, None), (1, 9), (1, 7), (2, None), (2, None)]
    ]
    df = create_local_df(
        spark, duplicates, "folder string, record struct<id: int, at: int>"
    )
    deduplicated_rows = (
        deduplicate(df, RecordKey(("id",), prefer="at")).sort("record.id").collect()
    )
    assert [(*row.record, row.copies) for row in deduplicated_rows] == [
        (1, 9, 4),
        (2, None, 2),
    ]


def test_merging_late_records_is_idempotent(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    add(store, folder("daily", 1), 1)
    unaffected_files = list_store_files(store)
    add(store, folder("daily"), 1, 2)
    for _ in range(2):
        assert merge_into_daily_folders(
            store, rows(spark, folder("daily"), 2, 3, 3), RecordKey(("id",))
        ) == [folder("daily")]
        assert ids(store, folder("daily")) == [1, 2, 3]
    assert unaffected_files.items() <= list_store_files(store).items()


def test_export_matches_target_schema_and_quarantines_rejected_records(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    record = {"id": 1, "gone": "x", "added": "y"}
    source_rows = [
        (topic, schema_id, "file", record)
        for topic, schema_id in [("t.x", "1"), ("t.x", "2"), ("t.x", "3"), ("u", "1")]
    ]
    schema = "topic string, schema_id string, file_path string, record struct<id: bigint, gone: string, added: string>"
    export_in_schema(
        create_local_df(spark, source_rows, schema), REGISTRY, store, {"t.x": "1"}
    )
    assert [
        row.asDict() for row in spark.read.parquet(store.path("t.x")).collect()
    ] == [{"id": 1, "gone": "x", "inner": None}]
    assert sorted(
        map(
            tuple,
            store.quarantine(
                "topic string, schema_id string, problem string"
            ).collect(),
        )
    ) == [
        ("t.x", "2", "record.gone is missing and has no default"),
        ("t.x", "3", "the schema of the record is not registered"),
        ("u", "1", "the target schema is not registered"),
    ]
