"""Tests for schema resolution of stored records: column expressions and their use in compaction and export."""

import json

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from logwharf.formats.avro_reader import decode_batch
from logwharf.formats.avro_schema import parse_schema, merge_struct_types
from logwharf.jobs.compact import CompactionJob, CompactionSettings
from logwharf.jobs.export import export_in_schema
from logwharf.jobs.landing import Landing
from logwharf.operators.conversion import SchemaConversion
from logwharf.sources.avro_files import avro_format, read_container_headers
from logwharf.sources.catalog import Catalog, Topic
from logwharf.sources.file_formats import PARQUET
from logwharf.sources.registry import SchemaRegistry, SchemaVersion
from logwharf.sources.staging import changing
from tests.support import plain_avro
from tests.support.folders import list_store_files, create_test_store
from tests.support.model import TODAY
from tests.support.odd_tables import make_log, record_schema

ADDRESS = record_schema("Address", ("city", "string"), ("zip", "string"))
LOCKER = record_schema("Locker", ("city", "string"), ("slot", "long"))
HOME = {"city": "Ulm", "zip": "89073"}
BOX = {"city": "Bonn", "slot": 7}


def enum(*symbols, **default):
    return {"type": "enum", "name": "State", "symbols": list(symbols)} | default


def array(items):
    return {"type": "array", "items": items}


def with_field_aliases(schema, **old_names):
    fields = [
        f | {"aliases": [old_names[f["name"]]]} if f["name"] in old_names else f
        for f in schema["fields"]
    ]
    return schema | {"fields": fields}


HOP = record_schema("Hop", ("hub", "string"), ("state", enum("NEW", "LOST")))
STOP = record_schema(
    "Stop", ("site", "string"), ("state", enum("NEW")), ("minutes", "long", -1)
)
STOP = with_field_aliases(STOP, site="hub") | {"aliases": ["Hop"]}
SAMPLES = [
    ("int", [0, -(2**31)]),
    ("long", [2**62 + 1]),
    ("float", [0.1]),
    ("double", [0.1]),
    ("string", ["", "é"]),
    ("bytes", [b"ok", b"\xff"]),
    (["long", "null"], [None, 5]),
    (["long", "string"], [1, "1"]),
    (["null", "string", "double"], [None, "x", 1.5]),
    (enum("NEW", "LOST"), ["NEW", "LOST"]),
    (enum("NEW"), ["NEW"]),
    (enum("OTHER", "NEW", default="OTHER"), ["OTHER"]),
    (ADDRESS, [HOME]),
    ([ADDRESS, LOCKER], [HOME, BOX]),
    (["null", "string", LOCKER, ADDRESS], [None, "dock", HOME, BOX]),
    (
        array(HOP),
        [
            [],
            [{"hub": "a", "state": "NEW"}],
            [{"hub": "a", "state": "NEW"}, {"hub": "b", "state": "LOST"}],
        ],
    ),
    (["null", array(STOP)], [None, [{"site": "a", "state": "NEW", "minutes": 3}]]),
    (array(array("int")), [[[1, 2], []]]),
    (array(array(["null", "double"])), [[[None], [1.5]], [[2.5]]]),
    (
        {"type": "map", "values": ["int", "string", "null"]},
        [{}, {"a": 1, "b": "x"}, {"a": None}],
    ),
    ({"type": "map", "values": ["string", "long"]}, [{"a": 2**40}, {"b": ""}]),
]


@pytest.mark.parametrize(("written", "values"), SAMPLES, ids=range(len(SAMPLES)))
def test_schema_conversion_matches_avro_decoder_for_every_reader_type(
    spark, written, values
):
    schema = record_schema("R", ("value", written))
    writer = parse_schema(json.dumps(schema))
    bodies = pa.array([plain_avro.encode({"value": value}, schema) for value in values])
    stored_schema = StructType().add("record", writer.spark_type)
    stored_df = spark.createDataFrame(
        pa.table({"record": decode_batch(bodies, writer, writer)[0]}), stored_schema
    )

    readers = [
        parse_schema(json.dumps(record_schema("R", ("value", reader_type))))
        for reader_type, _ in SAMPLES
    ]
    conversions = [
        SchemaConversion({0: writer}, reader, writer.spark_type) for reader in readers
    ]
    columns = [
        f"IF({conv.problem} IS NULL, {conv.record}, NULL) AS c{i}"
        for i, conv in enumerate(conversions)
    ]
    result_df = stored_df.selectExpr("*", "0 AS schema_number").selectExpr(*columns)
    for reader, actual, (_, actual_type) in zip(
        readers, result_df.toArrow().columns, result_df.dtypes
    ):
        records, errors = (
            column.to_pylist() for column in decode_batch(bodies, writer, reader)
        )
        assert actual.to_pylist() == [
            None if error else record for record, error in zip(records, errors)
        ]
        assert actual_type == reader.spark_type.simpleString()


class StoreFixture:
    """A single-topic test store with the given schemas registered under IDs starting at 1."""

    def __init__(self, spark, folder, *schemas, file_format=PARQUET):
        self.schemas = dict(enumerate(schemas, start=1))
        self.store = create_test_store(spark, folder, file_format)
        versions = (
            SchemaVersion("t", str(version), json.dumps(schema))
            for version, schema in self.schemas.items()
        )
        self.catalog = Catalog([Topic("t", "avro")], SchemaRegistry(versions))

    def land(self, *events):
        payloads = [
            version.to_bytes(5) + plain_avro.encode(record, self.schemas[version])
            for version, record in events
        ]
        with changing(self.store) as staging:
            Landing.standard(self.catalog, keep_versions=True).stage(
                make_log(self.store.spark, t=payloads), staging, "r"
            )

    def job(self, record_type=None, **settings):
        settings = CompactionSettings(latest_schema=True, **settings)
        return CompactionJob(
            self.store, self.store, settings, self.catalog, record_type
        )

    def daily(self, *columns, schema_id=None):
        record_type = self.catalog.registry.find("t", schema_id).schema.spark_type
        records_df = self.store.read(
            record_type.add("_copies", "long"), ["t/daily"]
        ).select("record.*")
        return sorted(map(tuple, records_df.selectExpr(*columns).collect()), key=str)


OLD_SCHEMA = record_schema(
    "R",
    *[
        ("user", "string"),
        ("seq", "int"),
        ("to", [ADDRESS, LOCKER]),
        ("size", ["long", "string"]),
    ],
    ("hops", array(HOP)),
)
NEW_SCHEMA = record_schema(
    "R",
    *[
        ("user", "string"),
        ("event_no", "long"),
        ("to", [LOCKER, ADDRESS]),
        ("size", ["string", "long"]),
    ],
    ("stops", array(STOP)),
)
NEW_SCHEMA = with_field_aliases(NEW_SCHEMA, event_no="seq", stops="hops")


def event(version, event_no, to=HOME, size=5, state="NEW"):
    old_fields = {"seq": event_no, "hops": [{"hub": "a", "state": state}]}
    new_fields = {
        "event_no": event_no,
        "stops": [{"site": "a", "state": state, "minutes": 9}],
    }
    return version, {"user": "u", "to": to, "size": size} | old_fields | new_fields


@pytest.mark.parametrize(
    "file_format", [PARQUET, avro_format()], ids=lambda file_format: file_format.ending
)
def test_compaction_preserves_data_across_field_renames_and_reordered_unions(
    spark, tmp_path, file_format
):
    env = StoreFixture(spark, tmp_path, OLD_SCHEMA, NEW_SCHEMA, file_format=file_format)
    env.land(
        event(1, 1),
        event(1, 2, BOX, "big"),
        event(1, 3),
        event(2, 3),
        event(2, 4, BOX, "small"),
    )
    hourly_files = list_store_files(env.store)
    [result] = (
        env.job(key=["user", "event_no"], prefer="_origin.msg_offset")
        .run(TODAY)
        .collect()
    )
    assert (
        result.outcome,
        result.records_in,
        result.records_out,
        result.schema_id,
    ) == ("compacted", 5, 4, "2")
    assert env.daily(
        "event_no",
        "to.member1.zip",
        "to.member0.slot",
        "size.*",
        "stops.site",
        "stops.minutes",
    ) == [
        (1, "89073", None, None, 5, ["a"], [-1]),
        (2, None, 7, "big", None, ["a"], [-1]),
        (3, "89073", None, None, 5, ["a"], [9]),
        (4, None, 7, "small", None, ["a"], [9]),
    ]
    assert hourly_files.items() <= list_store_files(env.store).items()
    headers = (
        read_container_headers(env.store).filter("folder LIKE 't/hourly/%'").collect()
    )
    assert sorted('"event_no"' in row.schema_text for row in headers) == [
        False,
        True,
    ] * (file_format is not PARQUET)


def test_union_branches_sharing_columns_are_resolved_by_schema_version(spark, tmp_path):
    old_schema, new_schema = (
        record_schema("R", ("to", branches))
        for branches in ([ADDRESS, LOCKER], [LOCKER, ADDRESS])
    )
    env = StoreFixture(spark, tmp_path, old_schema, new_schema)
    env.land(*((version, {"to": to}) for version in (1, 2) for to in (HOME, BOX)))
    env.job().run(TODAY)
    expected = [("89073", None)] * 2 + [(None, 7)] * 2
    assert env.daily("to.member1.zip", "to.member0.slot") == expected

    merged_schema = merge_struct_types(
        [
            *env.catalog.registry.record_types(["t"]),
            StructType.fromDDL("_schema_id string"),
        ]
    )
    columns = (
        "'t' AS topic",
        "record._schema_id AS schema_id",
        "file_name AS file_path",
        "record",
    )
    export_store = create_test_store(spark, tmp_path)
    export_in_schema(
        env.store.read(merged_schema, ["t/hourly"]).selectExpr(*columns),
        env.catalog.registry,
        export_store,
    )
    rows = (
        spark.read.parquet(export_store.path("t"))
        .select("to.member1.zip", "to.member0.slot")
        .collect()
    )
    assert sorted(map(tuple, rows), key=str) == expected


def test_compaction_to_older_schema_reverses_renames_without_narrowing_types(
    spark, tmp_path
):
    env = StoreFixture(spark, tmp_path, OLD_SCHEMA, NEW_SCHEMA)
    job = env.job(key=["user", "seq"], schema_ids={"t": "1"})
    for batch in ([event(1, 1), event(2, 1), event(2, 2**40)], [event(1, 2)]):
        env.land(*batch)
        assert job.run(TODAY).first().error is None
    rows = (
        spark.read.option("recursiveFileLookup", True)
        .parquet(env.store.path("t/daily"))
        .sort("seq")
        .collect()
    )
    assert [(row.seq, row.hops[0].hub) for row in rows] == [
        (1, "a"),
        (2, "a"),
        (2**40, "a"),
    ]


def test_defaults_fill_values_without_creating_duplicate_keys(spark, tmp_path):
    old_schema = record_schema("R", ("state", enum("NEW", "LOST", "LATE")))
    new_schema = record_schema(
        "R", ("state", enum("NEW", "OTHER", default="OTHER")), ("id", "long", 0)
    )
    for key in ("id", "state"):
        env = StoreFixture(spark, tmp_path, old_schema, new_schema)
        env.land((1, {"state": "LOST"}), (1, {"state": "LATE"}))
        env.job(key=[key]).run(TODAY)
        assert env.daily("state", "id") == [("OTHER", 0)] * 2


def test_unresolvable_record_fails_daily_compaction_or_is_quarantined_once(
    spark, tmp_path
):
    env = StoreFixture(spark, tmp_path, OLD_SCHEMA, NEW_SCHEMA)
    env.land(event(1, 1), event(1, 1), event(1, 2, state="LOST"))
    assert env.job(key=["event_no"]).run(TODAY).first().outcome == "unconvertible"

    job = env.job(key=["event_no"], set_aside=True, count_copies=True)
    assert job.run(TODAY).select(
        "records_in", "records_out", "set_aside"
    ).collect() == [(3, 1, 1)]
    env.land(event(2, 1), event(2, 3))
    assert job.run(TODAY).select("action", "records_out", "set_aside").collect() == [
        ("redo", 2, 1)
    ]
    assert env.daily("event_no", "_copies") == [(1, 3), (3, 1)]
    [entry] = job.unresolved().collect()
    assert (entry.folder, entry.problem) == (
        "t/daily/2024/11/05",
        "record.stops[].state has no symbol LOST",
    )
    assert json.loads(entry.original)["hops"] == [{"hub": "a", "state": "LOST"}]


@pytest.mark.parametrize(
    ("unregistered", "outcome"),
    [(record_schema("R", ("seq", "int")), "unconvertible"), (OLD_SCHEMA, "failed")],
)
def test_record_with_unregistered_schema_is_not_quarantined(
    spark, tmp_path, unregistered, outcome
):
    env = StoreFixture(spark, tmp_path, unregistered, NEW_SCHEMA)
    env.land(event(1, 1))
    env.catalog.registry = SchemaRegistry([env.catalog.registry.latest("t")])
    [result] = env.job(set_aside=True).run(TODAY).collect()
    assert (result.outcome, result.set_aside, env.store.day_folders("daily")) == (
        outcome,
        0,
        [],
    )


def test_fallback_to_declared_type_warns_and_resolves_renamed_key(spark, tmp_path):
    old_schema = record_schema("R", ("user", "string"), ("seq", "int"))
    new_schema = with_field_aliases(
        record_schema("R", ("user", "string"), ("event_no", "long"), ("size", "long")),
        event_no="seq",
    )
    env = StoreFixture(spark, tmp_path, old_schema, new_schema)
    env.land(event(1, 1), event(1, 2), event(2, 2), event(2, 3))
    [result] = (
        env.job(StructType.fromDDL("user string"), key=["user", "event_no"])
        .run(TODAY)
        .collect()
    )
    assert (result.outcome, result.records_out, result.schema_id) == (
        "compacted",
        3,
        None,
    )
    assert "record.size is missing" in result.warning
