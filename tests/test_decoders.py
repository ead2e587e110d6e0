import json

import pytest

from logwharf.formats.ad_tsv import AD_LAYOUT, AdLogDecoder
from logwharf.formats.avro_json import AvroJsonDecoder
from logwharf.formats.decoder import (
    ENVELOPE_COLUMNS,
    Decoder,
    decode_messages,
    record_column,
)
from logwharf.formats.dispatch import avro_decoders, decode_envelopes, version_decoders
from logwharf.formats.framed_avro import FramedAvroDecoder, with_framed_payload
from logwharf.formats.json_text import JsonDecoder
from logwharf.frames import create_local_df, with_columns
from logwharf.sources.catalog import Catalog, Topic
from logwharf.sources.registry import SchemaRegistry, SchemaVersion
from logwharf.sources.tables import Tables
from tests.support.odd_tables import (
    ACTIVITY_1,
    ACTIVITY_3,
    KIND,
    make_activity,
    make_ad_line,
    make_log,
    record_schema,
)
from tests.support.python_steps import count_python_operators


@pytest.mark.parametrize(
    ("time_format", "stated", "event_ms"),
    [
        ("unix_milliseconds", 1406947271534, 1406947271534),
        ("unix_seconds", 140694727, 140694727000),
        (None, "[23/Feb/2013:14:00:00 -0800]", 1361656800000),
    ],
)
def test_json_decoder_parses_each_timestamp_format(
    spark, time_format, stated, event_ms
):
    text = json.dumps({"timestamp": stated, "data": "value"})
    row = JsonDecoder(Catalog([Topic("t", "json", time_format=time_format)]))(
        make_log(spark, t=[text])
    ).first()
    assert (row.event_ms, row.time_origin, row.record.record_text) == (
        event_ms,
        "field",
        text,
    )


def test_timestamp_object_with_duplicate_keys_does_not_make_message_malformed(spark):
    invalid_timestamp = '"timestamp":{"a":1,"a":2}'
    log_df = make_log(
        spark,
        t=[
            f"{{{invalid_timestamp}}}",
            f'{{{invalid_timestamp},"timestamp":7}}',
            f"{{{invalid_timestamp}",
        ],
    )
    rows = JsonDecoder(Catalog([Topic("t", "json", time_format="unix")]))(
        log_df
    ).collect()
    assert [row.reason or row.time_origin for row in rows] == [
        "append",
        "field",
        "malformed",
    ]


def test_ad_decoder_supports_custom_field_order(spark):
    line = "\t".join(
        ["first", *reversed(make_ad_line("Video", "-130", 77).split("\t"))]
    )
    row = AdLogDecoder(["t"], ["region", *reversed(AD_LAYOUT)])(
        make_log(spark, t=[line])
    ).first()
    assert (row.region, row.event, row.user_id, row.event_ms) == (
        "first",
        "Video",
        -130,
        77,
    )


def test_avro_json_decoder_validates_field_types(spark):
    schema = record_schema(
        "R",
        ("small", "int"),
        ("real", "double"),
        ("flag", "boolean"),
        ("kind", KIND),
        ("token", {"type": "fixed", "name": "Token", "size": 2}),
        (
            "either",
            [
                "long",
                record_schema(
                    "Inner", ("items", {"type": "array", "items": ["null", "string"]})
                ),
            ],
        ),
    )
    valid_record = {
        "small": 1,
        "real": 2,
        "flag": False,
        "kind": "POST",
        "token": "aÿ",
        "either": {"long": 3},
    }
    nested_record = valid_record | {
        "either": {"made.up.Inner": {"items": [None, {"string": "s"}]}}
    }
    invalid_fields = [
        {"small": 2**31},
        {"real": "2"},
        {"flag": 0},
        {"kind": "post"},
        {"token": "abc"},
        {"token": "aĀ"},
    ]
    invalid_fields += [
        {"either": union_value}
        for union_value in (
            None,
            3,
            {"Inner": {"items": []}},
            {"made.up.Inner": {"items": ["s"]}},
        )
    ]
    invalid_fields += [
        {"either": {"made.up.Inner": inner}} for inner in ({}, [], None, {"items": {}})
    ]
    log_df = make_log(
        spark,
        t=[
            json.dumps(value)
            for value in (
                valid_record,
                nested_record,
                *(valid_record | field for field in invalid_fields),
            )
        ],
    )
    rows = (
        AvroJsonDecoder(["t"], json.dumps(schema))(log_df)
        .select("reason", "record")
        .collect()
    )
    assert [row.reason for row in rows] == [
        None,
        None,
        *["malformed"] * len(invalid_fields),
    ]
    assert rows[0].record.asDict(True) == valid_record | {
        "token": b"a\xff",
        "either": {"member0": 3, "member1": None},
    }
    assert rows[1].record.either.asDict(True) == {
        "member0": None,
        "member1": {"items": [None, "s"]},
    }


def test_encoded_record_decodes_with_latest_schema(spark):
    registry = SchemaRegistry(
        SchemaVersion("t", schema_id, json.dumps(schema))
        for schema_id, schema in [("-1", ACTIVITY_1), ("2", ACTIVITY_3)]
    )
    record_type = registry.by_id("t", "-1").schema.spark_type.simpleString()
    records_df = create_local_df(
        spark,
        [("t", "-1", make_activity())],
        f"topic string, schema_id string, record {record_type}",
    )
    [decoder] = avro_decoders(Catalog([Topic("t", "avro")], registry))
    row = decoder(
        make_log(spark, t=[with_framed_payload(records_df, registry).first().payload])
    ).first()
    assert row.record.asDict(True) == make_activity(entity=None, tags=[], locale="und")


def test_invalid_schema_fails_only_affected_messages_and_topics(spark):
    valid_schema = json.dumps(record_schema("R", ("id", "long")))
    versions = [("t", "1", "{"), ("t", "2", valid_schema), ("broken", "1", "{")]
    catalog = Catalog(
        [Topic("t", "avro"), Topic("broken", "avro")],
        SchemaRegistry(SchemaVersion(*v) for v in versions),
    )
    log_df = make_log(
        spark, t=[b"\0\0\0\0\1\0", b"\0\0\0\0\2\0"], broken=[b"\0\0\0\0\1\0"]
    )
    assert [
        (row.topic, row.reason) for row in decode_envelopes(log_df, catalog).collect()
    ] == [("t", "malformed"), ("t", None)]


class LengthDecoder(Decoder):
    def parse(self, messages_df):
        return with_columns(
            messages_df,
            record="struct(length(body) AS bytes)",
            problem="IF(body = X'78', 'an x', NULL)",
        )


def test_multiple_custom_decoders_each_receive_only_their_topics(spark):
    topics = [f"t{index}" for index in range(11)]
    log_df = make_log(
        spark, **{topic: ["x" * index] for index, topic in enumerate(topics)}
    )
    rows = {
        row.topic: row
        for row in decode_messages(
            log_df, [LengthDecoder([topic]) for topic in topics]
        ).collect()
    }
    assert [rows[topic].reason for topic in topics] == [
        "empty",
        "malformed",
        *[None] * 9,
    ]
    assert (rows["t1"].evidence.detail, rows["t1"].evidence.payload) == ("an x", b"x")
    assert (
        rows["t10"].record_10.bytes,
        rows["t10"].record_2,
        rows["t10"].record_9,
    ) == (10, None, None)


@pytest.mark.parametrize("decoders_of", [avro_decoders, version_decoders])
def test_combined_avro_decoders_share_one_python_operator_and_match_standalone_results(
    spark, odd_folder, decoders_of
):
    tables = Tables(spark, odd_folder)
    decoders = decoders_of(tables.catalog)
    combined_df = decode_messages(tables.log, decoders)
    assert len(decoders) > 1 and count_python_operators(combined_df) == 1

    null_records = dict.fromkeys(map(record_column, range(len(decoders))))
    standalone_rows = [
        dict(zip(ENVELOPE_COLUMNS, row))
        | null_records
        | {record_column(index): row.record}
        for index, decoder in enumerate(decoders)
        for row in decoder(tables.log).select(*ENVELOPE_COLUMNS, "record").collect()
    ]
    assert sorted(str(row.asDict()) for row in combined_df.collect()) == sorted(
        map(str, standalone_rows)
    )


class DoublingDecoder(FramedAvroDecoder):
    def parse(self, messages_df):
        return with_columns(
            super().parse(messages_df), record="struct(2 * record.id AS id)"
        )


def test_avro_decoders_with_custom_parse_or_no_record_type_can_be_combined(spark):
    registry = SchemaRegistry(
        SchemaVersion(topic, "0", json.dumps(record_schema("R", ("id", "long"))))
        for topic in "abc"
    )
    record_type = registry.latest("a").schema.spark_type
    decoders = [
        FramedAvroDecoder(["a"], registry, record_type),
        DoublingDecoder(["b"], registry, record_type),
        FramedAvroDecoder(["c"], registry),
    ]
    combined_df = decode_messages(
        make_log(spark, **dict.fromkeys("abc", [bytes(5) + b"\6"])), decoders
    )
    assert count_python_operators(combined_df) == 2
    rows = (
        combined_df.sort("topic")
        .select("reason", "record_0.id", "record_1.id", "record_2")
        .collect()
    )
    assert rows == [
        (None, 3, None, None),
        (None, None, 6, None),
        (None, None, None, None),
    ]
