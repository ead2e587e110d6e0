import json
import time
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_type

from logwharf.formats.avro_reader import BatchTooLarge, decode_batch
from logwharf.formats.avro_schema import InvalidSchema, parse_schema
from logwharf.formats.avro_writer import encode_batch
from logwharf.formats.framed_avro import FramedAvroDecoder
from logwharf.session import session_setting
from logwharf.sources.registry import SchemaRegistry, SchemaVersion
from tests.support import plain_avro
from tests.support.odd_tables import KIND, make_log, record_schema

POINT = record_schema(
    "Point", ("x", "int"), ("labels", {"type": "array", "items": ["null", "string"]})
)
ALL_TYPES_SCHEMA = record_schema(
    "Everything",
    ("flag", "boolean"),
    ("big", "long"),
    ("single", "float"),
    ("double", ["double", "null"]),
    ("raw", "bytes"),
    ("kind", KIND),
    ("token", {"type": "fixed", "name": "Token", "size": 3}),
    ("points", {"type": "map", "values": ["null", POINT]}),
)
points = st.fixed_dictionaries(
    {"x": st.integers(-(2**31), 2**31 - 1), "labels": st.lists(st.none() | st.text())}
)
records = st.fixed_dictionaries(
    {
        "flag": st.booleans(),
        "big": st.integers(-(2**63), 2**63 - 1),
        "single": st.floats(width=32, allow_nan=False),
        "double": st.none() | st.floats(allow_nan=False),
        "raw": st.binary(),
        "kind": st.sampled_from(KIND["symbols"]),
        "token": st.binary(min_size=3, max_size=3),
        "points": st.dictionaries(st.text(), st.none() | points, max_size=3),
    }
)
deterministic_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def to_avro_type(schema):
    return parse_schema(json.dumps(schema))


def encode_values(values, schema):
    return encode_batch(
        pa.array(values, to_arrow_type(to_avro_type(schema).spark_type)),
        to_avro_type(schema),
    ).to_pylist()


def decoded(bodies, writer, reader):
    values, errors = decode_batch(
        pa.array(bodies, pa.binary()), to_avro_type(writer), to_avro_type(reader)
    )
    return [
        None if error.is_valid else value.as_py(maps_as_pydicts="strict")
        for value, error in zip(values, errors)
    ]


@deterministic_settings
@given(st.lists(records, max_size=5))
def test_batch_encoding_matches_reference_encoder_and_round_trips(values):
    bodies = encode_values(values, ALL_TYPES_SCHEMA)
    assert bodies == [plain_avro.encode(value, ALL_TYPES_SCHEMA) for value in values]
    assert decoded(bodies, ALL_TYPES_SCHEMA, ALL_TYPES_SCHEMA) == values


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            records, st.integers(0, 60), st.binary(max_size=2), st.integers(0, 90)
        ),
        max_size=8,
    )
)
def test_corrupt_body_failures_are_isolated_and_match_reference_decoder(cases):
    bodies, expected = [], []
    for value, position, inserted, removed in cases:
        # Inject synthetic corruption into a valid body.
        body = plain_avro.encode(value, ALL_TYPES_SCHEMA)
        bodies.append(
            body[:position]
            + inserted
            + body[position + removed % 4 + 999 * (removed > 80) :]
        )
        try:
            expected.append(
                plain_avro.decode(bodies[-1], ALL_TYPES_SCHEMA, ALL_TYPES_SCHEMA)
            )
        except ValueError:
            expected.append(None)
    to_json = partial(json.dumps, default=repr, sort_keys=True)
    # Cover both code paths: small batches are scanned sequentially and large ones are vectorized.
    for copies in (1, 70):
        assert to_json(
            decoded(bodies * copies, ALL_TYPES_SCHEMA, ALL_TYPES_SCHEMA)
        ) == to_json(expected * copies)


def test_encoded_bytes_are_readable_by_java_avro(spark):
    value = {
        "flag": True,
        "big": -(2**63),
        "single": 0.5,
        "double": None,
        "raw": b"ab",
        "kind": "POST",
        "token": b"xyz",
    }
    value["points"] = {"é": {"x": -1, "labels": [None, "📦"]}, "a": None}
    avro = spark.sparkContext._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(
        avro.Schema.Parser().parse(json.dumps(ALL_TYPES_SCHEMA))
    )
    record = reader.read(
        None,
        avro.io.DecoderFactory.get().binaryDecoder(
            encode_values([value], ALL_TYPES_SCHEMA)[0], None
        ),
    )
    assert json.loads(record.toString()) == value | {"raw": "ab", "token": list(b"xyz")}


def enum(*symbols, **attributes):
    return {"type": "enum", "name": "Kind", "symbols": list(symbols), **attributes}


@pytest.mark.parametrize(
    ("written_type", "value", "read_type", "result", "always_readable"),
    [
        ("int", -3, "long", -3, True),
        ("long", 3, "double", 3.0, True),
        ("float", 0.1, "double", 0.10000000149011612, True),
        ("string", "é", "bytes", "é".encode(), True),
        ("bytes", b"ok", ["null", "string"], "ok", True),
        (["null", "int"], 1, "long", 1, False),
        (["null", "int"], None, "long", ..., False),
        ("long", 1, "int", ..., False),
        ("int", 1, ["string", "long"], {"member0": None, "member1": 1}, True),
        (
            ["string", "int"],
            "a",
            ["null", "int", "string"],
            {"member0": None, "member1": "a"},
            True,
        ),
        (enum("A", "B"), "B", enum("B", "C", "A"), "B", True),
        (enum("A", "B"), "A", enum("A"), "A", False),
        (enum("A", "B"), "B", enum("A"), ..., False),
        (enum("A", "B"), "B", enum("A", default="A"), "A", True),
        (enum("A"), "A", enum("A", name="Other"), ..., False),
        (enum("A"), "A", enum("A", name="Other", aliases=["Kind"]), "A", True),
        (
            {"type": "array", "items": "null"},
            [None] * 9,
            {"type": "array", "items": ["null", "int"]},
            [None] * 9,
            True,
        ),
        ({"type": "long", "logicalType": "timestamp-millis"}, 5, "long", 5, True),
    ],
)
def test_field_resolution_follows_avro_spec(
    written_type, value, read_type, result, always_readable
):
    writer = record_schema("R", ("f", written_type))
    reader = record_schema("R", ("f", read_type))
    assert decoded([plain_avro.encode({"f": value}, writer)], writer, reader) == [
        None if result is ... else {"f": result}
    ]
    assert to_avro_type(reader).can_read(to_avro_type(writer)) == always_readable


def test_fields_match_by_name_or_alias_and_missing_fields_use_defaults():
    writer = record_schema("R", ("dropped", POINT), ("old", "int"))
    reader = record_schema(
        "R",
        ("point", POINT, {"x": 1, "labels": []}),
        ("raw", "bytes", "ÿ"),
        ("again", "Point", {"x": 2, "labels": []}),
    )
    reader["fields"].append({"name": "new", "aliases": ["old"], "type": "long"})
    body = plain_avro.encode({"dropped": {"x": 5, "labels": ["a"]}, "old": 7}, writer)
    expected = {
        "point": {"x": 1, "labels": []},
        "raw": b"\xff",
        "again": {"x": 2, "labels": []},
        "new": 7,
    }
    assert decoded([body], writer, reader) == [expected]


def test_multi_type_union_round_trips():
    schema = record_schema("R", ("f", ["int", "null", "string"]))
    values = [
        {"f": {"member0": 1, "member1": None}},
        {"f": None},
        {"f": {"member0": None, "member1": "a"}},
    ]
    assert encode_values(values, schema) == [b"\x00\x02", b"\x02", b"\x04\x02a"]
    assert decoded(encode_values(values, schema), schema, schema) == values


def test_empty_items_decode_up_to_configurable_limit():
    schema = record_schema(
        "R", ("f", {"type": "array", "items": "null"}), ("after", "int")
    )
    body = plain_avro.encode(value := {"f": [None] * 5000, "after": 1}, schema)
    assert decoded([body] * 70, schema, schema) == [value] * 70
    assert (
        "maxEmptyAvroItems"
        in decode_batch(
            pa.array([body]), to_avro_type(schema), to_avro_type(schema), 100
        )[1][0].as_py()
    )


def test_batch_exceeding_empty_item_limit_is_decoded_in_chunks(spark):
    schema = record_schema(
        "R", ("f", {"type": "array", "items": "null"}), ("timestamp", "long")
    )
    # Synthetic item counts: each body declares thousands of items in a few bytes.
    bodies = [
        plain_avro.encode_long(3000) + b"\0" + plain_avro.encode_long(timestamp)
        for timestamp in range(1, 1001)
    ]
    with pytest.raises(BatchTooLarge):
        decode_batch(
            pa.array(bodies[:4]), to_avro_type(schema), to_avro_type(schema), 10_000
        )
    decoder = FramedAvroDecoder(
        ["t"], SchemaRegistry([SchemaVersion("t", "0", json.dumps(schema))])
    )
    with session_setting(spark, "spark.logwharf.maxEmptyAvroItems", 10_000):
        valid_df = decoder.good(make_log(spark, t=[bytes(5) + body for body in bodies]))
    assert dict(valid_df.select("msg_offset", "event_ms").collect()) == {
        offset: offset + 1 for offset in range(1000)
    }


def test_single_long_array_does_not_stall_batch_decoding():
    values = [
        {"x": 1, "labels": ["a", None] * length} for length in [1] * 200 + [10_000]
    ]
    bodies = [plain_avro.encode(value, POINT) for value in values]
    start_time = time.process_time()
    assert decoded(bodies, POINT, POINT) == values
    assert time.process_time() - start_time < 0.5


def test_excessive_empty_item_count_fails_fast():
    schema = record_schema("R", ("f", {"type": "array", "items": "null"}))
    assert decoded([plain_avro.encode_long(2**30) + b"\0"], schema, schema) == [None]


@pytest.mark.parametrize(
    "text",
    [
        "my-schema",
        '"long"',
        "{}",
        json.dumps(record_schema("Node", ("next", ["null", "Undefined"]))),
    ],
)
def test_rejects_invalid_schemas(text):
    with pytest.raises(InvalidSchema):
        parse_schema(text)
