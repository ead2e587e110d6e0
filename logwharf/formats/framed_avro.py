"""Framed Avro wire format: a zero magic byte, a big-endian 32-bit schema ID, then one Avro binary record."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from logwharf.formats.avro_reader import (
    MAX_EMPTY_ITEMS,
    BatchTooLarge,
    decode_batch,
    interleave,
    project,
)
from logwharf.formats.avro_schema import AvroType
from logwharf.formats.avro_writer import encode_batch
from logwharf.formats.decoder import Decoder, JointParser, record_column
from logwharf.frames import create_lookup_table, with_columns
from logwharf.functions.sql import case_when, identifier, literal
from logwharf.functions.text import integer
from logwharf.metering import TaskMeter
from logwharf.sources.registry import SchemaRegistry

# Decoding keeps several copies of the message bodies in memory, so limit the bytes processed at a time.
_MAX_CHUNK_BYTES = 2**21
_FRAME_HEADER_BYTES = 5
# Optional record fields that provide the event time and source.
_EVENT_METADATA_FIELDS = (
    "header struct<time: bigint, server: string, service: string>, timestamp bigint"
)

# How to decode a body: (writer schema, reader schema, names of the projections to populate).
_ReadSpec = tuple[AvroType, AvroType, tuple[str, ...]]


def extract_schema_id(payload: str) -> str:
    """Return SQL for a payload's signed schema ID as a decimal string, or null if it has no frame header."""
    is_framed = f"octet_length({payload}) >= {_FRAME_HEADER_BYTES} AND substring({payload}, 1, 1) = X'00'"
    unsigned_id = f"bigint(conv(hex(substring({payload}, 2, 4)), 16, 10))"
    return (
        f"IF({is_framed}, string(shiftright(shiftleft({unsigned_id}, 32), 32)), NULL)"
    )


def decoded(
    body_expr: str,
    spec_index_expr: str,
    read_specs: Sequence[_ReadSpec],
    max_empty_items: int,
    meter: TaskMeter | None = None,
    **projections: StructType,
) -> Column:
    """Decode each Avro body using the entry of ``read_specs`` selected by ``spec_index_expr``.

    Returns a struct of ``problem`` and one field per projection. Projections named in the read spec contain the
    record pruned to their fields, so only data the job uses is sent back to the JVM; the others are null. The struct
    is null where the spec index is null. If given, ``meter`` runs in the same UDF and counts rows by ``topic``.
    """
    result_type = StructType(
        [
            StructField("problem", StringType()),
            *(StructField(*item) for item in projections.items()),
        ]
    )

    def decode(bodies: pa.Array, choices: pa.Array) -> pa.Array:
        arrow_type = to_arrow_type(
            result_type, prefers_large_types=pa.types.is_large_binary(bodies.type)
        )
        spec_indices = np.asarray(choices.fill_null(-1))
        parts = [pa.nulls(choices.null_count, arrow_type)]
        for index in np.unique(spec_indices[spec_indices >= 0]):
            writer, reader, projection_names = read_specs[index]
            records, errors = decode_batch(
                bodies.filter(spec_indices == index), writer, reader, max_empty_items
            )
            arrays = dict.fromkeys(projection_names, records) | {"problem": errors}
            columns = [
                project(arrays.get(field.name, pa.nulls(len(records))), field.type)
                for field in arrow_type
            ]
            parts.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return interleave(parts, spec_indices)

    def decode_in_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            pending_chunks = list(_split_batch(*batch))[::-1]
            while pending_chunks:
                bodies, choices = pending_chunks.pop()
                try:
                    yield decode(bodies, choices)
                except BatchTooLarge:
                    mid = len(bodies) // 2
                    pending_chunks += [
                        (bodies[mid:], choices[mid:]),
                        (bodies[:mid], choices[:mid]),
                    ]

    if meter:
        return meter.alongside(
            "topic",
            decode_in_chunks,
            result_type,
            F.expr(body_expr),
            F.expr(spec_index_expr),
        )
    return F.arrow_udf(decode_in_chunks, result_type)(
        F.expr(body_expr), F.expr(spec_index_expr)
    )


def _split_batch(
    bodies: pa.Array, choices: pa.Array
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield consecutive chunks with at most ``_MAX_CHUNK_BYTES`` of bodies. An oversized body gets its own chunk."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(bodies).fill_null(0), dtype=np.int64)
    )
    start = 0
    while start < len(bodies):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + _MAX_CHUNK_BYTES, "right"))
            - 1,
        )
        yield bodies[start:stop], choices[start:stop]
        start = stop


class FramedAvroDecoder(Decoder):
    """Resolves messages written with any registered schema version to their topic's latest schema.

    ``record`` has the fields of ``record_type``; fields missing from a topic's latest schema are null.
    Without a ``record_type``, messages are validated and their event metadata is extracted, but no record is returned.
    """

    runs_in_python = True

    def __init__(
        self,
        topics: Iterable[str],
        registry: SchemaRegistry,
        record_type: StructType | None = None,
        schema_text: str | None = None,
    ):
        super().__init__(topics, schema_text)
        self.registry = registry
        self.record_type = record_type

    def parse(self, messages: DataFrame) -> DataFrame:
        return _parse(messages, {"record": self}, "'record'")

    @property
    def joint_parser(self) -> JointParser | None:
        """The shared parser, or None if a subclass overrides ``parse`` and therefore needs a separate step."""
        return _parse_jointly if type(self).parse is FramedAvroDecoder.parse else None

    def metered_parser(self, meter: TaskMeter) -> JointParser | None:
        return (
            partial(_parse_jointly, meter=meter)
            if self.joint_parser is _parse_jointly
            else None
        )


def _parse_jointly(
    messages: DataFrame,
    decoders: Mapping[int, FramedAvroDecoder],
    meter: TaskMeter | None = None,
) -> DataFrame:
    target = case_when(
        (f"owner = {index}", literal(record_column(index))) for index in decoders
    )
    return _parse(
        messages,
        {record_column(index): decoder for index, decoder in decoders.items()},
        target,
        meter,
    )


def _parse(
    messages: DataFrame,
    decoders: Mapping[str, FramedAvroDecoder],
    target: str,
    meter: TaskMeter | None = None,
) -> DataFrame:
    """Add each decoder's record column using one Python UDF. ``target`` is SQL for a row's record column name."""
    read_specs: dict[_ReadSpec, int] = {}
    lookup_rows = []
    for column, decoder in decoders.items():
        for version in decoder.registry.versions(decoder.topics):
            latest = decoder.registry.latest(version.topic)
            writer = version.schema_for(latest)
            spec_index = (
                read_specs.setdefault(
                    (writer, latest.schema, ("stamp", column)), len(read_specs)
                )
                if writer
                else None
            )
            lookup_rows.append(
                (version.topic, version.schema_id, column, True, spec_index)
            )
    lookup_schema = "topic string, schema_id string, avro_target string, registered boolean, choice int"
    lookup_df = create_lookup_table(messages.sparkSession, lookup_rows, lookup_schema)
    keyed_df = with_columns(
        messages, schema_id=extract_schema_id("body"), avro_target=target
    )
    joined_df = keyed_df.join(
        lookup_df, ["topic", "schema_id", "avro_target"], "left"
    ).drop("avro_target")

    projections = {"stamp": StructType.fromDDL(_EVENT_METADATA_FIELDS)}
    projections |= {
        column: decoder.record_type
        for column, decoder in decoders.items()
        if decoder.record_type is not None
    }
    max_empty_items = int(
        messages.sparkSession.conf.get(
            "spark.logwharf.maxEmptyAvroItems", str(MAX_EMPTY_ITEMS)
        )
    )
    decoded_column = decoded(
        f"substring(body, {_FRAME_HEADER_BYTES + 1})",
        "choice",
        list(read_specs),
        max_empty_items,
        meter,
        **projections,
    )
    return with_columns(
        joined_df.withColumn("avro", decoded_column),
        **{
            column: f"avro.{column}" if column in projections else "NULL"
            for column in decoders
        },
        **({"read_by": "avro.task_no"} if meter else {}),
        failure="""CASE WHEN schema_id IS NULL THEN 'bad_frame'
                        WHEN registered IS NULL THEN 'unknown_schema' ELSE 'malformed' END""",
        problem="""CASE WHEN schema_id IS NULL THEN 'the payload does not begin with a zero byte and a schema id'
                        WHEN registered IS NULL THEN 'schema ' || schema_id || ' is not registered for the topic'
                        WHEN choice IS NULL THEN 'schema ' || schema_id || ' is not a usable Avro schema'
                        ELSE avro.problem END""",
        stated_ms="coalesce(avro.stamp.header.time, avro.stamp.timestamp)",
        stated_by="IF(avro.stamp.header.time IS NULL, 'field', 'header')",
        server="avro.stamp.header.server",
        service="avro.stamp.header.service",
    )


def with_framed_payload(records: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Add ``payload`` by encoding ``record`` with the schema registered for the row's ``topic`` and ``schema_id``.

    A null or missing field is written as null if the schema allows it, otherwise as its default. The
    payload is null if the schema is not registered or the record does not match it.
    """
    indexed_df, schemas = registry.with_schema_number(records)
    # Spark converts top-level columns to Arrow much faster than a single struct column.
    schema_fields = {field.name for schema in schemas for field in schema.fields}
    field_names = [
        name
        for name in records.schema["record"].dataType.names
        if name in schema_fields
    ]

    def encode(choices: pa.Array, *columns: pa.Array) -> pa.Array:
        values = pa.StructArray.from_arrays([choices, *columns], ["", *field_names])
        schema_indices = np.asarray(choices.fill_null(-1))
        parts = [
            encode_batch(values.filter(schema_indices == i), schemas[i])
            for i in np.unique(schema_indices[schema_indices >= 0])
        ]
        return interleave(
            [pa.nulls(choices.null_count, pa.binary()), *parts], schema_indices
        )

    udf_args = [
        "IF(record IS NULL, NULL, schema_number)",
        *(f"record.{identifier(name)}" for name in field_names),
    ]
    encoded_df = indexed_df.withColumn(
        "body", F.arrow_udf(encode, BinaryType())(*map(F.expr, udf_args))
    )
    header_expr = f"unhex(lpad(hex({integer('schema_id', 'INT')} & 4294967295L), {2 * _FRAME_HEADER_BYTES}, '0'))"
    return with_columns(encoded_df, payload=f"concat({header_expr}, body)").drop(
        "body", "schema_number"
    )
