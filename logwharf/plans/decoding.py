"""Queries that decode, validate and encode messages, and register and monitor their schemas."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logwharf.formats.ad_tsv import AD_LAYOUT, with_positional_key
from logwharf.formats.decoder import decode_messages, record_column
from logwharf.formats.dispatch import (
    build_ad_decoder,
    build_avro_json_decoders,
    decode_envelopes,
    decode_valid_envelopes,
)
from logwharf.formats.framed_avro import FramedAvroDecoder, with_framed_payload
from logwharf.formats.json_text import JsonDecoder
from logwharf.frames import create_local_df
from logwharf.functions.messages import IS_CHECKSUM_VALID, MESSAGE_ID_COLUMNS
from logwharf.functions.sql import is_in
from logwharf.functions.text import lower_hex, sorted_pairs
from logwharf.operators.audit import with_audit_source
from logwharf.operators.conversion import field_or_null
from logwharf.operators.dedup import find_resent_messages
from logwharf.operators.outcomes import get_first_errors
from logwharf.operators.reports import schema_usage
from logwharf.operators.time_formats import COMMON_FORMATS, TimeFormatPreflight
from logwharf.plans.common import stored_records
from logwharf.sources.catalog import AD_TSV, AVRO
from logwharf.sources.registry import RegistryTable
from logwharf.sources.snapshot import with_record
from logwharf.sources.tables import Tables
from logwharf.sources.workspace import Workspace, write_table

# The last candidate deliberately omits a closing quote to show how a malformed pattern is reported.
PREFLIGHT = TimeFormatPreflight((*COMMON_FORMATS, "yyyy-MM-dd'T"))

_ACTIVITY_OR_GAUGE = """header struct<member_id: bigint, guid: binary>, entity struct<kind: string, id: string>,
    page string, tags array<string>, attrs map<string, string>, duration_ms bigint, locale string, name string,
    reading double"""
_NOTICE_SCHEMA = """topic string, partition_id bigint, msg_offset bigint, valid boolean, id bigint, name string,
    note string, attrs array<string>"""


def json_event_time_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each checksum-valid JSON message's event time and whether it is explicit, a fallback or undecodable."""
    tables = Tables(spark, folder)
    outcome = """CASE WHEN reason IS NOT NULL THEN 'undecodable'
                      WHEN time_origin = 'append' THEN 'fallback' ELSE 'stated' END"""
    decoded = JsonDecoder(tables.settings).intact(tables.log)
    return decoded.selectExpr(
        *MESSAGE_ID_COLUMNS,
        f"{outcome} AS outcome",
        "IF(reason IS NULL, event_ms, NULL) AS event_ms",
    )


def time_format_preflight(
    spark: SparkSession, folder: str, preflight: TimeFormatPreflight = PREFLIGHT
) -> DataFrame:
    """Count the timestamps that each candidate format parses in each JSON topic.

    The best format is the one that yields the most timestamps close to their message's arrival time.
    """
    tables = Tables(spark, folder)
    metric_columns = ["messages", "usable", "first_ms", "last_ms", "timely", "best"]
    report = preflight.report(tables.log, tables.settings)
    return report.selectExpr(
        "topic", "candidate", "error IS NULL AS well_formed", *metric_columns
    )


def framed_avro_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid framed Avro messages of any version into typed columns using their topic's latest schema."""
    tables = Tables(spark, folder)
    topics = tables.catalog.of_formats(AVRO).known_topics
    decoder = FramedAvroDecoder(
        topics, tables.registry, StructType.fromDDL(_ACTIVITY_OR_GAUGE)
    )
    return decoder.good(tables.log).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "schema_id",
        "record.header.member_id",
        f"{lower_hex('record.header.guid')} AS guid",
        "record.entity.kind AS entity_kind",
        "record.entity.id AS entity_id",
        "record.page",
        "record.tags",
        f"{sorted_pairs('record.attrs')} AS attrs",
        "record.duration_ms",
        "record.locale",
        "record.name",
        "record.reading",
    )


def avro_json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode checksum-valid JSON-encoded Avro messages and flag whether each matches its topic's latest schema."""
    tables = Tables(spark, folder)
    if not (decoders := build_avro_json_decoders(tables.catalog)):
        return create_local_df(spark, [], _NOTICE_SCHEMA)
    decoded = decode_messages(tables.log, decoders).filter(
        "reason IS DISTINCT FROM 'corrupt'"
    )
    field_expr = partial(
        field_or_null, decoded, [record_column(index) for index in range(len(decoders))]
    )
    return decoded.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "reason IS NULL AS valid",
        f"{field_expr('id', 'BIGINT')} AS id",
        f"{field_expr('name', 'STRING')} AS name",
        f"{field_expr('note', 'STRING')} AS note",
        f"{sorted_pairs(field_expr('attrs', 'MAP<STRING, STRING>'))} AS attrs",
    )


def tab_separated_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each checksum-valid ad server line with its event group and user bucket, derived by field position."""
    tables = Tables(spark, folder)
    messages = tables.log.filter(
        f"{is_in('topic', tables.settings.of_formats(AD_TSV).known_topics)} AND {IS_CHECKSUM_VALID}"
    )
    return with_positional_key(messages).selectExpr(
        *MESSAGE_ID_COLUMNS, "event_group", "bucket", "line"
    )


def ad_log_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode valid ad server messages into a wide table of named, typed columns."""
    tables = Tables(spark, folder)
    columns = [
        "server_ms" if name == "server_timestamp" else name for name in AD_LAYOUT
    ]
    return (
        build_ad_decoder(tables.settings)
        .good(tables.log)
        .selectExpr(*MESSAGE_ID_COLUMNS, *columns, "is_tester")
    )


def framed_avro_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each stored record as a framed Avro payload for replay, using its file's schema."""
    tables = Tables(spark, folder)
    encoded = with_framed_payload(with_record(stored_records(tables)), tables.registry)
    return encoded.selectExpr("file_path", "schema_id", "payload")


def source_stamping(
    spark: SparkSession, folder: str, ignore_all_sources: bool = False
) -> DataFrame:
    """Return the event time, server and service of every valid message, across all formats."""
    tables = Tables(spark, folder)
    enriched = with_audit_source(
        decode_valid_envelopes(tables.log, tables.catalog),
        tables.catalog,
        ignore_all_sources,
    )
    return enriched.selectExpr(
        *MESSAGE_ID_COLUMNS, "event_ms", "time_origin", "server", "service"
    )


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected messages and their rejection reasons to a quarantine table, and read it back."""
    tables = Tables(spark, folder)
    rejected = decode_envelopes(tables.log, tables.catalog).filter("reason IS NOT NULL")
    entries = rejected.selectExpr(
        *MESSAGE_ID_COLUMNS, "reason", "payload_bytes", "evidence.*"
    )
    quarantine = write_table(
        entries, Workspace.scratch(spark, "run").path("quarantine")
    )
    return quarantine.selectExpr(
        *MESSAGE_ID_COLUMNS, "reason", "payload_bytes", "detail"
    )


def first_decode_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten decode errors per partition and a count of the remaining errors."""
    tables = Tables(spark, folder)
    return get_first_errors(decode_envelopes(tables.log, tables.catalog))


def resent_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages that duplicate an earlier message in the same partition."""
    return find_resent_messages(Tables(spark, folder).log)


def schema_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Register every schema in a new content-addressed registry and return the resulting versions."""
    registry = RegistryTable(
        spark, Workspace.scratch(spark, "registry").path("schemas")
    )
    registry.register_all(Tables(spark, folder).read("schema_versions"))
    return registry.versions().selectExpr(
        "topic",
        "schema_id AS content_id",
        "registrations",
        "first_seq",
        "last_seq",
        "is_latest",
        "schema_text",
    )


def schema_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the schema versions that producers still use and whether the latest schema can read them."""
    tables = Tables(spark, folder)
    return schema_usage(tables.log, tables.catalog)
