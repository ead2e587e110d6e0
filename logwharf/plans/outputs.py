"""Queries that route, partition and write records, and read the files back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logwharf.formats.ad_tsv import user_bucket
from logwharf.formats.dispatch import build_ad_decoder, decode_valid_envelopes
from logwharf.formats.json_text import JsonDecoder
from logwharf.frames import aggregate, with_columns
from logwharf.functions.messages import MESSAGE_ID_COLUMNS
from logwharf.functions.paths import escape_path_segment, segment
from logwharf.functions.sql import is_in, struct_of
from logwharf.functions.text import lower_hex
from logwharf.jobs.export import export_avro_topics, export_in_schema, export_routed
from logwharf.jobs.user_tables import UserTables
from logwharf.operators.ad_tables import (
    USER_TABLES,
    summarize_buckets,
    build_file_manifest,
)
from logwharf.operators.conversion import field_or_null
from logwharf.operators.partitioning import count_by_wall_clock, with_record_fields
from logwharf.operators.routing import RoutingRule
from logwharf.plans.common import route_ad_messages, stored_records
from logwharf.sources.avro_files import avro_format, read_container_headers
from logwharf.sources.file_formats import JSON_LINES, PARQUET, text_format
from logwharf.sources.sequence_files import SequenceFiles
from logwharf.sources.snapshot import with_record
from logwharf.sources.staging import write_folders
from logwharf.sources.store import Store
from logwharf.sources.tables import Tables
from logwharf.sources.workspace import Workspace

EVENT_RULES = (
    RoutingRule("errors", "ts IS NULL OR user_id IS NULL"),
    RoutingRule("testers", "user_id = 0"),
    RoutingRule("click_copies", "event_type = 'click'", copy=True),
    RoutingRule(
        "actions", "event_type IN ('purchase', 'signup')", bucket=user_bucket("user_id")
    ),
    RoutingRule("impressions", "event_type IN ('click', 'view')"),
    RoutingRule("remainder"),
)
TARGET_SCHEMA_IDS = {"search_query": "10"}

_TOPIC_OF_FILE = f"url_decode({segment('folder', 1)}) AS topic"
_EXPORTED_FIELDS = (
    "header",
    "page",
    "entity",
    "tags",
    "attrs",
    "duration_ms",
    "locale",
)


def ad_record_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ad record's target tables, with its bucket and partition time in each."""
    return route_ad_messages(Tables(spark, folder)).selectExpr(
        *MESSAGE_ID_COLUMNS, "table_name", "bucket", "output_ms"
    )


def custom_rule_routing(
    spark: SparkSession, folder: str, rules: tuple[RoutingRule, ...] = EVENT_RULES
) -> DataFrame:
    """Route the ``events`` table to output tables according to ``rules`` and return the written rows."""
    store = Store.scratch(spark, PARQUET.for_few_folders())
    export_routed(Tables(spark, folder).read("events"), rules, store)
    written = store.read("event_id bigint, bucket int")
    return written.selectExpr(
        "record.event_id", "folder AS table_name", "record.bucket"
    )


def zoned_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid messages per topic in local 10-minute, hourly and daily buckets, including across DST transitions."""
    tables = Tables(spark, folder)
    return count_by_wall_clock(
        decode_valid_envelopes(tables.log, tables.catalog), (10, 60, 1440)
    )


def output_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the logical output files of an ad ingest, with file names that encode the source of their records."""
    return build_file_manifest(route_ad_messages(Tables(spark, folder)))


def user_bucketed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user-keyed ad tables with one folder per bucket and report bucket skew."""
    routed = route_ad_messages(Tables(spark, folder)).filter(
        is_in("table_name", USER_TABLES)
    )
    store = Store.scratch(spark)
    record_expr = "struct(user_id, event_ms, record.record_text) AS record"
    write_folders(
        store,
        routed.selectExpr(
            "concat(table_name, '/', string(bucket)) AS folder", record_expr
        ),
    )
    partition_columns = (
        f"{segment('folder', 1)} AS table_name",
        f"int({segment('folder', 2)}) AS bucket",
    )
    return summarize_buckets(
        store.read("user_id bigint").selectExpr(*partition_columns, "record.user_id")
    )


def action_cookie_join(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Actions and Cookies as named tables and as-of join each action to its user's cookies."""
    user_tables = UserTables(
        spark, Workspace.scratch(spark, "user-tables").root, f"ad_{uuid.uuid4().hex}_"
    )
    user_tables.publish(
        route_ad_messages(Tables(spark, folder)), ["Actions", "Cookies"]
    )
    return user_tables.actions_with_cookies().selectExpr(
        *MESSAGE_ID_COLUMNS,
        *("user_id", "bucket", "event", "event_ms AS action_ms", "day", "hour"),
        *(
            "match.event_ms AS cookie_ms",
            "match.cookies",
            "match.modified_cookies",
            "matches AS cookie_records",
        ),
    )


def sequence_file_sink(
    spark: SparkSession, folder: str, delimiter: str = "", codec: str = "none"
) -> DataFrame:
    """Write valid ad records as SequenceFiles partitioned by topic and read the key-value pairs back."""
    tables = Tables(spark, folder)
    store = Store.scratch(spark, SequenceFiles(delimiter, codec))
    write_folders(
        store,
        with_columns(
            build_ad_decoder(tables.settings).good(tables.log),
            folder=escape_path_segment("topic"),
        ),
    )
    return store.read("event_ms bigint, record_text string").selectExpr(
        _TOPIC_OF_FILE, "record.*"
    )


def delimited_text_sink(
    spark: SparkSession, folder: str, delimiter: str = "\n", codec: str = "deflate"
) -> DataFrame:
    """Write valid JSON messages as compressed text partitioned by topic and read the lines back."""
    tables = Tables(spark, folder)
    store = Store.scratch(spark, text_format(delimiter, codec).for_few_folders())
    write_folders(
        store,
        with_columns(
            JsonDecoder(tables.settings).good(tables.log),
            folder=escape_path_segment("topic"),
        ),
    )
    return store.read("line string").selectExpr(_TOPIC_OF_FILE, "record.line")


def avro_file_sink(
    spark: SparkSession, folder: str, codec: str = "deflate"
) -> DataFrame:
    """Write valid framed Avro messages as container files and summarize each day using only those files."""
    tables = Tables(spark, folder)
    store = Store.scratch(spark, avro_format(codec).for_few_folders())
    export_avro_topics(tables.log, tables.catalog, store)
    record_stats = aggregate(
        store.read("header struct<guid: binary>, attrs map<string, string>"),
        ["folder"],
        records="count(*)",
        distinct_guids="count(DISTINCT record.header.guid)",
        attr_count="sum(greatest(size(record.attrs), 0))",
    )
    field_names_expr = "array_join(from_json(max(schema_text), 'fields array<struct<name: string>>').fields.name, ',')"
    headers = aggregate(
        read_container_headers(store),
        ["folder"],
        field_names=field_names_expr,
        codec="max(codec)",
    )
    day_expr = f"date({segment('folder', 2)}) AS day"
    return record_stats.join(headers, "folder").selectExpr(
        _TOPIC_OF_FILE, day_expr, "* EXCEPT (folder)"
    )


def json_line_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored records as JSON Lines partitioned by topic and layer, and read them back."""
    store = Store.scratch(spark, JSON_LINES.for_few_folders())
    records = stored_records(Tables(spark, folder))
    rows = records.selectExpr(
        "concat(topic, '/', layer) AS folder",
        f"{struct_of(_EXPORTED_FIELDS)} AS record",
    )
    write_folders(
        store,
        with_record_fields(rows, **{"header.guid": lower_hex("record.header.guid")}),
    )
    lines = store.read(
        """header struct<time: bigint, guid: string>, page string, entity struct<kind: string>, tags array<string>,
        attrs map<string, string>"""
    )
    return lines.selectExpr(
        f"{segment('folder', 1)} AS topic",
        f"{segment('folder', 2)} AS layer",
        "record.header.guid",
        "record.header.time AS event_ms",
        "record.page",
        "record.entity.kind AS entity_kind",
        "record.tags",
        "IF(record.attrs IS NULL, NULL, size(record.attrs)) AS attr_count",
    )


def output_schema_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored records using each topic's target schema and return the converted records."""
    tables = Tables(spark, folder)
    records = with_record(stored_records(tables))
    store = Store.scratch(spark, PARQUET.for_few_folders())
    converted, columns = export_in_schema(
        records, tables.registry, store, TARGET_SCHEMA_IDS
    )

    def field_expr(path: str, sql_type: str) -> str:
        return field_or_null(converted, columns, path, sql_type)

    return converted.selectExpr(
        "file_path",
        "target_schema_id",
        f"{lower_hex(field_expr('header.guid', 'BINARY'))} AS guid",
        f"{field_expr('page', 'STRING')} AS page",
        f"{field_expr('entity.kind', 'STRING')} AS entity_kind",
        f"{field_expr('tags', 'ARRAY<STRING>')} AS tags",
        f"{field_expr('duration_ms', 'BIGINT')} AS duration_ms",
        f"{field_expr('locale', 'STRING')} AS locale",
    )
