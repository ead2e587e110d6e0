"""Export records to the tables, schemas and file formats that downstream consumers need."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from logwharf.formats.decoder import Decoder
from logwharf.formats.dispatch import avro_decoders
from logwharf.frames import collect_distinct, with_columns
from logwharf.functions.clock import DEFAULT_ZONE, date_of, to_local_ms
from logwharf.functions.paths import escape_path_segment
from logwharf.functions.sql import case_when, literal, is_in, struct_of
from logwharf.operators.conversion import conversion_to
from logwharf.operators.routing import RoutingRule, route
from logwharf.session import run_concurrently
from logwharf.sources.catalog import Catalog
from logwharf.sources.registry import SchemaRegistry
from logwharf.sources.staging import changing, write_folders
from logwharf.sources.store import Store
from logwharf.sources.workspace import materialize


def export_routed(df: DataFrame, rules: Sequence[RoutingRule], store: Store) -> None:
    """Route rows by ``rules`` to one folder per output table, writing all input columns plus ``bucket``."""
    record_expr = struct_of([*df.columns, "bucket"])
    write_folders(
        store,
        route(df, rules).selectExpr("table_name AS folder", f"{record_expr} AS record"),
    )


def export_avro_topics(
    messages_df: DataFrame, catalog: Catalog, store: Store, zone: str = DEFAULT_ZONE
) -> None:
    """Write valid framed Avro messages with their topic's latest schema, without adding metadata fields.

    Output is partitioned into ``<topic>/<local date>`` folders by event time.
    """
    folder_expr = f"concat({escape_path_segment('topic')}, '/', string({date_of(to_local_ms('event_ms', zone))})) AS folder"
    with changing(store) as staging:

        def decode_and_write(decoder: Decoder) -> None:
            latest = catalog.registry.latest(decoder.topics[0])
            staging.write(
                decoder.good(messages_df).selectExpr(folder_expr, "record"),
                schema_text=latest.text,
            )

        run_concurrently(
            store.spark,
            [partial(decode_and_write, decoder) for decoder in avro_decoders(catalog)],
        )


def export_in_schema(
    df: DataFrame,
    registry: SchemaRegistry,
    store: Store,
    target_ids: Mapping[str, str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Export stored records to one folder per topic, using the schema in ``target_ids`` or else the topic's latest.

    Records that cannot be converted go to the store's quarantine with their ``problem``. Returns the converted
    rows with their ``target_schema_id``, and the names of the record columns, one per target schema.

    The records are scanned and converted once, then materialized in the shared folder. Each schema's write reads
    only its own column of that table, so the work does not grow with the number of schemas.
    """
    versions = [
        registry.find(topic, (target_ids or {}).get(topic))
        for topic in collect_distinct(df, "topic")
    ]
    targets = [version for version in versions if version and version.schema]
    numbered_df, source_schemas = registry.with_schema_number(df)
    columns, error_cases = {}, []
    for index, schema in enumerate(dict.fromkeys(target.schema for target in targets)):
        topic_filter = is_in(
            "topic", (target.topic for target in targets if target.schema == schema)
        )
        conversion = conversion_to(schema, source_schemas, df.schema["record"].dataType)
        columns[f"converted_{index}"] = (topic_filter, conversion.record)
        error_cases.append((topic_filter, conversion.problem))
    validated_df = with_columns(
        numbered_df,
        target_schema_id=case_when(
            ((is_in("topic", [t.topic]), literal(t.schema_id)) for t in targets), "''"
        ),
        problem=case_when(error_cases, "'the target schema is not registered'"),
    )
    conversion_exprs = {
        name: f"IF(problem IS NULL AND {topic_filter}, {record}, NULL)"
        for name, (topic_filter, record) in columns.items()
    }
    result_df = materialize(
        with_columns(
            validated_df, **conversion_exprs, record="IF(problem IS NULL, NULL, record)"
        )
    )

    converted_df = result_df.filter("problem IS NULL").drop("record")
    rejected_df = result_df.filter("problem IS NOT NULL").selectExpr(
        "topic", "file_path", "schema_id", "problem", "record"
    )
    with changing(store) as staging:
        writes = [
            partial(
                staging.write,
                converted_df.filter(topic_filter).selectExpr(
                    "topic AS folder", f"{column} AS record"
                ),
            )
            for column, (topic_filter, _) in columns.items()
        ]
        run_concurrently(
            store.spark, [*writes, partial(staging.quarantine, rejected_df)]
        )
    return converted_df, list(columns)
