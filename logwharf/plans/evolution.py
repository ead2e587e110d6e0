"""Decode and compact shipments under schema evolution: renamed fields and types, changed enums and wide unions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logwharf.formats.avro_schema import AvroType
from logwharf.formats.dispatch import avro_decoders
from logwharf.frames import union_all
from logwharf.functions.messages import IS_CHECKSUM_VALID, MESSAGE_ID_COLUMNS
from logwharf.functions.paths import DAILY
from logwharf.functions.sql import case_when, identifier, literal, is_in
from logwharf.jobs.compact import CompactionJob, CompactionSettings
from logwharf.plans.common import NOW, TODAY
from logwharf.plans.ingest import UNLIMITED_SETTINGS, create_ingest_job
from logwharf.sources.catalog import AVRO, Catalog, Topic
from logwharf.sources.registry import SchemaRegistry
from logwharf.sources.store import ORIGIN, Store
from logwharf.sources.tables import Tables

# Keep the latest record per shipment by log order, converted to its topic's latest schema.
LATEST_PER_SHIPMENT = CompactionSettings(
    key=["shipment_id"],
    prefer="_origin",
    days=0,
    latest_schema=True,
    set_aside=True,
    count_copies=True,
)

_SCALARS = ("boolean", "int", "long", "float", "double", "string", "enum")


@dataclass(frozen=True)
class _AvroValue:
    """A SQL expression for a decoded value and its Avro type. Missing fields and branches evaluate to null."""

    sql: str = "NULL"
    type: AvroType = AvroType("null")

    def branches(self, *kinds: str) -> list[_AvroValue]:
        """Return the union branches of the given kinds (all by default); each is null where another branch is set."""
        members = self.type.members
        values = [
            _AvroValue(
                f"{self.sql}.member{i}" if len(members) > 1 else self.sql, member
            )
            for i, member in enumerate(members)
        ]
        return [branch for branch in values if not kinds or branch.type.kind in kinds]

    def field(self, name: str) -> _AvroValue:
        fields = (
            (record, field)
            for record in self.branches("record")
            for field in record.type.fields
        )
        return next(
            (
                _AvroValue(f"{r.sql}.{identifier(name)}", f.type)
                for r, f in fields
                if f.name == name
            ),
            _AvroValue(),
        )

    def as_type(self, sql_type: str = "string", kinds: Iterable[str] = _SCALARS) -> str:
        return _coalesce_as((branch.sql for branch in self.branches(*kinds)), sql_type)


def _coalesce_as(exprs: Iterable[str], sql_type: str) -> str:
    return f"coalesce({', '.join(f'CAST({expr} AS {sql_type})' for expr in [*exprs, 'NULL'])})"


def _format_stops(stops: _AvroValue) -> str:
    stop = _AvroValue("stop", stops.type.item)
    return f"transform({stops.sql}, stop -> {stop.field('site').as_type()} || ':' || {stop.field('status').as_type()})"


def _stop_minutes(stops: _AvroValue) -> str:
    minutes = (
        _AvroValue("stop", stops.type.item)
        .field("minutes")
        .as_type("bigint", ["int", "long"])
    )
    return f"transform({stops.sql}, stop -> {minutes})"


def _format_extras(extras: _AvroValue) -> str:
    value = _AvroValue("pair.value", extras.type.item).as_type()
    return f"sort_array(transform(map_entries({extras.sql}), pair -> pair.key || '=' || coalesce({value}, 'null')))"


def _shipment_columns(record: _AvroValue) -> dict[str, str]:
    measure, destination, stops = map(record.field, ("measure", "destination", "stops"))
    branches = destination.branches()
    type_cases = (
        (f"{b.sql} IS NOT NULL", literal(b.type.name.rpartition(".")[2] or b.type.kind))
        for b in branches
    )
    return {
        "shipment_id": record.field("shipment_id").as_type("bigint", ["int", "long"]),
        "recipient": record.field("recipient").as_type(),
        "status": record.field("status").as_type(),
        "measure_long": measure.as_type("bigint", ["int", "long"]),
        "measure_double": measure.as_type("double", ["float", "double"]),
        "measure_text": measure.as_type("string", ["string"]),
        "destination_type": f"string({case_when(type_cases)})",
        "city": _coalesce_as(
            (branch.field("city").as_type() for branch in branches), "string"
        ),
        "zip": _coalesce_as(
            (branch.field("zip").as_type() for branch in branches), "string"
        ),
        "slot": _coalesce_as(
            (
                branch.field("slot").as_type("bigint", ["int", "long"])
                for branch in branches
            ),
            "bigint",
        ),
        "destination_text": destination.as_type("string", ["string"]),
        "stops": _coalesce_as(
            map(_format_stops, stops.branches("array")), "array<string>"
        ),
        "stop_minutes": _coalesce_as(
            map(_stop_minutes, stops.branches("array")), "array<bigint>"
        ),
        "extras": _coalesce_as(
            map(_format_extras, record.field("extras").branches("map")), "array<string>"
        ),
    }


def _message_columns(record: _AvroValue) -> list[str]:
    columns = _shipment_columns(record).items()
    excluded = ("zip", "slot", "destination_text", "stop_minutes")
    return [
        *MESSAGE_ID_COLUMNS,
        "valid",
        *(
            f"IF(valid, {sql}, NULL) AS {name}"
            for name, sql in columns
            if name not in excluded
        ),
    ]


def _build_catalog(tables: Tables) -> Catalog:
    registry = SchemaRegistry.load(tables.read("evolving_schemas"))
    return Catalog((Topic(name, AVRO) for name in registry.topics), registry)


def avro_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each checksum-valid shipment message to its topic's latest schema; ``valid`` is false on failure."""
    tables = Tables(spark, folder)
    catalog = _build_catalog(tables)
    log = tables.read("evolving_messages")
    without_schema = log.filter(
        f"{IS_CHECKSUM_VALID} AND NOT {is_in('topic', catalog.known_topics)}"
    )
    dfs = [
        without_schema.selectExpr("*", "FALSE AS valid").selectExpr(
            *_message_columns(_AvroValue())
        )
    ]
    for decoder in avro_decoders(catalog):
        record = _AvroValue("record", catalog.registry.latest(decoder.topics[0]).schema)
        decoded = decoder.intact(log).selectExpr("*", "reason IS NULL AS valid")
        dfs.append(decoded.selectExpr(*_message_columns(record)))
    return union_all(dfs)


def mixed_version_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest shipments in their writer schemas, compact each day to the latest schema, and return the records."""
    tables = Tables(spark, folder)
    catalog = _build_catalog(tables)
    ingest_job = create_ingest_job(
        tables,
        catalog,
        replace(UNLIMITED_SETTINGS, keep_versions=True),
        log="evolving_messages",
    )
    ingest_job.run(NOW)
    store = ingest_job.destination
    if (
        failure := CompactionJob(store, store, LATEST_PER_SHIPMENT, catalog)
        .run(TODAY)
        .filter("error IS NOT NULL")
        .first()
    ):
        raise RuntimeError(failure.error)
    groups = [
        (decoder.topics, catalog.registry.latest(decoder.topics[0]).schema)
        for decoder in avro_decoders(catalog)
    ]
    return union_all(
        _read_daily_shipments(store, *group)
        for group in groups or [((), AvroType("record"))]
    )


def _read_daily_shipments(
    store: Store, topics: Iterable[str], schema: AvroType
) -> DataFrame:
    record_type = StructType(
        [*schema.spark_type, *StructType.fromDDL(f"{ORIGIN}, _copies bigint")]
    )
    records = store.read(
        record_type, [f"{topic.replace('.', '_')}/{DAILY}" for topic in topics]
    )
    key_expr, *value_exprs = (
        f"{sql} AS {name}"
        for name, sql in _shipment_columns(_AvroValue("record", schema)).items()
    )
    day_expr = "date(replace(right(folder, 10), '/', '-')) AS day"
    return records.selectExpr(
        "record._origin.topic",
        day_expr,
        key_expr,
        "record._copies AS copies",
        *value_exprs,
    )
