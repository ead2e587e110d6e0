"""Decoder selection for each topic in the catalog."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from logwharf.formats.ad_tsv import AdLogDecoder
from logwharf.formats.avro_json import AvroJsonDecoder
from logwharf.formats.decoder import ENVELOPE_COLUMNS, Decoder, decode_messages
from logwharf.formats.framed_avro import FramedAvroDecoder, extract_schema_id
from logwharf.formats.json_text import JsonDecoder
from logwharf.functions.sql import is_in
from logwharf.sources.catalog import AD_TSV, AVRO, AVRO_JSON, Catalog
from logwharf.sources.registry import SchemaRegistry, SchemaVersion


def _group_topics_by_latest_schema(
    catalog: Catalog, payload_format: str
) -> list[tuple[SchemaVersion, list[str]]]:
    groups = defaultdict(list)
    for topic in catalog.of_formats(payload_format).known_topics:
        groups[catalog.registry.latest(topic).schema].append(topic)
    return [(catalog.registry.latest(topics[0]), topics) for topics in groups.values()]


def build_ad_decoder(catalog: Catalog) -> AdLogDecoder:
    """Build the decoder for all ad server topics."""
    return AdLogDecoder(catalog.of_formats(AD_TSV).known_topics)


def avro_decoders(catalog: Catalog) -> list[FramedAvroDecoder]:
    """Build a full-record decoder for each distinct latest schema of the framed Avro topics."""
    return [
        FramedAvroDecoder(
            topics, catalog.registry, latest.schema.spark_type, latest.text
        )
        for latest, topics in _group_topics_by_latest_schema(catalog, AVRO)
    ]


def version_decoders(catalog: Catalog) -> list[FramedAvroDecoder]:
    """Build a decoder for each distinct schema of the framed Avro topics, keeping records in their writer schema.

    Messages without a usable schema ID are routed to the decoder for the topic's latest schema, which rejects them.
    """
    valid_versions = [
        v
        for v in catalog.registry.versions(catalog.of_formats(AVRO).known_topics)
        if v.schema
    ]

    def build_version_filter(versions: list[SchemaVersion]) -> str:
        version_keys = (f"{version.schema_id} {version.topic}" for version in versions)
        return f"({is_in(f"{extract_schema_id('payload')} || ' ' || topic", version_keys)} IS TRUE)"

    decoders = []
    for schema in dict.fromkeys(version.schema for version in valid_versions):
        subregistry = SchemaRegistry(
            version for version in valid_versions if version.schema == schema
        )
        is_latest = is_in(
            "topic",
            (
                topic
                for topic in subregistry.topics
                if catalog.registry.latest(topic).schema == schema
            ),
        )
        decoders.append(
            FramedAvroDecoder(
                subregistry.topics,
                subregistry,
                schema.spark_type,
                subregistry.versions()[-1].text,
            )
        )
        decoders[-1].share = (
            f"{build_version_filter(subregistry.versions())} OR {is_latest} AND NOT {build_version_filter(valid_versions)}"
        )
    return decoders


def build_avro_json_decoders(catalog: Catalog) -> list[AvroJsonDecoder]:
    """Build a decoder for each distinct latest schema of the JSON-encoded Avro topics."""
    return [
        AvroJsonDecoder(topics, latest.text)
        for latest, topics in _group_topics_by_latest_schema(catalog, AVRO_JSON)
    ]


def build_record_decoders(
    catalog: Catalog, keep_versions: bool = False
) -> list[Decoder]:
    """Build full-record decoders that together cover every message from a known topic exactly once."""
    framed_decoders = (
        version_decoders(catalog) if keep_versions else avro_decoders(catalog)
    )
    decoders = [
        build_ad_decoder(catalog),
        JsonDecoder(catalog),
        *framed_decoders,
        *build_avro_json_decoders(catalog),
    ]
    return [decoder for decoder in decoders if decoder.topics]


def decode_envelopes(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the validation result, event time and source of every message from a known topic, in any format."""
    framed_decoder = FramedAvroDecoder(
        catalog.of_formats(AVRO).known_topics, catalog.registry
    )
    decoders = [
        build_ad_decoder(catalog),
        JsonDecoder(catalog),
        framed_decoder,
        *build_avro_json_decoders(catalog),
    ]
    active_decoders = [decoder for decoder in decoders if decoder.topics] or [
        build_ad_decoder(catalog)
    ]
    return decode_messages(log, active_decoders).selectExpr(*ENVELOPE_COLUMNS)


def decode_valid_envelopes(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the envelopes of messages from known topics that have a valid checksum and decode successfully."""
    return decode_envelopes(log, catalog).filter("reason IS NULL")
