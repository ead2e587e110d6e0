"""Schemaless JSON: each message is a single object, stored as text, with an event time field."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwharf.formats.decoder import Decoder
from logwharf.frames import with_columns
from logwharf.functions.clock import to_valid_epoch_ms
from logwharf.functions.sql import identifier
from logwharf.functions.strict_json import (
    is_json_number,
    is_json_string,
    parse_strict_json,
)
from logwharf.functions.text import integer, try_decode_utf8
from logwharf.functions.time_text import parse_epoch_ms
from logwharf.sources.catalog import JSON, UNIX_FORMATS, Catalog, Topic


def _parse_time_field(topic: Topic) -> str:
    """Return SQL for a struct with the time field, read as text if variant parsing fails (e.g. on duplicate keys)."""
    parse_exprs = (
        parse_strict_json("text", f"{identifier(topic.time_field)}: {data_type}")
        for data_type in ("variant", "string")
    )
    return f"coalesce({', '.join(f'CAST({expr} AS struct<time: variant, unused: string>)' for expr in parse_exprs)})"


def stated_ms(topic: Topic) -> str:
    """Return SQL that converts a decoded message's time field to epoch milliseconds using the topic's time format."""
    if topic.time_reading in UNIX_FORMATS:
        return to_valid_epoch_ms("time_number", UNIX_FORMATS[topic.time_reading])
    return parse_epoch_ms("time_text", topic.time_reading, topic.time_zone)


class JsonDecoder(Decoder):
    """Validates that each payload is a single JSON object and extracts the topic's configured time field."""

    def __init__(self, catalog: Catalog):
        self.catalog = catalog.of_formats(JSON)
        super().__init__(self.catalog.known_topics)

    def parse(self, messages: DataFrame) -> DataFrame:
        text_df = with_columns(messages, text=try_decode_utf8("body"))
        parsed_df = with_columns(
            text_df,
            document=f"IF(text IS NULL, NULL, {self.catalog.per_topic(_parse_time_field)})",
        )
        time_text_df = with_columns(
            parsed_df,
            time_text=f"IF({is_json_string('document.time')}, string(document.time), NULL)",
        )
        epoch_expr = f"IF({is_json_number('document.time')}, try_cast(document.time AS BIGINT), {integer('time_text')})"
        return with_columns(
            with_columns(time_text_df, time_number=epoch_expr),
            record="named_struct('record_text', text)",
            stated_ms=self.catalog.per_topic(stated_ms),
            problem="""CASE WHEN text IS NULL THEN 'the payload is not valid UTF-8'
                            WHEN document IS NULL THEN 'the payload is not one JSON object' END""",
        )
