"""Parse ad server logs, where each message is one line of unquoted, tab-separated fields."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from logwharf.formats.decoder import Decoder
from logwharf.frames import with_columns_evaluated_once, with_columns
from logwharf.functions.clock import to_valid_epoch_ms
from logwharf.functions.text import integer, trim_controls, try_decode_utf8

# Field names in positional order. A line may have extra trailing fields.
AD_LAYOUT = (
    "event",
    "log_format_number",
    "request_id",
    "user_id",
    "ip",
    "server_timestamp",
    "placement_version_id",
    "ad_instance_id",
    "url",
    "user_agent",
    "cookies",
    "modified_cookies",
)
TEST_USER_ID = "-2"
USER_BUCKETS = 64


def user_bucket(user_id: str) -> str:
    """Return SQL for the absolute user id modulo the bucket count. The remainder is taken first to avoid overflow."""
    return f"int(abs({user_id} % {USER_BUCKETS}))"


def with_ad_columns(
    df: DataFrame, text_expr: str, layout: Sequence[str] = AD_LAYOUT
) -> DataFrame:
    """Split each line into a ``fields`` array and add a column for each field in the layout.

    The format number and user id are parsed strictly as integers and are null if invalid. ``server_ms`` is the
    timestamp if valid, and ``is_tester`` flags rows with the user id reserved for test traffic.
    """
    field_exprs = {name: f"get(fields, {index})" for index, name in enumerate(layout)}
    typed_exprs = field_exprs | {
        "log_format_number": integer(field_exprs["log_format_number"], "INT"),
        "user_id": integer(field_exprs["user_id"]),
        "server_timestamp": integer(field_exprs["server_timestamp"]),
        "is_tester": f"contains({field_exprs['user_id']}, '{TEST_USER_ID}')"
        f" AND {trim_controls(field_exprs['user_id'])} = '{TEST_USER_ID}'",
    }
    split_df = with_columns_evaluated_once(
        df, fields=rf"split({text_expr}, '\t', {len(layout) + 1})"
    )
    return with_columns(
        with_columns(split_df, **typed_exprs),
        server_ms=to_valid_epoch_ms("server_timestamp"),
    )


class AdLogDecoder(Decoder):
    """Decodes each line into named, typed columns and preserves the raw line in ``record.record_text``."""

    def __init__(self, topics: Iterable[str], layout: Sequence[str] = AD_LAYOUT):
        super().__init__(topics)
        self.layout = tuple(layout)

    def parse(self, messages_df: DataFrame) -> DataFrame:
        min_fields = len(self.layout)
        return with_columns(
            with_ad_columns(messages_df, try_decode_utf8("body"), self.layout),
            record="named_struct('record_text', string(body))",
            stated_ms="server_timestamp",
            problem=f"""CASE WHEN fields IS NULL THEN 'the line is not valid UTF-8'
                             WHEN size(fields) < {min_fields} THEN 'the line has fewer than {min_fields} fields' END""",
        )


def with_positional_key(
    messages_df: DataFrame,
    user_index: int = 3,
    time_index: int = 5,
    num_groups: int = 10,
) -> DataFrame:
    """Derive keys from the user id and timestamp positions, for logs whose other fields are unknown.

    Adds ``event_group`` (from the timestamp modulo ``num_groups``), the user's ``bucket`` and ``line`` (the raw row
    prefixed with the event group, timestamp and bucket). All three are null unless both fields are integers.
    """
    user_expr = f"get(fields, {user_index})"
    time_expr = f"get(fields, {time_index})"
    split_df = with_columns_evaluated_once(
        messages_df,
        fields=rf"split({try_decode_utf8('payload')}, '\t', {max(user_index, time_index) + 2})",
    )
    keyed_df = with_columns(
        with_columns(
            split_df, user_number=integer(user_expr), time_number=integer(time_expr)
        ),
        event_group=f"IF(user_number IS NULL, NULL, 'topic_' || string(time_number % {num_groups}))",
        bucket=f"IF(time_number IS NULL, NULL, {user_bucket('user_number')})",
    )
    line_expr = rf"concat(event_group, '\t', {time_expr}, '\t', string(bucket), '\t', string(payload))"
    return with_columns(keyed_df, line=line_expr).drop(
        "fields", "user_number", "time_number"
    )
