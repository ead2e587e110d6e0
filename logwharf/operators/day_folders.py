"""Parse the topic, layer and day from storage paths."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwharf.frames import with_columns_evaluated_once
from logwharf.functions.paths import (
    DAILY,
    HOURLY,
    Layers,
    is_visible_with_suffix,
    leading_segments,
)
from logwharf.functions.sql import case_when, literal
from logwharf.functions.text import byte_slice

DAY_KEY = ("topic", "day")
IS_HOURLY = f"layer = '{HOURLY}'"
IS_DAILY = f"layer = '{DAILY}'"

_DATE_BYTES = len("yyyy/MM/dd")
_DATE_PATTERN = r"\A(?!0000)\d{4}/\d\d/\d\d/"


def with_day(df: DataFrame, path: str, layers: Layers = Layers()) -> DataFrame:
    """Add ``topic``, ``layer`` and ``day`` parsed from a path. ``day`` is null for paths outside a day folder.

    ``layer`` is 'hourly' or 'daily' regardless of the configured folder name. This runs for every record in a table,
    so the components are sliced by position rather than extracted with a regex.
    """
    after_topic = byte_slice(
        path, "octet_length(topic)", max(len(f"/{name}/".encode()) for name in layers)
    )
    layer_folders = layers._asdict().items()
    layer = case_when(
        (f"startswith({after_topic}, {literal(f'/{folder}/')})", literal(layer_name))
        for layer_name, folder in layer_folders
    )
    date_offset = _bytes_before_date(layers)
    has_date = f"topic <> '' AND {byte_slice(path, date_offset, _DATE_BYTES + 1)} RLIKE {literal(_DATE_PATTERN)}"
    day = f"try_cast(replace({byte_slice(path, date_offset, _DATE_BYTES)}, '/', '-') AS DATE)"
    with_layer_df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, topic=leading_segments(path, 1)), layer=layer
    )
    return with_columns_evaluated_once(
        with_layer_df, day=f"IF({has_date}, {day}, NULL)"
    )


def filter_day_folders(df: DataFrame, layers: Layers = Layers()) -> DataFrame:
    """Keep rows with a valid ``day_folder`` and add its ``topic``, ``layer`` and ``day``."""
    return with_day(df, "day_folder || '/'", layers).filter("day IS NOT NULL")


def filter_data_files(
    df: DataFrame, ending: str = "avro", layers: Layers = Layers()
) -> DataFrame:
    """Keep rows whose ``file_path`` is a data file and add its ``day_folder``, ``topic``, ``layer`` and ``day``.

    A data file is a non-hidden file under a day folder with the suffix ``ending``.
    """
    parsed_df = with_day(
        df.filter(is_visible_with_suffix("file_path", ending)), "file_path", layers
    )
    day_folder = byte_slice(
        "file_path", 0, f"{_bytes_before_date(layers)} + {_DATE_BYTES}"
    )
    return parsed_df.filter("day IS NOT NULL").selectExpr(
        "*", f"{day_folder} AS day_folder"
    )


def _bytes_before_date(layers: Layers) -> str:
    hourly_bytes, daily_bytes = (len(f"/{name}/".encode()) for name in layers)
    return f"octet_length(topic) + CASE WHEN {IS_HOURLY} THEN {hourly_bytes} WHEN {IS_DAILY} THEN {daily_bytes} END"
