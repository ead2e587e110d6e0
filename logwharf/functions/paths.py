"""Path expressions for the store layout: ``<topic>/hourly/yyyy/MM/dd/HH`` and ``<topic>/daily/yyyy/MM/dd``.

All paths are relative to the store root. The two layer names are configurable.
"""

from __future__ import annotations

from typing import NamedTuple

from logwharf.functions.clock import DEFAULT_ZONE, format_hour_path, to_local_ms
from logwharf.functions.sql import literal
from logwharf.functions.text import byte_slice

HOURLY = "hourly"
DAILY = "daily"

# Within a folder, files may be grouped by write or by bucket into Hive-style partition subfolders.
_INTERNAL_FOLDER_PREFIX = "lw_"
WRITE_COLUMN = f"{_INTERNAL_FOLDER_PREFIX}write"
BUCKET_COLUMN = f"{_INTERNAL_FOLDER_PREFIX}bucket"


class Layers(NamedTuple):
    """Folder names of the hourly and daily layers."""

    hourly: str = HOURLY
    daily: str = DAILY


def hour_folder(
    name: str, utc_ms: str, zone: str = DEFAULT_ZONE, layer: str = HOURLY
) -> str:
    """Build the hourly folder path of a topic or table from epoch milliseconds, using the local hour in ``zone``."""
    return local_hour_folder(name, to_local_ms(utc_ms, zone), layer)


def local_hour_folder(name: str, local_ms: str, layer: str = HOURLY) -> str:
    """Build the hourly folder path of a topic or table from a local time, replacing dots in the name with ``_``."""
    return f"concat(replace({name}, '.', '_'), {literal(f'/{layer}/')}, {format_hour_path(local_ms)})"


def day_folder(name: str, layer: str, day: str) -> str:
    """Build a topic's folder path for the given layer and date."""
    return f"concat({name}, {literal(f'/{layer}/')}, replace(string({day}), '-', '/'))"


def to_layer_folder(folder: str, layer: str) -> str:
    """Map a day folder, or one of its subfolders, to the folder for the same topic and day in ``layer``."""
    return f"concat({leading_segments(folder, 1)}, {literal(f'/{layer}/')}, right({leading_segments(folder, 5)}, 10))"


def leading_segments(path: str, count: int | str) -> str:
    """Return the first ``count`` segments of a path, joined by slashes."""
    return f"substring_index({path}, '/', {count})"


def segment(path: str, position: int) -> str:
    """Return the path segment at a 1-based position."""
    return f"substring_index({leading_segments(path, position)}, '/', -1)"


def folder_depth(path: str) -> str:
    """Count the parent folders in a file path."""
    return f"(octet_length({path}) - octet_length(replace({path}, '/', '')))"


def file_name_of(path: str) -> str:
    """Return the last segment of a path."""
    return f"substring_index({path}, '/', -1)"


def parent_folder(path: str) -> str:
    """Return a file's parent folder, or an empty string at the root."""
    return byte_slice(
        path, 0, f"octet_length({path}) - octet_length({file_name_of(path)}) - 1"
    )


def strip_internal_subfolders(folder: str) -> str:
    """Remove the write and bucket subfolders from a folder path."""
    return f"substring_index({folder}, '/{_INTERNAL_FOLDER_PREFIX}', 1)"


def strip_path_prefix(path: str, prefix_bytes: str) -> str:
    """Remove the first ``prefix_bytes`` bytes of a path and the slash that follows them."""
    return byte_slice(path, f"{prefix_bytes} + 1", f"octet_length({path})")


def has_hidden_prefix(name: str) -> str:
    """Check whether a name starts with a dot or an underscore."""
    return f"(startswith({name}, '.') OR startswith({name}, '_'))"


def is_hidden(path: str) -> str:
    """Check whether any path segment starts with a dot or an underscore."""
    return f"({has_hidden_prefix(path)} OR contains({path}, '/.') OR contains({path}, '/_'))"


def is_visible_with_suffix(path: str, suffix: str) -> str:
    """Check whether a file has the given suffix and is not hidden."""
    return f"(endswith({path}, {literal(suffix)}) AND NOT {is_hidden(path)})"


def escape_path_segment(name: str) -> str:
    """Encode a non-empty string as a single non-hidden path segment, reversible with ``url_decode``."""
    encoded = f"url_encode({name})"
    return f"IF({has_hidden_prefix(name)}, concat('%', hex(left({name}, 1)), substring({encoded}, 2)), {encoded})"


def decode_file_uri(uri: str) -> str:
    """Decode the percent-encoded URI that Spark reports for a row's source file."""
    return f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
