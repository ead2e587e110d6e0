"""Read and write count files: JSON arrays of entries in which a task reports what it wrote.

Each entry has a topic and its tallies, which are event counts per server, service and time bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logwharf.frames import with_columns_evaluated_once
from logwharf.functions.sql import literal, named_struct
from logwharf.functions.strict_json import (
    is_json_string,
    deduplicate_map_keys,
    parse_strict_json,
)
from logwharf.sources.filesystem import file_system

# Maps an entry's numeric JSON fields to column names.
_ENTRY_NUMERIC_FIELDS = {
    "granularity": "granularity_ms",
    "startTime": "start_ms",
    "endTime": "end_ms",
    "firstTimestamp": "first_event_ms",
    "lastTimestamp": "last_event_ms",
    "errorCount": "error_count",
}
_ENTRY_FIELDS = f"""topic: variant, {", ".join(f"{name}: bigint" for name in _ENTRY_NUMERIC_FIELDS)},
    counts: map<string, struct<server: variant, service: variant, start: bigint, count: bigint>>"""


def parse_count_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``file_name``, ``run_name`` and ``entries``, which is null for malformed files."""
    tallies_expr = f"map_values({deduplicate_map_keys('entry.counts')})"
    is_valid = f"""forall(document, entry -> {is_json_string("entry.topic")} AND forall({tallies_expr},
                          tally -> {is_json_string("tally.server")} AND {is_json_string("tally.service")}))"""
    tally_fields = {
        "server": "string(tally.server)",
        "service": "string(tally.service)",
        "bucket_ms": "coalesce(tally.start, 0)",
        "event_count": "coalesce(tally.count, 0)",
    }
    entry_fields = {
        "topic": "string(entry.topic)",
        **{
            column: f"coalesce(entry.{name}, 0)"
            for name, column in _ENTRY_NUMERIC_FIELDS.items()
        },
        "tallies": f"transform({tallies_expr}, tally -> {named_struct(tally_fields)})",
    }
    documents = with_columns_evaluated_once(
        files, document=parse_strict_json("content", _ENTRY_FIELDS, in_array=True)
    )
    entries_expr = f"IF({is_valid}, transform(document, entry -> {named_struct(entry_fields)}), NULL)"
    return with_columns_evaluated_once(documents, entries=entries_expr).selectExpr(
        "file_name", "run_name", "entries"
    )


def get_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``run_name`` of files that failed to parse."""
    return parsed_df.filter("entries IS NULL").drop("entries")


def entries(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per entry, with its position in the file as ``entry_no``."""
    exploded_df = parsed_df.selectExpr(
        "file_name", "run_name", "posexplode(entries) AS (entry_no, entry)"
    )
    return exploded_df.selectExpr("file_name", "run_name", "entry_no", "entry.*")


def tallies(parsed_df: DataFrame) -> DataFrame:
    """Return one row per tally: ``run_name``, ``topic``, ``server``, ``service``, ``bucket_ms`` and ``event_count``."""
    return entries(parsed_df).selectExpr("run_name", "topic", "inline(tallies)")


def write_count_files(
    counts: DataFrame, path: str, granularity_ms: int, run_start_ms: int
) -> None:
    """Write audit counts as JSON Lines, one document per row, so document size does not grow with the data.

    ``error_count`` is optional. A row with only ``error_count`` and ``topic`` becomes an entry without tallies.
    """
    tally = named_struct(
        {
            "server": "server",
            "service": "service",
            "start": "bucket_ms",
            "count": "event_count",
        }
    )
    tally_key = "concat('{', server, ',', service, ',', string(bucket_ms), '}')"
    entry_fields = {
        "topic": "topic",
        "granularity": literal(granularity_ms),
        "startTime": literal(run_start_ms),
        "endTime": "unix_millis(current_timestamp())",
        "firstTimestamp": "first_event_ms",
        "lastTimestamp": "last_event_ms",
        "errorCount": (
            "coalesce(error_count, 0)" if "error_count" in counts.columns else "0"
        ),
        "counts": f"IF(bucket_ms IS NULL, map(), map({tally_key}, {tally}))",
    }
    documents = counts.selectExpr(f"to_json(array({named_struct(entry_fields)}))")
    documents.write.options(
        **file_system(counts.sparkSession, path).write_options
    ).text(path)


def read_count_files(
    spark: SparkSession, paths: Sequence[str], run_name: str, whole_files: bool = False
) -> DataFrame:
    """Read a run's count documents into the ``count_files`` schema, one per line or one per file."""
    lines = spark.read.option("recursiveFileLookup", True).text(
        list(paths), wholetext=whole_files
    )
    return lines.selectExpr(
        "_metadata.file_name", f"{literal(run_name)} AS run_name", "value AS content"
    )
