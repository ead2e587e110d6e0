"""Load text files into the message log exactly once, with one message per line.

A hidden manifest table in the log records each file's last loaded line and a digest of the loaded lines. It is
committed together with the messages, so a load can be retried after a crash or run incrementally on a growing folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logwharf.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    create_lookup_table,
    with_columns,
)
from logwharf.functions.clock import epoch_ms
from logwharf.functions.sql import literal
from logwharf.operators.ordered import BLOCK_BITS, block_id_sql, with_preceding_sum
from logwharf.sources.file_formats import PARQUET
from logwharf.sources.filesystem import file_system
from logwharf.sources.staging import changing, recover
from logwharf.sources.store import Store
from logwharf.sources.tables import TABLE_COLUMNS
from logwharf.sources.workspace import materialize

_FILE_POOLS = 2**14
_LOAD_MANIFEST = "_loaded_files"
_LOAD_MANIFEST_SCHEMA = "topic string, load_no bigint, file_name string, last_line bigint, digest decimal(30, 0)"
_DIGEST = "sum(CAST(xxhash64(bigint(line_no), line_text) AS decimal(20, 0)))"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read text files of any size as ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    lines_df = spark.read.option("recursiveFileLookup", True).text(folder)
    # IDs increase within each file split. Materialize them so that a task retry cannot change them.
    indexed_df = lines_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    with_block_df = with_columns(materialize(indexed_df), block=block_id_sql("place"))
    numbered_df = with_preceding_sum(
        with_block_df,
        "earlier",
        "1",
        ["file_name"],
        ["split_start", "block"],
        ["place"],
    )
    return numbered_df.selectExpr("file_name", "earlier + 1 AS line_no", "line_text")


def lines_to_messages(
    lines_df: DataFrame,
    topic: str,
    num_partitions: int,
    now: datetime,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Convert lines to keyless messages for a new topic, using the ``log_messages`` schema.

    Each file's lines are assigned round-robin, so partitions stay balanced regardless of file size. Offsets
    within a partition are contiguous from 0 and preserve each file's line order. They are computed in
    blocks that split large files and group small ones.
    """
    assigned_df = with_columns(
        lines_df,
        partition_id=f"(crc32(binary(file_name)) + pmod(line_no, {num_partitions})) % {num_partitions}",
        block=block_id_sql("line_no", block_bits),
        pool=f"pmod(xxhash64(file_name), {_FILE_POOLS})",
    )
    numbered_df = with_preceding_sum(
        assigned_df,
        "msg_offset",
        "1",
        ["partition_id"],
        ["block", "pool"],
        ["file_name", "line_no"],
    )
    return numbered_df.selectExpr(
        f"{literal(topic)} AS topic",
        "partition_id",
        "msg_offset",
        "0L AS leader_id",
        "binary(NULL) AS msg_key",
        "binary(line_text) AS payload",
        "crc32(binary(line_text)) AS checksum",
        f"timestamp_millis({epoch_ms(now)}) AS appended_at",
    )


def bulk_load(
    lines_df: DataFrame, topic: str, path: str, now: datetime, num_partitions: int = 8
) -> DataFrame:
    """Write the lines as a new log table that the ingest jobs can read, and return it."""
    fs = file_system(lines_df.sparkSession, path)
    if fs.exists(path):
        raise FileExistsError(path)
    fs.make_folder(path)
    append_to_topic(lines_df, topic, path, now, num_partitions)
    return _read_log(lines_df.sparkSession, path)


def append_to_topic(
    lines_df: DataFrame, topic: str, path: str, now: datetime, num_partitions: int = 1
) -> DataFrame:
    """Append lines to a topic in an existing log table, as new files for the next ingest run to read.

    Offsets continue from the topic's existing partitions; an empty topic gets ``num_partitions`` starting at offset 0.
    If a file still starts with the lines last loaded into this topic, only its new lines are appended. Otherwise, such
    as after log rotation, it is treated as a new file. Loads are staged next to the log and must not run concurrently
    with another load or an ingest run. Returns each ``partition_id`` with the ``start_offset`` of the new lines.
    """
    spark = lines_df.sparkSession
    parent, _, table_name = file_system(spark, path).qualified(path).rpartition("/")
    store = Store(spark, parent, PARQUET.for_few_folders())
    topic_filter = f"topic = {literal(topic)}"
    recover(store)
    manifest_df = (
        store.read_table(_LOAD_MANIFEST_SCHEMA, [f"{table_name}/{_LOAD_MANIFEST}"])
        .selectExpr("record.*")
        .filter(topic_filter)
    )
    flagged_df = _flag_new_lines(lines_df, manifest_df)
    existing_df = _read_log(spark, path).filter(topic_filter)

    end_offsets = sorted(
        collect_bounded(
            aggregate(existing_df, ["partition_id"], latest="max(msg_offset) + 1"),
            "partitions",
        )
    )
    start_offsets = [
        (index, *row)
        for index, row in enumerate(
            end_offsets or [(i, 0) for i in range(num_partitions)]
        )
    ]
    offsets_df = create_lookup_table(
        spark, start_offsets, "place bigint, partition_id bigint, start_offset bigint"
    )
    assigned_df = lines_to_messages(
        flagged_df.filter("is_new"), topic, len(start_offsets), now
    ).withColumnRenamed("partition_id", "place")
    messages_df = with_columns(
        assigned_df.join(offsets_df, "place"), msg_offset="start_offset + msg_offset"
    ).select(existing_df.columns)

    [load_no] = manifest_df.selectExpr("coalesce(max(load_no), 0) + 1").first()
    file_stats_df = aggregate(
        flagged_df,
        ["file_name"],
        last_line="bigint(max(line_no))",
        digest=_DIGEST,
        grown="bool_or(is_new)",
    )
    entries_df = with_columns(
        file_stats_df.filter("grown").drop("grown"),
        topic=literal(topic),
        load_no=f"{load_no}L",
    )
    staging_exprs = f"{literal(table_name)} AS folder", "struct(*) AS record"
    with changing(store) as staging:
        staging.write(messages_df.selectExpr(*staging_exprs))
        staging.attach(_LOAD_MANIFEST, entries_df.selectExpr(*staging_exprs))
    return offsets_df.drop("place")


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_COLUMNS["log_messages"]).parquet(path)


def _flag_new_lines(lines_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Flag each line as ``is_new`` unless it is in a file prefix whose digest matches the file's latest load."""
    latest_df = aggregate(
        manifest_df,
        ["file_name"],
        last_line="max_by(last_line, load_no)",
        digest="max_by(digest, load_no)",
    )
    prefix_df = lines_df.join(broadcast_if_small(latest_df), "file_name").filter(
        "line_no <= last_line"
    )
    unchanged_df = aggregate(prefix_df, latest_df.columns, found=_DIGEST).filter(
        "found = digest"
    )
    joined_df = lines_df.join(
        broadcast_if_small(unchanged_df.select("file_name", "last_line")),
        "file_name",
        "left",
    )
    return joined_df.selectExpr(
        "file_name",
        "line_no",
        "line_text",
        "(line_no <= last_line) IS NOT TRUE AS is_new",
    )
