"""Restore a store from a snapshot: a table of its records, each with its file path and modification time."""

from __future__ import annotations

import time
from itertools import groupby

from pyspark.sql import DataFrame

from logwharf.frames import (
    aggregate,
    collect_bounded,
    create_lookup_table,
    with_columns,
)
from logwharf.functions.paths import (
    day_folder,
    file_name_of,
    parent_folder,
    has_hidden_prefix,
)
from logwharf.functions.sql import identifier, literal, named_struct
from logwharf.operators.day_folders import IS_HOURLY
from logwharf.sources.file_formats import partition_dir_to_folder
from logwharf.sources.staging import changing, write_folders
from logwharf.sources.store import UNPUBLISHED, Store
from logwharf.sources.workspace import Workspace

_FILE_COLUMNS = (
    "file_path",
    "file_modified_at",
    "schema_id",
    "day_folder",
    "topic",
    "layer",
    "day",
)


def with_record(snapshot: DataFrame) -> DataFrame:
    """Add a ``record`` struct with the row in its stored form, excluding the file metadata columns."""
    fields = {
        name: identifier(name) for name in snapshot.columns if name not in _FILE_COLUMNS
    }
    return with_columns(
        snapshot, record=named_struct(fields | {"_schema_id": "schema_id"})
    )


def restore_day_folders(records: DataFrame, store: Store) -> None:
    """Write snapshot records to their day folders, in as few files as their size allows."""
    write_folders(
        store, with_columns(with_record(records), folder=_day_folder_expr(store))
    )


def restore_dated_files(records: DataFrame, store: Store) -> None:
    """Write snapshot records to their day folders, preserving the file metadata that compaction relies on.

    A day's files are merged only within a schema version. Each version gets its own folder, which takes its
    modification time and sort order from the version's latest file.
    """
    version_key = ["day_folder", "schema_id"]
    latest_file_expr = "max(struct(file_modified_at AS at, file_path))"
    versions = aggregate(
        records, [*version_key, "topic", "layer", "day"], newest=latest_file_expr
    )
    row_number = (
        "row_number() OVER (PARTITION BY topic, day ORDER BY newest, schema_id)"
    )
    # File system timestamps have millisecond precision, so closer timestamps are spaced out to preserve their order.
    rank = "dense_rank() OVER (PARTITION BY topic, day ORDER BY newest.at)"
    adjusted_ms = "rank + max(unix_millis(newest.at) - rank) OVER (PARTITION BY topic, day ORDER BY newest.at)"
    folder = f"{_day_folder_expr(store)} || '/' || lpad(string({row_number}), 6, '0')"
    targets_df = with_columns(
        with_columns(versions, rank=rank), folder=folder, modified_ms=adjusted_ms
    )
    targets = collect_bounded(
        targets_df.selectExpr(*version_key, "folder", "modified_ms"), "folders"
    )

    # Shift modification times back so that none is in the future and subsequent writes are always newer.
    clock_skew_ms = max(
        0,
        max((row.modified_ms for row in targets), default=0)
        - time.time_ns() // 1_000_000,
    )
    folder_lookup = create_lookup_table(
        store.spark, targets, "day_folder string, schema_id string, folder string"
    )
    with changing(
        store,
        modified_ms={row.folder: row.modified_ms - clock_skew_ms for row in targets},
    ) as staging:
        staging.write(with_record(records).join(folder_lookup, version_key))


def restore_directory_tree(snapshot: DataFrame, store: Store) -> None:
    """Write every row to its original folder, including rows from temporary and unrecognized files.

    Files in a folder are merged if they match in both visibility and whether they have the store's file extension.
    """
    file_name = file_name_of("file_path")
    # Paths that are absolute, have no folder or contain "." or ".." segments become hidden paths inside the store.
    folder = rf"regexp_replace({parent_folder('file_path')}, r'\A/|\A\z|(?<![^/])\.(?=\.?(/|\z))', '_')"
    pattern = f"""concat(regexp_replace({folder} || '/', '/+', '/'), IF({has_hidden_prefix(file_name)}, '.', ''), '*',
                      IF(endswith(file_path, {literal(store.format.ending)}), '', '.tmp'))"""
    _write_named_files(with_columns(with_record(snapshot), folder=pattern), store)


def _day_folder_expr(store: Store) -> str:
    hourly, daily = (day_folder("topic", layer, "day") for layer in store.layers)
    return f"IF({IS_HOURLY}, {hourly}, {daily})"


def _write_named_files(df: DataFrame, store: Store) -> None:
    """Write rows whose ``folder`` is a file path pattern, where ``*`` stands for the Spark-generated file name.

    Folders are moved as a whole, shallowest first. Only files that need a different name are moved individually.
    """
    workspace = Workspace(store.spark, store.path(UNPUBLISHED), "restore")
    fs = store.files
    output_path = workspace.path("files")
    store.format.write(df, output_path)
    directories = {
        partition_dir_to_folder(name): f"{output_path}/{name}"
        for name in fs.names(output_path, folders_only=True)
    }

    def move_files(pattern: str) -> None:
        prefix, _, suffix = pattern.rpartition("*")
        if pattern.endswith("/*") and not fs.exists(store.path(prefix[:-1])):
            fs.rename(directories[pattern], store.path(prefix[:-1]))
        for name in fs.names(directories[pattern]):
            fs.rename(
                f"{directories[pattern]}/{name}", store.path(prefix + name + suffix)
            )

    def get_sort_key(pattern: str) -> tuple[bool, int]:
        return not pattern.endswith("/*"), pattern.count("/")

    for _, patterns in groupby(sorted(directories, key=get_sort_key), get_sort_key):
        fs.for_each(move_files, patterns)
    workspace.remove(workspace.root)
    store.remove_if_empty(UNPUBLISHED)
