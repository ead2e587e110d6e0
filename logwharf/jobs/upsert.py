"""Insert late-arriving records into deduplicated folders without rereading or rewriting existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwharf.frames import collect_distinct
from logwharf.operators.dedup import RecordKey, deduplicate, drop_existing_keys
from logwharf.sources.key_index import KeyIndex
from logwharf.sources.staging import write_folders
from logwharf.sources.store import Store
from logwharf.sources.workspace import materialize


def insert_new_records(store: Store, df: DataFrame, key: RecordKey) -> None:
    """Insert one record per key that is not yet in its folder, plus all records without a key.

    ``df`` must have ``folder`` and ``record`` columns.
    """
    write_folders(
        store, exclude_existing_keys(store, materialize(deduplicate(df, key)), key)
    )


def exclude_existing_keys(store: Store, df: DataFrame, key: RecordKey) -> DataFrame:
    """Drop rows whose key already exists in their folder, using ``KeyIndex``. Evaluates ``df`` several times."""
    if not key.fields:
        return df
    index = KeyIndex(store, key, df.schema["record"].dataType)
    return drop_existing_keys(
        df, index.look_up(df, collect_distinct(df, "folder")).held, key
    )
