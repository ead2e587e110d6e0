"""Deduplicate stored records by key and detect messages resent by producers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logwharf.frames import aggregate, with_columns
from logwharf.functions.messages import (
    APPENDED_MS,
    IS_CHECKSUM_VALID,
    PARTITION_KEY,
    PAYLOAD_BYTES,
    MESSAGE_ID_COLUMNS,
)
from logwharf.functions.sql import identifier, literal
from logwharf.operators.conversion import field_type
from logwharf.operators.ordered import (
    BLOCK_BITS,
    block_id_sql,
    over,
    repartition_by_block,
    preceding_sum_sql,
)


@dataclass(frozen=True)
class RecordKey:
    """A deduplication key: the fields that identify an event, as dotted paths into the ``record`` struct.

    Comparison is null-safe. With ``nested_nulls_differ``, a null nested record still differs from one whose key fields
    are null. With ``keep_keyless``, records whose key fields are all null are not deduplicated. If ``fields`` is empty,
    all records are kept. The duplicate with the greatest ``prefer`` field is kept, or an arbitrary one if it is unset.
    """

    fields: tuple[str, ...] = ()
    keep_keyless: bool = False
    prefer: str | None = None
    nested_nulls_differ: bool = True
    holder: str = "record"

    def copied_to(self, struct_col: str) -> RecordKey:
        """Return the equivalent key for rows whose key values were copied to a struct with fields numbered from 0."""
        return replace(
            self, fields=tuple(map(str, range(len(self.fields)))), holder=struct_col
        )

    @property
    def parts(self) -> list[str]:
        """The key as flat SQL expressions, which hash and sort faster than a nested struct."""
        paths = [tuple(field.split(".")) for field in self.fields]
        parent_paths = sorted(
            {path[:length] for path in paths for length in range(1, len(path))}
        )
        null_checks = [
            f"{self._field(path)} IS NULL"
            for path in parent_paths
            if self.nested_nulls_differ
        ]
        return [*map(self._field, paths), *null_checks]

    @property
    def as_struct(self) -> str:
        """The key as a single struct, for use as a null-safe join key."""
        return f"struct({', '.join(_numbered(self.parts))})"

    @property
    def is_keyless(self) -> str:
        """SQL predicate for whether a record is exempt from deduplication."""
        if not self.fields or not self.keep_keyless:
            return "FALSE" if self.fields else "TRUE"
        return (
            "("
            + " AND ".join(
                f"{self._field(field.split('.'))} IS NULL" for field in self.fields
            )
            + ")"
        )

    @property
    def survivor(self) -> str:
        """SQL aggregate that selects the record to keep from a group of duplicates."""
        if not self.prefer:
            return "first(record)"
        return (
            f"max_by(record, struct({self._field(self.prefer.split('.'), 'record')}))"
        )

    def _field(self, path: Sequence[str], struct_col: str | None = None) -> str:
        return ".".join([struct_col or self.holder, *map(identifier, path)])


def deduplicate(
    df: DataFrame,
    key: RecordKey,
    within: Sequence[str] = ("folder",),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Keep one ``record`` per key and ``within`` group, with its ``copies`` count and totals of the ``summed`` columns.

    Partial aggregation removes duplicates before the shuffle, so hot keys do not cause skew. ``spread`` is
    a hash for distributing rows across files. It does not depend on which duplicate is kept, so a task
    recomputed after executor loss cannot move an event to a different file.
    """
    keyless_exprs = [
        "record",
        "1L AS copies",
        *summed,
        f"{_distribution_hash(df)} AS spread",
    ]
    keyless_df = df.filter(key.is_keyless).selectExpr(*within, *keyless_exprs)
    if not key.fields:
        return keyless_df
    keyed_df = df.filter(f"NOT {key.is_keyless}")
    sums = {name: f"sum({name})" for name in summed}
    deduped_df = aggregate(
        keyed_df,
        [*_numbered(key.parts), *within],
        record=key.survivor,
        copies="count(*)",
        **sums,
    )
    key_hash = f"xxhash64({', '.join(deduped_df.columns[: len(key.parts)])}) AS spread"
    return deduped_df.selectExpr(*within, "record", "copies", *summed, key_hash).union(
        keyless_df
    )


def _distribution_hash(df: DataFrame) -> str:
    """Build SQL that hashes a record with its Spark partition ID, so identical records can go to different files."""
    fields = [
        field.name
        for field in df.schema["record"].dataType
        if "map<" not in field.dataType.simpleString()
    ]
    return f"xxhash64({', '.join(['spark_partition_id()', *(f'record.{identifier(name)}' for name in fields)])})"


def drop_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: RecordKey
) -> DataFrame:
    """Drop rows whose key already exists in their folder. Duplicates within ``df`` are not removed."""
    has_key = f"NOT {key.is_keyless}"
    existing_keys_df = existing_df.filter(has_key).selectExpr(
        "folder", f"{key.as_struct} AS record_key"
    )
    new_df = with_columns(df.filter(has_key), record_key=key.as_struct).join(
        existing_keys_df, ["record_key", "folder"], "left_anti"
    )
    return new_df.drop("record_key").unionByName(df.filter(key.is_keyless))


def drop_reingested_rows(existing_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Drop existing rows whose message was re-ingested into the same folder. Rows without ``_origin`` are kept."""
    paths = [f"_origin.{name}" for name in MESSAGE_ID_COLUMNS]
    if not all(
        field_type(existing_df.schema["record"].dataType, path) for path in paths
    ):
        return existing_df
    return drop_existing_keys(
        existing_df,
        ingested_df,
        RecordKey(tuple(paths), keep_keyless=True, nested_nulls_differ=False),
    )


def count_copies(df: DataFrame, key: RecordKey) -> DataFrame:
    """Compute ``records_in``, ``records_out`` and ``repeated_keys`` per folder, using only the key fields."""
    group_exprs = [*_numbered(key.parts), "folder", f"{key.is_keyless} AS keyless"]
    key_counts_df = aggregate(df, group_exprs, copies="count(*)")
    return aggregate(
        key_counts_df,
        ["folder"],
        records_in="sum(copies)",
        records_out="sum(IF(keyless, copies, 1))",
        repeated_keys="count_if(copies > 1 AND NOT keyless)",
    )


class DuplicateCounter:
    """Observes the ``count_copies`` metrics while the output of ``deduplicate`` is written to a few folders."""

    columns = ("copies",)

    def __init__(self, folders: Sequence[str]):
        self._folders = folders
        self._observation = Observation()

    def watching(self, df: DataFrame, place: str, file_rows: int = 0) -> DataFrame:
        """Attach the observation. It cannot group, so each folder needs its own aggregates and adds per-row cost."""
        folder_literals = ", ".join(map(literal, self._folders))
        indexed_df = with_columns(
            df, folder_no=f"array_position(array({folder_literals}), folder)"
        )
        folder_copies = (
            f"IF(folder_no = {index}, copies, 0)"
            for index, _ in enumerate(self._folders, start=1)
        )
        counts = (
            f"array(coalesce(sum({expr}), 0), count_if({expr} > 0), count_if({expr} > 1))"
            for expr in folder_copies
        )
        return indexed_df.observe(
            self._observation, F.expr(f"to_json(array({', '.join(counts)})) AS counts")
        )

    def counts(self) -> list[list[int]]:
        """Return the three metrics for each folder. Call only after the write has succeeded."""
        return json.loads(self._observation.get["counts"])


def _numbered(exprs: Sequence[str]) -> list[str]:
    return [f"{expr} AS key_{index}" for index, expr in enumerate(exprs)]


def find_resent_messages(log_df: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Find non-empty, checksum-valid messages with the same key and payload as an earlier one in their partition.

    Returns ``first_offset``, ``copy_no`` (2 for the second occurrence) and ``gap_ms`` since the first. A SHA-256
    digest is shuffled instead of the message, and duplicates are numbered block by block, so this scales to
    any number of duplicates of one message.
    """
    key = "coalesce(msg_key, X'')"
    digest = (
        f"unhex(sha2(concat(binary(octet_length({key}) || ':'), {key}, payload), 256))"
    )
    dedup_keys = ["digest", *PARTITION_KEY]
    block_keys = [*dedup_keys, "block"]
    messages_df = log_df.filter(
        f"{IS_CHECKSUM_VALID} AND {PAYLOAD_BYTES} > 0"
    ).selectExpr(
        *MESSAGE_ID_COLUMNS,
        f"{digest} AS digest",
        f"{block_id_sql('msg_offset', block_bits)} AS block",
        f"{APPENDED_MS} AS appended_ms",
    )
    repartitioned_df = repartition_by_block(messages_df, block_keys)
    blocks_df = aggregate(
        repartitioned_df,
        block_keys,
        size="count(*)",
        least_offset="min(msg_offset)",
        its_ms="min_by(appended_ms, msg_offset)",
    )
    cumulative_df = blocks_df.selectExpr(
        *block_keys,
        "size",
        f"{preceding_sum_sql('size', dedup_keys, ['block'])} AS earlier",
        f"first(least_offset) {over(dedup_keys, ['block'])} AS first_offset",
        f"first(its_ms) {over(dedup_keys, ['block'])} AS first_ms",
    )
    occurrences_df = repartitioned_df.join(
        cumulative_df.filter("earlier + size > 1"), block_keys
    ).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "first_offset",
        f"earlier + row_number() {over(block_keys, ['msg_offset'])} AS copy_no",
        "appended_ms - first_ms AS gap_ms",
    )
    return occurrences_df.filter("copy_no > 1")
