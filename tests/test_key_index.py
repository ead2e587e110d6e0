"""Tests for looking up existing keys without rescanning their daily partitions."""

import os
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest

from logwharf.frames import SMALL_TABLE_SETTING, pinned
from logwharf.jobs.upsert import insert_new_records
from logwharf.operators.bloom_filter import BloomFilter
from logwharf.operators.dedup import RecordKey
from logwharf.session import session_setting
from logwharf.sources.avro_files import avro_format
from logwharf.sources.file_formats import PARQUET
from logwharf.sources.key_index import KeyIndex
from logwharf.sources.staging import changing, write_folders
from tests.support.folders import (
    SimulatedCrash,
    crash_at_rename,
    list_store_files,
    local_path,
    create_test_store,
)
from tests.test_compaction_job import add, folder, ids, rows
from tests.test_plan_shapes import get_final_plan

TODAY, YESTERDAY = DAYS = [folder("daily"), folder("daily", 1)]


def make_index(store):
    return KeyIndex(store, RecordKey(("id",), keep_keyless=True), "id bigint")


def collect_matches(lookup):
    return sorted((row.folder, row.record.id) for row in lookup.held.collect())


@pytest.mark.parametrize(
    "file_format", [PARQUET, avro_format()], ids=lambda fmt: fmt.ending
)
def test_small_batch_lookup_reads_only_matching_files_without_shuffle(
    spark, tmp_path, file_format
):
    store = create_test_store(spark, tmp_path, file_format)
    for start in (0, 100, 200):
        add(store, TODAY, *range(start, start + 100), None)
    add(store, YESTERDAY, 150, 150, 250)
    batch_df = rows(spark, TODAY, 150, 150, 151, 999, None)

    same_day_lookup = make_index(store).look_up(batch_df, DAYS)
    assert (
        collect_matches(same_day_lookup),
        len(same_day_lookup.held.inputFiles()),
    ) == ([(TODAY, 150), (TODAY, 151)], 1)
    assert "Exchange hashpartitioning" not in get_final_plan(same_day_lookup.held)
    cross_day_lookup = make_index(store).look_up(
        batch_df, DAYS, scope="left(folder, 1)"
    )
    assert collect_matches(cross_day_lookup) == [
        (YESTERDAY, 150),
        (YESTERDAY, 150),
        (TODAY, 150),
        (TODAY, 151),
    ]


def test_inserting_late_records_does_not_read_or_modify_unrelated_files(
    spark, tmp_path
):
    store = create_test_store(spark, tmp_path)
    add(store, TODAY, 1, 2)
    [unrelated_file] = local_path(store).glob(f"{TODAY}/*.parquet")
    add(store, TODAY, 3)
    make_index(store).update(DAYS)
    content = unrelated_file.read_bytes()
    modified_ns = unrelated_file.stat().st_mtime_ns
    # Deliberately corrupt the file so that any read fails, preserving its size and modification time.
    unrelated_file.write_bytes(bytes(len(content)))
    os.utime(unrelated_file, ns=(modified_ns, modified_ns))
    files_before = list_store_files(store)

    insert_new_records(store, rows(spark, TODAY, 3, 4, 4, None), make_index(store).key)
    assert files_before.items() < list_store_files(store).items()
    unrelated_file.write_bytes(content)
    assert ids(store, TODAY) == [1, 2, 3, 4, None]


def test_fingerprint_collisions_are_filtered_out_by_checking_records(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    add(store, TODAY, *range(100))
    lookup = replace(make_index(store), bits=2).look_up(
        rows(spark, TODAY, 7, 1000, 1001), DAYS
    )
    assert (lookup.candidates.count(), collect_matches(lookup)) == (3, [(TODAY, 7)])


def test_update_indexes_only_new_and_replaced_files_even_after_crash(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    add(store, TODAY, 1)
    add(store, YESTERDAY, None)
    assert (len(make_index(store).update(DAYS)), make_index(store).update(DAYS)) == (
        2,
        [],
    )

    add(store, TODAY, 2)
    with pytest.raises(SimulatedCrash), crash_at_rename(store, 1):
        make_index(store).update(DAYS)
    with changing(store, replace=[YESTERDAY]) as staging:
        staging.write(rows(spark, YESTERDAY, 3))
    [replaced_path] = make_index(store).update(DAYS)
    assert Path(replaced_path).parent == Path(YESTERDAY)

    (local_path(store) / replaced_path).write_bytes(
        max(local_path(store).glob(f"{TODAY}/*.parquet")).read_bytes()
    )
    assert make_index(store).update(DAYS) == [replaced_path]
    assert (
        make_index(store).look_up(rows(spark, YESTERDAY, 3), DAYS).candidates.isEmpty()
    )
    assert collect_matches(
        make_index(store).look_up(rows(spark, TODAY, 1, 2, 3), DAYS)
    ) == [(TODAY, 1), (TODAY, 2)]


def test_index_uses_about_four_bytes_per_key(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    num_keys = 500_000
    write_folders(
        store,
        spark.range(num_keys).selectExpr(
            f"'{TODAY}' AS folder", "struct(id) AS record"
        ),
    )
    make_index(store).update(DAYS)
    assert (
        sum(
            (local_path(store) / path).stat().st_size
            for path in list_store_files(store)
            if "/_keys" in path
        )
        < 4.2 * num_keys
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("held_keys", [2_000, 200_000])
def test_non_broadcast_lookup_shuffle_scales_with_batch_size_not_partition_size(
    spark, tmp_path, held_keys
):
    def make_records(start, end):
        return spark.range(start, end).selectExpr(
            f"'{TODAY}' AS folder", "struct(id) AS record"
        )

    store = create_test_store(spark, tmp_path)
    write_folders(store, make_records(0, held_keys))
    with (
        session_setting(spark, SMALL_TABLE_SETTING, 100),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        patch("logwharf.sources.key_index.pinned", wraps=pinned) as pinned_spy,
    ):
        lookup = make_index(store).look_up(make_records(-500, 500), DAYS)
        # Expect 1,000 batch keys plus 500 existing keys, which are shuffled again to deduplicate candidates.
        assert 1_500 <= count_shuffled_rows(lookup.held) < 1_700
        assert 1_500 <= count_shuffled_rows(*pinned_spy.call_args.args) < 2_200
    assert collect_matches(lookup) == [(TODAY, key) for key in range(500)]


@pytest.mark.parametrize(
    ("keys", "max_blocks", "max_others"),
    [(0, 1000, 0), (4800, 1000, 60), (4800, 50, 20_000)],
)
def test_bounded_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, keys, max_blocks, max_others
):
    key_expr = "nullif(id, 7)"
    with session_setting(spark, SMALL_TABLE_SETTING, max_blocks):
        bloom_filter = BloomFilter.of(spark.range(keys), key_expr, keys)
    filtered_df = bloom_filter.passing(spark.range(keys + 100_000), key_expr)
    true_positives, false_positives = filtered_df.selectExpr(
        f"count_if(id < {keys})", f"count_if(id >= {keys})"
    ).first()
    assert (
        true_positives == keys
        and false_positives <= max_others
        and bloom_filter.blocks.count() <= max_blocks
    )
