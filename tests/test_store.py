import zlib
from collections import Counter
from itertools import count
from unittest.mock import patch

import pytest

from logwharf.frames import create_local_df
from logwharf.session import session_setting
from logwharf.sources import store as store_module
from logwharf.sources.avro_files import avro_format, read_container_headers
from logwharf.sources.file_formats import JSON_LINES, PARQUET, text_format
from logwharf.sources.filesystem import HadoopFileSystem
from logwharf.sources.sequence_files import SequenceFiles
from logwharf.sources.staging import (
    PublishError,
    Staging,
    changing,
    recover,
    write_folders,
)
from logwharf.sources.store import Store
from logwharf.sources.workspace import Workspace
from tests.support.folders import (
    SimulatedCrash,
    crash_at_rename,
    list_store_files,
    local_path,
    create_test_store,
)


def rows(spark, **texts_by_folder):
    data = [
        (folder, 7, {"record_text": text})
        for folder, texts in texts_by_folder.items()
        for text in texts
    ]
    return create_local_df(
        spark,
        data,
        "folder string, event_ms bigint, record struct<record_text: string>",
    )


def read_contents(store):
    contents = {}
    for row in store.read("record_text string").collect():
        contents[row.folder] = "".join(
            sorted(contents.get(row.folder, "") + row.record.record_text)
        )
    return contents


@pytest.mark.parametrize(
    "file_format",
    [
        PARQUET,
        JSON_LINES,
        avro_format(),
        avro_format("snappy"),
        text_format("|"),
        text_format(codec="snappy"),
    ]
    + [
        SequenceFiles(),
        SequenceFiles(codec="deflate"),
        SequenceFiles(codec="snappy", file_bytes=1),
    ],
    ids=lambda file_format: file_format.ending,
)
def test_every_format_round_trips_with_special_characters_in_paths(
    spark, tmp_path, file_format
):
    store = Store(spark, str(tmp_path / "a root é%20"), file_format)
    texts = {
        "plain/deep/er": "abé",
        "with space+%41=[x],{y}*": '\t"',
        "_underscore": "c",
    }
    write_folders(store, rows(spark, **texts))
    write_folders(store, rows(spark, _underscore="d"))
    assert read_contents(store) == texts | {"_underscore": "cd"}


def test_text_files_contain_only_record_bytes_and_delimiter(spark, tmp_path):
    write_folders(
        Store(spark, str(tmp_path), text_format("||")), rows(spark, t=['a"\n'])
    )
    assert [
        zlib.decompress(path.read_bytes()) for path in (tmp_path / "t").iterdir()
    ] == [b'a"\n||']


def test_sequence_files_use_long_keys_for_small_timestamps(spark, tmp_path):
    write_folders(
        Store(spark, str(tmp_path), SequenceFiles(delimiter=";")), rows(spark, t="a")
    )
    assert (
        b"org.apache.hadoop.io.LongWritable"
        in next((tmp_path / "t").iterdir()).read_bytes()
    )
    assert spark.sparkContext.sequenceFile(str(tmp_path / "t")).collect() == [(7, "a;")]


def test_avro_header_contains_codec(spark, tmp_path):
    store = Store(spark, str(tmp_path), avro_format("snappy"))
    write_folders(store, rows(spark, t="a"))
    assert [
        (row.folder, row.codec) for row in read_container_headers(store).collect()
    ] == [("t", "snappy")]


def test_reads_large_avro_header_without_loading_whole_file(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a root é%20"), avro_format())
    long_name = "field" * 9000
    write_folders(
        store,
        spark.range(1000).selectExpr(
            "'t' AS folder", f"struct(id AS {long_name}) AS record"
        ),
    )
    (local_path(store) / "t" / "other.avro").write_text(
        "no container file, and made up for the test"
    )
    with session_setting(spark, "spark.sql.sources.binaryFile.maxLength", 10):
        invalid_header, valid_header = (
            read_container_headers(store).sort("file_path").collect()[:2]
        )
    assert invalid_header.schema_text is None and long_name in valid_header.schema_text


@pytest.mark.parametrize("cores", [2, 8])
def test_sequence_file_count_depends_on_data_size_not_parallelism(
    spark, tmp_path, cores
):
    record_expr = "struct(repeat(sha2(string(id), 256), 16) AS record_text) AS record"
    with patch.object(type(spark.sparkContext), "defaultParallelism", cores):
        store = Store(spark, str(tmp_path), SequenceFiles(file_bytes=3 * 2**20))
        write_folders(
            store,
            spark.range(4096).selectExpr(
                "'t' AS folder", "id AS event_ms", record_expr
            ),
        )
    assert len(list_store_files(store)) == 2


def test_writes_requested_file_count_per_folder(spark, tmp_path):
    staging = Staging.begin(create_test_store(spark, tmp_path))
    texts = [str(i) for i in range(400)]
    staging.write(
        rows(spark, a=texts, b=texts, c=texts).selectExpr(
            "*", "hash(record) AS spread"
        ),
        {"a": 1, "b": 3, "c": 11},
    )
    staging.seal()
    staging.publish()
    assert Counter(
        path.partition("/")[0] for path in list_store_files(staging.store)
    ) == {"a": 1, "b": 3, "c": 11}


def test_only_skewed_folder_is_split_across_write_tasks(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    folder_expr = "IF(id % 1000 = 0, 'small', 'hot') AS folder"
    records_df = spark.range(0, 200_000, 1, 8).selectExpr(
        folder_expr, "struct(sha2(string(id), 256) AS a) AS record"
    )
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m"
    ):
        write_folders(store, records_df)
    file_counts = Counter(path.partition("/")[0] for path in list_store_files(store))
    assert file_counts["hot"] > 1 and file_counts["small"] == 1


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_recovery_rolls_back_or_completes_publish_after_crash_at_any_rename(
    spark, tmp_path, monkeypatch, through_hadoop
):
    if through_hadoop:
        monkeypatch.setattr(store_module, "file_system", HadoopFileSystem)
    before = {"added": "a", "emptied": "b", "swapped": "c"}
    after = {"added": "ax", "new": "y", "swapped": "z"}
    for rename_count in count():
        store = create_test_store(spark, tmp_path)
        write_folders(store, rows(spark, **before))
        staging = Staging.begin(store)
        staging.write(rows(spark, added="x", new="y", swapped="z"))
        assert read_contents(store) == before
        try:
            with crash_at_rename(store, rename_count):
                staging.seal(replace=["swapped", "emptied"])
                staging.publish()
        except SimulatedCrash:
            expected = after if staging.sealed else before
            recover(store)
            assert read_contents(store) == expected
            assert sorted(path.name for path in local_path(store).iterdir()) == list(
                expected
            )
        else:
            break
    assert rename_count == 6 and read_contents(store) == after


def test_failed_replacement_keeps_old_folder_without_blocking_others(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    write_folders(store, rows(spark, a="1", b="2"))
    staging = Staging.begin(store)
    staging.write(rows(spark, a="x", b="y"))
    staging.seal(replace=["a", "b"])
    with crash_at_rename(store, 1, OSError), pytest.raises(PublishError) as exc_info:
        staging.publish()
    assert list(exc_info.value.failures) == ["a"]
    assert read_contents(store) == {"a": "1", "b": "y"}


def test_recovery_completes_replacement_after_failed_rollback(spark, tmp_path):
    store = create_test_store(spark, tmp_path)
    write_folders(store, rows(spark, a="1"))
    staging = Staging.begin(store)
    staging.write(rows(spark, a="x"))
    staging.seal(replace=["a"])
    staging.set_aside("a")
    with patch.object(
        store.files, "rename", side_effect=OSError("made up for the test")
    ), pytest.raises(PublishError):
        staging.publish(may_keep_old=True)
    recover(store)
    assert read_contents(store) == {"a": "x"}


def test_staging_context_discards_files_on_error(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(KeyError), changing(store) as staging:
        staging.write(rows(spark, a="1"))
        raise KeyError
    assert list_store_files(store) == {}


def test_store_without_remover_retains_replaced_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    write_folders(store, rows(spark, t="a"))
    [old_file] = (tmp_path / "t").iterdir()
    staging = Staging.begin(store)
    staging.write(rows(spark, t="b"))
    staging.seal(replace=["t"])
    staging.publish()
    recover(store)
    assert read_contents(store) == {"t": "b"}
    assert [path.name for path in tmp_path.glob("_replaced/*/t/*")] == [old_file.name]


@pytest.mark.parametrize("folder", ["../outside", "a//b", "/absolute", None])
def test_rejects_folder_paths_outside_store(spark, tmp_path, folder):
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="not a folder inside the store"):
        write_folders(
            store,
            create_local_df(
                spark, [(folder, {"a": 1})], "folder string, record struct<a: int>"
            ),
        )
    assert store.topics() == [] and not (tmp_path / "outside").exists()


def test_workspace_rejects_deletes_outside_its_root(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path), "own")
    (tmp_path / "other").mkdir()
    for path in (
        tmp_path,
        tmp_path / "other",
        workspace.path("../other"),
        f"{workspace.root}-twin",
    ):
        with pytest.raises(PermissionError):
            workspace.remove(str(path))
    workspace.remove(workspace.root)
    assert [path.name for path in tmp_path.iterdir()] == ["other"]
