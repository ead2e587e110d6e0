"""Tasks that measure themselves."""

import os
import time
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from logwharf import metering
from logwharf.formats import framed_avro
from logwharf.formats.avro_reader import decode_batch
from logwharf.formats.dispatch import avro_decoders
from logwharf.frames import aggregate
from logwharf.jobs.ingest import IngestJob, IngestSettings
from logwharf.jobs.landing import Landing
from logwharf.metering import TaskMeter
from logwharf.operators.reports import write_report
from logwharf.plans.common import NOW, landed
from logwharf.session import session_setting
from logwharf.sources.file_formats import PARQUET, FileFormat
from logwharf.sources.history import RunHistory
from logwharf.sources.message_log import LogTable
from logwharf.sources.sequence_files import SequenceFiles
from logwharf.sources.tables import Tables
from tests.support.folders import list_store_files, create_test_store
from tests.support.odd_tables import (
    RECENT_MS,
    make_activity,
    encode_framed_record,
    make_log,
)
from tests.support.python_steps import python_steps_by_slice
from tests.test_ingest_job import CATALOG, event

SETTINGS = IngestSettings(task_metrics=True, audit_minutes=0)


def failing_once(rows):
    """The rows, through a step that fails the first attempt of every task after it has seen them all."""

    def fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    return rows.mapInArrow(fail, rows.schema)


class StragglerFormat(FileFormat):
    """Parquet that is written by four tasks, of which the first is slow."""

    def write(self, rows, path, files=None, meter=None):
        def delay(batches):
            time.sleep(6 * (TaskContext.get().partitionId() == 0))
            yield from batches

        dealt = rows.repartitionById(4, F.col("msg_offset").cast("int")).mapInArrow(
            delay, rows.schema
        )
        super().write(dealt, path, files, meter)


def make_job(spark, folder, log, file_format=PARQUET, **settings):
    store = create_test_store(spark, folder, file_format)
    history = RunHistory(spark, str(folder / "history"))
    return IngestJob(
        LogTable(log), CATALOG, store, history, replace(SETTINGS, **settings)
    )


def test_a_task_that_fails_or_is_computed_again_counts_once(spark):
    meter = TaskMeter(spark)
    rows = spark.range(0, 10, 1, 2).selectExpr("id % 3 AS hour", "id AS payload_bytes")
    watched = failing_once(meter.watching(rows, "'t/' || hour"))
    for _ in range(2):
        watched.write.format("noop").mode("append").save()
    reports = meter.reports().sort("task_no").collect()
    assert [row.tables for row in reports] == [[("t", 5, 10, 3)], [("t", 5, 35, 3)]]


def test_a_straggler_shows_in_the_skew(spark, tmp_path):
    slow_format = StragglerFormat("parquet", "parquet", gathers_folders=False)
    job = make_job(spark, tmp_path, make_log(spark, a=[event()] * 8), slow_format)
    [report] = (
        write_report(job.history.read(job.run(NOW), "tasks"), job.history.runs())
        .dropna()
        .collect()
    )
    assert (report.table_name, report.writes, report.files, report.tasks) == (
        "a",
        8,
        4,
        4,
    )
    assert report.max_run_s >= 4 and report.skew < 0.6


@pytest.mark.parametrize(
    ("file_format", "files"),
    [(PARQUET, 4), (SequenceFiles(), 3)],
    ids=["parquet", "sequence"],
)
def test_a_run_counts_only_what_it_read_across_slices_stops_and_retries(
    spark, tmp_path, file_format, files
):
    log = make_log(
        spark, a=[event(), event(), "{", event(-100), event(), event(2), event()]
    )
    job = make_job(
        spark,
        tmp_path,
        log,
        file_format,
        max_age_hours=72,
        pull_hours=1,
        slice_offsets=4,
    )
    job.landing = lambda catalog: replace(
        Landing.standard(catalog), rejects=failing_once
    )
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", 1):
        run_name = job.run(NOW)
    totals = job.history.totals(run_name).first()
    assert (
        totals.events_read,
        totals.undecodable,
        totals.skipped_old,
        totals.landed,
    ) == (6, 1, 1, 4)
    assert sum(row.events_read for row in job.history.task_reports().collect()) == 6
    written = write_report(
        job.history.read(run_name, "tasks"), job.history.runs()
    ).select("writes", "files")
    assert written.collect() == [(4, files)] * 2
    assert (
        sum(path.startswith("a/") for path in list_store_files(job.destination))
        == files
    )


def test_a_metered_task_decodes_in_two_python_steps_however_many_avro_record_types_it_has(
    spark, tmp_path, odd_folder
):
    versions = {"page_view": "17", "search_query": "3", "host.metrics": "12"}
    fields = make_activity(id=1, timestamp=RECENT_MS, name="load", reading=0.5)
    payloads = {
        topic: [encode_framed_record(topic, schema_id, fields)]
        for topic, schema_id in versions.items()
    }
    job = replace(
        make_job(spark, tmp_path, make_log(spark, **payloads)),
        catalog=Tables(spark, odd_folder).catalog,
    )
    with python_steps_by_slice() as steps:
        job.run(NOW)
    read = (
        job.history.task_reports()
        .selectExpr("sum(events_read)", "sum(bytes_read)")
        .first()
    )
    assert read == (3, sum(len(payload) for [payload] in payloads.values()))
    # Decoding and measuring, the two steps, are one call to Python.
    assert steps == [1]


def test_a_task_decodes_and_measures_itself_in_one_python_worker(
    spark, tmp_path, odd_folder
):
    def leaving_a_mark(function):
        def marked(*arguments):
            if task := TaskContext.get():
                (
                    tmp_path / f"{function.__name__} {task.partitionId()} {os.getpid()}"
                ).touch()
            return function(*arguments)

        return marked

    tables = Tables(spark, odd_folder)
    with (
        patch.object(framed_avro, "decode_batch", leaving_a_mark(decode_batch)),
        patch.object(metering, "_by_table", leaving_a_mark(metering._by_table)),
        Landing.standard(tables.catalog).decoded(tables.log, meter=TaskMeter(spark)),
    ):
        marks = [path.name.split() for path in tmp_path.iterdir()]
    assert {work for work, _, _ in marks} == {"decode_batch", "_by_table"}
    assert len({(task, worker) for _, task, worker in marks}) == len(
        {task for _, task, _ in marks}
    )


def assert_metering_consistent(spark, landing, log):
    """A meter changes no message, and has each in the report of the task that it was read by."""
    meter = TaskMeter(spark)
    with landing.decoded(log, meter=meter) as judged:
        metered = judged.drop("read_by").collect()
        read = aggregate(
            judged, ["read_by", "topic"], messages="count(*)", size="sum(payload_bytes)"
        ).collect()
    with landing.decoded(log) as judged:
        assert sorted(map(repr, metered)) == sorted(map(repr, judged.collect()))
    reported = (
        meter.reports().selectExpr("task_no", "inline(tables)").drop("files").collect()
    )
    assert read and sorted(reported) == sorted(read)
    assert meter.reports().count() == len({row.read_by for row in read})


@pytest.mark.parametrize("parts", [1, 3])
def test_every_message_of_any_format_counts_in_one_task(spark, odd_folder, parts):
    tables = Tables(spark, odd_folder)
    assert_metering_consistent(
        spark, Landing.standard(tables.catalog), tables.log.repartition(parts)
    )


def test_messages_count_in_the_right_task_after_a_decoder_that_shuffles(
    spark, odd_folder
):
    class Shuffling(framed_avro.FramedAvroDecoder):
        def parse(self, messages):
            return super().parse(messages.repartition(3))

    tables = Tables(spark, odd_folder)
    *others, last = avro_decoders(tables.catalog)
    landing = Landing.of_decoders(
        [*others, Shuffling(last.topics, last.registry, last.record_type)]
    )
    assert_metering_consistent(spark, landing, tables.log)


def test_a_task_that_works_through_several_measured_branches_has_one_report(spark):
    meter = TaskMeter(spark)
    rows = spark.range(0, 4, 1, 1).selectExpr("id AS payload_bytes")
    assert (
        len(
            meter.watching(rows, "'t/1'")
            .union(meter.watching(rows, "'t/2'"))
            .coalesce(1)
            .collect()
        )
        == 8
    )
    assert meter.reports().select("task_no", "tables").collect() == [
        (0, [("t", 8, 12, 2)])
    ]


def test_a_metered_task_decodes_long_messages_in_small_parts_and_counts_them_all(
    spark, tmp_path, odd_folder
):
    def decode_if_small(bodies, *arguments):
        if bodies.nbytes > 3 * 2**20:
            raise MemoryError("made up for the test")
        return decode_batch(bodies, *arguments)

    payloads = [
        encode_framed_record(
            "page_view", "17", make_activity(page=str(number).ljust(20_000))
        )
        for number in range(600)
    ]
    log = make_log(spark, page_view=payloads).coalesce(1)
    job = replace(
        make_job(spark, tmp_path, log), catalog=Tables(spark, odd_folder).catalog
    )
    with patch.object(framed_avro, "decode_batch", decode_if_small):
        run_name = job.run(NOW)
    everything = (600, sum(map(len, payloads)))
    assert (
        job.history.task_reports()
        .selectExpr("sum(events_read)", "sum(bytes_read)")
        .first()
        == everything
    )
    written = write_report(job.history.read(run_name, "tasks"), job.history.runs())
    assert written.select("writes", "payload_bytes").collect() == [everything] * 2
    assert (
        landed(job.destination, "page string")
        .filter("page = rpad(string(msg_offset), 20000)")
        .count()
        == 600
    )
