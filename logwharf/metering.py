"""Collect per-task metrics during execution, without an extra pass over the data."""

from __future__ import annotations

import threading
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, count
from typing import Protocol

import pyarrow as pa
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from logwharf.frames import create_local_df

TABLE_METRICS_TYPE = "array<struct<table_name: string, records: bigint, payload_bytes: bigint, files: bigint>>"

_Batches = Iterator[tuple[pa.Array, ...]]
_BatchFunction = Callable[[_Batches], Iterator[pa.Array]]

# PySpark's accumulator ID assignment is not thread-safe.
_creation_lock = threading.Lock()


class Meter(Protocol):
    """Collects metrics inside write tasks, from each row's ``folder`` and the columns listed in ``columns``."""

    columns: Sequence[str]

    def watching(
        self, rows: DataFrame, dir_expr: str, max_rows_per_file: int = 0
    ) -> DataFrame:
        """Return the same rows, instrumented to collect metrics. See ``TaskMeter.task_no`` for the other arguments."""


class _LastAttemptAccumulatorParam(AccumulatorParam):
    """Accumulates reports by partition ID and step. A retry overwrites the earlier report to avoid double counting."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, reports: dict, more: dict) -> dict:
        reports.update(more)
        return reports


class TaskMeter:
    """Collects a small metrics report per task of a stage. Sends two narrow columns to Python, never full records."""

    columns = ("payload_bytes",)

    def __init__(self, spark: SparkSession):
        self._spark, self._steps = spark, count()
        with _creation_lock:
            self._reports = spark.sparkContext.accumulator(
                {}, _LastAttemptAccumulatorParam()
            )

    def task_no(self, dir_expr: str, max_rows_per_file: int = 0) -> Column:
        """Return a column of Spark partition IDs that records row counts and ``payload_bytes`` when evaluated.

        ``dir_expr`` is a SQL expression for the row's output directory, whose first segment is the table name. A task
        writes one file per directory, or ``ceil(rows / max_rows_per_file)`` files if that limit is positive.
        """
        track_batches = self._new_step(max_rows_per_file)

        def measure(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for directories, _ in track_batches(batches):
                yield _partition_id_array(len(directories))

        return self._call(measure, IntegerType(), dir_expr)

    def alongside(
        self,
        dir_expr: str,
        batch_func: _BatchFunction,
        return_type: StructType,
        *args: Column,
    ) -> Column:
        """Apply ``batch_func`` to Arrow batches of ``args`` and add a ``task_no`` field to the resulting structs.

        Metrics are collected in the same Python worker; a separate ``task_no`` call would need a second process per
        task. A null struct becomes a struct whose fields are all null except ``task_no``.
        """
        track_batches = self._new_step()
        output_schema = StructType(
            [*return_type, StructField("task_no", IntegerType())]
        )

        def measure(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for result in batch_func(batch[2:] for batch in track_batches(batches)):
                yield pa.StructArray.from_arrays(
                    [*result.flatten(), _partition_id_array(len(result))],
                    output_schema.names,
                )

        return self._call(measure, output_schema, dir_expr, *args)

    def watching(
        self, rows: DataFrame, dir_expr: str, max_rows_per_file: int = 0
    ) -> DataFrame:
        return rows.filter(self.task_no(dir_expr, max_rows_per_file) >= 0)

    def reports(self) -> DataFrame:
        """Return each non-empty task's start time, last-row time and per-table metrics. Call after the job finishes."""
        reports_by_task = defaultdict(list)
        for (partition_id, _), report in self._reports.value.items():
            reports_by_task[partition_id].append(report)
        rows = []
        for partition_id, step_reports in reports_by_task.items():
            start_times, end_times, table_metrics = zip(*step_reports)
            rows.append(
                (
                    partition_id,
                    min(start_times),
                    max(end_times),
                    _by_table(chain(*table_metrics)),
                )
            )
        return create_local_df(
            self._spark,
            rows,
            f"task_no int, started_us long, finished_us long, tables {TABLE_METRICS_TYPE}",
        )

    def _call(
        self,
        measure: _BatchFunction,
        return_type: DataType,
        dir_expr: str,
        *args: Column,
    ) -> Column:
        udf = F.arrow_udf(measure, return_type).asNondeterministic()
        return udf(F.expr(f"coalesce({dir_expr}, '')"), *self.columns, *args)

    def _new_step(self, max_rows_per_file: int = 0) -> Callable[[_Batches], _Batches]:
        """Create a pass-through function that reports metrics after the last batch.

        The first two arrays of each batch must be output directories and payload sizes. Each step reports separately
        because one task may process several branches of a union.
        """
        reports = self._reports
        step_id = next(self._steps)

        def track_batches(batches: _Batches) -> _Batches:
            started_us = time.time_ns() // 1000
            partition_id = TaskContext.get().partitionId()
            row_counts, byte_counts = Counter(), Counter()
            for batch in batches:
                by_directory = pa.table(list(batch[:2]), ["place", "size"]).group_by(
                    "place", use_threads=False
                )
                for stats in by_directory.aggregate(
                    [([], "count_all"), ("size", "sum")]
                ).to_pylist():
                    row_counts[stats["place"]] += stats["count_all"]
                    byte_counts[stats["place"]] += stats["size_sum"] or 0
                yield batch
            if row_counts:
                file_counts = {
                    path: (
                        -(-num_rows // max_rows_per_file)
                        if max_rows_per_file > 0
                        else 1
                    )
                    for path, num_rows in row_counts.items()
                }
                table_metrics = _by_table(
                    (path, row_counts[path], byte_counts[path], file_counts[path])
                    for path in row_counts
                )
                reports.add(
                    {
                        (partition_id, step_id): (
                            started_us,
                            time.time_ns() // 1000,
                            table_metrics,
                        )
                    }
                )

        return track_batches


def _partition_id_array(rows: int) -> pa.Array:
    return pa.repeat(pa.scalar(TaskContext.get().partitionId(), pa.int32()), rows)


def _by_table(tallies: Iterable[tuple]) -> list[tuple]:
    metrics_by_table = defaultdict(list)
    for path, *metrics in tallies:
        metrics_by_table[path.partition("/")[0]].append(metrics)
    return [
        (table, *map(sum, zip(*metrics))) for table, metrics in metrics_by_table.items()
    ]
