"""Run state for an ingest deployment: one folder per run, moved when the run ends.

A run writes to ``running/<name>``. A single rename to ``succeeded/<name>`` both commits its offsets and records
it in the history, so the next run can never resume from an incomplete run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from logwharf.frames import aggregate, create_local_df, with_columns
from logwharf.metering import TABLE_METRICS_TYPE
from logwharf.sources.count_files import read_count_files
from logwharf.sources.store import Remover, Store
from logwharf.sources.tables import TABLE_COLUMNS
from logwharf.sources.workspace import write_table

RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"

_RUN_NAME_FORMAT = "%Y-%m-%d-%H-%M-%S"
_COUNTER_COLUMNS = """events_read bigint, bytes_read bigint, corrupt bigint, undecodable bigint, skipped_old bigint,
    landed bigint"""
_RUN_TABLES = {
    "plan": """topic string, partition_id bigint, earliest bigint, latest bigint, start_offset bigint,
        end_offset bigint, reset string""",
    "counters": f"topic string, partition_id bigint, {_COUNTER_COLUMNS}, next_offset bigint",
    "offsets": "topic string, partition_id bigint, old_offset bigint, next_offset bigint, origin string",
    "unread": "topic string, partition_id bigint, start_offset bigint, end_offset bigint",
    "errors": "topic string, reason string, messages bigint, first struct<partition_id: bigint, msg_offset: bigint>",
    "tasks": f"""run_name string, phase string, task_no int, started_at timestamp, finished_at timestamp,
        events_read bigint, bytes_read bigint, tables {TABLE_METRICS_TYPE}""",
    "manifest": """file_path string, bucket int, topic string, partition_id bigint, records bigint,
        next_offset bigint""",
}
_TASK_KEY_COLUMNS = "run_name string, task_no int"
_TASK_TIMING_COLUMNS = f"""{_TASK_KEY_COLUMNS}, started_at timestamp, finished_at timestamp, request_ms bigint, decode_ms bigint,
    output_ms bigint"""
_PHASE_TIMING_COLUMNS = "run_name string, setup_s double, plan_s double, work_s double, commit_s double, total_s double"


def parse_run_start_time(run_name: str) -> datetime:
    """Parse a run's UTC start time from its name."""
    return datetime.strptime(run_name, _RUN_NAME_FORMAT).replace(tzinfo=UTC)


class RunHistory:
    """Tracks the runs under a root folder. Only one run may be active at a time.

    ``inherited_offsets`` supplies each partition's ``resume_offset`` until the first run succeeds, which
    lets a new deployment resume from a previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited_offsets: DataFrame | None = None,
        remover: Remover | None = None,
    ):
        self.spark = spark
        self.folders = Store(spark, root, remover=remover)
        self._inherited = inherited_offsets

    def names(self, status: str) -> list[str]:
        """List the runs with the given status, oldest first."""
        return self.folders.files.names(self.folders.path(status), folders_only=True)

    def path(self, run_name: str, entry: str, status: str = RUNNING) -> str:
        return self.folders.path(f"{status}/{run_name}/{entry}")

    def begin(self, now: datetime) -> str:
        """Start a run and return its name: the UTC start time, advanced if needed to sort after all previous runs."""
        start = now.astimezone(UTC).replace(tzinfo=None)
        if previous_runs := [
            name
            for status in (RUNNING, SUCCEEDED, FAILED)
            for name in self.names(status)
        ]:
            start = max(
                start,
                datetime.strptime(max(previous_runs), _RUN_NAME_FORMAT)
                + timedelta(seconds=1),
            )
        run_name = start.strftime(_RUN_NAME_FORMAT)
        self.folders.files.make_folder(self.folders.path(f"{RUNNING}/{run_name}"))
        return run_name

    def end(self, run_name: str, status: str) -> None:
        """Record a run's final status by moving its folder."""
        self.folders.files.rename(
            self.folders.path(f"{RUNNING}/{run_name}"),
            self.folders.path(f"{status}/{run_name}"),
        )

    def has(self, run_name: str, table: str) -> bool:
        return bool(self.folders.files.names(self.path(run_name, table)))

    def add(self, run_name: str, table: str, df: DataFrame) -> None:
        """Atomically append rows to a table of an active run."""
        part_id = uuid.uuid4().hex
        write_table(df, self.path(run_name, f"_{part_id}"))
        self.folders.files.rename(
            self.path(run_name, f"_{part_id}"),
            self.path(run_name, f"{table}/{part_id}"),
        )

    def note(self, run_name: str, table: str, row: Mapping[str, object]) -> None:
        """Append one metrics row to 'task_times', 'phase_times' or 'totals' without running a Spark job."""
        part_id = uuid.uuid4().hex
        self.folders.files.create_text(
            self.path(run_name, f"_{part_id}"),
            json.dumps({"run_name": run_name, **row}),
        )
        self.folders.files.rename(
            self.path(run_name, f"_{part_id}"),
            self.path(run_name, f"{table}/{part_id}.json"),
        )

    def read(self, run_name: str, table: str, status: str = SUCCEEDED) -> DataFrame:
        """Read a run table: 'plan', 'offsets', 'manifest', 'tasks', 'unread', or per-slice 'counters' or 'errors'."""
        return self._reader(_RUN_TABLES[table]).parquet(
            *self._if_present(self.path(run_name, table, status))
        )

    def task_reports(self) -> DataFrame:
        """Return task metrics for successful runs in the ``task_reports`` schema.

        Rows represent Spark's decode and write tasks where those were instrumented, and a run's slices otherwise.
        """
        timings = self._reader(_TASK_TIMING_COLUMNS).json(
            self._of_every_run("task_times")
        )
        counters = self._reader(
            f"{_TASK_KEY_COLUMNS}, {_RUN_TABLES['counters']}"
        ).parquet(*self._of_every_run("counters"))
        task_key = ["run_name", "task_no"]
        totals = aggregate(
            counters,
            task_key,
            events_read="sum(events_read)",
            bytes_read="sum(bytes_read)",
        )
        metrics = self._reader(_RUN_TABLES["tasks"]).parquet(
            *self._of_every_run("tasks")
        )
        duration_ms = "(unix_micros(finished_at) - unix_micros(started_at)) DIV 1000"
        durations = {
            f"{phase}_ms": f"IF(phase = '{phase}', {duration_ms}, 0)"
            for phase in ("decode", "output")
        }
        reports = (
            timings.join(totals, task_key, "left")
            .unionByName(with_columns(metrics, **durations), True)
            .fillna(0)
        )
        reports_with_id = with_columns(
            reports, task_id="xxhash64(run_name, phase, task_no, started_at)"
        )
        return reports_with_id.select(
            StructType.fromDDL(TABLE_COLUMNS["task_reports"]).names
        )

    def totals(self, run_name: str) -> DataFrame:
        """Return one row summing the counters observed during the writes of a successful run with task metrics."""
        slices = self._reader(_COUNTER_COLUMNS).json(
            self._if_present(self.path(run_name, "totals", SUCCEEDED))
        )
        return aggregate(
            slices, [], **{name: f"coalesce(sum({name}), 0)" for name in slices.columns}
        )

    def phase_times(self) -> DataFrame:
        """Return per-phase and total seconds for each successful run, except those completed by another run."""
        return self._reader(_PHASE_TIMING_COLUMNS).json(
            self._of_every_run("phase_times")
        )

    def _reader(self, schema: str) -> DataFrameReader:
        return self.spark.read.schema(schema).option("recursiveFileLookup", True)

    def _of_every_run(self, table: str) -> list[str]:
        return [
            path
            for name in self.names(SUCCEEDED)
            for path in self._if_present(self.path(name, table, SUCCEEDED))
        ]

    def count_files(self, run_name: str, status: str = SUCCEEDED) -> DataFrame:
        """Read the audit counts written by a run."""
        return read_count_files(
            self.spark,
            self._if_present(self.path(run_name, "counts", status)),
            run_name,
        )

    def _if_present(self, path: str) -> list[str]:
        return [path] if self.folders.files.exists(path) else []

    def resume_offsets(self) -> DataFrame:
        """Return the ``resume_offset`` of every partition that has one."""
        if successful_runs := self.names(SUCCEEDED):
            offsets = self.read(successful_runs[-1], "offsets")
            return offsets.selectExpr(
                "topic", "partition_id", "next_offset AS resume_offset"
            )
        if self._inherited is not None:
            return self._inherited
        return create_local_df(
            self.spark, [], "topic string, partition_id bigint, resume_offset bigint"
        )

    def runs(self) -> DataFrame:
        """Return successful and failed runs in the ``ingest_runs`` schema."""
        rows = []
        for status in (SUCCEEDED, FAILED):
            for name in self.names(status):
                usage = self.folders.files.usage(self.folders.path(f"{status}/{name}"))
                rows.append(
                    (
                        name,
                        status,
                        parse_run_start_time(name),
                        usage.files,
                        usage.folders,
                    )
                )
        return create_local_df(self.spark, rows, TABLE_COLUMNS["ingest_runs"])
