"""Incremental ingest job: plan offset ranges, write new messages to the store, and commit the offsets."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from logwharf.frames import aggregate, pinned, union_all, with_columns
from logwharf.functions.clock import DEFAULT_ZONE, HOUR_MS, MINUTE_MS, epoch_ms
from logwharf.functions.messages import PARTITION_KEY
from logwharf.functions.paths import HOURLY
from logwharf.functions.sql import literal
from logwharf.jobs.landing import Landing
from logwharf.jobs.publish_audit import AuditPublisher
from logwharf.jobs.pull import (
    FIRST_SLICE_OFFSETS,
    SLICE_OFFSETS,
    OffsetRangeSlicer,
    PullLimits,
)
from logwharf.metering import TaskMeter
from logwharf.operators.audit import count_events, with_audit_source
from logwharf.operators.offsets import merge_offsets, plan_offsets
from logwharf.operators.outcomes import summarize_errors, compute_partition_counters
from logwharf.operators.partitioning import by_ad_table, by_hour, by_topic_settings
from logwharf.operators.topics import select_topics
from logwharf.sources.catalog import PAYLOAD_FORMATS, Catalog
from logwharf.sources.count_files import write_count_files
from logwharf.sources.history import (
    FAILED,
    RUNNING,
    SUCCEEDED,
    RunHistory,
    parse_run_start_time,
)
from logwharf.sources.message_log import MessageLog
from logwharf.sources.staging import Staging
from logwharf.sources.store import FILE_PATH, ORIGIN, QUARANTINE, Store

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestSettings:
    """Topic selection, read limits, output partitioning and audit settings for an ingest run.

    Attributes:
        allow, deny: patterns matched against the full topic name. An empty allowlist allows every topic.
        formats: read only topics with these payload formats. A custom format needs its own landing pipeline.
        topic_limits: whether to apply the per-topic ``max_rows`` and ``move_to_latest`` settings.
        move_all_to_latest: skip the backlog of every topic.
        max_age_hours: skip events older than this. Their offsets are still committed.
        stop_at_corrupt: stop reading a partition after its first corrupt message.
        pull_hours: stop reading a partition after this many hours of event time.
        max_open_files: stop reading a partition once its records have opened this many output files.
        max_minutes: start no new slices after this many minutes, and commit what has been landed.
        slice_offsets: number of offsets decoded and cached at a time across all partitions, regardless of backlog.
        first_slice_offsets: initial slice size when ``pull_hours``, ``max_open_files`` or ``max_minutes`` is set.
        time_patterns: per-topic overrides of the time format for JSON topics. A topic with a malformed pattern is
            skipped, and its offsets are left unchanged.
        keep_versions: write framed Avro in its writer schema, deferring schema resolution to compaction.
        route_ads: fan ad server topics out to the ad tables instead of landing them by topic.
        bucket_files: write separate files per user bucket in each ad table hour, instead of sorting by bucket.
        topic_partitioning: partition by each topic's own granularity and time zone instead of hourly in ``zone``.
        audit_minutes: window size of the audit counts; 0 disables them.
        ignore_all_sources: omit the server and service from the audit counts of every topic.
        publish_audit: publish the audit counts through the job's ``publisher`` at the end of each run.
        manifest: read back the published files at the end of each run and store a manifest of them.
        task_metrics: collect metrics per decode and write task instead of timing whole slices.
    """

    allow: Sequence[str] = ()
    deny: Sequence[str] = ()
    formats: Sequence[str] = PAYLOAD_FORMATS
    topic_limits: bool = True
    move_all_to_latest: bool = False
    max_age_hours: float | None = None
    stop_at_corrupt: bool = True
    pull_hours: float | None = None
    max_open_files: int | None = None
    max_minutes: float | None = None
    slice_offsets: int = SLICE_OFFSETS
    first_slice_offsets: int = FIRST_SLICE_OFFSETS
    time_patterns: Mapping[str, str] = field(default_factory=dict)
    keep_versions: bool = False
    route_ads: bool = False
    bucket_files: bool = False
    topic_partitioning: bool = False
    zone: str = DEFAULT_ZONE
    audit_minutes: int = 10
    ignore_all_sources: bool = False
    publish_audit: bool = False
    manifest: bool = False
    task_metrics: bool = False

    def selected(self, spark: SparkSession, catalog: Catalog) -> Catalog:
        """Filter the catalog to decodable topics that match the configured formats and allow/deny patterns."""
        for topic, error in self.time_problems(spark, catalog).items():
            _log.error("topic %s is not read: %s", topic, error)
        catalog = catalog.with_time_patterns(self.time_patterns)
        custom_formats = set(self.formats) - set(PAYLOAD_FORMATS)
        decodable = (
            catalog.of_formats(*self.formats).known_topics
            + catalog.of_formats(*custom_formats).names
        )
        return catalog.of_topics(select_topics(spark, decodable, self.allow, self.deny))

    def time_problems(self, spark: SparkSession, catalog: Catalog) -> dict[str, str]:
        """Return the error for each topic that is excluded only because its time pattern is invalid."""
        errors = (
            catalog.with_time_patterns(self.time_patterns)
            .of_formats(*self.formats)
            .time_problems
        )
        return {
            topic: errors[topic]
            for topic in errors and select_topics(spark, errors, self.allow, self.deny)
        }

    def cutoff_ms(self, now: datetime) -> int | None:
        """Return the earliest accepted event time in epoch milliseconds, or None if there is no age limit."""
        return (
            None
            if self.max_age_hours is None
            else epoch_ms(now - timedelta(hours=self.max_age_hours))
        )

    def landing(self, catalog: Catalog, layer: str = HOURLY) -> Landing:
        """Build a pipeline that writes to ``layer`` using the built-in decoders and the configured partitioners."""
        by_topic = partial(by_topic_settings, catalog=catalog, layer=layer)
        partitioner = (
            by_topic
            if self.topic_partitioning
            else partial(by_hour, zone=self.zone, layer=layer)
        )
        by_table = partial(
            by_ad_table, zone=self.zone, layer=layer, bucket_files=self.bucket_files
        )
        effective_catalog = catalog.with_time_patterns(self.time_patterns)
        return Landing.standard(
            effective_catalog,
            partitioner,
            by_table if self.route_ads else None,
            self.keep_versions,
        )

    def pull(self, log: MessageLog, plan: DataFrame) -> OffsetRangeSlicer:
        """Build a slicer for the plan. Slices start small if the run is expected to stop early."""
        stops_early = (
            self.pull_hours or self.max_open_files or self.max_minutes is not None
        )
        return OffsetRangeSlicer(
            log,
            plan,
            self.first_slice_offsets if stops_early else self.slice_offsets,
            self.slice_offsets,
        )

    def limits(self) -> PullLimits:
        return PullLimits(
            self.stop_at_corrupt,
            int((self.pull_hours or 0) * HOUR_MS),
            self.max_open_files,
        )


class PhaseTimer:
    """Measures the duration of consecutive phases, in seconds."""

    def __init__(self) -> None:
        self.laps: dict[str, float] = {}
        self._started = time.monotonic()

    @property
    def elapsed(self) -> float:
        return time.monotonic() - self._started

    def lap(self, phase: str) -> None:
        """Record the duration of ``phase``, measured from the end of the previous phase."""
        self.laps[phase] = self.elapsed - sum(self.laps.values())


@dataclass(frozen=True)
class _ActiveRun:
    name: str
    now: datetime
    watch: PhaseTimer
    staging: Staging
    limits: PullLimits

    @property
    def time(self) -> str:
        return (
            parse_run_start_time(self.name) + timedelta(seconds=self.watch.elapsed)
        ).isoformat()

    def own_tasks(self, reports: DataFrame, phase: str) -> DataFrame:
        """Tag task reports with the run and phase, and rebase their timestamps on the start time in the run name."""
        shift_us = 1000 * epoch_ms(parse_run_start_time(self.name)) - int(
            1e6 * (time.time() - self.watch.elapsed)
        )
        times = {
            f"{event}_at": f"timestamp_micros({event}_us + {shift_us}L)"
            for event in ("started", "finished")
        }
        return with_columns(
            reports, run_name=literal(self.name), phase=literal(phase), **times
        )


@dataclass
class IngestJob:
    """Ingests every message exactly once, across any number of runs and crashes.

    A run has three phases. ``stage`` writes all output to a staging area, ``publish`` moves the data into the
    destination, and ``commit`` writes the offsets and records the run in the history. The history must be
    on the destination's file system. ``landing`` overrides the built-in decoders and partitioners. ``clock``
    returns seconds, and is read at the start of a run and after each slice to enforce the time limit.
    """

    log: MessageLog
    catalog: Catalog
    destination: Store
    history: RunHistory
    settings: IngestSettings = IngestSettings()
    landing: Callable[[Catalog], Landing] | None = None
    publisher: AuditPublisher | None = None
    clock: Callable[[], float] = time.monotonic

    def run(self, now: datetime) -> str:
        """Recover any interrupted runs, then execute a new run and return its name."""
        timer = PhaseTimer()
        self.recover()
        run_name = self.stage(now, timer)
        self.publish(run_name)
        self.commit(run_name, timer)
        return run_name

    def recover(self) -> None:
        """Complete interrupted runs that were fully staged, as they may be partly published. Mark the rest failed."""
        for run_name in self.history.names(RUNNING):
            if self._staging(run_name).sealed:
                _log.warning("finishing run %s, which was cut short", run_name)
                self.publish(run_name)
                self.commit(run_name)
            else:
                _log.warning(
                    "run %s died before publishing anything; its messages are read again",
                    run_name,
                )
                self.history.end(run_name, FAILED)

    def stage(self, now: datetime, timer: PhaseTimer | None = None) -> str:
        """Start a run, write its offset plan, and stage the planned ranges slice by slice within the read limits."""
        settings = self.settings
        timer = timer or PhaseTimer()
        start_time = self.clock()
        if settings.publish_audit and not self.publisher:
            raise ValueError("publish_audit needs a publisher")
        if settings.manifest and not self.destination.format.keeps_fields:
            raise ValueError(
                "a manifest needs a file format that keeps each record's origin"
            )
        run_name = self.history.begin(now)
        catalog = settings.selected(self.history.spark, self.catalog)
        timer.lap("setup")

        limits = catalog if settings.topic_limits else Catalog()
        bounds = self.log.bounds(catalog.names)
        resume_offsets = self._start_from()
        self.history.add(
            run_name,
            "plan",
            plan_offsets(bounds, resume_offsets, limits, settings.move_all_to_latest),
        )
        plan = self.history.read(run_name, "plan", RUNNING)
        slicer = settings.pull(self.log, plan)
        timer.lap("plan")

        with self._staging(run_name).discarded_on_failure() as staging:
            run = _ActiveRun(run_name, now, timer, staging, settings.limits())
            for task_no, (messages, topics) in enumerate(slicer):
                if not (
                    pipeline := self._landing(catalog.of_topics(topics))
                ).partitioners:
                    break
                slicer.advance(self._stage_slice(run, task_no, pipeline, messages))
                if (
                    settings.max_minutes is not None
                    and self.clock() - start_time >= 60 * settings.max_minutes
                ):
                    break
            if unread := slicer.unread():
                self.history.add(run_name, "unread", unread)
            if task_reports := staging.task_reports():
                self.history.add(
                    run_name, "tasks", run.own_tasks(union_all(task_reports), "output")
                )
            self._seal(staging, plan, catalog)
        timer.lap("work")
        return run_name

    def publish(self, run_name: str) -> None:
        """Move a run's staged records and quarantined messages into the destination."""
        self._staging(run_name).publish()

    def commit(self, run_name: str, timer: PhaseTimer | None = None) -> None:
        """Write a published run's offsets and reports, then mark it as succeeded. Every step is safe to retry."""
        history = self.history
        if not history.has(run_name, "offsets"):
            history.add(run_name, "offsets", self._offsets(run_name))
        if self.settings.manifest and not history.has(run_name, "manifest"):
            history.add(run_name, "manifest", self._manifest(run_name))
        if self.settings.publish_audit:
            self.publisher.publish(history.count_files(run_name, RUNNING))
        if timer:
            timer.lap("commit")
            durations = timer.laps | {"total": timer.elapsed}
            history.note(
                run_name,
                "phase_times",
                {f"{phase}_s": seconds for phase, seconds in durations.items()},
            )
        history.end(run_name, SUCCEEDED)

    def _start_from(self) -> DataFrame:
        return self.history.resume_offsets()

    def _seal(self, staging: Staging, plan: DataFrame, catalog: Catalog) -> None:
        staging.seal()

    def _staging(self, run_name: str) -> Staging:
        return Staging(
            self.destination,
            self.history.path(run_name, "staging"),
            self.settings.task_metrics,
        )

    def _landing(self, catalog: Catalog) -> Landing:
        return (
            self.landing(catalog)
            if self.landing
            else self.settings.landing(catalog, self.destination.layers.hourly)
        )

    def _stage_slice(
        self, run: _ActiveRun, task_no: int, pipeline: Landing, messages: DataFrame
    ) -> DataFrame:
        """Stage a slice within the read limits, store its counters and timings, and return per-partition progress."""
        settings = self.settings
        history = self.history
        timer = PhaseTimer()
        started_at = run.time
        meter, observation = (
            (TaskMeter(history.spark), Observation())
            if settings.task_metrics
            else (None, None)
        )

        def write_counters(outcomes: DataFrame) -> DataFrame:
            counters = pinned(
                compute_partition_counters(
                    outcomes,
                    *(["read_by"] if meter else []),
                    stopped="bool_or(stopped)",
                )
            )
            history.add(
                run.name,
                "counters",
                with_columns(
                    counters, run_name=literal(run.name), task_no=str(task_no)
                ),
            )
            return counters

        def write_errors(outcomes: DataFrame) -> None:
            history.add(run.name, "errors", summarize_errors(outcomes))

        def write_audit_counts(outcomes: DataFrame) -> None:
            audit_ms = settings.audit_minutes * MINUTE_MS
            landed = with_audit_source(
                outcomes.filter("outcome = 'landed'"),
                self.catalog,
                settings.ignore_all_sources,
            )
            errors = aggregate(outcomes, ["topic"], error_count="count(reason)")
            counts = union_all(
                [count_events(landed, audit_ms), errors], fill_missing=True
            )
            write_count_files(
                counts,
                history.path(run.name, f"counts/{task_no}"),
                audit_ms,
                epoch_ms(run.now),
            )

        bookkeeping = [
            write_counters,
            write_errors,
            *([write_audit_counts] if settings.audit_minutes else []),
        ]
        with pipeline.decoded(
            messages, settings.cutoff_ms(run.now), meter
        ) as classified:
            timer.lap("decode")
            within_limits = run.limits.within(classified, pipeline.files_written)
            timer.lap("request")
            counters, *_ = pipeline.write(
                within_limits, run.staging, run.name, bookkeeping, observation
            )
            timer.lap("output")
        if meter:
            sum_exprs = {name: f"sum({name})" for name in ("events_read", "bytes_read")}
            tasks = meter.reports().join(
                aggregate(counters, ["read_by AS task_no"], **sum_exprs),
                "task_no",
                "left",
            )
            history.add(
                run.name, "tasks", run.own_tasks(tasks.drop("tables"), "decode")
            )
            history.note(run.name, "totals", observation.get)
            return aggregate(
                counters,
                PARTITION_KEY,
                next_offset="max(next_offset)",
                stopped="bool_or(stopped)",
            )
        times = {
            f"{phase}_ms": int(1000 * seconds) for phase, seconds in timer.laps.items()
        }
        history.note(
            run.name,
            "task_times",
            dict(times, task_no=task_no, started_at=started_at, finished_at=run.time),
        )
        return counters

    def _offsets(self, run_name: str) -> DataFrame:
        plan, unread, counters = (
            self.history.read(run_name, name, RUNNING)
            for name in ("plan", "unread", "counters")
        )
        progress = plan.join(
            unread.selectExpr(*PARTITION_KEY, "start_offset AS reached"),
            list(PARTITION_KEY),
            "left",
        )
        consumed_ranges = with_columns(
            progress, end_offset="coalesce(reached, end_offset)"
        )
        return merge_offsets(self.history.resume_offsets(), consumed_ranges, counters)

    def _manifest(self, run_name: str) -> DataFrame:
        """Read back the run's published files and return one row per file and log partition with records in it."""
        folders = set(self._staging(run_name).folders) - {QUARANTINE}
        published = self.destination.read(f"{ORIGIN}, bucket int", folders).selectExpr(
            "*", "record._origin.*"
        )
        return aggregate(
            published.filter(f"run_name = {literal(run_name)}"),
            [
                f"{FILE_PATH} AS file_path",
                "coalesce(record.bucket, 0) AS bucket",
                *PARTITION_KEY,
            ],
            records="count(*)",
            next_offset="max(msg_offset) + 1",
        )
