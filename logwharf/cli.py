"""Command-line interface: ``logwharf <command> --settings FILE [--set section.name=value ...]``.

Each job prints its report as JSON lines and exits with status 1 if any row has a non-null ``error``.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from logwharf.frames import broadcast_if_small, create_local_df
from logwharf.functions.clock import local_day
from logwharf.installation import AppContext
from logwharf.jobs.backfill import BackfillJob
from logwharf.jobs.bulk_load import append_to_topic, bulk_load, read_lines
from logwharf.jobs.expire import expire_daily, expire_history, expire_hourly
from logwharf.jobs.replay import replay_errors, filter_to_error_ranges
from logwharf.jobs.retract import RetractionJob
from logwharf.jobs.upkeep import run_maintenance
from logwharf.jobs.user_tables import UserTables
from logwharf.operators.compaction import DayWindow
from logwharf.operators.offsets import get_partition_bounds
from logwharf.operators.outcomes import compute_topic_counters
from logwharf.operators.reports import timing_report, write_report
from logwharf.plans import all_queries
from logwharf.session import build_session
from logwharf.settings import Settings, SettingsError
from logwharf.sources.catalog import JSON
from logwharf.sources.filesystem import file_system
from logwharf.sources.history import SUCCEEDED
from logwharf.sources.store import Store
from logwharf.sources.versioned_store import VersionedStore
from logwharf.sources.workspace import write_table
from logwharf.streaming.landing import start_landing
from logwharf.streaming.sinks import StoreSink

Reports = list[DataFrame]


def _build_run_reports(site: AppContext, run_name: str) -> Reports:
    counters_df = compute_topic_counters(
        site.history.read(run_name, "plan"), site.history.read(run_name, "counters")
    )
    topic_errors = site.settings.ingest.time_problems(site.spark, site.load_catalog())
    return [
        counters_df,
        create_local_df(site.spark, topic_errors.items(), "topic string, error string"),
    ]


def _resolve_run_name(site: AppContext, options: argparse.Namespace) -> str:
    if run_name := options.run or max(site.history.names(SUCCEEDED), default=None):
        return run_name
    raise SettingsError("no run has succeeded yet")


def _preflight(site: AppContext, options: argparse.Namespace) -> Reports:
    """try the time formats in preflight.candidates on the JSON topics, landing nothing"""
    catalog = site.load_catalog().of_formats(JSON)
    log = site.log
    full_ranges_df = log.bounds(catalog.names).selectExpr(
        "*", "earliest AS start_offset", "latest AS end_offset"
    )
    messages_df = log.read(broadcast_if_small(full_ranges_df), catalog.names)
    return [
        site.settings.preflight.report(messages_df, catalog).sort("topic", "candidate")
    ]


def _ingest(site: AppContext, options: argparse.Namespace) -> Reports:
    """land what is new in the log and commit the progress"""
    return _build_run_reports(site, site.ingest_job().run(options.now))


def _backfill(site: AppContext, options: argparse.Namespace) -> Reports:
    """ingest the topics in ingest.allow again from their start, replacing their hour folders"""
    if not site.settings.ingest.allow:
        raise SettingsError("name the topics to rewind in ingest.allow")
    return _build_run_reports(site, site.ingest_job(BackfillJob).run(options.now))


def _retract(site: AppContext, options: argparse.Namespace) -> Reports:
    """take the records that a backfill has moved to another day out of their former daily folders"""
    job = RetractionJob(site.store, site.daily_store, site.load_catalog().registry)
    return [job.run(_resolve_run_name(site, options), options.tables or None)]


def _stream(site: AppContext, options: argparse.Namespace) -> Reports:
    """land messages continuously, or without an interval until caught up"""
    sink = StoreSink(site.store, site.state("stream"), options.interval)
    start_landing(
        site.message_stream(), sink, site.load_catalog, site.settings.ingest
    ).awaitTermination()
    return []


def _replay(site: AppContext, options: argparse.Namespace) -> Reports:
    """try the quarantined messages again"""
    errors_df = site.store.quarantine(
        "run_name string, topic string, partition_id bigint, msg_offset bigint"
    )
    landing = partial(site.settings.ingest.landing, layer=site.store.layers.hourly)
    outcomes_df = replay_errors(
        errors_df,
        filter_to_error_ranges(site.log, errors_df),
        site.load_catalog(),
        site.store,
        landing,
    )
    return [outcomes_df.groupBy("topic", "outcome").count()]


def _compact(site: AppContext, options: argparse.Namespace) -> Reports:
    """rebuild the daily folders that are missing or out of date"""
    return [
        site.compaction_job().run(local_day(options.now, site.settings.ingest.zone))
    ]


def _expire_hourly(site: AppContext, options: argparse.Namespace) -> Reports:
    """list the hourly folders that are due; a versioned store also drops them from its next version"""
    retention = site.settings.hourly_retention
    zone = site.settings.ingest.zone
    report_df = expire_hourly(
        site.store, options.now, retention, zone=zone, daily_store=site.daily_store
    )
    return [report_df.filter("action <> 'keep'")]


def _expire_daily(site: AppContext, options: argparse.Namespace) -> Reports:
    """list the daily folders that have expired; a versioned store also drops them from its next version"""
    retention = site.settings.daily_retention
    zone = site.settings.ingest.zone
    return [
        expire_daily(
            site.daily_store, options.now, retention, site.load_catalog(), zone=zone
        ).filter("expired")
    ]


def _expire_history(site: AppContext, options: argparse.Namespace) -> Reports:
    """list the past runs that exceed the history's quota"""
    return [
        expire_history(site.history, site.settings.history_retention).filter("removed")
    ]


def _get_versioned_store(
    site: AppContext, options: argparse.Namespace
) -> VersionedStore:
    if not site.settings.files.versioned:
        raise SettingsError("files.versioned is not set")
    return site.daily_store if options.daily else site.store


def _versions(site: AppContext, options: argparse.Namespace) -> Reports:
    """list the versions of a versioned store with their times and sizes"""
    return [_get_versioned_store(site, options).history().sort("version")]


def _restore(site: AppContext, options: argparse.Namespace) -> Reports:
    """commit a version in which some folders are as they were in an earlier one"""
    store = _get_versioned_store(site, options)
    if options.version not in store.numbers():
        raise SettingsError(f"the store has no version {options.version}")
    store.restore(options.version, options.folders)
    return [store.history().filter(f"version = {store.number}")]


def _expire_versions(site: AppContext, options: argparse.Namespace) -> Reports:
    """list the older versions and the files that only they need, in the order in which to delete them"""
    store = _get_versioned_store(site, options)
    return [
        create_local_df(
            site.spark,
            [(store.path(path),) for path in store.clean(options.keep)],
            "path string",
        )
    ]


def _maintenance(site: AppContext, options: argparse.Namespace) -> Reports:
    """ingest, compact, and list the hourly and daily folders that are due"""
    hourly_retention = site.settings.hourly_retention
    daily_retention = site.settings.daily_retention
    result = run_maintenance(
        site.ingest_job(),
        site.compaction_job(),
        hourly_retention,
        daily_retention,
        options.now,
    )
    retention_reports = [
        result.hourly_retention.filter("action <> 'keep'"),
        result.daily_retention.filter("expired"),
    ]
    return [
        *_build_run_reports(site, result.run_name),
        result.compaction,
        *retention_reports,
    ]


def _publish_audit(site: AppContext, options: argparse.Namespace) -> Reports:
    """send a run's audit counts, once, to the broker, or without one to an outbox table in the state folder"""
    count_files = site.history.count_files(_resolve_run_name(site, options))
    return [
        site.publisher.publish(count_files).selectExpr("*", "'unreadable' AS error")
    ]


def _stream_audit(site: AppContext, options: argparse.Namespace) -> Reports:
    """publish each audit count once, when its window closes, to tables in the state folder"""
    sink = StoreSink(
        Store(site.spark, site.state("audit_windows")),
        site.state("audit_stream"),
        options.interval,
    )
    site.settings.audit_windows.start(
        site.message_stream(), sink, site.load_catalog()
    ).awaitTermination()
    return []


def _publish_tables(site: AppContext, options: argparse.Namespace) -> Reports:
    """add the recent landed records of the user-keyed ad tables to named tables in Spark's catalog"""
    zone = site.settings.ingest.zone
    tables = UserTables(
        site.spark, site.settings.paths.require("user_tables"), options.prefix, zone
    )
    tables.publish_landed(
        site.store, DayWindow.ending(local_day(options.now, zone), options.days)
    )
    return []


def _writes(site: AppContext, options: argparse.Namespace) -> Reports:
    """report records, files, task times and skew per table of a run with ingest.task_metrics"""
    tasks_df = site.history.read(_resolve_run_name(site, options), "tasks")
    return [write_report(tasks_df, site.history.runs()).sort("table_name")]


def _timings(site: AppContext, options: argparse.Namespace) -> Reports:
    """report where the time of each succeeded run went"""
    task_timings_df = timing_report(site.history.task_reports(), site.history.runs())
    return [
        site.history.phase_times()
        .join(task_timings_df, "run_name", "full")
        .sort("run_name")
    ]


def _bulk_load(site: AppContext, options: argparse.Namespace) -> Reports:
    """load a folder of text files, line by line, into a topic of a new or an existing log table"""
    lines_df = read_lines(site.spark, options.folder)
    if file_system(site.spark, options.output).exists(options.output):
        return [
            append_to_topic(
                lines_df, options.topic, options.output, options.now, options.partitions
            )
        ]
    return [
        get_partition_bounds(
            bulk_load(
                lines_df, options.topic, options.output, options.now, options.partitions
            )
        )
    ]


def _query(site: AppContext, options: argparse.Namespace) -> Reports:
    """run a ready-made query over paths.tables and write its result as a new Parquet table"""
    write_table(
        all_queries()[options.name](site.spark, site.tables.folder), options.output
    )
    return []


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logwharf", description="Land a message log in tables and keep them tidy."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[AppContext, argparse.Namespace], Reports]
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.add_argument(
            "--settings",
            action="append",
            default=[],
            metavar="FILE",
            help="a TOML file; later ones win",
        )
        sub.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="SECTION.NAME=VALUE",
            help="wins over files",
        )
        sub.add_argument(
            "--now",
            type=_parse_timestamp,
            default=datetime.now(UTC),
            help="the present time in ISO 8601",
        )
        sub.set_defaults(command=handler)
        return sub

    def add_version_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        sub = add_command(name, handler)
        sub.add_argument(
            "--daily",
            action="store_true",
            help="of paths.daily_store instead of paths.store",
        )
        return sub

    add_command("preflight", _preflight)
    add_command("ingest", _ingest)
    add_command("backfill", _backfill)
    retract_parser = add_command("retract", _retract)
    retract_parser.add_argument(
        "--run", help="the backfill; by default the newest run that succeeded"
    )
    retract_parser.add_argument(
        "tables",
        nargs="*",
        metavar="table",
        help="folders at the store's root; by default all",
    )
    add_command("stream", _stream).add_argument(
        "--interval", help="such as '5 minutes'"
    )
    add_command("replay", _replay)
    add_command("compact", _compact)
    add_command("expire-hourly", _expire_hourly)
    add_command("expire-daily", _expire_daily)
    add_command("expire-history", _expire_history)
    add_version_command("versions", _versions)
    restore_parser = add_version_command("restore", _restore)
    restore_parser.add_argument("version", type=int)
    restore_parser.add_argument("folders", nargs="+", metavar="folder")
    add_version_command("expire-versions", _expire_versions).add_argument(
        "--keep", type=int, default=100, help="newest"
    )
    add_command("upkeep", _maintenance)
    add_command("publish-audit", _publish_audit).add_argument(
        "--run", help="by default the newest that succeeded"
    )
    add_command("stream-audit", _stream_audit).add_argument(
        "--interval", help="such as '5 minutes'"
    )
    publish_parser = add_command("publish-tables", _publish_tables)
    publish_parser.add_argument(
        "--days", type=int, default=4, help="how many days, up to today, to look at"
    )
    publish_parser.add_argument(
        "--prefix",
        default=UserTables.prefix,
        help="of the tables' names; may name a database",
    )
    add_command("timings", _timings)
    add_command("writes", _writes).add_argument(
        "--run", help="by default the newest that succeeded"
    )
    load_parser = add_command("bulk-load", _bulk_load)
    for name in ("folder", "topic", "output"):
        load_parser.add_argument(name)
    load_parser.add_argument(
        "--partitions", type=int, default=8, help="for a topic that has none yet"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        settings = Settings.load(options.settings, options.set)
        reports = options.command(
            AppContext(build_session(settings=settings.spark), settings), options
        )
    except SettingsError as error:
        parser.error(str(error))
    has_errors = False
    for report_df in reports:
        for row in report_df.toLocalIterator():
            record = row.asDict()
            print(json.dumps(record, default=str))
            has_errors |= record.get("error") is not None
    return int(has_errors)
