"""Compact small hourly files into fewer, deduplicated daily files."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logwharf.formats.avro_schema import AvroType, merge_struct_types
from logwharf.frames import (
    aggregate,
    broadcast_if_small,
    collect_bounded,
    collect_distinct,
    create_local_df,
    create_lookup_table,
    union_all,
    with_columns,
)
from logwharf.functions.paths import to_layer_folder, leading_segments, parent_folder
from logwharf.functions.sql import literal, named_struct
from logwharf.operators.compaction import DayWindow, FileSizing, compute_day_states
from logwharf.operators.conversion import UNREGISTERED_SCHEMA_ERROR, field_type
from logwharf.operators.dedup import (
    DuplicateCounter,
    RecordKey,
    count_copies,
    deduplicate,
    drop_reingested_rows,
)
from logwharf.operators.partitioning import with_record_fields
from logwharf.operators.topics import select_topics
from logwharf.session import run_concurrently
from logwharf.sources.catalog import Catalog
from logwharf.sources.merged_files import list_day_files, write_merge_manifest
from logwharf.sources.registry import SchemaVersion
from logwharf.sources.staging import Staging, changing, recover
from logwharf.sources.store import (
    FILE_PATH,
    ORIGIN,
    SCHEMA_ID,
    UNRESOLVED,
    DayFolder,
    Store,
)
from logwharf.sources.stored_schemas import Scan, StoredSchemas, widen_schema

_log = logging.getLogger(__name__)

_REPORT_SCHEMA = """topic string, day date, action string, records_in bigint, records_out bigint,
    repeated_keys bigint, set_aside bigint, schema_id string, outcome string, warning string, error string"""
_UNRESOLVED_FILES_SCHEMA = "file_path string, problem string, original string"
_EMPTY_SCHEMA = AvroType("record")
_METADATA_FIELDS = f"{ORIGIN}, {SCHEMA_ID}"
_UNCAPPED_FILE_SIZING = FileSizing(max_files=None)
_DAYS_PER_JOB = 48
_SPARK_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class CompactionSettings:
    """Settings that control which days are compacted and how.

    Attributes:
        key: dotted paths of the deduplication key fields. Records whose key fields are all null are kept. If the
            key is empty or the schema has none of its fields, files are merged without deduplication. A day fails
            if its schema has only some of the fields.
        keys: per-topic key overrides. The schema must contain every field; an empty key disables deduplication.
        prefer: ordering field. The duplicate with the highest value is kept, or an arbitrary one if this is unset.
        days, days_ago: the window is the ``days`` days that end ``days_ago`` days before today; 0 days
            means every day.
        allow, deny: patterns matched against full folder names; with no allow pattern every topic is allowed.
        file_bytes, max_files: a day gets one output file per ``file_bytes``, rounded up and capped at ``max_files``.
        schema_ids: per-topic registered schema to write instead of the newest file's schema.
        latest_schema: write topics not in ``schema_ids`` with their latest registered schema.
        strict: also fail days whose newest file references no registered schema, or whose schema has no key field.
        set_aside: apply Avro schema resolution strictly and quarantine records that fail it. Otherwise nulls and
            wider numeric types are preserved regardless of the schema, and any other mismatch fails the day.
        count_copies: store the number of ingested records that each output record represents in ``_copies``.
    """

    key: Sequence[str] = ()
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    prefer: str | None = None
    days: int = 15
    days_ago: int = 0
    allow: Sequence[str] = ()
    deny: Sequence[str] = ()
    file_bytes: int = FileSizing.file_bytes
    max_files: int = FileSizing.max_files
    schema_ids: Mapping[str, str] = field(default_factory=dict)
    latest_schema: bool = False
    strict: bool = False
    set_aside: bool = False
    count_copies: bool = False


@dataclass
class PlannedDay:
    """The compaction plan and current status for one day of a topic.

    ``reader`` is the schema that the key's field names refer to. Records are resolved to it if ``target`` is set.
    """

    topic: str
    day: date
    action: str
    output_files: int
    newest_file: str
    source_modified_ms: int
    folders_with_new_files: Sequence[str]
    sources_gone: bool
    target: SchemaVersion | None = None
    reader: AvroType = _EMPTY_SCHEMA
    file_type: StructType | None = None
    key: RecordKey = RecordKey()
    counts: Sequence[int] = (0, 0, 0)
    set_aside: int = 0
    outcome: str = "compacted"
    warning: str | None = None
    error: str | None = None

    @property
    def treatment(self) -> Hashable:
        """The grouping key for days that can be written by the same Spark job."""
        return (
            self.target.schema if self.target else self.file_type,
            self.reader,
            self.key,
        )

    @property
    def report(self) -> tuple:
        write_details = self.set_aside, self.target and self.target.schema_id
        return (
            self.topic,
            self.day,
            self.action,
            *self.counts,
            *write_details,
            self.outcome,
            self.warning,
            self.error,
        )

    def folder(self, layer: str) -> str:
        return DayFolder(self.topic, layer, self.day).path

    def fail(self, outcome: str, error: str) -> None:
        _log.error("could not compact %s of %s: %s", self.day, self.topic, error)
        self.outcome, self.error, self.counts, self.set_aside = (
            outcome,
            error,
            (self.counts[0], 0, 0),
            0,
        )


@dataclass
class CompactionPlan:
    """The days to rebuild and a ``list_day_files`` snapshot. Files that arrive later are left for the next run."""

    days: list[PlannedDay]
    files: DataFrame
    opened: dict[Hashable, DataFrame] = field(default_factory=dict)


DayBatchProcessor = Callable[[Sequence[PlannedDay]], None]


@dataclass
class CompactionJob:
    """Rebuilds daily folders that are missing or have unmerged hourly files.

    Each daily folder has a manifest of its hourly source files, so no record is merged twice and no file is missed,
    regardless of its timestamp. A day with a deduplication key is rebuilt from all its hourly files and its existing
    daily files; a day without one uses its existing daily files and only the new hourly files. If a backfill has
    replaced merged files, each re-ingested record replaces the previous record for that message within the day.

    A day is written with the schema of its newest file, and days with the same schema and key share Spark jobs. If
    that file references a registered schema, each record is read with its writer schema and resolved to that target,
    and its key is read using the writer's field names. A record that cannot be resolved fails the day unless
    quarantining is enabled. Days without a registered schema use the merged schema of their topic's newest files. A
    declared ``record_type`` is used instead in both cases, with a ``warning`` when it replaces a registered schema.
    """

    source: Store
    destination: Store
    settings: CompactionSettings = CompactionSettings()
    catalog: Catalog = field(default_factory=Catalog)
    record_type: StructType | None = None

    def run(self, today: date) -> DataFrame:
        """Recover any interrupted run, compact the pending days, and return one report row per day.

        The ``outcome`` is 'compacted', or with an ``error`` 'unknown_schema', 'bad_key', 'unconvertible' or 'failed'.
        """
        recover(self.destination)
        plan = self.plan(today)
        failures = self.stage(plan).publish(may_keep_old=True)
        for day in plan.days:
            if error := failures.get(self._daily_folder(day)):
                day.fail("failed", error)
        return create_local_df(
            self.source.spark, [day.report for day in plan.days], _REPORT_SCHEMA
        )

    def unresolved(self, daily_folders: Sequence[str] | None = None) -> DataFrame:
        """Return quarantined records with their daily ``folder``, source file, ``problem`` and ``original`` JSON."""
        folders = (
            [UNRESOLVED]
            if daily_folders is None
            else [f"{UNRESOLVED}/{name}" for name in daily_folders]
        )
        quarantined_df = self.destination.read_table(_UNRESOLVED_FILES_SCHEMA, folders)
        return quarantined_df.selectExpr(
            f"substring(folder, {len(UNRESOLVED) + 2}) AS folder", "record.*"
        )

    def plan(self, today: date) -> CompactionPlan:
        """Find the days to rebuild, listing only the folders within the compaction window."""
        settings, source = self.settings, self.source
        window = (
            DayWindow.ending(today, settings.days, settings.days_ago)
            if settings.days
            else DayWindow()
        )
        topics = select_topics(
            source.spark, source.topics(), settings.allow, settings.deny
        )
        hourly_folders = source.day_folders(
            source.layers.hourly, topics, window.first, window.last
        )
        files_df = broadcast_if_small(
            list_day_files(source, self.destination, hourly_folders)
        )
        hour_folder = leading_segments(parent_folder("file_path"), 6)
        states_df = compute_day_states(
            files_df,
            new_folders=f"collect_set(IF(is_new, {hour_folder}, NULL))",
            gone="bool_or(sources_gone)",
        )
        pending_df = states_df.filter("action <> 'skip'")
        sized_df = FileSizing(
            settings.file_bytes, settings.max_files
        ).with_output_files(pending_df, self.catalog)
        columns = [
            "topic",
            "day",
            "action",
            "output_files",
            "newest_file",
            "source_modified_ms",
            "new_folders",
        ]
        days = sorted(collect_bounded(sized_df.selectExpr(*columns, "gone"), "days"))
        return CompactionPlan([PlannedDay(*row) for row in days], files_df)

    def stage(self, plan: CompactionPlan) -> Staging:
        """Stage and seal the new daily folders, giving each the modification time of its newest hourly source file."""
        days = plan.days
        if (
            self.catalog.registry.topics
            or self.settings.schema_ids
            or self.settings.strict
        ):
            _run_with_failure_isolation(self._choose_targets, days)
        if self.record_type is None:
            self._for_each_group(
                self._find_file_type,
                [day for day in days if not day.target],
                lambda day: day.topic,
            )
        self._choose_keys([day for day in days if not day.error])

        with Staging.begin(self.destination).discarded_on_failure() as staging:
            writes = [
                partial(write, plan, staging)
                for write in (self._write_days, self._record_sources)
            ]
            run_concurrently(self.source.spark, writes if days else [])
            modified_ms_by_folder = {
                self._daily_folder(day): day.source_modified_ms
                for day in days
                if not day.error
            }
            staging.seal(
                replace=modified_ms_by_folder, modified_ms=modified_ms_by_folder
            )
        return staging

    @property
    def _layers(self) -> list[tuple[Store, str]]:
        return [
            (self.source, self.source.layers.hourly),
            (self.destination, self.destination.layers.daily),
        ]

    def _daily_folder(self, day: PlannedDay) -> str:
        return day.folder(self.destination.layers.daily)

    def _for_each_group(
        self,
        work: DayBatchProcessor,
        days: Sequence[PlannedDay],
        key: Callable[[PlannedDay], Hashable] = lambda day: day.treatment,
    ) -> None:
        """Group days by ``key``, skipping failed ones, and run ``work`` concurrently on batches of each group."""
        groups = defaultdict(list)
        for day in days:
            if not day.error:
                groups[key(day)].append(day)
        batches = (
            batch
            for group in groups.values()
            for batch in batched(group, _DAYS_PER_JOB)
        )
        run_concurrently(
            self.source.spark,
            [partial(_run_with_failure_isolation, work, batch) for batch in batches],
        )

    def _newest_files(
        self, days: Sequence[PlannedDay]
    ) -> list[tuple[Store, list[str]]]:
        return [
            (
                store,
                [
                    day.newest_file
                    for day in days
                    if day.newest_file.startswith(day.folder(layer))
                ],
            )
            for store, layer in self._layers
        ]

    def _find_file_type(self, days: Sequence[PlannedDay]) -> None:
        merged_schema = merge_struct_types(
            schema
            for store, files in self._newest_files(days)
            for schema in store.record_types(files)
        )
        for day in days:
            day.file_type = merged_schema

    def _topic_of(self, folder_name: str) -> str:
        """Return the topic for a folder. The topic name may have dots where the folder name has underscores."""
        known_topics = [
            *self.catalog.registry.topics,
            *self.settings.keys,
            *self.settings.schema_ids,
        ]
        matching_topics = (
            topic for topic in known_topics if topic.replace(".", "_") == folder_name
        )
        return (
            folder_name
            if self.catalog.registry.find(folder_name)
            else next(matching_topics, folder_name)
        )

    def _versions(self, day: PlannedDay) -> list[SchemaVersion]:
        return self.catalog.registry.versions([self._topic_of(day.topic)])

    def _choose_targets(self, days: Sequence[PlannedDay]) -> None:
        """Set each day's target to its topic's pinned or latest schema, or else its newest file's registered schema."""
        settings = self.settings
        registry = self.catalog.registry
        schema_ids_by_file = (
            {} if settings.latest_schema else self._stated_schemas(days)
        )
        for day in days:
            topic = self._topic_of(day.topic)
            latest = registry.find(topic)
            default_id = (
                latest and latest.schema_id
                if settings.latest_schema
                else schema_ids_by_file.get(day.newest_file)
            )
            schema_id = str(settings.schema_ids.get(topic, default_id or ""))
            version = registry.find(topic, schema_id)
            if version and version.schema:
                day.target = version
            elif topic in settings.schema_ids or settings.strict:
                day.fail(
                    "unknown_schema",
                    f"topic {topic!r} has no usable schema {schema_id!r}",
                )
            if day.target and settings.set_aside:
                day.reader = day.target.schema
            elif (reader_version := day.target or latest) and reader_version.schema:
                day.reader = widen_schema(
                    reader_version.schema, self._versions(day), self.record_type
                )

    def _stated_schemas(self, days: Sequence[PlannedDay]) -> dict[str, str | None]:
        schema_ids_df = union_all(
            store.read(SCHEMA_ID, files) for store, files in self._newest_files(days)
        )
        return dict(
            collect_bounded(
                aggregate(
                    schema_ids_df, [FILE_PATH], schema_id="max(record._schema_id)"
                ),
                "days",
            )
        )

    def _choose_keys(self, days: Sequence[PlannedDay]) -> None:
        """Set each day's deduplication key. Reject partial keys, which would treat distinct records as duplicates."""
        settings = self.settings
        metadata_schema = StructType.fromDDL(_METADATA_FIELDS)
        for day in days:
            schema = (
                day.target.schema.spark_type
                if day.target
                else self.record_type or day.file_type
            )
            has_field = partial(
                field_type,
                (
                    schema
                    if day.file_type
                    else merge_struct_types([schema, metadata_schema])
                ),
            )
            topic_key = settings.keys.get(
                self._topic_of(day.topic), settings.keys.get(day.topic)
            )
            key_fields = tuple(settings.key if topic_key is None else topic_key)
            missing_fields = [path for path in key_fields if not has_field(path)]
            if not missing_fields:
                ordering_field = (
                    settings.prefer
                    if settings.prefer and has_field(settings.prefer)
                    else None
                )
                day.key = RecordKey(
                    key_fields,
                    keep_keyless=True,
                    prefer=ordering_field,
                    nested_nulls_differ=False,
                )
            elif len(missing_fields) < len(key_fields) or topic_key or settings.strict:
                day.fail(
                    "bad_key",
                    f"its schema lacks the key fields {', '.join(missing_fields)}",
                )

    def _inputs(self, plan: CompactionPlan, days: Sequence[PlannedDay]) -> DataFrame:
        """Return the input ``_records`` for days with the same ``treatment``, each with its daily ``folder``.

        ``weight`` is the number of ingested records a row adds to the day, or 0 if its file was already merged.
        """
        daily_folders = tuple(map(self._daily_folder, days))
        key = days[0].key.copied_to("key")
        if (cache_key := (daily_folders, days[0].treatment)) not in plan.opened:
            if key.fields:
                hourly_folders = [day.folder(self.source.layers.hourly) for day in days]
                input_filter = f"NOT (merged IS TRUE AND {key.is_keyless})"
            else:
                hourly_folders = [
                    name for day in days for name in day.folders_with_new_files
                ]
                input_filter = "is_new"
            existing_df = self._records(self.destination, daily_folders, days)
            hourly_df = (
                self._records(self.source, hourly_folders, days)
                .join(plan.files, "file_path")
                .filter(input_filter)
            )
            incoming_df = with_columns(
                hourly_df, weight="IF(is_new, weight, 0)"
            ).select(existing_df.columns)
            if any(day.sources_gone for day in days):
                existing_df = drop_reingested_rows(existing_df, incoming_df)
            plan.opened[cache_key] = incoming_df.unionByName(existing_df)
        return plan.opened[cache_key]

    def _records(
        self, store: Store, folders: Sequence[str], days: Sequence[PlannedDay]
    ) -> DataFrame:
        """Read each ``record`` in the output schema, with its ``key``, any ``problem`` and its ``original`` JSON."""
        count_schemas = (
            [StructType.fromDDL("_copies bigint")] if self.settings.count_copies else []
        )
        extra_fields = merge_struct_types(
            [days[0].file_type or StructType.fromDDL(_METADATA_FIELDS), *count_schemas]
        )
        schemas = StoredSchemas(
            {day.topic: self._versions(day) for day in days},
            extra_fields,
            self.record_type,
        )
        if not days[0].target:
            return self._resolved(
                schemas.scan_together(store, folders, self.record_type), days[0]
            )
        return union_all(
            self._resolved(scan, days[0]) for scan in schemas.scans(store, folders)
        )

    def _resolved(self, scan: Scan, day: PlannedDay) -> DataFrame:
        conversion = scan.conversion_to(day.reader)
        key_exprs = dict(
            zip(day.key.copied_to("key").fields, map(conversion.stored, day.key.fields))
        )
        return scan.rows.selectExpr(
            f"{to_layer_folder('folder', self.destination.layers.daily)} AS folder",
            f"{FILE_PATH} AS file_path",
            f"{named_struct(conversion.fields | {'_origin': 'record._origin'}) if day.target else 'record'} AS record",
            f"{named_struct(key_exprs)} AS key",
            f"{conversion.problem if day.target else 'string(NULL)'} AS problem",
            f"{'coalesce(record._copies, 1)' if self.settings.count_copies else '1L'} AS weight",
            "to_json(record) AS original",
        )

    @property
    def _is_set_aside(self) -> str:
        """The SQL predicate for records to quarantine.

        Records with an unregistered schema cannot be fully read, so they stay in their files until it is registered.
        """
        return (
            f"(problem <> {literal(UNREGISTERED_SCHEMA_ERROR)}) IS TRUE"
            if self.settings.set_aside
            else "FALSE"
        )

    def _write_days(self, plan: CompactionPlan, staging: Staging) -> None:
        """Write days optimistically in a single scan, then validate and retry only the batches that fail.

        Schema resolution errors are rare unless quarantining is enabled, in which case every day is validated first.
        """
        days_to_validate = list(plan.days) if self.settings.set_aside else []

        def write_optimistically(days: Sequence[PlannedDay]) -> None:
            try:
                self._write(
                    plan, staging, days, "assert_true(problem IS NULL, problem) IS NULL"
                )
            except _SPARK_ERRORS:
                days_to_validate.extend(days)

        if not days_to_validate:
            self._for_each_group(write_optimistically, plan.days)
        self._for_each_group(partial(self._inspect, plan), days_to_validate)
        self._for_each_group(
            partial(self._set_aside, plan, staging),
            [day for day in days_to_validate if day.set_aside],
        )
        self._for_each_group(partial(self._write, plan, staging), days_to_validate)

    def _inspect(self, plan: CompactionPlan, days: Sequence[PlannedDay]) -> None:
        """Check for schema resolution errors using the schema IDs and the fields that can fail conversion."""
        is_quarantined = self._is_set_aside
        error_aggs = {
            "set_aside": f"count_if({is_quarantined})",
            "misfit": f"max(IF({is_quarantined}, NULL, problem))",
        }
        stats_df = aggregate(
            self._inputs(plan, days), ["folder"], records="count(*)", **error_aggs
        )
        stats_by_folder = {row[0]: row[1:] for row in collect_bounded(stats_df, "days")}
        for day in days:
            records_in, day.set_aside, problem = stats_by_folder.get(
                self._daily_folder(day), (0, 0, None)
            )
            day.counts = records_in, 0, 0
            schema_error = (
                problem
                and f"a record does not fit schema {day.target.schema_id}: {problem}"
            )
            if schema_error and self.record_type and not self.settings.set_aside:
                _log.warning(
                    "%s of %s is written in the declared type, since %s",
                    day.day,
                    day.topic,
                    schema_error,
                )
                day.target, day.warning = None, schema_error
            elif schema_error:
                day.fail("unconvertible", schema_error)

    def _set_aside(
        self, plan: CompactionPlan, staging: Staging, days: Sequence[PlannedDay]
    ) -> None:
        """Quarantine records that fail schema resolution, skipping source files that already have quarantined records."""
        processed_files_df = (
            self.unresolved(list(map(self._daily_folder, days)))
            .select("file_path")
            .distinct()
        )
        invalid_df = (
            self._inputs(plan, days)
            .filter(self._is_set_aside)
            .join(processed_files_df, "file_path", "left_anti")
        )
        folder_expr = f"'{UNRESOLVED}/' || folder AS folder"
        record_expr = "struct(file_path, problem, original) AS record"
        staging.write_table(invalid_df.selectExpr(folder_expr, record_expr))

    def _write(
        self,
        plan: CompactionPlan,
        staging: Staging,
        days: Sequence[PlannedDay],
        predicate: str = "problem IS NULL",
    ) -> None:
        deduped_df = deduplicate(
            self._inputs(plan, days).filter(predicate),
            days[0].key.copied_to("key"),
            summed=["weight"],
        )
        if target := days[0].target:
            target_ids = [
                (self._daily_folder(day), day.target.schema_id) for day in days
            ]
            targets_df = create_lookup_table(
                self.source.spark, target_ids, "folder string, target_id string"
            )
            deduped_df = with_record_fields(
                deduped_df.join(targets_df, "folder"), _schema_id="target_id"
            )
        if self.settings.count_copies:
            deduped_df = with_record_fields(deduped_df, _copies="greatest(weight, 1)")
        file_counts = {self._daily_folder(day): day.output_files for day in days}
        staging.write(
            deduped_df,
            file_counts,
            target and target.text,
            counter := DuplicateCounter(list(file_counts)),
        )
        for day, (records_in, *output_counts) in zip(days, counter.counts()):
            day.counts = records_in + day.set_aside, *output_counts

    def _record_sources(self, plan: CompactionPlan, staging: Staging) -> None:
        planned_days_df = create_lookup_table(
            self.source.spark,
            [(day.topic, day.day) for day in plan.days],
            "topic string, day date",
        )
        write_merge_manifest(
            staging, plan.files.join(planned_days_df, ["topic", "day"])
        )


def _run_with_failure_isolation(
    work: DayBatchProcessor, days: Sequence[PlannedDay]
) -> None:
    """Run ``work`` on a batch of days. On a Spark error, bisect to isolate the failing days and record their errors."""
    try:
        if days:
            work(days)
    except _SPARK_ERRORS as error:
        if len(days) > 1:
            _run_with_failure_isolation(work, days[: len(days) // 2])
            _run_with_failure_isolation(work, days[len(days) // 2 :])
        else:
            days[0].fail("failed", str(error))


def compact_table(
    df: DataFrame,
    destination: Store,
    key: RecordKey,
    input_bytes: int,
    sizing: FileSizing = _UNCAPPED_FILE_SIZING,
) -> DataFrame:
    """Compact a DataFrame with ``folder`` and ``record`` columns, overwriting those folders in the destination.

    The caller controls partitioning through ``folder``; the destination sets the file format. To size output files,
    ``input_bytes`` is split across folders in proportion to their record counts. Returns ``count_copies`` per folder.
    """
    counts_df = count_copies(df, key)
    counts = collect_bounded(counts_df, "folders")
    bytes_per_record = input_bytes / max(1, sum(row.records_in for row in counts))
    report_df = create_local_df(df.sparkSession, counts, counts_df.schema)
    sized_df = sizing.with_output_files(
        with_columns(report_df, input_bytes=f"bigint(records_in * {bytes_per_record}D)")
    )
    file_counts = dict(
        collect_bounded(sized_df.selectExpr("folder", "output_files"), "folders")
    )
    recover(destination)
    with changing(destination, replace=file_counts) as staging:
        staging.write(deduplicate(df, key), file_counts)
    return report_df


def merge_into_daily_folders(store: Store, df: DataFrame, key: RecordKey) -> list[str]:
    """Merge each ``record`` into its daily ``folder``, deduplicating by key, and return the affected folders."""
    recover(store)
    folders = collect_distinct(df, "folder")
    existing_df = store.read(df.schema["record"].dataType, folders)
    existing_df = existing_df.selectExpr(
        f"{leading_segments('folder', 5)} AS folder", "record"
    )
    with changing(store, replace=folders) as staging:
        staging.write(
            deduplicate(existing_df.union(df.selectExpr("folder", "record")), key)
        )
    return folders
