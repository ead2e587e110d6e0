"""Crash-safe staging and publishing of folders to a store.

Rows are first written to a staging area. Sealing then records each folder's destination in a journal, and
publishing only performs renames. The store is untouched until the journal exists; after that, any later
attempt can complete the renames idempotently from the journal alone. In a versioned store the renames are
also invisible to readers, and a single commit then publishes all folders atomically.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logwharf.frames import aggregate, with_columns
from logwharf.functions.paths import WRITE_COLUMN, file_name_of
from logwharf.metering import Meter, TaskMeter
from logwharf.sources.file_formats import (
    PARQUET,
    FileCounts,
    FileFormat,
    StoreFormat,
    partition_dir_to_folder,
)
from logwharf.sources.store import QUARANTINE, REPLACED, UNPUBLISHED, Store
from logwharf.sources.versioned_store import VersionedStore
from logwharf.sources.workspace import Workspace

_log = logging.getLogger(__name__)


class PublishError(OSError):
    """Raised when some folders fail to publish. ``failures`` maps each folder to its error."""

    def __init__(self, failures: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{folder}: {error}" for folder, error in failures.items())
        )
        self.failures = dict(failures)


class Staging:
    """Pending changes to a store, staged in ``path``, which must be on the store's file system.

    If ``metered`` is set, the tasks that write records collect task metrics.
    """

    def __init__(self, store: Store, path: str, metered: bool = False):
        self.store, self.metered = store, metered
        self.path = store.files.qualified(path)
        self.record_types: list[StructType] = []
        self._files = store.files
        self._written: list[Workspace] = []
        self._meters: dict[Workspace, TaskMeter] = {}
        self._attached: dict[str, Workspace] = {}
        self._workspace: Workspace | None = None

    @classmethod
    def begin(cls, store: Store) -> Staging:
        """Create a staging area inside the store, where ``recover`` can find it. It is removed on completion."""
        workspace = Workspace(store.spark, store.path(UNPUBLISHED), "attempt")
        staging = cls(store, workspace.root)
        staging._workspace = workspace
        return staging

    @property
    def sealed(self) -> bool:
        """Whether all writes are complete, meaning the changes can and must be published."""
        return self._files.exists(f"{self.path}/journal.json")

    @property
    def finished(self) -> bool:
        return self._files.exists(f"{self.path}/finished")

    def write(
        self,
        df: DataFrame,
        files: FileCounts = None,
        schema_text: str | None = None,
        meter: Meter | None = None,
    ) -> None:
        """Stage rows of ``folder`` and ``record`` in the store's format, optionally using a registered schema.

        Calls may run concurrently; a failed call stages nothing.
        """
        file_format = (
            self.store.format.for_schema(schema_text)
            if schema_text
            else self.store.format
        )
        task_meter = TaskMeter(self.store.spark) if self.metered and not meter else None
        if task_meter and "payload_bytes" not in df.columns:
            df = with_columns(df, payload_bytes="0L")
        self._written.append(
            part := self._write_part(file_format, df, files, meter or task_meter)
        )
        if task_meter:
            self._meters[part] = task_meter
        self.record_types.append(df.schema["record"].dataType)

    def task_reports(self) -> list[DataFrame]:
        """Return each metered write's ``TaskMeter.reports``; call before sealing. A task ends when its last file closes."""
        task_no = (
            rf"int(regexp_extract({file_name_of('file_path')}, r'\d+', 0)) AS task_no"
        )
        reports = []
        for part, meter in self._meters.items():
            files = Store(self.store.spark, part.root).listing(["files"])
            close_times = aggregate(
                files, [task_no], closed_us="max(unix_micros(modified_at))"
            )
            joined_df = meter.reports().join(close_times, "task_no", "left")
            reports.append(
                with_columns(
                    joined_df, finished_us="greatest(finished_us, closed_us)"
                ).drop("closed_us")
            )
        return reports

    def quarantine(self, entries: DataFrame, file_format: FileFormat = PARQUET) -> None:
        """Add rows, with all their columns, to the store's quarantine."""
        self.write_table(
            entries.selectExpr(f"'{QUARANTINE}' AS folder", "struct(*) AS record"),
            file_format,
        )

    def write_table(self, df: DataFrame, file_format: FileFormat = PARQUET) -> None:
        """Like ``write``, but for internal job tables, which use Parquet regardless of the store's format."""
        self._written.append(self._write_part(file_format, df))

    def attach(self, name: str, df: DataFrame) -> None:
        """Attach rows of ``folder`` and ``record`` to the matching staged folders as a hidden Parquet sidecar table."""
        self._attached[name] = self._write_part(PARQUET, df)

    def _write_part(
        self,
        file_format: StoreFormat,
        df: DataFrame,
        files: FileCounts = None,
        meter: Meter | None = None,
    ) -> Workspace:
        part = Workspace(self.store.spark, self.path, "part")
        try:
            file_format.write(df, part.path("files"), files, meter)
        except Exception:
            part.remove(part.root)
            raise
        return part

    def written_folders(self) -> dict[str, list[str]]:
        """Map each folder written so far to the staging directories that contain its files."""
        return self._directories(self._written)

    def _directories(self, parts: Iterable[Workspace]) -> dict[str, list[str]]:
        directories: dict[str, list[str]] = {}
        for output in (part.path("files") for part in parts):
            for name in self._files.names(output):
                if (folder := partition_dir_to_folder(name)) is not None:
                    directories.setdefault(folder, []).append(f"{output}/{name}")
        return directories

    def seal(
        self, replace: Iterable[str] = (), modified_ms: Mapping[str, int] | None = None
    ) -> None:
        """Record the staged changes in the journal.

        Folders in ``replace`` are overwritten, or deleted if nothing was written for them; all others are
        appended to. ``modified_ms`` maps folders to the modification time to set on their new files.
        """
        written = self.written_folders()
        attached = {
            name: self._directories([part]) for name, part in self._attached.items()
        }

        def assemble_folder(folder: str) -> str:
            if modified_ms and folder in modified_ms:
                for path in (
                    f"{part}/{name}"
                    for part in written[folder]
                    for name in self._files.names(part)
                ):
                    self._files.set_modified(path, modified_ms[folder])
            directory = self._gather(written[folder])
            for name, tables in attached.items():
                for table in tables.get(folder, ()):
                    self._files.rename(table, f"{directory}/{name}")
            return directory.removeprefix(f"{self.path}/")

        staged = dict(zip(written, self._files.for_each(assemble_folder, written)))
        replaced = set(replace)
        changes = {
            folder: [staged.get(folder), folder in replaced]
            for folder in sorted({*staged, *replaced})
        }
        for folder in changes:
            self.store.path(folder)
        temp_path = f"{self.path}/draft-{uuid.uuid4().hex}"
        journal = {
            "aside": f"{REPLACED}/{uuid.uuid4().hex}",
            "changes": changes,
            "attached": list(attached),
        }
        self._files.create_text(temp_path, json.dumps(journal))
        self._files.rename(temp_path, f"{self.path}/journal.json")

    def _gather(self, directories: list[str]) -> str:
        """Combine a folder's output from multiple writes into one directory and return its path."""
        if not self.store.write_folders:
            for other in directories[1:]:
                self._merge(other, directories[0])
            return directories[0]
        combined_dir = f"{directories[0].rpartition('/')[0]}/{uuid.uuid4().hex}"
        for directory in directories:
            self._files.rename(
                directory, f"{combined_dir}/{WRITE_COLUMN}=w{uuid.uuid4().hex}"
            )
        return combined_dir

    @cached_property
    def _journal(self) -> dict:
        return json.loads(self._files.read_text(f"{self.path}/journal.json"))

    @property
    def folders(self) -> list[str]:
        """The folders affected by the sealed changes."""
        return list(self._journal["changes"])

    def publish(self, may_keep_old: bool = False) -> dict[str, str]:
        """Move every folder to its destination and close the journal.

        If some folders fail, the rest are moved before ``PublishError`` is raised, and the journal stays open for a retry.
        With ``may_keep_old``, failed replacements that left the old folder intact are skipped instead
        and returned with their errors. A versioned store publishes all folders atomically.
        """
        if self.finished:
            self._settle()
            return {}
        if isinstance(self.store, VersionedStore):
            replaced = [
                folder
                for folder, (_, overwrite) in self._journal["changes"].items()
                if overwrite
            ]
            self.store.commit(self._change, self._move_under, replaced)
            self.finish()
            return {}
        errors = zip(
            self.folders, self._files.for_each(self._try_publish, self.folders)
        )
        failures = {folder: error for folder, error in errors if error}
        if not all(
            may_keep_old and self._was_left_as_it_is(folder) for folder in failures
        ):
            raise PublishError(failures)
        self.finish()
        return failures

    @property
    def _change(self) -> str:
        """The id of the sealed changes, stable across publish attempts."""
        return self._journal["aside"].rpartition("/")[2]

    def _move_under(self, target_root: str) -> list[str]:
        """Move the staged folders under ``target_root`` and return their relative paths and those of attached tables."""
        written = {
            folder: directory
            for folder, (directory, _) in self._journal["changes"].items()
            if directory
        }

        def move_folder(folder: str) -> None:
            if self._files.exists(source := f"{self.path}/{written[folder]}"):
                self._add(source, f"{target_root}/{folder}")

        self._files.for_each(move_folder, written)
        return [
            *written,
            *(
                f"{folder}/{name}"
                for folder in written
                for name in self._journal["attached"]
            ),
        ]

    def _settle(self) -> None:
        if isinstance(self.store, VersionedStore):
            self.store.settle(self._change)

    def _was_left_as_it_is(self, folder: str) -> bool:
        _, overwrite = self._journal["changes"][folder]
        return overwrite and not self._files.exists(self._aside(folder))

    def _try_publish(self, folder: str) -> str | None:
        try:
            self.publish_folder(folder)
        except (OSError, Py4JJavaError) as error:
            _log.error("could not publish %s: %s", folder, error)
            return repr(error)
        return None

    def set_aside(self, folder: str) -> None:
        """Move the existing folder to a backup location for rollback. This is the first step of a replacement."""
        if self._files.exists(self.store.path(folder)) and not self._files.exists(
            self._aside(folder)
        ):
            self._files.rename(self.store.path(folder), self._aside(folder))

    def publish_folder(self, folder: str) -> None:
        """Publish a folder unless it is already published. A failed replacement is rolled back."""
        directory, overwrite = self._journal["changes"][folder]
        source = f"{self.path}/{directory}"
        target = self.store.path(folder)
        if directory is None:
            self.set_aside(folder)
        elif not self._files.exists(source):
            return
        elif overwrite:
            self.set_aside(folder)
            try:
                self._files.rename(source, target)
            except (OSError, Py4JJavaError):
                if self._files.exists(self._aside(folder)):
                    self._files.rename(self._aside(folder), target)
                raise
        else:
            self._add(source, target)

    def _add(self, source: str, target: str) -> None:
        (self._merge if self._files.exists(target) else self._files.rename)(
            source, target
        )

    def finish(self) -> None:
        """Close the journal to prevent further publishing from it, then clean up."""
        if not self.finished:
            self._files.create_text(f"{self.path}/finished", "")
        self._settle()
        backup_dir = self._journal["aside"]
        if self._files.exists(self.store.path(backup_dir)) and not self.store.remove(
            backup_dir
        ):
            _log.info(
                "the replaced folders are kept in %s", self.store.path(backup_dir)
            )
        for folder, (directory, _) in self._journal["changes"].items():
            if directory is None:
                self.store.remove_empty_parents(folder)
        self.store.remove_if_empty(REPLACED)
        self._remove_own_folders()

    @contextmanager
    def discarded_on_failure(self) -> Iterator[Staging]:
        """Wrap a block that writes and seals, discarding the staged files if it fails before sealing."""
        try:
            yield self
        except Exception:
            if not self.sealed:
                self._remove_own_folders()
            raise

    def _remove_own_folders(self) -> None:
        while self._written or self._attached:
            part = self._written.pop() if self._written else self._attached.popitem()[1]
            part.remove(part.root)
        if self._workspace:
            self._workspace.remove(self.path)
            self.store.remove_if_empty(UNPUBLISHED)

    def _aside(self, folder: str) -> str:
        return self.store.path(f"{self._journal['aside']}/{folder}")

    def _merge(self, source: str, target: str) -> None:
        """Move the contents of ``source`` into ``target``. File names are unique, so only bucket folders can collide."""
        existing_dirs = set(self._files.names(target, folders_only=True))
        for name in self._files.names(source):
            (self._merge if name in existing_dirs else self._files.rename)(
                f"{source}/{name}", f"{target}/{name}"
            )


@contextmanager
def changing(
    store: Store,
    replace: Iterable[str] = (),
    modified_ms: Mapping[str, int] | None = None,
) -> Iterator[Staging]:
    """Yield a staging area to write to, then seal and publish it if the block succeeds."""
    with Staging.begin(store).discarded_on_failure() as staging:
        yield staging
        staging.seal(replace, modified_ms)
    staging.publish()


def write_folders(store: Store, df: DataFrame) -> None:
    """Append rows of ``folder`` and ``record`` to a store, publishing only after all files are written."""
    with changing(store) as staging:
        staging.write(df)


def recover(store: Store) -> None:
    """Finish publishing the changes sealed by earlier attempts. None of those attempts may still be running.

    Attempts that failed before sealing have not modified the store and are discarded.
    """
    for name in store.files.names(store.path(UNPUBLISHED), folders_only=True):
        staging = Staging(store, store.path(f"{UNPUBLISHED}/{name}"))
        if staging.sealed and staging.finished:
            staging.finish()
        elif staging.sealed:
            _log.warning(
                "finishing the %d folders of %s, which was cut short",
                len(staging.folders),
                name,
            )
            staging.publish(may_keep_old=True)
        store.remove(f"{UNPUBLISHED}/{name}")
    store.remove_if_empty(UNPUBLISHED)
