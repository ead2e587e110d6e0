"""A versioned store that gives readers a consistent snapshot, isolated from concurrent writes.

Each job publishes to its own immutable folder, ``data/<change_id>``. A version is defined by a manifest, a table
listing its files, and is committed with a single rename. Unchanged files are shared between versions.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from copy import copy
from datetime import UTC, datetime
from functools import cached_property
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logwharf.frames import (
    aggregate,
    collect_bounded,
    collect_distinct,
    create_local_df,
    create_lookup_table,
    with_columns,
)
from logwharf.functions.paths import (
    BUCKET_COLUMN,
    is_hidden,
    leading_segments,
    parent_folder,
    strip_path_prefix,
    segment,
)
from logwharf.sources.filesystem import literal_pattern
from logwharf.sources.store import Store
from logwharf.sources.workspace import Workspace, write_table

_DATA, _VERSIONS = "data", "versions"
_LIST = "files"
_NOTE = "change.json"
_SETTLED = "_settled"
_FILE_COLUMNS = (
    "file_path string, location string, size_bytes bigint, modified_at timestamp"
)
# Start position of the logical path within a file's location, data/<32 hex digits>/<logical path>.
_PATH_START = len(_DATA) + 35


class VersionedStore(Store):
    """A drop-in ``Store`` that commits a new version on every publish.

    Each read uses the version current at call time; use ``at`` to pin a snapshot across several reads. Commits use
    optimistic concurrency: on conflict, the change is retried on top of the latest version. Replaced or expired folders
    are only removed from the manifest, and remain readable in older versions until those are cleaned up.
    """

    _held: int | None = None

    def numbers(self) -> list[int]:
        """Return the available version numbers, oldest first."""
        return [
            int(name)
            for name in self.files.names(self.path(_VERSIONS))
            if name.isdigit()
        ]

    @property
    def number(self) -> int:
        """The version currently used for reads; 0 is the empty version before the first commit."""
        return max(self.numbers(), default=0) if self._held is None else self._held

    def at(self, version: int | None = None) -> VersionedStore:
        """Return a read-only snapshot of the given version, defaulting to the current one."""
        if version and version not in self.numbers():
            raise LookupError(f"{self.root} has no version {version}")
        snapshot = copy(self)
        snapshot._held = self.number if version is None else version
        return snapshot

    def read(
        self, record_type: str | StructType, folders: Iterable[str] | None = None
    ) -> DataFrame:
        """Read records like ``Store.read``, failing if a file listed in the manifest is missing."""
        return _with_logical_folder(super().read(record_type, folders))

    def read_table(self, schema: str | StructType, folders: Iterable[str]) -> DataFrame:
        return _with_logical_folder(super().read_table(schema, folders))

    def read_added(
        self,
        record_type: str | StructType,
        since: int,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read only the files added after version ``since``. All files in a rebuilt folder count as new."""
        snapshot = self.at()
        added_df = snapshot._files_in(folders).join(
            self.at(since)._file_list(), "location", "left_anti"
        )
        return snapshot.read(record_type, collect_distinct(added_df, "file_path"))

    def listing(self, folders: Iterable[str] | None = None) -> DataFrame:
        """List files like ``Store.listing``, using the manifest instead of the file system."""
        return self._files_in(folders).drop("location")

    def existing(self, folders: Iterable[str]) -> list[str]:
        return sorted(
            collect_distinct(_match_path_prefixes(self._file_list(), folders), "wanted")
        )

    def bucket_folders(self, folder: str, bucket: int) -> list[str]:
        parents_df = self.listing([folder]).selectExpr(
            f"{parent_folder('file_path')} AS parent"
        )
        return sorted(
            collect_distinct(
                parents_df.filter(f"endswith(parent, '/{BUCKET_COLUMN}={bucket}')"),
                "parent",
            )
        )

    def history(self) -> DataFrame:
        """Return one row per version with its commit time, file count, total size and number of files written."""
        versions = self.numbers()
        commits = zip(versions, self.files.for_each(self._note, versions))
        rows = [
            (version, datetime.fromisoformat(commit["time"]), commit["change"])
            for version, commit in commits
        ]
        versions_df = create_local_df(
            self.spark, rows, "version bigint, committed_at timestamp, change string"
        )
        group_keys = [
            f"bigint({segment('folder', 2)}) AS version",
            f"{segment('record.location', 2)} AS writer",
        ]
        stats_df = aggregate(
            self._lists(versions),
            group_keys,
            files="count(*)",
            size_bytes="sum(record.size_bytes)",
        )
        sums = {name: f"coalesce(sum({name}), 0)" for name in ("files", "size_bytes")}
        joined_df = versions_df.join(stats_df, "version", "left")
        return aggregate(
            joined_df,
            ["version", "committed_at"],
            **sums,
            new_files="sum(IF(writer = change, files, 0))",
        )

    def commit(
        self,
        change_id: str,
        move_files: Callable[[str], Iterable[str]],
        replaced: Sequence[str],
    ) -> None:
        """Commit a version that drops the contents of the ``replaced`` folders and adds new files.

        ``move_files`` moves the files under the given path and returns their folders, including hidden ones.
        The call is idempotent per ``change_id`` and can be retried after a crash, until ``settle`` is called.
        """
        self._require_current()
        change_dir = f"{_DATA}/{change_id}"
        if (
            self.files.exists(self.path(change_dir))
            and change_id in self._changes().values()
        ):
            return
        self.files.make_folder(self.path(change_dir))
        listing_df = self._plain.listing(
            [f"{change_dir}/{folder}" for folder in move_files(self.path(change_dir))]
        ).distinct()
        locations_df = listing_df.withColumnRenamed("file_path", "location")
        self._advance(
            change_id,
            with_columns(locations_df, file_path=f"substring(location, {_PATH_START})"),
            replaced,
        )

    def settle(self, change_id: str) -> None:
        """Mark a change as finalized: it will not be retried, so cleanup no longer needs to protect it."""
        change_dir = self.path(f"{_DATA}/{change_id}")
        if self.files.exists(change_dir) and not self.files.exists(
            f"{change_dir}/{_SETTLED}"
        ):
            self.files.create_text(f"{change_dir}/{_SETTLED}", "")

    def drop(self, folders: Sequence[str]) -> bool:
        """Commit one version without the given folders. No files are deleted, so no remover is required."""
        self._advance(uuid.uuid4().hex, self.at(0)._file_list(), folders)
        return True

    def restore(self, version: int, folders: Sequence[str]) -> None:
        """Commit a version that rolls the given folders back to an earlier version. Offsets are unchanged."""
        restored_df = (
            _match_path_prefixes(self.at(version)._file_list(), folders)
            .drop("wanted")
            .distinct()
        )
        self._advance(uuid.uuid4().hex, restored_df, folders)

    def clean(self, keep: int = 1) -> list[str]:
        """Use the store's remover to delete all but the latest ``keep`` versions, then any unreferenced files.

        The files and version of an in-progress or interrupted publish are retained. Returns the paths selected for
        removal; without a remover, they are left for the store's owner to delete in the returned order.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        # Check markers before listing versions: finalized changes are already committed, so the listing reflects them.
        change_dirs = [f"{_DATA}/{name}" for name in self.files.names(self.path(_DATA))]
        markers = [self.path(f"{change_dir}/{_SETTLED}") for change_dir in change_dirs]
        finalized_dirs = set(
            compress(change_dirs, self.files.for_each(self.files.exists, markers))
        )
        changes = self._changes()
        pending = {
            name
            for name in self.files.names(self.path(_DATA))
            if f"{_DATA}/{name}" not in finalized_dirs
        }
        retained = {
            *list(changes)[-keep:],
            *(
                version
                for version, change_id in changes.items()
                if change_id in pending
            ),
        }

        referenced_df = (
            self._lists(retained).selectExpr("record.location AS file_path").distinct()
        )
        referenced_dirs = set(
            collect_distinct(referenced_df, leading_segments("file_path", 2))
        )
        orphan_df = self._plain.listing(finalized_dirs & referenced_dirs).join(
            referenced_df, "file_path", "left_anti"
        )
        expired_dirs = [
            _version_folder(version) for version in changes if version not in retained
        ]
        phases = [
            expired_dirs,
            sorted(
                {
                    *(finalized_dirs - referenced_dirs),
                    *_find_removable_paths(orphan_df, referenced_df),
                }
            ),
        ]
        for paths in phases:
            self.files.for_each(self.remove, paths)
        return [path for paths in phases for path in paths]

    def _advance(
        self, change_id: str, added_df: DataFrame, replaced: Sequence[str]
    ) -> None:
        """Commit a change on top of the current version, retrying against the latest version on conflict."""
        self._require_current()
        while True:
            base = self.at()
            files = base._file_list()
            retained_df = files.join(
                _match_path_prefixes(files, replaced).select("location"),
                "location",
                "left_anti",
            )
            if self._try_successor(
                base.number,
                change_id,
                added_df.unionByName(retained_df if replaced else files),
            ):
                return

    def _try_successor(
        self, base_version: int, change_id: str, files: DataFrame
    ) -> bool:
        staging = Workspace(self.spark, self.path(_VERSIONS), "_draft")
        target = self.path(_version_folder(base_version + 1))
        write_table(files.hint("rebalance"), staging.path(_LIST))
        self.files.create_text(
            staging.path(_NOTE),
            json.dumps({"change": change_id, "time": datetime.now(UTC).isoformat()}),
        )
        try:
            if self.number == base_version:
                self.files.rename(staging.root, target)
        except OSError:
            if not self.files.exists(target):
                raise
        if self.files.exists(staging.root):
            staging.remove(staging.root)
            return False
        # If a concurrent commit created the target, some file systems move the source into it instead of failing.
        return self._note(base_version + 1)["change"] == change_id

    def _require_current(self) -> None:
        if self._held is not None:
            raise PermissionError(
                f"version {self._held} of {self.root} can only be read"
            )

    @cached_property
    def _plain(self) -> Store:
        """An unversioned view of the root's physical layout."""
        return Store(self.spark, self.root)

    def _note(self, version: int) -> dict:
        return json.loads(
            self.files.read_text(self.path(f"{_version_folder(version)}/{_NOTE}"))
        )

    def _changes(self) -> dict[int, str]:
        versions = self.numbers()
        return {
            version: commit["change"]
            for version, commit in zip(
                versions, self.files.for_each(self._note, versions)
            )
        }

    def _lists(self, versions: Iterable[int]) -> DataFrame:
        return self._plain.read_table(
            _FILE_COLUMNS,
            [f"{_version_folder(version)}/{_LIST}" for version in versions],
        )

    def _file_list(self) -> DataFrame:
        paths = (
            [literal_pattern(self.path(f"{_version_folder(version)}/{_LIST}"))]
            if (version := self.number)
            else []
        )
        return self.spark.read.schema(_FILE_COLUMNS).parquet(*paths)

    def _files_in(self, folders: Iterable[str] | None) -> DataFrame:
        """Return the files under the given folders, excluding paths that are hidden relative to them."""
        snapshot = self.at()
        matched_df = _match_path_prefixes(
            snapshot._file_list(), snapshot.topics() if folders is None else folders
        )
        visible_df = matched_df.filter(
            f"NOT {is_hidden(strip_path_prefix('file_path', 'octet_length(wanted)'))}"
        )
        return visible_df.drop("wanted").distinct()

    def _patterns(self, folders: Iterable[str] | None) -> list[str]:
        files = collect_bounded(self._files_in(folders).select("location"), "files")
        return [literal_pattern(self.path(file.location)) for file in files]

    def _folder_tree(self) -> Callable[[str], list[str]]:
        children = defaultdict(set)
        for folder in collect_distinct(
            self._file_list(), leading_segments(parent_folder("file_path"), 5)
        ):
            while folder:
                folder, _, name = folder.rpartition("/")
                children[folder].add(name)
        return lambda folder: sorted(children.get(folder, ()))


def is_versioned(store: Store) -> bool | None:
    """Return whether a folder opened as a plain store has a versioned layout, or None if undetermined."""
    if any(name.isdigit() for name in store.files.names(store.path(_VERSIONS))):
        return True
    return False if set(store.topics()) - {_DATA, _VERSIONS} else None


def _version_folder(version: int) -> str:
    return f"{_VERSIONS}/{version:012}"


def _with_logical_folder(df: DataFrame) -> DataFrame:
    return with_columns(df, folder=f"substring(folder, {_PATH_START})")


def _match_path_prefixes(files: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Match each file to every ``wanted`` path it equals or is under, joining on one prefix per distinct depth."""
    paths = set(paths)
    prefixes = [
        leading_segments("file_path", depth)
        for depth in {path.count("/") + 1 for path in paths} or {0}
    ]
    lookup_df = create_lookup_table(
        files.sparkSession, [(path,) for path in paths], "wanted string"
    )
    return files.selectExpr(
        "*", f"explode(array({', '.join(prefixes)})) AS wanted"
    ).join(lookup_df, "wanted")


def _find_removable_paths(orphan_df: DataFrame, referenced_df: DataFrame) -> list[str]:
    """Return each orphan file's highest ancestor folder with no referenced files, or else the file itself."""
    prefixes = f"transform(split(file_path, '/'), (name, depth) -> {leading_segments('file_path', 'depth + 1')})"
    protected_df = referenced_df.selectExpr(f"explode({prefixes}) AS path").distinct()
    removable_df = orphan_df.selectExpr(
        "file_path", f"explode({prefixes}) AS path"
    ).join(protected_df, "path", "left_anti")
    return collect_distinct(
        aggregate(removable_df, ["file_path"], topmost="min(path)"), "topmost"
    )
