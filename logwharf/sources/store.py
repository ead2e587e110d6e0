"""Storage for topic directories on a shared file system."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import chain, compress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logwharf.functions.paths import BUCKET_COLUMN, Layers
from logwharf.session import limit_listing_parallelism
from logwharf.sources.file_formats import PARQUET, StoreFormat
from logwharf.sources.filesystem import file_system, literal_pattern
from logwharf.sources.workspace import Workspace

# Hidden top-level folders that jobs use internally. They are not topics.
_INTERNAL_FOLDERS = ("_quarantine", "_unresolved", "_unpublished", "_replaced")
QUARANTINE, UNRESOLVED, UNPUBLISHED, REPLACED = _INTERNAL_FOLDERS

# Metadata fields that jobs add to each record: its source message and its schema ID.
ORIGIN = "_origin struct<topic: string, partition_id: bigint, msg_offset: bigint, event_ms: bigint, run_name: string>"
SCHEMA_ID = "_schema_id string"

# SQL expression for the path of a row's source file.
FILE_PATH = "folder || '/' || file_name"

Remover = Callable[[str], None]

_log = logging.getLogger(__name__)


class DayFolder(NamedTuple):
    """A topic's date partition in the hourly or daily layer."""

    topic: str
    layer: str
    day: date

    @property
    def path(self) -> str:
        return f"{self.topic}/{self.layer}/{self.day.isoformat().replace('-', '/')}"


class Store:
    """A directory tree of data files in a single format. Folder paths are relative to the root.

    The library never deletes directly from a user-supplied store. The full paths of expired or replaced
    folders are passed to the optional ``remover`` callback, provided by the store's owner.

    With ``write_folders``, each write puts its files in a separate subfolder. Publishing then takes two renames
    per write and folder regardless of the file count, but other tools must read the folders recursively.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: StoreFormat = PARQUET,
        remover: Remover | None = None,
        layers: Layers = Layers(),
        write_folders: bool = False,
    ):
        if layers.hourly == layers.daily or not all(
            re.fullmatch("[^/._][^/]*", name) for name in layers
        ):
            raise ValueError(f"{layers} are not two different names of visible folders")
        self.spark = spark
        self.files = file_system(spark, root)
        self.root = self.files.qualified(root)
        self.format = file_format
        self.remover = remover
        self.layers = layers
        self.write_folders = write_folders

    @classmethod
    def inside(
        cls,
        workspace: Workspace,
        file_format: StoreFormat = PARQUET,
        layers: Layers = Layers(),
        write_folders: bool = False,
    ) -> Store:
        """Create a store in a workspace owned by this run, with deletion enabled."""
        return cls(
            workspace.spark,
            workspace.path("store"),
            file_format,
            workspace.remove,
            layers,
            write_folders,
        )

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        file_format: StoreFormat = PARQUET,
        layers: Layers = Layers(),
    ) -> Store:
        """Create a temporary store in the shared folder, deleted when the application exits."""
        return cls.inside(Workspace.scratch(spark, "store"), file_format, layers)

    def path(self, folder: str) -> str:
        """Return a folder's full path. Rejects path traversal, since folder names come from data."""
        if {"", ".", ".."} & set(folder.split("/")):
            raise ValueError(f"{folder!r} is not a folder inside the store")
        return f"{self.root}/{folder}"

    def topics(self) -> list[str]:
        """List the top-level topic and table folders."""
        return [
            name for name in self._folder_tree()("") if name not in _INTERNAL_FOLDERS
        ]

    def day_folders(
        self,
        layer: str,
        topics: Iterable[str] | None = None,
        first: date = date.min,
        last: date = date.max,
    ) -> list[DayFolder]:
        """List the named layer's date partitions from ``first`` to ``last``, by default for all visible topics.

        Years and months outside the range are pruned, so the cost scales with the date range, not the data volume.
        """
        list_subfolders = self._folder_tree()

        def list_date_subfolders(folder: str) -> list[str]:
            digits = 4 if folder.count("/") == 1 else 2
            return [
                f"{folder}/{name}"
                for name in list_subfolders(folder)
                if re.fullmatch(f"[0-9]{{{digits}}}", name)
            ]

        def is_in_date_range(folder: str) -> bool:
            date_prefix = "-".join(folder.split("/")[2:])
            return (
                first.isoformat()[: len(date_prefix)] <= date_prefix <= last.isoformat()
            )

        topics = self.topics() if topics is None else topics
        paths = [
            f"{topic}/{layer}" for topic in topics if not topic.startswith((".", "_"))
        ]
        for _ in ("years", "months", "days"):
            paths = list(
                filter(
                    is_in_date_range,
                    chain.from_iterable(
                        self.files.for_each(list_date_subfolders, paths)
                    ),
                )
            )
        folders = []
        for topic, _, *date_parts in (folder.split("/") for folder in paths):
            try:
                folders.append(DayFolder(topic, layer, date(*map(int, date_parts))))
            except ValueError:
                _log.warning(
                    "%s/%s/%s is not a date and is skipped",
                    topic,
                    layer,
                    "/".join(date_parts),
                )
        return folders

    def read(
        self, record_type: str | StructType, folders: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the data files in ``folders`` (default: all) as ``folder``, ``file_name`` and ``record`` columns.

        Files of every schema version are read as ``record_type``; missing fields are null.
        """
        with limit_listing_parallelism(self.spark):
            return self.format.read(
                self.spark, self.root, self._patterns(folders), record_type
            )

    def bucket_folders(self, folder: str, bucket: int) -> list[str]:
        """List a folder's subfolders for one bucket, so that ``read`` can skip the other buckets."""
        parents = [
            folder,
            *(
                f"{folder}/{name}"
                for name in self.files.names(self.path(folder), folders_only=True)
            ),
        ]
        return self.existing(f"{parent}/{BUCKET_COLUMN}={bucket}" for parent in parents)

    def existing(self, folders: Iterable[str]) -> list[str]:
        """Filter folder or file paths to those that exist in the store."""
        folders = list(folders)
        return list(
            compress(
                folders, self.files.for_each(self.files.exists, map(self.path, folders))
            )
        )

    def record_types(self, files: Iterable[str]) -> list[StructType]:
        """Return record schemas that together cover every field in the given files."""
        return self.format.record_types(self.spark, self._patterns(files))

    def listing(self, folders: Iterable[str] | None = None) -> DataFrame:
        """List ``file_path``, ``size_bytes`` and ``modified_at`` for visible files without opening them."""
        with limit_listing_parallelism(self.spark):
            files = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            files = files.load(self._patterns(folders))
        file_path_expr = f"substring(path, {len(self.root) + 2}) AS file_path"
        return files.selectExpr(
            file_path_expr, "length AS size_bytes", "modificationTime AS modified_at"
        )

    def read_table(self, schema: str | StructType, folders: Iterable[str]) -> DataFrame:
        """Like ``read``, but for internal job tables, which are Parquet regardless of the store's format."""
        with limit_listing_parallelism(self.spark):
            return PARQUET.read(self.spark, self.root, self._patterns(folders), schema)

    def quarantine(
        self,
        schema: str | StructType | None = None,
        files: Sequence[str] = (QUARANTINE,),
    ) -> DataFrame:
        """Read quarantined messages from ``files`` (default: all). Inferring the schema requires existing data."""
        schema = schema or PARQUET.record_types(self.spark, self._patterns(files))[0]
        return self.read_table(schema, files).selectExpr("record.*")

    def drop(self, folders: Sequence[str]) -> bool:
        """Delete folders and any parent date folders left empty. Does nothing without a remover."""
        for folder in folders if self.remover else ():
            self.remove(folder)
            self.remove_empty_parents(folder)
        return self.remover is not None

    def remove(self, folder: str) -> bool:
        """Delete a folder through the remover, if one is set, and raise if the folder still exists afterwards."""
        path = self.path(folder)
        if self.remover is None:
            return False
        if self.files.exists(path):
            self.remover(path)
        if self.files.exists(path):
            raise OSError(f"could not delete {path}")
        return True

    def remove_if_empty(self, folder: str) -> bool:
        """Remove a folder only if it is empty. Hidden files count as content."""
        return not self.files.names(self.path(folder)) and self.remove(folder)

    def remove_empty_parents(self, folder: str) -> None:
        """Remove a deleted folder's parent date folders, stopping at the first non-empty one."""
        parent = folder.rpartition("/")[0]
        while parent.count("/") > 1 and self.remove_if_empty(parent):
            parent = parent.rpartition("/")[0]

    def _patterns(self, folders: Iterable[str] | None) -> list[str]:
        existing_folders = self.existing(self.topics() if folders is None else folders)
        return [literal_pattern(self.path(folder)) for folder in existing_folders]

    def _folder_tree(self) -> Callable[[str], list[str]]:
        """Return a function that lists subfolder names, down to the day level. An empty path means the root."""
        return lambda folder: self.files.names(
            self.path(folder) if folder else self.root, folders_only=True
        )
