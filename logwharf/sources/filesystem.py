"""File and folder operations on the file system that Spark uses for a path.

Deletion is intentionally omitted: see ``Workspace``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class QuotaUsage(NamedTuple):
    """Usage of a directory tree, including its root. ``name_quota`` limits files plus folders; -1 means unlimited."""

    files: int
    folders: int
    size_bytes: int
    name_quota: int


class HadoopFileSystem:
    """Any file system available through the session's Hadoop configuration. Publishing requires atomic renames."""

    concurrent_calls = 32
    write_options: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop = self.hadoop_path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def for_each[Item, Result](
        self, func: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Run independent file system calls concurrently and return their results in input order."""
        with ThreadPoolExecutor(self.concurrent_calls) as pool:
            return list(pool.map(func, items))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.hadoop.makeQualified(self.hadoop_path(path)).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        return self.hadoop.exists(self.hadoop_path(path))

    def names(self, folder: str, folders_only: bool = False) -> list[str]:
        """List a folder's direct children, including hidden ones. Return an empty list if the folder is missing."""
        entries = (
            self.hadoop.listStatus(self.hadoop_path(folder))
            if self.exists(folder)
            else []
        )
        return sorted(
            entry.getPath().getName()
            for entry in entries
            if not folders_only or entry.isDirectory()
        )

    def usage(self, path: str) -> QuotaUsage:
        summary = self.hadoop.getContentSummary(self.hadoop_path(path))
        return QuotaUsage(
            summary.getFileCount(),
            summary.getDirectoryCount(),
            summary.getLength(),
            summary.getQuota(),
        )

    def make_folder(self, path: str) -> None:
        if not self.hadoop.mkdirs(self.hadoop_path(path)):
            raise OSError(f"could not create {path}")

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder, creating parent folders as needed. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        self._move(source, target)

    def _move(self, source: str, target: str) -> None:
        if not self.hadoop.rename(self.hadoop_path(source), self.hadoop_path(target)):
            raise OSError(f"could not move {source} to {target}")

    def set_modified(self, path: str, epoch_ms: int) -> None:
        self.hadoop.setTimes(self.hadoop_path(path), epoch_ms, -1)

    def read_text(self, path: str) -> str:
        stream = self.hadoop.open(self.hadoop_path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self.hadoop.create(self.hadoop_path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class MountedFileSystem(HadoopFileSystem):
    """Handles ``file:`` paths, such as a shared mount, with direct system calls rather than through the JVM."""

    concurrent_calls = 1
    # Disable checksum sidecar files: they double the file count and would be left behind by a rename.
    write_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }

    @staticmethod
    def _local(path: str) -> Path:
        return Path(path.removeprefix("file:"))

    def exists(self, path: str) -> bool:
        return self._local(path).exists()

    def names(self, folder: str, folders_only: bool = False) -> list[str]:
        entries = self._local(folder).iterdir() if self.exists(folder) else []
        return sorted(
            entry.name for entry in entries if not folders_only or entry.is_dir()
        )

    def make_folder(self, path: str) -> None:
        self._local(path).mkdir(parents=True, exist_ok=True)

    def _move(self, source: str, target: str) -> None:
        self._local(source).rename(self._local(target))

    def set_modified(self, path: str, epoch_ms: int) -> None:
        os.utime(self._local(path), ns=(epoch_ms * 1_000_000,) * 2)

    def create_text(self, path: str, text: str) -> None:
        self.make_folder(path.rpartition("/")[0])
        with self._local(path).open("x", encoding="utf-8") as file:
            file.write(text)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def file_system(spark: SparkSession, path: str) -> HadoopFileSystem:
    """Return the file system implementation for a path."""
    fs = HadoopFileSystem(spark, path)
    return (
        MountedFileSystem(spark, path) if fs.qualified(path).startswith("file:") else fs
    )
