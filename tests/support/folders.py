"""Test helpers for inspecting a store's files on disk and injecting rename failures."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from logwharf.functions.paths import Layers
from logwharf.sources.file_formats import PARQUET
from logwharf.sources.store import Store
from logwharf.sources.workspace import Workspace


class SimulatedCrash(BaseException):
    """A simulated process crash. Extends ``BaseException`` so that no handler in the library catches it."""


def create_test_store(spark, parent_dir, file_format=PARQUET, layers=Layers()):
    return Store.inside(Workspace(spark, str(parent_dir), "test"), file_format, layers)


def local_path(store):
    return Path(store.root.removeprefix("file:"))


def list_store_files(store):
    """Map the relative path of every file in the store, including hidden files, to its modification time."""
    root = local_path(store)
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
    }


@contextmanager
def crash_at_rename(store, successes, error=SimulatedCrash):
    """Allow ``successes`` renames, then raise ``error``. After a ``SimulatedCrash``, all later renames also fail."""
    original_rename = store.files.rename
    call_counter = count()

    def failing_rename(source, target):
        call_index = next(call_counter)
        if (
            call_index == successes
            or call_index > successes
            and error is SimulatedCrash
        ):
            raise error("made up for the test")
        original_rename(source, target)

    with patch.object(store.files, "rename", failing_rename):
        yield
