"""Working directories created by a run. The library never deletes anything outside them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from logwharf.sources.filesystem import file_system


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logwharf-"))
    return sc.getCheckpointDir()


class Workspace:
    """A new directory under ``parent``, named ``label`` plus a UUID if ``unique``. It must not already exist."""

    def __init__(
        self, spark: SparkSession, parent: str, label: str, unique: bool = True
    ):
        self.spark = spark
        self._files = file_system(spark, parent)
        self.root = f"{self._files.qualified(parent)}/{label}" + (
            f"-{uuid.uuid4().hex}" if unique else ""
        )
        if self._files.exists(self.root):
            raise FileExistsError(self.root)
        self._files.make_folder(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Workspace:
        """Create a temporary workspace in the shared folder, deleted when the application exits."""
        workspace = cls(spark, shared_folder(spark), label)
        workspace._files.hadoop.deleteOnExit(
            workspace._files.hadoop_path(workspace.root)
        )
        return workspace

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def remove(self, folder: str) -> None:
        """Delete the workspace or one of its subfolders. Raises ``PermissionError`` for any other path."""
        folder = self._files.qualified(folder)
        if not f"{folder}/".startswith(f"{self.root}/"):
            raise PermissionError(
                f"{folder} was not made by this run and is not deleted"
            )
        if not self._files.hadoop.delete(self._files.hadoop_path(folder), True):
            raise OSError(f"could not delete {folder}")


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. The schema is preserved even if there are no rows."""
    spark = frame.sparkSession
    frame.write.options(**file_system(spark, path).write_options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse as a table in the shared folder, where it survives executor loss."""
    return write_table(
        frame, Workspace.scratch(frame.sparkSession, "table").path("rows")
    )
