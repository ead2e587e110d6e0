"""Bucketed tables in Spark's catalog that support partition pruning by day and hour, and shuffle-free joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logwharf.frames import collect_distinct, with_columns
from logwharf.functions.sql import identifier, literal, is_in
from logwharf.session import preserve_write_parallelism
from logwharf.sources.filesystem import file_system

_HOUR_NUMBER = "24L * unix_date(day) + hour"


@dataclass(frozen=True)
class BucketedTable:
    """An external Parquet table, partitioned by ``day`` and ``hour`` and bucketed by ``key``.

    Within a file, rows are sorted by ``key`` and then by ``order``. The ``identity`` columns uniquely identify a row
    within its partition. ``name`` may include a database. Dropping the table does not delete its files.
    """

    spark: SparkSession
    name: str
    location: str
    columns: str
    key: str
    order: str
    identity: Sequence[str]
    buckets: int

    def read(self) -> DataFrame:
        """Read the table, first registering it and its existing partitions if it is not in the catalog."""
        if not self.spark.catalog.tableExists(self._quoted_name):
            self._declare()
        return self.spark.table(self._quoted_name)

    def add(self, df: DataFrame) -> None:
        """Append only rows that are not already in the table, so retries are idempotent, even after a crash.

        The anti-join reads only the identity columns of the affected partitions. Each bucket of a partition is written
        by one task, but an oversized bucket, such as one with a skewed key, is split across several.
        """
        target_df = self.read()
        partition_cols = ["day", "hour"]
        if file_system(self.spark, self.location).names(
            self.location, folders_only=True
        ):
            self.spark.catalog.recoverPartitions(self._quoted_name)
            existing_df = self.read().filter(
                is_in(_HOUR_NUMBER, collect_distinct(df, _HOUR_NUMBER))
            )
            df = df.join(existing_df, [*partition_cols, *self.identity], "left_anti")
        bucketed_df = with_columns(
            df.select(target_df.columns),
            file_bucket=f"pmod(hash({self.key}), {self.buckets})",
        )
        with preserve_write_parallelism(self.spark):
            bucketed_df.hint("rebalance", *partition_cols, "file_bucket").select(
                target_df.columns
            ).write.insertInto(self._quoted_name)

    @property
    def _quoted_name(self) -> str:
        return ".".join(map(identifier, self.name.split(".")))

    def _declare(self) -> None:
        fs = file_system(self.spark, self.location)
        fs.make_folder(self.location)
        options = {"path": fs.qualified(self.location), **fs.write_options}
        self.spark.sql(
            f"""CREATE TABLE {self._quoted_name} ({self.columns}, day date, hour int) USING parquet
            OPTIONS ({', '.join(f'{literal(name)} {literal(value)}' for name, value in options.items())})
            PARTITIONED BY (day, hour)
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}, {self.order}) INTO {self.buckets} BUCKETS"""
        )
        self.spark.catalog.recoverPartitions(self._quoted_name)
