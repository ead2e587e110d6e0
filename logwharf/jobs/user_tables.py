"""Publish the user-keyed ad tables as named tables with typed columns, for analysts to query and join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logwharf.formats.ad_tsv import USER_BUCKETS, with_ad_columns
from logwharf.frames import with_columns
from logwharf.functions.clock import (
    DAY_MS,
    DEFAULT_ZONE,
    HOUR_MS,
    MINUTE_MS,
    date_of,
    to_local_ms,
)
from logwharf.functions.messages import MESSAGE_ID_COLUMNS
from logwharf.functions.paths import segment
from logwharf.functions.sql import literal
from logwharf.operators.ad_tables import USER_TABLES
from logwharf.operators.as_of import as_of_join
from logwharf.operators.compaction import DayWindow
from logwharf.session import run_concurrently
from logwharf.sources.bucketed_tables import BucketedTable
from logwharf.sources.store import ORIGIN, Store

_TABLE_SCHEMA = """topic string, partition_id bigint, msg_offset bigint, user_id bigint, bucket int, event string,
    event_ms bigint, log_format_number int, request_id string, ip string, placement_version_id string,
    ad_instance_id string, url string, user_agent string, cookies string, modified_cookies string"""


@dataclass(frozen=True)
class UserTables:
    """The Cookies, Actions and Cookie_matching tables under ``root``, named with a ``prefix`` such as a database name.

    Day and hour are derived from the event time in ``zone``. All tables are bucketed identically by ``user_id``, so
    joins on it need no shuffle. These are Spark's hash buckets; the ``bucket`` column holds the routing bucket.
    """

    spark: SparkSession
    root: str
    prefix: str = "ad_"
    zone: str = DEFAULT_ZONE

    def table(self, name: str) -> BucketedTable:
        name_and_path = f"{self.prefix}{name.lower()}", f"{self.root}/{name}"
        return BucketedTable(
            self.spark,
            *name_and_path,
            _TABLE_SCHEMA,
            "user_id",
            "event_ms",
            MESSAGE_ID_COLUMNS,
            USER_BUCKETS,
        )

    def publish(self, routed_df: DataFrame, names: Sequence[str] = USER_TABLES) -> None:
        """Append routed ad records to their target tables, skipping messages that are already present."""
        local_ms = to_local_ms("event_ms", self.zone)
        df = with_columns(
            routed_df,
            day=date_of(local_ms),
            hour=f"int(pmod({local_ms}, {DAY_MS}) DIV {HOUR_MS})",
        )
        writes = [
            partial(self.table(name).add, df.filter(f"table_name = {literal(name)}"))
            for name in names
        ]
        run_concurrently(self.spark, writes)

    def publish_landed(self, store: Store, days: DayWindow = DayWindow()) -> None:
        """Publish the records ingested into the store's hourly folders for the given days."""
        for name in USER_TABLES:
            folders = [
                day.path
                for day in store.day_folders(
                    store.layers.hourly, [name], days.first, days.last
                )
            ]
            ingested_df = store.read(
                f"{ORIGIN}, bucket int, record_text string", folders
            )
            lines_df = ingested_df.selectExpr(
                f"{segment('folder', 1)} AS table_name", "record._origin.*", "record.*"
            )
            self.publish(with_ad_columns(lines_df, "record_text"), [name])

    def actions_with_cookies(self, block_ms: int = MINUTE_MS) -> DataFrame:
        """As-of join each action to its user's latest Cookies record (``match``), with a running ``matches`` count."""
        actions_df, cookies_df = (
            self.table(name).read() for name in ("Actions", "Cookies")
        )
        left_df = actions_df.select(
            *MESSAGE_ID_COLUMNS, "user_id", "bucket", "event", "event_ms", "day", "hour"
        )
        right_df = cookies_df.select(
            *MESSAGE_ID_COLUMNS, "user_id", "event_ms", "cookies", "modified_cookies"
        )
        return as_of_join(
            left_df, right_df, "user_id", "event_ms", MESSAGE_ID_COLUMNS, block_ms
        )
