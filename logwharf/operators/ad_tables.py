"""Routing rules for ad server logs, and summaries of the routed output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwharf.formats.ad_tsv import user_bucket
from logwharf.frames import aggregate, with_columns
from logwharf.functions.clock import DAY_MS, HOUR_MS, floor_to, zoned_bucket
from logwharf.functions.messages import PARTITION_KEY
from logwharf.functions.paths import hour_folder
from logwharf.operators.routing import RoutingRule, route


def _daily_rule(table: str, condition: str = "TRUE", copy: bool = False) -> RoutingRule:
    """Create a rule for a single-bucket table partitioned by the start of the event's UTC day."""
    return RoutingRule(
        table, condition, output_ms=floor_to("event_ms", DAY_MS), copy=copy
    )


def _user_bucketed_rule(table: str, condition: str, copy: bool = False) -> RoutingRule:
    """Create a rule for a table bucketed by user and partitioned by event time."""
    return RoutingRule(table, condition, user_bucket("user_id"), "event_ms", copy)


# Applied in order. Event names come from the ad server, and downstream consumers depend on the table names.
AD_RULES = (
    _daily_rule("Errors", "server_ms IS NULL OR log_format_number IS NULL"),
    _daily_rule("Bots", "is_tester"),
    _user_bucketed_rule(
        "Cookies", "cookies <> '' OR modified_cookies <> ''", copy=True
    ),
    _daily_rule("Clicks", "event = 'AdClick'", copy=True),
    _daily_rule("Rtb_video", "event = 'Video'", copy=True),
    _user_bucketed_rule(
        "Actions",
        "event IN ('BeaconView', 'BeaconClick', 'ExternalUserSegment', 'ConversionAction')",
    ),
    _daily_rule(
        "impression_draft",
        "ad_instance_id <> '' AND (event IN ('AdClick', 'AdView', 'Video') OR event = 'AdSelect' AND request_id <> '')",
    ),
    _daily_rule("Interaction_tracker", "event = 'InteractionTracker'"),
    _user_bucketed_rule("Cookie_matching", "event = 'CookieMatching'"),
    _daily_rule("Reminder"),
)
USER_TABLES = tuple(rule.table for rule in AD_RULES if rule.bucket != "0")


def route_ads(ad_records: DataFrame) -> DataFrame:
    """Route decoded ad records. Records that need a user bucket but have no numeric user ID go to Errors."""
    return route(ad_records, AD_RULES, on_null_bucket=_daily_rule("Errors"))


def build_file_manifest(outputs: DataFrame) -> DataFrame:
    """List the logical files for routed outputs, named by table, source, record count, next offset, hour and bucket."""
    files = aggregate(
        outputs,
        [
            *PARTITION_KEY,
            "leader_id",
            "table_name",
            f"{zoned_bucket('output_ms', HOUR_MS)} AS hour_ms",
            "bucket",
        ],
        records="count(*)",
        next_offset="max(msg_offset) + 1",
    )
    name_columns = (
        "table_name",
        "leader_id",
        "partition_id",
        "records",
        "next_offset",
        "hour_ms",
        "bucket",
    )
    file_name_expr = (
        f"concat_ws('.', {', '.join(f'string({column})' for column in name_columns)})"
    )
    return with_columns(
        files,
        file_path=f"concat({hour_folder('table_name', 'hour_ms')}, '/', {file_name_expr})",
    )


def summarize_buckets(outputs: DataFrame) -> DataFrame:
    """Return the record count, user count and user with the most records for each table and bucket."""
    user_counts = aggregate(
        outputs, ["table_name", "bucket", "user_id"], user_records="count(*)"
    )
    return aggregate(
        user_counts,
        ["table_name", "bucket"],
        records="sum(user_records)",
        users="count(*)",
        top_user_id="min_by(user_id, struct(-user_records, user_id))",
        top_user_records="max(user_records)",
    )
