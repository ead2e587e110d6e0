"""Time bucketing and time-based partition paths for epoch milliseconds.

Nothing here depends on the session time zone: local times are represented as milliseconds
since 1970-01-01 00:00 local time, and are never formatted through a timestamp.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from logwharf.functions.sql import literal

DEFAULT_ZONE = "America/Los_Angeles"

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(moment: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (moment - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def local_day(moment: datetime, zone: str = DEFAULT_ZONE) -> date:
    """Return the local date in ``zone`` for a timezone-aware datetime."""
    return moment.astimezone(ZoneInfo(zone)).date()


YEAR_3000_MS = epoch_ms(datetime(3000, 1, 1, tzinfo=UTC))


def to_valid_epoch_ms(timestamp: str, unit_ms: int = 1) -> str:
    """Convert a producer timestamp to milliseconds; null unless it is after the epoch and before the year 3000."""
    return f"IF({timestamp} > 0 AND {timestamp} < {YEAR_3000_MS // unit_ms}L, {timestamp} * {unit_ms}L, NULL)"


def floor_to(time_ms: str, interval_ms: int | str) -> str:
    """Round a time down to a multiple of the interval."""
    return f"({time_ms} - pmod({time_ms}, {interval_ms}))"


def to_local_ms(utc_ms: str, zone: str = DEFAULT_ZONE) -> str:
    """Convert epoch milliseconds to local time in ``zone``."""
    return (
        f"unix_millis(from_utc_timestamp(timestamp_millis({utc_ms}), {literal(zone)}))"
    )


def to_utc_ms(local_ms: str, zone: str = DEFAULT_ZONE) -> str:
    """Convert local time to epoch milliseconds. DST overlaps use the earlier instant and gaps shift forward."""
    return (
        f"unix_millis(to_utc_timestamp(timestamp_millis({local_ms}), {literal(zone)}))"
    )


def zoned_bucket(utc_ms: str, interval_ms: int, zone: str = DEFAULT_ZONE) -> str:
    """Return the start, in epoch milliseconds, of the local time bucket containing the timestamp."""
    return to_utc_ms(floor_to(to_local_ms(utc_ms, zone), interval_ms), zone)


def date_of(local_ms: str) -> str:
    """Return the date of a local time, or the UTC date if given epoch milliseconds."""
    return f"date_from_unix_date(int({floor_to(local_ms, DAY_MS)} DIV {DAY_MS}))"


def _format_two_digits(local_ms: str, unit_ms: int, cycle_ms: int) -> str:
    return f"lpad(string(pmod({local_ms}, {cycle_ms}) DIV {unit_ms}), 2, '0')"


def format_minute(local_ms: str) -> str:
    """Format a local time as ``yyyy-MM-dd HH:mm``."""
    hour = _format_two_digits(local_ms, HOUR_MS, DAY_MS)
    minute = _format_two_digits(local_ms, MINUTE_MS, HOUR_MS)
    return f"concat(string({date_of(local_ms)}), ' ', {hour}, ':', {minute})"


def format_hour_path(local_ms: str) -> str:
    """Format a local time as ``yyyy/MM/dd/HH``."""
    return f"concat(replace(string({date_of(local_ms)}), '-', '/'), '/', {_format_two_digits(local_ms, HOUR_MS, DAY_MS)})"
