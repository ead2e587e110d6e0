"""Strict timestamp parsing using Java SimpleDateFormat pattern letters.

A pattern compiles to a regex and arithmetic, so results do not depend on the session time zone or parser settings,
and malformed input cannot fail a job. Month and weekday names are in English. The supported pattern letters are:

    y year         M, L month       d day of month     D day of year     E weekday name       u weekday, Monday 1
    H hour 0-23    k hour 1-24      K hour 0-11        h hour 1-12       a AM or PM           m minute
    s second       S fraction       Z offset -0800     X, x ISO offset   z, V zone name       G era, AD only
    Y week year    w week of year   W week of month    F day of week in month

Weeks follow the US convention: they start on Sunday, and week 1 contains the first day of the year or month.
Other letters must be quoted. Everything else is literal, including brackets, but ``[.SSS]`` is an optional fraction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from logwharf.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    to_utc_ms,
    format_minute,
)
from logwharf.functions.sql import case_when, literal

_TOKEN = re.compile(r"'(?:[^']|'')*+'|\[[.,]S+\]|([A-Za-z])\1*|.", re.DOTALL)

# English month and weekday names. The abbreviations are their first three letters.
_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
# UTC offsets in hours for the RFC 822 zone names, plus UTC itself.
_ZONE_OFFSET_HOURS = {
    **{"UT": 0, "UTC": 0, "GMT": 0},
    **{
        "EST": -5,
        "EDT": -4,
        "CST": -6,
        "CDT": -5,
        "MST": -7,
        "MDT": -6,
        "PST": -8,
        "PDT": -7,
    },
}
# Maps each numeric pattern letter to (field, min value, max value).
_NUMERIC_FIELDS = {
    "y": ("year", 0, 9999),
    "M": ("month", 1, 12),
    "L": ("month", 1, 12),
    "d": ("day", 1, 31),
    "D": ("day", 1, 366),
    "u": ("weekday", 1, 7),
    "Y": ("week year", 1, 9999),
    "w": ("week", 1, 53),
    "W": ("week of month", 1, 6),
    "F": ("weekday in month", 1, 5),
    "H": ("hour", 0, 23),
    "k": ("hour", 1, 24),
    "K": ("hour", 0, 11),
    "h": ("hour", 1, 12),
    "m": ("minute", 0, 59),
    "s": ("second", 0, 59),
}
_SATURDAY = "date_add(date, 7 - dayofweek(date))"
# SQL expressions that extract each calendar field from ``date``.
_DATE_FIELD_EXPRS = {
    "year": "year(date)",
    "month": "month(date)",
    "day": "day(date)",
    "weekday": "weekday(date) + 1",
    "week year": f"year({_SATURDAY})",
    "week": f"(dayofyear({_SATURDAY}) + 6) DIV 7",
    "week of month": "(day(date) - dayofweek(date) + 13) DIV 7",
    "weekday in month": "(day(date) + 6) DIV 7",
}
# Fields that require one of two other fields. This rejects YYYY-MM-dd, which misdates the last days of a year.
_FIELD_DEPENDENCIES = {
    "week year": ("week", "year"),
    "week": ("week year", "day"),
    "week of month": ("weekday", "day"),
    "weekday in month": ("weekday", "day"),
}
# UTC offset regexes for one, two and three pattern letters.
_OFFSET_PATTERNS = (r"[+-]\d\d(?:[0-5]\d)?", r"[+-]\d\d[0-5]\d", r"[+-]\d\d:[0-5]\d")
_MAX_OFFSET_MS = 18 * HOUR_MS
_MAX_DIGITS = 9


class PatternError(ValueError):
    """Raised when a timestamp pattern is malformed."""


class _PatternPart(NamedTuple):
    """A parsed token: its regex (``shape``) and, unless it is a literal, its ``field`` and SQL ``value`` expression."""

    shape: str
    field: str | None = None
    letter: str = ""
    value: str = ""
    condition: str | None = None


def get_pattern_error(pattern: str) -> str | None:
    """Return the validation error message for a pattern, or None if it is valid."""
    try:
        _parse_pattern(pattern)
    except PatternError as error:
        return str(error)
    return None


def parse_epoch_ms(text: str, pattern: str, zone: str) -> str:
    """Parse a string to epoch milliseconds; null unless it fully matches and has a valid date, weekday and time.

    If the pattern has no offset or zone, the time is interpreted in ``zone``. Missing fields default to
    1970-01-01 00:00, a week without a weekday resolves to Sunday, and two-digit years map to 2000-2099.
    Raises ``PatternError`` if the pattern is malformed.
    """
    parts = _parse_pattern(pattern)
    fields = {part.field: part for part in parts if part.field}
    values = {name: part.value for name, part in fields.items()}

    has_day_of_year = "day" in fields and fields["day"].letter == "D"
    date_expr = _build_date_expr(values | {"month": "1"} if has_day_of_year else values)
    extractors = (
        _DATE_FIELD_EXPRS | {"day": "dayofyear(date)"}
        if has_day_of_year
        else _DATE_FIELD_EXPRS
    )
    date_checks = [
        f"{extractors[name]} = {value}"
        for name, value in values.items()
        if name in extractors
    ] or ["TRUE"]

    hour = values.get("hour", "0")
    if "half" in fields and "hour" in fields and fields["hour"].letter in "Kh":
        hour = f"{hour} + 12 * ({values['half']} - 1)"
    units = {"minute": MINUTE_MS, "second": 1000, "fraction": 1}
    terms = [
        f"({hour}) * {HOUR_MS}",
        *(f"{values[name]} * {unit}" for name, unit in units.items() if name in fields),
    ]
    local_ms = f"(unix_date(date) * {DAY_MS}L + {' + '.join(terms)})"
    utc_ms = (
        f"{local_ms} - {_offset_ms(fields['zone'], local_ms)}"
        if "zone" in fields
        else to_utc_ms(local_ms, zone)
    )

    regex = literal(rf"\A{''.join(part.shape for part in parts)}\z")
    groups = literal(" ".join(f"${number}" for number in range(1, len(fields) + 1)))
    in_range = (
        " AND ".join(part.condition for part in parts if part.condition) or "TRUE"
    )
    valid_ms = _let(
        "date", date_expr, f"IF({' AND '.join(date_checks)}, {utc_ms}, NULL)"
    )
    parsed = _let(
        "part",
        f"split(regexp_replace({text}, {regex}, {groups}), ' ')",
        f"IF({in_range}, {valid_ms}, NULL)",
    )
    return f"IF({text} RLIKE {regex}, {parsed}, NULL)"


def _build_date_expr(values: Mapping[str, str]) -> str:
    """Build a date from the parsed fields. A date that overflows its month or year will no longer match them."""
    first_day = f"make_date({values.get('year', 1970)}, {values.get('month', 1)}, 1)"
    weekday = values.get("weekday", 7)

    def build_week_date(week: str, start: str) -> str:
        return f"date_add({start}, 7 * ({week} - 1) + {weekday} % 7 + 1 - dayofweek({start}))"

    if {"week year", "week"} <= values.keys() and not {"year", "day"} <= values.keys():
        return build_week_date(
            values["week"], f"make_date({values['week year']}, 1, 1)"
        )
    if "week of month" in values and "day" not in values:
        return build_week_date(values["week of month"], first_day)
    if "weekday in month" in values and "day" not in values:
        return f"date_add({first_day}, 7 * ({values['weekday in month']} - 1) + pmod({weekday} - 1 - weekday({first_day}), 7))"
    return f"date_add({first_day}, {values.get('day', 1)} - 1)"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_pattern(pattern: str) -> list[_PatternPart]:
    parts, fields = [], []
    for token in _tokenize(pattern):
        parts.append(_parse_token(token, f"part[{len(fields)}]"))
        if parts[-1].field in fields:
            raise PatternError(f"{pattern!r} states its {parts[-1].field} twice")
        fields += filter(None, [parts[-1].field])
    if not fields:
        raise PatternError(f"{pattern!r} has no field of a time")
    for field, dependencies in _FIELD_DEPENDENCIES.items():
        if field in fields and not set(dependencies) & set(fields):
            raise PatternError(
                f"{pattern!r} has a {field}, which names no date without a {' or a '.join(dependencies)}"
            )
    return parts


def _tokenize(pattern: str) -> Iterator[str]:
    for match in _TOKEN.finditer(pattern):
        if match[0] == "'":
            raise PatternError(f"{pattern!r} has a quote that is not closed")
        yield match[0]


def _parse_token(token: str, capture: str) -> _PatternPart:
    """Parse one pattern token. ``capture`` is the SQL expression for the text matched by its regex group."""
    letter, count = token[0], len(token)
    if letter == "'":
        return _PatternPart(re.escape(token[1:-1].replace("''", "'") or "'"))
    if "S" in token:
        digits = rf"(\d{{1,{token.count('S')}}})"
        regex = f"(?:[{token[1]}]{digits})?" if letter == "[" else digits
        return _PatternPart(regex, "fraction", "S", f"int(rpad({capture}, 3, '0'))")
    if letter in "ML" and count > 2 or letter == "E":
        field, names = ("weekday", _WEEKDAYS) if letter == "E" else ("month", _MONTHS)
        return _named(
            field, letter, [name if count > 3 else name[:3] for name in names], capture
        )
    if letter == "a":
        return _named("half", letter, ["AM", "PM"], capture)
    if letter in _NUMERIC_FIELDS and count <= _MAX_DIGITS:
        field, min_value, max_value = _NUMERIC_FIELDS[letter]
        width = (
            f"1,{len(str(max_value))}"
            if count == 1
            else 4 if token.lower() == "yyy" else count
        )
        adjustment = (
            " + 2000"
            if token.lower() == "yy"
            else f" % {max_value}" if letter in "kh" else ""
        )
        in_range = f"int({capture}) BETWEEN {min_value} AND {max_value}"
        return _PatternPart(
            rf"(\d{{{width}}})",
            field,
            letter,
            f"(int({capture}){adjustment})",
            in_range,
        )
    if letter in "Xx" and count <= len(_OFFSET_PATTERNS) or letter == "Z":
        return _PatternPart(
            f"({'Z|' * (letter == 'X')}{_OFFSET_PATTERNS[1 if letter == 'Z' else count - 1]})",
            "zone",
            letter,
            capture,
        )
    if letter in "zV":
        return _PatternPart(
            rf"((?:GMT)?{_OFFSET_PATTERNS[2]}|{_OFFSET_PATTERNS[1]}|[A-Za-z][A-Za-z_/-]*)",
            "zone",
            letter,
            capture,
        )
    if letter == "G":
        return _PatternPart("AD")
    if letter.isascii() and letter.isalpha():
        raise PatternError(
            f"{token!r} is not a supported field of a time; quote letters that stand for themselves"
        )
    return _PatternPart(re.escape(letter))


def _named(field: str, letter: str, names: Sequence[str], capture: str) -> _PatternPart:
    return _PatternPart(
        f"({'|'.join(names)})",
        field,
        letter,
        f"find_in_set({capture}, {literal(','.join(names))})",
    )


def _offset_ms(zone: _PatternPart, local_ms: str) -> str:
    """Return the UTC offset in milliseconds for the parsed zone or offset, or null if it is invalid."""
    text = zone.value
    digits = f"rpad(translate({text}, 'GMTZ+-:', ''), 4, '0')"
    abs_offset = (
        f"int(left({digits}, 2)) * {HOUR_MS} + int(right({digits}, 2)) * {MINUTE_MS}"
    )
    offset = _let(
        "size",
        abs_offset,
        f"IF(size > {_MAX_OFFSET_MS}, NULL, IF(contains({text}, '-'), -size, size))",
    )
    if zone.letter not in "zV":
        return offset
    fixed_offsets = [
        (f"{text} = '{name}'", str(hours * HOUR_MS))
        for name, hours in _ZONE_OFFSET_HOURS.items()
    ]
    minute_ts = f"try_to_timestamp({format_minute(local_ms)} || ' ' || {text}, 'yyyy-MM-dd HH:mm z')"
    region_offset = (
        f"{local_ms} - pmod({local_ms}, {MINUTE_MS}) - unix_millis({minute_ts})"
    )
    return case_when([(rf"{text} RLIKE r'\d'", offset), *fixed_offsets], region_offset)
