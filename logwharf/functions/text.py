"""Strict parsing and formatting helpers for strings and binary values."""

from __future__ import annotations

from collections.abc import Iterable

from logwharf.functions.sql import literal

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


def try_decode_utf8(binary: str) -> str:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return f"try_validate_utf8(CAST({binary} AS STRING))"


def byte_slice(text: str, offset: int | str, length: int | str) -> str:
    """Slice a string by 0-based byte offset and length, avoiding the character scan of a string ``substring``."""
    return f"string(substring(binary({text}), {offset} + 1, {length}))"


def integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse optionally signed ASCII digits as an integer, returning null on any other input or on overflow.

    A plain cast would also accept surrounding whitespace.
    """
    return rf"IF({text} RLIKE r'\A[+-]?[0-9]+\z', try_cast({text} AS {sql_type}), NULL)"


def trim_controls(text: str) -> str:
    """Trim leading and trailing spaces and control characters."""
    return f"btrim({text}, {literal(_CONTROLS_AND_SPACE)})"


def lower_hex(binary: str) -> str:
    """Encode bytes as a lowercase hex string."""
    return f"lower(hex({binary}))"


def matches_any(text: str, patterns: Iterable[str]) -> str:
    """Check whether any regex matches the entire string; false if ``patterns`` is empty."""
    anchored = [literal(rf"\A(?:{pattern})\z") for pattern in patterns]
    return (
        "(" + " OR ".join(f"{text} RLIKE {pattern}" for pattern in anchored) + ")"
        if anchored
        else "FALSE"
    )


def sorted_pairs(string_map: str) -> str:
    """Convert a string map to a sorted array of ``key=value`` strings."""
    return f"sort_array(transform(map_entries({string_map}), pair -> concat(pair.key, '=', pair.value)))"
