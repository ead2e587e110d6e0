"""Validate candidate time formats against the JSON topics before using one in an ingest run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from logwharf.formats.json_text import JsonDecoder, stated_ms
from logwharf.frames import aggregate, with_columns_evaluated_once, with_columns
from logwharf.functions.clock import HOUR_MS, to_valid_epoch_ms
from logwharf.functions.messages import APPENDED_MS
from logwharf.functions.sql import literal
from logwharf.sources.catalog import ACCESS_LOG_PATTERN, Catalog, Topic

# Common timestamp formats: Unix epoch, access logs, email and HTTP headers, and ISO 8601.
COMMON_FORMATS = (
    "unix_seconds",
    "unix_milliseconds",
    ACCESS_LOG_PATTERN,
    "EEE, dd MMM yyyy HH:mm:ss Z",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
)


@dataclass(frozen=True)
class TimeFormatPreflight:
    """Evaluate the ``candidates``, each specified as a topic's time pattern would be for the ingest job.

    A timestamp is timely if it is within ``timely_hours`` of its message's arrival. A format that parses many
    timestamps but few timely ones, such as the wrong epoch unit, would silently write events to the wrong hours.
    """

    candidates: Sequence[str] = COMMON_FORMATS
    timely_hours: float = 72

    def report(self, log: DataFrame, catalog: Catalog) -> DataFrame:
        """Count the valid messages parsed per topic and candidate (numbered from 1), and flag the ``best`` candidate.

        The log is read and parsed once for all candidates. A malformed pattern parses nothing and has an ``error``.
        """
        decoder = JsonDecoder(catalog.with_time_patterns(dict.fromkeys(catalog.names)))

        def build_parse_expr(candidate: str) -> str:
            return decoder.catalog.per_topic(
                lambda topic: stated_ms(replace(topic, time_pattern=candidate))
            )

        errors = [
            Topic(time_pattern=candidate).time_problem for candidate in self.candidates
        ]
        parse_exprs = [
            "NULL" if error else build_parse_expr(candidate)
            for candidate, error in zip(self.candidates, errors)
        ]
        parsed = with_columns_evaluated_once(
            decoder.good(log),
            times=f"CAST(array({', '.join(parse_exprs)}) AS array<bigint>)",
        )
        exploded = parsed.selectExpr(
            "topic", "appended_at", "posexplode(times) AS (place, time_ms)"
        )
        stats = aggregate(
            with_columns(exploded, time_ms=to_valid_epoch_ms("time_ms")),
            ["topic", "place + 1 AS candidate"],
            messages="count(*)",
            usable="count(time_ms)",
            first_ms="min(time_ms)",
            last_ms="max(time_ms)",
            timely=f"count_if(abs(time_ms - {APPENDED_MS}) <= {int(self.timely_hours * HOUR_MS)})",
        )
        return with_columns(
            stats,
            best="timely > 0 AND row_number() OVER (PARTITION BY topic ORDER BY timely DESC, candidate) = 1",
            time_format=_candidate_lookup_sql(self.candidates),
            error=_candidate_lookup_sql(errors),
        )


def _candidate_lookup_sql(values: Sequence[str | None]) -> str:
    return f"string(get(array({', '.join(map(literal, values))}), candidate - 1))"
