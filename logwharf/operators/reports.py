"""Reports on past runs and on producer schema usage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwharf.formats.framed_avro import extract_schema_id
from logwharf.frames import aggregate, create_lookup_table, with_columns
from logwharf.functions.messages import APPENDED_MS, IS_CHECKSUM_VALID
from logwharf.functions.sql import is_in
from logwharf.sources.catalog import AVRO, Catalog
from logwharf.sources.registry import SchemaVersion

_PHASES = ("request", "decode", "output")
_SKEW = "try_divide(avg(run_us), max(run_us))"


def timing_report(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize each run's finished tasks: run and wait times in seconds, skew, and the share of time per phase."""
    shares = {
        f"{phase}_share": f"try_divide(sum(coalesce({phase}_ms, 0)) * 1000D, sum(run_us))"
        for phase in _PHASES
    }
    return aggregate(
        _with_task_durations(tasks, runs),
        ["run_name"],
        tasks="count(*)",
        **_duration_stats_in_seconds("run"),
        skew=_SKEW,
        **_duration_stats_in_seconds("wait"),
        **shares,
        other_share=" - ".join(["1D", *shares.values()]),
        mb_read=f"sum(coalesce(bytes_read, 0)) DIV {2**20}",
    )


def write_report(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize one run's output and task durations per ``table_name``, plus a total row with a null table name.

    ``skew`` is the mean task duration divided by the maximum, so stragglers push it from 1 towards 0.
    """
    output_tasks = _with_task_durations(tasks.filter("phase = 'output'"), runs)
    measures = ("records", "payload_bytes", "files")
    sums = [
        f"aggregate(tables.{name}, 0L, (total, own) -> total + own) AS {name}"
        for name in measures
    ]
    metrics = {
        "writes": "coalesce(sum(records), 0)",
        "payload_bytes": "coalesce(sum(payload_bytes), 0)",
        "files": "coalesce(sum(files), 0)",
        "tasks": "count(*)",
        **_duration_stats_in_seconds("run"),
        "mean_wait_s": _duration_stats_in_seconds("wait")["mean_wait_s"],
        "skew": _SKEW,
    }
    by_table = aggregate(
        output_tasks.selectExpr("*", "inline(tables)"), ["table_name"], **metrics
    )
    return by_table.unionByName(
        aggregate(output_tasks.selectExpr("*", *sums), [], **metrics),
        allowMissingColumns=True,
    )


def _with_task_durations(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    return with_columns(
        tasks.filter("finished_at IS NOT NULL").join(
            runs.selectExpr("run_name", "submitted_at"), "run_name", "left"
        ),
        run_us="unix_micros(finished_at) - unix_micros(started_at)",
        wait_us="unix_micros(started_at) - unix_micros(submitted_at)",
    )


def _duration_stats_in_seconds(name: str) -> dict[str, str]:
    functions = {"min": "min", "mean": "avg", "max": "max"}
    return {
        f"{label}_{name}_s": f"{function}({name}_us) / 1000000D"
        for label, function in functions.items()
    }


def error_report(errors: DataFrame) -> DataFrame:
    """Count errors, messages and partitions per run, topic and ``error_class`` (the stack trace's prefix)."""
    class_name = r"trim(substring_index(substring_index(error_text, '\n', 1), ':', 1))"
    classified = with_columns(
        errors, error_class=f"coalesce(nullif({class_name}, ''), 'unknown')"
    )
    keys = ["run_name", "topic", "error_class"]
    by_partition = aggregate(
        classified,
        [*keys, "partition_id"],
        errors="count(*)",
        messages="count(DISTINCT msg_offset)",
    )
    counts = aggregate(
        by_partition,
        keys,
        errors="sum(errors)",
        messages="sum(messages)",
        partitions="count(*)",
    )
    # Stack traces are large, so keep them out of the shuffle for the distinct message count.
    return counts.join(
        aggregate(classified, keys, example_text="min(error_text)"), keys
    )


def schema_usage(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Report the schema IDs in framed Avro topics and their compatibility (``standing``), without decoding bodies."""
    registry = catalog.registry
    topics = catalog.of_formats(AVRO).names
    usage = aggregate(
        log.filter(f"{is_in('topic', topics)} AND {IS_CHECKSUM_VALID}"),
        ["topic", f"{extract_schema_id('payload')} AS schema_id"],
        messages="count(*)",
        last_seen_ms=f"max({APPENDED_MS})",
    )
    statuses = [
        (
            version.topic,
            version.schema_id,
            _compatibility_status(version, registry.latest(version.topic)),
        )
        for version in registry.versions(topics)
    ]
    lookup = create_lookup_table(
        log.sparkSession, statuses, "topic string, schema_id string, standing string"
    )
    joined = usage.filter("schema_id IS NOT NULL").join(
        lookup, ["topic", "schema_id"], "left"
    )
    status_expr = "coalesce(standing, 'unregistered') AS standing"
    return joined.selectExpr(
        "* EXCEPT (standing)", f"{catalog.latest_schema_id} AS latest_id", status_expr
    )


def _compatibility_status(version: SchemaVersion, latest: SchemaVersion) -> str:
    if version.schema_id == latest.schema_id:
        return "latest"
    return (
        "readable"
        if version.schema and latest.schema and latest.schema.can_read(version.schema)
        else "incompatible"
    )
