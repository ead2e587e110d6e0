import json
from functools import partial
from pathlib import Path

import pytest

from logwharf.cli import main
from logwharf.settings import Settings, SettingsError
from tests.support.model import TODAY, ReferenceModel, ad_outputs, local

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"


def test_later_settings_files_then_overrides_take_precedence(tmp_path):
    local_settings_path = tmp_path / "local.toml"
    local_settings_path.write_text(
        '[ingest]\nmax_age_hours = 1\npull_hours = 2\ndeny = "only.*"\n'
    )
    overrides = [
        "ingest.pull_hours=3",
        'ingest.allow=["a", "b"]',
        "paths.store=/data/x",
        "spark.spark.sql.ansi.enabled=true",
    ]
    settings = Settings.load([EXAMPLE_SETTINGS_PATH, local_settings_path], overrides)
    assert (settings.ingest.max_age_hours, settings.ingest.pull_hours) == (1, 3)
    assert (settings.ingest.allow, settings.ingest.deny) == (("a", "b"), ("only.*",))
    assert (settings.paths.store, settings.compaction.key) == (
        "/data/x",
        ("header.guid",),
    )
    assert settings.spark["spark.sql.ansi.enabled"] is True


@pytest.mark.parametrize(
    "override",
    ["ingest.max_age=1", "ingets.allow=a", "allow=a", "hourly_retention.force=False"],
)
def test_rejects_misspelled_setting(override):
    with pytest.raises(SettingsError):
        Settings.load(overrides=[override])


@pytest.fixture
def run(spark, odd_folder, tmp_path, capsys):
    """Provide a CLI runner that returns the exit code and parsed report. Calls share the same store and state."""
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'[paths]\ntables = "{odd_folder}"\nstore = "{tmp_path}/store"\nstate = "{tmp_path}/state"\n'
    )

    def run_command(*args, now="2024-11-05T20:00:00", **sections):
        overrides = [
            f"--set={section}.{setting}" for section, setting in sections.items()
        ]
        exit_code = main(
            [
                *map(str, args),
                "--settings",
                str(settings_path),
                "--now",
                now,
                *overrides,
            ]
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_topic_lifecycle_from_ingest_to_retention(spark, run, odd_folder, tmp_path):
    valid_count = sum(
        message.topic == "page_view" for message in ReferenceModel(odd_folder).good()
    )
    exit_code, [counters] = run("ingest", ingest="allow=page_view")
    assert (exit_code, counters["landed"]) == (0, valid_count)
    assert run("backfill", ingest="allow=page_view") == (0, [counters])
    assert run("replay") == (
        0,
        [
            {
                "topic": "page_view",
                "outcome": "still_bad",
                "count": counters["undecodable"],
            }
        ],
    )

    assert run("publish-audit") == run("publish-audit") == (0, [])
    outbox = spark.read.parquet(f"{tmp_path}/state/audit/*/outbox").collect()
    assert sum(json.loads(row.value)["event_count"] for row in outbox) == valid_count

    exit_code, retention_report = run("expire-hourly", now="2024-11-28")
    assert (exit_code, {line["action"] for line in retention_report}) == (
        1,
        {"blocked"},
    )
    exit_code, compacted_days = run(
        "compact", now="2024-11-12", compaction="key=header.guid"
    )
    assert (exit_code, sum(day["records_in"] for day in compacted_days)) == (
        0,
        valid_count,
    )
    assert run("retract", "page_view") == (0, [])
    exit_code, retention_report = run("expire-hourly", now="2024-11-28")
    assert (
        exit_code,
        {(line["action"], line["deleted"]) for line in retention_report},
    ) == (0, {("delete", False)})

    assert len(run("expire-daily", now="2025-01-01")[1]) == len(compacted_days)
    assert len(run("expire-history", history_retention="max_entries=0")[1]) == 1
    exit_code, [counters] = run("upkeep", ingest="allow=page_view")
    assert (exit_code, counters["events_read"]) == (0, 0)
    assert [line["tasks"] for line in run("timings")[1]] == [1, 1, None]


def test_commands_maintain_versioned_store_without_deleting_files(run, tmp_path):
    run_versioned = partial(
        run,
        files="versioned=true",
        ingest="allow=page_view",
        compaction="key=header.guid",
    )
    exit_code, [counters] = run_versioned("ingest")
    assert run_versioned("backfill") == (exit_code, [counters])
    exit_code, compacted_days = run_versioned("compact", now="2024-11-12")
    assert (exit_code, sum(day["records_in"] for day in compacted_days)) == (
        0,
        counters["landed"],
    )
    files = set((tmp_path / "store").rglob("*.parquet"))
    assert {
        line["deleted"] for line in run_versioned("expire-hourly", now="2024-11-28")[1]
    } == {True}
    assert run_versioned("restore", 3, "page_view/hourly")[0] == 0

    ingested, backfilled, compacted, expired, restored = (
        line["files"] for line in run_versioned("versions")[1]
    )
    assert ingested <= backfilled < compacted == restored > expired
    paths = [line["path"] for line in run_versioned("expire-versions", "--keep=1")[1]]
    assert ["/versions/" in path for path in paths[:5]] == [True] * 4 + [False]
    assert files <= set((tmp_path / "store").rglob("*.parquet"))


@pytest.mark.parametrize(
    ("folder", "versioned"),
    [("page_view/hourly", "true"), ("versions/000000000001", "false")],
)
def test_rejects_store_with_mismatched_layout(run, tmp_path, folder, versioned):
    (tmp_path / "store" / folder).mkdir(parents=True)
    with pytest.raises(SystemExit):
        run("compact", files=f"versioned={versioned}")


def test_upkeep_supports_separate_daily_store_and_custom_layer_names(run, tmp_path):
    overrides = [
        f"--set=paths.{path}"
        for path in (
            f"daily_store={tmp_path}/days",
            "hourly_layer=in",
            "daily_layer=out",
        )
    ]
    exit_code, [_, *compacted_days] = run(
        "upkeep", *overrides, now="2024-11-12", ingest="allow=page_view"
    )
    assert (exit_code, len(compacted_days)) == (
        0,
        len(list(tmp_path.glob("days/page_view/out/*/*/*"))),
    )
    assert [path.name for path in (tmp_path / "store" / "page_view").iterdir()] == [
        "in"
    ]
    exit_code, [_, *retention_report] = run(
        "upkeep", *overrides, now="2024-11-28", ingest="allow=page_view"
    )
    assert (exit_code, [line["action"] for line in retention_report]) == (
        0,
        ["delete"] * len(compacted_days),
    )
    exit_code, [_, *retention_report] = run(
        "upkeep", *overrides, now="2025-01-01", ingest="allow=page_view"
    )
    assert (exit_code, [line["expired"] for line in retention_report]) == (
        0,
        [True] * len(compacted_days),
    )


def test_bulk_loaded_lines_can_be_streamed_to_store_and_queried(
    spark, run, odd_folder, tmp_path
):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "one.log").write_text("{}\n{}\n\n{}\n")
    tables_dir = tmp_path / "tables"
    exit_code, partitions = run(
        "bulk-load",
        tmp_path / "lines",
        "debug_trace",
        tables_dir / "log_messages.parquet",
        "--partitions=2",
    )
    assert (exit_code, [partition["latest"] for partition in partitions]) == (0, [2, 2])

    (tables_dir / "topic_settings.parquet").write_bytes(
        Path(odd_folder, "topic_settings.parquet").read_bytes()
    )
    assert run("stream", paths=f"tables={tables_dir}") == (0, [])
    assert (
        spark.read.parquet(f"{tmp_path}/store/debug_trace/hourly/*/*/*/*").count() == 3
    )
    assert run("stream-audit", paths=f"tables={tables_dir}") == (0, [])
    assert (
        spark.read.parquet(f"{tmp_path}/state/audit_windows/pending")
        .first()
        .event_count
        == 3
    )
    assert run(
        "query",
        "partition_offset_bounds",
        tmp_path / "result",
        paths=f"tables={tables_dir}",
    ) == (0, [])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_ad_ingest_reports_write_counts_and_output_is_published_as_tables(
    spark, run, odd_folder, tmp_path
):
    action_times_ms = [
        ms
        for m in ReferenceModel(odd_folder).good("ad_tsv")
        for table, _, ms in ad_outputs(m)
        if table == "Actions"
    ]
    overrides = [
        f"--set=ingest.{setting}"
        for setting in ("formats=ad_tsv", "route_ads=true", "task_metrics=true")
    ]
    assert run("ingest", *overrides, files="write_folders=true")[0] == 0
    assert {line["table_name"]: line["writes"] for line in run("writes")[1]}[
        "Actions"
    ] == len(action_times_ms)
    assert run(
        "publish-tables",
        "--prefix=cli_",
        "--days=1",
        paths=f"user_tables={tmp_path}/named",
    ) == (0, [])
    assert spark.table("cli_actions").count() == sum(
        local(ms).date() == TODAY for ms in action_times_ms
    )


def test_malformed_time_pattern_is_reported_and_blocks_only_affected_topic(run):
    exit_code, lines = run("preflight", preflight="""candidates=["unix", "yyyy'"]""")
    assert (exit_code, {line["candidate"] for line in lines if line["error"]}) == (
        1,
        {2},
    )
    assert "edge.health" in {line["topic"] for line in lines if line["best"]}

    allowlist_override = '--set=ingest.allow=["web.access", "edge.health"]'
    exit_code, [ingested, blocked] = run(
        "ingest",
        allowlist_override,
        ingest="""time_patterns={"web.access" = "yyyy'"}""",
    )
    assert (exit_code, ingested["topic"], blocked["topic"]) == (
        1,
        "edge.health",
        "web.access",
    ) and ingested["landed"]
    exit_code, lines = run("ingest", allowlist_override)
    assert (exit_code, [line["topic"] for line in lines if line["landed"]]) == (
        0,
        ["web.access"],
    )


def test_missing_path_is_usage_error(spark, capsys):
    with pytest.raises(SystemExit):
        main(["ingest"])
    assert "paths.tables is not set" in capsys.readouterr().err
