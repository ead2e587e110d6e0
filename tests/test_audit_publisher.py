"""Tests that each count file is published exactly once, without scanning all previously published output."""

import json

from logwharf.frames import create_local_df
from logwharf.jobs.publish_audit import AuditPublisher

RUNS = ["2024-11-01-00-00-00", "2024-11-02-00-00-00", "_odd/+%é" * 40, "_odd/+%é" * 41]
CONTENT = json.dumps(
    [
        {
            "topic": "t",
            "counts": {"only": {"server": "a", "service": "b", "start": 0, "count": 1}},
        }
    ]
)


def count_files(spark, runs):
    rows = [("counts", run, CONTENT) for run in runs]
    return create_local_df(
        spark, rows, "file_name string, run_name string, content string"
    )


def get_published_runs(publisher):
    return sorted(event.run_name for event in publisher.events().collect())


def test_publishes_each_run_once_regardless_of_batching(spark, tmp_path):
    publisher = AuditPublisher(spark, str(tmp_path))
    for runs in (RUNS[2:3], [], RUNS, RUNS[1:2], RUNS[3:]):
        publisher.publish(count_files(spark, runs))
    assert get_published_runs(publisher) == RUNS


def test_publish_does_not_read_output_of_other_runs(spark, tmp_path):
    publisher = AuditPublisher(spark, str(tmp_path))
    publisher.publish(count_files(spark, RUNS[:1]))
    [consumed_dir] = tmp_path.glob("*/consumed")
    # Inject a corrupt file so that any read of this directory fails.
    (consumed_dir / "damaged.parquet").write_text("no Parquet file")
    publisher.publish(count_files(spark, RUNS[1:2]))
    assert get_published_runs(publisher) == RUNS[:2]
