"""The broker adapter against a stand-in for Spark's Kafka connector that is made up for the test."""

import json
from datetime import UTC, datetime

from pyspark.sql.datasource import DataSource, DataSourceReader

from logwharf.frames import create_local_df
from logwharf.jobs.ingest import IngestJob
from logwharf.plans.common import NOW, landed
from logwharf.sources.broker import Broker
from logwharf.sources.catalog import Catalog, Topic
from logwharf.sources.history import RunHistory
from tests.support.folders import create_test_store


class FakeBroker(Broker):
    def bounds(self, topics):
        rows = [
            (topic, partition, 10, 15) for topic in topics for partition in range(2)
        ]
        return create_local_df(
            self.spark,
            rows,
            "topic string, partition_id bigint, earliest bigint, latest bigint",
        )


def test_ingest_job_requests_exactly_the_planned_offset_ranges(spark, tmp_path):
    class Connector(DataSource, DataSourceReader):
        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return self

        def read(self, partition):
            assert self.options["kafka.bootstrap.servers"] == "broker.example:9092"
            assignment, start_offsets, end_offsets = (
                json.loads(self.options[name])
                for name in ("assign", "startingOffsets", "endingOffsets")
            )
            for topic, partitions in assignment.items():
                for partition_id in partitions:
                    for offset in range(
                        start_offsets[topic][str(partition_id)],
                        end_offsets[topic][str(partition_id)],
                    ):
                        yield None, b"{}", topic, partition_id, offset, datetime(
                            2024, 11, 5, tzinfo=UTC
                        )

    spark.dataSource.register(Connector)
    broker = FakeBroker(spark, "broker.example:9092", connector="Connector")
    initial_offsets_df = create_local_df(
        spark, [("t", 1, 14)], "topic string, partition_id bigint, resume_offset bigint"
    )
    history = RunHistory(spark, str(tmp_path / "history"), initial_offsets_df)
    job = IngestJob(
        broker,
        Catalog([Topic("t", "json", max_rows=2)]),
        create_test_store(spark, tmp_path),
        history,
    )
    job.run(NOW)
    assert sorted(
        (row.partition_id, row.msg_offset) for row in landed(job.destination).collect()
    ) == [(0, 10), (0, 11), (1, 14)]
