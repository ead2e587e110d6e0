"""Message log backed by an Apache Kafka cluster. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from logwharf.frames import collect_bounded, create_local_df
from logwharf.functions.sql import is_in
from logwharf.sources.tables import TABLE_COLUMNS

_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"


def as_log_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the ``log_messages`` schema.

    The client has already verified the checksums, so every message is treated as intact. It does not expose the
    partition leader, so ``leader_id`` is -1.
    """
    return records.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "-1L AS leader_id",
        "key AS msg_key",
        "value AS payload",
        "crc32(coalesce(value, X'')) AS checksum",
        "timestamp AS appended_at",
    )


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster to consume from and publish audit events to. ``client`` holds additional client properties."""

    spark: SparkSession
    servers: str
    client: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    @property
    def _client_settings(self) -> dict[str, str]:
        return {"bootstrap.servers": self.servers, **self.client}

    @property
    def _options(self) -> dict[str, str]:
        return {f"kafka.{name}": value for name, value in self._client_settings.items()}

    def bounds(self, topics: Sequence[str]) -> DataFrame:
        """Fetch each partition's earliest and latest offsets without consuming any messages."""
        kafka = self.spark.sparkContext._jvm.org.apache.kafka
        deserializers = {
            "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
            "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
        }
        consumer = kafka.clients.consumer.KafkaConsumer(
            self._client_settings | deserializers
        )
        try:
            topic_metadata = consumer.listTopics()
            keys = [
                (topic, info.partition())
                for topic in topics
                if topic in topic_metadata
                for info in topic_metadata[topic]
            ]
            partitions = [kafka.common.TopicPartition(*key) for key in keys]
            earliest = consumer.beginningOffsets(partitions)
            latest = consumer.endOffsets(partitions)
            rows = [
                (*key, earliest[partition], latest[partition])
                for key, partition in zip(keys, partitions)
            ]
        finally:
            consumer.close()
        return create_local_df(
            self.spark,
            rows,
            "topic string, partition_id bigint, earliest bigint, latest bigint",
        )

    def read(self, offset_ranges: DataFrame, topics: Sequence[str]) -> DataFrame:
        """Read exactly the given offset ranges. Large ranges are split across multiple tasks."""
        start_offsets = defaultdict(dict)
        end_offsets = defaultdict(dict)
        for row in collect_bounded(
            offset_ranges.filter(is_in("topic", topics)), "partitions"
        ):
            (
                start_offsets[row.topic][row.partition_id],
                end_offsets[row.topic][row.partition_id],
            ) = (row.start_offset, row.end_offset)
        if not start_offsets:
            return create_local_df(self.spark, [], TABLE_COLUMNS["log_messages"])
        reader = self.spark.read.format(self.connector).options(
            assign=json.dumps(
                {topic: list(partitions) for topic, partitions in start_offsets.items()}
            ),
            startingOffsets=json.dumps(start_offsets),
            endingOffsets=json.dumps(end_offsets),
            minPartitions=self.spark.sparkContext.defaultParallelism,
            **self._options,
        )
        return as_log_messages(reader.load())

    def stream(
        self, patterns: Sequence[str] = (), max_messages_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the topics matching any pattern (all topics by default) from their earliest offsets."""
        reader = self.spark.readStream.format(self.connector).options(
            subscribePattern="|".join(f"(?:{pattern})" for pattern in patterns) or ".*",
            startingOffsets="earliest",
            minPartitions=self.spark.sparkContext.defaultParallelism,
            **(
                {"maxOffsetsPerTrigger": max_messages_per_batch}
                if max_messages_per_batch
                else {}
            ),
            **self._options,
        )
        return as_log_messages(reader.load())

    def send(self, messages: DataFrame) -> None:
        """Publish rows of ``topic``, ``key`` and ``value`` with at-least-once delivery."""
        messages.write.format(self.connector).options(**self._options).mode(
            "append"
        ).save()
