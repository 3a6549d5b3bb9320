"""Kafka topic reader producing the message schema.

The columns of Spark's Kafka source are renamed to the message schema
(``topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value``), so
every operator works the same on a topic, a stream of files or a table dump.
A restarted query resumes from its own checkpoint; to take over from a
consumer group, pass the group's offsets in force as ``starting_offsets``
(see :func:`tidepool.sources.offsets.starting_offsets_json`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(bootstrap_servers: str, topic: str,
                  starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None,
                  extra: dict[str, str] | None = None,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    ``max_offsets_per_trigger`` bounds a micro-batch (backpressure);
    ``min_partitions`` splits the offset ranges of a micro-batch into at
    least that many tasks, so decoding uses more cores than the topic has
    partitions, without a shuffle.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        # A deleted or compacted range must not stop the stream silently.
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    options.update(extra or {})
    return options


def from_kafka_frame(raw: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the message schema."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                  starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None,
                  extra: dict[str, str] | None = None,
                  min_partitions: int | None = None) -> DataFrame:
    """Stream the records of one Kafka topic in the message schema.

    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    options = kafka_options(bootstrap_servers, topic, starting_offsets,
                            max_offsets_per_trigger, extra, min_partitions)
    return from_kafka_frame(spark.readStream.format("kafka").options(**options).load())
