"""Committed consumer offsets: which records a restarted group reads."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def offsets_in_force(consumer_offsets: DataFrame, group: str, topic: str | None = None) -> DataFrame:
    """The offset in force per (topic, kafka_partition) for ``group``, of one topic or of all.

    It is the committed offset of the group's latest commit (greatest
    ``committed_at``, ties to the greatest offset). A backward commit that is
    latest still wins, as an operator's rewind should.
    """
    latest = F.max(F.struct("committed_at", "committed_offset"))
    return (consumer_offsets
            .where((F.col("group_id") == F.lit(group)) & (F.lit(True) if topic is None else F.col("topic") == F.lit(topic)))
            .groupBy("topic", "kafka_partition")
            .agg(latest["committed_offset"].alias("committed_offset")))


def read_from_committed_offsets(messages: DataFrame, consumer_offsets: DataFrame,
                                group: str) -> DataFrame:
    """Records at or after the group's offset in force, per partition.

    Partitions without a commit from the group contribute nothing: such a
    consumer starts at the latest offset. The offsets-in-force table has one
    row per topic partition, so Spark broadcasts it by its estimated size;
    beyond that, adaptive execution splits a partition with most records.
    """
    in_force = offsets_in_force(consumer_offsets, group)
    m = messages.alias("m")
    o = in_force.alias("o")
    cond = ((F.col("m.topic") == F.col("o.topic"))
            & (F.col("m.kafka_partition") == F.col("o.kafka_partition"))
            & (F.col("m.kafka_offset") >= F.col("o.committed_offset")))
    return m.join(o, cond, "left_semi")


# In the Kafka source's offset JSON, -1 stands for the latest offset.
LATEST = -1


def starting_offsets_json(in_force: DataFrame, partitions: DataFrame | None = None) -> str:
    """``startingOffsets`` JSON for the Kafka source from offsets in force.

    ``partitions`` (columns topic, kafka_partition) lists every partition of
    the topic; those without a commit start at the latest offset, as a
    consumer group without a commit does. Both frames have one row per
    topic partition, so collecting them moves only partition metadata to
    the driver.
    """
    spec: dict[str, dict[str, int]] = {}
    if partitions is not None:
        for row in partitions.select("topic", "kafka_partition").distinct().toLocalIterator():
            spec.setdefault(row.topic, {})[str(row.kafka_partition)] = LATEST
    for row in in_force.select("topic", "kafka_partition", "committed_offset").toLocalIterator():
        spec.setdefault(row.topic, {})[str(row.kafka_partition)] = int(row.committed_offset)
    return json.dumps(spec, sort_keys=True)


def starting_positions(consumer_offsets: DataFrame, ends: DataFrame, group: str, topic: str) -> DataFrame:
    """Where ``group`` goes on reading ``topic``: kafka_partition and start, for every partition.

    ``ends`` has topic, kafka_partition and end_offset, one past the last record. A
    partition that the group never committed starts at its end.
    """
    committed = offsets_in_force(consumer_offsets, group, topic).select("kafka_partition", "committed_offset")
    ends = ends.where(F.col("topic") == F.lit(topic)).select("kafka_partition", "end_offset")
    return ends.join(committed, "kafka_partition", "full").select(
        "kafka_partition", F.coalesce("committed_offset", "end_offset").alias("start"))


def end_offsets(messages: DataFrame) -> DataFrame:
    """The offset after the last record of each topic partition in ``messages``."""
    return messages.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))


def fixed_positions(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """``positions`` as they were when first asked for at ``path``, whatever was committed since.

    Kept beside a stream's progress, they let a restarted stream go on as it began.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        # Without a complete file, nothing was fixed before a stop.
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    positions.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def from_positions(messages: DataFrame, positions: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` at or after the start of their partition.

    ``positions`` has one row for each partition. A partition that came into being later is
    read from its first record.
    """
    starts = F.broadcast(positions.select(F.col("kafka_partition").alias("partition_"), F.col("start").alias("start_")))
    return (messages.where(F.col("topic") == F.lit(topic))
            .join(starts, F.col("kafka_partition") == F.col("partition_"), "left")
            .where(F.col("start_").isNull() | (F.col("kafka_offset") >= F.col("start_"))).drop("partition_", "start_"))


def positions_json(positions: DataFrame, topic: str) -> str:
    """``startingOffsets`` JSON for the Kafka source, which subscribes to ``topic`` alone."""
    return json.dumps({topic: {str(row.kafka_partition): row.start for row in positions.orderBy("kafka_partition").toLocalIterator()}})
