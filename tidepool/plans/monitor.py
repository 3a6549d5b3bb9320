"""Monitoring jobs for the ingest: consumer lag and rejected-message report."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import validate
from tidepool.operators.lateness import lateness
from tidepool.operators.payload_fields import count_fields
from tidepool.plans.ingest import EXCLUDED, _messages
from tidepool.sources.tables import read_table

# SQL of the result (DuckDB dialect): lag of every group on every partition it
# committed, against the end of the partition in the message table.
CONSUMER_LAG_SQL = """
WITH in_force AS (
  SELECT group_id, topic, kafka_partition, committed_offset
  FROM consumer_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                             ORDER BY committed_at DESC, committed_offset DESC) = 1),
ends AS (
  SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset
  FROM event_messages GROUP BY topic, kafka_partition)
SELECT c.group_id, c.topic, c.kafka_partition, c.committed_offset, e.end_offset,
       e.end_offset - c.committed_offset AS lag
FROM in_force c
LEFT JOIN ends e ON c.topic = e.topic AND c.kafka_partition = e.kafka_partition
"""


def consumer_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per group and partition: offset in force, partition end offset and lag.

    The end offset is one past the greatest offset of the partition in the
    message table; lag is the number of offsets the group has yet to read
    (negative when a commit lies beyond the end). Only partitions the group
    has committed are listed. Both sides of the join have one row per partition.
    """
    commits = read_table(spark, source_dir, "consumer_offsets")
    latest = F.max(F.struct("committed_at", "committed_offset"))
    in_force = (commits.groupBy("group_id", "topic", "kafka_partition")
                .agg(latest["committed_offset"].alias("committed_offset")))
    ends = (read_table(spark, source_dir, "event_messages")
            .groupBy("topic", "kafka_partition")
            .agg((F.max("kafka_offset") + 1).alias("end_offset")))
    joined = in_force.join(ends, ["topic", "kafka_partition"], "left")
    return joined.select("group_id", "topic", "kafka_partition", "committed_offset", "end_offset",
                         (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def quarantine_report(spark: SparkSession, source_dir: str,
                      excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Rejected deliveries per partition and kind of problem.

    The kind is the reason up to its first colon (for example ``bad
    event_date`` or ``not valid JSON``). Each delivery counts once; the
    first and last offsets and producer times locate the bad range.
    """
    verdicts = validate.classify(_messages(spark, source_dir), excluded_ids)
    rejected = validate.select_where(
        verdicts, F.col("verdict") == "rejected",
        ["topic", "kafka_partition", "kafka_offset", "kafka_ts",
         F.substring_index(F.col("reason"), ":", 1).alias("problem")]).distinct()
    return (rejected.groupBy("topic", "kafka_partition", "problem")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("kafka_offset").alias("first_offset"),
                 F.max("kafka_offset").alias("last_offset"),
                 F.min("kafka_ts").alias("first_ts"),
                 F.max("kafka_ts").alias("last_ts")))


def late_arrival_profile(spark: SparkSession, source_dir: str,
                         block: int = 1_000_000) -> DataFrame:
    """Per partition: deliveries and how late their producer times run.

    Columns: deliveries, max_lateness_ms, p99_lateness_ms (approximate), and
    the number of deliveries later than 10 minutes, 1 hour and 1 day. A
    stream job with watermark delay D drops roughly the deliveries later
    than D.
    """
    deliveries = (read_table(spark, source_dir, "event_messages")
                  .select("topic", "kafka_partition", "kafka_offset", "kafka_ts").distinct())
    late = lateness(deliveries, block)
    ms = F.col("lateness_us") / 1000
    minute = 60 * 1_000_000
    return (late.groupBy("topic", "kafka_partition")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 (F.max("lateness_us") / 1000).cast("bigint").alias("max_lateness_ms"),
                 F.percentile_approx(ms, 0.99).cast("bigint").alias("p99_lateness_ms"),
                 F.count(F.when(F.col("lateness_us") > 10 * minute, 1)).alias("later_than_10_min"),
                 F.count(F.when(F.col("lateness_us") > 60 * minute, 1)).alias("later_than_1_hour"),
                 F.count(F.when(F.col("lateness_us") > 24 * 60 * minute, 1)).alias("later_than_1_day")))


def payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and types that producers send, to decide which the destination table should take up."""
    return count_fields(_messages(spark, source_dir))
