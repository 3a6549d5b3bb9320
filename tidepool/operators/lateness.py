"""How far each record's producer time falls behind the records before it.

A record's lateness is how much older its producer time is than the newest
producer time among the records before it in its partition (lower offsets),
or 0. It tells how long a watermark delay must be for a stream job to keep
a record.

A running maximum over a whole partition would put a partition (which may
hold a large share of a topic) into one task. Instead offsets are cut into
blocks: the newest time of every earlier block comes from a small per-block
table, and only the running maximum inside a block needs a window, so no
task handles more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BLOCK = 1_000_000


def lateness(deliveries: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Deliveries (topic, kafka_partition, kafka_offset, kafka_ts) with ``lateness_us``.

    Repeated deliveries should be removed first; rows sharing an offset are
    not before one another.
    """
    part = ["topic", "kafka_partition"]
    d = (deliveries.select(*part, "kafka_offset", F.unix_micros("kafka_ts").alias("_us"))
         .withColumn("_block", F.expr(f"kafka_offset div {int(block)}L")))
    newest_in_block = d.groupBy(*part, "_block").agg(F.max("_us").alias("_block_max"))
    before_block = (newest_in_block
                    .withColumn("_prev_max", F.max("_block_max").over(
                        Window.partitionBy(*part).orderBy("_block")
                        .rowsBetween(Window.unboundedPreceding, -1)))
                    .select(*part, "_block", "_prev_max"))
    # Offsets strictly below this one within the block.
    in_block = Window.partitionBy(*part, "_block").orderBy("kafka_offset").rangeBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_in_block_max", F.max("_us").over(in_block))
    d = d.join(before_block, [*part, "_block"], "left")
    newest_before = F.greatest(F.col("_in_block_max"), F.col("_prev_max"))
    late = F.greatest(F.coalesce(newest_before - F.col("_us"), F.lit(0)), F.lit(0))
    return d.select(*part, "kafka_offset", F.timestamp_micros("_us").alias("kafka_ts"),
                    late.alias("lateness_us"))
