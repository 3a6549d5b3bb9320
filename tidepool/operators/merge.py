"""Merging newly ingested rows into the destination table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.operators.dedup import latest_per_key, sum_per_key

KEY = schemas.TABLE_KEY
VALUES = ["view_cnt", "gift_cnt"]


def upsert_latest(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Keep, per (event_date, content_id), the newest counters.

    A key with new rows takes the newest new row (greatest kafka_ts, then
    kafka_partition, then kafka_offset); otherwise it keeps the stored row
    with the greatest ``seq``. New rows always beat stored rows. Both sides
    are reduced in one aggregate over their union.
    """
    new = new_rows.select(*KEY, *VALUES,
                          F.struct(F.lit(1).alias("src"),
                                   F.unix_micros(F.col("kafka_ts")).alias("us"),
                                   F.col("kafka_partition").cast("long").alias("p"),
                                   F.col("kafka_offset").alias("o")).alias("_ord"))
    old = stored.select(*KEY, *VALUES,
                        F.struct(F.lit(0).alias("src"),
                                 F.lit(None).cast("long").alias("us"),
                                 F.lit(None).cast("long").alias("p"),
                                 F.col("seq").alias("o")).alias("_ord"))
    return latest_per_key(new.unionByName(old), KEY, ["_ord"], VALUES)


def merge_sums(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Add new counters to stored counters per (event_date, content_id).

    Every stored row counts (repeated keys included); pass new rows with
    repeated deliveries already removed.
    """
    union = stored.select(*KEY, *VALUES).unionByName(new_rows.select(*KEY, *VALUES))
    return sum_per_key(union, KEY, VALUES)
