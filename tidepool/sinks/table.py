"""Partitioned Parquet tables and text outputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool import schemas


def write_table(df: DataFrame, path: str, partition_by: str = "event_date",
                sort_by: Sequence[str] = ("event_date", "content_id"),
                mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partition_by``, files sorted by ``sort_by``.

    ``REBALANCE`` on the partition column groups each day's rows into few
    tasks (few files per day), and adaptive execution splits a day that is
    too large for one task, so a hot day or hot content never lands in a
    single writer. Each file is then sorted by the table's sort key.
    """
    spread = (df.hint("rebalance", partition_by)
              if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true") == "true"
              # Without adaptive execution a rebalance cannot split a hot day;
              # range partitioning on the sort key spreads it instead.
              else df.repartitionByRange(partition_by, *sort_by))
    (spread.sortWithinPartitions(*sort_by)
       .write.mode(mode)
       .partitionBy(partition_by)
       .parquet(path))


def replace_days(rows: DataFrame, path: str, first_day: dt.date, last_day: dt.date,
                 sort_by: Sequence[str] = ("event_date", "content_id")) -> None:
    """Put ``rows`` in place of the days from ``first_day`` to ``last_day`` of the table at ``path``.

    ``rows`` must not be read from that table, and lie within the period. Files of other days
    are not touched. Days with rows are replaced by one dynamic overwrite; that leaves
    a day without rows as it was, so each such day that the table still has is
    overwritten with nothing. Every step gives the same result when repeated, so a run
    that was stopped is mended by running it again.
    """
    spark = rows.sparkSession
    stored = spark.read.schema(schemas.STORED).parquet(path).where(F.col("event_date").between(first_day, last_day))
    before = {row.event_date for row in stored.select("event_date").distinct().collect()}
    (rows.hint("rebalance", "event_date").sortWithinPartitions(*sort_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))
    kept = {row.event_date for row in rows.select("event_date").distinct().collect()}
    nothing = spark.createDataFrame([], T.StructType([field for field in rows.schema.fields if field.name != "event_date"]))
    for day in sorted(before - kept):
        nothing.write.mode("overwrite").parquet(f"{path}/event_date={day}")


def read_stored(spark: SparkSession, path: str,
                schema: T.StructType = schemas.STORED) -> DataFrame:
    """Read back a table written by :func:`write_table`, columns in order."""
    return spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row (UTF-8, newline-terminated, no header)."""
    lines.select(column).write.mode(mode).option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)
