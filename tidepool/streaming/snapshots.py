"""Plain tables from a replacing table that a stream keeps.

The stream stores each micro-batch in a folder of its own and, once that is
complete, enters its number in a log. A snapshot takes the newest snapshot before
it, merges the micro-batches entered since, and writes a new folder. Readers are
given a folder only when it is complete, and nothing in it changes afterwards.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool import schemas
from tidepool.sinks.table import write_table

ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
ORDERED = T.StructType(schemas.STORED.fields + [schemas.MESSAGES[name] for name in ORDER])


def record_batch(spark: SparkSession, log: str, batch_id: int) -> None:
    """Enter a micro-batch as stored whole; entering it again changes nothing."""
    spark.createDataFrame([(batch_id,)], "number long").coalesce(1).write.mode("overwrite").parquet(f"{log}/entry={batch_id}")


def recorded(spark: SparkSession, log: str) -> list[int]:
    """Numbers in a log, ascending; none if nothing was entered yet."""
    try:
        entries = spark.read.schema("number long").parquet(log)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(row.number for row in entries.select("number").distinct().collect())


def take_snapshot(spark: SparkSession, table: str, log: str, output: str) -> str:
    """Resolve what the stream has stored so far into a plain table; returns its folder.

    ``table`` and ``log`` are those of a running or stopped
    :func:`tidepool.streaming.ingest.start_ingest` with mode ``latest``. ``output`` keeps
    the snapshots of this table and no others. The plain table has one row for each day and
    content, is partitioned by day and sorted. Without new micro-batches the last snapshot
    is returned as it is.
    """
    batches = recorded(spark, log)
    done = recorded(spark, f"{output}/log")
    through, before = (batches[-1] if batches else -1), (done[-1] if done else None)
    target = f"{output}/through={through}"
    if before == through:
        return f"{target}/table"
    new = [f"{table}/batch_id={number}" for number in batches if before is None or number > before]
    rows = spark.read.schema(ORDERED).parquet(*new) if new else spark.createDataFrame([], ORDERED)
    if before is not None:
        rows = rows.unionByName(spark.read.schema(ORDERED).parquet(f"{output}/through={before}/newest"))
    # The producer-time order stays beside the plain table, for the next snapshot to merge with.
    best = F.max(F.struct(*ORDER, "view_cnt", "gift_cnt")).alias("best")
    newest = rows.groupBy(*schemas.TABLE_KEY).agg(best).select(*schemas.TABLE_KEY, "best.view_cnt", "best.gift_cnt", *(f"best.{name}" for name in ORDER))
    newest.write.mode("overwrite").parquet(f"{target}/newest")
    write_table(spark.read.schema(ORDERED).parquet(f"{target}/newest").select(*schemas.STORED_COLUMNS), f"{target}/table")
    record_batch(spark, f"{output}/log", through)
    return f"{target}/table"
