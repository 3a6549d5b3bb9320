"""The small-then-large rule on a transaction stream.

The stream form joins large rows to small rows of the same account with a
stream-stream left semi join. Both sides carry a watermark on the
transaction time, and the join condition bounds how far apart the two may
be, so Spark drops join state once the watermark passes it. The join key
includes the time bucket (as in the batch rule), so one busy account is
spread over many state partitions: a small row is offered to its own bucket
and to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.fraud import (LARGE_AMOUNT, SMALL_AMOUNT, WITHIN_MS, alert_all,
                                      format_alerts, is_large, is_small, time_bucket)
from tidepool.streaming.runner import start_stream

DEFAULT_DELAY = "10 minutes"


def small_then_large_stream(transactions: DataFrame, small: float = SMALL_AMOUNT,
                            large: float = LARGE_AMOUNT, within_ms: int = WITHIN_MS,
                            delay: str = DEFAULT_DELAY) -> DataFrame:
    """Flagged large transactions, each emitted once, columns unchanged."""
    width = max(int(within_ms), 1)
    cols = transactions.columns
    tx = (transactions
          .withColumn("_time", F.timestamp_millis(F.col("timestamp_ms")))
          .withColumn("_b", time_bucket("timestamp_ms", width)))
    larges = tx.where(is_large(F.col("amount"), large)).withWatermark("_time", delay).alias("l")
    smalls = (tx.where(is_small(F.col("amount"), small))
              .select(F.col("account_id").alias("s_account"),
                      F.explode(F.array(F.col("_b"), F.col("_b") + 1)).alias("s_b"),
                      F.col("timestamp_ms").alias("s_ms"), F.col("seq").alias("s_seq"),
                      F.col("_time").alias("s_time"))
              .withWatermark("s_time", delay).alias("s"))
    earlier = ((F.col("s.s_ms") < F.col("l.timestamp_ms"))
               | ((F.col("s.s_ms") == F.col("l.timestamp_ms")) & (F.col("s.s_seq") < F.col("l.seq"))))
    cond = ((F.col("l.account_id") == F.col("s.s_account"))
            & (F.col("l._b") == F.col("s.s_b"))
            & (F.col("s.s_time") >= F.col("l._time") - F.expr(f"INTERVAL {int(within_ms)} MILLISECONDS"))
            & (F.col("s.s_time") <= F.col("l._time"))
            & (F.col("l.timestamp_ms") - F.col("s.s_ms") <= F.lit(int(within_ms)))
            & earlier)
    return larges.join(smalls, cond, "left_semi").select(*[F.col("l." + c) for c in cols])


def start_small_then_large(transactions: DataFrame, output: str, checkpoint: str, *,
                           small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT,
                           within_ms: int = WITHIN_MS, delay: str = DEFAULT_DELAY,
                           available_now: bool = False) -> StreamingQuery:
    """Append flagged transactions to Parquet files, each exactly once."""
    flagged = small_then_large_stream(transactions, small, large, within_ms, delay)
    writer = flagged.writeStream.format("parquet").option("path", output)
    return start_stream(writer, checkpoint, available_now=available_now)


def _alert_writer(lines: DataFrame, output: str | None):
    """Text files at ``output``, or the console (standard output) when None."""
    if output is None:
        return lines.writeStream.format("console").option("truncate", "false")
    return lines.writeStream.format("text").option("path", output)


def start_fraud_alerts(transactions: DataFrame, output: str | None, checkpoint: str, *,
                       small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT,
                       within_ms: int = WITHIN_MS, delay: str = DEFAULT_DELAY,
                       available_now: bool = False) -> StreamingQuery:
    """Append one alert line per flagged transaction to text files.

    The file sink commits each micro-batch in its own log, so a restart
    neither loses nor repeats an alert line. With ``output`` None the lines
    are printed to standard output instead.
    """
    flagged = small_then_large_stream(transactions, small, large, within_ms, delay)
    lines = format_alerts(flagged.select(F.col("account_id").alias("id"))).select("alert")
    return start_stream(_alert_writer(lines, output), checkpoint, available_now=available_now)


def start_alert_every_transaction(transactions: DataFrame, output: str | None, checkpoint: str, *,
                                  available_now: bool = False) -> StreamingQuery:
    """Append an alert line for every transaction received (no state)."""
    lines = alert_all(transactions).select("alert")
    return start_stream(_alert_writer(lines, output), checkpoint, available_now=available_now)
