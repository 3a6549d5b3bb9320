"""Fraud jobs: alert lines from transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import ALERT_PREFIX
from tidepool.operators import fraud
from tidepool.operators.fraud_cases import mark_starts, name_cases, sum_cases
from tidepool.operators.fraud_sweep import count_alerts
from tidepool.session import job_dir
from tidepool.sinks.table import read_lines, write_lines
from tidepool.sources.tables import read_table


# SQL of the result (DuckDB dialect) for the default thresholds: small <= 1.00,
# large >= 500.00, within 60,000 ms; S before L in (timestamp_ms, seq) order.
SMALL_THEN_LARGE_SQL = """
SELECT l.seq, l.account_id, l.amount, l.timestamp_ms
FROM account_transactions l
WHERE l.amount >= 500.0 AND NOT isnan(l.amount)
  AND EXISTS (
    SELECT 1 FROM account_transactions s
    WHERE s.account_id = l.account_id
      AND s.amount <= 1.0 AND NOT isnan(s.amount)
      AND (s.timestamp_ms < l.timestamp_ms
           OR (s.timestamp_ms = l.timestamp_ms AND s.seq < l.seq))
      AND l.timestamp_ms - s.timestamp_ms <= 60000)
"""

FRAUD_ALERTS_SQL = f"""
SELECT account_id AS id, '{ALERT_PREFIX}' || CAST(account_id AS VARCHAR) AS alert
FROM ({SMALL_THEN_LARGE_SQL}) flagged
"""

ALERT_EVERY_TRANSACTION_SQL = f"""
SELECT account_id AS id, '{ALERT_PREFIX}' || CAST(account_id AS VARCHAR) AS alert
FROM account_transactions
"""


def _transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "account_transactions")


def write_alert_lines(alerts: DataFrame, path: str) -> None:
    """Write one alert line per alert row."""
    write_lines(alerts.select(F.col("alert").alias("line")), path)


def read_alert_lines(spark, path: str) -> DataFrame:
    """Alert rows (id, alert) parsed back from alert lines."""
    lines = read_lines(spark, path, "alert")
    account = F.regexp_extract(F.col("alert"), "^" + ALERT_PREFIX + r"(-?[0-9]+)$", 1)
    return lines.select(account.cast("bigint").alias("id"), "alert")


def alert_every_transaction(spark: SparkSession, source_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """The simplest fraud job: an alert line for every transaction received."""
    out = output_dir or job_dir(spark, "alert_every_transaction")
    write_alert_lines(fraud.alert_all(_transactions(spark, source_dir)), f"{out}/alerts")
    return read_alert_lines(spark, f"{out}/alerts")


def small_then_large(spark: SparkSession, source_dir: str, small: float = fraud.SMALL_AMOUNT,
                     large: float = fraud.LARGE_AMOUNT,
                     within_ms: int = fraud.WITHIN_MS) -> DataFrame:
    """Large transactions that follow a small one on the account within a minute."""
    return fraud.small_then_large(_transactions(spark, source_dir), small, large, within_ms)


def fraud_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                 small: float = fraud.SMALL_AMOUNT, large: float = fraud.LARGE_AMOUNT,
                 within_ms: int = fraud.WITHIN_MS) -> DataFrame:
    """Alert lines for the small-then-large rule, one per flagged transaction."""
    out = output_dir or job_dir(spark, "fraud_alerts")
    flagged = fraud.small_then_large(_transactions(spark, source_dir), small, large, within_ms)
    alerts = fraud.format_alerts(flagged.select(F.col("account_id").alias("id")))
    write_alert_lines(alerts, f"{out}/alerts")
    return read_alert_lines(spark, f"{out}/alerts")


def backtest_fraud_thresholds(spark: SparkSession, source_dir: str, small: Sequence[float] = (0.5, 1.0, 5.0),
                              large: Sequence[float] = (100.0, 500.0, 1000.0),
                              within_ms: Sequence[int] = (10_000, 60_000, 600_000)) -> DataFrame:
    """Alerts and accounts that each setting of the fraud rule would have raised."""
    return count_alerts(read_table(spark, source_dir, "account_transactions"), small, large, within_ms)


def fraud_cases(spark: SparkSession, source_dir: str, output_dir: str | None = None, small: float = fraud.SMALL_AMOUNT,
                large: float = fraud.LARGE_AMOUNT, within_ms: int = fraud.WITHIN_MS) -> DataFrame:
    """One row per attack on an account; its transactions are written to ``evidence`` in the output folder."""
    out = output_dir or job_dir(spark, "fraud_cases")
    mark_starts(_transactions(spark, source_dir), small, large, within_ms).write.mode("overwrite").parquet(f"{out}/marked")
    name_cases(spark.read.parquet(f"{out}/marked")).write.mode("overwrite").parquet(f"{out}/evidence")
    return sum_cases(spark.read.parquet(f"{out}/evidence")).select(
        "account_id", "first_seq", "first_ms", "last_ms", "small_charges", "alerts", "amount")
