"""tidepool: event ingestion and transaction alerting on Spark.

The package decodes and validates JSON activity messages, loads them into
date-partitioned tables (or an analytical database over HTTP or JDBC),
resolves duplicate rows (newest row, summed counters, unique delivery) and
flags accounts where a small transaction is soon followed by a large one.
Every job is a DataFrame plan, in batch over tables and in Structured
Streaming over message streams.
"""

from tidepool.session import build_session, job_dir

__all__ = ["build_session", "job_dir"]
