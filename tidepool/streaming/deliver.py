"""Streaming delivery to an analytical database, per micro-batch.

Each micro-batch is classified once; its accepted records are sent (HTTP
TSV inserts or JDBC batches) and its rejected messages written to the
quarantine under ``batch_id=N``. Progress is saved with every micro-batch,
so a restarted query continues after the last committed one. A
micro-batch that failed half-way is sent again on restart (at least once).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.validate import DEFAULT_EXCLUDED
from tidepool.plans.deliver import deliver_http, deliver_jdbc
from tidepool.sinks.http import DEFAULT_BATCH
from tidepool.streaming.runner import DEFAULT_INTERVAL, start_stream

JDBC_INTERVAL = "2 seconds"


def start_http_ingest(messages: DataFrame, url: str, table: str, quarantine: str,
                      checkpoint: str, *, user: str | None = None, password: str | None = None,
                      batch_size: int = DEFAULT_BATCH, interval: str = DEFAULT_INTERVAL,
                      excluded_ids: Iterable[int] = DEFAULT_EXCLUDED,
                      available_now: bool = False) -> StreamingQuery:
    """Send the stream's accepted records as HTTP TSV inserts."""
    excluded = tuple(excluded_ids)

    def write(batch: DataFrame, batch_id: int) -> None:
        deliver_http(batch, url, table, f"{quarantine}/batch_id={batch_id}", user, password,
                     batch_size, excluded)

    return start_stream(messages.writeStream.foreachBatch(write), checkpoint, interval=interval,
                        available_now=available_now)


def start_jdbc_ingest(messages: DataFrame, url: str, table: str, quarantine: str,
                      checkpoint: str, *, driver: str | None = None,
                      properties: dict[str, str] | None = None, interval: str = JDBC_INTERVAL,
                      excluded_ids: Iterable[int] = DEFAULT_EXCLUDED,
                      available_now: bool = False) -> StreamingQuery:
    """Insert the stream's accepted records through JDBC every ``interval``."""
    excluded = tuple(excluded_ids)

    def write(batch: DataFrame, batch_id: int) -> None:
        deliver_jdbc(batch, url, table, f"{quarantine}/batch_id={batch_id}", driver, properties,
                     excluded)

    return start_stream(messages.writeStream.foreachBatch(write), checkpoint, interval=interval,
                        available_now=available_now)
