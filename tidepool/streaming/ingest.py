"""Streaming ingest: messages to the destination table, micro-batch by micro-batch.

Each micro-batch is written under its own ``batch_id=N`` folder, replacing
whatever a failed earlier attempt of the same micro-batch left there, so a
replay after a crash never stores a row twice. Readers see the table as the
union of the committed micro-batches (plain and once-per-delivery loads), or
resolve it by key (replacing and summing loads).

* plain load: every accepted message, repeats included; no state;
* once per delivery: the offsets seen of each topic partition are kept as
  ranges, so a copy is recognised however late it arrives and the state stays
  small (see :mod:`tidepool.streaming.deliveries`);
* replacing: each micro-batch writes, per key, its newest accepted row with
  the producer-time order (kafka_ts, kafka_partition, kafka_offset); the
  table is the greatest of those per key, so a late message never replaces
  a newer one and no state is needed;
* summing: repeated deliveries are removed with state, then each
  micro-batch writes its per-key sums; the table is their total.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidepool import schemas
from tidepool.operators import dedup
from tidepool.operators.validate import DEFAULT_EXCLUDED
from tidepool.operators.partitioning import spread_for_decoding
from tidepool.plans.ingest import narrow_classified, store, stored_rows
from tidepool.sources.offsets import fixed_positions, from_positions
from tidepool.streaming.deliveries import first_deliveries
from tidepool.streaming.runner import DEFAULT_INTERVAL, start_stream
from tidepool.streaming.snapshots import record_batch, recorded

ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]


def newest_in_batch(rows: DataFrame) -> DataFrame:
    """Per key, the newest accepted row of a micro-batch with its order."""
    best = F.max(F.struct(*ORDER, "view_cnt", "gift_cnt")).alias("_best")
    return (rows.groupBy(*schemas.TABLE_KEY).agg(best)
            .select(*schemas.TABLE_KEY, "_best.view_cnt", "_best.gift_cnt", *[f"_best.{c}" for c in ORDER]))


def batch_writer(table: str, quarantine: str, shape: Callable[[DataFrame], DataFrame],
                 excluded_ids: Iterable[int], log: str | None = None,
                 classified: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing one micro-batch replay-safely.

    ``classified`` says that the micro-batch holds verdicts already. A micro-batch that
    ``log`` lists was stored whole before a stop, and is left as it is.
    """
    excluded = tuple(excluded_ids)

    def write(batch: DataFrame, batch_id: int) -> None:
        if log and recorded(batch.sparkSession, f"{log}/entry={batch_id}"):
            return
        rows = batch if classified else narrow_classified(spread_for_decoding(batch), excluded)
        store(rows, f"{table}/batch_id={batch_id}", f"{quarantine}/batch_id={batch_id}", shape)
        if log:
            record_batch(batch.sparkSession, log, batch_id)
    return write


def unique_deliveries(messages: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Each delivery (topic, partition, offset) once across micro-batches.

    Without ``max_delay`` a copy is recognised however late it comes. With
    ``max_delay`` (for example ``"3 days"``) a key is forgotten once the
    producer-time watermark has passed it by that much; copies arriving later
    than that are stored again, and records older than the watermark are dropped.
    """
    if max_delay is None:
        return first_deliveries(messages)
    return (messages.withWatermark("kafka_ts", max_delay)
            .dropDuplicatesWithinWatermark(schemas.DELIVERY_KEY))


def start_ingest(messages: DataFrame, table: str, quarantine: str, checkpoint: str, *,
                 mode: str = "append", excluded_ids: Iterable[int] = DEFAULT_EXCLUDED,
                 interval: str = DEFAULT_INTERVAL, available_now: bool = False,
                 max_delay: str | None = None, log: str | None = None) -> StreamingQuery:
    """Start loading a message stream into ``table``.

    ``mode`` is ``append`` (every accepted message), ``once`` (each
    delivery once), ``latest`` (replacing) or ``summed`` (summing, each
    delivery once). Rejected messages go to ``quarantine``, each delivery
    once in the ``once`` and ``summed`` modes. ``max_delay`` bounds the
    de-duplication state of those two modes (see :func:`unique_deliveries`).
    ``log`` is a folder that lists the micro-batches stored whole, for
    :func:`tidepool.streaming.snapshots.take_snapshot`.
    """
    shapes = {"append": stored_rows, "once": stored_rows, "latest": newest_in_batch,
              "summed": dedup.sum_per_key}
    if mode not in shapes:
        raise ValueError(f"unknown ingest mode {mode!r}")
    excluded, once = tuple(excluded_ids), mode in ("once", "summed")
    if once:
        # Decoded rows are narrow, so little passes through the state operator.
        messages = unique_deliveries(narrow_classified(messages, excluded), max_delay)
    writer = messages.writeStream.foreachBatch(batch_writer(table, quarantine, shapes[mode], excluded, log, once))
    return start_stream(writer, checkpoint, interval=interval, available_now=available_now)


def start_take_over(messages: DataFrame, positions: DataFrame, topic: str, table: str, quarantine: str,
                    checkpoint: str, **options) -> StreamingQuery:
    """Load ``topic`` from where its former loader stopped, each delivery once.

    ``positions`` (see :func:`tidepool.sources.offsets.starting_positions`) count only at the first
    start: they are kept in the checkpoint folder, and a restart goes on from the job's
    own progress. ``messages`` may hold other topics; they play no part. ``options`` are
    those of :func:`start_ingest`.
    """
    fixed = fixed_positions(messages.sparkSession, f"{checkpoint}/starting_positions", positions)
    return start_ingest(from_positions(messages, fixed, topic), table, quarantine, checkpoint, mode="once", **options)


def _read_batches(spark: SparkSession, table: str, columns: dict[str, T.DataType]) -> DataFrame:
    import os
    local = table.removeprefix("file:")
    if ("://" not in table or table.startswith("file:")) and not os.path.isdir(local):
        schema = T.StructType([T.StructField(n, t) for n, t in columns.items()])
        return spark.createDataFrame([], schema)
    # The schema is given, for a load that has accepted nothing has no files.
    df = spark.read.schema(T.StructType([T.StructField(n, t) for n, t in columns.items()])).option("basePath", table).parquet(table)
    return df.select([F.col(n).cast(t).alias(n) for n, t in columns.items()])


_STORED_TYPES = {f.name: f.dataType for f in schemas.STORED.fields}


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """The table of an ``append`` or ``once`` load: all committed rows."""
    return _read_batches(spark, table, _STORED_TYPES)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The table of a ``latest`` load: per key, the newest row across batches."""
    cols = _STORED_TYPES | {"kafka_ts": T.TimestampType(), "kafka_partition": T.IntegerType(),
                            "kafka_offset": T.LongType()}
    return dedup.latest_per_key(_read_batches(spark, table, cols), schemas.TABLE_KEY, ORDER,
                                ["view_cnt", "gift_cnt"])


def read_summed(spark: SparkSession, table: str) -> DataFrame:
    """The table of a ``summed`` load: per key, the total over batches."""
    return dedup.sum_per_key(_read_batches(spark, table, _STORED_TYPES))


READERS = {"append": read_appended, "once": read_appended, "latest": read_latest,
           "summed": read_summed}


def snapshot(spark: SparkSession, table: str, mode: str, output: str) -> DataFrame:
    """Write the resolved rows of a stream-kept table as a plain table.

    The micro-batch folders stay as they are (the stream keeps appending);
    ``output`` receives one row per stored record (``append``, ``once``) or
    per key (``latest``, ``summed``), partitioned by day and sorted, for
    readers that want the table without resolving it.
    """
    from tidepool.sinks.table import read_stored, write_table
    write_table(READERS[mode](spark, table), output)
    return read_stored(spark, output)
