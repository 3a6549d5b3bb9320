"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


DECODE_PARTITIONS = "spark.tidepool.decodePartitions"
"""Session setting: tasks that decode payloads; unset, one per split of the scan."""


def spread_for_decoding(df: DataFrame) -> DataFrame:
    """Spread ``df`` over as many tasks as :data:`DECODE_PARTITIONS` says.

    Decoding is CPU-bound, and a small table in one large row group gives one
    read task. Large tables have splits enough and need no such shuffle, so
    nothing is spread unless the setting asks for it.
    """
    tasks = df.sparkSession.conf.get(DECODE_PARTITIONS, None)
    return df.repartition(int(tasks)) if tasks else df


def partition_by_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Route rows by key so each key's rows are contiguous and in order.

    Range partitioning on the key (then ``order``) puts each key's rows in
    one partition, or in consecutive partitions when a key is too large for
    one, and sorts every partition by key and order. A hot key is therefore
    split over several writers instead of overloading one, while each writer
    still sees its share of the key in order.
    """
    cols = list(keys) + list(order or [])
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def one_writer_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Route all rows of a key to one task, in ``order`` there; keys are spread by hash.

    For destinations that need each key's rows in order from a single writer. One task
    then handles a hot key alone, so rows should be narrow. The number of tasks is that
    of the session's shuffle partitions; adaptive execution does not merge or split them.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys).sortWithinPartitions(*order)
