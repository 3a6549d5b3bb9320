"""Running totals over groups of any size.

Rows are dealt out by ranges of their sort order, so a large group lies in many
partitions. Each partition adds up its own rows; what a group has gathered in
the partitions before is then added from one row for each partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import job_dir


def running_totals(rows: DataFrame, group: list[str], order: list[str | Column], totals: list[str],
                   keep: list[str]) -> DataFrame:
    """``group``, ``keep`` and the running sums of ``totals`` within each group, in ``order``.

    Group columns and totals are longs without nulls. Rows that are equal in
    ``order`` are taken in any order. Sums must fit a long.
    """
    spark = rows.sparkSession
    path = f"{job_dir(spark, 'running_totals')}/parts"
    columns = [*group, *keep, *totals]

    def add_up(batches):
        part, place = TaskContext.get().partitionId(), 0
        last, carried = None, np.zeros(len(totals), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.column_stack([batch.column(name).to_numpy() for name in group])
            values = np.column_stack([batch.column(name).to_numpy() for name in totals])
            first = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
            if last is not None and (keys[0] == last).all():
                values[0] += carried
            sums = np.cumsum(values, axis=0)
            heads = np.flatnonzero(first)
            before = np.where((heads > 0)[:, None], sums[heads - 1], 0)
            sums -= np.repeat(before, np.diff(np.append(heads, len(keys))), axis=0)
            last, carried = keys[-1], sums[-1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in (*group, *keep)), *map(pa.array, np.ascontiguousarray(sums.T)),
                 pa.array(np.full(len(keys), part)), pa.array(np.arange(place, place + len(keys)))],
                [*columns, "part_", "place_"])
            place += len(keys)

    schema = T.StructType([rows.schema[name] for name in columns] + [T.StructField(name, T.LongType()) for name in ("part_", "place_")])
    by = [*map(F.col, group), *order]
    (rows.repartitionByRange(*by).sortWithinPartitions(*by).select(columns)
     .mapInArrow(add_up, schema).write.parquet(path))
    parts = spark.read.schema(schema).parquet(path)

    # One row for each partition: its last group, and what that group has so far.
    ends = parts.groupBy("part_").agg(F.max_by(F.struct(*group, *totals), "place_").alias("end")).orderBy("part_").collect()
    carries, before = [], None
    for row in ends:
        if before:
            carries.append((row["part_"], *before))
        key, sums = tuple(row["end"][:len(group)]), row["end"][len(group):]
        whole = before and before[:len(group)] == key
        before = key + tuple(s + (before[len(group) + i] if whole else 0) for i, s in enumerate(sums))
    carried = spark.createDataFrame(carries, T.StructType(
        [T.StructField(f"{name}_before_", T.LongType()) for name in ("part", *group, *totals)]))
    same = F.col("part_") == F.col("part_before_")
    for name in group:
        same &= F.col(name) == F.col(f"{name}_before_")
    return parts.join(F.broadcast(carried), same, "left").select(
        *group, *keep, *((F.col(name) + F.coalesce(f"{name}_before_", F.lit(0))).alias(name) for name in totals))
