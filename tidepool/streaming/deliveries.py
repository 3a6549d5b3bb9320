"""Recognising repeated deliveries however late they come, with little state.

Offsets of a topic partition are consecutive, so those already seen are a few
ranges. State is kept for blocks of offsets: a block that was seen whole is one
range, and state grows with the gaps between offsets, not with the deliveries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK = 1_000_000
"""Offsets whose ranges one state entry keeps; a busy partition's blocks go to different tasks."""


def is_seen(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the ``ranges``, rows of first offset and end, ascending and apart."""
    if not len(ranges):
        return np.zeros(len(offsets), dtype=bool)
    place = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    return (place >= 0) & (offsets < ranges[place, 1])


def with_offsets(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``ranges`` with distinct unseen offsets added; ranges that touch become one."""
    both = np.concatenate([ranges, np.column_stack([offsets, offsets + 1])])
    both = both[np.argsort(both[:, 0])]
    apart = both[1:, 0] > both[:-1, 1]
    return np.column_stack([both[np.append(True, apart), 0], both[np.append(apart, True), 1]])


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The first copy of each delivery (topic, kafka_partition, kafka_offset) of a stream.

    Copies are recognised across micro-batches and restarts, whatever their
    order. All columns are kept.
    """
    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges = np.frombuffer(state.get[0], dtype=np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), dtype=np.int64)
        for rows in batches:
            offsets = rows["kafka_offset"].to_numpy(dtype=np.int64)
            first = ~rows["kafka_offset"].duplicated().to_numpy() & ~is_seen(ranges, offsets)
            if first.any():
                ranges = with_offsets(ranges, offsets[first])
                yield rows[first].drop(columns="block_")
        state.update((ranges.tobytes(),))

    # The code travels with the tasks, so workers need not have this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    block = F.expr(f"(kafka_offset - pmod(kafka_offset, {BLOCK}L)) div {BLOCK}L")
    return messages.withColumn("block_", block).groupBy("topic", "kafka_partition", "block_").applyInPandasWithState(
        unseen, messages.schema, "ranges binary", "append", GroupStateTimeout.NoTimeout)
