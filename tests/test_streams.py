"""Streaming jobs: several micro-batches, restarts, and equality with batch jobs."""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tidepool.sources.tables import read_table
from tidepool.streaming import deliveries


def split_table(src: str, folder: str, parts: int, sort_by: str | None = None,
                reverse: bool = False) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files named in arrival order."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(sort_by, "ascending")])
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks.reverse()
    os.makedirs(folder, exist_ok=True)
    staged = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        staged.append(path)
        pq.write_table(chunk, path)
    return staged


def stage(files: list[str], folder: str) -> None:
    """Make files visible to a stream in order (a link keeps the data in one copy)."""
    os.makedirs(folder, exist_ok=True)
    for f in files:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def rows(df):
    return Counter((r.event_date, r.content_id, r.view_cnt, r.gift_cnt) for r in df.collect())


def keyed(df):
    return {(r.event_date, r.content_id): (r.view_cnt, r.gift_cnt) for r in df.collect()}


FIXTURE = [  # (account, amount, ms after t0) in seq order
    (1, 0.5, 0), (1, 600.0, 500), (2, 1.0, 0), (2, 500.0, 60000), (3, 0.5, 0), (3, 600.0, 60001),
    (7, 0.5, 0), (7, 50.0, 10), (7, 600.0, 20), (8, 0.5, 0), (8, 600.0, 10), (8, 700.0, 20),
    (11, 0.5, 0), (11, 600.0, 0), (12, 600.0, 0), (12, 0.5, 0), (16, 0.5, 0), (16, float("nan"), 10),
]


def test_seen_offsets_are_ranges():
    ranges = np.zeros((0, 2), dtype=np.int64)
    seen = set()
    for found in ([5, 3, 4], [9], [0, 8, 7], [6], [1, 20], [2, -4]):
        assert not deliveries.is_seen(ranges, np.array(found)).any()
        ranges = deliveries.with_offsets(ranges, np.array(found))
        seen |= set(found)
        assert deliveries.is_seen(ranges, np.arange(-6, 25)).tolist() == [one in seen for one in range(-6, 25)]
    assert ranges.tolist() == [[-4, -3], [0, 10], [20, 21]]
