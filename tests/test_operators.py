"""Small operators on rows the tests build: filters, typing, duplicates, routing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidepool.plans import monitor
from tidepool.operators import (drop_replays, exclude_content, latest_per_key, partition_by_key,
                                sum_per_key, to_table_rows)
from tidepool.operators.validate import decode_events
from tidepool.schemas import MESSAGES

D = dt.date(2024, 6, 1)


def test_exclude_content(spark):
    df = spark.createDataFrame([(1234,), (0,), (1233,), (1235,), (None,)], "content_id bigint")
    assert sorted((r.content_id for r in exclude_content(df).collect()), key=str) == \
        sorted([0, 1233, 1235, None], key=str)


def test_to_table_rows(spark):
    events = spark.createDataFrame(
        [("2024-06-01", 1234, 1, 0), ("2024-6-1", 7, 1, 0), ("2024-02-30", 7, 1, 0),
         ("2024-06-01T00:00", 7, 1, 0), ("2024", 7, 1, 0), (None, 7, 1, 0),
         ("2024-06-01\t9", 7, 1, 0), ("2024-06-01", 7, -1, 0), ("not-a-date", 1234, 1, 0)],
        "event_date string, content_id bigint, view_cnt bigint, gift_cnt bigint")
    stored, bad = to_table_rows(exclude_content(events))
    assert [tuple(r) for r in stored.collect()] == [(D, 7, 1, 0)]
    assert bad.count() == 6 and bad.where(F.col("reason").isNull()).count() == 0


def test_duplicate_designs(spark):
    # seq 2 is delivered twice (a redelivered insert).
    rows = [(1, D, 7, 100, 5), (2, D, 7, 40, 1), (2, D, 7, 40, 1), (3, D, 8, 0, 0)]
    df = spark.createDataFrame(rows, "seq long, event_date date, content_id long, view_cnt long, gift_cnt long")
    key = ["event_date", "content_id"]
    latest = latest_per_key(df, key, ["seq"], ["view_cnt", "gift_cnt"])
    assert sorted((r.content_id, r.view_cnt, r.gift_cnt) for r in latest.collect()) == [(7, 40, 1), (8, 0, 0)]
    summed = sum_per_key(df)
    assert sorted((r.content_id, r.view_cnt, r.gift_cnt) for r in summed.collect()) == [(7, 180, 7), (8, 0, 0)]
    unique = drop_replays(df, ["seq"])
    assert sorted((r.content_id, r.view_cnt, r.gift_cnt) for r in unique.collect()) == \
        [(7, 40, 1), (7, 100, 5), (8, 0, 0)]
    once_summed = sum_per_key(unique)
    assert sorted((r.content_id, r.view_cnt, r.gift_cnt) for r in once_summed.collect()) == \
        [(7, 140, 6), (8, 0, 0)]


def test_sum_overflow_is_an_error(spark):
    big = 2 ** 62
    df = spark.createDataFrame([(D, 7, big, 0), (D, 7, big, 0)],
                               "event_date date, content_id long, view_cnt long, gift_cnt long")
    try:
        sum_per_key(df).collect()
    except Exception as err:
        assert "64-bit" in str(err)
    else:
        raise AssertionError("overflow was not raised")


def test_partition_by_key_keeps_key_order(spark):
    df = spark.createDataFrame([(k, s) for k in (1, 2, 777) for s in range(50)] +
                               [(777, s) for s in range(50, 400)], "key long, seq long")
    routed = partition_by_key(df.repartition(5), ["key"], ["seq"])
    parts = routed.withColumn("p", F.spark_partition_id()).collect()
    seen = [(r.key, r.seq) for r in parts]
    assert seen == sorted(seen)  # partitions in order, each sorted by (key, seq)


def test_decode_events_keeps_bad_dates_and_negatives(spark):
    ts = dt.datetime(2025, 3, 1)
    rows = [("t", 0, 1, ts, None, b'{"event_date":"junk","content_id":1234,"view_cnt":-3}'),
            ("t", 0, 1, ts, None, b'{"event_date":"junk","content_id":1234,"view_cnt":-3}'),
            ("t", 0, 2, ts, None, b'null'),
            ("t", 0, 3, ts, None, b'{"oops":1}')]
    out = decode_events(spark.createDataFrame(rows, MESSAGES)).collect()
    assert [(r.kafka_offset, r.event_date, r.content_id, r.view_cnt, r.gift_cnt) for r in out] == \
        [(1, "junk", 1234, -3, 0)]


def test_lateness_matches_a_running_maximum(spark, data_dir):
    import os

    import pyarrow.parquet as pq

    from tidepool.operators.lateness import lateness
    from tidepool.sources.tables import read_table
    src = os.path.join(data_dir, "odd")
    rows = pq.read_table(f"{src}/event_messages.parquet",
                         columns=["topic", "kafka_partition", "kafka_offset", "kafka_ts"]).to_pylist()
    unique = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["kafka_ts"] for r in rows}
    want, newest = {}, {}
    for key in sorted(unique):
        part = key[:2]
        us = int(unique[key].timestamp() * 1_000_000)
        want[key] = max(0, newest[part] - us) if part in newest else 0
        newest[part] = max(newest.get(part, us), us)
    deliveries = read_table(spark, src, "event_messages").select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts").distinct()
    for block in (7, 1000, 1_000_000):  # blocks much smaller than a partition, and larger
        got = {(r.topic, r.kafka_partition, r.kafka_offset): r.lateness_us
               for r in lateness(deliveries, block).collect()}
        assert got == want
    assert max(want.values()) > 0


def test_drop_replays_by_key_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    assert sorted(row.k for row in drop_replays(df, ["k"]).collect()) == [1, 2]


def test_building_a_report_starts_no_job(spark, data_dir):
    tracker, group = spark.sparkContext.statusTracker(), "plan-only"
    spark.sparkContext.setJobGroup(group, "building plans")
    monitor.consumer_lag(spark, f"{data_dir}/sf0.001")
    monitor.late_arrival_profile(spark, f"{data_dir}/sf0.001")
    assert not tracker.getJobIdsForGroup(group)
