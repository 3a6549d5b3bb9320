"""Reloading days, comparing topic and table, and recovering rejected messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.plans import ingest, repair
from tidepool.sinks.table import read_stored, write_table
from tidepool.sources.tables import read_table

from tests import brute
from tests.oracle import assert_same


def rows(frame):
    return Counter(tuple(row) for row in frame.collect())


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(repair.reload_days, repair.RELOAD_DAYS_SQL), (repair.reconcile_stored, repair.RECONCILE_STORED_SQL)],
                         ids=["reload_days", "reconcile_stored"])
def test_matches_sql(spark, data_dir, folder, job, sql):
    assert assert_same(job(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql) > 0


def test_reload_touches_only_its_days(spark, data_dir, scratch_dir):
    source, table, quarantine = f"{data_dir}/sf0.01", f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    stored = read_table(spark, source, "content_stats").select(*schemas.STORED_COLUMNS)
    write_table(stored, table)
    before = files(table)
    # Without messages of March 12 that day must end empty.
    first, last, gone = dt.date(2025, 3, 10), dt.date(2025, 3, 14), dt.date(2025, 3, 12)
    messages = read_table(spark, source, "event_messages").where(~F.col("msg_value").cast("string").rlike("2025-0?3-12"))
    accepted = ingest.validate.accepted_once(ingest.validate.classify(messages)).select(*schemas.STORED_COLUMNS)
    assert stored.where(F.col("event_date") == gone).count() and not accepted.where(F.col("event_date") == gone).count()
    inside = F.col("event_date").between(first, last)
    wanted = rows(stored.where(~inside)) + rows(accepted.where(inside))
    repair.reload_table(messages, table, quarantine, first, last)
    assert rows(read_stored(spark, table)) == wanted
    days = {str(first + dt.timedelta(days=step)) for step in range(5)}
    outside = {path: time for path, time in before.items() if re.search("event_date=([0-9-]+)", path)[1] not in days}
    after = files(table)
    assert outside and all(after.get(path) == time for path, time in outside.items())
    # Again, and after half of the days were lost in a stopped run.
    repair.reload_table(messages, table, quarantine, first, last)
    assert rows(read_stored(spark, table)) == wanted
    spark.createDataFrame([], "content_id long, view_cnt long, gift_cnt long").write.mode("overwrite").parquet(f"{table}/event_date=2025-03-11")
    stored.where(F.col("event_date") == gone).drop("event_date").write.mode("overwrite").parquet(f"{table}/event_date={gone}")
    repair.reload_table(messages, table, quarantine, first, last)
    assert rows(read_stored(spark, table)) == wanted


def test_nothing_to_reconcile_after_exact_loading(spark, data_dir, scratch_dir):
    messages = f"{data_dir}/sf0.01/event_messages.parquet"
    os.symlink(messages, f"{scratch_dir}/event_messages.parquet")
    ingest.ingest_events_once(spark, f"{data_dir}/sf0.01").withColumn("seq", F.monotonically_increasing_id()).write.parquet(
        f"{scratch_dir}/content_stats.parquet")
    assert repair.reconcile_stored(spark, scratch_dir).count() == 0


def recovered(raw):
    """The row that a rejected payload gives by the milder rules, written apart from the library."""
    try:
        pairs, _ = json.JSONDecoder(parse_float=brute._DECODER.parse_float, parse_constant=brute._reject_constant,
                                    object_pairs_hook=lambda found: ("pairs", found)).raw_decode(bytes(raw).decode().lstrip(" \t\r\n"))
    except (ValueError, TypeError, brute.Undecodable):
        return None
    if not isinstance(pairs, tuple):
        return None
    value = {}
    for key, entry in pairs[1]:
        if key.isascii() and key.lower() in brute.FIELDS:
            value[key.lower()] = entry
    if value.get("content_id") is None or not isinstance(value.get("event_date"), str):
        return None
    date = re.fullmatch(" *([0-9-]+)(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *", value["event_date"])
    try:
        counters = [brute._counter(value.get(name)) for name in brute.COUNTERS]
    except brute.Undecodable:
        return None
    day = brute.real_date(date and date[1])
    return None if day is None or min(counters) < 0 or counters[0] == 1234 else (day, *counters)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovers_sound_messages(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    wanted = set()
    for row in read_table(spark, source, "event_messages").collect():
        if row.msg_value and brute.verdict(row.msg_value)[0] == "rejected" and (found := recovered(row.msg_value)):
            wanted.add((row.topic, row.kafka_partition, row.kafka_offset, *found))
    got = repair.recover_rejected(spark, source).collect()
    assert len(got) == len(wanted) > 0 and {tuple(row) for row in got} == wanted


def test_recovery_of_odd_payloads(spark, scratch_dir):
    # Made-up payloads around the milder rules.
    payloads = [
        '{"Content_ID":5,"EVENT_DATE":" 2025-03-04T23:59:59 ","view_cnt":2}', '{"event_date":"2025-03-04T24:00:00","content_id":5}',
        '{"content_id":5,"CONTENT_ID":6,"event_date":"2025-3-4","x":{"content_id":7}}', '{"CONTENT_ID":6,"content_id":5,"event_date":"2025-3-4"}',
        '{"content\\u005fid":3e2,"Event_date":"2025-03-04"}', '{"x":[1],"content_id":3e2,"event_date":"2025-03-04"}', '{"x":1,"event_date":"2025-03-04"}',
        '{"x":1,"content_id":null,"event_date":"2025-03-04"}', '{"x":1,"content_id":1234,"event_date":"2025-03-04"}',
        '{"x":1,"content_id":true,"event_date":"2025-03-04"}', '{"x":1,"content_id":"8","event_date":"2025-03-04","gift_cnt":1.9}',
        '{"x":1,"content_id":8,"event_date":"2025-03-04","gift_cnt":-1}', "{'x':1,'content_id':8,'event_date':'2025-03-04'}",
        '{"x":1,"content_id":8,"event_date":"2025-03-04\\"}', '{"x":"\\ud800","content_id":9,"event_date":"2025-03-04"} tail', '[{"content_id":1}]', "", None]
    frame = spark.createDataFrame([("t", 0, offset, None if text is None else text.encode()) for offset, text in enumerate(payloads)],
                                  "topic string, kafka_partition int, kafka_offset long, msg_value binary")
    frame = frame.withColumns({"kafka_ts": F.timestamp_seconds("kafka_offset"), "msg_key": F.lit(None).cast("binary")})
    frame.union(frame).select([field.name for field in schemas.MESSAGES.fields]).write.parquet(f"{scratch_dir}/event_messages.parquet")
    found = {row.kafka_offset: (row.content_id, row.view_cnt, row.gift_cnt) for row in repair.recover_rejected(spark, scratch_dir).collect()}
    assert found == {0: (5, 2, 0), 2: (6, 0, 0), 3: (5, 0, 0), 4: (300, 0, 0), 5: (300, 0, 0), 10: (8, 0, 1), 14: (9, 0, 0)}
