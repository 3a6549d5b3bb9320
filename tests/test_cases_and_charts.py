"""Fraud cases, payload fields and charts against plain Python on small rows and whole tables."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tidepool import schemas
from tidepool.operators.charts import daily_charts
from tidepool.operators.payload_fields import count_fields
from tidepool.plans import fraud, monitor


def cases_by_links(rows, small, large, within):
    """Link each flagged transaction to its small ones and follow the links."""
    root = {row[0]: row[0] for row in rows}

    def find(seq):
        while root[seq] != seq:
            seq = root[seq]
        return seq

    accounts, flagged, linked = defaultdict(list), set(), set()
    for row in sorted(rows, key=lambda row: (row[3], row[0])):
        accounts[row[1]].append(row)
    for own in accounts.values():
        for place, (seq, _, amount, ms) in enumerate(own):
            for before, _, charge, then in own[:place]:
                if amount >= large and charge <= small and ms - then <= within:
                    flagged.add(seq)
                    linked |= {seq, before}
                    root[find(seq)] = find(before)
    cases = defaultdict(list)
    for row in rows:
        if row[0] in linked:
            cases[find(row[0])].append(row)
    found = set()
    for members in cases.values():
        first = min(members, key=lambda row: (row[3], row[0]))
        found.add((first[1], first[0], first[3], max(row[3] for row in members), sum(row[2] <= small for row in members),
                   sum(row[0] in flagged for row in members), round(sum(row[2] for row in members if row[0] in flagged), 6)))
    return found


@pytest.mark.parametrize("small,large,within", [(1.0, 500.0, 60), (1.0, 500.0, 0), (600.0, 500.0, 25)])
def test_cases_equal_those_found_by_following_links(spark, scratch_dir, small, large, within):
    rng = random.Random(within)
    rows = [(seq, rng.choice([1, 1, 1, 2, 3]), rng.choice([0.5, 1.0, 20.0, 500.0, 550.0, 700.0, float("inf")]), rng.randrange(-3000, 6000))
            for seq in rng.sample(range(10_000), 900)]
    rows += [(20_000 + i, 4, 0.5 if i % 2 else 900.0, 40 * i) for i in range(60)]  # one case over many buckets
    rows += [(30_000, 5, 0.1, 7), (30_001, 5, 900.0, 7), (30_003, 6, 900.0, 7), (30_004, 6, 0.1, 7)]
    spark.createDataFrame(rows, schemas.TRANSACTIONS).write.parquet(f"{scratch_dir}/account_transactions.parquet")
    found = fraud.fraud_cases(spark, scratch_dir, f"{scratch_dir}/out", small, large, within)
    assert {(*row[:6], round(row[6], 6)) for row in found.collect()} == cases_by_links(rows, small, large, within)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cases_hold_every_flagged_transaction_once(spark, data_dir, scratch_dir, folder):
    source = f"{data_dir}/{folder}"
    cases = fraud.fraud_cases(spark, source, scratch_dir)
    evidence = spark.read.parquet(f"{scratch_dir}/evidence")
    flagged = sorted(row.seq for row in fraud.small_then_large(spark, source).collect())
    assert sorted(row.seq for row in evidence.where("alert").collect()) == flagged
    assert (cases.selectExpr("sum(alerts)").first()[0] or 0) == len(flagged)
    assert cases.where("small_charges = 0 or alerts = 0").count() == 0


def fields_of(value):
    """Fields and types of a payload's outermost object, read by Python's own parser."""
    names = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}

    def refuse(name):
        raise ValueError(name)

    try:
        found, _ = json.JSONDecoder(parse_constant=refuse).raw_decode(bytes(value or b"").decode("utf-8").lstrip(" \t\r\n"))
    except ValueError:
        return []
    return [(name, names[type(held)]) for name, held in found.items()] if isinstance(found, dict) else []


def expected_fields(rows):
    times = defaultdict(list)
    for *_, ts, value in {tuple(row) for row in rows}:
        for field in fields_of(value):
            times[field].append(ts)
    return {(*field, len(found), min(found), max(found)) for field, found in times.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_fields_of_whole_tables(spark, data_dir, folder):
    table = pq.read_table(f"{data_dir}/{folder}/event_messages.parquet", columns=["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_value"])
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    plain = lambda ts: ts.replace(tzinfo=None)
    expected = {(*row[:3], plain(row[3]), plain(row[4])) for row in expected_fields(rows)}
    found = monitor.payload_fields(spark, f"{data_dir}/{folder}").selectExpr("field", "json_type", "messages", "unix_micros(first_ts)", "unix_micros(last_ts)").collect()
    micros = lambda ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert {tuple(row) for row in found} == {(*row[:3], micros(row[3]), micros(row[4])) for row in expected}


def test_payload_fields_of_odd_payloads(spark):
    # Payloads made up for the test.
    payloads = [b'{"a":1,"a":"x","":null,"A":[{"b":1}]}', b' {"\\u0061":1.5e3,"c":{"d":1},"e":true} rest', b"[1]", b"null", b"", None, b"\xff{}", b"{}",
                b'{"a":12345678901234567890123456789012345678901234567890}', b"{'a':1}"]
    rows = [("t", 0, offset, datetime(2026, 1, 1), None, payload) for offset, payload in enumerate(payloads)]
    found = count_fields(spark.createDataFrame(rows + rows[:2], schemas.MESSAGES)).collect()
    assert {(row.field, row.json_type, row.messages) for row in found} == {
        ("a", "string", 1), ("", "null", 1), ("A", "array", 1), ("a", "number", 2), ("c", "object", 1), ("e", "boolean", 1)}


def test_charts_over_missing_days_and_ties(spark):
    day = date(2026, 1, 1)
    rows = [(day, 1, 5, 0), (day, 2, 5, 1), (day, 3, 1, 0), (day + timedelta(2), 3, 9, 0), (day + timedelta(2), 4, 0, 7)]
    chart = daily_charts(spark.createDataFrame(rows, "event_date date, content_id long, view_cnt long, gift_cnt long"), day + timedelta(3), days=2, places=2)
    assert {((row.chart_date - day).days, *row[1:]) for row in chart.collect()} == {
        (0, 1, 1, 5, 0, None), (0, 1, 2, 5, 1, None), (1, 1, 1, 5, 0, 1), (1, 1, 2, 5, 1, 1), (2, 1, 3, 9, 0, None), (3, 1, 3, 9, 0, 1)}
