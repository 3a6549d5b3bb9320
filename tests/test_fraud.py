"""The small-then-large rule: hand-written cases and a brute-force search."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.operators import fraud
from tidepool.operators.fraud_sweep import count_alerts
from tidepool.plans import fraud as plans_fraud
from tidepool.schemas import TRANSACTIONS
from tidepool.sources.tables import read_table

from tests import brute

T0 = 1_700_000_000_000

# account: [(amount, ms after T0)] in seq order, expected alerts
CASES = {
    1: ([(0.5, 0), (600, 500)], 1),
    2: ([(1.00, 0), (500.00, 60000)], 1),
    3: ([(0.5, 0), (600, 60001)], 0),
    4: ([(1.01, 0), (600, 10)], 0),
    5: ([(0.5, 0), (499.99, 10)], 0),
    6: ([(600, 0), (0.5, 10)], 0),
    7: ([(0.5, 0), (50, 10), (600, 20)], 1),
    8: ([(0.5, 0), (600, 10), (700, 20)], 2),
    9: ([(0.5, 0), (0.6, 10), (600, 20)], 1),
    10: ([(0.5, 0), (0.5, 50000), (600, 100000)], 1),
    11: ([(0.5, 0), (600, 0)], 1),
    12: ([(600, 0), (0.5, 0)], 0),
    13: ([(0.5, 0)], 0),
    14: ([(600, 10)], 0),
    15: ([(-5, 0), (600, 10)], 1),
    16: ([(0.5, 0), (float("nan"), 10)], 0),
    17: ([(0.5, 0), (float("inf"), 10)], 1),
    18: ([(float("-inf"), 0), (600, 10)], 1),
    19: ([(0.5, 59_999), (600, 60_001)], 1),
    20: ([(0.5, -1), (600, 59_999)], 1),
    21: ([(0.5, -1), (600, 60_000)], 0),
}


def case_rows():
    rows, seq = [], 0
    for account, (txs, _) in CASES.items():
        for amount, at in txs:
            seq += 1
            rows.append((seq, account, float(amount), T0 + at))
    return rows


def test_fixture_cases(spark):
    df = spark.createDataFrame(case_rows(), TRANSACTIONS)
    flagged = fraud.small_then_large(df).collect()
    per_account = {}
    for r in flagged:
        per_account[r.account_id] = per_account.get(r.account_id, 0) + 1
    assert per_account == {a: n for a, (_, n) in CASES.items() if n}
    assert len(flagged) == len({r.seq for r in flagged})


def test_alert_all_and_format(spark):
    df = spark.createDataFrame(case_rows(), TRANSACTIONS)
    alerts = fraud.alert_all(df).collect()
    assert len(alerts) == len(case_rows())
    assert alerts[0].alert == "⚠️ FRAUD ALERT for accountId=1"


tx = st.tuples(st.integers(1, 3),
               st.sampled_from([0.5, 1.0, -2.0, 10.0, 499.99, 500.0, 900.0, float("nan"), float("inf")]),
               st.integers(-200, 200))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tx, max_size=25), st.sampled_from([0, 1, 30, 60, 1000, 2 * 10 ** 18]))
def test_matches_pair_search(spark, txs, within):
    rows = [(i, a, amt, at) for i, (a, amt, at) in enumerate(txs)]
    want = brute.small_then_large(
        [dict(seq=s, account_id=a, amount=m, timestamp_ms=t) for s, a, m, t in rows],
        small=1.0, large=500.0, within_ms=within)
    df = spark.createDataFrame(rows, TRANSACTIONS) if rows else spark.createDataFrame([], TRANSACTIONS)
    got = [r.seq for r in fraud.small_then_large(df, 1.0, 500.0, within).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("params", [(1.0, 500.0, 60_000), (10.0, 100.0, 86_400_000)])
def test_whole_table_against_pair_search(spark, data_dir, params):
    import pyarrow.parquet as pq
    rows = pq.read_table(f"{data_dir}/sf0.01/account_transactions.parquet").to_pylist()
    want = brute.small_then_large(rows, *params)
    df = spark.read.parquet(f"{data_dir}/sf0.01/account_transactions.parquet")
    got = [r.seq for r in fraud.small_then_large(df, *params).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert not any(math.isnan(r["amount"]) for r in rows if r["seq"] in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_threshold_sweep_equals_single_runs(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    rows = [r.asDict() for r in read_table(spark, source, "account_transactions").collect()]
    account = {r["seq"]: r["account_id"] for r in rows}
    found = plans_fraud.backtest_fraud_thresholds(spark, source).collect()
    assert len({(r.small, r.large, r.within_ms) for r in found}) == len(found) == 27
    for r in found:
        flagged = brute.small_then_large(rows, r.small, r.large, r.within_ms)
        assert (r.alerts, r.accounts) == (len(flagged), len({account[seq] for seq in flagged}))


def test_threshold_sweep_of_odd_rows(spark):
    # Made-up transactions: equal times, thresholds that overlap, NaN, infinity, and times before 1970.
    rows = [dict(seq=seq, account_id=seq % 3, amount=amount, timestamp_ms=time) for seq, (amount, time) in enumerate(
        (amount, time) for time in (-70, -60, -10, 0, 0, 9, 10, 11, 60) for amount in (0.5, 5.0, 50.0, float("nan"), float("inf"), -3.0))]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "seq long, account_id long, amount double, timestamp_ms long")
    for r in count_alerts(frame, [0.5, 50.0], [5.0, 50.0], [0, 10, 60]).collect():
        assert r.alerts == len(brute.small_then_large(rows, r.small, r.large, r.within_ms))
    assert {(r.alerts, r.accounts) for r in count_alerts(frame.limit(0), [1.0], [2.0, 3.0], [5]).collect()} == {(0, 0)}
