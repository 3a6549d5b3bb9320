"""Generated payloads: the Spark decoder agrees with the plain-Python rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.operators import validate
from tidepool.schemas import MESSAGES

from tests import brute

TS = dt.datetime(2025, 3, 1)

numbers = st.one_of(
    st.integers(-10**20, 10**20).map(str),
    st.sampled_from(["0", "-0", "7.9", "-7.9", "1e3", "1E2", "2.5e1", "1234", "9223372036854775807",
                     "9223372036854775808", "-9223372036854775808", "0.0", "1.0e0", "007", "NaN"]),
    st.integers(-1000, 10**12).map(lambda n: f'"{n}"'),
    st.sampled_from(['"7.9"', '" 7"', '"-3"', '"+3"', '""', "true", "false", "null", "{}", "[1]"]),
)
dates = st.one_of(
    st.dates(dt.date(1999, 1, 1), dt.date(2030, 12, 31)).map(lambda d: f'"{d.isoformat()}"'),
    st.sampled_from(['"2025-3-4"', '"2025-02-30"', '"2024-02-29"', '"2025-03-01T00:00"', '"2025"',
                     '"n/a"', '""', '" 2025-03-01"', '"2025-03-01 "', '"20250301"', '"2025/03/01"',
                     '"2025-03-01\\t9"', 'null', '20250301', '"\\u0032025-03-01"']),
)
keys = st.sampled_from(["event_date", "content_id", "view_cnt", "gift_cnt", "content_id", "view_cnt",
                        "Content_Id", "extra"])
spaces = st.sampled_from(["", " ", "\n  ", "\t"])
tails = st.sampled_from(["", "", "", " ,garbage", "}", "\n"])


@st.composite
def payloads(draw):
    kind = draw(st.integers(0, 9))
    if kind == 0:
        return draw(st.sampled_from([b"null", b"", b"[]", b"{", b"{'content_id':1}", b" null ", b"\xff{}"]))
    n = draw(st.integers(0, 6))
    parts = []
    for _ in range(n):
        k = draw(keys)
        v = draw(dates) if k == "event_date" else draw(numbers)
        sp = draw(spaces)
        parts.append(f'{sp}"{k}"{sp}:{sp}{v}')
    text = draw(spaces) + "{" + ",".join(parts) + draw(spaces) + "}" + draw(tails)
    return text.encode("utf-8")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=1, max_size=30))
def test_decoder_agrees_with_python_rules(spark, values):
    df = spark.createDataFrame([("t", 0, i, TS, None, v) for i, v in enumerate(values)], MESSAGES)
    got = {r.kafka_offset: r for r in validate.classify(df).collect()}
    for i, v in enumerate(values):
        want, row = brute.verdict(v)
        assert got[i].verdict == want, (v, got[i].reason)
        if want == "accepted":
            assert (got[i].event_date, got[i].content_id, got[i].view_cnt, got[i].gift_cnt) == \
                (row["event_date"], row["content_id"], row["view_cnt"], row["gift_cnt"]), v
