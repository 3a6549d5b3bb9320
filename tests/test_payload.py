"""Decoding and verdict rules on hand-written payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from tidepool.operators import validate
from tidepool.schemas import MESSAGES

from tests import brute

TS = dt.datetime(2025, 3, 1, 12, 0, 0)

# (payload, expected verdict, expected content_id when decodable)
CASES = [
    (b'{"event_date":"2024-06-01","content_id":7}', "accepted", 7),
    (b'{}', "rejected", 0),
    (b'{"content_id":null,"event_date":"2024-06-01"}', "accepted", 0),
    (b'{"content_id":"7","event_date":"2024-06-01"}', "accepted", 7),
    (b'{"content_id":7.9,"event_date":"2024-06-01"}', "accepted", 7),
    (b'{"content_id":-7.9,"event_date":"2024-06-01"}', "rejected", -7),
    (b'{"content_id":1e3,"event_date":"2024-06-01"}', "accepted", 1000),
    (b'{"content_id":"7.9","event_date":"2024-06-01"}', "rejected", None),
    (b'{"content_id":" 7","event_date":"2024-06-01"}', "rejected", None),
    (b'{"content_id":"7\\n","event_date":"2024-06-01"}', "rejected", None),
    (b'{"content_id":7,"content_id":8,"event_date":"2024-06-01"}', "accepted", 8),
    (b'{"content_id":7,"event_date":"2024-06-01"} junk', "accepted", 7),
    (b'  \n{"content_id":7,"event_date":"2024-06-01"}', "accepted", 7),
    (b'{"content_id":9223372036854775807,"event_date":"2024-06-01"}', "accepted", 9223372036854775807),
    (b'{"content_id":9223372036854775808,"event_date":"2024-06-01"}', "rejected", None),
    (b'{"content_id":true,"event_date":"2024-06-01"}', "rejected", None),
    (b'{"content_id":7,"x":1,"event_date":"2024-06-01"}', "rejected", None),
    (b'{"Content_Id":7,"event_date":"2024-06-01"}', "rejected", None),
    (b'[{"content_id":7}]', "rejected", None),
    (b'{"content_id":', "rejected", None),
    (b"{'content_id':7}", "rejected", None),
    (b'{"content_id":NaN,"event_date":"2024-06-01"}', "rejected", None),
    (b'{"content_id":007,"event_date":"2024-06-01"}', "rejected", None),
    (b'null', "skipped", None),
    (b'', "rejected", None),
    (None, "rejected", None),
    (b'\xff\xfe{"content_id":7}', "rejected", None),
    (b'{"content_id":1234,"event_date":"2024-06-01"}', "excluded", 1234),
    (b'{"content_id":1234,"event_date":"not-a-date"}', "excluded", 1234),
    (b'{"content_id":1234,"event_date":"2024-06-01","view_cnt":-1}', "excluded", 1234),
    (b'{"content_id":1233,"event_date":"2024-06-01"}', "accepted", 1233),
    (b'{"content_id":7,"event_date":"2024-6-1"}', "accepted", 7),
    (b'{"content_id":7,"event_date":"2024-02-30"}', "rejected", 7),
    (b'{"content_id":7,"event_date":"2024-06-01T00:00"}', "rejected", 7),
    (b'{"content_id":7,"event_date":"2024"}', "rejected", 7),
    (b'{"content_id":7,"event_date":null}', "rejected", 7),
    (b'{"content_id":7,"event_date":"2024-06-01\\t9"}', "rejected", 7),
    (b'{"content_id":7,"event_date":" 2024-06-01"}', "rejected", 7),
    (b'{"content_id":7,"event_date":"\xef\xbc\x92\xef\xbc\x90\xef\xbc\x92\xef\xbc\x94-06-01"}', "rejected", 7),
    (b'{"content_id":7,"event_date":20240601}', "rejected", None),
    (b'{"content_id":7,"event_date":"2024-06-01","view_cnt":-1}', "rejected", 7),
    (b'{"content_id":7,"event_date":"2024-06-01","gift_cnt":{"a":1}}', "rejected", None),
    (b'{"content_id":7,"event_date":"0000-01-01"}', "rejected", 7),
    (b'{"content_id":7,"event_date":"2024-2-29"}', "accepted", 7),
    (b'{"content_id":7,"event_date":"2023-02-29"}', "rejected", 7),
    (b'{"content_id":7,"event_date":"1900-02-29"}', "rejected", 7),
    (b'{"content_id":7,"event_date":"2000-02-29"}', "accepted", 7),
    # The compact form, read without a JSON parse.
    (b'{"event_date":"2025-03-01","content_id":100,"view_cnt":5,"gift_cnt":0}', "accepted", 100),
    (b'{"event_date":"2025-3-1","content_id":-0,"view_cnt":0,"gift_cnt":0}', "accepted", 0),
    (b'{"event_date":"2025-03-01","content_id":999999999999999999,"view_cnt":5,"gift_cnt":0}',
     "accepted", 999999999999999999),
    (b'{"event_date":"2025-03-01","content_id":1234,"view_cnt":-5,"gift_cnt":0}', "excluded", 1234),
    (b'{"event_date":"2025-03-01","content_id":100,"view_cnt":-5,"gift_cnt":0}', "rejected", 100),
    (b'{"event_date":"2025-02-30","content_id":100,"view_cnt":5,"gift_cnt":0}', "rejected", 100),
    (b'{"event_date":"2025-03-01","content_id":0100,"view_cnt":5,"gift_cnt":0}', "rejected", None),
    (b'{"event_date":"2025-03-01","content_id":100,"view_cnt":5,"gift_cnt":0}\n', "accepted", 100),
]
from tidepool.functions.payload import decode_payload


@pytest.fixture(scope="module")
def classified(spark):
    rows = [("content-activity", 0, i, TS, None, payload) for i, (payload, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, MESSAGES)
    return {r.kafka_offset: r for r in validate.classify(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_verdict(classified, i):
    payload, expected, content = CASES[i]
    row = classified[i]
    assert row.verdict == expected, (payload, row.reason)
    if content is not None:
        assert row.content_id == content
    assert brute.verdict(payload)[0] == expected


def test_reason_only_for_not_accepted(classified):
    for row in classified.values():
        assert (row.reason is None) == (row.verdict == "accepted")


def test_typed_date(classified):
    row = classified[CASES.index(next(c for c in CASES if b'"2024-6-1"' in (c[0] or b"")))]
    assert row.event_date == dt.date(2024, 6, 1)


def test_strict_fails_on_rejected_even_if_excluded(spark):
    rows = [("t", 0, 0, TS, None, b'{"content_id":1234,"event_date":"2024-06-01"}'),
            ("t", 0, 1, TS, None, b'{"content_id":1234')]
    df = spark.createDataFrame(rows, MESSAGES)
    out = validate.fail_on_rejected(validate.classify(df))
    with pytest.raises(Exception, match="rejected message"):
        out.collect()


def test_strict_passes_excluded_bad_date(spark):
    rows = [("t", 0, 0, TS, None, b'{"content_id":1234,"event_date":"bad"}'),
            ("t", 0, 1, TS, None, b'null'),
            ("t", 0, 2, TS, None, b'{"content_id":5,"event_date":"2024-06-01","view_cnt":3}')]
    df = spark.createDataFrame(rows, MESSAGES)
    out = validate.fail_on_rejected(validate.classify(df)).collect()
    assert [(r.content_id, r.view_cnt) for r in out] == [(5, 3)]


@pytest.mark.parametrize("number, value", [
    ("9223372036854775807e0", 9223372036854775807),
    ("9223372036854775808e0", None),
    ("1234567890123456789e0", 1234567890123456789),
    ("9007199254740993E0", 9007199254740993),
    ("-12.5e1", -125), ("0.00019e3", 0), ("1e18", 10 ** 18), ("1e99", None), ("5e-999999999999", 0), ("0e999999999999", 0),
    ("1." + "9" * 60, 1),
])
def test_numbers_with_exponents_or_long_fractions_are_exact(spark, number, value):
    for field in ("content_id", "view_cnt", "gift_cnt"):
        text = f'{{"event_date":"2025-03-01", "{field}" : 7, "{field}" : {number}}} {{"{field}":3e0}}'
        row = decode_payload(spark.createDataFrame([(bytearray(text.encode()),)], "msg_value binary")).first()
        assert row["_" + field] == value and row["_decodable"] == (value is not None)
