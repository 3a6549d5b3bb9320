"""Plain-Python versions of the rules, written independently of Spark.

Tests compare the Spark jobs against these on whole test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

FIELDS = {"event_date", "content_id", "view_cnt", "gift_cnt"}
COUNTERS = ("content_id", "view_cnt", "gift_cnt")
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
_WS = re.compile(r"[ \t\n\r]*")
_DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
_INT = re.compile(r"-?[0-9]+")


class Undecodable(Exception):
    pass


def _reject_constant(name):
    raise Undecodable(f"non-numeric constant {name}")


_DECODER = json.JSONDecoder(parse_float=Decimal, parse_constant=_reject_constant)


def _counter(value):
    if value is None:
        return 0
    if isinstance(value, bool):
        raise Undecodable("boolean counter")
    if isinstance(value, int):
        n = value
    elif isinstance(value, Decimal):
        try:
            n = int(value)  # truncates toward zero
        except (InvalidOperation, OverflowError, ValueError):
            raise Undecodable("bad number")
    elif isinstance(value, str):
        if not _INT.fullmatch(value):
            raise Undecodable("string counter")
        n = int(value)
    else:
        raise Undecodable("counter type")
    if not LONG_MIN <= n <= LONG_MAX:
        raise Undecodable("out of range")
    return n


def decode(raw: bytes | None):
    """('null', None) | ('bad', None) | ('ok', dict) for one payload."""
    if raw is None or len(raw) == 0:
        return "bad", None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return "bad", None
    start = _WS.match(text).end()
    try:
        value, _ = _DECODER.raw_decode(text, start)
    except (ValueError, Undecodable):
        return "bad", None
    if value is None:
        return "null", None
    if not isinstance(value, dict) or not set(value) <= FIELDS:
        return "bad", None
    date = value.get("event_date")
    if date is not None and not isinstance(date, str):
        return "bad", None
    try:
        out = {c: _counter(value.get(c)) for c in COUNTERS}
    except Undecodable:
        return "bad", None
    out["event_date"] = date
    return "ok", out


def real_date(text: str | None):
    if text is None or not _DATE.fullmatch(text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def verdict(raw: bytes | None, excluded=(1234,)):
    """(verdict, typed row or None) under the ingest rules."""
    kind, row = decode(raw)
    if kind == "null":
        return "skipped", None
    if kind == "bad":
        return "rejected", None
    if row["content_id"] in excluded:
        return "excluded", row
    day = real_date(row["event_date"])
    if day is None or min(row[c] for c in COUNTERS) < 0:
        return "rejected", row
    return "accepted", {**row, "event_date": day}


def small_then_large(rows, small=1.0, large=500.0, within_ms=60_000):
    """Seq numbers of flagged rows, by a pair search per account."""
    import math
    by_account = {}
    for r in rows:
        by_account.setdefault(r["account_id"], []).append(r)
    flagged = set()
    for txs in by_account.values():
        txs.sort(key=lambda r: (r["timestamp_ms"], r["seq"]))
        smalls = []
        for r in txs:
            a = r["amount"]
            if not math.isnan(a) and a >= large:
                if any(r["timestamp_ms"] - s <= within_ms for s in smalls):
                    flagged.add(r["seq"])
            if not math.isnan(a) and a <= small:
                smalls.append(r["timestamp_ms"])
    return flagged
