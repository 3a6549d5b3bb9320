"""Ingest jobs on whole test tables against the plain-Python rules."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidepool.plans import ingest, stored

from tests import brute

FOLDERS = ["sf0.01", "odd"]
_CACHE: dict[str, dict] = {}


def _micros(ts) -> int:
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def expected(folder: str) -> dict:
    """Brute-force results for one folder, computed once."""
    if folder in _CACHE:
        return _CACHE[folder]
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    msgs = pq.read_table(os.path.join(root, "event_messages.parquet")).to_pylist()
    verdicts, decoded, stored_rows, once, latest_new = {}, set(), Counter(), {}, {}
    for m in msgs:
        key = (m["topic"], m["kafka_partition"], m["kafka_offset"])
        v, row = brute.verdict(m["msg_value"])
        verdicts[key] = v
        kind, dec = brute.decode(m["msg_value"])
        if kind == "ok":
            decoded.add(key + (_micros(m["kafka_ts"]), dec["event_date"], dec["content_id"],
                               dec["view_cnt"], dec["gift_cnt"]))
        if v == "accepted":
            r = (row["event_date"], row["content_id"], row["view_cnt"], row["gift_cnt"])
            stored_rows[r] += 1
            once[key] = r
            k = r[:2]
            order = (_micros(m["kafka_ts"]), m["kafka_partition"], m["kafka_offset"])
            if k not in latest_new or order > latest_new[k][0]:
                latest_new[k] = (order, r[2:])
    sums, summed = {}, {}
    for r, n in stored_rows.items():
        s = sums.setdefault(r[:2], [0, 0])
        s[0] += r[2] * n
        s[1] += r[3] * n
    for r in once.values():
        s = summed.setdefault(r[:2], [0, 0])
        s[0] += r[2]
        s[1] += r[3]
    cs = pq.read_table(os.path.join(root, "content_stats.parquet")).to_pylist()
    newest_stored, stored_sums = {}, {}
    for r in cs:
        k = (r["event_date"], r["content_id"])
        if k not in newest_stored or r["seq"] > newest_stored[k][0]:
            newest_stored[k] = (r["seq"], (r["view_cnt"], r["gift_cnt"]))
        s = stored_sums.setdefault(k, [0, 0])
        s[0] += r["view_cnt"]
        s[1] += r["gift_cnt"]
    upsert = {k: v[1] for k, v in newest_stored.items()}
    upsert.update({k: v[1] for k, v in latest_new.items()})
    merged = {k: list(v) for k, v in stored_sums.items()}
    for k, v in summed.items():
        m = merged.setdefault(k, [0, 0])
        m[0] += v[0]
        m[1] += v[1]
    _CACHE[folder] = dict(
        verdicts=verdicts, decoded=decoded, stored=stored_rows, once=Counter(once.values()),
        latest={k: v[1] for k, v in latest_new.items()},
        sums={k: tuple(v) for k, v in sums.items()}, summed={k: tuple(v) for k, v in summed.items()},
        upsert=upsert, merged={k: tuple(v) for k, v in merged.items()})
    return _CACHE[folder]


def _keyed(df):
    return {(r.event_date, r.content_id): (r.view_cnt, r.gift_cnt) for r in df.collect()}


def _rows(df):
    return Counter((r.event_date, r.content_id, r.view_cnt, r.gift_cnt) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_messages(spark, data_dir, folder):
    out = ingest.validate_messages(spark, f"{data_dir}/{folder}").collect()
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r.verdict for r in out}
    assert len(got) == len(out)
    assert got == expected(folder)["verdicts"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_events(spark, data_dir, folder):
    df = ingest.decode_events(spark, f"{data_dir}/{folder}")
    got = df.select("topic", "kafka_partition", "kafka_offset", F.unix_micros("kafka_ts"),
                    "event_date", "content_id", "view_cnt", "gift_cnt").collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(folder)["decoded"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_events(spark, data_dir, folder):
    df = ingest.ingest_events(spark, f"{data_dir}/{folder}")
    assert df.columns == ["event_date", "content_id", "view_cnt", "gift_cnt"]
    assert _rows(df) == expected(folder)["stored"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_events_once(spark, data_dir, folder):
    assert _rows(ingest.ingest_events_once(spark, f"{data_dir}/{folder}")) == expected(folder)["once"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_latest(spark, data_dir, folder):
    assert _keyed(ingest.ingest_latest(spark, f"{data_dir}/{folder}")) == expected(folder)["latest"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_summed(spark, data_dir, folder):
    assert _keyed(ingest.ingest_summed(spark, f"{data_dir}/{folder}")) == expected(folder)["summed"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sum_per_key(spark, data_dir, folder):
    assert _keyed(ingest.sum_per_key(spark, f"{data_dir}/{folder}")) == expected(folder)["sums"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_latest_into_stored(spark, data_dir, folder):
    got = _keyed(stored.upsert_latest_into_stored(spark, f"{data_dir}/{folder}"))
    assert got == expected(folder)["upsert"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_sums_into_stored(spark, data_dir, folder):
    got = _keyed(stored.merge_sums_into_stored(spark, f"{data_dir}/{folder}"))
    assert got == expected(folder)["merged"]


def test_ingest_strict_fails_on_rejected(spark, data_dir):
    with pytest.raises(Exception, match="rejected message"):
        ingest.ingest_events_strict(spark, f"{data_dir}/sf0.01").collect()


def test_ingest_writes_layout_and_quarantine(spark, data_dir, scratch_dir):
    folder = "sf0.001"
    out = f"{scratch_dir}/ingest"
    ingest.ingest_events(spark, f"{data_dir}/{folder}", output_dir=out)
    days = sorted(d for d in os.listdir(f"{out}/table") if d.startswith("event_date="))
    assert days, "table is partitioned by event_date"
    for day in days:
        for name in os.listdir(f"{out}/table/{day}"):
            if name.endswith(".parquet"):
                ids = pq.read_table(f"{out}/table/{day}/{name}").column("content_id").to_pylist()
                assert ids == sorted(ids)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    exp = expected_small(data_dir, folder)
    assert quarantine.count() == exp["rejected_rows"]
    assert quarantine.where("reason is null").count() == 0
    # Law: stored + quarantined + excluded + skipped = input rows.
    stored_n = spark.read.parquet(f"{out}/table").count()
    assert stored_n + exp["rejected_rows"] + exp["excluded_rows"] + exp["skipped_rows"] == exp["rows"]


def expected_small(data_dir, folder):
    msgs = pq.read_table(os.path.join(data_dir, folder, "event_messages.parquet")).to_pylist()
    counts = Counter(brute.verdict(m["msg_value"])[0] for m in msgs)
    return dict(rows=len(msgs), rejected_rows=counts["rejected"], excluded_rows=counts["excluded"],
                skipped_rows=counts["skipped"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_report_counts(spark, data_dir, folder):
    from tidepool.plans import monitor
    report = monitor.quarantine_report(spark, f"{data_dir}/{folder}").collect()
    per_partition = Counter()
    for r in report:
        per_partition[(r.topic, r.kafka_partition)] += r.deliveries
        assert r.first_offset <= r.last_offset and r.problem
    want = Counter(k[:2] for k, v in expected(folder)["verdicts"].items() if v == "rejected")
    assert per_partition == want


def test_ingest_strict_without_rejected_messages_equals_ingest(spark, data_dir, scratch_dir):
    import pyarrow as pa
    src = pq.read_table(os.path.join(data_dir, "sf0.001", "event_messages.parquet"))
    keep = [brute.verdict(v)[0] != "rejected" for v in src.column("msg_value").to_pylist()]
    folder = os.path.join(scratch_dir, "clean")
    os.makedirs(folder)
    pq.write_table(src.filter(pa.array(keep)), os.path.join(folder, "event_messages.parquet"))
    strict = ingest.ingest_events_strict(spark, folder)
    assert _rows(strict) == _rows(ingest.ingest_events(spark, folder))
    assert sum(_rows(strict).values()) > 0


@pytest.mark.parametrize("job", ["drop_replays", "ingest_events_once", "ingest_latest", "ingest_summed",
                                 "validate_messages", "decode_events"])
def test_extra_copies_change_nothing(spark, data_dir, scratch_dir, job):
    """Law: adding copies of input rows leaves these jobs' output unchanged."""
    import pyarrow as pa
    src = pq.read_table(os.path.join(data_dir, "odd", "event_messages.parquet"))
    copies = src.take(pa.array(range(0, src.num_rows, 7)))
    folder = os.path.join(scratch_dir, "copied")
    os.makedirs(folder)
    pq.write_table(pa.concat_tables([src, copies]), os.path.join(folder, "event_messages.parquet"))
    fn = getattr(ingest, job)

    def multiset(df):
        return Counter(tuple(r) for r in df.collect())

    assert multiset(fn(spark, folder)) == multiset(fn(spark, f"{data_dir}/odd"))


def test_results_do_not_depend_on_session_settings(spark, data_dir):
    """ANSI mode, adaptive execution and the session time zone change nothing."""
    changed = {"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false",
               "spark.sql.session.timeZone": "America/Los_Angeles"}
    saved = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        got = ingest.validate_messages(spark, f"{data_dir}/odd").collect()
        assert {(r.topic, r.kafka_partition, r.kafka_offset): r.verdict for r in got} == \
            expected("odd")["verdicts"]
        assert _rows(ingest.ingest_events(spark, f"{data_dir}/odd")) == expected("odd")["stored"]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
