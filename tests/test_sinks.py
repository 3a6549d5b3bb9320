"""Writers and readers: HTTP inserts, JDBC inserts, TSV text, Kafka options."""

from __future__ import annotations

import email
import io
import json
import os
import urllib.request
import urllib.response
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.plans import stored
from tidepool.sinks import http
from tidepool.sources.kafka import from_kafka_frame, kafka_options
from tidepool.sources.offsets import offsets_in_force, starting_offsets_json
from tidepool.sources.tables import read_table


def test_http_empty_input_sends_nothing(spark, scratch_dir):
    empty = spark.createDataFrame([], "line string")
    http.write_http(empty, f"file:{scratch_dir}/server", "t")
    assert not os.path.exists(f"{scratch_dir}/server/bodies")


class Server(urllib.request.HTTPHandler):
    """Answers every request in place of a server, and keeps it."""

    handler_order = 100

    def __init__(self, status: int, body: bytes = b"", headers: str = ""):
        super().__init__()
        self.status, self.body, self.headers, self.seen = status, body, headers, []

    def http_open(self, request):
        self.seen.append(request)
        # A redirect's target would answer 200.
        status = self.status if request.get_method() == "POST" else 200
        answer = urllib.response.addinfourl(io.BytesIO(self.body), email.message_from_string(self.headers), request.full_url, status)
        answer.msg = "answer"
        return answer


def sender_to(server: Server) -> http._Sender:
    # Made-up credentials for the test.
    sender = http._Sender({"url": "http://db.example:8123/", "table": "test_db.user_tbl", "user": "u", "password": "p"})
    sender.opener.add_handler(server)
    return sender


def test_http_post_request_shape():
    server = Server(200)
    sender_to(server).post(["2024-06-01\t123456\t100\t5"])
    req, = server.seen
    assert req.full_url == "http://db.example:8123/?query=INSERT+INTO+test_db.user_tbl+FORMAT+TSV"
    assert req.data == b"2024-06-01\t123456\t100\t5\n"
    assert req.get_method() == "POST"
    assert req.headers["Content-type"] == "text/plain; charset=UTF-8"
    assert req.headers["Content-length"] == str(len(req.data))
    assert req.headers["Authorization"].startswith("Basic ")


@pytest.mark.parametrize("status", [204, 301, 302, 303, 307, 308, 400, 500])
def test_http_any_other_status_fails(status):
    server = Server(status, b"table missing", "Location: http://db.example:8123/elsewhere\n\n")
    with pytest.raises(RuntimeError, match=f"HTTP {status}: table missing"):
        sender_to(server).post(["x"])
    assert len(server.seen) == 1


def test_export_round_trip(spark, data_dir):
    lines = stored.export_stored_tsv(spark, f"{data_dir}/odd")
    parsed = lines.select(F.split("line", "\t").alias("f")).select(
        F.to_date(F.col("f")[0]).alias("event_date"),
        *[F.col("f")[i].cast("bigint").alias(c) for i, c in [(1, "content_id"), (2, "view_cnt"), (3, "gift_cnt")]])
    source = read_table(spark, f"{data_dir}/odd", "content_stats").drop("seq")
    assert Counter(tuple(r) for r in parsed.collect()) == Counter(tuple(r) for r in source.collect())


@pytest.mark.parametrize("job", ["compact_stored_latest", "compact_stored_sum"])
def test_compaction_is_idempotent(spark, data_dir, scratch_dir, job):
    first = getattr(stored, job)(spark, f"{data_dir}/odd")
    os.makedirs(f"{scratch_dir}/again", exist_ok=True)
    cols = first.columns + (["seq"] if "seq" not in first.columns else [])
    src = first.withColumn("seq", F.monotonically_increasing_id()) if "seq" not in first.columns else first
    src.select(*cols).write.parquet(f"{scratch_dir}/again/content_stats.parquet")
    second = getattr(stored, job)(spark, f"{scratch_dir}/again")
    def key(df):
        return Counter(tuple(r) for r in df.select(*first.columns).collect())
    assert key(second) == key(first)


def test_kafka_options_and_columns(spark):
    opts = kafka_options("localhost:9092", "content-activity", max_offsets_per_trigger=1000,
                         min_partitions=64)
    assert opts["minPartitions"] == "64"
    assert opts["subscribe"] == "content-activity"
    assert opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    raw = spark.createDataFrame([(b"k", b"v", "t", 3, 7, None)],
                                "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp")
    assert from_kafka_frame(raw).columns == [f.name for f in schemas.MESSAGES.fields]


def test_starting_offsets_from_commits(spark, data_dir):
    commits = read_table(spark, f"{data_dir}/sf0.001", "consumer_offsets")
    spec = json.loads(starting_offsets_json(offsets_in_force(commits, "activity-loader")))
    assert spec and all(isinstance(v, int) for parts in spec.values() for v in parts.values())
    # The audit group has partitions without a commit: they start at the latest offset.
    messages = read_table(spark, f"{data_dir}/sf0.001", "event_messages")
    audit = json.loads(starting_offsets_json(offsets_in_force(commits, "activity-audit"), messages))
    committed = {(r.topic, str(r.kafka_partition)) for r in
                 offsets_in_force(commits, "activity-audit").collect()}
    all_parts = {(r.topic, str(r.kafka_partition)) for r in
                 messages.select("topic", "kafka_partition").distinct().collect()}
    for topic, part in all_parts:
        assert (audit[topic][part] == -1) == ((topic, part) not in committed)
