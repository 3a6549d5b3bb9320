"""Plan shapes that keep the jobs fast on large inputs."""

from __future__ import annotations

from tidepool.operators import dedup, fraud, validate
from tidepool.plans import ingest, monitor
from tidepool.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_payload_is_parsed_once_per_row(spark, data_dir):
    rows = validate.accepted(validate.classify(read_table(spark, f"{data_dir}/sf0.001", "event_messages")))
    summed = dedup.sum_per_key(rows)
    text = optimized(summed)
    assert text.count("parseJson") == 1
    assert text.count("schemaOfVariant(_json") == 1


def test_fraud_rule_has_no_account_window_and_no_broadcast(spark, data_dir):
    tx = read_table(spark, f"{data_dir}/sf0.01", "account_transactions")
    text = plan(fraud.small_then_large(tx))
    assert "Window" not in text
    assert "BroadcastExchange" not in text
    assert "SortMergeJoin" in text and "LeftSemi" in text


def test_committed_offsets_are_broadcast_after_counting(spark, data_dir):
    text = plan(ingest.resume_from_committed_offsets(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_hash_aggregates_where_buffers_allow(spark, data_dir):
    messages = read_table(spark, f"{data_dir}/sf0.01", "event_messages")
    assert "SortAggregate" not in plan(dedup.drop_replays(messages))
    stats = read_table(spark, f"{data_dir}/sf0.01", "content_stats")
    latest = dedup.latest_per_key(stats, ["event_date", "content_id"], ["seq"], ["view_cnt", "gift_cnt"])
    assert "SortAggregate" not in plan(latest)


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(monitor.consumer_lag(spark, f"{data_dir}/sf0.01"))
    scans = [line for line in text.splitlines() if "event_messages" in line and "ReadSchema" in line]
    assert scans and all("msg_value" not in s and "msg_key" not in s for s in scans)
    tx = read_table(spark, f"{data_dir}/sf0.01", "account_transactions")
    assert "PushedFilters: [IsNotNull(amount), GreaterThanOrEqual(amount,500.0)" in plan(fraud.small_then_large(tx))
