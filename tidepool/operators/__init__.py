"""DataFrame operators: verdicts, duplicates, fraud rules and merges."""

from tidepool.operators.dedup import drop_replays, latest_per_key, sum_per_key
from tidepool.operators.fraud import alert_all, format_alerts, small_then_large
from tidepool.operators.merge import merge_sums, upsert_latest
from tidepool.operators.partitioning import partition_by_key, spread_for_decoding
from tidepool.operators.validate import (accepted, accepted_once, classify, decode_events,
                                         exclude_content, fail_on_rejected, quarantine,
                                         to_table_rows, validate_messages)

__all__ = ["drop_replays", "latest_per_key", "sum_per_key", "alert_all", "format_alerts",
           "small_then_large", "merge_sums", "upsert_latest",
           "accepted", "accepted_once", "classify", "decode_events", "fail_on_rejected",
           "quarantine", "validate_messages", "exclude_content", "to_table_rows",
           "partition_by_key", "spread_for_decoding"]
