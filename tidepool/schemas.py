"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Raw records of the activity topic, as a consumer dump or a Kafka stream.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

DELIVERY_KEY = ["topic", "kafka_partition", "kafka_offset"]

# Card transactions as the fraud detector receives them.
TRANSACTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp_ms", T.LongType()),
])

# The destination table: daily counters per content.
STORED = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("content_id", T.LongType()),
    T.StructField("view_cnt", T.LongType()),
    T.StructField("gift_cnt", T.LongType()),
])
STORED_COLUMNS = [f.name for f in STORED.fields]
TABLE_KEY = ["event_date", "content_id"]

# The destination table as loaded, with its load number.
CONTENT_STATS = T.StructType(STORED.fields + [T.StructField("seq", T.LongType())])

# Commit log of consumer groups.
CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Rejected messages kept aside with their raw value and the reason.
QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

ALERTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("alert", T.StringType()),
])
