"""Fields and types that messages really hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.session import apply_required_conf


def json_type(value: Column) -> Column:
    """Name of the JSON type of a variant."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT<"), "object").when(kind.startswith("ARRAY<"), "array").otherwise("number"))


def count_fields(messages: DataFrame) -> DataFrame:
    """Messages per field and JSON type, with their first and last time; repeated deliveries count once.

    Fields are the keys of a payload's outermost object, as sent. Other payloads have none.
    """
    apply_required_conf(messages.sparkSession)
    text = F.col("msg_value").cast("string")
    parsed = messages.select(*schemas.DELIVERY_KEY, "kafka_ts", F.when(F.is_valid_utf8(text), F.try_parse_json(text)).alias("json"))
    entries = F.map_entries(F.when(F.schema_of_variant("json").startswith("OBJECT<"), F.col("json")).cast("map<string,variant>"))
    # Few sets of fields are in use: messages are counted by set first, then each set's fields.
    fields = F.transform(entries, lambda entry: F.struct(entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")))
    sets = parsed.select(*schemas.DELIVERY_KEY, "kafka_ts", fields.alias("fields")).distinct().groupBy("fields").agg(
        F.count("*").alias("messages"), F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"))
    return sets.select(F.inline("fields"), "messages", "first_ts", "last_ts").groupBy("field", "json_type").agg(
        F.sum("messages").alias("messages"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
