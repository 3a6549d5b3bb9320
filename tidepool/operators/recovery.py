"""Reading rejected messages again by milder rules.

Sound messages are rejected for added fields, names in another case, and dates with
spaces around or a time behind. The milder rules read the payload key by key in the
order sent, take the four known names in any case, and put the values back into
the producers' form, which the usual decoding then judges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.functions.payload import COUNTER_FIELDS, DATE_FIELD, exact_integer, last_number

DATE_WITH_TIME = r"^ *([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *\z"


def plain_payload(text: Column, entries: str = "entries_") -> Column:
    """The payload as text in the producers' form, from the entries of its object in order; null if it can't be one.

    A value keeps its type, so that the usual rules decide on it. Numbers with an exponent
    are written out, as their digits are known here.
    """
    def value(name: str) -> Column:
        matching = F.filter(entries, lambda entry: F.translate(entry["key"], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz") == name)
        return F.try_element_at(matching, F.lit(-1))["value"]

    def member(name: str) -> Column:
        found = value(name)
        kind = F.schema_of_variant(found)
        written = F.to_json(found)
        if name == DATE_FIELD:
            plain = F.regexp_extract(F.try_variant_get(found, "$", "string"), DATE_WITH_TIME, 1)
            written = F.when((kind == "STRING") & (plain != ""), F.concat(F.lit('"'), plain, F.lit('"'))).otherwise(written)
        else:
            # Numbers within added fields could be mistaken for the field's own.
            whole = F.when(F.regexp_count(text, F.lit(r"[{\[]")) == 1, exact_integer(last_number(text, name, any_case=True))).otherwise(
                F.try_variant_get(found, "$", "bigint"))
            written = F.when(kind == "DOUBLE", F.coalesce(whole.cast("string"), F.lit('"too large"'))).otherwise(written)
        return F.concat(F.lit(f'"{name}":'), F.coalesce(written, F.lit("null")))

    content = F.schema_of_variant(value("content_id"))
    return F.when(content.isNotNull() & (content != "VOID"),
                  F.concat(F.lit("{"), F.concat_ws(",", *(member(name) for name in (DATE_FIELD, *COUNTER_FIELDS))), F.lit("}")))


def with_plain_payload(rejected: DataFrame) -> DataFrame:
    """Rejected messages with ``msg_value`` in the producers' form, and the value as sent in ``sent_value``."""
    text = F.col("msg_value").cast("string")
    # Only what parses strictly is an object; from_json alone would also take single quotes.
    strict = F.when(F.is_valid_utf8(text) & F.try_parse_json(text).isNotNull(), text)
    entries = F.map_entries(F.from_json(strict, "map<string,variant>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))
    return rejected.withColumn("entries_", entries).select(
        *schemas.DELIVERY_KEY, "kafka_ts", F.lit(None).cast("binary").alias("msg_key"),
        plain_payload(text).cast("binary").alias("msg_value"), F.col("msg_value").alias("sent_value"), "reason")
