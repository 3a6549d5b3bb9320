"""Message verdicts, decoding and the rows the ingest job stores.

Each delivered message gets one verdict, the first that applies:

* ``skipped``  - the payload is the JSON literal ``null``;
* ``rejected`` - NULL, empty or undecodable payload;
* ``excluded`` - its content id is excluded (content 1234 by default);
* ``rejected`` - the date is not ``yyyy-M-d`` of a real day, or a number is
  negative (the destination's columns are a date and unsigned integers);
* ``accepted`` - stored.

All of it is narrow (no shuffle) until a caller removes repeated deliveries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.functions.payload import decode_payload, strict_date, verdict_columns
from tidepool.session import apply_required_conf

DEFAULT_EXCLUDED = (1234,)


def classify(messages: DataFrame, excluded_ids: Iterable[int] = DEFAULT_EXCLUDED,
             keep: Iterable[str] = ()) -> DataFrame:
    """Messages with their verdict, reason and typed fields, and the columns to ``keep``.

    Output columns: the delivery identity (topic, kafka_partition,
    kafka_offset, kafka_ts), msg_value, verdict, reason, event_date_text
    (the date string as sent), event_date (DATE or NULL), content_id,
    view_cnt and gift_cnt (BIGINT, NULL when undecodable).
    """
    apply_required_conf(messages.sparkSession)
    decoded = decode_payload(messages, "msg_value")
    verdict, reason, day = verdict_columns(list(excluded_ids))
    decoded = decoded.withColumns({"_verdict": verdict, "_reason": reason, "_day": day})
    return decoded.select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_value",
        F.col("_verdict").alias("verdict"),
        F.col("_reason").alias("reason"),
        F.col("_event_date").alias("event_date_text"),
        F.col("_day").alias("event_date"),
        F.col("_content_id").alias("content_id"),
        F.col("_view_cnt").alias("view_cnt"),
        F.col("_gift_cnt").alias("gift_cnt"),
        *keep,
    )


def select_where(df: DataFrame, condition: Column, columns: list[str | Column]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds, decoding once per row.

    A plain ``where`` on a verdict would be pushed by the optimizer below the
    projections that compute it, repeating the JSON parse inside the
    predicate. Emitting the wanted rows from a generator (``inline`` of a
    one-element array, or of NULL to drop the row) keeps the predicate in
    the same projection as the decoded fields.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*fields)))))


def validate_messages(messages: DataFrame,
                      excluded_ids: Iterable[int] = DEFAULT_EXCLUDED) -> DataFrame:
    """One verdict per distinct delivery (topic, kafka_partition, kafka_offset).

    Copies of a delivery are identical, so their verdicts are too; the
    shuffle that removes them carries only the key, verdict and reason.
    """
    return (classify(messages, excluded_ids)
            .select(*schemas.DELIVERY_KEY, "verdict", "reason")
            .distinct())


def decode_events(messages: DataFrame) -> DataFrame:
    """Typed user events for every decodable delivery, without filtering.

    No content id, date text or negative counter removes a row; the JSON
    literal null and undecodable payloads give no row.
    """
    decodable = (F.col("verdict") != "skipped") & F.col("content_id").isNotNull()
    return select_where(classify(messages, ()), decodable,
                        [*schemas.DELIVERY_KEY, "kafka_ts",
                         F.col("event_date_text").alias("event_date"),
                         "content_id", "view_cnt", "gift_cnt"]).distinct()


def accepted(classified: DataFrame, with_delivery: bool = False) -> DataFrame:
    """Stored rows from classified messages: accepted verdicts only."""
    cols = list(schemas.STORED_COLUMNS)
    if with_delivery:
        cols = schemas.DELIVERY_KEY + ["kafka_ts"] + cols
    return select_where(classified, F.col("verdict") == "accepted", cols)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected messages with their delivery identity, raw value and reason."""
    return select_where(classified, F.col("verdict") == "rejected",
                        [f.name for f in schemas.QUARANTINE.fields])


def fail_on_rejected(classified: DataFrame) -> DataFrame:
    """Keep accepted rows, raising an error when any message is rejected.

    The check and the filter are one expression, so the optimizer cannot
    drop or reorder it: every message is checked, including those whose
    content would be excluded. Returns the stored columns.
    """
    check = (F.when(F.col("verdict") == "rejected",
                    F.raise_error(F.concat(
                        F.lit("rejected message at "), F.col("topic"), F.lit("/"),
                        F.col("kafka_partition").cast("string"), F.lit("@"),
                        F.col("kafka_offset").cast("string"), F.lit(": "),
                        F.col("reason"))).cast("boolean"))
             .otherwise(F.col("verdict") == "accepted"))
    return select_where(classified, check, list(schemas.STORED_COLUMNS))


def accepted_once(classified: DataFrame) -> DataFrame:
    """Accepted rows, one per distinct delivery, with the delivery columns.

    Repeated deliveries are identical, so ``distinct`` over the narrow typed
    rows removes them with a hash aggregate (partial aggregation first).
    """
    return accepted(classified, with_delivery=True).distinct()


def exclude_content(events: DataFrame, excluded_ids: Iterable[int] = DEFAULT_EXCLUDED) -> DataFrame:
    """Typed events without the excluded content ids (a NULL id is kept)."""
    ids = list(excluded_ids)
    if not ids:
        return events
    return events.where(~F.coalesce(F.col("content_id").isin(ids), F.lit(False)))


def to_table_rows(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded events into stored rows and rows that cannot be stored.

    Stored rows carry ``event_date`` as the DATE its ``yyyy-M-d`` text names
    and no negative number (the destination's columns are unsigned). The
    second frame keeps the other events with a ``reason``.
    """
    day = strict_date(F.col("event_date"))
    negative = (F.col("content_id") < 0) | (F.col("view_cnt") < 0) | (F.col("gift_cnt") < 0)
    reason = (F.when(day.isNull(), F.concat(F.lit("bad event_date: "),
                                            F.coalesce(F.col("event_date"), F.lit("NULL"))))
              .when(negative, F.lit("negative number")))
    checked = events.withColumns({"_day": day, "_reason": reason})
    stored = select_where(checked, F.col("_reason").isNull(),
                          [F.col("_day").alias("event_date"), "content_id", "view_cnt", "gift_cnt"])
    bad = select_where(checked, F.col("_reason").isNotNull(),
                       [c for c in events.columns] + [F.col("_reason").alias("reason")])
    return stored, bad
