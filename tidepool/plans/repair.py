"""Finding and repairing differences between the topic and the destination table.

Delivery is not exactly-once, so records can be lost, doubled or rejected though
they are sound. These jobs compare the table with the topic, load days afresh, and
recover rejected messages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.operators import validate
from tidepool.operators.partitioning import spread_for_decoding
from tidepool.operators.reconcile import differences
from tidepool.operators.recovery import with_plain_payload
from tidepool.plans.ingest import EXCLUDED, MESSAGE_VERDICTS_SQL, narrow_classified
from tidepool.session import job_dir
from tidepool.sinks.table import read_stored, replace_days, write_table
from tidepool.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2025, 3, 1), dt.date(2025, 3, 31)

_TOPIC_ROWS_SQL = """
topic_rows AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, event_date, content_id, view_cnt, gift_cnt
  FROM verdicts WHERE verdict = 'accepted')
"""

# SQL of the result (DuckDB dialect): each day and content whose rows or totals differ.
RECONCILE_STORED_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL}, {_TOPIC_ROWS_SQL},
topic_side AS (
  SELECT event_date, content_id, count(*) AS n, sum(view_cnt) AS views, sum(gift_cnt) AS gifts FROM topic_rows GROUP BY ALL),
stored_side AS (
  SELECT event_date, content_id, count(*) AS n, sum(view_cnt) AS views, sum(gift_cnt) AS gifts FROM content_stats GROUP BY ALL)
SELECT event_date, content_id,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN t.n IS NULL THEN 'extra' ELSE 'different' END AS status,
       CAST(coalesce(t.n, 0) AS BIGINT) AS topic_rows, CAST(coalesce(t.views, 0) AS BIGINT) AS topic_view_cnt,
       CAST(coalesce(t.gifts, 0) AS BIGINT) AS topic_gift_cnt, CAST(coalesce(s.n, 0) AS BIGINT) AS stored_rows,
       CAST(coalesce(s.views, 0) AS BIGINT) AS stored_view_cnt, CAST(coalesce(s.gifts, 0) AS BIGINT) AS stored_gift_cnt
FROM topic_side t FULL JOIN stored_side s USING (event_date, content_id)
WHERE (t.n, t.views, t.gifts) IS DISTINCT FROM (s.n, s.views, s.gifts)
"""

# SQL of the result (DuckDB dialect) for the default period.
RELOAD_DAYS_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL}, {_TOPIC_ROWS_SQL}
SELECT event_date, content_id, view_cnt, gift_cnt FROM topic_rows WHERE event_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'
UNION ALL
SELECT event_date, content_id, view_cnt, gift_cnt FROM content_stats WHERE event_date NOT BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'
"""


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread_for_decoding(read_table(spark, source_dir, "event_messages"))


def reload_table(messages: DataFrame, table: str, quarantine: str, first_day: dt.date, last_day: dt.date,
                 excluded_ids: Iterable[int] = EXCLUDED) -> None:
    """Load the days of a period afresh from ``messages`` in place of what ``table`` has.

    The payload's date decides, and each delivery counts once. Days of the period without
    accepted messages end empty; other days are left as they are. Rejected messages go to
    ``quarantine``. Running it again changes nothing, also after a run that stopped half-way.
    """
    spark = messages.sparkSession
    classified = narrow_classified(messages, excluded_ids)
    wanted = (F.col("verdict") == "rejected") | (F.col("verdict") == "accepted") & F.col("event_date").between(first_day, last_day)
    staged = f"{job_dir(spark, 'reload_table')}/rows"
    validate.select_where(classified, wanted, classified.columns).distinct().write.parquet(staged)
    rows = spark.read.schema(classified.schema).parquet(staged)
    replace_days(rows.where("verdict = 'accepted'").select(*schemas.STORED_COLUMNS), table, first_day, last_day)
    rows.where("verdict = 'rejected'").select([field.name for field in schemas.QUARANTINE.fields]).write.mode("overwrite").parquet(quarantine)


def reload_days(spark: SparkSession, source_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY,
                excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """The stored table after a period was loaded afresh from the topic.

    The table is first laid out by day in a folder of this run.
    """
    out = job_dir(spark, "reload_days")
    write_table(read_table(spark, source_dir, "content_stats").select(*schemas.STORED_COLUMNS), f"{out}/table")
    reload_table(_messages(spark, source_dir), f"{out}/table", f"{out}/quarantine", first_day, last_day, excluded_ids)
    return read_stored(spark, f"{out}/table")


def reconcile_stored(spark: SparkSession, source_dir: str, excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Each day and content for which topic and stored table differ in rows or totals."""
    delivered = validate.accepted_once(validate.classify(_messages(spark, source_dir), excluded_ids))
    return differences(delivered, read_table(spark, source_dir, "content_stats"))


def recover_rejected(spark: SparkSession, source_dir: str, excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Rejected deliveries that are sound by milder rules, with their typed fields.

    They are appended to a table partitioned by day; the others stay in quarantine with
    the value as sent and the first reason.
    """
    out = job_dir(spark, "recover_rejected")
    rejected = validate.quarantine(validate.classify(_messages(spark, source_dir), excluded_ids)).distinct()
    again = with_plain_payload(rejected).withColumnsRenamed({"reason": "first_reason"})
    judged = validate.classify(again, excluded_ids, keep=("sent_value", "first_reason"))
    judged.write.parquet(f"{out}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{out}/judged")
    found = judged.where("verdict = 'accepted'").select(*schemas.DELIVERY_KEY, *schemas.STORED_COLUMNS)
    write_table(found, f"{out}/table", mode="append")
    (judged.where("verdict <> 'accepted'").select(
        *schemas.DELIVERY_KEY, "kafka_ts", F.col("sent_value").alias("msg_value"), F.col("first_reason").alias("reason"))
     .write.parquet(f"{out}/quarantine"))
    return read_stored(spark, f"{out}/table", found.schema)
