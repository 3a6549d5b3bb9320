"""Jobs over the destination table: export, compaction and merges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.functions.text import tsv_line
from tidepool.operators import dedup, merge, validate
from tidepool.operators.charts import daily_charts
from tidepool.operators.partitioning import spread_for_decoding
from tidepool.plans.ingest import MESSAGE_VERDICTS_SQL
from tidepool.session import job_dir
from tidepool.sinks.table import read_lines, read_stored, write_lines, write_table
from tidepool.sources.tables import read_table

EXCLUDED = validate.DEFAULT_EXCLUDED


# SQL of the result (DuckDB dialect) over the content_stats table.
EXPORT_STORED_TSV_SQL = """
SELECT strftime(event_date, '%Y-%m-%d') || chr(9) || CAST(content_id AS VARCHAR) || chr(9)
       || CAST(view_cnt AS VARCHAR) || chr(9) || CAST(gift_cnt AS VARCHAR) AS line
FROM content_stats
"""

COMPACT_STORED_LATEST_SQL = """
SELECT event_date, content_id, view_cnt, gift_cnt, seq
FROM content_stats
QUALIFY row_number() OVER (PARTITION BY event_date, content_id ORDER BY seq DESC) = 1
"""

WEEKLY_CHART_SQL = """
WITH newest AS (
  SELECT event_date, content_id, view_cnt, gift_cnt FROM content_stats WHERE content_id <> 1234
  QUALIFY row_number() OVER (PARTITION BY event_date, content_id ORDER BY seq DESC) = 1),
days AS (
  SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS chart_date
  FROM content_stats),
sums AS (
  SELECT chart_date, content_id, CAST(sum(view_cnt) AS BIGINT) AS view_cnt, CAST(sum(gift_cnt) AS BIGINT) AS gift_cnt
  FROM days JOIN newest ON event_date BETWEEN chart_date - 6 AND chart_date
  GROUP BY chart_date, content_id),
chart AS (
  SELECT *, rank() OVER (PARTITION BY chart_date ORDER BY view_cnt DESC) AS position
  FROM sums QUALIFY position <= 100 AND view_cnt >= 1)
SELECT c.*, p.position AS previous_position
FROM chart c LEFT JOIN chart p ON p.content_id = c.content_id AND p.chart_date = c.chart_date - 1
"""

COMPACT_STORED_SUM_SQL = """
SELECT event_date, content_id,
       CAST(sum(view_cnt) AS BIGINT) AS view_cnt, CAST(sum(gift_cnt) AS BIGINT) AS gift_cnt
FROM content_stats
GROUP BY event_date, content_id
"""


UPSERT_LATEST_INTO_STORED_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL},
candidates AS (
  SELECT event_date, content_id, view_cnt, gift_cnt,
         1 AS src, kafka_ts, kafka_partition, CAST(kafka_offset AS BIGINT) AS o
  FROM verdicts WHERE verdict = 'accepted'
  UNION ALL
  SELECT event_date, content_id, view_cnt, gift_cnt, 0, NULL, NULL, seq FROM content_stats)
SELECT event_date, content_id, view_cnt, gift_cnt FROM candidates
QUALIFY row_number() OVER (PARTITION BY event_date, content_id
                           ORDER BY src DESC, kafka_ts DESC, kafka_partition DESC, o DESC) = 1
"""

MERGE_SUMS_INTO_STORED_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL},
new_rows AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, event_date, content_id, view_cnt, gift_cnt
  FROM verdicts WHERE verdict = 'accepted'),
all_rows AS (
  SELECT event_date, content_id, view_cnt, gift_cnt FROM content_stats
  UNION ALL
  SELECT event_date, content_id, view_cnt, gift_cnt FROM new_rows)
SELECT event_date, content_id, CAST(sum(view_cnt) AS BIGINT) AS view_cnt,
       CAST(sum(gift_cnt) AS BIGINT) AS gift_cnt
FROM all_rows GROUP BY event_date, content_id
"""


def _stored(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "content_stats")


def tsv_lines(stored: DataFrame) -> DataFrame:
    """One TSV line per stored row in the insert statement's column order."""
    return stored.select(tsv_line(F.col("event_date"), F.col("content_id"),
                                  F.col("view_cnt"), F.col("gift_cnt")).alias("line"))


def export_stored_tsv(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Export the destination table as TSV text files; returns the lines."""
    out = output_dir or job_dir(spark, "export_stored_tsv")
    write_lines(tsv_lines(_stored(spark, source_dir)), f"{out}/tsv")
    return read_lines(spark, f"{out}/tsv")


def compact_stored_latest(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Rewrite the table keeping the most recently inserted row per key."""
    out = output_dir or job_dir(spark, "compact_stored_latest")
    latest = dedup.latest_per_key(_stored(spark, source_dir), schemas.TABLE_KEY, ["seq"],
                                  ["view_cnt", "gift_cnt", "seq"])
    write_table(latest, f"{out}/table")
    return read_stored(spark, f"{out}/table", schemas.CONTENT_STATS)


def compact_stored_sum(spark: SparkSession, source_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Rewrite the table summing the counters of repeated keys."""
    out = output_dir or job_dir(spark, "compact_stored_sum")
    write_table(dedup.sum_per_key(_stored(spark, source_dir)), f"{out}/table")
    return read_stored(spark, f"{out}/table")


def _new_rows(spark: SparkSession, source_dir: str, excluded_ids: Iterable[int]) -> DataFrame:
    messages = spread_for_decoding(read_table(spark, source_dir, "event_messages"))
    return validate.accepted(validate.classify(messages, excluded_ids), with_delivery=True)


def upsert_latest_into_stored(spark: SparkSession, source_dir: str,
                              output_dir: str | None = None,
                              excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Merge new messages so each key keeps only its newest counters."""
    out = output_dir or job_dir(spark, "upsert_latest_into_stored")
    merged = merge.upsert_latest(_stored(spark, source_dir),
                                 _new_rows(spark, source_dir, excluded_ids))
    write_table(merged, f"{out}/table")
    return read_stored(spark, f"{out}/table")


def merge_sums_into_stored(spark: SparkSession, source_dir: str,
                           output_dir: str | None = None,
                           excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Add new counters (each delivery once) to the stored counters per key."""
    out = output_dir or job_dir(spark, "merge_sums_into_stored")
    new = _new_rows(spark, source_dir, excluded_ids).distinct()
    write_table(merge.merge_sums(_stored(spark, source_dir), new), f"{out}/table")
    return read_stored(spark, f"{out}/table")


def weekly_chart(spark: SparkSession, source_dir: str, excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """For every day, the 100 most viewed contents of the last seven days and their positions the day before."""
    stats = read_table(spark, source_dir, "content_stats")
    newest = dedup.latest_per_key(validate.exclude_content(stats, excluded_ids), schemas.TABLE_KEY, ["seq"], ["view_cnt", "gift_cnt"])
    return daily_charts(newest, stats.agg(F.max("event_date")).first()[0])
