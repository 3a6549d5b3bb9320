"""Batch ingest jobs: messages to verdicts, typed rows and stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.operators import dedup, validate
from tidepool.operators.partitioning import spread_for_decoding
from tidepool.session import job_dir
from tidepool.sinks.table import read_stored, write_table
from tidepool.sources.offsets import read_from_committed_offsets
from tidepool.sources.tables import read_table

EXCLUDED = validate.DEFAULT_EXCLUDED


# SQL of the result (DuckDB dialect) for the jobs that need no payload decoding.
DROP_REPLAYS_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value
FROM event_messages
"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH in_force AS (
  SELECT topic, kafka_partition, committed_offset
  FROM consumer_offsets
  WHERE group_id = 'activity-loader'
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition
                             ORDER BY committed_at DESC, committed_offset DESC) = 1)
SELECT m.topic, m.kafka_partition, m.kafka_offset, m.kafka_ts, m.msg_key, m.msg_value
FROM event_messages m
JOIN in_force c
  ON m.topic = c.topic AND m.kafka_partition = c.kafka_partition
 AND m.kafka_offset >= c.committed_offset
"""


# SQL of the result (DuckDB dialect) of the message verdicts: a WITH-clause body
# defining ``verdicts`` (delivery columns, verdict, event_date_text, the typed
# event_date and the three counters). It reads the first flat JSON object of
# each payload with a pattern, checks its skeleton, takes the last value of a
# repeated key and applies the same verdict order as the Spark job.
_COUNTER_SQL = r"""CASE coalesce(json_type(v_{f}), 'NULL')
      WHEN 'NULL' THEN 0::BIGINT
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(v_{f}, '$'), '-?[0-9]+')
                               THEN try_cast(json_extract_string(v_{f}, '$') AS BIGINT) END
      WHEN 'BIGINT' THEN try_cast(v_{f}::VARCHAR AS BIGINT)
      WHEN 'UBIGINT' THEN try_cast(v_{f}::VARCHAR AS BIGINT)
      WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(v_{f}::VARCHAR AS DOUBLE)) AS BIGINT)
    END AS c_{f}"""

MESSAGE_VERDICTS_SQL = r"""
src AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_value,
         try(decode(msg_value)) AS txt
  FROM event_messages),
cut AS (
  SELECT *,
    regexp_extract(txt, '^[ \t\n\r]*(\{(?:[^{}\[\]"]|"(?:[^"\\]|\\.)*")*\})', 1) AS o,
    coalesce(regexp_matches(txt, '^[ \t\n\r]*null([^A-Za-z0-9_]|$)'), false) AS is_null
  FROM src),
tokens AS (
  SELECT *,
    regexp_replace(regexp_replace(regexp_replace(o, '"(?:[^"\\]|\\.)*"', 's', 'g'),
                                  '-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?', 'n', 'g'),
                   '[ \t\n\r]+', '', 'g') AS skeleton
  FROM cut),
parsed AS (
  SELECT *,
    o <> '' AND json_valid(o)
      AND regexp_full_match(skeleton, '\{(s:[sn]|s:true|s:false|s:null)?(,s:(?:[sn]|true|false|null))*\}')
      AS well_formed,
    CASE WHEN o <> '' AND json_valid(o) THEN list_reverse(json_keys(o)) END AS rkeys,
    CASE WHEN o <> '' AND json_valid(o) THEN list_reverse(json_extract(o, '$.*')) END AS rvals
  FROM tokens),
fields AS (
  SELECT *,
    rvals[list_position(rkeys, 'content_id')] AS v_content_id,
    rvals[list_position(rkeys, 'view_cnt')] AS v_view_cnt,
    rvals[list_position(rkeys, 'gift_cnt')] AS v_gift_cnt,
    rvals[list_position(rkeys, 'event_date')] AS v_event_date
  FROM parsed),
typed AS (
  SELECT *,
    well_formed AND list_has_all(['event_date', 'content_id', 'view_cnt', 'gift_cnt'], rkeys) AS keys_ok,
    coalesce(json_type(v_event_date), 'NULL') IN ('VARCHAR', 'NULL') AS date_ok,
    CASE WHEN json_type(v_event_date) = 'VARCHAR' THEN json_extract_string(v_event_date, '$') END AS event_date_text,
    {COUNTERS}
  FROM fields),
decoded AS (
  SELECT *,
    NOT is_null AND keys_ok AND date_ok AND c_content_id IS NOT NULL AND c_view_cnt IS NOT NULL
      AND c_gift_cnt IS NOT NULL AS decodable,
    CASE WHEN regexp_full_match(event_date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          AND NOT starts_with(event_date_text, '0000-')
         THEN CAST(try_strptime(event_date_text, '%Y-%m-%d') AS DATE) END AS day
  FROM typed),
verdicts AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_value,
    CASE WHEN is_null THEN 'skipped'
         WHEN NOT decodable THEN 'rejected'
         WHEN c_content_id = 1234 THEN 'excluded'
         WHEN day IS NULL THEN 'rejected'
         WHEN c_content_id < 0 OR c_view_cnt < 0 OR c_gift_cnt < 0 THEN 'rejected'
         ELSE 'accepted' END AS verdict,
    CASE WHEN decodable THEN event_date_text END AS event_date_text,
    day AS event_date,
    CASE WHEN decodable THEN c_content_id END AS content_id,
    CASE WHEN decodable THEN c_view_cnt END AS view_cnt,
    CASE WHEN decodable THEN c_gift_cnt END AS gift_cnt
  FROM decoded)
""".replace("{COUNTERS}", ",\n    ".join(
    _COUNTER_SQL.replace("{f}", f) for f in ("content_id", "view_cnt", "gift_cnt")))

DECODE_EVENTS_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL}
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, event_date_text AS event_date,
       content_id, view_cnt, gift_cnt
FROM verdicts WHERE verdict <> 'skipped' AND content_id IS NOT NULL
"""

INGEST_EVENTS_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL}
SELECT event_date, content_id, view_cnt, gift_cnt FROM verdicts WHERE verdict = 'accepted'
"""

TOP_CONTENTS_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL},
once AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, content_id, view_cnt FROM verdicts WHERE verdict = 'accepted'),
windows AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, kafka_ts) - INTERVAL 10 MINUTE * step AS window_start, content_id, CAST(sum(view_cnt) AS BIGINT) AS view_cnt
  FROM once, range(6) AS steps(step) GROUP BY ALL)
SELECT window_start, rank() OVER (PARTITION BY window_start ORDER BY view_cnt DESC) AS position, content_id, view_cnt
FROM windows
WHERE window_start + INTERVAL 70 MINUTE <= (SELECT max(kafka_ts) FROM event_messages)
QUALIFY position <= 10 AND view_cnt >= 1
"""

INGEST_EVENTS_ONCE_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL}
SELECT event_date, content_id, view_cnt, gift_cnt FROM (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, event_date, content_id, view_cnt, gift_cnt
  FROM verdicts WHERE verdict = 'accepted')
"""

INGEST_LATEST_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL}
SELECT event_date, content_id, view_cnt, gift_cnt FROM verdicts WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY event_date, content_id
                           ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""

INGEST_SUMMED_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL}
SELECT event_date, content_id, CAST(sum(view_cnt) AS BIGINT) AS view_cnt,
       CAST(sum(gift_cnt) AS BIGINT) AS gift_cnt
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, event_date, content_id, view_cnt, gift_cnt
      FROM verdicts WHERE verdict = 'accepted')
GROUP BY event_date, content_id
"""

SUM_PER_KEY_SQL = f"""
WITH {MESSAGE_VERDICTS_SQL}
SELECT event_date, content_id, CAST(sum(view_cnt) AS BIGINT) AS view_cnt,
       CAST(sum(gift_cnt) AS BIGINT) AS gift_cnt
FROM verdicts WHERE verdict = 'accepted'
GROUP BY event_date, content_id
"""


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread_for_decoding(read_table(spark, source_dir, "event_messages"))


def narrow_classified(messages: DataFrame, excluded_ids: Iterable[int]) -> DataFrame:
    """Classified messages keeping the raw value only where it is rejected.

    Decoding is spread over all cores first when the input has few splits.
    """
    c = validate.classify(messages, excluded_ids)
    return c.withColumn("msg_value",
                        F.when(F.col("verdict") == "rejected", F.col("msg_value")))


def load(messages: DataFrame, table_path: str, quarantine_path: str,
         shape: Callable[[DataFrame], DataFrame] = lambda rows: rows.select(*schemas.STORED_COLUMNS),
         once: bool = False, excluded_ids: Iterable[int] = EXCLUDED) -> None:
    """Classify messages, store the shaped accepted rows, quarantine the rest."""
    store(narrow_classified(messages, excluded_ids), table_path, quarantine_path, shape, once)


def store(classified: DataFrame, table_path: str, quarantine_path: str,
          shape: Callable[[DataFrame], DataFrame], once: bool = False) -> None:
    """Store the shaped accepted rows of classified messages, quarantine the rejected ones.

    ``shape`` turns accepted rows (stored columns plus the delivery identity)
    into the table's rows. The classified rows are decoded once and kept
    (memory, then disk) for the two writes; if an executor is lost its
    blocks are recomputed from the source. ``once`` keeps each delivery a
    single time. Both outputs are overwritten, so a rerun replaces them.
    """
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = validate.accepted(classified, with_delivery=True)
        if once:
            rows = rows.distinct()
        write_table(shape(rows), table_path)
        rejected = validate.quarantine(classified)
        if once:
            rejected = rejected.distinct()
        rejected.hint("rebalance").write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()


def stored_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*schemas.STORED_COLUMNS)


def _run(spark: SparkSession, source_dir: str, job: str, output_dir: str | None,
         shape: Callable[[DataFrame], DataFrame], once: bool,
         excluded_ids: Iterable[int]) -> DataFrame:
    out = output_dir or job_dir(spark, job)
    load(_messages(spark, source_dir), f"{out}/table", f"{out}/quarantine", shape, once, excluded_ids)
    return read_stored(spark, f"{out}/table")


def ingest_events(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Load accepted messages into the date-partitioned table (plain append).

    Every accepted message is stored, a repeated message each time it
    occurs; rejected messages go to the quarantine with raw value and reason.
    """
    return _run(spark, source_dir, "ingest_events", output_dir, stored_rows, False, excluded_ids)


def ingest_events_strict(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Ingest that fails on the first rejected message instead of quarantining."""
    out = output_dir or job_dir(spark, "ingest_events_strict")
    classified = validate.classify(_messages(spark, source_dir), excluded_ids)
    rows = validate.fail_on_rejected(classified)
    write_table(rows, f"{out}/table")
    return read_stored(spark, f"{out}/table")


def ingest_events_once(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Load accepted messages storing each delivery once.

    A consumer re-read repeats deliveries (same topic, partition, offset);
    they are stored once. Producer retries are new deliveries and stay.
    """
    return _run(spark, source_dir, "ingest_events_once", output_dir, stored_rows, True, excluded_ids)


def newest_counters(rows: DataFrame) -> DataFrame:
    """Counters of the newest row per (event_date, content_id) by producer time."""
    return dedup.latest_per_key(rows, schemas.TABLE_KEY,
                                ["kafka_ts", "kafka_partition", "kafka_offset"],
                                ["view_cnt", "gift_cnt"])


def ingest_latest(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Replacing-style table: one row per day and content, newest counters.

    Newest means greatest kafka_ts, then kafka_partition, then kafka_offset;
    the producer time decides, not the order of the input.
    """
    return _run(spark, source_dir, "ingest_latest", output_dir, newest_counters, False, excluded_ids)


def ingest_summed(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Summing-style table with each delivery counted once."""
    return _run(spark, source_dir, "ingest_summed", output_dir, dedup.sum_per_key, True,
                excluded_ids)


def sum_per_key(spark: SparkSession, source_dir: str,
                excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """Daily sums per content over every stored row, repeated deliveries included."""
    rows = validate.accepted(validate.classify(_messages(spark, source_dir), excluded_ids))
    return dedup.sum_per_key(rows)


def validate_messages(spark: SparkSession, source_dir: str,
                      excluded_ids: Iterable[int] = EXCLUDED) -> DataFrame:
    """The ingest verdict and reason of every delivered message."""
    return validate.validate_messages(_messages(spark, source_dir), excluded_ids)


def decode_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every decodable message as a typed user event with its delivery identity."""
    return validate.decode_events(_messages(spark, source_dir))


def drop_replays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The message table with each delivery exactly once."""
    return dedup.drop_replays(_messages(spark, source_dir))


def resume_from_committed_offsets(spark: SparkSession, source_dir: str,
                                  group: str = "activity-loader") -> DataFrame:
    """The records a restarted consumer group reads, from its offsets in force."""
    return read_from_committed_offsets(_messages(spark, source_dir),
                                       read_table(spark, source_dir, "consumer_offsets"), group)
