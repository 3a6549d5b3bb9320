"""Fraud rules on card transactions.

:func:`small_then_large` flags a large transaction (amount >= ``large``)
that follows a small one (amount <= ``small``) on the same account within
``within_ms`` milliseconds. Per account, rows are ordered by
``(timestamp_ms, seq)``; a small row S precedes a large row L when S comes
first in that order. Rows in between do not matter, one S may flag many
rows, and each L is reported once. NaN is neither small nor large.

The plan avoids a window over whole accounts (one busy account would
become one task): time is cut into buckets ``within_ms`` wide, the small
rows are reduced to two numbers per (account, bucket) and each large row
is checked against its own bucket and the one before, with a semi join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import alert_text

SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
WITHIN_MS = 60_000


def is_small(amount: Column, small: float) -> Column:
    return (amount <= F.lit(small)) & ~F.isnan(amount)


def is_large(amount: Column, large: float) -> Column:
    # Spark orders NaN above every number, so NaN >= large needs the guard.
    return (amount >= F.lit(large)) & ~F.isnan(amount)


def time_bucket(ts: str, width: int) -> Column:
    """floor(ts / width) for BIGINT column ``ts``, in exact integer arithmetic.

    ``pmod`` keeps negative times in the right bucket and ``div`` is integral
    division, so no value passes through a double.
    """
    return F.expr(f"(`{ts}` - pmod(`{ts}`, {int(width)}L)) div {int(width)}L")


# Within one bucket a row's place in (timestamp_ms, seq) order fits one
# DECIMAL(38,0): (timestamp_ms - bucket start) * 10^20 + (seq + 2^63), as
# long as the bucket is narrower than 10^18 ms. A decimal minimum keeps the
# per-bucket aggregate a hash aggregate; wider buckets compare structs.
_SEQ_SPAN = "100000000000000000000"
_SEQ_SHIFT = "9223372036854775808"
_MAX_PACKED_WIDTH = 10 ** 18


def _place_in_bucket(width: int, ts: str = "timestamp_ms", seq: str = "seq",
                     bucket: str = "_b") -> Column:
    return F.expr(f"CAST(`{ts}` - `{bucket}` * {width}L AS DECIMAL(38,0)) * "
                  f"CAST({_SEQ_SPAN} AS DECIMAL(38,0)) + "
                  f"(CAST(`{seq}` AS DECIMAL(38,0)) + CAST({_SEQ_SHIFT} AS DECIMAL(38,0)))")


def small_then_large(transactions: DataFrame, small: float = SMALL_AMOUNT,
                     large: float = LARGE_AMOUNT, within_ms: int = WITHIN_MS) -> DataFrame:
    """Large transactions preceded by a small one within ``within_ms``.

    Output: the flagged rows, columns unchanged, one row per flagged row.

    With buckets of width w = max(within_ms, 1), a qualifying S lies in L's
    bucket b or in b - 1. Within bucket b any earlier S qualifies, so only
    the first small row of the bucket, by (timestamp_ms, seq), is needed;
    from bucket b - 1 only the latest small time is needed. Both are
    aggregates per (account, bucket), so the work grows with the number of
    active buckets, never with the size of one account.
    """
    width = max(int(within_ms), 1)
    cols = transactions.columns
    tx = transactions.withColumn("_b", time_bucket("timestamp_ms", width))
    packed = width < _MAX_PACKED_WIDTH
    if packed:
        tx = tx.withColumn("_place", _place_in_bucket(width))
        place = F.col("_place")
    else:
        place = F.struct("timestamp_ms", "seq")
    smalls = tx.where(is_small(F.col("amount"), small))
    per_bucket = (smalls.groupBy("account_id", "_b")
                  .agg(F.min(place).alias("_first"), F.max("timestamp_ms").alias("_last")))
    # Offer each bucket's first small row to large rows of the same bucket,
    # and its latest small time to large rows of the next bucket.
    first_type = per_bucket.schema["_first"].dataType
    probes = per_bucket.select("account_id", F.inline(F.array(
        F.struct(F.col("_b").alias("_b"), F.col("_first").alias("_first"),
                 F.lit(None).cast("bigint").alias("_prev_last")),
        F.struct((F.col("_b") + 1).alias("_b"), F.lit(None).cast(first_type).alias("_first"),
                 F.col("_last").alias("_prev_last")))))
    larges = tx.where(is_large(F.col("amount"), large)).alias("l")
    p = probes.alias("p")
    large_place = (F.col("l._place") if packed
                   else F.struct(F.col("l.timestamp_ms"), F.col("l.seq")))
    same_bucket = F.col("p._first") < large_place
    prev_bucket = F.col("p._prev_last") >= F.col("l.timestamp_ms") - F.lit(int(within_ms))
    cond = ((F.col("l.account_id") == F.col("p.account_id"))
            & (F.col("l._b") == F.col("p._b"))
            & (F.coalesce(same_bucket, F.lit(False)) | F.coalesce(prev_bucket, F.lit(False))))
    # Both sides grow with the data, so the join is a sort-merge join on
    # (account, bucket) rather than a broadcast of an estimated size.
    return (larges.join(p.hint("merge"), cond, "left_semi")
            .select(*[F.col("l." + c) for c in cols]))


def alert_all(transactions: DataFrame) -> DataFrame:
    """One alert per transaction received, whatever its amount or time."""
    return format_alerts(transactions.select(F.col("account_id").alias("id")))


def format_alerts(alerts: DataFrame, id_col: str = "id") -> DataFrame:
    """Alert rows (id, alert) with the alert line text."""
    return alerts.select(F.col(id_col).cast("bigint").alias("id"),
                         alert_text(F.col(id_col)).alias("alert"))
