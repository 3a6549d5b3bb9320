"""Fraud alerts and the small charges behind them, gathered into cases.

A link joins a flagged transaction to each small one that qualifies for it; a case is a
largest set of transactions that links hold together. On an account's time line, in
(timestamp_ms, seq) order, a link also holds all small and large transactions between
its ends. Two neighbours are therefore in one case exactly if the next large
transaction lies within the interval of the last small one, and no graph has to be searched.

Time is cut into buckets as wide as the interval, so only the rows of one account and bucket are
sorted together. A case that goes on over several buckets takes its name from the bucket in
which it started, found from one row for each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.fraud import LARGE_AMOUNT, SMALL_AMOUNT, WITHIN_MS, is_large, is_small, time_bucket

BEFORE = (Window.unboundedPreceding, -1)


def mark_starts(transactions: DataFrame, small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT,
                within_ms: int = WITHIN_MS) -> DataFrame:
    """Small and large transactions that have a link, each with the start of its case.

    ``first_seq`` is the seq of the case's first transaction if that lies in the same bucket,
    else null. ``alert`` tells whether the transaction is flagged.
    """
    account, ms = ["account_id", "bucket"], F.col("timestamp_ms")
    rows = transactions.select(
        "seq", "account_id", "amount", "timestamp_ms", time_bucket("timestamp_ms", max(int(within_ms), 1)).alias("bucket"),
        is_small(F.col("amount"), small).alias("small"), is_large(F.col("amount"), large).alias("large")).where("small or large")
    small_ms, large_ms = F.when(F.col("small"), ms), F.when(F.col("large"), ms)
    nothing = F.lit(None).cast("long")
    offer = lambda bucket, last, first: F.struct(bucket.alias("bucket"), last.alias("small_before"), first.alias("large_after"))
    # What the buckets on both sides have nearest to this one.
    around = rows.groupBy(*account).agg(F.max(small_ms).alias("last"), F.min(large_ms).alias("first")).select("account_id", F.inline(F.array(
        offer(F.col("bucket") + 1, F.col("last"), nothing), offer(F.col("bucket") - 1, nothing, F.col("first"))))).groupBy(*account).agg(
            F.max("small_before").alias("small_before"), F.min("large_after").alias("large_after"))

    onward = Window.partitionBy(*account).orderBy("timestamp_ms", "seq")
    back = Window.partitionBy(*account).orderBy(F.desc("timestamp_ms"), F.desc("seq"))
    known = rows.join(around, account, "left").withColumns({
        "last_small": F.coalesce(F.max(small_ms).over(onward.rowsBetween(*BEFORE)), "small_before"),
        "next_large": F.coalesce(F.min(large_ms).over(back.rowsBetween(*BEFORE)), "large_after")})
    within = lambda start, end: F.coalesce(end - start <= int(within_ms), F.lit(False))
    joined = within(F.col("last_small"), F.coalesce(large_ms, "next_large"))
    goes_on = within(F.coalesce(small_ms, "last_small"), F.col("next_large"))
    marked = known.withColumns({"start": ~joined, "linked": joined | goes_on, "alert": F.col("large") & within(F.col("last_small"), ms)})
    first = F.last(F.when(F.col("start"), F.col("seq")), ignorenulls=True).over(onward.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("first_seq", first).where("linked").select(
        "seq", *account, "amount", "timestamp_ms", "small", "alert", "first_seq")


def name_cases(marked: DataFrame) -> DataFrame:
    """The result of :func:`mark_starts` with ``first_seq`` known for every row.

    ``marked`` is read twice, so it should be a written table.
    """
    buckets = marked.groupBy("account_id", "bucket").agg(
        F.max_by("first_seq", F.when(F.col("first_seq").isNotNull(), F.struct("timestamp_ms", "seq"))).alias("latest"),
        F.max(F.col("first_seq").isNull()).alias("goes_on"))
    # One row for each minute or so of an account's history, however many transactions it has.
    earlier = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(*BEFORE)
    carried = buckets.withColumn("carried", F.last("latest", ignorenulls=True).over(earlier)).where("goes_on")
    return marked.join(carried.select("account_id", "bucket", "carried"), ["account_id", "bucket"], "left").select(
        "account_id", F.coalesce("first_seq", "carried").alias("first_seq"), "seq", "amount", "timestamp_ms", "small", "alert")


def sum_cases(evidence: DataFrame) -> DataFrame:
    """One row for each case from the transactions of all cases."""
    return evidence.groupBy("account_id", "first_seq").agg(
        F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms"),
        F.count_if("small").alias("small_charges"), F.count_if("alert").alias("alerts"),
        F.sum(F.when(F.col("alert"), F.col("amount"))).alias("amount"))
