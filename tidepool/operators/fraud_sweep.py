"""The small-then-large rule under many settings at once.

For each interval, time is cut into buckets as wide as the interval. Per account
and bucket, the first and the last row at or below each small threshold are enough to
say, for any large row, which thresholds an earlier row within the interval meets. All
settings are counted from one such join, without sorting whole accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.fraud import is_large, is_small


def count_alerts(transactions: DataFrame, small: Sequence[float], large: Sequence[float], within_ms: Sequence[int]) -> DataFrame:
    """Alerts and accounts with alerts for each combination of thresholds and interval.

    A row counts as in :func:`tidepool.operators.fraud.small_then_large`. Returns small, large,
    within_ms, alerts and accounts for all combinations, those without alerts too.
    """
    spark = transactions.sparkSession
    small, large, within_ms = sorted(set(map(float, small))), sorted(set(map(float, large))), sorted(set(map(int, within_ms)))
    settings = spark.createDataFrame([(s, l, w) for s in small for l in large for w in within_ms], "small double, large double, within_ms long")
    amount, place = F.col("amount"), F.struct("timestamp_ms", "seq")

    # Every row once for each interval, with its bucket there.
    widths = F.array(*(F.struct(F.lit(w).cast("long").alias("within_ms"), F.lit(max(w, 1)).cast("long").alias("width")) for w in within_ms))
    rows = transactions.where(is_small(amount, small[-1]) | is_large(amount, large[0])).select(
        "account_id", "amount", "timestamp_ms", "seq", F.inline(widths)).withColumn(
            "bucket", F.expr("(timestamp_ms - pmod(timestamp_ms, width)) div width"))

    smalls = rows.where(is_small(amount, small[-1])).groupBy("account_id", "within_ms", "bucket").agg(
        *(F.min(F.when(is_small(amount, s), place)).alias(f"first_{i}") for i, s in enumerate(small)),
        *(F.max(F.when(is_small(amount, s), F.col("timestamp_ms"))).alias(f"last_{i}") for i, s in enumerate(small)))
    firsts, lasts = [f"first_{i}" for i in range(len(small))], [f"last_{i}" for i in range(len(small))]
    own = smalls.select("account_id", "within_ms", "bucket", *firsts)
    before = smalls.select("account_id", "within_ms", (F.col("bucket") + 1).alias("bucket"), *lasts)

    key = ["account_id", "within_ms", "bucket"]
    larges = rows.where(is_large(amount, large[0])).join(own.hint("merge"), key, "left").join(before.hint("merge"), key, "left")
    met = lambda i: F.coalesce(F.col(f"first_{i}") < place, F.lit(False)) | F.coalesce(
        F.col(f"last_{i}") >= F.col("timestamp_ms") - F.col("within_ms"), F.lit(False))
    counted = [(s, l, f"n_{i}_{j}", F.count_if(met(i) & (amount >= l))) for i, s in enumerate(small) for j, l in enumerate(large)]
    accounts = larges.groupBy("within_ms", "account_id").agg(*(count.alias(name) for _, _, name, count in counted))
    found = accounts.select("within_ms", F.inline(F.array(*(
        F.struct(F.lit(s).alias("small"), F.lit(l).alias("large"), F.col(name).alias("alerts")) for s, l, name, _ in counted)))).groupBy(
            "small", "large", "within_ms").agg(F.sum("alerts").alias("alerts"), F.count_if(F.col("alerts") > 0).alias("accounts"))
    return settings.join(found, ["small", "large", "within_ms"], "left").fillna(0, ["alerts", "accounts"])
