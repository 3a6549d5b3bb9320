"""Comparing what was delivered with what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.operators.dedup import checked

COUNTS = ("rows", "view_cnt", "gift_cnt")


def differences(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys (event_date, content_id) whose number of rows or totals differ between two tables.

    Both have the stored columns; each row is one delivery or one insert. ``status`` is
    ``missing`` if only ``delivered`` has the key, ``extra`` if only ``stored`` has it, else
    ``different``. A total beyond a signed 64-bit integer is an error. Both sides are added up
    in one aggregation over their union, so they are shuffled once, as partial sums.
    """
    sides = {"topic": delivered, "stored": stored}
    one = F.lit(1).cast("long")
    rows = None
    for name, side in sides.items():
        own = {"rows": one, "view_cnt": F.col("view_cnt"), "gift_cnt": F.col("gift_cnt")}
        part = side.select(*schemas.TABLE_KEY, *((own[count] if name == other else F.lit(None).cast("long")).alias(f"{other}_{count}")
                                                 for other in sides for count in COUNTS))
        rows = part if rows is None else rows.unionByName(part)
    names = [f"{name}_{count}" for name in sides for count in COUNTS]
    sums = rows.groupBy(*schemas.TABLE_KEY).agg(*(F.try_sum(name).alias(name) for name in names))
    # Only a side without rows, or an overflow, has no sum.
    total = lambda name, count: F.when(F.col(f"{name}_rows").isNull(), F.lit(0).cast("long")).otherwise(
        checked(F.col(f"{name}_{count}"), f"{name} {count}"))
    status = F.when(F.col("stored_rows").isNull(), "missing").when(F.col("topic_rows").isNull(), "extra").otherwise("different")
    found = sums.select(*schemas.TABLE_KEY, status.alias("status"), *(total(name, count).alias(f"{name}_{count}") for name in sides for count in COUNTS))
    return found.where(" or ".join(f"topic_{count} <> stored_{count}" for count in COUNTS) + " or status <> 'different'")
