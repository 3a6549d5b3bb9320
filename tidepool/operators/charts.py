"""Charts of the most viewed contents over a sliding number of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.dedup import sum_per_key


def daily_charts(totals: DataFrame, last_day, days: int = 7, places: int = 100) -> DataFrame:
    """For every day up to ``last_day``, the contents with most views in the ``days`` days ending there.

    ``totals`` has one row for each event_date and content_id with view_cnt and gift_cnt. Contents with
    equal views share a position. ``previous_position`` is null for contents that were not in the chart of the day before.
    """
    counted = totals.select("content_id", "view_cnt", "gift_cnt", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"), "event_date").select(
        F.date_add("event_date", F.col("later")).alias("chart_date"), "content_id", "view_cnt", "gift_cnt").where(
            F.col("chart_date") <= F.lit(last_day).cast("date"))
    sums = sum_per_key(counted, ["chart_date", "content_id"]).where("view_cnt > 0")
    # Spark drops rows beyond the last place before it shuffles them by day.
    position = F.rank().over(Window.partitionBy("chart_date").orderBy(F.desc("view_cnt")))
    chart = sums.withColumn("position", position).where(F.col("position") <= places)
    before = F.lag(F.struct("chart_date", "position")).over(Window.partitionBy("content_id").orderBy("chart_date"))
    return chart.withColumn("before", before).select(
        "chart_date", F.col("position").cast("long").alias("position"), "content_id", "view_cnt", "gift_cnt",
        F.when(F.date_add("before.chart_date", 1) == F.col("chart_date"), F.col("before.position")).cast("long").alias("previous_position"))
