"""Mixing sources of text to target weights.

The sources share a word budget by weight, but none is repeated more than
``MOST_EPOCHS`` times. A source's target is met by complete passes over its
documents first. The rest is a weighted sample without replacement: each
document gets an exponential key, divided by its quality weight, and documents
are taken by rising key until their words fill what is left.

The running word count that this needs is taken over buckets of keys, and row
by row only in the bucket where a source's budget ends. The plan is therefore
one small row per source, and a document's share follows from its own key: no
source is ever gathered or sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import job_dir

WEIGHTS = (5, 2, 1)
"""Weights of the sources in order, repeating."""

MOST_EPOCHS = 3
BUCKET_ROWS = 5000
BROADCAST_SOURCES = 100_000
"""Sources up to which the plan is sent to all tasks; beyond, it is joined by source."""


def word_count(text: str) -> Column:
    """Words between ASCII white space in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: str) -> Column:
    """A weight from 0 to 1 for a text column, the less the more stray signs it has.

    Prose has hardly any signs but punctuation. Null and empty texts have 1.
    """
    signs = F.regexp_count(F.col(text), F.lit(r"[*#%$&|<>=~^_{}\[\]\\]"))
    return F.coalesce(1 / (1 + 20 * signs / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def exponential_key(doc_id: str, weight: str, seed: int) -> Column:
    """An exponential random number for each id, the smaller the greater its weight.

    The same id and seed give the same key. A weight that is null or not above
    zero counts as 1.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return -F.log(uniform) / F.when(F.col(weight) > 0, F.col(weight)).otherwise(1.0)


def source_targets(sources: DataFrame) -> DataFrame:
    """Add each source's target: its share of all words by weight, within its limit.

    ``sources`` has one row per source: source and source_size. They are
    weighted by name in code-point order, null last. What a source cannot take
    is shared among the others by weight; in order of limit over weight, the
    limited sources are the first ones.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    limit = MOST_EPOCHS * F.col("source_size").cast("double")
    full = F.col("source_weight") * (F.col("all") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("source_weight").over(after)
    rest = (F.col("all") - F.coalesce(F.sum(F.when(F.col("limited"), F.col("most"))).over(every), F.lit(0.0)))
    shared = F.sum(F.when(~F.col("limited"), F.col("source_weight"))).over(every)
    return (sources.withColumn("source_weight", F.element_at(
                F.array(*map(F.lit, WEIGHTS)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1).cast("double"))
            .withColumn("most", limit).withColumn("reach", F.col("most") / F.col("source_weight"))
            .withColumn("all", F.sum("source_size").over(every).cast("double"))
            .withColumn("limited", full >= F.col("most"))
            .withColumn("target", F.when(F.col("limited"), F.col("most")).otherwise(F.col("source_weight") * rest / shared))
            .drop("source_weight", "most", "reach", "all", "limited"))


def plan_mixture(sized: DataFrame) -> DataFrame:
    """One row per source: how much of it the mix takes, and up to which key.

    ``sized`` has doc_id, source, size (words) and key. Returns source,
    source_size, target, epochs (complete passes) and the end of the sample:
    its bucket, key and id. Null sources form a source of their own. Without
    rows there is no source.
    """
    sources = source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n"), F.avg("key").alias("mean_key")))
    size = F.col("source_size")
    epochs = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(F.lit(0)).cast("int")
    sources = (sources.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * size)
               .withColumn("buckets", F.ceil(F.col("n") / BUCKET_ROWS)).drop("n"))

    rows = with_buckets(sized, sources)
    in_order = Window.partitionBy("source").orderBy("bucket")
    last = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
            .join(sources.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
            .groupBy("of").agg(F.min(F.struct("bucket", "before", "rest")).alias("end"))
            .select("of", F.col("end.bucket").alias("end_bucket"), F.col("end.before").alias("before"), F.col("end.rest").alias("rest")))
    by_key = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = (rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("end_bucket")))
           .select("of", "doc_id", "key", "end_bucket", "rest",
                   (F.col("before") + F.sum("size").over(by_key) - F.col("size") / 2).alias("middle"))
           # A document is taken if more than half of it still fits.
           .groupBy("of", "end_bucket").agg(F.max(F.when(F.col("middle") < F.col("rest"), F.struct("key", "doc_id"))).alias("end")))
    return (sources.join(end, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "epochs", "mean_key", "buckets", "end_bucket", "end"))


def with_buckets(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's key bucket: higher keys are in the same or a later bucket."""
    known = sources.select(F.col("source").alias("named"), "mean_key", "buckets")
    place = F.floor((1 - F.exp(-F.col("key") / F.col("mean_key"))) * F.col("buckets"))
    return (rows.join(known, F.col("source").eqNullSafe(F.col("named")))
            .withColumn("bucket", F.coalesce(place, F.lit(0))).drop("named", "mean_key", "buckets"))


def times_taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to rows with doc_id, source and key how often the mix takes each.

    Adds copies, source_size and target.
    """
    # Counted first, so that texts of a large source are not shuffled by its name.
    spark, folder = plan.sparkSession, job_dir(plan.sparkSession, "mixture_plan")
    plan.withColumnRenamed("source", "planned").write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    bucket = F.coalesce(F.floor((1 - F.exp(-F.col("key") / F.col("mean_key"))) * F.col("buckets")), F.lit(0))
    sampled = (bucket < F.col("end_bucket")) | ((bucket == F.col("end_bucket")) & (F.struct("key", "doc_id") <= F.col("end")))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("planned")))
            .withColumn("copies", F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("int"))
            .drop("planned", "epochs", "mean_key", "buckets", "end_bucket", "end"))


def mix_sources(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Words that the mix takes of each document.

    ``documents`` has doc_id, source, text and weight, its quality weight.
    Returns doc_id, size, source_size, target and taken. Reruns agree. Null
    texts have size 0; repeated rows share one key and are taken alike.
    """
    folder = job_dir(documents.sparkSession, "mixture")
    (documents.select("doc_id", "source", word_count("text").alias("size"), exponential_key("doc_id", "weight", seed).alias("key"))
     .write.parquet(f"{folder}/sizes"))
    sized = documents.sparkSession.read.parquet(f"{folder}/sizes")
    return times_taken(sized, plan_mixture(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
