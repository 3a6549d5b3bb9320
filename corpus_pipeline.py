"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns documents. ``run`` applies them in order and writes
each stage's result to the shared folder, so that a lost executor costs one
stage's work at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import jobs, mixture, phrase_index, quality, secrets, similar_sets
from tidepool.session import job_dir
from tidepool.sources.tables import read_table


OWN = ("doc_id", "text", "source")
"""Columns that the stages work on."""


def apart_from_others(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let a stage see only its own columns, so that names in the documents can't clash with its own.

    All others travel in one column and return to their places. Columns that the stage adds come last.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [name for name in docs.columns if name not in OWN]
        packed = docs.select(*OWN, F.struct(F.lit(0).alias("nothing"), *(F.col(f"`{name}`") for name in others)).alias("others_"))
        found = stage(spark, packed, sf_dir)
        added = [name for name in found.columns if name not in packed.columns]
        return found.select(*(F.col(name) if name in OWN else F.col("others_")[name].alias(name) for name in docs.columns if name not in added), *added)

    return run_stage


@apart_from_others
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    ratings = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("grade"))
    graded = quality.grade_texts(docs, quality.fit_grades(docs, ratings))
    return graded.where(F.col("good") >= jobs.GOOD_ENOUGH).select(docs.columns)


@apart_from_others
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_sets.keep_first(docs, similar_sets.group_similar(docs))


@apart_from_others
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark."""
    found = phrase_index.find_phrases(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~jobs.contaminated()).select(docs.columns)


@apart_from_others
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; ``n_chars``, if there is one, becomes that of the new text."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("others_", F.col("others_").withField("n_chars", F.length("text").cast("long"))) if (
        "n_chars" in docs.schema["others_"].dataType.names) else masked


@apart_from_others
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target; ``copies`` says how often to read a document."""
    keyed = (docs.withColumn("weight", mixture.quality_weight("text"))
             .withColumn("key", mixture.exponential_key("doc_id", "weight", seed=1)))
    folder = job_dir(spark, "mixture")
    keyed.select("doc_id", "source", "key", mixture.word_count("text").alias("size")).write.parquet(f"{folder}/sizes")
    plan = mixture.plan_mixture(spark.read.parquet(f"{folder}/sizes"))
    return mixture.times_taken(keyed, plan).where("copies > 0").select(*docs.columns, "copies")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
