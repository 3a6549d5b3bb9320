"""The text operators applied to a folder of tables.

Each job takes a session and a folder holding Parquet tables: ``documents``
(doc_id, text, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text) and ``labels`` (doc_id, quality, toxic). It returns a row for every row of
its table, with positions and lists in a compact text form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (lattice, main_text, mixture, personal_data, phrase_index, prefix_trie, quality, secrets, similar_sets,
                          toxicity, url_filter, whitening)
from tidepool.sources.tables import read_table

GOOD_ENOUGH = 0.4
"""Least probability of more than the lowest grade for a text to be accepted."""

TOXIC = 0.7
"""Least score for a text to be called toxic."""

CONTAMINATED_SHARE = 20
"""A text is contaminated if at least one word in so many lies in a benchmark phrase."""


def fold(parts: int) -> Column:
    """A number below ``parts`` for each doc_id, by checksum, to hold documents out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def span_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))


def span_counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """Number of spans of each kind."""
    of = lambda kind: F.filter(spans, lambda span: span["kind"] == kind)
    return [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]


def word_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document; one in seven is held out of training."""
    documents = read_table(spark, source_dir, "documents").withColumn("training", fold(7) != 2)
    scored = lattice.score_documents(documents, lattice.default_vocabulary(), kind="lang")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of exact patterns, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", *span_counts("patterns", personal_data.KINDS),
                        F.sha2(span_text("patterns"), 256).alias("base_sha256"), span_text("spans").alias("spans"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    documents = read_table(spark, source_dir, "documents")
    return mixture.mix_sources(documents.withColumn("weight", mixture.quality_weight("text")))


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to keep."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    ratings = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("grade"))
    graded = quality.grade_texts(documents, quality.fit_grades(documents, ratings))
    return graded.select("doc_id", "expected_grade", "good", (F.col("good") >= GOOD_ENOUGH).alias("accepted"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of known forms, and all spans."""
    found = secrets.find_secrets(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", *span_counts("patterns", ("assign", "access", "hex")),
                        F.sha2(span_text("patterns"), 256).alias("base_sha256"), span_text("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a third is held out of training."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    training = fold(3) != 1
    grammar = toxicity.fit_grammar(documents.where(training), read_table(spark, source_dir, "labels").where(training))
    return toxicity.score_toxicity(documents, grammar).select(
        "doc_id", (~training).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def contaminated() -> Column:
    """Whether benchmark phrases make up too much of a searched text."""
    n_hit = phrase_hits()
    return (n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= F.col("n_words"))


def phrase_hits() -> Column:
    """Words of a searched text that lie in benchmark phrases."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def benchmark_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark phrases in every document, and whether they contaminate it."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = phrase_index.find_phrases(documents, read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", phrase_hits().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % common four-word shingles."""
    return similar_sets.group_similar(read_table(spark, source_dir, "documents"), width=4, percent=85)


def conversation_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared beginnings of all conversations, after families of five were made to begin alike."""
    turns = prefix_trie.numbered_turns(read_table(spark, source_dir, "conversations"))
    return prefix_trie.prefix_trie(*prefix_trie.graft_beginnings(turns))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, by a rule or by the model."""
    return url_filter.judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding on its 16 strongest components, a row for each component."""
    embeddings = read_table(spark, source_dir, "embeddings")
    fitted = whitening.fit_whitening(embeddings)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(value / fitted.trace)) for value in fitted.values))
    found = whitening.whiten(embeddings, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
