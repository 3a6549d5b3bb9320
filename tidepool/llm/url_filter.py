"""Allowing and blocking web addresses by rules, and by a model where no rule fits.

Rules name a host and the start of a path. The addresses that they judge train
gradient-boosted trees on lexical features, which judge the others. All steps
are DataFrame expressions and Spark's own learners, without Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))

MOST_EXAMPLES = 50_000
"""About how many judged addresses the trees learn from, taken by checksum."""

SUFFIXES = 1024
"""Buckets of host suffixes for which the share of blocked addresses is kept."""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("n_chars", "host_chars", "path_chars", "n_labels", "n_folders", "n_parameters", "digit_share", "other_share",
            "entropy", "host_entropy", "last_label_blocked", "suffix_blocked", "folder_blocked")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address, both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part(r"(?s)^([^/?#]*)"), UPPER, LOWER), part(r"(?s)^[^/?#]*([^?#]*)")


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule fits its host and every subdomain if the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, judged in sorted(rules, key=lambda one: len(one[0])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(judged)).otherwise(verdict)
    return rule, verdict


def entropy(text: Column) -> Column:
    """Bits a character that the characters of a text carry; 0 for an empty text."""
    length = F.length(text)
    share = lambda char: (length - F.length(F.replace(text, char, F.lit("")))) / length
    return F.when(length > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, char: total - F.when(
        char != "", share(char) * F.log2(share(char))).otherwise(0.0))).otherwise(0.0)


def with_features(pages: DataFrame) -> DataFrame:
    """Add lexical features of ``url_``, ``host_`` and ``path_``, and bucket numbers of the host's suffixes and first folder."""
    url, host, path = F.col("url_"), F.col("host_"), F.col("path_")
    length = F.greatest(F.length(url), F.lit(1))
    bucket = lambda name, text: F.pmod(F.xxhash64(F.lit(name), text), F.lit(SUFFIXES)).alias(name)
    return pages.select(
        "*", F.length(url).alias("n_chars"), F.length(host).alias("host_chars"), F.length(path).alias("path_chars"),
        F.size(F.split(host, r"\.")).alias("n_labels"), F.size(F.split(path, "/")).alias("n_folders"),
        F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).alias("n_parameters"), (F.regexp_count(url, F.lit("[0-9]")) / length).alias("digit_share"),
        (F.regexp_count(url, F.lit("[^0-9A-Za-z]")) / length).alias("other_share"), entropy(url).alias("entropy"), entropy(host).alias("host_entropy"),
        bucket("last_label", F.substring_index(host, ".", -1)), bucket("suffix", F.substring_index(host, ".", -2)),
        bucket("folder", F.substring_index(path, "/", 2)))


def blocked_shares(judged: DataFrame) -> dict[str, dict[int, float]]:
    """For each kind of bucket, the share of blocked addresses in it, drawn towards the share of all.

    There are at most ``SUFFIXES`` buckets of a kind, however many hosts there are.
    """
    counts = judged.select("blocked", F.inline(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("bucket")) for kind in ("last_label", "suffix", "folder"))))).groupBy(
            "kind", "bucket").agg(F.count("*").alias("n"), F.sum("blocked").alias("blocked")).collect()
    total, blocked = sum(row["n"] for row in counts), sum(row["blocked"] for row in counts)
    prior = blocked / max(total, 1)
    shares: dict[str, dict[int, float]] = {kind: {-1: prior} for kind in ("last_label", "suffix", "folder")}
    for row in counts:
        shares[row["kind"]][row["bucket"]] = (row["blocked"] + 10 * prior) / (row["n"] + 10)
    return shares


def with_shares(pages: DataFrame, shares: dict[str, dict[int, float]], hidden: bool = False) -> DataFrame:
    """Add the share of blocked addresses of each bucket; a bucket without any has that of all.

    ``hidden`` treats each kind of bucket as unknown for half of the addresses, so that trees
    learn to judge hosts that no rule knows as well.
    """
    for bit, (kind, known) in enumerate(shares.items()):
        table = pages.sparkSession.createDataFrame(list(known.items()), f"{kind} long, {kind}_blocked double")
        if hidden:
            pages = pages.withColumn(kind, F.when(F.getbit(F.xxhash64("url_"), F.lit(bit)) == 1, F.col(kind)).otherwise(-1))
        pages = pages.join(F.broadcast(table), kind, "left").fillna(known[-1], [f"{kind}_blocked"])
    return pages


def fit_trees(examples: DataFrame, trees: int = 20, depth: int = 4) -> GBTClassificationModel:
    """Gradient-boosted trees that tell blocked addresses (1) from allowed ones (0)."""
    learner = GBTClassifier(featuresCol="features_", labelCol="blocked", predictionCol="blocked_",
                            maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1)
    return learner.fit(examples)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, key: str = "page_id",
               most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """Verdict on every page's address: ``key``, host, path, rule, verdict, and by_model.

    ``pages`` has ``key`` and url; other columns are ignored. Rules decide where one
    fits, and the trees elsewhere. They learn from each judged address once, or from about
    ``most_examples`` of them. A null address counts as empty. If the rules block
    none or all of the pages, every other page has the verdict that all judged ones
    share, or ``allow`` without any. Repeated rows give repeated results.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.col(key), F.coalesce("url", F.lit("")).alias("url_"), host.alias("host_"), path.alias("path_"))
    rule, verdict = fitting_rule(F.col("host_"), F.col("path_"), rules)
    pages = pages.select("*", rule.alias("rule_"), verdict.alias("verdict_"))

    judged = pages.where("verdict_ is not null").select("url_", "host_", "path_", (F.col("verdict_") == "block").cast("int").alias("blocked")).distinct()
    counts = judged.agg(F.count("*").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")).first()
    found = [F.col(key), F.col("host_").alias("host"), F.col("path_").alias("path"), F.col("rule_").alias("rule")]
    if counts["blocked"] in (0, counts["n"]):
        shared = "block" if counts["blocked"] else "allow"
        return pages.select(*found, F.coalesce("verdict_", F.lit(shared)).alias("verdict"), F.col("verdict_").isNull().alias("by_model"))

    share = most_examples / counts["n"]
    chosen = with_features(judged.where(F.pmod(F.xxhash64("url_"), F.lit(1_000_000)) < int(share * 1_000_000) + 1))
    shares = blocked_shares(chosen)
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features_")
    model = fit_trees(gather.transform(with_shares(chosen, shares, hidden=True)).select("features_", "blocked"))
    scored = model.transform(gather.transform(with_shares(with_features(pages), shares)))
    guess = F.when(F.col("blocked_") == 1, "block").otherwise("allow")
    return scored.select(*found, F.coalesce("verdict_", guess).alias("verdict"), F.col("verdict_").isNull().alias("by_model"))
