"""Toxicity of texts by a weighted finite-state grammar over clauses.

Five small transducers read the marked words of a clause together: insults,
threats, targets ("you", "they"), negation ("not an idiot") and reported
speech ("he said"). Each rewrites the weight of an insult or threat by what
came before it, so the same word counts for more when aimed at someone and for
less when denied or quoted. Their composition is one automaton, built once.

The lexicon has a few general words and those learned from labelled texts:
words and word beginnings that are much more frequent in toxic ones. A
logistic curve, fitted to the same texts, turns clause weights into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

TARGETS = b"you your youre u he she they them him her his their these those people".split()
NEGATIONS = b"not no never isnt arent wasnt dont doesnt didnt without nobody".split()
REPORTS = b"said says called wrote claims claimed quoted alleged allegedly reportedly".split()
THREATS = b"kill hurt shoot stab burn destroy beat murder strangle".split()
INSULTS = b"idiot moron scum loser stupid worthless pathetic disgusting trash imbecile bastard".split()

GENERAL_WEIGHT = 2.0
"""Weight of the general insults and threats; learned words have their log odds."""

STEM = 4
"""Bytes of a word beginning."""

FIT_ROWS = 20_000
"""Labelled texts that lexicon and curve are fitted to, at most."""

SURE = 2.0
"""Standard errors by which a learned word's log odds exceed ``LEAST_ODDS``."""

LEAST_ODDS = 1.5

# Lower case for letters; sentence ends become line breaks, other ASCII signs spaces.
_FOLD = bytes(ord(chr(n).lower()) if chr(n).isalnum() and n < 128 else n if n >= 128 else 10 if chr(n) in ".!?;\n" else 32
              for n in range(256)).replace(b"\x27", b" ")

# Each transducer maps (state, word class) to the next state, and has a factor for insults and threats by state.
TRANSDUCERS = (
    ({("", "insult"): "seen", ("seen", "insult"): "seen"}, {"": 1.0, "seen": 1.2}),          # insults pile up
    ({("", "threat"): "made", ("made", "threat"): "made"}, {"": 1.0, "made": 1.3}),          # after a threat
    ({("", "target"): "aimed"}, {"": 1.0, "aimed": 1.3}),                                    # at someone
    ({("", "negation"): "denied", ("denied", "insult"): "", ("denied", "threat"): ""}, {"": 1.0, "denied": 0.4}),
    ({("", "report"): "quoted"}, {"": 1.0, "quoted": 0.6}),
)
WORD_CLASSES = ("insult", "threat", "target", "negation", "report")


def compose(transducers=TRANSDUCERS) -> dict[tuple[tuple, str], tuple[tuple, float]]:
    """The transducers as one: (states, word class) to (next states, factor)."""
    machine = {}
    for states in product(*(factors for _, factors in transducers)):
        for kind in WORD_CLASSES:
            after = tuple(moves.get((state, kind), state) for (moves, _), state in zip(transducers, states, strict=True))
            factor = math.prod(factors[state] for (_, factors), state in zip(transducers, states, strict=True))
            machine[states, kind] = after, factor if kind in ("insult", "threat") else 0.0
    return machine


def clauses(text: str | None) -> list[list[bytes]]:
    """Words of each clause, without signs and in lower case (A-Z)."""
    data = (text or "").encode("utf-8", "surrogatepass").replace(b"'", b"").translate(_FOLD)
    return [clause.split() for clause in data.split(b"\n")]


class Grammar:
    """A lexicon with weights, the composed automaton and the score curve."""

    def __init__(self, learned: dict[bytes, float] | None = None):
        self.words = {word: (kind, 0.0) for kind, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
                      for word in words}
        self.words |= {word: (kind, GENERAL_WEIGHT) for kind, words in (("insult", INSULTS), ("threat", THREATS)) for word in words}
        self.stems = {}
        for word, weight in (learned or {}).items():
            if word.endswith(b"*"):
                self.stems[word[:-1]] = weight
            elif self.words.get(word, ("insult",))[0] in ("insult", "threat"):
                self.words[word] = self.words.get(word, ("insult",))[0], weight
        self.hostile = {word for word, (kind, _) in self.words.items() if kind in ("insult", "threat")}
        self.machine = compose()
        self.curve = np.array([-3.0, 1.0, 0.0])

    def weigh(self, text: str | None) -> tuple[float, float]:
        """Total weight of a text's clauses, and the heaviest clause's weight."""
        total = heaviest = 0.0
        for clause in clauses(text):
            known = self.hostile.isdisjoint(clause)
            if known and not (self.stems and any(word[:STEM] in self.stems for word in clause)):
                continue
            states, weight = ("",) * len(TRANSDUCERS), 0.0
            for word in clause:
                kind, value = self.words.get(word) or (
                    ("insult", self.stems[word[:STEM]]) if word[:STEM] in self.stems else (None, 0.0))
                if kind:
                    states, factor = self.machine[states, kind]
                    weight += factor * value
            total, heaviest = total + weight, max(heaviest, weight)
        return total, heaviest

    def inputs(self, texts: list[str | None]) -> np.ndarray:
        """What the curve reads of each text: a constant and both weights, damped."""
        return np.array([(1.0, *np.log1p(self.weigh(text))) for text in texts]).reshape(-1, 3)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.inputs(texts) @ self.curve))


def fit_curve(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    curve = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ curve))
        gradient = inputs.T @ (labels - p) - penalty * curve
        curve += np.linalg.solve(inputs.T @ (inputs * (p * (1 - p))[:, None]) + penalty * np.eye(len(curve)), gradient)
    return curve


def fit_grammar(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Grammar:
    """Learn lexicon and curve from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``rows`` labelled ids are used, those with the least hashes. With
    texts of one label only, the general words and a fixed curve remain.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .join(documents.select("doc_id"), "doc_id", "left_semi").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy(F.xxhash64("text").alias("same")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))

    def count(batches):
        counts, n = (Counter(), Counter()), [0, 0]
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = {word for clause in clauses(text) for word in clause}
                n[toxic > 0] += 1
                counts[toxic > 0].update(words)
                counts[toxic > 0].update({word[:STEM] + b"*" for word in words if len(word) > STEM})
        for toxic in (0, 1):
            counts[toxic][b""] = n[toxic]
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts[toxic].keys(), pa.binary()), pa.array([toxic] * len(counts[toxic]), pa.int32()),
                 pa.array(counts[toxic].values(), pa.int64())], ["word", "toxic", "n"])

    counts = texts.select("text", "toxic").mapInArrow(count, "word binary, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b")).persist()
    total = counts.where(F.col("word") == F.lit(b"")).first()
    if total is None or not total["a"] or not total["b"]:
        return Grammar()
    odds = F.log((F.col("a") + 0.5) * (total["b"] + 1) / ((F.col("b") + 0.5) * (total["a"] + 1)))
    error = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    # Words of at least one toxic text in 100: no more of them than 100 times the distinct words of a text.
    learned = (counts.where((F.col("word") != F.lit(b"")) & (F.col("a") >= max(4, total["a"] / 100)))
               .withColumn("odds", odds).where(F.col("odds") - LEAST_ODDS > SURE * error).select("word", "odds").collect())
    counts.unpersist()
    grammar = Grammar({bytes(row["word"]): min(row["odds"], 6.0) for row in learned})

    def weigh(batches):
        for batch in batches:
            inputs = grammar.inputs(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array(column) for column in inputs.T.copy())],
                                             ["toxic", "one", "total", "heaviest"])

    table = texts.select("text", "toxic").mapInArrow(weigh, "toxic int, one double, total double, heaviest double").toPandas()
    grammar.curve = fit_curve(table[["one", "total", "heaviest"]].to_numpy(), table["toxic"].to_numpy())
    return grammar


def score_toxicity(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """Score every text of ``documents`` from 0 to 1.

    Returns all columns and score, which replaces a column of that name. Null and empty texts have no clause and so
    the lowest score. Repeated rows have equal scores.
    """
    documents = documents.drop("score")
    schema = StructType([*documents.schema, StructField("score", DoubleType())])

    def score(batches):
        for batch in batches:
            scores = grammar.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return documents.mapInArrow(score, schema)
