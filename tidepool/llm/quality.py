"""Quality of texts by ordinal regression on graded ratings.

A cumulative-link model has one weight per hashed text feature, shared by all
grades, and a threshold between each grade and the next. It gives a text's
expected grade and the probability that its grade is at least a given one.

Features are short runs of bytes, hashed, and short runs of character classes
(letters, capitals, digits, kinds of signs), which show tables, shouting and
noise in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

CLASSES = 16
HASHED = 2048
FORMS = 2048
FEATURES = HASHED + FORMS + 1
FIT_ROWS = 4000
"""Rated texts that the model is fitted to, at most; a fixed choice by hash."""

_CLASS = np.full(256, 1, dtype=np.uint32)  # bytes of letters beyond ASCII count as small letters
for _n, _bytes in enumerate((b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                             b".,", b"!", b"?;:", b"*", b"#", b"%$", b"&", b"|", b"<>=/\\", b"'\"()-", b"@[]^_`{}~+")):
    _CLASS[list(_bytes)] = _n


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of a text's hashed runs; zeros if it is empty."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if len(data) < 4:
        return np.zeros(FEATURES, dtype=np.float32)
    wide = data.astype(np.uint32)
    pairs = (wide[:-1] << 8) | wide[1:]
    runs = ((pairs[:-2] | (pairs[2:] << 16)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 11)
    kinds = _CLASS[data]
    forms = (((kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:]) * np.uint32(0x85EBCA77)) >> np.uint32(32 - 11)
    shares = np.concatenate([np.bincount(runs, minlength=HASHED), np.bincount(forms, minlength=FORMS), [0.0]]) / len(data)
    shares[-1] = np.dot(shares[:HASHED], shares[:HASHED])  # high if a few runs are repeated all the time
    return np.sqrt(shares, dtype=np.float32)


class GradeModel:
    """Cumulative-link regression: P(grade > k) = sigmoid(weights . x - threshold k)."""

    def __init__(self, features: np.ndarray, grades: np.ndarray, steps: int = 200, penalty: float = 3e-5):
        self.grades = np.unique(grades)
        self.center = features.mean(axis=0) if len(features) else np.zeros(FEATURES, dtype=np.float32)
        self.weights = np.zeros(features.shape[1], dtype=np.float32)
        rank = np.searchsorted(self.grades, grades)
        above = rank[:, None] > np.arange(max(len(self.grades) - 1, 0))
        share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3) if len(above) else np.zeros(0)
        self.thresholds = np.log((1 - share) / share)
        if len(self.grades) > 1:
            self._fit(features, rank, steps, penalty)

    def _fit(self, x, rank, steps, penalty):
        first = self.thresholds[0]
        gaps = np.log(np.expm1(np.maximum(np.diff(self.thresholds), 1e-3)))
        values = [self.weights, np.array([first]), gaps]
        means = [np.zeros_like(value) for value in values]
        squares = [np.zeros_like(value) for value in values]
        edge = len(self.grades) - 1
        for step in range(1, steps + 1):
            widths = np.log1p(np.exp(values[2]))
            limits = values[1][0] + np.concatenate([[0.0], np.cumsum(widths)])
            score = x @ values[0] - self.center @ values[0]  # as if x were centered, without a copy of it
            # A grade's probability is the difference of two neighbouring tails.
            upper = np.where(rank > 0, 1 / (1 + np.exp(-(score - limits[np.maximum(rank - 1, 0)]))), 1.0)
            lower = np.where(rank < edge, 1 / (1 + np.exp(-(score - limits[np.minimum(rank, edge - 1)]))), 0.0)
            p = np.maximum(upper - lower, 1e-9)
            up, down = upper * (1 - upper) / p, lower * (1 - lower) / p
            by_limit = (np.bincount(rank, weights=down, minlength=edge + 1)[:edge]
                        - np.bincount(rank, weights=up, minlength=edge + 1)[1:]) / len(x)
            after = np.cumsum(by_limit[::-1])[::-1]
            slope = (up - down).astype(np.float32)
            gradients = [x.T @ slope / len(x) - self.center * slope.mean() - penalty * values[0], np.array([after[0]]),
                         after[1:] / (1 + np.exp(-values[2]))]
            for value, gradient, mean, square in zip(values, gradients, means, squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                value += 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        self.thresholds = values[1][0] + np.concatenate([[0.0], np.cumsum(np.log1p(np.exp(values[2])))])

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of more than each grade but the last, a column for each."""
        score = (features - self.center) @ self.weights
        return 1 / (1 + np.exp(-(score[:, None] - self.thresholds)))


def fit_grades(documents: DataFrame, ratings: DataFrame, rows: int = FIT_ROWS) -> GradeModel:
    """Fit the model to rated texts: ``documents`` (doc_id, text), ``ratings`` (doc_id, grade).

    At most ``rows`` rated ids are used, those with the least hashes. Ratings
    without a grade or a text are left out.
    """
    chosen = (ratings.where("grade is not null").select("doc_id", F.col("grade").cast("double").alias("grade"))
              .join(documents.select("doc_id"), "doc_id", "left_semi").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows))
    rated = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = [text_features(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.binary())], ["grade", "features"])

    table = rated.select("grade", "text").mapInArrow(extract, "grade double, features binary").toArrow()
    grades, data = table.column("grade").to_numpy(), np.empty((len(table), FEATURES), dtype=np.float32)
    for row, features in enumerate(table.column("features")):
        data[row] = np.frombuffer(features.as_buffer(), dtype=np.float32)
    del table
    return GradeModel(data, grades)


def grade_texts(documents: DataFrame, model: GradeModel) -> DataFrame:
    """Grade every text of ``documents``.

    Returns all columns and expected_grade and good, the probability of more
    than the lowest grade, which replace columns of these names. An empty text or null has the average features.
    A model that has seen fewer than two grades rates every text good.
    """
    documents = documents.drop("expected_grade", "good")
    schema = StructType([*documents.schema, StructField("expected_grade", DoubleType()), StructField("good", DoubleType())])

    def grade(batches):
        for batch in batches:
            expected, good = np.zeros(batch.num_rows), np.ones(batch.num_rows)
            for first in range(0, batch.num_rows, 500):
                texts = batch.column("text").slice(first, 500).to_pylist()
                rows = np.array([text_features(text) if text else model.center for text in texts])
                tails = model.tails(rows)
                if tails.shape[1]:
                    good[first:first + 500] = tails[:, 0]
                    expected[first:first + 500] = model.grades[0] + tails @ np.diff(model.grades)
                elif len(model.grades):
                    expected[first:first + 500] = model.grades[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(expected), pa.array(good)],
                                             [*batch.schema.names, "expected_grade", "good"])

    return documents.mapInArrow(grade, schema)
