"""Whitening of embeddings, against exact sums and a library's eigenvectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from tidepool.llm import jobs, whitening
from tidepool.sources.tables import read_table


def random_matrix(kind: int, size: int, rng: np.random.Generator) -> np.ndarray:
    if kind == 0:
        rows = rng.standard_normal((size, 3 * size))
    elif kind == 1:
        rows = rng.standard_normal((size, max(1, size // 3)))
    elif kind == 2:
        return np.eye(size) * 3.0
    elif kind == 3:
        return np.diag(np.repeat(rng.random(size // 4 + 1) + 0.1, 4)[:size])
    else:
        rows = np.diag(np.append(np.ones(size - 1), 7.0))
    return rows @ rows.T / size


@pytest.mark.parametrize("kind", range(5))
def test_components_of_any_matrix(kind):
    rng = np.random.default_rng(kind)
    for size in (1, 2, 5, 16, 17, 40, 40, 40, 64, 90):
        matrix = random_matrix(kind, size, rng)
        most = min(16, size)
        values, vectors = whitening.strongest_components(matrix, 16)
        expected = np.linalg.eigvalsh(matrix)[::-1][:most]
        assert np.abs(values - expected).max() < 1e-13 * expected[0]
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * expected[0]
        assert np.abs(vectors.T @ vectors - np.eye(most)).max() < 1e-11


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_exact_sums(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    rows = {}
    for row in read_table(spark, source, "embeddings").collect():
        if row.embedding and all(entry is not None and math.isfinite(entry) for entry in row.embedding):
            rows[row.vec_id] = tuple(math.floor(64 * entry) + 1_000_000 for entry in row.embedding)
    distinct = sorted(set(rows.values()))
    count, sums = len(distinct), [sum(column) for column in zip(*distinct, strict=True)]
    centred = np.array([[float(x - Fraction(total, count)) for x, total in zip(vector, sums, strict=True)] for vector in distinct])
    covariance = centred.T @ centred / count
    values, vectors = np.linalg.eigh(covariance)
    found = jobs.whitened_embeddings(spark, source).toPandas()
    assert len(found) == 16 * len(rows) and (found.n == count).all() and found.identity_error.max() < 1e-9
    for component, part in found.groupby("component"):
        place = -int(component)
        ids = part.vec_id.to_numpy()
        expected = np.array([[float(x - Fraction(total, count)) for x, total in zip(rows[one], sums, strict=True)]
                             for one in ids]) @ vectors[:, place] / np.sqrt(values[place])
        sign = np.sign((expected * part.whitened.to_numpy()).sum())
        assert np.abs(sign * part.whitened.to_numpy() - expected).max() < 1e-8
        assert np.allclose(part.explained, values[place] / np.trace(covariance), rtol=1e-9)
        assert part.deviation.tolist() == [sum((count * x - total) ** 2 for x, total in zip(rows[one], sums, strict=True)) for one in ids]


def test_odd_vectors(spark, scratch_dir):
    # Made-up vectors: nulls, infinities, an empty one, copies, a constant dimension and clashing columns.
    vectors = [[1.0, 2.0, 5.0], [1.0, 2.0, 5.0], [3.0, -2.0, 5.0], None, [1.0, None, 2.0], [math.nan, 1.0, 1.0], [math.inf, 0.0, 0.0], []]
    frame = spark.createDataFrame([(one, vector, "x") for one, vector in enumerate(vectors)], "vec_id long, embedding array<float>, deviation string")
    frame.write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, scratch_dir).collect()
    assert sorted((row.vec_id, row.component, row.n, round(abs(row.whitened), 9)) for row in found) == [(0, 1, 2, 1.0), (1, 1, 2, 1.0), (2, 1, 2, 1.0)]
    frame.where("embedding is null").write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, f"{scratch_dir}/none").count() == 0
