"""Whitening of embeddings on their strongest components.

Spark reduces the distinct vectors to a covariance matrix. Its largest eigenvalues
are found by contour integration: bisection with inertia counts places borders
in the gaps between eigenvalues, complex solves along a circle through two borders
project on what lies between, and a Rayleigh-Ritz step in the projected space gives
the components. The count between the borders tells whether any is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import job_dir

SCALE, SHIFT = 64, 1_000_000
"""An entry c counts as the whole number floor(SCALE * c) + SHIFT."""

MOST_AT_ONCE = 8
"""Eigenvalues within one contour, unless they lie too close together to part."""

CONTOUR_POINTS = 16


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with a symmetric matrix's eigenvalues."""
    work = np.array(matrix, dtype=np.float64)
    for at in range(len(work) - 2):
        mirror = work[at + 1:, at].copy()
        length = np.linalg.norm(mirror)
        mirror[0] += np.copysign(length, mirror[0])
        if norm := np.linalg.norm(mirror):
            mirror /= norm
            work[at + 1:, at:] -= 2 * np.outer(mirror, mirror @ work[at + 1:, at:])
            work[at:, at + 1:] -= 2 * np.outer(work[at:, at + 1:] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, -1) ** 2


def count_above(form: tuple[np.ndarray, np.ndarray], border: float) -> int:
    """Eigenvalues greater than ``border``: the positive pivots of the shifted tridiagonal matrix."""
    diagonal, squares = form
    pivot, count = 1.0, 0
    for value, square in zip(diagonal.tolist(), [0.0, *squares.tolist()], strict=True):
        pivot = value - border - square / (pivot or 1e-300)
        count += pivot > 0
    return count


def borders(form: tuple[np.ndarray, np.ndarray], most: int) -> list[tuple[float, int]]:
    """Falling borders in the widest gaps between eigenvalues, each with the count above it.

    The first has none above it and the last ``most`` or more. Eigenvalues that are
    close together are not parted.
    """
    size = len(form[0])
    reach = float(np.abs(form[0]).max() + 2 * np.sqrt(form[1].max(initial=0.0))) * 1.01
    places: list[float] = []
    for rank in range(size):
        low, high = -reach, places[-1] + 1e-9 * reach if places else reach
        while high - low > 1e-10 * reach:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(form, middle) > rank else (low, middle)
        places.append(high)
    places.append(places[-1] - 0.1 * reach)
    found, count = [(places[0] + 0.1 * reach, 0)], 0
    while count < most:
        gap = lambda end: places[end - 1] - places[end]
        end = max(range(count + 1, min(count + MOST_AT_ONCE, size) + 1), key=gap)
        while gap(end) < 1e-7 * reach:
            end += 1
        found.append(((places[end - 1] + places[end]) / 2, end))
        count = end
    return found


def between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a symmetric matrix between two borders, and their unit eigenvectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    start = np.random.default_rng(1).standard_normal((size, min(size, 2 * count + 8)))
    least = np.inf
    for _ in range(60):
        space = np.zeros_like(start)
        for turn, weight in zip(turns, weights, strict=True):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, start.astype(complex))
            space += weight / 2 * (radius * turn * solved).real
        space = np.linalg.qr(space)[0]
        values, mixes = np.linalg.eigh(space.T @ matrix @ space)
        start = space @ mixes
        off = np.abs(matrix @ start - start * values).max(axis=0)
        inside = np.flatnonzero((values > low) & (values < high))
        if len(inside) < count:
            continue
        # Mixtures of outer eigenvectors can have a value inside too, but they fit badly.
        inside = np.sort(inside[np.argsort(off[inside])[:count]])
        rest = off[inside].max()
        # Repeat until rounding is all that is left.
        if rest >= least / 2 or rest == 0:
            return values[inside], start[:, inside]
        least = rest
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def strongest_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    scale = float(np.trace(matrix)) / max(len(matrix), 1)
    if not scale > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = matrix / scale
    values, vectors = [], []
    found = borders(tridiagonal(matrix), min(most, len(matrix)))
    for (high, before), (low, count) in zip(found, found[1:], strict=False):
        inside, columns = between(matrix, low, high, count - before)
        values.append(inside[::-1])
        vectors.append(columns[:, ::-1])
    return np.concatenate(values)[:most] * scale, np.column_stack(vectors)[:, :most]


@dataclass
class Whitening:
    """``count`` distinct vectors with their ``sums``, eigenvalues, unit eigenvectors as columns, and the total variance."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float


def whole_numbers(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * entries).astype(np.int64) + SHIFT).reshape(len(column), -1)


def usable(embeddings: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite."""
    finite = lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))
    return embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite))


def fit_whitening(embeddings: DataFrame, vector: str = "embedding", most: int = 16) -> Whitening | None:
    """Whitening fitted to the distinct vectors of ``embeddings``; None without any.

    Vectors with nulls or entries that are not finite are left out. All others
    must have one length. Only sums over all vectors reach the driver: a number for each
    pair of dimensions.
    """
    spark = embeddings.sparkSession
    path = f"{job_dir(spark, 'whitening')}/distinct"

    def round_off(batches):
        for batch in batches:
            if batch.num_rows:
                rows = whole_numbers(batch.column(0))
                yield pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.int64()))], ["entries"])

    usable(embeddings, vector).select(vector).mapInArrow(round_off, "entries array<long>").distinct().write.parquet(path)
    distinct = spark.read.schema("entries array<long>").parquet(path)

    def rows_of(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)

    def add_up(batches):
        total, count = 0, 0
        for batch in batches:
            if batch.num_rows:
                total, count = total + rows_of(batch).sum(axis=0), count + batch.num_rows
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), count))], ["place", "total", "n"])

    found = distinct.mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n")).orderBy("place").collect()
    if not found:
        return None
    sums, count = np.array([row[1] for row in found]), found[0][2]
    middle = np.array([round(int(total) / count) for total in sums])

    def multiply(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                # Whole numbers near 0: their products add up exactly.
                rows = (rows_of(batch) - middle).astype(np.float64)
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    products = distinct.mapInArrow(multiply, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place")
    rest = np.array([int(total) - count * int(centre) for total, centre in zip(sums, middle, strict=True)]) / count
    covariance = products.column("total").to_numpy().reshape(len(sums), -1) / count - np.outer(rest, rest)
    values, vectors = strongest_components(covariance, most)
    real = values > 1e-12 * np.trace(covariance)
    values, vectors = values[real], vectors[:, real]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0))
    return Whitening(count, sums, values, vectors, float(np.trace(covariance)), error)


def whiten(embeddings: DataFrame, fitted: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, deviation (long) and whitened (array of double) for every usable vector.

    ``whitened`` has the vector's distance from the mean along each component, in standard
    deviations. Components without variance are left out, so it can be shorter than asked, or
    empty. ``deviation`` is the exact sum of (count * entry - sum)^2 over the dimensions, or
    null beyond 64 bits. Repeated rows give repeated results; other columns are ignored.
    """
    scaled = fitted.vectors / np.sqrt(fitted.values)

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = whole_numbers(batch.column(1))
            apart = fitted.count * rows - fitted.sums
            size = (apart.astype(np.float64) ** 2).sum(axis=1)
            found = (apart / fitted.count) @ scaled
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((apart * apart).sum(axis=1), mask=size >= 2.0**63), pa.ListArray.from_arrays(offsets, found.ravel())],
                [key, "deviation", "whitened"])

    kind = embeddings.schema[key].dataType.simpleString()
    return usable(embeddings, vector).select(key, vector).mapInArrow(project, f"{key} {kind}, deviation long, whitened array<double>")
