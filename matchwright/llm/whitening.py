"""Whitening of embedding vectors with eigenvectors found by contour integration.

Vectors are laid on a grid of whole numbers, so that sums over them are exact in
any order. The covariance of the distinct ones is gathered from one small matrix
per task. Its largest eigenvalues come from a FEAST solver: quadrature over a
circle in the complex plane turns solves of the shifted covariance into a
projection onto the eigenvectors whose eigenvalues lie inside, and a
Rayleigh-Ritz step on that subspace extracts them. Sturm sequences give the
inertia of the shifted matrix, that is the number of eigenvalues above a point.
They place the circles between eigenvalues and verify that none was missed.

Only matrices of dimension by dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchwright.sources.store import Workspace

#: Entries from here on are taken as not finite, so that sums of grid points stay exact.
LARGEST = 2.0**40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a symmetric matrix after Householder reflections, which keep its eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted tridiagonal matrix."""
    tiny, above, pivot = np.finfo(float).tiny, 0, 1.0
    for d, s in zip((diagonal - shift).tolist(), [0.0, *squares.tolist()]):
        pivot = d - s / (pivot or tiny)
        above += pivot > 0
    return above


def contour_projector(matrix: np.ndarray, low: float, high: float, points: int = 16) -> np.ndarray:
    """Approximate projector onto the eigenvectors with eigenvalues in (low, high), by quadrature over the circle around it."""
    centre, radius, one = (low + high) / 2, (high - low) / 2, np.eye(len(matrix))
    turns = np.exp(1j * np.pi * (np.arange(points) + 0.5) / points)
    return sum((radius * t * np.linalg.solve((centre + radius * t) * one - matrix, one)).real for t in turns) / points


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues in (low, high), falling, and their unit eigenvectors as columns."""
    size = min(len(matrix), 2 * inside + 8)
    project = contour_projector(matrix, low, high)
    basis = np.random.default_rng(0).standard_normal((len(matrix), size))
    scale = max(abs(low), abs(high))
    for _ in range(200):
        basis, _ = np.linalg.qr(project @ basis)
        values, turns = np.linalg.eigh(basis.T @ matrix @ basis)  # Rayleigh-Ritz on the subspace
        basis = basis @ turns
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        vectors = basis[:, found]
        if len(found) == inside and np.abs(matrix @ vectors - vectors * values[found]).max() <= 1e-13 * scale * len(matrix)**0.5:
            return values[found], vectors
    raise ArithmeticError(f"{len(found)} of {inside} eigenvalues between {low} and {high} found")


def largest_eigenpairs(matrix: np.ndarray, wanted: int, at_once: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, with unit eigenvectors; fewer if the others are zero up to rounding."""
    diagonal, squares = tridiagonal(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * 1.01
    floor = bound * 1e-12
    wanted = min(wanted, count_above(diagonal, squares, floor)) if bound else 0

    def place(k: int) -> float:
        """The k-th largest eigenvalue, by bisection with inertia counts."""
        low, high = 0.0, bound
        while high - low > 1e-14 * bound and low < (middle := (low + high) / 2) < high:
            low, high = (middle, high) if count_above(diagonal, squares, middle) >= k else (low, middle)
        return low

    values, vectors, high, done = np.zeros(0), np.zeros((len(matrix), 0)), bound, 0
    while done < wanted:
        upto = min(done + at_once, wanted)
        own, following = place(upto), place(upto + 1) if upto < len(matrix) else 0.0
        while upto < len(matrix) and own - following < 1e-10 * bound:  # equal eigenvalues stay together
            upto, own = upto + 1, following
            following = place(upto + 1) if upto < len(matrix) else 0.0
        low = (own + following) / 2 if upto < len(matrix) else own - 1e-3 * bound
        inside = count_above(diagonal, squares, low) - done
        part_values, part_vectors = eigenpairs_between(matrix, low, high, inside)
        values, vectors = np.append(values, part_values), np.hstack([vectors, part_vectors])
        high, done = low, done + inside
    return values[:wanted], vectors[:, :wanted]


def grid_points(vector: str, cells: int, offset: int) -> Column:
    """Every entry ``c`` as the whole number ``floor(cells * c) + offset``."""
    return F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * cells).cast("bigint") + F.lit(offset))


def usable(vector: str) -> Column:
    """Whether a vector has entries and each is a finite number below 2^40 in size."""
    wrong = lambda c: ~F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)) | F.isnan(c)
    return F.coalesce(~F.exists(vector, wrong) & (F.size(vector) > 0), F.lit(False))


def matrix_of(points: pa.Array, dimension: int) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def exact_sums(points: DataFrame, dimension: int) -> tuple[int, list[int]]:
    """Number of points and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, np.zeros(dimension, object)
        for batch in batches:
            rows += batch.num_rows
            total = total + matrix_of(batch.column(0), dimension).sum(axis=0).astype(object)
        yield pa.record_batch({"place": pa.array(range(dimension + 1), pa.int32()), "total": list(map(str, [rows, *total]))})

    found = points.select("x").mapInArrow(add, "place int, total string").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = {r.place: int(r.total) for r in found}
    return totals.get(0, 0), [totals.get(i + 1, 0) for i in range(dimension)]


def second_moments(points: DataFrame, dimension: int, centre: np.ndarray, shift: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Sum over all points of ``y y^T`` for ``y = (x - centre - shift) turn``, one small matrix per task."""
    width = turn.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = ((matrix_of(batch.column(0), dimension) - centre) - shift) @ turn
            total += y.T @ y
        yield pa.record_batch({"row": pa.array(range(width), pa.int32()), "entries": list(total)})

    sums = points.select("x").mapInArrow(multiply, "row int, entries array<double>").select(
        "row", F.posexplode("entries").alias("column", "entry")).groupBy("row", "column").agg(F.sum("entry").alias("entry"))
    result = np.zeros((width, width))
    for r in sums.collect():
        result[r.row, r.column] = r.entry
    return result


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
                   cells: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``id_col, component, n, deviation, whitened, explained, identity_error`` for each usable vector and component.

    Vectors that are null or empty, or hold an entry that is null, not finite or
    2^40 or more in size, are left out, and so are those of another length than
    most. The covariance is that of the ``n`` distinct grid points, so repeated
    vectors count once there, while each row is returned. ``deviation`` is the
    squared distance from the mean times n squared, null if too large for a long.
    There are fewer components if the points span fewer dimensions, and no rows if
    they are all equal. ``identity_error`` tells how far the covariance of the
    whitened points is from the identity.
    """
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(usable("v"))
    lengths = kept.groupBy(F.size("v").alias("length")).count()
    dimension = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0] or 0
    kept = kept.where(F.size("v") == dimension).select("id", grid_points("v", cells, offset).alias("x"))
    points = Workspace(vectors.sparkSession).write(kept.select("x").distinct(), "points")
    n, sums = exact_sums(points, dimension)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums] if n else [], np.int64)  # the mean to the next whole number
    shift = np.array([(s - int(c) * n) / n for s, c in zip(sums, centre)])
    none, one = np.zeros(dimension), np.eye(dimension)
    covariance = second_moments(points, dimension, centre, none, one) / max(n, 1) - np.outer(shift, shift)
    values, axes = largest_eigenpairs((covariance + covariance.T) / 2, components)
    turn = axes / np.sqrt(values)
    spread = second_moments(points, dimension, centre, shift, turn) / max(n, 1)
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0.0))
    explained = values / np.trace(covariance) if len(values) else values
    within_long = [int(c) * n - s for s, c in zip(sums, centre)]  # n * x - S is n * (x - centre) plus this

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, k = batch.num_rows, len(values)
            if not rows or not k:
                continue
            x = matrix_of(batch.column(1), dimension) - centre
            largest = n * (int(np.abs(x).max()) + 1)
            apart = x.astype(object if dimension * largest**2 >= 2**63 else np.int64) * n + np.array(within_long)
            deviation = [d if d < 2**63 else None for d in (apart * apart).sum(axis=1).tolist()]
            yield pa.record_batch({
                "id": batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1), rows), pa.int32()),
                "n": pa.array(np.full(rows * k, n)),
                "deviation": pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(rows), k))),
                "whitened": pa.array(((x - shift) @ turn).ravel()),
                "explained": pa.array(np.tile(explained, rows)),
                "identity_error": pa.array(np.full(rows * k, error))})

    kind = kept.schema["id"].dataType.simpleString()
    return kept.mapInArrow(project, f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
                                    "identity_error double").withColumnRenamed("id", id_col)
