"""Whiten embedding vectors: project them on their strongest principal directions at unit variance.

The covariance matrix is never formed. Its products with a few directions at a time are sums over
all vectors, taken on the cluster. A Jacobi-Davidson search needs nothing else: it keeps a small
subspace, reads the best directions off it, and widens it by rough solutions of a correction equation
for every direction that is not exact yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.llm.tables import staged

COMPONENTS = 32
# Entries are rounded down to multiples of 1 / SCALE and shifted, so that their sums are exact.
SCALE = 64
SHIFT = 1_000_000
# Further directions in the subspace, steps of each correction solve, and most rounds of the search.
GUARDS = 8
INNER_STEPS = 8
MAX_ROUNDS = 100
# Directions with a smaller share of the variance cannot be told from rounding.
RESOLVED = 1e-11
SLICE = 4_096

Product = Callable[[np.ndarray], np.ndarray]


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite entries as exact integers, with their length."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    odd = F.exists("c", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("c")).where(F.col("c").isNotNull() & ~odd)
    return staged(good.select("vec_id", F.size("c").alias("dim"), F.transform("c", lambda c: F.floor(c * SCALE) + SHIFT).alias("x")),
                  "whole-vectors")


def _slices(batch: pa.RecordBatch, column: int, dim: int) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch as matrices of at most ``SLICE`` rows, each with its first row."""
    for start in range(0, batch.num_rows, SLICE):
        part = batch.column(column).slice(start, SLICE)
        yield start, part.flatten().to_numpy().reshape(len(part), dim)


def _sums(vectors: DataFrame, dim: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dim + 1, np.int64)
        for batch in batches:
            for _, x in _slices(batch, 0, dim):
                total += np.append(x.sum(0), len(x))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dim + 1)), pa.array(total)], ["at", "value"])

    rows = vectors.select("x").mapInArrow(add, "at long, value long").groupBy("at").agg(F.sum("value")).orderBy("at").collect()
    found = np.array([r[1] for r in rows], np.int64)
    return int(found[-1]), found[:-1]


def covariance_product(vectors: DataFrame, count: int, sums: np.ndarray) -> Product:
    """A function that multiplies the covariance of all vectors with the columns of a matrix.

    Each call is one pass over the vectors. A task centres its vectors, multiplies them with the
    columns and back, and hands on one matrix of dimensions x columns; these are added up on the
    cluster, so the driver receives a single one.
    """
    dim = len(sums)

    def product(columns: np.ndarray) -> np.ndarray:
        wide = columns.shape[1]

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((dim, wide))
            for batch in batches:
                for _, x in _slices(batch, 0, dim):
                    centred = (count * x - sums) / count
                    total += centred.T @ (centred @ columns)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(dim * wide)), pa.array(total.ravel())], ["at", "value"])

        parts = vectors.select("x").mapInArrow(multiply, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
        return parts.toPandas().sort_values("at")["value"].to_numpy().reshape(dim, wide) / count

    return product


def _new_directions(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions that the columns of ``found`` add to the orthonormal ``known`` ones."""
    out = known[:, :0]
    for column in found.T:
        size = np.linalg.norm(column)
        if not size:
            continue
        column = column / size
        have = np.hstack([known, out])
        for _ in range(2):  # the second pass removes what rounding left of the first
            column = column - have @ (have.T @ column)
            left = np.linalg.norm(column)
            if left < 1e-8:
                break
            column = column / left
        else:
            out = np.column_stack([out, column])
    return out


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions of ``product(x) = right`` for every column at once, by ``steps`` steps of MINRES."""
    tiny = np.finfo(float).tiny
    norm = lambda m: np.maximum(np.linalg.norm(m, axis=0), tiny)
    beta = norm(right)
    vector, before = right / beta, np.zeros_like(right)
    step, step_before, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cosine, cosine_before, sine, sine_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    rest = beta.copy()
    for turn in range(steps):
        image = product(vector)
        alpha = (vector * image).sum(0)
        image = image - alpha * vector - (beta if turn else 0) * before
        beta_next = norm(image)
        diagonal = cosine * alpha - cosine_before * sine * beta
        pivot = np.maximum(np.hypot(diagonal, beta_next), tiny)
        above, top = sine * alpha + cosine_before * cosine * beta, sine_before * beta
        step, step_before = (vector - top * step_before - above * step) / pivot, step
        cosine, cosine_before = diagonal / pivot, cosine
        sine, sine_before = beta_next / pivot, sine
        solution = solution + cosine * rest * step
        rest = -sine * rest
        before, vector, beta = vector, image / beta_next, beta_next
    return solution


def leading_directions(product: Product, dim: int, count: int, trace: float, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    The matrix is known by its products and its trace alone. Every round reads the best directions off
    the subspace and locks those, from the largest down, whose residual is at the level of rounding.
    The others get a correction that is orthogonal to all directions at hand.
    """
    exact = 4 * np.finfo(float).eps * trace
    count = min(count, dim)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, min(dim, count + GUARDS))))[0]
    image = product(basis)
    locked, values = np.zeros((dim, 0)), np.zeros(0)
    for _ in range(MAX_ROUNDS):
        inner = basis.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        want = count - len(values)
        residual = image[:, :want] - basis[:, :want] * ritz[:want]
        good = np.linalg.norm(residual, axis=0) <= exact
        done = want if good.all() else int(np.argmin(good))
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if done == want:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        # Keep the best part of a subspace that has grown too wide; its images are known already.
        keep = slice(done, done + 3 * count)
        basis, image, residual, ritz = basis[:, keep], image[:, keep], residual[:, done:], ritz[done:want]
        near = np.hstack([locked, basis[:, :want - done]])
        apart = lambda m, near=near: m - near @ (near.T @ m)

        def corrected(m: np.ndarray, apart=apart, ritz=ritz) -> np.ndarray:
            m = apart(m)
            return apart(product(m) - m * ritz)

        new = _new_directions(apart(minres(corrected, -apart(residual), INNER_STEPS)), np.hstack([locked, basis]))
        if not new.shape[1]:  # rounding is all that is left in the corrections
            new = _new_directions(residual, np.hstack([locked, basis]))
        if new.shape[1]:
            basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
        else:
            image = product(basis)
    raise ArithmeticError(f"{count - len(values)} of {count} directions did not settle in {MAX_ROUNDS} rounds")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector on the leading principal directions, at unit variance.

    Returns one row per vector and component: vec_id, component (1 has the largest variance), n (the
    vectors), deviation (exact squared distance from the mean, times n squared; null if it does not fit
    a long), whitened, explained (the component's share of the variance) and identity_error (largest
    difference between the covariance of the coordinates and the identity matrix).

    Vectors that are null or hold null or non-finite entries are left out; repeated rows count each.
    Vectors of different lengths are whitened apart. Fewer components are returned if the vectors vary
    in fewer directions, none if all are equal.
    """
    whole = _whole_vectors(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    out = vectors.sparkSession.createDataFrame([], schema)
    for (dim,) in whole.select("dim").distinct().where("dim > 0").orderBy("dim").collect():
        own = whole.where(F.col("dim") == dim)
        count, sums = _sums(own, dim)
        trace = own.select("x").mapInArrow(_squares(count, sums), "value double").agg(F.sum("value")).first()[0]
        if not trace:
            continue
        product = covariance_product(own, count, sums)
        values, directions = leading_directions(product, dim, components, trace)
        strong = values > RESOLVED * trace
        values, directions = values[strong], directions[:, strong]
        scaled = directions / np.sqrt(values)
        error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
        out = out.unionByName(own.select("vec_id", "x").mapInArrow(_coordinates(count, sums, scaled, values / trace, error), schema))
    return out


def _squares(count: int, sums: np.ndarray):
    """Each task's part of the covariance's trace."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((((count * x - sums) / count) ** 2).sum() for batch in batches for _, x in _slices(batch, 0, len(sums)))
        yield pa.RecordBatch.from_arrays([pa.array([total / count], pa.float64())], ["value"])

    return add


def _coordinates(count: int, sums: np.ndarray, scaled: np.ndarray, explained: np.ndarray, error: float):
    """One row per vector and component."""
    wide = scaled.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, x in _slices(batch, 1, len(sums)):
                apart, rows = count * x - sums, len(x)
                fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 - 2.0 ** 20
                deviation = pa.array((apart * apart).sum(1), mask=~fits)
                each = pa.array(np.repeat(np.arange(rows), wide))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, rows).take(each), pa.array(np.tile(np.arange(1, wide + 1, dtype=np.int32), rows)),
                     pa.array(np.full(rows * wide, count)), deviation.take(each), pa.array(((apart / count) @ scaled).ravel()),
                     pa.array(np.tile(explained, rows)), pa.array(np.full(rows * wide, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return project


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole embeddings table on its 32 leading principal directions."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
