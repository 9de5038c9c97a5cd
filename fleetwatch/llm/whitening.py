"""Whitened embeddings: coordinates along the directions of largest variance, each
scaled to variance 1.

Vectors are rounded to 256ths, and each distinct one counts once.  Their covariance
matrix is never formed.  Spark multiplies it with a few directions at a time, as a
sum over centred vectors, and the Jacobi-Davidson method finds its leading
eigenvectors from such products: a small subspace gives the best approximations
(Rayleigh-Ritz), and what they miss is estimated by a few steps of MINRES on the
covariance without the directions found so far.  Directions whose error has reached
the precision of doubles are locked and no longer refined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import is_finite
from fleetwatch.llm.common import save

COMPONENTS = 4
#: Steps of the inner solver between two enlargements of the subspace.
INNER_STEPS = 4
#: Enlargements after which the search ends at the latest.
MOST_ROUNDS = 200
#: Numbers that the tasks of one product may return together (128 MB).
RETURNED_NUMBERS = 2 ** 24
EPS = float(np.finfo(float).eps)


def in_steps(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector in whole 256ths (``x``), without null vectors and
    those with null or non-finite entries.  Shorter vectors are filled up with
    zeros; entries beyond a long become the nearest long."""
    rows = vectors.select("vec_id", F.transform("embedding", lambda c: c.cast("double")).alias("v")).where(
        F.col("v").isNotNull() & F.forall("v", lambda c: F.coalesce(is_finite(c), F.lit(False))))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    x = F.transform("v", lambda c: F.floor(c * 256))
    return rows.select("vec_id", F.concat(x, F.array_repeat(F.lit(0).cast("long"), width - F.size("v"))).alias("x"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


class Covariance:
    """The covariance of the rows of ``fit`` (a stored table with a column ``x``),
    known by its products only.  ``total`` holds the exact sums of ``x``."""

    def __init__(self, fit: DataFrame):
        self.fit = fit
        self.width = len((fit.first() or {"x": []})["x"])
        # halves of 32 bits, whose sums can't overflow
        high, low, n = np.split(self._summed(lambda x: np.concatenate(
            [(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0), [len(x)]]), 2 * self.width + 1, pa.int64()), [self.width, 2 * self.width])
        self.n = int(n[0])
        self.total = [int(h) * 2 ** 32 + int(i) for h, i in zip(high, low)]
        self.mean = np.array([s / self.n for s in self.total]) if self.n else np.zeros(self.width)
        mean = self.mean
        self.trace = float(self._summed(lambda x: [((x - mean) ** 2).sum()], 1)[0]) / max(self.n, 1)

    def _summed(self, part: Callable[[np.ndarray], np.ndarray], size: int, kind: pa.DataType = pa.float64()) -> np.ndarray:
        """The sum of ``part`` over all batches of rows; each task returns one row."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, kind.to_pandas_dtype())
            for batch in batches:
                if batch.num_rows:
                    total += part(matrix(batch))
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(kind))], ["total"])

        rows = self.fit.coalesce(max(1, RETURNED_NUMBERS // size)).mapInArrow(
            run, f"total array<{'long' if kind == pa.int64() else 'double'}>").toArrow().column("total")
        return np.array([r.as_py() for r in rows], object if kind == pa.int64() else float).reshape(-1, size).sum(0)

    def times(self, block: np.ndarray) -> np.ndarray:
        """The product with the columns of ``block``, centred before multiplying."""
        mean = self.mean

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()

        return self._summed(part, block.size).reshape(block.shape) / self.n


def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """A few steps of MINRES for several symmetric systems at once, one a column."""
    def norm(a: np.ndarray) -> np.ndarray:
        return np.maximum(np.linalg.norm(a, axis=0), 1e-300)

    found = w_old = w = v_old = np.zeros_like(right)
    beta = norm(right)
    v, rest = right / beta, beta.copy()
    beta = np.zeros_like(beta)
    c_old = c = np.ones_like(beta)
    s_old = s = np.zeros_like(beta)
    for _ in range(steps):
        image = times(v)
        alpha = (v * image).sum(0)
        z = image - alpha * v - beta * v_old
        following = norm(z)
        delta = c * alpha - c_old * s * beta
        rho = np.hypot(delta, following)
        w_old, w = w, (v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w) / rho
        c_old, c, s_old, s = c, delta / rho, s, following / rho
        found = found + c * rest * w
        rest = -s * rest
        v_old, v, beta = v, z / following, following
    return found


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to ``basis``."""
    for _ in range(2):
        block = block / np.maximum(np.linalg.norm(block, axis=0), 1e-300)
        block = block - basis @ (basis.T @ block)
    left, size, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, size > 1e-10]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def leading(times: Callable[[np.ndarray], np.ndarray], width: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative
    ones, falling, and their unit eigenvectors as columns (Jacobi-Davidson)."""
    count = min(count, width)
    few, many = min(width, 2 * count), 10 * count
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, few)))[0]
    image, least, waited = times(basis), np.inf, 0
    for _ in range(MOST_ROUNDS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        best, value = basis @ turn[:, :count], values[:count]
        error = image @ turn[:, :count] - best * value
        size = np.linalg.norm(error, axis=0)
        open_ = size > width * EPS * max(value[0], 0)
        # rounding in the products may keep the last digits from settling
        waited = waited + 1 if size.max() > least / 2 else 0
        least = min(least, size.max())
        if not open_.any() or basis.shape[1] == width or (waited >= 3 and least < 1e-12 * value[0]):
            break
        if basis.shape[1] + count > many:
            basis, image = basis @ turn[:, :few], image @ turn[:, :few]

        def without(a: np.ndarray) -> np.ndarray:
            return a - best @ (best.T @ a)

        shift = value[open_]
        missing = minres(lambda a: without(times(without(a)) - shift * a), -without(error[:, open_]), INNER_STEPS)
        added = _new_directions(without(missing), basis)
        if not added.shape[1]:
            break
        basis, image = np.hstack([basis, added]), np.hstack([image, times(added)])
    return value, best / np.linalg.norm(best, axis=0)


OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def deviations(x: np.ndarray, n: int, total: list[int]) -> list[int | None]:
    """Per row the exact sum of (n x - total)^2; null beyond a long."""
    most = max([abs(t) for t in total] + [0]) + n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    if x.shape[1] * most ** 2 < 2 ** 63:
        return ((n * x - np.array(total, np.int64)) ** 2).sum(1).tolist()
    sums = ((n * x.astype(object) - np.array(total, object)) ** 2).sum(1)
    return [s if s < 2 ** 63 else None for s in sums]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector (``vec_id``, ``embedding``) and component.

    ``n`` is the number of distinct vectors, ``deviation`` the vector's exact
    squared distance from their mean, times n squared (null beyond a long),
    ``whitened`` its coordinate, ``explained`` the component's share of the
    variance and ``identity_error`` the largest entry by which the covariance of
    the whitened distinct vectors differs from the identity.

    Null vectors and vectors with null or non-finite entries give no rows, nor do
    components without variance, so equal vectors alone give none.  Repeated rows
    stay.  Shorter vectors are filled up with zeros.
    """
    rows = in_steps(vectors)
    covariance = Covariance(save(rows.select("x").distinct(), "whitening"))
    n, total, mean = covariance.n, covariance.total, covariance.mean
    value, axes = np.zeros(0), np.zeros((covariance.width, 0))
    if covariance.trace > 0:
        value, axes = leading(covariance.times, covariance.width, components)
        some = value > covariance.width * EPS * covariance.trace
        value, axes = value[some], axes[:, some]
    if not len(value):
        return vectors.sparkSession.createDataFrame([], OUTPUT)
    scaled = axes / np.sqrt(value)
    identity_error = float(np.abs(scaled.T @ covariance.times(scaled) - np.eye(len(value))).max())
    explained, count = value / covariance.trace, len(value)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, size = matrix(batch), batch.num_rows
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(size), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * count, n)),
                    pa.array([d for d in deviations(x, n, total) for _ in range(count)], pa.int64()),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * count, identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, OUTPUT)
