"""Whitening of vectors along their main components.

The components are the eigenvectors of the covariance with the largest
eigenvalues, found by subspace iteration. The covariance is never formed: each
pass multiplies the centred vectors by a narrow block of directions on the way out
and back, and only that block's products leave the tasks. Between passes a
Chebyshev polynomial damps the part of the spectrum below the block and lifts
the part above it. Then the block is made orthogonal and rotated to its own
eigenvectors (QR and Rayleigh-Ritz), until what is left of the eigenvalue equation
is as small as double precision allows.

Vectors hold whole numbers, so their count, sums and distances from the mean are exact.
They are centred on a whole vector near the mean before anything is multiplied, so
a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

COMPONENTS = 16
DEGREE = 8  # passes between two rotations of the block
RESIDUAL = 1e-13  # of the largest eigenvalue
MOST_ROTATIONS = 200
GOOD_ENOUGH = 1e-9  # residual at which the last rotation is still accepted
LARGEST_LONG = 2.0**63
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _rows(batch: pa.RecordBatch, origin: np.ndarray) -> np.ndarray:
    """The batch's vectors as whole numbers counted from ``origin``."""
    return pc.list_flatten(batch.column("vector")).to_numpy().reshape(-1, len(origin)) - origin


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = pc.list_flatten(batch.column("vector")).to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(vectors.shape[1])), pa.array(np.full(vectors.shape[1], len(vectors))), pa.array(vectors.sum(axis=0))],
                ["dim", "n", "total"],
            )


class Fit:
    """The distinct vectors with their exact count and sums."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors
        sums = vectors.mapInArrow(_totals, "dim long, n long, total long").groupBy("dim")
        found = sums.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("dim").collect()
        self.n = int(found[0]["n"]) if found else 0
        totals = [int(r["total"]) for r in found]
        self.origin = np.array([t // self.n for t in totals], np.int64)
        # Sums of the vectors counted from the origin: less than n in each dimension.
        self.rest = np.array([t % self.n for t in totals], np.int64)

    def centred(self, batch: pa.RecordBatch) -> np.ndarray:
        return _rows(batch, self.origin) - self.rest / self.n

    def _summed(self, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``product`` (a matrix) over all vectors, divided by their number."""
        origin, mean = self.origin, self.rest / self.n

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                total = total + product(_rows(batch, origin) - mean)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["row", "cells"])

        width = product(np.zeros((1, len(origin)))).shape[1]
        rows = self.vectors.mapInArrow(add, "row long, cells array<double>").groupBy("row")
        found = rows.agg(*(F.sum(F.col("cells")[j]).alias(str(j)) for j in range(width))).orderBy("row").collect()
        return np.array([r[1:] for r in found]) / self.n

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``: one pass over the vectors."""
        return self._summed(lambda x: x.T @ (x @ block))

    def variance(self) -> float:
        """Sum of the variances of all dimensions."""
        return float(self._summed(lambda x: np.array([[(x * x).sum()]]))[0, 0])

    def whitened_covariance(self, directions: np.ndarray) -> np.ndarray:
        """Covariance of the vectors projected on ``directions``."""
        together = self._summed(lambda x: np.vstack([(x @ directions).T @ (x @ directions), (x @ directions).sum(axis=0)]))
        return together[:-1] - np.outer(together[-1], together[-1])


def main_components(times: Callable[[np.ndarray], np.ndarray], width: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors (columns) of a covariance known by its products.

    ``times`` multiplies it by a block of columns. Raises an error if the residual
    stays above ``GOOD_ENOUGH`` of the largest eigenvalue.
    """
    size = min(width, 3 * components)  # a wider block settles in fewer passes
    block = np.linalg.qr(np.random.default_rng(7).normal(size=(width, size)))[0]
    image, best = times(block), np.inf
    for _ in range(MOST_ROTATIONS):
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = slice(0, min(components, size))
        residual = np.abs(image - block * values)[:, wanted].max() / max(values[0], np.finfo(float).tiny)
        # Near the limits of double precision the residual stops falling.
        if residual <= RESIDUAL or values[0] <= 0 or (residual <= GOOD_ENOUGH and residual > best / 2):
            return values[wanted], block[:, wanted]
        best = min(best, residual)
        # Chebyshev recurrence, scaled to 1 at the largest eigenvalue; the damped interval is mapped to [-1, 1].
        half = max(values[-1], values[0] * 1e-6) / 2
        scale = half / (values[0] - half)
        sigma, earlier, now = scale, block, (image - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / scale - sigma)
            earlier, now = now, (times(now) - half * now) * (2 * following / half) - sigma * following * earlier
            sigma = following
        block = np.linalg.qr(now)[0]
        image = times(block)
    raise ArithmeticError(f"components did not settle: residual {residual:.1e} of the largest eigenvalue")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors (vec_id, vector: whole numbers) on their main components, each scaled to unit variance.

    Mean and covariance are those of the distinct vectors. Returns for each vector
    and component: vec_id, component from 1 by falling variance, n (distinct
    vectors), deviation (the exact sum over dimensions of (n * x - sum)^2; null if it
    exceeds a long), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the whitened values is from the
    identity, at most). Vectors that are null, empty or hold a null take no part, nor do
    those of a length other than the most frequent one. Directions without variance
    are no components, so a table without two different vectors gives no rows.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where("size(vector) > 0 and forall(vector, x -> x is not null)")
    sizes = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    nothing = vectors.sparkSession.createDataFrame([], WHITENED)
    if sizes is None:
        return nothing
    whole = whole.where(F.size("vector") == sizes["size"])
    fit = Fit(stored(whole.select("vector").distinct(), "distinct-vectors"))
    values, directions = main_components(fit.times, sizes["size"], components)
    real = values > values[0] * 1e-12
    values, directions = values[real], directions[:, real]
    if not len(values):
        return nothing
    scaled, explained = directions / np.sqrt(values), values / fit.variance()
    error = float(np.abs(fit.whitened_covariance(scaled) - np.eye(len(values))).max())
    n, origin, rest = fit.n, fit.origin, fit.rest

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _rows(batch, origin)
            away = x - rest / n
            fits = ((away * n) ** 2).sum(axis=1) < LARGEST_LONG * (1 - 1e-9)
            exact = n * np.where(fits[:, None], x, 0) - rest
            deviation = pa.array((exact * exact).sum(axis=1), mask=~fits)
            rows = pa.array(np.repeat(np.arange(len(x)), k))
            constant = (np.full(len(x) * k, c) for c in (n, error))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(next(constant)),
                    deviation.take(rows), pa.array((away @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(next(constant)),
                ],
                [c.split()[0] for c in WHITENED.split(", ")],
            )

    return whole.mapInArrow(project, WHITENED)
