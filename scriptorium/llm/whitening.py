"""Whitening of embeddings: their main directions, each scaled to variance one.

The entries are put on a grid of whole numbers, so the sums and products of all vectors are
exact and do not depend on the order in which tasks finish. The covariance is gathered in one
pass over vectors from which the nearest whole mean was taken.

Its eigenvectors are found in single precision and then corrected by the iterations of Ogita
and Aishima, which are matrix products in extended precision and double the right digits each
time. Eigenvalues too close together for that form a cluster: the covariance within its
subspace, less the cluster's middle, is solved on its own and turns the vectors apart.

Vectors that are null, hold null or non-finite entries, or differ in length from most have no
result. A direction without variance has null values. Repeated rows count as often as they
occur; null and repeated ids are passed on.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.vectors import on_grid, usual_size

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT = np.longdouble
ROWS = 4096  # vectors multiplied at once


def _turned(a: np.ndarray, x: np.ndarray, values: np.ndarray, near: np.ndarray) -> np.ndarray:
    """``x`` with the vectors of each cluster of eigenvalues turned into its own eigenvectors."""
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(~near[order[1:], order[:-1]]) + 1):
        if len(cluster) > 1:
            basis = x[:, cluster]
            inner = basis.T @ (a @ basis) - values[cluster].mean() * (basis.T @ basis)
            scale = abs(inner).max()
            if scale > 0:
                x[:, cluster] = basis @ np.linalg.eigh((inner / scale).astype(np.float64))[1]
    return x


def eigenvectors(a: np.ndarray, most_rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and the unit eigenvectors (columns) of a symmetric matrix."""
    a = a.astype(EXACT)
    scale = abs(a).max(initial=0) or EXACT(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(EXACT)
    one = np.eye(len(a), dtype=EXACT)
    for _ in range(most_rounds):
        r, s = one - x.T @ x, x.T @ (a @ x)
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        apart = values[None, :] - values[:, None]
        rest = np.linalg.norm((s - np.diag(values)).astype(np.float64)) + np.linalg.norm(r.astype(np.float64))
        near = abs(apart) <= 2 * rest
        step = np.where(near, r / 2, (s + values * r) / np.where(near, 1, apart))
        x = x + x @ step
        np.fill_diagonal(near, False)
        if near.any():
            x = _turned(a, x, values, near)
        elif abs(step).max(initial=0) < 1e-17:
            break
    x = x + x @ (one - x.T @ x) / 2  # the last turns within clusters may have left right angles by a little
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned from ``n`` vectors.

    ``middle`` is the whole number nearest to each entry's mean and ``rest`` is n times what the mean has
    beyond it; ``turn`` has a column for each component, NaN if it has no variance."""
    steps: int
    n: int
    middle: np.ndarray
    rest: np.ndarray
    turn: np.ndarray
    explained: tuple[float, ...]

    def apart(self, rows: np.ndarray) -> np.ndarray:
        """How far vectors on the grid lie from the mean."""
        return (rows - self.middle) - self.rest / max(self.n, 1)

    def deviations(self, rows: np.ndarray) -> pa.Array:
        """For each vector the sum of ``(n * entry - sum of all vectors' entries) ** 2``, exact."""
        y = rows - self.middle
        largest = self.n * int(abs(y).max(initial=0)) + self.n
        if largest ** 2 * max(len(self.middle), 1) < 2 ** 63:
            return pa.array(((self.n * y - self.rest) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        y = y.astype(object) * self.n - self.rest.astype(object)
        return pa.array([int(v) if v < 10 ** 38 else None for v in (y ** 2).sum(1)], pa.decimal128(38, 0))


def _summed(vectors: DataFrame, vec_col: str, size: int, steps: int, of_rows) -> tuple[int, np.ndarray]:
    """The number of usable vectors, and the sum of ``of_rows(rows)``, an array of fixed length."""
    def run(batches):
        n, total = 0, 0
        for b in batches:
            rows = on_grid(b.column("vec"), size, steps)[1]
            n += len(rows)
            for k in range(0, len(rows), ROWS):
                total = total + of_rows(rows[k:k + ROWS])
        if n:
            cells = pa.array(range(-1, len(total)), pa.int32())
            yield pa.RecordBatch.from_arrays([cells, pa.array([float(n), *total.tolist()], pa.float64())], ["cell", "total"])

    cells = vectors.select(F.col(vec_col).alias("vec")).mapInArrow(run, "cell int, total double")
    found = dict(cells.groupBy("cell").agg(F.sum("total")).collect())  # their number depends on the length only
    return int(found.get(-1, 0)), np.array([found.get(k, 0.0) for k in range(max(len(found) - 1, 0))])


def fit(vectors: DataFrame, vec_col: str = "embedding", components: int = 8, steps: int = 1024) -> Whitening:
    """Learns the first ``components`` directions from all vectors, on a grid of ``1 / steps``.

    Only sums reach the driver: one for each entry, and for each pair of entries."""
    size = usual_size(vectors, vec_col)
    n, total = _summed(vectors, vec_col, size, steps, lambda rows: rows.sum(0))
    if not n:
        return Whitening(steps, 0, np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros((size, 0)), ())
    total = [int(t) for t in total]
    middle = np.array([(2 * t + n) // (2 * n) for t in total], np.int64)
    rest = np.array([t - n * int(m) for t, m in zip(total, middle)], np.int64)
    upper = np.triu_indices(size)

    def products(rows: np.ndarray) -> np.ndarray:
        y = (rows - middle).astype(np.float64)
        return (y.T @ y)[upper]

    both = np.zeros((size, size), EXACT)
    both[upper] = _summed(vectors, vec_col, size, steps, products)[1]
    beyond = rest.astype(EXACT) / n
    both[upper] = both[upper] / n - np.outer(beyond, beyond)[upper]
    both = np.triu(both) + np.triu(both, 1).T
    values, turn = (x[..., :components] for x in eigenvectors(both))
    trace = np.trace(both)
    there = values > trace * size * np.finfo(np.float64).eps
    turn = np.where(there, turn / np.sqrt(np.where(there, values, 1)), np.nan).astype(np.float64)
    return Whitening(steps, n, middle, rest, turn, tuple(float(v / trace) if trace else 0.0 for v in values))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``id_col, whitened, deviation`` of every usable vector: its values by component, and n squared
    times its squared distance from the mean, in steps of the grid."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"))

    def run(batches):
        for b in batches:
            places, found = on_grid(b.column("vec"), len(model.middle), model.steps)
            values = model.apart(found) @ model.turn
            whitened = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * values.shape[1],
                                                pa.array(values.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([b.column("id").take(pa.array(places)), whitened, model.deviations(found)],
                                             ["id", "whitened", "deviation"])

    kind = T.StructType([rows.schema["id"], *T.StructType.fromDDL("whitened array<double>, deviation decimal(38,0)")])
    return rows.mapInArrow(run, kind).withColumnRenamed("id", id_col)


def identity_error(vectors: DataFrame, model: Whitening, vec_col: str = "embedding") -> float | None:
    """The largest difference between the covariance of the whitened vectors, measured over all of
    them, and the identity; None if no component has variance."""
    turn = model.turn[:, ~np.isnan(model.turn).any(0)]
    k = turn.shape[1]
    if not k:
        return None

    def products(rows: np.ndarray) -> np.ndarray:
        w = model.apart(rows) @ turn
        return np.concatenate([(w.T @ w).ravel(), w.sum(0)])

    n, total = _summed(vectors, vec_col, len(model.middle), model.steps, products)
    mean = total[k * k:] / n
    return float(abs(total[:k * k].reshape(k, k) / n - np.outer(mean, mean) - np.eye(k)).max())
