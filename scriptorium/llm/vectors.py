"""Vector columns as matrices of whole numbers, in which sums and products are exact."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LARGEST = 2 ** 28  # entries beyond it, in steps, are taken for broken


def usual_size(vectors: DataFrame, vec_col: str) -> int:
    """The most frequent length of a vector (the greatest of equally frequent ones; 0 if there is none)."""
    size = F.size(vec_col)
    sizes = vectors.where(F.col(vec_col).isNotNull() & (size > 0)).groupBy(size.alias("size")).count()
    found = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return found["size"] if found else 0


def on_grid(column: pa.Array, size: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the usable vectors in a list column, and a row ``floor(steps * entry)`` for each.

    Usable vectors have ``size`` entries, all of them finite."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    fits = (sizes == size) & (size > 0)
    if not fits.all():
        entries = entries[np.repeat(fits, sizes)]
    rows = np.floor(entries.reshape(-1, max(size, 1)) * steps)
    usable = (np.abs(rows) < LARGEST).all(1)  # never true of NaN
    return np.flatnonzero(fits)[usable], rows[usable].astype(np.int64)
