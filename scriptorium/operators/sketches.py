"""Small-memory summaries: heavy hitters with bounded error.

Distinct counts and quantiles use Spark's own sketches (``approx_count_distinct``,
HyperLogLog++, and ``percentile_approx``). The frequent-items summary is a per-partition
pandas step: Spark's ``approx_top_k`` takes a number of items, not a share of all rows and
an error bound.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(k: int, key: str):
    """Per-partition Misra-Gries summary with at most ``k`` counters.

    Each Arrow batch is counted exactly, added to the running summary, and the
    summary is pruned by the (k+1)-th largest counter. Every pruning removes at least
    (k+1) times its amount from the counter total, so no estimate is more than
    N_partition / (k+1) below the true count. One extra row (null key) carries the
    partition's number of items.
    """
    def run(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            if len(pdf) == 0:
                continue
            summary = summary.add(pdf[key].value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({key: summary.index.astype(object), "count": summary.values.astype("int64"),
                            "items": 0})
        yield pd.DataFrame({key: [None], "count": [0], "items": [total]})
    return run


def heavy_hitters(items: DataFrame, key: str, phi: Fraction | str | float, epsilon: Fraction | str | float) -> DataFrame:
    """Items whose share of all occurrences may reach ``phi``, with bounded-error counts.

    Every item with true count >= phi*N is reported, none below (phi-epsilon)*N, and each
    ``count_estimate`` is at most epsilon*N below the true count. Each partition keeps at
    most ceil(1/epsilon) counters, so only that many rows per partition are shuffled.
    """
    phi, epsilon = Fraction(str(phi)), Fraction(str(epsilon))
    if not 0 < epsilon < phi <= 1:
        raise ValueError("need 0 < epsilon < phi <= 1")
    k = math.ceil(1 / epsilon)
    schema = f"{key} string, count long, items long"
    summaries = items.select(key).mapInPandas(_misra_gries(k, key), schema)
    merged = (summaries.groupBy(key).agg(F.sum("count").alias("count_estimate"), F.sum("items").alias("items"))
              .checkpoint())
    total = merged.where(F.col(key).isNull()).select("items").first()
    n_items = int(total[0]) if total and total[0] is not None else 0
    threshold = math.ceil((phi - epsilon) * n_items)
    return (merged.where(F.col(key).isNotNull() & (F.col("count_estimate") >= F.lit(max(threshold, 1))))
            .select(key, "count_estimate"))
