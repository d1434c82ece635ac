"""Lasting levels of a measure: where its usual value moved, and to what."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.times import utc_hour

LEVELS_SCHEMA = "base_url string, hour long, requests long, typical_bytes double"


def level_starts(hours: np.ndarray, counts: np.ndarray, means: np.ndarray, errors: np.ndarray,
                 min_hours: int = 24, penalty: float = 3.0) -> list[int]:
    """Where the levels of the cheapest division start, as places in ``hours``.

    Every hour has its number (ascending), how many values it holds, their mean and their squared
    error. A division costs the squared error within its levels and, for each level, ``penalty``
    times the variance of all values times the logarithm of their number. Equally cheap ones:
    fewer levels first, then earlier starts."""
    m, total = len(hours), counts.sum()
    x = means - np.average(means, weights=counts)
    n, s, q = (np.concatenate([[0.0], np.cumsum(v)]) for v in (counts, counts * x, errors + counts * x * x))
    spread = q[-1] - s[-1] ** 2 / total
    per_level = penalty * spread / total * np.log(total)
    same = 1e-9 * spread + 1e-20 * total  # differences that are only rounding
    ends = np.append(hours, hours[-1] + 1)
    cost, levels, following = np.full(m + 1, np.inf), np.zeros(m + 1, int), np.full(m + 1, m)
    cost[m] = 0.0
    for i in range(m - 1, -1, -1):
        j = np.arange(np.searchsorted(ends, hours[i] + min_hours), m + 1)
        if not len(j):
            if i:
                continue  # too close to the end to start a level
            j = np.array([m])  # a single level may be shorter
        size, total_x = n[j] - n[i], s[j] - s[i]
        costs = q[j] - q[i] - total_x ** 2 / size + per_level + cost[j]
        best = np.flatnonzero(costs <= costs.min() + same)
        best = best[np.argmin(levels[j[best]])]
        cost[i], following[i], levels[i] = costs[best], j[best], levels[j[best]] + 1
    starts = [0]
    while following[starts[-1]] < m:
        starts.append(int(following[starts[-1]]))
    return starts


def _levels_of_url(hourly: pd.DataFrame) -> pd.DataFrame:
    hourly = hourly.sort_values("hour")
    hours = hourly["hour"].to_numpy()
    counts, means = hourly["n"].to_numpy(float), hourly["mean"].to_numpy()
    starts = level_starts(hours, counts, means, hourly["error"].to_numpy())
    sizes = np.add.reduceat(counts, starts)
    return pd.DataFrame({
        "base_url": hourly["base_url"].iloc[0], "hour": hours[starts],
        "requests": sizes.astype("int64"), "typical_bytes": np.expm1(np.add.reduceat(counts * means, starts) / sizes)})


def payload_levels(requests: DataFrame) -> DataFrame:
    """``base_url, level_start, requests, typical_bytes``: the lasting levels of the logarithm of
    each URL's payload size (``base_url, logged_at, bytes``, without nulls).

    Requests are summed up by hour first, so a task handles one row for each hour of a URL,
    however busy it is."""
    size = F.log1p(F.col("bytes").cast("double"))
    hour = F.floor(F.unix_seconds(utc_hour(F.col("logged_at"))) / 3600)
    hourly = requests.groupBy("base_url", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(size).alias("mean"), (F.var_pop(size) * F.count(F.lit(1))).alias("error"))
    levels = hourly.groupBy("base_url").applyInPandas(_levels_of_url, LEVELS_SCHEMA)
    return levels.select("base_url", F.timestamp_seconds(F.col("hour") * 3600).alias("level_start"), "requests", "typical_bytes")
