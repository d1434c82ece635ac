"""A join that stays balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000     # a hot key has over a thousandth of all rows, so there are under 1,000
HOT_PARTS = 64       # tasks that share the rows of a hot key


def join_counted(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str,
                 count: str = "rows") -> DataFrame:
    """Inner join of ``rows`` to ``lookup``, which holds each key once and how many of the
    rows have it. The lookup is read twice, so it should be stored.

    The rows of a hot key are split over several tasks by a hash of ``spread_by``, and its
    lookup row is copied to each. Null keys match nothing."""
    keys = list(keys)
    total = lookup.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT_SHARE > F.lit(total)
    hot = F.broadcast(lookup.where(is_hot).select(*keys, F.lit(True).alias("_hot")))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(HOT_PARTS)).cast("int")).otherwise(0)
    split = rows.join(hot, keys, "left").withColumn("_part", part).drop("_hot")
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return split.join(lookup.withColumn("_part", F.explode(parts)), keys + ["_part"]).drop("_part")
