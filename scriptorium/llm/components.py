"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.session import shared_dir


def _hang_on_smallest(links: DataFrame, members) -> DataFrame:
    """For each node ``a`` of ``links``, hangs the partners that ``members`` admits on the
    smallest of the node and its partners."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), F.least("a", "m").alias("m"))
    joined = links.join(least, F.col("a") == F.col("c"))
    return joined.where(members).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """From links ``a, b`` (integers, either order, repeats allowed) to ``node, root``:
    every linked node but the roots, with the smallest node it can reach.

    Each round hangs larger partners, then smaller ones, on the smallest partner; the
    number of rounds grows with the logarithm of the longest chain. A hub's minimum is
    aggregated before the shuffle and its links are joined, never gathered in one task."""
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.union(edges.select("b", "a"))
        edges = _hang_on_smallest(both, F.col("b") > F.col("a")).distinct()
        own = edges.groupBy("a").agg(F.min("b").alias("b"))
        edges = _hang_on_smallest(edges, F.lit(True)).union(own).distinct().checkpoint()
