"""Exact search for the vectors with the highest inner products, in three phases.

A score is the sum of partial scores, one for each group of neighbouring entries. Every query
has one threshold for all groups:

1. Each task gathers, for each group, the rows with the best partial scores, and adds up the
   whole scores of these few. The k-th best of all of them is a safe cutoff: the result has
   no lower score.
2. The cutoffs are broadcast. A row can only reach one if some partial score reaches its share
   of it, the cutoff divided by the number of groups; all such rows are collected.
3. Their remaining partial scores are added, and those that reach the cutoff are ranked.

Scores are products of whole numbers and exact. Queries are taken in blocks of bounded size, and
each block meets every vector where it lies; only scores that may rank are shuffled.

Vectors and queries that are null, hold null or non-finite entries, have a null id, or differ in
length from most take no part. Rows with a query's id are its own and no results. Equal scores
are ranked by id, repeated rows one after the other, and a query that occurs twice is answered twice.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.common import stored
from scriptorium.llm.vectors import on_grid, usual_size

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUPS = 2
QUERIES = 8192       # queries of a block, about
CELLS = 1 << 21      # partial scores held at once
NEVER = -(1 << 62)   # below every score


def partial_scores(rows: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """For each group of entries, the partial score of every row (down) with every query (across).

    In the smallest type of number that holds the whole scores exactly."""
    size = rows.shape[1]
    largest = float(abs(rows).max(initial=0)) * float(abs(queries).max(initial=0)) * size
    kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    edges = np.linspace(0, size, min(GROUPS, size) + 1).astype(int)
    return [rows[:, a:b].astype(kind) @ queries[:, a:b].T.astype(kind) for a, b in zip(edges, edges[1:])]


class QueryBlock:
    """A bounded number of queries, as every task holds them."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]

    def own(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places (row, query) at which a query would meet its own id."""
        first, last = (np.searchsorted(self.ids, ids, side) for side in ("left", "right"))
        some = np.flatnonzero(last > first)
        return np.repeat(some, (last - first)[some]), np.concatenate(
            [np.empty(0, np.int64), *(np.arange(first[i], last[i]) for i in some)]).astype(np.int64)

    def best_scores(self, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """A column for each query: up to k whole scores, of rows that a group ranks among its k best."""
        parts, own = partial_scores(rows, self.rows), self.own(ids)
        low = parts[0].dtype.type(NEVER // 4)
        for part in parts:
            part[own] = low
        n = min(k, len(rows))
        listed = np.concatenate([np.argpartition(p, len(p) - n, axis=0)[-n:] for p in parts])
        listed.sort(axis=0)
        whole = sum(np.take_along_axis(p, listed, 0) for p in parts).astype(np.int64)
        whole[1:][listed[1:] == listed[:-1]] = NEVER  # listed by both groups
        whole[whole < low / 2] = NEVER
        return np.sort(whole, axis=0)[-k:]

    def reaching(self, ids: np.ndarray, rows: np.ndarray, cutoffs: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query, id and score of all that reach a query's cutoff, the best k of each query."""
        parts = partial_scores(rows, self.rows)
        share = (-(-cutoffs // len(parts))).astype(parts[0].dtype)
        row, query = np.nonzero(reduce(np.logical_or, (p >= share for p in parts)))
        score = sum(p[row, query] for p in parts).astype(np.int64)
        there = (score >= cutoffs[query]) & (ids[row] != self.ids[query])
        row, query, score = row[there], query[there], score[there]
        order = np.lexsort((ids[row], -score, query))
        row, query, score = row[order], query[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < k], ids[row][rank < k], score[rank < k]


def _pieces(batches, size: int, steps: int, block: QueryBlock):
    """Ids and rows of all usable vectors, so few at once that their scores fit in memory."""
    n = max(1, CELLS // max(len(block.ids), 1))
    for b in batches:
        places, rows = on_grid(b.column("vec"), size, steps)
        ids = b.column("id").take(pa.array(places)).to_numpy()
        for k in range(0, len(rows), n):
            yield ids[k:k + n], rows[k:k + n]


def _answers(vectors: DataFrame, block: QueryBlock, size: int, steps: int, k: int) -> DataFrame:
    def gather(batches):
        best = np.full((k, len(block.ids)), NEVER)
        for ids, rows in _pieces(batches, size, steps, block):
            best = np.sort(np.concatenate([best, block.best_scores(ids, rows, k)]), axis=0)[-k:]
        place, query = np.nonzero(best > NEVER)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[place, query])], ["query", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    ranked = vectors.mapInArrow(gather, "query long, score long").withColumn("rank", F.row_number().over(order))
    cutoffs = np.full(len(block.ids), NEVER // 4)  # with fewer than k scores, all reach it
    for query, score in ranked.where(F.col("rank") == k).select("query", "score").collect():
        cutoffs[query] = score

    def collect(batches):
        for ids, rows in _pieces(batches, size, steps, block):
            found = block.reaching(ids, rows, cutoffs, k)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(block.ids[found[0]])],
                                             ["query", "vec_id", "score", "query_id"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = vectors.mapInArrow(collect, "query long, vec_id long, score long, query_id long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, steps: int = 256, id_col: str = "vec_id",
           vec_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries``, the k vectors with the highest
    scores. Both tables have an integer id and a vector; entries count in whole ``steps``."""
    def of(df: DataFrame) -> DataFrame:
        return df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("vec"))

    size = usual_size(vectors, vec_col)
    asked = of(queries).where(F.size("vec") == size)
    blocks = max(1, -(-asked.count() // QUERIES))
    numbered = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    answers = []
    for number in range(blocks):
        rows = numbered.where(F.col("block") == number).toArrow()
        places, found = on_grid(rows.column("vec").combine_chunks(), size, steps)
        block = QueryBlock(rows.column("id").to_numpy()[places], found)
        answers.append(stored(_answers(of(vectors), block, size, steps, k), "top-scores"))
    return reduce(DataFrame.unionByName, answers)
