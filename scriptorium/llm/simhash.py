"""SimHash near-duplicate groups, linked exactly within a bit distance.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its word
shingles. Two fingerprints are linked if they differ in at most ``max_bits`` bits, and a
group is everything reachable over links.

Links are found by the generalised pigeonhole principle: split the 64 bits into m parts
and give each part its own threshold, adding up to ``max_bits - m + 1``; then any linked
pair is within the threshold of at least one part. Correlated bits share a part, and a
dynamic program picks the number of parts and their thresholds that cost the fewest
probes and candidates, estimated from the bits of all fingerprints. Every choice finds
every link.

Texts without words (null or empty) have fingerprint zero and are linked like any other.
Equal fingerprints are one node, so groups of exact copies make no pairs. Rows with a
null id belong to a group but never name it; a group of such rows only has a null name.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.common import row_key, stored, without
from scriptorium.llm.components import components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit majority fingerprint of a UTF-8 text; A-Z count as a-z."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), ">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        ones += np.unpackbits(hashes[start:start + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``key_id, key_text, fp`` of every row; ``fp`` is the fingerprint as a signed long."""
    rows = docs.select(*row_key(docs, id_col, text_col), F.encode(F.col(text_col), "UTF-8").alias("text"))

    def run(batches):
        for b in batches:
            found = [fingerprint(t.as_py(), shingle) for t in b.column("text")]
            fp = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([b.column("key_id"), b.column("key_text"), fp],
                                             ["key_id", "key_text", "fp"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:2], T.StructField("fp", T.LongType())]))


@dataclass(frozen=True)
class Part:
    """A set of bits, as a signed mask, and how many of them a probe may differ in."""
    mask: int
    bits: tuple[int, ...]
    threshold: int


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _bits(fp: pa.Array) -> np.ndarray:
    """One row of 0.0 and 1.0 for each fingerprint; column i is the bit of value 2**i."""
    raw = np.asarray(fp, "<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, how many set both."""
    def run(batches):
        n, both = 0, np.zeros((BITS, BITS))
        for b in batches:
            x = _bits(b.column("fp"))
            n, both = n + len(x), both + x.T @ x
        cells = [*range(BITS * BITS), -1]
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array([*both.ravel(), float(n)])], ["cell", "n"])

    cells = distinct.select("fp").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    found = dict(cells.collect())  # 4,097 rows whatever the input
    return int(found.get(-1, 0)), np.array([found.get(c, 0.0) for c in range(BITS * BITS)]).reshape(BITS, BITS)


def correlated_groups(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Splits the bits into ``parts`` sets of nearly equal size, correlated bits together."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    strength = np.abs(both / max(n, 1) - np.outer(p, p)) / np.maximum(spread, 1e-9)
    np.fill_diagonal(strength, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: (strength[b, sorted(left)].max(), -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (strength[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _within(differ: np.ndarray, most: int) -> np.ndarray:
    """For independent bits that differ at these rates: P(at most t differ), t = 0..most."""
    exact = np.zeros(most + 1)
    exact[0] = 1
    for d in differ:
        exact[1:] = exact[1:] * (1 - d) + exact[:-1] * d
        exact[0] *= 1 - d
    return exact.cumsum()


def plan_parts(n: int, both: np.ndarray, max_bits: int, max_probes: int = 1000) -> list[Part]:
    """The parts and thresholds with the lowest estimated number of probes and candidates.

    A threshold of -1 leaves a part out. ``max_probes`` bounds the probes made for one
    fingerprint, not what is found."""
    p = np.diag(both) / max(n, 1)
    best = (float("inf"), [])
    for m in range(1, max_bits + 2):
        groups = correlated_groups(n, both, m)
        target = max_bits - m + 1
        plans = {0: (0.0, 0, ())}  # sum of thresholds + parts so far: cost, probes, thresholds
        for bits in groups:
            chance = _within(2 * p[bits] * (1 - p[bits]), max_bits)
            grown: dict[int, tuple] = {}
            for used, (cost, probes, chosen) in plans.items():
                for t in range(-1, target + m - used):
                    ways = sum(comb(len(bits), i) for i in range(t + 1))
                    more = n * (ways + 1) + n * n / 2 * chance[t] if t >= 0 else 0.0
                    option = (cost + more, probes + ways, (*chosen, t))
                    if option[1] <= max_probes and option < grown.get(used + t + 1, (float("inf"),)):
                        grown[used + t + 1] = option
            plans = grown
        cost, _, chosen = plans.get(target + m, (float("inf"), 0, ()))
        if chosen and cost < best[0]:
            best = (cost, [Part(_signed(sum(1 << b for b in bits)), tuple(bits), t)
                           for bits, t in zip(groups, chosen) if t >= 0])
    return best[1]


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` (a < b) between different fingerprints that are close enough."""
    parts = plan_parts(*bit_statistics(distinct), max_bits)
    masks, flips = [], []
    for k, part in enumerate(parts):
        masks.append(F.struct(F.lit(k).alias("part"), F.lit(part.mask).cast("long").alias("mask")))
        for t in range(part.threshold + 1):
            for some in combinations(part.bits, t):
                flips.append((k, part.mask, _signed(sum(1 << b for b in some))))
    index = distinct.select(F.col("fp").alias("a"), F.inline(F.array(*masks)))
    probe = distinct.select(F.col("fp").alias("b"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("part"), F.lit(m).cast("long").alias("mask"), F.lit(f).cast("long").alias("flip"))
        for k, m, f in flips])))
    index = index.select("a", "part", F.col("a").bitwiseAND(F.col("mask")).alias("key"))
    probe = probe.select("b", "part", F.col("b").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")).alias("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return index.join(probe, ["part", "key"]).where(near).select("a", "b")


def labelled(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The rows' fingerprints, and ``fp, root``: each distinct fingerprint with its group's."""
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = rows.select("fp").distinct().checkpoint()
    linked = components(close_pairs(distinct, max_bits))
    roots = (distinct.join(linked, distinct["fp"] == linked["node"], "left")
             .select("fp", F.coalesce("root", "fp").alias("root")))
    return rows, roots.checkpoint()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id of its group."""
    rows, roots = labelled(docs, id_col, text_col, shingle, max_bits)
    first = rows.groupBy("fp").agg(F.min("key_id").alias("first")).join(roots, "fp")
    names = first.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = roots.join(names, "root").select("fp", "component_id")
    return rows.join(by_print, "fp").select(
        F.col("key_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest id (null ids last), and
    among rows that share it, one."""
    rows, roots = labelled(docs, id_col, text_col, shingle, max_bits)
    keys = rows.groupBy("key_id", "key_text", "fp").agg(F.count(F.lit(1)).alias("copies")).join(roots, "fp")
    order = F.struct(F.col("key_id").isNull(), F.col("key_id"), F.col("key_text"))
    first = keys.groupBy("root").agg(F.min(order).alias("first"))
    marked = keys.join(first, "root").select("key_id", "key_text", (order == F.col("first")).alias("stays"), "copies")
    gone = stored(marked.where("not stays or copies > 1"), "duplicates")
    kept = without(docs, gone, id_col, text_col)
    repeated = gone.where("stays")
    if repeated.isEmpty():
        return kept
    names = docs.select(F.struct("*").alias("row"), *row_key(docs, id_col, text_col))
    again = repeated.select(F.col("key_id").alias("r_id"), F.col("key_text").alias("r_text"))
    one = (names.join(again, names["key_id"].eqNullSafe(again["r_id"]) & (names["key_text"] == again["r_text"]),
                      "left_semi").dropDuplicates(["key_id", "key_text"]).select("row.*"))
    return kept.unionByName(one)
