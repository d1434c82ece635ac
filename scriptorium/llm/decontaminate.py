"""Benchmark decontamination by spaced seeds, with DataFrame expressions only.

A seed is a mask over a few neighbouring words that ignores some of them. The words under
each mask are hashed at every place of every benchmark item and every document; equal
hashes are hits. As the masks ignore different words, a passage in which single words
were replaced still hits. Around each hit the whole item is laid against the document
and the equal words are counted, so only true overlaps are reported.

Words may also be inserted or left out, and a document may quote only a part of an item.
So the runs of words that the item shares with the document near the hit are added up,
whatever their offset. A document holds an item if enough of its words are found, or a long
enough stretch of them with only single words replaced.

Many items may share a phrase, such as an opening. A document that holds it is compared with each of
them, as a long phrase can be all that the document has of an item.

Words are lower-cased runs of letters and digits. Short items have shorter masks, those under
five words are compared as a whole, and those under ``min_words`` identify nothing and are
ignored. Null and empty texts have no words and no overlaps. Repeated
documents are judged alike, and repeated items are all reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import row_key, stored, without
from scriptorium.llm.line_quality import let

# With these three, an item of 12 words or more hits whichever fifth of its words is replaced.
MASKS = ("11111", "1100111", "1010111")
# The same for items of 5 to 11 words.
SHORT_MASKS = ("1111", "11011", "10111", "11101")
RUN = 3      # words in a row that count as shared at any offset near a hit
MARGIN = 20  # words before and after an item's place that are searched for its runs
MAX_BROADCAST_SEEDS = 4_000_000  # of 24 bytes each; with more, the documents' seeds are shuffled


def terms(text: Column) -> Column:
    """Hashes of a text's words in order."""
    runs = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(runs, ""), lambda w: F.xxhash64(w))


def masks_for(size: int) -> tuple[str, ...]:
    """The masks for an item of so many words."""
    return MASKS if size >= 12 else SHORT_MASKS if size >= 5 else ("1" * size,)


def _seeds(words: str, masks: tuple[str, ...]) -> Column:
    """One row for each place and mask: ``place`` (from 0) and ``seed``."""
    def under(mask: str, place: Column) -> Column:
        return F.xxhash64(F.lit(mask), *[F.get(F.col(words), place + i) for i, bit in enumerate(mask) if bit == "1"])

    return F.array(*[under(m, F.col("place")) for m in masks])


def _places(df: DataFrame, words: str, masks: tuple[str, ...]) -> DataFrame:
    last = F.size(words) - 1
    placed = df.where(F.size(words) > 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("place"))
    return placed.select("*", F.explode(_seeds(words, masks)).alias("seed"))


def _runs(words: Column) -> Column:
    """Hashes of all runs of ``RUN`` words."""
    n = F.greatest(F.size(words) - (RUN - 1), F.lit(0))
    return F.transform(F.slice(words, F.lit(1), n), lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN)]))


def _shared(item: Column, near: Column) -> Column:
    """A string with 1 for each word of an item that is in a run found in ``near``, else 0."""
    def marks(found: Column) -> Column:
        def in_run(i: Column) -> Column:
            return F.greatest(*[F.coalesce(F.get(found, i - k), F.lit(False)) for k in range(RUN)])

        return F.array_join(F.transform(item, lambda _, i: F.when(in_run(i), "1").otherwise("0")), "")

    return let(_runs(near), lambda there: let(F.transform(_runs(item), lambda r: F.array_contains(there, r)), marks))


def _longest_stretch(shared: Column) -> Column:
    """Length of the longest stretch of shared words with only single others between them."""
    return F.coalesce(F.array_max(F.transform(F.regexp_extract_all(shared, F.lit("1+(?:01+)*"), F.lit(0)), F.length)), F.lit(0))


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             item_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.8,
             min_stretch: int = 25, min_words: int = 3) -> DataFrame:
    """``key_id, key_text, item, share``: documents that hold at least ``min_share`` of a
    benchmark item's words, or a stretch of ``min_stretch`` of them, and the largest share found.

    Up to a bound the seeds of the benchmark are broadcast, so documents are not shuffled; only
    hits are."""
    items = benchmark.select(F.col(item_col).alias("item"), terms(F.col(item_text_col)).alias("item_words"))
    items = stored(items.where(F.size("item_words") >= max(min_words, 1)).distinct().withColumn(
        "item_key", F.xxhash64("item", "item_words")), "benchmark-items")
    size = F.size("item_words")
    used = {masks_for(r[0]) for r in items.select(F.least(size, F.lit(12))).distinct().collect()} | {MASKS}
    masks = tuple(sorted({m for some in used for m in some}))
    by_size = [_places(items.where(F.least(size, F.lit(12)).isin([n for n in range(1, 13) if masks_for(n) == some])),
                       "item_words", some) for some in sorted(used)]
    seeds = stored(reduce(DataFrame.unionByName, by_size).select(
        "seed", "item_key", F.col("place").alias("item_place"), size.alias("item_size")), "benchmark-seeds")
    few = seeds.count() <= MAX_BROADCAST_SEEDS

    placed = _places(docs.select(*row_key(docs, id_col, text_col), terms(F.col(text_col)).alias("words")),
                     "words", masks)
    start = F.col("place") - F.col("item_place")
    found = placed.join(F.broadcast(seeds) if few else seeds, "seed").select(
        "key_id", "key_text", "item_key", start.alias("start"),
        F.slice("words", F.greatest(start - MARGIN, F.lit(0)) + 1,
                F.col("item_size") + MARGIN + F.least(start, F.lit(MARGIN))).alias("near"))
    laid = found.groupBy("key_id", "key_text", "item_key", "start").agg(F.first("near").alias("near"))
    laid = laid.join(items, "item_key")
    ahead = F.least(F.col("start"), F.lit(MARGIN))  # where the item begins in ``near``
    equal = F.size(F.filter("item_words", lambda w, i: w == F.get("near", i + ahead)))

    def measured(shared: Column) -> Column:
        count = F.greatest(equal, F.length(F.replace(shared, F.lit("0"), F.lit(""))))
        return F.struct((count / F.size("item_words")).alias("share"), _longest_stretch(shared).alias("stretch"))

    found = F.filter(F.array(let(_shared(F.col("item_words"), F.col("near")), measured)),
                     lambda m: (m["share"] >= min_share) | (m["stretch"] >= min_stretch))
    return (laid.select("key_id", "key_text", "item", F.explode(F.transform(found, lambda m: m["share"])).alias("share"))
            .groupBy("key_id", "key_text", "item").agg(F.max("share").alias("share")))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", min_share: float = 0.8) -> DataFrame:
    """``id_col, item_id, share``: one row for each document id and item that it holds."""
    found = overlaps(docs, benchmark, id_col=id_col, min_share=min_share)
    return found.groupBy(F.col("key_id").alias(id_col), F.col("item").alias("item_id")).agg(F.max("share").alias("share"))


def keep_clean(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               min_share: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    found = overlaps(docs, benchmark, id_col, text_col, min_share=min_share)
    return without(docs, stored(found.select("key_id", "key_text").distinct(), "contaminated"), id_col, text_col)
