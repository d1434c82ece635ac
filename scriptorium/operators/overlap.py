"""Files of which a part also stands in another file."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.toplists import overlapping_files
from scriptorium.session import written

LOOKING = 2_048  # files of a task that are compared
OTHERS = 8_192   # with so many others


def partly_copied(phrases: DataFrame, least: Fraction = Fraction(1, 10)) -> DataFrame:
    """``file, other_file, phrases, shared_phrases, share``: ordered pairs of files where at least ``least``
    of the first one's distinct phrases (``file, ngram``) also stand in the other.

    Phrases that stand in the same files are counted together, as those of a copied passage or a stock
    line do. Where stock lines stand in many files, nearly all files share some. So pairs are not made phrase by
    phrase: each task compares one block of files with another and returns only the pairs that share enough."""
    holders = phrases.groupBy("ngram").agg(F.array_sort(F.collect_set("file")).alias("files"))
    passages = written(holders.groupBy("files").agg(F.count(F.lit(1)).alias("size")).withColumn(
        "passage", F.monotonically_increasing_id()))
    part = F.when(F.size("files") > 1, F.struct("passage", "size"))
    files = passages.select("size", part.alias("part"), F.explode("files").alias("file")).groupBy("file").agg(
        F.sum("size").alias("phrases"), F.collect_list("part").alias("parts"))
    top, bottom = F.lit(least.numerator), F.lit(least.denominator)
    needed = F.greatest(F.ceil(F.col("phrases") * top / bottom), F.lit(1))
    files = written(files.withColumn("needed", needed).withColumn("number", F.monotonically_increasing_id()))

    sharing = files.where(F.size("parts") > 0).select(
        "number", "needed", F.col("parts.passage").alias("passages"), F.col("parts.size").alias("sizes"))
    n = sharing.count()
    n_looking, n_others = -(-n // LOOKING) or 1, -(-n // OTHERS) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    looking = sharing.where(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b) >= F.col("needed")).select(
        "number", "needed", "passages", block(n_looking).alias("i")).withColumn("j", every(n_others))
    others = sharing.select("number", "passages", "sizes", block(n_others).alias("j")).withColumn("i", every(n_looking))
    found = looking.groupBy("i", "j").cogroup(others.groupBy("i", "j")).applyInArrow(
        overlapping_files, "a long, b long, shared_phrases long")
    shared = F.col("shared_phrases")
    return (found.join(files.select(F.col("number").alias("a"), "file", "phrases"), "a")
            .join(files.select(F.col("number").alias("b"), F.col("file").alias("other_file")), "b")
            .select("file", "other_file", "phrases", "shared_phrases", (shared / F.col("phrases")).alias("share")))
