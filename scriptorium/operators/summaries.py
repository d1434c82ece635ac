"""The sentences that say most about a document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import index_terms
from scriptorium.operators.joins import join_counted
from scriptorium.session import written


def telling_sentences(documents: DataFrame, most: int = 3) -> DataFrame:
    """``id, position, sentence, score``: the ``most`` sentences of each document (``id, sentences``) that are
    most like the document as a whole.

    The score is the cosine between the weighted terms of the sentence and of all sentences; terms
    that stand in fewer documents weigh more. Equally good sentences: the earlier one first. A
    repeated sentence can be chosen once, one without terms never. Counts per document and term are
    joined to the term weights, so a very common term costs one row a document."""
    total = documents.count()
    sentences = written(documents.select("id", F.posexplode("sentences").alias("place", "sentence")).select(
        "id", (F.col("place") + 1).alias("position"), "sentence"))
    terms = sentences.select("id", "position", F.explode(index_terms(F.col("sentence"))).alias("term"))
    counts = terms.groupBy("id", "position", "term").agg(F.count(F.lit(1)).alias("n"))
    per_document = written(counts.groupBy("id", "term").agg(
        F.sum("n").alias("overall"), F.collect_list(F.struct("position", "n")).alias("places")))
    spread = written(per_document.groupBy("term").agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("weight", F.log(F.lit(total) / F.col("rows"))))
    weighted = written(join_counted(per_document, spread, ["term"], spread_by="id"))

    squared = F.col("weight") * F.col("weight")
    whole = weighted.groupBy("id").agg(F.sum(F.col("overall") * F.col("overall") * squared).alias("whole"))
    scores = (weighted.select("id", "overall", "weight", F.inline("places")).groupBy("id", "position")
              .agg(F.sum(F.col("n") * F.col("overall") * squared).alias("both"), F.sum(F.col("n") * F.col("n") * squared).alias("own"))
              .join(whole, "id"))
    cosine = F.when(F.col("own") > 0, F.col("both") / F.sqrt("own") / F.sqrt("whole")).otherwise(0.0)
    firsts = sentences.groupBy("id", "sentence").agg(F.min("position").alias("position"))
    scored = firsts.join(scores.select("id", "position", F.round(cosine, 9).alias("score")), ["id", "position"])
    best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "position"))
    return scored.withColumn("_best", best).where(F.col("_best") <= most).select("id", "position", "sentence", "score")
