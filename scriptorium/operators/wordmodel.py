"""How likely each word is after the two words before it (interpolated Kneser-Ney smoothing).

A model is four tables: ``triples`` and ``pairs`` hold the probabilities of the word sequences that
occur, ``words`` those of single words, and ``contexts`` the share that the words after a context of one
or two words (``first_word`` is null for one) leave to the next shorter context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.text import ngrams
from scriptorium.operators.joins import join_counted
from scriptorium.operators.ngrams import with_tokens
from scriptorium.session import written

DISCOUNT = 0.75
TABLES = ("triples", "pairs", "words", "contexts")


def _sequences(lines: DataFrame, n: int, names: list[str], line_col: str) -> DataFrame:
    """The distinct sequences of ``n`` words with their ``count``. Tokens hold no spaces."""
    grams = with_tokens(lines, [], line_col).select(F.explode(ngrams(F.col("_toks"), n)).alias("gram"))
    parts = F.split("gram", " ", -1)
    return (grams.groupBy("gram").agg(F.count(F.lit(1)).alias("count"))
            .select(*[parts[i].alias(name) for i, name in enumerate(names)], "count"))


def _smoothed(rows: DataFrame, context: list[str], shorter: DataFrame, ends: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` (``context, next_word, count``) with their ``probability``, and what each context leaves.

    ``shorter`` gives the probability of each of the ``ends`` of the rows without the context's first word."""
    after = written(rows.groupBy(*context).agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("rows"))
                    .withColumn("left", DISCOUNT * F.col("rows") / F.col("total")))
    joined = join_counted(rows, after, context, spread_by="next_word").drop("rows")
    joined = join_counted(joined, shorter.withColumnRenamed("probability", "shorter"), ends, spread_by=context[0])
    kept = F.greatest(F.col("count") - DISCOUNT, F.lit(0.0)) / F.col("total")
    probability = kept + F.col("left") * F.col("shorter")
    return joined.select(*context, "next_word", "count", probability.alias("probability")), after.select(*context, "left")


def next_word_model(lines: DataFrame, line_col: str = "line") -> dict[str, DataFrame]:
    """The tables of the model of some lines. Sequences are counted before anything is joined, and
    those with a very common word are split over several tasks."""
    triples = written(_sequences(lines, 3, ["first_word", "second_word", "next_word"], line_col))
    pairs = written(triples.groupBy("second_word", "next_word").agg(F.count(F.lit(1)).alias("count")))
    words = written(_sequences(lines, 2, ["second_word", "next_word"], line_col)
                    .groupBy("next_word").agg(F.count(F.lit(1)).alias("rows")))
    all_pairs = words.agg(F.sum("rows")).first()[0] or 1
    words = words.withColumn("probability", F.col("rows") / F.lit(all_pairs))
    pairs, after_one = _smoothed(pairs, ["second_word"], words, ["next_word"])
    pairs = written(pairs)
    triples, after_two = _smoothed(triples, ["first_word", "second_word"], pairs.withColumnRenamed("count", "rows"),
                                   ["second_word", "next_word"])
    return {"triples": triples, "pairs": pairs.drop("count"), "words": words.drop("rows"),
            "contexts": after_two.unionByName(after_one, allowMissingColumns=True)}


def save_model(model: dict[str, DataFrame], model_dir: str) -> None:
    """Writes the model's tables into a new folder."""
    for name in TABLES:
        model[name].write.parquet(f"{model_dir}/{name}")


def read_model(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{model_dir}/{name}") for name in TABLES}


def next_word_probability(model: dict[str, DataFrame], asked: DataFrame) -> DataFrame:
    """``asked`` (``first_word, second_word, next_word``) with the ``probability`` of each next word, also of
    sequences that never occurred. Unknown contexts count for nothing; unknown words have probability 0."""
    two, one = ["first_word", "second_word"], ["second_word"]
    after_two = model["contexts"].where(F.col("first_word").isNotNull()).withColumnRenamed("left", "left_two")
    after_one = model["contexts"].where(F.col("first_word").isNull()).select("second_word", F.col("left").alias("left_one"))
    p3 = model["triples"].select(*two, "next_word", F.col("probability").alias("p3"))
    p2 = model["pairs"].select(*one, "next_word", F.col("probability").alias("p2"))
    p1 = model["words"].select("next_word", F.col("probability").alias("p1"))
    scored = (asked.join(p3, [*two, "next_word"], "left").join(p2, [*one, "next_word"], "left")
              .join(p1, "next_word", "left").join(after_two, two, "left").join(after_one, one, "left"))
    single = F.coalesce("p1", F.lit(0.0))
    pair = F.coalesce("p2", F.coalesce("left_one", F.lit(1.0)) * single)
    triple = F.coalesce("p3", F.coalesce("left_two", F.lit(1.0)) * pair)
    return scored.select(*asked.columns, triple.alias("probability"))
