"""N-gram operators over tables of lines.

A line is one row; n-grams never cross rows. Tokens are runs of characters other
than space, tab, LF, CR and form feed, with case and punctuation kept.

Scale notes: n-grams are generated inside each row (no shuffle), and every count is a
``groupBy`` with map-side partial aggregation, so a phrase held by a third of all rows
still reaches its reducer as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.text import ngrams, tokenize
from scriptorium.operators.joins import join_counted
from scriptorium.session import checkpointed, written


def check_order(n: int) -> int:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n-gram order must be an integer of at least 1, got {n!r}")
    return n


def line_tokens(lines: DataFrame, keys: Sequence[str] = ("file", "line_no"), line_col: str = "line") -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    exploded = lines.select(*keys, F.posexplode(tokenize(F.col(line_col))).alias("pos", "token"))
    return exploded.select(*keys, (F.col("pos") + 1).cast("int").alias("position"), "token")


def with_tokens(lines: DataFrame, keep: Sequence[str], line_col: str = "line") -> DataFrame:
    """Projects the token array once as ``_toks``; n-gram expressions then read that
    column instead of re-running the tokenizer for every position of a line."""
    return lines.select(*keep, tokenize(F.col(line_col)).alias("_toks"))


TEXT_AT_ONCE = 12_000_000  # characters of a task that makes n-grams


def spread_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The same lines dealt to as many tasks as keep the n-grams of each in memory.

    A text's n-grams take many times its size while they are counted, so the tasks of a table stored in large
    pieces would sort them on disk. The lines are read twice, so they should be stored."""
    size = lines.agg(F.sum(F.length(line_col))).first()[0] or 0
    return lines.repartition(-(-size // TEXT_AT_ONCE)) if size > TEXT_AT_ONCE else lines


def explode_ngrams(lines: DataFrame, n: int, keep: Sequence[str] = ("file",), line_col: str = "line",
                   with_position: bool = False) -> DataFrame:
    """One row per n-gram occurrence (column ``ngram``), optionally with its 1-based start."""
    check_order(n)
    tokenized = with_tokens(lines, keep, line_col)
    grams = ngrams(F.col("_toks"), n)
    if with_position:
        out = tokenized.select(*keep, F.posexplode(grams).alias("pos", "ngram"))
        return out.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "ngram")
    return tokenized.select(*keep, F.explode(grams).alias("ngram"))


def ngram_count(occurrences: DataFrame) -> DataFrame:
    """Total occurrences per n-gram; repeats within a line or file all count."""
    return occurrences.groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))


def sorted_set(column: str | Column) -> Column:
    """Distinct non-null values in code-point order."""
    return F.array_sort(F.collect_set(column))


def ngram_sources(occurrences: DataFrame, file_col: str = "file") -> DataFrame:
    """Distinct files per n-gram, sorted, with their number."""
    return (occurrences.groupBy("ngram")
            .agg(sorted_set(file_col).alias("files"))
            .select("ngram", F.size("files").cast("long").alias("file_count"), "files"))


def filter_min_count(df: DataFrame, min_count: int) -> DataFrame:
    """Keeps rows whose total count reaches the threshold (inclusive)."""
    return df.where(F.col("count") >= F.lit(min_count))


def ngram_index(lines: DataFrame, n: int, min_count: int, file_col: str = "file", line_col: str = "line") -> DataFrame:
    """Every n-gram seen at least ``min_count`` times: ``ngram, count, files``.

    One explode, one aggregation (count and file set together, partially aggregated
    map-side) and a filter above the final aggregate.
    """
    check_order(n)
    occ = explode_ngrams(lines, n, keep=[file_col], line_col=line_col)
    agg = occ.groupBy("ngram").agg(F.count(F.lit(1)).alias("count"), sorted_set(file_col).alias("files"))
    return filter_min_count(agg, min_count)


def multi_order_index(lines: DataFrame, orders: Sequence[int], min_count: int,
                      file_col: str = "file", line_col: str = "line") -> DataFrame:
    """The n-gram index for several orders at once: one explode and one aggregation
    keyed by ``(n, ngram)`` instead of one job per order."""
    orders = [check_order(n) for n in orders]
    toks = F.col("_toks")
    per_order = [F.transform(ngrams(toks, n), _tag_order(n)) for n in orders]
    occ = with_tokens(lines, [file_col], line_col).select(file_col, F.inline(F.flatten(F.array(*per_order))))
    agg = occ.groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("count"), sorted_set(file_col).alias("files"))
    return filter_min_count(agg, min_count).select(F.col("n").cast("int"), "ngram", "count", "files")


def _tag_order(n: int):
    def tag(gram: Column) -> Column:
        return F.struct(F.lit(n).alias("n"), gram.alias("ngram"))
    return tag


def count_spectrum(counts: DataFrame) -> DataFrame:
    """Frequency of frequencies: for each count c, how many n-grams occur exactly c times."""
    return counts.groupBy("count").agg(F.count(F.lit(1)).alias("ngrams"))


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def word_collocations(lines: DataFrame, min_count: int = 2, min_score: float = 10.83,
                      line_col: str = "line") -> DataFrame:
    """Neighbouring words that stand together more often than chance would have it:
    ``first_word, second_word, count, score``.

    The score is the log-likelihood ratio of the pair's two-by-two table; 10.83 is reached
    by chance in one case of a thousand. Pairs are counted before anything is joined, and
    the pairs of a very common word are split over several tasks."""
    toks = F.col("_toks")
    rest = F.greatest(F.size(toks) - 1, F.lit(0))
    neighbours = F.zip_with(F.slice(toks, F.lit(1), rest), F.slice(toks, F.lit(2), rest),
                            lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    pairs = with_tokens(lines, [], line_col).where(F.size(toks) > 1).select(F.inline(neighbours))
    pairs = checkpointed(pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count")))
    total = pairs.agg(F.sum("count")).first()[0] or 0
    found = filter_min_count(pairs, min_count)
    for word, other, n in (("first_word", "second_word", "begins"), ("second_word", "first_word", "ends")):
        per_word = checkpointed(pairs.groupBy(word).agg(
            F.sum("count").alias(n), F.count_if(F.col("count") >= min_count).alias("rows")).where("rows > 0"))
        found = join_counted(found, per_word, [word], spread_by=other).drop("rows")
    a, r, c, all_ = F.col("count"), F.col("begins"), F.col("ends"), F.lit(total)
    exact = "decimal(19,0)"
    likelier = a.cast(exact) * all_.cast(exact) > r.cast(exact) * c.cast(exact)
    rd, cd, nd = r.cast("double"), c.cast("double"), all_.cast("double")
    score = 2 * (_surprise(a, rd * cd / nd) + _surprise(r - a, rd * (nd - cd) / nd)
                 + _surprise(c - a, (nd - rd) * cd / nd) + _surprise(all_ - r - c + a, (nd - rd) * (nd - cd) / nd))
    return (found.where(likelier).select("first_word", "second_word", "count", score.alias("score"))
            .where(F.col("score") >= min_score))


def _grams_in_place(n: int) -> Column:
    """``p, gram, before, after`` of every n-gram of a line: where it starts, its text and hashes
    of the tokens around it (null at the ends of the line)."""
    toks = F.col("_toks")

    def token_hash(index: Column) -> Column:
        token = F.get(toks, index)
        return F.when(token.isNotNull(), F.xxhash64(token))

    return F.inline(F.transform(F.sequence(F.lit(0), F.size(toks) - n), lambda p: F.struct(
        p.alias("p"), F.array_join(F.slice(toks, p + 1, n), " ").alias("gram"),
        token_hash(p - 1).alias("before"), token_hash(p + n).alias("after"))))


def _differs(column: str) -> Column:
    """Whether the rows of a group have different neighbours in ``column``, or one has none."""
    return (F.count(column) < F.count(F.lit(1))) | (F.min(column) < F.max(column))


def _spans(found: DataFrame, n: int) -> DataFrame:
    """Every stretch of ``n`` to ``2n - 1`` tokens that starts and ends with a frequent n-gram and
    may be closed. The numbers of these two, ``a`` and ``b``, and their distance identify its text.

    An n-gram that always follows the same token starts no closed phrase, and one that the same
    token always follows ends none, so a long repeated passage gives few stretches."""
    block = F.floor(F.col("p") / n)
    starts = found.where("open_left").select(
        "lid", "m", "p", F.col("id").alias("a"), "before", F.explode(F.array(block, block + 1)).alias("block"))
    ends = found.where("open_right").select(
        "lid", F.col("p").alias("end"), F.col("id").alias("b"), "after", block.alias("block"))
    gap = F.col("end") - F.col("p")
    return starts.join(ends, ["lid", "block"]).where((gap >= 0) & (gap < n)).withColumn("n", gap + n)


def closed_repeated_phrases(lines: DataFrame, min_n: int = 4, min_count: int = 3,
                            line_col: str = "line") -> DataFrame:
    """Closed n-grams of every length ``>= min_n`` occurring at least ``min_count`` times:
    ``ngram, n, count``.

    An n-gram is closed when no one-token extension to the left or right has the same
    count, that is, when its occurrences do not all have the same neighbour on either side.
    Identical lines are first collapsed into one weighted row. Frequent n-grams get numbers.
    Each round finds the closed phrases of n to 2n - 1 tokens from pairs of such numbers, then
    numbers the n-grams of twice the length, each as a pair of neighbours. The rounds grow with
    the logarithm of the longest phrase, and each holds one row per token.
    """
    check_order(min_n)
    weighted = written(lines.groupBy(line_col).agg(F.count(F.lit(1)).alias("m"))
                            .select("m", tokenize(F.col(line_col)).alias("_toks"))
                            .where(F.size("_toks") >= min_n)
                            .withColumn("lid", F.monotonically_increasing_id()))
    frequent = F.col("count") >= min_count

    def numbered(grams: DataFrame, *text: str) -> DataFrame:
        """The frequent ones of ``grams`` with the number of their text and whether it may be
        the start or the end of a closed phrase."""
        names = written(
            grams.groupBy(*text).agg(F.sum("m").alias("count"), F.count(F.lit(1)).alias("rows"),
                                     _differs("before").alias("open_left"), _differs("after").alias("open_right"))
            .where(frequent).drop("count").withColumn("id", F.monotonically_increasing_id()))
        return written(join_counted(grams, names, text, spread_by="lid").drop(*text, "rows"))

    n, closed = min_n, []
    found = numbered(weighted.select("lid", "m", _grams_in_place(n)), "gram")
    while not found.isEmpty():
        closed.append(_spans(found, n).groupBy("a", "b", "n")
                      .agg(F.sum("m").alias("count"), F.min(F.struct("lid", "p")).alias("at"),
                           (_differs("before") & _differs("after")).alias("closed"))
                      .where(frequent & F.col("closed")).select("at.lid", "at.p", "n", "count"))
        first = found.select("lid", "m", "p", F.col("id").alias("a"), "before")
        second = found.select("lid", (F.col("p") - n).alias("p"), F.col("id").alias("b"), "after")
        found = numbered(first.join(second, ["lid", "p"]), "a", "b")
        n *= 2
    if not closed:
        return weighted.select(F.lit("").alias("ngram"), F.lit(0).alias("n"), F.col("m").alias("count")).where(F.lit(False))
    text = F.array_join(F.slice("_toks", F.col("p") + 1, F.col("n")), " ")
    return (reduce(DataFrame.unionByName, closed).join(weighted, "lid")
            .select(text.alias("ngram"), F.col("n").cast("int").alias("n"), "count"))
