"""Phrase-index jobs over ``corpus_lines`` (file, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.text import ngrams, split_lines, tokenize
from scriptorium.operators import ngrams as ng
from scriptorium.operators import wordmodel as wm
from scriptorium.operators.overlap import partly_copied
from scriptorium.operators.sketches import heavy_hitters
from scriptorium.session import new_run_dir
from scriptorium.sources.sinks import write_ngram_tsv
from scriptorium.sources.files import scan_text_lines
from scriptorium.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def ngram_index(spark: SparkSession, tables_dir: str, n: int = 5, min_count: int = 2) -> DataFrame:
    """Five-word phrases seen at least twice, with their count and sorted file names."""
    ng.check_order(n)
    return ng.ngram_index(_lines(spark, tables_dir), n, min_count)


def write_ngram_index(spark: SparkSession, tables_dir: str, out_dir: str, n: int = 5, min_count: int = 2) -> DataFrame:
    """Builds the index and writes it as sorted tab-separated text.

    The order is checked before anything is read, and an existing output folder is
    refused. Returns the index DataFrame.
    """
    ng.check_order(n)
    index = ng.ngram_index(_lines(spark, tables_dir), n, min_count)
    write_ngram_tsv(index, out_dir)
    return index


def write_ngram_index_from_folder(spark: SparkSession, text_dir: str, out_dir: str, n: int = 5,
                                  min_count: int = 2) -> DataFrame:
    """The same index over a folder of plain-text files, each file one source named by
    its base name. A missing folder or a bad order fails before anything is written."""
    ng.check_order(n)
    index = ng.ngram_index(scan_text_lines(spark, text_dir), n, min_count)
    write_ngram_tsv(index, out_dir)
    return index


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its 1-based position in its line."""
    return ng.line_tokens(_lines(spark, tables_dir))


def ngram_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two-word n-gram occurrence with the line and position where it starts."""
    return ng.explode_ngrams(_lines(spark, tables_dir), 2, keep=["file", "line_no"], with_position=True)


def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every two-word n-gram, no threshold."""
    return ng.ngram_count(ng.explode_ngrams(_lines(spark, tables_dir), 2, keep=[]))


def ngram_file_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every three-word n-gram, its sorted distinct files and their number."""
    return ng.ngram_sources(ng.explode_ngrams(_lines(spark, tables_dir), 3))


def ngram_count_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct five-grams occur exactly c times, for each c."""
    counts = ng.ngram_count(ng.explode_ngrams(_lines(spark, tables_dir), 5, keep=[]))
    return ng.count_spectrum(counts)


def ngram_index_multi_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The n-gram index for n = 1 to 5 in one pass, threshold two."""
    return ng.multi_order_index(_lines(spark, tables_dir), [1, 2, 3, 4, 5], 2)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs that stand next to each other far more often than chance would have it."""
    return ng.word_collocations(_lines(spark, tables_dir))


def repeated_phrases_all_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed phrases of four or more tokens occurring at least three times."""
    return ng.closed_repeated_phrases(_lines(spark, tables_dir), min_n=4, min_count=3)


def next_word_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each three-word sequence of the corpus with the probability of its last word after the two before.

    The whole model is saved in ``model_dir`` (by default a new folder under the shared one), from
    where ``wordmodel.read_model`` and ``next_word_probability`` also score sequences that never occurred."""
    model_dir = model_dir or new_run_dir(spark, "next-word-model")
    wm.save_model(wm.next_word_model(_lines(spark, tables_dir)), model_dir)
    return wm.read_model(spark, model_dir)["triples"]


def heavy_hitter_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigrams holding at least 0.05% of all trigram occurrences, counts within 0.01%."""
    occ = ng.explode_ngrams(_lines(spark, tables_dir), 3, keep=[])
    return heavy_hitters(occ, "ngram", phi="0.0005", epsilon="0.0001")


def approx_distinct_ngrams_per_file(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct trigrams per file (HyperLogLog++, 1% standard error)."""
    lines = _lines(spark, tables_dir)
    occ = ng.with_tokens(lines, ["file"]).select("file", F.explode_outer(ngrams(F.col("_toks"), 3)).alias("ngram"))
    return occ.groupBy("file").agg(F.approx_count_distinct("ngram", rsd).cast("long").alias("distinct_trigrams_estimate"))


def corpus_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows, blank rows, token occurrences, distinct tokens and last line number."""
    lines = _lines(spark, tables_dir).select("file", "line_no", tokenize(F.col("line")).alias("toks"))
    per_line = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.size("toks") == 0, 1)).alias("blank_lines"),
        F.sum(F.size("toks").cast("long")).alias("tokens"),
        F.max("line_no").alias("max_line_no"))
    distinct_tokens = (lines.select("file", F.explode("toks").alias("token"))
                       .groupBy("file").agg(F.count_distinct("token").alias("distinct_tokens")))
    return (per_line.join(distinct_tokens, "file", "left")
            .select("file", "lines", "blank_lines", "tokens",
                    F.coalesce("distinct_tokens", F.lit(0)).cast("long").alias("distinct_tokens"), "max_line_no"))


def copied_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that are exact copies of one another (same line numbers, same bytes).

    Files are grouped by an order-independent fingerprint of their (line_no, line)
    rows, then every member is checked line by line against its group's smallest
    name, so a fingerprint collision can never merge different files.
    """
    rows = _lines(spark, tables_dir).select("file", "line_no", "line").distinct()
    h1 = F.xxhash64("line_no", "line")
    h2 = F.hash("line_no", "line")
    prints = rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.sum(h2.cast("long")).alias("s2"),
        F.bit_xor(h1).alias("x1"))
    key = ["n_rows", "s1", "s2", "x1"]
    groups = (prints.groupBy(*key).agg(F.min("file").alias("copy_group"), F.count(F.lit(1)).alias("members"))
              .where(F.col("members") >= 2))
    members = prints.join(groups, key).select("file", "copy_group", "n_rows")
    member_rows = rows.join(members, "file")
    rep_rows = rows.select(F.col("file").alias("copy_group"), "line_no", "line")
    matched = (member_rows.join(rep_rows, ["copy_group", "line_no", "line"])
               .groupBy("file", "copy_group", "n_rows").agg(F.count(F.lit(1)).alias("matched"))
               .where(F.col("matched") == F.col("n_rows")))
    sizes = matched.groupBy("copy_group").agg(F.count(F.lit(1)).alias("group_size"))
    return (matched.join(sizes, "copy_group").where(F.col("group_size") >= 2)
            .select("file", "copy_group", "group_size"))


def partly_copied_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of which at least a tenth of the five-word phrases also stands in another file."""
    return partly_copied(ng.explode_ngrams(_lines(spark, tables_dir), 5))


def documents_as_lines(documents: DataFrame) -> DataFrame:
    """Stand-in corpus: each document's text split into lines, its source as file name."""
    return documents.select(F.col("source").alias("file"), F.explode(split_lines(F.col("text"))).alias("line"))


def ngram_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-word phrases seen at least three times in the shared documents, with sources."""
    documents = ng.spread_lines(read_table(spark, tables_dir, "documents").select("source", "text"), "text")
    return ng.ngram_index(documents_as_lines(documents), 3, 3)
