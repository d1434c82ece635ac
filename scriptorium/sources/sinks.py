"""Text sinks. Every writer refuses an existing output folder unless told otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raises ``FileExistsError`` if any output folder exists, before anything is written."""
    for path in paths:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
            raise FileExistsError(f"{path} exists already")


def write_ngram_tsv(index: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``ngram TAB count TAB files`` lines sorted by n-gram, file names joined by two spaces."""
    out = index.orderBy("ngram").select(
        F.concat_ws("\t", F.col("ngram"), F.col("count").cast("string"),
                    F.array_join(F.col("files"), "  ")).alias("value"))
    out.write.mode(mode).text(path)


def write_stats_text(stats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``(url,minB,maxB,meanB,varianceB)`` lines sorted by base URL."""
    out = stats.orderBy("base_url").select(
        F.format_string("(%s,%sB,%sB,%sB,%sB)", "base_url", F.col("min_bytes").cast("string"),
                        F.col("max_bytes").cast("string"), F.col("mean_bytes").cast("string"),
                        F.col("variance_bytes").cast("string")).alias("value"))
    out.write.mode(mode).text(path)


def write_json_lines(docs: DataFrame, path: str, json_col: str = "json", mode: str = "errorifexists") -> None:
    """One JSON object per line."""
    docs.select(F.col(json_col).alias("value")).write.mode(mode).text(path)
