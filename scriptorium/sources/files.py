"""Raw-file sources: text corpora, comma-separated logs and folders of XML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.text import file_base_name


def _require_path(spark: SparkSession, path: str) -> None:
    """Raises before any work is done when an input folder does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"input folder does not exist: {path}")


def _file_name():
    """The base name of the file a row was read from, decoded from the URL-encoded
    metadata name ('+' is not an escape there, so it is protected before decoding)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file in a folder as ``file, line`` (``file`` is the base name)."""
    _require_path(spark, path)
    return spark.read.text(path).select(_file_name().alias("file"), F.col("value").alias("line"))


def scan_delimited_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of comma-separated log files as ``file, line``; no header, no quoting."""
    _require_path(spark, path)
    return spark.read.text(path).select(_file_name().alias("file"), F.col("value").alias("line"))


def scan_xml_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per regular file of a folder: ``path, file_name, modified_at, length, content``.

    Files are read whole as bytes. ``glob`` prunes names at listing time.
    """
    _require_path(spark, path)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(F.col("path"), file_base_name(F.col("path")).alias("file_name"),
                     F.col("modificationTime").alias("modified_at"), "length", "content")
