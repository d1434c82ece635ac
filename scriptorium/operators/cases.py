"""Case-file operators: listing, parsing, cleaning, choosing versions, ingest outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import (file_base_name, join_catchphrases, join_sentences,
                                        strip_control_chars)
from scriptorium.functions.xml import parse_case_xml, salvage_case_xml
from scriptorium.session import checkpointed

DOCUMENT_TEXT = ["name", "austlii", "catchphrases", "sentences"]


def document_id(file_name: Column) -> Column:
    """The file name without its last four characters."""
    return F.left(file_name, F.length(file_name) - 4)


def list_case_files(files: DataFrame) -> DataFrame:
    """Adds ``file_name``, ``taken`` (name ends with '.xml', case-sensitive) and ``id``."""
    name = file_base_name(F.col("path"))
    taken = name.endswith(".xml")
    return (files.withColumn("file_name", name)
            .withColumn("taken", taken)
            .withColumn("id", F.when(taken, document_id(F.col("file_name")))))


def extract_case_fields(files: DataFrame, keep: tuple[str, ...] = ("path", "batch_day")) -> DataFrame:
    """One row per taken file: ``corrupt`` and the raw fields (null when corrupt; '' or an
    empty list when an element is missing), plus which root elements exist."""
    taken = list_case_files(files).where(F.col("taken"))
    parsed = taken.select(*keep, "id", parse_case_xml(F.col("content")).alias("x"))
    return parsed.select(*keep, "id", "x.*")


def clean_case_fields(parsed: DataFrame, keep: tuple[str, ...] = ("path", "batch_day")) -> DataFrame:
    """Stored text of each non-corrupt version: control characters deleted from the URL,
    catchphrases (each followed by one space) and sentences (joined with no separator);
    the name unchanged."""
    ok = parsed.where(~F.col("corrupt"))
    return ok.select(*keep, "id", "name",
                     strip_control_chars(F.col("austlii")).alias("austlii"),
                     join_catchphrases(F.col("catchphrases")).alias("catchphrases"),
                     join_sentences(F.col("sentences")).alias("sentences"))


def latest_versions(versions: DataFrame, order: tuple[str, ...] = ("batch_day", "path"),
                    key: str = "id") -> DataFrame:
    """One row per key: the version greatest in ``order`` (latest batch day, then path).

    A partially aggregated ``max_by``: each map task forwards at most one candidate per key."""
    cols = [c for c in versions.columns if c != key]
    best = versions.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("v"))
    return best.select(key, *[F.col(f"v.{c}").alias(c) for c in cols])


def revision_changes(parsed: DataFrame) -> DataFrame:
    """What each version of a case changed against the one before it (by batch day, then
    path): ``path, id, previous_path, field, text, change, copies``.

    A version's texts count once for it and once against its successor; what does not
    cancel out has changed. Corrupt files are no versions, and empty texts do not count."""
    def texts(field: str, column: Column) -> Column:
        return F.transform(column, lambda t: F.struct(F.lit(field).alias("field"), t.alias("text")))

    items = F.concat(texts("name", F.array("name")), texts("austlii", F.array(strip_control_chars(F.col("austlii")))),
                     *[texts(f, F.transform(f, strip_control_chars)) for f in ("catchphrases", "sentences")])
    order = Window.partitionBy("id").orderBy("batch_day", "path")
    versions = parsed.where(~F.col("corrupt")).select(
        "id", "path", F.lag("path").over(order).alias("before"), F.lead("path").over(order).alias("after"),
        items.alias("items"))

    def counted(later: str, earlier: str, n: int) -> Column:
        return F.struct(F.col(later).alias("path"), F.col(earlier).alias("previous_path"), F.lit(n).alias("n"))

    both = versions.select("id", "path", "before", "after", F.inline("items")).where("text <> ''").select(
        "id", "field", "text", F.inline(F.array(counted("path", "before", 1), counted("after", "path", -1))))
    changed = (both.where(F.col("path").isNotNull() & F.col("previous_path").isNotNull())
               .groupBy("path", "id", "previous_path", "field", "text").agg(F.sum("n").alias("n")).where("n <> 0"))
    return changed.select("path", "id", "previous_path", "field", "text",
                          F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"))


def file_outcomes(keys: DataFrame, winners: DataFrame) -> DataFrame:
    """Outcome of files (``path, id, corrupt``) given the path that won each id
    (``id, winner_path``): 'corrupt', 'indexed' or 'superseded'."""
    status = (F.when(F.col("corrupt"), "corrupt")
              .when(F.col("path") == F.col("winner_path"), "indexed")
              .otherwise("superseded"))
    return keys.join(winners, "id", "left").select("path", "id", status.alias("status"))


def ingest_status(parsed: DataFrame) -> DataFrame:
    """Outcome per taken file of one build. Only keys travel through the shuffle, never
    document text; they are checkpointed because both the winners and the join read
    them, and parsing must not run twice."""
    keys = checkpointed(parsed.select("path", "id", "batch_day", "corrupt"))
    winners = (keys.where(~F.col("corrupt")).groupBy("id")
               .agg(F.max(F.struct("batch_day", "path")).alias("w"))
               .select("id", F.col("w.path").alias("winner_path")))
    return file_outcomes(keys, winners)


def salvage_case_fields(corrupt_files: DataFrame) -> DataFrame:
    """Best-effort fields of files that failed strict parsing (empty files are left out).

    Layout elements are found by their tags, so an unclosed tag or a missing end of file
    loses only what is really missing; ``recovered`` tells whether any text was found."""
    salvaged = corrupt_files.where(F.length("content") > 0).select(
        "path", "id", salvage_case_xml(F.col("content")).alias("x")).select("path", "id", "x.*")
    return salvaged.withColumn(
        "recovered", (F.col("name") != "") | (F.col("austlii") != "") | (F.size("catchphrases") > 0)
        | (F.size("sentences") > 0))
