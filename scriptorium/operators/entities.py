"""Entity operators: gazetteer lookup, stored tagger replies, per-document entity sets.

A label's bucket is the first of PERSON, LOCATION, ORGANIZATION that it contains
(case-sensitive substring), so 'B-PERSON' is a person and 'CITY' or 'O' is nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.text import WORD_PATTERN, word_runs

# Entity buckets in the order a label is tested against them.
BUCKETS = ["PERSON", "LOCATION", "ORGANIZATION"]
ENTITY_COLUMNS = {"PERSON": "person", "LOCATION": "location", "ORGANIZATION": "organization"}
TAGGED_FIELDS = ["catchphrases", "sentences"]

ANNOTATION_SCHEMA = "array<struct<sentences: array<struct<tokens: array<struct<originalText: string, ner: string>>>>>>"


def bucket_of(label: Column) -> Column:
    out = F.lit(None).cast("string")
    for bucket in reversed(BUCKETS):
        out = F.when(label.contains(bucket), F.lit(bucket)).otherwise(out)
    return out


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def gazetteer_entities(gazetteer: DataFrame) -> DataFrame:
    """Distinct (token, bucket) pairs of labelled gazetteer rows; tokens kept exactly."""
    return (gazetteer.select("token", bucket_of(F.col("label")).alias("bucket"))
            .where(F.col("bucket").isNotNull() & F.col("token").isNotNull()).distinct())


def gazetteer_conflicts(gazetteer: DataFrame) -> DataFrame:
    """Tokens with two or more distinct labels, with those labels and their buckets."""
    labels = (gazetteer.groupBy("token").agg(F.array_sort(F.collect_set("label")).alias("labels"))
              .where(F.size("labels") >= 2))
    buckets = F.array_sort(F.array_distinct(F.filter(F.transform("labels", bucket_of), lambda b: b.isNotNull())))
    return labels.select("token", "labels", buckets.alias("buckets"))


def field_tokens(docs: DataFrame, fields: Sequence[str] = TAGGED_FIELDS) -> DataFrame:
    """Letter/digit runs of each field with their 1-based position: ``id, field, position, token``."""
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields]))
    per_field = docs.select("id", pairs)
    runs = per_field.select("id", "field", F.posexplode(word_runs(F.col("text"))).alias("pos", "token"))
    return runs.select("id", "field", (F.col("pos") + 1).cast("int").alias("position"), "token")


def tag_with_gazetteer(docs: DataFrame, entities: DataFrame, fields: Sequence[str] = TAGGED_FIELDS) -> DataFrame:
    """Token occurrences equal to a gazetteer token, once per bucket it has there.

    Spark broadcasts a gazetteer under its size threshold and shuffles a larger one."""
    return field_tokens(docs, fields).join(entities, "token").select(
        "id", "field", "position", "token", "bucket")


def full_names(docs: DataFrame, entities: DataFrame, fields: Sequence[str] = TAGGED_FIELDS) -> DataFrame:
    """Names of neighbouring entity tokens: ``bucket, name, mentions, documents``.

    Tokens of one bucket with only spaces between them form one name, as long as possible;
    ``mentions`` counts that full name alone, not longer ones that hold it."""
    texts = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields]))
    between = F.split("text", WORD_PATTERN, -1)
    tokens = F.zip_with(word_runs(F.col("text")), F.slice(between, F.lit(1), F.size(between) - 1),
                        lambda token, gap: F.struct(token.alias("token"), gap.rlike(r"\A +\z").alias("follows")))
    rows = docs.select("id", texts).select("id", "field", F.posexplode(tokens).alias("position", "t"))
    tagged = rows.select("id", "field", "position", "t.*").join(entities, "token")
    in_text = Window.partitionBy("id", "field", "bucket").orderBy("position")
    goes_on = F.col("follows") & (F.lag("position").over(in_text) == F.col("position") - 1)
    starts = tagged.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    numbered = starts.withColumn("nth", F.sum("starts").over(in_text))
    parts = F.array_sort(F.collect_list(F.struct("position", "token")))
    names = numbered.groupBy("id", "field", "bucket", "nth").agg(F.array_join(parts["token"], " ").alias("name"))
    per_document = names.groupBy("bucket", "name", "id").agg(F.count(F.lit(1)).alias("mentions"))
    return per_document.groupBy("bucket", "name").agg(F.sum("mentions").alias("mentions"),
                                                      F.count(F.lit(1)).alias("documents"))


def entity_sets(tagged: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the distinct tokens of each bucket, sorted by code point."""
    return tagged.groupBy(key).agg(*[
        F.array_sort(F.collect_set(F.when(F.col("bucket") == b, F.col("token")))).alias(ENTITY_COLUMNS[b])
        for b in BUCKETS])


def tag_documents(docs: DataFrame, entities: DataFrame, fields: Sequence[str] = TAGGED_FIELDS) -> DataFrame:
    """Documents with their gazetteer entity arrays. ``docs`` is read twice, for its tokens
    and for its rows, so it should be stored if it is costly to compute."""
    return attach_entities(docs, entity_sets(tag_with_gazetteer(docs, entities, fields)))


def attach_entities(docs: DataFrame, sets: DataFrame, key: str = "id") -> DataFrame:
    """Adds the three entity arrays to every document (empty when it has none)."""
    cols = list(ENTITY_COLUMNS.values())
    base = docs.drop(*[c for c in cols if c in docs.columns])
    joined = base.join(sets.select(key, *cols), key, "left")
    return joined.select(*base.columns, *[F.coalesce(F.col(c), empty_strings()).alias(c) for c in cols])


def parse_annotations(tagger: DataFrame) -> DataFrame:
    """Stored replies with their parsed form and whether they are usable JSON.

    Exact repeated rows are read once."""
    parsed = tagger.distinct().withColumn("parsed", parse_reply(F.col("annotation")))
    return parsed.withColumn("parseable", F.col("parsed").isNotNull())


def parse_reply(annotation: Column) -> Column:
    """A reply's object, or null unless the text is exactly one valid JSON object.

    Read as the only element of an array, as the parser ignores what follows an object."""
    inside = F.concat(F.lit("["), annotation, F.lit("]"))
    found = F.from_json(inside, ANNOTATION_SCHEMA, {"allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def flatten_annotations(tagger: DataFrame) -> DataFrame:
    """One row per tagged token of each usable reply, with 1-based sentence and token
    positions, the token text and its label as written."""
    ok = parse_annotations(tagger).where(F.col("parseable"))
    sentences = ok.select("id", "field", "annotated_at",
                          F.posexplode(F.col("parsed.sentences")).alias("s_pos", "sentence"))
    tokens = sentences.select("id", "field", "annotated_at", "s_pos",
                              F.posexplode(F.col("sentence.tokens")).alias("t_pos", "tok"))
    return tokens.select("id", "field", "annotated_at",
                         (F.col("s_pos") + 1).cast("int").alias("sentence_pos"),
                         (F.col("t_pos") + 1).cast("int").alias("token_pos"),
                         F.col("tok.originalText").alias("token"), F.col("tok.ner").alias("label"))


def classify_entities(flat: DataFrame) -> DataFrame:
    """Keeps tokens whose label has a bucket; quotes are removed and emptied tokens dropped."""
    classified = (flat.withColumn("bucket", bucket_of(F.col("label")))
                  .withColumn("token", F.replace(F.col("token"), F.lit('"'), F.lit(""))))
    return (classified.where(F.col("bucket").isNotNull() & F.col("token").isNotNull() & (F.col("token") != ""))
            .select("id", "field", "annotated_at", "sentence_pos", "token_pos", "token", "bucket"))


def annotation_entity_sets(tagger: DataFrame) -> DataFrame:
    """Per id with at least one usable reply: its people, places and organizations over
    both fields and all replies (empty arrays when none)."""
    ok = parse_annotations(tagger).where(F.col("parseable"))
    sentences = ok.select("id", F.explode_outer("parsed.sentences").alias("sentence"))
    toks = sentences.select("id", F.explode_outer("sentence.tokens").alias("tok"))
    classified = toks.select("id", bucket_of(F.col("tok.ner")).alias("bucket"),
                             F.replace(F.col("tok.originalText"), F.lit('"'), F.lit("")).alias("token"))
    classified = classified.withColumn("bucket", F.when(F.col("token") != "", F.col("bucket")))
    return entity_sets(classified)
