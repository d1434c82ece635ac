"""Case-index jobs over ``case_files`` (path, batch_day, modified_at, length, content),
``gazetteer``, ``tagger_output``, ``indexed_cases`` and ``search_requests``."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.text import split_lines, strip_control_chars
from scriptorium.operators import cases as cs
from scriptorium.operators import entities as en
from scriptorium.operators import index as ix
from scriptorium.operators import proximity as px
from scriptorium.operators.similarity import most_similar
from scriptorium.operators.summaries import telling_sentences
from scriptorium.session import checkpointed, written
from scriptorium.sources.changes import apply_changes, read_changes
from scriptorium.sources.files import _require_path, scan_xml_files
from scriptorium.sources.sinks import write_json_lines
from scriptorium.sources.tables import read_table, table_path

DOC_COLUMNS = ix.INDEX_FIELDS
log = logging.getLogger(__name__)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_files")


def _entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.gazetteer_entities(read_table(spark, tables_dir, "gazetteer"))


def parsed_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.extract_case_fields(_files(spark, tables_dir))


def index_documents(cleaned_winners: DataFrame, entities: DataFrame) -> DataFrame:
    """Winning cleaned documents tagged by gazetteer lookup: the eight index fields."""
    return en.tag_documents(cleaned_winners, entities).select(*DOC_COLUMNS)


def documents_from_files(files: DataFrame, entities: DataFrame) -> DataFrame:
    """case_files rows -> the index documents (one winner per id). The winners are
    checkpointed, so each file is parsed once."""
    cleaned = cs.clean_case_fields(cs.extract_case_fields(files))
    return index_documents(checkpointed(cs.latest_versions(cleaned)), entities)


def winning_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned winning version of every id (no entities): id, path, batch_day and text."""
    return cs.latest_versions(cs.clean_case_fields(parsed_case_files(spark, tables_dir)))


def case_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, gazetteer-tagged case documents, one per id, in the index's eight fields."""
    return documents_from_files(_files(spark, tables_dir), _entities(spark, tables_dir))


def run_case_index(spark: SparkSession, files_dir: str, gazetteer: DataFrame, out_dir: str) -> dict[str, str]:
    """Full build from a table folder holding ``case_files.parquet``.

    Fails before any write when the input is missing. Parses every taken file once
    (the parsed versions are written first and read back, so the XML is not parsed
    again), then writes ``documents`` (fixed eight-field schema), ``postings``
    partitioned by field, the per-file ``ingest_report`` and the list of ``corrupt``
    files. Refuses an ``out_dir`` that already holds any of them. Returns the written
    paths.
    """
    _require_path(spark, table_path(files_dir, "case_files"))
    return index_case_files(spark, read_table(spark, files_dir, "case_files"), gazetteer, out_dir)


def run_case_index_from_folder(spark: SparkSession, xml_dir: str, gazetteer: DataFrame, out_dir: str) -> dict[str, str]:
    """The same build from a plain folder of files, read whole. A file's batch day is
    the date it was last modified, so a newer copy of an id wins over an older one."""
    files = scan_xml_files(spark, xml_dir).select(
        "path", F.to_date("modified_at").alias("batch_day"), "modified_at", "length", "content")
    return index_case_files(spark, files, gazetteer, out_dir)


def index_case_files(spark: SparkSession, files: DataFrame, gazetteer: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the index outputs of ``run_case_index`` for rows shaped like ``case_files``."""
    from scriptorium.schemas import CASE_DOCUMENT
    paths = {name: f"{out_dir}/{name}" for name in ("parsed", "documents", "postings", "ingest_report", "corrupt")}
    cs.extract_case_fields(files).write.mode("errorifexists").parquet(paths["parsed"])
    parsed = spark.read.parquet(paths["parsed"])
    winners = cs.latest_versions(cs.clean_case_fields(parsed))
    docs = index_documents(winners, en.gazetteer_entities(gazetteer))
    docs.to(CASE_DOCUMENT).write.mode("errorifexists").parquet(paths["documents"])
    stored = spark.read.parquet(paths["documents"])
    ix.build_inverted_index(stored).write.mode("errorifexists").partitionBy("field").parquet(paths["postings"])
    report = cs.ingest_status(parsed)
    report.write.mode("errorifexists").parquet(paths["ingest_report"])
    report.where(F.col("status") == "corrupt").select("path", "id").write.mode("errorifexists").parquet(paths["corrupt"])
    return paths


def replace_index(spark: SparkSession, docs: DataFrame, store_dir: str) -> str:
    """Makes ``docs`` the whole content of the document store at ``store_dir``.

    The documents are written with the fixed eight-field schema as a new version
    folder, then a commit record names it; readers of the store see only the latest
    committed version. Earlier versions are left in place, never deleted. Returns the
    new version's path."""
    from scriptorium.schemas import CASE_DOCUMENT
    return apply_changes(spark, store_dir, uuid.uuid4().hex, docs.to(CASE_DOCUMENT), replace=True)


def read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current documents of a store written by ``replace_index`` (empty if none)."""
    from scriptorium.schemas import CASE_DOCUMENT
    return read_changes(spark, store_dir, CASE_DOCUMENT)


def case_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the drop folders: its name, whether it is taken as case XML, its id."""
    return cs.list_case_files(_files(spark, tables_dir)).select("path", "batch_day", "file_name", "taken", "id")


def extract_case_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw parsed fields of every taken file version, corrupt files flagged."""
    return parsed_case_files(spark, tables_dir).select(
        "path", "id", "corrupt", "name", "austlii", "catchphrases", "sentences")


def clean_case_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored text fields of every non-corrupt file version."""
    return cs.clean_case_fields(parsed_case_files(spark, tables_dir)).select(
        "path", "id", "name", "austlii", "catchphrases", "sentences")


def case_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch day: files, taken files, corrupt files and files lacking each element."""
    listed = cs.list_case_files(_files(spark, tables_dir))
    parsed = listed.withColumn("x", F.when(F.col("taken"), cs.parse_case_xml(F.col("content"))))
    ok = F.col("taken") & ~F.col("x.corrupt")

    def missing(flag: str):
        return F.count(F.when(ok & ~F.col(f"x.{flag}"), 1))
    return parsed.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("taken"), 1)).alias("taken_files"),
        F.count(F.when(F.col("taken") & F.col("x.corrupt"), 1)).alias("corrupt_files"),
        missing("has_name").alias("missing_name"),
        missing("has_austlii").alias("missing_austlii"),
        missing("has_catchphrases").alias("missing_catchphrases"),
        missing("has_sentences").alias("missing_sentences"))


def case_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts added and removed each time a case arrived again as a revised document."""
    return cs.revision_changes(parsed_case_files(spark, tables_dir))


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every taken file: indexed, superseded or corrupt."""
    return cs.ingest_status(parsed_case_files(spark, tables_dir))


def gazetteer_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct token-to-bucket pairs used for tagging."""
    return _entities(spark, tables_dir)


def gazetteer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer tokens carrying more than one distinct label."""
    return en.gazetteer_conflicts(read_table(spark, tables_dir, "gazetteer"))


def tag_entities_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gazetteer match among the tokens of the winning documents' catchphrases and sentences."""
    return en.tag_with_gazetteer(winning_documents(spark, tables_dir), _entities(spark, tables_dir))


def entity_full_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People, places and organizations by their full names, with mentions and documents."""
    return en.full_names(winning_documents(spark, tables_dir), _entities(spark, tables_dir))


def flatten_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of the usable stored tagger replies."""
    return en.flatten_annotations(read_table(spark, tables_dir, "tagger_output"))


def classify_annotation_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagger's person, place and organization tokens, bucketed."""
    return en.classify_entities(flatten_annotations(spark, tables_dir))


def collect_annotation_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case with a usable reply, the tagger's distinct entities by bucket."""
    return en.annotation_entity_sets(read_table(spark, tables_dir, "tagger_output"))


def attach_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning documents with the tagger's entity sets (empty when never tagged)."""
    docs = winning_documents(spark, tables_dir).select("id", "name")
    sets = en.annotation_entity_sets(read_table(spark, tables_dir, "tagger_output"))
    return en.attach_entities(docs, sets).select("id", "name", "person", "location", "organization")


def gazetteer_from_annotations(spark: SparkSession, tables_dir: str, min_occurrences: int = 3) -> DataFrame:
    """Each token's majority bucket from the tagger's labels (ties: NONE, PERSON,
    LOCATION, ORGANIZATION first), kept when seen at least three times and not NONE."""
    flat = flatten_annotations(spark, tables_dir).where(F.col("token").isNotNull())
    bucket = F.coalesce(en.bucket_of(F.col("label")), F.lit("NONE"))
    priority = (F.when(F.col("bucket") == "NONE", 0).when(F.col("bucket") == "PERSON", 1)
                .when(F.col("bucket") == "LOCATION", 2).otherwise(3))
    counts = flat.groupBy("token", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("token").agg(
        F.sum("n").alias("occurrences"),
        F.max_by(F.struct("bucket", "n"), F.struct(F.col("n"), -priority)).alias("best"))
    return (best.where((F.col("occurrences") >= min_occurrences) & (F.col("best.bucket") != "NONE"))
            .select("token", F.col("best.bucket").alias("bucket"), "occurrences",
                    (F.col("best.n") / F.col("occurrences")).cast("double").alias("share")))


def tagger_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tagged field: documents, annotated documents and unusable, repeated and orphan replies.

    The winning ids are checkpointed once, since three counts read them."""
    docs = checkpointed(winning_documents(spark, tables_dir).select("id"))
    raw = read_table(spark, tables_dir, "tagger_output")
    flags = en.parse_annotations(raw).select("id", "field", "parseable")
    fields = spark.createDataFrame([(f,) for f in en.TAGGED_FIELDS], "field string")
    per_field_docs = docs.select(F.explode(F.array(*[F.lit(f) for f in en.TAGGED_FIELDS])).alias("field")) \
        .groupBy("field").agg(F.count(F.lit(1)).alias("documents"))
    annotated = (flags.where(F.col("parseable")).select("field", "id").distinct()
                 .join(docs, "id", "left_semi").groupBy("field").agg(F.count(F.lit(1)).alias("annotated")))
    bad = F.col("annotation").isNotNull() & en.parse_reply(F.col("annotation")).isNull()
    replies = raw.groupBy("field").agg(
        F.count(F.when(F.col("annotation").isNull(), 1)).alias("null_replies"),
        F.count(F.when(bad, 1)).alias("bad_json_replies"),
        F.count(F.lit(1)).alias("rows"))
    distinct_rows = raw.distinct().groupBy("field").agg(F.count(F.lit(1)).alias("distinct_rows"))
    orphans = raw.join(docs, "id", "left_anti").groupBy("field").agg(F.count(F.lit(1)).alias("orphan_replies"))
    out = (fields.join(per_field_docs, "field", "left").join(annotated, "field", "left")
           .join(replies, "field", "left").join(distinct_rows, "field", "left").join(orphans, "field", "left"))
    z = F.lit(0).cast("long")
    return out.select("field", F.coalesce("documents", z).alias("documents"), F.coalesce("annotated", z).alias("annotated"),
                      F.coalesce("null_replies", z).alias("null_replies"),
                      F.coalesce("bad_json_replies", z).alias("bad_json_replies"),
                      (F.coalesce("rows", z) - F.coalesce("distinct_rows", z)).alias("repeated_rows"),
                      F.coalesce("orphan_replies", z).alias("orphan_replies"))


def upsert_case_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly built documents merged over the stored index, with each row's origin."""
    existing = read_table(spark, tables_dir, "indexed_cases").select(*DOC_COLUMNS)
    return ix.upsert_documents(existing, case_index(spark, tables_dir))


def write_upserted_index(spark: SparkSession, stored_path: str, updates: DataFrame, out_path: str) -> DataFrame:
    """Writes the merged index to a new location; refuses to write over the one it reads."""
    if out_path.rstrip("/") == stored_path.rstrip("/"):
        raise ValueError("the merged index must go to a new location, not over the stored one")
    merged = ix.upsert_documents(spark.read.parquet(stored_path).select(*DOC_COLUMNS), updates)
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def case_documents_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indexed document as one JSON object in the index's field order."""
    return ix.documents_to_json(case_index(spark, tables_dir))


def export_case_documents_json(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Writes one JSON object per line to ``out_dir``."""
    docs = case_documents_json(spark, tables_dir)
    write_json_lines(docs, out_dir)
    return docs


def build_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level postings of the case index."""
    return ix.build_inverted_index(case_index(spark, tables_dir))


def write_postings(postings: DataFrame, out_dir: str) -> None:
    """Stores postings partitioned by field, so a field search reads only its folder."""
    postings.write.mode("errorifexists").partitionBy("field").parquet(out_dir)


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field and term: documents containing it and its total occurrences."""
    return ix.term_document_frequency(build_inverted_index(spark, tables_dir))


def stored_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings built once and written, as a stored index is: searches read them several
    times without parsing the case files again. Parquet keeps the repeated terms and ids small."""
    return written(build_inverted_index(spark, tables_dir))


def case_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit count and first page of ids for every stored field search."""
    return ix.search_index(stored_postings(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def case_wildcard_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search answered by parts of words: by how a word begins or ends, or by what it contains."""
    return ix.wildcard_search(stored_postings(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def case_phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored search, the cases that hold its words side by side or close together."""
    docs = checkpointed(case_index(spark, tables_dir))
    return px.phrase_search(docs, read_table(spark, tables_dir, "search_requests"))


def case_search_hits_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored search and index field, the matching documents that answer it there."""
    return ix.hits_by_field(stored_postings(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def case_search_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest known term for every searched one that its field lacks."""
    return ix.suggest_terms(stored_postings(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def case_search_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best ten documents per field search, ranked by BM25."""
    return ix.ranked_search(stored_postings(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def _entity_rows(docs: DataFrame) -> DataFrame:
    cols = [F.struct(F.lit(b).alias("bucket"), F.col(c).alias("tokens")) for b, c in en.ENTITY_COLUMNS.items()]
    per_bucket = docs.select("id", F.inline(F.array(*cols)))
    return per_bucket.select("id", "bucket", F.explode("tokens").alias("token"))


def entity_case_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each entity token, the sorted ids of the cases whose entity array holds it.

    One partially aggregated ``collect_set`` removes repeats on the map side, so the
    rows are shuffled once, by token."""
    rows = _entity_rows(case_index(spark, tables_dir))
    return (rows.groupBy("bucket", "token").agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .select("bucket", "token", F.size("ids").cast("long").alias("documents"), "ids"))


def entity_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions, documents and catchphrase mentions of each gazetteer-tagged entity."""
    tagged = tag_entities_gazetteer(spark, tables_dir)
    return tagged.groupBy("bucket", "token").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("id").alias("documents"),
        F.count(F.when(F.col("field") == "catchphrases", 1)).alias("catchphrase_mentions"))


def entity_cooccurrence(spark: SparkSession, tables_dir: str, min_documents: int = 3) -> DataFrame:
    """Person and organization tokens appearing together in at least three cases.

    Pairs are formed per document from its own two arrays (bounded by that document's
    entities), then counted with a partially aggregated ``groupBy``."""
    docs = case_index(spark, tables_dir)
    pairs = docs.select("id", F.explode("person").alias("person"), "organization") \
        .select("id", "person", F.explode("organization").alias("organization"))
    return (pairs.groupBy("person", "organization").agg(F.count_distinct("id").alias("documents"))
            .where(F.col("documents") >= min_documents))


def catchphrase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct cleaned catchphrase: winning documents carrying it and its occurrences."""
    parsed = parsed_case_files(spark, tables_dir).where(~F.col("corrupt"))
    winners = cs.latest_versions(parsed.select("id", "path", "batch_day", "catchphrases"))
    phrases = winners.select("id", F.explode("catchphrases").alias("raw")) \
        .select("id", F.regexp_replace("raw", r"[\x00-\x1F]", "").alias("catchphrase"))
    return phrases.groupBy("catchphrase").agg(F.count_distinct("id").alias("documents"),
                                             F.count(F.lit(1)).alias("occurrences"))


def similar_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each case the ten others whose catchphrases share most words with its own."""
    from scriptorium.functions.text import index_terms
    docs = winning_documents(spark, tables_dir)
    return most_similar(docs.select("id", F.array_distinct(index_terms(F.col("catchphrases"))).alias("words")))


def winning_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, sentences``: the cleaned sentences of each case's winning document, not yet joined."""
    parsed = parsed_case_files(spark, tables_dir).where(~F.col("corrupt"))
    winners = cs.latest_versions(parsed.select("id", "path", "batch_day", "sentences"))
    return winners.select("id", F.transform("sentences", strip_control_chars).alias("sentences"))


def case_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most telling sentences of each case, for result pages and quick reading."""
    return telling_sentences(written(winning_sentences(spark, tables_dir)))


def case_phrase_index(spark: SparkSession, tables_dir: str, n: int = 4, min_count: int = 5) -> DataFrame:
    """Four-word phrases seen at least five times in the winning documents' sentences,
    each cleaned sentence being one line, with the sorted ids of the cases using them."""
    from scriptorium.operators import ngrams as ng
    lines = winning_sentences(spark, tables_dir).select(F.col("id").alias("file"), F.explode("sentences").alias("line"))
    return ng.ngram_index(lines, n, min_count).select("ngram", "count", F.col("files").alias("ids"))


FIVE_TOKEN_GAZETTEER = [("Eriner", "PERSON"), ("Retion", "PERSON"), ("Enmentai", "LOCATION"),
                        ("Erreth", "LOCATION"), ("Apache", "ORGANIZATION")]


def documents_as_cases(documents: DataFrame) -> DataFrame:
    """Stand-in case documents from the shared documents table: id 'doc_<n>', a name and
    URL from the id, the language and first line as catchphrases, the lines as sentences."""
    lines = split_lines(F.coalesce(F.col("text"), F.lit("")))
    doc_id = F.col("doc_id").cast("string")
    return documents.select(
        F.concat(F.lit("doc_"), doc_id).alias("id"),
        F.concat(F.lit("Document "), doc_id).alias("name"),
        F.concat(F.lit("http://example.org/doc/"), doc_id).alias("austlii"),
        F.array(F.coalesce(F.col("lang"), F.lit("")), F.element_at(lines, 1)).alias("catchphrases"),
        lines.alias("sentences"))


def case_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case index built on the shared documents table with a five-token gazetteer."""
    from scriptorium.functions.text import join_catchphrases, join_sentences, strip_control_chars
    raw = documents_as_cases(read_table(spark, tables_dir, "documents"))
    cleaned = raw.select("id", "name", strip_control_chars(F.col("austlii")).alias("austlii"),
                         join_catchphrases(F.col("catchphrases")).alias("catchphrases"),
                         join_sentences(F.col("sentences")).alias("sentences"))
    gazetteer = spark.createDataFrame(FIVE_TOKEN_GAZETTEER, "token string, label string")
    return index_documents(cleaned, en.gazetteer_entities(gazetteer))


def postings_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term postings of the shared documents' raw text."""
    from scriptorium.functions.text import index_terms
    docs = read_table(spark, tables_dir, "documents")
    terms = docs.select("doc_id", F.explode(index_terms(F.col("text"))).alias("term"))
    return terms.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def train_entity_tagger(spark: SparkSession, tables_dir: str, model_dir: str):
    """Fits the learned tagger on the stored replies, holding out ids ending in 0.

    Saves the model to ``model_dir`` and its held-out quality to ``model_dir/quality``;
    returns (model, quality)."""
    from scriptorium.operators import tagger as tg
    rows = tg.training_rows(flatten_annotations(spark, tables_dir)).withColumn(
        "held_out", F.col("id").endswith("0")).checkpoint()
    model = tg.fit_tagger(rows.where(~F.col("held_out")))
    quality = tg.evaluate(tg.predict_buckets(model, rows.where(F.col("held_out"))))
    log.info("entity tagger in %s: held-out macro-F1 %.3f, false-entity rate %.3f",
             model_dir, quality.macro_f1, quality.false_entity_rate)
    model.write().save(f"{model_dir}/model")
    spark.createDataFrame([(quality.macro_f1, quality.false_entity_rate, *[quality.per_bucket_f1[b]
                                                                          for b in tg.ENTITY_LABELS])],
                          "macro_f1 double, false_entity_rate double, person_f1 double, location_f1 double, "
                          "organization_f1 double").write.mode("errorifexists").parquet(f"{model_dir}/quality")
    return model, quality


def learned_entity_tagger(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Buckets predicted by the learned tagger for every token of the cases the stored
    tagger never saw (no usable reply).

    The model and its held-out quality are saved in ``model_dir``, or else in a new folder
    under the shared one; the log names it together with the quality."""
    from scriptorium.operators import tagger as tg
    from scriptorium.session import new_run_dir
    model, _ = train_entity_tagger(spark, tables_dir, model_dir or new_run_dir(spark, "entity-tagger"))
    seen = en.parse_annotations(read_table(spark, tables_dir, "tagger_output")).where(F.col("parseable")).select("id")
    unseen = winning_documents(spark, tables_dir).join(seen, "id", "left_anti")
    rows = tg.document_rows(unseen)
    return tg.predict_buckets(model, rows).select("id", "field", F.col("position").cast("int"), "token", "bucket")


def case_index_model_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case index with entities found by the learned tagger over catchphrases and
    sentences of every winning document."""
    from scriptorium.operators import tagger as tg
    from scriptorium.session import new_run_dir
    model, _ = train_entity_tagger(spark, tables_dir, new_run_dir(spark, "entity-tagger"))
    winners = winning_documents(spark, tables_dir)
    tagged = tg.predict_buckets(model, tg.document_rows(winners)).where(F.col("bucket") != "NONE")
    docs = en.attach_entities(winners, en.entity_sets(tagged.select("id", "token", "bucket")))
    return docs.select(*DOC_COLUMNS)


def recover_corrupt_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, URL, catchphrases and sentences salvaged from taken files that are not well
    formed, instead of skipping them; ``recovered`` tells whether anything was found."""
    files = cs.list_case_files(_files(spark, tables_dir)).where(F.col("taken"))
    corrupt = files.withColumn("x", cs.parse_case_xml(F.col("content"))).where(F.col("x.corrupt"))
    return cs.salvage_case_fields(corrupt.select("path", "id", "content"))
