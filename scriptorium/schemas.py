"""Explicit schemas of the input tables; nothing is inferred."""

from pyspark.sql import types as T

CORPUS_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("shard", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

CASE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("batch_day", T.DateType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

TAGGER_OUTPUT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("annotation", T.StringType()),
    T.StructField("annotated_at", T.TimestampType()),
])

GAZETTEER = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

_ENTITY_ARRAY = T.ArrayType(T.StringType())

# The eight fields of a stored case document, in index order.
CASE_DOCUMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("austlii", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("catchphrases", T.StringType()),
    T.StructField("sentences", T.StringType()),
    T.StructField("person", _ENTITY_ARRAY),
    T.StructField("location", _ENTITY_ARRAY),
    T.StructField("organization", _ENTITY_ARRAY),
])

INDEXED_CASES = T.StructType(CASE_DOCUMENT.fields + [T.StructField("indexed_at", T.TimestampType())])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("field", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("match", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

TABLES = {
    "corpus_lines": CORPUS_LINES,
    "request_log": REQUEST_LOG,
    "case_files": CASE_FILES,
    "tagger_output": TAGGER_OUTPUT,
    "gazetteer": GAZETTEER,
    "indexed_cases": INDEXED_CASES,
    "search_requests": SEARCH_REQUESTS,
    "documents": DOCUMENTS,
    "events": EVENTS,
}
