"""Column functions: tokens, n-grams, terms, cleaning and payload parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scriptorium.functions import payload as pf
from scriptorium.functions import text as tf


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_tokenize_keeps_nbsp_and_vertical_tab(spark):
    line = "  To be,\t or\x0bnot\x0cthe end \r"
    assert _one(spark, tf.tokenize(F.col("v")), line) == ["To", "be,", "or\x0bnot", "the end"]
    assert _one(spark, tf.tokenize(F.col("v")), " \t ") == []
    assert _one(spark, tf.tokenize(F.col("v")), "") == []


@pytest.mark.parametrize("n,expected", [(1, ["a", "b", "c"]), (2, ["a b", "b c"]), (3, ["a b c"]), (4, [])])
def test_ngrams(spark, n, expected):
    assert _one(spark, tf.ngrams(tf.tokenize(F.col("v")), n), "a b  c") == expected


def test_ngram_order_must_be_positive():
    with pytest.raises(ValueError):
        tf.ngrams(F.col("v"), 0)


def test_index_terms_and_word_runs(spark):
    assert _one(spark, tf.index_terms(F.col("v")), "Smith's O'Brien, NSW-2020 Ünal") == \
        ["smith", "s", "o", "brien", "nsw", "2020", "ünal"]
    assert _one(spark, tf.word_runs(F.col("v")), "inSydney. Acme!") == ["inSydney", "Acme"]


def test_cleaning(spark):
    assert _one(spark, tf.strip_control_chars(F.col("v")), "http://a/\nb\t\x01c") == "http://a/bc"
    phrases = F.array(F.lit("a\nb"), F.lit("c"))
    assert _one(spark, tf.join_catchphrases(phrases), "x") == "ab c "
    assert _one(spark, tf.join_sentences(F.array(F.lit("x y."), F.lit("z"))), "x") == "x y.z"
    assert _one(spark, tf.format_entity_list(F.array(F.lit("A"), F.lit("B"))), "x") == "[A,B]"
    assert _one(spark, tf.format_entity_list(F.array().cast("array<string>")), "x") == "[]"
    assert _one(spark, tf.split_lines(F.col("v")), "a\r\nb\rc\nd") == ["a", "b", "c", "d"]


@pytest.mark.parametrize("payload,expected", [
    ("1B", 1), ("2KB", 2048), ("1MB", 1048576), ("007B", 7), ("2048MB", 2147483648),
    ("8796093022207MB", 8796093022207 * 1048576),
    ("123", None), ("5GB", None), ("2kb", None), ("-5B", None), (" 12B", None), ("", None),
    ("12B\r", None), ("1.5MB", None), ("７B", None), ("12 KB", None), ("KB", None),
    ("99999999999999999MB", None), ("9223372036854775808B", None), ("9223372036854775807B", 9223372036854775807),
])
def test_payload_bytes(spark, payload, expected):
    assert _one(spark, pf.payload_bytes(F.col("v")), payload) == expected


def test_payload_well_formed_marks_overflow(spark):
    assert _one(spark, pf.payload_well_formed(F.col("v")), "99999999999999999MB") is True
    assert _one(spark, pf.payload_well_formed(F.col("v")), "12B\r") is False


def test_log_fields_keep_empty_fields(spark):
    assert _one(spark, pf.log_fields(F.col("v")), "a,b,c,") == ["a", "b", "c", ""]
    assert _one(spark, pf.log_fields(F.col("v")), "") == [""]
