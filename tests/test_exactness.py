"""Cases where sizes, encodings, time zones or malformed replies used to change results."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from scriptorium.functions.xml import parse_case_document
from scriptorium.operators import entities as en
from scriptorium.operators import logstats as ls
from scriptorium.sources.sinks import refuse_existing


def _outliers(sizes: list[int]) -> list[int]:
    n, mean = len(sizes), Fraction(sum(sizes), len(sizes))
    variance = sum((x - mean) ** 2 for x in sizes) / n
    return sorted(x for x in sizes if x > mean and (x - mean) ** 2 > 9 * variance)


def test_outliers_are_exact_up_to_the_largest_size(spark):
    rng = random.Random(3)
    top = 2 ** 63 - 1
    groups = {"far": [9 * 10 ** 18] * 40 + [9 * 10 ** 18 + 100], "wide": [0] * 20 + [top], "equal": [top] * 30,
              "edge": [0] * 9 + [10], "tens": [0] * 10 + [11]}
    for k in range(40):
        low = rng.choice([0, 10 ** 3, 10 ** 12, top - 10 ** 6])
        width = rng.choice([1, 3, 1000, min(10 ** 15, top - low)])
        groups[f"r{k}"] = [low + rng.randint(0, width) // rng.choice([1, 1, 50]) for _ in range(rng.randint(2, 60))]
        groups[f"r{k}"].append(min(top, low + 4 * width))
    rows = spark.createDataFrame([(k, x) for k, sizes in groups.items() for x in sizes], "base_url string, bytes long")
    stats = ls.with_centred_moments(ls.payload_moments(rows)).drop("bytes")
    found = rows.join(stats, "base_url").where(ls.is_outlier(F.col("bytes"), 3)).select("base_url", "bytes").collect()
    for k, sizes in groups.items():
        assert sorted(r.bytes for r in found if r.base_url == k) == _outliers(sizes), k


@pytest.mark.parametrize("encoding,text", [("GBK", "判决书"), ("Shift_JIS", "判決"), ("EUC-JP", "判決"), ("UTF-16", "é")])
def test_declared_encodings_are_read(encoding, text):
    xml = f'<?xml version="1.0" encoding="{encoding}"?><case><name>{text}</name></case>'
    assert parse_case_document(xml.encode(encoding))["name"] == text


def test_malformed_files_in_declared_encodings_stay_corrupt():
    head = b'<?xml version="1.0" encoding="GBK"?>'
    for body in (b"<case><name>\xff\xff</name></case>", "<case><name>判".encode("GBK")):
        assert parse_case_document(head + body)["corrupt"]
    assert parse_case_document(b'<?xml version="1.0" encoding="no-such"?><case/>')["corrupt"]


def test_only_one_valid_object_is_a_reply(spark):
    good = '{"sentences":[{"tokens":[{"originalText":"Ann","ner":"PERSON"}]}]}'
    bad = ["{'sentences':[]}", good + " x", good + good, good + "," + good, good[:-3], "", "null", None]
    rows = spark.createDataFrame([(0, good), *enumerate(bad, 1)], "n int, annotation string")
    usable = rows.where(en.parse_reply(F.col("annotation")).isNotNull()).collect()
    assert [r.n for r in usable] == [0]


def test_existing_output_is_refused_before_writing(spark, scratch):
    with pytest.raises(FileExistsError):
        refuse_existing(spark, scratch + "/new", scratch)
