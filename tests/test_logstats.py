"""Payload statistics: parsing, exact moments, sinks and fail-fast mode."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scriptorium.operators import logstats as ls
from scriptorium.plans import logs

# The request-log example: four hosts, sizes in B, KB and MB, one of 2 GiB.
EXAMPLE = """http://b.example,/x,GET,1B
http://a.example,/x,GET,512B
http://a.example,/y,GET,2KB
http://b.example,/x,GET,1B
http://a.example,/x,POST,1MB
http://b.example,/y,PUT,3B
http://c.example,/x,GET,7B
http://d.example,/x,GET,1KB
http://d.example,/x,GET,2048MB""".splitlines()

EXPECTED_TEXT = ["(http://a.example,512B,1048576B,350378B,243740151353B)", "(http://b.example,1B,3B,1B,1B)",
                 "(http://c.example,7B,7B,7B,0B)",
                 "(http://d.example,1024B,2147483648B,1073742336B,1152920405095481344B)"]

DIRTY = ["http://e.example,/x,GET,123", "http://e.example,/x,GET,5GB", "http://e.example,/x,GET,2kb",
         "http://e.example,/x,GET,-5B", "http://e.example,/x,GET, 12B", "http://e.example,/x,GET,",
         "http://e.example,/x,GET,99999999999999999MB", "", "http://e.example,/x,GET"]


def _log_table(spark, lines):
    import datetime as dt
    t = dt.datetime(2026, 2, 2, 10)
    rows = [(i, "s0", t, t + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    folder = tempfile.mkdtemp(prefix="log-")
    spark.createDataFrame(rows, "line_id long, shard string, logged_at timestamp, received_at timestamp, line string") \
        .write.parquet(f"{folder}/request_log.parquet")
    return folder


def test_example_statistics_and_text_sink(spark, scratch):
    folder = _log_table(spark, EXAMPLE + DIRTY)
    out, quarantine = f"{scratch}/stats", f"{scratch}/quarantine"
    logs.write_payload_stats(spark, folder, out, quarantine)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text.splitlines() == EXPECTED_TEXT
    reasons = {r["line"]: r["reason"] for r in spark.read.parquet(quarantine).collect()}
    assert reasons["http://e.example,/x,GET,99999999999999999MB"] == "overflow"
    assert reasons[""] == "blank" and reasons["http://e.example,/x,GET"] == "too_few_fields"
    assert reasons["http://e.example,/x,GET,"] == "bad_payload" and len(reasons) == len(DIRTY)
    with pytest.raises(Exception):
        logs.write_payload_stats(spark, folder, out, f"{scratch}/q2")


def test_strict_mode_fails_before_writing(spark, scratch):
    folder = _log_table(spark, EXAMPLE + DIRTY[:2])
    with pytest.raises(logs.InvalidLogLines, match="2 invalid log lines"):
        logs.write_payload_stats_strict(spark, folder, f"{scratch}/strict")
    assert not os.path.exists(f"{scratch}/strict")
    clean = _log_table(spark, EXAMPLE)
    assert logs.write_payload_stats_strict(spark, clean, f"{scratch}/ok").count() == 4


def test_strict_mode_on_the_log(spark, sf001):
    with pytest.raises(logs.InvalidLogLines):
        logs.payload_stats_strict(spark, sf001)


def _truncated_variance(xs):
    n = len(xs)
    m = sum(xs) // n
    return sum((x - m) ** 2 for x in xs) // n


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2 ** 63 - 1), min_size=1, max_size=60))
def test_variance_equals_two_pass_integers(spark, xs):
    df = spark.createDataFrame([("u", x) for x in xs], "base_url string, bytes long").withColumn("valid", F.lit(True))
    row = ls.payload_stats(df).first()
    assert row["mean_bytes"] == sum(xs) // len(xs)
    assert int(row["variance_bytes"]) == _truncated_variance(xs)
    assert row["min_bytes"] <= row["mean_bytes"] <= row["max_bytes"]


def test_truncated_mean_variance_differs_from_var_pop(spark):
    df = spark.createDataFrame([("u", 1), ("u", 1), ("u", 3)], "base_url string, bytes long").withColumn("valid", F.lit(True))
    assert int(ls.payload_stats(df).first()["variance_bytes"]) == 1


def test_events_binding(spark, sf001):
    click = {r["base_url"]: r for r in logs.payload_stats_events(spark, sf001).collect()}["http://click.example.com"]
    assert (click["min_bytes"], click["max_bytes"], click["mean_bytes"], int(click["variance_bytes"])) == \
        (0, 404750336, 16913566, 1582408933253690)


def test_quantiles_within_rank_error(spark, sf001):
    import math
    approx = {r["base_url"]: r for r in logs.payload_quantiles_approx(spark, sf001).collect()}
    values = {}
    for r in logs._valid(spark, sf001).select("base_url", "bytes").collect():
        values.setdefault(r["base_url"], []).append(r["bytes"])
    for url, xs in values.items():
        xs.sort()
        n = len(xs)
        for q, col in ((0.5, "p50_bytes"), (0.95, "p95_bytes"), (0.99, "p99_bytes")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            v = approx[url][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and ranks[0] <= hi and ranks[-1] >= lo, (url, q)


def test_distinct_paths_within_error(spark, sf001):
    est = {r["base_url"]: r["distinct_paths_estimate"] for r in logs.distinct_paths_approx(spark, sf001).collect()}
    parsed = logs.parsed_log(spark, sf001).where(F.col("n_fields") >= 2)
    exact = {r["base_url"]: r["n"] for r in parsed.groupBy("base_url").agg(F.count_distinct("path").alias("n")).collect()}
    assert set(est) == set(exact)
    for url, x in exact.items():
        limit = 0.05 * x if x >= 1000 else max(0.10 * x, 3)
        assert abs(est[url] - x) <= limit


def test_histogram_sums_to_valid_lines(spark, sf001):
    hist = logs.payload_histogram(spark, sf001).groupBy("base_url").agg(F.sum("requests").alias("n"))
    valid = logs._valid(spark, sf001).groupBy("base_url").agg(F.count(F.lit(1)).alias("n"))
    assert hist.exceptAll(valid).count() == 0 and valid.exceptAll(hist).count() == 0
