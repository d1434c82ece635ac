"""Phrase-index operators and jobs."""

from __future__ import annotations

import collections
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from scriptorium.operators import ngrams as ng
from scriptorium.operators.joins import join_counted
from scriptorium.operators.sketches import heavy_hitters
from scriptorium.plans import corpus
from scriptorium.sources.sinks import write_ngram_tsv

# The small corpus of the phrase-index examples: three files, one with a blank line.
EXAMPLE = [("a.txt", 1, "to be or not to be"), ("data.txt", 1, "to be"), ("data.txt", 2, ""),
           ("data.txt", 3, "or not"), ("a copy.txt", 1, "To be,  or\tnot")]


def _lines(spark, rows=EXAMPLE):
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_example_index(spark):
    got = {(r["ngram"], r["count"], tuple(r["files"])) for r in ng.ngram_index(_lines(spark), 2, 2).collect()}
    assert got == {("or not", 3, ("a copy.txt", "a.txt", "data.txt")), ("to be", 3, ("a.txt", "data.txt"))}
    assert {r["ngram"] for r in ng.ngram_index(_lines(spark), 2, 3).collect()} == {"or not", "to be"}
    assert ng.ngram_index(_lines(spark), 7, 1).count() == 0


def test_order_below_one_is_rejected_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        corpus.write_ngram_index(spark, "/no/such/folder", f"{scratch}/out", n=0)
    assert not os.path.exists(f"{scratch}/out")


def test_tsv_sink_format_order_and_refusal(spark, scratch):
    out = f"{scratch}/tsv"
    write_ngram_tsv(ng.ngram_index(_lines(spark), 2, 2), out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text.splitlines() == ["or not\t3\ta copy.txt  a.txt  data.txt", "to be\t3\ta.txt  data.txt"]
    with pytest.raises(Exception):
        write_ngram_tsv(ng.ngram_index(_lines(spark), 2, 2), out)


def _random_lines(seed, n_lines=300):
    rng = random.Random(seed)
    words = ["a", "b", "c", "d", "A", "b,", "é"]
    rows = []
    for i in range(n_lines):
        k = rng.randint(0, 12)
        sep = rng.choice([" ", "  ", "\t", "   "])
        rows.append((f"f{rng.randint(0, 4)}.txt", i, sep.join(rng.choice(words) for _ in range(k))))
    return rows


def _brute(rows, n):
    counts, files = collections.Counter(), collections.defaultdict(set)
    for f, _, line in rows:
        toks = [t for t in line.replace("\t", " ").replace("\r", " ").replace("\n", " ").replace("\f", " ").split(" ") if t]
        for i in range(len(toks) - n + 1):
            g = " ".join(toks[i:i + n])
            counts[g] += 1
            files[g].add(f)
    return counts, files


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_match_brute_force(spark, seed):
    rows = _random_lines(seed)
    counts, files = _brute(rows, 3)
    got = {r["ngram"]: (r["count"], r["files"]) for r in ng.ngram_index(_lines(spark, rows), 3, 1).collect()}
    assert got == {g: (c, sorted(files[g])) for g, c in counts.items()}
    total = sum(max(0, len([t for t in line.split() if t]) - 1) for _, _, line in rows if " " not in line)
    if all(" " not in line for _, _, line in rows):
        assert ng.ngram_count(ng.explode_ngrams(_lines(spark, rows), 2, keep=[])).agg(F.sum("count")).first()[0] == total


def test_results_do_not_depend_on_partitioning(spark):
    lines = _lines(spark, _random_lines(3))
    a = sorted(map(tuple, ng.ngram_index(lines.repartition(1), 2, 2).collect()))
    b = sorted(map(tuple, ng.ngram_index(lines.repartition(7), 2, 2).collect()))
    assert a == b


def test_multi_order_rows_for_five_equal_the_index(spark, sf001):
    multi = corpus.ngram_index_multi_order(spark, sf001).where(F.col("n") == 5).drop("n")
    single = corpus.ngram_index(spark, sf001)
    assert sorted(map(tuple, multi.collect())) == sorted(map(tuple, single.collect()))


def test_spectrum_laws(spark, sf001):
    spec = corpus.ngram_count_spectrum(spark, sf001).collect()
    occurrences = ng.explode_ngrams(corpus._lines(spark, sf001), 5, keep=[]).count()
    assert sum(r["count"] * r["ngrams"] for r in spec) == occurrences
    assert sum(r["ngrams"] for r in spec if r["count"] >= 2) == corpus.ngram_index(spark, sf001).count()


def _closed_brute(rows, min_n, min_count):
    lines = [[t for t in line.split(" ") if t] for _, _, line in rows]
    counts = collections.Counter()
    for toks in lines:
        for n in range(1, len(toks) + 1):
            for i in range(len(toks) - n + 1):
                counts[tuple(toks[i:i + n])] += 1
    out = {}
    for g, c in counts.items():
        if len(g) < min_n or c < min_count:
            continue
        extended = [h for h in counts if len(h) == len(g) + 1 and (h[1:] == g or h[:-1] == g) and counts[h] == c]
        if not extended:
            out[" ".join(g)] = (len(g), c)
    return out


def test_closed_phrases_match_brute_force(spark):
    rng = random.Random(7)
    base = "the court held that the appeal must be dismissed with costs".split()
    rows = []
    for i in range(40):
        start = rng.randint(0, 4)
        words = base[start:start + rng.randint(3, 9)] + rng.sample(["x", "y", "z"], 2)
        rows.append(("f.txt", i, " ".join(words)))
    rows += [("g.txt", 100 + i, " ".join(base)) for i in range(3)]
    expected = _closed_brute(rows, 4, 3)
    got = {r["ngram"]: (r["n"], r["count"]) for r in ng.closed_repeated_phrases(_lines(spark, rows), 4, 3).collect()}
    assert got == expected


def test_closed_phrases_of_a_long_repeated_line(spark):
    # Made-up words: one long line three times, and a part of it in two other lines.
    words = [f"w{i}" for i in range(500)]
    rows = [("f.txt", i, " ".join(words)) for i in range(3)]
    rows += [("g.txt", 1, " ".join(["x"] + words[100:230] + ["y"])), ("g.txt", 2, " ".join(words[100:230]))]
    got = {(r["ngram"], r["n"], r["count"]) for r in ng.closed_repeated_phrases(_lines(spark, rows), 4, 3).collect()}
    assert got == {(" ".join(words), 500, 3), (" ".join(words[100:230]), 130, 5)}


def test_closed_phrases_of_very_long_passages(spark):
    # Made-up words: the same 20,000 words in three lines that begin and end differently.
    words = " ".join(f"w{i % 7919}" for i in range(20_000))
    rows = [("f.txt", i, f"x{i} {words} y{i}") for i in range(3)]
    got = {r["n"]: r["count"] for r in ng.closed_repeated_phrases(_lines(spark, rows), 4, 3).collect()}
    assert got == {20_000: 3, 20_000 - 7919: 6, 20_000 - 2 * 7919: 9}


def test_closed_phrases_of_one_repeated_word(spark):
    rows = [("f.txt", 1, "a " * 30), ("f.txt", 2, "b a a a a a"), ("f.txt", 3, ""), ("f.txt", 4, None)]
    got = {r["n"]: r["count"] for r in ng.closed_repeated_phrases(_lines(spark, rows), 4, 3).collect()}
    assert got == {n: 31 - n + max(0, 6 - n) for n in range(4, 29)}


def test_hot_keys_join_like_others(spark):
    rows = spark.createDataFrame([("hot" if i % 3 else f"k{i % 90}", i) for i in range(6000)] + [(None, -1)],
                                 "key string, i int")
    lookup = rows.groupBy("key").agg(F.count("i").alias("rows"), F.max("i").alias("latest"))
    got = join_counted(rows, lookup, ["key"], spread_by="i")
    assert got.count() == 6000 and got.select("i").distinct().count() == 6000
    assert got.columns == ["key", "i", "rows", "latest"]
    assert {r["latest"] for r in got.where("key = 'hot'").collect()} == {5999}


def test_heavy_hitter_bounds(spark, sf001):
    occ = ng.explode_ngrams(corpus._lines(spark, sf001), 3, keep=[])
    exact = {r["ngram"]: r["count"] for r in ng.ngram_count(occ).collect()}
    total = sum(exact.values())
    got = {r["ngram"]: r["count_estimate"] for r in heavy_hitters(occ, "ngram", "0.0005", "0.0001").collect()}
    for g, c in exact.items():
        if c >= 0.0005 * total:
            assert g in got
    for g, est in got.items():
        assert exact[g] >= (0.0005 - 0.0001) * total
        assert exact[g] - 0.0001 * total <= est <= exact[g]


def test_heavy_hitters_small_memory_still_bounded(spark):
    # Made-up skewed items: one item holds a third of all rows.
    rng = random.Random(3)
    items = ["hot"] * 3000 + [f"w{rng.randint(0, 400)}" for _ in range(6000)]
    df = spark.createDataFrame([(x,) for x in items], "ngram string").repartition(4)
    exact = collections.Counter(items)
    got = {r["ngram"]: r["count_estimate"] for r in heavy_hitters(df, "ngram", "0.05", "0.01").collect()}
    assert "hot" in got and exact["hot"] - 0.01 * len(items) <= got["hot"] <= exact["hot"]
    assert all(exact[g] >= 0.04 * len(items) for g in got)


def test_distinct_estimate_within_error(spark, sf001):
    est = {r["file"]: r["distinct_trigrams_estimate"] for r in corpus.approx_distinct_ngrams_per_file(spark, sf001).collect()}
    occ = ng.explode_ngrams(corpus._lines(spark, sf001), 3)
    exact = {r["file"]: r["n"] for r in occ.groupBy("file").agg(F.count_distinct("ngram").alias("n")).collect()}
    files = {r["file"] for r in corpus._lines(spark, sf001).select("file").distinct().collect()}
    assert set(est) == files
    close = 0
    for f in files:
        e, x = est[f], exact.get(f, 0)
        if x == 0:
            assert e == 0
            close += 1
            continue
        assert abs(e - x) <= 0.15 * x
        close += abs(e - x) <= 0.05 * x
    assert close >= 0.95 * len(files)


def test_copied_files_needs_identical_lines(spark):
    rows = [("a.txt", 1, "x"), ("a.txt", 2, "y"), ("a copy.txt", 1, "x"), ("a copy.txt", 2, "y"),
            ("b.txt", 1, "x"), ("b.txt", 2, "y\r"), ("c.txt", 2, "x"), ("c.txt", 1, "y"),
            ("d.txt", 1, "x"), ("d.txt", 2, "y"), ("d.txt", 2, "y")]
    folder = tempfile.mkdtemp(prefix="copies-")
    _lines(spark, rows).write.parquet(f"{folder}/corpus_lines.parquet")
    got = {(r["file"], r["copy_group"], r["group_size"]) for r in corpus.copied_files(spark, folder).collect()}
    assert got == {("a.txt", "a copy.txt", 3), ("a copy.txt", "a copy.txt", 3), ("d.txt", "a copy.txt", 3)}


def test_long_texts_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ng, "TEXT_AT_ONCE", 100)
    rows = [("f", f"a b c {i % 7}") for i in range(200)]
    lines = spark.createDataFrame(rows, "file string, line string").coalesce(1)
    spread = ng.spread_lines(lines)
    assert spread.rdd.getNumPartitions() == 14
    assert sorted(map(tuple, spread.collect())) == sorted(rows)
    assert ng.spread_lines(lines.limit(3)).rdd.getNumPartitions() == 1
