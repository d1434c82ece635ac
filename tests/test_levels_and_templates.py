"""Payload levels, path templates and next-word probabilities against plain brute force."""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
import pytest

from scriptorium.operators import wordmodel as wm
from scriptorium.operators.levels import level_starts
from scriptorium.operators.templates import path_templates
from scriptorium.plans import corpus, logs


def cheapest_division(hours, values, min_hours):
    everything = [x for v in values for x in v]
    per_level = 3 * np.var(everything) * math.log(len(everything))
    ends, found = [*hours, hours[-1] + 1], []
    for k in range(len(hours)):
        for inner in itertools.combinations(range(1, len(hours)), k):
            cuts = [0, *inner, len(hours)]
            if k and any(ends[b] - hours[a] < min_hours for a, b in zip(cuts, cuts[1:])):
                continue
            levels = [[x for v in values[a:b] for x in v] for a, b in zip(cuts, cuts[1:])]
            found.append((round(sum(np.var(v) * len(v) + per_level for v in levels), 9), k, cuts[:-1]))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(60))
def test_levels_are_the_cheapest_division(seed):
    rng = random.Random(seed)
    hours = sorted(rng.sample(range(40), rng.randint(1, 10)))
    values = [[rng.choice([1, 1.1, 5]) if seed % 3 else (1.0 if h < 17 else 9.0) for _ in range(rng.randint(1, 9))] for h in hours]
    columns = [np.array([f(v) for v in values], float) for f in (len, np.mean, lambda v: np.var(v) * len(v))]
    assert level_starts(np.array(hours), *columns, min_hours=6) == cheapest_division(hours, values, 6)


def test_level_shifts_of_the_log(spark, sf0001):
    rows = logs.payload_level_shifts(spark, sf0001).collect()
    valid = logs._valid(spark, sf0001).where("logged_at is not null")
    assert sum(r["requests"] for r in rows) == valid.count()
    assert all(r["level_start"].minute == r["level_start"].second == 0 for r in rows)
    first = {r["base_url"]: r["at"] for r in valid.groupBy("base_url").agg({"logged_at": "min"}).toDF("base_url", "at").collect()}
    starts = collections.defaultdict(list)
    for r in rows:
        starts[r["base_url"]].append(r["level_start"])
    assert {u: min(s) for u, s in starts.items()} == {u: t.replace(minute=0, second=0, microsecond=0) for u, t in first.items()}


def templates_by_hand(requests, most):
    paths = collections.Counter((url, path.split("?")[0]) for url, path in requests)
    out = {key: [] for key in paths}
    for depth in range(max(path.count("/") + 1 for _, path in paths)):
        longer = [(u, p) for u, p in paths if p.count("/") >= depth]
        choices = collections.defaultdict(set)
        for u, p in longer:
            choices[u, tuple(out[u, p])].add(p.split("/")[depth])
        settled = {(u, p): "{}" if len(choices[u, tuple(out[u, p])]) > most else p.split("/")[depth] for u, p in longer}
        for key, segment in settled.items():
            out[key].append(segment)
    found = collections.defaultdict(lambda: [0, 0])
    for (url, path), n in paths.items():
        found[url, "/".join(out[url, path])][0] += n
        found[url, "/".join(out[url, path])][1] += 1
    return {key: tuple(v) for key, v in found.items()}


def test_templates_match_brute_force(spark, odd):
    rng = random.Random(5)
    made = [(f"u{rng.randint(0, 2)}", "/".join(["", *(rng.choice(["a", "b", "{}", "", str(rng.randint(0, 9))]) for _ in range(rng.randint(0, 4)))])
             + rng.choice(["", "?x=/1", "?"])) for _ in range(600)] + [("u0", ""), ("", "x")]
    given = [tuple(r) for r in logs.parsed_log(spark, odd).where("n_fields >= 2").select("base_url", "path").collect()]
    for rows, most, frame in ((made, 5, path_templates(spark.createDataFrame(made, "base_url string, path string"), 5)),
                              (given, 20, logs.url_templates(spark, odd))):
        got = {(r["base_url"], r["template"]): (r["requests"], r["paths"]) for r in frame.collect()}
        assert got == templates_by_hand(rows, most)


def test_templates_of_no_requests(spark):
    assert path_templates(spark.createDataFrame([], "base_url string, path string")).collect() == []


def test_next_word_probabilities(spark, scratch):
    rng = random.Random(2)
    lines = [" ".join(rng.choices("the a b c d e".split(), [8, 3, 2, 1, 1, 1], k=rng.randint(0, 9))) for _ in range(60)]
    words = [line.split() for line in lines]
    grams = {n: collections.Counter(tuple(w[i:i + n]) for w in words for i in range(len(w) - n + 1)) for n in (2, 3)}
    k = collections.Counter(g[1:] for g in grams[3])

    def p1(w):
        return sum(g[1] == w for g in grams[2]) / len(grams[2])

    def after(counts, context, w, shorter):
        of = {g[-1]: n for g, n in counts.items() if g[:-1] == context}
        return (max(of.get(w, 0) - .75, 0) + .75 * len(of) * shorter) / sum(of.values()) if of else shorter

    def p3(u, v, w):
        return after(grams[3], (u, v), w, after(k, (v,), w, p1(w)))

    frame = spark.createDataFrame([(line,) for line in [*lines, None]], "line string")
    wm.save_model(wm.next_word_model(frame), f"{scratch}/model")
    model = wm.read_model(spark, f"{scratch}/model")
    got = {(r[0], r[1], r[2]): (r["count"], r["probability"]) for r in model["triples"].collect()}
    assert {g: n for g, (n, _) in got.items()} == grams[3]
    assert all(p == pytest.approx(p3(*g)) for g, (_, p) in got.items())
    asked = list(itertools.product(["the", "a", "e", "new"], ["the", "b", "new"], ["the", "a", "b", "c", "d", "e", "new"]))
    scored = wm.next_word_probability(model, spark.createDataFrame(asked, "first_word string, second_word string, next_word string"))
    scored = {tuple(r)[:3]: r["probability"] for r in scored.select("first_word", "second_word", "next_word", "probability").collect()}
    assert scored == {g: pytest.approx(p3(*g)) for g in asked}


def test_next_words_of_the_corpus(spark, sf0001):
    rows = corpus.next_word_model(spark, sf0001)
    assert rows.where("probability <= 0 or probability > 1 or probability is null").isEmpty()
    assert rows.groupBy().sum("count").first()[0] == corpus.ng.explode_ngrams(corpus._lines(spark, sf0001), 3).count()
