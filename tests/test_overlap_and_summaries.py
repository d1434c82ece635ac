"""Partly copied files and telling sentences against plain brute force."""

from __future__ import annotations

import collections
import math
import random
import re
from fractions import Fraction

import pytest
import regex

from scriptorium.operators import overlap
from scriptorium.operators.overlap import partly_copied
from scriptorium.operators.summaries import telling_sentences
from scriptorium.plans import cases, corpus


def overlaps_by_hand(phrases, least):
    return {(a, b): (len(x), len(x & y), len(x & y) / len(x)) for a, x in phrases.items() for b, y in phrases.items()
            if a != b and x & y and Fraction(len(x & y), len(x)) >= least}


def found(frame):
    return {(r["file"], r["other_file"]): (r["phrases"], r["shared_phrases"], r["share"]) for r in frame.collect()}


@pytest.mark.parametrize("least", [Fraction(1, 10), Fraction(2, 3)])
def test_overlaps_match_brute_force(spark, least):
    rng = random.Random(4)
    weights = [1 / (k + 1) for k in range(400)]  # the first phrases stand in most files
    phrases = {f"f{i}": set(rng.choices(range(400), weights, k=rng.randint(1, 60))) for i in range(60)}
    phrases |= {f"copy{i}": phrases["f1"] for i in range(5)} | {"alone": {1000, 1001}}
    rows = [(f, str(p)) for f, of in phrases.items() for p in of] * 2
    assert found(partly_copied(spark.createDataFrame(rows, "file string, ngram string"), least)) == overlaps_by_hand(phrases, least)


def test_overlaps_are_found_across_all_blocks_of_files(spark, monkeypatch):
    monkeypatch.setattr(overlap, "LOOKING", 7)
    monkeypatch.setattr(overlap, "OTHERS", 11)
    rng = random.Random(5)
    phrases = {f"f{i}": {f"own {i} {k}" for k in range(rng.randint(0, 40))} | {f"stock {i % 3} {k}" for k in range(4)}
               for i in range(50)}
    rows = [(f, p) for f, of in phrases.items() for p in of]
    assert found(partly_copied(spark.createDataFrame(rows, "file string, ngram string"))) == overlaps_by_hand(phrases, Fraction(1, 10))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_partly_copied_files_of_the_corpus(spark, folder, request):
    tables = request.getfixturevalue(folder)
    phrases = collections.defaultdict(set)
    for file, line in corpus._lines(spark, tables).select("file", "line").collect():
        words = re.findall(r"[^ \t\n\r\f]+", line)
        phrases[file] |= {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    assert found(corpus.partly_copied_files(spark, tables)) == overlaps_by_hand(phrases, Fraction(1, 10))


def summaries_by_hand(documents, most=3):
    terms = {i: [collections.Counter(regex.findall(r"[\p{L}\p{N}]+", s.lower())) for s in of] for i, of in documents.items()}
    wholes = {i: sum(of, collections.Counter()) for i, of in terms.items()}
    spread = collections.Counter(t for whole in wholes.values() for t in whole)
    out = {}
    for i, sentences in documents.items():
        def weighed(counts):
            return {t: n * math.log(len(documents) / spread[t]) for t, n in counts.items()}
        whole, scored = weighed(wholes[i]), {}
        for place, (sentence, counts) in enumerate(zip(sentences, terms[i]), 1):
            own = weighed(counts)
            size = math.hypot(*own.values()) * math.hypot(*whole.values())
            if counts and sentence not in scored:
                scored[sentence] = (-round(sum(v * whole[t] for t, v in own.items()) / size, 9) if size else 0.0, place)
        for sentence, (score, place) in sorted(scored.items(), key=lambda x: x[1])[:most]:
            out[i, place] = (sentence, pytest.approx(-score, abs=2e-9))
    return out


def test_telling_sentences_match_brute_force(spark):
    rng = random.Random(6)
    made = {f"d{i}": [" ".join(rng.choices("The a b c D e f g".split(), k=rng.randint(0, 6))) for _ in range(rng.randint(0, 7))]
            for i in range(30)} | {"same": ["a b", "a b", "--", "", "the"]}
    rows = [*made.items(), ("none", None)]
    got = telling_sentences(spark.createDataFrame(rows, "id string, sentences array<string>")).collect()
    assert {(r["id"], r["position"]): (r["sentence"], r["score"]) for r in got} == summaries_by_hand(made | {"none": []})


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_case_summaries(spark, folder, request):
    tables = request.getfixturevalue(folder)
    documents = {r["id"]: r["sentences"] or [] for r in cases.winning_sentences(spark, tables).collect()}
    got = {(r["id"], r["position"]): (r["sentence"], r["score"]) for r in cases.case_summaries(spark, tables).collect()}
    assert got == summaries_by_hand(documents)
