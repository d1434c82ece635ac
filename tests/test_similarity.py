"""Similar sets of words against a comparison of all pairs."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
import regex
from scriptorium.plans import cases


def by_hand(sets, least=Fraction(1, 5), most=10):
    out = {}
    for i, a in sets.items():
        others = [(-Fraction(len(a & b), len(a | b)), j, len(a & b)) for j, b in sets.items() if j != i and a & b]
        best = sorted(x for x in others if -x[0] >= least)[:most]
        out |= {(i, rank): (j, n, float(-s)) for rank, (s, j, n) in enumerate(best, 1)}
    return out


def found(df):
    return {(r["id"], r["rank"]): (r["similar_id"], r["shared_words"], r["similarity"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_similar_cases_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = cases.winning_documents(spark, tables).select("id", "catchphrases").collect()
    sets = {r["id"]: set(regex.findall(r"[\p{L}\p{N}]+", r["catchphrases"].lower())) for r in docs}
    assert found(cases.similar_cases(spark, tables)) == by_hand({i: s for i, s in sets.items() if s})
