"""Searches by parts of words against a look at every term of every document."""

from __future__ import annotations

import collections

import pytest
import regex

from scriptorium.operators import index as ix
from scriptorium.plans import cases
from scriptorium.sources.tables import read_table

FITS = {"prefix": str.startswith, "suffix": str.endswith, "infix": str.__contains__}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_wildcard_searches_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    postings = cases.stored_postings(spark, tables)
    requests = read_table(spark, tables, "search_requests")
    holders = {field: collections.defaultdict(set) for field in ix.INDEX_FIELDS}
    for field, term, id_ in postings.select("field", "term", "id").collect():
        holders[field][term].add(id_)
    known, expected = {}, {}

    def matching(field, form, piece):
        if (field, form, piece) not in known:
            known[field, form, piece] = set().union(*(ids for term, ids in holders[field].items() if FITS[form](term, piece)))
        return known[field, form, piece]

    for r in requests.collect():
        terms = set(regex.findall(r"[\p{L}\p{N}]+", (r["query"] or "").lower()))
        fields = ix.INDEX_FIELDS if r["field"] is None else [f for f in ix.INDEX_FIELDS if f == r["field"]]
        for form in FITS:
            per_term = [set().union(*(matching(f, form, t) for f in fields)) for t in terms]
            every = (r["match"] or "").lower() == "all"
            ids = (set.intersection if every else set.union)(*per_term) if per_term else set()
            expected[r["request_id"], form] = (len(ids), sorted(ids)[:10])
    got = {(r["request_id"], r["form"]): (r["hits"], r["first_ids"]) for r in ix.wildcard_search(postings, requests).collect()}
    assert got == expected
