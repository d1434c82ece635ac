"""Case-index jobs: parsing, cleaning, winners, entities, postings, search and upserts."""

from __future__ import annotations

import collections
import json
import os
import random
import re

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scriptorium.functions.xml import parse_case_document, salvage_case_document
from scriptorium.operators import cases as cs
from scriptorium.operators import entities as en
from scriptorium.operators import index as ix
from scriptorium.plans import cases, incremental
from tests import reference_cases as ref

CASE_1 = (b'<?xml version="1.0"?>\n<case>\n<name>Smith v Acme</name>\n<AustLII>http://example.org/\ncase/1</AustLII>\n'
          b'<catchphrases>\n<catchphrase id="c0">contract</catchphrase>\n'
          b'<catchphrase id="c1">appeal in Sydney</catchphrase>\n</catchphrases>\n<sentences>\n'
          b'<sentence id="s0">John Smith sued Acme.</sentence>\n<sentence id="s1">He said "no" in\nSydney.</sentence>\n'
          b'</sentences>\n</case>')

GAZ = [("John", "PERSON"), ("Smith", "PERSON"), ("Sydney", "LOCATION"), ("Acme", "ORGANIZATION")]
FILES_SCHEMA = "path string, batch_day date, modified_at timestamp, length long, content binary"


def _files(spark, rows):
    import datetime as dt
    data = [(p, dt.date.fromisoformat(d), dt.datetime(2026, 2, 2), len(c), bytearray(c)) for p, d, c in rows]
    return spark.createDataFrame(data, FILES_SCHEMA)


def _gaz(spark, rows=GAZ):
    return spark.createDataFrame(rows, "token string, label string")


def test_parse_example_document():
    doc = parse_case_document(CASE_1)
    assert doc["corrupt"] is False
    assert doc["name"] == "Smith v Acme"
    assert doc["austlii"] == "http://example.org/\ncase/1"
    assert doc["catchphrases"] == ["contract", "appeal in Sydney"]
    assert doc["sentences"] == ["John Smith sued Acme.", 'He said "no" in\nSydney.']


def test_parse_dirty_documents():
    latin = '<?xml version="1.0" encoding="ISO-8859-1"?><case><name>Soci\xe9t\xe9</name></case>'.encode("latin-1")
    assert parse_case_document(latin)["name"] == "Société"
    bom = b"\xef\xbb\xbf<case><name>A &amp; <i>B</i></name><name>C</name></case>"
    got = parse_case_document(bom)
    assert got["name"] == "A & BC" and got["catchphrases"] == [] and got["austlii"] == ""
    assert got["has_name"] and not got["has_catchphrases"]
    crlf = b"<case><sentences><sentence>a\r\nb\rc</sentence></sentences></case>"
    assert parse_case_document(crlf)["sentences"] == ["a\nb\nc"]
    for broken in (b"", None, b"<case><name>x</case>", b"<case><name>&nbsp;</name></case>", b"<case>"):
        assert parse_case_document(broken)["corrupt"] is True


def test_example_document_end_to_end(spark):
    files = _files(spark, [("/d/batch_day=2026-02-02/case_1.xml", "2026-02-02", CASE_1),
                           ("/d/batch_day=2026-02-02/xml_notes.txt", "2026-02-02", b"<case/>")])
    docs = cases.documents_from_files(files, en.gazetteer_entities(_gaz(spark)))
    rows = [r.asDict() for r in docs.collect()]
    assert len(rows) == 1
    doc = rows[0]
    assert doc["catchphrases"] == "contract appeal in Sydney "
    assert doc["sentences"] == 'John Smith sued Acme.He said "no" inSydney.'
    assert doc["austlii"] == "http://example.org/case/1"
    assert (doc["person"], doc["location"], doc["organization"]) == (["John", "Smith"], ["Sydney"], ["Acme"])
    exported = json.loads(ix.documents_to_json(docs).first()["json"])
    assert list(exported) == ix.INDEX_FIELDS
    assert exported["person"] == "[John,Smith]" and exported["location"] == "[Sydney]"
    postings = ix.build_inverted_index(docs)
    requests = spark.createDataFrame([(1, "person", "smith", "any"), (2, "location", "smith", "any"),
                                      (3, None, "SMITH acme", "ALL"), (4, "judge", "smith", None),
                                      (5, "person", "?!", "any")],
                                     "request_id long, field string, query string, match string")
    res = {r["request_id"]: (r["hits"], r["first_ids"]) for r in ix.search_index(postings, requests).collect()}
    assert res == {1: (1, ["case_1"]), 2: (0, []), 3: (1, ["case_1"]), 4: (0, []), 5: (0, [])}


def test_quotes_in_name_stay_inside_json(spark):
    doc = b'<case><name>Re "Quoted" \\ Name</name><sentences><sentence>x</sentence></sentences></case>'
    files = _files(spark, [("/d/q.xml", "2026-02-02", doc)])
    js = ix.documents_to_json(cases.documents_from_files(files, en.gazetteer_entities(_gaz(spark)))).first()["json"]
    assert json.loads(js)["name"] == 'Re "Quoted" \\ Name'
    assert '\\"Quoted\\"' in js


def test_winner_and_ingest_report(spark):
    v1 = b"<case><name>old</name></case>"
    v2 = b"<case><name>new</name></case>"
    files = _files(spark, [("/d/batch_day=2026-02-02/c.xml", "2026-02-02", v1),
                           ("/d/batch_day=2026-02-03/c.xml", "2026-02-03", v2),
                           ("/d/batch_day=2026-02-04/c.xml", "2026-02-04", b"<case><name>"),
                           ("/d/batch_day=2026-02-04/e.xml", "2026-02-04", b""),
                           ("/d/batch_day=2026-02-04/c.XML", "2026-02-04", v1)])
    parsed = cs.extract_case_fields(files)
    status = {r["path"]: r["status"] for r in cs.ingest_status(parsed).collect()}
    assert status == {"/d/batch_day=2026-02-02/c.xml": "superseded", "/d/batch_day=2026-02-03/c.xml": "indexed",
                      "/d/batch_day=2026-02-04/c.xml": "corrupt", "/d/batch_day=2026-02-04/e.xml": "corrupt"}
    docs = cases.documents_from_files(files, en.gazetteer_entities(_gaz(spark))).collect()
    assert [(d["id"], d["name"]) for d in docs] == [("c", "new")]


def test_annotation_example(spark):
    # Made-up tagger replies for the test.
    reply = json.dumps({"sentences": [
        {"tokens": [{"originalText": "John", "ner": "PERSON"}, {"originalText": "left", "ner": "O"}]},
        {"tokens": [{"originalText": "Acme", "ner": "B-ORGANIZATION"}, {"originalText": "Paris", "ner": "CITY"}]}]})
    import datetime as dt
    t = dt.datetime(2026, 2, 3)
    tagger = spark.createDataFrame([("c1", "sentences", reply, t), ("c1", "sentences", reply, t),
                                    ("c2", "sentences", reply[:30], t), ("c3", "catchphrases", None, t),
                                    ("c4", "sentences", '{"sentences": []}', t)],
                                   "id string, field string, annotation string, annotated_at timestamp")
    flat = en.flatten_annotations(tagger)
    assert flat.count() == 4
    kept = {(r["token"], r["bucket"]) for r in en.classify_entities(flat).collect()}
    assert kept == {("John", "PERSON"), ("Acme", "ORGANIZATION")}
    sets = {r["id"]: (r["person"], r["location"], r["organization"])
            for r in en.annotation_entity_sets(tagger).collect()}
    assert sets == {"c1": (["John"], [], ["Acme"]), "c4": ([], [], [])}


def test_upsert_is_idempotent(spark):
    cols = ", ".join(f"{f} string" if f not in ix.ENTITY_FIELDS else f"{f} array<string>" for f in ix.INDEX_FIELDS)

    def row(i, n):
        return (i, "u", n, "c ", "s", [], [], [])
    stored = spark.createDataFrame([row("a", "old"), row("b", "keep")], cols)
    updates = spark.createDataFrame([row("a", "new"), row("c", "added")], cols)
    once = ix.upsert_documents(stored, updates)
    got = {(r["id"], r["name"], r["origin"]) for r in once.collect()}
    assert got == {("a", "new", "replaced"), ("b", "keep", "kept"), ("c", "added", "new")}
    twice = ix.upsert_documents(once.drop("origin"), updates)
    assert {(r["id"], r["name"]) for r in twice.collect()} == {(i, n) for i, n, _ in got}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_case_index_matches_plain_python(spark, folder):
    root = os.environ["TEST_DATA_DIR"]
    tables = os.path.join(root, folder)
    rows = duckdb.sql(f"select path, batch_day, content from '{tables}/case_files.parquet'").fetchall()
    gaz = duckdb.sql(f"select token, label from '{tables}/gazetteer.parquet'").fetchall()
    expected = ref.case_index(rows, gaz)
    got = {r["id"]: r.asDict() for r in cases.case_index(spark, tables).collect()}
    assert set(got) == set(expected)
    for doc_id, doc in expected.items():
        assert got[doc_id] == doc, doc_id


def test_ingest_report_and_listing_laws(spark, sf001):
    report = cases.ingest_report(spark, sf001)
    per_id = report.groupBy("id").agg(F.count(F.when(F.col("status") == "indexed", 1)).alias("n"),
                                      F.count(F.when(F.col("status") != "corrupt", 1)).alias("ok"))
    assert per_id.where(((F.col("ok") > 0) & (F.col("n") != 1)) | ((F.col("ok") == 0) & (F.col("n") != 0))).count() == 0
    listing = cases.case_file_listing(spark, sf001)
    assert listing.where(F.col("taken")).count() == report.count()


def test_run_case_index_writes_outputs(spark, sf001, scratch):
    paths = cases.run_case_index(spark, sf001, spark.read.parquet(f"{sf001}/gazetteer.parquet"), f"{scratch}/idx")
    stored = spark.read.parquet(paths["documents"])
    assert stored.columns == ix.INDEX_FIELDS
    assert stored.count() == cases.case_index(spark, sf001).count()
    assert os.path.isdir(os.path.join(paths["postings"].replace("file:", ""), "field=person"))
    with pytest.raises(AnalysisException):
        cases.run_case_index(spark, sf001, spark.read.parquet(f"{sf001}/gazetteer.parquet"), f"{scratch}/idx")
    assert spark.read.parquet(paths["documents"]).count() == stored.count()
    with pytest.raises(FileNotFoundError):
        cases.run_case_index(spark, f"{scratch}/missing", spark.read.parquet(f"{sf001}/gazetteer.parquet"),
                             f"{scratch}/idx2")
    assert not os.path.exists(f"{scratch}/idx2")


def test_entity_cooccurrence_counts_documents(spark, sf001):
    docs = cases.case_index(spark, sf001).collect()
    pairs = {}
    for d in docs:
        for p in set(d["person"]):
            for o in set(d["organization"]):
                pairs[(p, o)] = pairs.get((p, o), 0) + 1
    expected = {k: v for k, v in pairs.items() if v >= 3}
    got = {(r["person"], r["organization"]): r["documents"] for r in cases.entity_cooccurrence(spark, sf001).collect()}
    assert got == expected


def _tables(folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = duckdb.sql(f"select path, batch_day, content from '{tables}/case_files.parquet'").fetchall()
    gaz = duckdb.sql(f"select token, label from '{tables}/gazetteer.parquet'").fetchall()
    return tables, rows, gaz


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_xml_jobs_match_plain_python(spark, folder):
    tables, rows, gaz = _tables(folder)
    report = {r["path"]: (r["id"], r["status"]) for r in cases.ingest_report(spark, tables).collect()}
    assert report == ref.ingest_report(rows)
    comp = {r["batch_day"]: list(r)[1:] for r in cases.case_field_completeness(spark, tables).collect()}
    assert comp == ref.completeness(rows)
    freq = {r["catchphrase"]: (r["documents"], r["occurrences"])
            for r in cases.catchphrase_frequency(spark, tables).collect()}
    assert freq == ref.catchphrase_frequency(rows)
    phrases = {r["ngram"]: (r["count"], r["ids"]) for r in cases.case_phrase_index(spark, tables).collect()}
    assert phrases == ref.phrase_index(rows)
    tagged = {tuple(r) for r in cases.tag_entities_gazetteer(spark, tables).collect()}
    assert tagged == ref.tagged_tokens(rows, gaz)
    extracted = {r["path"]: r for r in cases.extract_case_fields(spark, tables).collect()}
    cleaned = {r["path"]: r for r in cases.clean_case_documents(spark, tables).collect()}
    for path, _day, content, doc_id in ref.taken(rows):
        raw = ref.parse(content)
        got = extracted[path]
        assert got["id"] == doc_id and got["corrupt"] == (raw is None)
        if raw is None:
            assert got["name"] is None and path not in cleaned
            continue
        assert (got["name"], got["austlii"], got["catchphrases"], got["sentences"]) == \
            (raw["name"], raw["austlii"], raw["catchphrases"], raw["sentences"])
        c = ref.clean(raw)
        assert (cleaned[path]["austlii"], cleaned[path]["catchphrases"], cleaned[path]["sentences"]) == \
            (c["austlii"], c["catchphrases"], c["sentences"])


def test_json_escaping_matches_standard_encoder(spark):
    cols = ", ".join(f"{f} string" if f not in ix.ENTITY_FIELDS else f"{f} array<string>" for f in ix.INDEX_FIELDS)
    odd_name = 'Q "x" \\ y/z é   ' + "".join(chr(c) for c in range(32)) + "\x7f"
    docs = spark.createDataFrame([("c1", "http://u", odd_name, "a ", "b", ["P", "Q"], [], ["O\"rg"])], cols)
    got = ix.documents_to_json(docs).first()["json"]
    expected = json.dumps({"id": "c1", "austlii": "http://u", "name": odd_name, "catchphrases": "a ",
                           "sentences": "b", "person": "[P,Q]", "location": "[]", "organization": '[O"rg]'},
                          ensure_ascii=False, separators=(",", ":"))
    def lower_hex(text):
        return re.sub(r"\\u00[0-9A-Fa-f]{2}", lambda m: m.group(0).lower(), text)
    assert lower_hex(got) == lower_hex(expected)
    assert json.loads(got)["name"] == odd_name


def test_workers_hold_single_files(spark):
    """An Arrow batch would bring thousands of whole files into a worker at once."""
    files = spark.createDataFrame([("/d/a.xml", b"<case><name>A</name></case>")], "path string, content binary")
    parsed = cs.extract_case_fields(files, keep=("path",))
    salvaged = cs.salvage_case_fields(cs.list_case_files(files))
    for df in (parsed, salvaged):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_salvage_of_broken_files(spark):
    # Made-up broken case files: an unclosed name, a file cut off inside a sentence.
    unclosed = b"<case>\n<name>Smith v Jones\n<AustLII>http://x/1</AustLII>\n<sentences><sentence>A b.</sentence></sentences></case>"
    cut = (b'<?xml version="1.0" encoding="ISO-8859-1"?><case><name>Soci\xe9t\xe9</name><catchphrases>'
           b"<catchphrase>one &amp; <i>two</i></catchphrase></catchphrases><sentences><sentence>First.</sentence>"
           b"<sentence>Sec")
    files = _files(spark, [("/d/a.xml", "2026-02-02", unclosed), ("/d/b.xml", "2026-02-02", cut),
                           ("/d/c.xml", "2026-02-02", b"")])
    folder = __import__("tempfile").mkdtemp(prefix="salvage-")
    files.write.parquet(f"{folder}/case_files.parquet")
    got = {r["id"]: r for r in cases.recover_corrupt_cases(spark, folder).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["name"] == "Smith v Jones\n" and got["a"]["austlii"] == "http://x/1"
    assert got["a"]["sentences"] == ["A b."]
    assert got["b"]["name"] == "Société" and got["b"]["catchphrases"] == ["one & two"]
    assert got["b"]["sentences"] == ["First.", "Sec"] and got["b"]["recovered"]


@pytest.mark.parametrize("content, name", [
    (b"<case><name>Soci\xe9t\xe9 <i>X</i>", "Société X"),                                    # undeclared Latin-1
    (b'<?xml version="1.0" encoding="windows-1252"?><case><name>\x93A\x94', "\u201cA\u201d"),
    (b"<case><name>O&#39;Brien &amp;lt; B</name>", "O'Brien &lt; B"),                          # resolved once
    ("<case><name>Café".encode()[:-1], "Caf"),                                               # cut inside a letter
    (b'<?xml version="1.0" encoding="no-such"?><case><name>A < B</name>', "A < B"),
])
def test_salvage_survives_bytes_that_do_not_fit(content, name):
    assert salvage_case_document(content)["name"] == name


def test_tagging_matches_whole_tokens_exactly(spark):
    docs = spark.createDataFrame([("1", "O'Brien met Smith", "in Perth"), ("2", None, "")],
                                 "id string, catchphrases string, sentences string")
    entities = spark.createDataFrame([("O'Brien", "PERSON"), ("Smith", "PERSON"), ("Brien", "PERSON"), ("Perth", "LOCATION")],
                                     "token string, bucket string")
    got = {r["id"]: r for r in en.tag_documents(docs, entities).collect()}
    assert got["1"]["person"] == ["Brien", "Smith"] and got["1"]["location"] == ["Perth"] and got["1"]["organization"] == []
    assert got["2"]["person"] == got["2"]["location"] == []


def _words(doc):
    """The distinct terms of each index field."""
    return {f: set(re.findall(r"[^\W_]+", (" ".join(doc[f]) if isinstance(doc[f], list) else doc[f] or "").lower()))
            for f in ix.INDEX_FIELDS}


def _search_by_hand(docs, request):
    """Matching ids, and per field the matching ids that hold a term there."""
    terms = set(re.findall(r"[^\W_]+", (request["query"] or "").lower()))
    fields = ix.INDEX_FIELDS if request["field"] is None else [f for f in ix.INDEX_FIELDS if f == request["field"]]
    held = {i: {f: terms & words[f] for f in fields} for i, words in docs.items()}
    match_all = (request["match"] or "").lower() == "all"
    hits = {i for i, found in held.items()
            if (union := set().union(*found.values())) and (not match_all or union == terms)}
    return hits, {f: n for f in fields if (n := sum(bool(held[i][f]) for i in hits))}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_searches_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = {r["id"]: _words(r) for r in cases.case_index(spark, tables).collect()}
    found = {r["request_id"]: r for r in cases.case_search(spark, tables).collect()}
    by_field = {}
    for r in cases.case_search_hits_by_field(spark, tables).collect():
        by_field.setdefault(r["request_id"], {})[r["field"]] = r["hits"]
    requests = spark.read.parquet(f"{tables}/search_requests.parquet").collect()
    assert len(found) == len(requests)
    for r in requests:
        hits, fields = _search_by_hand(docs, r)
        assert found[r["request_id"]]["hits"] == len(hits), r
        assert found[r["request_id"]]["first_ids"] == sorted(hits)[:10], r
        assert by_field.get(r["request_id"], {}) == fields, r


def test_alerts_match_brute_force_after_a_stop(spark, sf0001, scratch):
    files = spark.read.parquet(f"{sf0001}/case_files.parquet")
    requests = spark.read.parquet(f"{sf0001}/search_requests.parquet").collect()
    state = f"{scratch}/alerts"
    early = incremental.load_search_alerts(spark, sf0001, state, stop_after=5).count()
    found = {(r["request_id"], r["batch_day"]): (r["hits"], r["first_ids"])
             for r in incremental.load_search_alerts(spark, sf0001, state).collect()}
    expected = {}
    for (day,) in files.select("batch_day").distinct().collect():
        arrived = cases.documents_from_files(files.where(F.col("batch_day") == day), cases._entities(spark, sf0001))
        docs = {r["id"]: _words(r) for r in arrived.collect()}
        for r in requests:
            if r["issued_at"].date() < day and (hits := _search_by_hand(docs, r)[0]):
                expected[r["request_id"], day] = (len(hits), sorted(hits)[:10])
    assert found == expected and 0 < early < len(expected)
    assert incremental.load_search_alerts(spark, sf0001, state).count() == len(expected)


def test_standing_searches_are_not_copied_to_every_task(spark, sf0001, scratch, monkeypatch):
    plans, search = [], ix.search_index

    def watched(postings, requests):
        found = search(postings, requests)
        plans.append(found.where("hits > 0")._jdf.queryExecution().sparkPlan().toString())
        return found

    monkeypatch.setattr(ix, "search_index", watched)
    incremental.load_search_alerts(spark, sf0001, f"{scratch}/alerts", stop_after=1)
    assert len(plans) == 1 and not re.search(r"BroadcastHashJoin \[[^\]]*scope", plans[0])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_match_brute_force(spark):
    # Made-up words over few letters, so that many are close to each other.
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(500)]
    held = [(rng.choice(["name", "person"]), w, f"d{rng.randint(1, 9)}", 1) for w in words[:300]]
    postings = spark.createDataFrame(sorted(set(held)), "field string, term string, id string, tf int")
    rows = [(i, rng.choice(["name", "person", None, "judge"]), " ".join(rng.sample(words, 2)).upper(), "any")
            for i in range(300)] + [(300, None, None, None), (301, "name", "", "all")]
    requests = spark.createDataFrame(rows, "request_id long, field string, query string, match string")
    asked = collections.Counter((f, t) for _, f, q, _ in rows if f != "judge" for t in set((q or "").lower().split()))
    expected = {}
    for (field, term), n in asked.items():
        known = collections.defaultdict(set)
        for f, t, doc, _ in held:
            if field in (f, None):
                known[t].add(doc)
        if term not in known:
            most = 0 if len(term) < 3 else 1 if len(term) < 6 else 2
            near = [(e, -len(d), t) for t, d in known.items() if (e := _edits(term, t)) <= most]
            best = min(near, default=None)
            expected[field, term] = (n, best[2], best[0], -best[1]) if best else (n, None, None, None)
    got = {(r["field"], r["term"]): tuple(r)[2:] for r in ix.suggest_terms(postings, requests).collect()}
    assert got == expected


def test_full_names(spark):
    docs = spark.createDataFrame([
        ("1", "John Smith met  Smith, John in New York ", "Smith  Acme John Smith"), ("2", "John\tSmith", None),
        ("3", "John Smith", ""), ("4", "", "New and York")], "id string, catchphrases string, sentences string")
    entities = spark.createDataFrame([("John", "PERSON"), ("Smith", "PERSON"), ("Acme", "ORGANIZATION"), ("Acme", "PERSON"),
                                      ("New", "LOCATION"), ("York", "LOCATION")], "token string, bucket string")
    got = {tuple(r) for r in en.full_names(docs, entities).collect()}
    assert got == {("PERSON", "John Smith", 2, 2), ("PERSON", "Smith", 2, 2), ("PERSON", "John", 2, 2),
                   ("PERSON", "Smith Acme John Smith", 1, 1), ("ORGANIZATION", "Acme", 1, 1),
                   ("LOCATION", "New York", 1, 1), ("LOCATION", "New", 1, 1), ("LOCATION", "York", 1, 1)}


@pytest.mark.parametrize("gap", ["\u2028", "\n", "\r", "\x85", "\xa0", " \n"])
def test_only_spaces_join_a_name(spark, gap):
    docs = spark.createDataFrame([("1", f"Anna{gap}Smith", "")], "id string, catchphrases string, sentences string")
    entities = spark.createDataFrame([("Anna", "PERSON"), ("Smith", "PERSON")], "token string, bucket string")
    assert {r["name"] for r in en.full_names(docs, entities).collect()} == {"Anna", "Smith"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_attached_entities_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    sets = {}
    for r in spark.read.parquet(f"{tables}/tagger_output.parquet").collect():
        try:
            sentences = json.loads(r["annotation"] or "")["sentences"]
        except ValueError:
            continue
        for token in (t for s in sentences for t in s["tokens"]):
            if bucket := ref.bucket(token["ner"]):
                sets.setdefault((r["id"], bucket), set()).add(token["originalText"].replace('"', ""))
    files = [(r["path"], r["batch_day"], r["content"]) for r in spark.read.parquet(f"{tables}/case_files.parquet").collect()]
    want = {i: (ref.clean(raw)["name"], *(sorted(sets.get((i, b), ())) for b in ("PERSON", "LOCATION", "ORGANIZATION")))
            for i, (_path, _day, raw) in ref.winners(files).items()}
    found = cases.attach_entities(spark, tables).collect()
    assert {r["id"]: (r["name"], r["person"], r["location"], r["organization"]) for r in found} == want
    assert len(found) == len(want) and any(any(w[1:]) for w in want.values())


def test_full_names_hold_every_tagged_token(spark, sf001):
    names = cases.entity_full_names(spark, sf001)
    tokens = names.groupBy("bucket").agg(F.sum(F.col("mentions") * F.size(F.split("name", " "))).alias("n"))
    tagged = cases.tag_entities_gazetteer(spark, sf001).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, tokens.collect())) == sorted(map(tuple, tagged.collect()))


def _phrases_by_hand(docs, r, slack=8):
    """Ids of the documents with a request's words side by side, and with them close together."""
    def terms(text):
        return re.findall(r"[^\W_]+", text.lower())

    words = terms(r["query"] or "")
    fields = ix.INDEX_FIELDS if r["field"] is None else [r["field"]] if r["field"] in ix.INDEX_FIELDS else []
    phrase, near, q = [], [], len(words)
    for d in docs if words else ():
        texts = [t for f in fields for t in (d[f] if f in ix.ENTITY_FIELDS else [d[f]])]
        runs = [t for text in texts if words[0] in text.lower() for t in [terms(text)] if set(words) <= set(t)]
        if any(t[i:i + q] == words for t in runs for i in range(len(t))):
            phrase.append(d["id"])
        if any(set(words) <= set(t[i:i + q + slack]) for t in runs for i in range(len(t))):
            near.append(d["id"])
    return sorted(phrase), sorted(near)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_phrase_searches_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = cases.case_index(spark, tables).collect()
    found = {r["request_id"]: r for r in cases.case_phrase_search(spark, tables).collect()}
    requests = spark.read.parquet(f"{tables}/search_requests.parquet").collect()
    assert set(found) == {r["request_id"] for r in requests}
    for r in requests:
        phrase, near = _phrases_by_hand(docs, r)
        got = found[r["request_id"]]
        assert (got["phrase_hits"], got["phrase_ids"], got["near_hits"], got["near_ids"]) == (
            len(phrase), phrase[:10], len(near), near[:10]), r


def test_revision_changes(spark):
    def case(name, *sentences):
        body = "".join(f"<sentence>{s}</sentence>" for s in sentences)
        return f"<case><name>{name}</name><sentences>{body}</sentences></case>".encode()

    files = _files(spark, [("/d/1/a.xml", "2026-02-02", case("A", "x", "x", "y", "")), ("/d/2/a.xml", "2026-02-03", b"<case>"),
                           ("/d/3/a.xml", "2026-02-04", case("A", "y", "x")), ("/d/4/a.xml", "2026-02-05", case("B", "x", "y")),
                           ("/d/1/b.xml", "2026-02-02", case("B", "z"))])
    got = sorted(map(tuple, cs.revision_changes(cs.extract_case_fields(files)).collect()))
    assert got == [("/d/3/a.xml", "a", "/d/1/a.xml", "sentences", "x", "removed", 1),
                   ("/d/4/a.xml", "a", "/d/3/a.xml", "name", "A", "removed", 1),
                   ("/d/4/a.xml", "a", "/d/3/a.xml", "name", "B", "added", 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_entity_case_lists_match_brute_force(spark, folder, request):
    tables = request.getfixturevalue(folder)
    expected = {}
    for d in cases.case_index(spark, tables).collect():
        for bucket, column in en.ENTITY_COLUMNS.items():
            for token in set(d[column]):
                expected.setdefault((bucket, token), set()).add(d["id"])
    got = {(r["bucket"], r["token"]): (r["documents"], r["ids"]) for r in cases.entity_case_lists(spark, tables).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in expected.items()}


def _bm25_brute(postings, requests, page=10, k1=1.2, b=0.75):
    import math
    dl, dfreq = {}, {}
    for p in postings:
        dl[(p["field"], p["id"])] = dl.get((p["field"], p["id"]), 0) + p["tf"]
        dfreq[(p["field"], p["term"])] = dfreq.get((p["field"], p["term"]), 0) + 1
    n_docs, avgdl = {}, {}
    for (f, _), n in dl.items():
        n_docs[f] = n_docs.get(f, 0) + 1
        avgdl[f] = avgdl.get(f, 0) + n
    avgdl = {f: t / n_docs[f] for f, t in avgdl.items()}
    tf = {(p["field"], p["term"], p["id"]): p["tf"] for p in postings}
    out = {}
    for r in requests:
        fields = ix.INDEX_FIELDS if r["field"] is None else [r["field"]] if r["field"] in ix.INDEX_FIELDS else []
        terms = sorted(set(re.findall(r"[^\W_]+", (r["query"] or "").lower())))
        scores, found = {}, {}
        for f in fields:
            for t in terms:
                for (pf, pt, doc), n in tf.items():
                    if pf == f and pt == t:
                        idf = math.log(1 + (n_docs[f] - dfreq[(f, t)] + 0.5) / (dfreq[(f, t)] + 0.5))
                        w = idf * n * (k1 + 1) / (n + k1 * (1 - b + b * dl[(f, doc)] / avgdl[f]))
                        scores[doc] = scores.get(doc, 0.0) + w
                        found.setdefault(doc, set()).add(t)
        if (r["match"] or "").lower() == "all":
            scores = {d: s for d, s in scores.items() if len(found[d]) == len(terms)}
        ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:page]
        out[r["request_id"]] = [(d, round(s, 9)) for d, s in ranked]
    return out


def test_ranked_search_matches_brute_force(spark):
    cols = ", ".join(f"{f} string" if f not in ix.ENTITY_FIELDS else f"{f} array<string>" for f in ix.INDEX_FIELDS)
    words = ["appeal", "contract", "court", "smith", "acme", "sydney", "tax", "crown", "land", "fraud"]
    docs = []
    for i in range(40):
        body = " ".join(words[(i * k) % len(words)] for k in range(1, 2 + i % 7))
        docs.append((f"d{i:02d}", f"http://example.org/{i}", f"Case {i}", f"{body} ", body * (1 + i % 3),
                     ["Smith"] if i % 4 == 0 else [], ["Sydney"] if i % 5 == 0 else [], []))
    postings = ix.build_inverted_index(spark.createDataFrame(docs, cols))
    requests = spark.createDataFrame(
        [(1, "sentences", "appeal court", "any"), (2, "catchphrases", "TAX fraud", "all"), (3, None, "smith", None),
         (4, "person", "smith smith", "any"), (5, "judge", "court", "any"), (6, "name", "case 7", "all")],
        "request_id long, field string, query string, match string")
    got = {}
    for r in ix.ranked_search(postings, requests).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["id"], round(r["score"], 9)))
    got = {k: [(d, s) for _, d, s in sorted(v)] for k, v in got.items()}
    expected = {k: v for k, v in _bm25_brute(postings.collect(), requests.collect()).items() if v}
    assert got == expected


def test_ranked_search_over_several_blocks_matches_brute_force(spark, monkeypatch):
    import random
    monkeypatch.setattr(ix, "DOCUMENTS_AT_ONCE", 30)
    monkeypatch.setattr(ix, "SEARCHES_AT_ONCE", 15)
    rng = random.Random(2)
    tf = {(rng.choice(["name", "sentences"]), f"w{int(rng.paretovariate(.7)) % 20}", f"d{rng.randrange(100):02}"): rng.randint(1, 4)
          for _ in range(900)}
    postings = spark.createDataFrame([(*k, n) for k, n in tf.items()], "field string, term string, id string, tf long")
    requests = spark.createDataFrame(
        [(i, rng.choice(["name", "sentences", None]), " ".join(f"w{rng.randrange(21)}" for _ in range(rng.randint(0, 3))),
          rng.choice(["any", "ALL", None])) for i in range(60)], "request_id long, field string, query string, match string")
    got = {}
    for r in sorted(ix.ranked_search(postings, requests).collect()):
        got.setdefault(r["request_id"], []).append((r["id"], round(r["score"], 9)))
    expected = _bm25_brute(postings.collect(), requests.collect())
    assert got == {k: v for k, v in expected.items() if v}


def test_hits_by_field_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ix, "DOCUMENTS_AT_ONCE", 7)
    monkeypatch.setattr(ix, "SEARCHES_AT_ONCE", 2)
    rows = [(f, t, f"d{i:02}", 1) for i in range(40) for f, t, n in
            [("name", "tax", 2), ("name", "land", 3), ("sentences", "tax", 5), ("sentences", "fraud", 4)] if i % n == 0]
    postings = spark.createDataFrame(rows, "field string, term string, id string, tf long")
    requests = spark.createDataFrame(
        [(1, None, "tax fraud", "all"), (2, "name", "tax land", "any"), (3, None, "Land", "any"), (4, "name", "fraud tax", "all"),
         (5, "judge", "tax", "any"), (6, None, "fraud land", None)], "request_id long, field string, query string, match string")
    # multiples below 40: 20 of 2, 14 of 3, 8 of 5, 10 of 4; tax and fraud are both in the 10 multiples of 4
    expected = {(1, "name", 10), (1, "sentences", 10), (2, "name", 27), (3, "name", 14), (6, "name", 14), (6, "sentences", 10)}
    assert {tuple(r) for r in ix.hits_by_field(postings, requests).collect()} == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_entity_mention_counts_match_brute_force(spark, folder, request):
    import regex
    tables = request.getfixturevalue(folder)
    pairs = set()
    for g in spark.read.parquet(f"{tables}/gazetteer.parquet").collect():
        label = g["label"] or ""
        bucket = next((b for b in en.BUCKETS if b in label), None)
        if bucket and g["token"] is not None:
            pairs.add((g["token"], bucket))
    buckets = {}
    for token, bucket in pairs:
        buckets.setdefault(token, []).append(bucket)
    expected = {}
    for d in cases.winning_documents(spark, tables).collect():
        for field in en.TAGGED_FIELDS:
            for token in regex.findall(r"[\p{L}\p{N}]+", d[field] or ""):
                for bucket in buckets.get(token, []):
                    m, docs, cp = expected.get((bucket, token), (0, set(), 0))
                    expected[(bucket, token)] = (m + 1, docs | {d["id"]}, cp + (field == "catchphrases"))
    got = {(r["bucket"], r["token"]): (r["mentions"], r["documents"], r["catchphrase_mentions"])
           for r in cases.entity_mention_counts(spark, tables).collect()}
    assert got == {k: (m, len(docs), cp) for k, (m, docs, cp) in expected.items()}
    assert folder != "sf001" or len(got) > 10


def test_term_document_frequency_matches_postings(spark, sf001):
    postings = cases.build_inverted_index(spark, sf001).collect()
    expected = {}
    for p in postings:
        n, total = expected.get((p["field"], p["term"]), (0, 0))
        expected[(p["field"], p["term"])] = (n + 1, total + p["tf"])
    got = {(r["field"], r["term"]): (r["documents"], r["occurrences"])
           for r in cases.term_document_frequency(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_case_documents_json_round_trips(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = {d["id"]: d.asDict() for d in cases.case_index(spark, tables).collect()}
    exported = {r["id"]: r["json"] for r in cases.case_documents_json(spark, tables).collect()}
    assert set(exported) == set(docs)
    for doc_id, js in exported.items():
        obj = json.loads(js)
        assert list(obj) == ix.INDEX_FIELDS
        for f in ix.INDEX_FIELDS:
            want = docs[doc_id][f]
            if f in ix.ENTITY_FIELDS:
                want = "[" + ",".join(want) + "]"
            assert obj.get(f) == want, (doc_id, f)


def _coverage_brute(spark, tables):
    docs = {r["id"] for r in cases.winning_documents(spark, tables).collect()}
    raw = [r.asDict() for r in spark.read.parquet(f"{tables}/tagger_output.parquet").collect()]

    def usable(text):
        try:
            return isinstance(json.loads(text), dict)
        except (TypeError, ValueError):
            return False
    out = {}
    for f in en.TAGGED_FIELDS:
        rows = [r for r in raw if r["field"] == f]
        distinct = {tuple(sorted(r.items())) for r in rows}
        out[f] = (len(docs), len({r["id"] for r in rows if r["id"] in docs and usable(r["annotation"])}),
                  sum(r["annotation"] is None for r in rows),
                  sum(r["annotation"] is not None and not usable(r["annotation"]) for r in rows),
                  len(rows) - len(distinct), sum(r["id"] not in docs for r in rows))
    return out


def test_tagger_coverage_matches_brute_force(spark, sf001, scratch):
    import datetime as dt
    tables = f"{scratch}/tables"
    spark.read.parquet(f"{sf001}/case_files.parquet").write.parquet(f"{tables}/case_files.parquet")
    stored = spark.read.parquet(f"{sf001}/tagger_output.parquet")
    some_id = stored.first()["id"]
    t = dt.datetime(2026, 3, 1)
    # Made-up replies for the test: empty, cut off, not an object, repeated, for an unknown case.
    extra = spark.createDataFrame(
        [(some_id, "sentences", None, t), (some_id, "catchphrases", '{"sentences": [', t),
         (some_id, "sentences", "not json", t), ("no_such_case", "sentences", '{"sentences": []}', t),
         ("no_such_case", "sentences", '{"sentences": []}', t)], stored.schema)
    stored.unionByName(extra).write.parquet(f"{tables}/tagger_output.parquet")
    got = {r["field"]: (r["documents"], r["annotated"], r["null_replies"], r["bad_json_replies"],
                        r["repeated_rows"], r["orphan_replies"]) for r in cases.tagger_coverage(spark, tables).collect()}
    assert got == _coverage_brute(spark, tables)
    assert got["sentences"][3] >= 1 and got["sentences"][4] >= 1 and got["sentences"][5] >= 2
