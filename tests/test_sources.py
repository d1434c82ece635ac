"""Raw-folder readers and the jobs that read text, log and XML folders directly."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scriptorium.operators import ngrams as ng
from scriptorium.plans import cases, corpus, logs
from scriptorium.sources.files import scan_delimited_log, scan_text_lines, scan_xml_files
from tests.test_logstats import DIRTY, EXAMPLE as LOG_EXAMPLE, EXPECTED_TEXT
from tests.test_ngrams import _brute


def _folder(files: dict[str, bytes]) -> str:
    folder = tempfile.mkdtemp(prefix="raw-")
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    return folder


def _text_out(path: str) -> list[str]:
    return "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-")).splitlines()


# Names with a space, a plus sign and a percent sign, an empty line and a lone tab.
TEXT_FILES = {
    "a b.txt": "to be or not to be\n\nor not to be\n",
    "c+d.txt": "to be\tor not\n\t\n",
    "50%.txt": "Être ou ne pas être\nor not to be\n",
}


def test_text_scan_keeps_file_names_and_every_line(spark):
    folder = _folder({k: v.encode() for k, v in TEXT_FILES.items()})
    got = sorted((r["file"], r["line"]) for r in scan_text_lines(spark, folder).collect())
    expected = sorted((name, line) for name, text in TEXT_FILES.items() for line in text.split("\n")[:-1])
    assert got == expected


def test_ngram_index_from_folder_matches_brute_force(spark, scratch):
    folder = _folder({k: v.encode() for k, v in TEXT_FILES.items()})
    out = f"{scratch}/tsv"
    corpus.write_ngram_index_from_folder(spark, folder, out, n=2, min_count=2)
    rows = [(name, 0, line) for name, text in TEXT_FILES.items() for line in text.split("\n")[:-1]]
    counts, files = _brute(rows, 2)
    expected = sorted(f"{g}\t{c}\t{'  '.join(sorted(files[g]))}" for g, c in counts.items() if c >= 2)
    assert _text_out(out) == expected
    with pytest.raises(Exception):
        corpus.write_ngram_index_from_folder(spark, folder, out, n=2, min_count=2)


def test_folder_jobs_fail_before_writing_on_missing_input(spark, scratch):
    with pytest.raises(FileNotFoundError):
        corpus.write_ngram_index_from_folder(spark, f"{scratch}/none", f"{scratch}/out")
    with pytest.raises(FileNotFoundError):
        logs.write_payload_stats_from_folder(spark, f"{scratch}/none", f"{scratch}/out", f"{scratch}/q")
    with pytest.raises(FileNotFoundError):
        cases.run_case_index_from_folder(spark, f"{scratch}/none", spark.createDataFrame(
            [], "token string, label string, list_name string"), f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_payload_stats_from_log_folder(spark, scratch):
    half = len(LOG_EXAMPLE) // 2
    folder = _folder({"part one.log": ("\n".join(LOG_EXAMPLE[:half] + DIRTY) + "\n").encode(),
                      "part+two.log": ("\n".join(LOG_EXAMPLE[half:]) + "\n").encode()})
    assert scan_delimited_log(spark, folder).count() == len(LOG_EXAMPLE) + len(DIRTY)
    out, quarantine = f"{scratch}/stats", f"{scratch}/quarantine"
    logs.write_payload_stats_from_folder(spark, folder, out, quarantine)
    assert _text_out(out) == EXPECTED_TEXT
    q = spark.read.parquet(quarantine)
    assert q.columns == ["file", "line", "reason"]
    assert sorted(r["line"] for r in q.collect()) == sorted(DIRTY)
    assert {r["file"] for r in q.collect()} == {"part one.log"}


CASE_A = (b'<?xml version="1.0"?>\n<case><name>Smith v Acme</name><AustLII>http://example.org/1</AustLII>'
          b'<catchphrases><catchphrase>contract</catchphrase></catchphrases>'
          b'<sentences><sentence>Smith sued Acme.</sentence></sentences></case>')
CASE_B = (b'<?xml version="1.0"?>\n<case><name>Jones v Crown</name><AustLII>http://example.org/2</AustLII>'
          b'<catchphrases><catchphrase>appeal</catchphrase></catchphrases>'
          b'<sentences><sentence>Jones appealed.</sentence></sentences></case>')


def test_xml_folder_scan_and_index(spark, scratch):
    # Made-up case files for the test; one is cut off, one is not XML by name.
    folder = _folder({"case_a.xml": CASE_A, "case b.xml": CASE_B, "broken.xml": CASE_A[:60],
                      "notes.txt": b"not a case", "case_a.XML": CASE_B})
    scanned = scan_xml_files(spark, folder)
    assert sorted(r["file_name"] for r in scanned.collect()) == sorted(
        ["case_a.xml", "case b.xml", "broken.xml", "notes.txt", "case_a.XML"])
    assert scan_xml_files(spark, folder, glob="*.xml").count() == 3
    assert scanned.where(F.col("file_name") == "case_a.xml").first()["content"] == CASE_A

    gazetteer = spark.createDataFrame([("Smith", "PERSON", "people"), ("Acme", "ORGANIZATION", "firms")],
                                      "token string, label string, list_name string")
    paths = cases.run_case_index_from_folder(spark, folder, gazetteer, f"{scratch}/idx")
    docs = {r["id"]: r.asDict() for r in spark.read.parquet(paths["documents"]).collect()}
    assert set(docs) == {"case_a", "case b"}
    assert docs["case_a"]["name"] == "Smith v Acme" and docs["case b"]["name"] == "Jones v Crown"
    assert docs["case_a"]["person"] == ["Smith"] and docs["case_a"]["organization"] == ["Acme"]
    report = {r["id"]: r["status"] for r in spark.read.parquet(paths["ingest_report"]).collect()}
    assert report == {"case_a": "indexed", "case b": "indexed", "broken": "corrupt"}
    assert [r["id"] for r in spark.read.parquet(paths["corrupt"]).collect()] == ["broken"]


def test_folder_and_table_indexes_agree(spark):
    rows = [(name, i, line) for name, text in TEXT_FILES.items() for i, line in enumerate(text.split("\n")[:-1])]
    table = spark.createDataFrame(rows, "file string, line_no long, line string")
    folder = _folder({k: v.encode() for k, v in TEXT_FILES.items()})
    a = ng.ngram_index(table, 3, 1)
    b = ng.ngram_index(scan_text_lines(spark, folder), 3, 1)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replace_index_swaps_whole_store_without_deleting(spark, scratch):
    store = f"{scratch}/store"
    assert cases.read_index(spark, store).count() == 0
    first = spark.createDataFrame([("a", "u", "n", "c", "s", ["P"], [], ["O"]), ("b", "", "", "", "", [], [], [])],
                                  "id string, austlii string, name string, catchphrases string, sentences string, "
                                  "person array<string>, location array<string>, organization array<string>")
    v1 = cases.replace_index(spark, first, store)
    second = first.where(F.col("id") == "b").select(*reversed(first.columns))
    v2 = cases.replace_index(spark, second, store)
    now = cases.read_index(spark, store)
    assert v1 != v2 and os.path.isdir(v1.replace("file:", ""))
    assert now.columns == ["id", "austlii", "name", "catchphrases", "sentences", "person", "location", "organization"]
    assert [r["id"] for r in now.collect()] == ["b"]
