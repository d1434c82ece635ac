"""The corpus pipeline end to end on the small tables."""

from __future__ import annotations

import os

import corpus_pipeline

from scriptorium.llm import line_quality, pieces, queries
from scriptorium.llm.common import read


def test_stages_keep_columns_and_shrink(spark, sf001):
    docs = read(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()


def test_result_decodes_to_the_kept_texts(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = corpus_pipeline.run(spark, tables).collect()
    decoder = pieces.Decoder(queries.piece_model())
    texts = {r.doc_id: r.text for r in line_quality.keep_good(read(spark, tables, "documents")).collect()}
    assert found
    for r in found:
        text = decoder.decode(r.ids)
        assert "[SECRET]" in text or text == texts[r.doc_id]
