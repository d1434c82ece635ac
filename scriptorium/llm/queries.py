"""Text-preparation jobs over a table folder: each applies one operator to its whole table."""

from __future__ import annotations

import os
import sys
from hashlib import sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import (
    alignment,
    decontaminate,
    language_mixture,
    line_quality,
    pieces,
    quality_model,
    secret_scan,
    simhash,
    top_scores,
    toxicity,
    whitening,
)
from scriptorium.llm.common import in_fold, labelled_sample, read, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def piece_model() -> pieces.PieceModel:
    """The merge-type model in the folder that TOKENIZER_DIR names."""
    return pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document into pieces and decodes it again; digests of both."""
    model = piece_model()
    coded = pieces.encode_texts(read(spark, tables_dir, "documents"), model)

    def digests(batches):
        decoder = pieces.Decoder(model)
        for b in batches:
            ids = [row.values.to_numpy(zero_copy_only=False) for row in b.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                 pa.array([sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]),
                 pa.array([sha256(decoder.decode(i).encode()).hexdigest() for i in ids])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return coded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return line_quality.judge(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of its words."""
    return decontaminate.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, tables_dir, "documents"), shingle=3, max_bits=3)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = secret_scan.secret_spans(read(spark, tables_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


LABELLED_SAMPLE = 20_000  # labelled documents that a classifier is fitted on, about


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, held_out = read(spark, tables_dir, "documents"), in_fold("doc_id", 4, 2)
    sample = labelled_sample(docs, read(spark, tables_dir, "labels"), "quality", ~held_out, LABELLED_SAMPLE)
    found = quality_model.score_quality(docs, quality_model.fit_on(sample))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those that state theirs."""
    docs, held_out = read(spark, tables_dir, "documents"), in_fold("doc_id", 5, 0)
    found = language_mixture.identify(docs, language_mixture.learn(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "languages")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs, held_out = read(spark, tables_dir, "documents"), in_fold("doc_id", 4, 2)
    sample = labelled_sample(docs, read(spark, tables_dir, "labels"), "toxic", ~held_out, LABELLED_SAMPLE)
    found = toxicity.score_toxicity(docs, toxicity.fit_on(sample))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens that a byte-level and a piece tokenizer make of every document match."""
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.load_pair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.align(read(spark, tables_dir, "documents"), pair).withColumn("groups", digest)
    return alignment.with_link_counts(stored(found, "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which they vary most."""
    vectors = read(spark, tables_dir, "embeddings")
    model = whitening.fit(vectors, components=8, steps=1024)
    error = whitening.identity_error(vectors, model)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    found = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return found.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
                        F.get(explained, F.col("k")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for one embedding in fifty."""
    vectors = read(spark, tables_dir, "embeddings")
    return top_scores.search(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, steps=256)
