"""A learned entity tagger: multinomial logistic regression over hashed token features.

Training rows are the stored tagger's tokens with their buckets (PERSON, LOCATION,
ORGANIZATION or NONE). Features describe a token and its neighbours within the same
sentence: the token and its lower case, affixes, a character-shape code and the
neighbouring tokens. Only letter/digit tokens are used, so training and tagging see the
same kind of token. ``token_features`` states them, and the saved model hashes these with ``HashingTF``.
It is fitted and applied to whole batches of tokens, for which the same hashed features are put
together from those of each different word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.features import best_classes, feature_vectors, gathered
from scriptorium.functions.text import WORD_PATTERN, word_runs
from scriptorium.operators.entities import bucket_of

LABELS = ["NONE", "PERSON", "LOCATION", "ORGANIZATION"]
ENTITY_LABELS = LABELS[1:]


def shape(token: Column) -> Column:
    """Character classes with repeats collapsed: 'Smith' -> 'Xx', 'NSW2' -> 'Xd'."""
    s = F.regexp_replace(token, r"\p{Lu}", "X")
    s = F.regexp_replace(s, r"\p{Ll}", "x")
    s = F.regexp_replace(s, r"\p{N}", "d")
    return F.regexp_replace(s, r"(.)\1+", "$1")


def token_features(token: Column, prev: Column, nxt: Column, position: Column) -> Column:
    low = F.lower(token)
    feats = [
        F.concat(F.lit("w="), token), F.concat(F.lit("l="), low), F.concat(F.lit("sh="), shape(token)),
        F.concat(F.lit("p2="), F.left(low, F.lit(2))), F.concat(F.lit("p3="), F.left(low, F.lit(3))),
        F.concat(F.lit("s2="), F.right(low, F.lit(2))), F.concat(F.lit("s3="), F.right(low, F.lit(3))),
        F.concat(F.lit("s4="), F.right(low, F.lit(4))),
        F.concat(F.lit("pw="), F.coalesce(F.lower(prev), F.lit("<s>"))),
        F.concat(F.lit("nw="), F.coalesce(F.lower(nxt), F.lit("</s>"))),
        F.concat(F.lit("psh="), F.coalesce(shape(prev), F.lit("<s>"))),
        F.concat(F.lit("nsh="), F.coalesce(shape(nxt), F.lit("</s>"))),
        F.concat(F.lit("first="), (position == 1).cast("string")),
        F.concat(F.lit("sh+nsh="), shape(token), F.lit("|"), F.coalesce(shape(nxt), F.lit("</s>"))),
        F.concat(F.lit("psh+sh="), F.coalesce(shape(prev), F.lit("<s>")), F.lit("|"), shape(token)),
        F.lit("bias"),
    ]
    return F.array(*feats)


def training_rows(flat: DataFrame) -> DataFrame:
    """Letter/digit tokens of flattened replies with their neighbours and a label index."""
    words = flat.where(F.col("token").rlike(f"^{WORD_PATTERN}$"))
    sent = Window.partitionBy("id", "field", "annotated_at", "sentence_pos").orderBy("token_pos")
    bucket = F.coalesce(bucket_of(F.col("label")), F.lit("NONE"))
    label = F.when(bucket == "PERSON", 1.0).when(bucket == "LOCATION", 2.0).when(bucket == "ORGANIZATION", 3.0) \
        .otherwise(0.0)
    return words.select("id", "field", "token", F.lag("token").over(sent).alias("prev"),
                        F.lead("token").over(sent).alias("next"), F.row_number().over(sent).alias("position"),
                        label.alias("label"))


def document_rows(docs: DataFrame, fields: tuple[str, ...] = ("catchphrases", "sentences")) -> DataFrame:
    """Letter/digit runs of each field with neighbours: ``id, field, position, token, prev, next``."""
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), word_runs(F.col(f)).alias("runs")) for f in fields]))
    per_field = docs.select("id", pairs)
    return per_field.select("id", "field", F.inline(F.transform(
        "runs", lambda t, i: F.struct((i + 1).alias("position"), t.alias("token"),
                                      F.get(F.col("runs"), i - 1).alias("prev"),
                                      F.get(F.col("runs"), i + 1).alias("next")))))


def fit_tagger(train: DataFrame, num_features: int = 1 << 18, reg: float = 1e-4, max_iter: int = 40) -> PipelineModel:
    """Fits the model to tokens with their neighbours (``token, prev, next, position``) and ``label``.

    It finds the features of other tokens from ``features_raw``, see ``token_features``."""
    def run(batches):
        for batch in gathered(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label"), feature_vectors(batch, num_features)], ["label", "features"])

    vectors = train.select("token", "prev", "next", "position", "label").mapInArrow(
        run, T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT())]))
    hashing = HashingTF(inputCol="features_raw", outputCol="features", numFeatures=num_features, binary=True)
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=max_iter,
                            labelCol="label", featuresCol="features")
    return PipelineModel([hashing, lr.fit(vectors)])


def predict_buckets(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``prediction``, the predicted label, and ``bucket``, its name, to tokens with their
    neighbours (``token, prev, next, position``)."""
    fitted = model.stages[-1]
    weights = np.vstack([fitted.coefficientMatrix.toArray().T, np.zeros(fitted.numClasses)])
    intercepts = fitted.interceptVector.toArray()

    def run(batches):
        for batch in gathered(batches):
            yield batch.append_column("prediction", pa.array(best_classes(batch, weights, intercepts).astype(float)))

    names = F.array(*[F.lit(x) for x in LABELS])
    predicted = rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("prediction", T.DoubleType())]))
    return predicted.withColumn("bucket", F.element_at(names, F.col("prediction").cast("int") + 1))


@dataclass
class TaggerQuality:
    macro_f1: float
    false_entity_rate: float
    per_bucket_f1: dict


def evaluate(predicted: DataFrame) -> TaggerQuality:
    """Macro-F1 over the entity buckets on tokens whose true label is an entity, and the
    share of true NONE tokens predicted as entities (one small aggregation)."""
    counts = {(int(r["label"]), int(r["prediction"])): r["n"]
              for r in predicted.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).collect()}
    f1 = {}
    for k, name in enumerate(LABELS[1:], start=1):
        tp = counts.get((k, k), 0)
        fp = sum(v for (t, p), v in counts.items() if p == k and t != k and t != 0)
        fn = sum(v for (t, p), v in counts.items() if t == k and p != k)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1[name] = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    none_total = sum(v for (t, _), v in counts.items() if t == 0)
    none_as_entity = sum(v for (t, p), v in counts.items() if t == 0 and p != 0)
    return TaggerQuality(sum(f1.values()) / len(f1), none_as_entity / none_total if none_total else 0.0, f1)
