"""Shared pieces of the text-preparation operators: inputs, work folders, worker caches."""

from __future__ import annotations

import sys
import types
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.session import shared_dir

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A word is a maximal run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order (null text: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and returns it as read from there.

    Later steps start from these files, so a lost executor costs no recomputation, and
    Spark knows their true size when it chooses how to join them."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remembered(key: str, make):
    """``make()``, once for each Python worker process: what one task has built and
    learned serves the next."""
    store = sys.modules.setdefault("scriptorium_worker_store", types.ModuleType("scriptorium_worker_store")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]


def row_key(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    """Columns that tell documents apart even where ids are null or repeated."""
    return [docs[id_col].alias("key_id"), F.xxhash64(docs[text_col]).alias("key_text")]


def without(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose key (see ``row_key``) is among ``keys``.

    ``keys`` should be ``stored``: Spark then broadcasts it if it is small and shuffles
    otherwise."""
    gone = keys.select(F.col("key_id").alias("gone_id"), F.col("key_text").alias("gone_text"))
    packed = docs.select(F.struct("*").alias("row"), *row_key(docs, id_col, text_col))
    same = packed["key_id"].eqNullSafe(gone["gone_id"]) & (packed["key_text"] == gone["gone_text"])
    return packed.join(gone, same, "left_anti").select("row.*")


def decoded(column) -> list[str]:
    """The texts of an Arrow column of UTF-8 bytes: null as empty, broken bytes replaced."""
    return [(t or b"").decode("utf-8", "replace") for t in column.to_pylist()]


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether an id falls in one of ``folds`` equal parts by its CRC-32; null ids in none."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == fold, F.lit(False))


def sampled(id_col: str, share: Column) -> Column:
    """Takes this share of all ids, always the same ones."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000)) < share * 1_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, size: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text, label`` of about ``size`` labelled documents that ``learn_from`` admits.

    Null and repeated ids of ``labels`` are left out or count once. The labels that
    remain are bounded by ``size``, so they are broadcast and the texts stay in place."""
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & learn_from)
    usable = usable.groupBy(id_col).agg(F.max(label).alias("label"))
    chosen = usable.where(sampled(id_col, F.lit(min(1.0, size / max(usable.count(), 1)))))
    chosen = chosen.select(F.col(id_col).alias("id"), F.col("label").cast("long"))
    rows = docs.select(F.col(id_col).alias("id"), F.encode(F.col(text_col), "UTF-8").alias("text"))
    return rows.join(F.broadcast(chosen), "id").select("text", "label")


def scored(docs: DataFrame, score, columns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs ``score`` on lists of whole texts; it returns one list for each of ``columns``
    (a schema string), which follow the id."""
    rows = docs.select(F.col(id_col).alias("id"), F.encode(F.col(text_col), "UTF-8").alias("text"))
    kind = T.StructType([rows.schema["id"], *T.StructType.fromDDL(columns)])

    def run(batches):
        for b in batches:
            found = score(decoded(b.column("text")))
            yield pa.RecordBatch.from_arrays([b.column("id"), *map(pa.array, found)], kind.fieldNames())

    return rows.mapInArrow(run, kind).withColumnRenamed("id", id_col)
