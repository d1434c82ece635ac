"""Streams and incremental loads: results equal the batch jobs across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from scriptorium.operators import logstats as ls
from scriptorium.plans import  incremental, logs
from tests.oracle import rows_of


def _land(df, folder, parts: int, order: str) -> list[str]:
    """Writes ``df`` as ``parts`` Parquet files, one folder per arrival, in ``order``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order))).cache()
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/arrival={i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    ranked.unpersist()
    return paths


def _copy_into(paths, landing):
    """Moves landed part files into the stream's source folder, as new files arriving."""
    for p in paths:
        local = p.replace("file:", "")
        for name in sorted(os.listdir(local)):
            if name.endswith(".parquet"):
                os.link(os.path.join(local, name), os.path.join(landing, f"{os.path.basename(local)}-{name}"))


def _hourly(log):
    """Hourly totals of the lines that arrived within two hours, with the latest of their times."""
    kept = ls.parse_log_lines(log, keep=("logged_at", "received_at")).where(
        F.col("valid") & F.col("logged_at").isNotNull()
        & (F.col("received_at") <= F.col("logged_at") + F.expr("INTERVAL 2 HOURS")))
    latest = kept.agg(F.max("logged_at").alias("latest"))
    return kept.groupBy("base_url", F.date_trunc("hour", "logged_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("bytes").cast("decimal(38,0)")).alias("total_bytes")).join(
        F.broadcast(latest))


def test_payload_incremental_resumes(spark, sf0001, scratch):
    state = f"{scratch}/state"
    incremental.load_payload_stats(spark, sf0001, state, stop_after=3)
    final = incremental.load_payload_stats(spark, sf0001, state)
    expected = logs.payload_stats(spark, sf0001)
    assert rows_of(final.drop("requests").collect()) == rows_of(expected.collect())


def write_tables(spark, source, folder, **changed):
    """A folder of tables: those of ``source`` that daily loads read, some of them changed."""
    for name in ("request_log", "case_files", "gazetteer", "indexed_cases", "search_requests"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        (changed[name](table) if name in changed else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_in(state):
    return sorted(name for name in os.listdir(state) if name.startswith("v"))


def test_a_running_day_is_loaded_again(spark, sf0001, scratch):
    day = F.to_date("received_at")
    first, second = (r[0] for r in spark.read.parquet(f"{sf0001}/request_log.parquet").select(day).distinct().orderBy(day).head(2))
    half = write_tables(spark, sf0001, f"{scratch}/half", request_log=lambda t: t.where(
        (day == F.lit(first)) | ((day == F.lit(second)) & (F.hour("received_at") < 11))))
    whole = write_tables(spark, sf0001, f"{scratch}/whole", request_log=lambda t: t.where(day <= F.lit(second)))
    state = f"{scratch}/state"
    assert same_rows(incremental.load_payload_stats(spark, half, state), logs.payload_stats(spark, half))
    assert len(rows_in(state)) == 2
    assert same_rows(incremental.load_payload_stats(spark, whole, state), logs.payload_stats(spark, whole))
    stored = rows_in(state)
    assert len(stored) == 3  # only the second day was loaded again
    assert same_rows(incremental.load_payload_stats(spark, whole, state), logs.payload_stats(spark, whole))
    assert rows_in(state) == stored


def same_rows(a, b):
    columns = [c for c in b.columns if c in a.columns]
    return sorted(map(tuple, a.select(columns).collect())) == sorted(map(tuple, b.select(columns).collect()))


def test_late_case_files_and_their_alerts_are_not_lost(spark, sf0001, scratch):
    files = spark.read.parquet(f"{sf0001}/case_files.parquet")
    days = [r[0] for r in files.select("batch_day").distinct().orderBy("batch_day").head(2)]
    some = F.col("batch_day").isin(days)
    half = write_tables(spark, sf0001, f"{scratch}/half", case_files=lambda t: t.where(some & (F.crc32("path") % 2 == 0)))
    whole = write_tables(spark, sf0001, f"{scratch}/whole", case_files=lambda t: t.where(some))
    for load in (incremental.load_case_index, incremental.load_search_alerts):
        state, fresh = f"{scratch}/{load.__name__}", f"{scratch}/{load.__name__}-fresh"
        load(spark, half, state)
        assert same_rows(load(spark, whole, state).drop("last_batch_day"), load(spark, whole, fresh).drop("last_batch_day"))
