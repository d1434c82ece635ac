"""Day-by-day loads into stored tables, restartable and idempotent.

Each day stores only its own rows as one change set (see ``sources/changes.py``), and the
rows of all days are combined when the table is read. A load skips the days already
applied and resumes at the first one that is not. A day whose input has grown since, because it
was still running or files came late, is loaded again in place of its earlier rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.times import utc_day
from scriptorium.operators import cases as cs
from scriptorium.operators import entities as en
from scriptorium.operators import index as ix
from scriptorium.operators import logstats as ls
from scriptorium.session import checkpointed, new_run_dir
from scriptorium.sources.changes import apply_changes, read_changes, stamps
from scriptorium.sources.tables import read_table


def apply_batches(spark: SparkSession, state_dir: str, batches: dict[str, str], changes: Callable[[str], DataFrame],
                  stop_after: int | None = None) -> None:
    """Stores ``changes(batch)`` for every batch that is new or has another stamp than when it was
    applied, in the given order. ``stop_after`` ends the run early (as a stop would); calling again resumes."""
    applied = stamps(spark, state_dir)
    for batch in [b for b, stamp in batches.items() if applied.get(b) != stamp][:stop_after]:
        apply_changes(spark, state_dir, batch, changes(batch), stamp=batches[batch])


def _days(df: DataFrame, day: Column, *keys: str) -> dict[str, str]:
    """The calendar days of a table, ascending, each with a stamp of its rows: their number and a sum
    of hashes of ``keys``, which tell rows apart."""
    total = F.sum(F.xxhash64(*keys).cast("decimal(38,0)")).alias("total")
    rows = df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"), total).where("day is not null").orderBy("day")
    return {r["day"].isoformat(): f"{r['n']}:{r['total']}" for r in rows.collect()}  # one row for each day


def load_payload_stats(spark: SparkSession, tables_dir: str, state_dir: str, stop_after: int | None = None) -> DataFrame:
    """Loads the request log one UTC arrival day at a time into exact per-URL moments and
    returns the statistics after the last loaded day."""
    log = read_table(spark, tables_dir, "request_log")
    days = _days(log, utc_day(F.col("received_at")), "line_id", "line")

    def moments_of(day: str) -> DataFrame:
        start = F.lit(f"{day}T00:00:00Z").cast("timestamp")
        batch = log.where((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("INTERVAL 24 HOURS")))
        return ls.payload_moments(ls.parse_log_lines(batch).where(F.col("valid")))

    apply_batches(spark, state_dir, days, moments_of, stop_after)
    moments = ls.merge_moments(read_changes(spark, state_dir, "base_url string, " + ls.MOMENTS_SCHEMA))
    return ls.moments_to_stats(moments, with_requests=True)


def payload_stats_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-URL statistics kept current by daily loads into stored running moments."""
    return load_payload_stats(spark, tables_dir, new_run_dir(spark, "payload-stats-state"))


FILE_KEYS = ("path", "length", "modified_at")
_INDEX_STATE = ix.INDEX_FIELDS + ["last_batch_day"]


def _latest_documents(stored: DataFrame) -> DataFrame:
    return cs.latest_versions(stored, order=("last_batch_day",)).select(*_INDEX_STATE)


def load_case_index(spark: SparkSession, tables_dir: str, state_dir: str, stop_after: int | None = None) -> DataFrame:
    """Applies the case-file batches one day at a time, oldest first, to the stored index.

    Each day's taken, non-corrupt files become documents by the index rules (greatest path
    wins within the day) and replace documents of the same id from the days before and
    from the index that was there at the start."""
    from scriptorium.plans.cases import documents_from_files
    files = read_table(spark, tables_dir, "case_files")
    entities = en.gazetteer_entities(read_table(spark, tables_dir, "gazetteer"))
    before = (read_table(spark, tables_dir, "indexed_cases").select(*ix.INDEX_FIELDS)
              .withColumn("last_batch_day", F.lit(None).cast("date")))

    def documents_of(day: str) -> DataFrame:
        batch = files.where(F.col("batch_day") == F.lit(day).cast("date"))
        return documents_from_files(batch, entities).withColumn("last_batch_day", F.lit(day).cast("date"))

    apply_batches(spark, state_dir, _days(files, F.col("batch_day"), *FILE_KEYS), documents_of, stop_after)
    loaded = read_changes(spark, state_dir, before.schema)
    return _latest_documents(before.unionByName(loaded))


def case_index_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored case index after applying every daily batch of case files in order."""
    return load_case_index(spark, tables_dir, new_run_dir(spark, "case-index-state"))


ALERTS_SCHEMA = "request_id long, batch_day date, hits long, first_ids array<string>"


def load_search_alerts(spark: SparkSession, tables_dir: str, state_dir: str, stop_after: int | None = None) -> DataFrame:
    """Runs the standing searches over each day's new documents and returns all alerts:
    one for each request and day with a match. A search stands from the day after it was
    issued, and a revised case alerts again on its new day.

    The searches are shuffled to the documents, not copied to every task: each day would send all of
    them through the driver again."""
    from scriptorium.plans.cases import documents_from_files
    files = read_table(spark, tables_dir, "case_files")
    entities = en.gazetteer_entities(read_table(spark, tables_dir, "gazetteer"))
    requests = read_table(spark, tables_dir, "search_requests").hint("merge")

    def alerts_of(day: str) -> DataFrame:
        batch_day = F.lit(day).cast("date")
        arrived = documents_from_files(files.where(F.col("batch_day") == batch_day), entities)
        standing = requests.where(utc_day(F.col("issued_at")) < batch_day)
        found = ix.search_index(checkpointed(ix.build_inverted_index(arrived)), standing).where("hits > 0")
        return found.select("request_id", batch_day.alias("batch_day"), "hits", "first_ids")

    apply_batches(spark, state_dir, _days(files, F.col("batch_day"), *FILE_KEYS), alerts_of, stop_after)
    return read_changes(spark, state_dir, ALERTS_SCHEMA)


def case_search_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which newly arrived cases match each standing search, day by day."""
    return load_search_alerts(spark, tables_dir, new_run_dir(spark, "search-alerts"))
