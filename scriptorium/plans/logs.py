"""Payload-statistics jobs over ``request_log`` (line_id, shard, logged_at, received_at, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.functions.times import utc_day, utc_hour
from scriptorium.operators import logstats as ls
from scriptorium.operators.levels import payload_levels
from scriptorium.operators.templates import path_templates
from scriptorium.operators.joins import join_counted
from scriptorium.session import checkpointed
from scriptorium.sources.files import scan_delimited_log
from scriptorium.sources.sinks import refuse_existing, write_stats_text
from scriptorium.sources.tables import read_table

KEEP = ("line_id", "shard", "logged_at", "received_at")


class InvalidLogLines(ValueError):
    """Raised in fail-fast mode when the log holds lines without a valid payload."""


def parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.parse_log_lines(read_table(spark, tables_dir, "request_log"), keep=KEEP)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_log(spark, tables_dir).where(F.col("valid"))


def payload_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base URL: min, max, truncated mean and truncated variance of valid payloads."""
    return ls.payload_stats(parsed_log(spark, tables_dir))


def write_payload_stats(spark: SparkSession, tables_dir: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Writes the statistics as sorted ``(url,minB,maxB,meanB,varianceB)`` lines and the
    invalid lines, with their reason, as Parquet to a quarantine folder. Existing
    output folders are refused."""
    return _write_stats(parsed_log(spark, tables_dir), ("line_id", "shard"), out_dir, quarantine_dir)


def write_payload_stats_from_folder(spark: SparkSession, log_dir: str, out_dir: str,
                                    quarantine_dir: str) -> DataFrame:
    """The same output from a folder of raw comma-separated log files; quarantined lines
    carry the name of the file they came from."""
    parsed = ls.parse_log_lines(scan_delimited_log(spark, log_dir), keep=("file",))
    return _write_stats(parsed, ("file",), out_dir, quarantine_dir)


def _write_stats(parsed: DataFrame, origin: tuple[str, ...], out_dir: str, quarantine_dir: str) -> DataFrame:
    refuse_existing(parsed.sparkSession, out_dir, quarantine_dir)
    stats = ls.payload_stats(parsed)
    invalid = parsed.withColumn("reason", ls.invalid_reason(parsed)).where(~F.col("valid"))
    write_stats_text(stats, out_dir)
    invalid.select(*origin, "line", "reason").write.mode("errorifexists").parquet(quarantine_dir)
    return stats


def validate_log(parsed: DataFrame, examples: int = 3) -> None:
    """Raises ``InvalidLogLines`` with the count and examples when any line is invalid."""
    bad = parsed.where(~F.col("valid"))
    summary = bad.agg(F.count(F.lit(1)).alias("n")).first()
    n_bad = summary["n"] if summary else 0
    if n_bad:
        shown = [r["line"] for r in bad.select("line").limit(examples).collect()]
        raise InvalidLogLines(f"{n_bad} invalid log lines, for example: {shown!r}")


def payload_stats_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload statistics that refuse to run when any line is invalid (checked first)."""
    parsed = parsed_log(spark, tables_dir)
    validate_log(parsed)
    return ls.payload_stats(parsed)


def write_payload_stats_strict(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Validates every line, then writes; on any invalid line nothing is written."""
    stats = payload_stats_strict(spark, tables_dir)
    write_stats_text(stats, out_dir)
    return stats


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line parsed into base URL, path, payload text and bytes, with validity."""
    return parsed_log(spark, tables_dir).select("line_id", "base_url", "path", "payload", "bytes", "valid")


def invalid_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: each line without a payload size and the first reason that applies."""
    parsed = parsed_log(spark, tables_dir)
    return (parsed.where(~F.col("valid"))
            .select("line_id", "shard", "line", ls.invalid_reason(parsed).alias("reason")))


def log_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health per collector shard: lines, invalid, late, untimed and re-delivered lines.

    Re-deliveries are counted without a window: per (shard, day) it is the number of
    rows that belong to a (shard, logged_at, line) group minus the number of groups whose
    first arrival falls on that day. Both sides are partially aggregated, so a huge
    group never lands whole in one task.
    """
    parsed = parsed_log(spark, tables_dir).withColumn("received_day", utc_day(F.col("received_at")))
    base = parsed.groupBy("shard", "received_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_lines"),
        F.count(F.when(F.col("received_at") > F.col("logged_at") + F.expr("INTERVAL 1 HOUR"), 1)).alias("late_lines"),
        F.count(F.when(F.col("logged_at").isNull(), 1)).alias("missing_time"),
        F.count(F.when(F.col("logged_at").isNotNull(), 1)).alias("timed_lines"))
    timed = parsed.where(F.col("logged_at").isNotNull())
    firsts = (timed.groupBy("shard", "logged_at", "line")
              .agg(F.min(F.struct("received_at", "line_id")).alias("first"))
              .select("shard", utc_day(F.col("first.received_at")).alias("received_day"))
              .groupBy("shard", "received_day").agg(F.count(F.lit(1)).alias("first_arrivals")))
    return (base.join(firsts, ["shard", "received_day"], "left")
            .select("shard", "received_day", "lines", "invalid_lines", "late_lines", "missing_time",
                    (F.col("timed_lines") - F.coalesce("first_arrivals", F.lit(0))).alias("redelivered_lines")))


def payload_unit_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base URL: valid lines per unit (B, KB, MB) and invalid lines; blank lines skipped."""
    parsed = parsed_log(spark, tables_dir).where(F.col("line") != "")
    return parsed.groupBy("base_url").agg(
        F.count(F.when(F.col("unit") == "B", 1)).alias("b_lines"),
        F.count(F.when(F.col("unit") == "KB", 1)).alias("kb_lines"),
        F.count(F.when(F.col("unit") == "MB", 1)).alias("mb_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_lines"))


def payload_stats_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base URL and logging hour (UTC): requests, exact total, min, max, truncated mean."""
    valid = _valid(spark, tables_dir).where(F.col("logged_at").isNotNull()) \
        .withColumn("hour_start", utc_hour(F.col("logged_at")))
    m = ls.payload_moments(valid, keys=("base_url", "hour_start"))
    return m.select("base_url", "hour_start", "requests", "total_bytes", "min_bytes", "max_bytes",
                    ls.truncated_mean(F.col("total_bytes"), F.col("requests")).cast("long").alias("mean_bytes"))


def payload_stats_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL's daily requests and truncated mean next to the previous day's."""
    valid = _valid(spark, tables_dir).where(F.col("logged_at").isNotNull()) \
        .withColumn("day", utc_day(F.col("logged_at")))
    daily = (valid.groupBy("base_url", "day")
             .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.col("bytes").cast(ls.EXACT)).alias("total"))
             .select("base_url", "day", "requests",
                     ls.truncated_mean(F.col("total"), F.col("requests")).cast("long").alias("mean_bytes")))
    prev = daily.select("base_url", F.date_add("day", 1).alias("day"),
                        F.col("requests").alias("requests_prev"), F.col("mean_bytes").alias("mean_bytes_prev"))
    return daily.join(prev, ["base_url", "day"], "inner")


def payload_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile payload per URL (rank error 1/accuracy)."""
    valid = _valid(spark, tables_dir)
    q = valid.groupBy("base_url").agg(F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return q.select("base_url", F.col("q")[0].alias("p50_bytes"), F.col("q")[1].alias("p95_bytes"),
                    F.col("q")[2].alias("p99_bytes"))


def distinct_paths_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct request paths per base URL (HyperLogLog++, 1% standard error)."""
    parsed = parsed_log(spark, tables_dir).where(F.col("n_fields") >= 2)
    return parsed.groupBy("base_url").agg(
        F.approx_count_distinct("path", rsd).cast("long").alias("distinct_paths_estimate"))


def top_urls_by_bytes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k base URLs with the most payload bytes (ties by URL), ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small merge."""
    valid = _valid(spark, tables_dir)
    totals = valid.groupBy("base_url").agg(F.sum(F.col("bytes").cast(ls.EXACT)).alias("total_bytes"),
                                           F.count(F.lit(1)).alias("requests"))
    top = totals.orderBy(F.col("total_bytes").desc(), F.col("base_url").asc()).limit(k)
    w = Window.orderBy(F.col("total_bytes").desc(), F.col("base_url").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "base_url", "total_bytes", "requests")


def payload_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per URL and power-of-two size bucket floor(log2(bytes)), -1 for 0 bytes.

    The bucket is the bit length minus one, computed on the integer, not on a double."""
    valid = _valid(spark, tables_dir)
    bucket = F.when(F.col("bytes") == 0, F.lit(-1)).otherwise(F.length(F.bin("bytes")) - 1).cast("int")
    return valid.groupBy("base_url", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("requests"))


def payload_outliers(spark: SparkSession, tables_dir: str, min_lines: int = 30) -> DataFrame:
    """Valid requests more than three population standard deviations above their URL's mean.

    Decided on integers for every valid size, see ``logstats.is_outlier``. Mean and deviation
    are reported as doubles. The lines of a very busy URL are split over several tasks."""
    valid = _valid(spark, tables_dir)
    n = F.col("requests").cast(ls.EXACT)
    moments = ls.payload_moments(valid).where(F.col("requests") >= min_lines)
    stats = ls.with_centred_moments(moments)
    offset = F.col("over_mean").cast("double") / n.cast("double")
    variance = (F.col("variance").cast("double") + F.col("variance_rest").cast("double") / n.cast("double")
                - offset * offset)
    stats = checkpointed(stats.select(
        "base_url", "requests", "mean", "over_mean", "variance", "variance_rest",
        (F.col("mean").cast("double") + offset).alias("url_mean"),
        F.sqrt(F.greatest(F.lit(0.0), variance)).alias("url_stddev")))
    joined = join_counted(valid.select("line_id", "base_url", "bytes"), stats, ["base_url"],
                          spread_by="line_id", count="requests")
    return (joined.where(ls.is_outlier(F.col("bytes"), deviations=3))
            .select("line_id", "base_url", "bytes", "url_mean", "url_stddev"))


def peak_payload_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL's heaviest hour of traffic, wherever it starts; a re-delivered line counts once."""
    log = read_table(spark, tables_dir, "request_log").where(F.col("logged_at").isNotNull())
    arrived = log.select("shard", "logged_at", "line").distinct()
    return ls.busiest_windows(ls.parse_log_lines(arrived, keep=("logged_at",)).where(F.col("valid")))


def payload_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting levels of each URL's usual payload size: when each began and how large it is."""
    return payload_levels(_valid(spark, tables_dir).where(F.col("logged_at").isNotNull()))


def url_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request paths of each URL that differ only in a variable part, such as an id, counted together."""
    return path_templates(parsed_log(spark, tables_dir).where(F.col("n_fields") >= 2))


def url_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw base URLs whose trimmed, lower-cased, slash-stripped form has several spellings."""
    parsed = parsed_log(spark, tables_dir).where(F.col("line") != "")
    per_url = parsed.groupBy("base_url").agg(F.count(F.lit(1)).alias("lines"))
    per_url = per_url.withColumn("normalized_url",
                                 F.regexp_replace(F.lower(F.trim(F.col("base_url"))), r"/\z", ""))
    shared = (per_url.groupBy("normalized_url").agg(F.count(F.lit(1)).alias("spellings"))
              .where(F.col("spellings") >= 2))
    return per_url.join(shared, "normalized_url").select("base_url", "normalized_url", "lines")


def events_as_log(events: DataFrame) -> DataFrame:
    """Stand-in log from the shared events table: one base URL per event type and the
    floor of ``value`` as the size, in B, KB or MB by ``event_id mod 3``.

    Rows with a null key or value, a NaN, a negative size or more than 2^63-1 bytes are
    invalid."""
    unit_factor = (F.when(F.pmod("event_id", F.lit(3)) == 0, F.lit(1).cast("bigint"))
                   .when(F.pmod("event_id", F.lit(3)) == 1, F.lit(1024).cast("bigint"))
                   .otherwise(F.lit(1048576).cast("bigint")))
    in_range = (F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") >= 0)
                & (F.col("value") < F.lit(9.223372036854775807e18)))
    number = F.when(in_range, F.floor("value").cast("bigint"))
    bytes_ = F.when(F.col("event_id").isNotNull() & F.col("event_type").isNotNull(),
                    F.try_multiply(number, unit_factor))
    return events.select(F.concat(F.lit("http://"), F.col("event_type"), F.lit(".example.com")).alias("base_url"),
                         bytes_.alias("bytes")).withColumn("valid", F.col("bytes").isNotNull())


def payload_stats_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload statistics of the shared events table read as a request log."""
    return ls.payload_stats(events_as_log(read_table(spark, tables_dir, "events")))
