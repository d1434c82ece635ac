"""URL filtering against lists as they stood when a page was fetched, in DataFrame
expressions only.

List entries are dated: a domain is added to a category at one time and may be removed at
another. They become intervals of validity, and every capture is joined to the entries
for its host, or a domain above it, that were active at its fetch time.

Intervals are cut into periods, and the join is on domain and period: captures of a busy
host are spread over periods and meet only the few intervals of their own.

Captures without a host or a fetch time match nothing and are allowed. Entries with a null
domain, category or date are ignored. Of entries with equal domain, category and date the
removal counts. Repeated captures give one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 30

# An optional scheme and user, then the host; what follows it need not be a valid URL.
HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#\\]*@)?+(\[[^\]/?#]*\]|[^/?#\\:\s\[\]]+)"


def host_of(url: Column) -> Column:
    """The lower-cased host without port and final dots; null if there is none."""
    return F.nullif(F.lower(F.rtrim(F.regexp_extract(url, HOST, 1), F.lit("."))), F.lit(""))


def domains_of(url: Column) -> Column:
    """The host and every domain above it: a.b.c, b.c, c."""
    labels = F.split(host_of(url), r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def _period(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / (PERIOD_DAYS * 86_400))


def validity(entries: DataFrame) -> DataFrame:
    """From ``domain, category, listed_at, added`` (false: removed) to ``domain, category,
    active_from, active_to``; an entry never removed has a null end."""
    known = entries.where(F.col("domain").isNotNull() & F.col("category").isNotNull() & F.col("listed_at").isNotNull())
    known = known.groupBy(F.lower("domain").alias("domain"), "category", "listed_at").agg(
        F.min(F.coalesce("added", F.lit(False))).alias("added"))
    order = Window.partitionBy("domain", "category").orderBy("listed_at")
    changes = known.withColumn("before", F.lag("added", 1, False).over(order)).where(F.col("added") != F.col("before"))
    ends = changes.withColumn("active_to", F.lead("listed_at").over(order))
    return ends.where("added").select("domain", "category", F.col("listed_at").alias("active_from"), "active_to")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """``id, url, time, blocked, categories, domains``: one row per capture; the sorted
    arrays hold the categories and listed domains that were active."""
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"))
    last = rows.agg(F.max("at")).first()[0]
    active = validity(entries).where(F.col("active_from") <= F.lit(last))
    end = F.least(F.coalesce("active_to", F.lit(last)), F.lit(last))
    active = active.select("*", F.explode(F.sequence(_period(F.col("active_from")), _period(end))).alias("period"))
    asked = rows.select("*", _period(F.col("at")).alias("asked"), F.explode_outer(domains_of(F.col("url"))).alias("name"))
    hit = ((F.col("name") == F.col("domain")) & (F.col("asked") == F.col("period")) & (F.col("at") >= F.col("active_from"))
           & (F.col("active_to").isNull() | (F.col("at") < F.col("active_to"))))
    found = asked.join(active, hit, "left").groupBy("id", "url", "at").agg(
        F.sort_array(F.collect_set("category")).alias("categories"), F.sort_array(F.collect_set("domain")).alias("domains"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col),
                        (F.size("categories") > 0).alias("blocked"), "categories", "domains")
