"""Request paths grouped by the parts in which they do not vary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.joins import join_counted
from scriptorium.session import written

VARIABLE = "{}"


def path_templates(requests: DataFrame, most: int = 20) -> DataFrame:
    """``base_url, template, requests, paths`` of requests (``base_url, path``, both without nulls).

    Segments are settled from the left. Where paths with the same template so far go on with more
    than ``most`` different segments, that segment is variable and becomes ``{}``. Query strings
    are ignored. Requests are counted by path first, so a busy URL costs no more than its
    distinct paths; each round then only handles the paths that are long enough."""
    path = F.substring_index("path", "?", 1)
    left = written(requests.groupBy("base_url", path.alias("path")).agg(F.count(F.lit(1)).alias("requests"))
                   .select("base_url", "requests", F.split("path", "/", -1).alias("segments"), F.lit("").alias("template")))
    done, depth = [], 0
    while not done or not left.isEmpty():
        ahead = left.withColumn("segment", F.get("segments", F.lit(depth)))
        choices = ahead.groupBy("base_url", "template", "segment").agg(F.count(F.lit(1)).alias("rows"))
        groups = written(choices.groupBy("base_url", "template").agg(
            F.sum("rows").alias("rows"), (F.count(F.lit(1)) > most).alias("varies")))
        settled = F.when(F.col("varies"), VARIABLE).otherwise(F.col("segment"))
        template = settled if depth == 0 else F.concat("template", F.lit("/"), settled)
        ahead = join_counted(ahead, groups, ["base_url", "template"], spread_by="segment")
        ahead = written(ahead.select("base_url", "requests", "segments", template.alias("template")))
        depth += 1
        done.append(ahead.where(F.size("segments") == depth).drop("segments"))
        left = ahead.where(F.size("segments") > depth)
    return (reduce(DataFrame.unionByName, done).groupBy("base_url", "template")
            .agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("paths")))
