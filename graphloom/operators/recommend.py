"""Recommendations read off the link graph: products that others in between lead to."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.joins import skew_join

#: A task counts and ranks about so many paths.
TASK_PATHS = 1_000_000


def _tasks(edges: DataFrame) -> int:
    """How many tasks share the paths of two links; repeated links count as well."""
    ends = edges.where("dst is not null and src != dst").select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into")),
    )))
    degrees = ends.groupBy("id").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    paths = degrees.agg(F.sum(F.col("out").cast("double") * F.col("into"))).first()[0] or 0
    return math.ceil(paths / TASK_PATHS) or 1


def related(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each product the `k` others that most products in between lead to, as (asin, position, related, paths).

    `paths` counts the distinct products m with links asin -> m -> related.
    The product itself and those it links directly are no recommendations.
    Equal counts are ordered by id.  Repeated links, self-loops and null
    destinations change nothing; a product without candidates has no row.

    This is the square of the adjacency matrix without its diagonal and without
    the cells of the matrix itself.  The links into a hot product in between are
    salted; its own links are few, as pages list a bounded number.  All paths from
    a product go to one task, which counts them, takes out direct links and ranks
    the rest.  The number of tasks follows the number of paths, so that none grows
    with the graph.
    """
    links = edges.where("dst is not null and src != dst").select("src", "dst").distinct()
    inward = links.select(F.col("src").alias("_a"), F.col("dst").alias("_m"))
    outward = links.select(F.col("src").alias("_n"), F.col("dst").alias("_b"))
    steps = skew_join(inward, outward, "_m", "_n").where("_a != _b").select("_a", "_b", F.lit(1).alias("path"))
    rows = steps.union(links.select("src", "dst", F.lit(None))).repartition(_tasks(edges), "_a")
    # a pair that is linked directly has a row without a path
    counted = rows.groupBy("_a", "_b").agg(F.count("path").alias("paths"), F.count(F.lit(1)).alias("rows"))
    candidates = counted.where("paths = rows")
    best_first = Window.partitionBy("_a").orderBy(F.desc("paths"), "_b")
    return (
        candidates.withColumn("position", F.row_number().over(best_first))
        .where(F.col("position") <= k)
        .select(F.col("_a").alias("asin"), "position", F.col("_b").alias("related"), "paths")
    )
