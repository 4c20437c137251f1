"""Reachability over edge tables (role nesting, object dependencies).

Breadth-first search with DataFrame joins: each round joins the newest
frontier to the edges, keeps pairs not seen before (anti-join against all
earlier rounds) and stops when a round finds nothing.  The first round that
reaches a pair gives its shortest distance, and cycles end because a pair is
never expanded twice.  Every round is checkpointed to the shared checkpoint
folder, which cuts the lineage so an executor loss re-reads one round
instead of replaying them all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.session import shared_dir


def reachable_pairs(edges: DataFrame, src: str = "src", dst: str = "dst", seeds: DataFrame | None = None) -> DataFrame:
    """All (src, dst, depth) with dst reachable from src in ``depth`` >= 1 steps, src != dst.

    ``seeds`` (a one-column frame named ``src``) restricts the start nodes.
    """
    spark = edges.sparkSession
    shared_dir(spark)  # make sure a reliable checkpoint folder is set
    e = (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
         .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    first = e if seeds is None else e.join(seeds.select("src").distinct(), "src", "left_semi")
    frontier = first.where(F.col("src") != F.col("dst")).withColumn("depth", F.lit(1).cast("long")).checkpoint()
    rounds = [frontier]
    step_edges = e.withColumnRenamed("src", "_via").withColumnRenamed("dst", "_next")
    while not frontier.isEmpty():
        known = reduce(DataFrame.unionByName, rounds)
        step = (frontier.join(step_edges, frontier["dst"] == step_edges["_via"])
                .select("src", F.col("_next").alias("dst"), (F.col("depth") + 1).alias("depth"))
                .where(F.col("src") != F.col("dst"))
                .groupBy("src", "dst").agg(F.min("depth").alias("depth")))
        frontier = step.join(known.select("src", "dst"), ["src", "dst"], "left_anti").checkpoint()
        rounds.append(frontier)
    return reduce(DataFrame.unionByName, rounds)
