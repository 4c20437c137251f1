"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from campus_analytics.session import shared_dir


def _to_least(edges: DataFrame) -> DataFrame:
    """For each ``a``, point its neighbours that are larger than it, or it, to the least of its neighbourhood."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _each(frame: DataFrame, *rows: tuple[str, str]) -> DataFrame:
    """For every row, one pair ``a``, ``b`` per given pair of columns, in one pass and as many partitions as before."""
    return frame.select(F.inline(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in rows))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with the least node that it is connected to.

    Returns ``node`` and ``component``. Rows with a null end, loops and repeated edges change nothing. Alternates
    two steps until every node points straight at its label: link larger neighbours to the least neighbour, then
    link smaller neighbours to it. Both only need the least neighbour of a node, so a node with very many
    neighbours is aggregated before the shuffle. The rounds grow with the logarithm of the graph's size.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = _each(edges, ("a", "b"), ("b", "a"))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = _each(_to_least(large), ("b", "m"), ("a", "m")).where("a <> b").distinct().checkpoint()
        # Settled: no node points to two others, and none that points elsewhere is pointed at.
        ends = after.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("label")).union(after.select("b", F.lit(0), F.lit(1)))
        settled = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("label").alias("label")).where("points > 1 OR points + label > 1").isEmpty()
        edges = after
        if settled:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
