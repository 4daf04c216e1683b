"""Connected components of a graph given as pairs of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wafscope.operators.common import materialize


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest id around the node."""
    both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    if not larger:
        both = both.where("other < node")
    # Stored, so that a join with a node of very many neighbours can be split.
    least = materialize(both.groupBy("node").agg(F.min("other").alias("least"))
                        .withColumn("least", F.least("node", "least")))
    linked = both.where("other > node") if larger else both
    out = linked.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    if not larger:
        out = out.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return out.where("high <> low").distinct()


def _only_stars(pairs: DataFrame) -> bool:
    """No id has two smaller neighbours, or both a smaller and a larger one."""
    ends = pairs.select(F.col("high").alias("node"), F.lit(1).alias("up")).unionByName(
        pairs.select(F.col("low").alias("node"), F.lit(0).alias("up")))
    around = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return around.where("up > 1 OR up = 1 AND least = 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links``, whose two columns are ids.

    Alternates large-star and small-star steps until each component is one star
    around its smallest id.  Links stay distributed and every step is written to
    the shared checkpoint folder; self-links, repeats and nulls do no harm.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = materialize(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .distinct())
    while not _only_stars(pairs):
        pairs = materialize(_star(_star(pairs, larger=True), larger=False))
    stars = pairs.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
