"""Connected components of a large graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import settled


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("top"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("top").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and the node, to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("top"))
    moved = down.join(least, "a").where("b <> top").select(F.col("b").alias("a"), F.col("top").alias("b"))
    return moved.union(least.select("a", F.col("top").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (columns ``a``, ``b``).

    The component is its smallest node. Self links and repeated links are
    fine; links with a null end are ignored. Both steps only take minima over
    neighbours, so no neighbourhood is ever gathered in one place. It ends when
    a round changes nothing, which takes about log(nodes) rounds.
    """
    links = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while mark[0]:
        links = settled(_small_star(_large_star(links)))
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
