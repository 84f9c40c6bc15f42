"""Connected components of an undirected graph, as iterated DataFrame joins.

Implements the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Edges are kept once,
from the larger node to the smaller. Each round is a pair of aggregations and
joins over them, so a node of very high degree (one company linked to many
deals) is combined map-side instead of being gathered in one task; adaptive
execution splits what remains skewed. The edges are written once a round, which
keeps the plan from growing and lets a lost executor's work start from the last
round; the round before is then deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import RoundTables, written


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge between different nodes once, with ``u`` larger than ``v``."""
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour ``m`` of every node that has a smaller one."""
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one, or to itself if it has no smaller."""
    below = _smallest(edges).withColumnRenamed("u", "v")
    return edges.join(below, "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    met = edges.join(_smallest(edges), "u")
    return _downward(met.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")))


def _are_stars(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node.

    That holds when no node has two smaller neighbours, and no node has both
    a smaller and a larger neighbour.
    """
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller > 1 OR (smaller = 1 AND larger = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(u, v)`` with the smallest node of its component.

    Node labels must be comparable (strings compare as text). Output:
    ``node``, ``component``. Nodes only linked to themselves form their own
    component.
    """
    edges = written(edges.select("u", "v"), "component_edges")
    rounds = RoundTables("component_rounds")
    stars = rounds.write(_small_star(_large_star(_downward(edges))))
    while not _are_stars(stars):
        stars = rounds.write(_small_star(_large_star(stars)))
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    labels = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
