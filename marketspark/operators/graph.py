"""Connected components of a graph given by its edges, however large.

Alternating star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014): every node hands its neighbours to the smallest one among them,
until each component is a star around its smallest node.  Each step is two
aggregates and joins on the edges; the edges never come to the driver.

The centre of a large star has a great share of all edges.  There are few such
nodes, so what their edges need to know is broadcast, and only the other edges are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.plans.store import materialize

#: A node with more than one in this many edges is a hub; so there are fewer hubs than this.
HUB_SHARE = 500


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Every node's larger neighbours move to the smallest of the node and its neighbours."""
    lowest = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lower"))
    hubs = edges.groupBy("low").count().where(F.col("count") * HUB_SHARE > n_edges).select("low")
    hubs = materialize(hubs.join(lowest, "low", "left").withColumnRenamed("low", "hub"))
    of_hubs = edges.join(F.broadcast(hubs), F.col("low") == F.col("hub")).select("high", "low", "lower")
    others = edges.join(F.broadcast(hubs), F.col("low") == F.col("hub"), "left_anti").join(lowest, "low", "left")
    return of_hubs.unionByName(others).select("high", F.coalesce("lower", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(lowest, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.unionByName(lowest.select("high", F.col("m").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its smallest node.

    Edges of a node to itself and null ends are ignored, so a node without other edges isn't listed.
    """
    edges = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while True:
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if sums == seen:
            break
        seen = sums
        edges = materialize(_small_star(_large_star(edges, sums[0])).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select("low", "low").distinct().toDF("node", "component"))
