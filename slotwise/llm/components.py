"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.session import materialize


def _scrambled(node: Column) -> Column:
    """An order that has little to do with the nodes' own; no two 64-bit integers share a place."""
    return F.xxhash64(node)


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """One row ``(node, component)`` for every node with a link; the smallest node names it.

    Nodes get a scrambled order. Every round points each node at its first neighbour in
    that order, follows the pointers one step further and contracts the links. A round
    removes about half of the nodes left, also on long chains, and nothing is gathered
    by node: a hub's links meet in partial minimums. Links with a null end and links to
    itself are ignored; repeated links count once. Without links there are no rows.
    """
    ends = links.select(F.col(left).cast("bigint").alias("a"), F.col(right).cast("bigint").alias("b"))
    ends = materialize(ends.where("a <> b").distinct())
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = nodes.withColumn("root", _scrambled(F.col("node")))
    open_links = ends.select(_scrambled(F.col("a")).alias("a"), _scrambled(F.col("b")).alias("b"))
    while not open_links.isEmpty():
        both = open_links.unionByName(open_links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        points = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        further = points.select(F.col("a").alias("to"), F.col("to").alias("next"))
        points = materialize(points.join(further, "to").select("a", F.col("next").alias("to")))
        nodes = nodes.join(points.withColumnRenamed("a", "root"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")
        )
        to_b = points.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        open_links = materialize(
            open_links.join(points, "a").join(to_b, "b")
            .where("to <> to_b")
            .select(F.greatest("to", "to_b").alias("a"), F.least("to", "to_b").alias("b"))
            .distinct()
        )
    nodes = materialize(nodes)
    names = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return nodes.join(names, "root").select("node", "component")
