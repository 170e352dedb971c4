"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.storage import write_once


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; components are named by a node.

    Every round replaces each node by its smallest neighbour and drops the edges that
    became loops. Node ids should be spread at random (hashes are), so that each round
    leaves a fraction of the nodes and their number of rounds stays logarithmic. Rounds are
    stored, and only a flag whether edges are left comes back.
    """
    edges = write_once(edges.filter("a != b").distinct(), "component-edges")
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        step = write_once(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("next")), "component-step")
        if labels is None:
            labels = step.withColumnRenamed("next", "component")
        else:
            moved = labels.join(step.withColumnRenamed("node", "component"), "component", "left")
            labels = write_once(moved.select("node", F.coalesce("next", "component").alias("component")),
                                "component-labels")
        if edges.isEmpty():
            return labels
        left, right = (step.select(F.col("node").alias(c), F.col("next").alias(f"next_{c}")) for c in "ab")
        moved = edges.join(left, "a").join(right, "b").select(F.col("next_a").alias("a"), F.col("next_b").alias("b"))
        edges = write_once(moved.filter("a != b").distinct(), "component-edges")
