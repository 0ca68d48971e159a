"""Connected components of a link table, by hooking and contraction.

Every node hooks to its smallest neighbour if that is smaller than itself, the resulting trees are
flattened by pointer jumping, and the links between different trees are the
input of the next round.  Each step reads stored tables, so a node with very many links is
split across tasks, and nothing but emptiness is asked for on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.session import stored


def follow(pointers: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``pointers`` with ``column`` replaced by its root, where it has one; ``moved`` tells whether it had."""
    found = roots.select(F.col("node").alias("_node"), F.col("component").alias("_root"))
    return (pointers.join(found, F.col(column) == F.col("_node"), "left").withColumn("moved", F.col("_root").isNotNull())
            .withColumn(column, F.coalesce("_root", column)).drop("_node", "_root"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: bigint) that is not the smallest of its component.

    ``component`` is the smallest node that can be reached.  Repeated links, links in both
    directions and links from a node to itself do no harm; rows with a NULL are ignored.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = stored(links.where(F.col("a") != F.col("b")).select(low, high).distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        roots = stored(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")), "roots")
        while True:
            roots = stored(follow(roots, "component", roots), "roots")
            if roots.where("moved").isEmpty():
                break
            roots = roots.drop("moved")
        roots = roots.drop("moved")
        if labels is None:
            labels = roots
        else:
            labels = stored(follow(labels, "component", roots).drop("moved").unionByName(roots), "labels")
        moved = follow(follow(edges, "low", roots).drop("moved"), "high", roots)
        edges = stored(moved.where(F.col("low") != F.col("high")).select(
            F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).distinct(), "edges")
    return labels
