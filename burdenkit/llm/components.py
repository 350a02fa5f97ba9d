"""Connected components of a link table, found by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenkit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each pass takes the smallest label among a node's neighbours and then the label of that label,
    which halves the remaining distance along a chain. Labels are stored between passes, so that every
    join reads plain tables on both sides and a node with very many links can be split over tasks.
    """
    ways = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(ways.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = (ways.join(labels, ways["a"] == labels["node"]).groupBy(F.col("b").alias("_near"))
                .agg(F.min("component").alias("_least")))
        spread = materialize(labels.join(near, F.col("node") == F.col("_near")).select(
            "node", F.col("component").alias("_before"), F.least("component", "_least").alias("component")), "labels")
        roots = spread.select(F.col("node").alias("_root"), F.col("component").alias("_further"))
        jumped = materialize(spread.join(roots, F.col("component") == F.col("_root")).select(
            "node", "_before", F.col("_further").alias("component")), "labels")
        labels = jumped.select("node", "component")
        if jumped.where(F.col("_before") != F.col("component")).isEmpty():
            return labels
