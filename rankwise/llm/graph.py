"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it can reach: (node, component).

    Each pass takes the least label among a node's neighbours and then the label of that
    label, so the number of passes grows with the logarithm of the longest chain. Minima
    are combined before the shuffle, so a node with very many edges is no burden.
    """
    links = reliable_checkpoint(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = links.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component"))
    total = None
    while True:
        near = (links.join(labels, links.b == labels.node)
                .groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.least("component", "near").alias("component"))
        jump = lower.select(F.col("node").alias("at"), F.col("component").alias("to"))
        labels = reliable_checkpoint(
            lower.join(jump, lower.component == jump["at"]).select("node", F.col("to").alias("component")))
        before, total = total, labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
