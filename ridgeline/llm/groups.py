"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.store import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable id) for every id in ``links`` (``a``, ``b``).

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, so distances halve and few rounds are needed.
    Rounds are written to the shared folder; the loop ends when no label
    moves. An empty table of links gives an empty result.
    """
    edges = links.select("a", "b")
    edges = written(edges.union(edges.select("b", "a")).distinct(), "links")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("component").alias("low"))
        seen = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("was"), F.least("component", "low").alias("low"))
        hop = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = written(seen.join(hop, "low").select("node", "was", F.least("low", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("was <> component").isEmpty():
            return labels
