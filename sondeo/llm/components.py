"""Connected components of a graph of links, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.llm.texts import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes in links ``a``, ``b``.

    Each round, a node takes the smallest label among its neighbours and then
    that of the node so named, which halves distances. Rounds are written to shared storage.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("next"))
        heads = labels.select(F.col("node").alias("next"), F.col("component").alias("head"))
        moved = materialize(closer.join(heads, "next").select("node", "component", F.least("next", "head").alias("next")), "labels")
        if moved.where("next < component").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", F.col("next").alias("component"))
