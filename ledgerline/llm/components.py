"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (columns a, b); the component is its
    smallest node.

    Each round sends every node to the smallest of itself and its neighbours and replaces links
    by links between those targets, until none is left. Only the tables of one round exist at a
    time and nothing is gathered on the driver. An empty table of links gives an empty result.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        target = saved(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("t")), "targets")
        labels = saved(
            labels.join(target.withColumnRenamed("a", "component"), "component", "left")
            .select("node", F.coalesce("t", "component").alias("component")), "labels")
        ends = target.select(F.col("a").alias("b"), F.col("t").alias("tb"))
        links = saved(
            links.join(target, "a").join(ends, "b")
            .select(F.least("t", "tb").alias("a"), F.greatest("t", "tb").alias("b"))
            .where("a <> b").distinct(), "links")
    return labels
