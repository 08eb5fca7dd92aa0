"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node (`label`) that each `node` of `links` (a, b) is joined to.

    In every round a node takes the smallest label among its neighbours and then
    that label's own, so paths shorten by half or more. Only aggregates and equal
    joins are used; a node with very many links is never gathered in one place.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", "label", F.least("label", "near").alias("next"))
        target = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        stepped = lower.join(target, "next", "left").select(
            "node", F.least("next", "beyond").alias("label"), (F.least("next", "beyond") < F.col("label")).alias("moved")
        )
        stepped = saved(stepped, "labels")
        labels = stepped.select("node", "label")
        if stepped.where("moved").isEmpty():
            return labels
