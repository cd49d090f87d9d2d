"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every node of the links ``a, b`` to the smallest node it is connected with: ``id, component_id``.

    Each round ties the larger neighbours of a node to its smallest one, then the
    node and its smaller neighbours likewise, until every link leads straight to a
    component's smallest node.  Long chains shrink by half or more in a round.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = lambda e: e.groupBy("a").agg(F.min("b").alias("m"))

    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        near = both(edges) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        to = least(near).withColumn("m", F.least("a", "m"))
        tied = near.join(to, "a").where("b > a" if larger else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            tied = tied.union(to.select("a", F.col("m").alias("b")))
        return tied.where("a <> b").distinct()

    edges, turn, before = scratch.save(links.where("a <> b").distinct(), "links-0"), 0, None
    while True:
        turn += 1
        after = scratch.save(tie(tie(edges, larger=True), larger=False), f"links-{turn}")
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(f"links-{turn - 1}")
        edges = after
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
