"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.llm.common import store


def connected_components(edges: DataFrame, most_rounds: int | None = None) -> DataFrame:
    """node and component (the smallest node reachable) for every node of ``edges`` (columns a and b).

    In each round a node learns the smallest label among its neighbours, passes
    it on to the node that its own label names, and then takes the label of its
    label, until nothing changes. The labels of a long chain so merge in about
    as many rounds as its length has binary digits. ``most_rounds`` raises an
    error where more would be needed.
    """
    edges = store(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    rounds = 0
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        met = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("next"))
        told = met.where("next < component").select(
            F.col("component").alias("node"), F.lit(None).cast(labels.schema["component"].dataType).alias("component"), "next"
        )
        lower = store(met.union(told).groupBy("node").agg(F.max("component").alias("old"), F.min("next").alias("next")))
        ends = lower.select(F.col("node").alias("next"), F.col("next").alias("component"))
        jumped = store(lower.join(ends, "next").select("node", "component", "old"))
        labels = jumped.select("node", "component")
        rounds += 1
        if jumped.where("component != old").isEmpty():
            return labels
        if rounds == most_rounds:
            raise RuntimeError(f"components still change after {rounds} rounds")
