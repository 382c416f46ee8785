"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has the columns ``a`` and ``b``. Each round gives every node the
    smallest label around it and then the label of that label, so long chains
    shrink by more than half. Each round is written to the shared folder.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(around, labels["node"] == around["a"])
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("step")))
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("further"))
        after = written(lower.join(jump, "step").select("node", "old", F.least("step", "further").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return labels
