"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import Scratch, stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches over ``edges`` (a, b; long).

    Returns node and component for every node of an edge.  Nodes take the
    smallest label among their neighbours and then the label of their label,
    so stars settle at once and chains in a logarithmic number of rounds.
    Repeated edges, loops and an empty table are fine."""
    with Scratch(edges.sparkSession, "graph") as scratch:
        both = scratch.keep(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
        labels = scratch.keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")))
        while True:
            far = labels.select(F.col("node").alias("b"), F.col("component").alias("far"))
            best = both.join(far, "b").groupBy(F.col("a").alias("node")).agg(F.min("far").alias("far"))
            spread = labels.join(best, "node").select("node", F.col("component").alias("old"), F.least("component", "far").alias("next"))
            jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jumped"))
            label = F.least("next", "jumped")
            moved = scratch.keep(spread.join(jump, "next").select("node", label.alias("component"), (F.col("old") != label).alias("changed")))
            labels = moved.select("node", "component")
            if moved.where("changed").isEmpty():
                return stored(labels, "components")
