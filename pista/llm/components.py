"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.llm.text import stored


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (``a, b`` bigint); a component is its smallest node.

    Each round a node takes the smallest label among its own, its neighbours'
    and that of the node its label names, so long chains close in few rounds.
    Every round is written, which keeps lineage short.
    """
    both = stored(edges.filter("a <> b").select("a", "b").unionByName(edges.filter("a <> b").selectExpr("b as a", "a as b")).distinct(),
                  f"{folder}/edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")), f"{folder}/labels-0")
    turn = 0
    while True:
        turn += 1
        heard = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                 .agg(F.min("component").alias("heard")))
        lower = labels.join(heard, "node").select("node", "component", F.least("component", "heard").alias("next"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("further"))
        after = stored(lower.join(jump, F.col("next") == F.col("at"))
                       .select("node", F.least("next", "further").alias("component"), F.col("component").alias("was")),
                       f"{folder}/labels-{turn}")
        labels = after.select("node", "component")
        if after.filter("component <> was").isEmpty():
            return labels
