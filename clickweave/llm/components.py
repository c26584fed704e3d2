"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node, component``.

    ``edges`` has columns ``a`` and ``b``.  In each round every node points to
    its smallest neighbour, pointers are followed twice, and edges are moved to
    where their ends point; edges within one node vanish.  The smallest node of
    a component never moves, so the rounds end with all nodes pointing to it,
    after a number of rounds that grows with the logarithm of the longest path.
    """
    left = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    found = stored(left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("component", F.col("node")), "components")
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "pointers")
        for _ in range(2):
            onward = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
            step = step.join(onward, "to", "left").select("a", F.coalesce("next", "to").alias("to"))
        step = stored(step, "pointers")
        found = stored(found.join(step, found["component"] == step["a"], "left")
                       .select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        left = stored(left.join(step, "a").join(ends, "b").select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b"))
                      .where("a <> b").distinct(), "edges")
    return found
