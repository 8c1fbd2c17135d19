"""Connected components of an edge table, by contracting it until no edge is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.session import cut_lineage, cut_lineage_counted


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of edges (a, b).

    Each round every node points to the first node around it, itself included,
    and edges are redrawn between the nodes pointed to. Rounds take turns between
    the nodes' own order, which settles stars at once, and a shuffled order, in
    which chains shrink by a constant factor. All steps are partial aggregates
    and joins, so a node with very many edges is no single task's work.
    """
    left, count = cut_lineage_counted(edges.select("a", "b").where("a <> b").distinct(), "edges")
    steps: list[DataFrame] = []
    while count:
        turn = len(steps)
        rank: Column = F.struct(F.xxhash64(F.lit(turn), "b") if turn % 2 else F.lit(0), F.col("b"))
        nodes = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                  F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b")))
        around = left.select(nodes.alias("e")).select("e.a", "e.b")
        if turn % 2:
            to = around.groupBy("a").agg(F.min(rank).getField("b").alias("to"))
        else:
            to = around.groupBy("a").agg(F.min("b").alias("to"))
        to = cut_lineage(to.withColumnRenamed("a", "node"), "pointers")
        steps.append(to)
        left, count = cut_lineage_counted(
            left.join(to.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(to.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("root"))
        found = steps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    found = cut_lineage(found, "roots")
    first = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(first, "to").select("node", "component")
