"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.sinks.folders import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of a (a, b) link table except the components' smallest.

    The component is its smallest node. Each round points every link at the smallest
    neighbour of its smaller end, then joins the remaining smaller neighbours of a node to
    the smallest one, until only stars are left; the rounds grow with the logarithm of the
    number of nodes. Rounds are written to ``work``, so no lineage builds up. Null ends and
    links of a node to itself are ignored.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    pairs = links.where("a <> b").select(high.alias("node"), low.alias("to")).distinct()
    turn = 0
    while True:
        pairs = work.write(pairs, f"{name}-pairs-{turn}")
        lowest = work.write(pairs.groupBy("node").agg(F.min("to").alias("lowest")), f"{name}-lowest-{turn}")
        nexts = lowest.select(F.col("node").alias("to"), F.col("lowest").alias("next"))
        if pairs.count() == lowest.count() and pairs.join(nexts, "to", "left_semi").isEmpty():
            return pairs.select("node", F.col("to").alias("component"))
        moved = work.write(
            pairs.join(nexts, "to", "left").select("node", F.coalesce("next", "to").alias("to")).distinct(), f"{name}-moved-{turn}"
        )
        lowest = work.write(moved.groupBy("node").agg(F.min("to").alias("lowest")), f"{name}-lowest-moved-{turn}")
        both = F.explode(F.array(F.struct("node"), F.struct(F.col("to").alias("node")))).alias("end")
        joined = moved.join(lowest, "node").select("lowest", both)
        pairs = joined.select("end.node", F.col("lowest").alias("to")).where(F.col("node") != F.col("to")).distinct()
        if turn:
            work.drop(*(f"{name}-{part}-{turn - 1}" for part in ("pairs", "lowest", "moved", "lowest-moved")))
        turn += 1
