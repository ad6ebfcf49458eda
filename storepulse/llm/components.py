"""Connected components of a graph given as pairs, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import shared_dir


def _toward_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Points each node's neighbours at the least node among them and itself.

    With ``larger_only`` only neighbours above the node are moved, else only the node
    and its neighbours below it. Alternating the two ends in stars around each least node.
    """
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if larger_only else both.where("b <= a")
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = sides.join(least, "a")
    out = moved.where("b > a").select("least", "b") if larger_only else (
        moved.select("least", "b").union(least.select("least", F.col("a").alias("b"))))
    return out.toDF("a", "b").where("a <> b").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """For every node of the pairs (a, b): ``node`` and ``component``, the least node reachable.

    Nodes that are themselves the least of their component are left out.

    Nodes are whole numbers. Repeated and reversed pairs and loops change nothing.
    Each round is written to the shared
    checkpoint folder, so a lost executor costs no earlier round.
    """
    shared_dir(pairs.sparkSession)
    state, before = pairs.toDF("a", "b").where("a <> b").distinct().checkpoint(), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before or not now[0]:
            return state.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = now
        state = _toward_least(_toward_least(state, True), False).checkpoint()
