"""All-pairs shortest paths over a weighted directed graph, as joins.

Paths are combined by repeated min-plus squaring: each round joins the
current best paths with themselves on the middle node and keeps, per
(source, target), the lexicographically smallest (weight, hops).  After k
rounds every path of up to 2^k edges has been considered, so the loop ends
after about log2(longest shortest path) rounds, when a round improves
nothing.  Each round is checkpointed to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.sources.store import checkpointed


def shortest_paths(edges: DataFrame) -> DataFrame:
    """``edges(src, dst, weight)`` -> ``(src, dst, weight, hops)`` for every reachable pair src != dst.

    Parallel edges count by their lightest one; self-loops never shorten a path.
    """
    best = (
        edges.filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
        .withColumn("hops", F.lit(1))
    )
    best = checkpointed(best)
    while True:
        a, b = best.alias("a"), best.alias("b")
        longer = a.join(b, F.col("a.dst") == F.col("b.src")).where(F.col("a.src") != F.col("b.dst")).select(
            F.col("a.src").alias("src"),
            F.col("b.dst").alias("dst"),
            (F.col("a.weight") + F.col("b.weight")).alias("weight"),
            (F.col("a.hops") + F.col("b.hops")).alias("hops"),
        )
        candidates = best.unionByName(longer.select("src", "dst", F.col("weight").cast(best.schema["weight"].dataType), "hops"))
        improved = candidates.groupBy("src", "dst").agg(F.min(F.struct("weight", "hops")).alias("p")).select(
            "src", "dst", F.col("p.weight").alias("weight"), F.col("p.hops").alias("hops")
        )
        improved = checkpointed(improved)
        changed = improved.join(best, ["src", "dst", "weight", "hops"], "left_anti").limit(1).count()
        best = improved
        if changed == 0:
            return best
