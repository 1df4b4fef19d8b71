"""Exact group medians without gathering a group into one task.

Spark's exact ``median``/``percentile`` keep every distinct value of a group
in one aggregation buffer, which fails for a group holding a large share of
the data.  Here equal values are counted first, and the counts are
range-partitioned and sorted by (group, value); ranks within a group come from
per-(partition, group) totals, which form a small table.  A group may span many
partitions, and a frequent value is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.sources.store import checkpointed


def group_medians(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts)."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    placed = checkpointed(
        counts.orderBy(*keys, value).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    )
    pieces = placed.groupBy("_pid", *keys).agg(F.sum("_c").alias("_piece"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "_pid",
        *keys,
        F.coalesce(F.sum("_piece").over(before), F.lit(0)).alias("_off"),
        F.sum("_piece").over(Window.partitionBy(*keys)).alias("_n"),
    )
    # Each distinct value covers the ranks from _last - _c + 1 to _last.
    so_far = Window.partitionBy("_pid", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_off") + F.sum("_c").over(so_far)
    ranked = placed.join(offsets, ["_pid", *keys]).withColumn("_last", last)
    covers = lambda rank: (rank > F.col("_last") - F.col("_c")) & (rank <= F.col("_last"))
    middle = F.array(F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2))
    return ranked.select(*keys, value, F.explode(F.filter(middle, covers))).groupBy(*keys).agg(F.avg(value).alias(name))
