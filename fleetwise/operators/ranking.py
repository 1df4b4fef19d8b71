"""Global positions and running totals without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the frame is range-partitioned and sorted by Spark (``orderBy``), each
row gets its partition id and an id that increases within the partition,
and the per-partition row counts (one small row per partition) give every
partition its starting offset.  The sorted frame is checkpointed once, so
both passes see the same partitioning and the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.sources.store import checkpointed


def with_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    running_sum: str | None = None,
) -> DataFrame:
    """Add a 1-based global ``name`` column in ``order`` (a total order).

    With ``running_sum`` set to a column name, also add ``running_<col>``:
    the sum of that column over all rows up to and including this one.
    """
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sorted_df = checkpointed(sorted_df)
    sums = [F.sum(running_sum).alias("_psum")] if running_sum else []
    per_part = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pcount"), F.min("_mid").alias("_pfirst"), *sums)
    # One row per partition: an unpartitioned window over it is tiny.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        "_pfirst",
        F.coalesce(F.sum("_pcount").over(before), F.lit(0)).alias("_offset"),
        *([F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_sum_offset")] if running_sum else []),
    )
    joined = sorted_df.join(F.broadcast(offsets), "_pid")
    out = joined.withColumn(name, F.col("_offset") + (F.col("_mid") - F.col("_pfirst")) + 1)
    if running_sum:
        within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(f"running_{running_sum}", F.col("_sum_offset") + F.sum(running_sum).over(within))
    return out.drop("_pid", "_mid", "_pfirst", "_offset", "_sum_offset")
