"""Sketch-based summaries, sampling and price outliers.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna quantile summaries for percentiles), so
memory per group stays fixed however large the group and results do not
depend on how rows are split.  Small groups, where a sketch's error would be
visible, are recounted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions import times
from fleetwise.operators.events import deliveries
from fleetwise.operators.quantiles import group_medians
from fleetwise.plans.service import routed_deliveries

# Groups whose estimate is below this are recounted exactly, so that counts under
# 100 are exact with room for the sketch's error.
EXACT_BELOW = 110
# HyperLogLog++ relative standard deviation (1%: 5% error is five sigma).
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _delay() -> F.Column:
    return times.minutes_between(F.col("scheduled_datetime"), F.col("actual_datetime"))


def approx_delay_percentiles_by_route(current: DataFrame, loads: DataFrame, routes: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile delivery delay per route."""
    events = routed_deliveries(current, loads, routes).filter(F.col("actual_datetime").isNotNull())
    agg = events.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx(_delay(), [0.5, 0.9], PERCENTILE_ACCURACY).alias("p"),
    )
    return agg.select(
        "route_id",
        "deliveries",
        F.col("p")[0].cast("long").alias("p50_delay_minutes"),
        F.col("p")[1].cast("long").alias("p90_delay_minutes"),
    )


def approx_distinct_by(rows: DataFrame, keys: list[str], item: str, count_name: str, distinct_name: str, count_expr) -> DataFrame:
    """Exact row measure plus a sketch estimate of distinct ``item`` per group.

    Groups estimated below ``EXACT_BELOW`` are recounted exactly with a
    two-level (group, item) aggregation over just those groups' rows.
    """
    est = rows.groupBy(*keys).agg(count_expr.alias(count_name), F.approx_count_distinct(item, DISTINCT_RSD).alias("_est"))
    small = est.filter(F.col("_est") < EXACT_BELOW).select(*keys)
    exact = (
        rows.join(small, keys, "left_semi")
        .select(*keys, item)
        .filter(F.col(item).isNotNull())
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    joined = est.join(exact, keys, "left")
    return joined.select(*keys, count_name, F.coalesce("_exact", "_est").cast("long").alias(distinct_name))


def approx_distinct_customers_by_month(current: DataFrame, loads: DataFrame) -> DataFrame:
    """Deliveries and an estimate of distinct customers per scheduled month."""
    events = deliveries(current).join(loads.select("load_id", "customer_id"), "load_id").select(
        times.report_month(F.col("scheduled_datetime")).alias("report_month"), "customer_id"
    )
    return approx_distinct_by(
        events, ["report_month"], "customer_id", "deliveries", "distinct_customers", F.count(F.lit(1))
    )


def approx_distinct_trucks_by_region_month(fuel_purchases: DataFrame) -> DataFrame:
    """Distinct purchases and an estimate of distinct fueling trucks per station region and month."""
    # Resent purchases go first, so that one aggregation can count and sketch the rest.
    rows = fuel_purchases.dropDuplicates(["purchase_id"]).select(
        "station_region", times.report_month(F.col("purchase_time")).alias("report_month"), "truck_id"
    )
    out = approx_distinct_by(
        rows,
        ["station_region", "report_month"],
        "truck_id",
        "purchases",
        "distinct_trucks",
        F.count(F.lit(1)),
    )
    return out.select("station_region", "report_month", F.col("purchases").cast("long"), "distinct_trucks")


def delivery_audit_sample(
    current: DataFrame, loads: DataFrame, routes: DataFrame, per_region: int = 25, seed: int = 7
) -> DataFrame:
    """A reproducible stratified random sample of deliveries, ``per_region`` per region.

    Every delivery gets a pseudo-random number from a hash of its event id
    and ``seed``, so the sample does not depend on partitioning or order.  The
    ``per_region`` smallest numbers of a region form its sample; Spark keeps only
    so many rows per region and task before the shuffle.  ``sampling_weight``
    scales a sampled row up to its region.
    """
    events = routed_deliveries(current, loads, routes)
    u = (F.abs(F.xxhash64(F.col("event_id"), F.lit(seed))) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    sizes = events.groupBy("region").agg(F.count(F.lit(1)).alias("region_deliveries"))
    w = Window.partitionBy("region").orderBy("_u", "event_id")
    ranked = events.withColumn("_u", u).withColumn("sample_rank", F.row_number().over(w))
    sample = ranked.filter(F.col("sample_rank") <= per_region).join(sizes, "region")
    taken = F.least(F.col("region_deliveries"), F.lit(per_region))
    return sample.select(
        "region",
        F.col("sample_rank").cast("int").alias("sample_rank"),
        "event_id",
        "load_id",
        "route_id",
        "customer_id",
        "trip_id",
        "scheduled_datetime",
        "actual_datetime",
        "on_time_flag",
        _delay().cast("long").alias("delay_minutes"),
        "region_deliveries",
        (F.col("region_deliveries") / taken).alias("sampling_weight"),
    )


def fuel_price_outliers(fuel: DataFrame, threshold: int = 5) -> DataFrame:
    """Purchases whose price per gallon is more than ``threshold`` MADs from the group median.

    Groups are (station region, month).  Median and MAD are exact and
    computed without gathering any group into one task.
    """
    keys = ["station_region", "report_month"]
    priced = fuel.filter((F.col("gallons") > 0) & F.col("total_cost").isNotNull()).select(
        "purchase_id",
        "truck_id",
        "station_region",
        times.report_month(F.col("purchase_time")).alias("report_month"),
        (F.col("total_cost") / F.col("gallons")).alias("price"),
    )
    medians = group_medians(priced, keys, "price", "median_price")
    with_median = priced.join(medians, keys)
    deviation = with_median.withColumn("abs_dev", F.abs(F.col("price") - F.col("median_price")))
    mads = group_medians(deviation, keys, "abs_dev", "mad")
    flagged = deviation.join(mads, keys).filter(
        F.when(F.col("mad") == 0, F.col("abs_dev") > 0).otherwise(F.col("abs_dev") > F.col("mad") * threshold)
    )
    return flagged.select(
        "purchase_id",
        "truck_id",
        "station_region",
        "report_month",
        F.col("price").cast("double").alias("price_per_gallon"),
        F.col("median_price").cast("double").alias("median_price"),
        F.col("mad").cast("double").alias("mad"),
        (F.col("price") - F.col("median_price")).cast("double").alias("deviation"),
    )
