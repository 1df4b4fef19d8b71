"""Unit economics: fuel, maintenance and incident cost per truck and per make.

Fact tables are aggregated per truck *before* they meet, so the bulk fuel
account (a tenth of all fuel rows on one truck id) is reduced by map-side
partial aggregation and never becomes a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions import labels
from fleetwise.functions.numeric import as_count, dec, rounded_ratio
from fleetwise.operators.events import deliveries
from fleetwise.operators.ranking import with_position
from fleetwise.sources.tables import FleetTables

# Estimated miles of a fully utilized truck-period.
MILES_PER_FULL_PERIOD = 2400

ECONOMICS_COLUMNS = (
    "truck_id",
    "make",
    "model_year",
    "total_fuel_spend",
    "total_maintenance_spend",
    "total_gallons_consumed",
    "estimated_cost_per_mile",
)


def _fuel_per_truck(fuel: DataFrame) -> DataFrame:
    return fuel.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("fuel_rows"),
        F.sum("total_cost").alias("fuel_cost"),
        F.sum("gallons").alias("gallons"),
    )


def _metrics_per_truck(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("metric_rows"),
        F.sum("maintenance_cost").alias("maint_cost"),
        F.sum("utilization_rate").alias("util_sum"),
    )


def _per_truck(trucks: DataFrame, fuel: DataFrame, metrics: DataFrame) -> DataFrame:
    return (
        trucks.select("truck_id", "make", "model_year")
        .join(_fuel_per_truck(fuel), "truck_id", "left")
        .join(_metrics_per_truck(metrics), "truck_id", "left")
    )


def financial_unit_economics(trucks: DataFrame, fuel: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per-truck spend and cost per mile as a fuel-by-metrics row join would give.

    Joining each of a truck's F fuel rows to each of its M metric rows and
    then summing multiplies fuel sums by M and maintenance sums by F.  The
    closed form below gives exactly that without materializing F x M rows.
    """
    base = _per_truck(trucks, fuel, metrics)
    f = as_count(F.greatest(F.coalesce("fuel_rows", F.lit(0)), F.lit(1)))
    m = as_count(F.greatest(F.coalesce("metric_rows", F.lit(0)), F.lit(1)))
    fuel_spend = F.col("fuel_cost") * m
    maint_spend = F.col("maint_cost") * f
    gallons = F.col("gallons") * m
    divisor = f * MILES_PER_FULL_PERIOD * F.col("util_sum")
    one = dec(1)
    return base.select(
        "truck_id",
        "make",
        "model_year",
        rounded_ratio(fuel_spend, one, 2).alias("total_fuel_spend"),
        rounded_ratio(maint_spend, one, 2).alias("total_maintenance_spend"),
        rounded_ratio(gallons, one, 2).alias("total_gallons_consumed"),
        rounded_ratio(fuel_spend + maint_spend, divisor, 2).alias("estimated_cost_per_mile"),
    )


def trucks_by_cost_per_mile(trucks: DataFrame, fuel: DataFrame, metrics: DataFrame) -> DataFrame:
    """Trucks numbered from the most expensive per mile to the least, unknown last."""
    econ = financial_unit_economics(trucks, fuel, metrics)
    ranked = with_position(econ, [F.col("estimated_cost_per_mile").desc_nulls_last(), F.col("truck_id").asc()])
    return ranked.select("position", *ECONOMICS_COLUMNS)


def unit_economics_per_truck(trucks: DataFrame, fuel: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per-truck spend and cost per mile with every source row counted once."""
    base = _per_truck(trucks, fuel, metrics)
    zero = dec(0)
    fuel_spend = F.coalesce("fuel_cost", zero)
    maint_spend = F.coalesce("maint_cost", zero)
    one = dec(1)
    return base.select(
        "truck_id",
        "make",
        "model_year",
        rounded_ratio(fuel_spend, one, 2).alias("total_fuel_spend"),
        rounded_ratio(maint_spend, one, 2).alias("total_maintenance_spend"),
        rounded_ratio(F.coalesce("gallons", zero), one, 2).alias("total_gallons_consumed"),
        rounded_ratio(fuel_spend + maint_spend, F.col("util_sum") * MILES_PER_FULL_PERIOD, 2).alias(
            "estimated_cost_per_mile"
        ),
    )


def truck_cost_of_ownership(
    trucks: DataFrame, fuel: DataFrame, repairs: DataFrame, incidents: DataFrame, trips: DataFrame
) -> DataFrame:
    """All-in cost per trip mile: fuel, repairs and incidents of each listed truck."""
    zero = dec(0)
    fuel_cost = fuel.groupBy("truck_id").agg(F.sum("total_cost").alias("fuel"))
    repair_cost = repairs.groupBy("truck_id").agg(F.sum("total_cost").alias("repair"))
    incident_cost = incidents.groupBy("truck_id").agg(F.sum("incident_cost").alias("incident"))
    miles = trips.groupBy("truck_id").agg(F.sum("actual_distance_miles").alias("miles"))
    base = (
        trucks.select("truck_id")
        .join(fuel_cost, "truck_id", "left")
        .join(repair_cost, "truck_id", "left")
        .join(incident_cost, "truck_id", "left")
        .join(miles, "truck_id", "left")
        .select(
            "truck_id",
            *[F.coalesce(c, zero).alias(c) for c in ("fuel", "repair", "incident", "miles")],
        )
    )
    return base.select(
        "truck_id",
        F.col("fuel").cast("double").alias("fuel_cost"),
        F.col("repair").cast("double").alias("repair_cost"),
        F.col("incident").cast("double").alias("incident_cost"),
        F.col("miles").cast("double").alias("trip_miles"),
        rounded_ratio(F.col("fuel") + F.col("repair") + F.col("incident"), F.col("miles"), 4).alias("cost_per_mile"),
    )


def load_revenue_by_truck(tables: FleetTables) -> DataFrame:
    """Each load's revenue credited once, to the truck of its last delivery.

    The last delivery is the one with the greatest actual time (unknown
    lowest), then the greatest event id, among current Delivery events whose
    trip is listed.
    """
    events = deliveries(tables.current_events).select("event_id", "load_id", "trip_id", "actual_datetime")
    with_truck = events.join(tables.trips.select("trip_id", "truck_id"), "trip_id")
    last = with_truck.groupBy("load_id").agg(
        F.max_by("truck_id", F.struct("actual_datetime", "event_id")).alias("truck_id")
    )
    revenue = tables.loads.filter(F.col("revenue").isNotNull()).select("load_id", "revenue")
    return last.join(revenue, "load_id").groupBy("truck_id").agg(F.sum("revenue").alias("revenue"))


def make_profitability(tables: FleetTables) -> DataFrame:
    """(Revenue - expense) / expense per truck make; expense is fuel plus repairs."""
    zero = dec(0)
    revenue = load_revenue_by_truck(tables)
    fuel = tables.fuel.groupBy("truck_id").agg(F.sum("total_cost").alias("fuel"))
    repairs = tables.repairs.groupBy("truck_id").agg(F.sum("total_cost").alias("repair"))
    per_truck = (
        tables.trucks.select("truck_id", labels.make_group(F.col("make")).alias("make"))
        .join(revenue, "truck_id", "left")
        .join(fuel, "truck_id", "left")
        .join(repairs, "truck_id", "left")
    )
    per_make = per_truck.groupBy("make").agg(
        F.count(F.lit(1)).alias("truck_count"),
        F.coalesce(F.sum("revenue"), zero).alias("rev"),
        (F.coalesce(F.sum("fuel"), zero) + F.coalesce(F.sum("repair"), zero)).alias("exp"),
    )
    return per_make.select(
        "make",
        "truck_count",
        F.col("rev").cast("double").alias("revenue"),
        F.col("exp").cast("double").alias("expense"),
        rounded_ratio(F.col("rev") - F.col("exp"), F.col("exp"), 4).alias("profit_to_expense"),
    )
