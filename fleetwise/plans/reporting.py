"""Wide delivery datasets for the BI dashboard, their preview and pivot.

``dashboard_master_dataset`` reproduces the dashboard's original wide view:
tier rows are per truck-period and risk rows per delivery of the load, so a
delivery repeats once per combination.  ``master_dataset_per_delivery`` is
the corrected form with exactly one row per delivery event, built on the
per-truck tiers and per-truck economics, with the risk scored in place.
Many-to-one dimension joins come first; the row-multiplying tier join of
the original view comes last, after the large shuffles.
"""

from __future__ import annotations

from copy import copy
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.functions import labels, times
from fleetwise.operators.events import deliveries
from fleetwise.plans import finance, fleet, risk
from fleetwise.sources.store import finished_folders, next_folder
from fleetwise.sources.tables import FleetTables

TRIP_MEASURES = (
    "actual_distance_miles",
    "actual_duration_hours",
    "idle_time_hours",
    "fuel_gallons_used",
    "average_mpg",
)

MASTER_COLUMNS = (
    "load_id",
    "trip_id",
    "truck_id",
    "driver_id",
    "customer_id",
    "truck_performance_score",
    "performance_tier",
    "delivery_risk_score",
    "on_time_flag",
    *TRIP_MEASURES,
    "estimated_cost_per_mile",
    "activity_date",
    "activity_month",
    "activity_year",
)


def _calendar() -> list[Column]:
    actual = F.col("actual_datetime")
    return [
        F.to_date(actual).alias("activity_date"),
        times.month_name(actual).alias("activity_month"),
        F.year(actual).alias("activity_year"),
    ]


def _widened_deliveries(tables: FleetTables) -> DataFrame:
    trips = tables.trips.select(
        F.col("trip_id").alias("t_trip_id"),
        F.col("trip_id").alias("trip_key"),
        "truck_id",
        "driver_id",
        *[F.col(c).cast("double").alias(c) for c in TRIP_MEASURES],
    )
    events = deliveries(tables.current_events).select(
        "event_id", "load_id", F.col("trip_id").alias("trip_key"), "on_time_flag", "scheduled_datetime", "actual_datetime"
    )
    return (
        events.join(trips, "trip_key", "left")
        .join(tables.loads.select("load_id", "customer_id"), "load_id", "left")
        .drop("trip_key")
        .withColumnRenamed("t_trip_id", "trip_id")
    )


def dashboard_master_dataset(tables: FleetTables, as_of: str | datetime | None = None) -> DataFrame:
    """Deliveries widened with trip, tier, risk and cost per mile, as the original view builds it."""
    wide = _widened_deliveries(tables)
    econ = finance.financial_unit_economics(tables.trucks, tables.fuel, tables.truck_metrics).select(
        "truck_id", "estimated_cost_per_mile"
    )
    scored = risk.delivery_delay_risk_prediction(tables, as_of).select(
        F.col("load_id").alias("r_load_id"), F.col("total_risk_score").alias("delivery_risk_score")
    )
    tiers = fleet.truck_performance_tiers(tables.trucks, tables.truck_metrics).select(
        F.col("truck_id").alias("k_truck_id"),
        F.col("performance_score").alias("truck_performance_score"),
        "performance_tier",
    )
    joined = (
        wide.join(econ, "truck_id", "left")
        .join(scored, F.col("load_id") == F.col("r_load_id"), "left")
        .join(tiers, F.col("truck_id") == F.col("k_truck_id"), "left")
    )
    return joined.select(
        *[c for c in MASTER_COLUMNS if not c.startswith("activity_")],
        *_calendar(),
    )


def master_dataset_preview(tables: FleetTables, as_of: str | datetime | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the dashboard dataset in column order, numbered."""
    # The order begins with the load, and every delivery has a row, so the first n
    # deliveries' loads hold the first n rows; only their deliveries are widened.
    first = deliveries(tables.current_events).select("load_id").orderBy(F.col("load_id").asc_nulls_first()).limit(n).distinct()
    first = first.withColumnRenamed("load_id", "first_load_id")
    few = copy(tables)
    few.__dict__["current_events"] = tables.current_events.join(
        F.broadcast(first), F.col("load_id").eqNullSafe(F.col("first_load_id")), "left_semi"
    )
    master = dashboard_master_dataset(few, as_of)
    order = [F.col(c).asc_nulls_first() for c in MASTER_COLUMNS]
    return fleet._ranked(master, order, n).select(F.col("position").cast("int").alias("position"), *MASTER_COLUMNS)


def _truck_tiers(tables: FleetTables) -> DataFrame:
    return fleet.truck_tiers_per_truck(tables.trucks, tables.truck_metrics).select(
        "truck_id", F.col("performance_score").alias("truck_performance_score"), "performance_tier"
    )


def master_dataset_per_delivery(tables: FleetTables, as_of: str | datetime | None = None) -> DataFrame:
    """Exactly one widened row per current Delivery event.

    Deliveries are scored in place; those that reach no trip, load or route have
    no risk score.
    """
    lanes = tables.loads.select("load_id", "route_id").join(tables.routes.select("route_id", "typical_distance_miles"), "route_id")
    econ = finance.unit_economics_per_truck(tables.trucks, tables.fuel, tables.truck_metrics).select("truck_id", "estimated_cost_per_mile")
    joined = (
        _widened_deliveries(tables)
        .join(lanes.select("load_id", "typical_distance_miles", F.lit(True).alias("on_lane")), "load_id", "left")
        .join(risk.driver_profiles(tables.drivers, tables.driver_metrics, tables.safety_incidents), "driver_id", "left")
        .join(risk.truck_profiles(tables.trucks, tables.truck_metrics, as_of), "truck_id", "left")
        .join(_truck_tiers(tables), "truck_id", "left")
        .join(econ, "truck_id", "left")
        .withColumn("delivery_risk_score", F.when(F.col("on_lane") & F.col("trip_id").isNotNull(), risk.total_risk()).cast("double"))
    )
    return joined.select(
        "event_id",
        *[c for c in MASTER_COLUMNS if not c.startswith("activity_")],
        *_calendar(),
    )


def pivot_report(tables: FleetTables, as_of: str | datetime | None = None) -> DataFrame:
    """Deliveries by activity year across performance tiers (one row per year)."""
    trips = tables.trips.select("trip_id", "truck_id")
    tiered = deliveries(tables.current_events).join(trips, "trip_id", "left").join(_truck_tiers(tables), "truck_id", "left")
    tier = F.col("performance_tier")
    return tiered.groupBy(F.year("actual_datetime").alias("activity_year")).agg(
        F.count_if(tier == labels.TIER_A).alias("tier_a"),
        F.count_if(tier == labels.TIER_B).alias("tier_b"),
        F.count_if(tier == labels.TIER_C).alias("tier_c"),
        F.count_if(tier.isNull()).alias("no_tier"),
    )


def export_delivery_master(tables: FleetTables, root: str, as_of: str | datetime | None = None) -> DataFrame:
    """Write the per-delivery master dataset under ``root``, parted by activity year; return it read back.

    Each export has a numbered folder of its own, which counts once it is complete: the
    next reader then finds it in place of the one before.  Older ones stay.
    """
    master = master_dataset_per_delivery(tables, as_of)
    # Range-partitioning on (year, event) gives each task one or two year
    # folders while splitting every year across many tasks.
    parted = master.repartitionByRange("activity_year", "event_id").write.partitionBy("activity_year")
    parted.parquet(next_folder(tables.spark, root.rstrip("/")))
    return tables.spark.read.schema(master.schema).parquet(current_export(tables.spark, root)).select(*master.columns)


def current_export(spark: SparkSession, root: str) -> str:
    """The folder of the latest complete export under ``root``."""
    folders = finished_folders(spark, root.rstrip("/"))
    if not folders:
        raise FileNotFoundError(f"no complete export under {root}")
    return folders[-1]
