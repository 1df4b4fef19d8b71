"""Executive dashboard: ten fleet, delivery, cost and safety KPIs in one row.

Each fact table is scanned once: the three delivery KPIs share one
conditional aggregate, the two utilization KPIs another.  The one-row
results are then combined with cross joins of single rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions import times
from fleetwise.functions.numeric import as_count, dec, rounded_ratio
from fleetwise.sources.tables import FleetTables


def delivery_kpis(events: DataFrame) -> DataFrame:
    """On-time rate, mean late minutes and the satisfaction proxy over all event types."""
    flagged = F.col("on_time_flag") == "True"
    late_minutes = F.when(
        F.col("on_time_flag") == "False",
        times.minutes_between(F.col("scheduled_datetime"), F.col("actual_datetime")),
    )
    agg = events.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flagged).alias("n_true"),
        F.sum(late_minutes).alias("late_sum"),
        F.count(late_minutes).alias("late_n"),
    )
    n, nt = as_count(F.col("n")), as_count(F.col("n_true"))
    return agg.select(
        rounded_ratio(nt * 100, n, 2).alias("on_time_delivery_rate_pct"),
        rounded_ratio(as_count(F.col("late_sum")), as_count(F.col("late_n")), 1).alias("avg_late_delivery_minutes"),
        # 100 x mean(1.0 if on time else 0.8) == (100 n_true + 80 (n - n_true)) / n
        rounded_ratio(nt * 100 + (n - nt) * 80, n, 2).alias("estimated_customer_satisfaction_pct"),
    )


def utilization_kpis(metrics: DataFrame) -> DataFrame:
    """Fleet utilization (clamped to 0..1) and downtime share of a day (capped at 1)."""
    u = F.col("utilization_rate")
    clamped = F.when(u > 1, dec(1)).when(u < 0, dec(0)).otherwise(u)
    d = F.col("downtime_hours")
    capped = F.when(d > 24, dec(24)).otherwise(d)
    agg = metrics.agg(
        F.sum(clamped).alias("su"),
        F.count(clamped).alias("nu"),
        F.sum(capped).alias("sd"),
        F.count(capped).alias("nd"),
    )
    return agg.select(
        rounded_ratio(F.col("su") * 100, as_count(F.col("nu")), 2).alias("fleet_utilization_pct"),
        # 100 x mean(min(d / 24, 1)) == 100 x sum(min(d, 24)) / (24 n)
        rounded_ratio(F.col("sd") * 100, as_count(F.col("nd")) * 24, 2).alias("fleet_downtime_pct"),
    )


def maintenance_cost_per_truck(trucks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Positive reported maintenance cost of listed trucks per such truck."""
    costs = metrics.filter(F.col("maintenance_cost") > 0).join(trucks.select("truck_id"), "truck_id", "left_semi")
    agg = costs.agg(F.sum("maintenance_cost").alias("s"), F.count_distinct("truck_id").alias("n"))
    return agg.select(rounded_ratio(F.col("s"), as_count(F.col("n")), 2).alias("avg_maintenance_cost_per_truck"))


def recent_safety_incidents(incidents: DataFrame, as_of: str | datetime | None, days: int = 30) -> DataFrame:
    """Incidents dated from midnight ``days`` before the as_of date; no upper bound."""
    when = times.parse_time_text(F.col("incident_date"))
    cutoff = F.date_sub(F.to_date(times.as_of_literal(as_of)), days).cast("timestamp_ntz")
    return incidents.agg(F.count_if(when >= cutoff).cast("long").alias("monthly_safety_incidents"))


def fuel_cost_per_gallon(fuel: DataFrame) -> DataFrame:
    """Total fuel cost over total gallons of distinct purchases."""
    agg = fuel.agg(F.sum("total_cost").alias("c"), F.sum("gallons").alias("g"))
    return agg.select(rounded_ratio(F.col("c"), F.col("g"), 2).alias("avg_fuel_cost_per_gallon"))


def recent_repair_cost_per_truck(repairs: DataFrame, as_of: str | datetime | None, days: int = 90) -> DataFrame:
    """Repair cost of listed trucks from the instant ``days`` before as_of, per repaired truck."""
    cutoff = times.as_of_literal(as_of) - F.expr(f"INTERVAL {days} DAYS")
    recent = repairs.filter(F.col("known_truck") & (F.col("maintenance_date").cast("timestamp_ntz") >= cutoff))
    agg = recent.agg(F.sum("total_cost").alias("s"), F.count_distinct("truck_id").alias("n"))
    return agg.select(rounded_ratio(F.col("s"), as_count(F.col("n")), 2).alias("avg_maintenance_cost_per_truck_90d"))


def driver_on_time_rate(driver_metrics: DataFrame) -> DataFrame:
    """Unweighted mean of monthly driver on-time rates (a fraction)."""
    agg = driver_metrics.agg(F.sum("on_time_delivery_rate").alias("s"), F.count("on_time_delivery_rate").alias("n"))
    return agg.select(rounded_ratio(F.col("s"), as_count(F.col("n")), 2).alias("avg_driver_on_time_rate"))


KPI_COLUMNS = (
    "on_time_delivery_rate_pct",
    "avg_late_delivery_minutes",
    "fleet_utilization_pct",
    "fleet_downtime_pct",
    "avg_maintenance_cost_per_truck",
    "monthly_safety_incidents",
    "avg_fuel_cost_per_gallon",
    "avg_maintenance_cost_per_truck_90d",
    "avg_driver_on_time_rate",
    "estimated_customer_satisfaction_pct",
)


def kpi_dashboard(tables: FleetTables, as_of: str | datetime | None = None) -> DataFrame:
    """The ten dashboard KPIs as one row for ``as_of``."""
    parts = [
        delivery_kpis(tables.current_events),
        utilization_kpis(tables.truck_metrics),
        maintenance_cost_per_truck(tables.trucks, tables.truck_metrics),
        recent_safety_incidents(tables.safety_incidents, as_of),
        fuel_cost_per_gallon(tables.fuel),
        recent_repair_cost_per_truck(tables.repairs, as_of),
        driver_on_time_rate(tables.driver_metrics),
    ]
    row = parts[0]
    for part in parts[1:]:
        row = row.crossJoin(part)
    return row.select(*KPI_COLUMNS)
