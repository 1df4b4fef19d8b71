"""Rule-based delivery delay risk and the driver and truck profiles behind it.

Five factors, first match wins in each, weighted into a total:

==================  ======  ==============================================
factor              weight  rule
==================  ======  ==============================================
time_of_day_risk    0.1     scheduled hour 7-9 or 16-18 -> 0.7, else 0.3
driver_risk         0.3     under 90 days since hire -> 0.8; on-time rate
                            below 0.8 -> 0.6; else 0.2
truck_risk          0.2     older than 5 years -> 0.6; mean downtime above
                            24 h -> 0.7; else 0.3
route_distance      0.3     > 500 mi -> 0.8; > 200 -> 0.6; > 50 -> 0.4;
                            else 0.3
seasonal_risk       0.1     Dec-Feb -> 0.7; Jun-Aug -> 0.6; else 0.3
==================  ======  ==============================================

Unknown inputs fail their test, so they fall to the lower risk.  Weights
and factors are exact decimals, so the total is exact before it is output.
The profiles are aggregated per driver and per truck before joining, so
every join into the delivery stream is many-to-one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.functions import times
from fleetwise.functions.numeric import as_count, dec, rounded_ratio
from fleetwise.operators.events import deliveries
from fleetwise.sources.tables import FleetTables


@dataclass(frozen=True)
class RiskRule:
    """Weights and thresholds of the delay risk score."""

    rush_hours: tuple[tuple[int, int], ...] = ((7, 9), (16, 18))
    new_driver_days: int = 90
    on_time_rate_floor: str = "0.8"
    old_truck_days: int = 5 * 365
    downtime_ceiling_hours: int = 24
    winter_months: tuple[int, ...] = (12, 1, 2)
    summer_months: tuple[int, ...] = (6, 7, 8)
    weights: tuple[str, str, str, str, str] = ("0.1", "0.3", "0.2", "0.3", "0.1")


RULE = RiskRule()


def driver_profiles(drivers: DataFrame, driver_metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per listed driver: hire date, exact on-time rate sum and count, incident count."""
    rates = driver_metrics.groupBy("driver_id").agg(
        F.sum("on_time_delivery_rate").alias("rate_sum"),
        F.count("on_time_delivery_rate").alias("rate_n"),
    )
    counts = (
        incidents.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count_distinct("incident_id").alias("safety_incidents_count"))
    )
    return (
        drivers.select("driver_id", "hire_date")
        .join(rates, "driver_id", "left")
        .join(counts, "driver_id", "left")
        .select(
            "driver_id",
            "hire_date",
            "rate_sum",
            F.coalesce("rate_n", F.lit(0)).alias("rate_n"),
            F.coalesce("safety_incidents_count", F.lit(0)).cast("long").alias("safety_incidents_count"),
        )
    )


def driver_performance(drivers: DataFrame, driver_metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Hire date, lifetime mean monthly on-time rate and incident count per driver."""
    return driver_profiles(drivers, driver_metrics, incidents).select(
        "driver_id",
        "hire_date",
        F.when(F.col("rate_n") > 0, F.col("rate_sum").cast("double") / F.col("rate_n")).alias("historical_on_time_rate"),
        "safety_incidents_count",
    )


def truck_profiles(trucks: DataFrame, metrics: DataFrame, as_of: str | datetime | None) -> DataFrame:
    """Per listed truck: age in days at as_of and exact downtime/utilization sums."""
    means = metrics.groupBy("truck_id").agg(
        F.sum("downtime_hours").alias("down_sum"),
        F.count("downtime_hours").alias("down_n"),
        F.sum("utilization_rate").alias("util_sum"),
        F.count("utilization_rate").alias("util_n"),
    )
    age_days = F.datediff(F.to_date(times.as_of_literal(as_of)), F.col("acquisition_date"))
    return trucks.select("truck_id", age_days.alias("age_days")).join(means, "truck_id", "left")


def truck_reliability(trucks: DataFrame, metrics: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Age at as_of and lifetime mean downtime and utilization per truck."""
    return truck_profiles(trucks, metrics, as_of).select(
        "truck_id",
        (F.col("age_days") / F.lit(365.0)).alias("truck_age_years"),
        F.when(F.col("down_n") > 0, F.col("down_sum").cast("double") / F.col("down_n")).alias("avg_downtime_hours"),
        F.when(F.col("util_n") > 0, F.col("util_sum").cast("double") / F.col("util_n")).alias("avg_utilization_rate"),
    )


def risk_factors(rule: RiskRule = RULE) -> dict[str, Column]:
    """The five factor expressions over the joined delivery frame (exact decimals)."""
    sched = F.col("scheduled_datetime")
    hour = F.hour(sched)
    rush = None
    for low, high in rule.rush_hours:
        cond = hour.between(low, high)
        rush = cond if rush is None else (rush | cond)
    month = F.month(sched)
    tenure = F.datediff(F.to_date(sched), F.col("hire_date"))
    low_rate = F.col("rate_sum") < dec(rule.on_time_rate_floor) * F.col("rate_n")
    miles = F.col("typical_distance_miles")
    return {
        "time_of_day_risk": F.when(rush, dec("0.7")).otherwise(dec("0.3")),
        "driver_risk": F.when(tenure < rule.new_driver_days, dec("0.8"))
        .when((F.col("rate_n") > 0) & low_rate, dec("0.6"))
        .otherwise(dec("0.2")),
        "truck_risk": F.when(F.col("age_days") > rule.old_truck_days, dec("0.6"))
        .when((F.col("down_n") > 0) & (F.col("down_sum") > F.col("down_n") * rule.downtime_ceiling_hours), dec("0.7"))
        .otherwise(dec("0.3")),
        "route_distance_risk": F.when(miles > 500, dec("0.8"))
        .when(miles > 200, dec("0.6"))
        .when(miles > 50, dec("0.4"))
        .otherwise(dec("0.3")),
        "seasonal_risk": F.when(month.isin(*rule.winter_months), dec("0.7"))
        .when(month.isin(*rule.summer_months), dec("0.6"))
        .otherwise(dec("0.3")),
    }


RISK_COLUMNS = (
    "event_id",
    "load_id",
    "customer_id",
    "scheduled_datetime",
    "actual_datetime",
    "on_time_flag",
    "order_ID",
    "time_of_day_risk",
    "driver_risk",
    "truck_risk",
    "route_distance_risk",
    "seasonal_risk",
    "total_risk_score",
)


def _joined_deliveries(tables: FleetTables, as_of: str | datetime | None) -> DataFrame:
    """Delivery events joined to trip, load, route and the driver and truck profiles."""
    events = deliveries(tables.current_events).select(
        "event_id", "load_id", "trip_id", "scheduled_datetime", "actual_datetime"
    )
    trips = tables.trips.select("trip_id", "driver_id", "truck_id")
    loads = tables.loads.select("load_id", "customer_id", "route_id")
    routes = tables.routes.select("route_id", "typical_distance_miles")
    return (
        events.join(trips, "trip_id")
        .join(loads, "load_id")
        .join(routes, "route_id")
        .join(driver_profiles(tables.drivers, tables.driver_metrics, tables.safety_incidents), "driver_id", "left")
        .join(truck_profiles(tables.trucks, tables.truck_metrics, as_of), "truck_id", "left")
    )


def total_risk(rule: RiskRule = RULE) -> Column:
    """The weighted sum of the five factors (exact decimal)."""
    return reduce(add, (expr * dec(weight) for expr, weight in zip(risk_factors(rule).values(), rule.weights)))


def _with_scores(joined: DataFrame, rule: RiskRule) -> DataFrame:
    factors = risk_factors(rule)
    return joined.select(
        "*",
        F.when(F.col("actual_datetime") <= F.col("scheduled_datetime"), 1).otherwise(0).alias("on_time_flag"),
        F.col("load_id").alias("order_ID"),
        *[expr.cast("double").alias(name) for name, expr in factors.items()],
        total_risk(rule).alias("total_exact"),
    ).withColumn("total_risk_score", F.col("total_exact").cast("double"))


def scored_deliveries_with_inputs(tables: FleetTables, as_of: str | datetime | None = None, rule: RiskRule = RULE) -> DataFrame:
    """Scored deliveries keeping every input of the rule (for models and audits)."""
    return _with_scores(_joined_deliveries(tables, as_of), rule)


def scored_deliveries(tables: FleetTables, as_of: str | datetime | None = None, rule: RiskRule = RULE) -> DataFrame:
    """Delivery events that reach a trip, a load and a route, with exact risk columns.

    Keeps ``total_exact`` (decimal) and the route id for downstream use.
    """
    scored = scored_deliveries_with_inputs(tables, as_of, rule)
    return scored.select(*[c for c in RISK_COLUMNS if c != "total_risk_score"], "route_id", "total_exact", "total_risk_score")


def delivery_delay_risk_prediction(tables: FleetTables, as_of: str | datetime | None = None) -> DataFrame:
    """Five rule-based risks and their weighted total for every reachable delivery."""
    return scored_deliveries(tables, as_of).select(*RISK_COLUMNS)


def deliveries_by_risk(tables: FleetTables, as_of: str | datetime | None = None) -> DataFrame:
    """Every scored delivery numbered from the lowest risk to the highest."""
    from fleetwise.operators.ranking import with_position

    scored = delivery_delay_risk_prediction(tables, as_of)
    order = [F.col("total_risk_score").asc()] + [
        F.col(c).asc_nulls_first() for c in RISK_COLUMNS if c != "total_risk_score"
    ]
    ranked = with_position(scored, order)
    return ranked.select("position", *RISK_COLUMNS)


def risk_score_calibration(tables: FleetTables, as_of: str | datetime | None = None, band: str = "0.05") -> DataFrame:
    """Observed late share per risk band: does the rule score track lateness?"""
    scored = scored_deliveries(tables, as_of)
    width = dec(band)
    band_low = F.floor(F.col("total_exact") / width) * width
    agg = scored.groupBy(band_low.alias("band")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("on_time_flag") == 0).alias("late_deliveries"),
        F.sum("total_exact").alias("risk_sum"),
    )
    return agg.select(
        F.col("band").cast("double").alias("band_low"),
        "deliveries",
        "late_deliveries",
        rounded_ratio(as_count(F.col("late_deliveries")) * 100, as_count(F.col("deliveries")), 2).alias("late_rate_pct"),
        rounded_ratio(F.col("risk_sum"), as_count(F.col("deliveries")), 4).alias("avg_risk_score"),
    )
