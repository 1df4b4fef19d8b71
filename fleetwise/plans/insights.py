"""Fleet findings: vintages, makes, liability, regions, drivers and repairs.

These reports answer the questions behind the fleet review: which model
years and makes cost the most, who carries incident liability, where DOT
violations concentrate, and how drivers and trucks use their hours.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions import labels, times
from fleetwise.functions.numeric import as_count, dec, rounded_ratio
from fleetwise.operators.dedupe import known_truck_repairs
from fleetwise.operators.events import deliveries
from fleetwise.plans import risk
from fleetwise.sources.tables import FleetTables


def fleet_age_cohorts(trucks: DataFrame, repairs: DataFrame) -> DataFrame:
    """Trucks, repair cost and share of all repair cost per model year."""
    cost = known_truck_repairs(repairs).groupBy("truck_id").agg(F.sum("total_cost").alias("cost"))
    per_year = (
        trucks.select("truck_id", "model_year")
        .join(cost, "truck_id", "left")
        .groupBy("model_year")
        .agg(F.count(F.lit(1)).alias("truck_count"), F.coalesce(F.sum("cost"), dec(0)).alias("cost"))
    )
    # One row per model year: the total window runs over a few dozen rows.
    total = F.sum("cost").over(Window.partitionBy())
    return per_year.select(
        "model_year",
        "truck_count",
        F.col("cost").cast("double").alias("repair_cost"),
        rounded_ratio(F.col("cost") * 100, total, 2).alias("repair_cost_share_pct"),
    )


def equipment_damage_by_model_year(trucks: DataFrame, incidents: DataFrame) -> DataFrame:
    """Equipment-damage incidents and cost by truck model year and incident year."""
    parsed = times.parse_time_text(F.col("incident_date"))
    damage = incidents.filter(labels.is_incident_type(F.col("incident_type"), "Equipment Damage") & parsed.isNotNull())
    joined = damage.select("truck_id", F.year(parsed).alias("incident_year"), "incident_cost").join(
        trucks.select("truck_id", "model_year"), "truck_id"
    )
    agg = joined.groupBy("model_year", "incident_year").agg(
        F.count(F.lit(1)).alias("incident_count"), F.coalesce(F.sum("incident_cost"), dec(0)).alias("cost")
    )
    return agg.select("model_year", "incident_year", "incident_count", F.col("cost").cast("double").alias("damage_cost"))


def make_incident_frequency(trucks: DataFrame, incidents: DataFrame) -> DataFrame:
    """Incidents and incidents per truck by truck make."""
    per_truck = incidents.groupBy("truck_id").agg(F.count(F.lit(1)).alias("n"))
    agg = (
        trucks.select("truck_id", labels.make_group(F.col("make")).alias("make"))
        .join(per_truck, "truck_id", "left")
        .groupBy("make")
        .agg(F.count(F.lit(1)).alias("truck_count"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("incident_count"))
    )
    return agg.select(
        "make",
        "truck_count",
        "incident_count",
        rounded_ratio(as_count(F.col("incident_count")), as_count(F.col("truck_count")), 2).alias("incidents_per_truck"),
    )


def liability_by_fault(incidents: DataFrame) -> DataFrame:
    """Incident count, cost and share of all incident cost, by driver fault."""
    agg = incidents.groupBy("at_fault").agg(
        F.count(F.lit(1)).alias("incident_count"), F.coalesce(F.sum("incident_cost"), dec(0)).alias("cost")
    )
    # At most three rows (true, false, unknown).
    total = F.sum("cost").over(Window.partitionBy())
    return agg.select(
        "at_fault",
        "incident_count",
        F.col("cost").cast("double").alias("total_cost"),
        rounded_ratio(F.col("cost") * 100, total, 2).alias("cost_share_pct"),
    )


def regional_risk(tables: FleetTables, as_of: str | datetime | None = None) -> DataFrame:
    """Mean delivery risk and DOT violations per route region."""
    scored = risk.scored_deliveries(tables, as_of)
    routes = tables.routes.select("route_id", "region")
    risk_by_region = (
        scored.select("route_id", "total_exact")
        .join(routes, "route_id")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("scored_deliveries"), F.sum("total_exact").alias("risk_sum"))
    )
    dot = (
        tables.safety_incidents.filter(labels.is_incident_type(F.col("incident_type"), "DOT Violation"))
        .select("route_id")
        .join(routes, "route_id")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("dot_violations"))
    )
    regions = routes.select("region").distinct()
    joined = regions.join(risk_by_region, "region", "left").join(dot, "region", "left")
    return joined.select(
        "region",
        F.coalesce("scored_deliveries", F.lit(0)).cast("long").alias("scored_deliveries"),
        rounded_ratio(F.col("risk_sum"), as_count(F.col("scored_deliveries")), 4).alias("avg_risk_score"),
        F.coalesce("dot_violations", F.lit(0)).cast("long").alias("dot_violations"),
    )


def fuel_efficiency_by_make_year(trips: DataFrame, trucks: DataFrame) -> DataFrame:
    """Fleet miles per gallon by truck make and model year."""
    joined = trips.select("truck_id", "actual_distance_miles", "fuel_gallons_used").join(
        trucks.select("truck_id", labels.make_group(F.col("make")).alias("make"), "model_year"), "truck_id"
    )
    fueled = F.col("fuel_gallons_used") > 0
    agg = joined.groupBy("make", "model_year").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("actual_distance_miles").alias("miles"),
        F.sum("fuel_gallons_used").alias("gallons"),
        F.sum(F.when(fueled, F.col("actual_distance_miles"))).alias("mpg_miles"),
        F.sum(F.when(fueled, F.col("fuel_gallons_used"))).alias("mpg_gallons"),
    )
    return agg.select(
        "make",
        "model_year",
        "trips",
        F.col("miles").cast("double").alias("total_miles"),
        F.col("gallons").cast("double").alias("total_gallons"),
        rounded_ratio(F.col("mpg_miles"), F.col("mpg_gallons"), 2).alias("fleet_mpg"),
    )


def maintenance_intervals(repairs: DataFrame) -> DataFrame:
    """Repair count, first and last repair and mean days between repair dates per truck."""
    agg = repairs.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("repair_count"),
        F.min("maintenance_date").alias("first_repair"),
        F.max("maintenance_date").alias("last_repair"),
        F.count_distinct("maintenance_date").alias("dates"),
    )
    span = as_count(F.datediff("last_repair", "first_repair"))
    return agg.select(
        "truck_id",
        "repair_count",
        "first_repair",
        "last_repair",
        F.when(F.col("dates") > 1, rounded_ratio(span, as_count(F.col("dates") - 1), 1)).alias("avg_days_between"),
    )


def driver_scorecard(tables: FleetTables, as_of: str | datetime | None = None) -> DataFrame:
    """Trips, miles, on-time share, incidents and tenure per listed driver."""
    trips = tables.trips.filter(F.col("driver_id").isNotNull())
    per_driver_trips = trips.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("actual_distance_miles").alias("miles")
    )
    delivered = (
        deliveries(tables.current_events)
        .select("trip_id", "on_time_flag")
        .join(trips.select("trip_id", "driver_id"), "trip_id")
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("on_time_flag") == "True").alias("on_time"))
    )
    incidents = (
        tables.safety_incidents.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("at_fault")).alias("at_fault_incidents"))
    )
    as_of_date = F.to_date(times.as_of_literal(as_of))
    joined = (
        tables.drivers.select("driver_id", "hire_date")
        .join(per_driver_trips, "driver_id", "left")
        .join(delivered, "driver_id", "left")
        .join(incidents, "driver_id", "left")
    )
    return joined.select(
        "driver_id",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.col("miles").cast("double"), F.lit(0.0)).alias("miles"),
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        rounded_ratio(as_count(F.col("on_time")) * 100, as_count(F.col("deliveries")), 2).alias("on_time_pct"),
        F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
        F.coalesce("at_fault_incidents", F.lit(0)).cast("long").alias("at_fault_incidents"),
        F.datediff(as_of_date, F.col("hire_date")).cast("int").alias("tenure_days"),
    )


def idle_time_by_driver_month(trips: DataFrame) -> DataFrame:
    """Trips and share of driving hours spent idling, per driver and dispatch month."""
    both = F.col("idle_time_hours").isNotNull() & F.col("actual_duration_hours").isNotNull()
    agg = (
        trips.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id", times.report_month(F.col("dispatch_date")).alias("report_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("idle_time_hours"), dec(0)).alias("idle"),
            F.sum(F.when(both, F.col("idle_time_hours"))).alias("idle_both"),
            F.sum(F.when(both, F.col("actual_duration_hours"))).alias("dur_both"),
        )
    )
    return agg.select(
        "driver_id",
        "report_month",
        "trips",
        F.col("idle").cast("double").alias("idle_hours"),
        rounded_ratio(F.col("idle_both") * 100, F.col("dur_both"), 2).alias("idle_share_pct"),
    )


def repair_cost_rollup(repairs: DataFrame, trucks: DataFrame) -> DataFrame:
    """Repair cost by make and model year with make subtotals and a grand total."""
    joined = known_truck_repairs(repairs).select("truck_id", "total_cost").join(
        trucks.select("truck_id", labels.make_group(F.col("make")).alias("make"), "model_year"), "truck_id"
    )
    agg = joined.rollup("make", "model_year").agg(
        F.count(F.lit(1)).alias("repairs"),
        F.coalesce(F.sum("total_cost"), dec(0)).alias("cost"),
        F.grouping_id("make", "model_year").alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "make_year").when(F.col("gid") == 1, "make").otherwise("total")
    return agg.select(
        level.alias("level"),
        "make",
        "model_year",
        "repairs",
        F.col("cost").cast("double").alias("repair_cost"),
    )


def liability_by_type_and_fault(incidents: DataFrame) -> DataFrame:
    """Incident cost by incident type and driver fault, with each cell's share of all cost.

    Separates mechanical and third-party liability (equipment damage, not at
    fault) from driver-caused cost.
    """
    agg = incidents.groupBy(labels.incident_type(F.col("incident_type")).alias("incident_type"), "at_fault").agg(
        F.count(F.lit(1)).alias("incident_count"), F.coalesce(F.sum("incident_cost"), dec(0)).alias("cost")
    )
    # At most five types times three fault values.
    total = F.sum("cost").over(Window.partitionBy())
    return agg.select(
        "incident_type",
        "at_fault",
        "incident_count",
        F.col("cost").cast("double").alias("total_cost"),
        rounded_ratio(F.col("cost") * 100, total, 2).alias("cost_share_pct"),
    )


def delay_cascade(current: DataFrame, trips: DataFrame) -> DataFrame:
    """Does a late delivery make the truck's next delivery that day late?

    Completed deliveries of the same truck on the same scheduled day are
    paired with the one before them; rows give, for a previous delivery on
    time or late, how often the next one is late.  Windows are per truck and
    day, so each holds one truck's deliveries of one day.
    """
    done = (
        deliveries(current)
        .filter(F.col("actual_datetime").isNotNull())
        .join(trips.select("trip_id", "truck_id"), "trip_id")
        .select(
            "truck_id",
            "event_id",
            "scheduled_datetime",
            F.to_date("scheduled_datetime").alias("day"),
            (F.col("actual_datetime") > F.col("scheduled_datetime")).alias("late"),
        )
    )
    w = Window.partitionBy("truck_id", "day").orderBy("scheduled_datetime", "event_id")
    pairs = done.withColumn("previous_late", F.lag("late").over(w)).filter(F.col("previous_late").isNotNull())
    agg = pairs.groupBy("previous_late").agg(F.count(F.lit(1)).alias("pairs"), F.count_if("late").alias("next_late"))
    return agg.select(
        "previous_late",
        "pairs",
        "next_late",
        rounded_ratio(as_count(F.col("next_late")) * 100, as_count(F.col("pairs")), 2).alias("next_late_pct"),
    )


# Hours-of-service limits on duty time: at most 60 on-duty hours in any 7
# consecutive days and at most 70 in any 8 (US federal property-carrier rule).
ON_DUTY_LIMIT_7_DAYS = 60
ON_DUTY_LIMIT_8_DAYS = 70


def driver_hours_compliance(trips: DataFrame) -> DataFrame:
    """Per driver and dispatch day: hours on duty and driving, with rolling 7- and 8-day totals.

    Trips carry a dispatch date but no start time, so each trip's hours are
    counted on its dispatch day; the rolling totals (the days ending on that
    day) are what the weekly limits bound.  Driving hours are trip duration
    less idle time.  Trips without a driver cannot be attributed and are left
    out; trips without a duration count in ``trips`` and
    ``trips_without_hours`` but add no hours.  Trips are first summed per
    driver and day (partial aggregation), so each driver's window holds at
    most one row per calendar day however many trips the driver has.
    """
    duration, idle = F.col("actual_duration_hours"), F.col("idle_time_hours")
    driving = duration - F.least(F.coalesce(idle, dec(0)), duration)
    days = (
        trips.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id", "dispatch_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(duration.isNull()).alias("trips_without_hours"),
            F.coalesce(F.sum(duration), dec(0)).alias("on_duty"),
            F.coalesce(F.sum(driving), dec(0)).alias("driving"),
        )
        .withColumn("_day", F.unix_date("dispatch_date"))
    )
    by_driver = Window.partitionBy("driver_id").orderBy("_day")
    on_duty_7 = F.sum("on_duty").over(by_driver.rangeBetween(-6, 0))
    on_duty_8 = F.sum("on_duty").over(by_driver.rangeBetween(-7, 0))
    rolled = days.select("*", on_duty_7.alias("on_duty_7"), on_duty_8.alias("on_duty_8"))
    return rolled.select(
        "driver_id",
        "dispatch_date",
        "trips",
        "trips_without_hours",
        F.col("on_duty").cast("double").alias("on_duty_hours"),
        F.col("driving").cast("double").alias("driving_hours"),
        F.col("on_duty_7").cast("double").alias("on_duty_7_day_hours"),
        F.col("on_duty_8").cast("double").alias("on_duty_8_day_hours"),
        (F.col("on_duty_7") > ON_DUTY_LIMIT_7_DAYS).alias("over_7_day_limit"),
        (F.col("on_duty_8") > ON_DUTY_LIMIT_8_DAYS).alias("over_8_day_limit"),
    )


def log_factorial(n: Column) -> Column:
    """The natural logarithm of n!, to some 12 digits."""
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def poisson_at_least(count: Column, mean: Column) -> Column:
    """The probability that a Poisson variable with this mean is at least ``count``.

    Only numbers within some 12 standard deviations are added up; the rest adds nothing to 12 digits.
    """
    reach = F.ceil(12 * F.sqrt(mean) + 60)
    chance = lambda first, last: F.aggregate(
        F.sequence(first, last), F.lit(0.0), lambda total, n: total + F.exp(n * F.log(mean) - mean - log_factorial(n))
    )
    below = F.when(count > 0, chance(F.greatest(F.lit(0).cast("long"), F.least(F.floor(mean) - reach, count - 1)), count - 1)).otherwise(0.0)
    return F.when(mean > 0, F.when(count > mean, chance(count, count + reach)).otherwise(1 - below)).otherwise(F.when(count > 0, 0.0).otherwise(1.0))


def inspection_target_zones(
    current: DataFrame, loads: DataFrame, trips: DataFrame, routes: DataFrame, incidents: DataFrame, false_discoveries: float = 0.05
) -> DataFrame:
    """Destination cities with their DOT violations, and those that have more than chance explains.

    Chance spreads violations evenly over trips.  Targets are chosen by the Benjamini-Hochberg
    procedure, so that no more than ``false_discoveries`` of them are expected to be chance.
    """
    zone = ["region", "destination_city"]
    lanes = routes.select("route_id", "region", labels.city_key(F.col("destination_city")).alias("destination_city"))
    named = deliveries(current).select("load_id", "trip_id").join(loads.select("load_id", "route_id"), "load_id").select("route_id", "trip_id").distinct()
    run = named.join(lanes, "route_id").select(*zone, "trip_id").distinct().join(trips.select("trip_id"), "trip_id", "left_semi")
    violations = incidents.where(labels.is_incident_type(F.col("incident_type"), "DOT Violation")).groupBy("route_id").agg(
        F.count("*").alias("n"), F.sum("incident_cost").alias("cost")
    )
    found = violations.join(lanes, "route_id").groupBy(*zone).agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"))
    zones = run.groupBy(*zone).agg(F.count("*").alias("trips")).join(found, zone, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # One row for each destination city.
    whole = Window.partitionBy()
    expected = F.col("trips") * F.sum("n").over(whole) / F.sum("trips").over(whole)
    exact = rounded_ratio(as_count(F.col("trips")) * F.sum("n").over(whole), as_count(F.sum("trips").over(whole)), 4)
    judged = zones.withColumns({"expected": expected, "expected_violations": exact}).withColumn("chance", poisson_at_least(F.col("n"), F.col("expected")))
    place = F.count("*").over(Window.orderBy("chance").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    judged = judged.withColumn("passes", F.col("chance") <= place / F.count("*").over(whole) * false_discoveries)
    limit = F.max(F.when(F.col("passes"), F.col("chance"))).over(whole)
    return judged.select(
        *zone,
        "trips",
        F.col("n").alias("dot_violations"),
        F.coalesce(F.col("cost").cast("double"), F.lit(0.0)).alias("violation_cost"),
        "expected_violations",
        F.round("chance", 6).alias("chance_probability"),
        F.coalesce(F.col("chance") <= limit, F.lit(False)).alias("is_target"),
    )


def retirement_savings_by_model_year(trucks: DataFrame, repairs: DataFrame, incidents: DataFrame, trips: DataFrame) -> DataFrame:
    """What retiring all trucks up to each model year would save if newer ones ran their miles at their own cost."""
    damage = incidents.where(labels.is_incident_type(F.col("incident_type"), "Equipment Damage"))
    spent = known_truck_repairs(repairs).select("truck_id", F.col("total_cost").alias("cost")).union(damage.select("truck_id", "incident_cost"))
    spent = spent.groupBy("truck_id").agg(F.sum("cost").alias("cost"))
    driven = trips.groupBy("truck_id").agg(F.sum("actual_distance_miles").alias("miles"))
    listed = trucks.where("model_year IS NOT NULL").select("truck_id", "model_year").join(spent, "truck_id", "left").join(driven, "truck_id", "left")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(18,2)").alias(column)
    years = listed.groupBy("model_year").agg(F.count("*").alias("trucks"), total("cost"), total("miles"))
    # One row for each model year.
    older = Window.orderBy("model_year")
    newer = older.rowsBetween(1, Window.unboundedFollowing)
    sums = years.select(
        "model_year",
        F.sum("trucks").over(older).alias("trucks_retired"),
        *[F.sum(c).over(older).cast("decimal(18,2)").alias(f"retired_{c}") for c in ("cost", "miles")],
        *[F.sum(c).over(newer).cast("decimal(18,2)").alias(f"kept_{c}") for c in ("cost", "miles")],
    )
    saved = F.col("retired_cost") * F.col("kept_miles") - F.col("retired_miles") * F.col("kept_cost")
    return sums.select(
        "model_year",
        "trucks_retired",
        F.col("retired_cost").cast("double").alias("retired_cost"),
        F.col("retired_miles").cast("double").alias("retired_miles"),
        rounded_ratio(F.col("kept_cost"), F.col("kept_miles"), 4).alias("kept_cost_per_mile"),
        rounded_ratio(saved, F.col("kept_miles"), 2).alias("savings"),
    )
