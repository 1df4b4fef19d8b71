"""Delivery service: routes, monthly trends, customers and loads.

All event-based reports read the current state of the tracking feed (the
latest typed version of each event).  Aggregations keyed by customer run
with map-side partial aggregation, so the customer holding a tenth of all
loads costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions import times
from fleetwise.functions.numeric import as_count, rounded_decimal, rounded_ratio
from fleetwise.operators.events import deliveries
from fleetwise.operators.ranking import with_position


def _delay() -> Column:
    return times.minutes_between(F.col("scheduled_datetime"), F.col("actual_datetime"))


def _true() -> Column:
    return F.col("on_time_flag") == "True"


def routed_deliveries(current: DataFrame, loads: DataFrame, routes: DataFrame) -> DataFrame:
    """Delivery events whose load is listed and whose load's route is listed."""
    return (
        deliveries(current)
        .join(loads.select("load_id", "customer_id", "route_id"), "load_id")
        .join(routes.select("route_id", "region"), "route_id")
    )


def route_efficiency_analysis(current: DataFrame, loads: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct trips run on each route and their mean actual duration in minutes."""
    pairs = (
        deliveries(current)
        .select("load_id", "trip_id")
        .join(loads.select("load_id", "route_id"), "load_id")
        .join(routes.select("route_id"), "route_id", "left_semi")
        .join(trips.select("trip_id", "actual_duration_hours"), "trip_id")
        .select("route_id", "trip_id", "actual_duration_hours")
        .distinct()
    )
    per_route = pairs.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("actual_duration_hours").alias("hours"),
        F.count("actual_duration_hours").alias("n"),
    )
    return per_route.join(routes, "route_id").select(
        "route_id",
        "origin_city",
        "destination_city",
        F.col("typical_distance_miles").cast("double").alias("planned_miles"),
        "trip_count",
        rounded_ratio(F.col("hours") * 60, as_count(F.col("n")), 1).alias("avg_trip_minutes"),
    )


def _monthly_trends_exact(current: DataFrame, incidents: DataFrame) -> DataFrame:
    monthly = (
        deliveries(current)
        .groupBy(times.report_month(F.col("actual_datetime")).alias("report_month"))
        .agg(F.count("event_id").alias("total_deliveries"), F.count_if(_true()).alias("on_time"))
    )
    parsed = times.parse_time_text(F.col("incident_date"))
    per_month = (
        incidents.select(times.report_month(parsed).alias("report_month"))
        .filter(F.col("report_month").isNotNull())
        .groupBy("report_month")
        .agg(F.count(F.lit(1)).alias("monthly_incidents"))
    )
    return monthly.join(per_month, "report_month", "left").select(
        "report_month",
        "total_deliveries",
        rounded_decimal(as_count(F.col("on_time")) * 100, as_count(F.col("total_deliveries")), 2).alias("rate"),
        F.coalesce("monthly_incidents", F.lit(0)).cast("long").alias("monthly_incidents"),
    )


def monthly_kpi_trends(current: DataFrame, incidents: DataFrame) -> DataFrame:
    """Deliveries, on-time rate and safety incidents by month of actual delivery time."""
    return _monthly_trends_exact(current, incidents).select(
        "report_month",
        "total_deliveries",
        F.col("rate").cast("double").alias("on_time_delivery_rate"),
        "monthly_incidents",
    )


def monthly_trends_chronological(current: DataFrame, incidents: DataFrame) -> DataFrame:
    """Monthly trend rows numbered oldest first, the unknown month first of all."""
    trends = monthly_kpi_trends(current, incidents)
    # One row per month: the numbering window runs over a few dozen rows.
    w = Window.orderBy(F.col("report_month").asc_nulls_first())
    return trends.select(F.row_number().over(w).cast("long").alias("position"), *trends.columns)


def month_over_month_growth(current: DataFrame, incidents: DataFrame) -> DataFrame:
    """Change of each monthly measure from the immediately preceding calendar month.

    The previous month is found by key (month minus one), not by row order,
    so a month with no deliveries resets the comparison.
    """
    trends = _monthly_trends_exact(current, incidents).filter(F.col("report_month").isNotNull())
    prev_key = F.date_format(F.add_months(F.to_date(F.concat(F.col("report_month"), F.lit("-01"))), 1), "yyyy-MM")
    prev = trends.select(
        prev_key.alias("report_month"),
        F.col("total_deliveries").alias("p_del"),
        F.col("rate").alias("p_rate"),
        F.col("monthly_incidents").alias("p_inc"),
    )
    joined = trends.join(prev, "report_month", "left")
    change = F.col("total_deliveries") - F.col("p_del")
    return joined.select(
        "report_month",
        change.cast("long").alias("deliveries_change"),
        (F.col("rate") - F.col("p_rate")).cast("double").alias("on_time_rate_change"),
        (F.col("monthly_incidents") - F.col("p_inc")).cast("long").alias("incidents_change"),
        rounded_ratio(as_count(change) * 100, as_count(F.col("p_del")), 2).alias("deliveries_pct_change"),
    )


def monthly_trend_revisions(changes: DataFrame) -> DataFrame:
    """Published monthly deliveries as they stood after each month of messages that changed them.

    ``changes`` are those of ``operators.events.month_changes``.
    """
    # A few rows for each pair of months.
    so_far = Window.partitionBy("report_month").orderBy("arrival_month")
    total = lambda change: F.sum(change).over(so_far)
    return changes.where("deliveries_change != 0 OR on_time_change != 0").select(
        "report_month",
        "arrival_month",
        "deliveries_change",
        "on_time_change",
        total("deliveries_change").alias("deliveries"),
        total("on_time_change").alias("on_time_deliveries"),
        rounded_ratio(as_count(total("on_time_change")) * 100, as_count(total("deliveries_change")), 2).alias("on_time_delivery_rate"),
    )


def _customer_levels(current: DataFrame, loads: DataFrame, more_than: int) -> DataFrame:
    events = current.join(loads.select("load_id", "customer_id"), "load_id")
    delay = _delay()
    return (
        events.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_loads_delivered"),
            F.count_if(_true()).alias("on_time"),
            F.sum(delay).alias("delay_sum"),
            F.count(delay).alias("delay_n"),
        )
        .filter(F.col("total_loads_delivered") > more_than)
    )


def customer_service_levels(current: DataFrame, loads: DataFrame, more_than: int = 5) -> DataFrame:
    """Event volume, on-time share and mean signed delay per active customer (all event types)."""
    return _customer_levels(current, loads, more_than).select(
        "customer_id",
        "total_loads_delivered",
        rounded_ratio(as_count(F.col("on_time")) * 100, as_count(F.col("total_loads_delivered")), 2).alias(
            "service_level_pct"
        ),
        rounded_ratio(as_count(F.col("delay_sum")), as_count(F.col("delay_n")), 1).alias("avg_delay_for_customer"),
    )


def customers_by_service_level(current: DataFrame, loads: DataFrame, more_than: int = 5) -> DataFrame:
    """Active customers numbered from the worst service level to the best."""
    levels = customer_service_levels(current, loads, more_than)
    ranked = with_position(levels, [F.col("service_level_pct").asc_nulls_first(), F.col("customer_id").asc()])
    return ranked.select("position", *levels.columns)


def customer_pareto(current: DataFrame, loads: DataFrame, more_than: int = 5, cutoff_pct: int = 80) -> DataFrame:
    """Customers by event volume with cumulative share, marking the first ``cutoff_pct`` percent."""
    levels = customer_service_levels(current, loads, more_than).select("customer_id", "total_loads_delivered")
    ranked = with_position(
        levels,
        [F.col("total_loads_delivered").desc(), F.col("customer_id").asc()],
        name="volume_rank",
        running_sum="total_loads_delivered",
    )
    total = ranked.agg(F.max("running_total_loads_delivered").alias("total"))
    running = as_count(F.col("running_total_loads_delivered"))
    before = running - as_count(F.col("total_loads_delivered"))
    return ranked.crossJoin(total).select(
        "customer_id",
        "total_loads_delivered",
        "volume_rank",
        rounded_ratio(running * 100, as_count(F.col("total")), 2).alias("cumulative_share_pct"),
        (before * 100 < as_count(F.col("total")) * cutoff_pct).alias("in_first_80_pct"),
    )


def customer_monthly_service(current: DataFrame, loads: DataFrame) -> DataFrame:
    """Monthly delivery volume and on-time share per customer."""
    events = deliveries(current).join(loads.select("load_id", "customer_id"), "load_id")
    agg = events.groupBy("customer_id", times.report_month(F.col("scheduled_datetime")).alias("report_month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(_true()).alias("on_time")
    )
    return agg.select(
        "customer_id",
        "report_month",
        "deliveries",
        "on_time",
        rounded_ratio(as_count(F.col("on_time")) * 100, as_count(F.col("deliveries")), 2).alias("on_time_pct"),
    )


def delivery_delay_by_region_month(current: DataFrame, loads: DataFrame, routes: DataFrame) -> DataFrame:
    """Late deliveries and mean delay per destination region and scheduled month."""
    events = routed_deliveries(current, loads, routes)
    delay = _delay()
    agg = events.groupBy("region", times.report_month(F.col("scheduled_datetime")).alias("report_month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~_true() | F.col("on_time_flag").isNull()).alias("late_deliveries"),
        F.sum(delay).alias("ds"),
        F.count(delay).alias("dn"),
    )
    return agg.select(
        "region",
        "report_month",
        "deliveries",
        "late_deliveries",
        rounded_ratio(as_count(F.col("ds")), as_count(F.col("dn")), 1).alias("avg_delay_minutes"),
    )


def worst_routes_by_region(
    current: DataFrame, loads: DataFrame, routes: DataFrame, k: int = 5, min_deliveries: int = 20
) -> DataFrame:
    """The ``k`` routes with the highest late share in each region."""
    events = routed_deliveries(current, loads, routes)
    per_route = events.groupBy("region", "route_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~_true() | F.col("on_time_flag").isNull()).alias("late"),
    ).filter(F.col("deliveries") >= min_deliveries)
    # decimal(20,0) / decimal(20,0) keeps 18 decimals: distinct shares of
    # routes with fewer than 10^9 deliveries never compare equal.
    share = as_count(F.col("late")) / as_count(F.col("deliveries"))
    w = Window.partitionBy("region").orderBy(share.desc(), F.col("route_id").asc())
    ranked = per_route.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "region",
        F.col("rank").cast("int").alias("rank"),
        "route_id",
        "deliveries",
        rounded_ratio(as_count(F.col("late")) * 100, as_count(F.col("deliveries")), 2).alias("late_share_pct"),
    )


def load_delivery_reconciliation(current: DataFrame, loads: DataFrame) -> DataFrame:
    """Per listed load: pickup, delivery and other events and a completeness status."""
    kind = F.col("event_type")
    per_load = current.groupBy("load_id").agg(
        F.count_if(kind == "Pickup").alias("pickup_events"),
        F.count_if(kind == "Delivery").alias("delivery_events_count"),
        F.count_if(kind.isin("In Transit", "Exception")).alias("other_events"),
        F.count_if((kind == "Delivery") & F.col("actual_datetime").isNotNull()).alias("completed_deliveries"),
        F.count(F.lit(1)).alias("events"),
    )
    joined = loads.select("load_id").join(per_load, "load_id", "left")
    counts = ["pickup_events", "delivery_events_count", "other_events", "completed_deliveries"]
    filled = joined.select("load_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "events")
    status = (
        F.when(F.col("events").isNull(), "no_events")
        .when(F.col("pickup_events") == 0, "missing_pickup")
        .when(F.col("completed_deliveries") == 0, "missing_delivery")
        .otherwise("complete")
    )
    return filled.select("load_id", *counts, status.alias("status"))


def utilization_vs_reliability(metrics: DataFrame, current: DataFrame) -> DataFrame:
    """Fleet utilization and on-time rate side by side for each calendar month."""
    u = F.col("utilization_rate")
    clamped = F.when(u > 1, F.lit(1).cast("decimal(9,4)")).when(u < 0, F.lit(0).cast("decimal(9,4)")).otherwise(u)
    util = metrics.groupBy(times.report_month(F.col("metric_month")).alias("report_month")).agg(
        F.sum(clamped).alias("su"), F.count(clamped).alias("nu")
    )
    events = current.groupBy(times.report_month(F.col("scheduled_datetime")).alias("report_month")).agg(
        F.count(F.lit(1)).alias("ne"), F.count_if(_true()).alias("nt")
    )
    joined = util.join(events, "report_month", "full_outer")
    return joined.select(
        "report_month",
        rounded_ratio(F.col("su") * 100, as_count(F.col("nu")), 2).alias("fleet_utilization_pct"),
        rounded_ratio(as_count(F.col("nt")) * 100, as_count(F.col("ne")), 2).alias("on_time_delivery_rate_pct"),
    )
