"""One entry point per report: ``job(spark, source_dir, **params) -> DataFrame``.

``source_dir`` is the folder holding the raw tables (``<name>.parquet``
each).  Entry points only load the tables and call the report; the reports
themselves live in ``fleetwise.plans`` and take DataFrames, so they compose.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetwise.plans import finance, fleet, insights, kpis, operations, patterns, reporting, risk, service
from fleetwise.sources.tables import FleetTables

AsOf = str | datetime | None


def _tables(spark: SparkSession, source_dir: str) -> FleetTables:
    return FleetTables(spark, source_dir)


# Dashboard and truck tiers -------------------------------------------------


def kpi_dashboard(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return kpis.kpi_dashboard(_tables(spark, source_dir), as_of)


def truck_performance_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fleet.truck_performance_tiers(t.trucks, t.truck_metrics)


def tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fleet.tier_distribution(t.trucks, t.truck_metrics)


def top_scored_trucks(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    t = _tables(spark, source_dir)
    return fleet.top_scored_trucks(t.trucks, t.truck_metrics, n)


def top_bottom_performers(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    t = _tables(spark, source_dir)
    return fleet.top_bottom_performers(t.trucks, t.truck_metrics, n)


def tier_maintenance_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fleet.tier_maintenance_efficiency(t.trucks, t.truck_metrics)


def truck_tiers_per_truck(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fleet.truck_tiers_per_truck(t.trucks, t.truck_metrics)


def maintenance_performance_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return fleet.maintenance_performance_correlation(t.trucks, t.truck_metrics)


def truck_metric_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.truck_metric_conflicts(_tables(spark, source_dir).truck_metrics)


# Risk ----------------------------------------------------------------------


def driver_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return risk.driver_performance(t.drivers, t.driver_metrics, t.safety_incidents)


def truck_reliability(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    t = _tables(spark, source_dir)
    return risk.truck_reliability(t.trucks, t.truck_metrics, as_of)


def delivery_delay_risk_prediction(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return risk.delivery_delay_risk_prediction(_tables(spark, source_dir), as_of)


def deliveries_by_risk(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return risk.deliveries_by_risk(_tables(spark, source_dir), as_of)


def risk_score_calibration(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return risk.risk_score_calibration(_tables(spark, source_dir), as_of)


def regional_risk(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return insights.regional_risk(_tables(spark, source_dir), as_of)


# Service ---------------------------------------------------------------------


def route_efficiency_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.route_efficiency_analysis(t.current_events, t.loads, t.trips, t.routes)


def monthly_kpi_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.monthly_kpi_trends(t.current_events, t.safety_incidents)


def monthly_trends_chronological(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.monthly_trends_chronological(t.current_events, t.safety_incidents)


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.month_over_month_growth(t.current_events, t.safety_incidents)


def customer_service_levels(spark: SparkSession, source_dir: str, more_than: int = 5) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.customer_service_levels(t.current_events, t.loads, more_than)


def customers_by_service_level(spark: SparkSession, source_dir: str, more_than: int = 5) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.customers_by_service_level(t.current_events, t.loads, more_than)


def customer_pareto(spark: SparkSession, source_dir: str, more_than: int = 5) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.customer_pareto(t.current_events, t.loads, more_than)


def customer_monthly_service(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.customer_monthly_service(t.current_events, t.loads)


def delivery_delay_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.delivery_delay_by_region_month(t.current_events, t.loads, t.routes)


def worst_routes_by_region(spark: SparkSession, source_dir: str, k: int = 5, min_deliveries: int = 20) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.worst_routes_by_region(t.current_events, t.loads, t.routes, k, min_deliveries)


def load_delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.load_delivery_reconciliation(t.current_events, t.loads)


def utilization_vs_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return service.utilization_vs_reliability(t.truck_metrics, t.current_events)


# Finance ---------------------------------------------------------------------


def financial_unit_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return finance.financial_unit_economics(t.trucks, t.fuel, t.truck_metrics)


def trucks_by_cost_per_mile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return finance.trucks_by_cost_per_mile(t.trucks, t.fuel, t.truck_metrics)


def unit_economics_per_truck(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return finance.unit_economics_per_truck(t.trucks, t.fuel, t.truck_metrics)


def truck_cost_of_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return finance.truck_cost_of_ownership(t.trucks, t.fuel, t.repairs, t.safety_incidents, t.trips)


def make_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance.make_profitability(_tables(spark, source_dir))


# Reporting -------------------------------------------------------------------


def dashboard_master_dataset(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reporting.dashboard_master_dataset(_tables(spark, source_dir), as_of)


def master_dataset_preview(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reporting.master_dataset_preview(_tables(spark, source_dir), as_of)


def master_dataset_per_delivery(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reporting.master_dataset_per_delivery(_tables(spark, source_dir), as_of)


def pivot_report(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return reporting.pivot_report(_tables(spark, source_dir), as_of)


# Insights ----------------------------------------------------------------------


def fleet_age_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return insights.fleet_age_cohorts(t.trucks, t.repairs)


def equipment_damage_by_model_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return insights.equipment_damage_by_model_year(t.trucks, t.safety_incidents)


def make_incident_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return insights.make_incident_frequency(t.trucks, t.safety_incidents)


def liability_by_fault(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.liability_by_fault(_tables(spark, source_dir).safety_incidents)


def fuel_efficiency_by_make_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return insights.fuel_efficiency_by_make_year(t.trips, t.trucks)


def maintenance_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.maintenance_intervals(_tables(spark, source_dir).repairs)


def driver_scorecard(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return insights.driver_scorecard(_tables(spark, source_dir), as_of)


def idle_time_by_driver_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.idle_time_by_driver_month(_tables(spark, source_dir).trips)


def repair_cost_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return insights.repair_cost_rollup(t.repairs, t.trucks)


# Ingest, merge, validation and outputs -------------------------------------------
#
# These jobs write stored tables.  ``target`` defaults to a fresh folder for
# the run under the session's shared checkpoint folder.


def _target(spark: SparkSession, name: str, target: str | None) -> str:
    from fleetwise.sources.store import work_location

    return target or work_location(spark, name)


def ingest_delivery_events(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Type the raw tracking feed, quarantine bad rows and return the typed messages."""
    from fleetwise.plans.feeds import EventStore

    store = EventStore(spark, _target(spark, "ingest_delivery_events", target), keep=())
    store.merge_raw(_tables(spark, source_dir).delivery_events)
    return store.messages()


def upsert_delivery_events(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the feed, past years first, into the stored events and return their current state."""
    from fleetwise.plans.feeds import EventStore, merge_history

    return merge_history(EventStore(spark, _target(spark, "upsert_delivery_events", target)), _tables(spark, source_dir).delivery_events).current()


def monthly_trend_revisions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the feed, past years first, and return how late messages changed each published month."""
    from fleetwise.plans.feeds import EventStore, merge_history

    store = EventStore(spark, _target(spark, "monthly_trend_revisions", target), keep=("month_changes",))
    return service.monthly_trend_revisions(merge_history(store, _tables(spark, source_dir).delivery_events).month_changes())


def ingest_safety_incidents(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Type the raw incident table, quarantine bad dates and return all typed incidents."""
    from fleetwise.plans.feeds import IncidentStore

    store = IncidentStore(spark, _target(spark, "ingest_safety_incidents", target))
    store.merge(_tables(spark, source_dir).safety_incidents)
    return store.read()


def dedupe_fuel_purchases(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge fuel purchases into a table keyed by purchase id and return it."""
    from fleetwise.plans.feeds import FuelStore

    store = FuelStore(spark, _target(spark, "dedupe_fuel_purchases", target))
    store.merge(_tables(spark, source_dir).fuel_purchases)
    return store.read()


def dedupe_maintenance_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair invoices without double entries, flagged by whether the truck is listed."""
    return _tables(spark, source_dir).repairs


def validate_fleet_tables(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Validate all raw tables and return the violation report."""
    from fleetwise.plans.feeds import validate_fleet_tables as validate

    return validate(spark, source_dir, _target(spark, "validate_fleet_tables", target))


def export_delivery_master(
    spark: SparkSession, source_dir: str, target: str | None = None, as_of: AsOf = None
) -> DataFrame:
    """Export the per-delivery master dataset partitioned by activity year; return it read back."""
    root = _target(spark, "export_delivery_master", target)
    return reporting.export_delivery_master(_tables(spark, source_dir), root, as_of)


def run_fleet_reports(spark: SparkSession, source_dir: str, target: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Write every report of the analysis for as_of; return the rows written per report."""
    from fleetwise.plans.runs import run_fleet_reports as run

    return run(_tables(spark, source_dir), _target(spark, "run_fleet_reports", target), as_of)


# Streaming ------------------------------------------------------------------------
#
# Each job streams the feed table with its declared schema until caught up
# (trigger availableNow), keeping its Spark checkpoint and stored tables
# under ``target``; calling it again with the same target resumes.


def stream_delivery_events(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from fleetwise.streaming import feeds, jobs as stream

    root = _target(spark, "stream_delivery_events", target)
    return stream.stream_delivery_events(spark, feeds.read_feed(spark, source_dir, "delivery_events"), root)


def stream_on_time_rate_hourly(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from fleetwise.streaming import feeds, jobs as stream

    root = _target(spark, "stream_on_time_rate_hourly", target)
    return stream.stream_on_time_rate_hourly(spark, feeds.read_feed(spark, source_dir, "delivery_events"), root)


def stream_event_arrival_lag(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from fleetwise.streaming import feeds, jobs as stream

    root = _target(spark, "stream_event_arrival_lag", target)
    return stream.stream_event_arrival_lag(spark, feeds.read_feed(spark, source_dir, "delivery_events"), root)


def stream_late_delivery_alerts(
    spark: SparkSession, source_dir: str, target: str | None = None, threshold_minutes: int = 120
) -> DataFrame:
    from fleetwise.streaming import feeds, jobs as stream

    root = _target(spark, "stream_late_delivery_alerts", target)
    feed = feeds.read_feed(spark, source_dir, "delivery_events")
    return stream.stream_late_delivery_alerts(spark, feed, root, threshold_minutes)


def stream_stalled_load_alerts(spark: SparkSession, source_dir: str, target: str | None = None, wait_hours: int = 96) -> DataFrame:
    from fleetwise.streaming import feeds, jobs as stream

    root = _target(spark, "stream_stalled_load_alerts", target)
    return stream.stream_stalled_load_alerts(spark, feeds.read_feed(spark, source_dir, "delivery_events"), root, wait_hours)


def stream_open_loads_by_customer(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from fleetwise.streaming import feeds, jobs as stream

    root = _target(spark, "stream_open_loads_by_customer", target)
    feed = feeds.read_feed(spark, source_dir, "delivery_events")
    return stream.stream_open_loads_by_customer(spark, feed, _tables(spark, source_dir).loads, root)


def stream_fuel_spend_by_truck_day(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from fleetwise.streaming import feeds, jobs as stream

    root = _target(spark, "stream_fuel_spend_by_truck_day", target)
    return stream.stream_fuel_spend_by_truck_day(spark, feeds.read_feed(spark, source_dir, "fuel_purchases"), root)


# Sketches, samples, outliers and the route network ------------------------------------


def approx_delay_percentiles_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    from fleetwise.plans import approx

    t = _tables(spark, source_dir)
    return approx.approx_delay_percentiles_by_route(t.current_events, t.loads, t.routes)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    from fleetwise.plans import approx

    t = _tables(spark, source_dir)
    return approx.approx_distinct_customers_by_month(t.current_events, t.loads)


def approx_distinct_trucks_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    from fleetwise.plans import approx

    return approx.approx_distinct_trucks_by_region_month(_tables(spark, source_dir).fuel_purchases)


def delivery_audit_sample(spark: SparkSession, source_dir: str, per_region: int = 25, seed: int = 7) -> DataFrame:
    from fleetwise.plans import approx

    t = _tables(spark, source_dir)
    return approx.delivery_audit_sample(t.current_events, t.loads, t.routes, per_region, seed)


def fuel_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    from fleetwise.plans import approx

    return approx.fuel_price_outliers(_tables(spark, source_dir).fuel)


def route_network_shortest_miles(spark: SparkSession, source_dir: str) -> DataFrame:
    from fleetwise.plans import network

    return network.route_network_shortest_miles(_tables(spark, source_dir).routes)


def route_detour_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    from fleetwise.plans import network

    return network.route_detour_ratio(_tables(spark, source_dir).routes)


# Models -------------------------------------------------------------------------------


def truck_usage_clusters(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    from fleetwise.plans import models

    t = _tables(spark, source_dir)
    return models.truck_usage_clusters(t.trucks, t.truck_metrics, k, seed)


def late_delivery_classifier(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    from fleetwise.plans import models

    return models.late_delivery_classifier(_tables(spark, source_dir), as_of)


def maintenance_cost_forecast(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    from fleetwise.plans import models

    return models.maintenance_cost_forecast(_tables(spark, source_dir), seed)


def equipment_damage_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from fleetwise.plans import models

    return models.equipment_damage_risk_model(_tables(spark, source_dir))


# Further findings ------------------------------------------------------------------------


def liability_by_type_and_fault(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.liability_by_type_and_fault(_tables(spark, source_dir).safety_incidents)


def delay_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return insights.delay_cascade(t.current_events, t.trips)


def driver_hours_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.driver_hours_compliance(_tables(spark, source_dir).trips)


# Operations ---------------------------------------------------------------------------------


def tiers_in_report_order(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return operations.tiers_in_report_order(t.trucks, t.truck_metrics)


def route_lane_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return operations.route_lane_utilization(t.current_events, t.loads, t.trips, t.routes, t.table("lane_capacity"))


def driver_shift_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.driver_shift_limits(_tables(spark, source_dir).table("duty_logs"))


def mpg_per_fill_up(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return operations.mpg_per_fill_up(t.fuel, t.table("odometer_readings"))


def site_delay_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return operations.site_delay_attribution(t.current_events, t.table("stop_sites"))


def fuel_bought_vs_burned(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return operations.fuel_bought_vs_burned(t.fuel, t.trips)


def driver_kpi_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.driver_kpi_shift(_tables(spark, source_dir).driver_metrics)


def import_repair_csv(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Type outside shops' CSV invoice lines, quarantine unreadable ones and return the typed table."""
    from fleetwise.plans.feeds import RepairLineStore

    store = RepairLineStore(spark, _target(spark, "import_repair_csv", target))
    store.merge(_tables(spark, source_dir).table("repair_csv_lines"))
    return store.read()


def incidents_by_duty_status(spark: SparkSession, source_dir: str) -> DataFrame:
    from fleetwise.plans.feeds import typed_incidents

    t = _tables(spark, source_dir)
    return operations.incidents_by_duty_status(typed_incidents(t.safety_incidents)[0].dropDuplicates(["incident_id"]), t.table("duty_logs"))


def peak_loads_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return operations.peak_loads_by_region_month(t.current_events, t.loads, t.routes)


def inspection_target_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return insights.inspection_target_zones(t.current_events, t.loads, t.trips, t.routes, t.safety_incidents)


def retirement_savings_by_model_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return insights.retirement_savings_by_model_year(t.trucks, t.repairs, t.safety_incidents, t.trips)


# Patterns -----------------------------------------------------------------------------------


def major_repair_survival_by_make(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    t = _tables(spark, source_dir)
    return patterns.major_repair_survival_by_make(t.trucks, t.repairs, as_of)


def late_delivery_conditions(spark: SparkSession, source_dir: str, as_of: AsOf = None, min_share: str = "0.01") -> DataFrame:
    return patterns.late_delivery_conditions(_tables(spark, source_dir), as_of, min_share)


def route_delay_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return patterns.route_delay_shifts(t.current_events, t.loads, t.routes)


def customer_service_margins(spark: SparkSession, source_dir: str, more_than: int = 5) -> DataFrame:
    t = _tables(spark, source_dir)
    return patterns.customer_service_margins(t.current_events, t.loads, more_than)
