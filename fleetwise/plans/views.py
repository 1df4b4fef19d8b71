"""Publishing the raw tables and the analysis views for Spark SQL.

``publish_views`` registers each raw table and each report view of the
analysis as a temporary view under its name, so analysts can query them with
``spark.sql``.  Publishing again replaces the views.  Views are lazy: a query
against one runs its report's plan, which Catalyst optimizes together with
the query.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from fleetwise.plans import finance, fleet, kpis, reporting, risk, service
from fleetwise.sources.schemas import TABLE_NAMES
from fleetwise.sources.tables import FleetTables


def analysis_views(tables: FleetTables, as_of: str | datetime | None = None) -> dict[str, DataFrame]:
    """The analysis's named views as lazy DataFrames."""
    t = tables
    return {
        "kpi_dashboard": kpis.kpi_dashboard(t, as_of),
        "truck_performance_tiers": fleet.truck_performance_tiers(t.trucks, t.truck_metrics),
        "delivery_delay_risk_prediction": risk.delivery_delay_risk_prediction(t, as_of),
        "route_efficiency_analysis": service.route_efficiency_analysis(t.current_events, t.loads, t.trips, t.routes),
        "financial_unit_economics": finance.financial_unit_economics(t.trucks, t.fuel, t.truck_metrics),
        "monthly_kpi_trends": service.monthly_kpi_trends(t.current_events, t.safety_incidents),
        "customer_service_levels": service.customer_service_levels(t.current_events, t.loads),
        "dashboard_master_dataset": reporting.dashboard_master_dataset(t, as_of),
    }


def publish_views(tables: FleetTables, as_of: str | datetime | None = None, prefix: str = "") -> list[str]:
    """Register raw tables and analysis views as temp views; return their names."""
    names = []
    for name in TABLE_NAMES:
        tables.table(name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    for name, df in analysis_views(tables, as_of).items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
