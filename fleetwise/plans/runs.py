"""One run of every report of the analysis for an as_of, resumable.

Each report is written to a folder of its own and then listed as done for the
as_of.  A restarted run skips reports that are done for the same as_of and
writes the rest, so the final set of outputs equals that of an uninterrupted run.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetwise.functions.times import DEFAULT_AS_OF
from fleetwise.plans import finance, fleet, kpis, reporting, risk, service
from fleetwise.sources.store import checkpointed, read_written
from fleetwise.sources.tables import FleetTables


def _reports(t: FleetTables, as_of):
    return {
        "kpi_dashboard": lambda: kpis.kpi_dashboard(t, as_of),
        "truck_performance_tiers": lambda: fleet.truck_performance_tiers(t.trucks, t.truck_metrics),
        "tier_distribution": lambda: fleet.tier_distribution(t.trucks, t.truck_metrics),
        "top_bottom_performers": lambda: fleet.top_bottom_performers(t.trucks, t.truck_metrics),
        "tier_maintenance_efficiency": lambda: fleet.tier_maintenance_efficiency(t.trucks, t.truck_metrics),
        "delivery_delay_risk_prediction": lambda: risk.delivery_delay_risk_prediction(t, as_of),
        "route_efficiency_analysis": lambda: service.route_efficiency_analysis(t.current_events, t.loads, t.trips, t.routes),
        "financial_unit_economics": lambda: finance.financial_unit_economics(t.trucks, t.fuel, t.truck_metrics),
        "monthly_kpi_trends": lambda: service.monthly_kpi_trends(t.current_events, t.safety_incidents),
        "customer_service_levels": lambda: service.customer_service_levels(t.current_events, t.loads),
        "dashboard_master_dataset": lambda: reporting.dashboard_master_dataset(t, as_of),
    }


REPORT_NAMES = tuple(_reports(None, None))

RUN_SCHEMA = StructType([StructField("report_name", StringType()), StructField("row_count", LongType())])
DONE_SCHEMA = StructType([*RUN_SCHEMA.fields, StructField("as_of", StringType()), StructField("path", StringType())])


def run_fleet_reports(
    tables: FleetTables,
    root: str,
    as_of: str | datetime | None = None,
    only: tuple[str, ...] | None = None,
) -> DataFrame:
    """Write every report to a folder under ``<root>/<report>`` for ``as_of``; return rows written per report.

    ``<root>/done`` lists finished reports with their folders; a later run for the
    same ``as_of`` writes only the others.  ``only`` limits this run to some reports.
    """
    spark, root, key = tables.spark, root.rstrip("/"), str(as_of or DEFAULT_AS_OF)
    done = read_written(spark, f"{root}/done", DONE_SCHEMA, "json").where(F.col("as_of") == key)
    counts = {r.report_name: r.row_count for r in done.collect()}  # at most one row per report
    wanted = [n for n in REPORT_NAMES if n not in counts and (only is None or n in only)]
    if wanted:
        # The current tracking state feeds most reports: materialize it once.
        tables.__dict__["current_events"] = checkpointed(tables.current_events)
    reports = _reports(tables, as_of)
    for name in wanted:
        path = f"{root}/{name}/{uuid.uuid4().hex}"
        reports[name]().write.parquet(path)
        counts[name] = spark.read.parquet(path).count()
        spark.createDataFrame([(name, counts[name], key, path)], DONE_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/done")
    return spark.createDataFrame([(n, counts[n]) for n in REPORT_NAMES if n in counts], RUN_SCHEMA)
