"""Declared schemas of the raw tables.

Tables are always read with these schemas, never inferred, so a file that
drifts from the contract fails loudly in validation instead of silently
changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(14, 2)
MEASURE = DecimalType(12, 2)
RATE = DecimalType(9, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRUCKS = _schema(
    ("truck_id", LongType()),
    ("make", StringType()),
    ("model_year", IntegerType()),
    ("acquisition_date", DateType()),
)

DRIVERS = _schema(("driver_id", LongType()), ("hire_date", DateType()))

ROUTES = _schema(
    ("route_id", LongType()),
    ("origin_city", StringType()),
    ("destination_city", StringType()),
    ("typical_distance_miles", MEASURE),
    ("region", StringType()),
)

LOADS = _schema(
    ("load_id", LongType()),
    ("customer_id", LongType()),
    ("route_id", LongType()),
    ("revenue", MONEY),
    ("booked_date", DateType()),
)

TRIPS = _schema(
    ("trip_id", LongType()),
    ("truck_id", LongType()),
    ("driver_id", LongType()),
    ("dispatch_date", DateType()),
    ("actual_distance_miles", MEASURE),
    ("actual_duration_hours", MEASURE),
    ("idle_time_hours", MEASURE),
    ("fuel_gallons_used", MEASURE),
    ("average_mpg", MEASURE),
)

DELIVERY_EVENTS = _schema(
    ("event_id", LongType()),
    ("load_id", LongType()),
    ("trip_id", LongType()),
    ("event_type", StringType()),
    ("scheduled_datetime", StringType()),
    ("actual_datetime", StringType()),
    ("on_time_flag", StringType()),
    ("recorded_at", TimestampNTZType()),
)

TRUCK_UTILIZATION_METRICS = _schema(
    ("truck_id", LongType()),
    ("metric_month", DateType()),
    ("utilization_rate", RATE),
    ("downtime_hours", MEASURE),
    ("maintenance_cost", MONEY),
)

DRIVER_MONTHLY_METRICS = _schema(
    ("driver_id", LongType()),
    ("metric_month", DateType()),
    ("on_time_delivery_rate", RATE),
    ("miles_driven", MEASURE),
    ("deliveries_completed", IntegerType()),
)

FUEL_PURCHASES = _schema(
    ("purchase_id", LongType()),
    ("truck_id", LongType()),
    ("purchase_time", TimestampNTZType()),
    ("gallons", MEASURE),
    ("total_cost", MONEY),
    ("station_region", StringType()),
)

MAINTENANCE_RECORDS = _schema(
    ("maintenance_id", LongType()),
    ("truck_id", LongType()),
    ("maintenance_date", DateType()),
    ("maintenance_type", StringType()),
    ("total_cost", MONEY),
    ("description", StringType()),
)

SAFETY_INCIDENTS = _schema(
    ("incident_id", LongType()),
    ("driver_id", LongType()),
    ("truck_id", LongType()),
    ("route_id", LongType()),
    ("incident_date", StringType()),
    ("incident_type", StringType()),
    ("at_fault", BooleanType()),
    ("incident_cost", MONEY),
    ("description", StringType()),
)

LANE_CAPACITY = _schema(
    ("capacity_id", LongType()),
    ("route_id", LongType()),
    ("plan_month", DateType()),
    ("planned_trips", IntegerType()),
)

DUTY_LOGS = _schema(
    ("log_id", LongType()),
    ("driver_id", LongType()),
    ("duty_status", StringType()),
    ("changed_at", TimestampNTZType()),
)

ODOMETER_READINGS = _schema(("purchase_id", LongType()), ("odometer_miles", LongType()))

STOP_SITES = _schema(("event_id", LongType()), ("site_id", LongType()))

REPAIR_CSV_LINES = _schema(("line_id", LongType()), ("line", StringType()))

SCHEMAS: dict[str, StructType] = {
    "trucks": TRUCKS,
    "drivers": DRIVERS,
    "routes": ROUTES,
    "loads": LOADS,
    "trips": TRIPS,
    "delivery_events": DELIVERY_EVENTS,
    "truck_utilization_metrics": TRUCK_UTILIZATION_METRICS,
    "driver_monthly_metrics": DRIVER_MONTHLY_METRICS,
    "fuel_purchases": FUEL_PURCHASES,
    "maintenance_records": MAINTENANCE_RECORDS,
    "safety_incidents": SAFETY_INCIDENTS,
}

# The core tables, which validation covers.
TABLE_NAMES = tuple(SCHEMAS)

SCHEMAS |= {
    "lane_capacity": LANE_CAPACITY,
    "duty_logs": DUTY_LOGS,
    "odometer_readings": ODOMETER_READINGS,
    "stop_sites": STOP_SITES,
    "repair_csv_lines": REPAIR_CSV_LINES,
}
