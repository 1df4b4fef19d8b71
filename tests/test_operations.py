"""Hand-computed cases of reports and of typing text.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetwise import jobs
from fleetwise.functions import numeric, times
from fleetwise.plans import finance, service
from fleetwise.sources.tables import FleetTables

LINES = [
    "invoice_id,truck_id,repair_date,repair_type,total_cost,notes",
    '7, 12 ,2024-02-29,Brakes,120.50,"said ""ok"", then left"',
    "8,x,2023-02-29, Tires ,-3,",
    '9,1,2024-01-01,"",$5,é',
    "10,1,2024-1-1,a,1.234,b",
    "11,1,2024-01-01,a,1",
    '12,1,2024-01-01,a,1,"open',
    '13,1,2024-01-01,"a"b,1,c',
    "9223372036854775808,1,2024-01-01,a,1,b",
    "14,99999999999999999999,2024-01-01,a,9999999999999,b\"c",
    "",
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_delays_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT timestamp_ntz'2024-03-10 01:50:00' AS a, timestamp_ntz'2024-03-10 02:10:59.9' AS b")
        minutes = row.select(times.minutes_between(F.col("a"), F.col("b")), times.minutes_between(F.col("b"), F.col("a")))
        assert tuple(minutes.first()) == (20, -20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_large_sums_round_exactly(spark):
    frame = spark.sql("SELECT CAST('100000000000000000' AS decimal(20,0)) AS a, CAST('-12345678901234567.5' AS decimal(20,1)) AS b")
    values = frame.select(numeric.rounded_value(F.col("a"), 2), numeric.rounded_decimal(F.col("b"), F.lit(1).cast("decimal(1,0)"), 0))
    assert tuple(values.first()) == (1e17, Decimal("-12345678901234568"))


def test_text_tables_are_typed(spark, scratch):
    text = "truck_id,make,model_year,acquisition_date\n1, Volvo ,2015,2015-03-01\nx,,20l5,soon\n 3 ,\"A, B\",2016,\n"
    path = f"{scratch}/trucks.csv"
    with open(path, "w") as out:
        out.write(text)
    rows = [tuple(r) for r in FleetTables(spark, scratch, fmt="csv").trucks.collect()]
    assert [(i, y, d) for i, _, y, d in rows] == [(1, 2015, dt.date(2015, 3, 1)), (None, None, None), (3, 2016, None)]
    assert rows[2][1] == "A, B"


def test_pareto_marks_the_customers_that_make_up_the_share(spark):
    events = [(i, i, 1, "Delivery", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "True", dt.datetime(2024, 1, 2)) for i in range(100)]
    events = spark.createDataFrame(
        events, "event_id long, load_id long, trip_id long, event_type string, scheduled_datetime timestamp_ntz, actual_datetime timestamp_ntz, on_time_flag string, recorded_at timestamp_ntz"
    )
    customer = lambda i: 1 if i < 60 else 2 if i < 80 else 3 if i < 92 else 4
    loads = spark.createDataFrame([(i, customer(i)) for i in range(100)], "load_id long, customer_id long")
    found = service.customer_pareto(events, loads).orderBy("volume_rank").collect()
    assert [tuple(r) for r in found] == [(1, 60, 1, 60.0, True), (2, 20, 2, 80.0, True), (3, 12, 3, 92.0, False), (4, 8, 4, 100.0, False)]


def test_unit_economics_multiply_fuel_by_metric_rows(spark):
    """The original workbook joined each purchase with each metric row of its truck."""
    trucks = spark.createDataFrame([(1, "V", 2015, None)], "truck_id long, make string, model_year int, acquisition_date date")
    fuel = [(i, 1, dt.datetime(2024, 1, i), Decimal(10), Decimal(30), "TX") for i in (1, 2)]
    fuel = spark.createDataFrame(fuel, "purchase_id long, truck_id long, purchase_time timestamp_ntz, gallons decimal(12,2), total_cost decimal(14,2), station_region string")
    metrics = [(1, dt.date(2024, m, 1), Decimal("0.5"), Decimal(1), Decimal(100)) for m in (1, 2, 3)]
    metrics = spark.createDataFrame(metrics, "truck_id long, metric_month date, utilization_rate decimal(9,4), downtime_hours decimal(12,2), maintenance_cost decimal(14,2)")
    row = finance.financial_unit_economics(trucks, fuel, metrics).first().asDict()
    assert (row["total_fuel_spend"], row["total_maintenance_spend"], row["total_gallons_consumed"]) == (180.0, 600.0, 60.0)


def test_validation_counts_exactly(spark, sf0001, scratch):
    """One broken row in a copy of the tables changes the counts by just what it breaks."""
    from fleetwise.sources.schemas import TABLE_NAMES

    count = lambda source: {tuple(r)[:3]: r.violations for r in jobs.validate_fleet_tables(spark, source).collect()}
    before = count(sf0001)
    for name in TABLE_NAMES:
        rows = FleetTables(spark, sf0001).table(name)
        if name == "truck_utilization_metrics":
            rows = rows.union(spark.sql("SELECT -1L, date'2024-01-01', CAST(2 AS decimal(9,4)), CAST(null AS decimal(12,2)), CAST(-1 AS decimal(14,2))"))
        rows.write.parquet(f"{scratch}/{name}.parquet")
    after, table = count(scratch), "truck_utilization_metrics"
    assert {k: after[k] - before[k] for k in after if after[k] != before[k]} == {
        (table, "truck_id", "orphan"): 1, (table, "utilization_rate", "out_of_range"): 1, (table, "downtime_hours", "null"): 1, (table, "maintenance_cost", "out_of_range"): 1,
    }
