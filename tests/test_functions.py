"""Hand-computed cases: scores, risk factors, rounding, time text and labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetwise.functions import labels, times
from fleetwise.functions.numeric import rounded_ratio
from fleetwise.plans import fleet, kpis, risk
from fleetwise.sources import schemas
from fleetwise.sources.tables import FleetTables

D = Decimal


def _trucks(spark, n):
    return spark.createDataFrame([(i, "M", 2015, dt.date(2015, 1, 1)) for i in range(n)], schemas.TRUCKS)


@pytest.mark.parametrize(
    "u, d, c, score, tier",
    [
        ("1", "0", "0", 100.0, "A: High Performer"),
        (None, None, None, 50.0, "C: Needs Attention"),
        ("0.6", "0", "0", 80.0, "A: High Performer"),
        ("0.599", "0", "0", 80.0, "A: High Performer"),
        ("0.598", "0", "0", 79.9, "B: Standard"),
        ("0.7", "84", "1000", 60.0, "B: Standard"),
        ("0.7", "84", "999.99", 65.0, "B: Standard"),
        ("0.7", "84", "5000", 55.0, "C: Needs Attention"),
        ("1.2", "0", "0", 110.0, "A: High Performer"),
        ("0", "336", "5000", -25.0, "C: Needs Attention"),
    ],
)
def test_truck_score_cases(spark, u, d, c, score, tier):
    metrics = spark.createDataFrame(
        [(0, dt.date(2024, 1, 1), None if u is None else D(u), None if d is None else D(d), None if c is None else D(c))],
        schemas.TRUCK_UTILIZATION_METRICS,
    )
    if u is None:
        metrics = metrics.limit(0)
    (row,) = fleet.truck_performance_tiers(_trucks(spark, 1), metrics).collect()
    assert (row.performance_score, row.performance_tier) == (score, tier)


def _risk_row(spark, hour, tenure, rate, age_days, downtime, miles, month):
    sched = dt.datetime(2024, month or 3, 15, hour if hour is not None else 10, 0)
    frame = spark.createDataFrame(
        [(sched if hour is not None and month is not None else None,
          None if tenure is None else dt.date(2024, month or 3, 15) - dt.timedelta(days=tenure),
          None if rate is None else D(rate), 1 if rate is not None else 0,
          age_days,
          None if downtime is None else D(downtime), 1 if downtime is not None else 0,
          None if miles is None else D(miles))],
        "scheduled_datetime timestamp_ntz, hire_date date, rate_sum decimal(9,4), rate_n long, age_days int, "
        "down_sum decimal(12,2), down_n long, typical_distance_miles decimal(12,2)",
    )
    factors = risk.risk_factors()
    total = sum((expr * F.lit(D(w)) for (_, expr), w in zip(factors.items(), risk.RULE.weights)), F.lit(D(0)))
    return frame.select(total.cast("double").alias("t")).first().t


@pytest.mark.parametrize(
    "hour, tenure, rate, age, downtime, miles, month, total",
    [
        (10, 90, "0.8", 5 * 365, "24", "50", 3, 0.27),
        (9, 89, "0.9", 365, "25", "501", 12, 0.76),
        (18, 400, "0.79", 6 * 365, "99", "500", 7, 0.61),
        (19, -5, "0.9", 365, "0", "200", 9, 0.48),
        (None, None, None, None, None, None, None, 0.27),
    ],
)
def test_delay_risk_cases(spark, hour, tenure, rate, age, downtime, miles, month, total):
    assert _risk_row(spark, hour, tenure, rate, age, downtime, miles, month) == pytest.approx(total, abs=1e-12)


@pytest.mark.parametrize(
    "num, den, places, expected",
    [("1.005", "1", 2, 1.01), ("-1.005", "1", 2, -1.01), ("2.5", "1", 0, 3.0), ("-2.5", "1", 0, -3.0),
     ("1", "3", 2, 0.33), ("2", "3", 2, 0.67), ("0", "5", 2, 0.0), ("1", "0", 2, None), ("-0.001", "1", 2, 0.0)],
)
def test_rounding_half_away_from_zero(spark, num, den, places, expected):
    df = spark.range(1).select(F.lit(D(num)).alias("n"), F.lit(D(den)).alias("d"))
    got = df.select(rounded_ratio(F.col("n"), F.col("d"), places).alias("r")).first().r
    assert got == expected
    if got == 0.0:
        assert str(got) == "0.0"  # no negative zero


@pytest.mark.parametrize(
    "text, ok",
    [("2024-01-02 03:04:05", True), ("2024-01-02 03:04:05.1", True), ("2024-01-02 03:04:05.123456", True),
     ("2024-01-02 03:04:05.1234567", False), ("2024-01-02T03:04:05", False), ("2024-01-02", False),
     ("", False), ("N/A", False), ("2024-02-30 00:00:00", False), (None, False)],
)
def test_strict_time_text(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(times.parse_time_text(F.col("t")).alias("p")).first().p is not None) == ok


def test_labels_normalize(spark):
    df = spark.createDataFrame([(" delivery ",), ("IN TRANSIT",), ("pickup",), ("bogus",)], "t string")
    assert [r.e for r in df.select(labels.event_type(F.col("t")).alias("e")).collect()] == [
        "Delivery", "In Transit", "Pickup", None]
    inc = spark.createDataFrame([("DOT VIOLATION",), (" cargo damage",), ("Fire",), (None,)], "t string")
    assert [r.e for r in inc.select(labels.incident_type(F.col("t")).alias("e")).collect()] == [
        "DOT Violation", "Cargo Damage", "Other", "Other"]


def test_kpi_cases(spark):
    # Made-up tracking rows: flags True, True, False and a null flag.
    events = spark.createDataFrame(
        [(1, "True", "2024-01-01 00:00:00", "2024-01-01 00:01:20"),
         (2, "True", "2024-01-01 00:00:00", None),
         (3, "False", "2024-01-01 00:00:00", "2024-01-01 00:02:59"),
         (4, None, "2024-01-01 00:00:00", None)],
        "event_id long, on_time_flag string, s string, a string",
    ).select("event_id", "on_time_flag", F.col("s").cast("timestamp_ntz").alias("scheduled_datetime"),
             F.col("a").cast("timestamp_ntz").alias("actual_datetime"))
    row = kpis.delivery_kpis(events).first()
    assert row.on_time_delivery_rate_pct == 50.0
    assert row.estimated_customer_satisfaction_pct == 90.0
    assert row.avg_late_delivery_minutes == 2.0
    metrics = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), D(x) if x else None, D(y) if y else None, None)
         for x, y in (("1.2", "48"), ("-0.1", "12"), ("0.5", "-12"), (None, None))],
        schemas.TRUCK_UTILIZATION_METRICS,
    )
    util = kpis.utilization_kpis(metrics).first()
    assert util.fleet_utilization_pct == 50.0
    assert util.fleet_downtime_pct == 33.33


def test_recent_incident_window(spark):
    incidents = spark.createDataFrame(
        [(i, None, 1, None, t, "Other", None, None, None) for i, t in
         enumerate(["2001-07-01 23:59:59", "2001-07-02 00:00:00", "2001-09-01 00:00:00", "junk"])],
        schemas.SAFETY_INCIDENTS,
    )
    row = kpis.recent_safety_incidents(incidents, "2001-08-01 12:00:00").first()
    assert row.monthly_safety_incidents == 2


def test_empty_tables_give_one_kpi_row(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.SCHEMAS.items()}
    tables = FleetTables.from_frames(spark, **empty)
    (row,) = kpis.kpi_dashboard(tables).collect()
    assert row.monthly_safety_incidents == 0
    assert all(v is None for k, v in row.asDict().items() if k != "monthly_safety_incidents")


def test_driver_hours_compliance_cases(spark):
    from fleetwise.plans import insights

    day = dt.date
    rows = [
        (1, 9, 1, day(2024, 1, 1), D("500"), D("30.00"), D("2.00"), None, None),
        (2, 9, 1, day(2024, 1, 1), D("400"), D("20.00"), None, None, None),
        (3, 9, 1, day(2024, 1, 5), D("300"), D("15.00"), D("20.00"), None, None),  # idle above duration
        (4, 9, 1, day(2024, 1, 8), D("200"), D("10.00"), D("1.00"), None, None),
        (5, 9, 1, day(2024, 1, 8), D("100"), None, None, None, None),  # no duration
        (6, 9, None, day(2024, 1, 1), D("900"), D("100.00"), D("0.00"), None, None),  # no driver
        (7, 9, 2, day(2024, 1, 1), D("900"), D("60.00"), D("0.00"), None, None),  # exactly at the limit
    ]
    trips = spark.createDataFrame(rows, schemas.TRIPS)
    got = {
        (r.driver_id, r.dispatch_date): tuple(r)[2:]
        for r in insights.driver_hours_compliance(trips).collect()
    }
    assert got == {
        (1, day(2024, 1, 1)): (2, 0, 50.0, 48.0, 50.0, 50.0, False, False),
        (1, day(2024, 1, 5)): (1, 0, 15.0, 0.0, 65.0, 65.0, True, False),
        (1, day(2024, 1, 8)): (2, 1, 10.0, 9.0, 25.0, 75.0, False, True),
        (2, day(2024, 1, 1)): (1, 0, 60.0, 60.0, 60.0, 60.0, False, False),
    }
