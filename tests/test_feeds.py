"""Merges, streams and runs: split-, order- and restart-independence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwise import jobs
from fleetwise.plans import reference_sql
from fleetwise.plans.reporting import current_export
from fleetwise.plans.runs import REPORT_NAMES, run_fleet_reports
from fleetwise.sources.tables import FleetTables
from fleetwise.streaming import feeds as stream_feeds
from fleetwise.streaming import jobs as stream_jobs
from tests.compare import duck_connection, same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "name, table, split",
    [
        ("upsert_delivery_events", "delivery_events", "recorded_at < timestamp_ntz'2024-06-01'"),
        ("ingest_delivery_events", "delivery_events", "recorded_at < timestamp_ntz'2024-06-01'"),
        ("dedupe_fuel_purchases", "fuel_purchases", "purchase_time < timestamp_ntz'2024-01-01'"),
        ("ingest_safety_incidents", "safety_incidents", "incident_id % 2 = 0"),
    ],
)
def test_new_rows_of_a_second_run_count(spark, odd_dir, scratch, name, table, split):
    """Two runs into one target, over a source that has grown in place, equal one run over all of it."""
    raw, job = FleetTables(spark, odd_dir).table(table), getattr(jobs, name)
    source = f"{scratch}/source/{table}.parquet"
    raw.where(split).write.parquet(source)
    first = job(spark, f"{scratch}/source", target=f"{scratch}/target").count()
    raw.where(f"NOT ({split})").write.mode("append").parquet(source)
    spark.catalog.refreshByPath(source)
    second = job(spark, f"{scratch}/source", target=f"{scratch}/target")
    whole = rows(job(spark, odd_dir))
    assert first < len(whole)
    assert same_rows(rows(second), whole) is None


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
@pytest.mark.parametrize("name", ["dedupe_fuel_purchases", "ingest_delivery_events", "ingest_safety_incidents"])
def test_merging_again_changes_nothing_in_any_time_zone(spark, odd_dir, scratch, name, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        first = rows(getattr(jobs, name)(spark, odd_dir, target=scratch))
        assert same_rows(rows(getattr(jobs, name)(spark, odd_dir, target=scratch)), first) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _landing(spark, source_dir, scratch, name, pieces):
    """Write a feed table as ``pieces`` files in arrival order; return their paths."""
    df = FleetTables(spark, source_dir).table(name)
    order = "recorded_at" if name == "delivery_events" else "purchase_time"
    # A test helper over a few thousand rows: one ordered window is fine here.
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order, *df.columns)))
    paths = []
    for i in range(1, pieces + 1):
        path = f"{scratch}/landing-{i}"
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(path, landing):
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.rename(os.path.join(path, f), os.path.join(landing, os.path.basename(path) + "-" + f))


def test_stream_resumes_after_stop(spark, odd_dir, scratch):
    pieces = _landing(spark, odd_dir, scratch, "delivery_events", 4)
    landing = f"{scratch}/inbox"
    root = f"{scratch}/stream"
    for p in pieces[:2]:
        _move_in(p, landing)
    feed = stream_feeds.read_feed_folder(spark, landing, "delivery_events")
    stream_jobs.stream_delivery_events(spark, feed, root)  # first run stops when caught up
    for p in pieces[2:]:
        _move_in(p, landing)
    feed = stream_feeds.read_feed_folder(spark, landing, "delivery_events")
    result = stream_jobs.stream_delivery_events(spark, feed, root)
    expected = jobs.upsert_delivery_events(spark, odd_dir)
    assert same_rows(rows(result), rows(expected)) is None


STREAMS = {
    "stream_on_time_rate_hourly": "delivery_events",
    "stream_event_arrival_lag": "delivery_events",
    "stream_late_delivery_alerts": "delivery_events",
    "stream_open_loads_by_customer": "delivery_events",
    "stream_fuel_spend_by_truck_day": "fuel_purchases",
    "stream_stalled_load_alerts": "delivery_events",
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_match_reference_across_restarts(spark, odd_dir, scratch, name):
    landing, root = f"{scratch}/inbox", f"{scratch}/stream"
    more = [FleetTables(spark, odd_dir).loads] if name == "stream_open_loads_by_customer" else []
    for p in _landing(spark, odd_dir, scratch, STREAMS[name], 3):
        _move_in(p, landing)
        feed = stream_feeds.read_feed_folder(spark, landing, STREAMS[name], files_per_batch=1)
        result = getattr(stream_jobs, name)(spark, feed, *more, root)
    expected = duck_connection(odd_dir).sql(reference_sql(name)).fetchall()
    assert same_rows(rows(result), expected) is None


def test_validation_counts(spark, odd_dir):
    report = jobs.validate_fleet_tables(spark, odd_dir)
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in report.collect()}
    assert got[("trucks", "truck_id", "repeated_key")] == 0
    assert got[("fuel_purchases", "purchase_id", "repeated_key")] > 0
    assert got[("delivery_events", "scheduled_datetime", "unparseable_time")] > 0
    assert got[("truck_utilization_metrics", "utilization_rate", "out_of_range")] > 0
    assert ("loads", "route_id", "orphan") in got
    assert all(v >= 0 for v in got.values())


def test_report_run_resumes(spark, sf0001, scratch):
    tables = FleetTables(spark, sf0001)
    partial = run_fleet_reports(tables, scratch, only=REPORT_NAMES[:3])
    assert partial.count() == 3
    finished = run_fleet_reports(FleetTables(spark, sf0001), scratch)
    fresh = run_fleet_reports(FleetTables(spark, sf0001), f"{scratch}/other")
    assert sorted(rows(finished)) == sorted(rows(fresh))
    assert len(rows(finished)) == len(REPORT_NAMES)


def test_readers_find_the_latest_complete_export(spark, sf0001, scratch):
    with pytest.raises(FileNotFoundError):
        current_export(spark, scratch)
    first = jobs.export_delivery_master(spark, sf0001, target=scratch).count()
    found = current_export(spark, scratch)
    # An export that is still being written, or was stopped, has no mark of success.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/000000002")
    assert current_export(spark, scratch) == found
    second = jobs.export_delivery_master(spark, sf0001, target=scratch)
    assert current_export(spark, scratch).endswith("000000003")
    assert second.count() == first == jobs.master_dataset_per_delivery(spark, sf0001).count()
