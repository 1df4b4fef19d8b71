"""Learned models: held-out quality against baselines, and structural checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetwise import jobs
from fleetwise.plans import models
from fleetwise.sources.tables import FleetTables


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_clusters_assign_nearest_center(spark, sf001):
    rows = jobs.truck_usage_clusters(spark, sf001).collect()
    again = jobs.truck_usage_clusters(spark, sf001).collect()
    assert sorted((r.truck_id, r.cluster) for r in rows) == sorted((r.truck_id, r.cluster) for r in again)
    assert len({r.cluster for r in rows}) <= 4
    assert len(rows) == FleetTables(spark, sf001).trucks.count()
    # Brute force: recompute standardized features and check the nearest center.
    feats = [(r.avg_utilization, r.avg_downtime_hours, r.avg_maintenance_cost) for r in rows]
    cols = list(zip(*feats))
    means = [sum(v for v in c if v is not None) / sum(1 for v in c if v is not None) for c in cols]
    filled = [[m if v is None else v for v, m in zip(f, means)] for f in feats]
    fcols = list(zip(*filled))
    fmeans = [sum(c) / len(c) for c in fcols]
    sds = [math.sqrt(sum((v - m) ** 2 for v in c) / (len(c) - 1)) for c, m in zip(fcols, fmeans)]
    scaled = [[(v - m) / s for v, m, s in zip(f, fmeans, sds)] for f in filled]
    centers = {}
    for r, x in zip(rows, scaled):
        centers.setdefault(r.cluster, []).append(x)
    centroid = {c: [sum(col) / len(col) for col in zip(*xs)] for c, xs in centers.items()}
    for r, x in zip(rows, scaled):
        dist = {c: math.dist(x, m) for c, m in centroid.items()}
        assert dist[r.cluster] <= min(dist.values()) + 1e-6


def test_late_classifier_beats_rule_on_held_out(spark, sf01):
    predictions = models.late_delivery_classifier(FleetTables(spark, sf01))
    scores = models.classifier_evaluation(predictions)
    assert scores["model_auc"] > 0.5
    assert scores["model_auc"] > scores["rule_auc"]
    assert predictions.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0


def test_forecast_beats_trailing_mean(spark, sf01):
    scores = models.forecast_evaluation(FleetTables(spark, sf01))
    assert scores["model_rmse"] < scores["baseline_rmse"]
    out = jobs.maintenance_cost_forecast(spark, sf01)
    assert out.count() == out.select("truck_id").distinct().count() == FleetTables(spark, sf01).trucks.count()
    assert out.select("forecast_month").distinct().count() == 1 and out.where("forecast_cost IS NULL").isEmpty()


def test_damage_risk_covers_all_trucks_at_the_observed_rate(spark, sf01):
    """The extracts show no sign of who will have damage, so only the level can be right."""
    tables = FleetTables(spark, sf01)
    base_rate = models.truck_quarter_panel(tables).agg(F.avg("damage_next")).first()[0]
    out = jobs.equipment_damage_risk_model(spark, sf01)
    assert 0 < base_rate < 1
    assert abs(out.agg(F.avg("damage_probability")).first()[0] - base_rate) < 0.05
    assert out.count() == out.select("truck_id").distinct().count() == tables.trucks.count()
    assert out.select("quarter_start").distinct().count() == 1


def test_damage_model_finds_a_planted_cause(spark, sf01):
    """Where old trucks have the damage, held-out quarters must be ranked far better than by chance."""
    real = FleetTables(spark, sf01)
    old = real.trucks.where("acquisition_date < date'2017-01-01'").select("truck_id")
    months = spark.sql("SELECT explode(sequence(date'2022-02-01', date'2024-11-01', interval 3 month)) AS day")
    incidents = old.crossJoin(months).select(
        "truck_id", F.date_format("day", "yyyy-MM-dd 08:00:00").alias("incident_date"), F.lit("Equipment Damage").alias("incident_type")
    )
    planted = FleetTables.from_frames(
        spark, safety_incidents=incidents, **{n: real.table(n) for n in ("trucks", "truck_utilization_metrics", "maintenance_records")}
    )
    assert models.damage_model_evaluation(planted)["model_auc"] > 0.9


def test_features_do_not_see_the_future(spark, sf001):
    tables = FleetTables(spark, sf001)
    cut = "date'2024-01-01'"
    known = {n: tables.table(n) for n in ("trucks", "drivers", "routes", "loads", "trips", "delivery_events", "safety_incidents")}
    past = FleetTables.from_frames(
        spark, **known, **{n: tables.table(n).where(f"metric_month < {cut}") for n in ("truck_utilization_metrics", "driver_monthly_metrics")}
    )
    columns = ["event_id", *models.DELIVERY_NUMERIC]
    features = [models.delivery_features(t).where(f"delivery_month <= {cut}").select(*columns) for t in (tables, past)]
    assert features[0].exceptAll(features[1]).isEmpty() and not features[0].isEmpty()
