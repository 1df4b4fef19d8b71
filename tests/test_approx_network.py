"""Sketches, sampling, outliers and the route network against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from fleetwise import jobs
from fleetwise.plans import reference_sql
from tests.compare import duck_connection, same_rows

CURRENT_DELIVERIES = reference_sql("stream_on_time_rate_hourly").split("SELECT date_trunc")[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_percentiles_within_rank_tolerance(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = {r.route_id: r for r in jobs.approx_delay_percentiles_by_route(spark, source).collect()}
    con = duck_connection(source)
    sql = CURRENT_DELIVERIES + """
        SELECT l.route_id, list(e.delay_minutes ORDER BY e.delay_minutes)
        FROM current_deliveries e JOIN loads l ON e.load_id = l.load_id JOIN routes r ON l.route_id = r.route_id
        WHERE e.actual_datetime IS NOT NULL GROUP BY 1"""
    exact = dict(con.sql(sql).fetchall())
    assert set(got) == set(exact)
    for route, values in exact.items():
        n = len(values)
        row = got[route]
        assert row.deliveries == n
        slack = max(1, 0.01 * n)
        for p, v in ((0.5, row.p50_delay_minutes), (0.9, row.p90_delay_minutes)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_close_to_exact(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = {r.report_month: r for r in jobs.approx_distinct_customers_by_month(spark, source).collect()}
    sql = CURRENT_DELIVERIES + """
        SELECT strftime(e.scheduled_datetime, '%Y-%m'), count(*), count(DISTINCT l.customer_id)
        FROM current_deliveries e JOIN loads l ON e.load_id = l.load_id GROUP BY 1"""
    exact = {m: (n, d) for m, n, d in duck_connection(source).sql(sql).fetchall()}
    assert set(got) == set(exact)
    for month, (n, d) in exact.items():
        assert got[month].deliveries == n
        est = got[month].distinct_customers
        assert est == d if d < 100 else abs(est - d) <= 0.05 * d


def test_distinct_trucks_close_to_exact(spark, data_root):
    source = f"{data_root}/sf0.01"
    got = {(r.station_region, r.report_month): r for r in jobs.approx_distinct_trucks_by_region_month(spark, source).collect()}
    sql = """SELECT station_region, strftime(purchase_time, '%Y-%m'), count(DISTINCT purchase_id), count(DISTINCT truck_id)
             FROM fuel_purchases GROUP BY 1, 2"""
    exact = {(a, b): (n, d) for a, b, n, d in duck_connection(source).sql(sql).fetchall()}
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        assert got[key].purchases == n
        assert got[key].distinct_trucks == d if d < 100 else abs(got[key].distinct_trucks - d) <= 0.05 * d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuel_price_outliers_match_reference(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    actual = [tuple(r) for r in jobs.fuel_price_outliers(spark, source).collect()]
    expected = duck_connection(source).sql(reference_sql("fuel_price_outliers")).fetchall()
    assert same_rows(actual, expected, rel=1e-9, abs_tol=1e-9) is None


def _floyd_warshall(routes):
    best = {}
    for origin, dest, miles in routes:
        if miles is None:
            continue
        a, b = origin.strip().upper(), dest.strip().upper()
        if a == b:
            continue
        cand = (round(float(miles) * 100), 1)
        best[(a, b)] = min(best.get((a, b), cand), cand)
    cities = sorted({c for pair in best for c in pair})
    for k in cities:
        for i in cities:
            if (i, k) not in best:
                continue
            for j in cities:
                if i == j or (k, j) not in best:
                    continue
                w1, h1 = best[(i, k)]
                w2, h2 = best[(k, j)]
                cand = (w1 + w2, h1 + h2)
                if (i, j) not in best or cand < best[(i, j)]:
                    best[(i, j)] = cand
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shortest_miles_match_floyd_warshall(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    routes = duck_connection(source).sql("SELECT origin_city, destination_city, typical_distance_miles FROM routes").fetchall()
    expected = _floyd_warshall(routes)
    got = {(r.origin_city, r.destination_city): (round(r.shortest_miles * 100), r.hops)
           for r in jobs.route_network_shortest_miles(spark, source).collect()}
    assert got == expected


def test_detour_ratio_at_least_one(spark, sf0001):
    rows = jobs.route_detour_ratio(spark, sf0001).collect()
    assert rows
    for r in rows:
        if r.detour_ratio is not None:
            assert r.detour_ratio >= 1.0
            assert r.shortest_miles <= r.typical_distance_miles + 1e-9


def test_audit_sample_reproducible_and_stratified(spark, data_root):
    source = f"{data_root}/odd"
    first = sorted(tuple(r) for r in jobs.delivery_audit_sample(spark, source).collect())
    second = sorted(tuple(r) for r in jobs.delivery_audit_sample(spark, source).collect())
    assert first == second
    per_region = defaultdict(int)
    for r in jobs.delivery_audit_sample(spark, source).collect():
        per_region[r.region] += 1
        assert r.sampling_weight >= 1
    assert per_region and all(n == min(25, n) for n in per_region.values())
    assert all(n == 25 for n in per_region.values())
