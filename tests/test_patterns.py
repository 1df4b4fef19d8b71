"""Shifts, margins of error and states in force against plain versions of each."""

from __future__ import annotations
from datetime import datetime, timedelta
from itertools import combinations
from math import comb, log
from random import Random

import pytest
from pyspark.sql import functions as F
from fleetwise.operators.events import EVENT_COLUMNS
from fleetwise.plans import insights, patterns
from fleetwise.sources.tables import FleetTables


def plain_split(delays):
    """The best of all splits of a list of months, each a list of delays."""
    every = [d for month in delays for d in month]
    spread = lambda values: sum((v - sum(values) / len(values)) ** 2 for v in values)
    price = 3 * spread(every) / len(every) * log(len(every))
    splits = []
    for count in range(len(delays)):
        for cuts in combinations(range(1, len(delays)), count):
            starts = [0, *cuts]
            parts = [[d for month in delays[a:b] for d in month] for a, b in zip(starts, [*cuts, len(delays)])]
            splits.append((round(sum(map(spread, parts)) + price * len(parts), 6), len(starts), starts))
    return min(splits)[2]


def test_best_split_of_all():
    random, split = Random(4), patterns.period_splitter()
    found = set()
    for _ in range(150):
        level, delays = 0, []
        for _ in range(random.randint(1, 9)):
            level = random.choice([level, level, random.randint(-60, 60)])
            delays.append([level + random.randint(-15, 15) for _ in range(random.randint(1, 12))])
        starts = split([(len(m), sum(m), sum(d * d for d in m)) for m in delays])
        assert starts == plain_split(delays)
        found.add(len(starts))
    assert split([(3, 30, 300), (2, 20, 200)]) == [0] and split([(1, 5, 25)]) == [0]
    assert len(found) > 2


def deliveries(spark, rows):
    """Current delivery events of made-up loads: load, scheduled month, minutes late, flag."""
    start = datetime(2024, 1, 15, 12)
    events = []
    for event, (load, month, late, flag) in enumerate(rows):
        planned = start.replace(month=month)
        events.append((event, load, 1, "Delivery", planned, None if late is None else planned + timedelta(minutes=late), flag, planned))
    kinds = ("long", "long", "long", "string", "timestamp_ntz", "timestamp_ntz", "string", "timestamp_ntz")
    return spark.createDataFrame(events, ", ".join(f"{c} {k}" for c, k in zip(EVENT_COLUMNS, kinds)))


def test_planted_shift_is_found_and_none_in_noise(spark):
    random = Random(9)
    rows = [(1, month, random.randint(-20, 20) + (45 if month >= 7 else 0), "True") for month in range(1, 13) for _ in range(40)]
    rows += [(2, month, random.randint(-20, 20), "True") for month in range(1, 13) for _ in range(40)] + [(3, 5, 10, "True"), (1, 3, None, "True"), (9, 3, 500, "True")]
    loads = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (3, 1, 30), (9, 1, 90)], "load_id long, customer_id long, route_id long")
    routes = spark.createDataFrame([(10, "West"), (20, "West"), (30, "East"), (40, "East")], "route_id long, region string")
    found = sorted(map(tuple, patterns.route_delay_shifts(deliveries(spark, rows), loads, routes).collect()))
    assert [r[:5] for r in found] == [(10, 1, "2024-01", "2024-06", 240), (10, 2, "2024-07", "2024-12", 240), (20, 1, "2024-01", "2024-12", 480), (30, 1, "2024-05", "2024-05", 1)]
    assert 40 < found[1][6] < 50 and found[0][6] is None and found[3][5] == 10.0


def binomial_quantile(n, k, level):
    total = 0.0
    for successes in range(n + 1):
        total += comb(n, successes) * (k / n) ** successes * (1 - k / n) ** (n - successes)
        if total >= level:
            return 100 * successes / n
    return 100.0


def test_margins_lie_between_exact_quantiles(spark):
    random, rows, loads, on_time = Random(2), [], [], {}
    for customer in range(40):
        n = random.choice([6, 7, 12, 30, 150])
        on_time[customer] = n, random.randint(0, n)
        loads.append((customer, customer, 1))
        # A delay is 1 or 0 just as the flag is, so its mean has the same margins.
        rows += [(customer, 1, int(e < on_time[customer][1]), "True" if e < on_time[customer][1] else None) for e in range(n)]
    loads += [(99, 99, 1), (98, 98, 1)]
    rows += [(99, 1, 5, "True")] * 5 + [(98, 1, None, "False")] * 6
    current, loads = deliveries(spark, rows), spark.createDataFrame(loads, "load_id long, customer_id long, route_id long")
    found = {r.customer_id: r for r in patterns.customer_service_margins(current, loads).collect()}
    assert set(found) == {*on_time, 98}
    assert (found[98].pct_low, found[98].pct_high, found[98].delay_low) == (0.0, 0.0, None)
    for customer, (n, k) in on_time.items():
        row = found[customer]
        for low, high in ((row.pct_low, row.pct_high), (100 * row.delay_low, 100 * row.delay_high)):
            assert binomial_quantile(n, k, 0.01) - 1e-6 <= low <= binomial_quantile(n, k, 0.05) + 1e-6
            assert binomial_quantile(n, k, 0.95) - 1e-6 <= high <= binomial_quantile(n, k, 0.99) + 1e-6
    again = patterns.customer_service_margins(current.repartition(7), loads).collect()
    assert {r.customer_id: r for r in again} == found


@pytest.fixture(scope="module")
def states(spark):
    random, start = Random(1), datetime(2024, 1, 1)
    moment = lambda: start + timedelta(hours=random.randrange(24 * 40))
    # One key has most changes; another has none.
    changes = {(1 if n % 4 else n % 5, moment()): random.choice("abc") for n in range(900)}
    rows = [(n, random.choice([1, 1, 2, 3, 7, None]), random.choice([moment(), moment(), None])) for n in range(400)]
    frame = spark.createDataFrame([(*k, v) for k, v in changes.items()], "driver long, since timestamp_ntz, state string")
    return changes, rows, frame


def test_partial_dates_in_text_are_null(spark, scratch):
    with open(f"{scratch}/drivers.csv", "w") as out:
        out.write("driver_id,hire_date\n1,2024\n2,2024-2\n3,2024-02-03\n4,2024-02-30\n5, 2023-01-02 \n6,2023-01-02 04:05:06\n")
    rows = FleetTables(spark, scratch, fmt="csv").drivers.select("driver_id", F.col("hire_date").cast("string")).collect()
    assert dict(map(tuple, rows)) == {1: None, 2: None, 3: "2024-02-03", 4: None, 5: "2023-01-02", 6: "2023-01-02"}
    with open(f"{scratch}/fuel_purchases.csv", "w") as out:
        out.write("purchase_id,truck_id,purchase_time,gallons,total_cost,station_region\n1,1,2024-05,1,1,TX\n2,1,2024-05-06 07:08:09,1,1,TX\n3,1,2024-05-06,1,1,TX\n")
    times = FleetTables(spark, scratch, fmt="csv").fuel_purchases.select("purchase_id", F.col("purchase_time").cast("string")).collect()
    assert dict(map(tuple, times)) == {1: None, 2: "2024-05-06 07:08:09", 3: None}


def test_poisson_chances(spark):
    from math import exp, lgamma

    plain = lambda k, mean: 1 - sum(exp(i * log(mean) - mean - lgamma(i + 1)) for i in range(k)) if mean else float(k == 0)
    cases = [(0, 0.0), (2, 0.0), (0, 3.0), (1, 0.001), (5, 3.2), (3, 9.5), (21, 20.0), (25, 12.0), (900, 1000.0), (1100, 1000.0), (5000, 5000.0)]
    frame = spark.createDataFrame([(k, mean, n) for n, (k, mean) in enumerate(cases)], "k long, mean double, n int").orderBy("n")
    found = [r[0] for r in frame.select(insights.poisson_at_least(F.col("k"), F.col("mean"))).collect()]
    assert found == pytest.approx([plain(*case) for case in cases], abs=1e-8)
