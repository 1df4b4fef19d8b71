"""Patterns in the fleet's history: survival between repairs, conditions of late deliveries,
lasting shifts of a route's delays and margins of error of customers' service levels.

Spark aggregates the history to a few rows for each truck, route or customer.  Only the
search for shifts and the resampling of customers then run in Python, on those rows, in
functions that Spark sends along: executors need not have this package.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions import labels, times
from fleetwise.functions.numeric import as_count, dec, rounded_ratio
from fleetwise.operators.dedupe import known_truck_repairs
from fleetwise.plans import risk, service
from fleetwise.sources.tables import FleetTables


def major_repair_survival_by_make(
    trucks: DataFrame, repairs: DataFrame, as_of: str | datetime | None = None, records_from: str = "2022-01-01", major_cost: int = 5000
) -> DataFrame:
    """The share of runs that go on after so many days, by make and by what began them.

    A run goes from a truck's purchase or a major repair to its next major repair.  Runs
    without one are cut off at ``as_of``: they count as going on until then, not after.
    """
    end = times.as_of_literal(as_of).cast("date")
    counts = lambda day: F.col(day).between(F.lit(records_from).cast("date"), F.date_sub(end, 1))
    majors = known_truck_repairs(repairs).where(counts("maintenance_date") & (F.col("total_cost") >= major_cost))
    majors = majors.select("truck_id", F.col("maintenance_date").alias("day"), F.lit("repair").alias("since")).distinct()
    bought = trucks.where(counts("acquisition_date")).select("truck_id", F.col("acquisition_date").alias("day"), F.lit("purchase").alias("since"))
    # A truck has at most one major repair a day, and a purchase comes before that day's.
    later = Window.partitionBy("truck_id").orderBy("day", "since").rowsBetween(1, Window.unboundedFollowing)
    repaired = F.min(F.when(F.col("since") == "repair", F.col("day"))).over(later)
    runs = bought.union(majors).select("truck_id", "day", "since", repaired.alias("repaired"))
    runs = runs.join(trucks.select("truck_id", labels.make_group(F.col("make")).alias("make")), "truck_id")
    lengths = runs.groupBy("make", "since", F.datediff(F.coalesce("repaired", end), "day").alias("days")).agg(
        F.count("*").alias("stopped"), F.count("repaired").alias("ended")
    )
    # One row for each number of days from here on.
    group = Window.partitionBy("make", "since").orderBy("days")
    lasted = F.sum("stopped").over(group.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = lengths.withColumn("runs", lasted).where("ended > 0")
    return steps.select("make", "since", "days", "runs", "ended", F.product(1 - F.col("ended") / F.col("runs")).over(group).alias("share_running"))


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt by ``key`` over all tasks, however small they are, for work that is long for its input."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


CONDITIONS = ("time_of_day_risk", "driver_risk", "truck_risk", "route_distance_risk", "seasonal_risk", "region", "make")


def late_delivery_conditions(tables: FleetTables, as_of: str | datetime | None = None, min_share: str = "0.01") -> DataFrame:
    """Late deliveries for every set of conditions that holds for at least ``min_share`` of all deliveries.

    Deliveries are counted once for each full combination of conditions, of which there are
    a few thousand at most; counts of smaller sets come from those.
    """
    scored = risk.scored_deliveries_with_inputs(tables, as_of)
    scored = scored.join(tables.routes.select("route_id", "region"), "route_id")
    scored = scored.join(tables.trucks.select("truck_id", labels.make_group(F.col("make")).alias("make")), "truck_id", "left")
    full = scored.groupBy(*CONDITIONS).agg(F.count("*").alias("n"), F.count_if(F.col("on_time_flag") == 0).alias("late"))
    sets = full.cube(*CONDITIONS).agg(F.sum("n").alias("deliveries"), F.sum("late").alias("late_deliveries"), F.grouping_id().alias("left_out"))
    held = [(F.getbit("left_out", F.lit(len(CONDITIONS) - 1 - place)) == 0, F.col(name)) for place, name in enumerate(CONDITIONS)]
    # An unknown make is no condition.
    known = [F.when(~used | value.isNotNull(), True) for used, value in held]
    parts = [F.when(used, F.concat(F.lit(f"{name}="), value)) for name, (used, value) in zip(CONDITIONS, held)]
    every = 2 ** len(CONDITIONS) - 1
    total = sets.where(F.col("left_out") == every).select(F.col("deliveries").alias("all_deliveries"), F.col("late_deliveries").alias("all_late"))
    sets = sets.where((F.col("left_out") != every) & F.concat(*[k.cast("string") for k in known]).isNotNull())
    late, count = as_count(F.col("late_deliveries")), as_count(F.col("deliveries"))
    return sets.crossJoin(F.broadcast(total)).where(F.col("deliveries") >= F.col("all_deliveries") * dec(min_share)).select(
        F.concat_ws("; ", *parts).alias("conditions"),
        "deliveries",
        "late_deliveries",
        rounded_ratio(late * 100, count, 2).alias("late_rate_pct"),
        rounded_ratio((late * F.col("all_deliveries")).cast("decimal(32,0)"), (count * F.col("all_late")).cast("decimal(32,0)"), 4).alias("lift"),
    )


def period_splitter(strictness: float = 3.0):
    """A function that finds where a route's periods begin, as places in its list of months.

    Each month has its number of deliveries, the sum of their delays and that of the
    squared delays.  The split has the least sum of squared differences from the periods'
    means plus, for each period, ``strictness`` times the variance of all delays times the
    logarithm of their number.  Of equal splits the one with fewest periods, then with the
    earliest starts, is taken.
    """

    def split(months: list[tuple[int, int, int]]) -> list[int]:
        from itertools import accumulate
        from math import log

        n, total, squares = ([0, *accumulate(column)] for column in zip(*months))

        def spread(start: int, end: int) -> float:
            count, delay = n[end] - n[start], total[end] - total[start]
            # Whole numbers up to the division, so that nothing cancels out.
            return (count * (squares[end] - squares[start]) - delay * delay) / count

        whole = spread(0, len(months))
        price, equal = strictness * whole / n[-1] * log(n[-1]), whole * 1e-12
        best = [(0.0, [])]
        for end in range(1, len(months) + 1):
            found = None
            for start in range(end):
                cost, starts = best[start][0] + spread(start, end) + price, [*best[start][1], start]
                if found is None or cost < found[0] - equal or cost <= found[0] + equal and (len(starts), starts) < (len(found[1]), found[1]):
                    found = cost, starts
            best.append(found)
        return best[-1][1]

    return split


def route_delay_shifts(current: DataFrame, loads: DataFrame, routes: DataFrame) -> DataFrame:
    """Periods of successive months in which each route's deliveries ran alike, and how each differs from the one before."""
    delay = times.minutes_between(F.col("scheduled_datetime"), F.col("actual_datetime"))
    timed = service.routed_deliveries(current, loads, routes).select("route_id", times.report_month(F.col("scheduled_datetime")).alias("month"), delay.alias("delay"))
    months = timed.where("delay IS NOT NULL").groupBy("route_id", "month").agg(
        F.count("*").alias("n"), F.sum("delay").alias("total"), F.sum(as_count(F.col("delay") * F.col("delay"))).alias("squares")
    )
    split = period_splitter()

    def periods(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["month"])
        starts = split([(r["n"], r["total"], int(r["squares"])) for r in rows])
        parts = [rows[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pa.table(
            {
                "route_id": pa.array([p[0]["route_id"] for p in parts], pa.int64()),
                "period": pa.array(range(1, len(parts) + 1), pa.int32()),
                "first_month": [p[0]["month"] for p in parts],
                "last_month": [p[-1]["month"] for p in parts],
                "deliveries": pa.array([sum(r["n"] for r in p) for p in parts], pa.int64()),
                "total": pa.array([sum(r["total"] for r in p) for p in parts], pa.int64()),
            }
        )

    # A route has one row a month.
    found = dealt(months, "route_id").groupBy("route_id").applyInArrow(periods, "route_id long, period int, first_month string, last_month string, deliveries long, total long")
    before = lambda column: as_count(F.lag(column).over(Window.partitionBy("route_id").orderBy("period")))
    n, total = as_count(F.col("deliveries")), as_count(F.col("total"))
    change = (total * before("deliveries") - before("total") * n).cast("decimal(32,0)")
    return found.select(
        "route_id",
        "period",
        "first_month",
        "last_month",
        "deliveries",
        rounded_ratio(total, n, 1).alias("avg_delay_minutes"),
        rounded_ratio(change, (n * before("deliveries")).cast("decimal(32,0)"), 1).alias("change_minutes"),
    )


def customer_service_margins(current: DataFrame, loads: DataFrame, more_than: int = 5, resamples: int = 4000, seed: int = 7) -> DataFrame:
    """95 % margins of each customer's share on time and mean delay, by resampling their events.

    Events are first counted for each customer, delay in minutes and flag, so that the largest
    customer too is a few thousand rows.  Draws depend on ``seed`` and the customer alone.
    """
    levels = service.customer_service_levels(current, loads, more_than)
    delay = times.minutes_between(F.col("scheduled_datetime"), F.col("actual_datetime")).alias("delay")
    events = current.join(loads.select("load_id", "customer_id"), "load_id")
    counts = events.groupBy("customer_id", delay).agg(F.count("*").alias("n"), F.count_if(F.col("on_time_flag") == "True").alias("on_time"))
    counts = counts.join(levels.select("customer_id"), "customer_id", "left_semi")

    def margins(group: pa.Table) -> pa.Table:
        import numpy as np

        customer = group["customer_id"][0].as_py()
        random = np.random.default_rng([seed, customer % 2**64])
        group = group.sort_by("delay")
        n, on_time = int(sum(group["n"].to_pylist())), sum(group["on_time"].to_pylist())
        ends = lambda drawn: np.sort(drawn)[[resamples * 25 // 1000, resamples * 975 // 1000]].tolist()
        found = ends(100 * random.binomial(n, on_time / n, resamples) / n)
        timed = group.filter(group["delay"].is_valid())
        delays, counts = timed["delay"].to_numpy(), timed["n"].to_numpy()
        drawn, total = [], int(counts.sum())
        # Single events are drawn where they are few, else how often each delay comes up.
        single = total < 16 * len(delays)
        every = np.repeat(delays, counts) if single else None
        step = max(1, 1_000_000 // max(1, total if single else len(delays)))
        for at in range(0, resamples if total else 0, step):
            size = min(step, resamples - at)
            if single:
                drawn.append(every[random.integers(0, total, (size, total))].mean(axis=1))
            else:
                drawn.append(random.multinomial(total, counts / total, size) @ delays / total)
        found += ends(np.concatenate(drawn)) if total else [None, None]
        names = ("pct_low", "pct_high", "delay_low", "delay_high")
        return pa.table({"customer_id": pa.array([customer], pa.int64())} | {c: pa.array([v], pa.float64()) for c, v in zip(names, found)})

    found = dealt(counts, "customer_id").groupBy("customer_id").applyInArrow(margins, "customer_id long, pct_low double, pct_high double, delay_low double, delay_high double")
    return levels.join(found, "customer_id").select(
        "customer_id", "service_level_pct", "pct_low", "pct_high", "avg_delay_for_customer", "delay_low", "delay_high"
    )
