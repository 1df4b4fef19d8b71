"""Truck performance scoring and tiering.

Each truck-period (one row of the utilization metrics) is scored on
utilization, downtime and maintenance cost:

    score = 100 x round(0.5 u + 0.3 (1 - d / 168) + cost points, 3)

with u and d taken as 0 when unknown and nothing clamped.  Cost points are
0.20 for no or zero cost, 0.15 below $1,000, 0.10 below $5,000, else 0.05.
Tier A starts at 80 and tier B at 60, on the rounded score.

The score is computed exactly: the expression is one fraction over 168, and
it is rounded with integer arithmetic, so a value such as 0.7995 becomes
80.0 and tier A in every engine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions import labels
from fleetwise.functions.numeric import as_count, dec, rounded_decimal, rounded_ratio


@dataclass(frozen=True)
class ScoreRule:
    """Weights and thresholds of the truck score."""

    utilization_weight: str = "0.5"
    downtime_weight: str = "0.3"
    hours_per_period: int = 168
    tier_a_from: int = 80
    tier_b_from: int = 60


RULE = ScoreRule()

TIER_COLUMNS = (
    "truck_id",
    "make",
    "model_year",
    "utilization_rate",
    "downtime_hours",
    "maintenance_cost",
    "performance_score",
    "performance_tier",
)


def cost_points(cost: Column) -> Column:
    """Maintenance cost band points, first match wins."""
    return (
        F.when(cost.isNull() | (cost == 0), dec("0.20"))
        .when(cost < 1000, dec("0.15"))
        .when(cost < 5000, dec("0.10"))
        .otherwise(dec("0.05"))
    )


def cost_points_of_mean(total: Column, count: Column) -> Column:
    """Cost band points of a mean cost given as an exact sum and count."""
    return (
        F.when((count == 0) | (total == 0), dec("0.20"))
        .when(total < count * 1000, dec("0.15"))
        .when(total < count * 5000, dec("0.10"))
        .otherwise(dec("0.05"))
    )


def tier_of(score: Column, rule: ScoreRule = RULE) -> Column:
    """Tier label from a rounded score."""
    return (
        F.when(score >= rule.tier_a_from, F.lit(labels.TIER_A))
        .when(score >= rule.tier_b_from, F.lit(labels.TIER_B))
        .otherwise(F.lit(labels.TIER_C))
    )


def score_tenths(utilization: Column, downtime: Column, points: Column, rule: ScoreRule = RULE) -> Column:
    """The rounded score in tenths of a point, as an exact decimal.

    0.5 u + 0.3 (1 - d/168) + p == (84 u + 168 (0.3 + p) - 0.3 d) / 168.
    """
    h = rule.hours_per_period
    u = F.coalesce(utilization, dec(0))
    d = F.coalesce(downtime, dec(0))
    uw, dw = dec(rule.utilization_weight), dec(rule.downtime_weight)
    numerator = (uw * h) * u + (dw + points) * h - dw * d
    return rounded_decimal(numerator * 1000, dec(h), 0)


def _scored_periods(trucks: DataFrame, metrics: DataFrame, rule: ScoreRule = RULE) -> DataFrame:
    """Tier rows plus ``score_tenths`` (exact) for downstream means."""
    joined = trucks.select("truck_id", "make", "model_year").join(
        metrics.select("truck_id", "utilization_rate", "downtime_hours", "maintenance_cost"),
        "truck_id",
        "left",
    )
    tenths = score_tenths(F.col("utilization_rate"), F.col("downtime_hours"), cost_points(F.col("maintenance_cost")), rule)
    scored = joined.withColumn("score_tenths", tenths)
    score = (F.col("score_tenths") / 10).cast("double")
    return scored.select(
        "truck_id",
        "make",
        "model_year",
        F.col("utilization_rate").cast("double").alias("utilization_rate"),
        F.col("downtime_hours").cast("double").alias("downtime_hours"),
        F.col("maintenance_cost").cast("double").alias("maintenance_cost"),
        score.alias("performance_score"),
        tier_of(F.col("score_tenths") / 10, rule).alias("performance_tier"),
        "score_tenths",
        F.col("utilization_rate").alias("_u"),
        F.col("downtime_hours").alias("_d"),
        F.col("maintenance_cost").alias("_c"),
    )


def truck_performance_tiers(trucks: DataFrame, metrics: DataFrame, rule: ScoreRule = RULE) -> DataFrame:
    """Score and tier for every stored metric row of a listed truck.

    Trucks with no metric row get one row with null measures (score 50.0).
    Restated months appear once per stored report, as stored.
    """
    return _scored_periods(trucks, metrics, rule).select(*TIER_COLUMNS)


def tier_distribution(trucks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rows, share of all rows and average measures per performance tier."""
    per_tier = _scored_periods(trucks, metrics).groupBy("performance_tier").agg(
        F.count(F.lit(1)).alias("truck_count"),
        F.sum("_u").alias("su"),
        F.count("_u").alias("nu"),
        F.sum("_d").alias("sd"),
        F.count("_d").alias("nd"),
        F.sum("_c").alias("sc"),
        F.count("_c").alias("nc"),
        F.sum("score_tenths").alias("sq"),
    )
    # At most three rows: an unpartitioned window here is free.
    total = F.sum("truck_count").over(Window.partitionBy())
    return per_tier.select(
        "performance_tier",
        "truck_count",
        rounded_ratio(as_count(F.col("truck_count")) * 100, as_count(total), 2).alias("percentage"),
        rounded_ratio(F.col("su"), as_count(F.col("nu")), 3).alias("avg_utilization"),
        rounded_ratio(F.col("sd"), as_count(F.col("nd")), 1).alias("avg_downtime"),
        rounded_ratio(F.col("sc"), as_count(F.col("nc")), 2).alias("avg_maintenance_cost"),
        rounded_ratio(F.col("sq"), as_count(F.col("truck_count")) * 10, 1).alias("avg_score"),
    )


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject), so no
    global sort runs; the window then numbers at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_scored_trucks(trucks: DataFrame, metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-scoring truck-periods, best first, numbered by position."""
    tiers = truck_performance_tiers(trucks, metrics)
    order = [F.col("performance_score").desc()] + [
        F.col(c).asc_nulls_first() for c in TIER_COLUMNS if c != "performance_score"
    ]
    ranked = _ranked(tiers, order, n)
    return ranked.select(F.col("position").cast("int").alias("position"), *TIER_COLUMNS)


TOP_BOTTOM_COLUMNS = (
    "truck_id",
    "make",
    "model_year",
    "performance_score",
    "utilization_rate",
    "performance_tier",
)


def top_bottom_performers(trucks: DataFrame, metrics: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best truck-periods and the ``n`` worst scoring above zero."""
    tiers = truck_performance_tiers(trucks, metrics).select(*TOP_BOTTOM_COLUMNS)
    rest = [F.col(c).asc_nulls_first() for c in TOP_BOTTOM_COLUMNS if c != "performance_score"]
    top = _ranked(tiers, [F.col("performance_score").desc()] + rest, n).withColumn(
        "category", F.lit("TOP 5 PERFORMERS" if n == 5 else f"TOP {n} PERFORMERS")
    )
    bottom = _ranked(
        tiers.filter(F.col("performance_score") > 0), [F.col("performance_score").asc()] + rest, n
    ).withColumn("category", F.lit("BOTTOM 5 PERFORMERS" if n == 5 else f"BOTTOM {n} PERFORMERS"))
    cols = ["category", F.col("position").cast("int").alias("position"), *TOP_BOTTOM_COLUMNS]
    return top.select(*cols).unionByName(bottom.select(*cols))


def tier_maintenance_efficiency(trucks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Maintenance cost range and utilization per $1,000 of maintenance, by tier."""
    scored = _scored_periods(trucks, metrics)
    eligible = (F.col("_c") > 0) & F.col("_u").isNotNull()
    ratio = F.when(eligible, rounded_decimal(F.col("_u") * 1000, F.col("_c"), 8))
    return (
        scored.withColumn("_ratio", ratio)
        .groupBy("performance_tier")
        .agg(
            F.sum("_c").alias("sc"),
            F.count("_c").alias("nc"),
            F.min("_c").alias("min_c"),
            F.max("_c").alias("max_c"),
            F.sum("_u").alias("su"),
            F.count("_u").alias("nu"),
            F.sum("_ratio").alias("sr"),
            F.count("_ratio").alias("nr"),
        )
        .select(
            "performance_tier",
            rounded_ratio(F.col("sc"), as_count(F.col("nc")), 2).alias("avg_maintenance_cost"),
            F.col("min_c").cast("double").alias("min_maintenance_cost"),
            F.col("max_c").cast("double").alias("max_maintenance_cost"),
            rounded_ratio(F.col("su"), as_count(F.col("nu")), 3).alias("avg_utilization"),
            rounded_ratio(F.col("sr"), as_count(F.col("nr")), 3).alias("utilization_per_1000_dollars"),
        )
    )


def truck_metric_means(metrics: DataFrame) -> DataFrame:
    """Per truck: exact sums and counts of its non-null stored metric values."""
    return metrics.groupBy("truck_id").agg(
        F.sum("utilization_rate").alias("su"),
        F.count("utilization_rate").alias("nu"),
        F.sum("downtime_hours").alias("sd"),
        F.count("downtime_hours").alias("nd"),
        F.sum("maintenance_cost").alias("sc"),
        F.count("maintenance_cost").alias("nc"),
    )


def truck_tiers_per_truck(trucks: DataFrame, metrics: DataFrame, rule: ScoreRule = RULE) -> DataFrame:
    """One score and tier per truck from its mean utilization, downtime and cost.

    Metrics are aggregated per truck before the join, so the join is
    one-to-one.  The score of the means is exact: with u = Su/nu and
    d = Sd/nd the whole expression is one fraction over 168 nu nd.
    """
    means = truck_metric_means(metrics)
    joined = trucks.select("truck_id", "make", "model_year").join(means, "truck_id", "left")
    h = rule.hours_per_period
    nu = F.greatest(F.coalesce(F.col("nu"), F.lit(0)), F.lit(1)).cast("decimal(12,0)")
    nd = F.greatest(F.coalesce(F.col("nd"), F.lit(0)), F.lit(1)).cast("decimal(12,0)")
    su = F.coalesce(F.col("su"), dec(0))
    sd = F.coalesce(F.col("sd"), dec(0))
    nc = F.coalesce(F.col("nc"), F.lit(0)).cast("decimal(12,0)")
    points = cost_points_of_mean(F.coalesce(F.col("sc"), dec(0)), nc)
    uw, dw = dec(rule.utilization_weight), dec(rule.downtime_weight)
    numerator = (uw * h) * su * nd + (dw + points) * h * nu * nd - dw * sd * nu
    tenths = rounded_decimal(numerator * 1000, dec(h) * nu * nd, 0)
    return joined.select(
        "truck_id",
        "make",
        "model_year",
        F.when(F.col("nu") > 0, F.col("su").cast("double") / F.col("nu")).alias("utilization_rate"),
        F.when(F.col("nd") > 0, F.col("sd").cast("double") / F.col("nd")).alias("downtime_hours"),
        F.when(F.col("nc") > 0, F.col("sc").cast("double") / F.col("nc")).alias("maintenance_cost"),
        (tenths / 10).cast("double").alias("performance_score"),
        tier_of(tenths / 10, rule).alias("performance_tier"),
    )


def maintenance_performance_correlation(trucks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Pearson correlation of maintenance cost with utilization and with score.

    The second correlation is partly circular: cost is an input of the score.
    A correlation is null with fewer than two rows or a constant side.
    """
    scored = _scored_periods(trucks, metrics)
    c = F.col("_c").cast("double")
    u = F.col("_u").cast("double")
    s = F.col("performance_score")
    both = F.col("_c").isNotNull() & F.col("_u").isNotNull()
    has_c = F.col("_c").isNotNull()

    def guarded(cond: Column, x: Column, y: Column, name: str) -> list[Column]:
        xs, ys = F.when(cond, x), F.when(cond, y)
        return [
            F.corr(xs, ys).alias(f"{name}_corr"),
            F.count(F.when(cond, 1)).alias(f"{name}_n"),
            (F.min(xs) < F.max(xs)).alias(f"{name}_vx"),
            (F.min(ys) < F.max(ys)).alias(f"{name}_vy"),
        ]

    agg = scored.agg(*guarded(both, c, u, "cu"), *guarded(has_c, c, s, "cs"))

    def out(name: str) -> Column:
        ok = (F.col(f"{name}_n") >= 2) & F.col(f"{name}_vx") & F.col(f"{name}_vy")
        return F.when(ok, F.col(f"{name}_corr"))

    return agg.select(
        out("cu").alias("cost_utilization_corr"),
        out("cs").alias("cost_score_corr"),
        F.col("cu_n").alias("pairs_utilization"),
        F.col("cs_n").alias("pairs_score"),
    )


def truck_metric_conflicts(metrics: DataFrame) -> DataFrame:
    """Truck-months reported more than once, with how their reports differ."""
    version = F.struct("utilization_rate", "downtime_hours", "maintenance_cost")
    return (
        metrics.groupBy("truck_id", "metric_month")
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            # A struct is never null itself, so triples with null fields are
            # counted, and grouping compares null fields as equal.
            F.count_distinct(version).alias("distinct_versions"),
            F.min("utilization_rate").alias("min_utilization"),
            F.max("utilization_rate").alias("max_utilization"),
        )
        .filter(F.col("report_count") > 1)
    )
