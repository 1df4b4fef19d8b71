"""Route network: shortest planned mileage between cities and route detours.

City names are matched trimmed and ignoring case.  Each planned route with
a known distance is a directed edge from origin to destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions import labels
from fleetwise.functions.numeric import rounded_ratio
from fleetwise.operators.graph import shortest_paths


def _exact_shortest(routes: DataFrame) -> DataFrame:
    edges = routes.filter(F.col("typical_distance_miles").isNotNull()).select(
        labels.city_key(F.col("origin_city")).alias("src"),
        labels.city_key(F.col("destination_city")).alias("dst"),
        F.col("typical_distance_miles").cast("decimal(20,2)").alias("weight"),
    )
    return shortest_paths(edges)


def route_network_shortest_miles(routes: DataFrame) -> DataFrame:
    """Least planned miles and fewest hops for every reachable ordered city pair."""
    return _exact_shortest(routes).select(
        F.col("src").alias("origin_city"),
        F.col("dst").alias("destination_city"),
        F.col("weight").cast("double").alias("shortest_miles"),
        F.col("hops").cast("int").alias("hops"),
    )


def route_detour_ratio(routes: DataFrame) -> DataFrame:
    """Each route's planned miles over the shortest chain of routes between its cities."""
    best = _exact_shortest(routes)
    known = routes.filter(F.col("typical_distance_miles").isNotNull()).select(
        "route_id",
        "typical_distance_miles",
        labels.city_key(F.col("origin_city")).alias("src"),
        labels.city_key(F.col("destination_city")).alias("dst"),
    )
    joined = known.join(best.select("src", "dst", F.col("weight").alias("shortest")), ["src", "dst"], "left")
    return joined.select(
        "route_id",
        F.col("typical_distance_miles").cast("double").alias("typical_distance_miles"),
        F.col("shortest").cast("double").alias("shortest_miles"),
        rounded_ratio(F.col("typical_distance_miles"), F.col("shortest"), 4).alias("detour_ratio"),
    )
