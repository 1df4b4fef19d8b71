"""Collapsing resent and double-entered rows of the fuel and repair tables.

Rows sharing a ``purchase_id`` (or ``maintenance_id``) are exact copies, so
keeping any one of them is exact.  De-duplicating on the key alone shuffles
just by that key; the hot bulk-fuel truck does not matter here because the
shuffle key is the purchase, not the truck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FUEL_COLUMNS = ("purchase_id", "truck_id", "purchase_time", "gallons", "total_cost", "station_region")
REPAIR_COLUMNS = (
    "maintenance_id",
    "truck_id",
    "maintenance_date",
    "maintenance_type",
    "total_cost",
    "description",
)


def distinct_fuel_purchases(fuel: DataFrame) -> DataFrame:
    """One row per purchase_id; refunds, zero and null measures kept as they are."""
    return fuel.select(*FUEL_COLUMNS).dropDuplicates(["purchase_id"])


def distinct_maintenance_records(repairs: DataFrame, trucks: DataFrame) -> DataFrame:
    """One row per maintenance_id with ``known_truck`` set when the fleet list has the truck."""
    known = trucks.select("truck_id").distinct().withColumn("known_truck", F.lit(True))
    return (
        repairs.select(*REPAIR_COLUMNS)
        .dropDuplicates(["maintenance_id"])
        .join(known, "truck_id", "left")
        .select(*REPAIR_COLUMNS, F.coalesce("known_truck", F.lit(False)).alias("known_truck"))
    )


def known_truck_repairs(repairs: DataFrame) -> DataFrame:
    """Distinct repairs whose truck is in the fleet list."""
    return repairs.filter(F.col("known_truck"))
