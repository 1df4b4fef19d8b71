"""Loading the raw fleet tables.

``FleetTables`` is a lazy bundle: each attribute reads one table with its
declared schema the first time it is used, and derived inputs that many
reports share (the current tracking events, the de-duplicated fuel and
repair tables) are built once per bundle so one Spark plan can reuse them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DatetimeType, StringType

from fleetwise.sources.schemas import SCHEMAS


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location``: ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


# Whole dates and times.  A cast alone also takes a year, or a year and month.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


def typed_table(df: DataFrame, name: str) -> DataFrame:
    """Columns of table ``name`` with their declared types; a value that does not fit is null."""
    columns = []
    for field in SCHEMAS[name].fields:
        value = F.col(field.name)
        if isinstance(df.schema[field.name].dataType, StringType) and not isinstance(field.dataType, StringType):
            value = F.trim(value)
            if isinstance(field.dataType, DatetimeType):
                shape = value.rlike(TIME_TEXT)
                value = F.when(shape | value.rlike(DATE_TEXT) if isinstance(field.dataType, DateType) else shape, value)
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*columns)


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` is ``parquet`` (a file or folder at ``<location>/<name>.parquet``),
    another Spark file format rooted the same way (``<location>/<name>.<fmt>``),
    or ``table`` for a catalog table ``<location>.<name>``.  CSV fields may hold line
    breaks; without any (``multi_line=False``), Spark can split large files over tasks.
    """
    if fmt == "table":
        df = spark.table(f"{location}.{name}")
        return typed_table(df, name)
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        text = spark.read.option("header", "true").option("escape", '"').option("multiLine", multi_line).csv(path)
        return typed_table(text, name)
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


class FleetTables:
    """The eleven raw tables of one extract, plus shared derived inputs."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "FleetTables":
        """A bundle over DataFrames already in hand (tests, notebooks)."""
        bundle = cls(spark, location="")
        bundle._frames.update(frames)
        return bundle

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.location, name, self.fmt)
        return self._frames[name]

    @property
    def trucks(self) -> DataFrame:
        return self.table("trucks")

    @property
    def drivers(self) -> DataFrame:
        return self.table("drivers")

    @property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @property
    def loads(self) -> DataFrame:
        return self.table("loads")

    @property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @property
    def delivery_events(self) -> DataFrame:
        return self.table("delivery_events")

    @property
    def truck_metrics(self) -> DataFrame:
        return self.table("truck_utilization_metrics")

    @property
    def driver_metrics(self) -> DataFrame:
        return self.table("driver_monthly_metrics")

    @property
    def fuel_purchases(self) -> DataFrame:
        return self.table("fuel_purchases")

    @property
    def maintenance_records(self) -> DataFrame:
        return self.table("maintenance_records")

    @property
    def safety_incidents(self) -> DataFrame:
        return self.table("safety_incidents")

    # Derived inputs shared by many reports -------------------------------

    @cached_property
    def current_events(self) -> DataFrame:
        """Latest typed version of every tracking event (see ``operators.events``)."""
        from fleetwise.operators.events import latest_events, typed_rows

        return latest_events(typed_rows(self.delivery_events))

    @cached_property
    def fuel(self) -> DataFrame:
        """Fuel purchases with resent card transactions collapsed."""
        from fleetwise.operators.dedupe import distinct_fuel_purchases

        return distinct_fuel_purchases(self.fuel_purchases)

    @cached_property
    def repairs(self) -> DataFrame:
        """Repair invoices with double entries removed, flagged by known truck."""
        from fleetwise.operators.dedupe import distinct_maintenance_records

        return distinct_maintenance_records(self.maintenance_records, self.trucks)
