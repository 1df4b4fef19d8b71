"""Streaming jobs: feed -> foreachBatch -> growing tables -> report.

Every job follows one pattern.  Spark's checkpoint records which input files each
micro-batch consumed; the batch function adds what is new to stored tables that
hold each message once, so a batch that Spark runs again after a stop or failure
adds only what is missing.  The current state of events is stored too, and a batch
updates only the months that it touches.  There is no watermark, because
corrections may arrive days late and still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType, TimestampNTZType

from fleetwise.functions import times
from fleetwise.functions.numeric import as_count, rounded_ratio
from fleetwise.operators.events import deliveries, typed_rows
from fleetwise.plans.feeds import TYPED_EVENT_SCHEMA, EventStore, FuelStore
from fleetwise.sources.store import GrowingTable, checkpoint_root, read_written


def run_stream(feed: DataFrame, root: str, process: Callable[[DataFrame, int], None], available_now: bool = True):
    """Run ``process`` on every micro-batch of ``feed``; with ``available_now`` stop when caught up."""
    checkpoint_root(feed.sparkSession)
    writer = feed.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingested_events(spark: SparkSession, feed: DataFrame, root: str, keep: tuple[str, ...] = ("current",)) -> EventStore:
    """The event store under ``root`` after all of the feed has been merged into it."""
    store = EventStore(spark, f"{root}/events", keep)
    run_stream(feed, root, lambda batch, _: store.merge_raw(batch) and None)
    return store


def stream_delivery_events(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Ingest the tracking feed and return the current state of its events."""
    return ingested_events(spark, feed, root).current()


def stream_on_time_rate_hourly(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Deliveries and on-time share per scheduled hour, from the latest event versions."""
    current = deliveries(ingested_events(spark, feed, root).current())
    counts = current.groupBy(F.date_trunc("hour", "scheduled_datetime").cast("timestamp_ntz").alias("window_start")).agg(
        F.count("*").alias("deliveries"), F.count_if(F.col("on_time_flag") == "True").alias("on_time")
    )
    return counts.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "deliveries",
        "on_time",
        rounded_ratio(as_count(F.col("on_time")) * 100, as_count(F.col("deliveries")), 2).alias("on_time_pct"),
    )


def stream_event_arrival_lag(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Messages per arrival day and how many arrived more than a day after the stop."""
    lag = times.seconds_between(F.col("actual_datetime"), F.col("recorded_at"))
    days = ingested_events(spark, feed, root, ()).messages().groupBy(F.to_date("recorded_at").alias("arrival_date"))
    return days.agg(
        F.count("*").alias("messages"),
        F.count("actual_datetime").alias("with_actual"),
        F.count_if(lag > 24 * 3600).alias("late_messages"),
        rounded_ratio(F.max(lag), as_count(F.lit(3600)), 2).alias("max_lag_hours"),
    )


ALERT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("load_id", LongType()),
        StructField("trip_id", LongType()),
        StructField("scheduled_datetime", TimestampNTZType()),
        StructField("actual_datetime", TimestampNTZType()),
        StructField("delay_minutes", LongType()),
        StructField("alert_recorded_at", TimestampNTZType()),
    ]
)


def stream_late_delivery_alerts(spark: SparkSession, feed: DataFrame, root: str, threshold_minutes: int = 120) -> DataFrame:
    """One alert per delivery with some version more than ``threshold_minutes`` late."""
    alerts = GrowingTable(spark, f"{root}/alerts", ALERT_SCHEMA, ("event_id", "alert_recorded_at"), "alert_recorded_at")

    def process(batch: DataFrame, _: int) -> None:
        delay = times.minutes_between(F.col("scheduled_datetime"), F.col("actual_datetime")).cast("long")
        late = deliveries(typed_rows(batch)).withColumns({"delay_minutes": delay, "alert_recorded_at": F.col("recorded_at")})
        alerts.merge(late.where(F.col("delay_minutes") > threshold_minutes).select(*ALERT_SCHEMA.names))

    run_stream(feed, root, process)
    # An earlier version that arrived later takes the place of the first alert.
    alert = F.min_by(F.struct(*[c for c in ALERT_SCHEMA.names if c != "event_id"]), "alert_recorded_at")
    return alerts.read().groupBy("event_id").agg(alert.alias("a")).select("event_id", "a.*")


STOP_SCHEMA = StructType([f for f in TYPED_EVENT_SCHEMA.fields if f.name not in ("scheduled_datetime", "on_time_flag")])
STALLED_SCHEMA = StructType(
    [StructField("load_id", LongType()), StructField("trip_id", LongType()), StructField("pickup_time", TimestampNTZType()), StructField("alert_at", TimestampNTZType())]
)
CLOCK_SCHEMA = StructType([StructField("batch", LongType()), StructField("recorded_at", TimestampNTZType())])


def stream_stalled_load_alerts(spark: SparkSession, feed: DataFrame, root: str, wait_hours: int = 96) -> DataFrame:
    """One alert per load picked up but not reported delivered ``wait_hours`` later.

    The clock is the latest arrival of a message so far.  A batch looks only at loads
    whose time can have run out since the batch before, and an alert once stored stays.
    """
    stops = GrowingTable(spark, f"{root}/stops", STOP_SCHEMA, ("event_id", "recorded_at"), "recorded_at")
    alerts = GrowingTable(spark, f"{root}/alerts", STALLED_SCHEMA, ("load_id",))
    wait = F.make_dt_interval(hours=F.lit(wait_hours))

    def process(batch: DataFrame, number: int) -> None:
        typed = typed_rows(batch)
        stops.merge(typed.where("event_type IN ('Pickup', 'Delivery') AND actual_datetime IS NOT NULL").select(*STOP_SCHEMA.names))
        typed.agg(F.lit(number).cast("long").alias("batch"), F.max("recorded_at").alias("recorded_at")).write.mode("append").parquet(f"{root}/clock")
        clock = read_written(spark, f"{root}/clock", CLOCK_SCHEMA).where(F.col("batch") <= number)
        # As text, so that times without a zone stay as they are.
        before, now = clock.agg(
            F.max(F.when(F.col("batch") < number, F.col("recorded_at"))).cast("string"), F.max("recorded_at").cast("string")
        ).first()
        before, now = (F.lit(time).cast("timestamp_ntz") for time in (before, now))
        pickup, told = F.col("event_type") == "Pickup", stops.read()
        due = told.where(pickup & (before.isNull() | (F.col("recorded_at") >= before) | (F.col("actual_datetime") >= before - wait)))
        first = F.struct("recorded_at", "event_id", "trip_id", "actual_datetime")
        loads = told.join(due.select("load_id").distinct(), "load_id", "left_semi").groupBy("load_id").agg(
            F.min(F.when(pickup, first)).alias("pickup"), F.min(F.when(~pickup, F.col("recorded_at"))).alias("delivered")
        )
        alert = F.greatest(F.col("pickup.actual_datetime") + wait, F.col("pickup.recorded_at"))
        loads = loads.select("load_id", "pickup.trip_id", F.col("pickup.actual_datetime").alias("pickup_time"), alert.alias("alert_at"), "delivered")
        alerts.merge(loads.where((F.col("alert_at") <= now) & (F.col("delivered").isNull() | (F.col("delivered") > F.col("alert_at")))))

    run_stream(feed, root, process)
    return alerts.read()


def stream_open_loads_by_customer(spark: SparkSession, feed: DataFrame, loads: DataFrame, root: str) -> DataFrame:
    """Loads picked up but not delivered, per customer, from the latest event versions."""
    return open_loads_by_customer(ingested_events(spark, feed, root).current(), loads)


def open_loads_by_customer(current: DataFrame, loads: DataFrame) -> DataFrame:
    """Per customer: loads with a completed pickup and no completed delivery, and the earliest pickup."""
    done = F.col("actual_datetime").isNotNull()
    per_load = current.groupBy("load_id").agg(
        F.count_if((F.col("event_type") == "Pickup") & done).alias("picked_up"),
        F.count_if((F.col("event_type") == "Delivery") & done).alias("delivered"),
        F.min(F.when(F.col("event_type") == "Pickup", F.col("actual_datetime"))).alias("first_pickup"),
    )
    open_loads = per_load.filter((F.col("picked_up") > 0) & (F.col("delivered") == 0))
    return (
        open_loads.join(loads.select("load_id", "customer_id"), "load_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("open_loads"), F.min("first_pickup").alias("oldest_pickup"))
    )


SPEND_SCHEMA = StructType(
    [
        StructField("truck_id", LongType()),
        StructField("purchase_date", DateType()),
        StructField("purchases", LongType()),
        StructField("gallons", DecimalType(22, 2)),
        StructField("spend", DecimalType(24, 2)),
        StructField("batch", LongType()),
    ]
)


def stream_fuel_spend_by_truck_day(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Running fuel spend and gallons per truck and day, each purchase counted once.

    A batch adds new totals for the truck days that it touches, made from all of
    their purchases; the latest totals of a truck day count.
    """
    fuel, spend = FuelStore(spark, f"{root}/fuel"), f"{root}/spend"
    day = F.to_date("purchase_time").alias("purchase_date")

    def process(batch: DataFrame, number: int) -> None:
        fuel.merge(batch)
        # Only the days that the batch spans are read again.
        first, last = batch.agg(F.to_date(F.min("purchase_time")), F.date_add(F.max("purchase_time"), 1)).first()
        near = fuel.read().where(F.col("purchase_time").between(*[F.lit(day).cast("timestamp_ntz") for day in (first, last)]))
        totals = near.groupBy("truck_id", day).agg(
            F.count("*").alias("purchases"),
            F.coalesce(F.sum("gallons"), F.lit(0)).cast("decimal(22,2)").alias("gallons"),
            F.coalesce(F.sum("total_cost"), F.lit(0)).cast("decimal(24,2)").alias("spend"),
            F.lit(number).cast("long").alias("batch"),
        )
        touched = batch.select("truck_id", day).distinct()
        totals.join(touched, ["truck_id", "purchase_date"], "left_semi").write.mode("append").parquet(spend)

    run_stream(feed, root, process)
    totals = F.max_by(F.struct("purchases", "gallons", "spend"), "batch")
    latest = read_written(spark, spend, SPEND_SCHEMA).groupBy("truck_id", "purchase_date").agg(totals.alias("t"))
    return latest.select(
        "truck_id", "purchase_date", "t.purchases", F.col("t.gallons").cast("double").alias("gallons"), F.col("t.spend").cast("double").alias("spend")
    )
