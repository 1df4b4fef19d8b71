"""Typing, quarantine and current state of the tracking feed.

The feed is append-only: resent messages repeat a row exactly, and a
correction repeats an ``event_id`` with a later ``recorded_at``.  The
current state of an event is its typed version with the greatest
``recorded_at``; rows that cannot be typed are quarantined, never guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwise.functions import labels, times

EVENT_COLUMNS = (
    "event_id",
    "load_id",
    "trip_id",
    "event_type",
    "scheduled_datetime",
    "actual_datetime",
    "on_time_flag",
    "recorded_at",
)

RAW_TEXT_COLUMNS = ("event_type", "scheduled_datetime", "actual_datetime", "on_time_flag")


def with_event_types(raw: DataFrame) -> DataFrame:
    """Raw feed rows with typed columns and a quarantine ``reason`` (null when valid).

    Keeps the raw text in ``raw_*`` columns so quarantined rows can be
    written with what actually arrived.
    """
    scheduled = times.parse_time_text(F.col("scheduled_datetime"))
    actual = times.parse_time_text(F.col("actual_datetime"))
    kind = labels.event_type(F.col("event_type"))
    reason = (
        F.when(scheduled.isNull(), F.lit("unparseable scheduled_datetime"))
        .when(times.is_unparseable(F.col("actual_datetime")), F.lit("unparseable actual_datetime"))
        .when(kind.isNull(), F.lit("unknown event_type"))
    )
    return raw.select(
        "event_id",
        "load_id",
        "trip_id",
        kind.alias("event_type"),
        scheduled.alias("scheduled_datetime"),
        actual.alias("actual_datetime"),
        labels.on_time_flag(F.col("on_time_flag")).alias("on_time_flag"),
        "recorded_at",
        reason.alias("reason"),
        *[F.col(c).alias(f"raw_{c}") for c in RAW_TEXT_COLUMNS],
    )


def typed_rows(raw: DataFrame) -> DataFrame:
    """Valid typed rows, exact resends not yet collapsed."""
    return with_event_types(raw).filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def typed_events(raw: DataFrame) -> DataFrame:
    """One typed row per distinct message.

    Messages equal in ``(event_id, recorded_at)`` are copies of one another,
    so de-duplicating on that pair is exact and cheaper than comparing whole
    rows.  The de-duplication is partially applied in every map task before
    the shuffle, so an event resent many times never piles its copies into
    one reducer.
    """
    return typed_rows(raw).dropDuplicates(["event_id", "recorded_at"])


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Rows that cannot be typed, with their raw text and the reason."""
    typed = with_event_types(raw)
    return typed.filter(F.col("reason").isNotNull()).select(
        "event_id",
        "load_id",
        "trip_id",
        *[F.col(f"raw_{c}").alias(c) for c in RAW_TEXT_COLUMNS],
        "recorded_at",
        "reason",
    )


def latest_events(typed: DataFrame) -> DataFrame:
    """Latest version of each event_id, in one shuffle; ``typed`` may hold resends."""
    payload = F.struct(*[c for c in EVENT_COLUMNS if c != "event_id"])
    return typed.groupBy("event_id").agg(F.max_by(payload, "recorded_at").alias("v")).select("event_id", "v.*")


def current_events(typed: DataFrame, *parts: str) -> DataFrame:
    """Latest version of each event_id plus ``version_count``.

    ``typed`` holds distinct messages (``typed_events``).  The latest version
    is picked with ``max_by`` in one aggregation keyed on ``event_id``; the
    version count is the number of distinct ``recorded_at`` values seen.
    ``parts`` are further columns, equal in all versions of an event, to keep.
    """
    payload = F.struct(*[c for c in EVENT_COLUMNS if c != "event_id"])
    return (
        typed.groupBy("event_id", *parts)
        .agg(
            F.max_by(payload, "recorded_at").alias("v"),
            F.count("recorded_at").alias("version_count"),
        )
        .select("event_id", *[F.col(f"v.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_id"], "version_count", *parts)
    )


def month_changes(typed: DataFrame, *parts: str) -> DataFrame:
    """How messages of each arrival month changed the deliveries counted for each report month.

    An event counts for the month of its actual time, as its latest version so far has
    it.  A later version takes back what the one before gave, so changes can be negative.
    Changes of separate sets of events add up.
    """
    state = F.struct(
        (F.col("event_type") == "Delivery").alias("counts"), times.report_month(F.col("actual_datetime")).alias("month"), flagged_true().alias("on_time")
    )
    # Versions that another of the same month replaced leave no trace.
    months = typed.groupBy("event_id", times.report_month(F.col("recorded_at")).alias("arrival_month"), *parts).agg(F.max_by(state, "recorded_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("event_id").orderBy("arrival_month"))
    steps = F.array(F.struct(F.col("now").alias("state"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("state"), F.lit(-1).alias("sign")))
    moves = months.withColumn("before", before).select("arrival_month", *parts, F.inline(steps)).where("state.counts")
    return moves.groupBy(F.col("state.month").alias("report_month"), "arrival_month", *parts).agg(
        F.sum("sign").alias("deliveries_change"), F.sum(F.col("sign") * F.col("state.on_time")).alias("on_time_change")
    )


def deliveries(current: DataFrame) -> DataFrame:
    """Current events of type Delivery."""
    return current.filter(F.col("event_type") == "Delivery")


def flagged_true(col: str = "on_time_flag"):
    """1 for events flagged on time, else 0 (a null flag counts as late)."""
    return F.when(F.col(col) == "True", 1).otherwise(0)
