"""Room statistics: occupancy, popularity and a daily activity summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.sketches import approximate_distinct, distinct_sketch
from roomflow.functions.times import utc_day

SECONDS_PER_HOUR = 3_600


def _latest_event(events: DataFrame) -> DataFrame:
    """Per person the latest event; ties at one time go to the last room in
    code point order (Spark compares strings by UTF-8 bytes, which is code
    point order).  A partially aggregated max, so a busy person is reduced
    before the shuffle."""
    return events.groupBy("part_id").agg(F.max(F.struct("event_ts", "room")).alias("latest"))


def room_occupancy(events: DataFrame, as_of: datetime) -> DataFrame:
    """People per room by their latest event at or before ``as_of``."""
    seen = events.filter(F.col("event_ts") <= F.lit(as_of))
    return _latest_event(seen).groupBy(F.col("latest.room").alias("room")).agg(F.count(F.lit(1)).alias("people"))


def room_occupancy_timeline(events: DataFrame, first_hour: datetime, last_hour: datetime) -> DataFrame:
    """Occupancy per room at every hour start from ``first_hour`` to ``last_hour``.

    An event at time t first counts at the hour start at or after t (events
    before ``first_hour`` count from ``first_hour``).  Per person and hour
    only the hour's last event matters, so events are first reduced to one
    row per person and effective hour; a person's room changes then give a
    +1 / -1 pair per change, the deltas are summed per room and hour, and a
    running sum over hours gives the occupancy, expanded to every hour until
    the room's next change.  Only the per-room delta series is ordered in one
    window per room, never the events.
    """
    lo = int(first_hour.timestamp())
    hi = int(last_hour.timestamp())
    secs = F.unix_seconds("event_ts")
    effective = F.greatest(F.lit(lo), F.ceil(secs / F.lit(SECONDS_PER_HOUR)) * SECONDS_PER_HOUR).cast("long")
    per_hour = (
        events.filter(secs <= F.lit(hi))
        .groupBy("part_id", effective.alias("hour"))
        .agg(F.max(F.struct("event_ts", "room")).alias("_last"))
    )
    by_person = Window.partitionBy("part_id").orderBy("hour")
    moves = per_hour.select(
        "part_id", "hour", F.col("_last.room").alias("room"), F.lag(F.col("_last.room")).over(by_person).alias("prev")
    ).filter(F.col("prev").isNull() | (F.col("prev") != F.col("room")))
    deltas = moves.select(
        "hour",
        F.explode(
            F.array(
                F.struct(F.col("room").alias("room"), F.lit(1).alias("delta")),
                F.struct(F.col("prev").alias("room"), F.lit(-1).alias("delta")),
            )
        ).alias("d"),
    ).filter(F.col("d.room").isNotNull())
    per_room = deltas.groupBy(F.col("d.room").alias("room"), "hour").agg(F.sum("d.delta").alias("delta"))
    by_room = Window.partitionBy("room").orderBy("hour")
    levels = per_room.select(
        "room",
        "hour",
        F.sum("delta").over(by_room.rowsBetween(Window.unboundedPreceding, 0)).alias("people"),
        F.coalesce(F.lead("hour").over(by_room) - SECONDS_PER_HOUR, F.lit(hi)).alias("until"),
    ).filter(F.col("people") > 0)
    return levels.select(
        F.explode(F.sequence("hour", "until", F.lit(SECONDS_PER_HOUR))).alias("h"), "room", "people"
    ).select(F.timestamp_seconds("h").alias("hour_start"), "room", F.col("people").cast("long").alias("people"))


def room_popularity(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Entries and distinct visitors per room and UTC day of event time."""
    visitors = approximate_distinct(F.col("part_id")) if approximate else F.count_distinct("part_id")
    return events.groupBy("room", utc_day(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("entries"), visitors.cast("long").alias("visitors")
    )


def daily_visitors(events: DataFrame) -> DataFrame:
    """Entries per room and UTC day, with a sketch of the visitors that merges into longer periods."""
    return events.groupBy("room", utc_day(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("entries"), distinct_sketch(F.col("part_id")).alias("visitors")
    )


def visitors_over(daily: DataFrame, period: str) -> DataFrame:
    """Entries and distinct visitors per room and ``period`` from the rows of :func:`daily_visitors`."""
    return daily.groupBy("room", F.trunc("day", period).alias("first_day")).agg(
        F.sum("entries").alias("entries"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors")
    )


def daily_activity_summary(counts: DataFrame, changes: DataFrame, events: DataFrame) -> DataFrame:
    """Per person and day: entries, real changes, distinct rooms, first and last event.

    ``counts`` and ``changes`` are the daily movement counts and room changes;
    the remaining figures do not depend on copies, so ``events`` may hold
    accepted rows with copies.  Three aggregates on the same key, joined by
    sort-merge on (part_id, day).
    """
    spans = events.groupBy("part_id", utc_day(F.col("event_ts")).alias("day")).agg(
        F.count_distinct("room").alias("rooms"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return (
        counts.join(changes, ["part_id", "day"], "left")
        .join(spans, ["part_id", "day"], "left")
        .select(
            "part_id",
            "day",
            "move_count",
            F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
            "rooms",
            "first_event_ts",
            "last_event_ts",
        )
    )
