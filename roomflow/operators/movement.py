"""Daily movement counts: the flagship aggregate, and statistics over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.times import utc_day


def daily_movement_counts(events: DataFrame) -> DataFrame:
    """Accepted events per person and UTC day of event time.

    Every event counts: repeats, same-second events and redeliveries.  One
    hash aggregate with a map-side partial count, so a busy person-day is
    reduced before the shuffle.
    """
    return (
        events.groupBy("part_id", utc_day(F.col("event_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("move_count"))
    )


def movement_history(counts: DataFrame) -> DataFrame:
    """Per person: active days and total, smallest, largest and mean daily count."""
    return counts.groupBy("part_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("move_count").cast("long").alias("total_moves"),
        F.min("move_count").alias("min_moves"),
        F.max("move_count").alias("max_moves"),
        (F.sum("move_count") / F.count(F.lit(1))).cast("double").alias("avg_moves"),
    )
