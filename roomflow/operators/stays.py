"""Per-person event order: stays, room changes and transitions.

All of these need each event's neighbour in the person's event order
(``event_ts``, then ``room`` in code point order).  A plain window partitioned
by person would put a person's whole history into one task, and one busy
sensor can send a large share of all messages.  Instead each person's events
are cut into time buckets: one bucket per UTC day, and days holding more than
``bucket_rows`` events are cut further into equal slices of the day.  Windows
run per person and bucket; the one neighbour that lies in another bucket is
taken from a small per-bucket summary (first and last event of each bucket),
which has one row per person and bucket, not per event.

The narrow events (person, time, room) are written once below the shared
folder, so the day counts and every branch of a plan read them instead of
parsing the raw messages again; they are then shuffled on (person, bucket),
and later windows and aggregates reuse that partitioning.  Exact copies of a delivery and repeated
entries of the same room never change a neighbour's room, so the operators
here work on accepted rows without the delivery de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.times import SECONDS_PER_DAY, utc_day, whole_seconds_between
from roomflow.plans.sizing import broadcast_if_small, partitions_for
from roomflow.session import cut_lineage

DEFAULT_BUCKET_ROWS = 2_000_000


def bucketed(events: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Events with a ``bucket`` number that rises with time, partitioned by
    (person, bucket) into as many partitions as their number asks for.

    The bucket is ``day * 86400 + slice``; a day is split into
    ``ceil(n / bucket_rows)`` equal slices, where ``n`` is the person's event
    count that day.  The per-day counts come from a partially aggregated
    count; only the busy person-days are joined back, through a broadcast of
    checked size.
    """
    day_no = F.unix_date(utc_day(F.col("event_ts"))).cast("long")
    events = cut_lineage(events.withColumn("_day_no", day_no), "bucketed_events")
    n_partitions = partitions_for(events)
    busy = (
        events.groupBy("part_id", "_day_no")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > bucket_rows)
        .select("part_id", "_day_no", F.ceil(F.col("_n") / F.lit(bucket_rows)).cast("long").alias("_slices"))
    )
    events = events.join(broadcast_if_small(busy), ["part_id", "_day_no"], "left")
    slices = F.coalesce(F.col("_slices"), F.lit(1))
    second_of_day = F.unix_seconds("event_ts") - F.col("_day_no") * SECONDS_PER_DAY
    piece = F.floor(second_of_day * slices / F.lit(SECONDS_PER_DAY))
    bucket = F.col("_day_no") * SECONDS_PER_DAY + piece
    return events.withColumn("bucket", bucket).drop("_day_no", "_slices").repartition(n_partitions, "part_id", "bucket")


def _event_order():
    return Window.partitionBy("part_id", "bucket").orderBy("event_ts", "room")


def with_previous_room(events: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``prev_room``: the room of the person's previous event (NULL for
    the first event), and ``bucket`` as described in :func:`bucketed`."""
    ev = bucketed(events.select("part_id", "event_ts", "room"), bucket_rows)
    last = ev.groupBy("part_id", "bucket").agg(F.max(F.struct("event_ts", "room")).alias("_last"))
    by_person = Window.partitionBy("part_id").orderBy("bucket")
    carried = last.select(
        "part_id", "bucket", F.lag(F.col("_last.room")).over(by_person).alias("_carried_room")
    )
    ev = ev.join(carried, ["part_id", "bucket"])
    prev = F.coalesce(F.lag("room").over(_event_order()), F.col("_carried_room"))
    return ev.withColumn("prev_room", prev).drop("_carried_room")


def mark_changes(events: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``is_change``: the event's room differs from the previous event's."""
    ev = with_previous_room(events, bucket_rows)
    return ev.withColumn("is_change", F.coalesce(F.col("prev_room") != F.col("room"), F.lit(False)))


def stays(events: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Stay intervals: a run of consecutive same-room events is one stay.

    ``left_at`` is the time of the next event in another room, and the last
    stay of each person stays open (NULL ``left_at`` and ``duration_s``).
    """
    ev = mark_changes(events, bucket_rows)
    starts = ev.filter(F.col("prev_room").isNull() | F.col("is_change")).select("part_id", "bucket", "event_ts", "room")
    first = starts.groupBy("part_id", "bucket").agg(F.min("event_ts").alias("_first_start"))
    by_person = Window.partitionBy("part_id").orderBy("bucket")
    following = first.select(
        "part_id", "bucket", F.lead("_first_start").over(by_person).alias("_next_bucket_start")
    )
    starts = starts.join(following, ["part_id", "bucket"])
    left_at = F.coalesce(F.lead("event_ts").over(_event_order()), F.col("_next_bucket_start"))
    return starts.select(
        "part_id",
        "room",
        F.col("event_ts").alias("entered_at"),
        left_at.alias("left_at"),
    ).withColumn("duration_s", whole_seconds_between(F.col("entered_at"), F.col("left_at")))


def room_changes(events: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Real room changes per person and UTC day of the later event (0 allowed)."""
    ev = mark_changes(events, bucket_rows)
    return ev.groupBy("part_id", utc_day(F.col("event_ts")).alias("day")).agg(
        F.count_if(F.col("is_change")).alias("changes")
    )


def room_transitions(events: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Counts of moves from each room to each other room, over all people."""
    ev = mark_changes(events, bucket_rows).filter(F.col("is_change"))
    return ev.groupBy(F.col("prev_room").alias("from_room"), F.col("room").alias("to_room")).agg(
        F.count(F.lit(1)).alias("moves")
    )


def time_in_rooms(stay_rows: DataFrame) -> DataFrame:
    """Number, total and longest duration of closed stays per person and room."""
    closed = stay_rows.filter(F.col("duration_s").isNotNull())
    return closed.groupBy("part_id", "room").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.sum("duration_s").cast("long").alias("total_s"),
        F.max("duration_s").alias("max_s"),
    )


def room_time_per_day(stay_rows: DataFrame) -> DataFrame:
    """Seconds per person, room and UTC day, with closed stays cut at midnight."""
    closed = stay_rows.filter(F.col("left_at").isNotNull() & (F.col("duration_s") > 0))
    pieces = closed.select(
        "part_id",
        "room",
        "entered_at",
        "left_at",
        F.explode(F.sequence(utc_day(F.col("entered_at")), utc_day(F.col("left_at")))).alias("day"),
    )
    day_start = F.unix_date("day").cast("long") * SECONDS_PER_DAY
    start = F.greatest(F.unix_seconds("entered_at"), day_start)
    end = F.least(F.unix_seconds("left_at"), day_start + SECONDS_PER_DAY)
    return (
        pieces.withColumn("seconds", end - start)
        .filter(F.col("seconds") > 0)
        .groupBy("part_id", "room", "day")
        .agg(F.sum("seconds").cast("long").alias("seconds"))
    )


def activity_bouts(events: DataFrame, pause_s: int = 1800, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Bouts of activity: a person's events, each less than ``pause_s`` seconds after the one before.

    ``events`` has one row per delivery.  Bouts may span any number of days;
    a bucket learns from the ones before it when the last event was and when
    its bout began, so a busy person's events never meet in one task.
    """
    ev = bucketed(events.select("part_id", "event_ts", "room"), bucket_rows)
    by_person = Window.partitionBy("part_id").orderBy("bucket")
    in_bucket = Window.partitionBy("part_id", "bucket").orderBy("event_ts")
    last = ev.groupBy("part_id", "bucket").agg(F.max("event_ts").alias("_last"))
    ev = ev.join(last.select("part_id", "bucket", F.lag("_last").over(by_person).alias("_before")), ["part_id", "bucket"])
    before = F.coalesce(F.lag("event_ts").over(in_bucket), F.col("_before"))
    pause = F.unix_micros("event_ts") - F.unix_micros(before)
    ev = ev.withColumn("_start", F.when(before.isNull() | (pause >= pause_s * 1_000_000), F.col("event_ts")))
    begun = ev.groupBy("part_id", "bucket").agg(F.max("_start").alias("_start"))
    earlier = by_person.rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.join(begun.select("part_id", "bucket", F.max("_start").over(earlier).alias("_begun")), ["part_id", "bucket"])
    # Starts rise with time, so the largest so far is the bout's own; events at one time see the same.
    started_at = F.coalesce(F.max("_start").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)), F.col("_begun"))
    return ev.withColumn("started_at", started_at).groupBy("part_id", "started_at").agg(
        F.max("event_ts").alias("ended_at"), F.count(F.lit(1)).alias("entries"), F.count_distinct("room").alias("rooms")
    )
