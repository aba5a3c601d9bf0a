"""The regular batch run: stays, daily counts and room times kept up to date from newly arrived messages.

Every run stores the events it took in, ordered by day, and replaces what it changes:
results are kept per person and day, tagged with the run that made them, and
readers take the latest.  A new event changes its own person and day.  Beyond
that it can only change the stay that was open when the day began and the
first stay of the person's next active day, so a run computes these days and
no others.  It finds them from one small row per person and day: the first
event, the first in another room, and the last.

Below ``path`` each table has a folder ``run=N`` per run.  ``changed`` is
written last; readers see a run from then on, so one that stopped halfway
shows nothing and is simply repeated.  Runs are numbered in their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomflow.functions.times import utc_day
from roomflow.operators import messages, movement, stays
from roomflow.plans.sizing import partitions_for
from roomflow.session import cut_lineage
from roomflow.sources.store import COUNTS, finished, read_numbered

MOMENT = "struct<event_ts:timestamp,room:string>"
SCHEMAS = {
    "events": "part_id string, event_ts timestamp, room string, day date",
    "days": f"part_id string, day date, first {MOMENT}, change {MOMENT}, last {MOMENT}",
    "stays": "part_id string, day date, room string, entered_at timestamp, left_at timestamp, duration_s long",
    "room_times": "part_id string, day date, room string, on_day date, seconds long",
    "changed": "part_id string, day date",
}
PERSON_DAY = ["part_id", "day"]


def _write(rows: DataFrame, path: str, table: str, run: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/{table}/run={run}")


def _read(spark: SparkSession, path: str, table: str, runs: list[int]) -> DataFrame:
    return read_numbered(spark, f"{path}/{table}", StructType.fromDDL(SCHEMAS[table]), runs, "run")


def _of_days(events: DataFrame, person_days: DataFrame) -> DataFrame:
    """The stored events of the given persons and days; files of other days are skipped by their smallest and largest day."""
    days = [r.day for r in person_days.select("day").distinct().collect()]  # calendar days, not rows
    return events.filter(F.col("day").isin(days)).join(person_days, PERSON_DAY, "left_semi")


def _day_rows(events: DataFrame) -> DataFrame:
    """Per person and day the first event, the first one in another room, and the last.

    Persons move between many rooms a day, so there are nearly as many rows per room as events; they are stored and
    then spread by their number.
    """
    rooms = events.groupBy(*PERSON_DAY, "room").agg(F.min("event_ts").alias("event_ts"), F.max("event_ts").alias("_until"))
    rooms = cut_lineage(rooms, "rooms-of-days")
    rooms = rooms.repartition(partitions_for(rooms), *PERSON_DAY)
    opening = F.struct("event_ts", "room")
    first = F.min(opening).over(Window.partitionBy(*PERSON_DAY))
    return (
        rooms.withColumn("first", first)
        .groupBy(*PERSON_DAY, "first")
        .agg(
            F.min(F.when(F.col("room") != F.col("first.room"), opening)).alias("change"),
            F.max(F.struct(F.col("_until").alias("event_ts"), "room")).alias("last"),
        )
        .select(*PERSON_DAY, "first", "change", "last")
    )


def _with_neighbours(days: DataFrame) -> DataFrame:
    """Add to each person's days: the event before the day, the next stay's start after it, and the days of both."""
    forth = Window.partitionBy("part_id").orderBy("day")
    back = Window.partitionBy("part_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    starts = days.withColumn("before", F.lag("last").over(forth)).withColumn(
        # the day's first start of a stay, if it has any
        "start", F.when(F.col("before").isNull() | (F.col("before.room") != F.col("first.room")), F.col("first")).otherwise(F.col("change"))
    )
    return starts.select(
        *PERSON_DAY,
        "run",
        "before",
        F.last("start", ignorenulls=True).over(back).alias("after"),
        F.last(F.when(F.col("start").isNotNull(), F.col("day")), ignorenulls=True).over(forth.rowsBetween(Window.unboundedPreceding, -1)).alias("open_since"),
        F.lead("day").over(forth).alias("next_day"),
    )


def take_in(new_messages: DataFrame, path: str, run: int) -> None:
    """Bring the tables below ``path`` up to date with newly arrived messages.

    Afterwards they are as if all messages so far had come at once, however
    late an event is.  Repeating a run changes nothing.
    """
    spark = new_messages.sparkSession
    runs = [n for n in finished(spark, f"{path}/changed", "run") if n < run] + [run]
    events = messages.keyed_events(new_messages).select("part_id", "event_ts", "room", utc_day(F.col("event_ts")).alias("day"))
    _write(events.repartitionByRange("day", "part_id", "event_ts"), path, "events", run)
    new, known = _read(spark, path, "events", [run]), _read(spark, path, "events", runs)
    _write(movement.daily_movement_counts(new), path, "counts", run)

    touched = new.select(*PERSON_DAY).distinct()
    _write(_day_rows(_of_days(known, touched)), path, "days", run)
    persons = _read(spark, path, "days", [run]).select("part_id").distinct()
    days = _read(spark, path, "days", runs).join(persons, "part_id", "left_semi")
    latest = days.groupBy(*PERSON_DAY).agg(F.max(F.struct("run", "first", "change", "last")).alias("d")).select(*PERSON_DAY, "d.*")
    placed = _with_neighbours(latest)
    around = F.explode(F.array("day", "next_day", "open_since")).alias("day")
    changed = placed.filter(F.col("run") == run).select("part_id", around).filter(F.col("day").isNotNull()).distinct()
    _write(changed, path, "pending", run)
    changed = spark.read.schema(SCHEMAS["changed"]).parquet(f"{path}/pending/run={run}")

    # With the last event before a day and the next start after it, its stays come out as from all events.
    beside = placed.join(changed, PERSON_DAY, "left_semi").select("part_id", F.explode(F.array("before", "after")).alias("e")).filter(F.col("e").isNotNull())
    needed = _of_days(known, changed).select("part_id", "event_ts", "room").union(beside.select("part_id", "e.event_ts", "e.room"))
    found = stays.stays(needed).withColumn("day", utc_day(F.col("entered_at"))).join(changed, PERSON_DAY, "left_semi")
    _write(found.select("part_id", "day", "room", "entered_at", "left_at", "duration_s"), path, "stays", run)
    # Room times are kept with the day on which their stay began, and so replaced together with it.
    begun = _read(spark, path, "stays", [run]).withColumn("part_id", F.struct(*PERSON_DAY))
    times = stays.room_time_per_day(begun).select("part_id.*", "room", F.col("day").alias("on_day"), "seconds")
    _write(times.toDF("part_id", "day", "room", "on_day", "seconds"), path, "room_times", run)
    _write(changed, path, "changed", run)


def _latest(spark: SparkSession, path: str, table: str) -> DataFrame:
    runs = finished(spark, f"{path}/changed", "run")
    latest = _read(spark, path, "changed", runs).groupBy(*PERSON_DAY).agg(F.max("run").alias("run"))
    rows = _read(spark, path, table, runs)
    return rows.repartition(partitions_for(rows), *PERSON_DAY, "run").join(latest, [*PERSON_DAY, "run"])


def read_stays(spark: SparkSession, path: str) -> DataFrame:
    return _latest(spark, path, "stays").select("part_id", "room", "entered_at", "left_at", "duration_s")


def read_room_times(spark: SparkSession, path: str) -> DataFrame:
    """Seconds per person, room and UTC day."""
    times = _latest(spark, path, "room_times").groupBy("part_id", "room", "on_day").agg(F.sum("seconds").alias("seconds"))
    return times.withColumnRenamed("on_day", "day")


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """Movements per person and UTC day."""
    runs = finished(spark, f"{path}/changed", "run")
    counts = read_numbered(spark, f"{path}/counts", COUNTS, runs, "run")
    return counts.groupBy(*PERSON_DAY).agg(F.sum("move_count").alias("move_count"))
