"""Streaming operators and sinks for the live message queue.

The queue arrives as a file stream of message rows.  The same stateless
parsing and validation as in batch turns them into accepted events; the
stateful parts are Spark's own streaming aggregates and de-duplication, with
one watermark on event time shared by every stateful operator of a query.

Sinks follow one rule so that a replayed micro-batch never doubles anything:
each batch is written to its own ``batch_id=N`` folder in overwrite mode
(``foreachBatch``), or to a file sink whose commit log already gives
exactly-once output.  Readers of a per-batch store keep, per key, the value
of the latest batch holding it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomflow.functions.times import utc_day
from roomflow.operators import notifications, quality
from roomflow.operators.messages import accepted_rows
from roomflow.session import keep_state_on_disk
from roomflow.sources import store

# Allowed lateness behind the largest event time seen (and the skew bound).
LATENESS = "1000 days"
# Time within which the stream reads all copies of a delivery, for the lag report.
COPIES_WITHIN = "30 days"
# Wire format of log lines: ``On d/m/yy, person P moved N times``.
LOG_LINE = r"(?s)^On (-?[0-9]+)/(-?[0-9]+)/(-?[0-9]+), person (.*) moved (-?[0-9]+) times\z"

Sink = Callable[[DataFrame, int], None]


# --- stateful operators -----------------------------------------------------


def accepted_events(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Accepted events of a message stream, exact copies of a delivery dropped.

    Copies are whole-row equal, so keying the de-duplication on
    (delivery_id, event_ts) is the same as keying it on delivery_id, and the
    event time lets the watermark free the state.  The watermark set here is
    the one every later stateful operator shares.
    """
    rows = accepted_rows(messages).withWatermark("event_ts", lateness)
    return rows.dropDuplicates(["delivery_id", "event_ts"])


def running_daily_counts(events: DataFrame) -> DataFrame:
    """Running count per person and UTC day: a one-day tumbling event-time window.

    In update mode every micro-batch emits the new total of each window it
    changed (accumulating, never deltas).  The window end plus the lateness
    decides when a day's state is dropped.
    """
    counted = events.groupBy("part_id", F.window("event_ts", "1 day")).agg(F.count(F.lit(1)).alias("move_count"))
    return counted.select("part_id", utc_day(F.col("window.start")).alias("day"), "move_count")


def unique_events(events: DataFrame) -> DataFrame:
    """One event per person, event time and room, from accepted rows; copies
    of a delivery are such repeats too, so this is the only state needed."""
    rows = events.select("part_id", "event_ts", "room").withWatermark("event_ts", LATENESS)
    return rows.dropDuplicates(["part_id", "event_ts", "room"])


def running_lag(events: DataFrame, limit_s: int = quality.LAG_LIMIT_S) -> DataFrame:
    """Running lag report per UTC arrival day, from accepted rows.

    Copies of a delivery are dropped if the stream reads them within
    COPIES_WITHIN of each other.  That is measured by the time of reading, so
    no row is ever late, however long ago it arrived at the broker.
    """
    arrived = events.filter(F.col("ingest_ts").isNotNull()).withColumn("read_at", F.current_timestamp())
    return quality.lag_report(arrived.withWatermark("read_at", COPIES_WITHIN).dropDuplicatesWithinWatermark(["delivery_id"]), limit_s)


def latest_positions(events: DataFrame) -> DataFrame:
    """Per person the latest (event_ts, room) seen so far.

    The maximum of the pair is order-independent, so a late older event
    changes nothing; state holds one row per person.
    """
    return events.groupBy("part_id").agg(F.max(F.struct("event_ts", "room")).alias("latest"))


# --- sinks --------------------------------------------------------------------


def parquet_sink(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Sink:
    """Write each micro-batch (optionally transformed) to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(transform(batch) if transform else batch, path, batch_id)

    return write


def compacting_sink(path: str, every: int) -> Sink:
    """A count store that is compacted after every so many batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, path, batch_id)
        if (batch_id + 1) % every == 0:
            store.compact_counts(batch.sparkSession, path)

    return write


def topic_sink(path: str) -> Sink:
    """The notification topic: encoded counts, one folder per batch."""
    return parquet_sink(path, notifications.encode_notifications)


def log_sink(path: str) -> Sink:
    """The operator log: one text line per changed count, one folder per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = notifications.log_lines(batch).select(F.col("line").alias("value"))
        lines.write.mode("overwrite").option("lineSep", "\n").text(store.batch_path(path, batch_id))

    return write


def quarantine_sink(path: str) -> Sink:
    """Malformed and skewed messages with their reason and raw body."""
    return parquet_sink(path, lambda batch: quality.quarantined(batch).dropDuplicates(["delivery_id"]))


def fan_out(sinks: list[Sink]) -> Sink:
    """Feed one micro-batch to several sinks, computing it once.

    The batch is persisted so the stateful aggregate behind it runs once per
    trigger however many sinks read it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    output_mode: str = "update",
    trigger: str | None = "20 seconds",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` sink.

    ``trigger`` is a processing-time interval; ``None`` processes what is
    available now and stops, the way a backfill or a test runs.
    """
    keep_state_on_disk(stream.sparkSession)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.foreachBatch(sink).start()


def start_files(
    stream: DataFrame, path: str, checkpoint: str, trigger: str | None = "20 seconds"
) -> StreamingQuery:
    """Start an append-only stream into a Parquet file sink (exactly-once)."""
    keep_state_on_disk(stream.sparkSession)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start(path)


# --- readers of what the sinks wrote -------------------------------------------


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Last notification body per routing key and day in a topic folder."""
    day, _ = notifications.decode_body(F.col("body"))
    batches = spark.read.parquet(path).withColumn("day", day)
    return batches.groupBy("routing_key", "day").agg(F.max_by("body", "batch_id").alias("body"))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Last log line per person and day, the person and day read back from the line."""
    lines = spark.read.option("lineSep", "\n").text(path)
    day = F.make_date(
        F.regexp_extract("value", LOG_LINE, 3).cast("int") + 2000,
        F.regexp_extract("value", LOG_LINE, 2).cast("int"),
        F.regexp_extract("value", LOG_LINE, 1).cast("int"),
    )
    parsed = lines.select(
        F.regexp_extract("value", LOG_LINE, 4).alias("part_id"), day.alias("day"), "value", "batch_id"
    )
    return parsed.groupBy("part_id", "day").agg(F.max_by("value", "batch_id").alias("log_line"))


def read_latest(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per key the values written by the latest batch holding that key."""
    batches = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def occupancy_from_positions(positions: DataFrame) -> DataFrame:
    """People per room from stored per-person latest positions (any batches)."""
    latest = positions.groupBy("part_id").agg(F.max("latest").alias("latest"))
    return latest.groupBy(F.col("latest.room").alias("room")).agg(F.count(F.lit(1)).alias("people"))
