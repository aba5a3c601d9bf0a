"""Streaming jobs over a folder of stored tables.

Each job watches the data folder for files of its input table (a landing
folder in production), runs its streaming query into sinks below a fresh
folder under the session's shared folder (``spark.checkpoint.dir``), and
returns what the sinks hold as a DataFrame.  ``trigger=None`` (the default
here) processes every file present and stops, which is how a backfill or a
test runs the live job; pass an interval such as ``"20 seconds"`` to keep it
running, and ``max_files`` to bound the files per micro-batch (unbounded
otherwise).

A restart reuses ``out_dir``: the checkpoint below it resumes the stream, and
the per-batch sinks make a replayed batch replace its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomflow.operators import notifications
from roomflow.operators.messages import accepted_rows
from roomflow.schemas import ROOM_MESSAGES
from roomflow.session import run_dir, use_utc
from roomflow.sources import csv_lines, store
from roomflow.sources.tables import read_table, stream_table
from roomflow.streaming import alerts, live

# Short lateness for the late-data variant of the daily counts.
SHORT_LATENESS = "1 hour"
# Lateness of the live alerts: how long they wait for out-of-order events.
ALERT_LATENESS = "15 minutes"
# Batches after which the count store is compacted.
COMPACT_AFTER = 4


def _messages(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(use_utc(spark), data_dir, "room_messages", max_files)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_dir(spark, job)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def count_movements(
    messages: DataFrame, out: str, trigger: str | None = "20 seconds", lateness: str = live.LATENESS
) -> list[StreamingQuery]:
    """The flagship streaming job, on any stream of queue messages (files, Kafka, ...).

    Messages are validated (bad ones go to ``quarantine``), exact copies
    dropped and the accepted events counted per person and UTC day.  One
    aggregate state feeds every sink in each micro-batch: the notification
    ``topic``, the ``log`` and the ``counts`` store, all below ``out``.
    """
    counts = live.running_daily_counts(live.accepted_events(messages, lateness))
    sinks = live.fan_out([live.topic_sink(f"{out}/topic"), live.log_sink(f"{out}/log"), live.parquet_sink(f"{out}/counts")])
    return [
        live.start(messages, live.quarantine_sink(f"{out}/quarantine"), f"{out}/checkpoints/quarantine", "append", trigger),
        live.start(counts, sinks, f"{out}/checkpoints/counts", trigger=trigger),
    ]


def run_movement_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: str | None = None,
    max_files: int | None = None,
    lateness: str = live.LATENESS,
) -> str:
    """``count_movements`` on the message files that land in a folder; returns ``out_dir``."""
    out = _out(spark, "movement_count_stream", out_dir)
    queries = count_movements(_messages(spark, data_dir, max_files), out, trigger, lateness)
    if trigger is None:
        for query in queries:
            _run(query)
    return out


def movement_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last notification per routing key and day after the stream consumed the folder."""
    out = run_movement_counts(spark, data_dir)
    return live.read_topic(spark, f"{out}/topic").select("routing_key", "day", "body")


def _counts_only(
    spark: SparkSession, data_dir: str, job: str, lateness: str, out_dir: str | None, max_files: int | None
) -> str:
    out = _out(spark, job, out_dir)
    counts = live.running_daily_counts(live.accepted_events(_messages(spark, data_dir, max_files), lateness))
    _run(live.start(counts, live.parquet_sink(f"{out}/counts"), f"{out}/checkpoint", trigger=None))
    return out


def stream_daily_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Last emitted running count per person and day."""
    out = _counts_only(spark, data_dir, "stream_daily_counts", live.LATENESS, out_dir, max_files)
    return store.read_counts(spark, f"{out}/counts")


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and day the last log line and the last notification body."""
    out = run_movement_counts(spark, data_dir)
    logged = live.read_log(spark, f"{out}/log")
    topic = live.read_topic(spark, f"{out}/topic").withColumnRenamed("routing_key", "part_id")
    return logged.join(topic, ["part_id", "day"], "full").select("part_id", "day", "log_line", "body")


def result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count store the flagship stream keeps, read back as current counts."""
    out = run_movement_counts(spark, data_dir)
    return store.read_counts(spark, f"{out}/counts")


def compacted_store(messages: DataFrame, out: str, every: int = COMPACT_AFTER) -> DataFrame:
    """Count the movements in a stream of queue messages into a store that is compacted as it grows.

    Processes what is there and stops; another call with the same ``out`` goes on from there.
    """
    counts = live.running_daily_counts(live.accepted_events(messages))
    _run(live.start(counts, live.compacting_sink(f"{out}/counts", every), f"{out}/checkpoint", trigger=None))
    store.compact_counts(messages.sparkSession, f"{out}/counts")
    return store.read_compacted_counts(messages.sparkSession, f"{out}/counts")


def stream_accumulating_panes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Every running total emitted, with the micro-batch that emitted it."""
    out = _counts_only(spark, data_dir, "stream_accumulating_panes", live.LATENESS, out_dir, max_files)
    return store.read_batches(spark, f"{out}/counts", store.COUNTS).select("batch_id", "part_id", "day", "move_count")


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    lateness: str = SHORT_LATENESS,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Running daily counts with a short lateness: events that arrive after the
    watermark passed their day are dropped instead of counted."""
    out = _counts_only(spark, data_dir, "stream_late_data", lateness, out_dir, max_files)
    return store.read_counts(spark, f"{out}/counts")


def stream_redelivery_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Unique (person, event time, room) events of the stream, from an exactly-once file sink."""
    out = _out(spark, "stream_redelivery_dedup", out_dir)
    unique = live.unique_events(accepted_rows(_messages(spark, data_dir, max_files)))
    _run(live.start_files(unique, f"{out}/events", f"{out}/checkpoint", trigger=None))
    return spark.read.parquet(f"{out}/events").select("part_id", "event_ts", "room")


def stream_lag_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The lag report, kept per arrival day by the stream and read back."""
    out = _out(spark, "stream_lag_report", out_dir)
    lag = live.running_lag(accepted_rows(_messages(spark, data_dir, max_files)))
    _run(live.start(lag, live.parquet_sink(f"{out}/lag"), f"{out}/checkpoint", trigger=None))
    return live.read_latest(
        spark, f"{out}/lag", ["ingest_day"], ["messages", "avg_lag_s", "max_lag_s", "breaches"]
    )


def stream_malformed_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Quarantined deliveries written by the stream, one row per delivery."""
    out = _out(spark, "stream_malformed_quarantine", out_dir)
    _run(live.start(_messages(spark, data_dir, max_files), live.quarantine_sink(f"{out}/quarantine"),
                    f"{out}/checkpoint", output_mode="append", trigger=None))
    return (
        spark.read.parquet(f"{out}/quarantine")
        .dropDuplicates(["delivery_id"])
        .select("delivery_id", "reason", "body", "ingest_ts")
    )


def stream_room_occupancy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """People per room by each person's latest event, kept as per-person state."""
    out = _out(spark, "stream_room_occupancy", out_dir)
    positions = live.latest_positions(accepted_rows(_messages(spark, data_dir, max_files)))
    _run(live.start(positions, live.parquet_sink(f"{out}/positions"), f"{out}/checkpoint", trigger=None))
    return live.occupancy_from_positions(spark.read.parquet(f"{out}/positions"))


def run_notification_client(
    spark: SparkSession,
    data_dir: str,
    binding_key: str | None = "#",
    out_dir: str | None = None,
    trigger: str | None = None,
    max_files: int | None = None,
) -> str:
    """The subscriber: notices bound by ``binding_key``, decoded and rendered
    as text into an exactly-once file sink.  No notice is too late.  A notice
    that lands twice is written twice, and readers take one per notice_id."""
    out = _out(spark, "notification_client", out_dir)
    notices = stream_table(use_utc(spark), data_dir, "movement_notices", max_files)
    bound = notifications.subscribe(notices, binding_key)
    text = notifications.render_notifications(notifications.decode_notifications(bound))
    query = live.start_files(text, f"{out}/text", f"{out}/checkpoint", trigger=trigger)
    if trigger is None:
        _run(query)
    return out


def notification_client(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sentences that the subscriber has written, one per notice."""
    out = run_notification_client(spark, data_dir, out_dir=out_dir)
    text = spark.read.parquet(f"{out}/text").select(F.col("notice_id").cast("long").alias("notice_id"), "message_text")
    return text.dropDuplicates(["notice_id"])


def sensor_to_subscriber(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The whole system on landed gateway exports: per subscriber, person and day the latest sentence.

    Good export lines are published to a message ``queue``, which the count
    stream reads and turns into notifications; each subscriber gets the
    sentences that their bindings match.  Both streams continue from
    ``out_dir`` after a stop, and the queue's commit log publishes every line
    exactly once.  Bad lines and malformed messages are set aside.
    """
    out = _out(spark, "sensor_to_subscriber", out_dir)
    lines = stream_table(use_utc(spark), data_dir, "reading_lines", max_files)
    published = csv_lines.readings_as_messages(csv_lines.encode_readings(csv_lines.read_readings(lines)))
    _run(live.start_files(published, f"{out}/queue", f"{out}/checkpoints/publish", trigger=None))
    _run(live.start_files(csv_lines.line_issues(lines), f"{out}/bad_lines", f"{out}/checkpoints/bad_lines", trigger=None))

    queue = spark.readStream.schema(ROOM_MESSAGES).parquet(f"{out}/queue")
    for query in count_movements(queue, out, trigger=None):
        _run(query)
    topic = store.read_batches(spark, f"{out}/topic")
    sentences = notifications.latest_sentences(topic, read_table(spark, data_dir, "topic_bindings"))
    sentences.write.mode("overwrite").parquet(f"{out}/sentences")
    return spark.read.parquet(f"{out}/sentences")


def live_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    lateness: str = ALERT_LATENESS,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Overstay, reminder and warning alerts raised by the live stream, from an
    exactly-once file sink."""
    out = _out(spark, "live_alerts_stream", out_dir)
    limits = read_table(spark, data_dir, "stay_limits")
    rules = read_table(spark, data_dir, "visit_rules")
    raised = alerts.live_alerts(accepted_rows(_messages(spark, data_dir, max_files)), limits, rules, lateness)
    _run(live.start_files(raised, f"{out}/alerts", f"{out}/checkpoint", trigger=None))
    return spark.read.schema(alerts.ALERTS).parquet(f"{out}/alerts")
