"""Batch jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding the tables
(``room_messages.parquet``, ``reading_lines.parquet`` and so on) and returns
its result as a DataFrame.  Jobs that publish outputs write them below the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import alerts, messages, movement, notifications, profile, quality, rooms, stays
from roomflow.plans import history, periods
from roomflow.session import cut_lineage, run_dir, use_utc
from roomflow.sources import csv_lines, store
from roomflow.sources.tables import read_table


def _utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


# Default parameters for the stored period (events of March to August 2023).
OCCUPANCY_AS_OF = _utc(2023, 7, 1)
ALERTS_AS_OF = _utc(2023, 9, 1)
TIMELINE_FIRST_HOUR = _utc(2023, 3, 1)
TIMELINE_LAST_HOUR = _utc(2023, 8, 31, 23)
MERGE_CUTOFF = _utc(2023, 6, 1)
SURGE_ALERTS = 15
BOUT_PAUSE_S = 1800
SUBSCRIPTION_KEY = "#.7700"


# --- inputs -----------------------------------------------------------------


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "room_messages")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events, one per delivery."""
    return messages.keyed_events(_messages(spark, data_dir))


def _event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events with exact copies kept, for results that copies cannot change."""
    return messages.accepted_rows(_messages(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.daily_movement_counts(_events(spark, data_dir))


def _notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.one_per_notice(read_table(use_utc(spark), data_dir, "movement_notices"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "reading_lines")


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.readings_view(csv_lines.read_readings(_lines(spark, data_dir)).drop("line_id"))


# --- messages and counts ----------------------------------------------------


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parsed_deliveries(_messages(spark, data_dir))


def malformed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every malformed delivery; those that are not counted also go to the ``quarantine`` table in ``out_dir``."""
    out = out_dir or run_dir(spark, "malformed_messages")
    messages.malformed_messages(_messages(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    report.filter(F.col("issue") != messages.COUNTED_ISSUE).write.mode("overwrite").parquet(f"{out}/quarantine")
    return report


def timestamp_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.timestamp_skew(_messages(spark, data_dir))


def keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir)


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.drop_redeliveries(_event_rows(spark, data_dir))


def publish_daily_counts(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The batch movement-count job: quarantine, counts table and notifications.

    Quarantined rows and counts are written first; notifications are encoded
    from the written counts table, so the counting runs once.
    """
    msgs = _messages(spark, data_dir)
    paths = {name: f"{out_dir}/{name}" for name in ("quarantine", "counts", "notifications")}
    messages.one_per_delivery(quality.quarantined(msgs)).write.mode("overwrite").parquet(paths["quarantine"])
    movement.daily_movement_counts(messages.keyed_events(msgs)).write.mode("overwrite").parquet(paths["counts"])
    counts = spark.read.parquet(paths["counts"])
    notifications.encode_notifications(counts).write.mode("overwrite").parquet(paths["notifications"])
    return paths


def daily_movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch count job into a fresh folder and return the stored counts."""
    paths = publish_daily_counts(use_utc(spark), data_dir, run_dir(spark, "daily_movement_counts"))
    return spark.read.parquet(paths["counts"])


def movement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.movement_history(_counts(spark, data_dir))


def encode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.encode_notifications(_counts(spark, data_dir))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.log_lines(_counts(spark, data_dir))


def result_store_merge(spark: SparkSession, data_dir: str, cutoff: datetime = MERGE_CUTOFF) -> DataFrame:
    """Counts of earlier messages, then the later messages merged in; returns the merged table."""
    msgs = _messages(spark, data_dir)
    path = run_dir(spark, "result_store_merge")
    early = F.col("ingest_ts").isNull() | (F.col("ingest_ts") < F.lit(cutoff))
    for name, part in (("earlier", early), (f"from_{int(cutoff.timestamp())}", ~early)):
        store.merge_counts(movement.daily_movement_counts(messages.keyed_events(msgs.filter(part))), path, name)
    return store.read_merged_counts(spark, path)


# --- quality ----------------------------------------------------------------


def message_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.message_issue_summary(_messages(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivery_report(_messages(spark, data_dir))


def lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lag_report(_events(spark, data_dir))


def lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lag_quantiles_approx(_events(spark, data_dir))


# --- notifications ----------------------------------------------------------


def decode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.decode_notifications(_notices(spark, data_dir))


def topic_subscription(spark: SparkSession, data_dir: str, binding_key: str | None = SUBSCRIPTION_KEY) -> DataFrame:
    return notifications.subscribe(_notices(spark, data_dir), binding_key).select("notice_id", "routing_key", "body")


def render_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.render_notifications(notifications.decode_notifications(_notices(spark, data_dir)))


def latest_notified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.latest_notified_counts(notifications.decode_notifications(_notices(spark, data_dir)))


def notification_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Differences between told and true counts; corrected notifications go to the ``topic`` folder in ``out_dir``."""
    out = out_dir or run_dir(spark, "notification_audit")
    notifications.notification_audit(_counts(spark, data_dir), latest_notified_counts(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/audit")
    audit = spark.read.parquet(f"{out}/audit")
    notifications.corrections(audit).write.mode("overwrite").parquet(f"{out}/topic")
    return audit


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    bindings = read_table(use_utc(spark), data_dir, "topic_bindings")
    return notifications.subscriber_deliveries(_notices(spark, data_dir), bindings)


def subscriber_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deliveries(spark, data_dir).select("binding_id", "subscriber", "notice_id", "routing_key")


def subscriber_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.subscriber_daily_digest(_deliveries(spark, data_dir))


# --- stays and rooms --------------------------------------------------------


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.stays(_event_rows(spark, data_dir))


def stays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stays(spark, data_dir)


def room_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.room_changes(_event_rows(spark, data_dir))


def room_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.room_transitions(_event_rows(spark, data_dir))


def time_in_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.time_in_rooms(_stays(spark, data_dir))


def room_time_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return stays.room_time_per_day(_stays(spark, data_dir))


def activity_bouts(spark: SparkSession, data_dir: str, pause_s: int = BOUT_PAUSE_S) -> DataFrame:
    """From when until when each person moved about without a long pause."""
    return stays.activity_bouts(_events(spark, data_dir), pause_s)


def _periods(spark: SparkSession, data_dir: str, cutoff: datetime) -> str:
    """Two regular runs of the period reports, each over its own newly arrived messages."""
    msgs, path = _messages(spark, data_dir), run_dir(spark, "periods")
    early = F.col("ingest_ts").isNull() | (F.col("ingest_ts") < F.lit(cutoff))
    for run, part in enumerate((early, ~early), 1):
        periods.take_in(msgs.filter(part), path, run)
    return path


def monthly_room_popularity(spark: SparkSession, data_dir: str, cutoff: datetime = MERGE_CUTOFF) -> DataFrame:
    """Entries and distinct visitors per room and month, merged from stored daily sketches."""
    return periods.room_popularity(spark, _periods(spark, data_dir, cutoff))


def monthly_lag_tails(spark: SparkSession, data_dir: str, cutoff: datetime = MERGE_CUTOFF) -> DataFrame:
    """Median and tail lag per month of arrival, merged from stored daily sketches."""
    return periods.lag_tails(spark, _periods(spark, data_dir, cutoff))


def history_update(spark: SparkSession, data_dir: str, cutoff: datetime = MERGE_CUTOFF) -> DataFrame:
    """Two regular runs, each over its own newly arrived messages; returns the stored stays."""
    msgs, path = _messages(spark, data_dir), run_dir(spark, "history_update")
    early = F.col("ingest_ts").isNull() | (F.col("ingest_ts") < F.lit(cutoff))
    for run, part in enumerate((early, ~early), 1):
        history.take_in(msgs.filter(part), path, run)
    return history.read_stays(spark, path)


def room_occupancy(spark: SparkSession, data_dir: str, as_of: datetime = OCCUPANCY_AS_OF) -> DataFrame:
    return rooms.room_occupancy(_event_rows(spark, data_dir), as_of)


def room_occupancy_timeline(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = TIMELINE_FIRST_HOUR,
    last_hour: datetime = TIMELINE_LAST_HOUR,
) -> DataFrame:
    return rooms.room_occupancy_timeline(_event_rows(spark, data_dir), first_hour, last_hour)


def room_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms.room_popularity(_events(spark, data_dir))


def room_popularity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rooms.room_popularity(_events(spark, data_dir), approximate=True)


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _stored_events(spark, data_dir)
    return rooms.daily_activity_summary(movement.daily_movement_counts(rows), stays.room_changes(rows), rows)


# --- alerts -----------------------------------------------------------------


def _overstays(spark: SparkSession, data_dir: str, as_of: datetime, rows: DataFrame | None = None) -> DataFrame:
    rows = (rows or _event_rows(spark, data_dir)).filter(F.col("event_ts") <= F.lit(as_of))
    limits = read_table(spark, data_dir, "stay_limits")
    return alerts.overstay_alerts(stays.stays(rows), limits, as_of)


def overstay_alerts(spark: SparkSession, data_dir: str, as_of: datetime = ALERTS_AS_OF) -> DataFrame:
    return _overstays(spark, data_dir, as_of)


def stay_limit_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overstay limits against each person's own history of stays."""
    return alerts.stay_limit_review(_stays(spark, data_dir), read_table(spark, data_dir, "stay_limits"))


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "visit_rules")


def visits_in_window(spark: SparkSession, data_dir: str, as_of: datetime = ALERTS_AS_OF) -> DataFrame:
    return alerts.visits_in_window(_event_rows(spark, data_dir), _rules(spark, data_dir), as_of)


def missed_visit_alerts(spark: SparkSession, data_dir: str, as_of: datetime = ALERTS_AS_OF) -> DataFrame:
    rows = cut_lineage(_event_rows(spark, data_dir).select("part_id", "event_ts", "room"), "events")
    return alerts.missed_visit_alerts(rows, _rules(spark, data_dir), as_of).drop("room")


def _stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events, one per delivery, stored once for jobs that read them several times."""
    return cut_lineage(_events(spark, data_dir).select("part_id", "event_ts", "room"), "events")


def _alert_kinds(spark: SparkSession, data_dir: str, as_of: datetime, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    missed = alerts.missed_visit_alerts(rows, _rules(spark, data_dir), as_of)
    return _overstays(spark, data_dir, as_of, rows), missed


def daily_alert_digest(spark: SparkSession, data_dir: str, as_of: datetime = ALERTS_AS_OF) -> DataFrame:
    rows = cut_lineage(_event_rows(spark, data_dir).select("part_id", "event_ts", "room"), "events")
    return alerts.daily_alert_digest(*_alert_kinds(spark, data_dir, as_of, rows))


def alert_delivery(spark: SparkSession, data_dir: str, as_of: datetime = ALERTS_AS_OF) -> DataFrame:
    """Every alert with the person or caregiver it goes to."""
    overstays, missed = _alert_kinds(spark, data_dir, as_of, _stored_events(spark, data_dir))
    # both kinds are read twice: to find who is concerned, and to send
    overstays, missed = cut_lineage(overstays, "overstays"), cut_lineage(missed, "missed-visits")
    return alerts.alert_delivery(overstays, missed, read_table(spark, data_dir, "topic_bindings"))


def alert_surge_review(
    spark: SparkSession, data_dir: str, least: int = SURGE_ALERTS, as_of: datetime = ALERTS_AS_OF
) -> DataFrame:
    """Days on which a person's alerts surge, beside what is usual for that person."""
    rows = _stored_events(spark, data_dir)
    digest = alerts.daily_alert_digest(*_alert_kinds(spark, data_dir, as_of, rows))
    room_times = stays.room_time_per_day(stays.stays(rows))
    return alerts.alert_surges(digest, movement.daily_movement_counts(rows), room_times, least)


# --- gateway CSV exports ----------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The good readings; bad lines go to the ``quarantine`` table in ``out_dir``."""
    out = out_dir or run_dir(spark, "csv_scan")
    csv_lines.line_issues(_lines(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return csv_lines.read_readings(_lines(spark, data_dir))


def csv_line_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.line_issues(_lines(spark, data_dir))


def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with inferred column types; the parsed text is stored once for the look at the types and the cast."""
    readings = csv_lines.read_readings(_lines(spark, data_dir)).drop("line_id")
    return csv_lines.inferred_scan(cut_lineage(readings, "readings"))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid export lines as sensor-queue message bodies, keyed by line."""
    return csv_lines.encode_readings(csv_lines.read_readings(_lines(spark, data_dir)))


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.first_readings(csv_lines.read_readings(_lines(spark, data_dir)))


def sensor_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the good export lines to a message folder (batch 0) and return them.

    Bad lines go to a quarantine folder beside it.
    """
    lines = _lines(spark, data_dir)
    out = run_dir(spark, "sensor_csv_ingest")
    csv_lines.line_issues(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    encoded = csv_lines.encode_readings(csv_lines.read_readings(lines))
    store.write_batch(encoded, f"{out}/messages", 0)
    return spark.read.parquet(f"{out}/messages").select("line_id", "routing_key", "body")


def csv_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of the exports' lines.  Every line is its own delivery, so none has copies to drop; the encoded
    rows are stored first, which keeps the CSV patterns out of the message checks."""
    encoded = cut_lineage(csv_lines.encode_readings(csv_lines.read_readings(_lines(spark, data_dir))), "encoded-readings")
    return movement.daily_movement_counts(messages.accepted_rows(csv_lines.readings_as_messages(encoded)))


# --- profiling --------------------------------------------------------------


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_overview(_view(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(cut_lineage(_view(spark, data_dir), "typed-readings"))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(_view(spark, data_dir), exact=False)


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_histogram(_view(spark, data_dir), profile.NUMERIC_COLUMNS)


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_correlations(_view(spark, data_dir))


def profile_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_rank_correlations(cut_lineage(_view(spark, data_dir), "typed-readings"))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_top_values(_view(spark, data_dir))


def data_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration job: the whole profile of the CSV readings read with an inferred schema."""
    return profile.profile_report(cut_lineage(csv_inferred_scan(spark, data_dir), "typed-readings"))

