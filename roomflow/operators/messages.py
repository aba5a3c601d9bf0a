"""Sensor queue messages: parsing, validation and the accepted event rows.

A message body is the UTF-8 text ``part_id\\nts_date\\nts_time\\nroom``.  The
fields are positional and kept exactly as written: a person id is text, so
``0100123`` and ``100123`` are different people.

Validation gives each delivery at most one ``issue`` (first that applies):

* ``bad_encoding``   body is not valid UTF-8
* ``too_few_fields`` fewer than four fields
* ``bad_timestamp``  date or time cannot be read
* ``extra_fields``   more than four fields; reported, yet still counted

Rows without an issue, or with ``extra_fields``, are then checked for clock
skew against the broker's ``ingest_ts``.  What passes both checks is an
*accepted event*; every analytic works on those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.text import split_lines, strip_trailing_line_feeds, utf8_or_null
from roomflow.functions.times import MICROS_PER_DAY, parse_event_time
from roomflow.plans.sizing import partitions_for

QUARANTINE_ISSUES = ("bad_encoding", "too_few_fields", "bad_timestamp")
COUNTED_ISSUE = "extra_fields"

PARSED_COLUMNS = [
    "delivery_id",
    "part_id",
    "ts_date",
    "ts_time",
    "room",
    "n_fields",
    "event_ts",
    "ingest_ts",
]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Split each body into its four positional fields and read its event time.

    Stateless and shuffle-free; all other columns of ``messages`` pass
    through.  Invalid UTF-8 gives NULL fields and a NULL ``n_fields``.

    The fields come out of an ``explode`` of one element: the optimizer would
    otherwise repeat the split for every column and filter that uses them.
    """
    fields = split_lines(strip_trailing_line_feeds(utf8_or_null(F.col("body"))))
    parsed = messages.select("*", F.explode(F.array(fields)).alias("_fields")).select(
        "*",
        F.get("_fields", 0).alias("part_id"),
        F.get("_fields", 1).alias("ts_date"),
        F.get("_fields", 2).alias("ts_time"),
        F.get("_fields", 3).alias("room"),
        F.array_size("_fields").alias("n_fields"),
    )
    return parsed.drop("_fields").withColumn("event_ts", parse_event_time(F.col("ts_date"), F.col("ts_time")))


def issue_expr():
    n = F.col("n_fields")
    return (
        F.when(n.isNull(), F.lit("bad_encoding"))
        .when(n < 4, F.lit("too_few_fields"))
        .when(F.col("event_ts").isNull(), F.lit("bad_timestamp"))
        .when(n > 4, F.lit("extra_fields"))
    )


def _lag_micros():
    """Microseconds from event time to the broker's receive time (NULL if either is)."""
    return F.unix_micros("ingest_ts") - F.unix_micros("event_ts")


def skew_expr(max_past_days: int = 1000, max_future_days: int = 1):
    """'past' or 'future' when the event time lies beyond the bounds around
    ``ingest_ts`` (both exclusive); NULL otherwise or when ``ingest_ts`` is NULL."""
    lag = _lag_micros()
    return F.when(lag > F.lit(max_past_days * MICROS_PER_DAY), F.lit("past")).when(
        lag < F.lit(-max_future_days * MICROS_PER_DAY), F.lit("future")
    )


def accepted_expr(max_past_days: int = 1000, max_future_days: int = 1):
    """True for rows that become events: four or more fields, a readable event
    time, and no clock skew.

    Written so that each parsed value is referenced once: the skew window
    ``-future <= lag <= past`` is tested as ``|lag - centre| <= half-width``
    (both whole, as day lengths in microseconds are even).  Filters are pushed
    into the scan's stage with their inputs inlined, so a compact predicate
    keeps the generated code small.
    """
    past = max_past_days * MICROS_PER_DAY
    future = max_future_days * MICROS_PER_DAY
    within = F.abs(_lag_micros() - F.lit((past - future) // 2)) <= F.lit((past + future) // 2)
    return (F.col("n_fields") >= 4) & F.coalesce(within, F.col("event_ts").isNotNull())


def classify_messages(parsed: DataFrame, max_past_days: int = 1000, max_future_days: int = 1) -> DataFrame:
    """Add ``issue``, ``skew``, ``outcome`` and ``accepted`` to parsed messages.

    ``skew`` is only judged for rows that could be accepted (no issue, or
    ``extra_fields``).  ``outcome`` is the issue, else ``skew_past`` /
    ``skew_future``, else ``ok``.
    """
    skew = F.when(F.col("n_fields") >= 4, skew_expr(max_past_days, max_future_days))
    return (
        parsed.withColumn("issue", issue_expr())
        .withColumn("skew", skew)
        .withColumn(
            "outcome",
            F.coalesce(F.col("issue"), F.concat(F.lit("skew_"), F.col("skew")), F.lit("ok")),
        )
        .withColumn("accepted", accepted_expr(max_past_days, max_future_days))
    )


def one_per_delivery(df: DataFrame) -> DataFrame:
    """Collapse exact copies of a delivery (rows equal in ``delivery_id``).

    Planned as an aggregate, so a delivery repeated many times is collapsed
    map-side before the shuffle.
    """
    return df.dropDuplicates(["delivery_id"])


def parsed_deliveries(messages: DataFrame) -> DataFrame:
    """One parsed row per delivery_id (the parse_messages report)."""
    return one_per_delivery(parse_messages(messages).select(*PARSED_COLUMNS))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Every delivery with an issue, with its raw body.

    The filter runs before the de-duplication, so only the few malformed
    rows (and their bodies) are shuffled.
    """
    classified = classify_messages(parse_messages(messages))
    bad = classified.filter(F.col("issue").isNotNull()).select("delivery_id", "issue", "body", "ingest_ts")
    return one_per_delivery(bad)


def timestamp_skew(messages: DataFrame, max_past_days: int = 1000, max_future_days: int = 1) -> DataFrame:
    """Deliveries whose event time is too far from the broker's receive time."""
    classified = classify_messages(parse_messages(messages), max_past_days, max_future_days)
    flagged = classified.filter(F.col("skew").isNotNull()).select("delivery_id", "event_ts", "ingest_ts", "skew")
    return one_per_delivery(flagged)


def accepted_rows(messages: DataFrame, max_past_days: int = 1000, max_future_days: int = 1) -> DataFrame:
    """Accepted events before de-duplication: stateless, usable on a stream."""
    parsed = parse_messages(messages)
    return parsed.filter(accepted_expr(max_past_days, max_future_days)).select(
        "delivery_id", "part_id", "event_ts", "room", "ingest_ts", "redelivered"
    )


def keyed_events(messages: DataFrame, max_past_days: int = 1000, max_future_days: int = 1) -> DataFrame:
    """The accepted events, one row per delivery_id.

    Redeliveries under a new delivery_id stay (repeats are counted); only
    exact copies of one delivery collapse.  The projection to six narrow
    columns happens before the shuffle, so raw bodies never move.  Nearly all
    deliveries differ, so the rows are first spread over as many tasks as their
    number asks for; collapsing them where they are read would sort a whole
    file's rows in one task.
    """
    n_partitions = partitions_for(messages, messages.sparkSession.sparkContext.defaultParallelism)
    rows = accepted_rows(messages, max_past_days, max_future_days)
    return one_per_delivery(rows.repartition(n_partitions, "delivery_id"))


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """Opt-in: one event per person, event time and room (exact text)."""
    return events.select("part_id", "event_ts", "room").dropDuplicates(["part_id", "event_ts", "room"])
