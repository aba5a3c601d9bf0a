"""Topic notifications: encoding counts, log lines, decoding and delivery.

The wire body of a notification is ``<yyyy-MM-dd>T23:59:59.999Z,<count>``:
the last millisecond of the counted day and the count so far.  Consumers keep
the largest count per person and day, since counts only grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.text import utf8_bytes, utf8_or_null
from roomflow.functions.times import iso_day_end, utc_day
from roomflow.functions.topics import matches_pattern, matches_pattern_col, pattern_regex_col, dotted

# Characters a count may be surrounded by: space, tab, line feed, carriage return.
COUNT_PADDING = r"^[ \t\n\r]*([+-]?[0-9]+)[ \t\n\r]*\z"


def notification_body(day, move_count):
    return F.concat(iso_day_end(day), F.lit(","), move_count.cast("string"))


def encode_notifications(counts: DataFrame) -> DataFrame:
    """Daily counts as topic messages: routed by person, body as on the wire."""
    return counts.select(
        F.col("part_id").alias("routing_key"),
        utf8_bytes(notification_body(F.col("day"), F.col("move_count"))).alias("body"),
    )


def log_line(day, part_id, move_count):
    """``On d/m/yy, person P moved N times`` with an unpadded 1-based month."""
    return F.format_string(
        "On %d/%d/%d, person %s moved %d times",
        F.dayofmonth(day),
        F.month(day),
        F.year(day) - 2000,
        part_id,
        move_count,
    )


def log_lines(counts: DataFrame) -> DataFrame:
    return counts.select(log_line(F.col("day"), F.col("part_id"), F.col("move_count")).alias("line"))


def decode_body(body):
    """(day, move_count) read from a notification body; NULLs where it is off-format.

    The body is split at commas and must have exactly two parts.  The day is
    the text before the first ``T`` when that is exactly a valid yyyy-MM-dd
    date; the count is a 64-bit integer with optional sign and surrounding
    white space.  Both are judged independently.
    """
    text = utf8_or_null(body)
    parts = F.split(text, ",", -1)
    two = F.size(parts) == 2
    first = F.substring_index(F.get(parts, 0), "T", 1)
    day_ok = first.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    day = F.when(two & day_ok, F.try_to_date(first, "yyyy-MM-dd"))
    digits = F.regexp_extract(F.get(parts, 1), COUNT_PADDING, 1)
    count_ok = F.get(parts, 1).rlike(COUNT_PADDING)
    move_count = F.when(two & count_ok, digits.try_cast("long"))
    return day, move_count


def one_per_notice(notices: DataFrame) -> DataFrame:
    """Collapse exact copies of a notice (rows equal in notice_id)."""
    return notices.dropDuplicates(["notice_id"])


def decode_notifications(notices: DataFrame) -> DataFrame:
    day, move_count = decode_body(F.col("body"))
    return notices.select(
        "notice_id",
        F.col("routing_key").alias("part_id"),
        day.alias("day"),
        move_count.alias("move_count"),
    )


def render_text(part_id, move_count, day):
    return F.concat(
        F.lit("Person "),
        part_id,
        F.lit(" moved "),
        move_count.cast("string"),
        F.lit(" times between the rooms on the day of "),
        F.date_format(day, "yyyy-MM-dd"),
    )


def render_notifications(decoded: DataFrame) -> DataFrame:
    """Customer-facing sentence for each decoded notice with a day and count."""
    return decoded.filter(F.col("day").isNotNull() & F.col("move_count").isNotNull()).select(
        "notice_id", render_text(F.col("part_id"), F.col("move_count"), F.col("day")).alias("message_text")
    )


def subscribe(notices: DataFrame, binding_key: str | None = "#") -> DataFrame:
    """Notices a single binding pattern receives (a filter; no shuffle)."""
    return notices.filter(matches_pattern(F.col("routing_key"), binding_key))


def latest_notified_counts(decoded: DataFrame) -> DataFrame:
    """Largest count and number of notices per person and day."""
    valid = decoded.filter(F.col("day").isNotNull() & F.col("move_count").isNotNull())
    return valid.groupBy("part_id", "day").agg(
        F.max("move_count").alias("move_count"), F.count_distinct("notice_id").alias("notices")
    )


def notification_audit(counts: DataFrame, told: DataFrame) -> DataFrame:
    """Where the counts that subscribers were told differ from the true ones, per person and day.

    ``counts`` and ``told`` have part_id, day and move_count.  Nothing told is
    ``missing``, too little ``behind``, too much ``ahead``, and a count for a
    day without movements ``unfounded``.
    """
    true, said = F.col("move_count"), F.col("notified_count")
    status = (
        F.when(said.isNull(), "missing").when(true.isNull(), "unfounded").when(said < true, "behind").when(said > true, "ahead")
    )
    both = counts.join(told.select("part_id", "day", F.col("move_count").alias("notified_count")), ["part_id", "day"], "full")
    return both.select("part_id", "day", "move_count", "notified_count", status.alias("status")).filter(F.col("status").isNotNull())


def corrections(audit: DataFrame) -> DataFrame:
    """Topic messages with the true count wherever too little was told."""
    return encode_notifications(audit.filter(F.col("status").isin("missing", "behind")))


# --- fan-out of notices to many bindings -----------------------------------
#
# Every binding is given one equality anchor: its last word when that is
# literal, else its first word when that is literal.  A notice offers both of
# its own end words as anchors, so an anchored binding meets only notices that
# share that word, through an ordinary equi-join (skewed keys are split by
# adaptive execution).  Bindings with no literal end word ("#", "*", "*.#")
# are few console patterns; they meet every notice through a broadcast of
# checked size, or a salted join when there are too many of them.

WILD_BROADCAST_LIMIT = 10_000
WILD_SALT = 64


def _anchored_bindings(bindings: DataFrame) -> DataFrame:
    words = F.split(F.col("binding_key"), r"\.", -1)
    last = F.element_at(words, -1)
    first = F.element_at(words, 1)
    wild = F.array(F.lit("*"), F.lit("#"))
    side = (
        F.when(~F.array_contains(wild, last), F.lit("last"))
        .when(~F.array_contains(wild, first), F.lit("first"))
        .otherwise(F.lit("wild"))
    )
    word = F.when(side == "last", last).when(side == "first", first).otherwise(F.lit(""))
    return bindings.filter(F.col("binding_key").isNotNull()).select(
        "binding_id",
        "subscriber",
        "binding_key",
        "bound_ts",
        side.alias("anchor_side"),
        word.alias("anchor_word"),
        pattern_regex_col(F.col("binding_key")).alias("pattern_regex"),
    )


def deliver(rows: DataFrame, bindings: DataFrame, condition=None) -> DataFrame:
    """Every pair of a row and a binding whose pattern matches the row's ``routing_key``.

    ``condition`` narrows the pairs further.  All columns of the rows are
    kept, followed by ``binding_id``, ``subscriber`` and ``bound_ts``.
    """
    anchored = _anchored_bindings(bindings)
    key_words = F.split(F.col("routing_key"), r"\.", -1)
    offers = rows.select(
        "*",
        F.inline(
            F.array(
                F.struct(F.lit("last").alias("anchor_side"), F.element_at(key_words, -1).alias("anchor_word")),
                F.struct(F.lit("first").alias("anchor_side"), F.element_at(key_words, 1).alias("anchor_word")),
            )
        ),
    )

    received = F.regexp(dotted(F.col("routing_key")), F.col("pattern_regex"))
    if condition is not None:
        received = condition & received
    cols = [*rows.columns, "binding_id", "subscriber", "bound_ts"]

    keyed = anchored.filter(F.col("anchor_side") != "wild")
    by_anchor = offers.join(keyed, ["anchor_side", "anchor_word"]).filter(received).select(*cols)

    wild = anchored.filter(F.col("anchor_side") == "wild").drop("anchor_side", "anchor_word")
    if wild.count() <= WILD_BROADCAST_LIMIT:
        by_wild = rows.join(F.broadcast(wild), on=received, how="inner")
    else:
        salts = F.explode(F.sequence(F.lit(0), F.lit(WILD_SALT - 1))).alias("_salt")
        salted_wild = wild.select("*", salts)
        salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(WILD_SALT)).cast("int"))
        by_wild = salted_rows.join(salted_wild, "_salt").filter(received)
    return by_anchor.unionByName(by_wild.select(*cols))


def subscriber_deliveries(notices: DataFrame, bindings: DataFrame) -> DataFrame:
    """One row per binding and notice it receives (bound at or before publishing)."""
    notices = notices.select("notice_id", "routing_key", "published_ts")
    return deliver(notices, bindings, F.col("bound_ts") <= F.col("published_ts"))


def subscribers_of(keys: DataFrame, bindings: DataFrame) -> DataFrame:
    """Per distinct ``routing_key`` its subscribers, each with the time of the first matching binding.

    Several matching bindings of one subscriber give one row, so a join of
    events or alerts with this table tells each subscriber once.
    """
    pairs = deliver(keys.select("routing_key").distinct(), bindings)
    return pairs.groupBy("routing_key", "subscriber").agg(F.min("bound_ts").alias("bound_ts"))


def latest_sentences(notices: DataFrame, bindings: DataFrame) -> DataFrame:
    """Per subscriber, person and day the sentence for the largest count that reached them.

    ``notices`` holds topic messages (``routing_key`` and ``body``); when a
    subscription was bound doesn't matter.
    """
    day, move_count = decode_body(F.col("body"))
    decoded = notices.select("routing_key", day.alias("day"), move_count.alias("move_count")).dropna()
    latest = decoded.groupBy("routing_key", "day").agg(F.max("move_count").alias("move_count"))
    return latest.join(subscribers_of(latest, bindings), ["routing_key"]).select(
        "subscriber",
        F.col("routing_key").alias("part_id"),
        "day",
        render_text(F.col("routing_key"), F.col("move_count"), F.col("day")).alias("message_text"),
    )


def subscriber_daily_digest(deliveries: DataFrame) -> DataFrame:
    """Per subscriber and UTC publishing day: distinct notices and routing keys.

    Pre-aggregated to one row per subscriber, day and notice before the
    distinct counts, so a busy subscriber is reduced map-side.
    """
    per_notice = deliveries.groupBy(
        "subscriber", utc_day(F.col("published_ts")).alias("day"), "notice_id"
    ).agg(F.first("routing_key").alias("routing_key"))
    return per_notice.groupBy("subscriber", "day").agg(
        F.count(F.lit(1)).alias("notices"), F.count_distinct("routing_key").alias("routing_keys")
    )
