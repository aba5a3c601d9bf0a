"""Time helpers that never depend on the session time zone.

Event times are UTC instants.  Days are computed from epoch arithmetic so a
session in another zone still cuts days at UTC midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, as DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(float(MICROS_PER_DAY))).cast("int"))


def day_start(day: Column) -> Column:
    """00:00 UTC of a DATE, as TIMESTAMP."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (fractions dropped on each side)."""
    return F.unix_seconds(end) - F.unix_seconds(start)


# Date ``yyyyMMdd`` (eight digits), a space, then ``H:m:s`` with one or two
# digits per part; any other text matches as a whole, without groups.
EVENT_TIME_TEXT = r"(?s)^(?:([0-9]{4})([0-9]{2})([0-9]{2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})\z|.*)"


def parse_event_time(ts_date: Column, ts_time: Column) -> Column:
    """Event time from a ``yyyyMMdd`` date and an ``H:m:s`` time, in UTC.

    The date must be exactly eight ASCII digits forming a real calendar date;
    the time must be three parts of one or two digits with hour 0-23 and
    minute and second 0-59.  Anything else gives NULL.  The text is brought
    into ISO form, which a cast reads much faster than a date pattern.  An
    explicit ``Z`` makes the result independent of the session time zone, and
    each input is referenced once, so the expression stays small when the
    optimizer inlines it into filters.
    """
    text = F.regexp_replace(F.concat(ts_date, F.lit(" "), ts_time), EVENT_TIME_TEXT, "$1-$2-$3Z")
    return text.try_cast("timestamp")


def iso_day_end(day: Column) -> Column:
    """The last millisecond of a UTC day in ISO-8601: ``yyyy-MM-ddT23:59:59.999Z``."""
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T23:59:59.999Z"))
