"""Room popularity and message lag over weeks, months or years, kept up to date from new messages alone.

Distinct visitors and lag quantiles of a month don't follow from those of its
days.  So every run stores, per room and day, a small sketch of who came, and
per arrival day a sketch of the lags.  Sketches merge into any longer period
without reading a message again.

Below ``path`` each table has a folder ``run=N`` per run.  ``lags`` is written
last; readers see a run from then on.  Repeating a run replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomflow.operators import messages, quality, rooms
from roomflow.session import cut_lineage
from roomflow.sources.store import finished, read_numbered

SCHEMAS = {
    "visitors": "room string, day date, entries long, visitors binary",
    "lags": "ingest_day date, messages long, breaches long, max_lag_s long, lags binary",
}


def take_in(new_messages: DataFrame, path: str, run: int) -> None:
    """Store the daily sketches of newly arrived messages.

    Exact copies of a delivery count once within a run; a copy that comes with a later run is an entry again.
    """
    events = cut_lineage(messages.keyed_events(new_messages).select("part_id", "event_ts", "room", "ingest_ts"), "events")
    rooms.daily_visitors(events).write.mode("overwrite").parquet(f"{path}/visitors/run={run}")
    quality.daily_lags(events).write.mode("overwrite").parquet(f"{path}/lags/run={run}")


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return read_numbered(spark, f"{path}/{table}", StructType.fromDDL(SCHEMAS[table]), finished(spark, f"{path}/lags", "run"), "run")


def room_popularity(spark: SparkSession, path: str, period: str = "month") -> DataFrame:
    """Entries and distinct visitors per room and ``period`` (week, month, quarter or year), by its first day."""
    return rooms.visitors_over(_read(spark, path, "visitors"), period)


def lag_tails(spark: SparkSession, path: str, period: str = "month") -> DataFrame:
    """Messages, breaches of the lag limit, and median, tail and largest lag per ``period`` of arrival."""
    return quality.lag_tails_over(_read(spark, path, "lags"), period)
