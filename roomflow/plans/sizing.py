"""Size checks for the small side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000

# Rows that one task should sort or hold.
TASK_ROWS = 250_000


def partitions_for(stored: DataFrame, least: int | None = None) -> int:
    """How many partitions spread stored rows so that a task's memory stays the same however many rows there are.

    Left to itself, Spark sizes partitions by their compressed bytes, and event rows compress to a few bytes each.
    With fewer partitions than the session's own number, it would shuffle the rows again for a join; rows that are
    not joined afterwards can do with ``least``.
    """
    least = least or int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-stored.count() // TASK_ROWS))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The rows are counted by a Spark job first; a larger side is left to an
    ordinary shuffle join, where adaptive execution still splits skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
