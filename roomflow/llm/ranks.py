"""Positions within groups of any size, without gathering a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that one task orders, about.
SPAN = 50_000


def number_within(df: DataFrame, rows: int, group: str, order: str, shuffle_key: str, name: str, about: DataFrame | None = None) -> DataFrame:
    """Add ``name``: each row's position (from 0) in its group by ``order``, then by the hash ``shuffle_key``.

    ``order`` has few distinct values.  A group is cut into ranges of (order, leading bits of the hash), ranges are
    counted, and each range is numbered on its own from the count of the rows before it.  The positions don't depend
    on how finely groups are cut, so reruns and other cluster sizes agree.  Rows that tie in both columns follow in
    any order.  ``rows`` is the row count of ``df``; ``group`` and ``order`` have no nulls.  ``about`` may hold one row
    of further columns for each group, which are added as well.

    The rows are shuffled once: their ranges are joined by the columns by which they were numbered.
    """
    bits = max(1, math.ceil(math.log2(max(rows, 1) / SPAN + 1)))
    cut = df.withColumn("_range", F.shiftright(F.col(shuffle_key), 64 - bits))
    before = Window.partitionBy(group).orderBy(order, "_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(group, order, "_range").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    )
    if about is not None:
        starts = starts.join(about, group)
    ranges = [group, order, "_range"]
    within = Window.partitionBy(*ranges).orderBy(shuffle_key)
    return (
        cut.withColumn("_within", F.row_number().over(within) - 1)
        .join(starts, ranges)
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_range", "_within", "_start")
    )
