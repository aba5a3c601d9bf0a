"""Places of rows in a given order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.session import cut_lineage


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place`` (from 0) and ``size``: each row's place in its ``group`` by the columns ``order``, and the group's rows.

    Rows are sorted in ranges of (group, order) that cut through large groups, and stored.  A range numbers its own
    rows; one small row per range and group says how many came before.  ``group`` has no nulls; nulls in ``order``
    come first, and rows that tie in it follow in any order.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
    stored = cut_lineage(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("_part", F.shiftright("_at", 33))
    within = Window.partitionBy(group)
    before = within.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        stored.groupBy(group, "_part")
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
        .select(group, "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(within).alias("size"))
    )
    return (
        stored.join(ranges, [group, "_part"])
        .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
        .drop("_part", "_at", "_first", "_before")
    )
