"""Aggregates with bounded state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Log2 of the sketch's buckets.  Small groups are counted exactly, large ones within about one percent.
SKETCH_BITS = 14


#: Values a quantile sketch keeps per level: ranks are right within about half a percent.
QUANTILE_VALUES = 800


def distinct_sketch(value: Column) -> Column:
    """Sketch of the distinct non-null values; values are hashed first, as the sketch skips empty text."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def approximate_distinct(value: Column) -> Column:
    """Number of distinct non-null values."""
    return F.coalesce(F.hll_sketch_estimate(distinct_sketch(value)), F.lit(0))
