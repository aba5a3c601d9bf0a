"""Table profiling: overview, column statistics, histograms, correlations
and frequent values, each computed with Spark aggregates over the table.

The profiled table is the readings view: the good CSV readings, with
``part_id`` and ``ts_date`` read as BIGINT where their text is an integer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from roomflow.functions.sketches import approximate_distinct
from roomflow.session import cut_lineage

INTEGER_TEXT = r"^-?[0-9]{1,18}\z"
NUMERIC_COLUMNS = ("part_id", "ts_date")
TEXT_COLUMNS = ("ts_time", "room")
QUARTILES = (0.25, 0.5, 0.75)
BINS = 10


def readings_view(readings: DataFrame) -> DataFrame:
    """The profiled view of readings: integer-looking ids and dates as BIGINT."""
    as_int = {c: F.when(F.col(c).rlike(INTEGER_TEXT), F.col(c).cast("long")) for c in NUMERIC_COLUMNS}
    return readings.select(
        *[as_int[c].alias(c) if c in as_int else F.col(c) for c in ("part_id", "ts_date", "ts_time", "room")]
    )


def profile_overview(view: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows (NULL equals NULL).

    Rows are first grouped by all columns (a partially aggregated count), so
    the totals come from the distinct rows and their multiplicities.
    """
    cols = view.columns
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0))
    groups = view.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
        F.coalesce(F.sum(F.col("_n") * nulls), F.lit(0)).cast("long").alias("missing_cells"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
    )


def profile_columns(view: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """One row of statistics per column, from an aggregate over the view.

    Exact quartiles come from running counts of each numeric column's values
    (see exact_quantiles); the approximate variant uses a distinct-count
    sketch and ``percentile_approx`` with bounded state.
    """
    aggs = []
    for c in view.columns:
        numeric = isinstance(view.schema[c].dataType, NumericType)
        col = F.col(c)
        distinct = F.count_distinct(col) if exact else approximate_distinct(col)
        if numeric:
            num = [F.avg(col), F.stddev_samp(col)]
        else:
            num = [F.lit(None), F.lit(None)]
        quartiles = F.percentile_approx(col, list(QUARTILES), accuracy) if numeric and not exact else F.lit(None)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(view.schema[c].dataType.simpleString()).alias("data_type"),
                F.count_if(col.isNull()).alias("n_null"),
                distinct.cast("long").alias("n_distinct"),
                F.min(col).cast("string").alias("min_value"),
                F.max(col).cast("string").alias("max_value"),
                num[0].cast("double").alias("mean"),
                num[1].cast("double").alias("stddev"),
                quartiles.cast("array<double>").alias("_q"),
            ).alias(c)
        )
    rows = view.agg(F.array(*aggs).alias("cols")).select(F.inline("cols"))
    if exact and numeric_columns(view):
        quartiles = [exact_quantiles(view, c).select(F.lit(c).alias("column_name"), F.col("quantiles").alias("_q")) for c in numeric_columns(view)]
        rows = rows.drop("_q").join(reduce(DataFrame.union, quartiles), ["column_name"], "left")
    return rows.select(
        "column_name",
        "data_type",
        "n_null",
        "n_distinct",
        "min_value",
        "max_value",
        "mean",
        "stddev",
        F.get("_q", 0).alias("q1"),
        F.get("_q", 1).alias("median"),
        F.get("_q", 2).alias("q3"),
    )


def numeric_columns(view: DataFrame) -> list[str]:
    return [f.name for f in view.schema.fields if isinstance(f.dataType, NumericType)]


def _all_integral(view: DataFrame, columns) -> bool:
    return all(isinstance(view.schema[c].dataType, IntegralType) for c in columns)


def _numeric_long(view: DataFrame, columns) -> DataFrame:
    """(column_name, value) rows of the numeric columns, NULLs left out."""
    kind = "long" if _all_integral(view, columns) else "double"
    stacked = view.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns])
        ).alias("s")
    ).select("s.column_name", "s.value")
    return stacked.filter(F.col("value").isNotNull())


def profile_histogram(view: DataFrame, columns=None, bins: int = BINS) -> DataFrame:
    """Equal-width histogram bins per numeric column; empty bins give no row.

    Bin numbers are computed in exact integer arithmetic, so a value on a bin
    edge always falls into the upper bin, and the largest value into the last.
    """
    columns = list(columns or numeric_columns(view))
    values = _numeric_long(view, columns)
    ranges = values.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    if _all_integral(view, columns):
        position = F.expr(f"(CAST(value - lo AS DECIMAL(20,0)) * {bins}) div CAST(hi - lo AS DECIMAL(20,0))")
    else:
        position = F.floor((F.col("value") - F.col("lo")) * bins / (F.col("hi") - F.col("lo")))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(position + 1, F.lit(bins)))
    counted = (
        values.join(F.broadcast(ranges), ["column_name"])
        .groupBy("column_name", "lo", "hi", b.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n_values"))
    )
    width = (F.col("hi") - F.col("lo")).cast("double") / bins
    single = F.col("hi") == F.col("lo")
    return counted.select(
        "column_name",
        "bin",
        F.when(single, F.col("lo").cast("double")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lower"),
        F.when(single, F.col("lo").cast("double")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_upper"),
        "n_values",
    )


def _pearson(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson r of two columns, NULL with fewer than two rows or a constant column."""
    r = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
    ok = (F.count(F.lit(1)) >= 2) & (F.min(a) != F.max(a)) & (F.min(b) != F.max(b))
    return df.agg(F.when(ok, r).alias("r"))


def profile_correlations(view: DataFrame, a: str = "part_id", b: str = "ts_date") -> DataFrame:
    pairs = view.select(a, b).filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    return _pearson(pairs, a, b).select(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), "r")


def running_counts(values: DataFrame, column: str, ranges: int | None = None) -> DataFrame:
    """Distinct values of a numeric column with ``_n``, their rows, ``_before``,
    the rows with smaller values, and ``_rows``, all rows.

    The distinct values are dealt into ``ranges`` ranges that hold about
    equally many of them (as many as shuffle partitions by default), whatever
    the values are.  Each range counts on its own from the rows of the ranges
    before it.  The dealt values are stored, as a second dealing could differ.
    """
    ranges = ranges or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    dealt = cut_lineage(counts.repartitionByRange(ranges, column).withColumn("_part", F.spark_partition_id()), "value-ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range, so it is broadcast by construction
    offsets = dealt.groupBy("_part").agg(F.sum("_n").alias("_total")).select(
        "_part",
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_total").over(Window.partitionBy()).alias("_rows"),
    )
    smaller = Window.partitionBy("_part").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("_within", F.coalesce(F.sum("_n").over(smaller), F.lit(0)))
        .join(F.broadcast(offsets), ["_part"])
        .select(column, "_n", (F.col("_offset") + F.col("_within")).alias("_before"), "_rows")
    )


def average_ranks(values: DataFrame, column: str, ranges: int | None = None) -> DataFrame:
    """(value, rank) of a numeric column, ranks counted from 1 and ties given their mean rank."""
    rank = F.col("_before") + (F.col("_n") + 1) / 2.0
    return running_counts(values, column, ranges).select(column, rank.alias(f"{column}_rank"))


def exact_quantiles(values: DataFrame, column: str, probabilities=QUARTILES) -> DataFrame:
    """One row with the array ``quantiles``: exact, with linear interpolation, NULL items without values."""
    counted = running_counts(values.select(column).where(F.col(column).isNotNull()), column)

    def quantile(p: float) -> Column:
        place = F.lit(p) * (F.col("_rows") - 1)

        def value_at(row: Column) -> Column:
            return F.max(F.when((F.col("_before") <= row) & (row < F.col("_before") + F.col("_n")), F.col(column).cast("double")))

        lower, upper, above = value_at(F.floor(place)), value_at(F.ceil(place)), F.max(place - F.floor(place))
        return F.when(lower == upper, lower).otherwise((1 - above) * lower + above * upper)

    return counted.agg(F.array(*map(quantile, probabilities)).alias("quantiles"))


def profile_rank_correlations(view: DataFrame, a: str = "part_id", b: str = "ts_date") -> DataFrame:
    """Spearman r: Pearson r of the average ranks of both columns."""
    pairs = view.select(a, b).filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    ranked = pairs.join(average_ranks(pairs.select(a), a), [a]).join(average_ranks(pairs.select(b), b), [b])
    return _pearson(ranked, f"{a}_rank", f"{b}_rank").select(
        F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), "r"
    )


def profile_top_values(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column as text, ties by value.

    The rank filter is planned as a window group limit, so every partition
    keeps only its own top ``k`` per column before the shuffle.
    """
    stacked = view.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in view.columns])
        ).alias("s")
    ).select("s.column_name", "s.v")
    counts = stacked.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n_values"))
    w = Window.partitionBy("column_name").orderBy(F.col("n_values").desc(), F.col("v").asc())
    return (
        counts.withColumn("value_rank", F.row_number().over(w))
        .filter(F.col("value_rank") <= k)
        .select("column_name", F.col("value_rank").cast("int").alias("value_rank"), F.col("v").alias("top_value"), "n_values")
    )


def profile_report(view: DataFrame) -> DataFrame:
    """A whole profile as one long table: section, column, metric and value as text."""
    def melt(df: DataFrame, section: str, column: str | None, metrics: list[str], key: str | None = None) -> DataFrame:
        col_name = F.col(column) if column else F.lit(None).cast("string")
        label = (lambda m: F.concat_ws(".", F.col(key).cast("string"), F.lit(m))) if key else (lambda m: F.lit(m))
        return df.select(
            F.lit(section).alias("section"),
            col_name.alias("column_name"),
            F.explode(F.array(*[F.struct(label(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])).alias("m"),
        ).select("section", "column_name", "m.metric", "m.value")

    overview = melt(profile_overview(view), "overview", None, ["n_rows", "n_columns", "missing_cells", "duplicate_rows"])
    columns = melt(
        profile_columns(view),
        "columns",
        "column_name",
        ["data_type", "n_null", "n_distinct", "min_value", "max_value", "mean", "stddev", "q1", "median", "q3"],
    )
    hist = melt(profile_histogram(view), "histogram", "column_name", ["bin_lower", "bin_upper", "n_values"], key="bin")
    sections = [overview, columns, hist]
    nums = numeric_columns(view)
    if len(nums) >= 2:
        for name, fn in (("pearson", profile_correlations), ("spearman", profile_rank_correlations)):
            r = fn(view, nums[0], nums[1]).withColumn("pair", F.concat_ws(",", "column_a", "column_b"))
            sections.append(melt(r, name, "pair", ["r"]))
    top = melt(profile_top_values(view), "top_values", "column_name", ["top_value", "n_values"], key="value_rank")
    sections.append(top)
    report = sections[0]
    for part in sections[1:]:
        report = report.unionByName(part)
    return report
