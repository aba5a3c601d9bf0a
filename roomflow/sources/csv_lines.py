"""Gateway CSV exports: parse exported lines into readings.

Exports arrive as lines (one row per line with its file and position), so
parsing is a stateless projection that Spark runs next to the scan.  Quoting
follows the usual CSV rule: a field that starts with a double quote runs to
the next lone double quote, which must end the field, and a doubled quote
inside stands for one.  Any other quote, an unclosed quote, or a field count
other than four makes a line bad; bad lines are set aside with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.schemas import READINGS

# Possessive quantifiers match long fields and lines in a loop instead of by recursion.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
PLAIN_FIELD = r'[^",]*'
FIELD = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
# A whole line of well-quoted fields, any number of them.
WELL_QUOTED_LINE = f"^{FIELD}(?:,{FIELD})*+\\z"

N_FIELDS = len(READINGS.fields)
# A good data line: exactly four well-quoted fields, each one group.
GOOD_LINE = "^" + ",".join([f"({FIELD})"] * N_FIELDS) + "\\z"


def _field_value(raw):
    """Text of one raw field: unquoted and unescaped, or NULL when empty and unquoted.

    A plain field holds no quote, so removing the outer quotes and then
    halving doubled quotes is right for both kinds; ``raw`` is referenced
    twice, which keeps the expression small where filters inline it.
    """
    unquoted = F.regexp_replace(F.regexp_replace(raw, r'(?s)^"(.*)"\z', "$1"), '""', '"')
    return F.when(raw != "", unquoted)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``issue``, ``n_fields`` and the four reading fields.

    Headers (line 1 of each file, whatever its text) and empty lines are
    skipped.  ``issue`` is NULL for a good line, ``bad_quoting`` or
    ``wrong_field_count`` otherwise.  A good line with quotes is one match of
    the four-field pattern, whose groups are the fields.
    """
    return parse_data_lines(lines.filter((F.col("line_no") != 1) & (F.col("line") != "")))


def parse_data_lines(data: DataFrame) -> DataFrame:
    """``parse_lines`` for lines already known to be neither headers nor empty."""
    line, parts = F.col("line"), F.col("_parts")
    # Most lines hold no quote: their fields are what stands between the commas, and only the others need the patterns.
    split = data.withColumn("_parts", F.when(~F.contains(line, F.lit('"')), F.split(line, ",", -1)))
    plain = parts.isNotNull()
    well_quoted = plain | line.rlike(WELL_QUOTED_LINE)
    good = F.when(plain, F.size(parts) == N_FIELDS).otherwise(line.rlike(GOOD_LINE))
    issue = F.when(~well_quoted, F.lit("bad_quoting")).when(~good, F.lit("wrong_field_count"))
    # separators are the commas left once every quoted field is removed
    n_quoted = F.when(well_quoted, F.size(F.split(F.regexp_replace(line, QUOTED_FIELD, ""), ",", -1)))
    n_fields = F.when(plain, F.size(parts)).otherwise(n_quoted)
    fields = [
        F.when(plain, F.when(good & (parts[i] != ""), parts[i]))
        .when(good, _field_value(F.regexp_extract(line, GOOD_LINE, i + 1)))
        .alias(f.name)
        for i, f in enumerate(READINGS.fields)
    ]
    return split.select(*data.columns, n_fields.alias("n_fields"), issue.alias("issue"), *fields)


def read_readings(lines: DataFrame) -> DataFrame:
    """Good data lines as readings: line_id and the four text fields."""
    return parse_lines(lines).filter(F.col("issue").isNull()).select("line_id", *READINGS.fieldNames())


def line_issues(lines: DataFrame) -> DataFrame:
    """Bad data lines with their file, position, reason and field count."""
    return parse_lines(lines).filter(F.col("issue").isNotNull()).select(
        "line_id", "file_name", "line_no", "issue", "n_fields"
    )


def first_readings(readings: DataFrame, n: int = 1002) -> DataFrame:
    """The ``n`` readings first in file order (smallest line_id).

    The default of 1,002 matches a publisher that checks its cap of 1,000
    only after sending.  Planned as a top-k (TakeOrderedAndProject), so each
    partition keeps only its first ``n`` rows.
    """
    return readings.orderBy("line_id").limit(n)


def encode_readings(readings: DataFrame, queue: str = "sensor-events") -> DataFrame:
    """Readings as queue messages: the four fields joined by line feeds.

    A NULL field is written as empty text, so fields never shift.
    """
    body = F.concat_ws("\n", *[F.coalesce(F.col(c), F.lit("")) for c in READINGS.fieldNames()])
    return readings.select("line_id", F.lit(queue).alias("routing_key"), F.encode(body, "UTF-8").alias("body"))


def readings_as_messages(encoded: DataFrame) -> DataFrame:
    """Encoded readings in the queue-message schema: each line its own
    delivery, with no broker time and no redelivery flag set."""
    return encoded.select(
        F.col("line_id").alias("delivery_id"),
        "routing_key",
        "body",
        F.lit(None).cast("timestamp").alias("ingest_ts"),
        F.lit(False).alias("redelivered"),
    )


# Types tried, narrowest first, when inferring the type of a text column.
INFERRED_TYPES = ("int", "bigint", "double")


def infer_schema(readings: DataFrame, columns: list[str] | None = None) -> dict[str, str]:
    """Narrowest type per text column that every non-NULL value casts to.

    One aggregate counts, per column and candidate type, the values that fail
    to cast; only that single row of counts reaches the driver.
    """
    columns = columns or READINGS.fieldNames()
    checks = []
    for c in columns:
        for t in INFERRED_TYPES:
            bad = F.col(c).isNotNull() & F.trim(F.col(c)).try_cast(t).isNull()
            checks.append(F.count_if(bad).alias(f"{c}:{t}"))
    row = readings.agg(*checks).first()
    chosen = {}
    for c in columns:
        chosen[c] = next((t for t in INFERRED_TYPES if row[f"{c}:{t}"] == 0), "string")
    return chosen


def inferred_scan(readings: DataFrame) -> DataFrame:
    """Readings with each column cast to its inferred type."""
    types = infer_schema(readings)
    cols = [
        F.trim(F.col(c)).try_cast(t).alias(c) if t != "string" else F.col(c) for c, t in types.items()
    ]
    return readings.select(*cols)
