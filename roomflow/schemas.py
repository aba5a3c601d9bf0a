"""Fixed schemas of the input tables and of the records derived from them."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROOM_MESSAGES = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("routing_key", StringType()),
        StructField("body", BinaryType()),
        StructField("ingest_ts", TimestampType()),
        StructField("redelivered", BooleanType()),
    ]
)

READING_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

MOVEMENT_NOTICES = StructType(
    [
        StructField("notice_id", LongType()),
        StructField("routing_key", StringType()),
        StructField("body", BinaryType()),
        StructField("published_ts", TimestampType()),
    ]
)

TOPIC_BINDINGS = StructType(
    [
        StructField("binding_id", LongType()),
        StructField("subscriber", StringType()),
        StructField("binding_key", StringType()),
        StructField("bound_ts", TimestampType()),
    ]
)

STAY_LIMITS = StructType(
    [
        StructField("limit_id", LongType()),
        StructField("part_id", StringType()),
        StructField("room", StringType()),
        StructField("max_stay_s", LongType()),
    ]
)

VISIT_RULES = StructType(
    [
        StructField("rule_id", StringType()),
        StructField("part_id", StringType()),
        StructField("room", StringType()),
        StructField("start_s", IntegerType()),
        StructField("remind_s", IntegerType()),
        StructField("warn_s", IntegerType()),
    ]
)

# A sensor reading: four positional text fields, never parsed further.
READINGS = StructType(
    [
        StructField("part_id", StringType()),
        StructField("ts_date", StringType()),
        StructField("ts_time", StringType()),
        StructField("room", StringType()),
    ]
)

TABLES = {
    "room_messages": ROOM_MESSAGES,
    "reading_lines": READING_LINES,
    "movement_notices": MOVEMENT_NOTICES,
    "topic_bindings": TOPIC_BINDINGS,
    "stay_limits": STAY_LIMITS,
    "visit_rules": VISIT_RULES,
}
