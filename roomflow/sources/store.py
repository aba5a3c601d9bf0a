"""Folder sinks and the result store for daily counts.

Every sink writes one folder per batch id (``batch_id=N``) in overwrite
mode, so a replayed micro-batch replaces its own earlier output and never
adds to it.  Readers of a count store keep, per person and day, the count
from the latest batch: counts accumulate, so they are never summed across
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

COUNTS = StructType(
    [
        StructField("part_id", StringType()),
        StructField("day", DateType()),
        StructField("move_count", LongType()),
    ]
)


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch as Parquet under its own folder, replacing a replay."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All batch folders below ``path`` with their ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(schema.fields + [StructField("batch_id", LongType())]))
    return reader.parquet(path)


def latest_counts(batches: DataFrame, keys=("part_id", "day"), value: str = "move_count") -> DataFrame:
    """Per key the value written by the latest batch holding that key."""
    return batches.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current daily count per person and day in a count store."""
    return latest_counts(read_batches(spark, path, COUNTS))


# --- compaction ---------------------------------------------------------------
#
# A stream adds a folder with every batch, so a reader of an old store would
# open ever more of them.  Compaction writes the latest counts of all batches
# so far as one table beside the store, ``PATH-merged/upto=N``.  It counts only
# once Spark has marked it finished; until then readers use what was there
# before.  From then on they open that table and the batches after N.


def finished(spark: SparkSession, path: str, name: str = "batch_id") -> list[int]:
    """Numbers of the folders ``name=N`` below ``path`` that were written to their end, ascending."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    marks = hadoop_path(f"{path.rstrip('/')}/{name}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def read_numbered(spark: SparkSession, path: str, schema: StructType, numbers: list[int], name: str = "batch_id") -> DataFrame:
    """The rows of the folders ``name=N`` below ``path`` for the given numbers, with ``name`` as a column."""
    schema = StructType([*schema.fields, StructField(name, LongType())])
    if not numbers:
        return spark.createDataFrame([], schema)
    root = path.rstrip("/")
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{name}={n}" for n in numbers])


def merged_path(path: str) -> str:
    return f"{path.rstrip('/')}-merged"


def read_compacted_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current daily counts from the last compaction of the store and the batches after it."""
    merged = finished(spark, merged_path(path), "upto")[-1:]
    later = [n for n in finished(spark, path) if n > max(merged, default=-1)]
    known = read_numbered(spark, merged_path(path), COUNTS, merged, "upto").withColumnRenamed("upto", "batch_id")
    return latest_counts(known.union(read_numbered(spark, path, COUNTS, later)))


def compact_counts(spark: SparkSession, path: str) -> None:
    """Merge all finished batches of a count store into one table; without new ones nothing is done.

    Counts only grow from batch to batch, so one that arrives meanwhile and is already merged gives the same result
    when it is read again.  The batch folders stay where they are, for the storage's own retention.
    """
    batches, merged = finished(spark, path), finished(spark, merged_path(path), "upto")
    if batches and batches[-1] > max(merged, default=-1):
        read_compacted_counts(spark, path).write.mode("overwrite").parquet(f"{merged_path(path)}/upto={batches[-1]}")


# --- incremental upserts ----------------------------------------------------
#
# A merged count table is a set of named increments, the counts of the first
# messages among them.  Applying an increment again rewrites the same folder,
# so a repeated merge changes nothing; reading sums the increments per person
# and day, which raises existing counts and inserts new keys.


def merge_counts(increment: DataFrame, path: str, name: str) -> None:
    """Merge the counts of new messages into the table under ``name``."""
    increment.select(*COUNTS.fieldNames()).write.mode("overwrite").parquet(f"{path.rstrip('/')}/increment={name}")


def read_merged_counts(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.schema(COUNTS).parquet(path)
    return parts.groupBy("part_id", "day").agg(F.sum("move_count").cast("long").alias("move_count"))
