"""Load folders of gateway CSV files by path, each file once.

The folder is read as a file stream, whose checkpoint remembers the files
already loaded.  Every run takes the new ones and stops.  A run that dies is
repeated with the same files and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.functions.times import parse_event_time
from roomflow.schemas import READINGS
from roomflow.sources import csv_lines, store

REPORT = "file_name string, readings long, bad_lines long, first_event_ts timestamp, last_event_ts timestamp"
# A file source forgets files older than this, counted from the newest; gateways may upload old exports late.
MAX_FILE_AGE = "36500d"
# Tasks that look up new files; by default every file gets one of its own, which takes longer than the look.
LOOK_UP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _file_name():
    """The plain name of a row's file; Spark gives it percent-encoded, with plus signs left as they are."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _load_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the readings, bad lines and file report of one batch of files.

    Lines are stored first, numbered in file order, so that the header of a
    file (its smallest number in the block that starts at byte 0) stays the
    same row in every later step, whatever executor is lost.
    """
    spark = batch.sparkSession
    store.write_batch(batch.withColumn("line_id", F.monotonically_increasing_id()), f"{out}/lines", batch_id)
    lines = spark.read.parquet(store.batch_path(f"{out}/lines", batch_id))
    headers = lines.filter(F.col("block_start") == 0).groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    data = lines.join(headers.select("line_id"), "line_id", "left_anti").filter(F.col("line") != "")
    store.write_batch(csv_lines.parse_data_lines(data), f"{out}/parsed", batch_id)

    parsed = spark.read.parquet(store.batch_path(f"{out}/parsed", batch_id))
    good = F.col("issue").isNull()
    store.write_batch(parsed.filter(good).select("file_name", *READINGS.fieldNames()), f"{out}/readings", batch_id)
    store.write_batch(parsed.filter(~good).select("file_name", "line", "issue", "n_fields"), f"{out}/quarantine", batch_id)
    event_ts = F.when(good, parse_event_time(F.col("ts_date"), F.col("ts_time")))
    found = parsed.groupBy("file_name").agg(
        F.count_if(good).alias("readings"),
        F.count_if(~good).alias("bad_lines"),
        F.min(event_ts).alias("first_event_ts"),
        F.max(event_ts).alias("last_event_ts"),
    )
    report = headers.select("file_name").join(found, "file_name", "left").fillna(0, ["readings", "bad_lines"])
    store.write_batch(report, f"{out}/report", batch_id)


def load_csv_folder(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> DataFrame:
    """Load the files of ``folder`` that ``out`` doesn't hold yet; returns the report on all files loaded so far.

    ``out`` receives the tables ``readings``, ``quarantine`` (bad lines with
    their file and issue) and ``report``.  Only a line feed ends a line.  A
    file of no bytes has no line and gives no report row.
    """
    # an empty first part lets a folder without files give an empty report
    store.write_batch(spark.createDataFrame([], REPORT), f"{out}/report", -1)
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.text(folder).select(
        _file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
    writer = lines.writeStream.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
    usual = spark.conf.get(LOOK_UP_TASKS)
    spark.conf.set(LOOK_UP_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        writer.foreachBatch(lambda batch, batch_id: _load_batch(batch, batch_id, out)).start().awaitTermination()
    finally:
        spark.conf.set(LOOK_UP_TASKS, usual)
    return spark.read.parquet(f"{out}/report").drop("batch_id")
