"""Scans of the input tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one input table as a file stream with its declared schema.

    A table that is a folder of part files is watched itself: every file that
    lands in it is a part.  Otherwise ``data_dir`` is watched for files named
    like the table, in sub-folders too (for example ``room_messages.parquet``
    written by a landing job).  New files are picked up in order of arrival:
    all at each trigger, or at most ``max_files``.
    """
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_folder(spark, table_path(data_dir, name)):
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found)
    return any(f.isDirectory() for f in found or [])
