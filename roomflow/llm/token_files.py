"""Token ids in Parquet files that allow selective reads.

Rows lie in document order.  ``ids`` is a list column; ``doc_id`` and
``n_tokens`` beside it can be read without touching the ids.  Integers are
written with dictionary or delta encoding, in row groups and pages of set
size, with page indexes, so that a range of documents reads few pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomflow.llm.tokens import encoder

ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 32 << 20, 256 << 10, 2_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``text`` of whole documents and write them to the folder ``path``, in ascending doc_id order.

    Null and empty texts hold only ``end_id``.  Null ids come first; rows
    that share a doc_id follow in the order of the input.
    """
    fields = [("doc_id", pa.int64()), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))]
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = batch.slice(i, 500)
                ids = [b + end for b in encoder(tokenizer).encode(rows.column("text").to_pylist())]
                n = np.array([len(b) // 4 for b in ids])
                ends = np.concatenate([[0], n.cumsum()])
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                columns = [rows.column("doc_id"), rows.column("part"), at + ends[:-1], n, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)]
                at += int(ends[-1])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, np.ndarray) else c for c, (_, t) in zip(columns, fields)], schema=pa.schema(fields))

    ordered = (
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
        .repartitionByRange("doc_id", "_row")
        .sortWithinPartitions("doc_id", "_row")
        .select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part"))
    )
    (
        ordered.mapInArrow(tokenize, "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.writer.version", "PARQUET_2_0")  # delta encoding where a dictionary doesn't pay
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of ``path``: doc_id, start (tokens of all documents before it), n_tokens and ids."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(  # one row per file part, read without the ids
        F.col("part").alias("_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")
    )
    return rows.join(F.broadcast(parts), F.col("part") == F.col("_part")).select(
        "doc_id", (F.col("_before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ids_crc32, the checksum of the ids as little-endian unsigned 32-bit integers."""
    import zlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("ids")
            flat, ends = np.asarray(ids.values, "<i4"), np.asarray(ids.offsets)
            crc = pa.array([zlib.crc32(flat[s:e]) for s, e in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("start"), b.column("n_tokens"), crc], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
