"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage
before it kept.  All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import jobs, mixing, pii, quality, simhash
from roomflow.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(spark, docs, data_dir)
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest doc_id, null ids last.

    Rows are told apart by a stored number of their own, so repeated and null ids don't bring copies back.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id._row") == F.col("component_id._row")).select("doc_id._row")
    return rows.join(first.hint("shuffle_hash"), "_row", "left_semi").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by marks; n_chars follows the new text."""
    found = pii.find_personal_data(docs.select(F.struct("*").alias("doc"), "text"))
    clean = found.select("doc", pii.redacted(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; one row per piece."""
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each result is stored before the next stage reads it."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
