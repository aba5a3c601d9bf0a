"""The stages from raw documents to packed sequences, one after the other."""

from __future__ import annotations

import importlib
import random

from pyspark.sql import functions as F


def test_stages_keep_their_promises(spark, data_root):
    pipeline = importlib.import_module("corpus_pipeline")
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        after = pipeline.cut_lineage(stage(spark, docs, folder), "stage")
        assert after.columns == docs.columns, name
        assert after.count() > 0.5 * docs.count(), name
        docs = after
    assert docs.where("text like '%@%.com%' or n_chars <> length(text)").count() == 0
    packed = pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_one_row_of_each_group_stays(spark):
    pipeline = importlib.import_module("corpus_pipeline")
    pick = random.Random(4)
    a, b, c, d = (" ".join(str(pick.randrange(10**6)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (2, b), (3, c), (1, c), (None, d), (None, d), (None, a), (None, b), (9, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (1, c), (None, d)], key=str)


def test_redaction_learns_from_every_document(spark, monkeypatch):
    pipeline = importlib.import_module("corpus_pipeline")
    met, seen = pipeline.pii.met_examples, []

    def counted(docs):
        examples = met(docs)
        seen.append(examples.where("label = 1").agg(F.sum("n")).first()[0])
        return examples

    monkeypatch.setattr(pipeline.pii, "met_examples", counted)
    # secrets made up for the test, in more documents than a sample would hold
    text = F.concat(F.lit("password=Zx81kq7ff9a"), F.col("id").cast("string")).alias("text")
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), text, F.lit(0).cast("long").alias("n_chars"))
    clean = pipeline.redact(spark, docs, "")
    assert seen == [12_000]
    assert clean.where("text = 'password=<SECRET>'").count() == 12_000
