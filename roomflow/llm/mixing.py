"""Mixing sources to target weights by systematic sampling of documents."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.llm.ranks import number_within

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source gives to the mix, from (source, source_size).

    Sources in code point order, null last, take the ``weights`` in turn and
    share ``share`` times all words by weight.  A target stops at ``most``
    times its source's size; the excess goes to the others by weight.  That
    ends where every source gets min(most * size, level * weight), and the
    level follows from the sources ordered by how soon they are full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("_full_at", "source")
    upto = full_first.rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    weight = F.array(*map(F.lit, [float(w) for w in weights]))[(F.row_number().over(order) - 1) % len(weights)]
    levels = (
        sizes.withColumn("_weight", weight)
        .withColumn("_full_at", F.col("source_size") * most / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * share)
        .withColumn("_full", F.sum("source_size").over(upto) * most)
        .withColumn("_rest", F.sum("_weight").over(everything) - F.sum("_weight").over(upto))
        # The level if exactly the sources up to this one are full; it is right where it fills these and not the next.
        .withColumn("_level", F.when(F.col("_rest") > 0, (F.col("_total") - F.col("_full")) / F.col("_rest")))
        .withColumn("_next", F.lead("_full_at").over(full_first))
        .withColumn("_none", F.col("_total") / F.sum("_weight").over(everything))
        .withColumn("_least", F.min("_full_at").over(everything))
        .withColumn("_fits", F.min(F.when(F.col("_level").between(F.col("_full_at"), F.col("_next")), F.col("_level"))).over(everything))
    )
    level = F.when(F.col("_none") <= F.col("_least"), F.col("_none")).otherwise(F.col("_fits"))
    target = F.least(F.col("source_size") * F.lit(float(most)), F.coalesce(level * F.col("_weight"), F.lit(float("inf"))))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document enters a mix of its sources.

    Returns all columns of ``docs`` in the struct ``doc``, and ``size``
    (words), ``source_size``, ``target`` (see source_targets) and ``copies``.
    A document of a source is expected target / source_size times.  These
    expectations are summed up along the source, one random offset (from
    ``seed``) is added, and a copy is taken at each whole number crossed.
    Documents follow by size class, then by hash, so that a source's words
    come close to its target, and reruns agree.  Null texts have size 0;
    documents of an empty source are taken never.  ``docs`` needs the columns
    doc_id, text and source.
    """
    # Named sources begin with "=", so that null is a source of its own and rows can be joined by plain equality.
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source")
    sized = docs.select(F.struct("*").alias("doc"), named, word_count(F.col("text")).alias("size")).select(
        "*",
        F.floor(F.log2(F.col("size") + 1) * 4).alias("_class"),
        F.xxhash64("doc.doc_id", "doc.text").alias("_hash"),
    )
    sizes = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.first("doc.source").alias("source"))
    targets = source_targets(sizes.drop("_source"), weights, share, most).withColumn("_source", named).drop("source")
    ranked = number_within(sized, docs.count(), "_source", "_class", "_hash", "_rank", about=targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = random.Random(seed).random()
    crossed = F.floor(rate * (F.col("_rank") + 1) + offset) - F.floor(rate * F.col("_rank") + offset)
    return ranked.select("doc", "size", "source_size", "target", crossed.alias("copies"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    mixed = mix(docs, **options)
    return mixed.where("copies > 0").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
