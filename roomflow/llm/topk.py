"""Exact top-k search by inner product, in three phases with one uniform threshold.

Vectors are read as PARTS shorter vectors, and a score is the sum of the
parts' scores.  First every task lists, for each query and part, the best
vectors; the k-th best full score among them is a safe cutoff, as at least k
vectors reach it.  A vector that reaches the cutoff has a part that scores at
least the cutoff divided by PARTS, so in the second phase only such entries
are collected.  Their other parts' scores are then added, which is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomflow.session import cut_lineage

PARTS = 2
#: Queries sent to all tasks at once, about, and vectors scored at once.
QUERY_BLOCK, SLICE = 4096, 512
NONE = np.iinfo(np.int64).min


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; missing last components count as 0, and those beyond ``width`` meet only such."""
    lengths = np.diff(np.asarray(vectors.offsets))
    flat = np.asarray(vectors.flatten(), np.int64)
    rows = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = flat
    return rows[:, :width]


def part_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Inner products of each part, queries by rows, as exact integers."""
    cuts = np.linspace(0, queries.shape[1], PARTS + 1).astype(int)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if largest < 2**53 else np.int64  # whole numbers below 2**53 are exact as floats, which multiply faster
    q, r = queries.astype(kind), rows.astype(kind)
    return [(q[:, a:b] @ r[:, a:b].T).astype(np.int64) for a, b in zip(cuts[:-1], cuts[1:])]


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties to the smaller id; entries met twice count once."""
    order = np.lexsort((ids, ~scores, query))  # ~ turns the order round like -, and has no overflow
    query, ids, scores = query[order], ids[order], scores[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    query, ids, scores = query[new], ids[new], scores[new]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < k
    return query[top], ids[top], scores[top]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for every query, without the query itself.

    ``vectors`` has vec_id and ``vector`` (whole numbers); ``is_query`` picks
    the query rows.  Returns query_id, rank (from 1), vec_id and score, ties
    going to the smaller vec_id; fewer rows where fewer vectors exist.  Null
    ids, null vectors and vectors with null components take no part.  Of
    rows that share a vec_id, the one with the greatest vector counts.
    Shorter vectors are filled with zeros.  Scores must fit a long.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = cut_lineage(usable.groupBy(F.col("vec_id").cast("long")).agg(F.max(F.col("vector").cast("array<long>")).alias("vector")).toDF("vec_id", "vector"), "vectors")
    queries = rows.where(is_query)
    blocks = math.ceil(queries.count() / QUERY_BLOCK)
    found = [
        search_block(rows, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i), k) for i in range(blocks)
    ] or [rows.select(F.lit(0).alias("query_id"), "vec_id", F.lit(0).alias("score")).limit(0)]
    entries = found[0]
    for more in found[1:]:
        entries = entries.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        entries.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("query_id").cast("long"), "rank", "vec_id", F.col("score").cast("long"))
    )


def search_block(rows: DataFrame, block: DataFrame, k: int) -> DataFrame:
    """Best entries (query_id, vec_id, score) of one block of queries from every task."""
    held = block.toArrow()  # about QUERY_BLOCK vectors
    lists = held.column("vector").combine_chunks()
    width = int(np.diff(np.asarray(lists.offsets)).max(initial=0))
    query_ids, queries = held.column("vec_id").to_numpy(), matrix(lists, width)
    sent = rows.sparkSession.sparkContext.broadcast((query_ids, queries))
    kinds, names = "query_id long, vec_id long, score long", ["query_id", "vec_id", "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        query_ids, queries = sent.value
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE):
                part = batch.slice(i, SLICE)
                ids = part.column("vec_id").to_numpy()
                scores = part_scores(queries, matrix(part.column("vector"), queries.shape[1]))
                yield ids, scores, query_ids[:, None] != ids[None, :]

    def as_rows(entries: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
        query, ids, scores = entries
        return pa.RecordBatch.from_arrays([pa.array(sent.value[0][query]), pa.array(ids), pa.array(scores)], names)

    def local_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.zeros(0, np.int64)
        kept = [(empty, empty, empty, empty)] * PARTS  # query, id, part's score, full score
        for ids, scores, other in scored(batches):
            total = sum(scores)
            for p, own in enumerate(scores):
                own = np.where(other, own, NONE)
                top = np.argpartition(~own, min(k, own.shape[1]) - 1, axis=1)[:, :k] if own.shape[1] > k else np.tile(np.arange(own.shape[1]), (len(own), 1))
                q = np.repeat(np.arange(len(own)), top.shape[1])
                at = top.ravel()
                ok = other[q, at]
                new = (q[ok], ids[at[ok]], own[q[ok], at[ok]], total[q[ok], at[ok]])
                q, i, s, t = (np.concatenate(x) for x in zip(kept[p], new))
                order = np.lexsort((i, ~s, q))
                order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
                kept[p] = (q[order], i[order], s[order], t[order])
        q, i, _, t = (np.concatenate(x) for x in zip(*kept))
        yield as_rows(best(q, i, t, k))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    gathered = rows.mapInArrow(local_lists, kinds).withColumn("rank", F.row_number().over(order))
    known = {r["query_id"]: r["score"] for r in gathered.where(F.col("rank") == k).collect()}  # one row per query of the block
    cutoffs = rows.sparkSession.sparkContext.broadcast(np.array([known.get(q, NONE) for q in query_ids.tolist()], np.int64))

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutoff = cutoffs.value[:, None]
        least = cutoff // PARTS + (cutoff % PARTS > 0)  # rounded up; without a cutoff every entry reaches it
        kept = [np.zeros(0, np.int64)] * 3
        for ids, scores, other in scored(batches):
            enough = other & (np.maximum.reduce(scores) >= least)
            q, at = np.nonzero(enough)
            total = sum(s[q, at] for s in scores)
            ok = total >= cutoff[q, 0]
            kept = list(best(*(np.concatenate(x) for x in zip(kept, (q[ok], ids[at[ok]], total[ok]))), k))
        yield as_rows(tuple(kept))

    return rows.mapInArrow(sufficient, kinds)
