"""Removal of passages that repeat across documents.

Repeated windows are found level by level.  At half the final length only a
sample of each text's windows is compared: the one with the smallest hash in
each full window, which equal full windows share.  Only windows repeated at
that length are extended to twice the length and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.session import cut_lineage

#: Odd multipliers of the two rolling hashes, with their inverses modulo 2**64.
BASES = tuple((b, pow(b, -1, 1 << 64)) for b in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
#: Words whose hashes a Python worker remembers.
REMEMBERED = 1_000_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


HASHES = WordHashes()


def window_hashes(words: np.ndarray, length: int, base: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, from the words' own hashes."""
    factor, inverse = (np.full(len(words) + 1, b, np.uint64) for b in BASES[base])
    factor[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(factor)[:-1])])
    return (sums[length:] - sums[:-length]) * np.cumprod(inverse)[: len(words) - length + 1]


def hashed_words(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()  # on bytes: at ASCII white space only
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def half_windows(words: np.ndarray, window: int) -> np.ndarray:
    """For every full window, the smallest hash among the half-length windows in it."""
    half = window_hashes(words, (window + 1) // 2)
    n, width = len(words) - window + 1, window // 2 + 1
    at, low = 1, half
    while 2 * at <= width:  # minima over 2, 4, 8 ... places
        low = np.minimum(low[:-at], low[at:])
        at *= 2
    return np.minimum(low[:n], low[width - at : width - at + n])


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove words covered by a window of ``window`` words that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept_text (the other words, joined
    by one blank) for every row.  Windows are judged on the input.  Null
    texts have no words.  Rows with a null doc_id stay whole and cause no
    removal; rows that share a doc_id don't remove from each other.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch.column("row").to_numpy(), []
            for text in batch.column("text").to_pylist():
                words = hashed_words(text)
                found.append(np.unique(half_windows(words, window)) if len(words) >= window else words[:0])
            n = [len(f) for f in found]
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(n)), n)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), ids, pa.array(np.repeat(rows, n))], ["half", "doc_id", "row"]
            )

    named = texts.where("doc_id is not null")
    sampled = cut_lineage(named.mapInArrow(sample, "half long, doc_id long, row long"), "half-windows")
    repeated = sampled.groupBy("half").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    candidates = sampled.join(repeated.select("half"), "half").groupBy("row").agg(F.collect_set("half").alias("halves"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                words = hashed_words(one.column("text")[0].as_py())
                halves = np.asarray(one.column("halves").flatten()).view(np.uint64)
                starts = np.flatnonzero(np.isin(half_windows(words, window), halves))
                a, b = (window_hashes(words, window, k)[starts].view(np.int64) for k in (0, 1))
                order = np.lexsort((b, a))  # one row per different window, with all its places
                a, b, starts = a[order], b[order], starts[order]
                new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)])
                places = pa.ListArray.from_arrays(pa.array(np.append(new, len(a)), pa.int32()), pa.array(starts, pa.int32()))
                ids, rows = (one.column(c).take(pa.array(np.zeros(len(new), np.int64))) for c in ("doc_id", "row"))
                yield pa.RecordBatch.from_arrays([pa.array(a[new]), pa.array(b[new]), ids, rows, places], ["a", "b", "doc_id", "row", "places"])

    # Both joins with the texts read the same shuffled copy of them, and build their tables from the other side.
    dealt = texts.repartition("row")
    windows = dealt.join(candidates.hint("shuffle_hash"), "row").select("text", "halves", "doc_id", "row").mapInArrow(
        extend, "a long, b long, doc_id long, row long, places array<int>"
    )
    first = F.min("doc_id").over(Window.partitionBy("a", "b").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    later = windows.withColumn("first", first).where("first < doc_id").groupBy("row").agg(F.flatten(F.collect_list("places")).alias("starts"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept, counts = batch.column("text").to_pylist(), [], []
            for text, starts in zip(texts, batch.column("starts")):
                words = (text or "").encode().split()
                n = len(words)
                if starts.is_valid:
                    change = np.zeros(n + 1, np.int64)
                    at = np.asarray(starts.values)
                    np.add.at(change, at, 1)  # rows that repeat a document give its places again
                    np.add.at(change, at + window, -1)
                    words = [words[i] for i in np.flatnonzero(change.cumsum()[:-1] == 0)]
                kept.append(b" ".join(words).decode())
                counts.append((n, n - len(words)))
            n, removed = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return (
        dealt.join(later.hint("shuffle_hash"), "row", "left")
        .select("doc_id", "text", "starts")
        .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string")
    )
