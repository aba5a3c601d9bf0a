"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint's 64 bits are cut into three segments.  If two fingerprints
differ in at most four bits, their two closest segments differ in at most two
bits together: one is equal and the other within two bits, or both are off by
one.  The perfect binary Golay code turns such nearness into equal keys: each
23-bit word lies within three bits of exactly one codeword, and words within
two bits of each other share a neighbour, so they share the codeword that the
neighbour decodes to.  Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.components import components
from roomflow.session import cut_lineage

MOST_BITS = 4
#: Lowest bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101
#: Fingerprints under one key that are compared pair by pair; more are searched group by group.
FEW = 32


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the XXH64 hashes (seed 42) of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], 42) for s, e in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each text as a long (its 64 bits)."""

    def run(batch: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    run.__annotations__ = {"batch": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "long")(text)


@lru_cache(maxsize=1)
def decoder() -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    words = np.arange(1 << 23, dtype=np.uint32)
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, np.uint32(GOLAY << (bit - 11)), np.uint32(0))
    error = np.zeros(1 << 11, np.uint32)  # by remainder
    for n in range(1, 4):
        for bits in combinations(range(23), n):
            e = sum(1 << b for b in bits)
            error[rest[e]] = e
    return ((words ^ error[rest]) >> 11).astype(np.uint16)


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, as (key, position of the fingerprint), without repeats."""
    code, found = decoder(), []
    n = len(prints)
    parts, near, odd = [], [], []
    for low, length in SEGMENTS:
        part = (prints >> np.uint64(low) & np.uint64((1 << length) - 1)).astype(np.int64)
        flipped = part[:, None] ^ np.concatenate([[0], 1 << np.arange(length)])[None, :]
        parts.append(part)
        near.append(code[flipped].astype(np.int64))
        odd.append((np.bitwise_count(part) & 1).astype(bool))

    def distinct(table: np.ndarray, kind: int) -> None:
        table = np.sort(table.reshape(n, -1), axis=1)
        new = np.ones(table.shape, bool)
        new[:, 1:] = table[:, 1:] != table[:, :-1]
        at = np.nonzero(new)[0]
        found.append((table[new] << 4 | kind, at))

    for kind, (i, j) in enumerate(permutations(range(3), 2)):  # i equal, j within two bits
        distinct(parts[i][:, None] << 12 | near[j], kind)
    for kind, (i, j) in enumerate(combinations(range(3), 2), 6):  # both off by one, so that their parities differ
        # A word of odd parity gives its own codeword; one of even parity those of its neighbours, the other among them.
        a, b = (np.where(odd[k][:, None], near[k][:, :1], near[k][:, 1:]) for k in (i, j))
        a, b = np.sort(a, 1), np.sort(b, 1)
        for t in (a, b):
            t[:, 1:][t[:, 1:] == t[:, :-1]] = -1  # codewords met before
        both = np.where((a[:, :, None] >= 0) & (b[:, None, :] >= 0), a[:, :, None] << 12 | b[:, None, :], -1).reshape(n, -1)
        at, column = np.nonzero(both >= 0)
        same = (odd[i] == odd[j])[at].astype(np.int64)  # both parities differ between the two, so this is equal
        found.append((both[at, column] << 5 | same << 4 | kind, at))
    return np.concatenate([k for k, _ in found]), np.concatenate([a for _, a in found])


def linked(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the same groups as all links among ``prints``, found without listing all pairs."""
    rest = prints
    while len(rest):
        group, rest = [rest[0]], rest[1:]
        while group and len(rest):
            seed = group.pop()
            near = np.bitwise_count(rest ^ seed) <= MOST_BITS
            for other in rest[near]:
                yield seed, other
            group.extend(rest[near])
            rest = rest[~near]


def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints under equal keys, from rows (key, print) in key order."""
    kept_keys, kept = [], []  # of the last key so far, which may go on

    def search(k: np.ndarray, p: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
        sizes = np.diff(np.append(starts, len(k)))
        a, b = [], []
        for s, n in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
            pairs = np.array(list(linked(p[s : s + n])), np.uint64).reshape(-1, 2)
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
        few = np.repeat((sizes > 1) & (sizes <= FEW), sizes)
        k, p = k[few], p[few]
        for apart in range(1, int(sizes[sizes <= FEW].max(initial=1))):
            near = (k[apart:] == k[:-apart]) & (np.bitwise_count(p[apart:] ^ p[:-apart]) <= MOST_BITS)
            a.append(p[:-apart][near])
            b.append(p[apart:][near])
        pairs = np.unique(np.stack([np.concatenate([*a, p[:0]]), np.concatenate([*b, p[:0]])]), axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    for batch in batches:
        k, p = batch.column("key").to_numpy(), batch.column("print").to_numpy().view(np.uint64)
        if not len(k):
            continue
        cut = int(np.searchsorted(k, k[-1]))
        if cut or (kept and kept_keys[0][0] != k[0]):
            yield search(np.concatenate([*kept_keys, k[:cut]]), np.concatenate([*kept, p[:cut]]))
            kept_keys, kept = [], []
        kept_keys.append(k[cut:])
        kept.append(p[cut:])
    if kept:
        yield search(np.concatenate(kept_keys), np.concatenate(kept))


def near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most four bits, directly or through others.

    Returns (doc_id, print, component_id) for every row; component_id is the
    smallest doc_id of the group.  Texts without words have fingerprint 0.
    Repeated rows are grouped like any copies; null ids name no group.
    doc_id may be of any type that has an order.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")), "fingerprints")
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("least"))

    def key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column("print").to_numpy().view(np.uint64)
            for i in range(0, len(p), 1000):
                key, at = keys(p[i : i + 1000])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(p[i : i + 1000][at].view(np.int64))], ["key", "print"])

    # Fingerprints are small and their keys many: keep the tasks from being merged by size.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = groups.select("print").repartition(parts, "print").mapInArrow(key_rows, "key long, print long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(find_links, "a long, b long")
    joined = components(links).withColumnRenamed("node", "_node")
    named = groups.join(joined, F.col("print") == F.col("_node"), "left").select(
        F.col("print").alias("_print"), "least", F.coalesce("component", "print").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = named.join(least, "component").select("_print", "component_id")
    return prints.join(by_print, F.col("print") == F.col("_print")).select("doc_id", "print", "component_id")
