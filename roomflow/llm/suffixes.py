"""Removal of long strings that occur more than once, by suffix arrays.

Every string of the wanted length contains short stretches; the one with the
smallest hash is its anchor, which all copies of the string share.  Texts are
cut into pieces whose strings have one anchor.  Most anchors occur once, and
most of the others only in equal pieces, which need no closer look.  Different
pieces with one anchor are sorted together into a suffix array, whose tree of
common-prefix intervals gives all repeats in them with all places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.session import cut_lineage

#: Bytes of the stretches among which anchors are chosen, at most; and odd multiplier of their rolling hash.
ANCHOR_BYTES, BASE = 128, 0x9E3779B97F4A7C15
#: Strings of one piece at most, and strings of a text that are hashed at once.
PIECE_STRINGS, HASHED = 600, 1 << 20
#: Bytes sorted into one suffix array, about.  Anchors with more different pieces than this have their strings counted one by one.
BLOCK_BYTES, MOST_PIECES = 1 << 20, 4_000


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the first ``n`` powers of BASE and of its inverse."""
    up, down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)])) for b in (BASE, pow(BASE, -1, 1 << 64)))
    return np.random.default_rng(1).integers(0, 2**64, 256, np.uint64), up, down


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(32)


def rolling(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes."""
    values, up, down = powers(1 << max(12, int(len(text)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[text] * up[: len(text)])])
    return mixed((sums[length:] - sums[:-length]) * down[: len(text) - length + 1])


def pieces_of(text: bytes, length: int) -> list[np.ndarray]:
    """Anchor, start and number of strings of each piece, and whether its anchor occurs in it more than once.

    A string is any run of ``length`` bytes.
    """
    found = []
    for start in range(0, len(text) - length + 1, HASHED):
        part = np.frombuffer(text, np.uint8, min(HASHED + length - 1, len(text) - start), start)
        stretch = min(ANCHOR_BYTES, length)
        hashes, width, n = rolling(part, stretch), length - stretch + 1, len(part) - length + 1
        low, at = hashes, 1
        while 2 * at <= width:  # minima over 2, 4, 8 ... places
            low = np.minimum(low[:-at], low[at:])
            at *= 2
        anchor = np.minimum(low[:n], low[width - at : width - at + n])
        new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        sizes = np.diff(np.append(new, n))
        cuts = -(-sizes // PIECE_STRINGS)  # long runs, as in a text of one repeated letter, are cut
        first = np.repeat(new, cuts) + PIECE_STRINGS * (np.arange(cuts.sum()) - np.repeat(cuts.cumsum() - cuts, cuts))
        sizes = np.diff(np.append(first, n))
        within = np.lib.stride_tricks.sliding_window_view(hashes, width)
        last = first + sizes - 1
        again = last + width - 1 - within[last][:, ::-1].argmin(1) > first + within[first].argmin(1)
        found.append((anchor[first], first + start, sizes, again))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, bool)]


class SuffixArray:
    """The suffixes of at least ``least`` bytes of short texts (under 1024 bytes each), in order, with their common prefixes."""

    def __init__(self, texts: list[bytes], least: int):
        self.lengths = np.array([len(t) for t in texts])
        self.begins = self.lengths.cumsum() - self.lengths
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.owner = np.repeat(np.arange(len(texts)), self.lengths)
        self.left = (self.begins + self.lengths)[self.owner] - np.arange(len(self.text))  # bytes up to the text's end
        self.least = least
        self.ranks = self._ranks()
        self.order = self._order()
        self.common = self._common()

    def _ranks(self) -> dict[int, np.ndarray]:
        """Rank of each place by its next 8, 16 ... 512 bytes; nothing follows a text's end."""
        padded = np.concatenate([self.text, np.zeros(8, np.uint8)])
        key = np.zeros(len(self.text), np.uint64)
        for i in range(8):
            key = key << np.uint64(8) | np.where(self.left > i, padded[i : i + len(key)], 0).astype(np.uint64)
        ranks, size = {}, 8
        while True:
            order = np.argsort(key)
            key = key[order]
            rank = np.empty(len(key), np.int64)
            rank[order] = np.concatenate([[0], (key[1:] != key[:-1]).cumsum()])
            ranks[size] = rank
            if size == 512:
                return ranks
            key = rank << 32 | self._behind(rank, size, np.arange(len(rank)))
            size *= 2

    def _behind(self, rank: np.ndarray, size: int, at: np.ndarray) -> np.ndarray:
        return np.where(self.left[at] > size, rank[np.minimum(at + size, len(rank) - 1)] + 1, 0)

    def _order(self) -> np.ndarray:
        long = np.flatnonzero(self.left >= self.least)
        rank = self.ranks[512]
        return long[np.lexsort((self.left[long], self._behind(rank, 512, long), rank[long]))]

    def _common(self) -> np.ndarray:
        """Bytes that each suffix shares with the one before it; 0 if fewer than ``least``."""
        common = np.zeros(len(self.order), np.int64)
        size = min(512, 1 << self.least.bit_length() - 1)
        if size >= 8:  # most neighbours share less: one look spares them the rest
            rank, back = self.ranks[size], self.least - size
            near = np.flatnonzero((rank[self.order[1:]] == rank[self.order[:-1]]) & (rank[self.order[1:] + back] == rank[self.order[:-1] + back])) + 1
        else:
            near = np.arange(1, len(self.order))
        a, b = self.order[near - 1], self.order[near]
        most, same, last = np.minimum(self.left[a], self.left[b]), np.zeros(len(near), np.int64), len(self.text) - 1
        for size in (512, 256, 128, 64, 32, 16, 8):
            rank = self.ranks[size]
            same += size * ((same + size <= most) & (rank[np.minimum(a + same, last)] == rank[np.minimum(b + same, last)]))
        for _ in range(7):
            same += (same < most) & (self.text[np.minimum(a + same, last)] == self.text[np.minimum(b + same, last)])
        common[near] = np.where(same >= self.least, same, 0)
        return common

    def repeats(self) -> Iterator[tuple[int, int, int]]:
        """Every maximal repeat as (length, first, last): its places are ``order[first : last + 1]``.

        A stack holds the open intervals of the common-prefix tree.  An interval whose suffixes all have the same byte
        before them is left out: the repeat that starts one byte earlier has the same places.
        """
        a, b = self.order[:-1], self.order[1:]
        start = (a == self.begins[self.owner[a]]) | (b == self.begins[self.owner[b]])
        differs = np.concatenate([[False], start | (self.text[a - 1] != self.text[b - 1])])
        inside = self.common > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if not differs[low:high].any():
                continue
            open_: list[list] = []
            for i, (shared, new) in enumerate(zip([*self.common[low:high].tolist(), 0], [*differs[low:high].tolist(), False]), low):
                first, diverse = i - 1, False
                while open_ and open_[-1][0] > shared:
                    length, first, own = open_.pop()
                    diverse = diverse or own
                    if diverse:
                        yield length, first, i - 1
                if open_ and open_[-1][0] == shared:
                    open_[-1][2] = open_[-1][2] or diverse or new
                elif shared:
                    open_.append([shared, first, diverse or new])

    def covered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start and end of every run of bytes inside repeats."""
        longest = np.zeros(len(self.order), np.int64)
        for length, first, last in sorted(self.repeats()):  # longer repeats lie within shorter ones' intervals
            longest[first : last + 1] = length
        at = self.order[longest > 0]
        change = np.zeros(len(self.text) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + longest[longest > 0], -1)
        inside = change.cumsum()[:-1] > 0
        ends = np.append(self.begins[1:], len(self.text)) - 1
        starts = np.flatnonzero(inside & ~(np.concatenate([[False], inside[:-1]]) & (self.left != self.lengths[self.owner])))
        stops = np.flatnonzero(inside & (~np.concatenate([inside[1:], [False]]) | np.isin(np.arange(len(inside)), ends))) + 1
        owner = self.owner[starts]
        return owner, starts - self.begins[owner], stops - self.begins[owner]


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in ``docs``.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and ``kept`` (the other bytes, UTF-8 unless a
    run ends within a character) for every row.  Strings are judged on the input, in the same text and in others, and
    may overlap.  Null texts are empty; repeated rows repeat all their strings.  ``length`` is at most 423.
    """
    if not 1 <= length <= 1023 - PIECE_STRINGS:
        raise ValueError(f"length must be from 1 to {1023 - PIECE_STRINGS}")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":")).cast("binary")
    # Rows are known by a 128-bit digest of what they hold, so that lost tasks find them again; equal rows share it.
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(F.concat(named, text))).alias("row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found, same = [], []
                for t in part.column("text").to_pylist():
                    anchors, starts, sizes, again = pieces_of(t, length)
                    same += [xxhash.xxh3_64_intdigest(t[s : s + n + length - 1]) for s, n in zip(starts.tolist(), sizes.tolist())]
                    found.append((anchors, starts, sizes, again))
                anchors, starts, sizes, again = (np.concatenate(c) for c in zip(*found))
                rows = part.column("row").take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(np.array(same, np.uint64).view(np.int64)), rows, pa.array(starts), pa.array(sizes.astype(np.int32)), pa.array(again)],
                    ["anchor", "piece", "row", "start", "strings", "again"],
                )

    pieces = cut_lineage(texts.mapInArrow(cut, "anchor long, piece long, row binary, start long, strings int, again boolean"), "anchored-pieces")
    closer = (F.min("piece") != F.max("piece")) | F.max("again")
    repeated = pieces.groupBy("anchor").agg(F.count("*").alias("n"), closer.alias("differ")).where("n > 1 or differ").drop("n")
    shared = cut_lineage(pieces.join(repeated, "anchor"), "shared-anchors")

    # One text of each different piece is enough.
    kinds = shared.where("differ").groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "strings")).alias("at"))
    many = kinds.groupBy("anchor").count().where(F.col("count") > MOST_PIECES).select("anchor", F.lit(True).alias("many"))
    wanted = kinds.join(many, "anchor", "left").groupBy("at.row").agg(F.collect_list(F.struct("anchor", "piece", "n", "many", "at.start", "at.strings")).alias("pieces"))
    dealt = texts.repartition("row")  # shuffled once, read by both joins

    def with_text(p: Column) -> Column:
        text = F.substring(F.col("text"), (p["start"] + 1).cast("int"), p["strings"] + (length - 1))
        return F.struct(p["anchor"].alias("anchor"), p["piece"].alias("piece"), p["n"].alias("n"), F.coalesce(p["many"], F.lit(False)).alias("many"), text.alias("text"))

    kind_texts = dealt.join(wanted.hint("shuffle_hash"), "row").select(F.inline(F.transform("pieces", with_text)))
    runs = sorted_runs(kind_texts.where("not many"), length).union(counted_runs(kind_texts.where("many"), length))
    whole = shared.where("not differ").select("row", "start", (F.col("start") + F.col("strings") + (length - 1)).alias("end"))
    partly = shared.where("differ").join(runs, ["anchor", "piece"]).select("row", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high")).alias("end"))
    spans = whole.union(partly).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, found in zip(batch.column("text").to_pylist(), batch.column("spans")):
                kept, at, removed, n = [], 0, 0, 0
                if found.is_valid:
                    starts, ends = (np.asarray(c) for c in found.values.flatten())
                    order = np.argsort(starts)
                    starts, reach = starts[order], np.maximum.accumulate(ends[order])
                    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
                    for start, end in zip(starts[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist()):
                        kept.append(t[at:start])
                        at, removed, n = end, removed + end - start, n + 1
                kept.append(t[at:])
                rows.append((len(t), removed, n, b"".join(kept)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        dealt.join(spans.hint("shuffle_hash"), "row", "left")
        .select(F.col("doc_id").cast("long"), "text", "spans")
        .mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


RUNS = "anchor long, piece long, low int, high int"


def run_batch(anchors: np.ndarray, pieces: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(anchors, pa.int64()), pa.array(pieces, pa.int64()), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["anchor", "piece", "low", "high"])


def sorted_runs(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated runs of bytes in each piece, from suffix arrays over all different pieces with the same anchor."""

    def search(anchors: list[int], names: list[int], counts: list[int], texts: list[bytes]) -> pa.RecordBatch:
        owner, low, high = SuffixArray(texts, length).covered()
        counts, sizes = np.array(counts), np.array([len(t) for t in texts])
        often = np.flatnonzero(counts > 1)  # equal pieces lie elsewhere, so all of it repeats
        once = counts[owner] == 1
        owner, low, high = (np.concatenate(c) for c in ((owner[once], often), (low[once], 0 * often), (high[once], sizes[often])))
        return run_batch(np.array(anchors)[owner], np.array(names)[owner], low, high)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [])
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "n", "text"))):
                if size >= BLOCK_BYTES and row[0] != held[0][-1]:
                    yield search(*held)
                    held, size = ([], [], [], []), 0
                for column, value in zip(held, row):
                    column.append(value)
                size += len(row[3])
        if size:
            yield search(*held)

    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.select("anchor", "piece", "n", "text").repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(blocks, RUNS)


def counted_runs(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many different pieces for one task: their strings are counted one by one."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, n, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "n", "text"))):
                told = [xxhash.xxh3_128_digest(text[i : i + length]) for i in range(len(text) - length + 1)]
                k = len(told)
                columns = [pa.array(told, pa.binary()), pa.array([anchor] * k), pa.array([piece] * k), pa.array(range(k), pa.int32()), pa.array([n] * k)]
                yield pa.RecordBatch.from_arrays(columns, ["string", "anchor", "piece", "low", "n"])

    rows = pieces.select("anchor", "piece", "n", "text").mapInArrow(strings, "string binary, anchor long, piece long, low int, n long")
    often = rows.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    return rows.join(often, "string").select("anchor", "piece", "low", (F.col("low") + length).cast("int").alias("high"))
