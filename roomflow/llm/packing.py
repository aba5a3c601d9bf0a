"""Packing tokenized documents into fixed-length training sequences.

The histogram of piece lengths decides the packing, so its cost doesn't grow
with the corpus: patterns of up to three lengths that fill a sequence are
enumerated, non-negative least squares fits how often each is used, the fit
is rounded, and what remains is packed best-fit, still by length.  Pieces
then take their places by their position among the pieces of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.ranks import number_within
from roomflow.session import cut_lineage

#: Steps of the least-squares fit, and the weight of short lengths in it: they can also fill gaps later.
FIT_STEPS, SHORT_WEIGHT = 150, 0.1
#: Share of the pieces kept out of the fit, so that all lengths are at hand for the gaps it leaves.
HELD_BACK = 0.1


def patterns_of(size: int, present: np.ndarray) -> np.ndarray:
    """Every way to fill ``size`` with two or three of the ``present`` lengths, as rows (a, b, c), a <= b <= c; a is 0 in pairs."""
    has = np.zeros(size + 1, bool)
    has[0] = True
    has[present] = True
    found = []
    for a in [0, *present[present <= size // 3].tolist()]:
        b = np.arange(max(a, 1), (size - a) // 2 + 1)
        b = b[has[b] & has[size - a - b]]
        found.append(np.stack([np.full(len(b), a), b, size - a - b], 1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeat count of each pattern by weighted non-negative least squares (accelerated projected gradient)."""
    size = len(counts) - 1
    weight = np.where(np.arange(size + 1) < size // 8, SHORT_WEIGHT, 1.0)
    weight[0] = 0.0

    def used(x: np.ndarray) -> np.ndarray:
        return sum(np.bincount(patterns[:, i], weights=x, minlength=size + 1) for i in range(3))

    def slope(residual: np.ndarray) -> np.ndarray:
        r = weight * residual
        return r[patterns[:, 0]] + r[patterns[:, 1]] + r[patterns[:, 2]]

    # One step length per pattern: the row sums of the normal matrix bound its curvature.
    step = 1.0 / np.maximum(slope(used(np.ones(len(patterns)))), 1e-9)
    x = np.zeros(len(patterns))
    y, t = x, 1.0
    for _ in range(FIT_STEPS):
        new = np.maximum(0.0, y + step * slope(counts - used(y)))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def best_fit(counts: np.ndarray) -> Counter:
    """Best-fit decreasing over a histogram: how often each combination of lengths is used."""
    size = len(counts) - 1
    open_bins: list[Counter] = [Counter() for _ in range(size + 1)]  # by free room
    free = np.zeros(size + 1, bool)
    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            rooms = np.flatnonzero(free[length:])
            room = length + int(rooms[0]) if len(rooms) else size
            if len(rooms):
                content, bins = open_bins[room].popitem()
            else:
                content, bins = (), left
            each = min(room // length, left)
            take = min(bins, left // each)
            if len(rooms) and take < bins:
                open_bins[room][content] += bins - take
            free[room] = bool(open_bins[room])
            open_bins[room - each * length][content + (length,) * each] += take
            free[room - each * length] = True
            left -= take * each
    return sum(open_bins, Counter())


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Places for all pieces of a length histogram (``counts[n]`` pieces of length n).

    One row per run of equal places: pieces ``first`` to ``last`` of a
    ``length`` lie at ``offset`` of the sequences from ``sequence`` on.
    """
    size = len(counts) - 1
    left = counts.astype(np.int64).copy()
    used: Counter = Counter()
    used[(size,)], left[size] = int(left[size]), 0
    held = (left * HELD_BACK).astype(np.int64)
    left -= held
    patterns = patterns_of(size, np.flatnonzero(left))
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        # Rounding the running total keeps the sum of many small fractions.
        whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
        for i in np.flatnonzero(whole):
            pattern = tuple(int(n) for n in patterns[i] if n)
            fits = min(int(whole[i]), *(int(left[n]) // k for n, k in Counter(pattern).items()))
            if fits > 0:
                used[pattern] += fits
                for n in pattern:
                    left[n] -= fits
    used += best_fit(left + held)
    taken, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    for pattern, times in used.items():
        offset = 0
        for n in pattern:
            rows.append((n, int(taken[n]), int(taken[n]) + times, sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "offset"])


def pieces_of(ids: Column, size: int) -> Column:
    """Pieces of one document's token bytes: all of ``size`` tokens, but for the first, which takes the rest."""
    n = (F.octet_length(ids) / 4).cast("long")
    first = F.when(n % size == 0, F.lit(size)).otherwise(n % size).cast("long")
    count = F.ceil(n / size).cast("int")

    def piece(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(first + (i - 1) * size).cast("long")
        length = F.when(i == 0, first).otherwise(F.lit(size)).cast("long")
        part = F.substring(ids, (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(i.alias("piece"), start.alias("start"), length.alias("length"), F.crc32(part).alias("ids_crc32"))

    return F.when(n > 0, F.transform(F.sequence(F.lit(0), count - 1), piece)).otherwise(F.array())


def pack(docs: DataFrame, ids: str, size: int = 2048) -> DataFrame:
    """Pack documents into sequences of at most ``size`` tokens.

    ``ids`` names the column of token bytes (little-endian unsigned 32-bit
    ids); every other column is kept.  Only documents longer than ``size``
    are cut.  One row per piece: ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``
    (place in the sequence, without gaps).  Documents without tokens and
    empty tables give no rows; repeated rows are packed each.  A kept column
    with the name of a result column is replaced.
    """
    own = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    keep = [c for c in docs.columns if c != ids and c not in own]
    pieces = cut_lineage(
        docs.select(F.struct(*keep).alias("doc"), F.explode(pieces_of(F.col(ids), size)).alias("p")).select(
            "doc", "p.*", F.xxhash64("doc", "p.piece", "p.ids_crc32").alias("_hash")
        ),
        "pieces",
    )
    histogram = pieces.groupBy("length").count().collect()  # at most ``size`` rows
    counts = np.zeros(size + 1, np.int64)
    for r in histogram:
        counts[r["length"]] = r["count"]
    places = plan_sequences(counts).sort_values(["length", "first"])
    # One row per pattern and place: bounded by ``size``, not by the corpus.
    shared = pieces.sparkSession.sparkContext.broadcast(places.to_numpy(np.int64))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first, _, sequence, offset = shared.value.T
        starts = np.searchsorted(length, np.arange(size + 2))
        for b in batches:
            n, rank = b["length"].to_numpy(), b["rank"].to_numpy()
            at = np.zeros(len(b), np.int64)
            for x in np.unique(n):
                rows = n == x
                at[rows] = starts[x] + np.searchsorted(first[starts[x] : starts[x + 1]], rank[rows], side="right") - 1
            b["sequence_id"], b["offset"] = sequence[at] + rank - first[at], offset[at]
            yield b.drop(columns="rank")

    ranked = number_within(pieces.withColumn("_all", F.lit(0)), int(counts.sum()), "length", "_all", "_hash", "rank")
    flat = ranked.select(*[F.col("doc")[c].alias(c) for c in keep], "piece", "start", "length", "ids_crc32", "rank")
    schema = flat.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return flat.mapInPandas(place, schema)
