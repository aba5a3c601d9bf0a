"""A trie of the openings that conversations share.

Conversations are sorted by their turns, in ranges.  In this order, those that
share an opening lie together, and the turns that neighbours share say where
openings branch.  Each range joins neighbours by union-find, the longest shared
openings first; every join makes a branching node.  Openings that go on beyond
a range are partly counted there, under a key, and added up across ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.session import cut_lineage

#: Bytes that stand for one turn in a conversation's key.
TURN = 16
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, part int, ends string"
)
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def keyed_conversations(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, ``key`` (TURN bytes for each turn, in order) and ``sizes`` (bytes of each text)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    told = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("turn"), told.alias("told"), F.octet_length(text).alias("size")).alias("turn")
    )
    if everyone is not None:
        rows = rows.union(everyone.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None)))
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    key = F.unhex(F.array_join(F.transform("turns.told", F.hex), ""))
    return ordered.select("conv_id", key.alias("key"), F.col("turns.size").alias("sizes"))


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Number of turns that two keys share at their start; -1 without a neighbour."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN] == b[: middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class Forest:
    """The part of the trie that one range of sorted conversations shows.

    ``before`` and ``after`` are the turns that its first and last conversation share with those of the ranges next to
    it.  Each entry of ``groups`` is a run of neighbours that share their first ``depth`` turns.
    """

    def __init__(self, part: int, ids: list[int], keys: list[bytes], sizes: list[list[int]], before: int, after: int):
        self.part, self.ids, self.keys, self.sizes = part, ids, keys, sizes
        self.shared = [before, *map(shared_turns, keys, keys[1:]), after]
        self.owner = list(range(len(ids)))
        self.groups = [self.single(i) for i in range(len(ids))]
        self.rows: list[list] = []

    def single(self, i: int) -> dict:
        depth = len(self.keys[i]) // TURN
        # A leaf is counted where its last conversation lies, before one that doesn't go on from it.
        leaf = int(self.shared[i + 1] < depth)
        return {"low": i, "high": i, "depth": depth, "least": self.ids[i], "ends": 1, "children": 0, "leaves": leaf, "saved": 0, "below": []}

    def find(self, i: int) -> int:
        while self.owner[i] != i:
            self.owner[i] = i = self.owner[self.owner[i]]
        return i

    def grow(self) -> list[list]:
        for i in sorted(range(1, len(self.ids)), key=self.shared.__getitem__, reverse=True):
            a, b = self.find(i - 1), self.find(i)
            one, two = self.groups[a], self.groups[b]
            self.close(one, self.shared[i])
            self.close(two, self.shared[i])
            if len(one["below"]) < len(two["below"]):
                one["below"], two["below"] = two["below"], one["below"]
            one["below"] += two["below"]
            for count in ("ends", "children", "leaves", "saved"):
                one[count] += two[count]
            one["high"], one["least"] = two["high"], min(one["least"], two["least"])
            self.owner[b], self.groups[b] = a, None
        self.close(self.groups[self.find(0)], -1)
        return self.rows

    def close(self, group: dict, depth: int) -> None:
        """Write the nodes of ``group`` that are deeper than ``depth``."""
        low, high = group["low"], group["high"]
        while group["depth"] > depth:
            at = group["depth"]
            first = self.shared[low] < at  # otherwise it began in an earlier range
            whole = first and self.shared[high + 1] < at
            count = high - low + 1
            group["saved"] += (count - first) * (self.sizes[low][at - 1] if at else 0)
            told = ",".join(map(str, self.ids[low : low + group["ends"]]))
            node = None if whole else self.name(low, at)
            row = [
                group["least"], at, None, count, group["children"], group["leaves"], group["saved"],
                sha256(told.encode()).hexdigest() if whole else None, node, None, self.part, told if not whole and group["ends"] else None,
            ]
            for child in group["below"]:
                self.rows[child][2], self.rows[child][9] = group["least"], node
            group.update(depth=at - 1, ends=0, children=int(first), below=[len(self.rows)])
            self.rows.append(row)

    def name(self, i: int, depth: int) -> bytes:
        return md5(self.keys[i][: depth * TURN]).digest()


def prefix_trie(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row for each different opening (the first d turns, for every d from 0) of the conversations.

    ``turns`` has conv_id, turn, role and text; ``everyone`` may name further conversations (conv_id), which have no
    turns if ``turns`` has none.  Turns are ordered by ``turn``, null first; those with the same number follow by a
    hash.  Null roles and texts are empty, rows without conv_id take no part, and without conversations there are no
    rows.  Returned are

    - conv_id, the smallest conversation that starts so; depth; parent_conv_id, that of the opening one turn shorter
    - n_convs, conversations that start so; n_children, openings one turn longer; n_leaves, ends of branches from here on
    - saved_tokens, bytes of text from here on that need no second reading where conversations share turns
    - ends_sha256, hash of the ids of all conversations that end here, ascending and joined by commas
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed_conversations(turns, everyone).repartitionByRange(parts, "key", "conv_id").withColumn("part", F.spark_partition_id())
    stored = cut_lineage(ordered, "sorted-conversations")
    ranges = stored.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()  # one row per range
    beside = {
        own.part: (shared_turns(last and last.last, own.first), shared_turns(own.last, after and after.first))
        for last, own, after in zip([None, *ranges], ranges, [*ranges[1:], None])
    }

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, columns = None, ([], [], [])

        def nodes() -> Iterator[pa.RecordBatch]:
            rows = Forest(part, *columns, *beside[part]).grow() if columns[0] else []
            for i in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i : i + 10_000]), schema)], schema=schema)

        for batch in batches:
            for run in runs(batch):
                if run.column("part")[0].as_py() != part:
                    yield from nodes()
                    part, columns = run.column("part")[0].as_py(), ([], [], [])
                for column, name in zip(columns, ("conv_id", "key", "sizes")):
                    column += run.column(name).to_pylist()
        yield from nodes()

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in NODE.split(", "))])
    dealt = stored.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "key", "conv_id")
    return joined_across(cut_lineage(dealt.mapInArrow(grow, NODE), "range-nodes"))


def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Stretches of rows with an equal ``part``."""
    part = batch.column("part").to_numpy()
    start = 0
    while start < len(part):
        end = int(part.searchsorted(part[start], side="right"))
        yield batch.slice(start, end - start)
        start = end


def joined_across(nodes: DataFrame) -> DataFrame:
    """Add up the nodes that several ranges show, and name the parents that only then are known."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, told = None, None
        for batch in batches:
            done = []
            for own, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if own == node:
                    told.update(b"," + ends.encode())
                else:
                    if node is not None:
                        done.append((node, told.hexdigest()))
                    node, told = own, sha256(ends.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "told"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([told.hexdigest()], pa.string())], ["node", "told"])

    split = nodes.where("node is not null")
    # Conversations that are all alike may fill many ranges; their ids are hashed in order, as a stream.
    told = split.where("ends is not null").select("node", "part", "ends").repartition("node").sortWithinPartitions("node", "part").mapInArrow(digests, "node binary, told string")
    whole = split.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS], F.first("parent").alias("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    # Few rows: at most the turns at each end of a range.  Stored, so that Spark knows their size when it joins them.
    merged = cut_lineage(
        whole.join(told, "node", "left").withColumn("ends_sha256", F.coalesce("told", F.sha2(F.lit(b""), 256))).drop("told"), "joined-nodes"
    )
    named = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("node is null and parent is not null").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    return nodes.where("node is null and parent is null").select(columns).union(below.join(named, "parent", "left").select(columns))
