"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each row.

Each group of rows (say, a language) has a tree of its own, and the groups'
roots have one on top.  A tree is rolled up in blocks of FAN ** LEVELS rows:
the digits of the rows' places are grouped away one by one, and each parent
keeps its children as nested structs.  Opening the finished blocks again gives
every row the hashes beside its path, so no proof needs a join within a block.
The blocks' own hashes are the rows of the next, far smaller tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm.order import placed
from roomflow.session import cut_lineage

FAN, LEVELS = 8, 3
BLOCK = FAN**LEVELS
PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_hash(fields: Sequence[Column]) -> Column:
    """Hash of a row's fields, each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (group, place, size, hash, row): its hash and its nested children.

    A level of a group that has a single node left is passed on unchanged.
    """
    digits = [f"digit{level}" for level in range(1, LEVELS + 1)]
    rows = nodes.select(
        "group",
        "size",
        F.expr(f"place div {BLOCK}").alias("block"),
        *[F.expr(f"cast(place div {FAN**i} % {FAN} as int)").alias(d) for i, d in enumerate(digits)],
        F.struct("hash", "row").alias("node"),
    ).repartition("group", "block")  # each grouping below finds its rows together
    for i, digit in enumerate(digits):
        ordered = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "node")), lambda a, b: a["digit"] - b["digit"])
        rows = rows.groupBy("group", "size", "block", *digits[i + 1 :]).agg(F.transform(ordered, lambda c: c["node"]).alias("nodes"))
        hashes = F.transform("nodes", lambda n: n["hash"])
        own = F.when(F.col("size") > FAN**i, digest(F.array_join(hashes, ""))).otherwise(hashes[0])
        rows = rows.withColumn("node", F.struct(own.alias("hash"), "nodes")).drop("nodes")
    return rows


def opened(blocks: DataFrame) -> DataFrame:
    """The rows in ``blocks`` (group, size, block, node, path, top) with the hashes beside their way to the top."""
    rows = blocks.withColumn("place", F.col("block"))
    for i in reversed(range(LEVELS)):
        hashes = F.transform("node.nodes", lambda n: n["hash"])

        def with_path(node: Column, at: Column) -> Column:
            beside = F.struct(
                F.array_join(F.slice(hashes, F.lit(1), at), "").alias("before"),
                F.array_join(F.slice(hashes, at + 2, F.lit(FAN)), "").alias("after"),
            )
            path = F.when(F.col("size") > FAN**i, F.concat(F.array(beside), "path")).otherwise(F.col("path"))
            return F.struct((F.col("place") * FAN + at).alias("place"), node.alias("node"), path.cast(PATH).alias("path"))

        rows = rows.select("group", "size", "top", F.explode(F.transform("node.nodes", with_path)).alias("at")).select("group", "size", "top", "at.*")
    return rows.select("group", "place", "node.row", "path", "top")


def climbed(nodes: DataFrame) -> DataFrame:
    """Every row of ``nodes`` (group, place, size, hash, row) with its ``path`` up to its group's hash ``top``."""
    tiers = []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tiers.append(cut_lineage(rolled_up(nodes), "hash-blocks"))
        if most <= BLOCK:
            break
        most = -(-most // BLOCK)
        nodes = tiers[-1].select("group", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "node.hash", F.lit(0).alias("row"))
    rows = opened(tiers.pop().withColumns({"top": F.col("node.hash"), "path": F.array().cast(PATH)}))
    while tiers:
        above = rows.select("group", F.col("place").alias("block"), "path", "top")
        rows = opened(tiers.pop().join(above, ["group", "block"]))
    return rows


def manifest(docs: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to ``docs``, whose column ``leaf`` holds each row's hash.

    The rows of a ``group`` ascend by ``order``, nulls first, then by hash.  While there are several nodes, each run
    of FAN (the last may be shorter, even a single node) becomes the hash of their joined hashes.  The groups' hashes,
    in UTF-8 order of the groups and null first, give the root in the same way.  ``path`` has the joined hashes before
    and after each node on the way from the row to the root.  Repeated rows are leaves of their own; an empty table
    gives no rows.  Columns named like results are replaced.
    """
    keep = [c for c in docs.columns if c not in ("subroot", "root", "path")]
    # A leading mark keeps a null group apart from an empty name, and before it.
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
        F.col(order).alias("order"),
        F.col(leaf).alias("hash"),
        F.struct(*keep).alias("row"),
    )
    in_groups = cut_lineage(climbed(placed(rows, "group", "order", "hash")), "group-proofs")
    groups = in_groups.where("place = 0").select(F.lit(0).alias("group"), F.col("group").alias("row"), F.col("top").alias("hash"))
    roots = climbed(placed(groups, "group", "row")).select(F.col("row").alias("group"), F.col("path").alias("_up"), F.col("top").alias("root"))
    return in_groups.join(roots, "group").select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "_up").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; another than the manifest's root if the row was changed."""
    return F.aggregate(path, leaf, lambda own, beside: digest(F.concat(beside["before"], own, beside["after"])))


def proof_digest(path: Column) -> Column:
    """One hash of all hashes in a proof, from the row up."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""))
