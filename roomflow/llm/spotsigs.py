"""Document fingerprints from SpotSigs.

Words that are common in every text (articles, prepositions) anchor short
chains of the content words behind them.  Such chains survive changes
elsewhere in a text.  Far behind the last such word, words picked by their
hash are anchors too, so that texts of any language have chains throughout.
A fingerprint is the set of a text's chains, each as a
32-bit hash, written in ascending order as hex digits.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.  The start of a line is an anchor as well, so that texts
#: without common words have chains too.
ANCHORS = frozenset(
    """
    a an and are as at be by for from in is it of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de des du elle en est et il la le les par pas pour que qui sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split()
) | {"\n"}
CHAIN_WORDS = 2
#: Content words behind a common word after which hashed anchors begin, and the share of words (one in so many) that are.
ANCHOR_GAP, HASHED_ANCHORS = 12, 4
TOKEN = re.compile(r"\n|\w+")


def word_hash(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


def signatures(text: str) -> np.ndarray:
    """Ascending distinct hashes of the chains of ``text``: an anchor and the next CHAIN_WORDS content words."""
    content, anchors, last = [], [], 0
    for word in TOKEN.findall("\n" + text.lower()):
        if word in ANCHORS:
            last = len(content)
            anchors.append((word, last))
        else:
            content.append(word)
            if len(content) - last > ANCHOR_GAP and word_hash(word) % HASHED_ANCHORS == 0:
                anchors.append((word, len(content)))
    chains = {" ".join((word, *content[at : at + CHAIN_WORDS])) for word, at in anchors if at < len(content)}
    return np.unique(np.array([word_hash(c) for c in chains], np.uint32))


def written(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def jaccard(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two ascending hash sets; 0 where their sizes alone keep it below ``least``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (small + large - both)


def fingerprint_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and how like it stays when half of the text is replaced.

    The edited text ends with the start of the next document (in ascending
    doc_id order, the first after the last) in place of its own last half.
    Null texts are empty, null ids come first, and rows that share an id
    follow by a hash of their text.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(
        F.min(key).alias("first"), F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 10_000).alias("cuts")
    ).first()
    # Ascending ids that begin the ranges; the texts of a range are read in order by one task.
    begins = sorted({cuts["first"], *cuts["cuts"]}) if cuts["first"] is not None else [0]
    begin = F.array(*[F.lit(b).cast("long") for b in begins])
    own = F.size(F.filter(begin, lambda b: b <= F.col("_key"))) - 1
    # The first text of a range is also needed behind the last one of the range before.
    copies = F.when(
        F.array_contains(begin, F.col("_key")),
        F.array(F.struct(F.col("_own").alias("part"), F.lit(0).alias("ahead")), F.struct(F.pmod(F.col("_own") - 1, F.lit(len(begins))).alias("part"), F.lit(1).alias("ahead"))),
    ).otherwise(F.array(F.struct(F.col("_own").alias("part"), F.lit(0).alias("ahead"))))
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("_key"))
        .withColumn("_own", own)
        .select("doc_id", "text", "_key", F.explode(copies).alias("_copy"))
        .select("doc_id", "text", "_key", "_copy.part", "_copy.ahead")
        .repartitionById(len(begins), F.col("part"))
        .sortWithinPartitions("part", "ahead", "_key", F.xxhash64("text"))
        .select(F.col("doc_id").cast("long"), "text", "part", "ahead")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for b in batches:
            rows = []
            for doc_id, text, part, ahead in zip(b.doc_id, b.text, b.part, b.ahead):
                if last is None and ahead:
                    continue
                sigs = signatures(text)
                if last is not None:
                    rows.append(compared(*last, text, sigs))
                last = None if ahead else (doc_id, text, sigs)
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    def compared(doc_id: int | None, text: str, sigs: np.ndarray, next_text: str, next_sigs: np.ndarray) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + next_text[:half]
        edited_sigs = signatures(edited)
        digest = sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, written(sigs), written(edited_sigs), jaccard(sigs, edited_sigs), jaccard(sigs, next_sigs)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInPandas(compare, kinds)
