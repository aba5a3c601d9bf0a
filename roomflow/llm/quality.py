"""A text quality classifier built on compression.

Two zstandard dictionaries are made from labelled text, one good and one bad.
A text that resembles the good examples compresses better with the good
dictionary.  The difference of the two compressed sizes, normalised by the
text's length, becomes a probability through a logistic calibration on other
labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.plans.sizing import broadcast_if_small
from roomflow.session import cut_lineage

#: Texts that fill a dictionary at most.
MOST_FILLING = 1_500
LEVEL = 3
#: Penalty on the calibration's weights.
RIDGE = 1.0


@dataclass
class CompressionClassifier:
    good: bytes
    bad: bytes
    prior: float = 0.5  # the score of every text while there is nothing to learn from
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = field(default=None)

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for text in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=words, level=LEVEL, write_checksum=False, write_content_size=False))
        return made

    def measures(self, texts: pd.Series) -> np.ndarray:
        """Per text: the normalised size difference, and terms that let the calibration depend on length and repetition."""
        rows = []
        for t in texts:
            raw = (t or "").encode()
            good, bad = (len(c.compress(raw)) for c in self.compressors)
            rows.append((good, bad, len(raw) + 1))
        good, bad, size = np.array(rows, float).reshape(-1, 3).T
        by_size, by_both, length, packed = (bad - good) / size, (bad - good) / (bad + good), np.log(size), good / size
        return np.stack([by_size, by_both, length, packed, by_size * length, packed**2, packed * length, length**2, by_both**2], 1)

    def calibrate(self, measured: DataFrame) -> None:
        """Ridge logistic regression by Newton's method on all rows of (label, measures)."""
        n, *sums = totals(measured, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)]))
        self.centre, squares = np.reshape(sums, (2, -1)) / n
        self.scale = np.sqrt(np.maximum(squares - self.centre**2, 0)) + 1e-9
        centre, scale, w = self.centre, self.scale, np.zeros(len(self.centre) + 1)

        def slopes(measures: np.ndarray, labels: np.ndarray) -> np.ndarray:
            x = np.column_stack([np.ones(len(measures)), (measures - centre) / scale])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            return np.concatenate([x.T @ (labels - p), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

        for _ in range(50):
            sums = totals(measured, slopes)
            step = np.linalg.solve(sums[len(w):].reshape(len(w), -1) + RIDGE * np.eye(len(w)), sums[: len(w)] - RIDGE * w)
            w = w + step
            if np.abs(step).max() < 1e-9:
                break
        self.weights = w

    def score(self, texts: pd.Series) -> pd.Series:
        if self.weights is None:
            return pd.Series(np.full(len(texts), self.prior))
        x = (self.measures(texts) - self.centre) / self.scale
        return pd.Series(1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30))))


def totals(measured: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of what ``of`` makes of some rows' measures and labels; every task returns one short array."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [of(np.stack(b.measures), b.label.to_numpy(float)) for b in batches if len(b)]
        if parts:
            yield pd.DataFrame({"total": [np.sum(parts, 0)]})

    return np.sum([r.total for r in measured.mapInPandas(add, "total array<double>").collect()], 0)


def train(labelled: DataFrame, docs: DataFrame) -> CompressionClassifier:
    """Learn from ``labelled`` (doc_id, label 0 or 1) and the texts of ``docs``.

    Every labelled text is used, and as a whole.  Half of each kind fill its
    dictionary, up to MOST_FILLING texts picked by a hash of their id, as
    every task holds the dictionaries.  All others calibrate the score.
    Without texts of both labels every score is the share of good labels, or
    0.5 without any.
    """
    known = labelled.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    halves = known.where(F.xxhash64(F.col("doc_id"), F.lit(1)) % 2 != 0)
    picked = [halves.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_FILLING) for k in (0, 1)]
    few = cut_lineage(picked[0].union(picked[1]), "dictionary-documents")  # bounded by MOST_FILLING
    texts = docs.select("doc_id", "text")
    filling = texts.join(F.broadcast(few), "doc_id").orderBy(F.xxhash64("doc_id")).toPandas()
    content = ["\n".join(filling.text[filling.label == k].dropna()).encode() for k in (1, 0)]
    others = texts.join(broadcast_if_small(known.join(F.broadcast(few), "doc_id", "left_anti")), "doc_id")
    counts = {r["label"]: r["count"] for r in others.groupBy("label").count().collect()}
    model = CompressionClassifier(*content, prior=counts.get(1, 0) / sum(counts.values()) if counts else 0.5)
    if min(map(len, content)) < 8 or len(counts) < 2:
        return model

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b.label, "measures": list(model.measures(b.text))})

    measured = others.select("label", "text").mapInPandas(measure, "label int, measures array<double>")
    model.calibrate(cut_lineage(measured, "measured"))
    return model


def quality_score(text: Column, model: CompressionClassifier) -> Column:
    """Probability (0 to 1) that a text is good; null counts as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield model.score(batch)

    return F.pandas_udf(score, "double")(text)
