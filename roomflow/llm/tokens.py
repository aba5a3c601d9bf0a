"""Token ids of whole texts, one Arrow batch at a time."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

#: White space with the word after it.  No token of a byte-level or word-level BPE crosses from a word to the white
#: space behind it, so these stretches can be encoded one by one.  Python alone counts U+001C to U+001F as white space.
STRETCHES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A blank behind white space; texts without one can simply be split at their blanks.
RUN_OF_BLANKS = re.compile(r"\s ")
#: Characters below this are single letters to every tokenizer here; later ones may combine.
LATIN = 0x250
#: Words remembered by each Python worker; the older half is forgotten when they are reached.
REMEMBERED = 800_000
#: Rows handed back at once, and characters encoded at once.
BATCH_ROWS, SLICE_CHARS = 500, 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Words(dict):
    """Ids by word.

    Most words are plain ones, some with a punctuation mark behind them.  These go straight to the tokenizer's model,
    which spares the record of offsets that it keeps for texts.  Any other word gets an empty buffer when it is met
    for the first time; these are filled together before the ids are used.
    """

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes | bytearray:
        encoder = self.encoder
        ids = encoder.old.get(word)
        if ids is None:
            plain = encoder.plain(word)
            if plain is None:
                ids = bytearray()
                encoder.missing.append((word, ids))
            elif plain[2]:
                ids = self[plain[1]] + encoder.marks[plain[2]]
            else:
                ids = array("I", [t.id for t in encoder.tokenize(encoder.lead + word.translate(encoder.letters))]).tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words met before.

    Ids are returned as little-endian unsigned 32-bit integers in one byte
    string per text, which concatenates, cuts and checksums cheaply.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_file(path)
        # What the tokenizer makes of single letters and of the blank before a word, up to where letters can combine.
        letters = {code: self._split(chr(code)) for code in range(LATIN) if chr(code).isalpha()}
        self.letters = {code: parts[0] for code, parts in letters.items() if len(parts) == 1}
        self.lead = self._split(" a")[0][: -len(self.letters[ord("a")])]
        self.marks = {mark: self._bare(mark) for mark in ".,;:!?"}
        self.plain = re.compile(f"([{''.join(map(chr, self.letters))}]+)([.,;:!?]?)").fullmatch
        self.tokenize = self.tokenizer.model.tokenize
        self.half = max(1, remembered // 2)
        self.missing: list[tuple[str, bytearray]] = []
        self.old: dict[str, bytes] = {}
        self.new = Words(self)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars < SLICE_CHARS):
                chars += len(texts[end] or "")
                end += 1
            yield from self._slice(texts[start:end])
            start = end

    def _slice(self, texts: list[str | None]) -> list[bytes]:
        if len(self.new) > self.half:
            self.old, self.new = self.new, Words(self)
        found = [self._parts(t) if t else [] for t in texts]
        if self.missing:
            self._fill()
        return [b"".join(parts) for parts in found]

    def _parts(self, text: str) -> list[bytes | bytearray]:
        if RUN_OF_BLANKS.search(text):
            return [self.new[w[1:]] if w[0] == " " else self._bare(w) for w in STRETCHES.findall(text)]
        first, *words = text.split(" ")
        return [self._bare(first), *map(self.new.__getitem__, words)]

    def _bare(self, word: str) -> bytes:
        """Ids of a word that has no blank before it."""
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _split(self, text: str) -> list[str]:
        """The parts in which the tokenizer looks for tokens."""
        normalizer = self.tokenizer.normalizer
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

    def _fill(self) -> None:
        """Encode the missing words together and put their ids into the buffers already handed out for them."""
        missing, self.missing = self.missing, []
        for i in range(0, len(missing), 1000):
            words = missing[i : i + 1000]
            e = self.tokenizer.encode([" " + w for w, _ in words], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(e.ids, "<u4").tobytes()
            ends = np.bincount(np.array(e.word_ids, int), minlength=len(words)).cumsum() * 4
            start = 0
            for (_, buffer), end in zip(words, ends.tolist()):
                buffer += ids[start:end]
                start = end


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for one tokenizer file, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task owns one core
    return WordEncoder(path)


def with_token_bytes(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Replace ``text`` by ``ids``: its token ids and ``end_id`` as little-endian unsigned 32-bit integers.

    Null texts count as empty; no special tokens are added.  Rows go back in
    small batches, as ids take more room than their text.
    """
    keep = [f for f in docs.schema.fields if f.name not in ("text", "ids")]
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(i, BATCH_ROWS)
                ids = [b + end for b in encoder(path).encode(rows.column("text").to_pylist())]
                columns = [rows.column(f.name) for f in keep]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], [*(f.name for f in keep), "ids"])

    return docs.select("text", *(f.name for f in keep)).mapInArrow(encode, StructType([*keep, StructField("ids", BinaryType())]))
