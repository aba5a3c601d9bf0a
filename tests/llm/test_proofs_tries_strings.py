"""The Merkle manifest, the trie of shared openings and the removal of repeated strings, against plain versions.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomflow.llm import merkle, prefix_trie, suffixes


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# --- manifest ---


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, per leaf, its siblings on each level (joined) by direct calculation."""
    proofs = [[] for _ in leaves]
    nodes, level = leaves, 0
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            at = i // 8**level
            proof.append("".join(h for k, h in enumerate(nodes) if k // 8 == at // 8 and k != at))
        nodes, level = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], level + 1
    return nodes[0], proofs


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest_equals_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**block_levels)
    sizes = {None: 1, "": 9, "b": 150, "z": 65, "ä": 8}  # in the order of their UTF-8 bytes
    rows = [(None if i == 5 else i, g, f"text {i}" if i % 7 else None, "x") for g, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "n long, kind string, text string, root string").repartition(3)
    leaves = docs.withColumn("leaf", merkle.record_hash([F.col("n"), F.col("kind"), F.col("text")]))
    found = merkle.manifest(leaves, "kind", "n", "leaf").select(
        "*", merkle.folded(F.col("leaf"), F.col("path")).alias("folded"), merkle.folded(F.lit("0" * 64), F.col("path")).alias("altered"), merkle.proof_digest(F.col("path")).alias("proof")
    ).collect()

    def leaf(*fields):
        return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    expected, subroots, proofs = {}, [], {}
    for g in sizes:
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0))
        subroot, below = plain_tree([leaf(*r[:3]) for r in own])
        subroots.append(subroot)
        proofs[g] = list(zip(own, below))
    root, above = plain_tree(subroots)
    for g, subroot, up in zip(sizes, subroots, above):
        for r, below in proofs[g]:
            expected[r[:2]] = (leaf(*r[:3]), subroot, root, sha("".join(below + up)))
    assert {(r.n, r.kind): (r.leaf, r.subroot, r.root, r.proof) for r in found} == expected
    assert all(r.folded == root and r.altered != root for r in found)


def test_manifest_of_one_row_of_equal_rows_and_of_none(spark):
    def proofs(rows):
        docs = spark.createDataFrame(rows, "n long, kind string").withColumn("leaf", merkle.record_hash([F.col("n")]))
        return merkle.manifest(docs, "kind", "n", "leaf").collect()

    assert [(r.leaf, r.subroot, r.root, r.path) for r in proofs([(1, "a")])] == [(sha("1:1"),) * 3 + ([],)]
    equal = proofs([(None, None)] * 3)
    assert {r.root for r in equal} == {sha(sha("-") * 3)} and sorted(len(r.path[0].before) for r in equal) == [0, 64, 128]
    assert proofs([]) == []


# --- trie ---


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            sha(",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))),
        ))
    return rows


@pytest.mark.parametrize("parts", [1, 8, 40])
def test_trie_equals_plain_trie(spark, parts):
    pick = random.Random(parts)
    talks = {c: [(pick.choice(["user", "", "tool"]), pick.choice(["a", "é", ""])) for _ in range(pick.randrange(5))] for c in range(-3, 90)}
    talks |= {c: [("user", "hi"), ("assistant", "hello")] for c in range(100, 160)}  # exact copies, over several ranges
    talks[200] = [("user", "again")] * 300
    rows = [(c, None if t == 0 else t, r or None, x or None, 7) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 7)], "conv_id int, turn int, role string, text string, depth int")
    everyone = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = [tuple(r) for r in prefix_trie.prefix_trie(turns.repartition(5), everyone).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(set(found)) and set(found) == plain_trie(talks)


def test_trie_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none).collect() == []
    silent = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(2, 0, None, 2, 0, 1, 0, sha("2,4"))]


# --- repeated strings ---


def plain_runs(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    seen, runs = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1)), []
    for k, t in enumerate(texts):
        inside = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                inside[i : i + length] = b"\1" * length
        edges = [i for i in range(len(t) + 1) if inside[i] != (inside[i - 1] if i else 0)]
        runs += [(k, a, b) for a, b in zip(edges[::2], edges[1::2])]
    return runs


def test_suffix_array_finds_all_repeats():
    pick = random.Random(3)
    for _ in range(300):
        letters, length = pick.choice([b"ab", b"a\0", b"abc", bytes(range(97, 123))]), pick.choice([1, 3, 8, 9, 17])
        common = bytes(pick.choices(letters, k=length + 9))
        texts = [bytes(pick.choices(letters, k=pick.randrange(length, 60))) for _ in range(4)]
        texts += [bytes(pick.choices(letters, k=3)) + common + bytes(pick.choices(letters, k=3)) for _ in range(3)]
        array = suffixes.SuffixArray(texts, length)
        assert list(zip(*(c.tolist() for c in array.covered()))) == plain_runs(texts, length)
        for size, first, last in array.repeats():  # a group has every place of its string
            places = array.order[first : last + 1]
            string = bytes(array.text[places[0] : places[0] + size])
            assert sum(t.startswith(string, i) for t in texts for i in range(len(t))) == len(places)


@pytest.mark.parametrize("most_pieces", [4_000, 2])
def test_repeated_strings_are_removed(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(suffixes, "MOST_PIECES", most_pieces)
    monkeypatch.setattr(suffixes, "HASHED", 3_000)  # so that a long text is hashed in several steps
    pick = random.Random(5)

    def words(n):
        return " ".join(pick.choice("river élan stone Grün 12 of the".split()) for _ in range(n))

    common, copy = words(60), words(300)
    texts = [words(40) + common + words(40) for _ in range(12)] + [copy, copy, copy[:700] + "!" + copy[701:], None, "", "x", "ab" * 3_000, "\0" * 500]
    texts += [words(5_000), common + common, words(30) + words(90) * 2]
    rows = [(i, t, "k") for i, t in enumerate(texts)] + [(None, words(80), "k")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4)
    found = {r.doc_id: tuple(r)[1:] for r in suffixes.remove_repeated_strings(docs, 200).collect()}
    encoded = [(t or "").encode() for _, t, _ in rows]
    runs = plain_runs(encoded, 200)
    for k, (doc_id, *_) in enumerate(rows):
        own, text = [(a, b) for i, a, b in runs if i == k], encoded[k]
        kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in own)], [*(a for a, _ in own), len(text)]))
        assert found[doc_id] == (len(text), sum(b - a for a, b in own), len(own), kept), doc_id
    assert suffixes.remove_repeated_strings(docs.limit(0)).collect() == []
