"""Corpus operators against plain versions on small made-up tables.

Texts, addresses, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from roomflow.llm import components, mixing, packing, pii, quality, repeats, simhash, spotsigs, token_counts, token_files, topk
from roomflow.llm.tokens import WordEncoder, tokenizer_file, with_token_bytes

WORDS = "the of and house river stone walks under Grün élan maison casa perro 12 7.5 quickly to in a bright".split()
DOCS = "doc_id long, text string, source string, size int, spans string"  # with columns named like results


def text_of(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


def make_docs():
    long = text_of(1, 6000)
    copy = text_of(2, 120)
    texts = [long, copy, copy, copy + " end", "start " + copy, None, "", "   \n\t ", "one", "a  b   c\n\n d\t", "　x \x1c!\x1c é", text_of(3, 70), text_of(4, 300) + " " + text_of(3, 70)]
    texts += [text_of(10 + i, 5 + 13 * i) for i in range(20)]
    return [(i, t, None if i == 4 else f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return make_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_tokenizer(rows, name):
    plain, fast = Tokenizer.from_file(tokenizer_file(name)), WordEncoder(tokenizer_file(name), remembered=50)
    texts = [t for _, t, *_ in rows] + ["don't 'S a ", " a", "\r\n x", "a \n b", "é ̈x"]
    for text, ids in zip(texts, fast.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_odd_texts_have_the_tokenizers_ids(rows, name):
    plain, fast = Tokenizer.from_file(tokenizer_file(name)), WordEncoder(tokenizer_file(name), remembered=500)
    odd = random.Random(8)
    parts = ["<|endoftext|>", "'ll", "  ", " the", " Île", ".", *" \n\t\r\x0b\x1c\x85\u00a0\u3000aAzé'slt.,-01²½ßİǅŉªΣς\u0301\u200b가😀<|>"]
    texts = [t for _, t, *_ in rows] + ["".join(odd.choices(parts, k=n % 50)) for n in range(6000)] + ["x" * 100_000]
    expected = plain.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in fast.encode(texts)] == [e.ids for e in expected]


def test_packing_keeps_every_token_in_full_sequences(docs, rows):
    pieces = packing.pack(with_token_bytes(docs, tokenizer_file("byte_bpe_50k.json"), 0), "ids", 256).toPandas()
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = {i: np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t, *_ in rows}
    for p in pieces.itertuples():
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
    for i, own in pieces.sort_values("piece").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids[i])
        assert len(own) == math.ceil(len(ids[i]) / 256) and (own.length[1:] == 256).all()
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (placed.cumsum() - placed.obj == pieces.sort_values(["sequence_id", "offset"]).offset).all()
    assert placed.sum().max() <= 256
    assert len(placed) <= math.ceil(pieces.length.sum() / 256) + 2


def test_packing_plan_is_close_to_the_lower_bound():
    counts = np.bincount(np.random.default_rng(5).integers(1, 513, (2, 40_000)).min(0), minlength=513)  # short ones prevail, as in real texts
    plan = packing.plan_sequences(counts)
    used = (plan["last"] - plan["first"]).groupby(plan.length).sum()
    assert used.to_dict() == {n: c for n, c in enumerate(counts.tolist()) if c}
    sequences = (plan["last"] - plan["first"])[plan.offset == 0].sum()
    assert sequences <= 1.002 * (counts * np.arange(513)).sum() / 512 + 1


def filled(sizes, weights, share, most):
    """Targets by handing the excess on until none is left."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while True:
        rest = share * sum(sizes) - sum(targets[i] for i in range(len(sizes)) if i not in free)
        level = rest / sum(weights[i] for i in free) if free else 0
        over = [i for i in free if level * weights[i] > most * sizes[i]]
        for i in over or free:
            targets[i] = most * sizes[i] if over else level * weights[i]
        if not over:
            return targets
        free -= set(over)


@pytest.mark.parametrize("sizes", [[10, 20, 30, 40], [1, 1, 1000, 5], [5], [7, 7, 7, 0, 900], [0, 0]])
def test_targets_stop_at_their_source_and_share_the_excess(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]  # null comes last
    table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table, (5, 2, 1), 1.5, 2.0).collect()}
    assert [got[n] for n in names] == pytest.approx(filled(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 1.5, 2.0))


def test_mix_meets_targets_and_reruns_agree(spark):
    sizes = random.Random(3)
    table = [(i, text_of(i, sizes.randrange(1, 60)), f"s{i % 7 % 4}") for i in range(1500)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    first, again = (mixing.mix(d).select("doc.doc_id", "source_size", "target", "size", "copies").toPandas().sort_values("doc_id") for d in (docs, docs.repartition(5)))
    assert first.values.tolist() == again.values.tolist()
    assert first["size"].tolist() == [len(t.split()) for _, t, _ in table] and first.copies.between(0, 2).all()
    taken = (first["size"] * first.copies).groupby(first.target).sum()
    assert (abs(taken / taken.index - 1) < 0.02).all()


def slow_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicates_equal_all_pairs(docs, rows):
    got = {r["doc_id"]: (r["print"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t, *_ in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    least = groups_of(prints, linked)
    assert got == {i: (prints[i], least[i]) for i in prints}


def test_prints_within_four_bits_share_a_key():
    pick = np.random.default_rng(7)
    a = pick.integers(0, 2**64, 4000, np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << pick.integers(0, 64, 4000).astype(np.uint64)
    shared = [set(zip(at.tolist(), key.tolist())) for key, at in map(simhash.keys, (a, b))]
    assert {at for at, _ in shared[0] & shared[1]} == set(range(4000))


def test_large_groups_are_joined_without_all_pairs():
    pick = np.random.default_rng(8)
    prints = np.unique(np.uint64(1) << pick.integers(0, 64, 3000).astype(np.uint64) ^ np.uint64(1) << pick.integers(0, 64, 3000).astype(np.uint64))
    links = list(simhash.linked(prints))
    assert len(links) == len(prints) - 1
    assert len(set(groups_of(prints.tolist(), [(int(a), int(b)) for a, b in links]).values())) == 1


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 130)] + [(300, 300), (201, 200)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_token_files_round_trip(spark, docs, rows, scratch_dir):
    token_files.write_token_files(docs, f"{scratch_dir}/ids", tokenizer_file("word_bpe_49k.json"), 2)
    plain, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    stored = token_files.read_token_files(spark, f"{scratch_dir}/ids")
    checks = {r["doc_id"]: r["ids_crc32"] for r in token_files.with_checksums(stored).collect()}
    for r, (i, text, *_) in zip(stored.orderBy("doc_id").collect(), rows):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids"]) == (i, start, len(ids), ids)
        assert checks[i] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_token_counts_equal_the_unigram_tokenizer(rows):
    pieces = token_counts.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    plain = Tokenizer(models.Unigram(pieces, 0, True))
    plain.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter = token_counts.TokenCounter(pieces)
    for text in [t for _, t, *_ in rows] + ["  a  b ", "x▁▁y", "日本語 \U0001f600é", "<s> <0x41>"]:
        assert counter.count(text) == len(plain.encode(text or "", add_special_tokens=False).ids)


def test_quality_is_learnt_and_clean_texts_are_kept(spark):
    good = [(i, text_of(i, 80), 1) for i in range(300)]
    bad = [(1000 + i, " | ".join(text_of(i, 60).upper().split()) + "!!", 0) for i in range(100)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    seen = table.where("doc_id % 5 <> 0")
    model = quality.train(seen.select("doc_id", "label"), table)
    scored = table.where("doc_id % 5 = 0").select("label", quality.quality_score(F.col("text"), model).alias("score")).toPandas()
    assert ((scored.score >= 0.3) == (scored.label == 1)).mean() > 0.97
    assert scored.score.between(0, 1).all()
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert odd[0] == odd[1] and 0 <= odd[0]["s"] <= 1
    assert quality.train(seen.select("doc_id", "label").limit(0), table).prior == 0.5


def test_quality_is_learnt_from_all_parts_of_a_text(spark):
    pick = random.Random(6)
    good, bad = (["".join(pick.choice("abcdefghijklmnop") for _ in range(9)) for _ in range(60)] for _ in range(2))

    def text(words):  # both kinds begin alike
        return "the same opening line " * 50 + " ".join(pick.choice(words) for _ in range(300))

    docs = spark.createDataFrame([(i, text(good if i % 2 else bad)) for i in range(80)], "doc_id long, text string")
    model = quality.train(docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")), docs)
    assert all(words[0].encode() in part for words, part in ((good, model.good), (bad, model.bad)))


def test_quality_is_calibrated_on_all_other_labelled_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, text_of(i, 40)) for i in range(200)], "doc_id long, text string")
    monkeypatch.setattr(quality, "MOST_FILLING", 10)
    seen = []
    monkeypatch.setattr(quality.CompressionClassifier, "calibrate", lambda model, measured: seen.append(measured.count()))
    quality.train(docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")), docs)
    assert seen == [200 - 2 * 10]


def test_fingerprints_follow_the_text(docs, rows):
    got = spotsigs.fingerprint_with_edit(docs).toPandas().sort_values("doc_id").reset_index(drop=True)
    texts = [t or "" for _, t, *_ in rows]
    for i, text in enumerate(texts):
        half, following = len(text) // 2, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - half] + following[:half]
        assert (got.n_chars[i], got.edited_sha256[i]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got.fingerprint[i] == spotsigs.written(spotsigs.signatures(text))
        a, b = set(spotsigs.signatures(text).tolist()), set(spotsigs.signatures(edited).tolist())
        assert got.near_edited[i] == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
    assert got.fingerprint[1] == got.fingerprint[2] and got.near_next[1] == 1


def test_fingerprints_cover_texts_without_common_words():
    words = [f"sana{i}" for i in range(300)]
    whole, half_new = " ".join(words), " ".join(words[:150] + [f"uusi{i}" for i in range(150)])
    a, b = spotsigs.signatures(whole), spotsigs.signatures(half_new)
    assert len(a) > 30 and 0.1 < spotsigs.jaccard(a, b) < 0.7


def test_repeated_passages_leave_with_the_later_document(docs, rows):
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, 50).collect()}
    words, first = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}, {}
    for i, w in words.items():
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at : at + 50]), i)
    for i, w in words.items():
        covered = {at + k for at in range(len(w) - 49) if first[tuple(w[at : at + 50])] < i for k in range(50)}
        kept = " ".join(x for k, x in enumerate(w) if k not in covered)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(w), len(covered), kept)
    assert sum(r["n_removed"] for r in got.values()) > 300


PERSONAL = [
    "mail a.b@c.de and x%y@z.org.uk. No: a@b",
    "10.0.0.1 256.1.1.1 1.2.3.4.5 007.010.1.255",
    "4111 1111 1111 1111, 4111111111111112 and 4111-1111-1111-1111",
    "+1 (555) 010-9999 or +49 30 123456-7. +12",
    "é 😀 a@b.cd 4111111111111111",
    None,
    "",
    "plain words only",
]


def slow_spans(text):
    found = []
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text or ""):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0) or (kind == 1 and all(int(x) < 256 for x in m[0].split("."))) or (kind == 2 and 12 <= len(digits) <= 19 and luhn) or (kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_by_rules_and_trees(spark):
    card = "4111111111111111"
    learnt = [f"pay {card} on day {i} password=Zx{i}81kq{i * 7}ff9 in wonderfullylongword {i}" for i in range(80)]
    texts = PERSONAL + learnt
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(docs).withColumn("clean", pii.redacted(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    for r in found:
        rules = [tuple(s) for s in r["rule_spans"]]
        assert rules == slow_spans(r["text"])
        assert set(rules) <= {tuple(s) for s in r["spans"]}
    assert all("password=<SECRET>" in r["clean"] and "<CARD>" in r["clean"] and "wonderfullylongword" in r["clean"] for r in found[len(PERSONAL) :])
    assert found[5]["clean"] is None and found[7]["clean"] == PERSONAL[7]


def test_long_words_and_many_numbers_take_little_time(spark):
    words = " and ".join(f"k{i}x{i * 7}" for i in range(20_000))
    docs = spark.createDataFrame([(1, "a@" + "b" * 1_000_000), (2, words), (3, "b" * 1_000_000 + "@c.d_e@f.g")], "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: r.spans for r in docs.select("doc_id", pii.rule_spans(F.col("text")).alias("spans")).collect()}
    assert time.monotonic() - start < 30
    assert found[1] == found[2] == [] and [tuple(s) for s in found[3]] == [(0, 0, 1_000_004), (1_000_004, 0, 1_000_010)]


def test_trees_learn_from_every_document(spark):
    # secrets made up for the test, in more documents than a sample would hold
    docs = spark.range(12_000).select(F.concat(F.lit("password=Zx81kq7ff9a"), F.col("id").cast("string")).alias("text"))
    assert pii.met_examples(docs).groupBy("label").agg(F.sum("n")).collect() == [(1.0, 12_000)]


def test_best_of_overlapping_spans(spark):
    pick = random.Random(6)
    rows = [[(s, s + pick.randrange(1, 9), pick.randrange(5) / 4) for s in (pick.randrange(60) for _ in range(n))] for n in range(25)]
    table = spark.createDataFrame(list(enumerate(rows)), "i int, spans array<struct<start:int,end:int,score:double>>")
    for r in table.select("i", pii.best_of_overlapping(F.col("spans")).alias("best")).collect():
        kept = []
        for s in sorted(rows[r.i], key=lambda s: (-s[2], s[0] - s[1], s[0])):
            if all(s[1] <= k[0] or s[0] >= k[1] for k in kept):
                kept.append(s)
        assert sorted((b.start, b.end) for b in r.best) == sorted(k[:2] for k in kept)


def test_grouped_numbers_are_redacted_whole(spark):
    # All numbers and passwords are made up for the test.
    private = ["555-123-4567", "(555) 123-4567", "123-45-6789", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "030 1234567"]
    texts = [f"the house of {p} stands" for p in private] + ["(555) 123-4567 10.20.30.40", "from 2019-03-14 to 12.5.2020, pages 10-12, 1 500 of 3.5"]
    texts += [f"walk {i} password=Zx{i}81kq{i * 7}ff9 in wonderfullylongword" for i in range(80)] + ["here password=correcthorsebattery ends"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r[0] for r in pii.find_personal_data(docs).orderBy("doc_id").select(pii.redacted(F.col("text"), F.col("spans"))).collect()]
    assert clean[: len(private)] == ["the house of <SECRET> stands"] * len(private)
    assert clean[len(private) : len(private) + 2] == ["<SECRET> <IP>", texts[len(private) + 1]]
    assert clean[-1] == "here password=<SECRET> ends"


def test_top_k_equals_sorting_all_scores(spark):
    pick = np.random.default_rng(2)
    vectors = [(i, pick.integers(-9, 9, 12).tolist()) for i in range(300)] + [(300 + i, [3] * 12) for i in range(20)]
    odd = [(900, None), (901, [1, None]), (None, [1] * 12), (902, []), (5, vectors[5][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, vector array<long>").repartition(4)
    got = sorted(tuple(r) for r in topk.top_k(table, F.col("vec_id") % 50 == 0).collect())
    usable, expected = dict(vectors) | {902: [0] * 12}, []
    for q in [i for i in usable if i % 50 == 0]:
        scores = sorted((-int(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == expected


@pytest.mark.parametrize("n", [1, 3, 5, 6, 7])
def test_top_k_of_few_vectors_lists_all_others(spark, n):
    table = spark.createDataFrame([(i, [i - 3, 2]) for i in range(n)], "vec_id long, vector array<long>").coalesce(1)
    got = sorted(tuple(r) for r in topk.top_k(table, F.col("vec_id") == 0).collect())
    scores = sorted((3 * (i - 3) - 4, i) for i in range(1, n))[:5]
    assert got == [(0, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]


def test_empty_tables_give_empty_results(spark, empty, scratch_dir):
    assert packing.pack(empty.withColumn("ids", F.lit(b"")).drop("text"), "ids").count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert spotsigs.fingerprint_with_edit(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert pii.find_personal_data(empty).count() == 0
    assert topk.top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0).count() == 0
    token_files.write_token_files(empty, f"{scratch_dir}/none", tokenizer_file("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_null_ids_and_repeated_rows(spark, scratch_dir):
    text = text_of(5, 90)
    docs = spark.createDataFrame([(None, text, None), (1, text, "a"), (1, text, "a"), (2, text, "b"), (None, None, None)], "doc_id long, text string, source string")
    assert {r["component_id"] for r in simhash.near_duplicates(docs).where("print <> 0").collect()} == {1}
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeats.remove_repeats(docs).collect())
    assert removed == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 90)]
    assert spotsigs.fingerprint_with_edit(docs).count() == 5
    assert mixing.mix(docs).count() == 5
    token_files.write_token_files(docs, f"{scratch_dir}/ids", tokenizer_file("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/ids").count() == 5
