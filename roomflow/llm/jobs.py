"""Corpus jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import mixing, packing, pii, quality, repeats, simhash, spotsigs, suffixes, token_counts, token_files, topk
from roomflow.llm.tokens import tokenizer_file, with_token_bytes
from roomflow.session import run_dir
from roomflow.sources.tables import table_path

SEQUENCE_TOKENS, PACKING_END_ID, FILE_END_ID = 2048, 0, 2
#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) packed into training sequences of 2048 tokens."""
    ids = with_token_bytes(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"), PACKING_END_ID)
    return packing.pack(ids, "ids", SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix that weighs sources 5, 2, 1 in turn."""
    mixed = mixing.mix(documents(spark, data_dir).select("doc_id", "text", "source"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back, with a checksum of each document's ids."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), FILE_END_ID)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(documents(spark, data_dir).select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def is_held_out() -> Column:
    """Whether a document's label is kept out of training, for measuring the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.CompressionClassifier:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.train(labels.where(~is_held_out()).select("doc_id", F.col("quality").alias("label")), docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 1 is predicted from LEAST_QUALITY on."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), quality_model(spark, docs, data_dir)).alias("score"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SpotSigs fingerprint of every document, and its likeness to an edited text and to the next document."""
    return spotsigs.fingerprint_with_edit(documents(spark, data_dir).select("doc_id", "text"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document has."""
    kept = repeats.remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur anywhere else."""
    kept = suffixes.remove_repeated_strings(documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts of the fixed kinds, a digest of their places, and all places."""
    found = pii.find_personal_data(documents(spark, data_dir).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, pii.PATTERNS),
        F.sha2(pii.written(F.col("rule_spans")).cast("binary"), 256).alias("base_sha256"),
        pii.written(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every 50th embedding, on components in 1/256 steps."""
    table = spark.read.parquet(table_path(data_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return topk.top_k(table.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    count = token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return documents(spark, data_dir).select("doc_id", count.alias("n_tokens"))
