"""Named jobs ``(spark, folder) -> DataFrame`` that apply the operators to a folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe, fingerprints, language_id, license_scan, packing, phrases, pii, secrets, simhash, suffix_dedup, token_counts, topk_search,
)
from tessera.sources.tables import read_table

ENGLISH_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; one row per piece."""
    ranks = bpe.read_ranks(bpe.default_ranks(ENGLISH_RANKS))
    return packing.pack(read_table(spark, folder, "documents"), ranks, with_ids=False)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(bpe.default_ranks(MULTILINGUAL_RANKS))
    ids = read_table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def token_limits(spark: SparkSession, folder: str) -> DataFrame:
    """For every context limit that occurs as a document's length: documents and tokens kept."""
    ranks = bpe.read_ranks(bpe.default_ranks(ENGLISH_RANKS))
    return token_counts.token_limits(read_table(spark, folder, "documents"), ranks)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document, with their places."""
    return license_scan.scan(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), size=4, max_bits=4)
    return found.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its half-edited text, and how alike they are."""
    found = fingerprints.edited_likeness(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("lanes")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by integer inner product, of every vector whose id divides by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return topk_search.search(vectors.where("vec_id % 50 = 0"), vectors, k=5, scale=256.0)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    found = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language_id.predict(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind of what fixed patterns find, and all places."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", pii.spans(F.col("text"), pii.train(docs)).alias("found"))
    by_pattern = F.filter("found", lambda s: ~s["added"])
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.KINDS),
        F.sha2(pii.listed(by_pattern), 256).alias("base_sha256"),
        pii.listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["added"])).cast("long").alias("n_added"),
    )


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the bytes of 100-byte strings that stood earlier."""
    found = suffix_dedup.without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two to five words that most exceed chance, of those that occur
    100 times or more."""
    return phrases.collocations(read_table(spark, folder, "documents"), min_count=100, depth=5, top=2000)


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind of the plain patterns, and all places."""
    found = read_table(spark, folder, "documents").select("doc_id", secrets.spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["added"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(r.kind) for r in secrets.RULES if not r.added),
        F.sha2(pii.listed(plain), 256).alias("base_sha256"),
        pii.listed(F.col("found")).alias("spans"),
    )
