"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes each one's result
as Parquet in the shared checkpoint folder and gives the next stage what was written, so a failed
run repeats one stage at most. All stages but the last return the columns they were given."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, language_id, packing, pii, queries, simhash, suffix_dedup
from tessera.sources.store import saved
from tessera.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a language: null texts and those without letters. Where no document
    is labelled, no language can be told, but texts with letters stay all the same."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letters(F.col("text")))
    return docs.where(language_id.predict(F.col("text"), model)["lang"] != language_id.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and one of rows that
    repeat id and text; documents without an id stay. Rows that share an id are judged each by its
    own text."""
    rows = saved(docs.select(F.struct("*").alias("row"), simhash.fingerprint(F.col("text"), size=4).alias("print")))
    prints = rows.select(F.col("row.doc_id").alias("doc_id"), F.col("print").alias("fingerprint")).where("doc_id is not null")
    key = (F.col("row.doc_id") == F.col("id")) & (F.col("print") == F.col("its_print"))
    found = simhash.groups(prints, max_bits=4).groupBy(F.col("doc_id").alias("id"), F.col("fingerprint").alias("its_print")).agg(
        F.min("component_id").alias("first"), F.count("*").alias("n")
    )
    # Few documents mostly; saved, so that Spark knows it.
    marked = saved(found.where("id != first or n > 1"))
    kept = rows.join(marked, key, "left_anti").select("row.*")
    repeated = rows.join(marked.where("id = first"), key, "left_semi").select("row.*")
    return kept.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out text that stood earlier; documents of which nothing is left go. Characters that a
    cut leaves incomplete go too, and ``n_chars`` follows."""
    return suffix_dedup.cut(docs).where("text != ''").withColumn("n_chars", F.char_length("text").cast("long"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the kind of each piece of personal data in its place."""
    masked = docs.withColumn("text", pii.redacted(F.col("text"), pii.train(docs)))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 ids, one row per piece, with the ids."""
    return packing.pack(docs, bpe.read_ranks(bpe.default_ranks(queries.ENGLISH_RANKS)))


def _bounded(stage: Stage) -> Stage:
    """The stage, with fewer rows in each batch that Spark hands to Python: documents are long, and a
    batch is held in memory several times over. Spark reads the setting when the result is written, so
    it stays until ``run`` restores it."""

    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
        return stage(spark, docs, folder)

    return run_stage


STAGES = [
    ("language", _bounded(keep_languages)),
    ("near duplicates", _bounded(drop_near_duplicates)),
    ("repeated text", _bounded(cut_repeats)),
    ("personal data", _bounded(mask_personal_data)),
    ("packing", _bounded(pack_sequences)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``. The session's settings are as before when it
    ends."""
    before = spark.conf.get(BATCH_SETTING)
    try:
        docs = read_table(spark, folder, "documents")
        for _, stage in STAGES:
            docs = saved(stage(spark, docs, folder))
        return docs
    finally:
        spark.conf.set(BATCH_SETTING, before)
