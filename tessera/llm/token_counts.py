"""Exact token statistics of a corpus from its length histogram.

Documents are counted by encoded length. Sums over the histogram from its long end then answer,
for every context limit, how many documents exceed it and how many tokens remain when each
document is truncated there. Nothing but the histogram is ever gathered, and it has at most one
row per distinct length.

Null texts count as empty (length 0). An empty table gives no rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import bpe
from tessera.sources.store import saved


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """``length, documents``: how many rows of ``docs`` have each length."""
    return docs.select(length.cast("long").alias("length")).groupBy("length").agg(F.count("*").alias("documents"))


def limit_table(histogram: DataFrame, bands: int = 1024) -> DataFrame:
    """What each context limit keeps, for every limit that occurs as a length.

    Returns ``limit_tokens, documents`` (of exactly that length), ``documents_longer``,
    ``share_within`` (of the documents; the quantile that the limit is), ``truncated_total``
    (tokens left when every document is cut at the limit) and ``total_tokens``.

    The running sums go over bands of ``bands`` lengths first and inside each band after that, so
    no task sorts the whole histogram."""
    h = histogram.withColumn("band", F.floor(F.col("length") / bands))
    per_band = h.groupBy("band").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("length")).alias("t"))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    per_band = per_band.select(
        "band",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.sum("n").over(every).alias("n_all"),
        F.sum("t").over(every).alias("t_all"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
    )
    longer = Window.partitionBy("band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    n_longer = F.col("n_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
    t_longer = F.col("t_above") + F.coalesce(F.sum(F.col("documents") * F.col("length")).over(longer), F.lit(0))
    return (
        h.join(per_band, "band")
        .withColumns({"documents_longer": n_longer, "tokens_longer": t_longer})
        .select(
            F.col("length").alias("limit_tokens"),
            "documents",
            "documents_longer",
            ((F.col("n_all") - F.col("documents_longer")) / F.col("n_all")).alias("share_within"),
            (F.col("t_all") - F.col("tokens_longer") + F.col("documents_longer") * F.col("length")).alias("truncated_total"),
            F.col("t_all").alias("total_tokens"),
        )
    )


def token_limits(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """:func:`limit_table` of the encoded lengths of all texts. The histogram is saved in the shared
    checkpoint folder, so that texts are encoded once."""
    return limit_table(saved(length_histogram(docs, bpe.token_count(bpe.encode(F.col(text), ranks)))))
