"""Neighbour search: per-entity top-k over pair scores, wide layouts and their inverse.

Top-k is a ``row_number`` window with a ``rank <= k`` filter. Spark plans this as a
``WindowGroupLimit`` that also runs *before* the shuffle on the entity key, so each task of the
tiled pair join forwards at most k rows per entity and the all-pairs table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import rank_window

DEFAULT_K = 20


def top_k(scores: DataFrame, k: int | None = DEFAULT_K, *, group_cols=("school_id",), other: str = "other_id",
          sim: str = "sim") -> DataFrame:
    """``(*group_cols, rank, neighbour_id, sim)``: the k best non-null scores per group (all of them
    if ``k`` is None), ties by rounded score then neighbour id ascending."""
    s = scores.where(F.col(sim).isNotNull()).withColumnRenamed(other, "neighbour_id")
    w = rank_window(list(group_cols), sim, "neighbour_id")
    ranked = s.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(*group_cols, F.col("rank").cast("int").alias("rank"), "neighbour_id", F.col(sim).alias("sim"))


def to_wide(neighbours: DataFrame, entities: DataFrame, value: str, k: int = DEFAULT_K,
            prefix: str = "sim", entity: str = "school_id") -> DataFrame:
    """Pivot ranked lists into ``(school_id, sim1..simk)``; every entity gets a row, missing
    ranks are null. The pivot values are the fixed ranks 1..k, so no distinct pass is needed."""
    ranks = list(range(1, k + 1))
    pivoted = neighbours.groupBy(entity).pivot("rank", ranks).agg(F.first(value))
    pivoted = pivoted.select(entity, *[F.col(str(r)).alias(f"{prefix}{r}") for r in ranks])
    return entities.select(entity).join(pivoted, entity, "left")


def from_wide(ids_wide: DataFrame, scores_wide: DataFrame, k: int, stored_k: int = DEFAULT_K,
              prefix: str = "sim", entity: str = "school_id") -> DataFrame:
    """Ranked lists ``(school_id, rank, neighbour_id, sim)`` from the two wide tables, cut to k."""
    keep = list(range(1, min(k, stored_k) + 1))
    ids = ids_wide.select(entity, F.array(*[F.col(f"{prefix}{r}") for r in keep]).alias("_ids"))
    sims = scores_wide.select(entity, F.array(*[F.col(f"{prefix}{r}").cast("double") for r in keep]).alias("_sims"))
    joined = ids.join(sims, entity, "inner")
    exploded = joined.select(entity, F.posexplode(F.arrays_zip("_ids", "_sims")).alias("_p", "_z"))
    return exploded.where(F.col("_z._ids").isNotNull() & F.col("_z._sims").isNotNull()).select(
        entity,
        (F.col("_p") + 1).cast("int").alias("rank"),
        F.col("_z._ids").alias("neighbour_id"),
        F.col("_z._sims").alias("sim"),
    )


def overlap(earlier: DataFrame, later: DataFrame, entities: DataFrame) -> DataFrame:
    """``(school_id, earlier_count, later_count, shared, overlap)`` of two sets of neighbour lists,
    for each of ``entities``: shared neighbours over the longer list, null if both are empty."""
    lists = earlier.select("school_id", "neighbour_id", F.lit(1).alias("_e"), F.lit(0).alias("_l")).unionByName(
        later.select("school_id", "neighbour_id", F.lit(0).alias("_e"), F.lit(1).alias("_l"))
    )
    pairs = lists.groupBy("school_id", "neighbour_id").agg(F.max("_e").alias("_e"), F.max("_l").alias("_l"))
    counts = pairs.groupBy("school_id").agg(F.sum("_e").alias("e"), F.sum("_l").alias("l"), F.sum(F.col("_e") * F.col("_l")).alias("s"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("int")
    out = entities.select("school_id").distinct().join(counts, "school_id", "left").select(
        "school_id", count("e").alias("earlier_count"), count("l").alias("later_count"), count("s").alias("shared")
    )
    return out.withColumn("overlap", F.try_divide(F.col("shared"), F.greatest("earlier_count", "later_count")))
