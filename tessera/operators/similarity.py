"""All-pairs similarity between entity rating vectors, tiled so that it scales.

Pairing strategy
----------------
Every entity is hashed into one of ``B`` blocks. An unordered pair of blocks ``(i, j)``,
``i <= j``, is a *tile*; each entity is replicated into the ``B`` tiles its block takes part in
and the two sides are equi-joined on the tile key. A tile holds about ``(N/B)^2`` pairs, so
memory per task is bounded by the tile size, the shuffled volume is ``N * (B + 1)`` vectors
(not ``N^2``), and parallelism is ``B (B + 1) / 2`` tasks. Within a tile only pairs with
``u < v`` (or different blocks) are folded, so each unordered pair is folded once; the two
orientations are then scored from the same folds, which keeps asymmetric measures exact.

``B`` comes from the entity count (one cheap aggregate over the already small vector table)
and a target tile side; callers may pin it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import measures as M

# Target number of entities per block side: a tile then holds at most ~4M pairs.
DEFAULT_BLOCK_SIDE = 2048


def block_count(spark, entity_count: int, block_side: int = DEFAULT_BLOCK_SIDE, min_tasks: int | None = None) -> int:
    """Blocks so that tiles stay under ``block_side^2`` pairs and there are enough tiles to keep
    every core busy."""
    if min_tasks is None:
        min_tasks = 2 * spark.sparkContext.defaultParallelism
    by_size = max(1, math.ceil(entity_count / block_side))
    by_tasks = max(1, math.ceil((math.sqrt(8 * min_tasks + 1) - 1) / 2))
    by_tasks = min(by_tasks, max(1, entity_count // 16))
    return max(by_size, by_tasks)


def unordered_pairs(prepared: DataFrame, columns: list[str], blocks: int, entity: str = "school_id") -> DataFrame:
    """Unordered pairs of distinct entities, one row each, as structs ``a`` and ``b``.

    Equi-join of the tile-replicated sides on ``(_lb, _rb)``; the replicated sides are hash
    partitioned on the tile key into exactly one partition per tile, which is also the join's
    required distribution, so the join adds no exchange of its own.
    """
    body = F.struct(F.col(entity).alias("id"), *[F.col(c) for c in columns])
    base = prepared.select(body.alias("v"), F.pmod(F.xxhash64(F.col(entity)), F.lit(blocks)).alias("_blk"))
    tiles = blocks * (blocks + 1) // 2
    left = base.select(
        F.col("v").alias("a"), F.col("_blk").alias("_lb"), F.explode(F.sequence(F.col("_blk"), F.lit(blocks - 1))).alias("_rb")
    ).repartition(tiles, "_lb", "_rb")
    right = base.select(
        F.col("v").alias("b"), F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_lb"), F.col("_blk").alias("_rb")
    ).repartition(tiles, "_lb", "_rb")
    joined = left.join(right, ["_lb", "_rb"], "inner")
    return joined.where((F.col("_lb") < F.col("_rb")) | (F.col("a.id") < F.col("b.id"))).select("a", "b")


def oriented_scores(prepared: DataFrame, measures, blocks: int, *, entity: str = "school_id",
                    params: dict | None = None) -> DataFrame:
    """Ordered pairs ``(school_id, other_id)`` with one score column per measure."""
    params = params or {}
    measures = list(measures)
    cols = [c for c in M.prepared_columns(measures) if c in prepared.columns]
    pairs = unordered_pairs(prepared, cols, blocks, entity)
    folds = M.folds_for(measures)
    qe = params.get("quasi_exponent", M.QUASI_EXPONENT)
    qh = params.get("quasi_half_range", M.QUASI_HALF_RANGE)
    folded = pairs.select("a", "b", M.pair_folds("a", "b", folds, qe, qh).alias("f"))
    stats = [c for c in cols if c not in ("ratings", "xc", "xr", "xp")]
    slim = folded.select(
        F.struct(F.col("a.id").alias("id"), *[F.col(f"a.{c}").alias(c) for c in stats]).alias("a"),
        F.struct(F.col("b.id").alias("id"), *[F.col(f"b.{c}").alias(c) for c in stats]).alias("b"),
        "f",
    )
    oriented = slim.select(
        F.explode(F.array(F.struct(F.col("a").alias("s"), F.col("b").alias("o")), F.struct(F.col("b").alias("s"), F.col("a").alias("o")))).alias("p"),
        "f",
    ).select(F.col("p.s").alias("s"), F.col("p.o").alias("o"), "f")
    return oriented.select(
        F.col("s.id").alias(entity),
        F.col("o.id").alias("other_id"),
        *[M.measure_expr(m, "s", "o", "f", quasi_exponent=qe, quasi_half_range=qh,
                         alpha=params.get("alpha", M.IPWR_ALPHA), beta=params.get("beta", M.IPWR_BETA)).alias(m)
          for m in measures],
    )


def pairwise_similarity(vectors: DataFrame, measure: str, *, blocks: int | None = None,
                        entity_count: int | None = None, params: dict | None = None) -> DataFrame:
    """``(school_id, other_id, sim)`` for every ordered pair of distinct entities."""
    if measure not in M.NEEDS:
        raise ValueError(f"unknown similarity measure: {measure!r}")
    prepared = M.prepare_entities(vectors, [measure])
    if blocks is None:
        n = vectors.count() if entity_count is None else entity_count
        blocks = block_count(vectors.sparkSession, n)
    scored = oriented_scores(prepared, [measure], blocks, params=params)
    return scored.select("school_id", "other_id", F.col(measure).alias("sim"))


def scores_all_measures(vectors: DataFrame, measures=M.MEASURE_NAMES, *, blocks: int | None = None,
                        entity_count: int | None = None, params: dict | None = None) -> DataFrame:
    """``(measure, school_id, other_id, sim)`` for several measures from one pass of folds."""
    measures = list(measures)
    prepared = M.prepare_entities(vectors, measures)
    if blocks is None:
        n = vectors.count() if entity_count is None else entity_count
        blocks = block_count(vectors.sparkSession, n)
    scored = oriented_scores(prepared, measures, blocks, params=params)
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("sim")) for m in measures]))
    return scored.select("school_id", "other_id", stacked.alias("_m")).select(
        F.col("_m.measure").alias("measure"), "school_id", "other_id", F.col("_m.sim").alias("sim")
    )
