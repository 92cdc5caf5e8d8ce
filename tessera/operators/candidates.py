"""Nearest neighbours by cells: compare each entity with those in some cells only.

The rating vectors are grouped into cells around centres fitted on a bounded sample: first into groups,
then each group into cells, so that their number can follow the square root of the number of entities.

``approx_top_k`` looks through each entity's nearest cells. How many that takes is measured, not
assumed: for a sample of entities the exact neighbours are found among all, and as many cells are
taken as hold ``recall`` of them on average. So the quality holds at every size and for every kind of
data, and what changes is the share of pairs that is scored.

``exact_top_k`` goes on from there. Two entities at a distance ``d`` never score above 0.5 / (1 + d)
under IER, so a cell can only matter to an entity if its nearest possible member could still beat the
last of the neighbours found so far. All such cells are looked through, and no others.

Every entity looks through cells with more than ``k`` members in all, so none gets a short list.
Cells are dealt out in parts of bounded size; all of them are searched."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import measures as M
from tessera.operators import tile_kernel as T

#: Sampled entities to a centre, entities whose neighbours are found exactly, most cells, most groups that
#: are fitted at once, members of a cell that are compared in one task, and how many times as many
#: entities they are compared with there.
FIT_SAMPLE, TEST_SAMPLE, MOST_CELLS, GROUPS, PART_SIZE, ASKERS = 16, 300, 1 << 15, 256, 4096, 4
#: Vectors whose distances to all centres are held at once.
STRIP = 256


def _sample(vectors: DataFrame, size: int, count: int, seed: int) -> DataFrame:
    """About ``size`` of ``count`` entities, chosen by hash."""
    return vectors.where(F.pmod(F.xxhash64("school_id", F.lit(seed)), F.lit(1_000_000)) < 1_000_000 * min(1.0, size / max(1, count)))


def fit_centres(points: np.ndarray, cells: int, turns: int = 8) -> np.ndarray:
    """Centres of ``cells`` groups of points (k-means, started from spread-out points); many of them are
    fitted group by group."""
    if cells > GROUPS:
        groups = fit_centres(points, math.isqrt(cells))
        own = _distances(points, groups).argmin(axis=1)
        shares = [(points[own == g], round(cells * float((own == g).mean()))) for g in range(len(groups))]
        return np.concatenate([fit_centres(p, max(1, n)) for p, n in shares if len(p)])
    centres = points[np.random.default_rng(0).permutation(len(points))[:cells]]
    for _ in range(turns):
        own = _distances(points, centres).argmin(axis=1)
        sums, sizes = np.zeros_like(centres), np.bincount(own, minlength=len(centres))
        np.add.at(sums, own, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return np.maximum(0, (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)[None, :])


class Cells(NamedTuple):
    """Centres, how many entities are nearest to each, and how far the farthest of them is."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    def own(self, ratings: Column) -> Column:
        """The nearest cell of each vector, and the distance of its centre."""

        @F.pandas_udf("cell int, distance double")
        def of(vectors: pd.Series) -> pd.DataFrame:
            rows = np.stack(vectors.to_list())
            cell = np.concatenate([_distances(rows[i : i + STRIP], self.centres).argmin(axis=1) for i in range(0, len(rows), STRIP)])
            return pd.DataFrame({"cell": cell, "distance": np.sqrt(((rows - self.centres[cell]) ** 2).sum(axis=1))})

        return of(ratings)

    def nearest(self, ratings: Column, probes: int, members: int = 0) -> Column:
        """Each vector's ``probes`` nearest cells, or more until they hold ``members``."""

        @F.pandas_udf("array<int>")
        def of(vectors: pd.Series) -> pd.Series:
            out = []
            for i in range(0, len(vectors), STRIP):
                order = _distances(np.stack(vectors[i : i + STRIP].to_list()), self.centres).argsort(axis=1, kind="stable")
                needed = (self.sizes[order].cumsum(axis=1) < members).sum(axis=1) + 1
                out += [row[: max(probes, n)].tolist() for row, n in zip(order, needed, strict=True)]
            return pd.Series(out)

        return of(ratings)

    def reaching(self, ratings: Column, score: Column) -> Column:
        """The cells that may hold an entity with an IER of ``score`` or more to each vector."""

        @F.pandas_udf("array<int>")
        def of(vectors: pd.Series, scores: pd.Series) -> pd.Series:
            out = []
            for i in range(0, len(vectors), STRIP):
                apart = np.sqrt(_distances(np.stack(vectors[i : i + STRIP].to_list()), self.centres)) - self.radii
                # Scores that are equal to twelve decimals are ties; distances are off by less than a millionth.
                may = 0.5 / (1 + np.maximum(0, apart - 1e-6)) >= scores[i : i + STRIP].to_numpy()[:, None] - 1e-11
                out += [np.flatnonzero(row & (self.sizes > 0)).tolist() for row in may]
            return pd.Series(out)

        return of(ratings, score)


def fit_cells(vectors: DataFrame, count: int) -> Cells:
    """About as many cells as the square root of ``count``. The driver gets the sample, of at most
    ``FIT_SAMPLE * MOST_CELLS`` vectors, and a row for each cell."""
    wanted = min(MOST_CELLS, max(1, round(math.sqrt(count))))
    points = np.array([r["ratings"] for r in _sample(vectors, FIT_SAMPLE * wanted, count, 1).select("ratings").collect()] or [[0.0]])
    centres = fit_centres(points, min(wanted, len(points)))
    found = Cells(centres, np.zeros(len(centres), np.int64), np.zeros(len(centres)))
    own = vectors.select(found.own(F.col("ratings")).alias("own")) if count else vectors.limit(0).select(F.struct(F.lit(0).alias("cell"), F.lit(0.0).alias("distance")).alias("own"))
    for r in own.groupBy("own.cell").agg(F.count("*").alias("n"), F.max("own.distance").alias("far")).collect():
        found.sizes[r["cell"]], found.radii[r["cell"]] = r["n"], r["far"]
    return found


def _searched(prepared: DataFrame, cells: Cells, looks: DataFrame, measure: str, k: int) -> DataFrame:
    """The ``k`` best neighbours of each of ``looks (school_id, cells, ...)`` in its cells. A cell in which
    many entities look is searched for a share of them at a time."""
    looks, askers = looks.persist(), np.zeros(len(cells.centres), np.int64)
    for r in looks.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect():
        askers[r["cell"]] = r["count"]
    shares_of = lambda totals, most: np.maximum(1, -(-totals // most))
    parts, shares = shares_of(cells.sizes, PART_SIZE), shares_of(askers, ASKERS * PART_SIZE)
    count = F.pandas_udf(lambda c: pd.DataFrame({"parts": parts[c.to_numpy()], "shares": shares[c.to_numpy()]}), "parts long, shares long")
    cols = [c for c in M.prepared_columns([measure]) if c in prepared.columns]
    every, own = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1)), lambda n: F.pmod(F.xxhash64("school_id"), n)
    block = (F.col("cell").cast("long") * F.lit(1 << 32) + F.col("part") * F.col("_in.shares") + F.col("share")).alias("block")
    left = (
        looks.withColumn("cell", F.explode("cells")).withColumn("_in", count("cell"))
        .withColumn("share", own(F.col("_in.shares"))).withColumn("part", every(F.col("_in.parts")))
        .select(block, F.lit(measure).alias("measure"), F.lit(k).alias("k"), F.col("school_id").alias("id"), *cols)
    )
    stored = (
        prepared.withColumn("cell", cells.own(F.col("ratings"))["cell"]).withColumn("_in", count("cell"))
        .withColumn("part", own(F.col("_in.parts"))).withColumn("share", every(F.col("_in.shares")))
        .select(block, F.col("school_id").alias("id"), *cols)
    )
    return T.neighbours_in_blocks(left, stored, cols).select("school_id", "rank", "neighbour_id", "sim")


def _probes(vectors: DataFrame, cells: Cells, count: int, k: int, measure: str, recall: float) -> int:
    """How many nearest cells hold ``recall`` of the exact neighbours, averaged over a sample."""
    sample = _sample(vectors, TEST_SAMPLE, count, 2)
    asked = sample.select("school_id", F.lit(measure).alias("measure"), F.lit(k).alias("k"))
    exact = T.neighbours_of(vectors, asked, [measure], blocks=max(1, math.ceil(count / PART_SIZE)))
    ranked = sample.select("school_id", cells.nearest(F.col("ratings"), len(cells.centres)).alias("order"))
    ratings = vectors.select(F.col("school_id").alias("neighbour_id"), "ratings")
    found = exact.join(ratings, "neighbour_id").select("school_id", cells.own(F.col("ratings"))["cell"].alias("cell"))
    places = found.join(ranked, "school_id").select("school_id", F.array_position("order", F.col("cell")).alias("place")).toPandas()
    if not len(places):
        return 1
    share = lambda p: (places["place"] <= p).groupby(places["school_id"]).mean().mean()
    return next(p for p in range(1, len(cells.centres) + 1) if share(p) >= min(recall, 1.0) or p == len(cells.centres))


def approx_top_k(vectors: DataFrame, k: int = 20, *, measure: str = "ier", entity_count: int | None = None,
                 recall: float = 0.95, cells: Cells | None = None) -> DataFrame:
    """``(school_id, rank, neighbour_id, sim)``: the best of the compared pairs, with exact scores.
    ``recall`` is the share of the exact lists to find, averaged over entities."""
    n = vectors.count() if entity_count is None else entity_count
    cells = cells or fit_cells(vectors, n)
    prepared = M.prepare_entities(vectors, [measure])
    probes = _probes(vectors, cells, n, k, measure, recall)
    looks = prepared.withColumn("cells", cells.nearest(F.col("ratings"), probes, k + 1))
    return _searched(prepared, cells, looks, measure, k)


def exact_top_k(vectors: DataFrame, k: int = 20, *, entity_count: int | None = None) -> DataFrame:
    """``(school_id, rank, neighbour_id, sim)``: the exact IER lists, from those cells alone that can
    hold a neighbour. It pays where entities are alike in groups; where all are about as far apart,
    scoring all pairs is cheaper."""
    n = vectors.count() if entity_count is None else entity_count
    cells = fit_cells(vectors, n)
    prepared = M.prepare_entities(vectors, ["ier"])
    # One cell that holds more than ``k`` entities, or as many as it takes, gives the score to beat.
    first = _searched(prepared, cells, prepared.withColumn("cells", cells.nearest(F.col("ratings"), 1, k + 1)), "ier", k)
    beaten = first.groupBy("school_id").agg(F.count("*").alias("found"), F.min("sim").alias("last"))
    # A list that is short has room for any score.
    to_beat = F.when(F.col("found") == k, F.col("last")).otherwise(0.0)
    looks = prepared.join(beaten.select("school_id", to_beat.alias("to_beat")), "school_id", "left")
    looks = looks.withColumn("cells", cells.reaching(F.col("ratings"), F.coalesce("to_beat", F.lit(0.0))))
    return _searched(prepared, cells, looks, "ier", k)
