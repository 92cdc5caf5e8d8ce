"""Pair scoring with NumPy: neighbour top-k lists and all-pairs similarity tables.

Spark does the distribution. For neighbour lists, entities are hashed into groups of rows and larger
groups of columns; every row group is cogrouped with every column group, and the global top-k per
entity is a ``row_number`` window over their outputs. Only each entity's best ``k`` neighbours
leave a task, so what is shuffled after it is ``entities * column groups * k`` rows.
For an all-pairs table every unordered pair of blocks is a tile, and every ordered pair of entities
leaves its tile once.

Inside a task pairs are scored strip by strip: matrix products for dot products, a running sum over
categories for distances. A task holds its entities, their lists so far and one strip of scores,
however many pairs it compares. Ratings with at most two decimals, such as grade scores, are compared as
whole numbers, which is exact and several times faster. A measure that falls with the Euclidean distance
is then worked out only for pairs near enough to enter a list; one matrix product tells which.

Scores follow the same formulas as ``tessera.functions.measures`` (undefined values are not finite
here and never become neighbours); ordering is the same total order -- score rounded to 12
decimals descending, then neighbour id -- so per-task cuts lose nothing from the global cut.

The functions that run in the Python workers use only NumPy, pandas and their arguments, and
this module is pickled by value, so executors need no installed copy of the package.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import measures as M
from tessera.operators.neighbours import top_k

OUT_SCHEMA = "measure int, school_id bigint, other_id bigint, sim double"
PAIR_SCHEMA = "school_id bigint, other_id bigint, sim double"
#: Rows and columns that are scored at once, and the side of the squares in which pairs are listed.
STRIP, CHUNK, SQUARE = 128, 2048, 4
#: Column groups of neighbour lists are so many blocks.
COLUMN_BLOCKS = 16

#: Measures that are at most this number divided by one plus the Euclidean distance.
NEARNESS = {"euclidean": 1.0, "ier": 0.5}

_ARRAYS = ("ratings", "xr", "xp")
_DOTS = (("dot", "ratings"), ("dot_c", "xc"), ("dot_r", "xr"), ("dot_p", "xp"))


def _columns(prepared: DataFrame, measures) -> list[str]:
    """The columns of ``prepare_entities`` that tasks need; centred ratings are made there."""
    return [c for c in M.prepared_columns(measures) if c in prepared.columns and c != "xc"]


def _side(pdf: pd.DataFrame, cols, folds) -> dict:
    """The entities as arrays, in order of their ids."""
    ids = pdf["id"].to_numpy(dtype=np.int64)
    order = np.argsort(ids, kind="stable")
    out = {"id": ids[order]}
    for c in cols:
        v = pdf[c].to_numpy()[order]
        out[c] = np.stack(v).astype(np.float64, copy=False) if c in _ARRAYS else v.astype(np.float64)
    if "dot_c" in folds:
        out["xc"] = out["ratings"] - out["mu"][:, None]
    return out


def _sides(left: pd.DataFrame, right: pd.DataFrame, cols, folds) -> tuple[dict, dict]:
    """Both sides, with ratings as whole numbers of some decimal unit if they are that."""
    sides = _side(left, cols, folds), _side(right, cols, folds)
    if not {"l1", "l2sq", "linf"} & set(folds):
        return sides
    for scale in (1.0, 10.0, 100.0):
        whole = [np.rint(s["ratings"] * scale) for s in sides]
        if all((w / scale == s["ratings"]).all() for w, s in zip(whole, sides, strict=True)):
            largest = max(np.abs(w).max(initial=0) for w in whole)
            most = 2 * largest * max(1, whole[0].shape[1])
            # Beyond 2^53 sums of squares would be rounded.
            if most < 1 << 31 and most * largest < 1 << 53:
                for w, s in zip(whole, sides, strict=True):
                    s |= {"whole": w, "square": (w * w).sum(axis=1), "by_category": np.ascontiguousarray(w.T.astype(np.int16 if most < 1 << 15 else np.int32))}
                    s["unit"] = scale
                return sides
    for s in sides:
        s["by_category"] = np.ascontiguousarray(s["ratings"].T)
    return sides


def _cut(side: dict, part: slice) -> dict:
    return {k: v if k == "unit" else v[:, part] if k == "by_category" else v[part] for k, v in side.items()}


def _folds(a: dict, b: dict, folds) -> dict:
    """Dot products and distances of all rows of ``a`` and ``b``."""
    out = {name: a[arr] @ b[arr].T for name, arr in _DOTS if name in folds}
    unit = a.get("unit")
    if "l2sq" in folds and unit:
        out["l2sq"] = (a["square"][:, None] + b["square"][None, :] - 2 * (a["whole"] @ b["whole"].T)) / unit**2
    rest = [f for f in ("l1", "l2sq", "linf") if f in folds and f not in out]
    if rest:
        gap = np.empty((len(a["id"]), len(b["id"])), a["by_category"].dtype)
        sums = {f: np.zeros_like(gap) for f in rest}
        for x, y in zip(a["by_category"], b["by_category"], strict=True):
            np.abs(np.subtract(x[:, None], y[None, :], out=gap), out=gap)
            if "l1" in sums:
                sums["l1"] += gap
            if "linf" in sums:
                np.maximum(sums["linf"], gap, out=sums["linf"])
            if "l2sq" in sums:
                sums["l2sq"] += gap * gap
        out |= {f: s / (unit or 1.0) for f, s in sums.items()}
    return out


def _every_score(measure: str, s: dict, o: dict, f: dict, params: dict) -> np.ndarray:
    """Scores of every row entity ``s`` against every column entity ``o``; not finite if undefined."""
    rows, columns = ({k: v[at] for k, v in side.items() if np.ndim(v) == 1} for side, at in ((s, np.s_[:, None]), (o, np.s_[None, :])))
    return _score(measure, rows, columns, f, params)


def _score(measure: str, s: dict, o: dict, f: dict, params: dict) -> np.ndarray:
    """Scores of pairs of ``s`` and ``o``, whose arrays have the shape of ``f`` or are broadcast to it."""
    def gap(k):
        return s[k] - o[k]

    def over_norms(dot, norm):
        return f[dot] / (s[norm] * o[norm])

    with np.errstate(all="ignore"):
        if measure == "pearson":
            return over_norms("dot_c", "norm_c")
        if measure == "spearman":
            return over_norms("dot_r", "norm_r")
        if measure == "manhattan":
            return 1.0 / (1.0 + f["l1"])
        if measure == "euclidean":
            return 1.0 / (1.0 + np.sqrt(f["l2sq"]))
        if measure == "cosine":
            return over_norms("dot", "norm")
        if measure == "quasi":
            return s["n"] - f["l1"] / params["quasi_half_range"]
        if measure == "chebyshev":
            return 1.0 / (1.0 + f["linf"])
        if measure in ("itr", "itr_symmetric"):
            dsig = np.abs(gap("sigma")) if measure == "itr_symmetric" else gap("sigma")
            tri = 1.0 - np.sqrt(f["l2sq"]) / (s["norm"] + o["norm"])
            return tri / (1.0 + np.exp(np.abs(gap("mu")) * dsig))
        if measure == "ac":
            return over_norms("dot", "norm") * over_norms("dot_c", "norm_c")
        if measure == "ier":
            return (1.0 / (1.0 + np.sqrt(f["l2sq"]))) * (1.0 / (1.0 + np.exp(np.abs(gap("mu") * gap("sigma")))))
        if measure == "ipwr":
            near = np.cos(np.abs(gap("mu")) * np.abs(gap("sigma")))
            return params["alpha"] * near + params["beta"] * over_norms("dot_p", "norm_p")
    raise ValueError(f"unknown similarity measure: {measure!r}")


class _Lists:
    """Each row's ``k`` best columns so far, by (score rounded to 12 decimals desc, column id asc).
    Columns must come in order of their ids: one that ties with the last of a full list is too late."""

    def __init__(self, size: int, k: int):
        self.k, self.last = k, np.full(size, -np.inf)
        self.sims, self.ids = np.full((size, k), np.nan), np.zeros((size, k), np.int64)

    def bar(self, rows: slice) -> np.ndarray:
        """Whatever rounds to more than the last score of a list lies above this; ties mostly don't."""
        last = self.last[rows]
        full = np.isfinite(last)
        return np.where(full, last + 4e-13 - 8 * np.spacing(np.where(full, np.abs(last), 0.0)), -np.inf)

    def add(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Sort in the scores of all ``rows`` against the columns ``ids``."""
        row, column = np.nonzero((scores > self.bar(rows)[:, None]) & (scores < np.inf))
        self.put(rows, row, ids[column], scores[row, column])

    def put(self, rows: slice, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Sort in single pairs, which come in order of ``row``, then of their ids."""
        if not len(row):
            return
        touched = np.unique(row)
        sims, names = self.sims[rows][touched], self.ids[rows][touched]
        held = ~np.isnan(sims)
        row = np.concatenate([touched[np.nonzero(held)[0]], row])
        names = np.concatenate([names[held], ids])
        sims = np.concatenate([sims[held], scores])
        order = np.lexsort((-np.round(sims, 12), row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < self.k
        at = rows.start + row[keep], place[keep]
        self.sims[at], self.ids[at] = sims[order][keep], names[order][keep]
        lowest = self.sims[rows, -1]
        self.last[rows] = np.where(np.isnan(lowest), -np.inf, np.round(lowest, 12))

    def rows(self, measure: int, row_ids: np.ndarray) -> pd.DataFrame:
        held = ~np.isnan(self.sims)
        return pd.DataFrame({"measure": np.int32(measure), "school_id": np.repeat(row_ids, held.sum(axis=1)), "other_id": self.ids[held], "sim": self.sims[held]})


def _products(a: dict, b: dict) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose product holds, for each row and column, the row's square less their squared
    distance. Single precision is exact where no sum reaches 2^24."""
    kind = np.float32 if 2 * max(s["square"].max(initial=0) for s in (a, b)) < 1 << 24 else np.float64
    return np.column_stack([2 * a["whole"], -np.ones(len(a["id"]))]).astype(kind), np.column_stack([b["whole"], b["square"]]).astype(kind)


def _add_near(lists: _Lists, rows: slice, measure: str, x: dict, y: dict, product: np.ndarray, params: dict) -> None:
    """Add the pairs that may enter a list by their distance alone, and then do by their score."""
    bar, unit = lists.bar(rows), x["unit"]
    with np.errstate(all="ignore"):
        # Rounding in a score is far smaller than the margin here.
        reach = np.where(bar > 0, NEARNESS[measure] / bar * (1 + 1e-12) - 1, np.inf)
    # Squares are whole numbers, so half a unit more lets in no further pair.
    least = np.where(reach < 0, np.inf, x["square"] - np.floor((np.maximum(reach, 0) * unit) ** 2 * (1 + 1e-12)) - 0.5)
    row, column = np.divmod(np.flatnonzero(product >= least.astype(product.dtype)[:, None]), product.shape[1])
    s, o = ({k: v[at] for k, v in side.items() if np.ndim(v) == 1} for side, at in ((x, row), (y, column)))
    scores = _score(measure, s, o, {"l2sq": (s["square"] - product[row, column]) / unit**2}, params)
    keep = (scores > bar[row]) & (s["id"] != o["id"])
    lists.put(rows, row[keep], o["id"][keep], scores[keep])


def best_columns(left: pd.DataFrame, right: pd.DataFrame, measures: dict[int, str], k: int, cols, params: dict) -> pd.DataFrame:
    """Each left entity's ``k`` best right entities under each of the numbered measures."""
    k = min(k, len(right))
    if left.empty or k < 1:
        return pd.DataFrame({"measure": [], "school_id": [], "other_id": [], "sim": []})
    a, b = _sides(left, right, cols, M.folds_for(measures.values()))
    near = {i: m for i, m in measures.items() if m in NEARNESS and "unit" in a}
    rest = {i: m for i, m in measures.items() if i not in near}
    folds = M.folds_for(rest.values())
    twice, once = _products(a, b) if near else (None, None)
    lists = {i: _Lists(len(a["id"]), k) for i in measures}
    # Narrow first chunks fill the lists, so that few later columns have to be sorted in.
    edges = [0]
    while edges[-1] < len(b["id"]):
        edges.append(min(edges[-1] + min(max(4 * k, 3 * edges[-1]), CHUNK), len(b["id"])))
    for start, end in zip(edges, edges[1:], strict=False):
        y = _cut(b, slice(start, end))
        for first in range(0, len(a["id"]), STRIP):
            x = _cut(a, slice(first, first + STRIP))
            rows = slice(first, first + len(x["id"]))
            if near:
                product = twice[rows] @ once[start:end].T
                for i, measure in near.items():
                    _add_near(lists[i], rows, measure, x, y, product, params)
            if rest:
                f, same = _folds(x, y, folds), np.nonzero(x["id"][:, None] == y["id"][None, :])
                for i, measure in rest.items():
                    scores = _every_score(measure, x, y, f, params)
                    scores[same] = np.nan
                    lists[i].add(rows, scores, y["id"])
    return pd.concat([found.rows(i, a["id"]) for i, found in lists.items()], ignore_index=True)


def all_pairs(left: pd.DataFrame, right: pd.DataFrame, measure: str, same_block: bool, cols, params: dict) -> pd.DataFrame:
    """Both orientations of every pair in a tile; undefined scores stay NaN. Pairs are listed square by
    square, each followed by its mirror image, so that column formats store most scores just once."""
    out = [pd.DataFrame({"school_id": np.zeros(0, np.int64), "other_id": np.zeros(0, np.int64), "sim": np.zeros(0)})]
    if left.empty or right.empty:
        return out[0]
    folds = M.folds_for([measure])
    a, b = _sides(left, right, cols, folds)
    for i in range(0, len(a["id"]), STRIP):
        x, y = _cut(a, slice(i, i + STRIP)), _cut(b, slice(i if same_block else 0, None))
        f = _folds(x, y, folds)
        there = _every_score(measure, x, y, f, params)
        back = _every_score(measure, y, x, {k: v.T for k, v in f.items()}, params).T if measure == "itr" else there
        rows, columns = np.broadcast_arrays(x["id"][:, None], y["id"][None, :])
        keep = rows != columns
        pairs = [_in_squares(v, keep if not same_block else np.triu(keep, 1)) for v in ((rows, columns), (columns, rows), (there, back))]
        out.append(pd.DataFrame(dict(zip(("school_id", "other_id", "sim"), pairs, strict=True))))
    found = pd.concat(out, ignore_index=True)
    return found.assign(sim=found["sim"].where(np.isfinite(found["sim"])))


def _in_squares(both: tuple[np.ndarray, np.ndarray], keep: np.ndarray) -> np.ndarray:
    """The kept elements of two matrices, each square of the first followed by that of the second."""
    height, width = (-(-n // SQUARE) for n in keep.shape)

    def squares(m: np.ndarray) -> np.ndarray:
        whole = np.zeros((height * SQUARE, width * SQUARE), m.dtype)
        whole[: m.shape[0], : m.shape[1]] = m
        return whole.reshape(height, SQUARE, width, SQUARE).transpose(0, 2, 1, 3)

    kept = squares(keep)
    return np.stack([squares(m) for m in both], axis=2)[np.stack([kept, kept], axis=2)]


def _params(params: dict | None) -> dict:
    if (params or {}).get("quasi_exponent", M.QUASI_EXPONENT) != 1.0:
        raise ValueError("tile scoring supports the quasi exponent 1 only")
    return {"quasi_half_range": M.QUASI_HALF_RANGE, "alpha": M.IPWR_ALPHA, "beta": M.IPWR_BETA, **(params or {})}


def _renamed(df: DataFrame, keys, cols) -> DataFrame:
    """The right side of a cogroup under its own column names: both sides derive from one plan, and a
    cogroup of a plan with itself needs distinct attributes."""
    return df.select(*[F.col(c).alias(f"r_{c}") for c in (*keys, "id", *cols)])


def _plain(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.rename(columns=lambda c: c[2:])


def _named(scored: DataFrame, measures) -> DataFrame:
    return scored.withColumn("measure", F.array(*map(F.lit, measures))[F.col("measure")])


def neighbours_by_tiles(vectors: DataFrame, measures, k: int, *, blocks: int, params: dict | None = None,
                        only: DataFrame | None = None) -> DataFrame:
    """``(measure, school_id, rank, neighbour_id, sim)``: top-k per measure and entity, or per entity of
    ``only (school_id)``; neighbours come from all of ``vectors``."""
    params, measures = _params(params), list(measures)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    prepared = M.prepare_entities(vectors, measures)
    cols = _columns(prepared, measures)
    base = prepared.select(F.col("school_id").alias("id"), *cols)
    columns = math.ceil(blocks / COLUMN_BLOCKS)
    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    rows = max(math.ceil(blocks / 2), min(blocks * (blocks + 1) // 2, tasks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    wanted = base if only is None else base.join(only.select(F.col("school_id").alias("id")), "id", "left_semi")
    left = wanted.select("*", of(rows).alias("row"), every(columns).alias("column"))
    right = base.select("*", every(rows).alias("row"), of(columns).alias("column"))

    def kernel(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        return best_columns(lp, _plain(rp), dict(enumerate(measures)), k, cols, params)

    right = _renamed(right, ["row", "column"], cols)
    scored = left.groupBy("row", "column").cogroup(right.groupBy("r_row", "r_column")).applyInPandas(kernel, OUT_SCHEMA)
    return top_k(_named(scored, measures), k, group_cols=("measure", "school_id")).select("measure", "school_id", "rank", "neighbour_id", "sim")


def pairs_by_tiles(vectors: DataFrame, measure: str, *, blocks: int, params: dict | None = None) -> DataFrame:
    """``(school_id, other_id, sim)`` for every ordered pair of distinct entities; an
    undefined score is null."""
    params = _params(params)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    prepared = M.prepare_entities(vectors, [measure])
    cols = _columns(prepared, [measure])
    # All pairs of a tile leave it at once, so tiles are a quarter of those for lists.
    blocks = 2 * blocks
    base = prepared.select(F.col("school_id").alias("id"), *cols, F.pmod(F.xxhash64("school_id"), F.lit(blocks)).alias("_blk"))
    left = base.select("*", F.col("_blk").alias("_lb"), F.explode(F.sequence(F.col("_blk"), F.lit(blocks - 1))).alias("_rb")).drop("_blk")
    right = base.select("*", F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_lb"), F.col("_blk").alias("_rb")).drop("_blk")

    def kernel(key, lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        return all_pairs(lp, _plain(rp), measure, key[0] == key[1], cols, params)

    right = _renamed(right, ["_lb", "_rb"], cols)
    scored = left.groupBy("_lb", "_rb").cogroup(right.groupBy("r__lb", "r__rb")).applyInPandas(kernel, PAIR_SCHEMA)
    return scored.select("school_id", "other_id", F.nanvl("sim", F.lit(None).cast("double")).alias("sim"))


def neighbours_in_blocks(asked: DataFrame, stored: DataFrame, cols) -> DataFrame:
    """Top lists of ``asked (block, measure, k, id, ...)`` among the entities of ``stored (block,
    id, ...)`` in the same blocks: ``(measure, school_id, rank, neighbour_id, sim)``. A pair may
    meet in one block only. Lists are as long as the largest ``k`` asked for under a measure."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    params, names, cols = _params(None), [*M.MEASURE_NAMES, *M.VARIANT_NAMES], [c for c in cols if c != "xc"]

    def kernel(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        rp = _plain(rp)
        found = [best_columns(own, rp, {names.index(m): m}, int(own["k"].max()), cols, params) for m, own in lp.groupby("measure")]
        return pd.concat(found or [best_columns(lp, rp, {}, 0, cols, params)], ignore_index=True)

    left = asked.select("block", "measure", "k", "id", *cols)
    scored = left.groupBy("block").cogroup(_renamed(stored, ["block"], cols).groupBy("r_block")).applyInPandas(kernel, OUT_SCHEMA)
    longest = asked.groupBy("measure").agg(F.max("k").alias("_k"))
    ranked = top_k(_named(scored, names), None, group_cols=("measure", "school_id"))
    return ranked.join(longest, "measure").where(F.col("rank") <= F.col("_k")).select("measure", "school_id", "rank", "neighbour_id", "sim")


def neighbours_of(vectors: DataFrame, asked: DataFrame, measures, *, blocks: int) -> DataFrame:
    """Top lists of the entities in ``asked (school_id, measure, k)`` alone, among all of
    ``vectors``; each is scored under the measure it asks for."""
    prepared = M.prepare_entities(vectors, list(measures)).withColumnRenamed("school_id", "id")
    cols = _columns(prepared, measures)
    wanted = asked.groupBy(F.col("school_id").alias("id"), "measure").agg(F.max("k").alias("k"))
    left = prepared.join(wanted, "id").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return neighbours_in_blocks(left, prepared.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), cols)
