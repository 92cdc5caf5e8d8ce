"""Exact top-k search by inner product, with the threshold algorithm over sorted lists.

Vectors are dealt into blocks, and each block keeps one sorted list per dimension. A query reads
all lists slice by slice from the end that suits its sign and scores each row when it first meets
it. It stops once it has met all rows, or once its k-th best score beats the best score that
anything further down could have: the sum over dimensions of the query's component times the list's
value at the depth reached. The blocks' results are merged.

Components are rounded to integers (``floor(scale * x)``), so scores are exact. Vectors take no
part if they are null, hold a null or a value that is not finite, or if their product with
themselves would not fit a long; those of all others then fit. Vectors of different lengths are not
compared."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, and queries that meet a block at once.
BLOCK_ROWS, QUERY_ROWS = 16384, 4096
#: Bound of a vector's product with itself, with room for rounding in its sum of doubles.
LARGEST = float(2**63 - 2**33)


class SortedLists:
    """One block of vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[by_id], vectors[by_id]
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, axis=0).T.copy()
        #: The row numbers of each list, from its low end.
        self.rows = order.T.astype(np.int32)
        self.largest = float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
        self.vectors = vectors.astype(float) if self.largest < 2**53 else vectors

    def top(self, query: np.ndarray, k: int, first_depth: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows; equal scores in the order of their ids."""
        n = len(self.ids)
        up, down = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
        # Without a list to read, all scores are zero, and the smallest ids come first.
        met = np.full(n, not (len(up) or len(down)))
        # Doubles hold the sums exactly if they stay below 2**53.
        small = self.largest * float(np.abs(query).max(initial=0)) < 2**53
        wanted = query.astype(float if small else np.int64)
        rows = np.arange(min(k, n) if met.all() else 0)
        scores, start, end = np.zeros(len(rows), wanted.dtype), 0, first_depth
        while not met.all():
            before = met.copy()
            met[self.rows[up, start:end]] = True
            met[self.rows[down, max(0, n - end) : n - start]] = True
            new = np.flatnonzero(met & ~before)
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new].astype(wanted.dtype, copy=False) @ wanted])
            if len(rows) > k:
                high = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[high], scores[high]
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            if end >= n:
                break
            ahead = np.concatenate([self.values[up, end], self.values[down, n - 1 - end]])
            parts = np.concatenate([query[up], query[down]]).astype(float) * ahead
            # The bound may not fit a long; what rounding can take from it is added.
            bound = parts.sum() + (0 if small else 1e-12 * np.abs(parts).sum())
            if len(rows) == k and scores[-1] > bound:
                break
            start, end = end, 2 * end
        return self.ids[rows], scores.astype(np.int64)


def as_integers(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of each component; null where the vector takes no part."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    square = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.when(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)) & (square < LARGEST), scaled)


def search(queries: DataFrame, vectors: DataFrame, k: int, scale: float = 256.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries (vec_id, embedding)`` the ``k``
    highest-scoring rows of ``vectors``, ties to the smaller id; fewer if there are fewer.

    ``queries`` must be rows of ``vectors``: each leaves out itself, once. Stored rows that repeat
    an id are found as rows of their own; exact repeats among the queries are asked once."""
    usable = lambda df: df.select("vec_id", as_integers(F.col("embedding"), scale).alias("v")).where("v is not null")
    asked, stored = usable(queries).distinct(), usable(vectors)
    chunks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    blocks = max(1, math.ceil(stored.count() / BLOCK_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", "v", F.lit(seed)), F.lit(n)).cast("int")
    tile, names = ["dims", "chunk", "block"], ("query_id", "query_hash", "own", "vec_id", "score")
    asked = asked.select("*", F.size("v").alias("dims"), dealt(chunks, 1).alias("chunk"), every(blocks).alias("block"),
                         F.xxhash64("v").alias("query_hash"))
    stored = stored.select("*", F.size("v").alias("dims"), every(chunks).alias("chunk"), dealt(blocks, 2).alias("block"))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            lists = SortedLists(right["vec_id"].to_numpy(), np.stack(right["v"].to_list()).astype(np.int64))
            for query_id, query_hash, v in zip(left["vec_id"], left["query_hash"], left["v"], strict=True):
                q = np.asarray(v, np.int64)
                ids, scores = lists.top(q, k + 1)
                out.append(pd.DataFrame({"query_id": query_id, "query_hash": query_hash, "own": int(q @ q), "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in names}, dtype="int64")

    found = asked.groupBy(*tile).cogroup(stored.groupBy(*tile)).applyInPandas(best, ", ".join(f"{c} bigint" for c in names))
    query = Window.partitionBy("query_id", "query_hash")
    ranked = found.withColumn("place", F.row_number().over(query.orderBy(F.desc("score"), "vec_id")))
    # The query's own row is one of those with its id and its score with itself.
    itself = F.when((F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own")), F.col("place"))
    ranked = ranked.withColumn("itself", F.coalesce(F.min(itself).over(query), F.lit(k + 2)))
    rank = F.col("place") - (F.col("place") > F.col("itself")).cast("int")
    return ranked.where(F.col("place") != F.col("itself")).select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
