"""Hard negatives: vectors of another label that score close to, but not above, an anchor's positives.

Scores are inner products of integer vectors and come out exact, though they are computed in single
precision: both sides are reduced modulo several small primes, so that every sum of a matrix product
stays below 2^24, and the score is rebuilt from its residues by Chinese remaindering. How many
primes that takes follows from the longest vectors of a tile.

Anchors are compared with all rows, tile by tile, twice: first to find each anchor's positives, its
best rows of the same label, then to find the rows of other labels within a window below each
positive's score. A tile passes on its best few rows only, whatever a label's share of all rows.

Components are rounded to integers (``floor(scale * x)``). Rows take no part if their label or vector
is null, or if their vector holds a null or a value that is not finite, or is so long that scores need
not fit a long. Vectors of different lengths are not compared. An anchor never meets rows with its own
id; exact repeats among the anchors are asked once, other rows that repeat an id are rows of their own."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.topk_search import as_integers

#: Rows and anchors that meet in a tile, anchors scored at once, and components multiplied at once.
BLOCK_ROWS, ANCHOR_ROWS, STRIP, CHUNK = 16384, 4096, 256, 1024


def small_primes(terms: int, range_needed: int) -> list[int]:
    """The largest primes whose residues' products, ``terms`` of them summed, stay below 2^24; as many
    as it takes for their product to exceed ``range_needed``."""
    half = math.isqrt((2**24 - 1) // max(1, terms))
    primes, product = [], 1
    for p in range(2 * half + 1, 2, -2):
        if product > range_needed:
            break
        if all(p % d for d in range(3, math.isqrt(p) + 1, 2)):
            primes.append(p)
            product *= p
    return primes


def _balanced(x: np.ndarray, p: int) -> np.ndarray:
    """Residues from -(p - 1) / 2 to (p - 1) / 2."""
    return (x + p // 2) % p - p // 2


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` for integer rows whose products fit a long."""
    length = lambda m: float(np.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)))
    largest = int(length(left) * length(right) * (1 + 1e-9)) + 1
    dims, total, known, product = left.shape[1], np.zeros((len(left), len(right)), np.int64), [], 1
    for p in small_primes(min(dims, CHUNK), 2 * largest):
        a, b = (_balanced(m, p).astype(np.float32) for m in (left, right))
        residue = np.zeros(total.shape, np.int64)
        for at in range(0, dims, CHUNK):
            residue += (a[:, at : at + CHUNK] @ b[:, at : at + CHUNK].T).astype(np.int64)
        # The next digit of the score in the mixed base of the primes so far. Sums may wrap around
        # on the way; the score itself fits.
        for q, digit in known:
            residue = _balanced((residue - digit) * pow(q, -1, p), p)
        digit = _balanced(residue, p)
        with np.errstate(over="ignore"):
            total += digit * np.int64(product & (2**64 - 1) if product < 2**63 else (product & (2**64 - 1)) - 2**64)
        known.append((p, digit))
        product *= p
    return total


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores; equal ones from the left."""
    rows, columns = np.nonzero(allowed)
    if len(rows) > 64 * k * max(1, len(scores)):
        # Nothing below a row's k-th best counts.
        masked = np.where(allowed, scores, np.iinfo(np.int64).min)
        floor = np.partition(masked, -k, axis=1)[:, -k][:, None]
        rows, columns = np.nonzero(allowed & (scores >= floor))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def positives_in_tile(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Each anchor's ``k`` best rows of its own label."""

    def found(anchors: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        same = (anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()) & (anchors["id"].to_numpy()[:, None] != rows["id"].to_numpy())
        a, r = _best(scores, same, k)
        return pd.DataFrame({"anchor": anchors["anchor"].to_numpy()[a], "id": rows["id"].to_numpy()[r], "score": scores[a, r]})

    return found


def negatives_in_tile(k: int, low: int, high: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For each of the anchors' positives the ``k`` best rows of other labels whose score is from
    ``low`` to ``high`` percent of the positive's."""

    def found(anchors: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray) -> pd.DataFrame:
        other = (anchors["label"].to_numpy()[:, None] != rows["label"].to_numpy()) & (anchors["id"].to_numpy()[:, None] != rows["id"].to_numpy())
        bounds = [[(-(-low * int(s) // 100), high * int(s) // 100) for s in p] for p in anchors["positives"]]
        out = [np.empty((0, 4), np.int64)]
        for i, windows in enumerate(bounds):
            # One look at the anchor's row of scores, then each positive's window within what is left.
            near = np.flatnonzero(other[i] & (scores[i] >= min(a for a, _ in windows)) & (scores[i] <= max(b for _, b in windows)))
            near = near[np.argsort(-scores[i, near], kind="stable")]
            falling = -scores[i, near]
            for place, (a, b) in enumerate(windows):
                first, last = np.searchsorted(falling, -b, "left"), np.searchsorted(falling, -a, "right")
                taken = near[first : min(last, first + k)]
                out.append(np.column_stack([np.full(len(taken), i), np.full(len(taken), place), taken, scores[i, taken]]))
        i, place, r, score = np.concatenate(out).T
        return pd.DataFrame({"anchor": anchors["anchor"].to_numpy()[i], "place": place, "id": rows["id"].to_numpy()[r], "score": score})

    return found


def _in_tiles(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """``search`` over every tile of anchors and rows; rows within a tile are in the order of their ids."""
    chunks, blocks = sizes
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tile, names = ["dims", "chunk", "block"], [c.split()[0] for c in schema.split(", ")]
    left = anchors.select("*", F.size("v").alias("dims"), F.pmod("anchor", F.lit(chunks)).cast("int").alias("chunk"), every(blocks).alias("block"))
    dealt = F.pmod(F.xxhash64("id", "label", "v"), F.lit(blocks)).cast("int")
    right = rows.select("*", F.size("v").alias("dims"), every(chunks).alias("chunk"), dealt.alias("block"))

    def searched(a: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(a) and len(r):
            r = r.sort_values("id", kind="stable")
            stored = np.stack(r["v"].to_list()).astype(np.int64)
            for at in range(0, len(a), STRIP):
                part = a.iloc[at : at + STRIP]
                out.append(search(part, r, exact_scores(np.stack(part["v"].to_list()).astype(np.int64), stored)))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in names}, dtype="int64")

    return left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(searched, schema)


def mine(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
         scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` and ``rows`` hold ``vec_id, embedding, label``. An anchor's positives are its
    ``positives`` best rows of the same label; each gets the best ``negatives`` rows of other labels
    with ``low * positive_score <= 100 * negative_score <= high * positive_score``. Fewer are returned
    if there are fewer. Equal scores are in the order of their ids."""

    def usable(df: DataFrame) -> DataFrame:
        kept = df.select(F.col("vec_id").alias("id"), F.col("label").cast("bigint").alias("label"), as_integers(F.col("embedding"), scale).alias("v"))
        return kept.where("v is not null and label is not null and id is not null and size(v) > 0")

    stored = usable(rows)
    asked = usable(anchors).distinct().withColumn("anchor", F.xxhash64("id", "label", "v"))
    sizes = max(1, math.ceil(asked.count() / ANCHOR_ROWS)), max(1, math.ceil(stored.count() / BLOCK_ROWS))

    own = _in_tiles(asked, stored, sizes, positives_in_tile(positives), "anchor bigint, id bigint, score bigint")
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    own = own.withColumn("place", F.row_number().over(first) - 1).where(F.col("place") < positives)
    listed = own.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("own"))
    # At most ``positives`` to an anchor.
    asked = asked.join(listed, "anchor").select("anchor", "id", "label", "v", F.col("own.score").alias("positives"), F.col("own.id").alias("positive_ids"))
    asked = asked.checkpoint()

    near = _in_tiles(asked.drop("positive_ids"), stored, sizes, negatives_in_tile(negatives, low, high),
                     "anchor bigint, place bigint, id bigint, score bigint")
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).withColumnRenamed("id", "negative_id")
    place = F.col("place").cast("int")
    return near.join(asked.select("anchor", "id", "positives", "positive_ids"), "anchor").select(
        F.col("id").alias("anchor_id"), F.get("positive_ids", place).alias("positive_id"), "rank", "negative_id",
        F.get("positives", place).alias("positive_score"), F.col("score").alias("negative_score"),
    )
