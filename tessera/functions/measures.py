"""Similarity measures between two rating vectors, as Spark Column expressions.

A measure is split in two parts so that no per-pair work repeats per-entity work:

* per-entity preparation (``prepare_entities``): the moments ``n, mu, sigma, norm`` and the
  derived arrays that some measures need (mean-centred ratings, centred within-vector ranks,
  and the category-mean-adjusted vector of IPWR), each with its norm;
* per-pair folds (``pair_folds``): ``zip_with`` + ``aggregate`` over the arrays of an
  unordered pair, producing dot products and distances shared by all measures;
* a formula (``measure_expr``) that combines the folds with the two sides' moments. Formulas take
  the "self" side first, so asymmetric measures (signed ITR) are scored for each orientation
  from the same symmetric folds.

All divisions use ``try_divide``: an undefined similarity is NULL, and a NULL similarity is
never a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names of the eleven measures, in the order the evaluation grid lists them.
MEASURE_NAMES = (
    "pearson",
    "spearman",
    "manhattan",
    "euclidean",
    "cosine",
    "quasi",
    "chebyshev",
    "itr",
    "ac",
    "ier",
    "ipwr",
)

# Extra, documented variant: ITR with the absolute deviation gap (symmetric).
VARIANT_NAMES = ("itr_symmetric",)

# Quasi measure: exponent and half-range of the rating scale.
QUASI_EXPONENT = 1.0
QUASI_HALF_RANGE = 5.0

# IPWR weights of the moment-gap term and the mean-adjusted cosine.
IPWR_ALPHA = 0.4
IPWR_BETA = 0.6


def _sum(arr: Column, f: Callable[[Column], Column]) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + f(x))


def with_moments(vectors: DataFrame) -> DataFrame:
    """Add ``n, mu, sigma, norm`` and the centred vector ``xc`` with its norm ``norm_c``."""
    n = F.size("ratings").cast("double")
    # A constant vector's mean is its value, not a rounded quotient, so its deviation is exactly 0.
    constant = F.array_min("ratings") == F.array_max("ratings")
    mean = F.when(constant, F.array_min("ratings")).otherwise(_sum(F.col("ratings"), lambda x: x) / F.col("n"))
    v = vectors.withColumn("n", n).withColumn("mu", mean)
    v = v.withColumn("xc", F.transform("ratings", lambda x: x - F.col("mu")))
    v = v.withColumn("norm_c", F.sqrt(_sum(F.col("xc"), lambda x: x * x)))
    return v.withColumn("sigma", F.col("norm_c") / F.sqrt(F.col("n"))).withColumn(
        "norm", F.sqrt(_sum(F.col("ratings"), lambda x: x * x))
    )


def with_ranks(vectors: DataFrame) -> DataFrame:
    """Add ``xr``: centred within-vector ranks, equal values sharing their mean rank.

    The rank of value x among the n values is (#values < x) + (#values == x + 1) / 2, computed
    per entity with array functions (n is the category count), so no window or shuffle is needed.
    """
    ranks = F.transform(
        "ratings",
        lambda x: F.size(F.filter("ratings", lambda y: y < x)).cast("double")
        + (F.size(F.filter("ratings", lambda y: y == x)).cast("double") + F.lit(1.0)) / F.lit(2.0),
    )
    v = vectors.withColumn("_rk", ranks)
    v = v.withColumn("_rmu", _sum(F.col("_rk"), lambda x: x) / F.size("_rk"))
    v = v.withColumn("xr", F.transform("_rk", lambda x: x - F.col("_rmu")))
    return v.withColumn("norm_r", F.sqrt(_sum(F.col("xr"), lambda x: x * x))).drop("_rk", "_rmu")


def with_mean_adjusted(vectors: DataFrame, category_mean_array: Column) -> DataFrame:
    """Add ``xp`` (x_i * (mu_x - m_i), m the per-category mean array) and its norm ``norm_p``."""
    v = vectors.withColumn("_cm", category_mean_array)
    v = v.withColumn("xp", F.zip_with("ratings", "_cm", lambda x, m: x * (F.col("mu") - m))).drop("_cm")
    return v.withColumn("norm_p", F.sqrt(_sum(F.col("xp"), lambda x: x * x)))


def category_mean_array(vectors: DataFrame) -> Column:
    """Element-wise mean of all rating vectors, as a scalar subquery (length n).

    Summed with a distributed aggregate over the long form, then folded into one array whose
    size is the category count."""
    long = vectors.select(F.posexplode("ratings").alias("_i", "_r"))
    # The average of equal values may miss them by its last digit.
    mean = F.when(F.min("_r") == F.max("_r"), F.min("_r")).otherwise(F.avg("_r"))
    means = long.groupBy("_i").agg(mean.alias("_m"))
    return means.select(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "_m"))), lambda s: s["_m"])
    ).scalar()


# Fold components and the arrays they need.
_FOLDS = {
    "dot": ("ratings", lambda a, b: a * b, "sum"),
    "l1": ("ratings", lambda a, b: F.abs(a - b), "sum"),
    "l2sq": ("ratings", lambda a, b: (a - b) * (a - b), "sum"),
    "linf": ("ratings", lambda a, b: F.abs(a - b), "max"),
    "dot_c": ("xc", lambda a, b: a * b, "sum"),
    "dot_r": ("xr", lambda a, b: a * b, "sum"),
    "dot_p": ("xp", lambda a, b: a * b, "sum"),
}

# Which folds and prepared columns each measure reads.
NEEDS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "pearson": (("dot_c",), ("xc",)),
    "spearman": (("dot_r",), ("xr",)),
    "manhattan": (("l1",), ()),
    "euclidean": (("l2sq",), ()),
    "cosine": (("dot",), ()),
    "quasi": (("l1",), ()),
    "chebyshev": (("linf",), ()),
    "itr": (("l2sq",), ()),
    "itr_symmetric": (("l2sq",), ()),
    "ac": (("dot", "dot_c"), ("xc",)),
    "ier": (("l2sq",), ()),
    "ipwr": (("dot_p",), ("xp",)),
}


def folds_for(measures) -> list[str]:
    out: list[str] = []
    for m in measures:
        for f in NEEDS[m][0]:
            if f not in out:
                out.append(f)
    return out


def pair_folds(left: str, right: str, folds: list[str], quasi_exponent: float = QUASI_EXPONENT,
               quasi_half_range: float = QUASI_HALF_RANGE) -> Column:
    """Struct of the requested fold values for the struct columns ``left`` and ``right``.

    Each fold is one ``zip_with`` of the two primitive arrays reduced by ``aggregate`` (or
    ``array_max``); this avoids building a struct per element and is about twice as fast as
    folding over ``arrays_zip``."""
    fields = []
    for f in folds:
        arr, fn, kind = _FOLDS[f]
        terms = F.zip_with(F.col(f"{left}.{arr}"), F.col(f"{right}.{arr}"), fn)
        value = F.array_max(terms) if kind == "max" else F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        fields.append(value.alias(f))
    if quasi_exponent != 1.0:
        terms = F.zip_with(
            F.col(f"{left}.ratings"), F.col(f"{right}.ratings"),
            lambda a, b: F.pow(F.abs(a - b) / F.lit(quasi_half_range), F.lit(quasi_exponent)),
        )
        fields.append(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x).alias("quasi_pow"))
    return F.struct(*fields)


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def measure_expr(name: str, s: str, o: str, f: str, *, quasi_exponent: float = QUASI_EXPONENT,
                 quasi_half_range: float = QUASI_HALF_RANGE, alpha: float = IPWR_ALPHA,
                 beta: float = IPWR_BETA) -> Column:
    """Similarity of self struct ``s`` to other struct ``o`` from fold struct ``f``."""
    def S(c: str) -> Column:
        return F.col(f"{s}.{c}")

    def O(c: str) -> Column:
        return F.col(f"{o}.{c}")

    def Fd(c: str) -> Column:
        return F.col(f"{f}.{c}")

    one = F.lit(1.0)
    dmu = S("mu") - O("mu")
    dsig = S("sigma") - O("sigma")
    pearson = _div(Fd("dot_c"), S("norm_c") * O("norm_c"))
    cosine = _div(Fd("dot"), S("norm") * O("norm"))
    if name == "pearson":
        return pearson
    if name == "spearman":
        return _div(Fd("dot_r"), S("norm_r") * O("norm_r"))
    if name == "manhattan":
        return one / (one + Fd("l1"))
    if name == "euclidean":
        return one / (one + F.sqrt(Fd("l2sq")))
    if name == "cosine":
        return cosine
    if name == "quasi":
        if quasi_exponent == 1.0:
            return S("n") - Fd("l1") / F.lit(quasi_half_range)
        return S("n") - Fd("quasi_pow")
    if name == "chebyshev":
        return one / (one + Fd("linf"))
    if name in ("itr", "itr_symmetric"):
        gap = F.abs(dsig) if name == "itr_symmetric" else dsig
        triangle = one - _div(F.sqrt(Fd("l2sq")), S("norm") + O("norm"))
        return triangle / (one + F.exp(F.abs(dmu) * gap))
    if name == "ac":
        return cosine * pearson
    if name == "ier":
        return (one / (one + F.sqrt(Fd("l2sq")))) * (one / (one + F.exp(F.abs(dmu * dsig))))
    if name == "ipwr":
        return F.lit(alpha) * F.cos(F.abs(dmu) * F.abs(dsig)) + F.lit(beta) * _div(Fd("dot_p"), S("norm_p") * O("norm_p"))
    raise ValueError(f"unknown similarity measure: {name!r}")


def prepare_entities(vectors: DataFrame, measures) -> DataFrame:
    """Per-entity columns every requested measure needs (computed once, before any pairing)."""
    v = with_moments(vectors)
    cols = {c for m in measures for c in NEEDS[m][1]}
    if "xr" in cols:
        v = with_ranks(v)
    if "xp" in cols:
        v = with_mean_adjusted(v, category_mean_array(vectors))
    return v


def prepared_columns(measures) -> list[str]:
    cols = ["ratings", "n", "mu", "sigma", "norm", "norm_c", "xc"]
    extra = {c for m in measures for c in NEEDS[m][1]}
    if "xr" in extra:
        cols += ["xr", "norm_r"]
    if "xp" in extra:
        cols += ["xp", "norm_p"]
    return cols


def rank_window(partition_cols, sim: str = "sim", other: str = "neighbour_id", digits: int = 12):
    """Neighbour order: score descending (equal after rounding to ``digits`` decimals tie),
    then neighbour id ascending."""
    return Window.partitionBy(*partition_cols).orderBy(F.round(F.col(sim), digits).desc(), F.col(other).asc())
