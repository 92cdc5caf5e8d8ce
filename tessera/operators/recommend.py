"""Fusing neighbour lists with rule lists into ranked recommendations.

For entity u, category c and an item i that u offers, every neighbour v of u (K = length of
u's list, k = v's rank) is scored by

* a neighbour weight ``K - k + 1``;
* a rating-closeness order: ``f = 1 / (1 + |r(v,c) - r(u,c)|)`` ranked descending (ties by
  rank) gives position p and weight ``K - p + 1`` -- or, with ``ties="average"``, the
  ascending rank of f with equal values sharing their mean rank;
* the fused score, the product of the two weights; neighbours are listed by fused score
  descending, ties by rank.

Each listed neighbour carries the items of i's rule list that it offers in c, in rule order.

Layout: the fused order is computed once per (u, c) -- not per item -- and folded into one
array of at most K neighbour structs (each with its basket). Requests take up their rule lists
on (c, i) while they are slim, and meet the arrays on (u, c); the item filtering is array work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def requests(offerings: DataFrame, matrix: DataFrame, cat: DataFrame) -> DataFrame:
    """Servable requests ``(school_id, class_id, mcode)``: distinct offered items whose
    (entity, category) is rated and whose code is a catalog item of the category."""
    offered = offerings.select("school_id", "class_id", "mcode").where(F.col("mcode").isNotNull()).distinct()
    rated = matrix.select("school_id", F.col("c_code").alias("class_id"))
    return offered.join(rated, ["school_id", "class_id"], "left_semi").join(cat, ["class_id", "mcode"], "left_semi").select(
        "school_id", "class_id", "mcode"
    )


def unservable_requests(offerings: DataFrame, matrix: DataFrame, cat: DataFrame) -> DataFrame:
    """Offered items of rated (entity, category) cells whose code is not a catalog item of the
    category; ``reason`` is 'category' when the category has no catalog items, else 'item'."""
    offered = offerings.select("school_id", "class_id", "mcode").where(F.col("mcode").isNotNull()).distinct()
    rated = matrix.select("school_id", F.col("c_code").alias("class_id"))
    candidates = offered.join(rated, ["school_id", "class_id"], "left_semi").join(cat, ["class_id", "mcode"], "left_anti")
    known = cat.select("class_id").distinct().withColumn("_has", F.lit(True))
    return candidates.join(known, "class_id", "left").select(
        "school_id", "class_id", "mcode", F.when(F.col("_has").isNull(), F.lit("category")).otherwise(F.lit("item")).alias("reason")
    )


def fused_order(matrix: DataFrame, neighbours: DataFrame, cells: DataFrame, ties: str = "first",
                own_ratings: DataFrame | None = None, baskets: DataFrame | None = None) -> DataFrame:
    """``(school_id, class_id, neighbour_id, rank, closeness, order_pos, fused, position)`` for
    every requested (u, c) in ``cells`` and every neighbour of u.

    ``ties="first"``: order_pos is the closeness position (desc, ties by rank) and fused is the
    integer ``(K-k+1)(K-p+1)``. ``ties="average"``: order_pos is the ascending closeness rank
    with ties sharing their mean (a double) and fused is ``(K-k+1) * a``.

    ``own_ratings`` has u's ratings if ``school_id`` stands for more than a school there, such as a
    school and a measure; ``matrix`` then serves the neighbours alone.

    With ``baskets (school_id, class_id, items)`` each row also has ``basket``, the items that the
    neighbour offers in c. They come with its rating, so that the rows are dealt out only once for both.
    """
    nb = neighbours.select("school_id", "rank", "neighbour_id").withColumn(
        "K", F.count(F.lit(1)).over(Window.partitionBy("school_id"))
    )
    own = (matrix if own_ratings is None else own_ratings).select("school_id", F.col("c_code").alias("class_id"), F.col("rating").alias("_ru")).join(
        cells.select("school_id", "class_id").distinct(), ["school_id", "class_id"], "left_semi"
    )
    theirs = matrix.select(F.col("school_id").alias("neighbour_id"), F.col("c_code").alias("class_id"), F.col("rating").alias("_rv"))
    if baskets is not None:
        offered = baskets.select(F.col("school_id").alias("neighbour_id"), "class_id", F.col("items").alias("basket"))
        theirs = theirs.join(offered, ["neighbour_id", "class_id"], "left")
    rows = own.join(nb, "school_id", "inner").join(theirs, ["neighbour_id", "class_id"], "inner")
    rows = rows.withColumn("closeness", F.lit(1.0) / (F.lit(1.0) + F.abs(F.col("_rv") - F.col("_ru"))))
    uc = Window.partitionBy("school_id", "class_id")
    if ties == "average":
        rc = F.round(F.col("closeness"), 12)
        asc_rank = F.rank().over(uc.orderBy(rc.asc()))
        tied = F.count(F.lit(1)).over(Window.partitionBy("school_id", "class_id", rc))
        rows = rows.withColumn("order_pos", asc_rank.cast("double") + (tied - F.lit(1)).cast("double") / F.lit(2.0))
        rows = rows.withColumn("fused", (F.col("K") - F.col("rank") + F.lit(1)).cast("double") * F.col("order_pos"))
    elif ties == "first":
        rows = rows.withColumn("order_pos", F.row_number().over(uc.orderBy(F.col("closeness").desc(), F.col("rank").asc())).cast("int"))
        rows = rows.withColumn("fused", ((F.col("K") - F.col("rank") + 1) * (F.col("K") - F.col("order_pos") + 1)).cast("bigint"))
    else:
        raise ValueError(f"ties must be 'first' or 'average', not {ties!r}")
    rows = rows.withColumn("position", F.row_number().over(uc.orderBy(F.col("fused").desc(), F.col("rank").asc())).cast("int"))
    columns = ["school_id", "class_id", "neighbour_id", "rank", "closeness", "order_pos", "fused", "position"]
    return rows.select(*columns, *(["basket"] if baskets is not None else []))


def structured(requests_df: DataFrame, order: DataFrame, rule_lists: DataFrame) -> DataFrame:
    """``(school_id, class_id, mcode, neighbours array<struct<neighbour_id, items>>)``, from a fused
    ``order`` with baskets."""
    per_cell = order.groupBy("school_id", "class_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("position", "neighbour_id", F.coalesce(F.col("basket"), F.array().cast("array<string>")).alias("basket"))
            )
        ).alias("_nbs")
    )
    rules = rule_lists.select("class_id", "mcode", "rules")
    # Rule lists first: the wide neighbour arrays then stay where their (school_id, class_id) is.
    joined = requests_df.join(rules, ["class_id", "mcode"], "inner").join(per_cell, ["school_id", "class_id"], "left")
    empty = F.array().cast("array<struct<position:int,neighbour_id:bigint,basket:array<string>>>")
    joined = joined.withColumn("_nbs", F.coalesce(F.col("_nbs"), empty))
    nbs = F.transform(
        "_nbs",
        lambda n: F.struct(
            n["neighbour_id"].alias("neighbour_id"),
            F.array_intersect("rules", n["basket"]).alias("items"),
        ),
    )
    return joined.select("school_id", "class_id", "mcode", nbs.alias("neighbours"))


def encode(structured_df: DataFrame) -> DataFrame:
    """``(school_id, class_id, mcode, recommend)`` with ``v:i,j-v:-...`` strings."""
    text = F.array_join(
        F.transform("neighbours", lambda n: F.concat(n["neighbour_id"].cast("string"), F.lit(":"), F.array_join(n["items"], ","))),
        "-",
    )
    return structured_df.select("school_id", "class_id", "mcode", text.alias("recommend"))


def new_items(neighbours: DataFrame, offerings: DataFrame, cat: DataFrame) -> DataFrame:
    """``(school_id, class_id, mcode, neighbours, score, rank)``: catalog items that an entity does
    not offer and at least one neighbour does. ``score`` is the similarity of the neighbours that
    offer it, as a share of all its neighbours' similarity."""
    offered = offerings.select("school_id", "class_id", "mcode").join(cat, ["class_id", "mcode"], "left_semi").distinct()
    totals = neighbours.groupBy("school_id").agg(F.sum("sim").alias("_all"))
    theirs = offered.withColumnRenamed("school_id", "neighbour_id")
    found = neighbours.join(theirs, "neighbour_id").groupBy("school_id", "class_id", "mcode").agg(
        F.count("*").cast("int").alias("neighbours"), F.sum("sim").alias("_sum")
    )
    new = found.join(offered, ["school_id", "class_id", "mcode"], "left_anti").join(totals, "school_id")
    new = new.withColumn("score", F.least(F.lit(1.0), F.col("_sum") / F.col("_all")))
    order = Window.partitionBy("school_id").orderBy(F.round("score", 12).desc(), "class_id", "mcode")
    return new.select("school_id", "class_id", "mcode", "neighbours", "score", F.row_number().over(order).cast("int").alias("rank"))
