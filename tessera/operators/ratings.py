"""Rating preparation: letter grades and offered categories -> a dense entity x category matrix.

The canonical long form is ``(school_id, c_code, rating)``. Entities are the graded entities
(distinct ``scode``); categories are the distinct ``mid`` of the subject-code table. A cell's
rating is its best grade score if positive, else a presence score if the entity offers the
category, else 0.

Layout at scale: the grades are pre-aggregated per (entity, category) (map-side partial max),
then folded into one small map per entity, and the offered categories into one set per entity.
Both aggregates are hash partitioned on the entity, so joining them adds no further shuffle,
and the dense vector of an entity is built in place with ``transform`` over the category list.
The category list is a scalar subquery over the code table: one sorted array whose size is the
number of categories, evaluated once and shipped to the tasks like any broadcast value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grades import PRESENCE_SCORE, grade_score


def category_list(codes: DataFrame, category: str = "mid") -> Column:
    """Sorted distinct category codes as one array value (a scalar subquery)."""
    return codes.select(F.array_sort(F.collect_set(F.col(category)))).scalar()


def cell_grades(
    grades: DataFrame,
    codes: DataFrame,
    entity: str = "scode",
    subject: str = "xid",
    result: str = "result",
    code_id: str = "id",
    category: str = "mid",
    scale: dict[str, float] | None = None,
) -> DataFrame:
    """Best grade score per (entity, category); ``category`` is null for unknown subjects,
    so every graded entity keeps at least one row."""
    code_map = codes.select(F.col(code_id).alias("_sid"), F.col(category).alias("_cat"))
    scored = grades.select(
        F.col(entity).alias("_e"), F.col(subject).alias("_sid"), grade_score(F.col(result), scale).alias("_g")
    ).join(code_map, "_sid", "left")
    return scored.groupBy("_e", "_cat").agg(F.max("_g").alias("_g"))


def entity_vectors(
    grades: DataFrame,
    codes: DataFrame,
    offerings: DataFrame,
    *,
    entity: str = "scode",
    subject: str = "xid",
    result: str = "result",
    code_id: str = "id",
    category: str = "mid",
    offer_entity: str = "school_id",
    offer_category: str = "class_id",
    scale: dict[str, float] | None = None,
    presence: float = PRESENCE_SCORE,
) -> DataFrame:
    """One row per graded entity: ``school_id`` and ``ratings``, the dense rating array in
    ascending category order (zeros included)."""
    cats = category_list(codes, category)
    per_cell = cell_grades(grades, codes, entity, subject, result, code_id, category, scale)
    graded = per_cell.groupBy("_e").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("_cat").isNotNull(), F.struct("_cat", "_g")))
        ).alias("_gm")
    )
    offered = (
        offerings.select(F.col(offer_entity).alias("_e"), F.col(offer_category).alias("_c"))
        .join(graded.select("_e"), "_e", "left_semi")
        .groupBy("_e")
        .agg(F.collect_set("_c").alias("_oc"))
    )
    vec = graded.join(offered, "_e", "left").withColumn("c_codes", cats)
    ratings = F.transform(
        "c_codes",
        lambda c: F.coalesce(
            F.nullif(F.try_element_at(F.col("_gm"), c), F.lit(0.0)),
            F.when(F.coalesce(F.array_contains(F.col("_oc"), c), F.lit(False)), F.lit(float(presence))),
            F.lit(0.0),
        ),
    )
    return vec.select(F.col("_e").alias("school_id"), ratings.alias("ratings"), "c_codes")


def vectors_to_long(vectors: DataFrame) -> DataFrame:
    """Dense long form ``(school_id, c_code, rating)`` from ``entity_vectors`` output."""
    return vectors.select(
        "school_id", F.explode(F.arrays_zip(F.col("c_codes").alias("c_code"), F.col("ratings").alias("rating"))).alias("_z")
    ).select("school_id", F.col("_z.c_code").alias("c_code"), F.col("_z.rating").alias("rating"))


def rating_matrix(grades: DataFrame, codes: DataFrame, offerings: DataFrame, **kw) -> DataFrame:
    """The dense ``college_major_rating`` table: ``(school_id, c_code, rating)``."""
    return vectors_to_long(entity_vectors(grades, codes, offerings, **kw))


def rating_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("school_id", "ratings")


def rating_maps(vectors: DataFrame) -> DataFrame:
    return vectors.select("school_id", F.map_from_arrays("c_codes", "ratings").alias("ratings"))


def entity_stats(vectors: DataFrame) -> DataFrame:
    """Per entity: n, mean, population standard deviation and L2 norm of its ratings."""
    n = F.size("ratings")
    mean = F.aggregate("ratings", F.lit(0.0), lambda a, x: a + x) / n
    return (
        vectors.select("school_id", "ratings", n.cast("bigint").alias("n"), mean.alias("mean"))
        .select(
            "school_id",
            "n",
            "mean",
            F.sqrt(F.aggregate("ratings", F.lit(0.0), lambda a, x: a + (x - F.col("mean")) * (x - F.col("mean"))) / F.col("n")).alias("sigma"),
            F.sqrt(F.aggregate("ratings", F.lit(0.0), lambda a, x: a + x * x)).alias("norm"),
        )
    )


def category_means(matrix: DataFrame) -> DataFrame:
    """Mean rating per category over all entities (zeros included)."""
    return matrix.groupBy("c_code").agg(F.avg("rating").alias("mean_rating"))


def unscored_grades(
    grades: DataFrame,
    codes: DataFrame,
    entity: str = "scode",
    subject: str = "xid",
    result: str = "result",
    code_id: str = "id",
    scale: dict[str, float] | None = None,
) -> DataFrame:
    """Grade rows the matrix cannot use, with the reason ('subject' or 'grade') and count."""
    from tessera.functions.grades import is_scale_grade

    known = codes.select(F.col(code_id).alias("_sid")).distinct().withColumn("_known", F.lit(True))
    g = grades.select(F.col(entity).alias("scode"), F.col(subject).alias("xid"), F.col(result).alias("result"))
    counted = g.groupBy("scode", "xid", "result").agg(F.count(F.lit(1)).alias("count"))
    tagged = counted.join(known, counted.xid == known._sid, "left")
    reason = F.when(F.col("_known").isNull(), F.lit("subject")).when(~is_scale_grade(F.col("result"), scale), F.lit("grade"))
    return tagged.select("scode", "xid", "result", reason.alias("reason"), "count").where(F.col("reason").isNotNull())


def rating_enrichment(offerings_items: DataFrame, matrix: DataFrame) -> DataFrame:
    """Offerings joined with the rating of their (entity, category); ungraded rows drop out."""
    m = matrix.select(F.col("school_id").alias("_e"), F.col("c_code").alias("_c"), "rating")
    joined = offerings_items.join(
        m, (offerings_items.school_id == m._e) & (offerings_items.class_id == m._c), "inner"
    )
    return joined.select(*[offerings_items[c] for c in offerings_items.columns], "rating")
