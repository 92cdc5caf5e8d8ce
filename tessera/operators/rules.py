"""One-item-to-one-item association rules within each category.

A *basket* is the set of items one entity offers in one category. For each category the
transactions are its baskets (distinct baskets by default, or every entity's basket), the
candidate rules are every ordered pair of catalog items of that category (self pairs
included), and ``confidence(a, b) = pair(a, b) / max(support(a), 1)``.

Scale notes: co-occurrence is counted only for observed pairs -- each transaction, cut to
catalog items, emits its own item pairs, so the work is the sum of squared basket sizes and
baskets are bounded by the catalog size of their category. Zero-count pairs come from the
catalog's own pairs (bounded by the catalog), joined on ``(class_id, a, b)``. Counting is a
partial-aggregated ``count`` keyed by (category, a, b), so a hot category is split across
tasks by its item keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def baskets(offerings: DataFrame, entity: str = "school_id", category: str = "class_id",
            item: str = "mcode") -> DataFrame:
    """``(school_id, class_id, items, mcode_set)``: distinct non-null items per (entity,
    category), sorted by code point; a null category is read as 0."""
    grouped = offerings.groupBy(
        F.col(entity).alias("school_id"), F.coalesce(F.col(category), F.lit(0)).cast("bigint").alias("class_id")
    ).agg(F.array_sort(F.collect_set(F.col(item))).alias("items"))
    return grouped.withColumn("mcode_set", F.array_join("items", ","))


def catalog_baskets(offerings: DataFrame, cat: DataFrame) -> DataFrame:
    """``(school_id, class_id, items)``: what each entity offers of the catalog, in order by code point.
    Entities that offer nothing of a category have no row for it."""
    offered = offerings.select("school_id", "class_id", "mcode").join(cat, ["class_id", "mcode"], "left_semi")
    return offered.groupBy("school_id", "class_id").agg(F.array_sort(F.collect_set("mcode")).alias("items"))


def catalog(catalog_rows: DataFrame, category: str = "class_id", item: str = "mcode") -> DataFrame:
    """Distinct ``(class_id, mcode)`` catalog items."""
    return catalog_rows.select(F.col(category).alias("class_id"), F.col(item).alias("mcode")).distinct()


def transactions(basket_rows: DataFrame, distinct_baskets: bool = True) -> DataFrame:
    """``(class_id, items)``: one row per transaction. With ``distinct_baskets`` identical
    baskets of a category count once; otherwise every entity's basket counts."""
    t = basket_rows.select("class_id", "items")
    return t.distinct() if distinct_baskets else t


def _catalog_items_of(trans: DataFrame, cat: DataFrame) -> DataFrame:
    """Transactions cut to their catalog items: ``(class_id, citems)``. The per-category
    catalog arrays are a size-checked broadcast, so a hot category is never a join key of a
    shuffle."""
    arrays = cat.groupBy("class_id").agg(F.collect_set("mcode").alias("_cat"))
    t = trans.join(arrays, "class_id", "left")
    return t.select(
        "class_id",
        F.filter("items", lambda x: F.coalesce(F.array_contains(F.col("_cat"), x), F.lit(False))).alias("citems"),
    )


def _active_catalog(trans: DataFrame, cat: DataFrame) -> DataFrame:
    """Catalog items of categories that have at least one transaction."""
    return cat.join(trans.select("class_id").distinct(), "class_id", "left_semi")


def item_support(trans: DataFrame, cat: DataFrame) -> DataFrame:
    """``(class_id, mcode, baskets, support)``; support is raised to 1 when no basket holds it."""
    items = _catalog_items_of(trans, cat).select("class_id", F.explode("citems").alias("mcode"))
    counts = items.groupBy("class_id", "mcode").agg(F.count(F.lit(1)).alias("baskets"))
    out = _active_catalog(trans, cat).join(counts, ["class_id", "mcode"], "left")
    out = out.withColumn("baskets", F.coalesce(F.col("baskets"), F.lit(0)).cast("bigint"))
    return out.withColumn("support", F.greatest(F.col("baskets"), F.lit(1)).cast("bigint"))


def pair_support(trans: DataFrame, cat: DataFrame) -> DataFrame:
    """``(class_id, mcode, other_mcode, pairs)`` for every ordered catalog pair of an active
    category, self pairs included, zero counts kept."""
    observed = (
        _catalog_items_of(trans, cat)
        .select("class_id", F.explode("citems").alias("mcode"), "citems")
        .select("class_id", "mcode", F.explode("citems").alias("other_mcode"))
        .groupBy("class_id", "mcode", "other_mcode")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    active = _active_catalog(trans, cat)
    candidates = active.join(active.withColumnRenamed("mcode", "other_mcode"), "class_id", "inner")
    out = candidates.join(observed, ["class_id", "mcode", "other_mcode"], "left")
    return out.withColumn("pairs", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint"))


def rule_confidence(trans: DataFrame, cat: DataFrame) -> DataFrame:
    """``(class_id, mcode, consequent, confidence, rank, pairs)``: P(consequent | mcode) and the
    consequent's place in the antecedent's rule list (confidence desc, code asc). Confidence
    shares its denominator within an antecedent, so ranks compare integer pair counts."""
    from pyspark.sql import Window

    ps = pair_support(trans, cat)
    sup = item_support(trans, cat).select("class_id", "mcode", "support")
    joined = ps.join(sup, ["class_id", "mcode"], "inner")
    w = Window.partitionBy("class_id", "mcode").orderBy(F.col("pairs").desc(), F.col("other_mcode").asc())
    return joined.select(
        "class_id",
        "mcode",
        F.col("other_mcode").alias("consequent"),
        (F.col("pairs") / F.col("support")).alias("confidence"),
        F.row_number().over(w).cast("int").alias("rank"),
        "pairs",
    )


def ranked_consequents(trans: DataFrame, cat: DataFrame) -> DataFrame:
    """``(class_id, mcode, rules)``: every catalog item of the category ordered by confidence
    descending then code ascending, as an array. The group is one antecedent's catalog class."""
    ps = pair_support(trans, cat)
    grouped = ps.groupBy("class_id", "mcode").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("pairs")).alias("k"), F.col("other_mcode").alias("b")))).alias("_l")
    )
    return grouped.select("class_id", "mcode", F.transform("_l", lambda s: s["b"]).alias("rules"))


def major_rules(trans: DataFrame, cat: DataFrame) -> DataFrame:
    """The stored rule table: ``(class_id, mcode, confidence)`` with the ordered list joined by ','."""
    return ranked_consequents(trans, cat).select("class_id", "mcode", F.array_join("rules", ",").alias("confidence"))


def suggestions(basket_rows: DataFrame, confidence: DataFrame) -> DataFrame:
    """``(school_id, class_id, mcode, antecedent, confidence)``: for each of ``basket_rows
    (school_id, class_id, items)`` the items it lacks that a rule leads to from one it holds, with the
    strongest such rule (the first antecedent by code among equals).

    Equal baskets get the same items, so rules are applied to distinct ones only."""
    distinct = basket_rows.select("class_id", "items").distinct()
    rules = confidence.where("confidence > 0").select("class_id", F.col("mcode").alias("antecedent"), "consequent", "confidence")
    led = distinct.select("class_id", "items", F.explode("items").alias("antecedent")).join(rules, ["class_id", "antecedent"])
    best = led.where(~F.array_contains("items", F.col("consequent"))).groupBy("class_id", "items", "consequent").agg(
        F.min(F.struct((-F.col("confidence")).alias("c"), "antecedent")).alias("_b")
    )
    return basket_rows.join(best, ["class_id", "items"]).select(
        "school_id", "class_id", F.col("consequent").alias("mcode"), "_b.antecedent", (-F.col("_b.c")).alias("confidence")
    )
