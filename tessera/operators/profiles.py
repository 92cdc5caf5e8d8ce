"""Sparse per-entity profiles: cells ``(row_key, family, qualifier, value, version)``.

A harvested page writes, under its school's key and at its crawl version, seven ``base_info``
cells (non-null sheet attributes and the page itself) and one ``links`` cell per kept link
(qualifier = link text, value = target url). Merging is last-write-wins per cell on the key
``(version, source, fetch_id, order)`` -- stored cells rank below new cells of the same
version -- and nothing is deleted. Because the winner is a maximum over a total order, the
merge is idempotent, commutative and indifferent to replays or late arrivals.

Scale notes: cell generation is narrow (an ``explode`` per matched page); the merge is one
partial-aggregated ``max_by`` keyed by the cell, so even a hot row key is split by qualifier.
``merge_pages`` and ``page_change_log`` keep page HTML out of that shuffle: ``base_info:html``
candidates carry a digest, and only the pages that won are joined in afterwards. Stored cells and
all other cells take no part in that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import html as H
from tessera.operators.links import matched_pages, page_bodies

BASE_FAMILY = "base_info"
LINK_FAMILY = "links"
BASE_QUALIFIERS = ("name", "url", "html", "belong", "location", "level", "type")
CELL_KEY = ("row_key", "family", "qualifier")


def is_page() -> Column:
    return (F.col("family") == BASE_FAMILY) & (F.col("qualifier") == "html")


def page_cells(pages: DataFrame, sheet: DataFrame, *, char_class: str = H.CJK_CLASS, digest: bool = False) -> DataFrame:
    """Candidate cells written by pages: ``(row_key, family, qualifier, value, version,
    fetch_id, ord)``; pages without a kept link or without a school code write nothing. With
    ``digest`` the ``base_info:html`` cell holds the page's SHA-256 instead of the page."""
    read = pages.withColumn("_page", F.sha2("html", 256) if digest else F.col("html"))
    matched = matched_pages(read, sheet, char_class=char_class, dedupe=False, carry=("_page",)).where(F.col("school_id").isNotNull())
    base_values = {"name": F.col("name"), "url": F.col("url"), "html": F.col("_page"), "belong": F.col("belong"),
                   "location": F.col("location"), "level": F.col("level"), "type": F.col("type")}
    base = [
        F.struct(F.lit(BASE_FAMILY).alias("family"), F.lit(q).alias("qualifier"), base_values[q].alias("value"), F.lit(0).alias("ord"))
        for q in BASE_QUALIFIERS
    ]
    links = F.transform(
        "_links",
        lambda a: F.struct(
            F.lit(LINK_FAMILY).alias("family"),
            a["text"].alias("qualifier"),
            H.concat_url(F.col("url"), a["href"]).alias("value"),
            a["position"].alias("ord"),
        ),
    )
    cells = matched.select("school_id", "version", "fetch_id", F.explode(F.concat(F.array(*base), links)).alias("_c"))
    return cells.where(F.col("_c.value").isNotNull()).select(
        F.col("school_id").alias("row_key"),
        F.col("_c.family").alias("family"),
        F.col("_c.qualifier").alias("qualifier"),
        F.col("_c.value").alias("value"),
        F.col("version").cast("bigint").alias("version"),
        F.col("fetch_id").cast("bigint").alias("fetch_id"),
        F.col("_c.ord").cast("int").alias("ord"),
    )


def _rank_key(src: int):
    return F.struct(F.col("version"), F.lit(src).alias("src"), F.col("fetch_id"), F.col("ord"))


def candidates(existing: DataFrame | None, new_cells: DataFrame | None) -> DataFrame:
    """Union of stored cells (source 0) and new cells (source 1) with their rank key."""
    parts = []
    if existing is not None:
        e = existing.select(*CELL_KEY, "value", F.col("version").cast("bigint").alias("version"),
                            F.lit(0).cast("bigint").alias("fetch_id"), F.lit(0).alias("ord"))
        parts.append(e.select(*CELL_KEY, "value", "version", _rank_key(0).alias("_rk")))
    if new_cells is not None:
        parts.append(new_cells.select(*CELL_KEY, "value", "version", _rank_key(1).alias("_rk")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve(cands: DataFrame) -> DataFrame:
    """Winning cell per ``(row_key, family, qualifier)``."""
    won = cands.groupBy(*CELL_KEY).agg(F.max_by(F.struct("value", "version"), F.col("_rk")).alias("_w"))
    return won.select(*CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version"))


def upsert(existing: DataFrame, new_cells: DataFrame) -> DataFrame:
    return resolve(candidates(existing, new_cells))


def merge_pages(existing: DataFrame, pages: DataFrame, sheet: DataFrame, *, char_class: str = H.CJK_CLASS) -> DataFrame:
    """``upsert(existing, page_cells(pages, sheet))`` without shuffling page HTML."""
    cands = candidates(existing, page_cells(pages, sheet, char_class=char_class, digest=True))
    won = cands.groupBy(*CELL_KEY).agg(F.max_by(F.struct("value", "version", "_rk"), F.col("_rk")).alias("_w"))
    # One plan with an optional page per cell: only cells that a page won have an id to look up.
    page = F.when(is_page() & (F.col("_w._rk.src") == 1), F.col("_w._rk.fetch_id"))
    won = won.select(*CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version"), page.alias("fetch_id"))
    written = won.where("fetch_id is not null").drop("value").join(page_bodies(pages), "fetch_id")
    return won.where("fetch_id is null").drop("fetch_id").unionByName(
        written.select(*CELL_KEY, F.col("html").alias("value"), "version")
    )


def profile_rows(cells: DataFrame) -> DataFrame:
    """One row per key: base attributes as fields, links as a map, the latest version."""
    base = [
        F.max(F.when((F.col("family") == BASE_FAMILY) & (F.col("qualifier") == q), F.col("value"))).alias(q)
        for q in BASE_QUALIFIERS
    ]
    links = F.map_from_entries(
        F.collect_list(F.when(F.col("family") == LINK_FAMILY, F.struct("qualifier", "value")))
    ).alias("links")
    return cells.groupBy("row_key").agg(*base, links, F.max("version").alias("version"))


def change_log(cands: DataFrame) -> DataFrame:
    """Versions at which each cell's winning value changed: ``(row_key, family, qualifier,
    version, value, previous_value)``. Every input at version V outranks all inputs below V,
    so the winner up to V is the winner at V, and the previous winner is the one at the
    previous version of the same cell."""
    per_version = cands.groupBy(*CELL_KEY, "version").agg(F.max_by(F.col("value"), F.col("_rk")).alias("value"))
    w = Window.partitionBy(*CELL_KEY).orderBy("version")
    with_prev = per_version.withColumn("previous_value", F.lag("value").over(w))
    return with_prev.where(~F.col("value").eqNullSafe(F.col("previous_value"))).select(
        *CELL_KEY, "version", "value", "previous_value"
    )


def page_change_log(existing: DataFrame, pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """``change_log`` of the stored cells and all pages. Pages are compared by digest; those that
    changed something are then looked up by it."""
    stored = existing.withColumn("value", F.when(is_page(), F.sha2("value", 256)).otherwise(F.col("value")))
    changes = change_log(candidates(stored, page_cells(pages, sheet, digest=True)))
    texts = pages.select("html").unionByName(existing.where(is_page()).select(F.col("value").alias("html")))
    digests = changes.where(is_page()).select(F.explode(F.array_compact(F.array("value", "previous_value"))).alias("digest")).distinct()
    bodies = texts.withColumn("digest", F.sha2("html", 256)).join(digests, "digest", "left_semi").dropDuplicates(["digest"])
    body = lambda name: bodies.select(F.col("digest").alias(name), F.col("html").alias(f"{name}_page"))
    changed = changes.where(is_page()).join(body("value"), "value", "left").join(body("previous_value"), "previous_value", "left")
    return changes.where(~is_page()).unionByName(
        changed.select(*CELL_KEY, "version", F.col("value_page").alias("value"), F.col("previous_value_page").alias("previous_value"))
    )


def lookup_keys(queries: DataFrame, sheet: DataFrame) -> DataFrame:
    """``(query_id, term, row_key)`` for lookups whose name matches a sheet row with a code
    (first sheet row per name)."""
    first = sheet.groupBy("name").agg(F.min_by(F.col("school_code"), F.col("sheet_order")).alias("_code"))
    asked = queries.where(F.col("name").isNotNull())
    return asked.join(first, "name", "inner").where(F.col("_code").isNotNull()).select(
        "query_id", "term", F.col("_code").cast("string").alias("row_key")
    )


def lookup(queries: DataFrame, sheet: DataFrame, cells: DataFrame) -> DataFrame:
    keys = lookup_keys(queries, sheet)
    return keys.join(cells, "row_key", "inner").select("query_id", "row_key", "family", "qualifier", "value")


def search(queries: DataFrame, sheet: DataFrame, cells: DataFrame) -> DataFrame:
    """Looked-up cells whose ``family:qualifier`` contains the query term (case-sensitive)."""
    keys = lookup_keys(queries, sheet).where(F.col("term").isNotNull())
    j = keys.join(cells, "row_key", "inner")
    return j.where(F.concat_ws(":", "family", "qualifier").contains(F.col("term"))).select(
        "query_id", "row_key", "family", "qualifier", "value"
    )


def unknown_names(queries: DataFrame, sheet: DataFrame) -> DataFrame:
    names = sheet.select(F.col("name").alias("_n")).distinct()
    return queries.join(names, queries.name == names._n, "left_anti").select("query_id", "name")


def sample(cells: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` distinct keys drawn without replacement by a seeded hash order, with name and url.
    Ordering by the hash then limiting is a top-n per task, not a global sort."""
    keys = cells.groupBy("row_key").agg(
        F.max(F.when((F.col("family") == BASE_FAMILY) & (F.col("qualifier") == "name"), F.col("value"))).alias("name"),
        F.max(F.when((F.col("family") == BASE_FAMILY) & (F.col("qualifier") == "url"), F.col("value"))).alias("url"),
    )
    return keys.orderBy(F.xxhash64(F.lit(seed), F.col("row_key")), F.col("row_key")).limit(n)
