"""Link harvesting from fetched home pages.

Pages ``(fetch_id, url, html, version, ...)`` are matched to the school sheet on their exact
url (the sheet row with the largest ``sheet_order`` wins), their anchors are extracted, filtered,
and turned into one record per kept link.

Scale notes: anchors are extracted where a page is scanned, once, so only links take part in the join
with the sheet and in removing repeated deliveries. A page's HTML goes with its links, and only for
records that carry it and pages that have any. The sheet side is reduced to one row per url (partial ``max_by``) before the
join, so a url listed many times never fans out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import html as H

SHEET_FIELDS = ("name", "url", "belong", "location", "level", "type")
#: Bytes of HTML to a partition where links carry their page, and groups in which pages are lined up for that.
PAGE_BYTES, PAGE_GROUPS = 3 << 18, 1024


def seed_table(sheet: DataFrame) -> DataFrame:
    """The sheet columns the harvester uses, the code as a decimal-text key."""
    return sheet.select(
        "sheet_order",
        F.col("school_code").cast("string").alias("school_id"),
        *[F.col(c) for c in SHEET_FIELDS],
    )


def seeds_by_url(sheet: DataFrame) -> DataFrame:
    """One seed per url: the row with the largest sheet order."""
    seeds = seed_table(sheet).where(F.col("url").isNotNull())
    best = seeds.groupBy("url").agg(
        F.max_by(F.struct("school_id", *[c for c in SHEET_FIELDS if c != "url"]), F.col("sheet_order")).alias("_s")
    )
    return best.select(F.col("url").alias("_seed_url"), "_s.*")


def page_anchors(pages: DataFrame) -> DataFrame:
    """``(fetch_id, position, text, href)`` for every anchor of every distinct fetch."""
    found = pages.where(F.length("html") > 0).select("fetch_id", F.explode(H.anchors(F.col("html"))).alias("_a"))
    return found.select("fetch_id", "_a.position", "_a.text", "_a.href").dropDuplicates(["fetch_id", "position"])


def unmatched_pages(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """Distinct fetches whose url equals no sheet url exactly."""
    urls = sheet.select(F.col("url").alias("_u")).where(F.col("_u").isNotNull()).distinct()
    return (
        pages.select("fetch_id", "url", "version")
        .join(urls, F.col("url") == F.col("_u"), "left_anti")
        .dropDuplicates(["fetch_id"])
    )


def page_links(pages: DataFrame, *, char_class: str = H.CJK_CLASS, carry: tuple[str, ...] = ()) -> DataFrame:
    """``(fetch_id, url, version, _links)``: pages with kept links, and those. The page itself stays
    behind unless ``carry`` names its column."""
    keep = F.filter("_anchors", lambda a: H.keep_link(a["text"], a["href"], char_class))
    return (
        pages.where(F.length("html") > 0)
        .select("fetch_id", "url", "version", *carry, H.anchors(F.col("html")).alias("_anchors"))
        .withColumn("_links", keep).drop("_anchors").where(F.size("_links") > 0)
    )


def with_seeds(linked: DataFrame, sheet: DataFrame) -> DataFrame:
    """Pages of the sheet, with their row of it."""
    return linked.join(seeds_by_url(sheet), F.col("url") == F.col("_seed_url"), "inner").drop("_seed_url")


def matched_pages(pages: DataFrame, sheet: DataFrame, *, char_class: str = H.CJK_CLASS, dedupe: bool = True,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Pages with kept links, joined to their seed, one row per fetch when ``dedupe``."""
    linked = with_seeds(page_links(pages, char_class=char_class, carry=carry), sheet)
    return linked.dropDuplicates(["fetch_id"]) if dedupe else linked


def page_bodies(pages: DataFrame) -> DataFrame:
    """``(fetch_id, html)``, one row per fetch."""
    return pages.select("fetch_id", "html").dropDuplicates(["fetch_id"])


def in_small_parts(linked: DataFrame, pages: DataFrame) -> DataFrame:
    """``linked``, one row per fetch with its HTML, in partitions of about ``PAGE_BYTES`` of HTML. A page
    is written with each of its links, and Parquet stores a repeated text once only as long as the
    different texts of a file take less than a megabyte.

    The pages are lined up by group, and each partition takes the next stretch of the line. The driver
    gets the size of each group."""
    group = F.pmod(F.xxhash64("fetch_id"), F.lit(PAGE_GROUPS)).cast("int")
    size = F.coalesce(F.octet_length("html"), F.lit(0)).cast("long")
    sizes = pages.groupBy("fetch_id").agg(F.max(size).alias("_size")).groupBy(group.alias("_group")).agg(F.sum("_size").alias("_size"))
    starts, total = [0] * PAGE_GROUPS, 0
    for r in sorted(sizes.collect()):
        starts[r["_group"]], total = total, total + r["_size"]
    before = Window.partitionBy("_group").orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    place = F.get(F.lit(starts), F.col("_group")) + F.coalesce(F.sum(size).over(before), F.lit(0))
    lined_up = linked.withColumn("_group", group).withColumn("_part", F.floor(place / PAGE_BYTES).cast("int"))
    return lined_up.repartitionById(total // PAGE_BYTES + 1, "_part").drop("_group", "_part")


def link_records(pages: DataFrame, sheet: DataFrame, *, char_class: str = H.CJK_CLASS, resolve: bool = False,
                 dedupe: bool = True, with_page: bool = False) -> DataFrame:
    """One record per kept link of each matched page.

    Columns: fetch_id, position, version, school_id, school_name, school_url, school_html (null
    unless ``with_page``), school_belong, school_location, school_level, school_type, t_text,
    t_url. ``resolve`` resolves hrefs as relative references instead of concatenating them to the
    page url."""
    matched = matched_pages(pages, sheet, char_class=char_class, dedupe=dedupe, carry=("html",) if with_page else ())
    return records(in_small_parts(matched, pages) if with_page else matched, resolve=resolve)


def records(matched: DataFrame, *, resolve: bool = False) -> DataFrame:
    """``link_records`` of pages that are matched already, with their HTML if they carry it."""
    rec = matched.withColumn("_l", F.explode("_links"))
    target = H.resolve_url(F.col("url"), F.col("_l.href")) if resolve else H.concat_url(F.col("url"), F.col("_l.href"))
    return rec.select(
        "fetch_id",
        F.col("_l.position").alias("position"),
        "version",
        "school_id",
        F.col("name").alias("school_name"),
        F.col("url").alias("school_url"),
        (F.col("html") if "html" in matched.columns else F.lit(None).cast("string")).alias("school_html"),
        F.col("belong").alias("school_belong"),
        F.col("location").alias("school_location"),
        F.col("level").alias("school_level"),
        F.col("type").alias("school_type"),
        F.col("_l.text").alias("t_text"),
        target.alias("t_url"),
    )


def links_diff(pages: DataFrame, sheet: DataFrame, earlier: int, later: int) -> DataFrame:
    """``(school_id, t_text, t_url, change)``: links that a school has at just one of two crawl
    versions, 'added' at the later or 'removed' at the earlier. Schools without links at one of
    them are left out, since a failed fetch removes nothing."""
    found = (
        link_records(pages.where(F.col("version").isin(earlier, later)), sheet, dedupe=False)
        .where(F.col("school_id").isNotNull())
        .groupBy("school_id", "t_text", "t_url")
        .agg(F.max(F.col("version") == earlier).alias("_before"), F.max(F.col("version") == later).alias("_after"))
    )
    both = found.groupBy("school_id").agg((F.max("_before") & F.max("_after")).alias("_both")).where("_both")
    return found.where(F.col("_before") != F.col("_after")).join(both, "school_id", "left_semi").select(
        "school_id", "t_text", "t_url", F.when(F.col("_after"), "added").otherwise("removed").alias("change")
    )


def crawl_report(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per crawl version: fetches, those that gave nothing and why, kept links, and the schools
    reached, in all and for the first time. Each fetch counts once, under its own version."""
    urls = seeds_by_url(sheet).select(F.col("_seed_url").alias("url"), F.lit(True).alias("_listed"))
    fetches = pages.select("fetch_id", "version", "url", (F.coalesce(F.length("html"), F.lit(0)) == 0).alias("_empty"))
    kept = matched_pages(pages, sheet).select("fetch_id", "school_id", F.size("_links").alias("_n"))
    all_fetches = fetches.dropDuplicates(["fetch_id"]).join(urls, "url", "left").join(kept, "fetch_id", "left")
    first = all_fetches.where("_n > 0 and school_id is not null").groupBy("school_id").agg(F.min("version").alias("version"))
    new = first.groupBy("version").agg(F.count("*").alias("new_schools"))
    count = lambda condition: F.count_if(condition)
    listed = F.col("_listed").isNotNull()
    report = all_fetches.groupBy("version").agg(
        F.count("*").alias("pages"),
        count(F.col("_empty")).alias("empty_pages"),
        count(~listed).alias("unmatched_pages"),
        count(listed & ~F.col("_empty") & F.col("_n").isNull()).alias("pages_without_links"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("links"),
        F.count_distinct(F.when(F.col("_n") > 0, F.col("school_id"))).alias("schools"),
    )
    return report.join(new, "version", "left").withColumn("new_schools", F.coalesce("new_schools", F.lit(0)).cast("bigint"))


def _host(url):
    """The text between the first ``//`` and the end of the host, A-Z in lower case; null if there is none."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.nullif(F.translate(F.regexp_extract(url, r"//([^/?#\s]*)", 1), letters, letters.lower()), F.lit(""))


def sheet_coverage(pages: DataFrame, sheet: DataFrame, *, char_class: str = H.CJK_CLASS) -> DataFrame:
    """``(sheet_order, name, url, pages, links, last_version, stray_pages)`` per sheet row: fetches
    matched to it, their kept links, the last version that gave any, and fetches that match no row but
    come from its host. Of rows that share a url the last one counts."""
    kept = F.filter(H.anchors(F.col("html")), lambda a: H.keep_link(a["text"], a["href"], char_class))
    fetches = pages.select("fetch_id", "url", "version", F.size(kept).alias("_n")).dropDuplicates(["fetch_id"])
    owners = sheet.where("url is not null").groupBy("url").agg(F.max("sheet_order").alias("sheet_order"))
    by_url = fetches.groupBy("url").agg(
        F.count("*").alias("pages"), F.sum("_n").alias("links"), F.max(F.when(F.col("_n") > 0, F.col("version"))).alias("last_version")
    ).join(owners, "url", "left")
    credited = by_url.where("sheet_order is not null").drop("url")
    strays = by_url.where("sheet_order is null").groupBy(_host(F.col("url")).alias("_host")).agg(F.sum("pages").alias("stray_pages"))
    rows = sheet.select("sheet_order", "name", "url", _host(F.col("url")).alias("_host"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return rows.join(credited, "sheet_order", "left").join(strays, "_host", "left").select(
        "sheet_order", "name", "url", count("pages"), count("links"), "last_version", count("stray_pages")
    )


def links_between(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """``(source, target)``: codes of schools of which one's page links to the other's sheet url exactly,
    once for each link. Null where a sheet row has no code."""
    found = link_records(pages, sheet, dedupe=False).select(F.col("school_id").cast("bigint").alias("source"), F.col("t_url").alias("_seed_url"))
    seeds = seeds_by_url(sheet).select("_seed_url", F.col("school_id").cast("bigint").alias("target"))
    return found.distinct().join(seeds, "_seed_url").select("source", "target")
