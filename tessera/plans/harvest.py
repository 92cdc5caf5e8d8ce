"""Link-harvest and profile jobs over one folder of tables (``home_pages``, ``school_sheet``,
``profile_cells``, ``profile_queries``). Each function takes ``(spark, root)`` and returns a
lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import links as L
from tessera.operators import profiles as P
from tessera.operators.link_rank import link_rank
from tessera.sources.tables import Tables

SAMPLE_SIZE = 10
SAMPLE_SEED = 42


def harvest_links(spark: SparkSession, root: str) -> DataFrame:
    """One record per kept link of every fetched page matched to the sheet."""
    t = Tables(spark, root)
    return L.link_records(t.home_pages, t.school_sheet, with_page=True)


def resolved_link_urls(spark: SparkSession, root: str) -> DataFrame:
    """Kept links with targets resolved as RFC 3986 relative references."""
    t = Tables(spark, root)
    return L.link_records(t.home_pages, t.school_sheet, resolve=True).select("fetch_id", "position", "t_text", "t_url")


def page_anchors(spark: SparkSession, root: str) -> DataFrame:
    return L.page_anchors(Tables(spark, root).home_pages)


def unmatched_pages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.unmatched_pages(t.home_pages, t.school_sheet)


def merged_cells(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.merge_pages(t.profile_cells, t.home_pages, t.school_sheet)


def profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored profile table after merging every fetched page."""
    return merged_cells(spark, root)


def profile_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_rows(merged_cells(spark, root))


def profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.lookup(t.profile_queries, t.school_sheet, t.profile_cells)


def profile_search(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.search(t.profile_queries, t.school_sheet, t.profile_cells)


def unknown_lookup_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.unknown_names(t.profile_queries, t.school_sheet)


def profile_count(spark: SparkSession, root: str) -> DataFrame:
    cells = Tables(spark, root).profile_cells
    return cells.agg(F.count_distinct("row_key").alias("profiles"))


def approx_profile_count(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of profiles (relative standard deviation ``rsd``)."""
    cells = Tables(spark, root).profile_cells
    return cells.agg(F.approx_count_distinct("row_key", rsd).cast("double").alias("profiles_estimate"))


def profile_sample(spark: SparkSession, root: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    return P.sample(Tables(spark, root).profile_cells, n, seed)


def profile_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the change log over every fetched page."""
    t = Tables(spark, root)
    return P.page_change_log(t.profile_cells, t.home_pages, t.school_sheet)


def profile_links_diff(spark: SparkSession, root: str, earlier: int | None = None, later: int | None = None) -> DataFrame:
    """Links that schools added and removed between two full crawls, by default the first and last."""
    t = Tables(spark, root)
    if earlier is None or later is None:
        bounds = t.full_crawls.agg(F.min("version"), F.max("version")).first()
        earlier, later = (bounds[0] if earlier is None else earlier), (bounds[1] if later is None else later)
    return L.links_diff(t.full_crawls, t.school_sheet, earlier, later)


def crawl_report(spark: SparkSession, root: str) -> DataFrame:
    """What each crawl run fetched, lost and found."""
    t = Tables(spark, root)
    return L.crawl_report(t.home_pages, t.school_sheet)


def sheet_coverage(spark: SparkSession, root: str) -> DataFrame:
    """What the crawls got from each row of the school sheet."""
    t = Tables(spark, root)
    return L.sheet_coverage(t.home_pages, t.school_sheet)


def school_link_rank(spark: SparkSession, root: str) -> DataFrame:
    """Schools by the links between their home pages."""
    t = Tables(spark, root)
    ranked = link_rank(t.school_sheet.select(F.col("school_code").alias("node")), L.links_between(t.home_pages, t.school_sheet))
    return ranked.withColumnRenamed("node", "school_id")
