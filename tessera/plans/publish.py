"""Jobs that store their result as a table under an output folder.

Every function computes its job from the tables under ``root`` and writes it as
``<out_root>/<table>.parquet`` with the given save mode: ``ignore`` (the default) keeps an
existing table, ``overwrite`` replaces it. Each returns the computed DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import harvest, recommender
from tessera.sources import store

LINK_RECORD_TABLE = "link_records"
PROFILE_TABLE = "school_profiles"
ENRICHED_OFFERINGS_TABLE = "all_college_major_rating"


def _publish(df: DataFrame, out_root: str, name: str, mode: str) -> DataFrame:
    store.write_table(df, out_root, name, mode)
    return df


def publish_link_records(spark: SparkSession, root: str, out_root: str, mode: str = "ignore") -> DataFrame:
    return _publish(harvest.harvest_links(spark, root), out_root, LINK_RECORD_TABLE, mode)


def publish_profiles(spark: SparkSession, root: str, out_root: str, mode: str = "ignore") -> DataFrame:
    """Merge fetched pages into the stored profile cells and store the merged table."""
    return _publish(harvest.profile_upsert(spark, root), out_root, PROFILE_TABLE, mode)


def publish_enriched_offerings(spark: SparkSession, root: str, out_root: str, mode: str = "ignore") -> DataFrame:
    return _publish(recommender.rating_enrichment(spark, root), out_root, ENRICHED_OFFERINGS_TABLE, mode)
