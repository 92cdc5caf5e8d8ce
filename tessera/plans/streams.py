"""Streaming jobs over one folder of tables: ``home_pages`` is read as a stream of its own files.

Each run takes all files that are there, then stops; output and progress lie in a new folder of the
session's shared checkpoint folder. For a stream that goes on, start the queries of
:mod:`tessera.streaming.pages` with folders of your own."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.pipeline import shared_output_root
from tessera.sources.tables import Tables
from tessera.streaming import pages as S


def _run(spark: SparkSession, root: str, start) -> tuple[Tables, str]:
    tables, work = Tables(spark, root), shared_output_root(spark, f"stream-{uuid.uuid4()}")
    source = S.table_files(root, "home_pages")
    start(spark, source, tables.home_pages.schema, tables.school_sheet, f"{work}/out", f"{work}/progress").awaitTermination()
    return tables, f"{work}/out"


def link_records_stream(spark: SparkSession, root: str) -> DataFrame:
    """Link records appended batch by batch, each fetch once."""
    return S.read_link_records(spark, _run(spark, root, S.start_link_records)[1])


def profile_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """The profile table after every page of the stream."""
    tables, out = _run(spark, root, S.start_profile_cells)
    return S.current_profile(spark, tables.profile_cells, out)


def profile_change_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Versions at which a profile cell changed, from the stream's stored cells."""
    tables, out = _run(spark, root, S.start_profile_cells)
    return S.change_log(spark, tables.profile_cells, out)
