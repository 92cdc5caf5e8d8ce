"""Source-table access.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Reads are plain
``spark.read.parquet`` so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECOMMENDER_SOURCES = (
    "discipline_ranking",
    "major",
    "college_major",
    "all_college_major",
    "class_major",
)


def table_path(root: str, name: str) -> str:
    """One path rule for reading and writing: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy, cached-by-name accessor for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def put(self, name: str, df: DataFrame) -> None:
        """Use ``df`` as the table ``name`` from now on."""
        self._frames[name] = df

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
