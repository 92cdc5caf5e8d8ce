"""Writing result tables as Parquet datasets under one root, with an explicit save mode.

``mode="ignore"`` keeps an existing table untouched (the default, so a rerun never clobbers a
published table); ``mode="overwrite"`` replaces it. Paths follow ``tables.table_path``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import table_path

SAVE_MODES = ("ignore", "overwrite", "error", "errorifexists", "append")


def write_table(df: DataFrame, root: str, name: str, mode: str = "ignore") -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def read_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def snapshot(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared checkpoint folder."""
    if spark_checkpoint_dir(df) is None:
        raise RuntimeError("snapshot needs spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return df.checkpoint(eager=True)


def spark_checkpoint_dir(df: DataFrame) -> str | None:
    return checkpoint_root(df.sparkSession)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the session's shared checkpoint folder, and read
    back. Like ``snapshot`` it survives lost executors, in much less space; the table stays until
    the checkpoint folder is cleared."""
    root = spark_checkpoint_dir(df)
    if root is None:
        raise RuntimeError("saved needs spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    path = f"{root.rstrip('/')}/saved-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
