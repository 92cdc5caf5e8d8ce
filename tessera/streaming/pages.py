"""Structured Streaming jobs over fetched pages arriving as Parquet files.

* ``start_link_records`` appends link records exactly once per fetch: each micro-batch is written into
  its own ``batch_id`` partition with dynamic partition overwrite, so a batch replayed after a failure
  replaces its own output, and fetches with records in an earlier partition are left out. The
  stream keeps no state of its own; only ids are read back.
* ``start_profile_cells`` turns each micro-batch into candidate profile cells, reduced to the
  winner per (cell, version), and writes them the same idempotent way. The profile table is
  resolved on read (``current_profile``) from the stored starting cells plus all candidates;
  the merge is a maximum over a total order, so late, replayed or reordered pages give the
  same table, and the table is readable between batches without overwriting anything that is
  being read. ``change_log`` reads the same candidates.
* ``compact_profile`` merges the candidates stored so far into one snapshot. Readers take the newest
  complete snapshot and the batches after it. A snapshot counts once its row in the list of snapshots
  is written, so a run that breaks off changes nothing, and older files stay for those who read them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import links as L
from tessera.operators import profiles as P
from tessera.sources.tables import table_path

LINK_STREAM_SCHEMA = "fetch_id bigint, position int, version bigint, school_id string, t_text string, t_url string"
LINK_STREAM_COLUMNS = tuple(c.split()[0] for c in LINK_STREAM_SCHEMA.split(", "))
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint, fetch_id bigint, ord int"
SNAPSHOT_SCHEMA = "last_batch bigint, name string"


def table_files(root: str, name: str) -> str:
    """A path that a stream can read whether the table is a folder of part files or one file: a
    pattern that fits nothing else."""
    return f"{table_path(root, name)[:-1]}[t]"


def page_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _write_batch(df: DataFrame, sink_dir: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(sink_dir)
    )


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool, processing_time: str | None,
           name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_link_records(spark: SparkSession, source_dir: str, schema, sheet: DataFrame, sink_dir: str,
                       checkpoint_dir: str, *, max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start the exactly-once link-record stream; records land in ``sink_dir``. Links are read
    before fetches are told apart, so pages are not shuffled."""
    pages = page_stream(spark, source_dir, schema, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = _read_batches(spark, sink_dir, LINK_STREAM_SCHEMA, F.col("batch_id") < batch_id).select("fetch_id").distinct()
        new = L.matched_pages(batch, sheet).join(seen, "fetch_id", "left_anti")
        _write_batch(L.records(new).select(*LINK_STREAM_COLUMNS), sink_dir, batch_id)

    return _start(pages, handle, checkpoint_dir, available_now, processing_time, name)


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table in a folder; empty before anything is written."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _read_batches(spark: SparkSession, sink_dir: str, schema: str, wanted: Column | None = None) -> DataFrame:
    """What the batches wrote so far, or those of them that ``wanted`` picks by ``batch_id``."""
    found = _stored(spark, sink_dir, f"{schema}, batch_id bigint")
    return (found if wanted is None else found.where(wanted)).drop("batch_id")


def read_link_records(spark: SparkSession, sink_dir: str) -> DataFrame:
    return _read_batches(spark, sink_dir, LINK_STREAM_SCHEMA)


def start_profile_cells(spark: SparkSession, source_dir: str, schema, sheet: DataFrame, store_dir: str,
                        checkpoint_dir: str, *, max_files_per_trigger: int | None = None, available_now: bool = True,
                        processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start the stream that stores each batch's candidate cells in ``store_dir``."""
    pages = page_stream(spark, source_dir, schema, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_best_by_version(P.page_cells(batch, sheet)), store_dir, batch_id)

    return _start(pages, handle, checkpoint_dir, available_now, processing_time, name)


def _best_by_version(cells: DataFrame) -> DataFrame:
    """The candidate that wins each cell at each version."""
    key = F.struct("fetch_id", "ord")
    reduced = cells.groupBy(*P.CELL_KEY, "version").agg(F.max_by(F.struct("value", "fetch_id", "ord"), key).alias("_w"))
    return reduced.select(*P.CELL_KEY, F.col("_w.value").alias("value"), "version",
                          F.col("_w.fetch_id").alias("fetch_id"), F.col("_w.ord").alias("ord"))


def _snapshots(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}.snapshots"


def _new_cells(spark: SparkSession, store_dir: str) -> DataFrame:
    """All candidates: the newest snapshot, and the batches after it."""
    last = _stored(spark, f"{_snapshots(store_dir)}/list", SNAPSHOT_SCHEMA).orderBy(F.desc("last_batch")).first()
    if last is None:
        return _read_batches(spark, store_dir, CELL_SCHEMA)
    later = _read_batches(spark, store_dir, CELL_SCHEMA, F.col("batch_id") > last["last_batch"])
    return spark.read.schema(CELL_SCHEMA).parquet(f"{_snapshots(store_dir)}/{last['name']}").unionByName(later)


def compact_profile(spark: SparkSession, store_dir: str) -> int | None:
    """Merges all candidates stored by complete batches into a new snapshot beside ``store_dir``, and
    returns the last batch in it; None if there is none. The stream may go on meanwhile."""
    last = _stored(spark, store_dir, f"{CELL_SCHEMA}, batch_id bigint").agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    name = f"cells-{uuid.uuid4()}"
    _best_by_version(_new_cells(spark, store_dir)).write.parquet(f"{_snapshots(store_dir)}/{name}")
    row = spark.createDataFrame([(last, name)], SNAPSHOT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{_snapshots(store_dir)}/list")
    return last


def stored_candidates(spark: SparkSession, base_cells: DataFrame, store_dir: str) -> DataFrame:
    return P.candidates(base_cells, _new_cells(spark, store_dir))


def current_profile(spark: SparkSession, base_cells: DataFrame, store_dir: str) -> DataFrame:
    """The profile table as of the last completed batch."""
    return P.resolve(stored_candidates(spark, base_cells, store_dir))


def change_log(spark: SparkSession, base_cells: DataFrame, store_dir: str) -> DataFrame:
    """Versions at which each cell's value changed, from the stored candidates."""
    return P.change_log(stored_candidates(spark, base_cells, store_dir))
