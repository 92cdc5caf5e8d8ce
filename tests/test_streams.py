"""Streams stopped and started again, with a file delivered twice, against the batch jobs."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from tessera.plans import harvest, streams
from tessera.sources.tables import Tables
from tessera.streaming import pages as S


def rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """home_pages as seven files; the last repeats the second."""
    staged = str(tmp_path_factory.mktemp("pages"))
    pages = Tables(spark, data_dir()).home_pages
    pages.repartitionByRange(6, "fetched_at").write.mode("overwrite").parquet(f"{staged}/all")
    files = sorted(os.path.join(f"{staged}/all", f) for f in os.listdir(f"{staged}/all") if f.endswith(".parquet"))
    return pages.schema, [*files, files[1]]


def run_twice(spark, parts, start, work):
    schema, files = parts
    os.makedirs(f"{work}/in")
    sheet = Tables(spark, data_dir()).school_sheet
    for half in (range(3), range(3, len(files))):
        for i in half:
            shutil.copy(files[i], f"{work}/in/{i}.parquet")
        start(spark, f"{work}/in", schema, sheet, f"{work}/out", f"{work}/progress", max_files_per_trigger=1).awaitTermination()
    return f"{work}/out"


def test_links_are_appended_once(spark, parts, scratch):
    out = run_twice(spark, parts, S.start_link_records, scratch)
    expected = rows(harvest.harvest_links(spark, data_dir()), S.LINK_STREAM_COLUMNS)
    assert rows(S.read_link_records(spark, out), S.LINK_STREAM_COLUMNS) == expected
    assert rows(streams.link_records_stream(spark, data_dir()), S.LINK_STREAM_COLUMNS) == expected


def test_profiles_and_changes_do_not_depend_on_batches(spark, parts, scratch):
    out, stored = run_twice(spark, parts, S.start_profile_cells, scratch), Tables(spark, data_dir()).profile_cells
    cells = ["row_key", "family", "qualifier", "value", "version"]
    assert rows(S.current_profile(spark, stored, out), cells) == rows(harvest.profile_upsert(spark, data_dir()), cells)
    log = [*cells, "previous_value"]
    assert rows(S.change_log(spark, stored, out), log) == rows(harvest.profile_change_log(spark, data_dir()), log)


def test_pages_without_links_leave_an_empty_table(spark, scratch):
    schema = Tables(spark, data_dir()).home_pages.schema
    sheet = Tables(spark, data_dir()).school_sheet
    assert S.read_link_records(spark, f"{scratch}/out").count() == 0
    page = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
    page.write.parquet(f"{scratch}/in")
    S.start_link_records(spark, f"{scratch}/in", schema, sheet, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    assert S.read_link_records(spark, f"{scratch}/out").count() == 0


def test_compacted_profiles_read_the_same_from_one_snapshot(spark, parts, scratch):
    schema, files = parts
    sheet, stored = Tables(spark, data_dir()).school_sheet, Tables(spark, data_dir()).profile_cells
    os.makedirs(f"{scratch}/in")
    out, log = f"{scratch}/out", ["row_key", "family", "qualifier", "value", "version", "previous_value"]
    assert S.compact_profile(spark, out) is None

    def stream(names):
        for i in names:
            shutil.copy(files[i], f"{scratch}/in/{i}.parquet")
        S.start_profile_cells(spark, f"{scratch}/in", schema, sheet, out, f"{scratch}/progress", max_files_per_trigger=1).awaitTermination()

    stream(range(4))
    before = S.current_profile(spark, stored, out)
    expected = rows(before, log[:5])
    assert S.compact_profile(spark, out) == 3
    # One that broke off before it was listed counts for nothing.
    os.makedirs(f"{out}.snapshots/cells-broken-off")
    read = S._new_cells(spark, out).select(F.input_file_name()).distinct().collect()
    assert read and all("out.snapshots/" in r[0] for r in read)
    assert rows(S.current_profile(spark, stored, out), log[:5]) == expected == rows(before, log[:5])
    stream(range(4, len(files)))
    assert S.compact_profile(spark, out) == len(files) - 1
    assert rows(S.change_log(spark, stored, out), log) == rows(harvest.profile_change_log(spark, data_dir()), log)
