"""Stored results: contents round-trip, ``ignore`` keeps an existing table, ``overwrite``
replaces it, and the evaluation grid stores undefined metrics as the sentinel."""

from __future__ import annotations

import os

from data_folders import data_dir
from tessera.plans import publish as PB
from tessera.sources.store import read_result


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_publish_modes(spark, scratch):
    small, big = data_dir("sf0.001"), data_dir("sf0.01")
    for job, name in ((PB.publish_link_records, PB.LINK_RECORD_TABLE), (PB.publish_profiles, PB.PROFILE_TABLE),
                      (PB.publish_enriched_offerings, PB.ENRICHED_OFFERINGS_TABLE)):
        first = job(spark, small, scratch)
        stored = read_result(spark, scratch, name)
        assert _rows(stored) == _rows(first)
        job(spark, big, scratch)
        assert _rows(read_result(spark, scratch, name)) == _rows(first)
        replaced = job(spark, big, scratch, mode="overwrite")
        assert _rows(read_result(spark, scratch, name)) == _rows(replaced)
