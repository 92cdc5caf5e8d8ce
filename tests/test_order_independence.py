"""Results do not depend on the order or partitioning of the input rows: the five recommender
tables are rewritten in a random row order across several files and every job gives the same
rows (ties are broken by ids and codes, never by arrival order)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from tessera.plans import recommender as R
from tessera.sources.tables import RECOMMENDER_SOURCES

JOBS = ("college_major_rating", "similar_schools", "major_rules", "major_rules_every_basket",
        "school_major_recommendations", "recommendations_average_ties", "fused_neighbour_order",
        "entity_prediction_errors")


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("shuffled"))
    src = data_dir("sf0.01")
    for name in RECOMMENDER_SOURCES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        df.orderBy(F.rand(7)).repartition(5).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def _rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS)
def test_same_rows_after_shuffling_inputs(spark, shuffled, job):
    f = getattr(R, job)
    assert _rows(f(spark, shuffled)) == _rows(f(spark, data_dir("sf0.01")))
