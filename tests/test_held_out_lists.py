"""Suggestions for hidden majors, on schools made up for the test."""

from __future__ import annotations

import numpy as np
import pandas as pd
from tessera.operators import tile_kernel as T


def test_only_schools_with_a_held_out_grade_get_neighbour_lists(spark):
    rows = [(i, [float(i % 3), float(i % 5), float(i)]) for i in range(12)]
    schools = spark.createDataFrame(rows, "school_id bigint, ratings array<double>")
    asked = spark.createDataFrame([(3, 0), (3, 1), (7, 2)], "school_id bigint, place int")
    every = T.neighbours_by_tiles(schools, ["ier", "cosine"], 4, blocks=2)
    found = T.neighbours_by_tiles(schools, ["ier", "cosine"], 4, blocks=2, only=asked)
    assert sorted(map(tuple, found.collect())) == sorted(tuple(r) for r in every.collect() if r["school_id"] in (3, 7))
