"""Rules on made-up offerings where one school holds a third of all rows (many repeats, one
hot category), checked against a plain-Python count of distinct and of all baskets."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from tessera.operators import rules as A
from tessera.sources.tables import Tables

# Made-up catalog: three categories with four, three and two majors.
CATALOG = {1: ["a1", "a2", "a3", "a4"], 2: ["b1", "b2", "b3"], 3: ["c1", "c2"]}


def _offerings():
    rng = random.Random(5)
    rows = []
    for school in range(2, 60):
        for cat, items in CATALOG.items():
            if rng.random() < 0.7:
                rows += [(school, cat, m) for m in rng.sample(items, rng.randint(1, len(items)))]
    rows += [(school, 1, "zz") for school in range(2, 6)]          # code outside the catalog
    hot = [(1, 1, m) for m in ("a1", "a2")] * (len(rows) // 4)      # the hot school, repeated rows
    rows += hot
    rows += [(1, None, None), (7, 2, None)]                         # null category and null code
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("skew"))
    spark.createDataFrame(_offerings(), "school_id bigint, class_id bigint, mcode string").repartition(6) \
        .write.parquet(os.path.join(d, "all_college_major.parquet"))
    cat = [(c, m) for c, ms in CATALOG.items() for m in ms]
    spark.createDataFrame(cat, "class_id bigint, mcode string").write.parquet(os.path.join(d, "class_major.parquet"))
    return Tables(spark, d)


def _brute(distinct: bool):
    baskets = {}
    for s, c, m in _offerings():
        baskets.setdefault((s, c if c is not None else 0), set())
        if m is not None:
            baskets[(s, c if c is not None else 0)].add(m)
    trans = {}
    for (s, c), items in baskets.items():
        trans.setdefault(c, []).append(frozenset(items))
    if distinct:
        trans = {c: list(set(t)) for c, t in trans.items()}
    out = {}
    for c, ts in trans.items():
        for a, b in itertools.product(CATALOG.get(c, []), repeat=2):
            out[(c, a, b)] = sum(1 for t in ts if a in t and b in t)
    return out


@pytest.mark.parametrize("distinct", [True, False])
def test_pair_counts_under_skew(tables, distinct):
    b = A.baskets(tables.all_college_major)
    got = {(r.class_id, r.mcode, r.other_mcode): r.pairs
           for r in A.pair_support(A.transactions(b, distinct), A.catalog(tables.class_major)).collect()}
    assert got == _brute(distinct)


def test_hot_school_basket_is_one_row(tables):
    b = A.baskets(tables.all_college_major)
    rows = {(r.school_id, r.class_id): r.mcode_set for r in b.collect()}
    assert rows[(1, 1)] == "a1,a2" and rows[(1, 0)] == ""
