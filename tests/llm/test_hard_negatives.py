"""Exact scores from residues, and mined rows against a plain search of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tessera.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, anchor string, block string"


@pytest.mark.parametrize("dims", [1, 3, 64, 1500])
@pytest.mark.parametrize("largest", [1, 300, 1 << 20, 1 << 30])
def test_scores_from_residues_are_exact(dims, largest):
    rng = np.random.default_rng(dims)
    largest = min(largest, math.isqrt((2**63 - 1) // dims) // 2)
    a, b = (rng.integers(-largest, largest + 1, (n, dims)) for n in (7, 9))
    a[0], b[0], b[1] = largest, largest, -largest
    expected = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert hard_negatives.exact_scores(a, b).tolist() == expected


def plain(rows, is_anchor):
    """Every anchor against every row, in plain Python."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in {(i, tuple(v), label) for i, v, label in usable if is_anchor(i)}:
        scored = sorted((-sum(map(int.__mul__, v, w)), j, m) for j, w, m in usable if j != i and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, j) for s, j, m in scored if m != label and -80 * p <= -100 * s <= -100 * p][:5]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture
def rows():
    rng = random.Random(5)
    vector = lambda: [rng.choice([-0.5, 0.1, 0.25, 0.3, 0.7]) for _ in range(6)]
    made = [(i, vector(), rng.choice([0, 0, 0, 1, 2]), "clash", "clash") for i in range(400)]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.3] * 4, [0.3] * 4, [0.0] * 6, [0.0] * 6, [-0.5] * 6]
    made += [(1000 + 50 * i, v, i % 2, "clash", "clash") for i, v in enumerate(odd)] + [(50, vector(), None, "clash", "clash")]
    return made + made[:20] + [(3, vector(), 1, "clash", "clash")]


@pytest.mark.parametrize(("block", "anchors"), [(16384, 4096), (60, 3)])
def test_mined_rows_equal_a_plain_search(spark, rows, monkeypatch, block, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", anchors)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine(table.where("vec_id % 50 = 0"), table).collect()
    expected = plain(rows, lambda i: i % 50 == 0)
    assert expected and sorted(map(tuple, found)) == expected


def test_empty_tables_give_nothing(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(table, table).collect() == []
