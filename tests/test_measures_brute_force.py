"""All twelve similarity formulas against a NumPy brute force, on made-up entities that include
a constant vector, an all-zero vector, two identical vectors, an unknown grade, a lower-case
grade and conflicting grades for one cell."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tessera.plans import recommender as R

CATS = [101, 102, 103, 104, 105]
SUBJECT = {c: c - 100 for c in CATS}

# Made-up grade rows: (entity, category, grade).
GRADES = [
    (1, 101, "A+"), (1, 102, "B"), (1, 104, "C-"),
    (2, 101, "A"), (2, 102, "B+"), (2, 103, "C"),
    (3, 101, "A"), (3, 102, "B+"), (3, 103, "C"),          # identical to entity 2
    (4, 105, "D"),                                          # unknown grade only: all zeros
    (5, 101, "b+"), (5, 102, "C+"), (5, 102, "A-"),         # lower case is unknown; best grade wins
    (6, 103, "B-"), (6, 104, "A"), (6, 105, "C+"),
    (7, 101, "X"),                                          # constant 1.5 vector (offered everywhere)
]
OFFERED = [(1, 103), (5, 104), (6, 101), (7, 101), (7, 102), (7, 103), (7, 104), (7, 105)]
# Offered categories: every graded cell except entity 4's, plus the extra offerings above.
OFFERED_ALL = sorted(set(OFFERED) | {(e, c) for e, c, _ in GRADES if e != 4})
SCALE = {"A+": 9.9, "A": 9.65, "A-": 9.25, "B+": 8.5, "B": 7.5, "B-": 6.5, "C+": 5.5, "C": 4.5, "C-": 3.5}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("edge"))
    rows = [(e, SUBJECT[c], g) for e, c, g in GRADES]
    offered = OFFERED_ALL
    spark.createDataFrame(rows, "scode bigint, xid bigint, result string").write.parquet(os.path.join(d, "discipline_ranking.parquet"))
    spark.createDataFrame([(SUBJECT[c], c) for c in CATS], "id bigint, mid bigint").write.parquet(os.path.join(d, "major.parquet"))
    spark.createDataFrame(offered, "school_id bigint, class_id bigint").write.parquet(os.path.join(d, "college_major.parquet"))
    return d


def expected_vectors():
    vec = {}
    for e in sorted({e for e, _, _ in GRADES}):
        offered = {c for x, c in OFFERED_ALL if x == e}
        row = []
        for c in CATS:
            g = max([SCALE.get(r, 0.0) for x, cc, r in GRADES if x == e and cc == c] or [0.0])
            row.append(g if g > 0 else (1.5 if c in offered else 0.0))
        vec[e] = np.array(row)
    return vec


def _ranks(x):
    return np.array([(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x])


def brute(x, y, m):
    n = len(x)
    mux, muy = x.mean(), y.mean()
    sx, sy = x.std(), y.std()
    cm = np.mean(list(expected_vectors().values()), axis=0)

    def div(a, b):
        return None if b == 0 else a / b

    d = np.sqrt(((x - y) ** 2).sum())
    pearson = div(((x - mux) * (y - muy)).sum(), n * sx * sy)
    cosine = div((x * y).sum(), np.linalg.norm(x) * np.linalg.norm(y))
    if m == "pearson":
        return pearson
    if m == "spearman":
        rx, ry = _ranks(x), _ranks(y)
        return div(((rx - rx.mean()) * (ry - ry.mean())).sum(), n * rx.std() * ry.std())
    if m == "manhattan":
        return 1 / (1 + np.abs(x - y).sum())
    if m == "euclidean":
        return 1 / (1 + d)
    if m == "cosine":
        return cosine
    if m == "quasi":
        return n - np.abs(x - y).sum() / 5
    if m == "chebyshev":
        return 1 / (1 + np.abs(x - y).max())
    if m in ("itr", "itr_symmetric"):
        tri = div(d, np.linalg.norm(x) + np.linalg.norm(y))
        if tri is None:
            return None
        gap = abs(sx - sy) if m == "itr_symmetric" else sx - sy
        return (1 - tri) / (1 + math.exp(abs(mux - muy) * gap))
    if m == "ac":
        return None if cosine is None or pearson is None else cosine * pearson
    if m == "ier":
        return 1 / (1 + d) / (1 + math.exp(abs((mux - muy) * (sx - sy))))
    if m == "ipwr":
        xp, yp = x * (mux - cm), y * (muy - cm)
        c = div((xp * yp).sum(), np.linalg.norm(xp) * np.linalg.norm(yp))
        return None if c is None else 0.4 * math.cos(abs(mux - muy) * abs(sx - sy)) + 0.6 * c
    raise AssertionError(m)


def test_vectors_with_odd_grades(spark, root):
    got = {r.school_id: r.ratings for r in R.rating_vectors(spark, root).collect()}
    want = expected_vectors()
    assert got.keys() == want.keys()
    for e, v in want.items():
        assert got[e] == pytest.approx(list(v))
    assert want[4].tolist() == [0.0] * 5 and want[7].tolist() == [1.5] * 5


@pytest.mark.parametrize("measure", ["pearson", "spearman", "manhattan", "euclidean", "cosine", "quasi", "chebyshev",
                                     "itr", "itr_symmetric", "ac", "ier", "ipwr"])
def test_measure_brute_force(spark, root, measure):
    vec = expected_vectors()
    got = {(r.school_id, r.other_id): r.sim for r in R.Recommender(spark, root).scores(measure).collect()}
    assert len(got) == len(vec) * (len(vec) - 1)
    for (a, b), v in got.items():
        w = brute(vec[a], vec[b], measure)
        if w is None:
            assert v is None, (a, b)
        else:
            assert v == pytest.approx(w, abs=1e-9), (a, b)


def test_identical_vectors_are_mutual_first_neighbours(spark, root):
    nb = {(r.school_id, r.rank): (r.neighbour_id, r.sim) for r in R.Recommender(spark, root).neighbours("ier", 3).collect()}
    assert nb[(2, 1)] == (3, pytest.approx(0.5)) and nb[(3, 1)] == (2, pytest.approx(0.5))
    assert all(k[0] != v[0] for k, v in nb.items())


def test_null_scores_are_never_neighbours(spark, root):
    rec = R.Recommender(spark, root)
    nb = rec.neighbours("pearson", 10).collect()
    assert all(r.sim is not None for r in nb)
    assert {r.school_id for r in nb}.isdisjoint({4, 7})
    assert all(r.neighbour_id not in (4, 7) for r in nb)
