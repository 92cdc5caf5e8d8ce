"""Neighbour lists, on-demand requests, wide layouts, approximate search, and plan shape."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from tessera.functions import measures as M
from tessera.plans import harvest as HV
from tessera.plans import recommender as R


def _collect(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_wide_tables_round_trip(spark):
    folder = data_dir("sf0.01")
    nb = {(r.school_id, r.rank): (r.neighbour_id, r.sim) for r in R.similar_schools(spark, folder).collect()}
    ids = R.neighbour_ids_wide(spark, folder).collect()
    sims = {r.school_id: r for r in R.neighbour_scores_wide(spark, folder).collect()}
    assert len(ids) == 50
    for row in ids:
        for k in range(1, 21):
            v = row[f"sim{k}"]
            assert (v is None) == ((row.school_id, k) not in nb)
            if v is not None:
                assert v == nb[(row.school_id, k)][0]
                assert sims[row.school_id][f"sim{k}"] == nb[(row.school_id, k)][1]
    cut = {(r.school_id, r.rank): (r.neighbour_id, r.sim) for r in R.neighbours_cut_from_wide(spark, folder).collect()}
    assert cut == {k: v for k, v in nb.items() if k[1] <= 10}


def test_requests_brute_force(spark):
    folder = data_dir("sf0.01")
    rec = R.Recommender(spark, folder)
    reqs = duckdb.sql(f"select request_id, school_id, measure, k from '{folder}/similarity_requests.parquet'").fetchall()
    graded = {r.school_id for r in rec.vectors.select("school_id").collect()}
    rejected = {tuple(r) for r in R.rejected_similarity_requests(spark, folder).collect()}
    want_rej, valid = set(), []
    for rid, sid, m, k in reqs:
        if m is None or m not in M.MEASURE_NAMES:
            want_rej.add((rid, "measure"))
        elif k is None or k < 1:
            want_rej.add((rid, "k"))
        elif sid not in graded:
            want_rej.add((rid, "school"))
        else:
            valid.append((rid, sid, m, k))
    assert rejected == want_rej
    got = {}
    for r in R.requested_neighbours(spark, folder).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.neighbour_id, r.sim))
    for rid, sid, m, k in valid:
        scores = [(r.other_id, r.sim) for r in rec.scores(m).where(F.col("school_id") == sid).collect() if r.sim is not None]
        scores.sort(key=lambda x: (-round(x[1], 12), x[0]))
        want = [(i + 1, o, s) for i, (o, s) in enumerate(scores[:k])]
        assert [(a, b) for a, b, _ in sorted(got.get(rid, []))] == [(a, b) for a, b, _ in want]


def test_approximate_neighbours_recall(spark):
    folder = data_dir("sf0.1")
    exact = {}
    for r in R.similar_schools(spark, folder).collect():
        exact.setdefault(r.school_id, []).append((r.rank, r.neighbour_id, r.sim))
    approx = {}
    for r in R.approx_top_k_neighbours(spark, folder).collect():
        approx.setdefault(r.school_id, []).append((r.rank, r.neighbour_id, r.sim))
    n = len(exact)
    shares = []
    for e, lst in exact.items():
        got = approx.get(e, [])
        assert len(got) == min(20, n - 1)
        assert sorted(x[0] for x in got) == list(range(1, len(got) + 1))
        twentieth = round(min(x[2] for x in lst), 12)
        ok = {x[1] for x in got} & {x[1] for x in lst}
        tied = {x[1] for x in got if round(x[2], 12) == twentieth}
        shares.append(min(1.0, len(ok | tied) / len(lst)))
    assert sum(shares) / len(shares) >= 0.9


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_trims_before_shuffle(spark):
    plan = R.similar_schools(spark, data_dir("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [R.school_major_recommendations, R.measure_evaluation, R.neighbours_all_measures,
                                 R.ier_similarity, R.college_major_rating, R.major_rules])
def test_no_row_at_a_time_python(spark, job):
    """Python runs only as the per-tile NumPy kernel of pair scoring, never per row."""
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
    if job in (R.college_major_rating, R.major_rules):
        assert "FlatMapCoGroupsInPandas" not in plan


@pytest.mark.parametrize(("job", "scans"), [(HV.harvest_links, 1), (HV.sheet_coverage, 1), (HV.profile_upsert, 2)])
def test_a_page_is_parsed_once_where_it_is_read(spark, job, scans):
    """Merged profiles read the pages for links and for page attributes."""
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") <= scans


@pytest.mark.parametrize("k", [3, 50])
def test_tile_kernel_equals_expressions(spark, k):
    rec = R.Recommender(spark, data_dir("sf0.01"))
    measures = list(M.MEASURE_NAMES) + ["itr_symmetric"]
    a = {(r.measure, r.school_id, r.rank): (r.neighbour_id, r.sim) for r in rec.neighbour_lists(measures, k, "tiles").collect()}
    b = {(r.measure, r.school_id, r.rank): (r.neighbour_id, r.sim) for r in rec.neighbour_lists(measures, k, "expressions").collect()}
    assert a.keys() == b.keys()
    assert all(a[x][0] == b[x][0] and a[x][1] == pytest.approx(b[x][1], abs=1e-12) for x in b)


def test_scan_prunes_columns(spark):
    df = R.college_major_rating(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "ReadSchema: struct<school_id:bigint,class_id:bigint>" in plan or "struct<school_id:bigint,class_id:bigint>" in plan


def test_symmetry_and_ranges(spark):
    folder = data_dir("sf0.01")
    rec = R.Recommender(spark, folder)
    for m in ("pearson", "cosine", "ier", "chebyshev", "ipwr", "itr_symmetric"):
        rows = {(r.school_id, r.other_id): r.sim for r in rec.scores(m).collect()}
        for (a, b), v in rows.items():
            w = rows[(b, a)]
            assert (v is None and w is None) or v == pytest.approx(w, abs=1e-12)
        if m == "ier":
            assert all(0 < v <= 0.5 for v in rows.values())
    conf = R.rule_confidence(spark, folder).collect()
    assert all(0.0 <= r.confidence <= 1.0 for r in conf)


def test_recommended_items_are_offered(spark):
    folder = data_dir("sf0.01")
    rec = R.Recommender(spark, folder)
    baskets = {(r.school_id, r.class_id): set(r.items) for r in rec.baskets.collect()}
    for r in rec.recommendations_structured().limit(300).collect():
        for n in r.neighbours:
            assert set(n.items) <= baskets.get((n.neighbour_id, r.class_id), set())


@pytest.mark.parametrize("measure", list(M.MEASURE_NAMES) + ["itr_symmetric"])
def test_tile_pairs_equal_expressions(spark, measure):
    rec = R.Recommender(spark, data_dir("odd"))
    a = {(r.school_id, r.other_id): r.sim for r in rec.scores(measure, method="tiles").collect()}
    b = {(r.school_id, r.other_id): r.sim for r in rec.scores(measure, method="expressions").collect()}
    assert a.keys() == b.keys()
    for key, v in b.items():
        assert (a[key] is None) == (v is None), key
        if v is not None:
            assert a[key] == pytest.approx(v, abs=1e-12)
