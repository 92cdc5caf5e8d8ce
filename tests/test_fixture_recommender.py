"""Hand-sized recommender fixture: five graded entities, one ungraded entity with a basket,
four categories, six catalog items. Expected values were worked out by hand from the formulas."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tessera.operators import profiles as P
from tessera.operators import similarity as S
from tessera.plans import recommender as R

# entity -> {category: grade or "offered"}
GRID = {
    1: {101: "A+", 102: "B", 103: "offered"},
    2: {101: "A", 102: "B+"},
    3: {101: "C+", 102: "B-", 103: "C-", 104: "offered"},
    4: {101: "offered", 103: "A-", 104: "C"},
    5: {102: "offered", 103: "B", 104: "C"},
    9: {101: "offered"},
}
BASKETS = {
    (1, 101): "ab", (1, 102): "e", (2, 101): "ab", (2, 102): "ef", (3, 101): "ac", (3, 102): "f",
    (4, 101): "bc", (5, 102): "e", (9, 101): "a",
}
SUBJECT = {101: 1, 102: 2, 103: 3, 104: 4}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("fixture"))
    grades, offered = [], []
    for e, cells in GRID.items():
        for c, g in cells.items():
            offered.append((e, c))
            if g != "offered":
                grades.append((e, SUBJECT[c], g))
    spark.createDataFrame(grades, "scode bigint, xid bigint, result string").write.parquet(os.path.join(d, "discipline_ranking.parquet"))
    spark.createDataFrame([(1, 101), (2, 102), (3, 103), (4, 104)], "id bigint, mid bigint").write.parquet(os.path.join(d, "major.parquet"))
    spark.createDataFrame(offered, "school_id bigint, class_id bigint").write.parquet(os.path.join(d, "college_major.parquet"))
    items = [(e, c, m) for (e, c), ms in BASKETS.items() for m in ms]
    spark.createDataFrame(items, "school_id bigint, class_id bigint, mcode string").write.parquet(os.path.join(d, "all_college_major.parquet"))
    cat = [(101, m) for m in "abcd"] + [(102, m) for m in "ef"]
    spark.createDataFrame(cat, "class_id bigint, mcode string").write.parquet(os.path.join(d, "class_major.parquet"))
    return d


def test_vectors(spark, root):
    got = {r.school_id: r.ratings for r in R.rating_vectors(spark, root).collect()}
    assert got == {
        1: [9.9, 7.5, 1.5, 0.0],
        2: [9.65, 8.5, 0.0, 0.0],
        3: [5.5, 6.5, 3.5, 1.5],
        4: [1.5, 0.0, 9.25, 4.5],
        5: [0.0, 1.5, 7.5, 4.5],
    }


def test_stats_and_means(spark, root):
    st = {r.school_id: r for r in R.entity_stats(spark, root).collect()}
    assert st[1].mean == pytest.approx(4.725) and st[1].sigma == pytest.approx(4.099009, abs=1e-6)
    means = {r.c_code: r.mean_rating for r in R.category_means(spark, root).collect()}
    assert means == pytest.approx({101: 5.31, 102: 4.8, 103: 4.35, 104: 2.1})


SIMS = {
    "pearson": (0.984352, -0.748078, -0.748078),
    "spearman": (0.948683, -0.600000, -0.600000),
    "manhattan": (0.266667, 0.034305, 0.034305),
    "euclidean": (0.354606, 0.064970, 0.064970),
    "cosine": (0.990084, 0.220878, 0.220878),
    "quasi": (3.450000, -1.630000, -1.630000),
    "chebyshev": (0.400000, 0.106383, 0.106383),
    "itr": (0.483989, 0.138875, 0.232821),
    "itr_symmetric": (0.444272, 0.138875, 0.138875),
    "ac": (0.974591, -0.165234, -0.165234),
    "ier": (0.169717, 0.024274, 0.024274),
    "ipwr": (0.984547, 0.458795, 0.458795),
}


@pytest.mark.parametrize("measure", sorted(SIMS))
def test_similarity_values(spark, root, measure):
    rec = R.Recommender(spark, root)
    got = {(r.school_id, r.other_id): r.sim for r in rec.scores(measure).collect()}
    assert len(got) == 20
    want = SIMS[measure]
    assert got[(1, 2)] == pytest.approx(want[0], abs=1e-6)
    assert got[(1, 4)] == pytest.approx(want[1], abs=1e-6)
    assert got[(4, 1)] == pytest.approx(want[2], abs=1e-6)


@pytest.mark.parametrize("blocks", [1, 2, 3])
def test_tiling_does_not_change_scores(spark, root, blocks):
    rec = R.Recommender(spark, root)
    got = {(r.school_id, r.other_id): r.sim for r in S.pairwise_similarity(rec.vectors, "itr", blocks=blocks).collect()}
    ref = {(r.school_id, r.other_id): r.sim for r in rec.scores("itr").collect()}
    assert got.keys() == ref.keys()
    assert all(got[k] == pytest.approx(ref[k], abs=1e-12) for k in ref)


def test_ier_neighbours_k3(spark, root):
    rec = R.Recommender(spark, root)
    got = {}
    for r in rec.neighbours("ier", 3).collect():
        got.setdefault(r.school_id, []).append((r.rank, r.neighbour_id, round(r.sim, 6)))
    assert {k: [x[1:] for x in sorted(v)] for k, v in got.items()} == {
        1: [(2, 0.169717), (3, 0.042565), (4, 0.024274)],
        2: [(1, 0.169717), (3, 0.045744), (4, 0.019395)],
        3: [(2, 0.045744), (1, 0.042565), (5, 0.030277)],
        4: [(5, 0.114435), (3, 0.030012), (1, 0.024274)],
        5: [(4, 0.114435), (3, 0.030277), (1, 0.010936)],
    }


def test_rule_lists(spark, root):
    got = {(r.class_id, r.mcode): r.confidence for r in R.major_rules(spark, root).collect()}
    assert got == {
        (101, "a"): "a,b,c,d", (101, "b"): "b,a,c,d", (101, "c"): "c,a,b,d", (101, "d"): "a,b,c,d",
        (102, "e"): "e,f", (102, "f"): "f,e",
    }


def test_confidence_both_modes(spark, root):
    rec = R.Recommender(spark, root)
    from tessera.operators import rules as A

    def conf(distinct):
        rows = A.rule_confidence(rec.transactions(distinct), rec.catalog).collect()
        return {(r.class_id, r.mcode, r.consequent): r.confidence for r in rows}

    d, e = conf(True), conf(False)
    assert [d[(101, "a", x)] for x in "abcd"] == pytest.approx([1, 1 / 3, 1 / 3, 0])
    assert [e[(101, "a", x)] for x in "abcd"] == pytest.approx([1, 1 / 2, 1 / 4, 0])
    assert [d[(101, "b", x)] for x in "abcd"] == pytest.approx([1 / 2, 1, 1 / 2, 0])
    assert [e[(101, "b", x)] for x in "abcd"] == pytest.approx([2 / 3, 1, 1 / 3, 0])
    assert [d[(102, "e", x)] for x in "ef"] == pytest.approx([1, 1 / 2])
    assert [e[(102, "e", x)] for x in "ef"] == pytest.approx([1, 1 / 3])
    assert [d[(101, "d", x)] for x in "abcd"] == [0, 0, 0, 0]


def test_recommendation_strings(spark, root):
    rec = R.Recommender(spark, root)
    got = {(r.school_id, r.class_id, r.mcode): r.recommend for r in rec.recommendations(measure="ier", k=3).collect()}
    assert got == {
        (1, 101, "a"): "2:a,b-3:a,c-4:b,c",
        (1, 101, "b"): "2:b,a-3:a,c-4:b,c",
        (1, 102, "e"): "2:e,f-3:f-4:",
        (2, 101, "a"): "1:a,b-3:a,c-4:b,c",
        (2, 101, "b"): "1:b,a-3:a,c-4:b,c",
        (2, 102, "e"): "1:e-3:f-4:",
        (2, 102, "f"): "1:e-3:f-4:",
        (3, 101, "a"): "2:a,b-1:a,b-5:",
        (3, 101, "c"): "2:a,b-1:a,b-5:",
        (3, 102, "f"): "2:f,e-1:e-5:e",
        (4, 101, "b"): "5:-3:a,c-1:b,a",
        (4, 101, "c"): "5:-3:c,a-1:a,b",
        (5, 102, "e"): "4:-3:f-1:e",
    }


def test_structured_matches_strings(spark, root):
    rec = R.Recommender(spark, root)
    s = {(r.school_id, r.class_id, r.mcode): "-".join(f"{n.neighbour_id}:{','.join(n.items)}" for n in r.neighbours)
         for r in rec.recommendations_structured(measure="ier", k=3).collect()}
    t = {(r.school_id, r.class_id, r.mcode): r.recommend for r in rec.recommendations(measure="ier", k=3).collect()}
    assert s == t


CATALOG = {101: "abcd", 102: "ef"}
RATINGS = {
    1: [9.9, 7.5, 1.5, 0.0], 2: [9.65, 8.5, 0.0, 0.0], 3: [5.5, 6.5, 3.5, 1.5], 4: [1.5, 0.0, 9.25, 4.5], 5: [0.0, 1.5, 7.5, 4.5],
}


def plain_recommendations(lists, every_basket):
    """The recommendation strings from neighbour lists, worked out one request at a time."""
    out = {}
    for (school, category), items in BASKETS.items():
        baskets = [b for (_, c), b in BASKETS.items() if c == category]
        baskets = baskets if every_basket else set(baskets)
        for item in items if school in RATINGS else ():
            confidence = {b: sum(item in x and b in x for x in baskets) / sum(item in x for x in baskets) for b in CATALOG[category]}
            rules = sorted(confidence, key=lambda b: (-confidence[b], b))
            at, ranked = category - 101, lists[school]
            closest = sorted(ranked, key=lambda v: (abs(RATINGS[v][at] - RATINGS[school][at]), ranked.index(v)))
            score = {v: (len(ranked) - ranked.index(v)) * (len(ranked) - closest.index(v)) for v in ranked}
            order = sorted(ranked, key=lambda v: (-score[v], ranked.index(v)))
            out[school, category, item] = "-".join(f"{v}:{','.join(b for b in rules if b in BASKETS.get((v, category), ''))}" for v in order)
    return out


def recommendations(df):
    return {(r.school_id, r.class_id, r.mcode): r.recommend for r in df.collect()}


def test_recommendations_from_pearson_neighbours(spark, root):
    sims = np.corrcoef(np.array(list(RATINGS.values())))
    lists = {u: sorted(set(RATINGS) - {u}, key=lambda v: -sims[u - 1, v - 1]) for u in RATINGS}
    assert recommendations(R.recommendations_pearson_k10(spark, root)) == plain_recommendations(lists, every_basket=False)


def test_recommendations_that_count_every_basket(spark, root):
    lists = {u: [] for u in RATINGS}
    for r in R.similar_schools(spark, root).orderBy("school_id", "rank").collect():
        lists[r.school_id].append(r.neighbour_id)
    assert recommendations(R.recommendations_every_basket(spark, root)) == plain_recommendations(lists, every_basket=True)
    assert recommendations(R.school_major_recommendations(spark, root)) == plain_recommendations(lists, every_basket=False)


def test_names_come_from_the_first_sheet_row(spark, root):
    sheet = [(3, "Late", 1, "late"), (1, "First", 1, "own"), (2, "Twin", 2, None), (4, "Twin", 3, "c"), (5, "No code", None, "d"), (6, "Ungraded", 9, "e")]
    spark.createDataFrame(sheet, "sheet_order bigint, name string, school_code bigint, url string").write.parquet(os.path.join(root, "school_sheet.parquet"))
    asked = [(10, "Twin"), (11, "Twin "), (12, None), (13, "No code"), (14, "Ungraded"), (15, "Late"), (16, "Twin")]
    spark.createDataFrame(asked, "query_id bigint, name string").write.parquet(os.path.join(root, "profile_queries.parquet"))

    names = {1: ("First", "own"), 2: ("Twin", None), 3: ("Twin", "c")}
    want = {
        (r.school_id, r.rank, names.get(r.school_id, (None,))[0], r.neighbour_id, *names.get(r.neighbour_id, (None, None)), r.sim)
        for r in R.similar_schools(spark, root).collect()
    }
    assert {tuple(r) for r in R.named_neighbours(spark, root).collect()} == want and len(want) == 20

    every = [tuple(r) for r in R.school_major_recommendations(spark, root).collect()]
    want = sorted((query, *r) for query, school in ((10, 2), (15, 1), (16, 2)) for r in every if r[0] == school)
    assert sorted(tuple(r) for r in R.school_recommendations_by_name(spark, root).collect()) == want


def test_profile_rows(spark):
    cells = [("1", "base_info", "name", "A", 5), ("1", "base_info", "other", "x", 9), ("1", "links", "news", "u", 7), ("1", "links", "name", "v", 2), ("2", "base_info", "type", "t", 1)]
    found = P.profile_rows(spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, version bigint"))
    assert {tuple(map(repr, r)) for r in found.collect()} == {
        tuple(map(repr, ("1", "A", *[None] * 6, {"news": "u", "name": "v"}, 9))), tuple(map(repr, ("2", *[None] * 6, "t", {}, 1))),
    }
