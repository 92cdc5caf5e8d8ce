"""Jobs against values worked out in plain Python, on rows made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from tessera.functions import measures as M
from tessera.functions.grades import GRADE_SCALE
from tessera.operators import links as L
from tessera.operators import neighbours as N
from tessera.operators import ratings as R
from tessera.operators import recommend as C
from tessera.operators import similarity as S
from tessera.operators import tile_kernel as T
from tessera.plans import recommender
from tessera.sources.tables import Tables

VECTORS = "school_id bigint, ratings array<double>, c_codes array<bigint>"


def vectors(spark, rows):
    return spark.createDataFrame([(i, list(v), list(range(len(v)))) for i, v in rows], VECTORS)


@pytest.mark.parametrize("measure", ["pearson", "ac"])
def test_constant_vectors_have_no_correlation(spark, measure):
    v = vectors(spark, [(1, [9.9] * 25), (2, [9.65] * 25), (3, [1.5, 9.65] * 12 + [0.0])])
    for found in (T.pairs_by_tiles(v, measure, blocks=1), S.pairwise_similarity(v, measure, entity_count=3)):
        assert len(found.collect()) == 6 and all(r["sim"] is None for r in found.collect())


def test_rating_maps_hold_every_category(spark):
    found = {r["school_id"]: r for r in R.rating_maps(vectors(spark, [(1, [1.5, 0.0]), (2, [9.9, 3.5])])).collect()}
    values = {i: next(x for x in r.asDict().values() if isinstance(x, dict)) for i, r in found.items()}
    assert values == {1: {0: 1.5, 1: 0.0}, 2: {0: 9.9, 1: 3.5}}


def test_equal_closeness_shares_its_mean_rank(spark):
    # Own rating 5; neighbours at distance 1, 1, 3 and 0, by rank. Ascending closeness: the third
    # has place 1, the first two share 2.5, the last has 4.
    ratings = {1: 5.0, 11: 6.0, 12: 4.0, 13: 8.0, 14: 5.0}
    matrix = spark.createDataFrame([(i, 7, r) for i, r in ratings.items()], "school_id bigint, c_code bigint, rating double")
    lists = spark.createDataFrame([(1, k, 10 + k, 0.1) for k in range(1, 5)], "school_id bigint, rank int, neighbour_id bigint, sim double")
    cells = spark.createDataFrame([(1, 7, "m")], "school_id bigint, class_id bigint, mcode string")
    found = {r["neighbour_id"]: (r["order_pos"], r["fused"], r["position"]) for r in C.fused_order(matrix, lists, cells, "average").collect()}
    assert found == {11: (2.5, 10.0, 1), 12: (2.5, 7.5, 2), 13: (1.0, 2.0, 4), 14: (4.0, 4.0, 3)}


def test_overlap_of_neighbour_lists(spark):
    schema = "school_id bigint, neighbour_id bigint"
    earlier = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (2, 1), (9, 1)], schema)
    later = spark.createDataFrame([(1, 4), (1, 5), (9, 1)], schema)
    found = N.overlap(earlier, later, spark.createDataFrame([(1,), (2,), (3,)], "school_id bigint"))
    assert {tuple(r) for r in found.collect()} == {(1, 3, 2, 1, 1 / 3), (2, 1, 0, 0, 0.0), (3, 0, 0, 0, None)}


def test_new_items_are_those_that_neighbours_offer(spark):
    lists = spark.createDataFrame([(1, 2, 0.4), (1, 3, 0.1), (2, 1, 0.4)], "school_id bigint, neighbour_id bigint, sim double")
    offers = spark.createDataFrame(
        [(1, 5, "a"), (2, 5, "a"), (2, 5, "b"), (2, 5, "b"), (3, 5, "b"), (3, 5, "c"), (3, 5, "x"), (3, None, None)],
        "school_id bigint, class_id bigint, mcode string",
    )
    catalog = spark.createDataFrame([(5, m) for m in "abc"], "class_id bigint, mcode string")
    found = {tuple(r)[:4]: (round(r["score"], 9), r["rank"]) for r in C.new_items(lists, offers, catalog).collect()}
    assert found == {(1, 5, "b", 2): (1.0, 1), (1, 5, "c", 1): (0.2, 2)}


SHEET = "sheet_order bigint, name string, school_code bigint, belong string, location string, level string, type string, url string"
PAGES = "fetch_id bigint, url string, html string, version bigint"


@pytest.fixture(scope="module")
def sheet(spark):
    rows = [(1, "甲", 1, None, None, None, None, "u1/"), (2, "乙", 2, None, None, None, None, "u2/"), (3, "丙", None, None, None, None, None, "u3/")]
    return spark.createDataFrame(rows, SHEET)


def page(*links):
    return "".join(f'<a href="{href}">{text}</a>' for text, href in links)


def test_links_added_and_removed(spark, sheet):
    rows = [
        (1, "u1/", page(("招生", "a"), ("新闻", "b"), ("新闻", "b")), 10), (2, "u1/", page(("&#x65B0;&#38395;", "b"), ("招生", "c")), 20),
        (2, "u1/", page(("&#x65B0;&#38395;", "b"), ("招生", "c")), 20), (3, "u2/", page(("招生", "a")), 10), (4, "u2/", None, 20), (5, "u3/", page(("招生", "a")), 10),
    ]
    pages = spark.createDataFrame(rows, PAGES)
    expected = {("1", "招生", "u1/a", "removed"), ("1", "招生", "u1/c", "added")}
    assert {tuple(r) for r in L.links_diff(pages, sheet, 10, 20).collect()} == expected
    swapped = {(i, t, u, {"added": "removed", "removed": "added"}[c]) for i, t, u, c in expected}
    assert {tuple(r) for r in L.links_diff(pages, sheet, 20, 10).collect()} == swapped


def test_crawl_report_counts_each_fetch_once(spark, sheet):
    rows = [
        (1, "u1/", page(("招生", "a"), ("新闻", "b")), 10), (1, "u1/", page(("招生", "a"), ("新闻", "b")), 10), (2, "u2/", page(("English", "a")), 10),
        (3, "elsewhere", "", 10), (4, "u1/", page(("招生", "a")), 20), (5, "u2/", page(("招生", "a")), 20), (6, "u3/", page(("招生", "a")), 20), (7, None, None, 30),
    ]
    found = {r["version"]: tuple(r)[1:] for r in L.crawl_report(spark.createDataFrame(rows, PAGES), sheet).collect()}
    # pages, empty, unmatched, without links, links, schools, new schools
    assert found == {10: (3, 1, 1, 1, 2, 1, 1), 20: (3, 0, 0, 0, 3, 2, 1), 30: (1, 1, 1, 0, 0, 0, 0)}


def test_lists_of_asked_entities_equal_those_of_all(spark):
    v = vectors(spark, [(i, [math.sin(i * j) + 1 for j in range(1, 9)]) for i in range(40)]).persist()
    asked = spark.createDataFrame([(3, "cosine", 5), (3, "ier", 2), (8, "pearson", 4), (8, "pearson", 3)], "school_id bigint, measure string, k int")
    found = {tuple(r)[:4] for r in T.neighbours_of(v, asked, M.MEASURE_NAMES, blocks=3).collect()}
    every = T.neighbours_by_tiles(v, ["cosine", "ier", "pearson"], 5, blocks=3)
    wanted = asked.groupBy("school_id", "measure").agg(F.max("k").alias("k"))
    expected = every.join(wanted, ["school_id", "measure"]).where("rank <= k").select("measure", "school_id", "rank", "neighbour_id")
    assert found == {tuple(r) for r in expected.collect()}


def test_held_out_errors_equal_a_plain_version(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    category = {r["id"]: r["mid"] for r in tables.major.collect()}
    graded, schools = {}, set()
    for school, subject, grade in tables.discipline_ranking.select("scode", "xid", "result").collect():
        schools.add(school)
        if subject in category and grade in GRADE_SCALE:
            cell = school, category[subject]
            graded[cell] = max(graded.get(cell, 0), GRADE_SCALE[grade])
    offered = {tuple(r) for r in tables.college_major.select("school_id", "class_id").collect()}
    ids, categories, errors = sorted(schools), sorted(set(category.values())), {1: [], 3: [], 20: []}
    for fold in range(5):
        seen = lambda i, c: graded[i, c] if (i, c) in graded and (i + c) % 5 != fold else 1.5 * ((i, c) in offered)
        ratings = np.array([[seen(i, c) for c in categories] for i in ids])
        mean, spread = ratings.mean(axis=1), ratings.std(axis=1)
        for a, i in enumerate(ids):
            distance = np.sqrt(((ratings - ratings[a]) ** 2).sum(axis=1))
            sim = 1 / (1 + distance) / (1 + np.exp(np.abs((mean - mean[a]) * (spread - spread[a]))))
            order = [b for b in sorted(range(len(ids)), key=lambda b: (-round(sim[b], 12), ids[b])) if b != a]
            for k, found in errors.items():
                near = order[:k]
                for place, c in enumerate(categories):
                    if (i, c) in graded and (i + c) % 5 == fold:
                        predicted = mean[a] + (sim[near] * (ratings[near, place] - mean[near])).sum() / sim[near].sum()
                        found.append(graded[i, c] - predicted)
    rows = {r["neighbour_num"]: r for r in recommender.held_out_evaluation(spark, data_dir("sf0.001")).where("method = 'ier'").collect()}
    for k, found in errors.items():
        assert (rows[k]["cells"], rows[k]["unpredicted"]) == (len(found), 0)
        assert rows[k]["mae"] == pytest.approx(np.abs(found).mean()) and rows[k]["rmse"] == pytest.approx(np.sqrt(np.square(found).mean()))


def test_ipwr_is_null_where_every_category_has_its_mean(spark):
    v = vectors(spark, [(i, [9.9] * 25) for i in range(13)])
    for found in (T.pairs_by_tiles(v, "ipwr", blocks=1), S.pairwise_similarity(v, "ipwr", entity_count=13)):
        assert {r["sim"] for r in found.collect()} == {None}


def test_recommendations_of_many_lists_equal_those_of_one(spark):
    folder = data_dir("sf0.01")
    single = {tuple(r) for r in recommender.school_major_recommendations(spark, folder).collect()}
    every = recommender.recommendations_all_measures(spark, folder).where("measure = 'ier'").drop("measure")
    assert {tuple(r) for r in every.collect()} == single
    asked = Tables(spark, folder).similarity_requests.where("measure = 'ier' and k = 20").select("request_id").collect()
    found = recommender.requested_recommendations(spark, folder).collect()
    assert {tuple(r)[1:] for r in found if r["request_id"] in {a[0] for a in asked}} <= single and found


def test_neighbours_baskets_come_with_their_ratings(spark):
    matrix = spark.createDataFrame([(1, 7, 1.5), (2, 7, 6.5), (3, 7, 1.5)], "school_id bigint, c_code bigint, rating double")
    lists = spark.createDataFrame([(1, 1, 2), (1, 2, 3)], "school_id bigint, rank int, neighbour_id bigint")
    requests = spark.createDataFrame([(1, 7, "a")], "school_id bigint, class_id bigint, mcode string")
    baskets = spark.createDataFrame([(2, 7, ["b", "c"])], "school_id bigint, class_id bigint, items array<string>")
    rules = spark.createDataFrame([(7, "a", ["c", "b"])], "class_id bigint, mcode string, rules array<string>")
    order = C.fused_order(matrix, lists, requests, baskets=baskets)
    assert sorted((r["neighbour_id"], r["basket"]) for r in order.collect()) == [(2, ["b", "c"]), (3, None)]
    assert [tuple(r) for r in C.encode(C.structured(requests, order, rules)).collect()] == [(1, 7, "a", "2:c,b-3:")]
