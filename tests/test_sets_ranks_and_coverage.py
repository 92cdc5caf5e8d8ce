"""Frequent sets, rule suggestions, link ranks and sheet coverage by value, on rows made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tessera.operators import links as L
from tessera.operators import rules as A
from tessera.operators.itemsets import frequent_sets
from tessera.operators.link_rank import link_rank

PAGES = "fetch_id bigint, url string, html string, version bigint"
SHEET = "sheet_order bigint, name string, school_code bigint, belong string, location string, level string, type string, url string"


def offerings(spark, rows):
    return spark.createDataFrame(rows, "school_id bigint, class_id bigint, mcode string").repartition(3)


def test_frequent_sets_equal_a_plain_count(spark):
    rng = random.Random(2)
    catalog = [(c, f"{c}{i}") for c in (1, 2) for i in range(7)]
    rows = [(s, c, f"{c}{i}") for s in range(60) for c in (1, 2) for i in range(7) if rng.random() < (0.75 if i < 4 else 0.3)]
    odd = [(1, None, "10"), (1, 1, None), (2, 1, "local"), (500, 2, "10"), (501, 1, "10 ")]
    cat = spark.createDataFrame(catalog + catalog[:2], "class_id bigint, mcode string").distinct()
    baskets = A.catalog_baskets(offerings(spark, rows + odd + rows[:50]), cat)
    found = {(r["class_id"], tuple(r["majors"])): (r["schools"], r["support"]) for r in frequent_sets(baskets, percent=30).collect()}
    held = {}
    for s, c, m in rows:
        held.setdefault((s, c), set()).add(m)
    expected = {}
    for c in (1, 2):
        own = [items for (_, k), items in held.items() if k == c]
        for size in range(2, 8):
            for wanted in combinations([m for k, m in catalog if k == c], size):
                n = sum(set(wanted) <= items for items in own)
                if 100 * n >= 30 * len(own):
                    expected[c, wanted] = (n, n / len(own))
    assert found == expected and max(len(m) for _, m in found) > 3


def test_a_set_in_exactly_a_tenth_of_the_baskets_stays(spark):
    cat = spark.createDataFrame([(1, m) for m in "abc"], "class_id bigint, mcode string")
    rows = [(s, 1, "a") for s in range(20)] + [(0, 1, "b"), (1, 1, "b"), (0, 1, "c")]
    found = frequent_sets(A.catalog_baskets(offerings(spark, rows), cat)).collect()
    assert [tuple(r) for r in found] == [(1, ["a", "b"], 2, 0.1)]
    assert frequent_sets(A.catalog_baskets(offerings(spark, rows).limit(0), cat)).collect() == []


def test_suggestions_name_the_strongest_rule(spark):
    baskets = spark.createDataFrame([(1, 7, ["a", "b"]), (2, 7, ["a", "b"]), (3, 7, ["c"])], "school_id bigint, class_id bigint, items array<string>")
    rules = [("a", "c", 0.5), ("b", "c", 0.5), ("b", "d", 0.2), ("a", "b", 0.9), ("a", "e", 0.0), ("c", "a", 0.25)]
    rules = spark.createDataFrame([(7, *r) for r in rules], "class_id bigint, mcode string, consequent string, confidence double")
    expected = [(s, 7, m, by, c) for s in (1, 2) for m, by, c in (("c", "a", 0.5), ("d", "b", 0.2))] + [(3, 7, "a", "c", 0.25)]
    assert sorted(map(tuple, A.suggestions(baskets, rules).collect())) == expected


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_link_rank_solves_the_equations(spark, seed):
    rng = random.Random(seed)
    n = 40
    links = [(rng.randrange(n), min(rng.randrange(n), rng.randrange(n))) for _ in range((0, 60, 200)[seed])]
    nodes = spark.createDataFrame([(i,) for i in [*range(n), 3, None]], "node bigint")
    odd = [(1, None), (None, 2), (999, 1), (1, 999), (5, 5)]
    found = link_rank(nodes, spark.createDataFrame(links + odd + links[:5], "source bigint, target bigint")).collect()
    edges = {(a, b) for a, b in links if a != b}
    out = [sum(a == i for a, _ in edges) for i in range(n)]
    matrix = np.zeros((n, n))
    for a in range(n):
        matrix[:, a] = 1 / n if not out[a] else [((a, b) in edges) / out[a] for b in range(n)]
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    assert len(found) == n and sum(r["score"] for r in found) == pytest.approx(1)
    for r in found:
        assert r["score"] == pytest.approx(exact[r["node"]], rel=1e-6)
        assert (r["links_in"], r["links_out"]) == (sum(b == r["node"] for _, b in edges), out[r["node"]])


def test_no_nodes_no_ranks(spark):
    assert link_rank(spark.createDataFrame([], "node bigint"), spark.createDataFrame([], "source bigint, target bigint")).collect() == []


@pytest.fixture
def crawl(spark):
    link = lambda href: f'<a href="{href}">中文</a>'
    pages = [
        (1, "http://a.cn/", link("http://b.cn/") + link("x") + '<a href="y">latin</a>', 3), (2, "http://a.cn/", "", 9), (3, "http://A.cn/", link("x"), 4),
        (4, "https://a.cn/home", None, 5), (5, "http://b.cn/", link("http://a.cn/") + link("http://b.cn/"), 6), (6, "http://c.cn/", link("http://a.cn/"), 7),
    ]
    sheet = [(1, "A", 10, "http://a.cn/"), (2, "A again", 11, "http://a.cn/"), (3, "B", 20, "http://b.cn/"), (4, "C", None, "http://c.cn/"),
             (5, "none", 30, None), (6, "bare", 40, "a.cn"), (7, "other page", 50, " http://a.CN/x?y")]
    return (spark.createDataFrame(pages + pages[:2], PAGES).repartition(3),
            spark.createDataFrame([(o, n, c, None, None, None, None, u) for o, n, c, u in sheet], SHEET))


def test_sheet_coverage(crawl):
    found = {r["sheet_order"]: tuple(r)[3:] for r in L.sheet_coverage(*crawl).collect()}
    assert found == {1: (0, 0, None, 2), 2: (2, 2, 3, 2), 3: (1, 2, 6, 0), 4: (1, 1, 7, 0), 5: (0, 0, None, 0), 6: (0, 0, None, 0), 7: (0, 0, None, 2)}


def test_links_between_schools(crawl):
    assert sorted(map(tuple, L.links_between(*crawl).collect()), key=repr) == [(11, 20), (20, 11), (20, 20), (None, 11)]
