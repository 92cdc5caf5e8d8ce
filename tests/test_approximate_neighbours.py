"""Recall and effort of the neighbour search by cells, on entities made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import candidates as C
from tessera.operators import tile_kernel as T
from tessera.operators.candidates import approx_top_k, exact_top_k


def entities(spark, count, kinds, noise):
    """Schools of ``kinds`` kinds: mostly unrated categories, ratings around those of the kind."""
    rng = np.random.default_rng(5)
    base = rng.choice([0.0, 1.5, 4.5, 6.5, 8.5, 9.9], (kinds, 40), p=[0.6, 0.2, 0.05, 0.05, 0.05, 0.05])
    ratings = base[rng.integers(0, kinds, count)]
    ratings = np.where(rng.random(ratings.shape) < noise, rng.choice([0.0, 1.5, 6.5, 9.9], ratings.shape), ratings)
    rows = [(i, r) for i, r in enumerate(ratings.tolist())]
    return ratings, spark.createDataFrame(rows, "school_id bigint, ratings array<double>").persist()


@pytest.fixture
def compared(spark, monkeypatch):
    """Counts the pairs that are scored."""
    total, plain = spark.sparkContext.accumulator(0), T.neighbours_in_blocks

    def counted(asked, stored, cols):
        sizes = stored.groupBy("block").count()
        total.add(asked.groupBy("block").count().withColumnRenamed("count", "n").join(sizes, "block").selectExpr("sum(n * count)").first()[0])
        return plain(asked, stored, cols)

    monkeypatch.setattr(T, "neighbours_in_blocks", counted)
    return total


def exact_scores(ratings, i):
    mu, sigma = ratings.mean(axis=1), ratings.std(axis=1)
    d = np.sqrt(((ratings - ratings[i]) ** 2).sum(axis=1))
    sim = 1 / (1 + d) / (1 + np.exp(np.abs((mu - mu[i]) * (sigma - sigma[i]))))
    sim[i] = -1
    return sim


def test_recall_holds_at_two_sizes_with_a_falling_share_of_pairs(spark, compared):
    shares = []
    for count in (2_000, 20_000):
        ratings, vectors = entities(spark, count, 300, 0.1)
        before = compared.value
        found = approx_top_k(vectors, 20, entity_count=count).toPandas()
        shares.append((compared.value - before) / count**2)
        assert (found.groupby("school_id").size() == 20).all() and found["school_id"].nunique() == count
        hits = []
        for i in np.random.default_rng(1).choice(count, 100, replace=False):
            sim, own = exact_scores(ratings, i), found[found["school_id"] == i]
            assert np.allclose(own["sim"], sim[own["neighbour_id"]])
            hits.append((own["sim"] >= np.sort(sim)[-20] - 1e-12).mean())
        assert np.mean(hits) >= 0.9
    assert shares[1] < 0.6 * shares[0]


def test_exact_lists_from_fewer_pairs_where_schools_are_alike_in_groups(spark, compared):
    count = 3_000
    _, vectors = entities(spark, count, 60, 0.005)
    found = exact_top_k(vectors, 20, entity_count=count).toPandas()
    assert compared.value < 0.5 * count**2
    exact = T.neighbours_by_tiles(vectors, ["ier"], 20, blocks=2).toPandas()
    order = ["school_id", "rank"]
    found, exact = (df.sort_values(order).reset_index(drop=True) for df in (found, exact))
    assert found[[*order, "neighbour_id"]].equals(exact[[*order, "neighbour_id"]])


@pytest.mark.parametrize("count", [0, 1, 5])
def test_few_entities(spark, count):
    rows = [(i, [float(i), 1.5]) for i in range(count)]
    vectors = spark.createDataFrame(rows, "school_id bigint, ratings array<double>")
    for search in (approx_top_k, exact_top_k):
        assert search(vectors, 3).count() == count * min(3, max(0, count - 1))


@pytest.mark.parametrize("search", [approx_top_k, exact_top_k])
def test_a_cell_in_which_everyone_looks_is_searched_in_shares(spark, monkeypatch, search):
    """Schools made up for the test, most of which look through the same few cells."""
    count, most, plain = 3_000, [], T.neighbours_in_blocks
    _, vectors = entities(spark, count, 3, 0.05)
    exact = {tuple(r) for r in T.neighbours_by_tiles(vectors, ["ier"], 5, blocks=2).select("school_id", "rank", "neighbour_id").collect()}

    def watched(asked, stored, cols):
        most.extend(side.groupBy("block").count().agg({"count": "max"}).first()[0] for side in (asked, stored))
        return plain(asked, stored, cols)

    monkeypatch.setattr(C, "PART_SIZE", 64)
    monkeypatch.setattr(C.T, "neighbours_in_blocks", watched)
    monkeypatch.setattr(C, "_probes", lambda *_: 20)
    found = {tuple(r) for r in search(vectors, 5, entity_count=count).select("school_id", "rank", "neighbour_id").collect()}
    assert max(most) < 1.5 * 4 * 64
    assert len(found) == 5 * count and len(found & exact) >= (0.5 if search is approx_top_k else 1) * len(exact)
