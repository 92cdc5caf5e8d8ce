"""Every recommender job against its reference SQL (DuckDB over the same Parquet tables),
on the sf0.01 tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from data_folders import data_dir
from tessera.plans import recommender as R
from tessera.plans import recommender_sql as Q

CASES = {
    "college_major_rating": Q.COLLEGE_MAJOR_RATING_SQL,
    "entity_stats": Q.ENTITY_STATS_SQL,
    "category_means": Q.CATEGORY_MEANS_SQL,
    "unscored_grades": Q.UNSCORED_GRADES_SQL,
    "rating_enrichment": Q.RATING_ENRICHMENT_SQL,
    **{f"{m}_similarity": sql for m, sql in Q.SIMILARITY_SQL.items()},
    "similar_schools": Q.SIMILAR_SCHOOLS_SQL,
    "neighbours_all_measures": Q.NEIGHBOURS_ALL_MEASURES_SQL,
    "mcode_sets": Q.MCODE_SETS_SQL,
    "item_support": Q.ITEM_SUPPORT_SQL,
    "pair_support": Q.PAIR_SUPPORT_SQL,
    "rule_confidence": Q.RULE_CONFIDENCE_SQL,
    "major_rules": Q.MAJOR_RULES_SQL,
    "school_major_recommendations": Q.SCHOOL_MAJOR_RECOMMENDATIONS_SQL,
    "fused_neighbour_order": Q.FUSED_NEIGHBOUR_ORDER_SQL,
    "unservable_requests": Q.UNSERVABLE_REQUESTS_SQL,
    "predict_ratings": Q.PREDICT_RATINGS_SQL,
    "entity_prediction_errors": Q.ENTITY_PREDICTION_ERRORS_SQL,
    "evaluation_summary": Q.EVALUATION_SUMMARY_SQL,
}

ODD = ("college_major_rating", "unscored_grades", "ier_similarity", "similar_schools", "mcode_sets",
       "major_rules", "school_major_recommendations", "unservable_requests", "entity_prediction_errors")


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, name):
    folder = data_dir("sf0.01")
    assert_same(getattr(R, name)(spark, folder), CASES[name], folder)


@pytest.mark.parametrize("name", ODD)
def test_against_sql_on_odd_rows(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(R, name)(spark, folder), CASES[name], folder)
