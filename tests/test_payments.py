"""Payment-graph and memo jobs against SQL over the same tables."""

import pytest
from comparison import assert_same_rows, duck

from pallas.plans import payments as plan

UNORDERED = [
    (plan.symmetrized_edges, plan.SYMMETRIZED_EDGES_SQL),
    (plan.distinct_relationships, plan.DISTINCT_RELATIONSHIPS_SQL),
    (plan.first_contact_edges, plan.FIRST_CONTACT_EDGES_SQL),
    (plan.reciprocal_edges, plan.RECIPROCAL_EDGES_SQL),
    (plan.reciprocity_overall, plan.RECIPROCITY_OVERALL_SQL),
    (plan.undirected_degree, plan.UNDIRECTED_DEGREE_SQL),
    (plan.out_degree, plan.OUT_DEGREE_SQL),
    (plan.in_degree, plan.IN_DEGREE_SQL),
    (plan.memo_emoji, plan.MEMO_EMOJI_SQL),
    (plan.top_emoji_by_weekday, plan.TOP_EMOJI_BY_WEEKDAY_SQL),
    (plan.memo_features, plan.MEMO_FEATURES_SQL),
    (plan.memo_features_standardized, plan.MEMO_FEATURES_STANDARDIZED_SQL),
]
ORDERED = [
    (plan.reciprocity_over_time, plan.RECIPROCITY_OVER_TIME_SQL),
    (plan.undirected_degree_distribution, plan.UNDIRECTED_DEGREE_DISTRIBUTION_SQL),
    (plan.out_degree_distribution, plan.OUT_DEGREE_DISTRIBUTION_SQL),
    (plan.in_degree_distribution, plan.IN_DEGREE_DISTRIBUTION_SQL),
    (plan.top_emoji_overall, plan.TOP_EMOJI_OVERALL_SQL),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[c[0].__name__ for c in UNORDERED])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql_in_order(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ordered=True)
