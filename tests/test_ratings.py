"""Ratings jobs against SQL, and the not-in and load semantics."""

import pytest
from comparison import assert_same_rows, duck

from pallas.operators import ratings as ops
from pallas.plans import ratings as plan

UNORDERED = [
    (plan.ratings, plan.RATINGS_TABLE_SQL),
    (plan.load_ratings_table, plan.RATINGS_TABLE_SQL),
    (plan.movie_rating_stats, plan.MOVIE_RATING_STATS_SQL),
    (plan.unseen_ratings, plan.UNSEEN_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[c[0].__name__ for c in UNORDERED])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_recommendations_in_order(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(plan.recommend_unseen_movies(spark, data_dir), duck(data_dir),
                     plan.RECOMMEND_UNSEEN_MOVIES_SQL, ordered=True)


def test_second_load_doubles_rows(spark, small_dir, tmp_path):
    table = str(tmp_path / "ratings")
    first = plan.load_ratings_table(spark, small_dir, table).count()
    second = plan.load_ratings_table(spark, small_dir, table).count()
    assert second == 2 * first


def test_not_in_semantics(spark):
    rows = [(1, 10, 5), (2, 11, 5), (2, 12, 5), (3, 12, 5), (3, 13, 5)]
    df = spark.createDataFrame(rows, "user_id int, movie_id int, rating int")
    top = [r.movie_id for r in ops.recommend_unseen(df, user=1).collect()]
    assert top == [12, 11, 13]
    with_null = spark.createDataFrame(rows + [(1, None, 3)], "user_id int, movie_id int, rating int")
    assert ops.unseen_ratings(with_null, user=1).count() == 0
    # A user without ratings excludes nothing.
    assert ops.unseen_ratings(df, user=99).count() == len(rows)
