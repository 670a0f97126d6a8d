"""Rating statistics and not-yet-seen recommendations."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pallas.session import materialize


def item_rating_stats(ratings: DataFrame, item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """Rows and mean rating per non-null item.  Rows with a null rating count
    in ``frequency`` but not in ``score``."""
    return (
        ratings.filter(F.col(item).isNotNull())
        .groupBy(item)
        .agg(F.count(F.lit(1)).alias("frequency"), F.avg(F.col(rating).cast("double")).alias("score"))
    )


def unseen_ratings(ratings: DataFrame, user: int = 220, user_col: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Ratings of items the user has not rated, with SQL ``NOT IN`` meaning.

    ``item NOT IN (user's items)`` is empty as soon as the user has a row
    with a null item.  That case is a one-value scalar subquery; the rest is
    an ordinary equi anti join on the item (broadcast when the user's item
    list is small, shuffled otherwise), so the plan never falls back to a
    nested-loop join.  A user without rows excludes nothing.
    """
    seen = ratings.filter(F.col(user_col) == F.lit(user)).select(item)
    rated_null = seen.agg(
        F.coalesce(F.max(F.col(item).isNull().cast("int")), F.lit(0)).alias("x")
    ).select("x").scalar()
    seen_items = seen.filter(F.col(item).isNotNull()).distinct()
    return (
        ratings.filter(F.col(item).isNotNull())
        .join(seen_items, on=item, how="left_anti")
        .filter(rated_null == 0)
        .select(*ratings.columns)
    )


def unseen_item_stats(ratings: DataFrame, user: int = 220, user_col: str = "user_id",
                      item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """Per-item stats over the ratings of items the user has not rated.

    Whether the user rated an item is a property of the item, so the stats
    of unseen rows are the stats of unseen items: one aggregation per item
    (with the null-item group kept) computes the count, the mean and a
    "rated by the user" flag in a single scan and shuffle.  ``NOT IN``
    meaning: if the user rated a null item, nothing is returned.
    """
    per_item = ratings.groupBy(item).agg(
        F.count(F.lit(1)).alias("frequency"),
        F.avg(F.col(rating).cast("double")).alias("score"),
        F.coalesce(F.max((F.col(user_col) == F.lit(user)).cast("int")), F.lit(0)).alias("_seen"),
    )
    rated_null = per_item.filter(F.col(item).isNull()).agg(
        F.coalesce(F.max("_seen"), F.lit(0)).alias("x")
    ).select("x").scalar()
    return per_item.filter(F.col(item).isNotNull() & (F.col("_seen") == 0) & (rated_null == 0)).select(
        item, "frequency", "score"
    )


def recommend_unseen(ratings: DataFrame, user: int = 220, k: int = 10) -> DataFrame:
    """Top ``k`` unseen items by mean rating (nulls last), then frequency,
    both descending, then item ascending.  No minimum support."""
    stats = unseen_item_stats(ratings, user)
    return stats.orderBy(F.desc_nulls_last("score"), F.desc("frequency"), F.asc("movie_id")).limit(k)


def personal_recommendations(ratings: DataFrame, k: int = 10, rank: int = 8, seed: int = 42) -> DataFrame:
    """For every user the ``k`` unrated movies with the highest predicted rating.

    Needs user_id, movie_id and rating; rows with a null in them are ignored, and
    several ratings of one movie by one user count as their mean.  Matrix
    factorisation (ALS) learns from ratings that are shifted so that all users have
    the same mean, the overall one.  As that level stays in, the factors learn how
    good a movie is for everyone as well as whom it suits, and a user with few or
    equal ratings gets what most people like.  Returns user_id, rank,
    movie_id and score (the predicted rating), ties by movie_id; a user who has
    rated all but n < k movies gets n rows.
    """
    known = ratings.select("user_id", "movie_id", "rating").na.drop()
    known = known.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    known = materialize(known, "recommend_ratings")
    n_items = known.select("movie_id").distinct().count()
    if not n_items:
        return ratings.sparkSession.createDataFrame([], "user_id int, rank int, movie_id int, score double")
    # A user with n ratings has k unrated movies among the best n + k.  Users
    # ask for that many, rounded up to a power of four, so that all requests
    # together stay in proportion to the ratings.
    tier = F.ceil(F.log(4.0, F.count(F.lit(1)) + k)).cast("int")
    users = materialize(known.groupBy("user_id").agg(F.avg("rating").alias("mean"), tier.alias("tier")), "recommend_users")
    level = known.agg(F.avg("rating")).first()[0]
    shifted = known.join(users, "user_id").select(
        "user_id", "movie_id", (F.col("rating") - F.col("mean") + level).alias("rating")
    )
    model = ALS(userCol="user_id", itemCol="movie_id", ratingCol="rating", rank=rank, seed=seed).fit(shifted)
    best = None
    for row in users.select("tier").distinct().orderBy("tier").collect():  # one row per power of four
        asked = users.filter(F.col("tier") == row["tier"])
        found = model.recommendForUserSubset(asked, min(4 ** row["tier"], n_items))
        best = found if best is None else best.unionByName(found)
    unrated = best.select("user_id", F.inline("recommendations")).withColumnRenamed("rating", "shifted")
    unrated = unrated.join(known, ["user_id", "movie_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("shifted"), "movie_id")
    top = unrated.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.join(users, "user_id").select(
        "user_id", "rank", "movie_id", (F.col("mean") - level + F.col("shifted")).alias("score")
    )


def liked_together(ratings: DataFrame, liked: int = 4, min_users: int = 2, one_in: int = 100) -> DataFrame:
    """Which movies the same users like: movie_id, other_id, n_both, confidence and lift.

    A user likes a movie whose latest rating (``rated_at``; at the same time the
    highest) is ``liked`` or more.  Pairs need ``min_users`` users, and one in
    ``one_in`` of all users who like any movie.  Only movies with that many users themselves can
    be in a pair.  The others go first, after which a user with very many likes still
    has no more movies than are that popular, and pairs are counted before they are
    shuffled.
    """
    known = ratings.select("user_id", "movie_id", "rating", "rated_at").na.drop(subset=["user_id", "movie_id", "rating"])
    latest = known.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("r"))
    likes = materialize(latest.where(F.col("r.rating") >= liked).select("user_id", "movie_id"), "liked_movies")
    n_users = likes.select("user_id").distinct().count()
    enough = max(min_users, -(-n_users // one_in))
    popular = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= enough)
    mine = materialize(likes.join(popular, "movie_id"), "liked_popular")
    other = mine.select("user_id", F.col("movie_id").alias("other_id"), F.col("n").alias("n_other"))
    pairs = mine.join(other, "user_id").where("movie_id < other_id")
    pairs = pairs.groupBy("movie_id", "other_id", "n", "n_other").agg(F.count(F.lit(1)).alias("n_both"))
    pairs = pairs.where(F.col("n_both") >= enough)
    there = F.struct("movie_id", "other_id", "n", "n_other")
    back = F.struct(
        F.col("other_id").alias("movie_id"), F.col("movie_id").alias("other_id"),
        F.col("n_other").alias("n"), F.col("n").alias("n_other"),
    )
    return pairs.select("n_both", F.inline(F.array(there, back))).select(
        "movie_id", "other_id", "n_both",
        (F.col("n_both") / F.col("n")).alias("confidence"),
        (F.col("n_both") * F.lit(float(n_users)) / (F.col("n") * F.col("n_other"))).alias("lift"),
    )
