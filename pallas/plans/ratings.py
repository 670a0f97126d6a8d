"""Jobs over tab-separated movie ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pallas.operators import ratings as ops
from pallas.plans._io import output_folder
from pallas.plans.sql_snippets import JAVA_TRIM
from pallas.sources.tables import read_table
from pallas.sources.text import parse_delimited, parse_rating_lines

RATINGS_SCHEMA = "user_id int, movie_id int, rating int, rated_at timestamp_ntz"


def _parser(schema: str, parser, sep: str = "\t"):
    """The given parser, or the one for the schema: fields between separators,
    typed as declared; ratings keep their time as epoch seconds."""
    if parser or schema == RATINGS_SCHEMA:
        return parser or parse_rating_lines
    return lambda lines: parse_delimited(lines, schema, sep)


def load_delimited_table(spark: SparkSession, lines: DataFrame, table_dir: str,
                         schema: str = RATINGS_SCHEMA, parser=None, sep: str = "\t") -> DataFrame:
    """Create a typed table at ``table_dir`` if absent, then append the
    parsed lines to it.  Every load appends: loading the same file twice
    doubles its rows.  Returns the table as it is after the load."""
    try:
        spark.read.parquet(table_dir).schema
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(table_dir)
    _parser(schema, parser, sep)(lines).write.mode("append").parquet(table_dir)
    return spark.read.schema(schema).parquet(table_dir)


def load_catalog_table(spark: SparkSession, lines: DataFrame, table: str,
                       schema: str = RATINGS_SCHEMA, parser=None) -> DataFrame:
    """The same load into a table of the session catalog: ``CREATE TABLE IF
    NOT EXISTS`` with the declared schema, then an appending insert."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet")
    _parser(schema, parser)(lines).write.insertInto(table)
    return spark.table(table)


def _field(i: int) -> str:
    return JAVA_TRIM.format(x=f"string_split(line, chr(9))[{i}]")


def _int(x: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS {t}) END"


RATINGS_TABLE_SQL = f"""
SELECT {_int('f1', 'INTEGER')} AS user_id, {_int('f2', 'INTEGER')} AS movie_id,
       {_int('f3', 'INTEGER')} AS rating,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds({_int('f4', 'BIGINT')}) AS rated_at
FROM (SELECT {_field(1)} AS f1, {_field(2)} AS f2, {_field(3)} AS f3, {_field(4)} AS f4 FROM rating_lines) s
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS frequency, avg(rating) AS score FROM ({RATINGS_TABLE_SQL}) t
WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

UNSEEN_RATINGS_SQL = f"""
WITH t AS ({RATINGS_TABLE_SQL})
SELECT * FROM t WHERE movie_id IS NOT NULL
  AND movie_id NOT IN (SELECT movie_id FROM t WHERE user_id = 220)
"""

RECOMMEND_UNSEEN_MOVIES_SQL = f"""
SELECT movie_id, count(*) AS frequency, avg(rating) AS score FROM ({UNSEEN_RATINGS_SQL}) u
GROUP BY movie_id ORDER BY score DESC NULLS LAST, frequency DESC, movie_id ASC LIMIT 10
"""


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rating lines: the rows one load adds to the ratings table."""
    return parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


def load_ratings_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Create the ratings table if absent and append the rating lines."""
    table = table_dir or output_folder(spark, "ratings_table", None)
    return load_delimited_table(spark, read_table(spark, data_dir, "rating_lines"), table)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings and mean rating per movie."""
    return ops.item_rating_stats(ratings(spark, data_dir))


def unseen_ratings(spark: SparkSession, data_dir: str, user: int = 220) -> DataFrame:
    """Ratings of movies the user has not rated (``NOT IN`` semantics)."""
    return ops.unseen_ratings(ratings(spark, data_dir), user)


def recommend_unseen_movies(spark: SparkSession, data_dir: str, user: int = 220, k: int = 10,
                            table_dir: str | None = None) -> DataFrame:
    """Rank the ten best-rated movies the user has not rated, from the ratings
    table at ``table_dir``; it is loaded first where there is none yet."""
    try:
        table = spark.read.parquet(table_dir) if table_dir else load_ratings_table(spark, data_dir)
    except AnalysisException:
        table = load_ratings_table(spark, data_dir, table_dir)
    return ops.recommend_unseen(table, user, k)


def personal_movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten unseen movies for every user, ranked by the rating this user is
    predicted to give."""
    return ops.personal_recommendations(ratings(spark, data_dir), k)


MOVIES_RATED_TOGETHER_SQL = f"""
WITH t AS (SELECT * FROM ({RATINGS_TABLE_SQL}) r WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL),
likes AS (SELECT user_id, movie_id FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS k
            FROM t) v WHERE k = 1 AND rating >= 4),
one AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
users AS (SELECT count(DISTINCT user_id) AS n FROM likes),
both_ AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_both
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)
SELECT movie_id, other_id, n_both, n_both / a.n AS confidence, n_both / a.n / (b.n / users.n) AS lift
FROM both_ JOIN one a USING (movie_id) JOIN one b ON other_id = b.movie_id, users
WHERE n_both >= 2 AND n_both * 100 >= users.n
"""


def movies_rated_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie which others the same users like, and how much more often than
    chance."""
    return ops.liked_together(ratings(spark, data_dir))
