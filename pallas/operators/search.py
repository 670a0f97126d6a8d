"""Full-text search for many queries at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pallas.session import materialize


def words_of(text: Column) -> Column:
    """Runs of Unicode letters and numbers, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def search(texts: DataFrame, queries: DataFrame, k: int = 10, key: str = "path", text: str = "body") -> DataFrame:
    """The ``k`` best texts for each query by BM25: query, rank, ``key`` and score.

    ``queries`` has a column ``query``; repeated queries count once.  Scores follow
    the usual formula with k1 = 1.2 and b = 0.75 and are rounded to six decimals;
    equal scores are ranked by ``key``.  A text is only found by words it holds.

    The texts are read once, for an index of their words (word, key, occurrences and
    length of the text).  Queries touch only the rows of their own words, and each
    task passes on no more than ``k`` texts of a query.
    """
    words = texts.select(key, words_of(F.col(text)).alias("words"))
    index = words.select(key, F.size("words").alias("len"), F.explode_outer("words").alias("word"))
    index = materialize(index.groupBy(key, "len", "word").agg(F.count("word").alias("f")), "search_index")
    lengths = index.groupBy(key).agg(F.sum("f").alias("len"))
    totals = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("len").alias("avg")).first()
    asked = queries.select("query").na.drop().distinct()
    asked = asked.select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
    hits = index.join(asked.select("word").distinct(), "word", "left_semi")
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (totals["n"] - F.col("d") + 0.5) / (F.col("d") + 0.5))
    length = 0.25 + 0.75 * F.col("len") / (totals["avg"] or 1.0)
    weighted = hits.join(spread, "word").select("word", key, (rarity * 2.2 * F.col("f") / (F.col("f") + 1.2 * length)).alias("w"))
    scores = weighted.join(asked, "word").groupBy("query", key).agg(F.round(F.sum("w"), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), key))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", key, "score")
