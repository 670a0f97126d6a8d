"""N-gram corpus statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Substrings watched in n-gram words.
DEFAULT_NEEDLES = ("nu", "chi", "haw")


def union_ngrams(*corpora: DataFrame) -> DataFrame:
    """Bag union of parsed corpora (unigram, bigram, ...) by column name."""
    return reduce(lambda a, b: a.unionByName(b), corpora)


def tag_substrings(ngrams: DataFrame, needles=DEFAULT_NEEDLES) -> DataFrame:
    """One row per (row, token, needle) where the lower-cased token contains
    the needle, for rows whose year is exactly four ASCII digits.

    Tokens and needles are paired inside one ``explode`` of a filtered array,
    so the fan-out happens in a single generator and rows without a match
    produce nothing.
    """
    needle_arr = F.array(*[F.lit(n) for n in needles])
    matches = F.flatten(
        F.transform(
            F.col("tokens"),
            lambda tok: F.filter(needle_arr, lambda nd: F.contains(F.lower(tok), nd)),
        )
    )
    return (
        ngrams.filter(F.col("year").rlike(r"^[0-9]{4}\z"))
        .select("year", F.explode(matches).alias("needle"), "occurrences", "volumes")
    )


def occurrences_per_volume(tagged: DataFrame) -> DataFrame:
    """Sum of occurrences over sum of volumes per (year, needle); null when
    the volume sum is zero or null."""
    volumes = F.sum("volumes")
    return tagged.groupBy("year", "needle").agg(
        F.when(volumes != 0, F.sum("occurrences").cast("double") / volumes.cast("double")).alias("ratio")
    )


def volume_stddev(ngrams: DataFrame) -> DataFrame:
    """Population standard deviation of the volume counts, all rows."""
    return ngrams.agg(F.stddev_pop(F.col("volumes").cast("double")).alias("stddev"))
