"""Filters and aggregates over parsed weather, measurement and song records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quality codes of a trustworthy temperature reading, and the missing sentinel.
GOOD_QUALITY = (0, 1, 4, 5, 9)
MISSING_TEMP = 9999


def valid_readings(readings: DataFrame, missing: int = MISSING_TEMP, good=GOOD_QUALITY) -> DataFrame:
    """Keep readings with a temperature that is neither null nor the missing
    sentinel (either sign) and a good quality code."""
    return readings.filter(
        F.col("temp").isNotNull()
        & (F.abs(F.col("temp")) != missing)
        & F.col("quality").isin(*good)
    )


def max_temperature_by_year(readings: DataFrame) -> DataFrame:
    """Highest temperature per non-null year, in the raw integer unit."""
    return (
        readings.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.max("temp").alias("max_temp"))
    )


def flagged_rows(df: DataFrame, flag: str = "flag", value="false", columns=None) -> DataFrame:
    """Rows whose flag equals ``value`` exactly: the case-sensitive, untrimmed
    text ``false`` for text flags, or ``True`` for boolean ones."""
    out = df.filter(F.col(flag) == F.lit(value))
    return out.select(*columns) if columns else out


def mean_by_keys(df: DataFrame, keys=("k1", "k2", "k3", "k4"), value: str = "value") -> DataFrame:
    """Arithmetic mean of ``value`` per composite text key, in doubles.

    Rows with a null value or any null key are ignored.  Spark's partial
    aggregation carries (sum, count) pairs, so the result is the true mean
    whatever the partitioning.
    """
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias("mean"))


def songs_in_years(songs: DataFrame, lo: int = 2000, hi: int = 2010) -> DataFrame:
    """Songs whose year text is exactly four ASCII digits within [lo, hi].

    Map-only: no shuffle.  Duration is passed through as written.
    """
    year_ok = F.col("year_text").rlike(r"^[0-9]{4}\z")
    return songs.filter(
        year_ok & F.col("year_text").try_cast("int").between(lo, hi)
    ).select("title", "artist", F.col("duration_text").alias("duration"))


def max_duration_by_artist(songs: DataFrame) -> DataFrame:
    """Longest duration per trimmed, case-sensitive artist, all years."""
    return (
        songs.filter(F.col("artist").isNotNull() & F.col("duration").isNotNull())
        .groupBy("artist")
        .agg(F.max("duration").alias("max_duration"))
    )
