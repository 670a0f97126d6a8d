"""Jobs over raw text records: weather observations, measurements, songs.

Each job reads a table of raw lines from ``data_dir`` and returns a
DataFrame.  Jobs whose product is a file also write it, by default to a
fresh folder under the session's shared storage root, and return the
result as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallas.operators import records as ops
from pallas.plans._io import output_folder
from pallas.sources import sinks
from pallas.sources.tables import read_table
from pallas.sources.text import (
    MEASUREMENT_LAYOUT,
    SONG_LAYOUT,
    WEATHER_LAYOUT,
    parse_fixed_width,
    parse_positional,
)

# ---------------------------------------------------------------- weather

WEATHER_RECORDS_SQL = r"""
SELECT
  CASE WHEN length(line) >= 19 AND regexp_full_match(substr(line, 16, 4), '[0-9]+')
       THEN CAST(substr(line, 16, 4) AS INTEGER) END AS year,
  CASE WHEN length(line) >= 92 AND regexp_full_match(substr(line, 89, 4), '[0-9]+')
       THEN CASE WHEN substr(line, 88, 1) = '-' THEN -1 ELSE 1 END * CAST(substr(line, 89, 4) AS INTEGER) END AS temp,
  CASE WHEN length(line) >= 93 AND regexp_full_match(substr(line, 93, 1), '[0-9]')
       THEN CAST(substr(line, 93, 1) AS INTEGER) END AS quality
FROM weather_lines
"""

VALID_WEATHER_READINGS_SQL = f"""
SELECT year, temp, quality FROM ({WEATHER_RECORDS_SQL}) r
WHERE temp IS NOT NULL AND abs(temp) <> 9999 AND quality IN (0, 1, 4, 5, 9)
"""

MAX_TEMPERATURE_BY_YEAR_SQL = f"""
SELECT year, max(temp) AS max_temp FROM ({VALID_WEATHER_READINGS_SQL}) v
WHERE year IS NOT NULL GROUP BY year
"""


def weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width weather lines as typed ``year, temp, quality`` rows."""
    return parse_fixed_width(read_table(spark, data_dir, "weather_lines"), WEATHER_LAYOUT)


def valid_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a usable temperature and a good quality code."""
    return ops.valid_readings(weather_records(spark, data_dir))


def max_temperature_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Highest valid temperature per year, written as ``year<TAB>max_temp``."""
    result = ops.max_temperature_by_year(valid_weather_readings(spark, data_dir))
    out = output_folder(spark, "max_temperature_by_year", out_dir)
    return sinks.save_with_text(result, out, lambda df, path: sinks.write_key_value_text(df, ["year"], "max_temp", path))


# ----------------------------------------------------------- measurements

_MEASUREMENT_FIELDS_SQL = r"""
SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM measurement_lines
"""

MEASUREMENT_RECORDS_SQL = rf"""
SELECT
  CASE WHEN regexp_full_match(f[4], '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
       THEN TRY_CAST(f[4] AS DOUBLE) END AS value,
  f[30] AS k1, f[31] AS k2, f[32] AS k3, f[33] AS k4, f[-1] AS flag
FROM ({_MEASUREMENT_FIELDS_SQL}) s
"""

UNFLAGGED_MEASUREMENTS_SQL = f"""
SELECT k1, k2, k3, k4, value FROM ({MEASUREMENT_RECORDS_SQL}) m WHERE flag = 'false'
"""

MEAN_MEASURE_BY_KEYS_SQL = f"""
SELECT k1, k2, k3, k4, avg(value) AS mean FROM ({UNFLAGGED_MEASUREMENTS_SQL}) u
WHERE value IS NOT NULL AND k1 IS NOT NULL AND k2 IS NOT NULL AND k3 IS NOT NULL AND k4 IS NOT NULL
GROUP BY k1, k2, k3, k4
"""


def measurement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement lines as ``value, k1..k4, flag`` by field position."""
    return parse_positional(read_table(spark, data_dir, "measurement_lines"), MEASUREMENT_LAYOUT)


def unflagged_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows whose flag is exactly ``false``."""
    return ops.flagged_rows(measurement_records(spark, data_dir), "flag", "false",
                            ["k1", "k2", "k3", "k4", "value"])


def mean_measure_by_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean measure per four-field key, written as ``k1,k2,k3,k4<TAB>mean``."""
    result = ops.mean_by_keys(unflagged_measurements(spark, data_dir))
    out = output_folder(spark, "mean_measure_by_keys", out_dir)
    keys = ["k1", "k2", "k3", "k4"]
    return sinks.save_with_text(result, out, lambda df, path: sinks.write_key_value_text(df, keys, "mean", path))


# ------------------------------------------------------------------ songs

_JAVA_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

SONG_RECORDS_SQL = rf"""
SELECT
  {_JAVA_TRIM.format(x='f[1]')} AS title,
  {_JAVA_TRIM.format(x='f[3]')} AS artist,
  {_JAVA_TRIM.format(x='f[4]')} AS duration_text,
  CASE WHEN regexp_full_match({_JAVA_TRIM.format(x='f[4]')}, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
       THEN TRY_CAST({_JAVA_TRIM.format(x='f[4]')} AS DOUBLE) END AS duration,
  {_JAVA_TRIM.format(x='f[166]')} AS year_text
FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM song_lines) s
"""

SONGS_2000_TO_2010_SQL = f"""
SELECT title, artist, duration_text AS duration FROM ({SONG_RECORDS_SQL}) s
WHERE regexp_full_match(year_text, '[0-9]{{4}}') AND CAST(year_text AS INTEGER) BETWEEN 2000 AND 2010
"""

LONGEST_SONG_PER_ARTIST_SQL = f"""
SELECT artist, max(duration) AS max_duration,
  CASE WHEN substr(lower(artist), 1, 1) >= 'u' THEN 4
       WHEN substr(lower(artist), 1, 1) >= 'p' THEN 3
       WHEN substr(lower(artist), 1, 1) >= 'k' THEN 2
       WHEN substr(lower(artist), 1, 1) >= 'f' THEN 1
       ELSE 0 END AS bucket
FROM ({SONG_RECORDS_SQL}) s
WHERE artist IS NOT NULL AND duration IS NOT NULL
GROUP BY artist
"""


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song lines as ``title, artist, duration_text, duration, year_text``."""
    return parse_positional(read_table(spark, data_dir, "song_lines"), SONG_LAYOUT)


def songs_2000_to_2010(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Songs released 2000-2010, written as CSV (a map-only job)."""
    result = ops.songs_in_years(song_records(spark, data_dir))
    out = output_folder(spark, "songs_2000_to_2010", out_dir)
    return sinks.save_with_text(result, out, sinks.write_delimited)


def longest_song_per_artist_ranges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Longest song per artist, written in five alphabetical range folders,
    each sorted by artist; returns the rows with their bucket."""
    result = ops.max_duration_by_artist(song_records(spark, data_dir))
    out = output_folder(spark, "longest_song_per_artist_ranges", out_dir)
    sinks.write_alpha_ranges(result, "artist", out)
    saved = spark.read.schema("artist string, max_duration double, bucket int").parquet(out)
    return saved.select("artist", "max_duration", "bucket")
