"""Jobs over the unigram and bigram count corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pallas.operators import ngrams as ops
from pallas.plans._io import output_folder
from pallas.plans.ratings import load_delimited_table
from pallas.plans.sql_snippets import JAVA_TRIM
from pallas.sources import sinks
from pallas.sources.tables import read_table
from pallas.sources.text import parse_ngram_lines

_INT = r"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

NGRAM_RECORDS_SQL = rf"""
SELECT 'unigram' AS corpus, f[1:1] AS tokens, f[2] AS year,
       {_INT.format(x='f[3]')} AS occurrences, {_INT.format(x='f[4]')} AS volumes
FROM (SELECT string_split_regex(line, '\s+') AS f FROM unigram_lines) u
UNION ALL
SELECT 'bigram' AS corpus, f[1:2] AS tokens, f[3] AS year,
       {_INT.format(x='f[4]')} AS occurrences, {_INT.format(x='f[5]')} AS volumes
FROM (SELECT string_split_regex(line, '\s+') AS f FROM bigram_lines) b
"""

TAGGED_NGRAMS_SQL = f"""
SELECT t.year, n.needle, t.occurrences, t.volumes
FROM (SELECT year, unnest(tokens) AS tok, occurrences, volumes
      FROM ({NGRAM_RECORDS_SQL}) r WHERE regexp_full_match(year, '[0-9]{{4}}')) t
JOIN (VALUES ('nu'), ('chi'), ('haw')) n(needle) ON contains(lower(t.tok), n.needle)
"""

OCCURRENCES_PER_VOLUME_SQL = f"""
SELECT year, needle,
       CASE WHEN sum(volumes) = 0 THEN NULL ELSE CAST(sum(occurrences) AS DOUBLE) / sum(volumes) END AS ratio
FROM ({TAGGED_NGRAMS_SQL}) t GROUP BY year, needle
"""

VOLUME_STDDEV_SQL = f"SELECT stddev_pop(volumes) AS stddev FROM ({NGRAM_RECORDS_SQL}) r"


NGRAM_SCHEMA = "ngram string, year int, occurrences bigint, volumes bigint"

_NUMBERS = [JAVA_TRIM.format(x=f"f[{i}]") for i in (2, 3, 4)]

NGRAM_TABLE_SQL = f"""
SELECT f[1] AS ngram,
       CASE WHEN regexp_full_match({_NUMBERS[0]}, '-?[0-9]+') THEN TRY_CAST({_NUMBERS[0]} AS INTEGER) END AS year,
       {_INT.format(x=_NUMBERS[1])} AS occurrences, {_INT.format(x=_NUMBERS[2])} AS volumes
FROM (SELECT string_split(line, chr(9)) AS f
      FROM (SELECT line FROM unigram_lines UNION ALL SELECT line FROM bigram_lines) l) s
"""


def load_ngram_table(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                     schema: str = NGRAM_SCHEMA, sep: str = "\t") -> DataFrame:
    """Append the lines of both corpora to one typed table, created if absent.

    Fields are split at every ``sep`` and typed by ``schema``; a field that
    doesn't fit its type is null.  Loading again repeats the rows."""
    lines = read_table(spark, data_dir, "unigram_lines").unionByName(read_table(spark, data_dir, "bigram_lines"))
    return load_delimited_table(spark, lines, table_dir or output_folder(spark, "ngram_table", None), schema, sep=sep)


def ngram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both corpora as one table of ``corpus, tokens, year, occurrences, volumes``."""
    return ops.union_ngrams(
        parse_ngram_lines(read_table(spark, data_dir, "unigram_lines"), 1, "unigram"),
        parse_ngram_lines(read_table(spark, data_dir, "bigram_lines"), 2, "bigram"),
    )


def tagged_ngrams(spark: SparkSession, data_dir: str, needles=ops.DEFAULT_NEEDLES) -> DataFrame:
    """One row per n-gram word containing a watched substring."""
    return ops.tag_substrings(ngram_records(spark, data_dir), needles)


def occurrences_per_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences per volume by year and substring, written as
    ``year,needle<TAB>ratio``."""
    result = ops.occurrences_per_volume(tagged_ngrams(spark, data_dir))
    out = output_folder(spark, "ngram_occurrences_per_volume", out_dir)
    sinks.write_key_value_text(result, ["year", "needle"], "ratio", out)
    return sinks.read_key_value_text(spark, out, [("year", "string"), ("needle", "string")], ("ratio", "double"))


def volume_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of volumes over both corpora."""
    return ops.volume_stddev(ngram_records(spark, data_dir))
