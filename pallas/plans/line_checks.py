"""Check of the raw line tables before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallas.plans._io import output_folder
from pallas.sources import text
from pallas.sources.tables import read_table

#: Parser of each table of lines, and the fields that every good line has.
CHECKS = {
    "weather_lines": (text.parse_fixed_width, {}, ["year", "temp", "quality"]),
    "measurement_lines": (text.parse_positional, {"layout": text.MEASUREMENT_LAYOUT}, ["value", "k1", "k2", "k3", "k4", "flag"]),
    "unigram_lines": (text.parse_ngram_lines, {"n": 1, "corpus": "unigram"}, ["year", "occurrences", "volumes"]),
    "bigram_lines": (text.parse_ngram_lines, {"n": 2, "corpus": "bigram"}, ["year", "occurrences", "volumes"]),
    "song_lines": (text.parse_positional, {"layout": text.SONG_LAYOUT}, ["title", "artist", "duration", "year_text"]),
    "rating_lines": (text.parse_rating_lines, {}, ["user_id", "movie_id", "rating", "rated_at"]),
}


def check_lines(lines: DataFrame, source: str) -> DataFrame:
    """(source, line, bad_fields) for every line of a table in :data:`CHECKS`;
    ``bad_fields`` lists the fields that can't be read, and is empty if all can."""
    parse, options, fields = CHECKS[source]
    bad = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    return parse(lines, keep=["line"], **options).select(F.lit(source).alias("source"), "line", bad.alias("bad_fields"))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               strict: bool = False) -> DataFrame:
    """Set aside every line that can't be read in full.

    Writes the malformed lines to ``quarantined`` (one row per source and line,
    with its unreadable fields and number of occurrences) and the others to
    ``accepted/source=<table>``; returns the former.  In strict mode one malformed
    line raises ``ValueError``, and nothing is written.
    """
    checked = reduce(DataFrame.unionByName, [check_lines(read_table(spark, data_dir, t), t) for t in CHECKS])
    malformed = checked.filter("bad_fields != ''")
    if strict and (first := malformed.first()):
        raise ValueError(f"{first['source']}: can't read {first['bad_fields']} of the line {first['line']!r}")
    out = output_folder(spark, "line_checks", out_dir)
    counted = malformed.groupBy("source", "line", "bad_fields").agg(F.count(F.lit(1)).alias("n"))
    counted.write.parquet(f"{out}/quarantined")
    checked.filter("bad_fields = ''").select("source", "line").write.partitionBy("source").parquet(f"{out}/accepted")
    return spark.read.schema(counted.schema).parquet(f"{out}/quarantined")
