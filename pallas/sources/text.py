"""Line-oriented text sources: fixed-width, positional and n-gram records.

Each parser takes a DataFrame with one text record per row (column ``line``),
so it works the same on ``spark.read.text`` output, on a Parquet table of
lines and on a stream of lines.  Malformed fields become null; no parser
drops or fails on a row.  ``keep`` names input columns that stay beside the
parsed ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pallas.functions.text import field, java_trim, plain_double, plain_int, split_fields

# How old (by modification time, relative to the newest file seen) a newly
# listed file may be and still be read by a stream: effectively unlimited.
MAX_FILE_AGE = "36500d"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a DataFrame of ``line`` strings (one row per line).

    Only LF ends a line; a carriage return before it stays in the text."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in a folder as a stream of ``line`` strings.

    Files are picked up whatever their modification time (the file source's
    age limit is set far out), so a late delivery of old files still counts.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).withColumnRenamed("value", "line")


# --------------------------------------------------------------------------
# Fixed width
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class FixedField:
    """A zero-based ``[start, end)`` slice of a fixed-width record.

    ``kind`` is ``"int"`` (all ASCII digits, else null) or ``"str"``.  For a
    signed integer, ``sign_at`` is the position of its sign character: only
    ``-`` negates.
    """

    name: str
    start: int
    end: int
    kind: str = "int"
    sign_at: int | None = None


# Weather observations: year [15,19), air temperature sign at 87 and
# magnitude [88,92) in tenths of a degree, quality code at 92.
WEATHER_LAYOUT = (
    FixedField("year", 15, 19),
    FixedField("temp", 88, 92, sign_at=87),
    FixedField("quality", 92, 93),
)


def _fixed_value(line: Column, f: FixedField) -> Column:
    raw = F.substring(line, f.start + 1, f.end - f.start)
    present = F.length(line) >= f.end
    if f.kind == "str":
        return F.when(present, raw)
    value = F.when(present & raw.rlike(r"^[0-9]+\z"), raw.try_cast("int"))
    if f.sign_at is not None:
        sign = F.substring(line, f.sign_at + 1, 1)
        value = F.when(sign == "-", -value).otherwise(value)
    return value


def parse_fixed_width(lines: DataFrame, layout=WEATHER_LAYOUT, line_col: str = "line", keep=()) -> DataFrame:
    """One typed row per line, by an explicit (name, position, type) layout."""
    line = F.col(line_col)
    return lines.select(*keep, *[_fixed_value(line, f).alias(f.name) for f in layout])


# --------------------------------------------------------------------------
# Positional (headerless delimited, no quoting)
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class PosField:
    """Field ``index`` of a split record (``-1`` is the last non-empty one).

    ``kind`` is ``"str"``, ``"double"`` or ``"int"``; ``trim`` applies Java's
    trim rule (every character up to U+0020) before typing.
    """

    name: str
    index: int
    kind: str = "str"
    trim: bool = False


# Measurement records: the measure in field 3, four keys in 29..32, a flag last.
MEASUREMENT_LAYOUT = (
    PosField("value", 3, "double"),
    PosField("k1", 29),
    PosField("k2", 30),
    PosField("k3", 31),
    PosField("k4", 32),
    PosField("flag", -1),
)

# Song records: title 0, artist 2, duration 3, release year 165.
SONG_LAYOUT = (
    PosField("title", 0, trim=True),
    PosField("artist", 2, trim=True),
    PosField("duration_text", 3, trim=True),
    PosField("duration", 3, "double", trim=True),
    PosField("year_text", 165, trim=True),
)


def _typed(value: Column, kind: str) -> Column:
    if kind == "double":
        return plain_double(value)
    if kind in ("int", "bigint"):
        return plain_int(value, kind)
    return value


def parse_positional(lines: DataFrame, layout, sep: str = ",", line_col: str = "line", keep=()) -> DataFrame:
    """One row per line with the named fields of a positional layout."""
    parts = split_fields(F.col(line_col), sep)
    cols = []
    for f in layout:
        value = field(parts, f.index)
        if f.trim:
            value = java_trim(value)
        cols.append(_typed(value, f.kind).alias(f.name))
    return lines.select(*keep, *cols)


# --------------------------------------------------------------------------
# N-gram counts
# --------------------------------------------------------------------------

def parse_ngram_lines(lines: DataFrame, n: int, corpus: str, line_col: str = "line", keep=()) -> DataFrame:
    """Whitespace-separated n-gram counts: ``n`` tokens, then year (kept as
    text), occurrences and volumes (null unless a plain integer)."""
    parts = F.split(F.col(line_col), r"\s+", -1)
    return lines.select(
        *keep,
        F.lit(corpus).alias("corpus"),
        F.slice(parts, 1, n).alias("tokens"),
        F.get(parts, n).alias("year"),
        plain_int(F.get(parts, n + 1), "bigint").alias("occurrences"),
        plain_int(F.get(parts, n + 2), "bigint").alias("volumes"),
    )


# --------------------------------------------------------------------------
# Tab-separated ratings
# --------------------------------------------------------------------------

def parse_rating_lines(lines: DataFrame, line_col: str = "line", keep=()) -> DataFrame:
    """``user<TAB>movie<TAB>rating<TAB>epoch-seconds`` into a typed row.

    Fields are trimmed (a trailing carriage return goes); a missing or
    non-integer field is null and the row is kept.  ``rated_at`` is the epoch
    instant as a zone-free UTC wall-clock time.
    """
    parts = F.split(F.col(line_col), "\t", -1)

    def f(i: int, dtype: str) -> Column:
        return plain_int(java_trim(F.get(parts, i)), dtype)

    return lines.select(
        *keep,
        f(0, "int").alias("user_id"),
        f(1, "int").alias("movie_id"),
        f(2, "int").alias("rating"),
        _epoch_to_ntz(f(3, "bigint")).alias("rated_at"),
    )


def _epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz`` (no session zone)."""
    in_range = seconds.between(-62135596800, 253402300799)  # years 1 .. 9999
    return F.when(in_range, F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


# --------------------------------------------------------------------------
# Typed delimited records with a declared schema
# --------------------------------------------------------------------------

def parse_delimited(lines: DataFrame, schema: str, sep: str = "\t", line_col: str = "line") -> DataFrame:
    """Split each line on ``sep`` and type the fields by a declared schema
    (DDL such as ``"a int, b string"``).  Text stays as it is.  Other fields are
    trimmed; integers must be plain integers in the range of their type and
    other types must cast cleanly, else the field is null.  Missing fields are
    null and extra fields are ignored."""
    struct = lines.sparkSession.createDataFrame([], schema).schema
    parts = F.split(F.col(line_col), "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep, -1)
    cols = []
    for i, f in enumerate(struct.fields):
        text = F.get(parts, i)
        raw = java_trim(text)
        dtype = f.dataType.simpleString()
        if dtype in ("int", "bigint", "smallint", "tinyint"):
            value = plain_int(raw, dtype)
        elif dtype == "string":
            value = text
        else:
            value = raw.try_cast(dtype)
        cols.append(value.alias(f.name))
    return lines.select(*cols)


# --------------------------------------------------------------------------
# File-path conveniences
# --------------------------------------------------------------------------

def read_fixed_width(spark: SparkSession, path: str, layout=WEATHER_LAYOUT) -> DataFrame:
    """Fixed-width text files as typed rows (see :func:`parse_fixed_width`)."""
    return parse_fixed_width(read_lines(spark, path), layout)


def read_positional(spark: SparkSession, path: str, layout, sep: str = ",") -> DataFrame:
    """Headerless delimited text files by field position (see :func:`parse_positional`)."""
    return parse_positional(read_lines(spark, path), layout, sep)


def read_ngrams(spark: SparkSession, path: str, n: int, corpus: str | None = None) -> DataFrame:
    """N-gram count files with ``n`` tokens per line (see :func:`parse_ngram_lines`)."""
    return parse_ngram_lines(read_lines(spark, path), n, corpus or f"{n}-gram")
