"""CSV sources with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header; types are inferred when no schema is given.

    Doubled quotes inside quoted fields are unescaped (``escape='"'``).
    Inference reads the data an extra time and turns text such as ``0921``
    into numbers, so production jobs should pass a schema.
    """
    reader = spark.read.option("header", "true").option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Quoted CSV with every column as text.

    Empty fields become ``''`` rather than null, and rows that repeat the
    header (as concatenated exports do) are dropped.
    """
    df = spark.read.option("header", "true").option("escape", '"').csv(path)
    df = df.fillna("")
    header_row = None
    for c in df.columns:
        cond = F.col(c) == F.lit(c)
        header_row = cond if header_row is None else header_row & cond
    return df.filter(~header_row) if header_row is not None else df


def read_quoted_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed rows of comma-separated exports whose quoted fields may hold anything.

    Fields in double quotes keep commas, doubled quotes, backslashes, white space
    and line breaks as they are.  Empty fields become null, and every record that
    equals the header is dropped, wherever it stands.  As a record can span lines,
    a file is read by one task: exports should come as many files.
    """
    columns = StructType.fromDDL(schema).fields
    text = StructType([StructField(c.name, StringType()) for c in columns])
    rows = spark.read.schema(text).options(
        multiLine="true", escape='"', lineSep="\n", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
    last = columns[-1].name
    rows = rows.withColumn(last, F.regexp_replace(last, r"\r\z", ""))  # of files with CRLF line ends
    names = F.struct(*[F.lit(c.name) for c in columns])
    rows = rows.filter(~F.struct(*text.names).eqNullSafe(names))
    return rows.select(*[F.nullif(F.col(c.name), F.lit("")).try_cast(c.dataType).alias(c.name) for c in columns])
