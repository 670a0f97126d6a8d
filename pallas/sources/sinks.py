"""Writers for job results, and readers that load those outputs back.

Writers never delete: each writes a folder that must not exist yet.  A table
that a rerun should replace is kept as versions, ``<table>/version=<v>`` folders
with increasing names.  A stopped job can leave part of a version behind, so
each version is recorded, in a row of its own, once it is complete; readers take
the newest recorded one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version_folder(table_dir: str) -> str:
    """A new, later-sorting ``version=`` folder name under ``table_dir``."""
    return f"{table_dir.rstrip('/')}/version=v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def write_table_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the newest version of the Parquet table at
    ``table_dir`` and return the version's folder."""
    path = new_version_folder(table_dir)
    df.write.parquet(path)
    record_complete(df.sparkSession, table_dir, "versions", version=path.rsplit("=", 1)[1])
    return path


def record_complete(spark: SparkSession, table_dir: str, log: str, **values) -> None:
    """Append one row to a log of complete writes, as a single file."""
    row = spark.range(0, 1, 1, 1).select(*[F.lit(v).alias(k) for k, v in values.items()])
    row.write.mode("append").parquet(complete_writes(table_dir, log))


def complete_writes(table_dir: str, log: str) -> str:
    return f"{table_dir.rstrip('/')}/_complete/{log}"


def read_latest_version(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of a table written by
    :func:`write_table_version`; only that version's files are opened."""
    latest = spark.read.parquet(complete_writes(table_dir, "versions")).agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{table_dir.rstrip('/')}/version={latest}")


def save_with_text(df: DataFrame, path: str, write_text: Callable[[DataFrame, str], None]) -> DataFrame:
    """Write a job's result to ``path/table`` (Parquet) and, from there, to
    ``path/text`` with ``write_text``.  Returns the Parquet copy: text can't tell
    every value apart from another."""
    df.write.parquet(f"{path}/table")
    saved = df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")
    write_text(saved, f"{path}/text")
    return saved


# Null marker in delimited output, so that nulls and empty strings survive
# a round trip as themselves.
NULL_MARKER = "\\N"


def _csv_options(sep: str, header: bool) -> dict[str, str]:
    return {
        "sep": sep,
        "header": str(header).lower(),
        "escape": '"',
        "nullValue": NULL_MARKER,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
    }


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write a DataFrame as delimited text (CSV by default)."""
    df.write.options(**_csv_options(sep, header)).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read back what :func:`write_delimited` wrote, with a declared schema."""
    return spark.read.schema(schema).options(**_csv_options(sep, header)).option("emptyValue", "").csv(path)


def write_key_value_text(
    df: DataFrame, keys: list[str], value: str, path: str, key_sep: str = ","
) -> None:
    """Write ``k1<key_sep>k2...<TAB>value`` lines, one per row."""
    key = F.concat_ws(key_sep, *[F.col(k).cast("string") for k in keys])
    line = F.concat_ws("\t", key, F.coalesce(F.col(value).cast("string"), F.lit("")))
    df.select(line.alias("value")).write.text(path)


def read_key_value_text(
    spark: SparkSession,
    path: str,
    keys: list[tuple[str, str]],
    value: tuple[str, str],
    key_sep: str = ",",
) -> DataFrame:
    """Parse ``key<TAB>value`` lines written by :func:`write_key_value_text`.

    ``keys`` and ``value`` are ``(name, type)`` pairs.  A key is split on
    ``key_sep`` into at most ``len(keys)`` parts, so the last key may itself
    contain the separator.
    """
    lines = spark.read.text(path)
    kv = F.split(F.col("value"), "\t", 2)
    key_parts = F.split(F.get(kv, 0), _regex_literal(key_sep), len(keys))
    cols: list[Column] = [F.get(key_parts, i).try_cast(t).alias(n) for i, (n, t) in enumerate(keys)]
    raw_value = F.get(kv, 1)
    cols.append(F.when(raw_value != "", raw_value).try_cast(value[1]).alias(value[0]))
    return lines.select(*cols)


def _regex_literal(s: str) -> str:
    return "".join("\\" + c if c in ".^$|?*+()[]{}\\" else c for c in s)


def alpha_bucket(key: Column, bounds: str = "fkpu") -> Column:
    """Bucket by the first character of the lower-cased key, by code point.

    With the default bounds: below 'f' -> 0, 'f'..'j' -> 1, 'k'..'o' -> 2,
    'p'..'t' -> 3, 'u' and above -> 4.  Digits land in 0, accented letters in
    the last bucket, and an empty key in 0.
    """
    first = F.substring(F.lower(key), 1, 1)
    bucket = F.lit(0)
    for i, b in enumerate(bounds, start=1):
        bucket = F.when(first >= F.lit(b), F.lit(i)).otherwise(bucket)
    return bucket.cast("int")


def write_alpha_ranges(
    df: DataFrame, key: str, path: str, bounds: str = "fkpu", files_per_bucket: int | None = None
) -> None:
    """Write rows into one folder per alphabetical range, sorted by ``key``.

    Rows are range-partitioned on ``(bucket, key)``, so a large bucket is
    written by several tasks whose files, taken in part-number order, are
    sorted by ``key`` (binary, case-sensitive) within the bucket folder.
    """
    n_parts = files_per_bucket or max(1, df.sparkSession.sparkContext.defaultParallelism)
    out = df.withColumn("bucket", alpha_bucket(F.col(key), bounds))
    (
        out.repartitionByRange(n_parts, "bucket", key)
        .sortWithinPartitions("bucket", key)
        .write.partitionBy("bucket")
        .parquet(path)
    )


def write_mail_table(table: DataFrame, table_dir: str) -> str:
    """Write the keyed mail table (``row_key``, ``employee``, ``email``) as
    the newest version under ``table_dir``; readers of the newest version see
    the same keys after a rerun, with no duplicates."""
    return write_table_version(table, table_dir)
