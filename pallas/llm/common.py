"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import pallas


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session found it,
    whatever folder the program was started in.  Machines that can't see that
    folder need the package installed or sent with ``--py-files``."""
    folder = str(Path(pallas.__file__).resolve().parent.parent)
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if folder not in paths.split(":"):
        spark.sparkContext.environment["PYTHONPATH"] = f"{folder}:{paths}".rstrip(":")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or the first of ``base_2``, ``base_3``... that ``df`` lacks
    (column names are compared without case, as Spark does)."""
    taken = {c.lower() for c in df.columns}
    name, n = base, 1
    while name.lower() in taken:
        n += 1
        name = f"{base}_{n}"
    return name


def fold_of(doc_id: Column, folds: int) -> Column:
    """Stable fold 0..folds-1 of a document: CRC-32 of its id as text; a
    missing id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def row_key(doc_id: Column, text: Column) -> Column:
    """64-bit identity of a document row; rows that agree in id and text share it."""
    return F.xxhash64(doc_id, text)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let every query in this block drop its shuffle files when it ends, instead
    of at some later garbage collection.  For steps that write their result."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
