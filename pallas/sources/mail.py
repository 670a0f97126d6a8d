"""Mail folders: one file per message under ``<root>/<owner>/...``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallas.sources.text import MAX_FILE_AGE


def _with_path(df: DataFrame) -> DataFrame:
    # Spark reports paths with %-escapes, in which a plus sign stands for itself.
    escaped = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return df.select(F.url_decode(escaped).alias("path"), F.col("value").alias("raw"))


def read_mailboxes(spark: SparkSession, root: str) -> DataFrame:
    """One ``(path, raw)`` row per file, the whole file as one string.

    Files are found recursively; Spark skips names starting with ``_`` or
    ``.``.  Pass the result to :func:`pallas.operators.mail.parse_mail_fields`.
    """
    df = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return _with_path(df)


def stream_mailboxes(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as :func:`read_mailboxes`, as a stream of newly added files."""
    reader = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_path(reader.text(root, wholetext=True))
