"""Mail corpus parsing, keying and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pallas.functions.text import java_trim
from pallas.session import checkpoint


def _header(header_block: Column, name: str) -> Column:
    """Value of the first ``name:`` header at a line start, with continuation
    lines unfolded (line break plus following blanks become one space) and
    trimmed; null when absent.  Names are case-sensitive, and only LF ends a
    line.  The quantifiers are possessive, so very long lists need no stack."""
    pattern = rf"(?md)^{name}:(.*+(?:\n[ \t].*+)*+)"
    raw = F.regexp_extract(header_block, pattern, 1)
    value = java_trim(F.regexp_replace(raw, r"\n[ \t]*", " "))
    return F.when(header_block.rlike(pattern), value)


def parse_mail_fields(files: DataFrame, path: str = "path", raw: str = "raw") -> DataFrame:
    """Structured fields of raw messages, one row per file.

    CRLF line ends are read as LF.  The header block ends at the first empty
    line and the body is everything after it.  ``owner`` is the name of the
    file's parent folder; ``mail_date`` drops the weekday; ``month`` is the
    second word of ``mail_date``.
    """
    text = F.regexp_replace(F.col(raw), "\r\n", "\n")
    has_blank = F.locate("\n\n", text) > 0
    sep_at = F.locate("\n\n", text)
    header_block = F.when(has_blank, F.substring(text, F.lit(1), sep_at - 1)).otherwise(text)
    body = F.when(has_blank, F.substring(text, sep_at + 2, F.lit(2147483647))).otherwise(F.lit(""))
    message_id = F.regexp_replace(_header(F.col("_h"), "Message-ID"), r"^<|>\z", "")
    mail_date = F.regexp_replace(_header(F.col("_h"), "Date"), r"^[^,\s]+,\s*", "")
    return (
        files.select(F.col(path).alias("path"), header_block.alias("_h"), body.alias("body"))
        .select(
            "path",
            F.regexp_extract("path", r"([^/]+)/[^/]*\z", 1).alias("owner"),
            message_id.alias("message_id"),
            mail_date.alias("mail_date"),
            _header(F.col("_h"), "From").alias("sender_address"),
            _header(F.col("_h"), "To").alias("send_to"),
            "body",
        )
        .withColumn("month", F.get(F.split(F.col("mail_date"), " +"), 1))
        .select("path", "owner", "message_id", "mail_date", "month", "sender_address", "send_to", "body")
    )


def mail_contacts(parsed: DataFrame) -> DataFrame:
    """Number of distinct messages from each sender to each recipient.

    Takes the rows of :func:`parse_mail_fields`.  Files with one message id are
    one message, and a file without an id is a message of its own.  Addresses are
    compared without case; a recipient listed twice counts once.
    """
    has_id = F.coalesce(F.col("message_id"), F.lit("")) != ""
    message = F.struct(has_id.alias("has_id"), F.when(has_id, F.col("message_id")).otherwise(F.col("path")).alias("name"))
    named = parsed.select(
        message.alias("message"),
        F.lower(java_trim(F.col("sender_address"))).alias("sender"),
        F.explode(F.split("send_to", ",")).alias("recipient"),
    ).withColumn("recipient", F.lower(java_trim(F.col("recipient"))))
    named = named.filter((F.col("sender") != "") & (F.col("recipient") != "")).distinct()
    return named.groupBy("sender", "recipient").agg(F.count(F.lit(1)).alias("n_messages"))


def assign_row_keys(df: DataFrame, order=("owner", "path"), key: str = "row_key", partitions: int | None = None) -> DataFrame:
    """Gap-free keys ``1..N`` in ``order``.

    The rows are range-partitioned on the order columns (Spark samples the
    boundaries, so one large owner is spread over several tasks), sorted
    within partitions, numbered inside each partition, and checkpointed so
    the numbering is fixed.  Each partition then adds the count of rows in
    the partitions before it, taken from an array indexed by partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = checkpoint(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_pid", (F.sum("_c").over(Window.orderBy("_pid")) - F.col("_c")).alias("_off")
    ).agg(F.map_from_entries(F.collect_list(F.struct("_pid", "_off"))).alias("m"))
    # Partitions without rows have no entry; nothing looks them up.
    offsets = offsets.select(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.col("m")[i])).scalar()
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.withColumn(key, (F.get(offsets, F.col("_pid")) + within + 1).cast("bigint")).drop("_pid", "_mid")


def in_key_order(table: DataFrame, n_rows: int, key: str = "row_key", partitions: int | None = None) -> DataFrame:
    """Rows with keys ``1..n_rows`` in sorted partitions of equal key ranges.  As keys
    follow the owner, a written table has each owner in few files and row groups,
    and lookups skip the others."""
    n = partitions or int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor((F.col(key) - 1) * n / max(n_rows, 1)).cast("int")
    return table.repartitionById(n, part).sortWithinPartitions(key)


def mail_table(keyed: DataFrame) -> DataFrame:
    """Keyed table: ``row_key``, an ``employee`` family and an ``email`` family."""
    return keyed.select(
        "row_key",
        F.struct(F.col("owner").alias("name")).alias("employee"),
        F.struct("mail_date", "month", "sender_address", "send_to", "body").alias("email"),
    )


def busiest_owner(table: DataFrame) -> Column:
    """The mailbox owner with the most messages (ties: smallest name), as a
    scalar subquery; the default mailbox for lookups."""
    return (
        table.groupBy(F.col("employee.name").alias("name")).agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.desc("c"), "name").limit(1).select("name").scalar()
    )


def mail_by_owner(table: DataFrame, name=None) -> DataFrame:
    """Bodies of one owner's mail (exact, case-sensitive match)."""
    who = F.lit(name) if name is not None else busiest_owner(table)
    return table.filter(F.col("employee.name") == who).select(
        "row_key", F.col("employee.name").alias("name"), F.col("email.body").alias("body")
    )


def mail_by_month(table: DataFrame, month: str = "Feb") -> DataFrame:
    """Bodies of mail sent in a month name, any year; null never matches."""
    return table.filter(F.col("email.month") == F.lit(month)).select(
        "row_key", F.col("email.month").alias("month"), F.col("email.body").alias("body")
    )


def mail_by_owner_month(table: DataFrame, name=None, month: str = "Feb") -> DataFrame:
    """Bodies of one owner's mail in one month name."""
    who = F.lit(name) if name is not None else busiest_owner(table)
    return table.filter((F.col("employee.name") == who) & (F.col("email.month") == F.lit(month))).select(
        "row_key",
        F.col("employee.name").alias("name"),
        F.col("email.month").alias("month"),
        F.col("email.body").alias("body"),
    )
