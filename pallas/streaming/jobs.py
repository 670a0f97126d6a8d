"""Streaming jobs that keep result tables current while input arrives.

Each job reads a table folder as a stream of files, keeps its operator state
in a checkpoint, and maintains a result table (see
:mod:`pallas.streaming.result_table`).  ``state_dir`` holds both; the
default is a fresh folder under the session's shared storage root.  Calling
a job again with the same ``state_dir`` resumes it: files already consumed
are not read again, and new ones update the table.  By default each call
processes what is available and returns the current table; with
``processing_time`` the query keeps running on that trigger after the
available input is processed (find it in ``spark.streams.active``), and
:func:`read_result` reads the table as it is at any later moment.  Instead
of a table folder, ``source`` may be any stream with the table's columns,
for example raw text files arriving in a folder via
:func:`pallas.sources.text.stream_lines` (a ``line`` column) or mail files
via :func:`pallas.sources.mail.stream_mailboxes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallas.functions.calendar import iso_week, iso_week_year, parse_12h_timestamp, wall_micros
from pallas.operators import graph as g
from pallas.operators import mail as mail_ops
from pallas.operators import memos as memo_ops
from pallas.operators import records as rec_ops
from pallas.operators.incidents import usable_beat
from pallas.operators.payment_times import payment_sessions
from pallas.session import run_folder
from pallas.sources.tables import stream_table
from pallas.sources.text import WEATHER_LAYOUT, parse_fixed_width, parse_rating_lines
from pallas.streaming.result_table import ResultTable, run_available


def _folders(spark: SparkSession, job: str, state_dir: str | None) -> tuple[str, str]:
    root = (state_dir or run_folder(spark, job)).rstrip("/")
    return f"{root}/checkpoint", f"{root}/table"


# Key columns, log mode and schema of each job's result table.
RESULT_TABLES = {
    "streaming_max_temperature_by_year": (["year"], "replace", "year int, max_temp int"),
    "streaming_movie_rating_stats": (["movie_id"], "replace", "movie_id int, frequency bigint, score double"),
    "streaming_out_degree": (["node"], "replace", "node bigint, degree bigint"),
    "streaming_emoji_counts": (["emoji"], "replace", "emoji string, n bigint"),
    "streaming_weekly_beat_counts": (["id"], "replace", "id bigint, beat string, week_year int, week int"),
    "incremental_mail_load": (["path"], "replace",
                              "path string, owner string, message_id string, mail_date string, month string, "
                              "sender_address string, send_to string, body string"),
    "streaming_payment_sessions": (["story_id"], "replace",
                                   "story_id string, user1 bigint, user2 bigint, datetime timestamp_ntz"),
    "streaming_quick_returns": (["story_id", "return_story_id"], "replace",
                                "story_id string, user1 bigint, user2 bigint, datetime timestamp_ntz, "
                                "returned_at timestamp_ntz, return_story_id string"),
}


def _result_table(job: str, path: str) -> ResultTable:
    keys, mode, schema = RESULT_TABLES[job]
    return ResultTable(path, keys, mode, schema)


def read_result(spark: SparkSession, job: str, state_dir: str) -> DataFrame:
    """The result table of a streaming job as it is now (for example while a
    long-running query started with ``processing_time`` keeps it current)."""
    table = _result_table(job, f"{state_dir.rstrip('/')}/table").read(spark)
    if job == "streaming_weekly_beat_counts":
        return _count_cells(table)
    if job == "streaming_payment_sessions":
        return payment_sessions(table)
    if job == "streaming_quick_returns":
        return _first_returns(table)
    return table


def compact_result(spark: SparkSession, job: str, state_dir: str) -> int | None:
    """Snapshot a streaming job's result table so later reads start from it
    (safe while the query runs; returns the last batch id included)."""
    return _result_table(job, f"{state_dir.rstrip('/')}/table").compact(spark)


def streaming_max_temperature_by_year(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                      max_files_per_trigger: int | None = None,
                                      processing_time: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Per-year maximum of valid temperatures over a stream of weather lines.

    A streaming aggregation in update mode: each batch records the new
    maximum of the years it touched.  Maxima ignore repeats, and the state
    store restores them exactly after a restart.
    """
    checkpoint, path = _folders(spark, "streaming_max_temperature_by_year", state_dir)
    lines = source if source is not None else stream_table(spark, data_dir, "weather_lines", max_files_per_trigger)
    agg = rec_ops.max_temperature_by_year(rec_ops.valid_readings(parse_fixed_width(lines, WEATHER_LAYOUT)))
    table = _result_table("streaming_max_temperature_by_year", path)
    run_available(agg, table, checkpoint, processing_time=processing_time)
    return table.read(spark).select("year", "max_temp")


def streaming_movie_rating_stats(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 processing_time: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Per-movie rating count and mean over a stream of rating lines.

    Every line counts (as a load would append it); the state store keeps the
    running count, sum and non-null count per movie.
    """
    checkpoint, path = _folders(spark, "streaming_movie_rating_stats", state_dir)
    lines = source if source is not None else stream_table(spark, data_dir, "rating_lines", max_files_per_trigger)
    agg = (
        parse_rating_lines(lines).filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("frequency"), F.avg(F.col("rating").cast("double")).alias("score"))
    )
    table = _result_table("streaming_movie_rating_stats", path)
    run_available(agg, table, checkpoint, processing_time=processing_time)
    return table.read(spark).select("movie_id", "frequency", "score")


def streaming_out_degree(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         processing_time: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Distinct payees per payer over a stream of payments.

    The stream keeps the set of seen (payer, payee) pairs as de-duplication
    state, so a repeated or re-delivered payment never adds to a degree; the
    degree itself is a count of new pairs per payer.
    """
    checkpoint, path = _folders(spark, "streaming_out_degree", state_dir)
    payments = source if source is not None else stream_table(spark, data_dir, "payments", max_files_per_trigger)
    pairs = g.payment_edges(payments).select("src", "dst").dropDuplicates(["src", "dst"])
    agg = pairs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    table = _result_table("streaming_out_degree", path)
    run_available(agg, table, checkpoint, processing_time=processing_time)
    return table.read(spark).select("node", "degree")


def streaming_emoji_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Total emoji occurrences over a stream of payments, each transaction
    (story id) counted once across all batches and restarts."""
    checkpoint, path = _folders(spark, "streaming_emoji_counts", state_dir)
    payments = source if source is not None else stream_table(spark, data_dir, "payments", max_files_per_trigger)
    once = payments.select("story_id", "description").dropDuplicates(["story_id"])
    agg = memo_ops.emoji_counts(memo_ops.extract_emoji(once))
    table = _result_table("streaming_emoji_counts", path)
    run_available(agg, table, checkpoint, processing_time=processing_time)
    return table.read(spark).select("emoji", "n")


# ------------------------------------------------------------------ upserts


def _count_cells(reports: DataFrame) -> DataFrame:
    """Reports per beat and week, from rows that hold one report each."""
    placed = reports.filter(F.col("week").isNotNull())
    return placed.groupBy("beat", "week_year", "week").agg(F.count(F.lit(1)).alias("n"))


def streaming_weekly_beat_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 processing_time: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Weekly per-beat counts of current reports over a stream of exports.

    A streaming aggregation keyed by report id keeps the version with the
    latest update time, and the result table holds the beat and week of each
    report; reading the table counts them.  So a re-exported version moves its
    report between cells, repeats change nothing, late reports still count, and
    neither the order of arrival nor the clock matters.
    """
    checkpoint, path = _folders(spark, "streaming_weekly_beat_counts", state_dir)
    incidents = source if source is not None else stream_table(spark, data_dir, "incidents", max_files_per_trigger)
    ts = parse_12h_timestamp(F.col("date"))
    updated = parse_12h_timestamp(F.col("updated_on"))
    usable = usable_beat(F.col("beat")) & ts.isNotNull()
    version = F.struct(
        updated.isNotNull().alias("dated"),
        updated.alias("updated"),
        F.when(usable, F.col("beat")).alias("beat"),
        F.when(usable, iso_week_year(ts)).alias("week_year"),
        F.when(usable, iso_week(ts)).alias("week"),
    )
    reports = incidents.groupBy("id").agg(F.max(version).alias("v")).select("id", "v.beat", "v.week_year", "v.week")
    table = _result_table("streaming_weekly_beat_counts", path)
    run_available(reports, table, checkpoint, processing_time=processing_time)
    return _count_cells(table.read(spark))


def incremental_mail_load(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          processing_time: str | None = None,
        source: DataFrame | None = None) -> DataFrame:
    """Parse newly arriving mail files into the mail table, one row per path.

    Parsing is stateless; the table is keyed by path, so a re-delivered file
    replaces its own row and a restart resumes from the last committed batch.
    """
    checkpoint, path = _folders(spark, "incremental_mail_load", state_dir)
    files = source if source is not None else stream_table(spark, data_dir, "mail_files", max_files_per_trigger)
    parsed = mail_ops.parse_mail_fields(files)
    table = _result_table("incremental_mail_load", path)
    run_available(parsed, table, checkpoint, output_mode="append", processing_time=processing_time)
    return table.read(spark).select(
        "path", "owner", "message_id", "mail_date", "month", "sender_address", "send_to", "body"
    )


def streaming_payment_sessions(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               processing_time: str | None = None,
        source: DataFrame | None = None, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Bursts of payments of each payer over a stream of payments.

    A late payment can join two bursts into one at any time, so the result table
    holds the payments, one row each, and reading it puts them in order.
    """
    checkpoint, path = _folders(spark, "streaming_payment_sessions", state_dir)
    payments = source if source is not None else stream_table(spark, data_dir, "payments", max_files_per_trigger)
    table = _result_table("streaming_payment_sessions", path)
    run_available(payments.select("story_id", "user1", "user2", "datetime"), table, checkpoint,
                  output_mode="append", processing_time=processing_time)
    return payment_sessions(table.read(spark), gap_seconds)


def _first_returns(matches: DataFrame) -> DataFrame:
    """Of all returns of a payment the earliest (at one time, the smallest id)."""
    first = F.min(F.struct("returned_at", "return_story_id")).alias("r")
    return matches.groupBy("story_id", "user1", "user2", "datetime").agg(first).select(
        "story_id", "user1", "user2", "datetime", "r.returned_at", "r.return_story_id"
    )


def streaming_quick_returns(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            processing_time: str | None = None,
        source: DataFrame | None = None, max_lateness: str | None = None) -> DataFrame:
    """Payments that come back within 24 hours, over a stream of payments.

    The stream is joined with itself.  A copy of a transaction takes state like any
    payment but only finds the same matches again, and the result table holds each
    match once.  Without ``max_lateness`` every payment is kept as state, since its
    return may still arrive.  With it (for example ``"30 days"``) payments that far
    behind the newest one are forgotten once nothing can match them, and later ones
    may be missed.
    """
    checkpoint, path = _folders(spark, "streaming_quick_returns", state_dir)
    payments = source if source is not None else stream_table(spark, data_dir, "payments", max_files_per_trigger)
    # Watermarks need instants: wall-clock times are taken as those of UTC.
    at = F.timestamp_micros(wall_micros(F.col("datetime"))).alias("at")
    payments = payments.select("story_id", "user1", "user2", "datetime", at).where("user1 != user2")
    if max_lateness:
        payments = payments.withWatermark("at", max_lateness)
    returns = payments.select(
        F.col("story_id").alias("return_story_id"), F.col("user1").alias("from_user"), F.col("user2").alias("to_user"),
        F.col("datetime").alias("returned_at"), F.col("at").alias("back_at"),
    )
    matches = payments.join(returns, F.expr(
        "user1 = to_user and user2 = from_user and back_at > at and back_at <= at + interval 24 hours"
    )).drop("from_user", "to_user", "at", "back_at")
    table = _result_table("streaming_quick_returns", path)
    run_available(matches, table, checkpoint, output_mode="append", processing_time=processing_time)
    return _first_returns(table.read(spark))
