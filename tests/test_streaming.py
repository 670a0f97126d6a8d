"""Streaming jobs: the final table equals the batch answer, whatever the
batching, and a restart neither loses nor double counts input."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from comparison import assert_same_rows, duck
from pyspark.sql import functions as F

from pallas.plans import incidents, mail, payments, ratings, records
from pallas.streaming import jobs

CASES = [
    (jobs.streaming_max_temperature_by_year, "weather_lines", records.MAX_TEMPERATURE_BY_YEAR_SQL, True),
    (jobs.streaming_movie_rating_stats, "rating_lines", ratings.MOVIE_RATING_STATS_SQL, False),
    (jobs.streaming_out_degree, "payments", payments.OUT_DEGREE_SQL, True),
    (jobs.streaming_emoji_counts, "payments", payments.EMOJI_COUNTS_SQL, True),
    (jobs.streaming_weekly_beat_counts, "incidents", incidents.WEEKLY_BEAT_COUNTS_SQL, True),
    (jobs.incremental_mail_load, "mail_files", mail.PARSE_MAIL_FIELDS_SQL, True),
    (jobs.streaming_payment_sessions, "payments", payments.PAYMENT_SESSIONS_SQL, True),
    (jobs.streaming_quick_returns, "payments", payments.QUICK_RETURNS_SQL, True),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,table,sql,repeats_ignored", CASES, ids=IDS)
def test_one_run_equals_batch(spark, odd_dir, tmp_path, job, table, sql, repeats_ignored):
    result = job(spark, odd_dir, state_dir=str(tmp_path / "state"))
    assert_same_rows(result, duck(odd_dir), sql)


def _split_table(src_dir, table, dest_dir, parts):
    """Copy one table into a folder of ``parts`` files, rows in reverse order
    so that later versions of a record tend to arrive first."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    data = data.take(pa.array(range(data.num_rows - 1, -1, -1)))
    folder = os.path.join(dest_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = (data.num_rows + parts - 1) // parts
    chunks = [data.slice(i * size, size) for i in range(parts)]
    return folder, chunks


@pytest.mark.parametrize("job,table,sql,repeats_ignored", CASES, ids=IDS)
def test_restart_resumes_without_double_counting(spark, odd_dir, tmp_path, job, table, sql, repeats_ignored):
    data_dir = str(tmp_path / "data")
    state = str(tmp_path / "state")
    folder, chunks = _split_table(odd_dir, table, data_dir, 3)
    pq.write_table(chunks[0], os.path.join(folder, "part-0.parquet"))
    job(spark, data_dir, state_dir=state, max_files_per_trigger=1)
    pq.write_table(chunks[1], os.path.join(folder, "part-1.parquet"))
    pq.write_table(chunks[2], os.path.join(folder, "part-2.parquet"))
    job(spark, data_dir, state_dir=state, max_files_per_trigger=1)
    if repeats_ignored:
        # The first file delivered again under another name.
        pq.write_table(chunks[0], os.path.join(folder, "part-3.parquet"))
    result = job(spark, data_dir, state_dir=state, max_files_per_trigger=1)
    assert_same_rows(result, duck(odd_dir), sql)


def test_long_running_query_keeps_table_current(spark, odd_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    state = str(tmp_path / "state")
    folder, chunks = _split_table(odd_dir, "payments", data_dir, 2)
    pq.write_table(chunks[0], os.path.join(folder, "part-0.parquet"))
    jobs.streaming_out_degree(spark, data_dir, state_dir=state, processing_time="1 second")
    try:
        assert len(spark.streams.active) == 1
        pq.write_table(chunks[1], os.path.join(folder, "part-1.parquet"))
        spark.streams.active[0].processAllAvailable()
        assert jobs.compact_result(spark, "streaming_out_degree", state) is not None
        assert_same_rows(jobs.read_result(spark, "streaming_out_degree", state), duck(odd_dir),
                         payments.OUT_DEGREE_SQL)
    finally:
        for q in spark.streams.active:
            q.stop()


def test_old_files_delivered_late_still_count(spark, odd_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    state = str(tmp_path / "state")
    folder, chunks = _split_table(odd_dir, "rating_lines", data_dir, 2)
    pq.write_table(chunks[0], os.path.join(folder, "part-0.parquet"))
    jobs.streaming_movie_rating_stats(spark, data_dir, state_dir=state)
    late = os.path.join(folder, "part-1.parquet")
    pq.write_table(chunks[1], late)
    os.utime(late, (86400 * 365, 86400 * 365))  # an export written long ago
    result = jobs.streaming_movie_rating_stats(spark, data_dir, state_dir=state)
    assert_same_rows(result, duck(odd_dir), ratings.MOVIE_RATING_STATS_SQL)


@pytest.mark.parametrize("job,table,sql", [
    (jobs.streaming_max_temperature_by_year, "weather_lines", records.MAX_TEMPERATURE_BY_YEAR_SQL),
    (jobs.streaming_movie_rating_stats, "rating_lines", ratings.MOVIE_RATING_STATS_SQL),
], ids=["weather", "ratings"])
def test_streams_of_raw_text_files(spark, odd_dir, tmp_path, job, table, sql):
    from pallas.sources.text import stream_lines
    folder = tmp_path / "incoming"
    folder.mkdir()
    lines = pq.read_table(os.path.join(odd_dir, f"{table}.parquet")).column("line").to_pylist()
    half = len(lines) // 2
    (folder / "part-0.txt").write_text("\n".join(lines[:half]) + "\n")
    state = str(tmp_path / "state")
    job(spark, str(tmp_path), state_dir=state, source=stream_lines(spark, str(folder)))
    (folder / "part-1.txt").write_text("\n".join(lines[half:]) + "\n")
    result = job(spark, str(tmp_path), state_dir=state, source=stream_lines(spark, str(folder)))
    assert_same_rows(result, duck(odd_dir), sql)


def test_incremental_mail_load_from_a_mail_folder(spark, odd_dir, tmp_path):
    from pallas.sources.mail import stream_mailboxes
    root = tmp_path / "landing"
    files = pq.read_table(os.path.join(odd_dir, "mail_files.parquet")).to_pylist()
    for f in files:
        target = root / f["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(f["raw"].encode("utf-8"))
    result = jobs.incremental_mail_load(spark, str(tmp_path), state_dir=str(tmp_path / "state"),
                                        source=stream_mailboxes(spark, str(root)))
    def key(row):
        return tuple((v is None, v or "") for v in row)

    got = sorted((tuple(r)[1:] for r in result.collect()), key=key)
    sql = f"SELECT * EXCLUDE (path) FROM ({mail.PARSE_MAIL_FIELDS_SQL}) p"
    want = sorted((tuple(r) for r in duck(odd_dir).execute(sql).fetchall()), key=key)
    assert len(got) == len(files) and got == want


def test_old_payments_are_forgotten(spark, tmp_path):
    # Made-up payments: a1 comes back in time, c1 arrives long after its day.
    columns = "story_id string, user1 bigint, user2 bigint, datetime string"
    days = [
        [("a1", 1, 2, "2015-01-01 00:00:00"), ("a1", 1, 2, "2015-01-01 00:00:00"), ("a2", 2, 1, "2015-01-02 00:00:00")],
        [("b1", 3, 4, "2015-03-01 00:00:00")],
        [("b2", 4, 3, "2015-03-01 12:00:00")],
        [("c1", 2, 1, "2015-01-01 06:00:00"), ("b3", 4, 3, "2015-03-01 12:00:00"), ("d1", 5, 5, "2015-03-01 12:00:00")],
    ]
    folder = tmp_path / "data" / "payments.parquet"
    for rows in days:
        day = spark.createDataFrame(rows, columns).withColumn("datetime", F.col("datetime").cast("timestamp_ntz"))
        day.coalesce(1).write.mode("append").parquet(str(folder))
        found = jobs.streaming_quick_returns(spark, str(tmp_path / "data"), str(tmp_path / "state"), max_lateness="10 days")
    assert sorted((r.story_id, r.return_story_id) for r in found.collect()) == [("a1", "a2"), ("b1", "b2")]


def test_copies_of_payments_add_no_returns_and_no_shuffle(spark, tmp_path):
    # Made-up payments: both files hold all of them, the first one twice.
    rows = [("a1", 1, 2, "2015-01-01 00:00:00"), ("a2", 2, 1, "2015-01-01 09:00:00"), ("a3", 2, 1, "2015-01-01 09:00:00"),
            ("a4", 1, 2, "2015-01-01 10:00:00"), ("b1", 3, 3, "2015-01-01 00:00:00"), ("b2", 3, None, "2015-01-01 00:00:00")]
    days = spark.createDataFrame(rows + rows[:1], "story_id string, user1 bigint, user2 bigint, datetime string")
    days = days.withColumn("datetime", F.col("datetime").cast("timestamp_ntz"))
    for _ in range(2):
        days.coalesce(1).write.mode("append").parquet(str(tmp_path / "data" / "payments.parquet"))
        found = jobs.streaming_quick_returns(spark, str(tmp_path / "data"), str(tmp_path / "state"))
        assert sorted((r.story_id, r.return_story_id) for r in found.collect()) == [("a1", "a2"), ("a2", "a4"), ("a3", "a4")]
    # Only the join keeps state, so payments are shuffled once for each of its sides.
    assert [f.name for f in (tmp_path / "state" / "checkpoint" / "state").iterdir() if f.is_dir() and f.name.isdigit()] == ["0"]
