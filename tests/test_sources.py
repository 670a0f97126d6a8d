"""Round trips for the file sources and sinks, on rows the tests build."""

import os

from pyspark.sql import functions as F

from pallas.operators import mail as mail_ops
from pallas.sources import sinks
from pallas.sources.csv import read_csv, read_csv_strings
from pallas.sources.mail import read_mailboxes, stream_mailboxes
from pallas.sources.text import parse_fixed_width, read_lines


def test_csv_with_quotes_and_repeated_headers(spark, tmp_path):
    path = tmp_path / "beats.csv"
    path.write_text('beat,text\n0921,"a ""b"", c"\nbeat,text\n1334,\n')
    strings = read_csv_strings(spark, str(path)).collect()
    assert [(r.beat, r.text) for r in strings] == [("0921", 'a "b", c'), ("1334", "")]
    typed = read_csv(spark, str(path), schema="beat string, text string").filter(F.col("beat") != "beat")
    assert typed.first().beat == "0921"
    inferred = read_csv(spark, str(tmp_path / "beats.csv"))
    assert inferred.columns == ["beat", "text"]


def test_delimited_round_trip_keeps_nulls_and_empty_strings(spark, tmp_path):
    df = spark.createDataFrame([("a,b", "", 1), (None, 'q"uote', None)], "x string, y string, n int")
    out = str(tmp_path / "csv")
    sinks.write_delimited(df, out)
    back = sinks.read_delimited(spark, out, "x string, y string, n int")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_key_value_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("1990", "nu", 2.5), ("2001", "chi", None), ("2002", "haw", 1e-7)],
                               "year string, needle string, ratio double")
    out = str(tmp_path / "kv")
    sinks.write_key_value_text(df, ["year", "needle"], "ratio", out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines[0] == "1990,nu\t2.5"
    back = sinks.read_key_value_text(spark, out, [("year", "string"), ("needle", "string")], ("ratio", "double"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_alpha_range_folders_are_sorted(spark, tmp_path):
    names = ["zed", "Alpha", "beta", "Kilo", "kilo", "Éclat", "2 Tone", "", "papa", "Golf", "umbra"]
    df = spark.createDataFrame([(n, float(i)) for i, n in enumerate(names)], "artist string, d double")
    out = str(tmp_path / "ranges")
    sinks.write_alpha_ranges(df, "artist", out, files_per_bucket=3)
    folders = sorted(d for d in os.listdir(out) if d.startswith("bucket="))
    assert folders == [f"bucket={i}" for i in range(5)]
    for folder in folders:
        files = sorted(f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".parquet"))
        rows = []
        for f in files:
            rows += [r.artist for r in spark.read.parquet(os.path.join(out, folder, f)).collect()]
        assert rows == sorted(rows, key=lambda s: s.encode("utf-8"))


def test_fixed_width_from_text_files(spark, tmp_path):
    line = "0" * 15 + "1950" + "0" * 68 + "+0120" + "1"
    (tmp_path / "w.txt").write_text(line + "\n" + line[:50] + "\n")
    rows = parse_fixed_width(read_lines(spark, str(tmp_path / "w.txt"))).collect()
    assert (rows[0].year, rows[0].temp, rows[0].quality) == (1950, 120, 1)
    assert rows[1].temp is None


def _write_mail(root, owner, name, text):
    folder = root / owner
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode("utf-8"))


def test_mail_folders_round_trip(spark, tmp_path):
    # Made-up messages for the test.
    root = tmp_path / "maildir"
    _write_mail(root, "alice", "1.", "Message-ID: <1@x>\nDate: Mon, 5 Feb 2001 10:00:00 -0800 (PST)\n"
                "From: a@x\nTo: b@x\nSubject: hi\n\nline one\nline two\n")
    _write_mail(root, "bob", "7.", "Message-ID: <2@x>\r\nDate: Tue, 6 Mar 2001 10:00:00 -0800 (PST)\r\n"
                "From: b@x\r\nX-To: a\r\n\r\nbody\r\n")
    files = read_mailboxes(spark, str(root))
    parsed = {r.owner: r for r in mail_ops.parse_mail_fields(files).collect()}
    assert parsed["alice"].month == "Feb" and parsed["alice"].body == "line one\nline two\n"
    assert parsed["bob"].send_to is None and parsed["bob"].month == "Mar"
    keyed = mail_ops.assign_row_keys(mail_ops.parse_mail_fields(files))
    assert sorted(r.row_key for r in keyed.collect()) == [1, 2]

    seen = []
    query = (stream_mailboxes(spark, str(root)).writeStream
             .foreachBatch(lambda b, e: seen.extend(r.path for r in b.collect()))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert len(seen) == 2


def test_typed_delimited_lines(spark):
    from pallas.sources.text import parse_delimited
    # Made-up rows: a good one, a short one, one with a non-numeric field.
    lines = spark.createDataFrame([("1\t2.5\tx\r",), ("7",), ("a\tb\tc\td",)], "line string")
    rows = parse_delimited(lines, "n int, v double, s string").collect()
    assert tuple(rows[0]) == (1, 2.5, "x\r")
    assert tuple(rows[1]) == (7, None, None)
    assert tuple(rows[2]) == (None, None, "c")


def test_catalog_table_load_appends(spark, small_dir):
    from pallas.plans.ratings import load_catalog_table
    from pallas.sources.tables import read_table
    lines = read_table(spark, small_dir, "rating_lines")
    spark.sql("DROP TABLE IF EXISTS ratings_load_test")
    first = load_catalog_table(spark, lines, "ratings_load_test").count()
    second = load_catalog_table(spark, lines, "ratings_load_test").count()
    assert second == 2 * first == 2 * lines.count()
    spark.sql("DROP TABLE IF EXISTS ratings_load_test")


def test_path_readers(spark, tmp_path):
    from pallas.sources.text import SONG_LAYOUT, read_ngrams, read_positional
    (tmp_path / "u.txt").write_text("Nut\t1990\t10\t5\n")
    assert read_ngrams(spark, str(tmp_path / "u.txt"), 1).first().occurrences == 10
    (tmp_path / "s.txt").write_text(",".join(["t", "id", " Art ", "1.5"] + ["0"] * 161 + ["2001"]) + "\n")
    r = read_positional(spark, str(tmp_path / "s.txt"), SONG_LAYOUT).first()
    assert (r.artist, r.duration, r.year_text) == ("Art", 1.5, "2001")


def test_rerun_into_same_table_keeps_one_visible_copy(spark, small_dir, tmp_path):
    from pallas.plans import mail
    table = str(tmp_path / "mail_table")
    first = mail.load_mail_table(spark, small_dir, table)
    n = first.count()
    second = mail.load_mail_table(spark, small_dir, table)
    assert second.count() == n
    assert sorted(r.row_key for r in second.collect()) == list(range(1, n + 1))
    versions = [d for d in os.listdir(table) if d.startswith("version=")]
    assert len(versions) == 2  # the earlier version is left in place


def test_replayed_stream_batch_counts_once(spark, tmp_path):
    from pallas.streaming.result_table import ResultTable
    table = ResultTable(str(tmp_path / "cells"), ["k"], "add", "k string, delta bigint")
    batch = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1)], "k string, delta bigint")
    table.write_batch(batch, 0)
    table.write_batch(batch, 0)  # the same batch written again after a failure
    table.write_batch(spark.createDataFrame([("a", -1)], "k string, delta bigint"), 1)
    assert {r.k: r.n for r in table.read(spark).collect()} == {"a": 1, "b": 1}


def test_command_line_runner(spark, small_dir, tmp_path):
    from pallas.__main__ import main
    out = str(tmp_path / "result")
    main(["records.max_temperature_by_year", small_dir, "--save", out])
    assert spark.read.parquet(out).count() > 0


def test_compacted_result_table_reads_the_same(spark, tmp_path):
    from pallas.streaming.result_table import ResultTable
    adds = ResultTable(str(tmp_path / "adds"), ["k"], "add", "k string, delta bigint")
    sets = ResultTable(str(tmp_path / "sets"), ["k"], "replace", "k string, v bigint")
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 1), ("b", -2)], [("a", -4), ("d", 5)]]
    want_add, want_set = {}, {}
    for epoch, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, delta bigint")
        adds.write_batch(df, epoch)
        sets.write_batch(df.withColumnRenamed("delta", "v"), epoch)
        for k, d in rows:
            want_add[k] = want_add.get(k, 0) + d
            want_set[k] = d
        if epoch in (1, 2):
            assert adds.compact(spark) == epoch
            assert sets.compact(spark) == epoch
        if epoch == 2:
            adds.write_batch(df, epoch)  # a replayed batch after compaction
    assert {r.k: r.n for r in adds.read(spark).collect()} == {k: v for k, v in want_add.items() if v}
    assert {r.k: r.v for r in sets.read(spark).collect()} == want_set
    assert {r.k: r.n for r in adds.read(spark, upto=1).collect()} == {"a": 4, "b": 2}


def test_storage_root_is_stable(spark):
    from pallas.session import checkpoint, storage_root
    before = storage_root(spark)
    checkpoint(spark.range(3))
    assert storage_root(spark) == before


def test_newest_table_version_wins(spark, tmp_path):
    from pallas.sources.sinks import read_latest_version, write_table_version
    table = str(tmp_path / "t")
    write_table_version(spark.createDataFrame([(1, "old")], "k int, v string"), table)
    write_table_version(spark.createDataFrame([(1, "new"), (2, "new")], "k int, v string"), table)
    assert sorted(tuple(r) for r in read_latest_version(spark, table).collect()) == [(1, "new"), (2, "new")]
