"""Hand-made cases: partial writes, odd text and values that must survive."""

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pallas.functions import text
from pallas.functions.stats import normal_cdf
from pallas.operators import graph, incidents as incident_ops, mail as mail_ops
from pallas.plans import incidents, mail, ratings, records
from pallas.sources import sinks
from pallas.sources.mail import read_mailboxes
from pallas.sources.text import WEATHER_LAYOUT, parse_fixed_width
from pallas.streaming import jobs
from pallas.streaming.result_table import ResultTable


# partial writes


def test_partial_attempt_of_a_batch_is_ignored(spark, tmp_path):
    """A stopped driver leaves part of an attempt; the replay writes all of it."""
    table = ResultTable(str(tmp_path / "table"), ["k"])
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    rows.limit(1).write.parquet(f"{table.path}/epoch=0/attempt=a0")
    with pytest.raises(ValueError):
        table.read(spark)
    table.write_batch(rows, 0)
    table.write_batch(rows, 0)
    assert sorted(r["k"] for r in table.read(spark).collect()) == [1, 2, 3]
    rows.limit(1).write.parquet(f"{table.snapshots}/upto=5/attempt=a0")
    assert table.compact(spark) == 0
    table.write_batch(spark.createDataFrame([(3, "new")], "k int, v string"), 1)
    assert sorted(r["v"] for r in table.read(spark).collect()) == ["a", "b", "new"]


def test_partial_version_is_ignored(spark, tiny_dir, tmp_path):
    table = str(tmp_path / "reports")
    whole = incidents.merge_incident_exports(spark, tiny_dir, table)
    n = whole.count()
    whole.limit(5).write.parquet(f"{table}/version=z-later-but-partial")
    assert sinks.read_latest_version(spark, table).count() == n
    assert incidents.merge_incident_exports(spark, tiny_dir, table).count() == n


# mail


def message(headers, body="hello"):
    return "\n".join(headers) + "\n\n" + body


def test_mail_headers(spark):
    many = ",\n\t".join(f"user{i}@example.com" for i in range(50_000))
    rows = [
        ("m/a/1", message(["Message-ID: <1>", "From: x@example.com", f"To: {many}", "Subject: s"])),
        ("m/a/2", message(["From: a To: fake", "Date: Mon, 14 May 2001 16:39:00"])),
        ("m/a/3", message(["From: a\u0085To: fake", "X-To: other"])),
        ("m/a/4", message(["From: a", "Subject: x"], "To: quoted")),
    ]
    got = {r["path"][-1]: r for r in mail_ops.parse_mail_fields(spark.createDataFrame(rows, "path string, raw string")).collect()}
    assert got["1"]["send_to"].count("@") == 50_000
    assert got["1"]["message_id"] == "1"
    assert [got[k]["send_to"] for k in "234"] == [None] * 3
    assert got["2"]["sender_address"] == "a To: fake"
    assert got["2"]["month"] == "May"


def test_folder_names_are_decoded(spark, tmp_path):
    for owner in ("o brien", "a+b", "50%"):
        (tmp_path / owner).mkdir()
        (tmp_path / owner / "1.").write_text(message(["From: a"]))
    parsed = mail_ops.parse_mail_fields(read_mailboxes(spark, str(tmp_path)))
    assert {r["owner"] for r in parsed.collect()} == {"o brien", "a+b", "50%"}


def test_mail_lookups_on_a_stored_table(spark, tmp_path):
    def row(owner, n, month):
        return (f"m/{owner}/{n}", message([f"Date: Mon, 14 {month} 2001 10:00:00"], f"{owner}{n}"))

    files = [row("ann", 1, "Feb"), row("ann", 2, "May"), row("Ann", 1, "Feb"), row("bob", 1, "Feb")]
    data = tmp_path / "data"
    data.mkdir()
    pq.write_table(pa.table({"path": [f[0] for f in files], "raw": [f[1] for f in files]}), data / "mail_files.parquet")
    stored = str(tmp_path / "stored")
    keys = [r["row_key"] for r in mail.load_mail_table(spark, str(data), stored).collect()]
    assert sorted(keys) == [1, 2, 3, 4]
    (data / "mail_files.parquet").rename(data / "moved.parquet")  # lookups need only the stored table

    def bodies(rows):
        return sorted(r["body"] for r in rows.collect())

    assert bodies(mail.mail_by_owner(spark, str(data), "ann", stored)) == ["ann1", "ann2"]
    assert bodies(mail.mail_by_month(spark, str(data), "Feb", stored)) == ["Ann1", "ann1", "bob1"]
    assert bodies(mail.mail_by_owner_month(spark, str(data), "ann", "May", stored)) == ["ann2"]


# values that text files can't hold


def song(title, artist="A", duration="3.5", year="2005"):
    fields = ["0"] * 171
    fields[0], fields[2], fields[3], fields[165], fields[170] = title, artist, duration, year, "x"
    return ",".join(fields)


def lines_folder(tmp_path, name, lines):
    folder = tmp_path / "lines"
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.table({"line": pa.array(lines, pa.string())}), folder / f"{name}.parquet")
    return str(folder)


def test_songs_keep_their_titles(spark, tmp_path):
    titles = ["a\rb", "\\N", 'say "x"', "tab\tinside"]
    data = lines_folder(tmp_path, "song_lines", [song(t) for t in titles])
    assert sorted(r["title"] for r in records.songs_2000_to_2010(spark, data).collect()) == sorted(titles)


def test_measurement_keys_keep_their_text(spark, tmp_path):
    def line(key, value):
        fields = ["0"] * 34
        fields[3], fields[29:33], fields[33] = value, [key, "1.0", "1.0", "0.0"], "false"
        return ",".join(fields)

    data = lines_folder(tmp_path, "measurement_lines", [line("a\tb", "1"), line(" a ", "2"), line("a", "4"), line("\\N", "3")])
    got = {r["k1"]: r["mean"] for r in records.mean_measure_by_keys(spark, data).collect()}
    assert got == {"a\tb": 1.0, " a ": 2.0, "a": 4.0, "\\N": 3.0}


def test_no_songs_no_rows(spark, tmp_path):
    data = lines_folder(tmp_path, "song_lines", [])
    assert records.longest_song_per_artist_ranges(spark, data).collect() == []


def test_blocks_keep_their_text(spark, tiny_dir, tmp_path):
    table = pq.read_table(os.path.join(tiny_dir, "incidents.parquet"))
    blocks = pa.array([" padded " if i % 2 else "a\rb" for i in range(table.num_rows)])
    at = table.column_names.index("block")
    pq.write_table(table.set_column(at, "block", blocks), tmp_path / "incidents.parquet")
    assert {r["block"] for r in incidents.top_blocks_latest_years(spark, str(tmp_path)).collect()} == {" padded ", "a\rb"}


# the very end of a value


def test_line_breaks_at_the_end(spark):
    value = F.col("v")
    row = spark.createDataFrame([("12\n", "a,b,,\r", " x \u0085")], "v string, w string, x string").select(
        text.plain_int(value).alias("int"),
        text.field(text.split_fields(F.col("w")), -1).alias("last"),
        text.java_trim(F.col("x")).alias("trimmed"),
    ).first()
    assert tuple(row) == (None, "\r", "x \u0085")
    line = "0" * 88 + "012\r1"
    assert parse_fixed_width(spark.createDataFrame([(line,)], "line string"), WEATHER_LAYOUT).first()["temp"] is None


def test_normal_cdf_digits(spark):
    z = [k / 16 for k in range(-96, 97)] + [-40.0, 40.0]
    got = spark.createDataFrame([(x,) for x in z], "z double").select("z", normal_cdf(F.col("z")).alias("p")).collect()
    for r in got:
        assert r["p"] == pytest.approx(0.5 * math.erfc(-r["z"] / math.sqrt(2)), abs=1e-12)


# streams and tables


def test_weekly_counts_in_any_order(spark, tmp_path):
    """Versions of two made-up reports, the latest first and repeated last."""
    names = ["id", "date", "beat", "updated_on"]
    newest = (1, "01/05/2010 01:00:00 PM", "0112", "03/01/2010 01:00:00 AM")
    files = [
        [newest, (2, "01/05/2010 02:00:00 PM", "0111", "02/01/2010 01:00:00 AM")],
        [(1, "01/05/2010 01:00:00 PM", "0111", "02/01/2010 01:00:00 AM")],
        [(2, "01/05/2010 02:00:00 PM", None, "04/01/2010 01:00:00 AM"), newest],
    ]
    folder = tmp_path / "incidents.parquet"
    folder.mkdir()
    seen = []
    for k, rows in enumerate(files):
        columns = {n: pa.array([r[i] for r in rows], pa.int64() if n == "id" else pa.string()) for i, n in enumerate(names)}
        pq.write_table(pa.table(columns), folder / f"{k}.parquet")
        result = jobs.streaming_weekly_beat_counts(spark, str(tmp_path), state_dir=str(tmp_path / "state"))
        seen.append({r["beat"]: r["n"] for r in result.collect()})
    assert seen == [{"0111": 1, "0112": 1}, {"0111": 1, "0112": 1}, {"0112": 1}]


def test_any_schema_loads(spark, tmp_path):
    lines = spark.createDataFrame([("x\t12\t1.5",), ("y\tbad\t",)], "line string")
    table = ratings.load_delimited_table(spark, lines, str(tmp_path / "t"), "name string, n int, size double")
    assert sorted(map(tuple, table.collect())) == [("x", 12, 1.5), ("y", None, None)]


def test_recommendations_do_not_load_twice(spark, tiny_dir, tmp_path):
    table = str(tmp_path / "ratings")
    first = ratings.recommend_unseen_movies(spark, tiny_dir, table_dir=table).collect()
    assert ratings.recommend_unseen_movies(spark, tiny_dir, table_dir=table).collect() == first


# small operators


def test_reciprocal_edges(spark):
    edges = spark.createDataFrame([(1, 2, 5), (1, 2, 3), (2, 1, 4), (3, 3, 9), (4, 5, 1), (7, 6, None), (6, 7, 2)], "src int, dst int, ts int")
    got = {tuple(r) for r in graph.reciprocal_edges(edges).collect()}
    assert got == {(1, 2, 3, 4), (2, 1, 4, 3), (3, 3, 9, 9), (7, 6, None, 2), (6, 7, 2, None)}


def test_pair_table_needs_one_exchange(spark):
    edges = spark.range(100).select(F.col("id").alias("src"), (F.col("id") * 7 % 100).alias("dst"), F.col("id").alias("ts"))
    for result in (graph.reciprocal_edges(edges), graph.distinct_relationships(edges)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_months_as_rows(spark):
    months = "jan feb mar apr may jun jul aug sep oct nov dec".split()
    wide = spark.createDataFrame([(2001, *[float(i) for i in range(11)], None)], "year int, " + ", ".join(f"{m} double" for m in months))
    got = sorted((r["year"], r["month"], r["value"]) for r in incident_ops.unpivot_months(wide).collect())
    assert got == [(2001, i + 1, float(i) if i < 11 else None) for i in range(12)]


def test_cluster_needs_shared_storage():
    """A stand-in for a cluster session that has no storage folder set."""
    from types import SimpleNamespace

    from pallas.session import storage_root

    def session(master, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        settings = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"} | {k.replace("_", "."): v for k, v in conf.items()}
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda k, default=None: settings.get(k, default)))

    assert storage_root(session("local[4]")) == "file:/home/me/spark-warehouse"
    assert storage_root(session("yarn", spark_checkpoint_dir="hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(ValueError):
        storage_root(session("yarn"))
