"""Jobs that derive tables from others: history, contacts, groups, influence,
recommendations, typed loads and the check of raw lines."""

import os

import numpy as np
import pytest
from comparison import assert_same_rows, duck
from pyspark.sql import functions as F

from pallas.operators import graph
from pallas.operators import incidents as incident_ops
from pallas.operators import mail as mail_ops
from pallas.operators import ratings as rating_ops
from pallas.plans import incidents, line_checks, mail, ngrams, payments, ratings, records
from pallas.sources import sinks
from pallas.sources.tables import read_table

WITH_SQL = [
    (incidents.incident_report_history, incidents.INCIDENT_REPORT_HISTORY_SQL),
    (incidents.beat_weekly_profile, incidents.BEAT_WEEKLY_PROFILE_SQL),
    (mail.mail_contacts, mail.MAIL_CONTACTS_SQL),
    (ngrams.load_ngram_table, ngrams.NGRAM_TABLE_SQL),
    (payments.reciprocal_payment_groups, payments.RECIPROCAL_PAYMENT_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[c[0].__name__ for c in WITH_SQL])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


# history


def _exports(spark, rows):
    # Made-up reports: id, update time, block.
    df = spark.createDataFrame(rows, "id bigint, updated_on string, block string")
    names = [c for c in incident_ops.INCIDENT_COLUMNS if c not in df.columns]
    return df.select("*", *[F.lit(None).cast("string").alias(c) for c in names])


def test_later_export_closes_the_version_before(spark, tmp_path):
    early, late, noon = "01/02/2010 12:00:00 AM", "01/02/2010 01:00:00 AM", "01/02/2010 12:00:00 PM"
    table = str(tmp_path / "history")
    for k, rows in enumerate([[(1, noon, "c"), (1, early, "a"), (1, "soon", "x")], [(1, late, "b"), (1, noon, "c"), (2, late, "d")]]):
        folder = tmp_path / f"day{k}"
        _exports(spark, rows).write.parquet(str(folder / "incidents.parquet"))
        history = incidents.incident_report_history(spark, str(folder), table)
    found = [(r.id, r.block, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in history.orderBy("id", "valid_from").collect()]
    assert found == [(1, "a", 0, 1), (1, "b", 1, 12), (1, "c", 12, None), (2, "d", 1, None)]
    # The one version without a readable time is kept beside the history.
    assert [r.block for r in sinks.read_latest_version(spark, f"{table}/undated").collect()] == ["x"]


# contacts


def test_contacts_count_messages_not_files(spark):
    # Made-up messages.
    rows = [
        ("a/1", "m1", "Ann@x", "bob@x, BOB@x,,cy@x"), ("b/1", "m1", "ann@x", "bob@x, cy@x"), ("a/2", "", "ann@x", "bob@x"),
        ("a/3", None, "ann@x", "bob@x"), ("a/4", "m2", None, "bob@x"), ("a/5", "m3", "ann@x", None), ("a/6", "m4", "ann@x", "ann@x"),
    ]
    parsed = spark.createDataFrame(rows, "path string, message_id string, sender_address string, send_to string")
    assert sorted(map(tuple, mail_ops.mail_contacts(parsed).collect())) == [
        ("ann@x", "ann@x", 1), ("ann@x", "bob@x", 3), ("ann@x", "cy@x", 1)
    ]


# payment network


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, 0) for a, b in pairs], "src bigint, dst bigint, ts int")


def test_groups_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    edges = _edges(spark, [*chain, *[(b, a) for a, b in chain], (5, 5), (1, 2), (3, 60)])
    rows = {r.node: (r.group_id, r.n_members) for r in graph.reciprocal_groups(edges).collect()}
    assert rows == {i: (10, 51) for i in range(10, 61)} | {5: (5, 1)}
    assert graph.reciprocal_groups(_edges(spark, [(1, 2)])).count() == 0


def _exact_influence(pairs, damping=0.85):
    pairs = set(pairs)
    nodes = sorted({x for p in pairs for x in p})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    passed = np.zeros((n, n))
    for a, b in pairs:
        passed[at[b], at[a]] = 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("shape", ["ring", "star", "random"])
def test_influence_solves_its_equation(spark, shape):
    random = np.random.RandomState(3).zipf(1.5, (400, 2)) % 90
    pairs = {
        "ring": [(i, (i + 1) % 12) for i in range(12)] + [(0, 5)] * 3,
        "star": [(i, 0) for i in range(1, 40)] + [(0, 0), (1, 2)],
        "random": [tuple(map(int, p)) for p in random],
    }[shape]
    got = {r.node: r.score for r in graph.influence(_edges(spark, pairs)).collect()}
    want = _exact_influence(pairs)
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[k] == pytest.approx(want[k], rel=0.005) for k in want)


def test_slices_of_links_change_no_score(spark):
    pairs = [(0, i) for i in range(1, 40)] + [(i, i + 1) for i in range(1, 39)] + [(39, 0)]
    whole = {r.node: r.score for r in graph.influence(_edges(spark, pairs)).collect()}
    sliced = {r.node: r.score for r in graph.influence(_edges(spark, pairs), slice_links=4).collect()}
    assert sliced == pytest.approx(whole)


def test_influence_without_edges(spark):
    assert graph.influence(_edges(spark, [(1, 2)]).limit(0)).count() == 0


# recommendations


def test_everyone_gets_unrated_movies(spark, small_dir):
    known = ratings.ratings(spark, small_dir).select("user_id", "movie_id", "rating").na.drop().toPandas()
    found = ratings.personal_movie_recommendations(spark, small_dir).toPandas()
    rated = known.groupby("user_id")["movie_id"].agg(set)
    n_movies = known["movie_id"].nunique()
    assert set(found["user_id"]) == set(rated.index)
    for user, rows in found.sort_values("rank").groupby("user_id"):
        assert list(rows["rank"]) == list(range(1, min(10, n_movies - len(rated[user])) + 1))
        assert rows["movie_id"].is_unique and not set(rows["movie_id"]) & rated[user]
        order = list(zip(-rows["score"], rows["movie_id"]))
        assert order == sorted(order)
    assert found["movie_id"].map(known.groupby("movie_id")["rating"].mean()).mean() > known["rating"].mean()


def test_users_with_one_rating_get_good_movies(spark, small_dir):
    known = ratings.ratings(spark, small_dir).select("user_id", "movie_id", "rating").na.drop()
    # Made-up users who rated a single movie, well or badly.
    new = [(9_000_000 + i, m, r) for i, (m, r) in enumerate([(1, 5), (1, 1), (2, 3), (3, 4)])]
    rated = known.unionByName(spark.createDataFrame(new, known.schema))
    found = rating_ops.personal_recommendations(rated).where("user_id >= 9000000")
    means = known.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    best = {r.user_id: r.mean for r in found.join(means, "movie_id").groupBy("user_id").agg(F.avg("mean").alias("mean")).collect()}
    overall = known.agg(F.avg("rating")).first()[0]
    assert len(best) == 4 and min(best.values()) > overall


def test_recommendations_follow_taste(spark):
    # Two made-up tastes: even users like even movies, odd users odd ones.
    rows = [(u, m, 5 if (u + m) % 2 == 0 else 1) for u in range(30) for m in range(30) if (u * 7 + m * 3) % 5]
    df = spark.createDataFrame([*rows, (None, 1, 5), (1, None, 5), (2, 3, None)], "user_id int, movie_id int, rating int")
    best = rating_ops.personal_recommendations(df, k=2).collect()
    assert len(best) == 60 and all((r.user_id + r.movie_id) % 2 == 0 for r in best)
    assert rating_ops.personal_recommendations(df.limit(0)).count() == 0


# raw lines


def test_malformed_lines_are_set_aside(spark, odd_dir, tmp_path):
    out = str(tmp_path / "checked")
    bad = line_checks.quarantine_malformed_lines(spark, odd_dir, out)
    assert bad.groupBy("source", "line").count().filter("count > 1").count() == 0
    folder = os.path.join(out, os.listdir(out)[0])
    accepted = spark.read.parquet(f"{folder}/accepted").groupBy("source").count().collect()
    n_bad = {r["source"]: r["n"] for r in bad.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    assert {r["source"]: r["count"] + n_bad.get(r["source"], 0) for r in accepted} == {
        t: read_table(spark, odd_dir, t).count() for t in line_checks.CHECKS
    }


def test_bad_fields_and_strict_mode(spark, tmp_path):
    # Made-up lines, as raw text files.
    good = {
        "weather_lines": "0" * 15 + "1950" + "0" * 68 + "+0120" + "1",
        "measurement_lines": ",".join(["0"] * 33 + ["true"]),
        "unigram_lines": "nut\t18O5\t10\t5",
        "bigram_lines": "nut tree\t1990\t10\t5",
        "song_lines": ",".join(["t", "id", "Art", "1.5"] + ["0"] * 161 + ["2001"]),
        "rating_lines": "1\t2\t3\t4\r",
    }
    for name, line in good.items():
        (tmp_path / f"{name}.txt").write_bytes(f"{line}\n".encode())
    checked = line_checks.quarantine_malformed_lines(spark, str(tmp_path), str(tmp_path / "out"), strict=True)
    assert checked.count() == 0
    (tmp_path / "rating_lines.txt").write_bytes(b"1\t\tNA\t4\n1\t\tNA\t4\n1\t\tNA\t4\r\n1\t2\t3\t4\n")
    rows = line_checks.quarantine_malformed_lines(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [
        ("rating_lines", "1\t\tNA\t4", "movie_id,rating", 2), ("rating_lines", "1\t\tNA\t4\r", "movie_id,rating", 1)
    ]
    with pytest.raises(ValueError, match="movie_id,rating"):
        line_checks.quarantine_malformed_lines(spark, str(tmp_path), str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()


def test_jobs_read_raw_files(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "weather_lines").write.text(str(tmp_path / "weather_lines.txt"))
    read_table(spark, tiny_dir, "incidents").write.csv(str(tmp_path / "incidents.csv"), header=True, escape='"')
    folder = tmp_path / "mail_files" / "ann"
    folder.mkdir(parents=True)
    (folder / "1.").write_text("Message-ID: <1@x>\nFrom: a@x\nTo: b@x\n\nmade-up body\n")
    for job in (records.max_temperature_by_year, incidents.arrests_by_hour, incidents.weekly_beat_counts):
        assert sorted(job(spark, str(tmp_path)).collect()) == sorted(job(spark, tiny_dir).collect())
    assert [tuple(r) for r in mail.mail_contacts(spark, str(tmp_path)).collect()] == [("a@x", "b@x", 1)]
    with pytest.raises(Exception, match="labels.parquet"):
        read_table(spark, str(tmp_path), "labels")


def test_payment_exports_keep_every_value(spark, tiny_dir, tmp_path):
    # Made-up memos with everything that means something in such files.
    header = "user1,user2,transaction_type,datetime,description,is_business,story_id"
    memos = ['a, b', 'say "hi"', '"', "back\\slash\\", "two\nlines", "cr\r\nlf", " \tpadded ", "\u2615 ,\"\n", header, "#x", "NULL"]
    records = [f'{i},,payment,2015-01-02 03:04:05.00000{i % 10},"{m.replace(chr(34), chr(34) * 2)}",false,s{i}' for i, m in enumerate(memos)]
    folder = tmp_path / "payments.csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes("\n".join([header, *records[:6], header, records[0]]).encode())
    (folder / "b.csv").write_bytes("\r\n".join([header, *records[6:], ',7,,,"",,', ""]).encode())
    rows = payments.load_payments_export(spark, str(folder), str(tmp_path / "table")).collect()
    assert sorted(r.description for r in rows if r.description) == sorted([*memos, memos[0]])
    assert {r.datetime.microsecond for r in rows if r.datetime} == set(range(10))
    assert [tuple(r) for r in rows if r.user1 is None] == [(None, 7, None, None, None, None, None)]
    assert payments.in_degree(spark, str(tmp_path)).count() == 0
    assert payments.memo_features(spark, str(tmp_path)).count() > len(memos) - 1
