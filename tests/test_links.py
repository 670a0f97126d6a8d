"""Jobs that link rows with each other: near repeats, prior reports, the partner
network, bursts, movies liked together, level changes and mail search."""

import math
import os
import random
from collections import defaultdict
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from comparison import assert_same_rows, duck
from pyspark.sql import functions as F

from pallas.operators import change_points, incident_links, network
from pallas.plans import incidents, mail, payments, ratings

CASES = [
    (incidents.near_repeat_incidents, incidents.NEAR_REPEAT_INCIDENTS_SQL),
    (incidents.arrest_prior_report, incidents.ARREST_PRIOR_REPORT_SQL),
    (payments.payment_triangles, payments.PAYMENT_TRIANGLES_SQL),
    (payments.payment_sessions, payments.PAYMENT_SESSIONS_SQL),
    (ratings.movies_rated_together, ratings.MOVIES_RATED_TOGETHER_SQL),
    (mail.mail_search, mail.MAIL_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


# reports


def test_near_repeats_in_crowded_places(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice("ab"), draw.choice([0.0, 160.0, 650.0, 900.0]), draw.uniform(-700, 700),
             f"2015-{draw.choice(['01-30', '02-05', '02-20'])} 0{draw.randrange(10)}:00:00") for i in range(300)]
    rows += [(900, "a", math.nan, 1.0, "2015-01-30 00:00:00"), (901, "a", math.inf, 1.0, "2015-01-30 00:00:00"), (902, "a", 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "id bigint, primary_type string, x_coordinate double, y_coordinate double, ts string")
    df = df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    whole, split = (sorted(incident_links.near_repeats(df, cell_rows=n).collect()) for n in (10_000, 7))
    assert whole == split
    wanted = defaultdict(int)
    points = [(k, x * 0.3048, y * 0.3048, np.datetime64(t)) for _, k, x, y, t in rows[:300]]
    for n, (kind, x, y, t) in enumerate(points):
        for other, x2, y2, t2 in points[:n]:
            distance, delay = math.dist((x, y), (x2, y2)), abs(int((t - t2) / np.timedelta64(1, "s")))
            if kind == other and distance < 200 and delay < 14 * 86400:
                wanted[kind, int(distance // 50 * 50), delay // 86400] += 1
    assert {tuple(r)[:3]: r.n_pairs for r in whole} == wanted


def test_near_repeats_across_cell_borders(spark):
    """Pairs at any place of the grid, also at its origin, with repeated ids and empty values."""
    rows = [(0, "a", 0.0, 0.0, "2015-01-01 00:00:00")]
    for n, (x, hours) in enumerate([(199.0, 1), (-199.0, 335), (200.0, 2), (1.0, 336), (-1.0, 0), (799.5, 30), (800.5, 31)], 1):
        moment = np.datetime64("2015-01-01T00:00:00") + np.timedelta64(hours, "h")
        rows.append((n, "a", x / 0.3048, 0.0, str(moment).replace("T", " ")))
    rows += [rows[1], (20, None, 0.0, 0.0, rows[0][4]), (21, None, 0.0, 0.0, rows[0][4]), (None, "a", 0.0, 0.0, rows[0][4])]
    df = spark.createDataFrame(rows, "id bigint, primary_type string, x_coordinate double, y_coordinate double, ts string")
    found = incident_links.near_repeats(df.withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    wanted = defaultdict(int)
    points = [(i, x * 0.3048, np.datetime64(t)) for i, kind, x, _, t in rows if kind and i is not None]
    for n, (i, x, t) in enumerate(points):
        for j, x2, t2 in points[:n]:
            delay = abs(int((t - t2) / np.timedelta64(1, "s")))
            if i != j and abs(x - x2) < 200 and delay < 14 * 86400:
                wanted["a", int(abs(x - x2) // 50 * 50), delay // 86400] += 1
    assert {tuple(r)[:3]: r.n_pairs for r in found.collect()} == wanted


def test_few_reports_are_copied_into_neighbouring_cells(spark):
    spread = spark.range(4000).select(*[(F.rand(n) * 1_000_000).alias(c) for n, c in enumerate("xyt")])
    copies = incident_links.cells_in_reach(spread, 10, 10, 40, 20)
    assert 4000 <= copies.count() < 4 * 4000


def _cost(counts, starts):
    ends = [*starts[1:], len(counts)]
    sums = [(sum(counts[a:b]), b - a) for a, b in zip(starts, ends)]
    return sum(-2 * s * math.log(s / m) for s, m in sums if s) + 2 * math.log(len(counts)) * (len(starts) - 1)


def test_segments_are_the_cheapest():
    draw = random.Random(6)
    for _ in range(30):
        counts = [draw.choice([0, 1, 9]) for _ in range(draw.randrange(1, 11))]
        cuttings = ([0, *[i for i in range(1, len(counts)) if bits >> i & 1]] for bits in range(0, 2 ** len(counts), 2))
        found = change_points.best_segments(np.array(counts))
        assert _cost(counts, found) == pytest.approx(min(_cost(counts, c) for c in cuttings), abs=1e-9)


def test_change_points_cover_every_week(spark, small_dir):
    weekly = incidents.weekly_beat_counts(spark, small_dir).toPandas()
    found = incidents.beat_change_points(spark, small_dir).toPandas()
    assert found.groupby("beat")["n_weeks"].sum().nunique() == 1
    assert found.groupby("beat")["n_reports"].sum().to_dict() == weekly.groupby("beat")["n"].sum().to_dict()
    # A made-up beat whose level rises in the first week of 2011.
    rows = [("0001", y, w, 2 if y == 2010 else 20) for y in (2010, 2011) for w in range(1, 53)] + [("0002", 2010, 30, 1)]
    levels = change_points.change_points(spark.createDataFrame(rows, "beat string, week_year int, week int, n bigint"))
    levels = [tuple(r) for r in levels.where("beat = '0001'").orderBy("week_year").collect()]
    assert levels == [("0001", 2010, 1, 52, 104, 2.0), ("0001", 2011, 1, 52, 1040, 20.0)]


# partner network


def made_up_edges(spark):
    """A dense group, a star around user 0, chains, copies, self-loops and nulls."""
    draw = random.Random(9)
    pairs = [(a, b) for a in range(1, 9) for b in range(1, 9) if draw.random() < 0.7]
    pairs += [(0, k) for k in range(5, 60)] + [(k, k + 1) for k in range(70, 90)]
    pairs += [(draw.randrange(60), draw.randrange(60)) for _ in range(120)] + [(500, 500), (None, 3), (3, None)]
    friends = defaultdict(set)
    for a, b in pairs:
        if None not in (a, b) and a != b:
            friends[a].add(b)
            friends[b].add(a)
    return spark.createDataFrame(pairs, "src bigint, dst bigint"), friends


def test_cores_equal_those_of_peeling(spark):
    edges, friends = made_up_edges(spark)
    core, left, k = {}, {v: set(f) for v, f in friends.items()}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = k
        for w in left.pop(v):
            left[w].discard(v)
    found = network.cores(edges).collect()
    assert {r.node: (r.n_partners, r.core) for r in found} == {v: (len(f), core[v]) for v, f in friends.items()}
    assert network.cores(edges.limit(0)).collect() == []


def test_settled_users_leave_the_rounds(spark, monkeypatch):
    """A long chain falls apart from its ends; a dense group beside it is settled at once."""
    group = [(a, b) for a in range(8) for b in range(a)]
    edges = spark.createDataFrame([*group, (7, 20), *((k, k + 1) for k in range(20, 36))], "src bigint, dst bigint")
    kept, store = [], network.materialize

    def count_links(df, name):
        stored = store(df, name)
        if name == "core_links":
            kept.append(stored.count())
        return stored

    monkeypatch.setattr(network, "materialize", count_links)
    assert {r.node: r.core for r in network.cores(edges).collect()} == {k: 7 if k < 8 else 1 for k in [*range(8), *range(20, 37)]}
    assert kept[0] == 2 * (len(group) + 17) and kept[-1] < 34


def test_reach_is_close_to_a_search(spark):
    edges, friends = made_up_edges(spark)
    found = {(r.node, r.steps): r.n_est for r in network.reach(edges).collect()}
    assert len(found) == 6 * len(friends)
    for start in friends:
        seen = {start}
        for step in range(1, 7):
            seen |= {w for v in seen for w in friends[v]}
            assert found[start, step] == pytest.approx(len(seen) - 1, rel=0.1)


def test_users_pass_on_little_of_what_hubs_reach(spark, monkeypatch):
    """5,000 users around three hubs: what is stored for a user is far smaller than a sketch."""
    draw = random.Random(4)
    pairs = [(k, draw.randrange(3)) for k in range(3, 5000)] + [(draw.randrange(5000), draw.randrange(5000)) for _ in range(5000)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    friends = defaultdict(set)
    for a, b in pairs:
        if a != b:
            friends[a].add(b)
            friends[b].add(a)
    sizes, store = [], network.materialize

    def measure(df, name):
        stored = store(df, name)
        if name == "reach_sketches":
            sizes.append(sum(os.path.getsize(unquote(urlparse(f).path)) for f in stored.inputFiles()))
        return stored

    monkeypatch.setattr(network, "materialize", measure)
    found = {(r.node, r.steps): r.n_est for r in network.reach(edges, 4).collect()}
    assert len(sizes) == 4 and max(sizes) < 300 * len(friends)
    monkeypatch.setattr(network, "CROWDED", 200)
    assert {(r.node, r.steps): r.n_est for r in network.reach(edges, 4).collect()} == pytest.approx(found)
    for start in range(0, 5000, 100):
        seen = {start}
        for step in range(1, 5):
            seen |= {w for v in seen for w in friends[v]}
            assert found[start, step] == pytest.approx(len(seen) - 1, rel=0.1)


# mail


def test_search_for_given_texts(spark, tiny_dir):
    found = mail.mail_search(spark, tiny_dir, ["Meeting, the!", "the MEETING", "", "qqqq"], k=3).collect()
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query[r["query"]].append((r["rank"], r["path"], r["score"]))
    assert set(by_query) <= {"Meeting, the!", "the MEETING"}
    assert by_query["Meeting, the!"] == by_query["the MEETING"]


@pytest.mark.parametrize("job", [payments.payment_sessions, incidents.near_repeat_incidents, incidents.beat_change_points])
def test_time_zone_plays_no_part(spark, tiny_dir, job):
    in_utc = sorted(job(spark, tiny_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert sorted(job(spark, tiny_dir).collect()) == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
