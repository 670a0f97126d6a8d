"""Forecast, clustering and approximate jobs: laws and brute-force checks."""

from datetime import date, timedelta

import pytest
from comparison import duck
from pyspark.sql import functions as F

from pallas.operators import forecast
from pallas.operators import incidents as ops
from pallas.plans import incidents, models, payments


def test_forecast_laws(spark, small_dir):
    pred = models.weekly_beat_forecast(spark, small_dir)
    feats = incidents.forecast_feature_table(spark, small_dir)
    lo, hi = feats.agg(F.min("label"), F.max("label")).first()
    rows = pred.collect()
    assert rows, "no test rows"
    assert all(lo <= r.prediction <= hi and r.prediction == round(r.prediction) for r in rows)


def test_forecast_beats_the_mean_with_enough_weeks(spark):
    # At the smallest scales nearly every beat-week holds one report, so a
    # rounded forecast has nothing to explain; use the larger tables.
    import os
    from comparison import data_root
    r2 = models.weekly_beat_forecast_r2(spark, os.path.join(data_root(), "sf0.1")).first().r2
    assert r2 > 0


def _weeks(spark, counts):
    """Weekly counts of each beat, the last of them in the last week of 2020."""
    rows = []
    for beat, ns in counts.items():
        for back, n in enumerate(reversed(ns)):
            year, week, _ = (date(2020, 12, 31) - timedelta(weeks=back)).isocalendar()
            rows.append((beat, year, week, n))
    return spark.createDataFrame(rows, "beat string, week_year int, week int, n bigint")


def test_coming_week_follows_the_latest(spark):
    weekly = _weeks(spark, {"12A": list(range(1, 13)), "7": [5] * 9})
    rates = spark.createDataFrame([(2021, 1, None), (2020, 11, 4.5), (2020, 12, None), (2021, 2, 9.0)],
                                  "year int, month int, value double")
    coming = ops.coming_week_rows(weekly)
    assert sorted(tuple(r) for r in coming.collect()) == [("12A", 2021, 1, None), ("7", 2021, 1, None)]
    lags = ops.lag_features(weekly.unionByName(coming)).where("n is null")
    ahead = ops.forecast_features(ops.latest_rate(lags, rates)).collect()
    assert [(r.beat, r.rate, r.lag1, r.lag5, r.lag10) for r in ahead] == [("12A", 4.5, 12, 8, 3)]
    assert ops.coming_week_rows(weekly.limit(0)).count() == 0


def test_forecast_ahead_tells_busy_beats_from_quiet_ones(spark):
    weekly = _weeks(spark, {"1": [2, 3] * 20, "2": [30, 31] * 20, "12A": [9, 8] * 20, "3": [4] * 9})
    rates = spark.createDataFrame([(y, m, 5.0) for y in (2020, 2021) for m in range(1, 13)],
                                  "year int, month int, value double")
    lags = ops.lag_features(weekly.unionByName(ops.coming_week_rows(weekly)))
    known = ops.forecast_features(ops.join_monthly_rate(lags.where("n is not null"), rates))
    ahead = ops.forecast_features(ops.latest_rate(lags.where("n is null"), rates))
    found = {r.beat: r.prediction for r in forecast.forecast_ahead(known, ahead).collect()}
    assert found.keys() == {"1", "2", "12A"}
    assert 2 <= found["1"] < found["12A"] < found["2"] <= 31
    assert forecast.forecast_ahead(known.limit(0), ahead).count() == 0


def test_next_week_has_every_beat_with_ten_weeks(spark, small_dir):
    found = models.next_week_beat_forecast(spark, small_dir)
    assert found.columns == ["beat", "week_year", "week", "prediction"]
    weeks = incidents.weekly_beat_counts(spark, small_dir).groupBy("beat").count().where("count >= 10")
    assert sorted(r.beat for r in found.collect()) == sorted(r.beat for r in weeks.collect())
    assert found.select("week_year", "week").distinct().count() <= 1


def test_split_is_reproducible_in_sql(spark, small_dir):
    from pallas.operators.forecast import train_test_split
    got = {(r.beat, r.week_year, r.week): r.is_test
           for r in train_test_split(incidents.forecast_feature_table(spark, small_dir)).collect()}
    con = duck(small_dir)
    sql = ("SELECT beat, week_year, week, ('0x' || substr(md5('42|' || beat || '|' || week_year || '|' || week), 1, 8))"
           "::BIGINT % 10 >= 8 AS t FROM (" + incidents.FORECAST_FEATURE_TABLE_SQL + ") f")
    want = {(b, y, w): t for b, y, w, t in con.execute(sql).fetchall()}
    assert got == want


def _check_heavy_hitters(result, exact, total, k=10):
    est = dict(result)
    assert len(est) <= k
    for item, n in est.items():
        assert abs(n - exact[item]) <= 0.001 * total
    ranked = sorted(exact.values(), reverse=True)
    tenth = ranked[k - 1] if len(ranked) >= k else 0
    for item, n in exact.items():
        if n > tenth + 0.002 * total:
            assert item in est


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_top_blocks_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    from pallas.plans.sql_snippets import CURRENT_REPORTS
    exact = dict(con.execute(f"SELECT block, count(*) FROM ({CURRENT_REPORTS}) c GROUP BY block").fetchall())
    total = sum(exact.values())
    got = [(r.block, r.n_est) for r in models.approx_top_blocks(spark, data_dir).collect()]
    _check_heavy_hitters(got, exact, total)


def test_approx_top_emoji_bound(spark, small_dir):
    con = duck(small_dir)
    sql = f"SELECT unnest(emoji) AS e, 1 FROM ({payments.MEMO_EMOJI_SQL}) m"
    exact = {}
    for e, _ in con.execute(sql).fetchall():
        exact[e] = exact.get(e, 0) + 1
    got = [(r.emoji, r.n_est) for r in models.approx_top_emoji(spark, small_dir).collect()]
    _check_heavy_hitters(got, exact, sum(exact.values()))


def test_few_tracked_items_keep_their_bound(spark):
    # Skewed made-up stream: one value holds a third of the rows.
    values = ["hot"] * 3000 + [f"v{i % 700}" for i in range(6000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "key string").repartition(6)
    est = {r.key: r.n_est for r in models.approx_top_items(df, "key", k=5, tracked=20).collect()}
    exact = {v: values.count(v) for v in est}
    assert None not in est and len(est) <= 5
    for key, n in est.items():
        assert abs(n - exact[key]) <= 3.5 / 32 * len(values)
    assert "hot" in est


def test_approx_degree_within_bound(spark, small_dir):
    con = duck(small_dir)
    exact = dict(con.execute(payments.UNDIRECTED_DEGREE_SQL).fetchall())
    got = {r.node: r.degree_est for r in models.approx_undirected_degree(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[n] - d) <= 0.05 * d for n, d in exact.items())


def test_memo_clustering_jobs_run(spark, small_dir):
    assert models.memo_clusters(spark, small_dir).select("cluster").distinct().count() <= 5
    assert models.memo_elbow_curve(spark, small_dir).count() == 5
    assert models.memo_cluster_profiles(spark, small_dir).count() == 30
    sizes = models.memo_cluster_sizes(spark, small_dir).collect()
    assert sum(r.n_memos for r in sizes) == payments.memo_features(spark, small_dir).count()
    assert sum(r.share for r in sizes) == pytest.approx(1.0)


def test_saved_model_gives_the_same_clusters_everywhere(spark, small_dir):
    saved = models.save_memo_model(spark, small_dir, k=3)
    centres = {(r.cluster, r.feature): r.center for r in models.memo_cluster_profiles(spark, small_dir, 3, saved).collect()}
    names = sorted({f for _, f in centres})
    rows = models.memo_clusters(spark, small_dir, 3, saved).join(payments.memo_features_standardized(spark, small_dir), "story_id")
    for r in rows.orderBy("story_id").limit(200).collect():
        far = {c: sum((r[f] - centres[c, f]) ** 2 for f in names) for c in (1, 2, 3)}
        assert far[r.cluster] == min(far.values())


def test_beats_that_are_no_number_get_a_forecast(spark):
    rows = [(b, 2010 + w // 50, w % 50 + 1, n, float(w % 7 + 10 * n)) for n, b in enumerate(["0113", "12A", "x"]) for w in range(150)]
    df = spark.createDataFrame(rows, "beat string, week_year int, week int, n int, label double")
    lags = [F.lit(1.0).alias(c) for c in forecast.FEATURES if c.startswith("lag")]
    df = df.select("beat", "week_year", "week", "label", F.expr("try_cast(beat as int)").alias("beat_num"), F.lit(5.0).alias("rate"), *lags)
    found = forecast.forecast_counts(df, trees=5)
    wanted = forecast.train_test_split(df).where("is_test").groupBy("beat").count()
    assert sorted(found.groupBy("beat").count().collect()) == sorted(wanted.collect())
