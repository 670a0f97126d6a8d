"""Small hand-built cases for the operators' edge-case semantics."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pallas.functions.calendar import iso_week, iso_week_thursday, iso_week_year, parse_12h_timestamp
from pallas.functions.stats import normal_cdf
from pallas.operators import graph, incidents, records
from pallas.sources.text import (
    MEASUREMENT_LAYOUT,
    SONG_LAYOUT,
    WEATHER_LAYOUT,
    parse_fixed_width,
    parse_positional,
)


def _weather_line(year, sign, mag, quality, length=105):
    line = "0" * 15 + year + "0" * (87 - 19) + sign + mag + quality
    return (line + "0" * length)[:length] if length > len(line) else line[:length]


def test_weather_validity_and_maximum(spark):
    rows = [
        _weather_line("1950", "+", "0120", "1"),
        _weather_line("1950", "+", "9999", "1"),
        _weather_line("1950", "+", "0300", "2"),
        _weather_line("1951", "-", "0040", "5"),
        _weather_line("1951", "-", "9999", "1"),
        _weather_line("1952", "+", "0500", "1")[:90],  # cut short
        _weather_line("19x2", "+", "0500", "1"),
    ]
    lines = spark.createDataFrame([(r,) for r in rows], "line string")
    parsed = parse_fixed_width(lines, WEATHER_LAYOUT).collect()
    assert parsed[5].temp is None and parsed[5].quality is None and parsed[5].year == 1952
    assert parsed[6].year is None
    valid = records.valid_readings(parse_fixed_width(lines, WEATHER_LAYOUT))
    assert valid.count() == 3
    got = {r.year: r.max_temp for r in records.max_temperature_by_year(valid).collect()}
    assert got == {1950: 120, 1951: -40}


def test_positional_last_field_skips_trailing_empties(spark):
    line = ",".join(["x"] * 3 + ["2.5"] + ["0"] * 25 + ["1.0", "0.0", "1.0", "0.0", "false"]) + ",,"
    lines = spark.createDataFrame([(line,), ("a,false,,",), (",,,",)], "line string")
    r = parse_positional(lines, MEASUREMENT_LAYOUT).collect()
    assert (r[0].value, r[0].k1, r[0].k4, r[0].flag) == (2.5, "1.0", "0.0", "false")
    assert r[1].flag == "false" and r[1].value is None
    assert r[2].flag is None


def test_mean_is_not_a_mean_of_means(spark):
    df = spark.createDataFrame([("a", "b", "c", "d", float(v)) for v in (1, 2, 3, 10)],
                               "k1 string, k2 string, k3 string, k4 string, value double").repartition(3)
    assert records.mean_by_keys(df).first().mean == 4.0


def test_song_years_and_trimming(spark):
    def song(title, artist, year):
        fields = [title, "id", artist, "200.5"] + ["0"] * 161 + [year]
        return ",".join(fields)
    lines = spark.createDataFrame(
        [(song("a", "x", y),) for y in ("1999", "2000", " 2010 ", "2011", "0", "20O5", "\t2005")], "line string")
    songs = parse_positional(lines, SONG_LAYOUT)
    kept = records.songs_in_years(songs).collect()
    assert len(kept) == 3 and all(r.duration == "200.5" for r in kept)


def test_alpha_buckets(spark):
    from pallas.sources.sinks import alpha_bucket
    names = ["2 Tone", "echo", "Fern", "Oak", "tide", "Umber", "Éclat", ""]
    df = spark.createDataFrame([(n,) for n in names], "artist string")
    got = [r.b for r in df.select(alpha_bucket(F.col("artist")).alias("b")).collect()]
    assert got == [0, 0, 1, 2, 3, 4, 4, 0]


def test_twelve_hour_parsing(spark):
    df = spark.createDataFrame([("05/16/2011 12:05:00 AM",), ("05/16/2011 12:05:00 PM",), ("junk",),
                                ("13/45/2009 25:00:00 PM",), ("02/30/2011 01:00:00 AM",), (None,)], "d string")
    got = [r.ts for r in df.select(parse_12h_timestamp(F.col("d")).alias("ts")).collect()]
    assert got == [dt.datetime(2011, 5, 16, 0, 5), dt.datetime(2011, 5, 16, 12, 5), None, None, None, None]


def test_iso_weeks_and_thursdays(spark):
    df = spark.createDataFrame([(dt.datetime(2014, 12, 29),), (dt.datetime(2016, 1, 1),)], "ts timestamp_ntz")
    rows = df.select(iso_week_year(F.col("ts")).alias("y"), iso_week(F.col("ts")).alias("w")).collect()
    assert [(r.y, r.w) for r in rows] == [(2015, 1), (2015, 53)]
    th = df.select(iso_week_thursday(iso_week_year(F.col("ts")), iso_week(F.col("ts"))).alias("t")).collect()
    assert [r.t for r in th] == [dt.date(2015, 1, 1), dt.date(2015, 12, 31)]


def test_monthly_average_per_month_years(spark):
    ts = [dt.datetime(2001, 1, d) for d in (1, 2, 3)] + [dt.datetime(2002, 1, 5)] + \
         [dt.datetime(2001, 2, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    got = {r.month: r.avg for r in incidents.monthly_average(df).collect()}
    assert got == {1: 2.0, 2: 3.0}


def test_latest_periods_need_not_be_consecutive(spark):
    df = spark.createDataFrame([(y,) for y in (2001, 2005, 2009, 2010, 2010, None)], "year int")
    got = sorted(r.year for r in incidents.latest_periods(df, "year", 3).collect())
    assert got == [2005, 2009, 2010, 2010]


def test_panel_and_correlations(spark):
    rows = []
    for beat, counts in {"a": (1, 2, 3), "b": (2, 4, 6), "c": (2, 1, 0), "d": (5, 5, 5)}.items():
        for year, n in zip((2001, 2002, 2003), counts):
            rows += [(beat, year)] * n
    df = spark.createDataFrame(rows, "beat string, year int")
    panel = incidents.count_panel(df, "beat", "year", 3)
    assert panel.filter((F.col("beat") == "c") & (F.col("year") == 2003)).first().n == 0
    corr = {(r.a, r.b): r.corr for r in incidents.pairwise_correlation(panel, blocks=3).collect()}
    assert len(corr) == 6
    assert corr[("a", "b")] == pytest.approx(1.0)
    assert corr[("a", "c")] == pytest.approx(-1.0) and corr[("b", "c")] == pytest.approx(-1.0)
    assert corr[("a", "d")] is None and corr[("c", "d")] is None


def test_correlation_does_not_depend_on_block_count(spark):
    rows = [(f"b{i:03d}", 2000 + y, (i * 7 + y * y * (i % 5)) % 11) for i in range(40) for y in range(5)]
    panel = spark.createDataFrame(rows, "beat string, year int, n bigint")
    one = {(r.a, r.b): r.corr for r in incidents.pairwise_correlation(panel, blocks=1).collect()}
    many = {(r.a, r.b): r.corr for r in incidents.pairwise_correlation(panel, blocks=7).collect()}
    assert len(one) == 40 * 39 // 2 and one.keys() == many.keys()
    assert all((one[k] is None and many[k] is None) or one[k] == pytest.approx(many[k]) for k in one)


def test_z_test_and_cdf(spark):
    totals = spark.createDataFrame([("before", 1, 10.0), ("before", 2, 12.0), ("before", 3, 14.0),
                                    ("after", 4, 6.0), ("after", 5, 8.0)], "era string, year int, total double")
    r = incidents.era_z_test(totals).first()
    assert r.z == pytest.approx(4.242641, abs=1e-6)
    assert r.cdf == pytest.approx(0.999989, abs=1e-6)


def test_normal_cdf_against_erf(spark):
    zs = [-6.0, -2.5, -1.0, -0.1, 0.0, 0.3, 1.0, 1.96, 4.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.p for r in df.select(normal_cdf(F.col("z")).alias("p")).collect()]
    for z, p in zip(zs, got):
        assert p == pytest.approx(0.5 * (1 + math.erf(z / math.sqrt(2))), abs=1e-12)


def test_lags_count_rows_not_weeks(spark):
    panel = spark.createDataFrame([("b", 2001, w, w) for w in (1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13)],
                                  "beat string, week_year int, week int, n bigint")
    rows = incidents.lag_features(panel).orderBy("week").collect()
    assert rows[2].lag1 == 2 and rows[10].lag10 == 1 and rows[9].lag10 is None


def test_trim_distribution(spark):
    dist = spark.createDataFrame([(1, 90), (2, 5), (3, 3), (4, 2)], "degree bigint, n_nodes bigint")
    got = [(r.degree, r.cumulative) for r in graph.trim_distribution(dist).collect()]
    assert got == [(1, 90), (2, 95), (3, 98)]
    one = spark.createDataFrame([(1, 5)], "degree bigint, n_nodes bigint")
    assert graph.trim_distribution(one).count() == 0


def _edges(spark, rows):
    return spark.createDataFrame([(a, b, dt.datetime(2020, 1, 1 + i)) for i, (a, b) in enumerate(rows)],
                                 "src bigint, dst bigint, ts timestamp_ntz")


def test_degrees_and_reciprocity(spark):
    e = _edges(spark, [(1, 2), (1, 2), (2, 1), (1, 3)])
    assert {r.node: r.degree for r in graph.undirected_degree(e).collect()} == {1: 2, 2: 1, 3: 1}
    assert {r.node: r.degree for r in graph.out_degree(e).collect()} == {1: 2, 2: 1}
    r = graph.reciprocity(e).first()
    assert (r.reciprocal, r.total) == (1.0, 2.0)
    r = graph.reciprocity(_edges(spark, [(1, 2), (1, 2), (2, 1), (1, 3), (4, 4)])).first()
    assert (r.reciprocal, r.total) == (1.5, 2.5)
    empty = spark.createDataFrame([], "src bigint, dst bigint, ts timestamp_ntz")
    assert graph.reciprocity(empty).first().ratio == 0.0


def test_reciprocity_over_time_strict_bounds(spark):
    e = spark.createDataFrame([(1, 2, dt.datetime(2010, 3, 1)), (2, 1, dt.datetime(2010, 7, 1))],
                              "src bigint, dst bigint, ts timestamp_ntz")
    rows = graph.reciprocity_over_time(e, "2010-01-01", "2011-01-01", 6).collect()
    assert [(r.cutoff, r.pct) for r in rows] == [(dt.datetime(2010, 7, 1), 0.0), (dt.datetime(2011, 1, 1), 100.0)]


def test_reciprocity_over_time_equals_per_cutoff_reciprocity(spark):
    rows = [((i * 37) % 23, (i * 11) % 19, dt.datetime(2010, 1, 2) + dt.timedelta(days=3 * i)) for i in range(200)]
    e = spark.createDataFrame(rows, "src bigint, dst bigint, ts timestamp_ntz")
    got = graph.reciprocity_over_time(e, "2010-01-01", "2011-06-01", 2).collect()
    for r in got:
        part = e.filter((F.col("ts") > dt.datetime(2010, 1, 1)) & (F.col("ts") < r.cutoff))
        assert r.pct == pytest.approx(graph.reciprocity(part).first().pct)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from pallas.plans import incidents as plan
    a = sorted(plan.weekly_beat_counts(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(plan.weekly_beat_counts(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_plans_stay_in_the_jvm(spark, small_dir):
    import contextlib
    import io

    from pallas.plans import incidents as inc
    from pallas.plans import payments as pay
    from pallas.plans import records as rec

    def plan_text(df):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        return buf.getvalue()

    for df in (inc.weekly_beat_lags(spark, small_dir), pay.reciprocity_over_time(spark, small_dir),
               pay.memo_features_standardized(spark, small_dir), inc.beat_pair_correlations(spark, small_dir)):
        text = plan_text(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text
    assert "Exchange" not in plan_text(rec.unflagged_measurements(spark, small_dir))


def test_in_and_out_degrees_have_equal_sums(spark, small_dir):
    from pallas.plans import payments as pay
    out_sum = pay.out_degree(spark, small_dir).agg(F.sum("degree")).first()[0]
    in_sum = pay.in_degree(spark, small_dir).agg(F.sum("degree")).first()[0]
    assert out_sum == in_sum == pay.first_contact_edges(spark, small_dir).count()


def test_forest_beats_the_mean_on_a_planted_signal(spark):
    from pallas.operators import forecast
    # Made-up weekly rows whose count follows the previous week's count.
    rows = []
    for b in range(30):
        for w in range(1, 41):
            lag1 = (b * 3 + w * 7) % 13
            rows.append((f"{b:04d}", 2010, w, b, 5.0, lag1, 0, 0, 0, 0, 0, float(2 * lag1 + 1)))
    df = spark.createDataFrame(rows, "beat string, week_year int, week int, beat_num int, rate double, "
                                     "lag1 bigint, lag2 bigint, lag3 bigint, lag4 bigint, lag5 bigint, "
                                     "lag10 bigint, label double")
    r2 = forecast.forecast_r2(forecast.forecast_counts(df, trees=20)).first().r2
    assert r2 > 0.8


def test_song_filter_is_map_only(spark, small_dir):
    import contextlib
    import io

    from pallas.operators import records as ops
    from pallas.plans import records as rec
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        ops.songs_in_years(rec.song_records(spark, small_dir)).explain()
    assert "Exchange" not in buf.getvalue()


def test_half_year_cutoffs():
    cuts = graph.half_year_cutoffs("2010-01-01", "2016-06-01", 6)
    assert len(cuts) == 13 and cuts[0] == "2010-07-01" and cuts[-2] == "2016-01-01" and cuts[-1] == "2016-06-01"
    assert graph.half_year_cutoffs("2010-08-31", "2011-01-01", 6) == ["2011-01-01"]
    assert graph.half_year_cutoffs("2010-08-31", "2011-03-01", 6) == ["2011-02-28", "2011-03-01"]


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from comparison import assert_same_rows, duck

    from pallas.plans import incidents as inc
    from pallas.plans import payments as pay
    from pallas.plans import ratings as rat

    con = duck(small_dir)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert_same_rows(inc.incident_calendar_features(spark, small_dir), con, inc.INCIDENT_CALENDAR_FEATURES_SQL)
        assert_same_rows(inc.arrests_by_hour(spark, small_dir), con, inc.ARRESTS_BY_HOUR_SQL, ordered=True)
        assert_same_rows(pay.reciprocity_over_time(spark, small_dir), con, pay.RECIPROCITY_OVER_TIME_SQL,
                         ordered=True)
        assert_same_rows(pay.top_emoji_by_weekday(spark, small_dir), con, pay.TOP_EMOJI_BY_WEEKDAY_SQL)
        assert_same_rows(rat.ratings(spark, small_dir), con, rat.RATINGS_TABLE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    from comparison import assert_same_rows, duck

    from pallas.plans import incidents as inc
    from pallas.plans import ratings as rat
    from pallas.plans import records as rec

    con = duck(odd_dir)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(rec.weather_records(spark, odd_dir), con, rec.WEATHER_RECORDS_SQL)
        assert_same_rows(rec.song_records(spark, odd_dir), con, rec.SONG_RECORDS_SQL)
        assert_same_rows(rat.ratings(spark, odd_dir), con, rat.RATINGS_TABLE_SQL)
        assert_same_rows(inc.incident_calendar_features(spark, odd_dir), con, inc.INCIDENT_CALENDAR_FEATURES_SQL)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def _plan_text(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_bounded_sides_are_broadcast_and_top_k_is_limited_early(spark, small_dir):
    from pallas.operators import incidents as inc_ops
    from pallas.plans import incidents as inc
    from pallas.plans import payments as pay
    latest = inc_ops.latest_periods(inc.current(spark, small_dir, ["year", "block"]), "year", 3)
    assert "BroadcastHashJoin" in _plan_text(latest)
    assert "WindowGroupLimit" in _plan_text(pay.top_emoji_by_weekday(spark, small_dir))
    top = inc_ops.top_counts(inc.current(spark, small_dir, ["block"]), "block")
    assert "TakeOrderedAndProject" in _plan_text(top)
