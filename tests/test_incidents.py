"""Incident jobs against SQL over the same tables."""

import pytest
from comparison import assert_same_rows, duck

from pallas.plans import incidents as plan

UNORDERED = [
    (plan.current_incident_reports, plan.CURRENT_INCIDENT_REPORTS_SQL),
    (plan.merge_incident_exports, plan.MERGED_INCIDENT_REPORTS_SQL),
    (plan.incident_calendar_features, plan.INCIDENT_CALENDAR_FEATURES_SQL),
    (plan.latest_years_incidents, plan.LATEST_YEARS_INCIDENTS_SQL),
    (plan.weekly_beat_counts, plan.WEEKLY_BEAT_COUNTS_SQL),
    (plan.weekly_beat_lags, plan.WEEKLY_BEAT_LAGS_SQL),
    (plan.monthly_rates_long, plan.MONTHLY_RATES_LONG_SQL),
    (plan.forecast_feature_table, plan.FORECAST_FEATURE_TABLE_SQL),
    (plan.beat_year_panel, plan.BEAT_YEAR_PANEL_SQL),
    (plan.beat_pair_correlations, plan.BEAT_PAIR_CORRELATIONS_SQL),
    (plan.incident_eras, plan.INCIDENT_ERAS_SQL),
    (plan.era_yearly_totals, plan.ERA_YEARLY_TOTALS_SQL),
    (plan.incident_era_z_test, plan.INCIDENT_ERA_Z_TEST_SQL),
]
ORDERED = [
    (plan.incidents_monthly_average, plan.INCIDENTS_MONTHLY_AVERAGE_SQL),
    (plan.arrests_by_hour, plan.ARRESTS_BY_HOUR_SQL),
    (plan.arrests_by_weekday, plan.ARRESTS_BY_WEEKDAY_SQL),
    (plan.arrests_by_month, plan.ARRESTS_BY_MONTH_SQL),
    (plan.top_blocks_latest_years, plan.TOP_BLOCKS_LATEST_YEARS_SQL),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[c[0].__name__ for c in UNORDERED])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql_in_order(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql, ordered=True)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ranking_matches_sql_row_for_row(spark, request, which):
    # Correlations come from exact integer sums, so the order (including
    # ties) is the same as the SQL's, not just the set of rows.
    data_dir = request.getfixturevalue(which)
    rows = [tuple(r) for r in plan.beat_correlation_ranking(spark, data_dir).collect()]
    want = duck(data_dir).execute(plan.BEAT_CORRELATION_RANKING_SQL).fetchall()
    assert rows == [tuple(r) for r in want]
    assert not any(("13" in r[0][:2]) or ("13" in r[1][:2]) for r in rows)


def test_jobs_read_a_precomputed_current_table(spark, odd_dir, tmp_path):
    # Write the current table once, then every job can read it instead of
    # de-duplicating the raw exports again; the answers must not change.
    current_dir = str(tmp_path / "current")
    plan.current_incident_reports(spark, odd_dir, current_dir)
    con = duck(odd_dir)
    for job, sql in [(plan.incident_calendar_features, plan.INCIDENT_CALENDAR_FEATURES_SQL),
                     (plan.arrests_by_hour, plan.ARRESTS_BY_HOUR_SQL),
                     (plan.latest_years_incidents, plan.LATEST_YEARS_INCIDENTS_SQL),
                     (plan.weekly_beat_lags, plan.WEEKLY_BEAT_LAGS_SQL),
                     (plan.beat_pair_correlations, plan.BEAT_PAIR_CORRELATIONS_SQL),
                     (plan.incident_era_z_test, plan.INCIDENT_ERA_Z_TEST_SQL)]:
        assert_same_rows(job(spark, odd_dir, current_dir=current_dir), con, sql)
    files = plan.weekly_beat_counts(spark, odd_dir, current_dir=current_dir).inputFiles()
    assert files and not any("incidents.parquet" in f for f in files)


def test_upserting_exports_in_parts_equals_the_whole(spark, odd_dir, tmp_path):
    from pallas.sources.tables import read_table
    exports = read_table(spark, odd_dir, "incidents")
    # Deliver the exports in two parts split by the update month, so many
    # reports get their versions in both parts and in either order.
    first, second = exports.filter("updated_on >= '07'"), exports.filter("updated_on < '07'")
    current_dir = str(tmp_path / "current")
    plan.upsert_incident_reports(spark, first, current_dir)
    plan.upsert_incident_reports(spark, second, current_dir)
    result = plan.upsert_incident_reports(spark, second, current_dir)  # applied again: no change
    assert_same_rows(result, duck(odd_dir), plan.CURRENT_INCIDENT_REPORTS_SQL)
