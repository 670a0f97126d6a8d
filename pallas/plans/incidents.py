"""Jobs over the incident-report export table.

The export holds one row per report version; every job first reduces it to
the current version of each report, carrying only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pallas.operators import incident_links
from pallas.operators import incidents as ops
from pallas.operators.change_points import change_points
from pallas.operators.records import flagged_rows
from pallas.plans._io import output_folder
from pallas.plans.sql_snippets import CURRENT_REPORTS, CURRENT_WITH_TS, JAVA_TRIM, TWELVE_HOUR
from pallas.session import materialize
from pallas.sources import sinks
from pallas.sources.tables import read_table


def current(spark: SparkSession, data_dir: str, columns=None, current_dir: str | None = None) -> DataFrame:
    """Current version of every report, with the requested columns.

    By default it is derived from the raw exports (one shuffle on ``id``).
    A pipeline that runs many incident jobs writes the current table once
    with :func:`current_incident_reports` and passes its folder as
    ``current_dir``; the jobs then read only the columns they need from it.
    """
    if current_dir is not None:
        table = sinks.read_latest_version(spark, current_dir)
        cols = [c for c in (columns or [c for c in ops.INCIDENT_COLUMNS if c != "id"]) if c != "id"]
        return table.select("id", *cols)
    return ops.current_reports(read_table(spark, data_dir, "incidents"), columns)


def current_with_ts(spark: SparkSession, data_dir: str, columns=(), current_dir: str | None = None) -> DataFrame:
    """Current reports with the parsed occurrence time ``ts``."""
    df = current(spark, data_dir, ["date", *columns], current_dir)
    return ops.with_timestamp(df).drop("date")


# ------------------------------------------------------------ current table

CURRENT_INCIDENT_REPORTS_SQL = CURRENT_REPORTS
MERGED_INCIDENT_REPORTS_SQL = CURRENT_REPORTS


def current_incident_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge report versions into one current row per id and write the
    current table (Parquet) as a new version of ``out_dir`` (default: a fresh
    folder).  Rerunning on the same input writes an identical newest version,
    which is what readers of the table see."""
    result = current(spark, data_dir).select(*ops.INCIDENT_COLUMNS)
    table = out_dir or output_folder(spark, "current_incident_reports", None)
    return spark.read.parquet(sinks.write_table_version(result, table))


def upsert_incident_reports(spark: SparkSession, exports: DataFrame, current_dir: str) -> DataFrame:
    """Merge newly exported report versions into the current table.

    The newest version of the table at ``current_dir`` (if any) and the new
    exports are reduced together to the latest version per id, and the
    result is written as the table's next version; rows of ids that did not
    change are carried over.  Each run costs one shuffle of the current table
    plus the new rows, not of the whole export history, and applying the
    same exports twice changes nothing.
    """
    columns = list(ops.INCIDENT_COLUMNS)
    rows = exports.select(*columns)
    try:
        rows = sinks.read_latest_version(spark, current_dir).select(*columns).unionByName(rows)
    except AnalysisException:
        pass
    merged = ops.current_reports(rows).select(*columns)
    return spark.read.parquet(sinks.write_table_version(merged, current_dir))


def merge_incident_exports(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Merge the export table of ``data_dir`` into the current table at
    ``current_dir`` (default: a new, empty one) with
    :func:`upsert_incident_reports`, and return the merged table."""
    table = current_dir or output_folder(spark, "merged_incident_reports", None)
    return upsert_incident_reports(spark, read_table(spark, data_dir, "incidents"), table)


# ----------------------------------------------------------- report history

INCIDENT_REPORT_HISTORY_SQL = f"""
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, * EXCLUDE (id, valid_from)
FROM (SELECT DISTINCT *, CAST({TWELVE_HOUR.format(x='updated_on')} AS TIMESTAMP) AS valid_from FROM incidents) v
WHERE valid_from IS NOT NULL
"""


def incident_report_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every version of each report with the period in which it was current.

    The exports are added to the history at ``history_dir`` (default: a new one),
    which closes the previous version of the reports they update, and the
    whole is written as the table's next version.  Versions without a readable
    update time are kept in the table ``undated`` inside that folder.
    """
    exports = read_table(spark, data_dir, "incidents").select(*ops.INCIDENT_COLUMNS)
    table = history_dir or output_folder(spark, "incident_report_history", None)
    undated = ops.undated_versions(exports)
    try:
        undated = sinks.read_latest_version(spark, f"{table}/undated").unionByName(undated).distinct()
    except AnalysisException:
        pass
    sinks.write_table_version(undated, f"{table}/undated")
    try:
        exports = sinks.read_latest_version(spark, table).select(*ops.INCIDENT_COLUMNS).unionByName(exports)
    except AnalysisException:
        pass
    return spark.read.parquet(sinks.write_table_version(ops.report_history(exports), table))


# ------------------------------------------------------- calendar profiles

INCIDENT_CALENDAR_FEATURES_SQL = f"""
SELECT id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(weekofyear(ts) AS INTEGER) AS week, CAST(isoyear(ts) AS INTEGER) AS week_year,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, strftime(ts, '%a') AS day_name
FROM ({CURRENT_WITH_TS}) c
"""

INCIDENTS_MONTHLY_AVERAGE_SQL = f"""
SELECT month, CAST(sum(c) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_years,
       CAST(sum(c) AS DOUBLE) / count(*) AS avg
FROM (SELECT CAST(month(ts) AS INTEGER) AS month, year(ts) AS y, count(*) AS c
      FROM ({CURRENT_WITH_TS}) t WHERE ts IS NOT NULL GROUP BY 1, 2) m
GROUP BY month ORDER BY month
"""

ARRESTS_BY_HOUR_SQL = f"""
SELECT CAST(hour(ts) + 1 AS INTEGER) AS hour, count(*) AS n
FROM ({CURRENT_WITH_TS}) t WHERE arrest AND ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

ARRESTS_BY_WEEKDAY_SQL = f"""
SELECT strftime(ts, '%a') AS day, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, count(*) AS n
FROM ({CURRENT_WITH_TS}) t WHERE arrest AND ts IS NOT NULL GROUP BY 1, 2 ORDER BY 2
"""

ARRESTS_BY_MONTH_SQL = f"""
SELECT CAST(month(ts) AS INTEGER) AS month, count(*) AS n
FROM ({CURRENT_WITH_TS}) t WHERE arrest AND ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def incident_calendar_features(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Parsed occurrence time and its calendar parts, one row per report."""
    return ops.calendar_features(current(spark, data_dir, ["date"], current_dir)).select(
        "id", "ts", "year", "month", "day", "hour", "week", "week_year", "day_of_week", "day_name"
    )


def incidents_monthly_average(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Average reports per calendar month over the years that month occurs."""
    return ops.monthly_average(current_with_ts(spark, data_dir, current_dir=current_dir))


def _arrests(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    # The arrest flag is read from each report's current version: a later
    # export may flip it, so the filter comes after the de-duplication.
    return flagged_rows(current_with_ts(spark, data_dir, ["arrest"], current_dir), "arrest", True)


def arrests_by_hour(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Hourly profile of arrests, hours labelled 1-24."""
    return ops.counts_by_hour(_arrests(spark, data_dir, current_dir))


def arrests_by_weekday(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Weekday profile of arrests, Sunday first."""
    return ops.counts_by_weekday(_arrests(spark, data_dir, current_dir))


def arrests_by_month(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Monthly profile of arrests, all years together."""
    return ops.counts_by_month(_arrests(spark, data_dir, current_dir))


# ------------------------------------------------------ latest years, blocks

_LATEST_YEARS = "SELECT DISTINCT year FROM ({cur}) y WHERE year IS NOT NULL ORDER BY year DESC LIMIT {n}"

LATEST_YEARS_INCIDENTS_SQL = f"""
SELECT id, year, block FROM ({CURRENT_REPORTS}) c
WHERE year IN ({_LATEST_YEARS.format(cur=CURRENT_REPORTS, n=3)})
"""

TOP_BLOCKS_LATEST_YEARS_SQL = f"""
SELECT block, count(*) AS n FROM ({LATEST_YEARS_INCIDENTS_SQL}) l
GROUP BY block ORDER BY n DESC, block ASC LIMIT 10
"""


def latest_years_incidents(spark: SparkSession, data_dir: str, n_years: int = 3,
                           current_dir: str | None = None) -> DataFrame:
    """Current reports from the ``n_years`` latest distinct years present."""
    return ops.latest_periods(current(spark, data_dir, ["year", "block"], current_dir), "year", n_years).select(
        "id", "year", "block"
    )


def top_blocks_latest_years(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            years: int = 3, k: int = 10, current_dir: str | None = None) -> DataFrame:
    """Ten blocks with the most reports in the latest three years, written
    as CSV and returned in rank order."""
    result = ops.top_blocks(current(spark, data_dir, ["year", "block"], current_dir), years=years, k=k)
    out = output_folder(spark, "top_blocks_latest_years", out_dir)
    return sinks.save_with_text(result.coalesce(1), out, sinks.write_delimited).orderBy(F.desc("n"), "block")


# ---------------------------------------------------------- weekly panels

_USABLE_BEAT = f"beat IS NOT NULL AND {JAVA_TRIM.format(x='beat')} <> ''"

WEEKLY_BEAT_COUNTS_SQL = f"""
SELECT beat, CAST(isoyear(ts) AS INTEGER) AS week_year, CAST(weekofyear(ts) AS INTEGER) AS week, count(*) AS n
FROM ({CURRENT_WITH_TS}) t WHERE {_USABLE_BEAT} AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

WEEKLY_BEAT_LAGS_SQL = f"""
SELECT beat, week_year, week, n,
  lag(n, 1) OVER w AS lag1, lag(n, 2) OVER w AS lag2, lag(n, 3) OVER w AS lag3,
  lag(n, 4) OVER w AS lag4, lag(n, 5) OVER w AS lag5, lag(n, 10) OVER w AS lag10
FROM ({WEEKLY_BEAT_COUNTS_SQL}) c
WINDOW w AS (PARTITION BY beat ORDER BY week_year, week)
"""

BEAT_WEEKLY_PROFILE_SQL = f"""
SELECT beat, count(*) AS n_weeks, CAST(sum(n) AS BIGINT) AS n_reports, sum(n) / count(*) AS avg_reports
FROM ({WEEKLY_BEAT_COUNTS_SQL}) w GROUP BY beat
"""

MONTHLY_RATES_LONG_SQL = """
SELECT year, m.month, CAST(CASE m.month
  WHEN 1 THEN jan WHEN 2 THEN feb WHEN 3 THEN mar WHEN 4 THEN apr WHEN 5 THEN may WHEN 6 THEN jun
  WHEN 7 THEN jul WHEN 8 THEN aug WHEN 9 THEN sep WHEN 10 THEN oct WHEN 11 THEN nov ELSE dec END AS DOUBLE) AS value
FROM monthly_rates
JOIN (SELECT CAST(range + 1 AS INTEGER) AS month FROM range(12)) m ON TRUE
"""

FORECAST_FEATURE_TABLE_SQL = f"""
SELECT l.beat, l.week_year, l.week, TRY_CAST(l.beat AS INTEGER) AS beat_num, r.value AS rate,
       lag1, lag2, lag3, lag4, lag5, lag10, CAST(n AS DOUBLE) AS label
FROM (SELECT *, make_date(week_year, 1, 4) - CAST(isodow(make_date(week_year, 1, 4)) - 1 AS INTEGER)
                + CAST((week - 1) * 7 + 3 AS INTEGER) AS thu
      FROM ({WEEKLY_BEAT_LAGS_SQL}) x) l
JOIN ({MONTHLY_RATES_LONG_SQL}) r ON r.year = year(l.thu) AND r.month = month(l.thu)
WHERE r.value IS NOT NULL AND lag1 IS NOT NULL AND lag2 IS NOT NULL AND lag3 IS NOT NULL
  AND lag4 IS NOT NULL AND lag5 IS NOT NULL AND lag10 IS NOT NULL
"""


def weekly_beat_counts(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Reports per beat and ISO week."""
    return ops.weekly_counts(current_with_ts(spark, data_dir, ["beat"], current_dir))


def beat_weekly_profile(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Average weekly reports of each beat over the weeks in which it has any."""
    return ops.weekly_profile(weekly_beat_counts(spark, data_dir, current_dir))


def weekly_beat_lags(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Weekly beat counts with the counts 1-5 and 10 rows earlier."""
    return ops.lag_features(weekly_beat_counts(spark, data_dir, current_dir))


def monthly_rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide monthly indicator as one row per year and month."""
    return ops.unpivot_months(read_table(spark, data_dir, "monthly_rates"))


def forecast_feature_table(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Model rows for weekly beat forecasts: lags plus the monthly indicator
    of the month holding the week's Thursday."""
    joined = ops.join_monthly_rate(weekly_beat_lags(spark, data_dir, current_dir), monthly_rates_long(spark, data_dir))
    return ops.forecast_features(joined)


# ------------------------------------------------- yearly panel, correlation

BEAT_YEAR_PANEL_SQL = f"""
WITH cur AS ({CURRENT_REPORTS}),
yrs AS ({_LATEST_YEARS.format(cur='SELECT * FROM cur', n=5)}),
cnt AS (SELECT beat, year, count(*) AS n FROM cur
        WHERE {_USABLE_BEAT} AND year IN (SELECT year FROM yrs) GROUP BY beat, year),
beats AS (SELECT DISTINCT beat FROM cnt)
SELECT b.beat, y.year, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM beats b JOIN yrs y ON TRUE LEFT JOIN cnt c ON c.beat = b.beat AND c.year = y.year
"""

BEAT_PAIR_CORRELATIONS_SQL = f"""
WITH p AS ({BEAT_YEAR_PANEL_SQL}),
v AS (SELECT beat, count(*) AS k, sum(n) AS sx, sum(n * n) AS sxx FROM p GROUP BY beat),
xy AS (SELECT x.beat AS a, y.beat AS b, sum(x.n * y.n) AS sab FROM p x JOIN p y
       ON x.year = y.year AND x.beat < y.beat GROUP BY x.beat, y.beat),
t AS (SELECT xy.a, xy.b, va.k * xy.sab - va.sx * vb.sx AS num,
             va.k * va.sxx - va.sx * va.sx AS da, vb.k * vb.sxx - vb.sx * vb.sx AS db
      FROM xy JOIN v va ON va.beat = xy.a JOIN v vb ON vb.beat = xy.b)
SELECT a, b, CASE WHEN da > 0 AND db > 0
                  THEN CAST(num AS DOUBLE) / sqrt(CAST(da AS DOUBLE) * CAST(db AS DOUBLE)) END AS corr
FROM t
"""

BEAT_CORRELATION_RANKING_SQL = f"""
SELECT * FROM ({BEAT_PAIR_CORRELATIONS_SQL}) c
WHERE NOT regexp_matches(a, '13..') AND NOT regexp_matches(b, '13..')
  AND NOT regexp_matches(a, '23..') AND NOT regexp_matches(b, '23..')
  AND NOT regexp_matches(a, '21..') AND NOT regexp_matches(b, '21..')
ORDER BY corr DESC NULLS LAST, a, b
"""


def beat_year_panel(spark: SparkSession, data_dir: str, n_years: int = 5,
                    current_dir: str | None = None) -> DataFrame:
    """Zero-filled beat x year counts over the latest ``n_years`` years."""
    return ops.count_panel(current(spark, data_dir, ["beat", "year"], current_dir), "beat", "year", n_years)


def beat_pair_correlations(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Pearson correlation of yearly counts for every pair of beats."""
    return ops.pairwise_correlation(beat_year_panel(spark, data_dir, current_dir=current_dir))


def beat_correlation_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             exclude=("13..", "23..", "21.."), current_dir: str | None = None) -> DataFrame:
    """Beat pairs ranked by correlation without excluded beats, written as CSV."""
    panel = beat_year_panel(spark, data_dir, current_dir=current_dir)
    for pattern in exclude:  # before pairing, not after
        panel = panel.filter(~F.col("beat").rlike(pattern))
    ranked = ops.ranked_pairs(ops.pairwise_correlation(panel), ())
    out = output_folder(spark, "beat_correlation_ranking", out_dir)
    return sinks.save_with_text(ranked, out, sinks.write_delimited).orderBy(F.desc_nulls_last("corr"), "a", "b")


# ------------------------------------------------------ before/after test

INCIDENT_ERAS_SQL = f"""
SELECT id, CASE WHEN ts IS NULL THEN NULL WHEN CAST(ts AS DATE) < DATE '2011-05-16' THEN 'before'
                ELSE 'after' END AS era,
       CAST(year(ts) AS INTEGER) AS year
FROM ({CURRENT_WITH_TS}) t
"""

ERA_YEARLY_TOTALS_SQL = f"""
SELECT era, year, CAST(count(*) AS DOUBLE) AS total FROM ({INCIDENT_ERAS_SQL}) e
WHERE era IS NOT NULL GROUP BY era, year
"""


def _era_z_sql() -> str:
    from pallas.functions.stats import normal_cdf_sql

    var = "(sb * sb / nb + sa * sa / na)"
    z = f"CASE WHEN nb > 0 AND na > 0 AND {var} > 0 THEN (mb - ma) / sqrt({var}) END"
    return f"""
SELECT mb AS mean_before, sb AS sd_before, nb AS n_before, ma AS mean_after, sa AS sd_after,
       na AS n_after, {z} AS z, {normal_cdf_sql(z)} AS cdf
FROM (SELECT avg(total) FILTER (WHERE era = 'before') AS mb,
             stddev_pop(total) FILTER (WHERE era = 'before') AS sb,
             count(total) FILTER (WHERE era = 'before') AS nb,
             avg(total) FILTER (WHERE era = 'after') AS ma,
             stddev_pop(total) FILTER (WHERE era = 'after') AS sa,
             count(total) FILTER (WHERE era = 'after') AS na
      FROM ({ERA_YEARLY_TOTALS_SQL}) t) s
"""


INCIDENT_ERA_Z_TEST_SQL = _era_z_sql()


def incident_eras(spark: SparkSession, data_dir: str, cutover: str = "2011-05-16",
                  current_dir: str | None = None) -> DataFrame:
    """Each report labelled 'before' or 'after' the cutover date."""
    return ops.label_eras(current_with_ts(spark, data_dir, current_dir=current_dir), cutover=cutover).select("id", "era", "year")


def era_yearly_totals(spark: SparkSession, data_dir: str, cutover: str = "2011-05-16",
                      weights: dict | None = None, current_dir: str | None = None) -> DataFrame:
    """Weighted yearly totals per era."""
    return ops.weighted_yearly_totals(incident_eras(spark, data_dir, cutover, current_dir), weights)


def incident_era_z_test(spark: SparkSession, data_dir: str, cutover: str = "2011-05-16",
                        weights: dict | None = None, current_dir: str | None = None) -> DataFrame:
    """z statistic of yearly totals before vs after the cutover, and its CDF."""
    return ops.era_z_test(era_yearly_totals(spark, data_dir, cutover, weights, current_dir))


# --------------------------------------------------------- linked reports

NEAR_REPEAT_INCIDENTS_SQL = f"""
WITH r AS (SELECT id, primary_type, x_coordinate * 0.3048 AS x, y_coordinate * 0.3048 AS y,
                  CAST(epoch(ts) AS BIGINT) AS t
           FROM ({CURRENT_WITH_TS}) c WHERE ts IS NOT NULL AND isfinite(x_coordinate) AND isfinite(y_coordinate)),
pairs AS (SELECT a.primary_type, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance, abs(a.t - b.t) AS delay
          FROM r a JOIN r b ON a.primary_type = b.primary_type AND a.id < b.id
          WHERE abs(a.t - b.t) < 14 * 86400)
SELECT primary_type, CAST(floor(distance / 50) * 50 AS INTEGER) AS distance_m,
       CAST(delay // 86400 AS INTEGER) AS delay_days, count(*) AS n_pairs
FROM pairs WHERE distance < 200 GROUP BY ALL
"""

ARREST_PRIOR_REPORT_SQL = f"""
WITH r AS (SELECT id, block, ts, primary_type, arrest FROM ({CURRENT_WITH_TS}) c),
latest AS (SELECT block, ts, max(id) AS id, arg_max(primary_type, id) AS primary_type
           FROM r WHERE ts IS NOT NULL GROUP BY block, ts)
SELECT a.id, a.block, a.ts, p.id AS prior_id, p.ts AS prior_ts, p.primary_type AS prior_type
FROM (SELECT * FROM r WHERE arrest) a ASOF LEFT JOIN latest p ON a.block = p.block AND a.ts > p.ts
"""


def near_repeat_incidents(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """How often a like offence follows within 200 metres and 14 days, by distance
    and delay."""
    columns = ["primary_type", "x_coordinate", "y_coordinate"]
    reports = materialize(current_with_ts(spark, data_dir, columns, current_dir), "near_repeat_reports")
    return incident_links.near_repeats(reports)


def arrest_prior_report(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """The last earlier report on the same block before each report with an arrest."""
    reports = current_with_ts(spark, data_dir, ["block", "primary_type", "arrest"], current_dir)
    return incident_links.prior_reports(materialize(reports, "prior_reports"))


def beat_change_points(spark: SparkSession, data_dir: str, current_dir: str | None = None) -> DataFrame:
    """Weeks in which a beat's usual number of weekly reports changed, with its level
    from there on."""
    return change_points(materialize(weekly_beat_counts(spark, data_dir, current_dir), "change_point_weeks"))
