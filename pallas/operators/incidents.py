"""Incident-report analytics: de-duplication, calendar profiles, panels,
before/after tests and pairwise correlations.

Input is the raw export table: one row per report version.  Most operators
start from :func:`current_reports`, which keeps the latest version of each
report id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pallas.functions.calendar import (
    day_name,
    iso_week,
    iso_week_thursday,
    iso_week_year,
    parse_12h_timestamp,
)
from pallas.functions.stats import normal_cdf
from pallas.functions.text import java_trim

INCIDENT_COLUMNS = (
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
)


# --------------------------------------------------------------------------
# Current reports and calendar parts
# --------------------------------------------------------------------------

def current_reports(incidents: DataFrame, columns=None) -> DataFrame:
    """One row per report id: the version with the greatest ``updated_on``.

    ``columns`` limits the carried columns (``id`` is always kept), so a job
    that needs three columns shuffles three columns.  Versions whose update
    time cannot be parsed rank below every parseable one.  Few reports have
    more than one version, so a partial aggregate before the shuffle would sort
    every row for little; the rows are dealt by ``id`` first.
    """
    cols = list(columns) if columns else [c for c in incidents.columns if c != "id"]
    cols = [c for c in cols if c != "id"]
    versions = incidents.select("id", *cols, parse_12h_timestamp(F.col("updated_on")).alias("_u"))
    rank_key = F.struct(F.col("_u").isNotNull().alias("ok"), F.col("_u").alias("u"))
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), rank_key).alias("r")
    return versions.repartition("id").groupBy("id").agg(latest).select("id", *[F.col("r")[c].alias(c) for c in cols])


def report_history(incidents: DataFrame) -> DataFrame:
    """Every version of each report with the period in which it was current.

    Adds ``valid_from`` (the update time) and ``valid_to`` (that of the next
    version, null for the latest).  Copies of a version are one row; versions
    without a readable update time are left out (see :func:`undated_versions`).
    """
    dated = incidents.withColumn("valid_from", parse_12h_timestamp(F.col("updated_on"))).filter("valid_from is not null")
    versions = dated.repartition("id").dropDuplicates(["id", "valid_from"])
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    rest = [c for c in incidents.columns if c != "id"]
    return versions.select("id", "valid_from", following.alias("valid_to"), *rest)


def undated_versions(incidents: DataFrame) -> DataFrame:
    """Report versions whose update time can't be read."""
    return incidents.filter(parse_12h_timestamp(F.col("updated_on")).isNull())


def with_timestamp(df: DataFrame, source: str = "date", ts: str = "ts") -> DataFrame:
    """Add the parsed 12-hour occurrence time as ``timestamp_ntz``."""
    return df.withColumn(ts, parse_12h_timestamp(F.col(source)))


def calendar_features(df: DataFrame, source: str = "date") -> DataFrame:
    """Parse the occurrence time and derive its calendar parts.

    Adds ``ts, year, month, day, hour, week, week_year, day_of_week`` (1 =
    Sunday) and ``day_name``; all null when the time does not parse.
    """
    ts = parse_12h_timestamp(F.col(source))
    # The derived year replaces any exported year column.
    return df.drop("year").withColumn("ts", ts).select(
        "*",
        F.year("ts").alias("year"),
        F.month("ts").alias("month"),
        F.dayofmonth("ts").alias("day"),
        F.hour("ts").alias("hour"),
        iso_week(F.col("ts")).alias("week"),
        iso_week_year(F.col("ts")).alias("week_year"),
        F.dayofweek("ts").alias("day_of_week"),
        day_name(F.col("ts")).alias("day_name"),
    )


# --------------------------------------------------------------------------
# Calendar profiles
# --------------------------------------------------------------------------

def monthly_average(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Reports per calendar month divided by the number of distinct years in
    which that month has reports; ordered by month.

    Two hash aggregates: (month, year) counts, then a tiny roll-up per month,
    instead of a distinct-count expansion over raw rows.
    """
    per_month_year = (
        df.filter(F.col(ts).isNotNull())
        .groupBy(F.month(ts).alias("month"), F.year(ts).alias("y"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_month_year.groupBy("month")
        .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_years"))
        .withColumn("avg", F.col("n") / F.col("n_years"))
        .orderBy("month")
    )


def counts_by_hour(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Reports per hour labelled 1..24 (00:00-00:59 is 1); null times dropped."""
    return (
        df.filter(F.col(ts).isNotNull())
        .groupBy((F.hour(ts) + 1).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("hour")
    )


def counts_by_weekday(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Reports per weekday, Sunday (1) to Saturday (7); null times dropped."""
    return (
        df.filter(F.col(ts).isNotNull())
        .groupBy(day_name(F.col(ts)).alias("day"), F.dayofweek(ts).alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("day_of_week")
    )


def counts_by_month(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Reports per month 1..12 over all years; null times dropped."""
    return (
        df.filter(F.col(ts).isNotNull())
        .groupBy(F.month(ts).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("month")
    )


# --------------------------------------------------------------------------
# Latest periods and top blocks
# --------------------------------------------------------------------------

def latest_period_values(df: DataFrame, period: str = "year", n: int = 3) -> DataFrame:
    """The ``n`` greatest distinct non-null values of ``period`` (at most n rows)."""
    return (
        df.select(period).filter(F.col(period).isNotNull()).distinct()
        .orderBy(F.desc(period)).limit(n)
    )


def latest_periods(df: DataFrame, period: str = "year", n: int = 3) -> DataFrame:
    """Rows whose ``period`` is among the ``n`` greatest distinct values
    present, consecutive or not.  The period list has at most ``n`` rows, a
    proven bound, so it is broadcast: the rows are filtered where they are
    and a busy period never meets a shuffle."""
    return df.join(F.broadcast(latest_period_values(df, period, n)), on=period, how="left_semi")


def top_counts(df: DataFrame, key: str, k: int = 10, n: str = "n") -> DataFrame:
    """The ``k`` most frequent values of ``key``: count descending, then key
    ascending.  Planned as a partial/final aggregate plus a bounded top-k."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias(n))
        .orderBy(F.desc(n), F.asc(key)).limit(k)
    )


def top_blocks(df: DataFrame, block: str = "block", year: str = "year", years: int = 3, k: int = 10) -> DataFrame:
    """Most frequent blocks among reports in the latest ``years`` years."""
    return top_counts(latest_periods(df.select(block, year), year, years), block, k)


# --------------------------------------------------------------------------
# Beat panels
# --------------------------------------------------------------------------

def usable_beat(beat: Column) -> Column:
    """A beat that is neither null nor blank."""
    return beat.isNotNull() & (java_trim(beat) != "")


def weekly_counts(df: DataFrame, entity: str = "beat", ts: str = "ts") -> DataFrame:
    """Reports per (entity, ISO week-year, ISO week); empty weeks have no row."""
    return (
        df.filter(usable_beat(F.col(entity)) & F.col(ts).isNotNull())
        .groupBy(
            F.col(entity),
            iso_week_year(F.col(ts)).alias("week_year"),
            iso_week(F.col(ts)).alias("week"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def weekly_profile(weekly: DataFrame, entity: str = "beat") -> DataFrame:
    """Active weeks, reports and reports per active week of each entity, from
    the rows of :func:`weekly_counts`; weeks without reports don't count."""
    totals = weekly.groupBy(entity).agg(F.count(F.lit(1)).alias("n_weeks"), F.sum("n").alias("n_reports"))
    return totals.withColumn("avg_reports", F.col("n_reports") / F.col("n_weeks"))


DEFAULT_LAGS = (1, 2, 3, 4, 5, 10)


def lag_features(panel: DataFrame, entity: str = "beat", lags=DEFAULT_LAGS) -> DataFrame:
    """Earlier weekly counts of the same entity by row offset (weeks without
    reports are skipped, not zero).  The window runs over the weekly panel,
    one partition per entity, so a busy entity costs one row per week."""
    w = Window.partitionBy(entity).orderBy("week_year", "week")
    return panel.select("*", *[F.lag("n", k).over(w).alias(f"lag{k}") for k in lags])


def coming_week_rows(panel: DataFrame, entity: str = "beat") -> DataFrame:
    """One row (entity, week_year, week, n) for each entity of a weekly panel, in
    the ISO week after the latest one of any entity; ``n`` is not known yet."""
    latest = panel.agg(F.max(F.struct("week_year", "week")).alias("w")).select(
        F.date_add(iso_week_thursday(F.col("w.week_year"), F.col("w.week")), 7)
    )
    coming = panel.select(entity).distinct().withColumn("thursday", latest.scalar())
    return coming.select(
        entity,
        iso_week_year(F.col("thursday")).alias("week_year"),
        iso_week(F.col("thursday")).alias("week"),
        F.lit(None).cast("bigint").alias("n"),
    )


def latest_rate(weeks: DataFrame, rates_long: DataFrame) -> DataFrame:
    """Attach to rows of one single week the indicator of the month holding its
    Thursday or, while that is not published, of the latest month before it."""
    thursday = weeks.agg(F.max(iso_week_thursday(F.col("week_year"), F.col("week")))).scalar()
    month = F.make_date(F.col("year").cast("int"), F.col("month"), F.lit(1))
    published = rates_long.where(F.col("value").isNotNull() & (month <= thursday))
    return weeks.withColumn("rate", published.agg(F.max_by("value", month)).scalar())


def count_panel(df: DataFrame, entity: str = "beat", period: str = "year", n_periods: int = 5) -> DataFrame:
    """Complete entity x period count grid over the latest ``n_periods``
    periods, zero-filled.

    The latest periods are computed once as a scalar subquery (at most
    ``n_periods`` values), so the grid is built per entity with ``explode``:
    no cross join, and each entity's row holds at most ``n_periods`` counts.
    """
    base = df.select(entity, period).filter(usable_beat(F.col(entity)))
    periods = (
        latest_period_values(df.select(period), period, n_periods)
        .agg(F.sort_array(F.collect_list(period)).alias("p"))
        .select("p").scalar()
    )
    counts = (
        base.filter(F.array_contains(periods, F.col(period)))
        .groupBy(entity, period).agg(F.count(F.lit(1)).alias("n"))
    )
    per_entity = counts.groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.struct(period, "n"))).alias("m")
    )
    return per_entity.select(entity, F.explode(periods).alias(period), "m").select(
        entity, period, F.coalesce(F.col("m")[F.col(period)], F.lit(0)).cast("bigint").alias("n")
    )


def pairwise_correlation(
    panel: DataFrame,
    entity: str = "beat",
    period: str = "year",
    value: str = "n",
    blocks: int | None = None,
) -> DataFrame:
    """Pearson correlation of every unordered pair of entities (``a < b``)
    over integer count series aligned by period.

    The correlation is taken from exact integer sums,
    ``(n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2))``, with only the
    final conversion, product, square root and division in floating point;
    equal correlations therefore compare equal, and any engine that follows
    the same steps gets the same bits.  A constant series gives null.

    Each entity becomes one vector of counts plus its sums.  Entities are
    hashed into ``blocks`` groups and every vector is sent to the block
    pairs it belongs to, so the pair join is an equi-join on
    ``(block_i, block_j)`` with ``blocks*(blocks+1)/2`` evenly sized tasks; no
    cross product and no single busy task.  By default the block count makes
    that about ``spark.sql.shuffle.partitions`` tasks.
    """
    if blocks is None:
        partitions = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = max(1, int(math.sqrt(2 * partitions)))
    exact = "decimal(38,0)"
    zero = F.lit(0).cast(exact)

    def total(arr, fn=lambda v: v):
        return F.aggregate(arr, zero, lambda acc, v: acc + fn(v))

    vec = panel.groupBy(entity).agg(
        F.sort_array(F.collect_list(F.struct(period, F.col(value).cast(exact).alias("v")))).alias("s")
    ).select(entity, F.transform("s", lambda e: e["v"]).alias("x"))
    vec = vec.select(
        entity, "x",
        F.size("x").cast(exact).alias("k"),
        total("x").alias("sx"),
        total("x", lambda v: v * v).alias("sxx"),
        F.pmod(F.xxhash64(entity), F.lit(blocks)).cast("int").alias("blk"),
    )
    ids = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = vec.select(
        F.col(entity).alias("a"), F.col("x").alias("xa"), "k",
        F.col("sx").alias("sa"), F.col("sxx").alias("saa"), F.col("blk").alias("bi"),
        F.explode(F.filter(ids, lambda j: j >= F.col("blk"))).alias("bj"),
    )
    right = vec.select(
        F.col(entity).alias("b"), F.col("x").alias("xb"),
        F.col("sx").alias("sb"), F.col("sxx").alias("sbb"),
        F.explode(F.filter(ids, lambda i: i <= F.col("blk"))).alias("bi"),
        F.col("blk").alias("bj"),
    )
    pairs = left.join(right, on=["bi", "bj"]).filter(
        (F.col("bi") != F.col("bj")) | (F.col("a") < F.col("b"))
    )
    sab = total(F.zip_with("xa", "xb", lambda x, y: x * y))
    num = F.col("k") * sab - F.col("sa") * F.col("sb")
    da = F.col("k") * F.col("saa") - F.col("sa") * F.col("sa")
    db = F.col("k") * F.col("sbb") - F.col("sb") * F.col("sb")
    corr = F.when(
        (da > 0) & (db > 0),
        num.cast("double") / F.sqrt(da.cast("double") * db.cast("double")),
    )
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), corr.alias("corr"))


def ranked_pairs(pairs: DataFrame, exclude=("13..", "23..", "21..")) -> DataFrame:
    """Drop pairs where either member matches an exclusion regex (searched
    anywhere in the text) and order by correlation descending, nulls last."""
    out = pairs
    for pattern in exclude:
        out = out.filter(~F.col("a").rlike(pattern) & ~F.col("b").rlike(pattern))
    return out.orderBy(F.desc_nulls_last("corr"), "a", "b")


# --------------------------------------------------------------------------
# Before/after comparison
# --------------------------------------------------------------------------

def label_eras(df: DataFrame, ts: str = "ts", cutover: str = "2011-05-16") -> DataFrame:
    """``era`` is 'before' when the date of ``ts`` is earlier than the
    cutover, else 'after'; null when ``ts`` is null.  Adds ``year``."""
    era = F.when(F.col(ts).isNull(), F.lit(None).cast("string")).when(
        F.to_date(F.col(ts)) < F.to_date(F.lit(cutover)), "before"
    ).otherwise("after")
    return df.withColumn("era", era).withColumn("year", F.year(ts))


def weighted_yearly_totals(eras: DataFrame, weights: dict | None = None) -> DataFrame:
    """Reports per (era, year) times an optional factor per (era, year)."""
    factor = F.lit(1.0)
    for (era, year), w in (weights or {}).items():
        factor = F.when((F.col("era") == era) & (F.col("year") == year), F.lit(float(w))).otherwise(factor)
    return (
        eras.filter(F.col("era").isNotNull())
        .groupBy("era", "year").agg(F.count(F.lit(1)).alias("c"))
        .select("era", "year", (F.col("c") * factor).alias("total"))
    )


def era_z_test(totals: DataFrame) -> DataFrame:
    """Two-sample z statistic of yearly totals, before minus after, with
    population deviations, and the standard normal CDF at z."""
    def stat(fn, era):
        return fn(F.when(F.col("era") == era, F.col("total")))

    row = totals.agg(
        stat(F.avg, "before").alias("mean_before"),
        stat(F.stddev_pop, "before").alias("sd_before"),
        stat(F.count, "before").alias("n_before"),
        stat(F.avg, "after").alias("mean_after"),
        stat(F.stddev_pop, "after").alias("sd_after"),
        stat(F.count, "after").alias("n_after"),
    )
    var = (F.col("sd_before") ** 2) / F.col("n_before") + (F.col("sd_after") ** 2) / F.col("n_after")
    z = F.when(
        (F.col("n_before") > 0) & (F.col("n_after") > 0) & (var > 0),
        (F.col("mean_before") - F.col("mean_after")) / F.sqrt(var),
    )
    return row.withColumn("z", z).withColumn("cdf", normal_cdf(F.col("z")))


# --------------------------------------------------------------------------
# Weekly forecast inputs
# --------------------------------------------------------------------------

MONTH_COLUMNS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def unpivot_months(wide: DataFrame, year: str = "year") -> DataFrame:
    """``year, jan..dec`` into ``year, month (1-12), value``; nulls kept."""
    entries = F.array(*[
        F.struct(F.lit(i).alias("month"), F.col(m).cast("double").alias("value"))
        for i, m in enumerate(MONTH_COLUMNS, start=1)
    ])
    return wide.select(F.col(year).alias("year"), F.inline(entries))


def join_monthly_rate(lags: DataFrame, rates_long: DataFrame) -> DataFrame:
    """Attach to each week the indicator of the month holding its Thursday
    (inner join on integer year and month)."""
    thursday = iso_week_thursday(F.col("week_year"), F.col("week"))
    keyed = lags.withColumn("_y", F.year(thursday)).withColumn("_m", F.month(thursday))
    rates = rates_long.select(F.col("year").alias("_y"), F.col("month").alias("_m"), F.col("value").alias("rate"))
    return keyed.join(rates, on=["_y", "_m"]).drop("_y", "_m")


def forecast_features(joined: DataFrame, entity: str = "beat", lags=DEFAULT_LAGS) -> DataFrame:
    """Model rows: drop rows with a null rate or lag, add the entity as a
    number and the count as a double label."""
    lag_cols = [f"lag{k}" for k in lags]
    return joined.dropna(subset=["rate", *lag_cols]).select(
        entity, "week_year", "week",
        F.col(entity).try_cast("int").alias("beat_num"),
        "rate", *lag_cols,
        F.col("n").cast("double").alias("label"),
    )
