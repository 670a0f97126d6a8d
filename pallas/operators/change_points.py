"""Weeks in which the level of a weekly series changed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pallas.functions.calendar import iso_week, iso_week_thursday, iso_week_year


def best_segments(counts: np.ndarray) -> list[int]:
    """First index of each segment of the cheapest cutting.

    A segment of ``m`` weeks with ``S`` reports costs ``-2 * S * ln(S / m)`` (the
    deviance of a constant rate), each cut ``2 * ln(weeks)``.  The best cutting up to
    each week extends the best one up to some earlier week.
    """
    n = len(counts)
    total = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    best, before = np.zeros(n + 1), np.zeros(n + 1, int)
    best[0] = -2 * np.log(n)
    for end in range(1, n + 1):
        reports = total[end] - total[:end]
        rate = np.where(reports > 0, reports, 1) / (end - np.arange(end))
        cost = best[:end] + 2 * np.log(n) - 2 * reports * np.log(rate)
        before[end] = np.argmin(cost)
        best[end] = cost[before[end]]
    starts, end = [], n
    while end:
        end = int(before[end])
        starts.append(end)
    return starts[::-1]


_SEGMENT = "beat string, start bigint, n_weeks bigint, n_reports bigint"


def _segments(series: pa.Table) -> pa.Table:
    counts = np.zeros(series["n_all"][0].as_py(), np.int64)
    counts[series["position"].to_numpy()] = series["n"].to_numpy()
    starts = np.array(best_segments(counts))
    beat = pa.array([series["beat"][0].as_py()] * len(starts), pa.string())
    lengths = np.diff(np.append(starts, len(counts)))
    return pa.table([beat, starts, lengths, np.add.reduceat(counts, starts)], names=["beat", "start", "n_weeks", "n_reports"])


def change_points(weekly: DataFrame) -> DataFrame:
    """Periods of a steady level in each beat's weekly counts.

    Takes beat, week_year, week and n; weeks without a row have no reports, and all
    series run from the first to the last week of any beat.  Returns beat, week_year
    and week (the first of the period), n_weeks, n_reports and avg_reports.  A group
    holds one beat's weeks, at most 53 a year, however many reports there are.
    """
    dated = weekly.withColumn("day", iso_week_thursday(F.col("week_year"), F.col("week")))
    first, last = dated.agg(F.min("day")).scalar(), dated.agg(F.max("day")).scalar()
    placed = dated.select(
        "beat", "n", F.floor(F.datediff("day", first) / 7).alias("position"),
        (F.floor(F.datediff(last, first) / 7) + 1).alias("n_all"),
    )
    # The table is small and the work for each beat is not: use all partitions.
    placed = placed.repartition(int(weekly.sparkSession.conf.get("spark.sql.shuffle.partitions")), "beat")
    found = placed.groupBy("beat").applyInArrow(_segments, _SEGMENT)
    start = F.date_add(first, (F.col("start") * 7).cast("int")).cast("timestamp_ntz")
    return found.select(
        "beat", iso_week_year(start).alias("week_year"), iso_week(start).alias("week"), "n_weeks", "n_reports",
        (F.col("n_reports") / F.col("n_weeks")).alias("avg_reports"),
    )
