"""Reports that follow each other: near repeats and what came before an arrest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pallas.functions.calendar import wall_seconds
from pallas.session import materialize

METRES_PER_FOOT = 0.3048
DAY = 86_400


def cells_in_reach(placed: DataFrame, metres: int, seconds: int, width: int, period: int) -> DataFrame:
    """Each report (x, y, t) once for every cell (cx, cy, ct) in which a later one can
    lie less than ``metres`` and ``seconds`` away.  Cells measure ``width`` metres and
    ``period`` seconds."""
    def cells(start: Column, end: Column, size: int) -> Column:
        return F.explode(F.sequence(F.floor(start / size), F.floor(end / size)))

    placed = placed.withColumn("cx", cells(F.col("x") - metres, F.col("x") + metres, width))
    placed = placed.withColumn("cy", cells(F.col("y") - metres, F.col("y") + metres, width))
    return placed.withColumn("ct", cells(F.col("t"), F.col("t") + seconds, period))


def near_repeats(
    reports: DataFrame, metres: int = 200, days: int = 14, ring: int = 50, cell_rows: int = 2000
) -> DataFrame:
    """How many pairs of like reports lie close in space and time.

    Takes id, primary_type, ts and positions in feet; reports without a time or a
    finite position are left out.  Returns primary_type, distance_m (rounded down to
    a multiple of ``ring``), delay_days and n_pairs, for pairs less than ``metres``
    and ``days`` apart.

    Each report lies in one cell of a grid and meets the earlier ones that are in this
    cell or within reach of it.  Cells are several times as wide as the reach, so that
    few reports are copied into neighbouring cells, most of which are empty.  A cell
    with more than ``cell_rows`` reports is dealt over parts, each compared on its own.
    Pairs are counted where they are found; only counts are shuffled.
    """
    finite = (F.abs("x_coordinate") < float("inf")) & (F.abs("y_coordinate") < float("inf"))
    placed = reports.where(finite & F.col("ts").isNotNull()).select(
        "id", "primary_type",
        (F.col("x_coordinate") * METRES_PER_FOOT).alias("x"),
        (F.col("y_coordinate") * METRES_PER_FOOT).alias("y"),
        wall_seconds(F.col("ts")).alias("t"),
    )
    reach = days * DAY
    width, period = 4 * metres, 2 * reach
    cell = ["primary_type", "cx", "cy", "ct"]
    later = placed.withColumns({
        "cx": F.floor(F.col("x") / width), "cy": F.floor(F.col("y") / width), "ct": F.floor(F.col("t") / period),
    })
    # Few cells are crowded.  Written first, their list is broadcast only if it is small.
    crowded = later.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_rows)
    crowded = materialize(crowded.select(*cell, F.ceil(F.col("n") / cell_rows).alias("n_parts")), "crowded_cells")
    n_parts = F.coalesce("n_parts", F.lit(1).cast("bigint"))
    later = later.join(crowded, cell, "left").withColumn("part", F.pmod(F.xxhash64("id"), n_parts)).drop("n_parts")

    earlier = cells_in_reach(placed, metres, reach, width, period)
    earlier = earlier.join(crowded, cell, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), n_parts - 1)))
    earlier = earlier.select(*cell, "part", *[F.col(c).alias(f"{c}_before") for c in ("id", "x", "y", "t")])

    distance = F.sqrt((F.col("x") - F.col("x_before")) ** 2 + (F.col("y") - F.col("y_before")) ** 2)
    delay = F.col("t") - F.col("t_before")
    # A merge join holds the rows of one key from its right side: a part, not a whole cell.
    pairs = earlier.join(later, [*cell, "part"]).where(
        (delay >= 0) & (delay < reach) & (distance < metres)
        & ((delay > 0) | (F.col("id") > F.col("id_before")))
        & (F.col("id") != F.col("id_before"))
    )
    return pairs.groupBy(
        "primary_type",
        (F.floor(distance / ring) * ring).cast("int").alias("distance_m"),
        F.floor(delay / DAY).cast("int").alias("delay_days"),
    ).agg(F.count(F.lit(1)).alias("n_pairs"))


def prior_reports(reports: DataFrame) -> DataFrame:
    """For each report with an arrest the last earlier one on the same block.

    Takes id, block, ts, primary_type and arrest; returns id, block, ts, prior_id,
    prior_ts and prior_type (null where there is none).  Of several reports at the
    last time the one with the greatest id counts.

    Blocks are cut into months.  The last report before is in the same month, found
    in one sorted pass, or it is the last one of an earlier month, of which each
    month has a single row; so a busy block is no single task's work.
    """
    month = F.year("ts") * 12 + F.month("ts")
    this = F.when(F.col("ts").isNotNull(), F.struct("ts", "id", "primary_type"))
    dated = reports.withColumns({"month": month, "second": wall_seconds(F.col("ts")), "this": this})
    months = dated.where("ts is not null").groupBy("block", "month").agg(F.max("this").alias("last"))
    carried = months.select(
        "block", "month", F.lag("last").over(Window.partitionBy("block").orderBy("month")).alias("earlier_month")
    )
    before = Window.partitionBy("block", "month").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    found = dated.withColumn("same_month", F.max("this").over(before)).where("arrest").join(
        carried, ["block", "month"], "left"
    )
    prior = F.when(F.col("ts").isNotNull(), F.coalesce("same_month", "earlier_month"))
    return found.withColumn("prior", prior).select(
        "id", "block", "ts",
        F.col("prior.id").alias("prior_id"), F.col("prior.ts").alias("prior_ts"),
        F.col("prior.primary_type").alias("prior_type"),
    )
