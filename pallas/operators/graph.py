"""Degree and reciprocity analysis of a directed payment multigraph.

Edges are ``(src, dst, ts)`` rows; repeated edges and self-loops are allowed.
No graph library is needed: every measure is a grouping or a join on
endpoint columns, so hot accounts are handled by partial aggregation.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pallas.operators.components import connected_components
from pallas.session import materialize


def payment_edges(payments: DataFrame, src: str = "user1", dst: str = "user2", ts: str = "datetime") -> DataFrame:
    """Directed edges ``(src, dst, ts)`` of payments with both endpoints."""
    return payments.filter(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(ts).alias("ts")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Every edge and its reverse, duplicates kept (two rows per edge).

    Written as one ``explode`` of a two-element array, so the edge table is
    scanned once rather than twice as a union would.
    """
    pairs = F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
        F.struct(F.col("dst").alias("a"), F.col("src").alias("b")),
    )
    return edges.select(F.inline(pairs)).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _both_directions(pairs: DataFrame) -> DataFrame:
    """Unordered pairs (low, high) as rows (src, dst) in both orders; a
    self-loop stays one row."""
    there = F.struct(F.col("low").alias("src"), F.col("high").alias("dst"))
    back = F.struct(F.col("high").alias("src"), F.col("low").alias("dst"))
    return pairs.select(F.inline(F.when(F.col("low") == F.col("high"), F.array(there)).otherwise(F.array(there, back))))


def distinct_relationships(edges: DataFrame) -> DataFrame:
    """Set of ordered pairs related by an edge in either direction.

    Only the unordered pairs are shuffled; each is doubled afterwards.
    """
    pairs = edges.select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
    return _both_directions(pairs.distinct())


def first_contact(edges: DataFrame) -> DataFrame:
    """Earliest time of each distinct directed pair."""
    return edges.groupBy("src", "dst").agg(F.min("ts").alias("first_ts"))


def pair_contacts(edges: DataFrame) -> DataFrame:
    """One row per unordered pair: low, high, whether edges lead up (from low
    to high) and down, and the earliest of each.  One shuffle of the edges
    serves all questions about reciprocity."""
    up = F.col("src") <= F.col("dst")
    return edges.groupBy(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).agg(
        F.bool_or(up).alias("up"),
        F.bool_or(~up).alias("down"),
        F.min(F.when(up, F.col("ts"))).alias("up_ts"),
        F.min(F.when(~up, F.col("ts"))).alias("down_ts"),
    )


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Directed pairs whose reverse also occurs, with both first-contact times.

    A self-loop is its own reverse.
    """
    loop = F.col("low") == F.col("high")

    def edge(src: str, dst: str, first: str, reverse: str) -> Column:
        names = {"src": src, "dst": dst, "first_ts": first, "reverse_first_ts": reverse}
        return F.struct(*[F.col(c).alias(name) for name, c in names.items()])

    there, back = edge("low", "high", "up_ts", "down_ts"), edge("high", "low", "down_ts", "up_ts")
    alone = edge("low", "high", "up_ts", "up_ts")
    mutual = pair_contacts(edges).filter(loop | (F.col("up") & F.col("down")))
    return mutual.select(F.inline(F.when(loop, F.array(alone)).otherwise(F.array(there, back))))


def reciprocal_groups(edges: DataFrame) -> DataFrame:
    """Groups of nodes that mutual pairs join, directly or through others.

    One row (node, group_id, n_members) for each node with a reciprocal edge;
    ``group_id`` is the smallest node of the group.  A node that is only its
    own partner is a group of one.
    """
    loop = F.col("low") == F.col("high")
    mutual = pair_contacts(edges).filter(loop | (F.col("up") & F.col("down"))).select("low", "high")
    mutual = materialize(mutual, "reciprocal_pairs")
    roots = connected_components(mutual.select(F.col("low").alias("a"), F.col("high").alias("b")))
    nodes = mutual.select(F.explode(F.array("low", "high")).alias("node")).distinct()
    grouped = nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"))
    return grouped.join(sizes, "group_id").select("node", "group_id", "n_members")


#: Links of one node that one task handles together when scores are passed on.
LINKS_IN_SLICE = 100_000


def influence(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.003, slice_links: int = LINKS_IN_SLICE
) -> DataFrame:
    """PageRank of every node with an edge: rows (node, score), which add up to 1.

    Repeated edges count once.  A node without leaving edges passes its score to
    all nodes alike.  That part and the base score are the same for every node,
    so up to a factor the scores solve ``score = 1 + damping * (what links
    pass on)``; the factor follows from the total.  Starting at 1 the scores only
    grow, and less with every step.  Five steps are planned at a time; when they
    raise no score by more than ``tolerance`` of its value, what is still missing
    is about as small.

    Links are dealt to tasks by source once and stay there; each step moves only
    scores.  The links of a node with very many are cut into slices, and its score
    is sent to each slice.
    """
    spark = edges.sparkSession
    links = materialize(edges.select("src", "dst").na.drop().distinct(), "influence_links")
    leaving = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    leaving = leaving.select("node", (damping / F.col("n")).alias("share"), F.ceil(F.col("n") / slice_links).alias("slices"))
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct().join(leaving, "node", "left")
    base = materialize(nodes.withColumn("score", F.lit(1.0)), "influence_nodes")

    slices = base.select(F.col("node").alias("src"), "slices")
    dealt = (
        links.join(slices, "src")
        .select("src", F.pmod(F.xxhash64("dst"), "slices").alias("slice"), "dst")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "slice")
        .sortWithinPartitions("src", "slice")
        .persist()
    )
    scores = base
    try:
        dealt.count()  # plans know how links are dealt only once they are stored
        while True:
            before = scores.select("node", F.col("score").alias("before"))
            for _ in range(5):
                sent = scores.where("slices is not null").select(
                    F.col("node").alias("src"),
                    (F.col("share") * F.col("score")).alias("score"),
                    F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"),
                )
                passed = dealt.join(sent, ["src", "slice"]).select(F.col("dst").alias("node"), "score")
                scores = base.unionByName(passed, allowMissingColumns=True).groupBy("node").agg(
                    F.max("share").alias("share"), F.max("slices").alias("slices"), F.sum("score").alias("score")
                )
            scores = materialize(scores, "influence_scores")
            growth = scores.join(before, "node").agg(F.max(F.col("score") / F.col("before") - 1)).first()[0]
            if (growth or 0.0) <= tolerance:
                return scores.select("node", (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("score"))
    finally:
        dealt.unpersist()


def _pair_summary(edges: DataFrame) -> DataFrame:
    """One row per unordered pair: the time it was first related (``born``), the
    time it first became mutual (``mutual``, null if never) and its weight (1,
    or 1/2 for a self-loop).

    A pair is mutual once both directions have occurred; a self-loop is
    mutual from its first edge.
    """
    loop = F.col("low") == F.col("high")
    mutual = F.when(loop | (F.col("up") & F.col("down")), F.greatest("up_ts", "down_ts"))
    weight = F.when(loop, F.lit(0.5)).otherwise(F.lit(1.0))
    return pair_contacts(edges).select(F.least("up_ts", "down_ts").alias("born"), mutual.alias("mutual"), weight.alias("w"))


def reciprocity(edges: DataFrame) -> DataFrame:
    """Share of relationships that are reciprocal: half the reciprocal pair
    rows over half the distinct relationship rows (a self-loop counts 1/2 in
    each); 0 for an empty graph.

    One pass over the edges, to one row per unordered pair.
    """
    s = _pair_summary(edges)
    row = s.agg(
        F.coalesce(F.sum(F.when(F.col("mutual").isNotNull(), F.col("w"))), F.lit(0.0)).alias("reciprocal"),
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("total"),
    )
    ratio = F.when(F.col("total") > 0, F.col("reciprocal") / F.col("total")).otherwise(F.lit(0.0))
    return row.withColumn("ratio", ratio).withColumn("pct", F.col("ratio") * 100.0)


def half_year_cutoffs(start: str, end: str, step_months: int = 6) -> list[str]:
    """Cutoff dates ``start + k*step`` (k = 1, 2, ...) strictly before ``end``,
    then ``end`` itself, as ``YYYY-MM-DD`` text.  A month end past the
    target month's length is clamped, as Spark's ``add_months`` does."""
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    out, k = [], 1
    while True:
        months = first.month - 1 + k * step_months
        year, month = first.year + months // 12, months % 12 + 1
        day = min(first.day, calendar.monthrange(year, month)[1])
        d = date(year, month, day)
        if d >= last:
            break
        out.append(d.isoformat())
        k += 1
    return out + [last.isoformat()]


def reciprocity_over_time(
    edges: DataFrame,
    start: str = "2010-01-01",
    end: str = "2016-06-01",
    step_months: int = 6,
) -> DataFrame:
    """Cumulative reciprocity percentage at cutoffs ``start + k*step`` before
    ``end``, then ``end``, over edges with ``start < ts < cutoff``.

    The edges are reduced once to one row per unordered pair with the time
    it was born and the time it became mutual; a pair counts at cutoff ``c``
    when that time is before ``c``.  Each pair is matched to the first cutoff
    after its time (a search in the short, sorted cutoff array), partial sums
    are taken per cutoff, and a running sum over the handful of cutoff rows
    gives the cumulative figures.  One scan of the edges, however many
    cutoffs.
    """
    cut_list = half_year_cutoffs(start, end, step_months)
    cuts = F.array(*[F.to_timestamp_ntz(F.lit(f"{c} 00:00:00")) for c in cut_list])
    start_ts = F.to_timestamp_ntz(F.lit(f"{start} 00:00:00"))
    end_ts = F.to_timestamp_ntz(F.lit(f"{end} 00:00:00"))

    recent = edges.filter((F.col("ts") > start_ts) & (F.col("ts") < end_ts))
    s = _pair_summary(recent)

    def first_cutoff_after(t):
        # Index (1-based) of the first cutoff strictly greater than t, 0 if none.
        return F.array_position(F.transform(cuts, lambda c: c > t), F.lit(True))

    events = s.select(
        F.explode(F.array(
            F.struct(first_cutoff_after(F.col("born")).alias("i"), F.col("w").alias("total"), F.lit(0.0).alias("recip")),
            F.struct(first_cutoff_after(F.col("mutual")).alias("i"), F.lit(0.0).alias("total"), F.col("w").alias("recip")),
        )).alias("e")
    ).select("e.*").filter(F.col("i") > 0)
    per_cutoff = events.groupBy("i").agg(F.sum("total").alias("t"), F.sum("recip").alias("r"))
    grid = edges.sparkSession.range(1).select(F.posexplode(cuts).alias("pos", "cutoff")).select(
        (F.col("pos") + 1).cast("int").alias("i"), "cutoff"
    )
    w = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.join(per_cutoff, on="i", how="left").select(
        "cutoff", "i",
        F.sum(F.coalesce("t", F.lit(0.0))).over(w).alias("total"),
        F.sum(F.coalesce("r", F.lit(0.0))).over(w).alias("reciprocal"),
    )
    pct = F.when(F.col("total") > 0, F.col("reciprocal") / F.col("total") * 100.0).otherwise(F.lit(0.0))
    return cum.select("cutoff", pct.alias("pct")).orderBy("cutoff")


def undirected_degree(edges: DataFrame) -> DataFrame:
    """Distinct counterparties per node in either direction (a self-loop
    adds the node itself once)."""
    return (
        distinct_relationships(edges)
        .groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    )


def out_degree(edges: DataFrame) -> DataFrame:
    """Distinct targets per source; nodes that never send are absent."""
    return (
        edges.select("src", "dst").distinct()
        .groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    )


def in_degree(edges: DataFrame) -> DataFrame:
    """Distinct sources per target; nodes never paid are absent."""
    return (
        edges.select("src", "dst").distinct()
        .groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Number of nodes per degree value."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def trim_distribution(dist: DataFrame, pct: int = 90) -> DataFrame:
    """Running total of nodes by ascending degree, keeping row ``r`` of ``n``
    only when ``100*(r-1) < pct*(n-1)`` (strictly below the percentile of the
    running-total column; a one-row histogram keeps nothing).

    The window has no partition key, but it runs over the histogram, whose
    size is the number of distinct degree values, not over nodes or edges.
    """
    w = Window.orderBy("degree")
    ranked = dist.select(
        "degree", "n_nodes",
        F.sum("n_nodes").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"),
        F.row_number().over(w).alias("r"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("rows"),
    )
    return ranked.filter(100 * (F.col("r") - 1) < pct * (F.col("rows") - 1)).select(
        "degree", "n_nodes", F.col("cumulative").cast("bigint").alias("cumulative")
    ).orderBy("degree")
