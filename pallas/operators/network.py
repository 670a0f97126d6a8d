"""Structure of the undirected partner network: triangles, cores and reach.

Takes payment edges (src, dst).  Two different users are partners if an edge joins
them in either direction; repeated edges and self-loops don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pallas.session import materialize

#: The most accounts whose reach all tasks know.
MOST_HUBS = 2000
#: Who has more partners than this takes them in by parts of about this size.
CROWDED = 10_000


def partners(edges: DataFrame) -> DataFrame:
    """Every pair of partners once, as (low, high)."""
    pairs = edges.select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
    return pairs.where("low < high").distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    there = F.struct(F.col("low").alias("node"), F.col("high").alias("partner"))
    back = F.struct(F.col("high").alias("node"), F.col("low").alias("partner"))
    return pairs.select(F.inline(F.array(there, back)))


def _degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.count(F.lit(1)).alias("n_partners"))


def triangles(edges: DataFrame) -> DataFrame:
    """How closely each user's partners are linked: node, n_partners, n_triangles
    and clustering (triangles by pairs of partners; null with one partner).

    Pairs are directed from the user with fewer partners to the one with more.  Then
    nobody has more than ``sqrt(2 * pairs)`` leaving pairs, also not an account with
    millions of partners, and each triangle is found once: where the users that two
    linked users lead to are the same.
    """
    links = materialize(_both_ways(partners(edges)), "triangle_links")
    degrees = materialize(_degrees(links), "triangle_degrees")
    ranked = links.where("node < partner").join(degrees, "node").withColumnRenamed("n_partners", "n").join(
        degrees.select(F.col("node").alias("partner"), F.col("n_partners").alias("m")), "partner"
    )
    up = F.struct("n", "node") < F.struct(F.col("m").alias("n"), F.col("partner").alias("node"))
    directed = ranked.select(
        F.when(up, F.col("node")).otherwise(F.col("partner")).alias("u"),
        F.when(up, F.col("partner")).otherwise(F.col("node")).alias("v"),
    )
    directed = materialize(directed, "triangle_directed")
    leads_to = directed.groupBy("u").agg(F.collect_list("v").alias("to"))
    sides = directed.join(leads_to, "u").join(leads_to.select(F.col("u").alias("v"), F.col("to").alias("to_2")), "v")
    closed = sides.select("u", "v", F.array_intersect("to", "to_2").alias("w")).where(F.size("w") > 0)
    n = F.size("w").cast("bigint")
    shares = F.concat(
        F.array(F.struct(F.col("u").alias("node"), n.alias("n")), F.struct(F.col("v").alias("node"), n.alias("n"))),
        F.transform("w", lambda w: F.struct(w.alias("node"), F.lit(1).cast("bigint").alias("n"))),
    )
    counts = closed.select(F.inline(shares)).groupBy("node").agg(F.sum("n").alias("n_triangles"))
    found = degrees.join(counts, "node", "left").na.fill(0, ["n_triangles"])
    pairs = F.col("n_partners") * (F.col("n_partners") - 1) / 2
    return found.select("node", "n_partners", "n_triangles", F.try_divide("n_triangles", pairs).alias("clustering"))


def _fall(state: DataFrame, links: DataFrame, known: DataFrame) -> DataFrame:
    """Let everyone fall to the greatest ``k`` for which ``k`` partners stand at ``k`` or more.

    Partners are counted by where they stand before they are sorted, so that an
    account with very many has no more rows than there are different standings.
    """
    from_top = Window.partitionBy("node").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    theirs = state.select(F.col("node").alias("partner"), F.col("core").alias("at"))
    met = links.join(theirs, "partner").select("node", "at", F.lit(1).cast("bigint").alias("n"))
    standing = met.unionByName(known).groupBy("node", "at").agg(F.sum("n").alias("n"))
    standing = standing.withColumn("n", F.sum("n").over(from_top))
    return standing.groupBy("node").agg(F.max(F.least("at", "n")).alias("core"))


def _moving_levels(before: DataFrame, state: DataFrame) -> DataFrame:
    """The levels that someone fell below, each with the next lower one that nobody did.

    Nobody stands higher than the root of twice the number of pairs after the first
    fall, so there are few levels.
    """
    top = state.agg(F.max("core")).first()[0] or 0
    was = F.least("was", F.lit(top))
    fallen = state.join(before.select("node", F.col("core").alias("was")), "node").where(F.col("core") < was)
    levels = fallen.select(F.explode(F.sequence(F.col("core") + 1, was)).alias("core")).distinct().collect()
    rows, last, least = [], None, None
    for level in sorted(r.core for r in levels):
        least = least if last == level - 1 else level - 1
        rows.append((level, least))
        last = level
    return state.sparkSession.createDataFrame(rows, "core bigint, least bigint")


def cores(edges: DataFrame) -> DataFrame:
    """The core number of each user: node, n_partners and core, the greatest ``k``
    for which the user is in a set whose members have ``k`` partners in it each.

    Everyone starts at their number of partners and falls until nobody falls any
    more, three steps planned at a time.  When nobody fell below a level ``k``, those
    at ``k`` or higher have ``k`` partners among themselves, and stay.  So whoever
    stands at such a level is settled, and others can't fall below the next such
    level.  Only links between users that move between the same two levels are kept:
    partners above always count, and partners below never do.
    """
    links = materialize(_both_ways(partners(edges)), "core_links")
    degrees = materialize(_degrees(links), "core_degrees")
    state = degrees.select("node", F.col("n_partners").alias("core"))
    one = F.lit(1).cast("bigint")
    known, above = degrees.select("node", one.alias("at"), one.alias("n")), None
    settled = None
    while True:
        for _ in range(2):
            before = state
            for _ in range(3):
                state = _fall(state, links, known)
            state = materialize(state, "core_state")
        levels = _moving_levels(before, state)
        placed = state.join(F.broadcast(levels), "core", "left")
        placed = materialize(placed.select("node", "core", F.coalesce("least", "core").alias("least")), "core_placed")
        still = placed.where("core = least").select("node", "core")
        settled = still if settled is None else settled.unionByName(still)
        if levels.isEmpty():
            return degrees.join(settled, "node").select("node", "n_partners", "core")

        moving = placed.where("core > least")
        theirs = placed.select(
            F.col("node").alias("partner"), F.col("least").alias("their_least"), (F.col("core") > F.col("least")).alias("moves")
        )
        met = links.join(moving.select("node", "least"), "node").join(theirs, "partner")
        met = met.where("their_least > least OR (their_least = least AND moves)")
        met = materialize(met.select("node", "partner", (F.col("their_least") > F.col("least")).alias("over")), "core_links")
        links = met.where("NOT over").select("node", "partner")
        over = met.where("over").select("node", one.alias("n"))
        over = (over if above is None else over.unionByName(above)).groupBy("node").agg(F.sum("n").alias("n"))
        above = materialize(moving.join(over, "node", "left").na.fill(0, ["n"]), "core_above")
        # Partners above count wherever the user may stand; at the least level there are enough.
        counts = F.array(
            F.struct(F.col("core").alias("at"), F.col("n")), F.struct(F.col("least").alias("at"), F.col("least").alias("n"))
        )
        known, above = above.select("node", F.inline(counts)), above.select("node", "n")
        state = moving.select("node", "core")


def _ranks(hashes: np.ndarray, precision: int) -> tuple[np.ndarray, np.ndarray]:
    """Register and rank of 32-bit hashes: their first bits, and where the others have their first 1."""
    bits, rest = hashes.astype(np.int64) & 0xFFFFFFFF, 32 - precision
    return bits >> rest, (rest + 1 - np.frexp((bits & ((1 << rest) - 1)).astype(np.float64))[1]).astype(np.uint8)


def _estimates(counts: np.ndarray) -> np.ndarray:
    """Number of users in each sketch, from how many of its registers stand at each rank.

    This is Ertl's estimate for HyperLogLog, which needs no correction for small or large sets.
    """
    size, last = counts[0].sum(), counts.shape[1] - 1
    share, weight = 1 - counts[:, last] / size, 1.0
    full = 1 - share
    for _ in range(40):
        share, weight = np.sqrt(share), weight / 2
        full = full - (1 - share) ** 2 * weight
    z = size * full / 3
    for rank in range(last - 1, 0, -1):
        z = (z + counts[:, rank]) / 2
    share, weight = counts[:, 0] / size, 1.0
    empty = share
    for _ in range(40):
        share = share**2
        empty, weight = empty + share * weight, weight * 2
    return size**2 / (2 * np.log(2) * (z + size * empty))


def _merge_sketches(groups: DataFrame, hubs: dict[int, int], known: np.ndarray, precision: int) -> DataFrame:
    """Unite what each node's partners reach: node, named, rest, n and, for hubs, registers.

    ``known`` holds an empty sketch and then those of all hubs after each step.  Up to
    1,024 users are kept one by one, as hashes in ``rest``, unless a hub's sketch is part
    of them.  All others are a sketch: the rows of ``known`` with the largest sketches
    that are part of it are ``named``, and ``rest`` has a hash for each register that
    stands higher than in those.
    """
    weight = known.sum(axis=1, dtype=np.int64)
    low = 32 - precision

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows, counts = [], []
            for node, named, rest in zip(frame["node"], frame["named"], frame["rest"]):
                named, rest = np.unique(named).astype(np.int64), np.unique(rest).astype(np.int32)
                n = len(rest) if not len(named) and len(rest) <= 1024 else None
                registers = None
                if n is None or node in hubs:
                    full = known[named].max(axis=0, initial=0)
                    np.maximum.at(full, *_ranks(rest, precision))
                if n is None:
                    counts.append(np.bincount(full, minlength=low + 2))
                if node in hubs:
                    named, rest, registers = [len(known) + hubs[node]], [], full.tobytes()
                elif n is None:
                    named = named[np.argsort(-weight[named], kind="stable")[:16]] if len(named) else np.array([0])
                    above = np.flatnonzero(full > known[named].max(axis=0))
                    rest = ((above << low) | ((1 << low) >> full[above].astype(np.int64))).astype(np.uint32).view(np.int32)
                rows.append((node, named, rest, n, registers))
            merged = pd.DataFrame(rows, columns=["node", "named", "rest", "n", "registers"]).astype({"n": "float64"})
            if counts:
                merged.loc[merged["n"].isna(), "n"] = _estimates(np.array(counts))
            yield merged

    return groups.mapInPandas(merge, "node bigint, named array<int>, rest array<int>, n double, registers binary")


def reach(edges: DataFrame, steps: int = 6, precision: int = 12) -> DataFrame:
    """About how many others each user reaches by chains of 1 to ``steps`` partners:
    node, steps and n_est.

    Each user keeps a sketch of the users reached so far and in every step takes in
    those of all partners.  A sketch has ``2**precision`` registers however many users
    it stands for; with 12 its standard error is 1.6%.

    Most of what users reach is reached through the accounts with most partners, the
    hubs.  All tasks know the sketches of up to ``MOST_HUBS`` of these, so that others
    name them and pass on only what they reach besides.
    """
    pairs = materialize(_both_ways(partners(edges)), "reach_links")
    degrees = materialize(_degrees(pairs), "reach_degrees")
    top = degrees.where("n_partners >= 64").orderBy(F.desc("n_partners"), "node").limit(MOST_HUBS).collect()
    hubs = {r.node: i for i, r in enumerate(top)}
    links = pairs.unionByName(degrees.select("node", F.col("node").alias("partner")))
    crowded = bool(top) and top[0].n_partners > CROWDED
    if crowded:
        parts = degrees.where(F.col("n_partners") > CROWDED).select("node", F.ceil(F.col("n_partners") / CROWDED).alias("parts"))
        links = links.join(F.broadcast(parts), "node", "left")
        links = materialize(links.select("node", "partner", F.pmod(F.hash("partner"), "parts").alias("part")), "reach_links")
    state = degrees.select("node", F.array().cast("array<int>").alias("named"), F.array(F.hash("node")).alias("rest"))
    known = np.zeros((1, 2**precision), np.uint8)
    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("named", "rest")]
    found = None
    for step in range(1, steps + 1):
        met = links.join(state.withColumnRenamed("node", "partner"), "partner")
        if crowded:
            parts = met.where("part IS NOT NULL").groupBy("node", "part").agg(*lists)
            parts = _merge_sketches(parts, {}, known, precision).select("node", "named", "rest")
            met = met.where("part IS NULL").select("node", "named", "rest").unionByName(parts)
        merged = materialize(_merge_sketches(met.groupBy("node").agg(*lists), hubs, known, precision), "reach_sketches")
        row = merged.select("node", F.lit(step).alias("steps"), F.greatest(F.col("n") - 1, F.lit(1.0)).alias("n_est"))
        found = row if found is None else found.unionByName(row)
        latest = np.zeros((len(hubs), 2**precision), np.uint8)
        for r in merged.where("registers IS NOT NULL").select("node", "registers").collect():
            latest[hubs[r.node]] = np.frombuffer(r.registers, np.uint8)
        known = np.concatenate([known, latest])
        state = merged.select("node", "named", "rest")
    return found
