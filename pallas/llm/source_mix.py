"""Mixing sources to target weights by balanced sampling (the cube method).

Every source has a target in words.  A document is taken, on average, as often
as its source's target exceeds its size: perhaps once for certain and once more
with a chance of 0.3.  Drawing those chances one by one would miss the target by
luck.  The cube method instead moves all chances of a block of documents at once
along directions that change neither the expected words nor the expected number
of documents, until at most two are undecided.  The undecided of all blocks form
new blocks, and so on, until a last pair in each source is rounded.
"""

from __future__ import annotations

from bisect import bisect
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pallas.llm.common import free_name
from pallas.session import materialize

#: Share of each source, given in turn to the sources in order of their names.
WEIGHTS = (5, 2, 1)
#: Words of the mix in terms of all words, and the most copies of a document.
MIX_SIZE, MOST_COPIES = 1.5, 2
#: Documents that one step balances together.
BLOCK = 1024


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to rows (source, source_size).

    The sources, by name and null last, share 1.5 times all words by weight.
    None gets more than twice its size; what it leaves is shared among the rest,
    again by weight.  So each gets ``weight * level``, cut at its limit, for the
    one level at which the targets add up.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fills_at", "turn")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("turn") - 1) % len(WEIGHTS) + 1)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = MIX_SIZE * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sources.withColumn("turn", F.row_number().over(by_name))
        .withColumns({"weight": weight, "limit": MOST_COPIES * F.col("source_size")})
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("level", left / sharing)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "turn", "level"))).over(everything)["level"])
        .withColumn("target", F.least(F.col("limit").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))))
        .drop("turn", "weight", "limit", "fills_at", "level")
    )


def _fly(chances: list[float], sizes: list[int], draw: Random) -> None:
    """Settle all chances but at most two at 0 or 1, keeping their sum and the
    sum of chance * size."""
    active: list[int] = []
    for k, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        active.append(k)
        if len(active) < 3:
            continue
        a, b, c = (sizes[i] for i in active)
        way = (b - c, c - a, a - b)  # orthogonal to (1, 1, 1) and to the sizes
        if way == (0, 0, 0):
            way = (1, -1, 0)
        ahead = min((1 - chances[i] if w > 0 else chances[i]) / abs(w) for i, w in zip(active, way) if w)
        back = min((chances[i] if w > 0 else 1 - chances[i]) / abs(w) for i, w in zip(active, way) if w)
        step = ahead if draw.random() * (ahead + back) < back else -back
        for i, w in zip(active, way):
            moved = chances[i] + step * w
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active = [i for i in active if 0 < chances[i] < 1]


def _land(chances: list[float], sizes: list[int]) -> None:
    """Round what is undecided so that the words taken change least, then make
    up for the rest by exchanging one taken document for one that isn't."""
    before = sum(c * s for c, s in zip(chances, sizes))
    rest = [i for i, c in enumerate(chances) if 0 < c < 1]
    wanted, number = sum(chances[i] * sizes[i] for i in rest), sum(chances[i] for i in rest)
    options = product((0.0, 1.0), repeat=len(rest))
    best = min(
        options, key=lambda o: (abs(sum(x * sizes[i] for x, i in zip(o, rest)) - wanted), abs(sum(o) - number))
    )
    for i, x in zip(rest, best):
        chances[i] = x
    missing = before - sum(c * s for c, s in zip(chances, sizes))
    taken = [i for i, c in enumerate(chances) if c == 1]
    free = sorted((s, i) for i, (c, s) in enumerate(zip(chances, sizes)) if c == 0)
    if not (rest and taken and free):
        return
    near = [free[min(bisect(free, (sizes[i] + missing, 0)), len(free) - 1)] for i in taken]
    gap, out, into = min((abs(missing - s + sizes[i]), i, j) for i, (s, j) in zip(taken, near))
    if gap < abs(missing):
        chances[out], chances[into] = 0.0, 1.0


def _settle(block: pa.Table) -> pa.Table:
    block = block.sort_by("row")
    chances, sizes = block["chance"].to_pylist(), block["size"].to_pylist()
    _fly(chances, sizes, Random(block["row"][0].as_py()))
    if block["blocks"][0].as_py() == 1:
        _land(chances, sizes)
    return block.set_column(block.column_names.index("chance"), "chance", pa.array(np.array(chances)))


def choose_copies(documents: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Needs doc_id, text and source.  Returns one row for each different row:
    row (a 64-bit key of the three), doc_id, n_rows (how often it occurs), size (words of
    one), source_size, target, and copies (taken of all n_rows together, at
    most twice n_rows).  The choice depends on the data alone, so reruns agree.
    """
    row = F.xxhash64("doc_id", "text", "source")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    units = documents.select("source", "doc_id", row.alias("row"), size.alias("size"))
    units = units.groupBy("source", "row").agg(
        F.min("doc_id").alias("doc_id"), F.min("size").alias("size"), F.count(F.lit(1)).alias("n_rows")
    )
    units = materialize(units, "mix_units")
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count(F.lit(1)).alias("n_units")
    )
    targets = materialize(source_targets(sources), "mix_targets")
    blocks = F.ceil(F.col("n_units") / BLOCK).cast("int")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * F.col("n_rows")
    open_units = (
        units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumns({"blocks": blocks, "rate": rate})
        .withColumns({"sure": F.floor("rate"), "chance": F.col("rate") - F.floor("rate")})
        .select("source", "row", "doc_id", "n_rows", "size", "source_size", "target", "sure", "chance", "blocks")
    )
    most = targets.agg(F.max("n_units")).first()[0] or 0
    most, settled = -(-most // BLOCK), []
    while True:
        block = F.pmod(F.xxhash64("row", "blocks"), F.col("blocks"))
        done = open_units.withColumn("block", block).groupBy("source", "block")
        schema = open_units.withColumn("block", block).schema
        done = materialize(done.applyInArrow(_settle, schema).drop("block"), "mix_settled")
        settled.append(done.where("chance in (0, 1)"))
        if most <= 1:
            break
        most = -(-2 * most // BLOCK)
        open_units = done.where("chance not in (0, 1)").withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK).cast("int"))
    chosen = settled[0]
    for more in settled[1:]:
        chosen = chosen.unionByName(more)
    copies = F.col("sure") + F.col("chance").cast("bigint")
    return chosen.select("row", "doc_id", "n_rows", "size", "source_size", "target", copies.alias("copies"))


def mix_report(documents: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``documents``:
    its words, those of its source, its source's target, and the words taken.

    Null and empty texts have no words, a null source is a source of its own, and
    repeated rows each keep their row."""
    rows = choose_copies(documents).select("*", F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("nth"))
    whole, rest = F.floor(F.col("copies") / F.col("n_rows")), F.col("copies") % F.col("n_rows")
    own = whole + (F.col("nth") <= rest).cast("bigint")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * own).alias("taken"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns kept."""
    key = free_name(documents, "row_key")
    chosen = choose_copies(documents).where("copies > 0").select(F.col("row").alias(key), "copies")
    copies = free_name(documents, "copies")
    chosen = chosen.withColumnRenamed("copies", copies)
    row = F.xxhash64(documents["doc_id"], documents["text"], documents["source"])
    once = documents.withColumn(key, row).join(chosen, key).dropDuplicates([key])
    return once.withColumn(key, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*documents.columns)
