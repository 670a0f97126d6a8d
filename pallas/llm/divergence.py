"""How the sources of one language differ in their use of words.

Every group of documents, one for each language and source, is a distribution
over the terms of its language.  Two groups are as far apart as the absolute
differences of their shares add up to.

All pairs of groups are compared in the manner of a three-dimensional matrix
product: a task owns a cell (block of groups, block of groups, block of terms),
gets the two slices of the term table that meet there, and returns what its terms
add to the difference of each of its pairs.  Adding up along the terms gives
the result.  A cell holds at most two blocks of groups by one block of terms,
however large a group, a vocabulary or the number of sources grows.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pallas.session import materialize

#: Letters of ASCII and everything beyond it, as UTF-8 bytes.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")

#: A share is a whole number of parts of this, plus one.
UNIT = 1_000_000_000
#: Occurrences that every term has beforehand.
PRIOR = 5


_COUNTS = ArrayType(StructType([StructField("term", StringType()), StructField("n", LongType())]))


@F.arrow_udf(_COUNTS)
def _terms(texts: pa.Array) -> pa.Array:
    """The terms of each text, A-Z lower-cased, with their number."""
    offsets, terms, numbers = [0], [], []
    for raw in texts.cast(pa.binary()).to_pylist():
        found = Counter(TERM.findall((raw or b"").lower()))
        terms.extend(found.keys())
        numbers.extend(found.values())
        offsets.append(len(terms))
    rows = pa.StructArray.from_arrays(
        [pa.array(terms, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64())], names=["term", "n"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


def _share(count: str | Column, total: str, terms: str) -> Column:
    """``1 + floor(UNIT * (count + PRIOR) / (total + PRIOR * terms))``, exactly,
    and 0 where there are no terms."""
    count = F.col(count) if isinstance(count, str) else count
    part = ((count + PRIOR).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")).alias("part")
    whole = (F.col(total) + PRIOR * F.col(terms)).cast("decimal(19,0)")
    share = F.call_function("div", part, F.when(F.col(terms) > 0, whole))
    return F.coalesce(share + 1, F.lit(0)).cast("bigint")


_CELL = "lang string, source string, other string, value bigint"


def _compare(cell: pa.Table) -> pa.Table:
    """What the terms of a cell add to the difference of each of its pairs.

    Rows without a term give the share that a group has of each term it lacks.
    Terms that all groups of the cell lack need no row: the first block of terms
    adds them for the whole vocabulary, and every block takes off its own.

    Rows come in any order.  Two groups of one block are named in the order of
    their names, so that all blocks of terms add to the same pair.
    """
    lang, low, high, first = (cell[c][0].as_py() for c in ("lang", "low", "high", "term_block"))
    group = cell["source"].combine_chunks().dictionary_encode()
    names, group = group.dictionary.to_pylist(), group.indices.to_numpy()
    term = cell["term"].combine_chunks().dictionary_encode()
    n_terms = len(term.dictionary)
    share, block = cell["share"].to_numpy(), cell["block"].to_numpy()
    lacks = cell["term"].combine_chunks().is_null().to_numpy(zero_copy_only=False)
    default, home = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    default[group[lacks]], home[group[lacks]] = share[lacks], block[lacks]
    shares = np.repeat(default[:, None], n_terms, axis=1)
    shares[group[~lacks], term.indices.drop_null().to_numpy()] = share[~lacks]
    unseen = (cell["n_terms"][0].as_py() if first == 0 else 0) - n_terms
    place = np.argsort(np.argsort(np.array(names, object)))

    found = {"source": [], "other": [], "value": []}
    right = np.flatnonzero(home == high)
    for a in np.flatnonzero(home == low):
        others = right[place[right] > place[a]] if low == high else right
        gaps = np.abs(shares[others] - shares[a]).sum(axis=1) + unseen * np.abs(default[others] - default[a])
        found["source"] += [names[a]] * len(others)
        found["other"] += [names[b] for b in others]
        found["value"] += gaps.tolist()
    columns = [pa.array([lang] * len(found["value"]), pa.string())]
    columns += [pa.array(found[c], t) for c, t in (("source", pa.string()), ("other", pa.string()), ("value", pa.int64()))]
    return pa.table(columns, names=["lang", *found])


def _pairs(groups: DataFrame, shares: DataFrame, block_groups: int, block_terms: int) -> DataFrame:
    """Difference of every two sources of a language, once in each direction."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    placed = groups.withColumn("block", F.floor(place / block_groups).cast("int"))
    sizes = placed.groupBy("lang").agg((F.max("block") + 1).alias("n_blocks"))
    placed = placed.join(sizes, "lang").withColumn("n_term_blocks", F.ceil(F.col("n_terms") / block_terms).cast("int"))
    placed = placed.withColumn("n_term_blocks", F.greatest("n_term_blocks", F.lit(1)))
    where = ("lang", "source", "block", "n_blocks", "n_terms")
    lacking = placed.select(
        *where,
        F.explode(F.sequence(F.lit(0), F.col("n_term_blocks") - 1)).alias("term_block"),
        F.lit(None).cast("string").alias("term"),
        _share(F.lit(0), "total", "n_terms").alias("share"),
    )
    having = shares.select("lang", "source", "term", "share").join(
        placed.select(*where, "n_term_blocks"), ["lang", "source"]
    )
    term_block = F.pmod(F.xxhash64("term"), F.col("n_term_blocks")).cast("int")
    slices = lacking.unionByName(having.select(*where, term_block.alias("term_block"), "term", "share"))
    copies = slices.select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("partner"))
    cells = copies.select(
        "lang", "term_block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
        "block", "source", "term", "share", "n_terms",
    )
    parts = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(_compare, _CELL)
    pairs = parts.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    there = F.struct("source", F.col("other").alias("item"))
    back = F.struct(F.col("other").alias("source"), F.col("source").alias("item"))
    return pairs.select("lang", F.inline(F.array(there, back)), "value")


def source_divergences(
    documents: DataFrame, min_documents: int = 30, top_terms: int = 50, block_groups: int = 32, block_terms: int = 4096
) -> DataFrame:
    """How far every source is from each other source of its language, and which
    terms it uses more than the language does.

    Terms are runs of letters and of characters beyond ASCII, A-Z lower-cased.  A
    language keeps those found in ``min_documents`` of its documents or more.  A
    group's share of a kept term is ``1 + floor(10**9 * (count + 5) / (total + 5 *
    terms))``.  Returns lang, source, part, item, value and rank: for part
    ``pair`` every other source with the sum of the absolute differences of
    shares, for part ``term`` the ``top_terms`` terms whose share exceeds that in
    the whole language the most.  Rank counts from 1 by falling value, then by item.

    Null lang, source and text count as empty.  A language without kept terms has
    pairs at distance 0, one with a single source has no pairs.
    """
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    found = documents.select(*named, F.inline_outer(_terms("text")))
    counts = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_documents"))
    counts = materialize(counts, "divergence_counts")
    kept = (
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("n_documents").alias("n_documents"))
        .where(F.col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    used = materialize(counts.drop("n_documents").join(kept, ["lang", "term"]), "divergence_kept")
    # Each kept term of a language is counted once, at the first source that has it.
    languages = used.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
    languages = languages.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        counts.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["total", "n_terms", "lang_total"])
    )
    groups = materialize(groups, "divergence_groups")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term",
        _share("n", "total", "n_terms").alias("share"),
        _share("lang_n", "lang_total", "n_terms").alias("lang_share"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ("lang", "source", "part", "item", "value", "rank")
    pairs = _pairs(groups, shares, block_groups, block_terms)
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)})
    terms = shares.select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.select(*columns).unionByName(terms.withColumn("part", F.lit("term")).select(*columns))
