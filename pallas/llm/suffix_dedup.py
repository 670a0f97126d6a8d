"""Removal of byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of 200 bytes that starts at another place,
too.  In a suffix array of the corpus such strings are neighbours.  The array is
built in blocks: a partition holds one bucket of suffixes, sorts it on disk, and
only compares neighbours, so that memory stays bounded.

Sorting every suffix would take many times the size of the corpus.  So only a
difference cover is sorted first: of each 133 places the 12 of :data:`COVER`, which
are chosen so that for any two places some shift below 133 moves both onto the
cover.  Two equal strings of 200 bytes therefore share a cover place, followed by
the same 68 bytes (its name).  Among places of one name those with the same
surroundings are equal in every string of 200 bytes that covers them: the long
ties are settled without looking at single suffixes.  Only where places of one
name differ in their surroundings, which is at the ends of a repeated passage,
are the suffixes around them sorted one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from pallas.llm.common import row_key, shuffles_dropped
from pallas.llm.words import Sequence, byte_values, mix
from pallas.session import materialize

#: Every difference below 133 is the difference of two of these, modulo 133.
COVER = (1, 8, 9, 11, 25, 37, 69, 88, 94, 99, 103, 121)
PERIOD = 133
#: Length of the strings that count as repeated.
WIDTH = 200
#: Bytes that follow a cover place in every string of WIDTH bytes that shares it.
NAME = WIDTH - PERIOD + 1

_LONGS = ArrayType(LongType())


class Places:
    """The cover places of a text that lie in a string of WIDTH bytes.

    ``first`` and ``last`` are the starts of the outermost such strings, ``names``
    hash the NAME bytes from a place, and ``contexts`` all bytes of those strings.
    """

    def __init__(self, raw: bytes | None):
        self.size = len(raw or b"")
        self.text = Sequence(byte_values(raw or b""))
        blocks = np.arange(0, max(self.size, 1), PERIOD)
        at = (blocks[:, None] + np.array(COVER)).ravel()
        at = at[at + NAME <= self.size] if self.size >= WIDTH else at[:0]
        self.first = np.maximum(at - PERIOD + 1, 0)
        self.last = np.minimum(at, self.size - WIDTH)
        self.names = self.text.stretches(at, at + NAME).view(np.int64)
        surroundings = self.text.stretches(self.first, self.last + WIDTH)
        shape = ((at - self.first) * WIDTH + (self.last + WIDTH - at)).astype(np.uint64)
        self.contexts = mix(surroundings + shape).view(np.int64)

    def strings_around(self, contexts: np.ndarray) -> np.ndarray:
        """Which strings of WIDTH bytes, by start, cover a place with one of the contexts."""
        chosen = among(self.contexts, contexts)
        return covered(self.first[chosen], self.last[chosen] + 1, max(self.size - WIDTH + 1, 0))

    def string_hashes(self) -> np.ndarray:
        return self.text.windows(WIDTH).view(np.int64)


def among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are wanted.  For the few of one text faster than ``np.isin``."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    wanted = np.sort(wanted)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the given stretches."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))


_COVER = StructType([StructField("names", _LONGS), StructField("contexts", _LONGS)])


def _cover(text: str, bucket: int, buckets: int) -> Column:
    """Names and contexts of the cover places whose name falls into a bucket."""

    @F.arrow_udf(_COVER)
    def cover(texts: pa.Array) -> pa.Array:
        names, contexts = [], []
        for raw in texts.cast(pa.binary()).to_pylist():
            places = Places(raw)
            chosen = places.names % buckets == bucket
            names.append(places.names[chosen])
            contexts.append(places.contexts[chosen])
        return pa.StructArray.from_arrays([_lists(names), _lists(contexts)], names=_COVER.names)

    return cover(text)


def _ties(documents: DataFrame, bucket: int, buckets: int) -> DataFrame:
    """Cover places of one bucket that share their name: rows (row, context,
    repeated, follows, open).

    ``repeated`` places have the same surroundings as another, and ``follows`` says
    that the other is in a text sorted before.  ``open`` places share their name with
    one whose surroundings are found nowhere else, or are such a place; of places with
    equal surroundings, those of the first text stand for all.
    """
    cover = documents.select("row", _cover("text", bucket, buckets).alias("c"))
    cover = cover.select("row", F.inline(F.arrays_zip("c.names", "c.contexts"))).toDF("row", "name", "context")
    neighbours = Window.partitionBy("name").orderBy("context", "row")
    ties = cover.select(
        "*",
        F.lag("context").over(neighbours).alias("before"), F.lead("context").over(neighbours).alias("after"),
        F.lag("row").over(neighbours).alias("row_before"),
    )
    ties = ties.where("before is not null or after is not null").selectExpr(
        "row", "name", "context",
        "context <=> before or context <=> after as repeated",
        "context <=> before and row != row_before as follows",
    )
    alone = F.max(~F.col("repeated")).over(Window.partitionBy("name"))
    return ties.select("row", "context", "repeated", "follows", (alone & ~F.col("follows")).alias("open"))


_STRINGS = StructType([StructField("strings", _LONGS), StructField("known", ArrayType(BooleanType()))])


def _suffixes(bucket: int, buckets: int) -> Column:
    """Hashes of the strings of WIDTH bytes around the places with open contexts, as
    far as they fall into a bucket, and which of them are known to be repeated.

    Strings around a context that follows are left out, as an earlier text has them.
    """

    @F.arrow_udf(_STRINGS)
    def suffixes(texts: pa.Array, repeated: pa.Array, follows: pa.Array, opened: pa.Array) -> pa.Array:
        found, known = [], []
        for raw, *contexts in zip(texts.cast(pa.binary()).to_pylist(), repeated, follows, opened):
            places = Places(raw)
            twice, earlier, wanted = (places.strings_around(c.values.to_numpy()) for c in contexts)
            starts = np.flatnonzero(wanted & ~earlier)
            strings = places.text.stretches(starts, starts + WIDTH).view(np.int64)
            chosen = strings % buckets == bucket
            found.append(strings[chosen])
            known.append(twice[starts[chosen]])
        strings = _lists(found)
        known = pa.ListArray.from_arrays(strings.offsets, pa.array(np.concatenate([np.zeros(0, bool), *known])))
        return pa.StructArray.from_arrays([strings, known], names=_STRINGS.names)

    return suffixes("text", "repeated", "follows", "open")


def _equal_suffixes(texts: DataFrame, bucket: int, buckets: int) -> DataFrame:
    """Strings of one bucket that start at two places or more, for each text in which
    this is news: rows (row, suffix).  Strings known to be repeated are only compared
    with, so they need no row."""
    found = texts.where(F.size("open") > 0).select("row", _suffixes(bucket, buckets).alias("s"))
    found = found.select("row", F.inline(F.arrays_zip("s.strings", "s.known"))).toDF("row", "suffix", "known")
    found = found.select(F.when(~F.col("known"), F.col("row")).alias("row"), "suffix")
    equal = Window.partitionBy("suffix").orderBy("suffix")
    before, after = F.lag("suffix").over(equal), F.lead("suffix").over(equal)
    found = found.select("row", "suffix", before.alias("before"), after.alias("after"))
    return found.where("row is not null and (before is not null or after is not null)").select("row", "suffix")


_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
_CLEANED = StructType(
    [StructField("n_removed", LongType()), StructField("spans", ArrayType(_SPAN)), StructField("kept", BinaryType())]
)


@F.arrow_udf(_CLEANED)
def _clean(texts: pa.Array, repeated_contexts: pa.Array, repeated_strings: pa.Array) -> pa.Array:
    """Cut the repeated strings out of each text."""
    removed, spans, kept = [], [], []
    for raw, contexts, strings in zip(texts.cast(pa.binary()).to_pylist(), repeated_contexts, repeated_strings):
        places = Places(raw)
        repeated = np.zeros(max(places.size - WIDTH + 1, 0), bool)
        if contexts.is_valid:
            repeated |= places.strings_around(contexts.values.to_numpy())
        if strings.is_valid:
            repeated |= np.isin(places.string_hashes(), strings.values.to_numpy())
        starts = np.flatnonzero(repeated)
        gone = covered(starts, starts + WIDTH, places.size)
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).tolist()
        removed.append(int(gone.sum()))
        spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
        kept.append(np.frombuffer(raw or b"", np.uint8)[~gone].tobytes())
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    columns = [pa.array(removed, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())]
    return pa.StructArray.from_arrays(columns, names=_CLEANED.names)


def remove_repeated_bytes(documents: DataFrame, buckets: int = 2) -> DataFrame:
    """What stays of each text without repeated strings, one row for each input row.

    A byte of the UTF-8 text goes when it lies in 200 bytes that also start at any
    other place, in the same text or another; what is removed elsewhere does not
    matter, so that no copy of a repeated passage stays.  Returns doc_id, n_bytes,
    n_removed, spans (the removed stretches, as byte positions), kept (the bytes that
    stay, which can split a character; null where nothing is removed, so that clean
    texts are not copied) and kept_sha256.

    Null, empty and short texts lose nothing.  Every row is a text of its own, also
    if rows share an id.  Suffixes are sorted in ``buckets`` parts, one after another;
    more of them take less disk and more time.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = documents.withColumn("row", row_key(F.col("doc_id"), F.col("text")))

    def in_buckets(step: Callable[..., DataFrame], rows: DataFrame) -> DataFrame:
        """One bucket after another, so that the disk holds the shuffle of one at a time."""
        parts = [materialize(step(rows, b, buckets), "suffix_bucket") for b in range(buckets)]
        return reduce(DataFrame.unionByName, parts)

    with shuffles_dropped(documents.sparkSession):
        ties = in_buckets(_ties, documents).groupBy("row").agg(
            *[F.collect_set(F.when(F.col(c), F.col("context"))).alias(c) for c in ("repeated", "follows", "open")]
        )
        texts = materialize(documents.join(ties, "row"), "suffix_texts")
        # At the ends of repeated passages, the suffixes are sorted one by one.
        found = in_buckets(_equal_suffixes, texts).groupBy("row").agg(F.collect_set("suffix").alias("strings"))
    cleaned = (
        texts.join(found, "row", "left")
        .where((F.size("repeated") > 0) | F.col("strings").isNotNull())
        .select("row", _clean("text", "repeated", "strings").alias("c"))
        .select("row", "c.*", F.sha2("c.kept", 256).alias("kept_sha256"))
        .dropDuplicates(["row"])
    )
    totals = documents.select(
        "row", "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256")
    )
    return totals.join(cleaned, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.array().cast(ArrayType(_SPAN))).alias("spans"),
        "kept",
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
    )
