"""Removal of long passages that an earlier document already holds.

The corpus is its own reference, and each document is parsed against it as in
relative Lempel-Ziv compression: into factors, which point to a place in an
earlier document where the same words stand, and into words found nowhere.  Only
factors of at least 50 words count; they are what is removed, and with them the
document can be put together again.

The reference is indexed in blocks, which are cut where the text itself says so,
so that equal passages fall into equal blocks: every window of 50 words is
represented by the smallest hash among its ten-word phrases (its anchor), and a
block is a maximal run of windows with one anchor.  A factor starts at a block or
window found in an earlier document, and goes on as long as what follows stands
next in the same document.  Where a passage begins or ends inside a block, the
blocks differ although some of their windows may agree; only there, at the factor
boundaries, single windows are looked up.  The words that go are the same as if
every window of every document were looked up, with a small part of the rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pallas.llm.common import row_key
from pallas.llm.words import Sequence, bounds, hashes
from pallas.session import materialize

WINDOW = 50
PHRASE = 10

_LONGS = ArrayType(LongType())


def _moving_minimum(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def _blocks(words: Sequence) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, end window, anchor and content hash of each block."""
    anchors = _moving_minimum(words.windows(PHRASE), WINDOW - PHRASE + 1)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    ends = np.r_[starts[1:], len(anchors)]
    return starts, ends, anchors[starts], words.stretches(starts, ends + WINDOW - 1)


def _parse(raw: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, Sequence]:
    buf, starts, ends = bounds(raw or b"")
    return buf, starts, ends, Sequence(hashes(buf, starts, ends))


def _kept_text(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray | None = None) -> bytes:
    """The kept words, joined by one space."""
    if keep is not None:
        starts, ends = starts[keep], ends[keep]
    if not len(starts):
        return b""
    steps = np.zeros(len(buf) + 2, np.int8)  # covers each word and one byte after it
    steps[starts] += 1
    steps[ends + 1] -= 1
    chosen = np.cumsum(steps, dtype=np.int8)[: len(buf) + 1] > 0
    text = np.append(buf, np.uint8(0x20))
    text[ends] = 0x20
    return text[chosen][:-1].tobytes()


_INDEXED = StructType(
    [
        StructField("n_words", LongType()),
        StructField("whole_sha256", StringType()),
        StructField("anchors", _LONGS),
        StructField("blocks", _LONGS),
        StructField("starts", _LONGS),
    ]
)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))


@F.arrow_udf(_INDEXED)
def _index(texts: pa.Array) -> pa.Array:
    counts, digests, anchors, blocks, firsts = [], [], [], [], []
    for raw in texts.cast(pa.binary()).to_pylist():
        buf, starts, ends, words = _parse(raw)
        counts.append(len(starts))
        digests.append(hashlib.sha256(_kept_text(buf, starts, ends)).hexdigest())
        first, _, anchor, block = _blocks(words) if len(starts) >= WINDOW else (np.zeros(0, np.uint64),) * 4
        anchors.append(anchor.view(np.int64))
        blocks.append(block.view(np.int64))
        firsts.append(first)
    columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), *map(_lists, (anchors, blocks, firsts))]
    return pa.StructArray.from_arrays(columns, names=_INDEXED.names)


_WINDOWS = StructType([StructField("windows", _LONGS), StructField("starts", _LONGS)])


@F.arrow_udf(_WINDOWS)
def _windows_of(texts: pa.Array, open_blocks: pa.Array) -> pa.Array:
    """Hash and first place of each window in the given blocks of each text."""
    found, places = [], []
    for raw, wanted in zip(texts.cast(pa.binary()).to_pylist(), open_blocks):
        words = _parse(raw)[3]
        starts, ends, _, contents = _blocks(words)
        inside = np.flatnonzero(np.repeat(np.isin(contents.view(np.int64), wanted.values.to_numpy()), ends - starts))
        windows, first = np.unique(words.windows(WINDOW)[inside].view(np.int64), return_index=True)
        found.append(windows)
        places.append(inside[first])
    return pa.StructArray.from_arrays([_lists(found), _lists(places)], names=_WINDOWS.names)


def _look_up(content: np.ndarray, entries: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each hash is among the entries (hash, source, place), and its source and place."""
    if not entries.is_valid or not len(entries.values):
        return np.zeros(len(content), bool), np.zeros(len(content), np.int64), np.zeros(len(content), np.int64)
    known, source, place = (entries.values.field(k).to_numpy() for k in range(3))
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, content.view(np.int64), sorter=order), len(known) - 1)]
    return known[at] == content.view(np.int64), source[at], place[at]


def _factors(words: Sequence, blocks: pa.ListScalar, windows: pa.ListScalar) -> tuple[np.ndarray, ...]:
    """Start, end, source and start in the source of each factor, in words.

    Factors don't overlap: each runs as far as its source agrees, and the next
    one begins where it ends.
    """
    starts, ends, _, contents = _blocks(words)
    found, source, place = (np.repeat(x, ends - starts) for x in _look_up(contents, blocks))
    shift = place - np.repeat(starts, ends - starts)
    single, window_source, window_place = _look_up(words.windows(WINDOW), windows)
    single &= ~found
    source[single] = window_source[single]
    shift[single] = (window_place - np.arange(len(single)))[single]
    found |= single
    turns = (found[1:] != found[:-1]) | (source[1:] != source[:-1]) | (shift[1:] != shift[:-1])
    first = np.flatnonzero(np.r_[True, turns])
    last = np.r_[first[1:], len(found)][found[first]] + WINDOW - 1
    first = first[found[first]]
    begin = np.maximum(first, np.r_[0, last[:-1]]) if len(first) else first
    return begin, last, source[first], shift[first] + begin


_SPAN = StructType([StructField(c, LongType()) for c in ("start", "end", "source_id", "source_start")])
_CLEANED = StructType(
    [
        StructField("n_removed", LongType()),
        StructField("kept_text", StringType()),
        StructField("spans", ArrayType(_SPAN)),
    ]
)


@F.arrow_udf(_CLEANED)
def _clean(texts: pa.Array, whole_blocks: pa.Array, single_windows: pa.Array) -> pa.Array:
    """Cut the factors out of each text."""
    counts, kept, factors = [], [], []
    for raw, whole, single in zip(texts.cast(pa.binary()).to_pylist(), whole_blocks, single_windows):
        buf, word_starts, word_ends, words = _parse(raw)
        found = _factors(words, whole, single)
        steps = np.zeros(len(word_starts) + 1, np.int64)
        np.add.at(steps, found[0], 1)
        np.add.at(steps, found[1], -1)
        removed = np.cumsum(steps)[:-1] > 0
        counts.append(int(removed.sum()))
        kept.append(_kept_text(buf, word_starts, word_ends, ~removed).decode("utf-8", "replace"))
        factors.append(found)
    offsets = np.cumsum([0, *(len(f[0]) for f in factors)]).astype(np.int32)
    fields = [pa.array(np.concatenate([f[k] for f in factors] or [[]]).astype(np.int64)) for k in range(4)]
    spans = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, names=_SPAN.names))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(kept, pa.string()), spans], names=_CLEANED.names)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Word counts and what stays of each document, one row for each input row.

    A word goes when it lies in 50 consecutive words that also occur in a
    document with a smaller doc_id; what is removed elsewhere does not matter.
    Returns doc_id, n_words, n_removed, spans (the factors removed: start and end
    as word positions, the earlier document that holds the same words, and where
    they start there), kept_text (the words that stay, joined by one space; null
    where nothing is removed, so that clean texts are not copied) and kept_sha256.

    Null and short texts lose nothing.  A document without an id neither loses
    words nor makes others lose them, and documents that share an id do not
    affect each other.
    """
    documents = documents.select("doc_id", "text")
    row = row_key(F.col("doc_id"), F.col("text"))
    indexed = materialize(
        documents.select(row.alias("row"), "doc_id", _index("text").alias("i")).select("row", "doc_id", "i.*"),
        "passages_index",
    )
    totals = indexed.select("row", "doc_id", "n_words", "whole_sha256")
    blocks = indexed.where("doc_id is not null").select(
        "row", "doc_id", F.inline(F.arrays_zip("anchors", "blocks", "starts")).alias("anchor", "block", "start")
    )

    # Where each block occurs first, and whether its anchor has other blocks too.
    earliest = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min_by("start", "doc_id").alias("place")]
    first = blocks.groupBy("anchor", "block").agg(*earliest)
    first = materialize(first, "passages_blocks")
    varied = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    useful = (
        first.join(varied, "anchor", "left")
        .where("last > first or variants > 1")
        .select("anchor", "block", "first", "place", F.col("variants").isNotNull().alias("varied"))
    )
    whole = F.when(F.col("first") < F.col("doc_id"), F.struct("block", "first", "place"))
    boundary = F.when((F.col("first") == F.col("doc_id")) & F.col("varied"), F.col("block"))
    todo = (
        blocks.join(useful, ["anchor", "block"])
        .select("row", whole.alias("whole"), boundary.alias("boundary"))
        .where("whole is not null or boundary is not null")
        .groupBy("row")
        .agg(F.collect_set("whole").alias("whole"), F.collect_set("boundary").alias("boundary"))
    )
    texts = materialize(documents.withColumn("row", row).join(todo, "row"), "passages_texts")

    # Single windows, at the boundaries only.
    windows = texts.where(F.size("boundary") > 0).select(
        "row", "doc_id", _windows_of("text", "boundary").alias("w")
    ).select("row", "doc_id", F.inline(F.arrays_zip("w.windows", "w.starts")).alias("window", "start"))
    windows = materialize(windows, "passages_windows")
    shared = windows.groupBy("window").agg(*earliest).where("last > first").drop("last")
    single = (
        windows.join(shared, "window")
        .where("first < doc_id")
        .groupBy("row")
        .agg(F.collect_set(F.struct("window", "first", "place")).alias("single"))
    )
    cleaned = (
        texts.join(single, "row", "left")
        .where((F.size("whole") > 0) | F.col("single").isNotNull())
        .select("row", _clean("text", "whole", "single").alias("c"))
        .select("row", "c.*", F.sha2("c.kept_text", 256).alias("kept_sha256"))
        .dropDuplicates(["row"])
    )
    return totals.join(cleaned, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
        F.coalesce("spans", F.array().cast(ArrayType(_SPAN))).alias("spans"),
        "kept_text",
    )
