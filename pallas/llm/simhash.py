"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint in which similar texts agree in most
bits.  Fingerprints that differ in at most three bits are linked, and linked
documents form groups.

Links are found without comparing all pairs.  The 64 bits are cut into 32
segments of two bits, and each fingerprint is embedded as its 32 bit counts.
The Manhattan distance of two embeddings never exceeds the number of differing
bits, so a range join under that distance misses no link.  The join runs over
a grid: with the segments in k groups, embeddings at most three apart agree on
at least k - 3 whole groups, so they share one of the cells that k - 3 groups
span.  Within a cell, pairs whose Manhattan distance is too large are ruled out,
and the others are compared bit by bit.  More fingerprints get more groups, whose
cells are more numerous and smaller.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pallas.llm.common import free_name, row_key
from pallas.operators.components import connected_components
from pallas.session import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Segments (of two bits) of a fingerprint.
SEGMENTS = 32
#: Fingerprints of one cell that one block compares at most with as many others.
BLOCK_ROWS = 256

# Bits of each byte value, as a 256 x 8 table.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256


def _simhash(raw: bytes) -> int:
    words = raw.lower().split()
    if not words:
        return 0
    if len(words) <= SHINGLE_WORDS:
        shingles = [b" ".join(words)]
    else:
        joined = b" ".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        spans = zip(starts[: 1 - SHINGLE_WORDS].tolist(), ends[SHINGLE_WORDS - 1 :].tolist())
        shingles = [joined[a:b] for a, b in spans]
    digest = xxhash.xxh64_intdigest
    hashed = np.fromiter((digest(s, SEED) for s in shingles), np.dtype("<u8"), len(shingles))
    by_byte = hashed.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = np.packbits((2 * counts > len(shingles)).ravel(), bitorder="little")
    return int(bits.view("<i8")[0])


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([_simhash(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.int64())


def fingerprint(text: Column) -> Column:
    """SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased and the text is cut into words; a bit is set when it is
    set in over half of the XXH64 hashes of the three-word shingles, repeats
    included.  Shorter texts are one shingle; a null text or one without words
    gives 0.
    """
    return _fingerprints(text)


def fingerprint_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def grid_groups(fingerprints: int) -> int:
    """Number of segment groups that makes the least work for so many fingerprints.

    Each cell costs a fingerprint one row, and one comparison with each other
    that falls there by chance; two random segments have equal counts in three
    cases out of eight.
    """

    def work(groups: int) -> float:
        agreeing = SEGMENTS * (groups - MAX_DISTANCE) / groups
        return comb(groups, MAX_DISTANCE) * (1 + fingerprints * 0.375**agreeing)

    return min(range(MAX_DISTANCE + 2, SEGMENTS // 2 + 1), key=work)


def _group_masks(groups: int) -> list[int]:
    edges = [2 * (SEGMENTS * g // groups) for g in range(groups + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


# The bit counts of all segments are one number: counts 0, 1 and 2 are written 00, 01
# and 11, so the Manhattan distance of two embeddings is the number of differing bits.
_LOW_BITS = 0x5555555555555555


def _embedded(value: Column) -> Column:
    upper, low = F.shiftrightunsigned(value, 1), F.lit(_LOW_BITS)
    both, any_ = value.bitwiseAND(upper).bitwiseAND(low), value.bitwiseOR(upper).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(any_)


def _embed(fps: np.ndarray) -> np.ndarray:
    bits = fps.view(np.uint64)
    upper, low = bits >> np.uint64(1), np.uint64(_LOW_BITS)
    return (bits & upper & low) << np.uint64(1) | (bits | upper) & low


def _grid_cells(value: Column, groups: int) -> Column:
    """The cells of a fingerprint: for all but three groups, in every choice, their bit counts."""
    embedded = _embedded(value)
    keep = [sum(chosen) for chosen in combinations(_group_masks(groups), groups - MAX_DISTANCE)]
    return F.array(*[F.xxhash64(F.lit(n), embedded.bitwiseAND(F.lit(_signed(m)))) for n, m in enumerate(keep)])


def _blocks_to_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, fp) sorted by block -> links (a, b), a spanning set for each block."""
    blocks, fps = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        blocks = np.concatenate([blocks, batch.column(0).to_numpy()])
        fps = np.concatenate([fps, batch.column(1).to_numpy()])
        if not len(blocks):
            continue
        whole = int(np.searchsorted(blocks, blocks[-1]))  # the last block may go on
        yield _links(blocks[:whole], fps[:whole])
        blocks, fps = blocks[whole:], fps[whole:]
    if len(blocks):
        yield _links(blocks, fps)


def _links(blocks: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
    starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(blocks)])
    pairs = starts[sizes == 2]
    near = np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= MAX_DISTANCE if len(pairs) else np.zeros(0, bool)
    left, right = [fps[pairs[near]]], [fps[pairs[near] + 1]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        own = np.unique(fps[start : start + size])
        counts = _embed(own)
        linked = np.bitwise_count(counts[:, None] ^ counts[None, :]) <= MAX_DISTANCE
        one, other = np.nonzero(linked)
        linked[one, other] = np.bitwise_count(own[one] ^ own[other]) <= MAX_DISTANCE
        label = np.arange(len(own))
        while True:  # each takes the smallest label among its neighbours
            lower = np.where(linked, label, len(own)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        moved = label != np.arange(len(own))
        left.append(own[moved])
        right.append(own[label[moved]])
    a, b = np.concatenate(left), np.concatenate(right)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_links(fingerprints: DataFrame, groups: int | None = None) -> DataFrame:
    """Links (a, b) that connect what is at most three bits apart.

    ``fingerprints`` has distinct values ``fp``; ``groups`` sets how the grid is
    cut (default: by their number) and changes no group of linked fingerprints.  The links connect the same
    fingerprints as all pairs would, but number at most one for each row of a
    compared block.  A full cell is cut into blocks of bounded size, and every
    two of its blocks meet in a task of their own.
    """
    groups = groups or grid_groups(fingerprints.count())
    cells = fingerprints.select("fp", F.explode(_grid_cells(F.col("fp"), groups)).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own, other = F.pmod(F.xxhash64("fp"), F.col("parts")), F.col("other")
    blocks = (
        cells.join(shared, "cell")
        .select("cell", "fp", parts.alias("parts"))
        .select("cell", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("cell", F.least("own", other), F.greatest("own", other)).alias("block"), "fp")
    )
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_blocks_to_links, "a bigint, b bigint")


def group_fingerprints(keyed: DataFrame) -> DataFrame:
    """``fp -> (root, component_id)`` for rows (doc_id, fp).

    ``root`` is the smallest fingerprint that links reach, ``component_id`` the
    smallest doc_id (null when no document of the group has an id).
    """
    unique = materialize(keyed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash_unique")
    roots = connected_components(near_links(unique.select("fp")))
    rooted = unique.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.select("fp", "root").join(first, "root").select("fp", "root", "component_id")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each row of ``documents``.

    Needs columns doc_id and text; others are ignored.  Repeated rows each keep
    their row, null and wordless texts share fingerprint zero and are linked
    like any others, and an empty table gives no rows.
    """
    keyed = materialize(documents.select("doc_id", fingerprint(F.col("text")).alias("fp")), "simhash")
    groups = group_fingerprints(keyed).select("fp", "component_id")
    return keyed.join(groups, "fp").select("doc_id", fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the
    smallest doc_id (documents without an id come last).  All columns stay."""
    row = free_name(documents, "row_key")
    key = row_key(documents["doc_id"], documents["text"])
    keyed = materialize(
        documents.select(key.alias("row"), "doc_id", fingerprint(documents["text"]).alias("fp")), "simhash"
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (
        keyed.join(group_fingerprints(keyed).select("fp", "root"), "fp")
        .groupBy("root")
        .agg(F.min(order).alias("first"))
        .select(F.col("first.row").alias(row))
    )
    return documents.withColumn(row, key).join(kept, row).dropDuplicates([row]).select(*documents.columns)
