"""Licence notices in documents, by conditional compression.

A text compresses far better when the compressor already knows it.  Passages that
may be licence notices are compressed alone and with each known wording as a
zstandard dictionary; the wordings that save most are compared with the passage
word by word.  The one that explains most of it names the licence, unless they
differ in a version, a name or a clause that tells licences apart.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from pallas.llm.license_wordings import NAMES, known_wordings

#: A passage needs one of these words; documents without any are passed over.
CUE = r"(?i)\b(licen[cs]e[ds]?|copyright|permission|redistribut\w*|unencumbered|released\s+under)\b"
#: Words a passage may hold in a row that no wording has.
GAP = 2
#: Wordings compared word by word, the least size reduction they need (bytes
#: saved, as a share of what the wording itself takes compressed), and the least
#: share of a wording's words that the passage must repeat in order.
BEST, LEAST_REDUCTION, LEAST_SHARE = 16, 0.2, 0.8
#: Words that tell licences apart, beside version numbers: names, and one word of
#: each clause that only some licences of a family have.
CLAUSES = frozenset("endorse advertising acknowledgment".split())
DECIDING = CLAUSES | frozenset("lesser affero later either gnu".split()) | {
    w for _, name in NAMES for w in name.lower().replace(",", "").split() if not w[0].isdigit() or "-" in w
} - set("license public software version".split())
#: A clause belongs to the notice that ends at most so many words before it.
CLAUSE_REACH = 60

# A word, or the number of a list item, which is none.
_WORD = re.compile(r"^[ \t*/#;-]*\(?[0-9a-z][.)][ \t]|([^\W_]+(?:[.-][^\W_]+)*\+?)", re.M)
_VERSION = re.compile(r"\d+(\.\d+)*")


def _words(text: str) -> list[tuple[str, int, int]]:
    """Lower-case words with their places; v2.0 reads 2.0."""
    return [(re.sub(r"^v(?=\d)", "", m[1].lower()), *m.span(1)) for m in _WORD.finditer(text) if m[1]]


@cache
def _prepared() -> tuple[list[tuple[str, list[str], int, zstandard.ZstdCompressor]], frozenset[str], zstandard.ZstdCompressor]:
    """Each wording with its words, compressed size and a compressor that knows
    it; the words of all; and a compressor that knows nothing."""
    known, plain = [], zstandard.ZstdCompressor(level=19)
    for name, text in known_wordings():
        words = [w for w, _, _ in _words(text)]
        raw = " ".join(words).encode()
        content = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.append((name, words, len(plain.compress(raw)), zstandard.ZstdCompressor(level=19, dict_data=content)))
    return known, frozenset(w for _, words, _, _ in known for w in words), plain


def _has_cue(words: list[str]) -> bool:
    return len(words) > 1 and re.search(CUE, " ".join(words)) is not None


def _passages(words: list[str], vocabulary: frozenset[str]) -> list[tuple[int, int]]:
    """Stretches of words that occur in known wordings, with a cue word in them."""
    found, start, last = [], None, -1
    for k, word in enumerate([*words, None]):
        if word in vocabulary:
            start, last = k if start is None else start, k
        elif start is not None and (word is None or k - last > GAP):
            if _has_cue(words[start : last + 1]):
                found.append((start, last + 1))
            start = None
    return found


def _tells_apart(wording: list[str], own: list[str], after: list[str]) -> list[str] | None:
    """Differences (wording > text), or None if one of them means another licence."""
    versioned = any(map(_VERSION.fullmatch, wording))
    differences = []
    for kind, i, j, m, n in SequenceMatcher(None, wording, own, autojunk=False).get_opcodes():
        if kind == "equal":
            continue
        changed = {*wording[i:j], *own[m:n]}
        if changed & DECIDING or versioned and any(map(_VERSION.fullmatch, changed)):
            return None
        differences.append(f"{' '.join(wording[i:j])} > {' '.join(own[m:n])}")
    if "redistributions" in wording and CLAUSES & set(after) - set(wording):
        return None
    return differences


def _best_notice(words: list[str], start: int, end: int) -> tuple[int, int, dict] | None:
    """The notice that explains most of words[start:end], and where it lies."""
    known, _, plain = _prepared()
    passage = words[start:end]
    raw = " ".join(passage).encode()
    alone = len(plain.compress(raw))
    held, missing = set(passage), 1 - LEAST_SHARE
    likely = [k for k, (_, wording, _, _) in enumerate(known) if len(set(wording) - held) <= missing * len(wording)]
    ranked = sorted((((alone - len(known[k][3].compress(raw))) / known[k][2], k) for k in likely), reverse=True)
    best = None
    for reduction, k in ranked[:BEST]:
        name, wording = known[k][:2]
        if best is not None and len(wording) <= best[0]:
            continue  # can't explain more
        pairs = [b for b in SequenceMatcher(None, wording, passage, autojunk=False).get_matching_blocks() if b.size]
        if reduction < LEAST_REDUCTION or not pairs:
            continue
        # Around the longest common stretch, as far as the others lie close to it.
        core = max(range(len(pairs)), key=lambda i: pairs[i].size)
        first = last = core
        while first and pairs[first].b - pairs[first - 1].b - pairs[first - 1].size <= GAP:
            first -= 1
        while last + 1 < len(pairs) and pairs[last + 1].b - pairs[last].b - pairs[last].size <= GAP:
            last += 1
        a, b = start + pairs[first].b, start + pairs[last].b + pairs[last].size
        shared = sum(p.size for p in pairs[first : last + 1])
        changed = len(wording) - shared + b - a - shared
        if shared < LEAST_SHARE * len(wording) or best is not None and shared - changed <= best[0]:
            continue
        differences = _tells_apart(wording, words[a:b], words[b : b + CLAUSE_REACH])
        if differences is not None:
            notice = {"license": name, "reduction": reduction, "n_differences": changed, "differences": differences}
            best = (shared - changed, a, b, notice)
    return best and best[1:]


def scan_text(text: str) -> list[dict]:
    """The notices of one text, in order.

    Long passages are read in windows of twice the longest wording, each starting
    where a notice may still begin, so that time grows with the text's length.
    """
    known, vocabulary, _ = _prepared()
    longest = max(len(wording) for _, wording, _, _ in known) * 5 // 4
    at = _words(text)
    words = [w for w, _, _ in at]
    todo, notices = _passages(words, vocabulary), []
    while todo:
        start, end = todo.pop()
        stop = min(end, start + 2 * longest)
        found = _best_notice(words, start, stop) if _has_cue(words[start:stop]) else None
        if found is None:
            if stop < end:
                todo.append((start + longest, end))
            continue
        a, b, notice = found
        if stop < end and a >= start + longest:  # it may go on beyond the window
            todo += [(start, a), (a, end)]
            continue
        notices.append(notice | {"start": at[a][1], "end": at[b - 1][2]})
        todo += [(start, a), (b, end)]
    return sorted(notices, key=lambda n: n["start"])


_NOTICES = ArrayType(
    StructType(
        [
            StructField("license", StringType()),
            StructField("start", LongType()),
            StructField("end", LongType()),
            StructField("reduction", DoubleType()),
            StructField("n_differences", LongType()),
            StructField("differences", ArrayType(StringType())),
        ]
    )
)


@F.arrow_udf(_NOTICES)
def _scan(texts: pa.Array) -> pa.Array:
    kind = pa.struct(
        [("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("reduction", pa.float64()), ("n_differences", pa.int64()), ("differences", pa.list_(pa.string()))]
    )
    return pa.array([scan_text(t) for t in texts.to_pylist()], pa.list_(kind))


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row for each licence notice: doc_id, license (SPDX identifier), start
    and end (code points), reduction (bytes the wording saves, as a share of its own
    compressed size), n_differences and differences (wording > document).

    Null, empty and notice-free texts give no row; repeated rows each give theirs.
    """
    likely = documents.select("doc_id", "text").where(F.col("text").rlike(CUE))
    return likely.select("doc_id", F.explode(_scan("text")).alias("n")).select("doc_id", "n.*")
