"""Counts that describe the form of a text, taken in one pass over its bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pallas.llm.words import IS_SPACE, bounds, hashes, repeated_coverage

SYMBOLS = b"#*$%&|<>"

#: What :func:`text_metrics` counts, all over the whole text.
METRICS = {
    "n_words": "runs of bytes other than space and U+0009-U+000D",
    "word_chars": "code points in words",
    "n_symbols": "characters of " + SYMBOLS.decode(),
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows found twice or more",
    "n_distinct_words": "different words",
    "n_upper": "letters A-Z",
    "n_lower": "letters a-z",
    "n_digits": "digits 0-9",
    "n_stops": "full stops and commas",
    "n_marks": "exclamation and question marks",
}
METRICS_TYPE = StructType([StructField(name, LongType()) for name in METRICS])

_SYMBOL_BYTES = np.frombuffer(SYMBOLS, np.uint8)


def _count(raw: bytes) -> tuple[int, ...]:
    buf, starts, ends = bounds(raw)
    if not len(starts):
        return (0,) * len(METRICS)
    seen = np.bincount(buf, minlength=256)
    code_points = len(buf) - int(seen[0x80:0xC0].sum())
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    words = hashes(buf, starts, ends)
    return (
        len(starts),
        code_points - int(seen[IS_SPACE].sum()),
        int(seen[_SYMBOL_BYTES].sum()),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_coverage(words, 3),
        len(np.unique(words)),
        int(seen[0x41:0x5B].sum()),
        int(seen[0x61:0x7B].sum()),
        int(seen[0x30:0x3A].sum()),
        int(seen[0x2C] + seen[0x2E]),
        int(seen[0x21] + seen[0x3F]),
    )


@F.arrow_udf(METRICS_TYPE)
def text_metrics(texts: pa.Array) -> pa.Array:
    """All of :data:`METRICS` for each text; zeros for null and wordless ones."""
    counts = np.array([_count(t or b"") for t in texts.cast(pa.binary()).to_pylist()], np.int64)
    counts = counts.reshape(-1, len(METRICS))
    return pa.StructArray.from_arrays([pa.array(c) for c in counts.T.copy()], names=list(METRICS))
