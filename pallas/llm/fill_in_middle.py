"""Training texts for filling in a missing middle.

A text is cut at two token borders into prefix, middle and suffix, which are then
put in another order behind marks, so that a model that reads from left to right
learns to write a middle between two given ends.  A token is a run of ASCII
letters or any single other character.

One full match of ``(token)*`` finds every border: the ``regex`` library keeps
what each repetition of a group captured, so the list of its ends gives the
number of tokens and the places of both cuts.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

TOKENS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")

_CUTS = StructType([StructField(name, LongType()) for name in ("n", "prefix_end", "middle_end")])


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of tokens, and the code points before the first and second cut."""
    found = []
    for text, a, b in zip(texts.to_pylist(), one.to_pylist(), other.to_pylist()):
        ends = [0, *TOKENS.fullmatch(text).ends(1)]
        first, second = sorted((a % len(ends), b % len(ends)))
        found.append((len(ends) - 1, ends[first], ends[second]))
    columns = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_CUTS.names)


def _draw(digest: Column, k: int) -> Column:
    """The ``k``-th group of eight hex digits as a number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(documents: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Rearranged texts, one row for each input row.

    Returns doc_id, n (tokens), form, prefix_chars, middle_chars and output.  Of
    100 texts about ``rate`` are rearranged, ``suffix_first`` of 100 of those as
    ``spm`` (suffix, prefix, middle), the others as ``psm`` (prefix, suffix,
    middle).  The rest, empty texts and texts that hold a mark themselves are
    ``plain``: output is the text, and the two lengths are null.  All choices
    follow from ``seed`` and doc_id, so that reruns agree.

    A null text counts as empty, a null doc_id as an empty id; rows that share an
    id are cut by the same numbers.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (_draw(F.col("digest"), 2) % 100 >= rate)
    form = F.when(plain, "plain").when(_draw(F.col("digest"), 3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = _cuts("text", _draw(F.col("digest"), 0), _draw(F.col("digest"), 1))
    texts = texts.select("doc_id", "text", form.alias("form"), cut.alias("cut")).select("doc_id", "text", "form", "cut.*")

    middle_chars = F.col("middle_end") - F.col("prefix_end")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), F.col("prefix_end").cast("int")))
    middle = F.concat(
        F.lit(MIDDLE), F.substring("text", (F.col("prefix_end") + 1).cast("int"), middle_chars.cast("int"))
    )
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", (F.col("middle_end") + 1).cast("int"), F.length("text")))
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
    cut_text = F.col("form") != "plain"
    return texts.select(
        "doc_id", "n", "form",
        F.when(cut_text, F.col("prefix_end")).alias("prefix_chars"),
        F.when(cut_text, middle_chars).alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged.  A rearranged text holds
    no mark of its own, so the marks in the output part it exactly."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm = F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2))
    spm = F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
