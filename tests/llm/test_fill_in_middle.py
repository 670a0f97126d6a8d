"""Rearranged texts against a step-by-step version, and back again."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from pallas.llm.fill_in_middle import TOKENS, fill_in_middle, restore_text


def rearranged(doc_id, text):
    """What the job should return for one document, token by token."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_version_token_by_token_and_can_be_undone(spark):
    draw = random.Random(3)
    pieces = ["word", "Two", " ", "\n", "\r\n", "é", "漢字", "😀", "7", "<", "<P", ">", "a<S", "\x00", "<M>"]
    texts = ["".join(draw.choices(pieces[:-1], k=draw.randrange(40))) for _ in range(300)]
    texts += [None, "", "x", "<M>", "a <P> b", "long " * 50_000, texts[0], texts[0]]
    rows = [*enumerate(texts), (None, "no id here"), (None, None), (5, "same id again")]
    # Columns that clash with those the job makes are no trouble.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"N": F.lit(1), "output": F.lit("x")})
    found = fill_in_middle(docs).withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
    got = sorted(((r["doc_id"], *r[1:6]) for r in found), key=repr)
    assert got == sorted(((i, *rearranged(i, t)) for i, t in rows), key=repr)
    assert sorted(r["restored"] for r in found) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@given(st.text())
def test_every_text_is_a_row_of_tokens(text):
    ends = [0, *TOKENS.fullmatch(text).ends(1)]
    assert [text[a:b] for a, b in zip(ends, ends[1:])] == re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
