"""Differences between sources against sums over the whole vocabulary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from pallas.llm.divergence import _compare, source_divergences

DOCUMENT = "doc_id bigint, text string, lang string, source string"


def differences(rows, min_documents, top_terms):
    """Pairs and terms of each group, from dictionaries."""
    uses, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        sources[lang].add(source)
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
    result = []
    for lang, names in sources.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= min_documents)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum((uses[lang, s] for s in names), Counter()))
        own = {s: shares(uses[lang, s]) for s in names}
        for s in names:
            gaps = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in names if o != s]
            more = [(whole[t] - own[s][t], t.encode()) for t in kept if uses[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(gaps)), ("term", sorted(more)[:top_terms])):
                result += [(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(found, 1)]
    return result


def made_up_rows(number):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "aeiouéß漢" for b in ("n", "T", "rS", "漢字", "k")]
    rows = []
    for i in range(number):
        lang = draw.choice(["en", "en", "de", None, ""])
        source = draw.choice([None, "web", "web", "Books", "é", *(f"s{k}" for k in range(6))])
        chosen = draw.choices(words, range(1, len(words) + 1), k=draw.randrange(30))
        rows.append((i, draw.choice([" ", "_", "-1 "]).join(chosen), lang, source))
    return [*rows, (1, None, "en", "web"), (None, "x", "xx", "alone"), (2, " 12 ", "yy", "a"), (2, None, "yy", "b"), rows[0]]


@pytest.mark.parametrize("blocks", [{}, {"block_groups": 3, "block_terms": 7}, {"block_groups": 1, "block_terms": 1}])
def test_equals_sums_over_the_whole_vocabulary(spark, blocks):
    rows = made_up_rows(400)
    found = source_divergences(spark.createDataFrame(rows, DOCUMENT), min_documents=20, top_terms=9, **blocks)
    assert sorted(map(tuple, found.collect())) == sorted(differences(rows, 20, 9))


def test_a_pair_has_one_name_whatever_the_order_of_rows():
    row = {"lang": "en", "low": 0, "high": 0, "term_block": 0, "block": 0, "n_terms": 2}
    rows = [row | {"source": s, "term": t, "share": n} for s, t, n in [("a", None, 1), ("b", None, 2), ("b", "x", 9), ("c", None, 4)]]
    found = [_compare(pa.Table.from_pylist(r)).to_pylist() for r in (rows, rows[::-1])]
    pairs = [sorted((p["source"], p["other"], p["value"]) for p in f) for f in found]
    assert pairs == [[("a", "b", 9), ("a", "c", 6), ("b", "c", 7)]] * 2


def test_empty_table(spark):
    assert source_divergences(spark.createDataFrame([], DOCUMENT)).collect() == []
