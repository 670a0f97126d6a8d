"""Repeated byte strings against a table of all strings of 200 bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pallas.llm.suffix_dedup import COVER, PERIOD, WIDTH, Places, _equal_suffixes, _ties, among, remove_repeated_bytes

DOCUMENT = "doc_id bigint, text string"


def without_repeats(texts, width=200):
    """Spans and kept bytes of each text, from the number of places of every string."""
    raws = [(t or "").encode() for t in texts]
    places = Counter(r[i : i + width] for r in raws for i in range(len(r) - width + 1))
    result = []
    for r in raws:
        gone = [False] * len(r)
        for i in range(len(r) - width + 1):
            if places[r[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        edges = [i for i, (a, b) in enumerate(zip([False, *gone], [*gone, False])) if a != b]
        kept = bytes(b for b, g in zip(r, gone) if not g)
        result.append((len(r), sum(gone), list(zip(edges[::2], edges[1::2])), hashlib.sha256(kept).hexdigest()))
    return result


def made_up_texts():
    """Random texts into which stretches of earlier ones are copied, of all
    lengths around 200 bytes, at any place and next to each other."""
    draw = random.Random(11)
    letters = "abcdefghij klmno é漢"
    texts = []
    for k in range(220):
        text = "".join(draw.choices(letters, k=draw.choice([0, 50, 199, 200, 201, 400, 900])))
        for _ in range(k % 4):
            if texts:
                other = draw.choice(texts)
                start = draw.randrange(len(other) + 1)
                at = draw.randrange(len(text) + 1)
                text = text[:at] + other[start : start + draw.choice([150, 190, 200, 205, 260, 333, 700])] + text[at:]
        texts.append(text)
    shared = "".join(draw.choices(letters, k=230))
    texts += [shared[draw.randrange(25) :] + str(i) * draw.randrange(3) for i in range(60)]
    ruler = "-" * 450
    return [*texts, None, "", "é" * 100, "é" * 101, ruler, ruler[:201], "ab" * 150, texts[3], texts[9], texts[9], "x" * 199]


def test_removes_what_a_table_of_all_strings_removes(spark):
    texts = made_up_texts()
    rows = list(enumerate(texts))
    found = remove_repeated_bytes(spark.createDataFrame(rows, DOCUMENT)).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], [tuple(s) for s in r["spans"]], r["kept_sha256"]) for r in found}
    assert len(found) == len(rows)
    assert got == dict(enumerate(without_repeats(texts)))


def test_rows_that_share_an_id_are_texts_of_their_own(spark):
    text = "".join(random.Random(2).choices("abcdefgh ", k=300))
    rows = [(1, text), (1, text), (None, text[50:280]), (None, None), (2, text[:210] + "new"), (3, text[::-1])]
    found = remove_repeated_bytes(spark.createDataFrame(rows, DOCUMENT)).collect()
    got = sorted((r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found)
    assert got == sorted((n, gone, digest) for n, gone, _, digest in without_repeats([t for _, t in rows]))


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], DOCUMENT)).collect() == []


def test_the_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_the_first_text_of_a_passage_stands_for_the_others(spark):
    """Where one text holds only a part of a passage, the texts that share all of it
    are compared with it once, not each on its own."""
    letters = random.Random(5)
    passage, *others = ("".join(letters.choices("abcdefgh ", k=n)) for n in (1330, 133, 133, 133, 665, 400))
    texts = [other + passage for other in others[:3]] + [others[3] + passage[532:832] + others[4]]
    rows = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string")
    ties = _ties(rows, 0, 1).where("repeated").collect()
    opened = [t.row for t in ties if t.open]
    assert {t.row for t in ties} == {0, 1, 2}
    assert opened and set(opened) == {0}


def test_strings_known_to_repeat_are_only_compared_with(spark):
    """At both ends of a passage, only the few strings that no larger stretch covers are new."""
    letters = random.Random(6)
    passage, *others = ("".join(letters.choices("abcdefgh ", k=n)) for n in (1330, 133, 266, 399))
    texts = [other + passage + other[::-1] for other in others]
    ties = _ties(spark.createDataFrame(list(enumerate(texts)), "row bigint, text string"), 0, 1)
    sets = [F.collect_set(F.when(F.col(c), F.col("context"))).alias(c) for c in ("repeated", "follows", "open")]
    texts = ties.groupBy("row").agg(*sets).join(spark.createDataFrame(list(enumerate(texts)), "row bigint, text string"), "row")
    news = _equal_suffixes(texts, 0, 1)
    assert 0 < news.count() < 3 * PERIOD


def test_chosen_strings_and_contexts_are_found_as_in_a_full_search():
    places = Places("".join(random.Random(7).choices("abc", k=900)).encode())
    for wanted in ([], places.contexts[3:4], places.contexts[::-2], [1, -1], [2**63 - 1, -(2**63)]):
        wanted = np.array(wanted, np.int64)
        assert (among(places.contexts, wanted) == np.isin(places.contexts, wanted)).all()
    starts = np.array([0, 5, 700])
    assert (places.text.stretches(starts, starts + WIDTH).view(np.int64) == places.string_hashes()[starts]).all()
