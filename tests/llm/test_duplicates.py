"""Near duplicates, repeated passages and connected components against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pallas.llm import substring_dedup
from pallas.operators.components import connected_components
from pallas.llm.simhash import drop_near_duplicates, grid_groups, near_duplicate_groups, near_links
from pallas.llm.substring_dedup import remove_repeated_passages

DOCUMENT = "doc_id bigint, text string"


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashed = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed)) if hashed else 0


def smallest_reachable(ids, linked):
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def made_up_texts(number, seed=5):
    """Texts over a small vocabulary, with copies and copies changed in a word."""
    draw = random.Random(seed)
    texts = []
    for k in range(number):
        if k % 3 and texts:
            words = draw.choice(texts).split()
            if k % 3 == 1 and words:
                words[draw.randrange(len(words))] = f"w{draw.randrange(400)}"
        else:
            words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(0, 250))]
        texts.append(" ".join(words))
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = [*made_up_texts(60), None, "", " \t", "ONE two", "one TWO", "é x"]
    found = {r["doc_id"]: r for r in near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), DOCUMENT)).collect()}
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    want = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert all(len(r["fingerprint"]) == 16 for r in found.values())


def test_more_fingerprints_get_more_groups():
    groups = [grid_groups(10**n) for n in range(12)]
    assert groups == sorted(groups) and groups[0] == 5 and groups[10] > 8


@pytest.mark.parametrize("groups", [5, 6, 8])
def test_links_join_a_full_cell(spark, groups):
    """More close fingerprints than one block holds, half of them in a second group."""
    draw = random.Random(1)
    close = {sum(1 << b for b in draw.sample(range(14), 2)) for _ in range(2000)}
    wide = {x | sum(1 << b for b in draw.sample(range(14, 40), 2)) for x in close for _ in range(8)}
    far = {x ^ 0x7FFFFF0000000000 for x in list(wide)[:300]}
    values = sorted(close | wide | far)
    links = near_links(spark.createDataFrame([(v,) for v in values], "fp bigint"), groups).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 40 for r in links)
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links)).collect()}

    label = {v: v for v in values}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 3:
                x, y = sorted((root(a), root(b)))
                label[y] = x
    assert {v: roots.get(v, v) for v in values} == {v: root(v) for v in values}


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)] + [(99, 98)]])
def test_components(spark, links):
    nodes = sorted({x for link in links for x in link if link[0] != link[1]})
    want = smallest_reachable(nodes, lambda a, b: (a, b) in links or (b, a) in links)
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["root"] for r in found} == {k: v for k, v in want.items() if k != v}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (2, "a b c d", 2), (2, "a b c d", 2), (None, "a b c d", 3), (None, "x y z", 4), (7, "p q r", 5)]
    documents = spark.createDataFrame(rows, DOCUMENT + ", row_key int")
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["row_key"] for r in kept.collect()) == [2, 4, 5]
    assert drop_near_duplicates(documents.limit(0)).count() == 0


def passages_by_brute_force(rows):
    first = {}
    cut = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in cut:
        for s in range(len(words) - 49):
            key = tuple(words[s : s + 50])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in cut:
        gone = set()
        for s in range(len(words) - 49):
            if i is not None and first[tuple(words[s : s + 50])] < i:
                gone.update(range(s, s + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def odd_passages():
    draw = random.Random(3)
    shared = [" ".join(f"s{draw.randrange(90)}" for _ in range(n)) for n in (49, 50, 51, 75, 130)]
    rows = []
    for k in range(50):
        parts = [" ".join(f"w{draw.randrange(90)}" for _ in range(draw.randrange(0, 80))) for _ in range(3)]
        rows.append((k, f"{parts[0]} {draw.choice(shared)}\n{parts[1]}\t {draw.choice(shared)} {parts[2]}"))
    rows += [(60, "a " * 120), (61, "a " * 70), (62, None), (63, ""), (64, " \n"), (None, shared[4]), (-1, shared[3])]
    return rows + [(5, rows[5][1]), (5, rows[9][1]), (70, rows[0][1]), (71, " ".join(shared[4].split()))]


def test_passages_equal_those_of_all_windows(spark):
    rows = odd_passages()
    result = remove_repeated_passages(spark.createDataFrame(rows, DOCUMENT))
    found = result.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted((tuple(r) for r in found), key=str) == passages_by_brute_force(rows)


def test_spans_and_kept_text_agree(spark):
    rows = odd_passages()
    result = remove_repeated_passages(spark.createDataFrame(rows, DOCUMENT)).where("n_removed > 0").collect()
    assert result
    for r in result:
        assert sum(s["end"] - s["start"] for s in r["spans"]) == r["n_removed"]
        assert len(r["kept_text"].split()) == r["n_words"] - r["n_removed"]


def test_factors_point_to_the_same_words_in_an_earlier_document(spark):
    rows = [r for r in odd_passages() if r[0] not in (None, 5)]
    words = {i: (t or "").split() for i, t in rows}
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCUMENT)).where("n_removed > 0").collect()
    assert found
    for r in found:
        end = 0
        for s in r["spans"]:
            assert end <= s["start"] < s["end"] and s["source_id"] < r["doc_id"]
            source = words[s["source_id"]][s["source_start"] :][: s["end"] - s["start"]]
            assert source == words[r["doc_id"]][s["start"] : s["end"]]
            end = s["end"]


def test_a_copy_is_one_factor(spark):
    text = " ".join(f"w{k}" for k in range(400))
    rows = [(1, "before " + text), (2, "x y " + text[:-20] + " z"), (3, text)]
    found = {r["doc_id"]: r["spans"] for r in remove_repeated_passages(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert [tuple(s) for s in found[3]] == [(0, 400, 1, 1)]
    assert [tuple(s) for s in found[2]] == [(2, 398, 1, 1)]


def test_no_documents_no_passages(spark):
    assert remove_repeated_passages(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_same_passages_on_odd_rows(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").where(F.col("doc_id") < 300)
    found = remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    rows = [tuple(r) for r in documents.collect()]
    assert sorted((tuple(r) for r in found), key=str) == passages_by_brute_force(rows)


def test_window_hashes_do_not_depend_on_the_place():
    first = substring_dedup._parse(b"x y " + b" ".join(b"w%d" % i for i in range(60)))[3].windows(50)
    second = substring_dedup._parse(b"longer start here " + b" ".join(b"w%d" % i for i in range(60)))[3].windows(50)
    assert (first[2:] == second[3:]).all()
