"""Every text operator and pipeline stage on empty tables, null rows, repeated
rows, one very long text and columns whose names the operators use themselves."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import pallas
from pallas.llm import decontamination, language_id, license_scan, quality_model, quality_rules
from pallas.llm import secrets, simhash, source_mix, substring_dedup

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
TAKEN_NAMES = (
    "row row_key Row_Key_2 copies secrets found_assign at m key fp root size target held item own whole n i b hash "
    "score quality kept n_words draw nth chance rate sure block blocks p f taken found_random base_failed symbols"
).split()


def tables(spark):
    prose = " ".join(f"word{i % 97} the and" for i in range(200))
    rows = [
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (3, prose, "en", "a", 5),
        (3, prose, "en", "a", 5),
        (4, prose, "en", "a", 5),
        (None, prose, None, "b", 5),
        (None, None, None, None, None),
        (5, " ".join(f"term{i}" for i in range(100_000)), "de", "b", 9),
        (6, "... 123", "de", "b", 9),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    return {
        "odd": docs.select("*", *[F.lit(1).alias(n) for n in TAKEN_NAMES]),
        "empty": docs.where("false"),
        "null": spark.createDataFrame([(None,) * 5] * 2, SCHEMA),
    }


def benchmark(spark):
    rows = [(1, "word3 the and word4 the and word5 the"), (2, None), (None, ""), (3, "too short")]
    return spark.createDataFrame(rows, "item_id bigint, text string")


def labels(spark):
    return spark.createDataFrame([(3, 1), (4, 0), (5, None)], "doc_id bigint, quality int")


# Operators that report on each row of their input.
REPORTS = {
    "secrets": lambda spark, docs: secrets.secret_report(docs),
    "languages": lambda spark, docs: language_id.identify_languages(docs),
    "near duplicates": lambda spark, docs: simhash.near_duplicate_groups(docs),
    "mix": lambda spark, docs: source_mix.mix_report(docs),
    "quality": lambda spark, docs: quality_model.score_quality(docs, labels(spark)),
    "passages": lambda spark, docs: substring_dedup.remove_repeated_passages(docs),
    "rules": lambda spark, docs: quality_rules.judge_quality(docs),
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_a_row_for_each_document(spark, name):
    for kind, docs in tables(spark).items():
        found = REPORTS[name](spark, docs).select("doc_id").collect()
        want = docs.select("doc_id").collect()
        assert sorted(map(str, found)) == sorted(map(str, want)), kind


# Stages of the pipeline, with the documents that stay of each table.
STAYING = {
    "language": {"odd": [3, 3, 4, 5, None], "empty": [], "null": []},
    "near_duplicates": {"odd": [1, 3, 5, 6], "empty": [], "null": [None]},
    "decontamination": {"odd": [1, 2, 5, 6, None], "empty": [], "null": [None, None]},
    "secrets": {"odd": [1, 2, 3, 3, 4, 5, 6, None, None], "empty": [], "null": [None, None]},
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_what_is_clean(spark, tmp_path, name, stage):
    folder = str(tmp_path)
    benchmark(spark).write.parquet(f"{folder}/benchmark.parquet")
    for kind, docs in tables(spark).items():
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
        if name in STAYING:
            assert sorted(ids, key=str) == STAYING[name][kind], kind
        else:  # the mix takes no document more than twice
            own = [r["doc_id"] for r in docs.select("doc_id").collect()]
            assert all(ids.count(i) <= 2 * own.count(i) for i in ids), kind


def test_rows_without_text_hold_neither_items_nor_notices(spark):
    for kind in ("empty", "null"):
        docs = tables(spark)[kind]
        assert decontamination.find_leaks(docs, benchmark(spark)).count() == 0
        assert license_scan.find_licenses(docs).count() == 0


def test_workers_find_the_package_from_any_folder(tmp_path):
    program = """
import sys
sys.path.insert(0, sys.argv[1])
from pallas.llm import jobs
from pallas.session import build_session
spark = build_session("local[1]", extra_conf={"spark.sql.warehouse.dir": "warehouse"})
spark.createDataFrame([(1, "one two three")], "doc_id int, text string").write.parquet("tables/documents.parquet")
print("groups", jobs.near_duplicates(spark, "tables").count())
"""
    root = str(Path(pallas.__file__).resolve().parent.parent)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", program, root], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "groups 1" in done.stdout, done.stderr[-2000:]
