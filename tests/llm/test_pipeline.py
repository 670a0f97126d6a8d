"""All stages of the corpus pipeline in a row."""

from __future__ import annotations

import pytest

from pallas.sources.tables import read_table


def test_stages_in_a_row(spark, tiny_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    documents = read_table(spark, tiny_dir, "documents")
    mixed = pipeline.run(spark, tiny_dir)
    assert set(documents.columns) <= set(mixed.columns)
    kept = mixed.select("doc_id").distinct()
    assert 0 < kept.count() <= documents.count()
    assert kept.join(documents, "doc_id", "left_anti").count() == 0
