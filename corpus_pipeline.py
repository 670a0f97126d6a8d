"""From raw documents to a training mix, stage by stage.

Every stage is a function of (session, documents, folder of tables) and works on
what the one before has kept.  ``run`` writes the result of each stage as Parquet
to shared storage and reads it back, so that a lost executor costs no earlier
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pallas.llm.common import share_package
from pallas.llm.decontamination import drop_contaminated
from pallas.llm.language_id import keep_known_languages
from pallas.llm.secrets import redact_secrets
from pallas.llm.simhash import drop_near_duplicates
from pallas.llm.source_mix import mix_sources
from pallas.session import materialize
from pallas.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_known_languages(docs)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the weight of its source asks for."""
    return mix_sources(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", first_of_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the mix."""
    share_package(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
