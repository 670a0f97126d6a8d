"""The text operators applied to a folder of tables: ``job(spark, data_dir)``.

Tables: documents (doc_id, text, lang, source), labels (doc_id, quality),
benchmark (item_id, text) and pages (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallas.llm import decontamination, divergence, fill_in_middle, html_extraction, language_id, license_scan
from pallas.llm import quality_model, quality_rules, secrets, simhash, source_mix, substring_dedup, suffix_dedup
from pallas.llm.common import share_package
from pallas.sources import tables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, in a session whose Python workers know this package."""
    share_package(spark)
    return tables.read_table(spark, data_dir, name)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with a score, learned from three quarters of them."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, containment."""
    leaks = decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return leaks.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return source_mix.mix_report(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    return quality_model.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses as repeats of earlier ones, and a digest of the rest."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", html_extraction.extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents, with their place and wording."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form metrics of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality_rules.SHARES, *[f"max_{s}" for s in quality_rules.SHARES],
    )


def rearranged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged to train filling in its middle, with
    digests of the result and of the text restored from it."""
    texts = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which
    words set each source apart."""
    return divergence.source_divergences(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that every document loses as repeats found anywhere, and a digest of the rest."""
    cleaned = suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")
