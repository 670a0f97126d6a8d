"""Benchmark decontamination: test items that occur inside training documents.

An item counts as leaked when a document holds at least 80 % of its distinct
five-word shingles.  Jaccard similarity is useless here, since documents are far
longer than items, so the search is for containment.  Items are partitioned by
size, and each is represented by its smallest shingle hashes, as many as the
upper size of its partition calls for: a document that holds 80 % of the
shingles can't miss all of them.  Documents that hold one are candidates and are
checked against the whole item.  Items of fewer than five words are searched by
their whole word sequence.  All of it is column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pallas.llm.common import free_name, row_key
from pallas.session import materialize

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: Up to so many signature rows (16 bytes each) are sent to every executor;
#: larger benchmarks are joined by shuffling.
BROADCAST_ROWS = 1_000_000


#: Scripts written without spaces; each of their letters counts as a word.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
WORD = rf"[\p{{L}}\p{{N}}&&[{UNSPACED}]]|[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+"


def split_words(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for null texts."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_shingles(text: Column, lengths: Iterable[int] = (SHINGLE_WORDS,)) -> Column:
    """Hashes of all shingles of the given numbers of words.  Texts with fewer
    words have none, null texts too."""

    def of_length(w: Column, n: int) -> Column:
        last = F.size(w) - n
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)]))

    # As the one element of an array, the words are split once, not for every shingle.
    return F.get(F.transform(F.array(split_words(text)), lambda w: F.concat(*[of_length(w, n) for n in lengths])), F.lit(0))


def _signatures(items: DataFrame) -> DataFrame:
    """(hash, item): the smallest shingle hashes of each item.

    Of n shingles at most n - 80 % can be missing, so one more than that are
    enough; n is rounded up to the next power of two, the item's partition.
    """
    upper = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    needed = upper - F.ceil(upper * LEAST_PERCENT / 100).cast("int") + 1
    smallest = F.slice(F.array_sort("shingles"), F.lit(1), needed)
    return items.select(F.explode(smallest).alias("hash"), "item").distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row, doc_id, item_id, containment) for documents that hold a test item.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  ``row``
    is :func:`pallas.llm.common.row_key` of the document.  Items under five
    words match where all their words follow each other; items without a word
    match nothing.  Repeated rows give one result.
    """
    n_words = F.least(F.size(split_words(F.col("text"))), F.lit(SHINGLE_WORDS))
    shingles = F.lit(None)
    for n in range(1, SHINGLE_WORDS + 1):
        shingles = F.when(F.col("length") == n, F.array_distinct(word_shingles(F.col("text"), [n]))).otherwise(shingles)
    items = benchmark.select("item_id", "text", n_words.alias("length")).where("length > 0")
    items = items.select("item_id", "length", row_key(F.col("item_id"), F.col("text")).alias("item"), shingles.alias("shingles"))
    items = materialize(items, "benchmark_items")
    # Five at most; documents are cut only into shingles as long as some item's.
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect()) or [SHINGLE_WORDS]
    signatures = materialize(_signatures(items), "benchmark_signatures")
    small = signatures.count() <= BROADCAST_ROWS
    documents = documents.select("doc_id", "text", row_key(F.col("doc_id"), F.col("text")).alias("row"))
    hashed = documents.select("row", F.explode(word_shingles(F.col("text"), lengths)).alias("hash"))
    candidates = hashed.join(F.broadcast(signatures) if small else signatures, "hash").select("row", "item")
    candidates = materialize(candidates.distinct(), "benchmark_candidates")

    held, whole = F.size(F.array_intersect("shingles", "own")), F.size("shingles")
    return (
        documents.join(candidates, "row")
        .select("row", "doc_id", "item", word_shingles(F.col("text"), lengths).alias("own"))
        .join(items, "item")
        .select("row", "doc_id", "item_id", held.alias("held"), whole.alias("whole"))
        .where(F.col("held") * 100 >= F.col("whole") * LEAST_PERCENT)
        .groupBy("row", "doc_id", "item_id")
        .agg(F.max(F.col("held") / F.col("whole")).alias("containment"))
    )


def _short_item_leaks(documents: DataFrame, short_items: DataFrame) -> DataFrame:
    """Rows of documents in which a short item is a whole line or sentence."""
    def joined(text: Column) -> Column:
        return F.xxhash64(F.concat_ws(" ", split_words(text)))

    sentences = F.explode(F.split("text", r"[\n.!?\u3002\uff01\uff1f]+")).alias("sentence")
    said = documents.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), sentences)
    said = said.select("row", joined(F.col("sentence")).alias("said"))
    return said.join(short_items.select(joined(F.col("text")).alias("said")).distinct(), "said", "left_semi").select("row")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, unchanged.

    Items under five words, such as "the" or "4", occur in running text that has
    nothing to do with a test.  They only count where they are a whole line or
    sentence.
    """
    row = free_name(documents, "row_key")
    n_words = F.size(split_words(F.col("text")))
    short_items = benchmark.where((n_words > 0) & (n_words < SHINGLE_WORDS))
    leaks = find_leaks(documents, benchmark.where(n_words >= SHINGLE_WORDS)).select("row")
    if short_items.limit(1).count():
        leaks = leaks.unionByName(_short_item_leaks(documents, short_items))
    leaks = materialize(leaks.select(F.col("row").alias(row)).distinct(), "benchmark_leaks")
    keyed = documents.withColumn(row, row_key(documents["doc_id"], documents["text"]))
    return keyed.join(leaks, row, "left_anti").select(*documents.columns)
