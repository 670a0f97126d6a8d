"""Quality rules whose limits follow the language and source of a document.

A fixed cutoff that suits English news drops good German tables.  Here every
language and source gets its own limits, taken from quantile sketches of its
documents: counts in fine bins of fixed width, which are the same in every run.
Sketches merge by adding counts, so a source with few documents leans on the
sketch of its language, and a small language on that of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pallas.llm.text_metrics import text_metrics
from pallas.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A group of so many documents has half a say in its limits; larger ones have more.
HALF_TRUST = 200
#: Bins between 0 and 1; a sketch is exact to one bin.
BINS = 10_000
#: The limit is this quantile of a group's ordinary documents, plus a margin.
TAIL = 0.99
#: A value this many quartile distances above the upper quartile is far out, and
#: its document not an ordinary one.
FENCE = 4.0

#: Shares judged by adaptive limits: the margin of each, and the least quartile
#: distance assumed when far-out documents are set aside.
SHARES = {"symbols": (0.01, 0.02), "duplicate_lines": (0.02, 0.1), "repeated_words": (0.02, 0.1), "capitals": (0.01, 0.04)}


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _shares() -> dict[str, Column]:
    return {
        "symbols": _share("n_symbols", "word_chars"),
        "duplicate_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "capitals": _share("n_upper", "word_chars"),
    }


def _at(bins: Column, rank: Column) -> Column:
    """Upper edge of the bin that holds the value of a rank, counted from 0."""
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(0).cast("bigint").alias("bin"))

    def step(so_far: Column, b: Column) -> Column:
        bin_ = F.when(so_far["seen"] <= rank, b["bin"]).otherwise(so_far["bin"])
        return F.struct((so_far["seen"] + b["n"]).alias("seen"), bin_.alias("bin"))

    return F.aggregate(bins, start, step, lambda so_far: so_far["bin"] / BINS)


def _tails(sketches: DataFrame, *keys: str) -> DataFrame:
    """(keys..., share, n, tail): the upper tail of each share in each group, without
    the documents far out: where many are spoilt, they would otherwise set the limit
    that is to catch them."""
    merged = sketches.groupBy(*keys, "share", "bin").agg(F.sum("n").alias("n"))
    whole = merged.groupBy(*keys, "share").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("bin", "n"))).alias("bins")  # at most BINS + 1
    )
    least = F.element_at(F.create_map(*[F.lit(x) for s, (_, d) in SHARES.items() for x in (s, d)]), F.col("share"))
    quartiles = whole.withColumns({f"q{q}": _at(F.col("bins"), F.floor(q / 100 * (F.col("n") - 1))) for q in (25, 75)})
    fence = F.col("q75") + FENCE * F.greatest(F.col("q75") - F.col("q25"), least)
    ordinary = quartiles.withColumn("fence", fence).withColumn("bins", F.filter("bins", lambda b: b["bin"] / BINS <= F.col("fence")))
    size = F.aggregate("bins", F.lit(0).cast("bigint"), lambda total, b: total + b["n"])
    return ordinary.withColumn("size", size).select(*keys, "share", "n", _at(F.col("bins"), F.floor(TAIL * (F.col("size") - 1))).alias("tail"))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """(lang, source, max_<share>...) from rows with lang, source and the shares.

    Rows with a null or repeated value of lang or source form groups like any
    other; without rows there are no limits."""
    binned = F.array(*[F.struct(F.lit(s).alias("share"), F.ceil(F.col(s) * BINS).alias("bin")) for s in SHARES])
    sketches = materialize(
        measured.select("lang", "source", F.explode(binned).alias("b"))
        .groupBy("lang", "source", "b.share", "b.bin").agg(F.count(F.lit(1)).alias("n")),
        "quality_sketches",
    )
    by_lang = _tails(sketches, "lang").toDF("any_lang", "lang_share", "lang_n", "lang_tail")
    overall = _tails(sketches).toDF("all_share", "all_n", "all_tail")
    same_lang = F.col("lang").eqNullSafe(F.col("any_lang")) & (F.col("share") == F.col("lang_share"))
    blend = F.col("all_tail")
    for size, tail in (("lang_n", "lang_tail"), ("n", "tail")):
        trust = F.col(size) / (F.col(size) + HALF_TRUST)
        blend = trust * F.col(tail) + (1 - trust) * blend
    return (
        _tails(sketches, "lang", "source").join(by_lang, same_lang)
        .join(F.broadcast(overall), F.col("share") == F.col("all_share"))  # one row for each share
        .groupBy("lang", "source")
        .agg(*[F.max(F.when(F.col("share") == s, blend + margin)).alias(f"max_{s}") for s, (margin, _) in SHARES.items()])
    )


def judge_quality(documents: DataFrame) -> DataFrame:
    """Metrics and verdict of each document, one row for each input row.

    Needs columns doc_id, text, lang and source.  ``base_failed`` marks texts
    under 50 words and those of which over half the words repeat;
    ``kept`` is false for them and for texts with a share above its limit.
    Limits come from all documents that pass the base rules.  Null languages
    and sources are groups of their own; null texts count as empty.
    """
    counted = documents.select("doc_id", "lang", "source", text_metrics("text").alias("m"))
    counted = counted.select("doc_id", "lang", "source", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = materialize(counted.withColumns(_shares() | {"base_failed": failed}), "quality_metrics")
    limits = adaptive_limits(counted.where("not base_failed")).withColumnsRenamed({"lang": "in_lang", "source": "in_source"})
    same = F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))
    within = F.lit(True)
    for share in SHARES:
        within = within & (F.col(share) <= F.col(f"max_{share}"))
    judged = counted.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
    return judged.drop("in_lang", "in_source")
