"""N-gram jobs against SQL, plus small hand-made cases."""

import math

import pytest
from comparison import assert_same_rows, duck

from pallas.operators import ngrams as ops
from pallas.plans import ngrams as plan
from pallas.sources.text import parse_ngram_lines

CASES = [
    (plan.ngram_records, plan.NGRAM_RECORDS_SQL),
    (plan.tagged_ngrams, plan.TAGGED_NGRAMS_SQL),
    (plan.occurrences_per_volume, plan.OCCURRENCES_PER_VOLUME_SQL),
    (plan.volume_stddev, plan.VOLUME_STDDEV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_ratio_of_sums_and_double_matches(spark):
    uni = spark.createDataFrame([("Nut\t1990\t10\t5",), ("nut\t99\t7\t7",)], "line string")
    bi = spark.createDataFrame([("menu number\t1990\t6\t1",)], "line string")
    parsed = ops.union_ngrams(parse_ngram_lines(uni, 1, "unigram"), parse_ngram_lines(bi, 2, "bigram"))
    got = {(r.year, r.needle): r.ratio for r in ops.occurrences_per_volume(ops.tag_substrings(parsed)).collect()}
    # Both words of the bigram contain "nu", so it counts twice: (10+6+6)/(5+1+1).
    assert got == {("1990", "nu"): pytest.approx(22 / 7)}


def test_stddev_counts_rows_with_bad_years(spark):
    uni = spark.createDataFrame([("a\t1990\t1\t2",), ("b\t1990\t1\t4",), ("c\t19th\t1\t4",), ("d\t2000\t1\t6",)],
                                "line string")
    got = ops.volume_stddev(parse_ngram_lines(uni, 1, "unigram")).first().stddev
    assert got == pytest.approx(math.sqrt(2))
