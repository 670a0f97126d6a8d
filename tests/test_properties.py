"""Property tests: text and time rules against plain-Python models of the
same rules, on generated inputs (each example list is one DataFrame)."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pallas.functions.calendar import parse_12h_timestamp
from pallas.functions.text import field, java_trim, plain_int, split_fields
from pallas.plans import models

SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _java_split_last(line):
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(**SETTINGS)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ,\t")), max_size=12), min_size=1, max_size=20))
def test_split_and_last_field(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    parts = split_fields(F.col("line"))
    got = df.select("i", parts.alias("p"), field(parts, -1).alias("last"), field(parts, 1).alias("second")) \
        .orderBy("i").collect()
    for r, line in zip(got, lines):
        model = _java_split_last(line)
        assert r.p == model
        assert r.last == (model[-1] if model else None)
        assert r.second == (model[1] if len(model) > 1 else None)


@settings(**SETTINGS)
@given(st.lists(st.text(alphabet=st.sampled_from(["\t", " ", "\r", "\x01", "x", "é", " "]), max_size=8),
                min_size=1, max_size=20))
def test_java_trim(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = [r.t for r in df.select("i", java_trim(F.col("s")).alias("t")).orderBy("i").collect()]
    assert got == [re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s) for s in texts]


@settings(**SETTINGS)
@given(st.lists(st.one_of(st.integers(-10**12, 10**12).map(str),
                          st.text(alphabet=st.sampled_from(list("0123456789-+. e")), max_size=6)),
                min_size=1, max_size=20))
def test_plain_int(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = [r.v for r in df.select("i", plain_int(F.col("s"), "bigint").alias("v")).orderBy("i").collect()]
    want = [int(s) if re.fullmatch(r"-?[0-9]+", s) and -2**63 <= int(s) < 2**63 else None for s in texts]
    assert got == want


def _stamp(d, h, m, s, pm):
    return f"{d.month:02d}/{d.day:02d}/{d.year:04d} {h:02d}:{m:02d}:{s:02d} {'PM' if pm else 'AM'}"


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)), st.integers(0, 13),
                          st.integers(0, 59), st.integers(0, 60), st.booleans()), min_size=1, max_size=25))
def test_twelve_hour_timestamps(spark, parts):
    texts = [_stamp(*p) for p in parts]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = [r.ts for r in df.select("i", parse_12h_timestamp(F.col("s")).alias("ts")).orderBy("i").collect()]
    for value, text in zip(got, texts):
        try:
            want = dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            want = None
        if want is not None and want.second == 60:
            want = None
        assert value == want, text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 40), min_size=50, max_size=400), st.integers(2, 12), st.integers(1, 5))
def test_frequent_items_bound(spark, values, tracked, parts):
    df = spark.createDataFrame([(v,) for v in values], "k int").repartition(parts)
    est = {r.k: r.n_est for r in models.approx_top_items(df, "k", k=2, tracked=tracked).collect()}
    slots = 1 << (math.ceil(tracked / 0.75) - 1).bit_length()
    for k, n in est.items():
        assert abs(n - values.count(k)) <= 3.5 / slots * len(values)
