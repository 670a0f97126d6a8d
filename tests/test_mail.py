"""Mail jobs against SQL, plus header edge cases."""

import pytest
from comparison import assert_same_rows, duck
from pyspark.sql import functions as F

from pallas.operators import mail as ops
from pallas.plans import mail as plan

CASES = [
    (plan.parse_mail_fields, plan.PARSE_MAIL_FIELDS_SQL),
    (plan.assign_mail_row_keys, plan.ASSIGN_MAIL_ROW_KEYS_SQL),
    (plan.load_mail_table, plan.LOAD_MAIL_TABLE_SQL),
    (plan.mail_by_owner, plan.MAIL_BY_OWNER_SQL),
    (plan.mail_by_month, plan.MAIL_BY_MONTH_SQL),
    (plan.mail_by_owner_month, plan.MAIL_BY_OWNER_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_headers_at_line_starts_only(spark):
    # A made-up message for the test: no To: header, but an X-To: header,
    # a folded From: header and CRLF line ends.
    raw = ("Message-ID: <7.1@x>\r\nDate: Tue, 1 May 2001 04:41:01 -0700 (PDT)\r\n"
           "From: a@x,\r\n\tb@x\r\nX-To: someone\r\nX-FileName: f\r\n\r\nhello\r\nTo: not a header\r\n")
    df = spark.createDataFrame([("maildir/alice/1.", raw)], "path string, raw string")
    r = ops.parse_mail_fields(df).first()
    assert r.owner == "alice"
    assert r.message_id == "7.1@x"
    assert r.mail_date == "1 May 2001 04:41:01 -0700 (PDT)"
    assert r.month == "May"
    assert r.sender_address == "a@x, b@x"
    assert r.send_to is None
    assert r.body == "hello\nTo: not a header\n"


def test_row_keys_are_gap_free_across_partitions(spark):
    rows = [(f"maildir/{o}/{i}.", o) for o in ("b", "a", "c") for i in range(50)]
    df = spark.createDataFrame(rows, "path string, owner string").repartition(7)
    keyed = ops.assign_row_keys(df, partitions=5).collect()
    keys = sorted(r.row_key for r in keyed)
    assert keys == list(range(1, len(rows) + 1))
    ordered = [(r.owner, r.path) for r in sorted(keyed, key=lambda r: r.row_key)]
    assert ordered == sorted(ordered)


def test_lookups_load_the_corpus_once(spark, tiny_dir, tmp_path, monkeypatch):
    table = str(tmp_path / "mail")
    first = sorted(plan.mail_by_month(spark, tiny_dir, table_dir=table).collect())
    for folder in (None, table):
        plan.mail_by_owner(spark, tiny_dir, table_dir=folder).collect()
    # From here on there is nothing left to load from.
    monkeypatch.setattr(plan, "load_mail_table", None)
    assert sorted(plan.mail_by_month(spark, tiny_dir, table_dir=table).collect()) == first
    assert sorted(plan.mail_by_month(spark, tiny_dir).collect()) == first


def test_owners_lie_together_in_the_stored_table(spark, small_dir, tmp_path):
    table = plan.load_mail_table(spark, small_dir, str(tmp_path / "mail"))
    bounds = table.selectExpr("_metadata.file_path as f", "row_key", "employee.name as name").groupBy("f").agg(
        F.min("row_key").alias("low"), F.max("row_key").alias("high"), F.min("name").alias("a"), F.max("name").alias("z")
    ).orderBy("low").collect()
    assert len(bounds) > 1
    assert all(x.high + 1 == y.low and x.z <= y.a for x, y in zip(bounds, bounds[1:]))
