"""Jobs over the payments table: the payment graph and memo text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallas.functions.text import EMOJI_PATTERN, WHITESPACE_CLASS
from pallas.operators import graph as g
from pallas.operators import memos as m
from pallas.operators import network, payment_times
from pallas.plans._io import output_folder
from pallas.sources import sinks
from pallas.sources.csv import read_quoted_export
from pallas.sources.tables import PAYMENTS_SCHEMA, read_table


def load_payments_export(spark: SparkSession, export_path: str, table_dir: str | None = None) -> DataFrame:
    """Load raw payment exports into the typed table that all payment jobs read.

    ``export_path`` is a comma-separated file or a folder of them.  The table is
    written as the newest version of ``table_dir`` (default: a fresh folder).
    """
    rows = read_quoted_export(spark, export_path, PAYMENTS_SCHEMA)
    table = table_dir or output_folder(spark, "payments_table", None)
    return spark.read.parquet(sinks.write_table_version(rows, table))


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed payment edges ``(src, dst, ts)`` with both endpoints."""
    return g.payment_edges(read_table(spark, data_dir, "payments"))


# ------------------------------------------------------------------- graph

EDGES_SQL = """
SELECT user1 AS src, user2 AS dst, datetime AS ts FROM payments
WHERE user1 IS NOT NULL AND user2 IS NOT NULL
"""

SYMMETRIZED_EDGES_SQL = f"""
SELECT src, dst FROM ({EDGES_SQL}) e UNION ALL SELECT dst AS src, src AS dst FROM ({EDGES_SQL}) e
"""

DISTINCT_RELATIONSHIPS_SQL = f"SELECT DISTINCT src, dst FROM ({SYMMETRIZED_EDGES_SQL}) s"

FIRST_CONTACT_EDGES_SQL = f"SELECT src, dst, min(ts) AS first_ts FROM ({EDGES_SQL}) e GROUP BY src, dst"

RECIPROCAL_EDGES_SQL = f"""
WITH f AS ({FIRST_CONTACT_EDGES_SQL})
SELECT f.src, f.dst, f.first_ts, r.first_ts AS reverse_first_ts
FROM f JOIN f r ON f.src = r.dst AND f.dst = r.src
"""

RECIPROCAL_PAYMENT_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS (SELECT src, dst FROM ({RECIPROCAL_EDGES_SQL}) e),
reached AS (SELECT src AS node, src AS other FROM pairs
            UNION SELECT r.node, p.dst FROM reached r JOIN pairs p ON p.src = r.other)
SELECT node, min(other) AS group_id, count(*) AS n_members FROM reached GROUP BY node
"""

RECIPROCITY_OVERALL_SQL = f"""
SELECT rc / 2.0 AS reciprocal, tot / 2.0 AS total,
       CASE WHEN tot = 0 THEN 0.0 ELSE (rc / 2.0) / (tot / 2.0) END AS ratio,
       CASE WHEN tot = 0 THEN 0.0 ELSE (rc / 2.0) / (tot / 2.0) END * 100.0 AS pct
FROM (SELECT (SELECT count(*) FROM ({RECIPROCAL_EDGES_SQL}) r) AS rc,
             (SELECT count(*) FROM ({DISTINCT_RELATIONSHIPS_SQL}) d) AS tot) c
"""

RECIPROCITY_OVER_TIME_SQL = f"""
WITH e AS ({EDGES_SQL}),
cut AS (SELECT unnest(generate_series(TIMESTAMP '2010-07-01', TIMESTAMP '2016-05-31', INTERVAL 6 MONTH)) AS cutoff
        UNION SELECT TIMESTAMP '2016-06-01'),
d AS (SELECT DISTINCT c.cutoff, e.src, e.dst FROM cut c JOIN e
      ON e.ts > TIMESTAMP '2010-01-01' AND e.ts < c.cutoff),
rel AS (SELECT DISTINCT cutoff, src, dst FROM (SELECT cutoff, src, dst FROM d UNION ALL
                                               SELECT cutoff, dst, src FROM d) u),
rec AS (SELECT a.cutoff, count(*) AS n FROM d a JOIN d b
        ON a.cutoff = b.cutoff AND a.src = b.dst AND a.dst = b.src GROUP BY a.cutoff),
tot AS (SELECT cutoff, count(*) AS n FROM rel GROUP BY cutoff)
SELECT c.cutoff,
       CASE WHEN coalesce(t.n, 0) = 0 THEN 0.0
            ELSE ((coalesce(r.n, 0) / 2.0) / (t.n / 2.0)) * 100.0 END AS pct
FROM cut c LEFT JOIN tot t ON t.cutoff = c.cutoff LEFT JOIN rec r ON r.cutoff = c.cutoff
ORDER BY c.cutoff
"""

UNDIRECTED_DEGREE_SQL = f"SELECT src AS node, count(*) AS degree FROM ({DISTINCT_RELATIONSHIPS_SQL}) d GROUP BY src"
OUT_DEGREE_SQL = f"SELECT src AS node, count(DISTINCT dst) AS degree FROM ({EDGES_SQL}) e GROUP BY src"
IN_DEGREE_SQL = f"SELECT dst AS node, count(DISTINCT src) AS degree FROM ({EDGES_SQL}) e GROUP BY dst"

_TRIMMED = """
SELECT degree, n_nodes, CAST(cumulative AS BIGINT) AS cumulative FROM (
  SELECT degree, n_nodes,
         sum(n_nodes) OVER (ORDER BY degree ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
         row_number() OVER (ORDER BY degree) AS r, count(*) OVER () AS rows_
  FROM (SELECT degree, count(*) AS n_nodes FROM ({deg}) x GROUP BY degree) h) t
WHERE 100 * (r - 1) < 90 * (rows_ - 1) ORDER BY degree
"""

UNDIRECTED_DEGREE_DISTRIBUTION_SQL = _TRIMMED.format(deg=UNDIRECTED_DEGREE_SQL)
OUT_DEGREE_DISTRIBUTION_SQL = _TRIMMED.format(deg=OUT_DEGREE_SQL)
IN_DEGREE_DISTRIBUTION_SQL = _TRIMMED.format(deg=IN_DEGREE_SQL)


def symmetrized_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment edge and its reverse, duplicates kept."""
    return g.symmetrize_edges(edges(spark, data_dir))


def distinct_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs related by a payment in either direction."""
    return g.distinct_relationships(edges(spark, data_dir))


def first_contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest payment time of each directed pair."""
    return g.first_contact(edges(spark, data_dir))


def reciprocal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed pairs whose reverse also occurs, with both first times."""
    return g.reciprocal_edges(edges(spark, data_dir))


def reciprocal_payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of users linked, directly or through others, by payments both ways."""
    return g.reciprocal_groups(edges(spark, data_dir))


def payment_influence(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Importance of every user: users paid by important users score high."""
    return g.influence(edges(spark, data_dir), damping)


def reciprocity_overall(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of reciprocal relationships over all payments; the percentage
    is also written as a one-line text report."""
    result = g.reciprocity(edges(spark, data_dir))
    out = output_folder(spark, "reciprocity_overall", out_dir)
    result.write.parquet(f"{out}/table")
    back = spark.read.parquet(f"{out}/table")
    back.select(
        F.format_string("Reciprocal relationships: %.2f%% (%.1f of %.1f)", "pct", "reciprocal", "total").alias("value")
    ).coalesce(1).write.text(f"{out}/report")
    return back


def reciprocity_over_time(spark: SparkSession, data_dir: str, start: str = "2010-01-01",
                          end: str = "2016-06-01", step_months: int = 6) -> DataFrame:
    """Cumulative reciprocity percentage at half-year cutoffs."""
    return g.reciprocity_over_time(edges(spark, data_dir), start, end, step_months)


def undirected_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counterparties of each user in either direction."""
    return g.undirected_degree(edges(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payees of each paying user."""
    return g.out_degree(edges(spark, data_dir))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payers of each paid user."""
    return g.in_degree(edges(spark, data_dir))


def undirected_degree_distribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trimmed histogram of undirected degrees, written as CSV."""
    result = g.trim_distribution(g.degree_distribution(undirected_degree(spark, data_dir)))
    out = output_folder(spark, "undirected_degree_distribution", out_dir)
    return sinks.save_with_text(result.coalesce(1), out, sinks.write_delimited).orderBy("degree")


def out_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed histogram of out-degrees."""
    return g.trim_distribution(g.degree_distribution(out_degree(spark, data_dir)))


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed histogram of in-degrees."""
    return g.trim_distribution(g.degree_distribution(in_degree(spark, data_dir)))


# ------------------------------------------------------------------- memos

def _re2(pattern: str) -> str:
    # The same classes in the syntax of the SQL engine's regular expressions.
    return pattern.replace(r"\x85", r"\x{85}")


_MEMOS_SQL = "SELECT DISTINCT story_id, coalesce(description, '') AS t, datetime FROM payments"

MEMO_EMOJI_SQL = f"""
SELECT story_id, regexp_extract_all(t, '{_re2(EMOJI_PATTERN)}') AS emoji FROM ({_MEMOS_SQL}) p
"""

TOP_EMOJI_OVERALL_SQL = f"""
SELECT emoji, count(*) AS n FROM (SELECT unnest(emoji) AS emoji FROM ({MEMO_EMOJI_SQL}) m) u
GROUP BY emoji ORDER BY n DESC, emoji ASC LIMIT 10
"""

TOP_EMOJI_BY_WEEKDAY_SQL = f"""
SELECT day, CAST(rank_ AS INTEGER) AS rank, emoji, n FROM (
  SELECT day, emoji, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, emoji ASC) AS rank_
  FROM (SELECT strftime(datetime, '%a') AS day, emoji, count(*) AS n
        FROM (SELECT datetime, unnest(regexp_extract_all(t, '{_re2(EMOJI_PATTERN)}')) AS emoji
              FROM ({_MEMOS_SQL}) p) u GROUP BY 1, 2) c) r
WHERE rank_ <= 5
"""

EMOJI_COUNTS_SQL = f"""
SELECT emoji, count(*) AS n FROM (SELECT unnest(emoji) AS emoji FROM ({MEMO_EMOJI_SQL}) m) u GROUP BY emoji
"""

_WORDS = f"regexp_extract_all(t, '[^{_re2(WHITESPACE_CLASS)}]+')"

MEMO_FEATURES_SQL = f"""
SELECT story_id,
  CAST(len(regexp_extract_all(t, '{_re2(EMOJI_PATTERN)}')) AS BIGINT) AS n_emoji,
  CAST(len(regexp_extract_all(t, '[\\x{{1F4A1}}\\x{{1F50C}}\\x{{26A1}}\\x{{1F698}}\\x{{1F697}}]')) AS BIGINT) AS n_utility,
  CAST(len(regexp_extract_all(t, '[\\x{{1F374}}\\x{{1F37D}}\\x{{1F373}}\\x{{1F355}}\\x{{1F382}}\\x{{1F32E}}]')) AS BIGINT) AS n_food,
  CAST(length(t) AS BIGINT) AS n_chars,
  CAST(len({_WORDS}) AS BIGINT) AS n_words,
  CAST(coalesce(list_max(list_transform({_WORDS}, lambda w: length(w))), 0) AS BIGINT) AS max_word_len
FROM ({_MEMOS_SQL}) p
"""


def _z(col: str) -> str:
    sd = f"stddev_samp({col}) OVER ()"
    return f"CASE WHEN {sd} IS NULL OR {sd} = 0 THEN 0.0 ELSE ({col} - avg({col}) OVER ()) / {sd} END"


MEMO_FEATURES_STANDARDIZED_SQL = f"""
SELECT story_id, {_z('n_emoji')} AS z_emoji, {_z('n_utility')} AS z_utility, {_z('n_food')} AS z_food,
       {_z('n_chars')} AS z_chars, {_z('n_words')} AS z_words, {_z('max_word_len')} AS z_word_len
FROM ({MEMO_FEATURES_SQL}) f
"""


def memos(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction: ``story_id, description, datetime``."""
    return m.distinct_transactions(read_table(spark, data_dir, "payments"))


def memo_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emoji code points of each memo, in order."""
    return m.extract_emoji(memos(spark, data_dir)).select("story_id", "emoji")


def top_emoji_overall(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Ten most frequent emoji, also written as a text report."""
    result = m.top_emoji(memo_emoji(spark, data_dir), k)
    out = output_folder(spark, "top_emoji_overall", out_dir)
    result.write.parquet(f"{out}/table")
    back = spark.read.parquet(f"{out}/table").orderBy(F.desc("n"), "emoji")
    back.select(F.concat_ws("\t", "emoji", F.col("n").cast("string")).alias("value")).coalesce(1) \
        .write.text(f"{out}/report")
    return back


def top_emoji_by_weekday(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five most frequent emoji on each weekday, ranked."""
    return m.top_emoji_by_weekday(m.extract_emoji(memos(spark, data_dir)), "datetime", k)


def memo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six style features of each memo."""
    return m.memo_features(memos(spark, data_dir))


def memo_features_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six memo features standardized to zero mean, unit sample deviation."""
    names = ["z_emoji", "z_utility", "z_food", "z_chars", "z_words", "z_word_len"]
    return m.standardize(memo_features(spark, data_dir), list(m.FEATURES), names, keep=["story_id"])


# ------------------------------------------------- partner network and bursts

PAYMENT_TRIANGLES_SQL = f"""
WITH l AS (SELECT src AS node, dst AS partner FROM ({DISTINCT_RELATIONSHIPS_SQL}) r WHERE src <> dst),
t AS (SELECT a.node, count(*) // 2 AS n FROM l a JOIN l b ON a.partner = b.node JOIN l c ON b.partner = c.node
      WHERE c.partner = a.node GROUP BY a.node)
SELECT node, n_partners, coalesce(n, 0) AS n_triangles,
       CASE WHEN n_partners > 1 THEN coalesce(n, 0) / (n_partners * (n_partners - 1) / 2) END AS clustering
FROM (SELECT node, count(*) AS n_partners FROM l GROUP BY node) d LEFT JOIN t USING (node)
"""

PAYMENT_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (story_id) user1, user2, datetime FROM payments),
marked AS (SELECT *, coalesce(datetime - lag(datetime) OVER w >= INTERVAL 6 HOUR, true) AS starts
           FROM p WINDOW w AS (PARTITION BY user1 ORDER BY datetime)),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user1 ORDER BY datetime) AS session FROM marked)
SELECT user1 AS node, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS n_payments,
       count(DISTINCT user2) AS n_payees
FROM numbered GROUP BY user1, session
"""

QUICK_RETURNS_SQL = """
WITH p AS (SELECT DISTINCT ON (story_id) story_id, user1, user2, datetime FROM payments WHERE user1 <> user2)
SELECT a.story_id, a.user1, a.user2, a.datetime, min(b.datetime) AS returned_at,
       arg_min(b.story_id, (b.datetime, b.story_id)) AS return_story_id
FROM p a JOIN p b ON a.user1 = b.user2 AND a.user2 = b.user1
WHERE b.datetime > a.datetime AND b.datetime <= a.datetime + INTERVAL 24 HOUR GROUP BY ALL
"""


def payment_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each user's payment partners are linked to each other."""
    return network.triangles(edges(spark, data_dir))


def payment_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep inside closely linked groups of the payment network each user sits."""
    return network.cores(edges(spark, data_dir))


def payment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many users each user reaches through one to six payment partners."""
    return network.reach(edges(spark, data_dir))


def payment_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Bursts of payments of each payer; see ``streaming_payment_sessions`` for the
    same over a stream."""
    payments = read_table(spark, data_dir, "payments").select("story_id", "user1", "user2", "datetime")
    return payment_times.payment_sessions(payments.dropDuplicates(["story_id"]), gap_seconds)
