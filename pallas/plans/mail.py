"""Jobs over a mail corpus stored as one row per file (path, raw text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from pallas.operators import mail as ops
from pallas.operators.search import search
from pallas.plans._io import derived_table_folder, output_folder
from pallas.plans.sql_snippets import JAVA_TRIM
from pallas.sources.sinks import read_latest_version, write_mail_table
from pallas.sources.tables import read_table


def _header_sql(name: str) -> str:
    pattern = f"(?m)^{name}:(.*(?:\\n[ \\t].*)*)"
    value = JAVA_TRIM.format(x=f"regexp_replace(regexp_extract(h, '{pattern}', 1), '\\n[ \\t]*', ' ', 'g')")
    return f"CASE WHEN regexp_matches(h, '{pattern}') THEN {value} END"


PARSE_MAIL_FIELDS_SQL = f"""
SELECT path, owner, message_id, mail_date, string_split_regex(mail_date, ' +')[2] AS month,
       sender_address, send_to, body
FROM (
  SELECT path, regexp_extract(path, '([^/]+)/[^/]*$', 1) AS owner,
         regexp_replace({_header_sql('Message-ID')}, '^<|>$', '', 'g') AS message_id,
         regexp_replace({_header_sql('Date')}, '^[^,\\s]+,\\s*', '') AS mail_date,
         {_header_sql('From')} AS sender_address, {_header_sql('To')} AS send_to, body
  FROM (
    SELECT path,
           CASE WHEN strpos(t, chr(10) || chr(10)) > 0 THEN substr(t, 1, strpos(t, chr(10) || chr(10)) - 1)
                ELSE t END AS h,
           CASE WHEN strpos(t, chr(10) || chr(10)) > 0 THEN substr(t, strpos(t, chr(10) || chr(10)) + 2)
                ELSE '' END AS body
    FROM (SELECT path, replace(raw, chr(13) || chr(10), chr(10)) AS t FROM mail_files) r) s) f
"""

ASSIGN_MAIL_ROW_KEYS_SQL = f"""
SELECT path, owner, row_number() OVER (ORDER BY owner, path) AS row_key FROM ({PARSE_MAIL_FIELDS_SQL}) p
"""

LOAD_MAIL_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY owner, path) AS row_key,
       {{'name': owner}} AS employee,
       {{'mail_date': mail_date, 'month': month, 'sender_address': sender_address,
         'send_to': send_to, 'body': body}} AS email
FROM ({PARSE_MAIL_FIELDS_SQL}) p
"""

_BUSIEST = f"(SELECT owner FROM ({PARSE_MAIL_FIELDS_SQL}) p GROUP BY owner ORDER BY count(*) DESC, owner LIMIT 1)"

MAIL_BY_OWNER_SQL = f"""
SELECT row_key, employee.name AS name, email.body AS body FROM ({LOAD_MAIL_TABLE_SQL}) t
WHERE employee.name = {_BUSIEST}
"""

MAIL_BY_MONTH_SQL = f"""
SELECT row_key, email.month AS month, email.body AS body FROM ({LOAD_MAIL_TABLE_SQL}) t
WHERE email.month = 'Feb'
"""

MAIL_BY_OWNER_MONTH_SQL = f"""
SELECT row_key, employee.name AS name, email.month AS month, email.body AS body FROM ({LOAD_MAIL_TABLE_SQL}) t
WHERE employee.name = {_BUSIEST} AND email.month = 'Feb'
"""


def parse_mail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured owner, id, date, month, sender, recipients and body."""
    return ops.parse_mail_fields(read_table(spark, data_dir, "mail_files"))


MAIL_CONTACTS_SQL = f"""
SELECT sender, recipient, count(DISTINCT message) AS n_messages
FROM (SELECT CASE WHEN coalesce(message_id, '') = '' THEN 'file ' || path ELSE 'id ' || message_id END AS message,
             lower(trim(sender_address)) AS sender, lower(trim(unnest(string_split(send_to, ',')))) AS recipient
      FROM ({PARSE_MAIL_FIELDS_SQL}) m) r
WHERE sender <> '' AND recipient <> '' GROUP BY sender, recipient
"""


def mail_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct messages from each sender to each recipient."""
    return ops.mail_contacts(parse_mail_fields(spark, data_dir))


def assign_mail_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free numeric row keys ordered by owner, then path."""
    return ops.assign_row_keys(parse_mail_fields(spark, data_dir).select("path", "owner"))


def mail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed mail table, built from the raw files (not written), in key order.

    Keys are assigned to owners and paths alone and joined to the parsed mails, so
    that bodies are neither sorted nor kept for the numbering.
    """
    parsed = parse_mail_fields(spark, data_dir)
    keys = ops.assign_row_keys(parsed.select("path", "owner")).select("path", "row_key")
    return ops.in_key_order(ops.mail_table(parsed.join(keys, "path")), keys.count())


def load_mail_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Build the keyed mail table and write it as the newest version of
    ``table_dir`` (default: a fresh folder).  Readers take the newest
    version, so a rerun after a stop leaves the same keys and no duplicates,
    and nothing already written is removed."""
    table = table_dir or output_folder(spark, "mail_table", None)
    return spark.read.parquet(write_mail_table(mail_table(spark, data_dir), table))


def _stored_table(spark: SparkSession, data_dir: str, table_dir: str | None) -> DataFrame:
    """The stored keyed table at ``table_dir`` (default: the one kept for these mail
    files).  The corpus is only loaded where there is none yet."""
    table = table_dir or derived_table_folder(read_table(spark, data_dir, "mail_files"), "mail_table")
    try:
        return read_latest_version(spark, table)
    except AnalysisException:
        return load_mail_table(spark, data_dir, table)


def mail_by_owner(spark: SparkSession, data_dir: str, name: str | None = None,
                  table_dir: str | None = None) -> DataFrame:
    """Bodies of one owner's mail from the stored keyed table (loaded first
    where there is none); by default the owner with the most mail.
    The owner predicate is pushed into the Parquet scan."""
    return ops.mail_by_owner(_stored_table(spark, data_dir, table_dir), name)


def mail_by_month(spark: SparkSession, data_dir: str, month: str = "Feb",
                  table_dir: str | None = None) -> DataFrame:
    """Bodies of mail sent in one month name, any year, from the stored table."""
    return ops.mail_by_month(_stored_table(spark, data_dir, table_dir), month)


def mail_by_owner_month(spark: SparkSession, data_dir: str, name: str | None = None,
                        month: str = "Feb", table_dir: str | None = None) -> DataFrame:
    """Bodies of one owner's mail in one month name, from the stored table."""
    return ops.mail_by_owner_month(_stored_table(spark, data_dir, table_dir), name, month)


MAIL_SEARCH_SQL = f"""
WITH mail AS (SELECT path, owner, regexp_extract_all(lower(body), '[\\p{{L}}\\p{{N}}]+') AS words
              FROM ({PARSE_MAIL_FIELDS_SQL}) p),
total AS (SELECT count(*) AS n, avg(len(words)) AS avg FROM mail),
asked AS (SELECT query, unnest(list_distinct(regexp_extract_all(lower(query), '[\\p{{L}}\\p{{N}}]+'))) AS word
          FROM (SELECT DISTINCT owner AS query FROM mail) o),
f AS (SELECT path, len(any_value(words)) AS len, word, count(*) AS f
      FROM (SELECT path, words, unnest(words) AS word FROM mail) u WHERE word IN (SELECT word FROM asked) GROUP BY path, word),
d AS (SELECT word, count(*) AS d FROM f GROUP BY word),
scored AS (SELECT query, path, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f
                                         / (f + 1.2 * (0.25 + 0.75 * len / avg))), 6) AS score
           FROM asked JOIN f USING (word) JOIN d USING (word), total GROUP BY query, path)
SELECT query, CAST(rank AS INTEGER) AS rank, path, score
FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, path) AS rank FROM scored) r WHERE rank <= 10
"""


def mail_search(spark: SparkSession, data_dir: str, queries: list[str] | None = None, k: int = 10) -> DataFrame:
    """The best-fitting mails for each of many queries, by the words of their bodies.
    By default the queries are the mailbox owners: which mails mention them?"""
    parsed = parse_mail_fields(spark, data_dir)
    if queries is None:
        asked = parsed.select(parsed["owner"].alias("query"))
    else:
        asked = spark.createDataFrame([(q,) for q in queries], "query string")
    return search(parsed.select("path", "body"), asked, k)
