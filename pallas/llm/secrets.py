"""Secrets in text: known forms, and random strings told from ordinary names.

Known forms are found by pattern.  Other long tokens are judged by two Markov
models over characters, one of random strings and one of ordinary identifiers:
the token counts as a secret when the first explains it far better.  Scanning
and scoring are column expressions throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pallas.llm.common import free_name

ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of known secrets, in the order that breaks ties.  A run of one
#: character class that is too short can't become long enough further on, so
#: the least length stands in the pattern; assignments are filtered afterwards.
KNOWN = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
LEAST_ASSIGNED = 6
RANDOM = "random"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"

#: Log-likelihood ratio from which a token counts as random.
LEAST_RATIO = 12.0
#: Documents that give the samples for the models, about this many.
SAMPLE_DOCUMENTS = 500

# Characters are reduced to a-z, one class each for capitals, digits and signs.
_CAPITALS, _DIGITS, _SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/_=-"
_CLASSES = 29


def _class_numbers(token: Column) -> Column:
    """Class 0..28 of each character of a token."""
    reduced = F.translate(
        token, _CAPITALS + _DIGITS + _SIGNS, "{" * len(_CAPITALS) + "|" * len(_DIGITS) + "}" * len(_SIGNS)
    )
    return F.transform(F.split(reduced, ""), lambda c: F.ascii(c) - 97)


def labelled_tokens(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples (token, is_random) drawn from a table with doc_id and text.

    Every three plain words in a row, written as programs and addresses write them
    (snake_case, CONSTANTS, camelCase, paths, with and without dates), stand for
    ordinary identifiers; digests of the rows, written in base 16 and base 64, are
    random strings.
    """
    share = sample_documents / max(documents.count(), 1)
    key = F.xxhash64("doc_id", "text")
    rows = documents.select("text", key.alias("key")).where(F.pmod("key", F.lit(1 << 30)) < share * (1 << 30))
    names = F.regexp_extract_all("text", F.lit("[A-Za-z]+ [A-Za-z]+ [A-Za-z]+"), F.lit(0))
    draw = F.pmod(F.xxhash64("name"), F.lit(1 << 30))
    words, capitals = F.lower("name"), F.initcap("name")
    camel = F.concat(F.lower(F.substring("name", 1, 1)), F.substring(F.replace(capitals, F.lit(" ")), F.lit(2), F.length("name")))
    date = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), (draw % 9000).cast("int")), "yyyy-MM-dd")
    styles = [
        F.replace(words, F.lit(" "), F.lit("_")), F.replace(words, F.lit(" "), F.lit("-")),
        F.replace(words, F.lit(" "), F.lit("/")), F.replace(words, F.lit(" ")),
        F.replace(F.upper("name"), F.lit(" "), F.lit("_")), F.replace(capitals, F.lit(" ")), camel,
        F.concat_ws("-", date, F.replace(words, F.lit(" "), F.lit("-"))),
        F.concat(F.lit("/"), F.replace(date, F.lit("-"), F.lit("/")), F.lit("/"), F.replace(words, F.lit(" "), F.lit("-"))),
    ]
    style = (draw % len(styles) + 1).cast("int")
    ordinary = rows.select(F.explode(names).alias("name")).select(
        F.element_at(F.array(*styles), style).alias("token"), F.lit(False).alias("is_random")
    )
    digests = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.sha2(F.concat_ws(":", "key", i), 256))
    written = rows.select(F.explode(digests).alias("d")).select(
        F.explode(F.array("d", F.base64(F.unhex("d")))).alias("token"), F.lit(True).alias("is_random")
    )
    return ordinary.unionByName(written)


@dataclass
class TokenModel:
    """Log-likelihood ratio (random against ordinary) of each step between classes."""

    steps: list[float]

    def ratio(self, token: Column) -> Column:
        """Log-likelihood ratio of a token of the characters in :data:`TOKEN`."""
        # One text literal, which Spark folds into a constant array.
        table = F.split(F.lit(",".join(f"{x:.3f}" for x in self.steps)), ",").cast("array<double>")
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

        def step(so_far: Column, c: Column) -> Column:
            gained = F.when(so_far["last"] >= 0, F.get(table, so_far["last"] * _CLASSES + c)).otherwise(0.0)
            return F.struct(c.alias("last"), (so_far["sum"] + gained).alias("sum"))

        return F.aggregate(_class_numbers(token), start, step, lambda so_far: so_far["sum"])


def fit_token_model(samples: DataFrame) -> TokenModel:
    """Fit both models to samples (token, is_random); tokens hold the characters
    of :data:`TOKEN` only.  Steps never seen count once, so empty samples give a
    model that finds nothing random."""
    from math import log

    numbered = samples.where("token is not null").select("is_random", _class_numbers(F.col("token")).alias("c"))
    pairs = F.transform(F.sequence(F.lit(0), F.size("c") - 2), lambda i: F.get("c", i) * _CLASSES + F.get("c", i + 1))
    counted = numbered.where(F.size("c") > 1).select("is_random", F.explode(pairs).alias("step")).groupBy("is_random", "step").count()
    counts = {True: [1.0] * _CLASSES**2, False: [1.0] * _CLASSES**2}
    for row in counted.collect():  # at most 2 * 29 * 29 rows
        counts[row["is_random"]][row["step"]] += row["count"]
    steps = []
    for first in range(_CLASSES):
        own = slice(first * _CLASSES, (first + 1) * _CLASSES)
        random, ordinary = counts[True][own], counts[False][own]
        steps += [log(r / sum(random)) - log(o / sum(ordinary)) for r, o in zip(random, ordinary)]
    steps[-1] = 0.0  # rows of signs are rulers, not text
    return TokenModel(steps)


_SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,match:string>"
#: Matches read with one running state.  Spark copies that state at every step, so
#: long lists are read in blocks, and time grows with their length, not its square.
_BLOCK = 64


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_blocks(items: Column, measure, combine, visit) -> Column:
    """The joined results of visit(block, carried) for each block of an array, where
    ``carried`` combines what ``measure`` says of all blocks before, from 0."""

    def cut(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _BLOCK).cast("int"))
        return F.transform(numbers, lambda b: F.slice(items, b * _BLOCK + 1, F.lit(_BLOCK)))

    def read(blocks: Column) -> Column:
        measures = F.transform(blocks, measure)
        carried = F.aggregate(
            measures, F.array(F.lit(0).cast("bigint")), lambda so_far, m: F.concat(so_far, F.array(combine(F.element_at(so_far, -1), m)))
        )
        return F.flatten(F.zip_with(blocks, F.slice(carried, F.lit(1), F.size(blocks)), visit))

    return _once(_once(items, cut), read)


def _located(text: Column, matches: Column, pattern: str, kind: str) -> Column:
    """Spans (start, rank, end, kind, match) of the matches, in code points."""
    rank = [*KNOWN, RANDOM].index(kind)
    empty = F.array().cast(f"array<{_SPAN}>")

    def add(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + F.length(x["gap"])
        end = begin + F.length(x["match"])
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("match")
        )
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("bigint"), lambda n, x: n + F.length(x["gap"]) + F.length(x["match"]))

    def locate(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), empty.alias("spans")), add, lambda so_far: so_far["spans"])

    between = F.slice(F.split(text, pattern), 1, F.size(matches))
    pieces = F.zip_with(between, matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.when(F.size(matches) > 0, _in_blocks(pieces, length, lambda a, b: a + b, locate)).otherwise(empty)


def _without_covered(spans: Column) -> Column:
    """Sorted spans without the random tokens that touch a known secret.

    Such a secret begins before the token and reaches into it, or is the very next
    span, since random tokens don't overlap each other."""
    empty = F.array().cast(f"array<{_SPAN}>")

    def known_end(s: Column) -> Column:
        return F.when(s["kind"] == RANDOM, 0).otherwise(s["end"])

    def reach(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("bigint"), lambda end, x: F.greatest(end, known_end(x["span"])))

    def add(so_far: Column, x: Column) -> Column:
        s, after = x["span"], x["after"]
        next_touches = F.coalesce((after["kind"] != RANDOM) & (after["start"] < s["end"]), F.lit(False))
        covered = (s["kind"] == RANDOM) & ((s["start"] < so_far["reach"]) | next_touches)
        kept = F.when(covered, so_far["spans"]).otherwise(F.concat(so_far["spans"], F.array(s)))
        return F.struct(F.greatest(so_far["reach"], known_end(s)).alias("reach"), kept.alias("spans"))

    def keep(block: Column, reach: Column) -> Column:
        return F.aggregate(block, F.struct(reach.alias("reach"), empty.alias("spans")), add, lambda so_far: so_far["spans"])

    def pairs(spans: Column) -> Column:
        following = F.slice(spans, F.lit(2), F.size(spans))
        return F.zip_with(spans, following, lambda s, after: F.struct(s.alias("span"), after.alias("after")))

    return _in_blocks(_once(spans, pairs), reach, F.greatest, keep)


def find_secrets(documents: DataFrame, model: TokenModel, column: str = "secrets") -> DataFrame:
    """Add ``column``: the secrets of ``text``, as an array of structs
    (start, rank, end, kind) in order of start and kind.

    Positions count code points and the end is exclusive.  Random tokens that
    touch a known secret are part of it and not listed again.  A null text or
    one without secrets gives an empty array; all other columns stay.
    """
    names = {kind: free_name(documents, f"found_{kind}") for kind in [*KNOWN, RANDOM]}
    text = F.coalesce(documents["text"], F.lit(""))
    patterns = KNOWN | {RANDOM: TOKEN}
    matched = documents.withColumns(
        {names[kind]: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, pattern in patterns.items()}
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    located = matched.withColumns(
        {names[kind]: _located(text, F.col(names[kind]), pattern, kind) for kind, pattern in patterns.items()}
    )

    def long_enough(span: Column) -> Column:
        return F.length(F.regexp_extract(span["match"], ASSIGNMENT, 2)) >= LEAST_ASSIGNED

    known = F.concat(F.filter(names["assign"], long_enough), F.col(names["access"]), F.col(names["hex"]))
    every = F.array_sort(F.concat(known, F.col(names[RANDOM])))
    merged = located.withColumn(names[RANDOM], F.when(F.size(names[RANDOM]) > 0, _without_covered(every)).otherwise(every))
    spans = F.filter(names[RANDOM], lambda s: (s["kind"] != RANDOM) | (model.ratio(s["match"]) >= LEAST_RATIO))
    plain = F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    return merged.withColumn(column, plain).drop(*names.values())


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Number and places of the secrets of every document, one row for each:
    doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the list of known
    secrets), spans (the list of all), n_random.

    Null and empty texts hold no secret; repeated rows each keep their row."""
    model = fit_token_model(labelled_tokens(documents))
    found = find_secrets(documents.select("doc_id", "text"), model, "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    known = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KNOWN],
        F.sha2(span_list(known), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
        count(RANDOM).alias("n_random"),
    )


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; secrets that overlap become one mark."""
    secrets = free_name(documents, "secrets")
    found = find_secrets(documents, fit_token_model(labelled_tokens(documents)), secrets)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(so_far: Column, s: Column) -> Column:
        before = F.substring("text", (so_far["at"] + 1).cast("int"), (s["start"] - so_far["at"]).cast("int"))
        parts = F.when(
            (s["start"] >= so_far["at"]), F.concat(so_far["parts"], F.array(before, F.lit(mark)))
        ).otherwise(so_far["parts"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), parts.alias("parts"))

    def join(so_far: Column) -> Column:
        rest = F.substring("text", (so_far["at"] + 1).cast("int"), F.length("text"))
        return F.concat(F.array_join(so_far["parts"], ""), rest)

    clean = F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, join)).otherwise(F.col("text"))
    return found.withColumn("text", clean).select(*documents.columns)
