"""Language identification: multinomial logistic regression on character n-grams.

Texts are lower-cased and reduced to letters with single gaps; their one- to
three-letter sequences are hashed into 32,768 features and weighted by TF-IDF.
The weights are fitted with follow-the-regularised-leader (FTRL-proximal) steps
under an elastic-net penalty, which leaves most of them at exactly zero, and
a temperature fitted on rows set aside makes the scores read as probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from pallas.llm.common import fold_of

FEATURES = 1 << 15
#: Labelled rows to fit on, at most about this many over all languages.
SAMPLE_ROWS = 4000
UNKNOWN = "und"

# One step size, its decay, and the two penalties of FTRL-proximal.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.02
EPOCHS = 3
#: A text is in none of the languages if its evidence for the best one is below
#: this share of the least that a rightly identified text set aside has.
LEAST_EVIDENCE = 0.5


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def features_of(text: str) -> np.ndarray | None:
    """Feature number of every n-gram of a text, repeats included; None without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    gap = ~letter
    keep = letter.copy()
    keep[1:] |= gap[1:] & letter[:-1]  # the first of several other characters
    x = np.concatenate([[0], np.where(letter, codes, 0)[keep], [0]]).astype(np.uint32)
    x = x * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    pairs = x[:-1] * np.uint32(0x85EBCA6B) ^ x[1:]
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) ^ x[2:]
    grams = np.concatenate([x, pairs * np.uint32(0x27D4EB2F), triples * np.uint32(0x165667B1)])
    return (grams >> np.uint32(17)).astype(np.int32)


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of one text, and how often it has each."""
    counts = np.bincount(grams, minlength=FEATURES)
    at = np.flatnonzero(counts)
    return at.astype(np.int32), counts[at].astype(np.int32)


def _weighted(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights, scaled to length one."""
    values = counts * idf[at]
    return (values / max(float(np.sqrt(values @ values)), 1e-12)).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    least_evidence: float = -np.inf

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = features_of(text) if text else None
        if grams is None or not self.languages:
            return UNKNOWN, 0.0
        at, counts = _counted(grams)
        chances = _softmax(_weighted(at, counts, self.idf) @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])

    def knows(self, text: str | None) -> bool:
        """Whether a text is in one of the languages.  Scores can't tell, as they
        only weigh the languages against each other.  A model without languages
        takes every text with a letter."""
        grams = features_of(text) if text else None
        if grams is None or not self.languages:
            return grams is not None
        at, counts = _counted(grams)
        return _evidence(_weighted(at, counts, self.idf) @ self.weights[at], len(at)) >= self.least_evidence


def _evidence(logits: np.ndarray, features: int) -> float:
    """What speaks for the best language, whatever the length of the text: with
    weights scaled to length one, logits grow with the root of the features."""
    return float(logits.max() / np.sqrt(features))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For one partition: texts seen (as feature -1), and texts that hold each feature."""
    held, seen = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            grams = features_of(text)
            if grams is not None:
                held += np.bincount(grams, minlength=FEATURES) > 0
                seen += 1
    at = np.flatnonzero(held)
    numbers = np.r_[-1, at].astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.r_[seen, held[at]])], names=["feature", "texts"])


_COUNTS = StructType([StructField("at", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))])


@F.arrow_udf(_COUNTS)
def _feature_counts(texts: pa.Array) -> pa.Array:
    found = [None if (g := features_of(t)) is None else _counted(g) for t in texts.to_pylist()]
    columns = [pa.array([f and f[k] for f in found], pa.list_(pa.int32())) for k in (0, 1)]
    return pa.StructArray.from_arrays(columns, names=_COUNTS.names)


def _fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int) -> np.ndarray:
    """FTRL-proximal over the rows, several times in an order that never changes."""
    z, n = np.zeros((FEATURES, languages)), np.zeros((FEATURES, languages))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.RandomState(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, values, label = rows[k]
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient**2
    return weights(slice(None))


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 5, 60)
    chances = [_softmax(logits / t)[np.arange(len(labels)), labels] for t in options]
    return float(options[np.argmin([-np.log(np.maximum(c, 1e-12)).mean() for c in chances])])


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on rows (doc_id, text, lang); rows without text or language are ignored.

    Document frequencies cover every row.  The weights are fitted on a sample
    of about ``sample_rows`` rows, the same for each language, chosen by a
    hash of the row; every fifth of them serves only the temperature.  Without
    any row the model knows no language and answers ``und``.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    frequencies = (
        labelled.select("text")
        .mapInArrow(_document_frequencies, "feature int, texts bigint")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toPandas()
    )
    held = np.zeros(FEATURES + 1)
    held[frequencies["feature"].to_numpy(np.int64)] = frequencies["texts"]
    idf = np.log((1 + held[-1]) / (1 + held[:-1])) + 1
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), 1.0)

    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(
        *[F.lit(x) for lang in languages for x in (lang, sample_rows / len(languages) / sizes[lang])]
    )
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", draw.alias("draw"), _feature_counts("text").alias("f"))
    table = sample.where("f.at is not null").select("lang", "draw", "f.at", "f.counts").toArrow()
    number = {lang: i for i, lang in enumerate(languages)}
    rows = []
    for k in np.lexsort([table["draw"].to_numpy(), [number[x] for x in table["lang"].to_pylist()]]).tolist():
        at, counts = (table[c][k].values.to_numpy() for c in ("at", "counts"))
        rows.append((at, _weighted(at, counts, idf), number[table["lang"][k].as_py()]))
    weights = _fit_weights([r for i, r in enumerate(rows) if i % 5], len(languages))
    aside = rows[::5]
    logits = np.array([values @ weights[at] for at, values, _ in aside]).reshape(-1, len(languages))
    labels = np.array([r[2] for r in aside], int)
    right = [_evidence(x, len(r[0])) for x, r in zip(logits, aside) if x.argmax() == r[2]]
    least = LEAST_EVIDENCE * min(right) if right else -np.inf
    return LanguageModel(languages, idf, weights, _fit_temperature(logits, labels), least)


_PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def language_predictor(model: LanguageModel, df: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column of ``df`` to struct(lang, score).

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang", "score"])

    return predict


def identify_languages(documents: DataFrame, folds: int = 4, held_fold: int = 2) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, learning the
    languages from the ``lang`` of all folds but ``held_fold``.

    Null texts and texts without a letter are ``und`` with score 0; repeated rows
    each keep their row."""
    held_out = fold_of(F.col("doc_id"), folds) == held_fold
    model = fit_language_model(documents.where(~held_out))
    predict = language_predictor(model, documents)
    return documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"
    )


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """Drop documents without a letter and those in none of the languages that the
    ``lang`` column names, such as random letters.  Where it names none, all
    documents with a letter stay.  Columns stay as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(fit_language_model(documents))

    @F.arrow_udf(BooleanType())
    def known(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.knows(t) for t in texts.to_pylist()], pa.bool_())

    return documents.where(known(documents["text"]))
