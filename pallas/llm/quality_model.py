"""Quality classifier: a generalised additive model with pairwise interactions.

The score of a text is the sum of one lookup for each feature and one for each
of a few feature pairs, so every prediction can be read off the tables.  The
tables are learned by boosting: the features take turns, and each turn adds a
shallow tree over the bins of that feature alone, fitted to what the sum so
far gets wrong.  Pairs follow in the same way once the single features are done.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pallas.llm.common import fold_of
from pallas.llm.text_metrics import text_metrics

#: Labelled documents to fit on, at most about this many.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, LEARNING_RATE = 120, 60, 0.15
#: Leaves of each tree, and the least weight (sum of p*(1-p)) of a leaf.
LEAVES, LEAF_WEIGHT = 3, 1.0


def quality_features() -> dict[str, Column]:
    """Features from the columns of :func:`pallas.llm.text_metrics.text_metrics`."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "log_words": F.log1p("n_words"),
        "word_length": share("word_chars", "n_words"),
        "line_words": share("n_words", "n_lines"),
        "symbols": share("n_symbols", "word_chars"),
        "duplicate_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "distinct_words": share("n_distinct_words", "n_words"),
        "capitals": share("n_upper", "word_chars"),
        "ascii_letters": share("n_lower", "word_chars"),
        "digits": share("n_digits", "word_chars"),
        "stops": share("n_stops", "n_words"),
        "marks": share("n_marks", "n_words"),
    }


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` name the features of each pair table."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of a rows x features matrix."""
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[_pair_bins(self.pair_edges, x, i, j)]
        return 1 / (1 + np.exp(-total))


def _pair_bins(edges: list[np.ndarray], x: np.ndarray, i: int, j: int) -> np.ndarray:
    first, second = (np.searchsorted(edges[k], x[:, k], "right") for k in (i, j))
    return first * PAIR_BINS + second


def _edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Inner borders of at most ``bins`` bins with about equally many rows."""
    return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]


def _tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree of at most LEAVES leaves over ordered bins: value of each bin, and gain."""
    gradients, weights = np.r_[0, np.cumsum(gradient)], np.r_[0, np.cumsum(weight)]

    def worth(a: int | np.ndarray, b: int | np.ndarray) -> np.ndarray:
        return (gradients[b] - gradients[a]) ** 2 / (weights[b] - weights[a] + 1)

    borders, gained = [0, len(gradient)], 0.0
    while len(borders) <= LEAVES:
        best = (1e-9, 0)
        for a, b in zip(borders, borders[1:]):
            cuts = np.arange(a + 1, b)
            cuts = cuts[np.minimum(weights[cuts] - weights[a], weights[b] - weights[cuts]) >= LEAF_WEIGHT]
            if len(cuts):
                gains = worth(a, cuts) + worth(cuts, b) - worth(a, b)
                best = max(best, (float(gains.max()), int(cuts[gains.argmax()])))
        if not best[1]:
            break
        gained += best[0]
        borders = sorted([*borders, best[1]])
    a, b = np.array(borders[:-1]), np.array(borders[1:])
    return np.repeat((gradients[b] - gradients[a]) / (weights[b] - weights[a] + 1), b - a), gained


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """One cut on either feature of a pair, then one on the other in each half."""
    best: tuple[np.ndarray, float] = (np.zeros(PAIR_BINS * PAIR_BINS), 0.0)
    for turned in (False, True):
        g, w = (v.reshape(PAIR_BINS, PAIR_BINS).T if turned else v.reshape(PAIR_BINS, PAIR_BINS) for v in (gradient, weight))
        for cut in range(1, PAIR_BINS):
            halves = [_tree(g[half].sum(axis=0), w[half].sum(axis=0)) for half in (slice(cut), slice(cut, None))]
            gain = sum(h[1] for h in halves)
            if gain > best[1]:
                values = np.repeat([h[0] for h in halves], [cut, PAIR_BINS - cut], axis=0)
                best = ((values.T if turned else values).ravel(), gain)
    return best


def fit_additive_model(x: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit to a rows x features matrix and labels 0 or 1 (no rows: scores of 0.5)."""
    if not len(x):
        return AdditiveModel(0.0, [], [], [], [], [])
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    edges, pair_edges = _edges(x, BINS), _edges(x, PAIR_BINS)
    model = AdditiveModel(float(np.log(rate / (1 - rate))), edges, [np.zeros(len(e) + 1) for e in edges], pair_edges, [], [])
    total = np.full(len(x), model.base)

    def residuals(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(bins, labels - chance, size), np.bincount(bins, chance * (1 - chance), size)

    single = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(edges)]
    for _ in range(ROUNDS):
        for bins, table in zip(single, model.tables):
            step = LEARNING_RATE * _tree(*residuals(bins, len(table)))[0]
            table += step
            total += step[bins]
    size = PAIR_BINS * PAIR_BINS
    bins_of = {p: _pair_bins(pair_edges, x, *p) for p in combinations(range(x.shape[1]), 2)}
    gains = {p: _pair_tree(*residuals(bins, size))[1] for p, bins in bins_of.items()}
    model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]
    model.pair_tables = [np.zeros(size) for _ in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = LEARNING_RATE * _pair_tree(*residuals(bins_of[pair], size))[0]
            table += step
            total += step[bins_of[pair]]
    return model


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    Documents with contradictory labels are left out.  At most about
    ``sample_rows`` labelled documents are used, chosen by a hash of their id.
    """
    agreed = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where("quality = highest")
        .select("doc_id", "quality")
    )
    share = sample_rows / max(agreed.count(), 1)
    chosen = agreed.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("quality", text_metrics("text").alias("m"))
    table = rows.select("quality", "m.*").select("quality", *[c.alias(n) for n, c in quality_features().items()]).toPandas()
    table = table.sort_values(list(table.columns))
    return fit_additive_model(table.drop(columns="quality").to_numpy(float), table["quality"].to_numpy(float))


def score_quality(documents: DataFrame, labels: DataFrame, folds: int = 3, held_fold: int = 1) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, null and empty
    texts included, learning from the labels of all folds but ``held_fold``."""
    outside = fold_of(F.col("doc_id"), folds) != held_fold
    model = documents.sparkSession.sparkContext.broadcast(
        fit_quality_model(documents.where(outside), labels.where(outside))
    )

    @F.arrow_udf(DoubleType())
    def score(*features: pa.Array) -> pa.Array:
        return pa.array(model.value.score(np.column_stack([f.to_numpy(zero_copy_only=False) for f in features])))

    measured = documents.select("doc_id", (~outside).alias("held_out"), text_metrics("text").alias("m"))
    scored = measured.select("doc_id", "held_out", "m.*").select(
        "doc_id", "held_out", score(*quality_features().values()).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
