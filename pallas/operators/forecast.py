"""Weekly count forecasting with a random-forest regressor (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("beat_num", "rate", "week_year", "week", "lag1", "lag2", "lag3", "lag4", "lag5", "lag10")
KEYS = ("beat", "week_year", "week")


def split_hash(keys=KEYS, seed: int = 42) -> Column:
    """Integer of the first eight hex digits of ``md5('<seed>|k1|k2|...')``:
    a split that ignores time order yet is reproducible on any engine."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def train_test_split(df: DataFrame, keys=KEYS, seed: int = 42, test_tenths: int = 2) -> DataFrame:
    """Add ``is_test``: rows whose hash mod 10 is in the top ``test_tenths``."""
    return df.withColumn("is_test", (split_hash(keys, seed) % 10) >= (10 - test_tenths))


def fit_forest(train: DataFrame, features=FEATURES, trees: int = 100, depth: int = 4, bins: int = 40,
               seed: int = 42):
    """Fit a random-forest regression pipeline on ``label``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees,
                                   maxDepth=depth, maxBins=bins, seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(train)


def number_beats(model_rows: DataFrame) -> DataFrame:
    """Give every beat a number: for one that is none, its leading digits (-1
    without any), which put it next to the beats of its area."""
    leading = F.regexp_extract("beat", r"^\s*(\d+)", 1).try_cast("int")
    return model_rows.withColumn("beat_num", F.coalesce("beat_num", leading, F.lit(-1)))


def forecast_counts(model_rows: DataFrame, features=FEATURES, seed: int = 42, **forest_args) -> DataFrame:
    """Train on the training rows and predict the test rows; predictions are
    rounded to whole counts.  Rows with a null feature cannot be scored and
    are left out; a beat such as ``12A`` counts as number 12."""
    rows = train_test_split(number_beats(model_rows).dropna(subset=list(features)), seed=seed)
    model = fit_forest(rows.filter(~F.col("is_test")), features, seed=seed, **forest_args)
    scored = model.transform(rows.filter(F.col("is_test")))
    return scored.select(*KEYS, "label", F.round("prediction").alias("prediction"))


def forecast_ahead(known: DataFrame, ahead: DataFrame, features=FEATURES, seed: int = 42, **forest_args) -> DataFrame:
    """Train on all known rows and predict the rows ahead, as whole counts.
    Without a row to learn from there is no forecast."""
    train = number_beats(known).dropna(subset=[*features, "label"])
    if train.isEmpty():
        return ahead.limit(0).select(*KEYS, F.lit(0.0).alias("prediction"))
    scored = fit_forest(train, features, seed=seed, **forest_args).transform(
        number_beats(ahead).dropna(subset=list(features))
    )
    return scored.select(*KEYS, F.round("prediction").alias("prediction"))


def forecast_r2(predictions: DataFrame) -> DataFrame:
    """1 - mean squared error / population variance of the label."""
    return predictions.agg(
        (F.lit(1.0) - F.try_divide(
            F.avg((F.col("label") - F.col("prediction")) ** 2), F.var_pop("label")
        )).alias("r2"),
        F.count(F.lit(1)).alias("n_test"),
    )
