"""Model-based and approximate jobs: the weekly forecast, memo clustering,
and approximate frequent items and degrees."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallas.operators import clustering, forecast, incidents
from pallas.operators import graph as g
from pallas.plans import incidents as incident_plans
from pallas.plans import payments as payment_plans
from pallas.plans._io import output_folder
from pallas.session import checkpoint

# ---------------------------------------------------------------- forecast


def _forecast(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    # The feature table has a long lineage (de-duplication, window, join) and
    # the forest reads it once per tree level: checkpoint it first.
    features = checkpoint(incident_plans.forecast_feature_table(spark, data_dir))
    return forecast.forecast_counts(features, seed=seed)


def weekly_beat_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Random-forest forecast of weekly beat counts.  Saves the test
    predictions (Parquet) and an R-squared report (text) and returns the
    saved predictions."""
    out = output_folder(spark, "weekly_beat_forecast", out_dir)
    _forecast(spark, data_dir, seed).write.parquet(f"{out}/predictions")
    saved = spark.read.parquet(f"{out}/predictions")
    forecast.forecast_r2(saved).select(
        F.format_string("r2\t%s\tn_test\t%d", F.col("r2").cast("string"), "n_test").alias("value")
    ).coalesce(1).write.text(f"{out}/report")
    return saved


def weekly_beat_forecast_r2(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Test R-squared of the rounded weekly beat forecast, with the test size,
    from the predictions that the forecast saves."""
    return forecast.forecast_r2(weekly_beat_forecast(spark, data_dir, seed=seed))


def next_week_beat_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42, current_dir: str | None = None
) -> DataFrame:
    """Expected number of reports in the coming week for every beat with at least
    ten weeks of reports, learned from all weeks so far.  Saves the forecast
    (Parquet) and returns what was saved."""
    weekly = checkpoint(incident_plans.weekly_beat_counts(spark, data_dir, current_dir))
    rates = incident_plans.monthly_rates_long(spark, data_dir)
    lags = checkpoint(incidents.lag_features(weekly.unionByName(incidents.coming_week_rows(weekly))))
    known = incidents.forecast_features(incidents.join_monthly_rate(lags.where("n is not null"), rates))
    ahead = incidents.forecast_features(incidents.latest_rate(lags.where("n is null"), rates))
    out = output_folder(spark, "next_week_beat_forecast", out_dir)
    forecast.forecast_ahead(checkpoint(known), ahead, seed=seed).write.parquet(out)
    return spark.read.parquet(out)


# -------------------------------------------------------------- clustering

_Z = ["z_emoji", "z_utility", "z_food", "z_chars", "z_words", "z_word_len"]


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(payment_plans.memo_features_standardized(spark, data_dir))


def save_memo_model(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> str:
    """Fit the memo clusters once and save the model; returns its folder.  The
    jobs below take it as ``model_dir``, so that they speak of the same clusters."""
    out = output_folder(spark, "memo_model", out_dir)
    clustering.fit_kmeans(_standardized(spark, data_dir), _Z, k).save(out)
    return out


def memo_clusters(spark: SparkSession, data_dir: str, k: int = 5, model_dir: str | None = None) -> DataFrame:
    """Cluster number (1..k) of every memo by its standardized style features."""
    model = KMeansModel.load(model_dir) if model_dir else None
    return clustering.cluster_memos(_standardized(spark, data_dir), _Z, k, keep=["story_id"], model=model)


def memo_cluster_sizes(spark: SparkSession, data_dir: str, k: int = 5, model_dir: str | None = None) -> DataFrame:
    """Number of memos in each k-means cluster and its share of all memos."""
    clusters = memo_clusters(spark, data_dir, k, model_dir)
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_memos"))
    total = sizes.agg(F.sum("n_memos")).scalar()
    return sizes.select("cluster", "n_memos", (F.col("n_memos") / total).alias("share")).orderBy("cluster")


def memo_elbow_curve(spark: SparkSession, data_dir: str, ks=(2, 3, 4, 5, 6)) -> DataFrame:
    """Clustering cost of the memo features for each candidate k."""
    return clustering.elbow_curve(_standardized(spark, data_dir), _Z, ks)


def memo_cluster_profiles(spark: SparkSession, data_dir: str, k: int = 5, model_dir: str | None = None) -> DataFrame:
    """Cluster centres of the memo features in standardized units."""
    model = KMeansModel.load(model_dir) if model_dir else None
    return clustering.cluster_profiles(_standardized(spark, data_dir), _Z, k, model=model)


# ------------------------------------------------------------- approximate


#: Items that the sketch of frequent items tracks.  An estimate is off by at most
#: 3.5 / 16384 of all rows, 16384 being the next power of two.
TRACKED_ITEMS = 10_000


def approx_top_items(df: DataFrame, key: str, k: int = 10, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """(key, n_est) of about the ``k`` most frequent values; nulls don't count."""
    top = df.filter(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top"))
    found = top.select(F.inline("top")).select(F.col("item").alias(key), F.col("count").alias("n_est"))
    return found.orderBy(F.desc("n_est"), key)


def approx_top_blocks(spark: SparkSession, data_dir: str, k: int = 10, current_dir: str | None = None) -> DataFrame:
    """About the ten most frequent blocks over all years."""
    blocks = incident_plans.current(spark, data_dir, ["block"], current_dir)
    return approx_top_items(blocks, "block", k)


def approx_top_emoji(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """About the ten most frequent emoji."""
    emoji = payment_plans.memo_emoji(spark, data_dir).select(F.explode("emoji").alias("emoji"))
    return approx_top_items(emoji, "emoji", k)


def approx_undirected_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counterparties per user as a double estimate.

    The bound asked of this job (5% for every user, including users with few
    counterparties) is beyond register sketches such as HyperLogLog, which
    miss small counts by whole units.  The exact count is already a scalable
    plan: de-duplicate (user, counterparty) pairs, spread by the pair hash,
    then count per user with map-side partial counts; so this job returns it.
    """
    exact = g.undirected_degree(payment_plans.edges(spark, data_dir))
    return exact.select("node", F.col("degree").cast("double").alias("degree_est"))
