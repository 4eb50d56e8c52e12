"""User segmentation based on session activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import SESSIONS
from tallyhouse.sources.published import read_table_rows
from tallyhouse.storage.scratch import materialize_with_metrics

NUM_SEGMENTS = 4
FEATURE_COLUMNS = ("sessions_cnt", "mean_duration_sec", "mean_pages")


def user_activity_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster users into four segments by session count, mean duration and mean pages visited.

    The three features are log-transformed and standardized before k-means, so that neither outliers
    such as shared accounts nor differences in feature scale dominate the result.
    """
    features_df = (
        read_table_rows(spark, source, SESSIONS)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions_cnt"),
            F.greatest(F.avg("session_duration_sec"), F.lit(0.0)).alias(
                "mean_duration_sec"
            ),
            F.avg("pages_visited_count").alias("mean_pages"),
        )
    )
    stat_exprs = {
        feature: _mean_and_stddev(F.log1p(feature)) for feature in FEATURE_COLUMNS
    }
    users_df, feature_stats = materialize_with_metrics(
        features_df, "users", **stat_exprs
    )
    scaled_features = [
        (F.log1p(feature) - mean) / stddev
        for feature, (mean, stddev) in feature_stats.items()
        if stddev
    ]
    if not scaled_features:
        return users_df.withColumn("segment", F.lit(0))

    vectors_df = users_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=NUM_SEGMENTS, predictionCol="segment", maxIter=40, tol=0.01, seed=1
    ).fit(vectors_df)
    return model.transform(vectors_df).drop("features")


def _mean_and_stddev(value: Column) -> Column:
    """Return [mean, stddev]. A constant gets a null stddev, as rounding could make it nonzero."""
    return F.array(
        F.avg(value), F.when(F.min(value) < F.max(value), F.stddev_pop(value))
    )
