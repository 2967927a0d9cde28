"""User segmentation by spending behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from chargesift.functions.rules import is_foreign
from chargesift.scratch import materialize

FEATURES = ["log_txns", "log_amount", "foreign_share"]


def build_spending_features(cleaned: DataFrame) -> DataFrame:
    """Compute each user's log transaction count, log mean absolute amount and foreign transaction share."""
    return cleaned.groupBy("user_id").agg(
        log(count("*")).alias("log_txns"),
        log1p(avg(F.abs("amount"))).alias("log_amount"),
        (count_if(is_foreign()) / count("*")).alias("foreign_share"),
    )


def segment_users(cleaned: DataFrame, k: int = 5, n_init: int = 2) -> DataFrame:
    """Return each user's features and k-means ``segment``, clustering on features scaled to unit variance.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_init`` runs is used.
    """
    users = materialize(build_spending_features(cleaned))
    stddevs = users.agg(
        *[when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled = [col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev]
    if not scaled:
        return users.withColumn("segment", lit(0))
    vectors = users.withColumn("features", array_to_vector(array(scaled)))
    estimators = (
        KMeans(k=k, predictionCol="segment", maxIter=100, tol=0.01, seed=seed)
        for seed in range(n_init)
    )
    best = min(
        (estimator.fit(vectors) for estimator in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    return best.transform(vectors).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return the user count and unscaled feature means of each segment."""
    means = [avg(name).alias(name) for name in FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("users"), *means)
