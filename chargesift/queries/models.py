"""Models trained on the stored transaction history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chargesift.models import anomalies, rule_mining, rule_weights, segments
from chargesift.models.classifier import (
    SCORED_FEATURES,
    FraudModel,
    compute_ranking_metrics,
    train,
)
from chargesift.operators.cleaning import clean
from chargesift.operators.scoring import score
from chargesift.queries.common import (
    read_raw_transactions,
    scored,
    read_stored_transactions,
)
from chargesift.scratch import materialize, create_scratch_dir
from chargesift.sources.tables import create_table

log = logging.getLogger(__name__)


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each rule using logistic regression on the fraud labels."""
    return rule_weights.learn_rule_weights(scored(spark, data_dir))


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, predict on unseen transactions, and record AUC for the model and the rules."""
    output_dir = create_scratch_dir(spark, "classifier")
    train(scored(spark, data_dir), SCORED_FEATURES, f"{output_dir}/model")
    model = FraudModel.load(spark, f"{output_dir}/model")

    scored_uploads = score(materialize(clean(read_raw_transactions(spark, data_dir))))
    new_transactions = scored_uploads.join(
        read_stored_transactions(spark, data_dir), "transaction_id", "left_anti"
    )
    columns = [
        "transaction_id",
        "date_partition",
        "fraud_score",
        "is_fraud_label",
        "fraud_probability",
    ]
    predictions = create_table(
        model.predict(new_transactions).select(columns), f"{output_dir}/predictions"
    )
    metrics = create_table(
        compute_ranking_metrics(predictions, ["fraud_probability", "fraud_score"]),
        f"{output_dir}/quality",
    )
    log.info("quality on new transactions: %s", metrics.collect())
    return predictions


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by anomaly score and flag the top 2%."""
    return anomalies.score_anomalies(read_stored_transactions(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by spending behaviour and save the centroids."""
    segmented_users = segments.segment_users(read_stored_transactions(spark, data_dir))
    create_table(
        segments.compute_segment_centroids(segmented_users),
        f"{create_scratch_dir(spark, 'segments')}/centres",
    )
    return segmented_users


def mine_new_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine short rules for labelled fraud that the four existing rules miss, and validate them on held-out days."""
    return rule_mining.mine_rules(scored(spark, data_dir))
