"""Late-arriving corrections and point-in-time backtests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from chargesift.analytics.blocklist import find_blocklist_hits
from chargesift.models.classifier import compute_ranking_metrics
from chargesift.models.walk_forward import predict_walk_forward
from chargesift.plans import labelling, runs, withdrawal
from chargesift.queries.cleaning import deduplicate_sql
from chargesift.queries.common import (
    STORED_SQL,
    create_empty_stores,
    read_raw_transactions,
    scored,
    create_stores_with_history,
)
from chargesift.queries.ingest import VALID_ROWS_SQL
from chargesift.queries.scoring import SCORED_SQL, scores_sql
from chargesift.scratch import create_scratch_dir
from chargesift.sources.tables import create_table, read_table

log = logging.getLogger(__name__)

# Validity interval of each report with a verdict, ending when the transaction's next verdict supersedes it.
VERDICT_PERIODS_SQL = """
    SELECT transaction_id, is_fraud, reported_at AT TIME ZONE 'UTC' AS known_at,
           lead(known_at) OVER (PARTITION BY transaction_id ORDER BY reported_at, report_id) AS replaced_at
    FROM fraud_reports WHERE is_fraud IS NOT NULL"""


def apply_fraud_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving fraud labels into both stores and return the rows with when each label became known."""
    stores = create_stores_with_history(spark, data_dir)
    labelling.apply_reports(read_table(spark, data_dir, "fraud_reports"), stores)
    return labelling.read_labelled_rows(stores)


LABELLED_SQL = f"""
    SELECT stored.* REPLACE (coalesce(is_fraud, is_fraud_label) AS is_fraud_label), known_at AS label_known_at
    FROM ({STORED_SQL}) AS stored
    LEFT JOIN (FROM ({VERDICT_PERIODS_SQL}) WHERE replaced_at IS NULL) USING (transaction_id)"""


def withdraw_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads, then roll back the largest batch from the cleaned and scored stores."""
    uploads = read_raw_transactions(spark, data_dir)
    stores = create_empty_stores(spark)
    runs.clean_and_score(uploads, stores)
    largest_batch = (
        uploads.groupBy("batch_id").count().orderBy(desc("count"), "batch_id").take(1)
    )
    withdrawal.withdraw(uploads, stores, [row.batch_id for row in largest_batch])
    return stores.scored.read()


_LARGEST_UPLOAD_SQL = "SELECT batch_id FROM raw_transactions GROUP BY ALL ORDER BY count(*) DESC, batch_id LIMIT 1"
SCORED_WITHOUT_LARGEST_UPLOAD_SQL = scores_sql(
    deduplicate_sql(
        "transaction_id",
        f"FROM ({VALID_ROWS_SQL}) WHERE batch_id <> ({_LARGEST_UPLOAD_SQL})",
    )
)


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that a blocklist of fraud-linked cards, devices and IP addresses would have blocked."""
    return find_blocklist_hits(
        scored(spark, data_dir), read_table(spark, data_dir, "fraud_reports")
    )


def _known_frauds_sql(*join_keys: str) -> str:
    return f"""(
        SELECT count(*) FROM frauds WHERE {" AND ".join(f"frauds.{key} = own.{key}" for key in join_keys)}
        AND frauds.timestamp < own.timestamp AND known_at < own.timestamp
        AND (replaced_at < own.timestamp) IS NOT TRUE)"""


BLOCKLIST_HITS_SQL = f"""
    WITH own AS ({SCORED_SQL}), frauds AS (FROM own JOIN ({VERDICT_PERIODS_SQL}) USING (transaction_id) WHERE is_fraud)
    FROM (SELECT date_partition, transaction_id, own.user_id, own.amount, is_flagged_fraud,
                 labelled.is_fraud_label AS final_label, {_known_frauds_sql("user_id", "card_last4")} AS card_frauds,
                 {_known_frauds_sql("device_id")} AS device_frauds, {_known_frauds_sql("ip_address")} AS ip_frauds
          FROM own JOIN ({LABELLED_SQL}) AS labelled USING (date_partition, transaction_id))
    WHERE card_frauds + device_frauds + ip_frauds > 0"""


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a fraud model daily on data as of midnight, and record daily AUC for the model and the rules."""
    output_dir = create_scratch_dir(spark, "backtest")
    reports = read_table(spark, data_dir, "fraud_reports")
    predictions = create_table(
        predict_walk_forward(scored(spark, data_dir), reports),
        f"{output_dir}/predictions",
    )
    metrics = compute_ranking_metrics(
        predictions,
        ["fraud_probability", "fraud_score"],
        "final_label",
        ["date_partition"],
    )
    log.info(
        "quality by day: %s",
        create_table(metrics, f"{output_dir}/quality")
        .orderBy("date_partition")
        .collect(),
    )
    return predictions


TRAINING_COUNTS_SQL = f"""
    WITH own AS ({SCORED_SQL}), frauds AS (FROM own JOIN ({VERDICT_PERIODS_SQL}) USING (transaction_id) WHERE is_fraud)
    SELECT date_partition, transaction_id, fraud_score,
           (SELECT count(*) FROM own AS past WHERE past.date_partition < own.date_partition) AS training_rows,
           (SELECT count(*) FROM frauds WHERE frauds.date_partition < own.date_partition
            AND known_at < own.date_partition AND (replaced_at < own.date_partition) IS NOT TRUE) AS training_frauds,
           labelled.is_fraud_label AS final_label
    FROM own JOIN ({LABELLED_SQL}) AS labelled USING (date_partition, transaction_id)"""
