"""Queries that evaluate the rules against fraud labels and compare alternative configurations."""

from pyspark.sql import DataFrame, SparkSession

from chargesift.analytics import tuning
from chargesift.queries.common import (
    EPOCH_SECOND_SQL,
    scored,
    read_stored_transactions,
    total_sql,
)
from chargesift.queries.scoring import SCORED_SQL
from chargesift.sources.tables import read_table

_POSITIVES_SQL = """
    count(*) FILTER (alert AND is_fraud_label) AS true_positives,
    count(*) FILTER (alert AND NOT is_fraud_label) AS false_positives"""
_FALSE_NEGATIVES_SQL = (
    "count(*) FILTER (NOT alert AND is_fraud_label) AS false_negatives"
)
_RATIOS_SQL = """
    true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
    true_positives / nullif(count(*) FILTER (is_fraud_label), 0) AS flag_recall"""


def label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall of the fraud flag."""
    return tuning.evaluate_against_labels(scored(spark, data_dir))


LABEL_EVALUATION_SQL = f"""
    SELECT {_POSITIVES_SQL}, {_FALSE_NEGATIVES_SQL}, count(*) FILTER (NOT alert AND NOT is_fraud_label) AS true_negatives,
           count(*) FILTER (is_fraud_label IS NULL) AS unlabelled, {_RATIOS_SQL}
    FROM (SELECT is_fraud_label, is_flagged_fraud IS TRUE AS alert FROM ({SCORED_SQL}))"""


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall, and count the alerts that would not fire without it."""
    return tuning.rule_effectiveness(scored(spark, data_dir))


RULE_EFFECTIVENESS_SQL = f"WITH scored AS ({SCORED_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, count(*) FILTER (flag_{rule}) AS hits,
               count(*) FILTER (flag_{rule} AND is_fraud_label) AS fraud_hits,
               count(*) FILTER (flag_{rule} AND NOT is_fraud_label) AS legit_hits,
               fraud_hits / nullif(fraud_hits + legit_hits, 0) AS rule_precision,
               fraud_hits / nullif(count(*) FILTER (is_fraud_label), 0) AS rule_recall,
               count(*) FILTER (flag_{rule} AND is_flagged_fraud AND fraud_score - {weight} < 40) AS decisive_hits
        FROM scored"""
    for rule, weight in {
        "geo_anomaly": 40,
        "high_amount": 30,
        "velocity": 20,
        "merchant_abuse": 10,
    }.items()
)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions and labelled fraud for each combination of triggered rules."""
    return tuning.compute_rule_overlap(scored(spark, data_dir))


RULE_OVERLAP_SQL = f"""
    SELECT COLUMNS('^flag_'), fraud_score, count(*) AS total_txns, count(*) FILTER (is_fraud_label) AS labelled_fraud,
           count(*) FILTER (NOT is_fraud_label) AS labelled_legit,
           {total_sql("is_fraud_label")} AS labelled_fraud_amount
    FROM ({SCORED_SQL}) GROUP BY ALL"""


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall at each score threshold."""
    return tuning.sweep_score_thresholds(scored(spark, data_dir))


SCORE_THRESHOLD_SWEEP_SQL = f"""
    SELECT cut_off, count(*) FILTER (alert) AS alerts, {_POSITIVES_SQL}, {_RATIOS_SQL},
           {total_sql("is_fraud_label AND NOT alert")} AS missed_amount
    FROM (SELECT *, range::INT AS cut_off, (fraud_score >= range) IS TRUE AS alert
          FROM range(0, 101, 10) LEFT JOIN ({SCORED_SQL}) ON true)
    GROUP BY cut_off"""


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve of the high-amount rule over all candidate thresholds."""
    return tuning.compute_amount_threshold_curve(
        read_stored_transactions(spark, data_dir)
    )


AMOUNT_THRESHOLD_CURVE_SQL = """
    SELECT DISTINCT amount AS amount_limit, count(*) FILTER (is_fraud_label) OVER above AS true_positives,
           count(*) FILTER (NOT is_fraud_label) OVER above AS false_positives,
           true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
           true_positives / nullif(count(*) FILTER (is_fraud_label) OVER (), 0) AS rule_recall
    FROM stored_transactions WHERE is_fraud_label IS NOT NULL
    WINDOW above AS (ORDER BY amount GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""


def rule_set_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate rule set on the full history against the labels and the current rules' flags."""
    return tuning.backtest(
        read_stored_transactions(spark, data_dir),
        read_table(spark, data_dir, "rule_sets"),
    )


RULE_SET_BACKTEST_SQL = f"""
    WITH tried AS (
        SELECT rule_set_id, rule_set_name, is_fraud_label, is_flagged_fraud IS TRUE AS flagged_today,
               count(*) OVER (PARTITION BY rule_set_id, user_id, date_partition ORDER BY {EPOCH_SECOND_SQL}
                              RANGE velocity_seconds PRECEDING) AS recent,
               row_number() OVER (PARTITION BY rule_set_id, user_id, date_partition, merchant
                                  ORDER BY {EPOCH_SECOND_SQL}, transaction_id) AS visit,
               list_contains(risky_countries, transaction_country) AND transaction_country <> user_home_country AS geo,
               (geo_weight * geo::INT + amount_weight * (amount > high_amount)::INT
                + velocity_weight * (recent > velocity_limit)::INT
                + merchant_weight * (least(visit, merchant_rows) > merchant_limit AND amount > merchant_amount)::INT
                >= flag_score) IS TRUE AS alert
        FROM rule_sets LEFT JOIN ({SCORED_SQL}) ON true)
    SELECT rule_set_id, rule_set_name, count(*) FILTER (alert) AS alerts, {_POSITIVES_SQL}, {_FALSE_NEGATIVES_SQL},
           count(*) FILTER (alert AND NOT flagged_today) AS newly_flagged,
           count(*) FILTER (flagged_today AND NOT alert) AS no_longer_flagged
    FROM tried GROUP BY ALL"""


def search_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over the four rule weights and the score threshold, ranking candidates by F1."""
    return tuning.search_rule_weights(scored(spark, data_dir))


RULE_WEIGHT_SEARCH_SQL = f"""
    WITH tens AS (SELECT range::INT AS n FROM range(0, 101, 10)),
    candidates AS (
        SELECT a.n AS geo_weight, b.n AS amount_weight, c.n AS velocity_weight, d.n AS merchant_weight, e.n AS cut_off
        FROM tens a, tens b, tens c, tens d, tens e WHERE a.n + b.n + c.n + d.n = 100 AND e.n > 0),
    tried AS (
        SELECT candidates.*, is_fraud_label,
               (geo_weight * flag_geo_anomaly::INT + amount_weight * flag_high_amount::INT
                + velocity_weight * flag_velocity::INT + merchant_weight * flag_merchant_abuse::INT
                >= cut_off) IS TRUE AS alert
        FROM candidates LEFT JOIN ({SCORED_SQL}) ON true)
    SELECT *, rank() OVER (ORDER BY f1 DESC)::INT AS f1_rank
    FROM (SELECT *, coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0)
                        AS f1
          FROM (SELECT COLUMNS('_weight$'), cut_off, {_POSITIVES_SQL}, {_FALSE_NEGATIVES_SQL} FROM tried GROUP BY ALL))"""
