"""Queries for user behaviour analysis and fraud investigation."""

from pyspark.sql import DataFrame, SparkSession

from chargesift.analytics import behaviour, casework, disputes
from chargesift.queries.common import (
    DATED_SQL,
    EXACT_AMOUNT_SQL,
    EPOCH_SECOND_SQL,
    round_amount_sql,
    scored,
    read_stored_transactions,
    total_sql,
)
from chargesift.queries.reports import FLAGGED_COUNT_SQL
from chargesift.queries.scoring import SCORED_ACROSS_DAYS_SQL, SCORED_SQL
from chargesift.schemas import STORE_KEY
from chargesift.scratch import materialize, create_scratch_dir
from chargesift.sources.tables import create_table

_HISTORY_WINDOW_SQL = (
    "PARTITION BY user_id ORDER BY timestamp, transaction_id, date_partition"
)


def sessions_sql(source: str, time_expr: str, max_gap: int) -> str:
    """Build SQL to sessionize ``source`` by user, incrementing ``session_no`` at each gap over ``max_gap``."""
    return f"""
        SELECT *, count(*) FILTER (pause > {max_gap}) OVER (PARTITION BY user_id ORDER BY timestamp) AS session_no
        FROM (SELECT *, {time_expr} - lag({time_expr}) OVER ({_HISTORY_WINDOW_SQL}) AS pause FROM ({source}))"""


def user_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one profile per user with their typical behaviour and fraud flag history."""
    return create_table(
        casework.build_user_profiles(scored(spark, data_dir)),
        f"{create_scratch_dir(spark, 'users')}/profiles",
    )


USER_PROFILES_SQL = f"""
    SELECT user_id, count(*) AS total_txns, {FLAGGED_COUNT_SQL} AS fraud_count, count(DISTINCT date_partition) AS active_days,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen,
           max(timestamp) FILTER (is_flagged_fraud) AS last_flagged_at, median(amount) AS median_amount,
           count(DISTINCT device_id) AS device_count, count(DISTINCT transaction_country) AS country_count,
           first(merchant ORDER BY visits DESC, merchant) FILTER (merchant IS NOT NULL) AS usual_merchant
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, merchant) AS visits FROM ({SCORED_SQL})) GROUP BY ALL"""


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with the user's five preceding transactions."""
    return casework.collect_alert_evidence(scored(spark, data_dir))


ALERT_EVIDENCE_SQL = f"""
    SELECT date_partition, transaction_id, user_id, fraud_score,
           coalesce(string_agg(transaction_id, ',') OVER previous, '') AS previous_ids,
           count(*) OVER previous AS previous_count, {total_sql(over="previous")} AS previous_amount,
           max(timestamp) OVER previous AS previous_at
    FROM ({SCORED_SQL}) WINDOW previous AS ({_HISTORY_WINDOW_SQL} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY is_flagged_fraud"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 20 rows per day and score, with sampling weights."""
    columns = [*STORE_KEY, "user_id", "timestamp", "amount", "fraud_score"]
    return casework.sample_for_review(
        materialize(scored(spark, data_dir).select(columns))
    )


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's velocity-flagged transactions into bursts."""
    return behaviour.detect_velocity_bursts(read_stored_transactions(spark, data_dir))


VELOCITY_BURSTS_SQL = f"""
    SELECT user_id, min(timestamp) AS burst_start, max(timestamp) AS burst_end, count(*) AS txn_count,
           max(txn_count_10min) AS peak_count, {total_sql()} AS total_amount
    FROM ({sessions_sql(f"FROM ({SCORED_ACROSS_DAYS_SQL}) WHERE flag_velocity", EPOCH_SECOND_SQL, 600)})
    GROUP BY user_id, session_no"""


def long_horizon_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rolling 1-hour and 24-hour counts and spend, plus 1-hour distinct merchants."""
    return behaviour.compute_long_window_velocity(
        read_stored_transactions(spark, data_dir)
    )


LONG_HORIZON_VELOCITY_SQL = f"""
    SELECT date_partition, transaction_id, user_id,
           count(*) OVER last_hour AS txn_count_1h, {total_sql(over="last_hour")} AS amount_1h,
           count(DISTINCT merchant) OVER last_hour AS merchants_1h,
           count(*) OVER last_day AS txn_count_24h, {total_sql(over="last_day")} AS amount_24h
    FROM ({DATED_SQL})
    WINDOW last_hour AS (PARTITION BY user_id ORDER BY {EPOCH_SECOND_SQL} RANGE 3600 PRECEDING),
           last_day AS (PARTITION BY user_id ORDER BY {EPOCH_SECOND_SQL} RANGE 86400 PRECEDING)"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect amounts more than three standard deviations above the user's mean over prior days."""
    return behaviour.detect_amount_outliers(read_stored_transactions(spark, data_dir))


AMOUNT_OUTLIERS_SQL = f"""
    SELECT date_partition, transaction_id, user_id, amount, count(*) OVER earlier AS history_txns,
           avg(amount) OVER earlier AS history_mean, stddev_samp(amount) OVER earlier AS history_stddev,
           (amount - history_mean) / nullif(history_stddev, 0) AS z_score
    FROM ({DATED_SQL})
    WINDOW earlier AS (PARTITION BY user_id ORDER BY date_partition GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY history_txns >= 5 AND history_stddev >= 0.01 AND z_score > 3"""


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users who transact in two different countries within an hour."""
    return behaviour.detect_rapid_country_changes(
        read_stored_transactions(spark, data_dir)
    )


COUNTRY_HOPS_SQL = f"""
    SELECT date_partition, transaction_id, user_id, transaction_country,
           lag(transaction_id) OVER history AS previous_transaction_id,
           lag(transaction_country) OVER history AS previous_country,
           {EPOCH_SECOND_SQL} - lag({EPOCH_SECOND_SQL}) OVER history AS gap_seconds
    FROM ({DATED_SQL}) WHERE transaction_country IS NOT NULL WINDOW history AS ({_HISTORY_WINDOW_SQL})
    QUALIFY previous_country <> transaction_country AND gap_seconds <= 3600"""


def new_device_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible account takeovers: an existing user's first use of a new device, with first-hour spend."""
    return behaviour.detect_new_device_usage(read_stored_transactions(spark, data_dir))


NEW_DEVICE_USE_SQL = f"""
    SELECT user_id, device_id, first_used_at,
           rank() OVER (PARTITION BY user_id ORDER BY first_used_at) - 1 AS known_devices,
           rank() OVER (PARTITION BY device_id ORDER BY first_used_at) - 1 AS earlier_users,
           count(*) AS first_hour_txns, {total_sql()} AS first_hour_amount
    FROM (SELECT *, min(timestamp) OVER (PARTITION BY user_id, device_id) AS first_used_at
          FROM ({DATED_SQL}) WHERE device_id IS NOT NULL)
    WHERE timestamp <= first_used_at + INTERVAL 1 HOUR
    GROUP BY user_id, device_id, first_used_at QUALIFY known_devices > 0"""


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large charges that follow several small ones on the same card within ten minutes."""
    return behaviour.detect_card_testing(read_stored_transactions(spark, data_dir))


CARD_TESTING_SQL = f"""
    SELECT date_partition, transaction_id, user_id, card_last4, amount,
           count(*) FILTER (amount > 0 AND amount < 5) OVER just_before AS probe_count,
           min(timestamp) FILTER (amount > 0 AND amount < 5) OVER just_before AS first_probe_at
    FROM ({DATED_SQL}) WHERE card_last4 IS NOT NULL
    WINDOW just_before AS (
        PARTITION BY user_id, card_last4 ORDER BY {EPOCH_SECOND_SQL} RANGE BETWEEN 600 PRECEDING AND 1 PRECEDING)
    QUALIFY amount > 500 AND probe_count >= 3"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect charges repeated within ten minutes under a new transaction ID, which deduplication misses."""
    return disputes.detect_duplicate_charges(read_stored_transactions(spark, data_dir))


DOUBLE_CHARGES_SQL = f"""
    SELECT date_partition, transaction_id, user_id, card_last4, merchant, amount,
           lag(transaction_id) OVER repeats AS previous_transaction_id,
           {EPOCH_SECOND_SQL} - lag({EPOCH_SECOND_SQL}) OVER repeats AS gap_seconds
    FROM ({DATED_SQL}) WHERE amount > 0 AND card_last4 IS NOT NULL AND merchant IS NOT NULL
    WINDOW repeats AS (
        PARTITION BY user_id, card_last4, merchant, amount ORDER BY timestamp, transaction_id, date_partition)
    QUALIFY previous_transaction_id <> transaction_id AND gap_seconds <= 600"""


def uncovered_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect refunds that exceed the user's prior net spend at the merchant."""
    return disputes.detect_excess_refunds(read_stored_transactions(spark, data_dir))


UNCOVERED_REFUNDS_SQL = f"""
    SELECT date_partition, transaction_id, user_id, merchant, amount, {round_amount_sql("paid")} AS prior_balance,
           {round_amount_sql("refund - greatest(paid, 0)")} AS uncovered_amount, earlier_purchases,
           date_partition - (SELECT min(date_partition) FROM ({DATED_SQL})) AS history_days
    FROM (SELECT *, -{EXACT_AMOUNT_SQL} AS refund, coalesce(sum({EXACT_AMOUNT_SQL}) OVER earlier, 0) AS paid,
                 count(*) FILTER (amount > 0) OVER earlier AS earlier_purchases
          FROM ({DATED_SQL}) WHERE merchant IS NOT NULL
          WINDOW earlier AS (PARTITION BY user_id, merchant ORDER BY timestamp, transaction_id, date_partition
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    WHERE refund > greatest(paid, 0)"""


def detection_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defrauded user's delay from first fraud to first alert, and the losses in that period."""
    return casework.compute_detection_delays(scored(spark, data_dir))


DETECTION_DELAYS_SQL = f"""
    WITH onsets AS (
        SELECT *, min(timestamp) FILTER (is_fraud_label) OVER (PARTITION BY user_id) AS first_fraud_at
        FROM ({SCORED_SQL})),
    alerts AS (
        SELECT *, min(timestamp) FILTER (is_flagged_fraud AND timestamp >= first_fraud_at)
                      OVER (PARTITION BY user_id) AS first_alert_at,
               (timestamp < first_alert_at) IS NOT FALSE AS is_missed
        FROM onsets)
    SELECT user_id, first_fraud_at, first_alert_at, count(*) AS fraud_txns, {total_sql()} AS fraud_amount,
           count(*) FILTER (is_missed) AS missed_txns, {total_sql("is_missed")} AS missed_amount,
           epoch(date_trunc('second', first_alert_at) - date_trunc('second', first_fraud_at))::BIGINT AS delay_seconds
    FROM alerts WHERE is_fraud_label GROUP BY user_id, first_fraud_at, first_alert_at"""
