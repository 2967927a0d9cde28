"""Reporting and trend queries over the scored transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from chargesift.analytics import reports, trends
from chargesift.analytics.sql_reports import run_report
from chargesift.plans import runs
from chargesift.plans.stages import upsert_scores
from chargesift.queries.cleaning import deduplicate_sql
from chargesift.queries.common import (
    EXACT_AMOUNT_SQL,
    round_amount_sql,
    create_empty_stores,
    quotient_sql,
    scored,
    read_stored_transactions,
    total_sql,
    unregistering,
    generate_unique_table_name,
)
from chargesift.queries.ingest import (
    CSV_ROWS_SQL,
    IS_VALID_SQL,
    JSON_ROWS_SQL,
    restore_raw_zone,
)
from chargesift.queries.scoring import SCORED_SQL, get_dates_from_latest_day, scores_sql
from chargesift.scratch import materialize, create_scratch_dir
from chargesift.sources.catalog import register_store
from chargesift.sources.tables import create_table

FLAGGED_COUNT_SQL = "count(*) FILTER (is_flagged_fraud)"
_RATE_SQL = quotient_sql(f"100 * {FLAGGED_COUNT_SQL}", "count(*)")
_VOLUME_SQL = f"""
    count(*) AS total_txns, {FLAGGED_COUNT_SQL} AS fraud_count, {_RATE_SQL} AS fraud_rate_pct,
    {total_sql()} AS total_amount, {total_sql("is_flagged_fraud")} AS fraud_amount"""


def daily_summary_sql(source: str) -> str:
    """Build the SQL for the daily summary of the scored rows in ``source``."""
    return f"SELECT date_partition, {_VOLUME_SQL} FROM ({source}) GROUP BY ALL ORDER BY date_partition DESC"


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts, flagged counts and amounts by day, most recent first."""
    return reports.daily_summary(scored(spark, data_dir))


DAILY_SUMMARY_SQL = daily_summary_sql(SCORED_SQL)


def high_value_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged transactions above 5000, ordered by amount descending."""
    return reports.high_value_flagged(scored(spark, data_dir))


HIGH_VALUE_FLAGGED_SQL = f"""
    SELECT transaction_id, user_id, timestamp, amount, merchant, COLUMNS('_country$'), fraud_score, COLUMNS('^flag_')
    FROM ({SCORED_SQL}) WHERE is_flagged_fraud AND amount > 5000 ORDER BY amount DESC, transaction_id"""


def top_flagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by flagged transaction count."""
    return reports.top_flagged_users(scored(spark, data_dir))


TOP_FLAGGED_USERS_SQL = f"""
    SELECT user_id, count(*) AS total_txns, {FLAGGED_COUNT_SQL} AS fraud_count, {total_sql()} AS total_spent,
           {total_sql("is_flagged_fraud")} AS fraud_amount, max(fraud_score) AS max_fraud_score
    FROM ({SCORED_SQL}) GROUP BY ALL HAVING fraud_count > 0 ORDER BY fraud_count DESC, user_id LIMIT 10"""


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flagged count and average amount per merchant, ordered by flagged count descending."""
    return reports.merchant_summary(scored(spark, data_dir))


MERCHANT_SUMMARY_SQL = f"""
    SELECT merchant, count(*) AS total_txns, {FLAGGED_COUNT_SQL} AS fraud_count, {_RATE_SQL} AS fraud_rate_pct,
           {quotient_sql(f"sum({EXACT_AMOUNT_SQL})", "count(*)")} AS avg_txn_amount
    FROM ({SCORED_SQL}) GROUP BY ALL ORDER BY fraud_count DESC, merchant NULLS FIRST"""


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flag rate and amount at risk per transaction country, ordered by rate descending."""
    return reports.country_summary(scored(spark, data_dir))


COUNTRY_SUMMARY_SQL = f"""
    SELECT transaction_country, count(*) AS total_txns, {FLAGGED_COUNT_SQL} AS flagged_count, {_RATE_SQL} AS fraud_rate_pct,
           {total_sql("is_flagged_fraud")} AS at_risk_amount
    FROM ({SCORED_SQL}) GROUP BY ALL ORDER BY fraud_rate_pct DESC, transaction_country NULLS FIRST"""


def registered_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the scored store as a table, then add its latest partition and run the SQL report for the last week."""
    history_df = read_stored_transactions(spark, data_dir).filter(
        "timestamp IS NOT NULL"
    )
    store = create_empty_stores(spark).scored
    start_date, end_date = get_dates_from_latest_day(
        history_df, 1 - trends.DAYS_PER_WEEK, 0
    )
    upsert_scores(history_df.filter(col("date_partition") < end_date), store)
    table = register_store(store, generate_unique_table_name("scored"))
    with unregistering(table):
        upsert_scores(history_df.filter(col("date_partition") == end_date), store)
        table.refresh()
        report_df = materialize(
            run_report(spark, "daily_summary", table.name, start_date, end_date)
        )
    return report_df.orderBy(desc("date_partition"))


LAST_WEEK_SUMMARY_SQL = f"""
    FROM ({DAILY_SUMMARY_SQL}) QUALIFY max(date_partition) OVER () - date_partition < 7
    ORDER BY date_partition DESC"""


def files_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: load JSON and CSV files into both stores, then run the daily report on a catalog table."""
    stores = create_empty_stores(spark)
    runs.reload(restore_raw_zone(spark, data_dir, "json", "csv"), stores)
    table = register_store(stores.scored, generate_unique_table_name("scored"))
    with unregistering(table):
        return materialize(run_report(spark, "daily_summary", table.name)).orderBy(
            desc("date_partition")
        )


_VALID_FILE_ROWS_SQL = f"""
    SELECT *, timestamp::DATE AS date_partition
    FROM (({JSON_ROWS_SQL}) UNION ALL ({CSV_ROWS_SQL})) WHERE {IS_VALID_SQL}"""
FILES_DAILY_SUMMARY_SQL = daily_summary_sql(
    scores_sql(deduplicate_sql("transaction_id", _VALID_FILE_ROWS_SQL))
)


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts, flagged counts and amounts by day and UTC hour."""
    return reports.hourly_summary(scored(spark, data_dir))


HOURLY_SUMMARY_SQL = f"""
    SELECT date_partition, hour(timestamp)::INT AS hour_partition, {_VOLUME_SQL} FROM ({SCORED_SQL}) GROUP BY ALL"""


def top_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by flagged transaction count for each day."""
    return reports.get_top_users_per_day(scored(spark, data_dir))


TOP_USERS_PER_DAY_SQL = f"""
    SELECT date_partition,
           row_number() OVER (PARTITION BY date_partition ORDER BY count(*) DESC, user_id)::INT AS day_rank,
           user_id, count(*) AS fraud_count, {total_sql()} AS fraud_amount, max(fraud_score) AS max_fraud_score
    FROM ({SCORED_SQL}) WHERE is_flagged_fraud GROUP BY date_partition, user_id QUALIFY day_rank <= 10"""


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube over day, merchant and country as a single dashboard table."""
    return create_table(
        reports.risk_cube(scored(spark, data_dir)),
        f"{create_scratch_dir(spark, 'cube')}/risk_cube",
    )


RISK_CUBE_SQL = f"""
    SELECT grouping(date_partition, merchant, transaction_country)::INT AS rolled_up,
           date_partition, merchant, transaction_country, count(*) AS total_txns, {FLAGGED_COUNT_SQL} AS fraud_count,
           count(DISTINCT user_id) FILTER (is_flagged_fraud) AS flagged_users,
           {total_sql("is_flagged_fraud")} AS fraud_amount
    FROM ({SCORED_SQL}) GROUP BY CUBE (date_partition, merchant, transaction_country) HAVING total_txns > 0"""


def country_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's rolling 7-day flag rate and day-over-day change in flagged count."""
    return trends.compute_country_daily_trend(scored(spark, data_dir))


COUNTRY_DAILY_TREND_SQL = f"""
    SELECT * EXCLUDE (flagged_amount),
           (fraud_count - sum(fraud_count) OVER yesterday)::BIGINT AS fraud_count_change,
           {quotient_sql("100 * sum(fraud_count) OVER this_week", "sum(total_txns) OVER this_week")} AS rate_7d_pct,
           {round_amount_sql("sum(flagged_amount) OVER so_far")} AS running_fraud_amount
    FROM (SELECT transaction_country, date_partition, count(*) AS total_txns, {FLAGGED_COUNT_SQL} AS fraud_count,
                 sum({EXACT_AMOUNT_SQL}) FILTER (is_flagged_fraud) AS flagged_amount
          FROM ({SCORED_SQL}) GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY transaction_country ORDER BY date_partition),
           this_week AS (so_far RANGE INTERVAL 6 DAYS PRECEDING),
           yesterday AS (so_far RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def merchant_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a merchant's flagged count spikes above its daily average for the prior week."""
    return trends.detect_merchant_spikes(scored(spark, data_dir))


MERCHANT_SPIKE_DAYS_SQL = f"""
    WITH daily AS (
        SELECT merchant, date_partition, count(*) AS fraud_count, count(DISTINCT user_id) AS flagged_users
        FROM ({SCORED_SQL}) WHERE is_flagged_fraud AND merchant IS NOT NULL GROUP BY ALL)
    SELECT merchant, date_partition, fraud_count, prior_week_count, flagged_users
    FROM daily, LATERAL (
        SELECT coalesce(sum(prior.fraud_count), 0)::BIGINT AS prior_week_count FROM daily AS prior
        WHERE prior.merchant = daily.merchant AND daily.date_partition - prior.date_partition BETWEEN 1 AND 7)
    WHERE fraud_count >= 3 AND 7 * fraud_count > 3 * prior_week_count"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each day's scores against the prior week."""
    return trends.compute_score_drift(scored(spark, data_dir))


SCORE_DRIFT_SQL = f"""
    WITH scores AS (SELECT date_partition AS scored_on, coalesce(fraud_score, -10) AS score FROM ({SCORED_SQL})),
    bins AS (
        SELECT date_partition, bin,
               count(*) FILTER (scored_on = date_partition) AS total_txns,
               count(*) FILTER (scored_on < date_partition) AS baseline_txns,
               (count(*) FILTER (scored_on = date_partition AND score = bin) + 1) / (total_txns + 12) AS p,
               (count(*) FILTER (scored_on < date_partition AND score = bin) + 1) / (baseline_txns + 12) AS q
        FROM (SELECT DISTINCT scored_on AS date_partition, unnest(range(-10, 101, 10)) AS bin FROM scores)
        JOIN scores ON scored_on BETWEEN date_partition - 7 AND date_partition
        GROUP BY date_partition, bin)
    SELECT date_partition, total_txns, baseline_txns,
           CASE WHEN baseline_txns > 0 THEN sum((p - q) * ln(p / q)) END AS stability_index
    FROM bins GROUP BY date_partition, total_txns, baseline_txns"""
