"""The five standard reports as Spark SQL, for use against a registered scored table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargesift.analytics.reports import HIGH_VALUE_AMOUNT, TOP_USERS
from chargesift.functions.money import mean_amount_sql, percent_sql, total_amount_sql

_FILTERED_SOURCE_SQL = "IDENTIFIER(:table) WHERE date_partition BETWEEN date(:first_day) AND date(:last_day)"
_FLAGGED_COUNT_SQL = "count_if(is_flagged_fraud)"
_TOTAL_AMOUNT_SQL = total_amount_sql()
_FLAGGED_AMOUNT_SQL = total_amount_sql("is_flagged_fraud")
_FLAG_RATE_SQL = percent_sql(_FLAGGED_COUNT_SQL, "count(*)")
_MEAN_AMOUNT_SQL = mean_amount_sql()

REPORTS = {
    "daily_summary": f"""
        SELECT date_partition, count(*) AS total_txns, {_FLAGGED_COUNT_SQL} AS fraud_count, {_FLAG_RATE_SQL} AS fraud_rate_pct,
               {_TOTAL_AMOUNT_SQL} AS total_amount, {_FLAGGED_AMOUNT_SQL} AS fraud_amount
        FROM {_FILTERED_SOURCE_SQL} GROUP BY ALL ORDER BY date_partition DESC""",
    "high_value_flagged": f"""
        SELECT transaction_id, user_id, timestamp, amount, merchant, transaction_country, user_home_country,
               fraud_score, flag_geo_anomaly, flag_high_amount, flag_velocity, flag_merchant_abuse
        FROM {_FILTERED_SOURCE_SQL} AND is_flagged_fraud AND amount > {HIGH_VALUE_AMOUNT}D
        ORDER BY amount DESC, transaction_id""",
    "top_flagged_users": f"""
        SELECT user_id, count(*) AS total_txns, {_FLAGGED_COUNT_SQL} AS fraud_count, {_TOTAL_AMOUNT_SQL} AS total_spent,
               {_FLAGGED_AMOUNT_SQL} AS fraud_amount, max(fraud_score) AS max_fraud_score
        FROM {_FILTERED_SOURCE_SQL} GROUP BY user_id HAVING fraud_count > 0
        ORDER BY fraud_count DESC, user_id LIMIT {TOP_USERS}""",
    "merchant_summary": f"""
        SELECT merchant, count(*) AS total_txns, {_FLAGGED_COUNT_SQL} AS fraud_count, {_FLAG_RATE_SQL} AS fraud_rate_pct,
               {_MEAN_AMOUNT_SQL} AS avg_txn_amount
        FROM {_FILTERED_SOURCE_SQL} GROUP BY ALL ORDER BY fraud_count DESC, merchant""",
    "country_summary": f"""
        SELECT transaction_country, count(*) AS total_txns, {_FLAGGED_COUNT_SQL} AS flagged_count, {_FLAG_RATE_SQL} AS fraud_rate_pct,
               {_FLAGGED_AMOUNT_SQL} AS at_risk_amount
        FROM {_FILTERED_SOURCE_SQL} GROUP BY ALL ORDER BY fraud_rate_pct DESC, transaction_country""",
}


def run_report(
    spark: SparkSession,
    report_name: str,
    table: str,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> DataFrame:
    """Run one of :data:`REPORTS` on a named table. Partitions outside the date range are pruned."""
    date_bounds = {
        "first_day": str(first_day or "-99999-01-01"),
        "last_day": str(last_day or "+99999-12-31"),
    }
    return spark.sql(REPORTS[report_name], args={"table": table, **date_bounds})
