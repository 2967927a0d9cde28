"""Approximate aggregations based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from chargesift.analytics import sketches
from chargesift.queries.common import read_raw_transactions, read_stored_transactions
from chargesift.scratch import create_scratch_dir
from chargesift.sources.day_store import DayStore


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches to a store, then read them back to estimate daily and weekly distinct counts."""
    daily_sketches_df = sketches.build_activity_sketches(
        read_stored_transactions(spark, data_dir)
    )
    store = DayStore(
        spark, create_scratch_dir(spark, "sketches"), daily_sketches_df.schema
    )
    store.replace_days_as_arranged(daily_sketches_df)
    return sketches.estimate_distinct_counts(store.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per merchant, as a basis for setting thresholds."""
    return sketches.estimate_amount_quantiles(read_stored_transactions(spark, data_dir))


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, devices and IP addresses that each account for more than 0.2% of raw rows."""
    return sketches.find_heavy_hitters(read_raw_transactions(spark, data_dir))


HEAVY_HITTERS_SQL = """
    SELECT field_name, field_value, count(*) AS row_estimate
    FROM (UNPIVOT raw_transactions ON user_id, device_id, ip_address INTO NAME field_name VALUE field_value)
    GROUP BY ALL HAVING 500 * row_estimate > (SELECT count(*) FROM raw_transactions)"""
