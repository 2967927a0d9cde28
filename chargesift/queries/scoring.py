"""Batch scoring jobs and rule variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_date, date_add

from chargesift.operators.cleaning import has_event_time
from chargesift.operators.listings import with_listed_geo_anomaly
from chargesift.operators.scoring import SCORE_COLUMNS, score
from chargesift.plans import runs
from chargesift.queries.cleaning import CLEANED_SQL, MERGED_SQL, merged_sql
from chargesift.queries.common import (
    DATED_SQL,
    EPOCH_SECOND_SQL,
    STORED_SQL,
    create_empty_stores,
    read_raw_transactions,
    read_stored_transactions,
    create_stores_with_history,
)
from chargesift.schemas import STORE_KEY
from chargesift.scratch import create_scratch_dir
from chargesift.sources import raw_zone
from chargesift.sources.tables import read_table

_GEO_SQL = "transaction_country IN ('NG', 'RU', 'BR', 'KP') AND transaction_country <> user_home_country"
LATEST_DAY_SQL = "(SELECT max(date_partition) FROM stored_transactions)"


def scores_sql(
    source: str, scope: str = "user_id, date_partition", geo: str = _GEO_SQL
) -> str:
    """Build the SQL that scores ``source`` with the standard rules, partitioning windows by ``scope``.

    Rows with a null timestamp or date are excluded.
    """
    return f"""
        SELECT * EXCLUDE (recent, visit),
               {geo} AS flag_geo_anomaly, amount > 3000 AS flag_high_amount,
               recent AS txn_count_10min, recent > 5 AS flag_velocity,
               least(visit, 6) AS merchant_repeat_count, visit > 3 AND amount > 500 AS flag_merchant_abuse,
               40 * flag_geo_anomaly::INT + 30 * flag_high_amount::INT
                   + 20 * flag_velocity::INT + 10 * flag_merchant_abuse::INT AS fraud_score,
               fraud_score >= 40 AS is_flagged_fraud
        FROM (SELECT *,
                     count(*) OVER (PARTITION BY {scope} ORDER BY {EPOCH_SECOND_SQL} RANGE 600 PRECEDING) AS recent,
                     row_number() OVER (PARTITION BY {scope}, merchant
                                        ORDER BY {EPOCH_SECOND_SQL}, transaction_id, date_partition) AS visit
              FROM ({source}) WHERE timestamp IS NOT NULL AND date_partition IS NOT NULL)"""


def get_dates_from_latest_day(history_df: DataFrame, *day_offsets: int) -> list[str]:
    """Return the dates at the given offsets from the latest date partition, or from today if there is none."""
    latest_date = coalesce(F.max("date_partition"), current_date())
    return list(
        history_df.agg(
            *[date_add(latest_date, offset).cast("string") for offset in day_offsets]
        ).first()
    )


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all date partitions into a scored store, adding four rule flags, a weighted score and a fraud flag."""
    stores = create_empty_stores(spark)
    runs.score_table(read_stored_transactions(spark, data_dir), stores)
    return stores.scored.read()


SCORED_SQL = scores_sql(STORED_SQL)


def score_run_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the latest stored date and the next date, which has no rows and writes none."""
    stores = create_stores_with_history(spark, data_dir, with_scores=False)
    for run_date in get_dates_from_latest_day(
        read_stored_transactions(spark, data_dir), 0, 1
    ):
        runs.score_day(stores, run_date)
    return stores.scored.read()


LATEST_DAY_SCORED_SQL = (
    f"SELECT * FROM ({SCORED_SQL}) WHERE date_partition = {LATEST_DAY_SQL}"
)


def merge_scored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads into the history and rescore only the affected date partitions."""
    stores = create_stores_with_history(spark, data_dir)
    runs.clean_and_score(read_raw_transactions(spark, data_dir), stores)
    return stores.scored.read()


MERGED_SCORED_SQL = scores_sql(MERGED_SQL)


def batch_clean_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploads to the raw zone and reload both stores from those files."""
    raw_zone_dir = create_scratch_dir(spark, "zone")
    stores = create_empty_stores(spark)
    raw_zone.write_landed(
        read_raw_transactions(spark, data_dir), raw_zone_dir, compressed=True
    )
    runs.reload(raw_zone_dir, stores, formats=["json"])
    return stores.scored.read()


RELOADED_SQL = scores_sql(CLEANED_SQL)


def backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the partitions from two days before through one day after the latest stored date."""
    stores = create_stores_with_history(spark, data_dir)
    runs.backfill(
        read_raw_transactions(spark, data_dir),
        stores,
        *get_dates_from_latest_day(read_stored_transactions(spark, data_dir), -2, 1),
    )
    return stores.scored.read()


BACKFILLED_SQL = scores_sql(
    merged_sql(
        STORED_SQL,
        f"FROM ({CLEANED_SQL}) WHERE date_partition - {LATEST_DAY_SQL} BETWEEN -2 AND 1",
    )
)


def score_across_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with windows over each user's full history, so bursts that span midnight are not split."""
    scored_df = score(read_stored_transactions(spark, data_dir), across_days=True)
    return scored_df.select(
        *STORE_KEY, "user_id", "timestamp", "amount", *SCORE_COLUMNS
    )


SCORED_ACROSS_DAYS_SQL = f"""
    SELECT date_partition, transaction_id, user_id, timestamp, amount, {", ".join(SCORE_COLUMNS)}
    FROM ({scores_sql(STORED_SQL, scope="user_id")})"""


def score_nulls_as_false(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a null geo flag treated as false, so a missing country doesn't mask the other three rules."""
    scored_df = score(
        read_stored_transactions(spark, data_dir), unknown_geo_as_false=True
    )
    return scored_df.select(*STORE_KEY, "user_id", *SCORE_COLUMNS, "geo_unknown")


SCORED_WITHOUT_NULLS_SQL = f"""
    SELECT date_partition, transaction_id, user_id, {", ".join(SCORE_COLUMNS)}, ({_GEO_SQL}) IS NULL AS geo_unknown
    FROM ({scores_sql(STORED_SQL, geo=f"({_GEO_SQL}) IS TRUE")})"""


def geo_anomaly_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the geo rule using the high-risk country list in effect on each transaction's date."""
    dated_df = (
        read_stored_transactions(spark, data_dir)
        .filter(has_event_time())
        .select(*STORE_KEY, "transaction_country", "user_home_country")
    )
    return with_listed_geo_anomaly(
        dated_df, read_table(spark, data_dir, "risk_listings")
    )


def listed_sql(source: str) -> str:
    """Build the SQL that adds the geo flag to ``source`` using a point-in-time lookup in ``risk_listings``."""
    return f"""
        SELECT *, is_listed AND transaction_country <> user_home_country AS flag_geo_anomaly
        FROM (SELECT *, CASE WHEN transaction_country IS NOT NULL THEN EXISTS (
                  FROM risk_listings WHERE country = transaction_country
                  AND (listed_from <= date_partition) IS NOT FALSE AND (date_partition < listed_until) IS NOT FALSE
              ) END AS is_listed FROM ({source}))"""


LISTED_GEO_ANOMALY_SQL = f"""
    SELECT date_partition, transaction_id, transaction_country, user_home_country, is_listed, flag_geo_anomaly
    FROM ({listed_sql(DATED_SQL)})"""
