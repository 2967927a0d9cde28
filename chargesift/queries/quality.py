"""Data quality checks for raw uploads and the cleaned store."""

from pyspark.sql import DataFrame, SparkSession

from chargesift.analytics import quality
from chargesift.plans import audit, runs
from chargesift.queries.cleaning import CLEANED_SQL, MERGED_SQL
from chargesift.queries.common import (
    STORED_SQL,
    read_raw_transactions,
    read_stored_transactions,
    create_stores_with_history,
    total_sql,
)
from chargesift.queries.ingest import (
    FIELDS_SQL,
    IS_VALID_SQL,
    TYPED_ROWS_SQL,
    VALID_ROWS_SQL,
    upload_lines_sql,
)
from chargesift.queries.scoring import MERGED_SCORED_SQL, SCORED_SQL, scores_sql
from chargesift.schemas import TRANSACTION_FIELDS
from chargesift.scratch import create_scratch_dir
from chargesift.sources.tables import append_to_table, read_table


def discover_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and types observed in the landed JSON."""
    return quality.profile_json_fields(read_table(spark, data_dir, "landed_lines"))


JSON_FIELDS_SQL = f"""
    SELECT member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(member.type)
                ELSE 'number' END AS json_type,
           count(*) AS line_count, count(DISTINCT object_key) AS file_count,
           member.key IN {tuple(TRANSACTION_FIELDS)} AS is_expected
    FROM ({upload_lines_sql("json")}), json_each(TRY_CAST(line_text AS JSON)) AS member
    WHERE json_type(TRY_CAST(line_text AS JSON)) = 'OBJECT' GROUP BY ALL"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length of each raw field per upload date."""
    return quality.profile_columns(read_raw_transactions(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT year, month, day, '{name}' AS field_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
               count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_length
        FROM raw_transactions GROUP BY ALL""" for name in TRANSACTION_FIELDS
)


def clean_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each upload's counts of read, rejected, duplicate and loaded rows to a metrics table."""
    return append_to_table(
        quality.compute_upload_metrics(read_raw_transactions(spark, data_dir)),
        create_scratch_dir(spark, "metrics"),
    )


UPLOAD_METRICS_SQL = f"""
    SELECT batch_id, count(*) AS rows_read, count(*) FILTER (NOT is_valid) AS rows_invalid,
           count(*) FILTER (is_valid AND copy_no > 1) AS rows_duplicate,
           count(*) FILTER (is_valid AND copy_no = 1) AS rows_loaded,
           count(*) FILTER (is_valid AND copy_no = 1 AND timestamp IS NULL) AS rows_undated,
           count(DISTINCT date_partition) FILTER (is_valid AND copy_no = 1) AS days_touched
    FROM (SELECT *, {IS_VALID_SQL} AS is_valid,
                 row_number() OVER (PARTITION BY batch_id, transaction_id, is_valid ORDER BY timestamp DESC) AS copy_no
          FROM ({TYPED_ROWS_SQL}))
    GROUP BY ALL"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions in the uploads and list their conflicting fields."""
    return quality.find_duplicate_conflicts(read_raw_transactions(spark, data_dir))


DUPLICATE_CONFLICTS_SQL = f"""
    SELECT transaction_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
           count(DISTINCT ({FIELDS_SQL})) AS versions,
           concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in TRANSACTION_FIELDS)})
               AS differing_fields
    FROM ({VALID_ROWS_SQL}) GROUP BY transaction_id HAVING copies > 1"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by arrival delay in days, which shows how far back a run rewrites partitions."""
    return quality.count_late_arrivals(read_raw_transactions(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY upload_date) AS share_of_upload
    FROM (SELECT CASE WHEN (length(year), length(month), length(day)) = (4, 2, 2)
                      THEN TRY_CAST(concat_ws('-', year, month, day) AS DATE) END AS upload_date,
                 (upload_date - date_partition)::INT AS days_late, count(*) AS row_count, {total_sql()} AS total_amount
          FROM ({VALID_ROWS_SQL}) GROUP BY ALL)"""


def day_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each calendar day has stored rows, to find days that need a backfill."""
    return quality.compute_daily_coverage(read_stored_transactions(spark, data_dir))


DAY_PRESENCE_SQL = """
    SELECT date_partition, count(transaction_id) AS row_count, row_count > 0 AS has_data
    FROM (SELECT unnest(generate_series(min(date_partition), max(date_partition), INTERVAL 1 DAY))::DATE
                     AS date_partition
          FROM stored_transactions)
    LEFT JOIN stored_transactions USING (date_partition) GROUP BY date_partition"""


def cross_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions duplicated across date partitions, which the per-partition merge does not remove."""
    return quality.find_cross_day_duplicates(read_stored_transactions(spark, data_dir))


CROSS_DAY_DUPLICATES_SQL = f"""
    SELECT transaction_id, count(*) AS day_count, min(date_partition) AS first_day, max(date_partition) AS last_day,
           max(amount) FILTER (is_last) AS latest_amount, {total_sql("NOT is_last")} AS excess_amount
    FROM (SELECT *, date_partition = max(date_partition) OVER (PARTITION BY transaction_id) AS is_last
          FROM stored_transactions WHERE date_partition IS NOT NULL)
    GROUP BY ALL HAVING day_count > 1"""


def raw_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge by counting the rows it would insert, update or leave unchanged per date partition."""
    return quality.preview_merge(
        read_stored_transactions(spark, data_dir),
        read_raw_transactions(spark, data_dir),
    )


def _keyed_sql(source: str, alias: str) -> str:
    return f"(SELECT (date_partition, transaction_id) AS id, ({FIELDS_SQL}) AS {alias} FROM ({source}))"


MERGE_PREVIEW_SQL = f"""
    SELECT id[1] AS date_partition, count(*) FILTER (kept IS NULL) AS inserted,
           count(*) FILTER (sent IS NULL) AS untouched,
           count(*) FILTER (kept IS NOT DISTINCT FROM sent) AS identical,
           count(*) FILTER (kept IS NOT NULL AND winner IS DISTINCT FROM kept) AS replaced,
           count(*) FILTER (sent IS NOT NULL AND winner IS DISTINCT FROM sent) AS outdated
    FROM {_keyed_sql(MERGED_SQL, "winner")}
    LEFT JOIN {_keyed_sql(STORED_SQL, "kept")} USING (id) LEFT JOIN {_keyed_sql(CLEANED_SQL, "sent")} USING (id)
    GROUP BY ALL"""


def late_row_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously scored transactions whose counts, score or flag would change after merging the uploads."""
    return quality.preview_score_changes(
        read_stored_transactions(spark, data_dir),
        read_raw_transactions(spark, data_dir),
    )


SCORE_CHANGES_SQL = f"""
    SELECT date_partition, transaction_id,
           was.txn_count_10min AS old_txn_count_10min, now.txn_count_10min AS new_txn_count_10min,
           was.merchant_repeat_count AS old_merchant_repeat_count,
           now.merchant_repeat_count AS new_merchant_repeat_count,
           was.fraud_score AS old_fraud_score, now.fraud_score AS new_fraud_score,
           CASE WHEN now.is_flagged_fraud AND was.is_flagged_fraud IS NOT TRUE THEN 'raised'
                WHEN was.is_flagged_fraud AND now.is_flagged_fraud IS NOT TRUE THEN 'cleared'
                ELSE 'none' END AS flag_change
    FROM ({SCORED_SQL}) AS was JOIN ({MERGED_SCORED_SQL}) AS now USING (date_partition, transaction_id)
    WHERE was.txn_count_10min <> now.txn_count_10min OR was.merchant_repeat_count <> now.merchant_repeat_count
       OR was.fraud_score IS DISTINCT FROM now.fraud_score"""


def scored_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the staleness of each scored partition after the uploads are cleaned but before they are scored."""
    stores = create_stores_with_history(spark, data_dir)
    runs.clean_only(read_raw_transactions(spark, data_dir), stores)
    return audit.compare_stores(stores)


STORE_COMPARISON_SQL = f"""
    SELECT id[1] AS date_partition, count(*) FILTER (cleaned IS NOT DISTINCT FROM scored) AS current_rows,
           count(*) FILTER (scored IS NULL) AS unscored_rows,
           count(*) FILTER (cleaned IS NOT NULL AND scored IS NOT NULL AND cleaned IS DISTINCT FROM scored)
               AS outdated_rows,
           count(*) FILTER (cleaned IS NULL) AS orphaned_rows, unscored_rows + outdated_rows > 0 AS is_stale
    FROM {_keyed_sql(MERGED_SCORED_SQL, "cleaned")} FULL JOIN {_keyed_sql(SCORED_SQL, "scored")} USING (id)
    GROUP BY id[1]"""


def alerts_changed_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed or spurious alerts caused solely by inconsistent casing or whitespace in source fields."""
    return quality.preview_normalization_changes(
        read_stored_transactions(spark, data_dir)
    )


_NORMALIZED_SQL = f"""
    SELECT * REPLACE (lower(trim(user_id, ' ')) AS user_id, lower(trim(merchant, ' ')) AS merchant,
                      upper(trim(transaction_country, ' ')) AS transaction_country,
                      upper(trim(user_home_country, ' ')) AS user_home_country)
    FROM ({STORED_SQL})"""
SPELLING_EFFECTS_SQL = f"""
    SELECT date_partition, transaction_id, sent.user_id, sent.merchant, sent.transaction_country,
           sent.user_home_country, sent.amount, sent.is_fraud_label, sent.fraud_score, tidy.fraud_score AS tidy_score,
           if(sent.is_flagged_fraud, 'spurious', 'missed') AS effect
    FROM ({SCORED_SQL}) AS sent JOIN ({scores_sql(_NORMALIZED_SQL)}) AS tidy USING (date_partition, transaction_id)
    WHERE (sent.is_flagged_fraud IS TRUE) <> (tidy.is_flagged_fraud IS TRUE)"""
