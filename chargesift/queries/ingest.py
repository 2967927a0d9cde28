"""Ingestion queries that land, parse and cast raw uploads."""

from pyspark.sql import DataFrame, SparkSession

from chargesift.operators.cleaning import get_rejected_rows, cast_fields
from chargesift.queries.common import read_raw_transactions
from chargesift.schemas import CLEANED, TRANSACTION_FIELDS
from chargesift.scratch import create_scratch_dir
from chargesift.sources import raw_zone
from chargesift.sources.tables import append_to_table, read_table

FIELDS_SQL = ", ".join(TRANSACTION_FIELDS)


def typed_sql(source: str) -> str:
    """Build SQL that casts the timestamp, amount and fraud label of ``source`` and adds ``date_partition``."""
    return rf"""
        SELECT *, timestamp::DATE AS date_partition FROM (
            SELECT * REPLACE (
                CASE WHEN regexp_full_match(trim(timestamp), '\d{{4}}-\d\d-\d\d([T ][\d:.]+)?')
                     THEN TRY_CAST(trim(timestamp) AS TIMESTAMP)
                     WHEN regexp_full_match(trim(timestamp), '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                     THEN TRY_CAST(trim(timestamp) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                END AS timestamp,
                CASE WHEN regexp_full_match(trim(amount), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     THEN TRY_CAST(trim(amount) AS DOUBLE)
                END AS amount,
                CASE WHEN lower(trim(is_fraud_label)) IN ('true', 't', 'yes', 'y', '1') THEN true
                     WHEN lower(trim(is_fraud_label)) IN ('false', 'f', 'no', 'n', '0') THEN false
                END AS is_fraud_label)
            FROM {source})"""


def upload_lines_sql(file_format: str) -> str:
    """Build SQL that selects the non-blank lines of transaction uploads in the given format."""
    return rf"""
        SELECT * FROM landed_lines
        WHERE contains(object_key, 'raw/transactions') AND suffix(object_key, '.{file_format}')
          AND regexp_matches(line_text, '\S')"""


def land_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads as JSON partitioned by upload date, and read them back unchanged."""
    raw_zone_dir = create_scratch_dir(spark, "zone")
    raw_zone.write_landed(read_raw_transactions(spark, data_dir), raw_zone_dir)
    return raw_zone.read_landed(spark.read, raw_zone_dir)


LANDED_ROWS_SQL = "SELECT * EXCLUDE (batch_id) FROM raw_transactions"


def restore_raw_zone(spark: SparkSession, data_dir: str, *formats: str) -> str:
    """Restore archived uploads of the given formats as files in a new raw zone and return its path."""
    raw_zone_dir = create_scratch_dir(spark, "zone")
    raw_zone.restore_uploads(
        read_table(spark, data_dir, "landed_lines"), raw_zone_dir, formats
    )
    return raw_zone_dir


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON uploads into typed rows, capturing malformed lines in ``bad_line``."""
    raw_rows = raw_zone.read_uploads(
        spark.read, restore_raw_zone(spark, data_dir, "json"), "json"
    )
    return cast_fields(raw_rows).drop("date_partition")


_JSON_RECORDS_SQL = f"""(
    SELECT {", ".join(f"record ->> '{name}' AS {name}" for name in TRANSACTION_FIELDS)},
           CASE WHEN record IS NULL THEN line_text END AS bad_line, object_key
    FROM (SELECT object_key, line_text, TRY_CAST(line_text AS JSON) AS record FROM ({upload_lines_sql("json")})))"""
JSON_ROWS_SQL = f"SELECT * EXCLUDE (date_partition, object_key) FROM ({typed_sql(_JSON_RECORDS_SQL)})"


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV uploads into typed rows, capturing records with the wrong field count in ``bad_line``."""
    raw_rows = raw_zone.read_uploads(
        spark.read, restore_raw_zone(spark, data_dir, "csv"), "csv"
    )
    return cast_fields(raw_rows).drop("date_partition")


_CSV_RECORDS_SQL = f"""(
    SELECT {", ".join(f"if(len(cells) = 13, cells[{i}], NULL) AS {name}" for i, name in enumerate(TRANSACTION_FIELDS, 1))},
           CASE WHEN len(cells) <> 13 THEN line_text END AS bad_line, object_key
    FROM (SELECT object_key, line_text,
                 [nullif(if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
                  FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
          FROM ({upload_lines_sql("csv")}) WHERE line_no <> 1))"""
CSV_ROWS_SQL = f"SELECT * EXCLUDE (date_partition, object_key) FROM ({typed_sql(_CSV_RECORDS_SQL)})"
FILE_ROWS_SQL = typed_sql(
    f"(FROM {_JSON_RECORDS_SQL} UNION ALL FROM {_CSV_RECORDS_SQL})"
)


def type_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fields of every uploaded row and add UTC date and hour partition columns."""
    return cast_fields(read_raw_transactions(spark, data_dir), with_hour=True).select(
        *CLEANED.names, "hour_partition", "batch_id"
    )


TYPED_ROWS_SQL = f"""
    SELECT {FIELDS_SQL}, date_partition, hour(timestamp)::INT AS hour_partition, batch_id
    FROM ({typed_sql("raw_transactions")})"""
IS_VALID_SQL = (
    "transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL"
)
VALID_ROWS_SQL = f"SELECT * FROM ({typed_sql('raw_transactions')}) WHERE {IS_VALID_SQL}"


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append invalid rows and their rejection reasons to a quarantine table for upstream producers to fix."""
    return append_to_table(
        get_rejected_rows(read_raw_transactions(spark, data_dir)),
        create_scratch_dir(spark, "quarantine"),
    )


REJECTED_ROWS_SQL = f"""
    SELECT unnest(original),
           CASE WHEN transaction_id IS NULL THEN 'missing_id' WHEN user_id IS NULL THEN 'missing_user'
                WHEN original.amount IS NULL THEN 'missing_amount' ELSE 'bad_amount' END AS reason
    FROM ({typed_sql("(SELECT *, raw_transactions AS original FROM raw_transactions)")})
    WHERE NOT ({IS_VALID_SQL})"""
