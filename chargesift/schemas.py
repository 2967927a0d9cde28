"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(
    base: StructType | None = None, **column_types: DataType
) -> StructType:
    """Build a schema of nullable columns from ``base``, overriding or adding the columns in ``column_types``."""
    base_types = {field.name: field.dataType for field in base or []}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | column_types).items()
        ]
    )


# Fields of an uploaded transaction, in CSV column order.
TRANSACTION_FIELDS = [
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "currency",
    "merchant",
    "merchant_category",
    "transaction_country",
    "user_home_country",
    "card_last4",
    "ip_address",
    "device_id",
    "is_fraud_label",
]
UPLOAD_PARTITION_COLUMNS = ["year", "month", "day"]
# Primary key of the cleaned and scored stores.
STORE_KEY = ["date_partition", "transaction_id"]
# Sort order for a user's history. The trailing primary key columns break ties, so it is deterministic.
HISTORY_ORDER = ["timestamp", "transaction_id", "date_partition"]

RAW_SCHEMA = build_schema(**dict.fromkeys(TRANSACTION_FIELDS, StringType()))
LANDED_SCHEMA = build_schema(
    RAW_SCHEMA, **dict.fromkeys(UPLOAD_PARTITION_COLUMNS, StringType())
)
CLEANED = build_schema(
    RAW_SCHEMA,
    timestamp=TimestampType(),
    amount=DoubleType(),
    is_fraud_label=BooleanType(),
    date_partition=DateType(),
)
SCORED = build_schema(
    CLEANED,
    flag_geo_anomaly=BooleanType(),
    flag_high_amount=BooleanType(),
    txn_count_10min=LongType(),
    flag_velocity=BooleanType(),
    merchant_repeat_count=LongType(),
    flag_merchant_abuse=BooleanType(),
    fraud_score=IntegerType(),
    is_flagged_fraud=BooleanType(),
)
RUN_REPORT_SCHEMA = build_schema(
    run_id=StringType(),
    status=StringType(),
    failed_stage=StringType(),
    message=StringType(),
    rows_read=LongType(),
    rows_invalid=LongType(),
    rows_loaded=LongType(),
    rows_existing=LongType(),
    rows_merged=LongType(),
    rows_scored=LongType(),
    rows_undated=LongType(),
    days_touched=LongType(),
    ended_at=TimestampType(),
)

INPUT_TABLE_SCHEMAS = {
    "raw_transactions": build_schema(LANDED_SCHEMA, batch_id=StringType()),
    "stored_transactions": CLEANED,
    "landed_lines": build_schema(
        object_key=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "arrival_events": build_schema(
        event_id=LongType(),
        event_time=TimestampType(),
        detail=build_schema(
            bucket=build_schema(name=StringType()),
            object=build_schema(key=StringType(), size=LongType()),
        ),
    ),
    "job_polls": build_schema(
        run_id=LongType(),
        event_id=LongType(),
        job_name=StringType(),
        polled_at=TimestampType(),
        run_state=StringType(),
    ),
    "fraud_reports": build_schema(
        report_id=LongType(),
        transaction_id=StringType(),
        reported_at=TimestampType(),
        is_fraud=BooleanType(),
    ),
    "risk_listings": build_schema(
        country=StringType(), listed_from=DateType(), listed_until=DateType()
    ),
    "rule_sets": build_schema(
        rule_set_id=LongType(),
        rule_set_name=StringType(),
        risky_countries=ArrayType(StringType()),
        high_amount=DoubleType(),
        velocity_seconds=IntegerType(),
        velocity_limit=IntegerType(),
        merchant_rows=IntegerType(),
        merchant_limit=IntegerType(),
        merchant_amount=DoubleType(),
        geo_weight=IntegerType(),
        amount_weight=IntegerType(),
        velocity_weight=IntegerType(),
        merchant_weight=IntegerType(),
        flag_score=IntegerType(),
    ),
}
