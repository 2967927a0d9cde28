"""Type casting, validation, deduplication and merging of transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lower, trim, upper, when

from chargesift.functions.clock import utc_date, utc_hour
from chargesift.functions.parsing import parse_amount, parse_label, parse_timestamp
from chargesift.operators.shards import SHARD, DayShards
from chargesift.schemas import CLEANED

# Duplicates are compared by these columns in order, and the greatest is kept: the latest timestamp
# wins, and the other columns break ties deterministically, regardless of input order. Nulls rank lowest.
DEDUP_ORDER = [
    "timestamp",
    *(name for name in CLEANED.names if name not in ("transaction_id", "timestamp")),
]

HOUR_COLUMN = "hour_partition"

GLOBAL_DEDUP_KEY = ("transaction_id",)
DAILY_DEDUP_KEY = ("transaction_id", "date_partition")


def cast_fields(raw: DataFrame, with_hour: bool = False) -> DataFrame:
    """Parse the amount, timestamp and label, and add the UTC date and, optionally, the hour."""
    typed = raw.withColumns(
        {
            "timestamp": parse_timestamp(col("timestamp")),
            "amount": parse_amount(col("amount")),
            "is_fraud_label": parse_label(col("is_fraud_label")),
        }
    ).withColumn("date_partition", utc_date("timestamp"))
    return add_hour(typed) if with_hour else typed


def add_hour(typed: DataFrame) -> DataFrame:
    """Add the UTC hour of the timestamp, 0 to 23."""
    return typed.withColumn(HOUR_COLUMN, utc_hour("timestamp"))


def is_valid() -> Column:
    """Check that a typed row has a transaction ID, user ID and amount. The timestamp may be null."""
    return expr(
        "transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL"
    )


def has_event_time() -> Column:
    """Check that a cleaned row has the timestamp and date partition required for scoring."""
    return expr("timestamp IS NOT NULL AND date_partition IS NOT NULL")


def get_valid_rows(raw: DataFrame) -> DataFrame:
    """Cast the raw rows and return those that pass validation, including duplicates."""
    return cast_fields(raw).filter(is_valid())


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with the first ``reason`` that applies."""
    reason = (
        when(col("transaction_id").isNull(), "missing_id")
        .when(col("user_id").isNull(), "missing_user")
        .when(col("amount").isNull(), "missing_amount")
        .when(parse_amount(col("amount")).isNull(), "bad_amount")
    )
    return raw.withColumn("reason", reason).filter("reason IS NOT NULL")


def normalize_strings(cleaned: DataFrame) -> DataFrame:
    """Trim and normalize the case of the fields that the rules compare. :func:`clean` does not do this."""
    names = {name: lower(trim(name)) for name in ("user_id", "merchant")}
    country_codes = {
        name: upper(trim(name)) for name in ("transaction_country", "user_home_country")
    }
    return cleaned.withColumns(names | country_codes)


def version(key: Sequence[str]) -> Column:
    """Return a struct of a cleaned row's non-key columns that sorts by :data:`DEDUP_ORDER`."""
    return expr(f"struct({', '.join(name for name in DEDUP_ORDER if name not in key)})")


def deduplicate(df: DataFrame, key: Sequence[str] = GLOBAL_DEDUP_KEY) -> DataFrame:
    """Keep the latest cleaned row per key. Partial aggregation shuffles only one row per key and task."""
    return (
        df.groupBy(*key)
        .agg(F.max(version(key)).alias("best"))
        .select(*key, "best.*")
        .to(CLEANED)
    )


def clean(raw: DataFrame, key: Sequence[str] = GLOBAL_DEDUP_KEY) -> DataFrame:
    """Cast, validate and then deduplicate, so that an invalid duplicate never replaces a valid row."""
    return deduplicate(get_valid_rows(raw), key)


def clean_with_counts(
    raw: DataFrame, key: Sequence[str] = GLOBAL_DEDUP_KEY
) -> DataFrame:
    """Clean as in :func:`clean`, counting each key's ``rows_read`` and ``rows_valid`` in the same pass.

    Keys without a valid row are included, with ``rows_valid`` 0 and null data columns.
    """
    aggregated = (
        cast_fields(raw)
        .groupBy(*key)
        .agg(
            F.max(when(is_valid(), version(key))).alias("best"),
            count("*").alias("rows_read"),
            count_if(is_valid()).alias("rows_valid"),
        )
    )
    return aggregated.select(*key, "best.*", "rows_read", "rows_valid")


def merge(
    existing: DataFrame, batch: DataFrame, shards: DayShards | None = None
) -> DataFrame:
    """Upsert a cleaned batch by date and transaction ID, resolving conflicts by :data:`DEDUP_ORDER`.

    With ``shards``, the deduplication shuffle also partitions the rows for writing by day.
    """
    combined = existing.unionByName(batch)
    if shards:
        return deduplicate(
            shards.arrange(combined, F.hash("transaction_id")),
            [*DAILY_DEDUP_KEY, SHARD],
        )
    return deduplicate(combined, DAILY_DEDUP_KEY)
