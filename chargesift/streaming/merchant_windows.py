"""Per-merchant transaction aggregates over sliding event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from chargesift.functions.clock import utc_date
from chargesift.functions.money import total_amount
from chargesift.functions.rules import high_amount
from chargesift.operators.cleaning import has_event_time
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import build_schema
from chargesift.sources.day_store import DayStore

_WINDOWS_SCHEMA = build_schema(
    window_start=TimestampType(),
    window_end=TimestampType(),
    merchant=StringType(),
    txn_count=LongType(),
    high_amount_count=LongType(),
    total_amount=DoubleType(),
    date_partition=DateType(),
)


def track_merchant_windows(
    cleaned: DataFrame,
    path: str,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    allowed_lateness: str | None = None,
    rules: RuleSet = STANDARD_RULES,
) -> DataStreamWriter:
    """Maintain a table of counts and amounts per window and merchant by upserting changed windows.

    Late rows are never dropped unless ``allowed_lateness`` sets a watermark, which lets Spark evict old window state.
    """
    events_df = cleaned.filter(has_event_time())
    if allowed_lateness:
        events_df = events_df.withWatermark("timestamp", allowed_lateness)
    windows_df = (
        events_df.groupBy(window("timestamp", length, slide), "merchant")
        .agg(
            count("*").alias("txn_count"),
            count_if(high_amount(rules)).alias("high_amount_count"),
            total_amount().alias("total_amount"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .withColumn("date_partition", utc_date("window_start"))
        .select(_WINDOWS_SCHEMA.names)
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        DayStore(batch_df.sparkSession, path, _WINDOWS_SCHEMA).upsert(
            batch_df, ["window_start", "merchant"]
        )

    return windows_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def read_merchant_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`track_merchant_windows`."""
    return DayStore(spark, path, _WINDOWS_SCHEMA).read().drop("date_partition")
