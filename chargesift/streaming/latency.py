"""Measure latency from file arrival to scoring, using two streams whose events may arrive out of order.

A stream-stream outer join emits an unmatched notification only once a watermark rules out a match,
and no watermark does here. Instead, both sides are stored in day-partitioned tables, and each
micro-batch recomputes the join only for the partitions it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, unix_micros, unix_seconds
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from chargesift.analytics.operations import is_scoring_success, parse_notifications
from chargesift.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    date_range_from_seconds,
    utc_date,
)
from chargesift.operators.skew import attach
from chargesift.schemas import build_schema
from chargesift.scratch import cached
from chargesift.sources.day_store import DayStore, collect_distinct_days

DEADLINE_SECONDS = 15 * MINUTE

_NOTIFICATION_COLUMNS = ["event_id", "object_key", "event_time"]
_SUCCESSES_SCHEMA = build_schema(
    event_id=LongType(), polled_at=TimestampType(), date_partition=DateType()
)
_LATENCIES_SCHEMA = build_schema(
    event_id=LongType(),
    object_key=StringType(),
    event_time=TimestampType(),
    scored_at=TimestampType(),
    date_partition=DateType(),
)


def track_latency(
    events_df: DataFrame,
    polls_df: DataFrame,
    base_dir: str,
    deadline_seconds: int = DEADLINE_SECONDS,
) -> DataStreamWriter:
    """Return a writer that records each transaction file notification's first scoring success within the deadline."""
    # Partition both sides by notification date. Each success is replicated to every date its notification could have.
    notifications_df = parse_notifications(events_df).filter("action = 'process'")
    notifications_df = notifications_df.select(
        *_NOTIFICATION_COLUMNS, utc_date("event_time").alias("date_partition")
    )
    poll_seconds = unix_seconds("polled_at")
    candidate_days = explode(
        date_range_from_seconds(poll_seconds - deadline_seconds, poll_seconds)
    ).alias("date_partition")
    successes_df = polls_df.filter(is_scoring_success()).select(
        "event_id", "polled_at", candidate_days
    )
    is_within_deadline = _micros_since_event("polled_at").between(
        0, deadline_seconds * MICROS_PER_SECOND
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latency_store = _get_latency_store(batch_df.sparkSession, base_dir)
        success_store = DayStore(
            batch_df.sparkSession, f"{base_dir}/successes", _SUCCESSES_SCHEMA
        )
        with cached(batch_df) as updates_df:
            days = collect_distinct_days(updates_df)
            if not days:
                return
            success_store.add_to_set(updates_df.filter("polled_at IS NOT NULL"))
            tracked_df = latency_store.read(days).unionByName(
                updates_df.filter("polled_at IS NULL"), allowMissingColumns=True
            )
            latency_store.replace_days(
                attach(
                    success_store.read(days),
                    tracked_df.select(notifications_df.columns).distinct(),
                    ["event_id", "date_partition"],
                )
                .filter(is_within_deadline)
                .select(*notifications_df.columns, col("polled_at").alias("scored_at"))
                .unionByName(tracked_df.drop("polled_at"))
                .groupBy(notifications_df.columns)
                .agg(F.min("scored_at").alias("scored_at"))
            )

    return notifications_df.unionByName(
        successes_df, allowMissingColumns=True
    ).writeStream.foreachBatch(process_batch)


def read_latencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return each notification recorded by :func:`track_latency` with its latency, or flagged overdue if unmatched."""
    return (
        _get_latency_store(spark, base_dir)
        .read()
        .select(
            *_NOTIFICATION_COLUMNS,
            "scored_at",
            floor(_micros_since_event("scored_at") / MICROS_PER_SECOND).alias(
                "latency_seconds"
            ),
            col("scored_at").isNull().alias("is_overdue"),
        )
    )


def _micros_since_event(timestamp_column: str) -> Column:
    return unix_micros(timestamp_column) - unix_micros("event_time")


def _get_latency_store(spark: SparkSession, base_dir: str) -> DayStore:
    return DayStore(spark, f"{base_dir}/latencies", _LATENCIES_SCHEMA)
