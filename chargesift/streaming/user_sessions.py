"""Per-user spending sessions, maintained in a table that late rows can still update.

Spark's session windows either drop late rows or rewrite all sessions on every micro-batch. Here the
table is the state, partitioned by session end date, and a micro-batch rewrites only the partitions
with sessions that its rows could affect. A small index identifies those partitions, and only the
sessions of users in the micro-batch are merged again.

Each row records the ID of the batch that created it. A session that a batch extends or merges with
another is retained, marked as replaced, until its partition is next written. The state before a batch
can therefore be restored, which makes reprocessing a batch idempotent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, unix_micros, unix_seconds
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chargesift.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    date_range_from_seconds,
    utc_date,
)
from chargesift.functions.money import (
    EXACT_TOTAL_TYPE,
    sum_totals,
    exact_sum,
    round_to_cents,
)
from chargesift.operators.cleaning import has_event_time
from chargesift.operators.sessions import number_sessions, session_pieces
from chargesift.operators.skew import attach
from chargesift.scratch import cached, materialize
from chargesift.sources.day_store import Day, DayStore, collect_distinct_days
from chargesift.sources.tables import append_to_table, read_table_or_empty
from chargesift.streaming.runner import for_each_micro_batch

_SESSION_SCHEMA = f"""
    user_id string, first_at timestamp, last_at timestamp, txn_count bigint, max_amount double,
    spent {EXACT_TOTAL_TYPE}, made_by bigint, replaced_by bigint, last_day date"""
_INDEX = "_index/first_days"


def track_sessions(
    cleaned: DataFrame, path: str, gap_seconds: int = 10 * MINUTE
) -> DataStreamWriter:
    """Maintain a table of sessions: sequences of a user's transactions at most ``gap_seconds`` apart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = _get_session_store(batch_df.sparkSession, path)
        batch_id_col = lit(batch_id).cast("long")
        aggregations = (
            count("*").alias("txn_count"),
            F.max("amount").alias("max_amount"),
            exact_sum().alias("spent"),
        )
        with cached(
            session_pieces(batch_df, gap_seconds, *aggregations).withColumn(
                "made_by", batch_id_col
            )
        ) as partial_sessions_df:
            first_day_index = _read_first_day_index(store)
            if affected_days := _get_affected_days(
                partial_sessions_df, first_day_index, gap_seconds
            ):
                current_before_batch = f"made_by < {batch_id} AND coalesce(replaced_by >= {batch_id}, true)"
                existing_df = (
                    store.read(affected_days)
                    .filter(current_before_batch)
                    .select(partial_sessions_df.columns)
                )
                users_df = partial_sessions_df.select("user_id").distinct()
                matched_df = attach(existing_df, users_df, ["user_id"], "left_semi")
                merged_df = materialize(
                    _merge_sessions(
                        matched_df.unionByName(partial_sessions_df), gap_seconds
                    )
                )
                _update_first_day_index(store, merged_df, first_day_index)
                output_df = merged_df.unionByName(
                    attach(existing_df, users_df, ["user_id"], "left_anti"),
                    allowMissingColumns=True,
                )
                store.replace_days(
                    output_df.withColumn("last_day", utc_date("last_at"))
                )

    return for_each_micro_batch(
        cleaned.filter(has_event_time()).select("user_id", "timestamp", "amount"),
        process_batch,
    )


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current sessions, including open ones, from the table maintained by :func:`track_sessions`."""
    return (
        _get_session_store(spark, path)
        .read()
        .filter("replaced_by IS NULL")
        .select(
            "user_id",
            col("first_at").alias("session_start"),
            col("last_at").alias("session_end"),
            "txn_count",
            "max_amount",
            round_to_cents(col("spent")).alias("total_amount"),
        )
    )


def _read_first_day_index(store: DayStore) -> dict[Day, Day]:
    """Read the index that maps each partition with multi-day sessions to its earliest session start date."""
    index_df = read_table_or_empty(
        store.spark, f"{store.path}/{_INDEX}", "last_day string, first_day string"
    )
    return dict(index_df.groupBy("last_day").agg(F.min("first_day")).collect())


def _update_first_day_index(
    store: DayStore, sessions_df: DataFrame, first_day_index: dict[Day, Day]
) -> None:
    """Extend the index to cover the sessions. Call this before writing them, as an overly wide range is harmless."""
    start_date, end_date = (
        utc_date(name).cast("string") for name in ("first_at", "last_at")
    )
    ranges_df = sessions_df.groupBy(end_date.alias("last_day")).agg(
        F.min(start_date).alias("first_day")
    )
    if any(
        first_day < first_day_index.get(last_day, last_day)
        for last_day, first_day in ranges_df.collect()
    ):
        append_to_table(ranges_df, f"{store.path}/{_INDEX}")


def _get_affected_days(
    partial_sessions_df: DataFrame, first_day_index: dict[Day, Day], gap_seconds: int
) -> set[Day]:
    """Return the days within one gap of the new partial sessions, plus the end dates of sessions spanning those days."""
    date_range = date_range_from_seconds(
        unix_seconds("first_at") - gap_seconds, unix_seconds("last_at") + gap_seconds
    )
    nearby_days = collect_distinct_days(partial_sessions_df, explode(date_range))
    return nearby_days | {
        last
        for last, first in first_day_index.items()
        if any(first <= day <= last for day in nearby_days)
    }


def _merge_sessions(sessions_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge existing sessions with new partial sessions, and mark the superseded ones as replaced."""
    gap_micros = gap_seconds * MICROS_PER_SECOND
    numbered_df = number_sessions(
        sessions_df, unix_micros("first_at"), unix_micros("last_at"), gap_micros
    )
    merged_df = numbered_df.groupBy("user_id", "session_no").agg(
        F.min("first_at").alias("first_at"),
        *[F.max(name).alias(name) for name in ("last_at", "max_amount", "made_by")],
        F.sum("txn_count").alias("txn_count"),
        sum_totals("spent").alias("spent"),
    )
    latest_batch_id = F.max("made_by").over(Window.partitionBy("user_id", "session_no"))
    replaced_df = numbered_df.withColumn("replaced_by", latest_batch_id).filter(
        "replaced_by > made_by"
    )
    return replaced_df.unionByName(merged_df, allowMissingColumns=True)


def _get_session_store(spark: SparkSession, path: str) -> DayStore:
    return DayStore(spark, path, StructType.fromDDL(_SESSION_SCHEMA), "last_day")
