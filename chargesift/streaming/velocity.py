"""Apply the velocity rule to a stream, across micro-batch and day boundaries, without dropping late rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    posexplode,
    sequence,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from chargesift.functions.clock import HOUR, period_index
from chargesift.operators.cleaning import has_event_time
from chargesift.operators.scoring import with_velocity
from chargesift.operators.skew import attach
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import STORE_KEY, build_schema
from chargesift.scratch import cached, materialize
from chargesift.sources.day_store import DayStore, collect_distinct_days
from chargesift.streaming.runner import for_each_micro_batch

# Both tables are partitioned by hour since the epoch, whereas other stores are partitioned by day.
_SEEN_TRANSACTIONS_SCHEMA = build_schema(
    date_partition=DateType(),
    transaction_id=StringType(),
    user_id=StringType(),
    timestamp=TimestampType(),
    event_hour=LongType(),
)


def track_velocity(
    cleaned: DataFrame, folder: str, rules: RuleSet = STANDARD_RULES
) -> DataStreamWriter:
    """Maintain a table of transactions over the velocity limit, and a log of all transactions, in ``folder``.

    Event time is bucketed into periods as long as the lookback window. A new row changes its user's
    counts in its own period and the next, and those counts look back one more period. Only the hourly
    partitions covering these three periods are read, and only these periods are recounted. Counts never
    decrease, so alerts are inserted or updated but never retracted. A row delivered twice counts once.
    """
    period_seconds = max(rules.velocity_seconds, 1)
    period = period_index(unix_seconds("timestamp"), period_seconds)
    hours = sequence(
        period_index((period - 1) * period_seconds, HOUR),
        period_index((period + 2) * period_seconds - 1, HOUR),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        seen_store = DayStore(
            spark, f"{folder}/seen", _SEEN_TRANSACTIONS_SCHEMA, "event_hour"
        )
        with cached(batch_df) as new_df:
            user_periods_df = (
                new_df.select(
                    "user_id",
                    posexplode(sequence(period - 1, period + 1)).alias(
                        "place", "period"
                    ),
                )
                .groupBy("user_id", "period")
                .agg(bool_or(col("place") > 0).alias("may_change"))
            )
            history_df = (
                seen_store.read(collect_distinct_days(new_df, explode(hours)))
                .unionByName(new_df)
                .withColumn("period", period)
            )
            matched_df = materialize(
                attach(history_df, user_periods_df, ["user_id", "period"]).distinct()
            )
            velocity_df = with_velocity(matched_df, rules)
            alerts_df = velocity_df.filter(
                col("may_change") & (col("txn_count_10min") > rules.velocity_limit)
            )
            _get_alert_store(spark, folder).upsert(alerts_df, STORE_KEY)
            seen_store.add_to_set(new_df)

    events_df = cleaned.filter(has_event_time()).withColumn(
        "event_hour", period_index(unix_seconds("timestamp"), HOUR)
    )
    return for_each_micro_batch(
        events_df.select(_SEEN_TRANSACTIONS_SCHEMA.names), process_batch
    )


def read_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts that :func:`track_velocity` maintains in ``folder``."""
    return _get_alert_store(spark, folder).read().drop("event_hour")


def _get_alert_store(spark: SparkSession, folder: str) -> DayStore:
    return DayStore(
        spark,
        f"{folder}/alerts",
        build_schema(_SEEN_TRANSACTIONS_SCHEMA, txn_count_10min=LongType()),
        "event_hour",
    )
