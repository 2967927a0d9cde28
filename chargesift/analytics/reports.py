"""Standard reports. Each takes scored transactions, usually read from the scored store."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    when,
)

from chargesift.functions.clock import utc_hour
from chargesift.functions.money import (
    sum_totals,
    exact_sum,
    mean_amount_sql,
    percent_sql,
    round_to_cents,
    total_amount,
)
from chargesift.functions.rules import is_flagged
from chargesift.operators.ordered import top_n_per_group
from chargesift.rule_set import FLAG_COLUMNS

HIGH_VALUE_AMOUNT = 5000.0
TOP_USERS = 10


def daily_summary(
    scored: DataFrame,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> DataFrame:
    """Aggregate volume, flags and amounts per day, newest first. Partitions outside the date range are pruned."""
    if first_day:
        scored = scored.filter(col("date_partition") >= first_day)
    if last_day:
        scored = scored.filter(col("date_partition") <= last_day)
    return (
        scored.groupBy("date_partition")
        .agg(*_build_flag_aggregates(), *_build_amount_aggregates())
        .orderBy(desc("date_partition"))
    )


def hourly_summary(scored: DataFrame) -> DataFrame:
    """Compute the :func:`daily_summary` metrics per day and UTC hour."""
    hour = utc_hour("timestamp").alias("hour_partition")
    return scored.groupBy("date_partition", hour).agg(
        *_build_flag_aggregates(), *_build_amount_aggregates()
    )


def high_value_flagged(
    scored: DataFrame, threshold: float = HIGH_VALUE_AMOUNT
) -> DataFrame:
    """Return flagged transactions above the amount threshold with their rule flags, largest first."""
    detail_columns = [
        "timestamp",
        "amount",
        "merchant",
        "transaction_country",
        "user_home_country",
    ]
    return (
        scored.filter(is_flagged() & (col("amount") > threshold))
        .select(
            "transaction_id", "user_id", *detail_columns, "fraud_score", *FLAG_COLUMNS
        )
        # A global sort reads its input twice. Shuffle first so it rereads only the filtered rows, not the source.
        .hint("rebalance")
        .orderBy(desc("amount"), "transaction_id")
    )


def top_flagged_users(scored: DataFrame, top_n: int = TOP_USERS) -> DataFrame:
    """Return the users with the most flagged transactions, breaking ties by lowest user ID."""
    return (
        scored.groupBy("user_id")
        .agg(
            count("*").alias("total_txns"),
            count_if(is_flagged()).alias("fraud_count"),
            *_build_amount_aggregates("total_spent"),
            F.max("fraud_score").alias("max_fraud_score"),
        )
        .filter("fraud_count > 0")
        .orderBy(desc("fraud_count"), "user_id")
        .limit(top_n)
    )


def get_top_users_per_day(scored: DataFrame, top_n: int = TOP_USERS) -> DataFrame:
    """Return the users with the most flagged transactions on each day, ranked from 1."""
    per_user_df = (
        scored.filter(is_flagged())
        .groupBy("date_partition", "user_id")
        .agg(
            count("*").alias("fraud_count"),
            total_amount().alias("fraud_amount"),
            F.max("fraud_score").alias("max_fraud_score"),
        )
    )
    ranked_df = top_n_per_group(
        per_user_df,
        ["date_partition"],
        [desc("fraud_count"), "user_id"],
        top_n,
        "day_rank",
    )
    return ranked_df.select(
        "date_partition",
        "day_rank",
        "user_id",
        "fraud_count",
        "fraud_amount",
        "max_fraud_score",
    )


def merchant_summary(scored: DataFrame) -> DataFrame:
    """Aggregate flags and mean amount per merchant, highest flagged count first."""
    mean_amount = F.expr(mean_amount_sql()).alias("avg_txn_amount")
    return (
        scored.groupBy("merchant")
        .agg(*_build_flag_aggregates(), mean_amount)
        .orderBy(desc("fraud_count"), "merchant")
    )


def country_summary(scored: DataFrame) -> DataFrame:
    """Aggregate flags and flagged amount per transaction country, highest fraud rate first."""
    return (
        scored.groupBy("transaction_country")
        .agg(
            *_build_flag_aggregates("flagged_count"),
            total_amount("is_flagged_fraud").alias("at_risk_amount"),
        )
        .orderBy(desc("fraud_rate_pct"), "transaction_country")
    )


def risk_cube(scored: DataFrame) -> DataFrame:
    """Compute subtotals for every combination of day, merchant and country.

    ``rolled_up`` is the grouping ID bitmask (day = 4, merchant = 2, country = 1), which distinguishes
    a subtotal from a real null. Rows are pre-aggregated to the finest grain before the cube expands
    them into eight grouping sets. Only flagged rows keep their user ID, for the distinct count.
    """
    dimensions = ["date_partition", "merchant", "transaction_country"]
    flagged_user = when(is_flagged(), col("user_id")).alias("flagged_user")
    preaggregated_df = scored.groupBy(*dimensions, flagged_user).agg(
        count("*").alias("txns"),
        count_if(is_flagged()).alias("flags"),
        exact_sum("is_flagged_fraud").alias("flagged_amount"),
    )
    metrics = {
        "total_txns": F.sum("txns"),
        "fraud_count": F.sum("flags"),
        "flagged_users": count_distinct("flagged_user"),
        "fraud_amount": round_to_cents(sum_totals("flagged_amount")),
    }
    return (
        preaggregated_df.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .select("rolled_up", *dimensions, *metrics)
    )


def _build_flag_aggregates(count_alias: str = "fraud_count") -> list[Column]:
    row_count_sql = "count(*)"
    flagged_count_sql = "count_if(is_flagged_fraud)"
    metrics = {
        "total_txns": row_count_sql,
        count_alias: flagged_count_sql,
        "fraud_rate_pct": percent_sql(flagged_count_sql, row_count_sql),
    }
    return [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]


def _build_amount_aggregates(total_alias: str = "total_amount") -> list[Column]:
    return [
        total_amount().alias(total_alias),
        total_amount("is_flagged_fraud").alias("fraud_amount"),
    ]
