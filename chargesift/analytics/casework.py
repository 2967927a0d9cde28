"""Datasets for fraud investigators: user profiles, alert evidence and review samples."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    median,
    mode,
    reduce,
    size,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from chargesift.functions.money import (
    to_exact_total,
    plus,
    round_to_cents,
    total_amount,
)
from chargesift.functions.rules import is_flagged
from chargesift.operators.ordered import (
    top_n_per_group,
    with_lookback_columns,
    with_running_totals,
)
from chargesift.operators.skew import attach, apply_with_skew_handling
from chargesift.schemas import HISTORY_ORDER, STORE_KEY
from chargesift.scratch import materialize

_PROFILE_DIMENSIONS = ["device_id", "transaction_country", "merchant"]


def build_user_profiles(scored: DataFrame) -> DataFrame:
    """Return one row per user with their typical behaviour and flag history."""
    profile_cols = [
        "date_partition",
        "timestamp",
        "amount",
        "is_flagged_fraud",
        *_PROFILE_DIMENSIONS,
    ]
    txns = materialize(scored.select("user_id", *profile_cols))
    return apply_with_skew_handling(
        txns,
        ["user_id"],
        _build_profiles_in_memory,
        lambda skewed_txns: _build_profiles_from_counts(materialize(skewed_txns)),
    )


def _build_profile_aggregates(active_days: Column) -> list[Column]:
    return [
        count("*").alias("total_txns"),
        count_if(is_flagged()).alias("fraud_count"),
        active_days.alias("active_days"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.max(when(is_flagged(), col("timestamp"))).alias("last_flagged_at"),
    ]


def _build_profiles_in_memory(scored: DataFrame) -> DataFrame:
    """Build profiles in one shuffle, using aggregates that buffer all of a user's values in memory."""

    def count_distinct_values(col_name: str) -> Column:
        return size(collect_set(col_name)).cast("long")

    return (
        scored.repartition("user_id")
        .groupBy("user_id")
        .agg(
            *_build_profile_aggregates(count_distinct_values("date_partition")),
            median("amount").alias("median_amount"),
            count_distinct_values("device_id").alias("device_count"),
            count_distinct_values("transaction_country").alias("country_count"),
            mode("merchant", deterministic=True).alias("usual_merchant"),
        )
    )


def _build_profiles_from_counts(scored: DataFrame) -> DataFrame:
    """Build the same profiles from counts per user and value, so the work can be distributed across tasks."""
    user_stats = scored.groupBy("user_id").agg(
        *_build_profile_aggregates(count_distinct("date_partition"))
    )
    amount_counts = scored.groupBy("user_id", "amount").agg(count("*").alias("txns"))
    cumulative_counts = with_running_totals(
        amount_counts, ["user_id"], ["amount"], {"through": col("txns")}
    )
    # The median position falls either within one amount's rows or exactly between two adjacent amounts.
    medians = (
        attach(
            cumulative_counts,
            scored.groupBy("user_id").agg(count("*").alias("total")),
            ["user_id"],
        )
        .filter("total BETWEEN 2 * (through - txns) AND 2 * through")
        .groupBy("user_id")
        .agg(avg("amount").alias("median_amount"))
    )
    dimension_stats = (
        scored.groupingSets(
            [["user_id", dimension] for dimension in _PROFILE_DIMENSIONS],
            "user_id",
            *_PROFILE_DIMENSIONS,
        )
        .agg(count("*").alias("txns"))
        .groupBy("user_id")
        .agg(
            count("device_id").alias("device_count"),
            count("transaction_country").alias("country_count"),
            expr(
                "min_by(merchant, (-txns, merchant)) FILTER (WHERE merchant IS NOT NULL)"
            ).alias("usual_merchant"),
        )
    )
    return user_stats.join(medians, "user_id").join(dimension_stats, "user_id")


def collect_alert_evidence(scored: DataFrame, lookback_rows: int = 5) -> DataFrame:
    """Return each flagged transaction with a summary of the user's previous ``lookback_rows`` transactions."""

    def collect_previous_txns(window: WindowSpec) -> dict[str, Column]:
        previous_txns = collect_list(struct("transaction_id", "amount", "timestamp"))
        return {"previous": previous_txns.over(window.rowsBetween(-lookback_rows, -1))}

    txns = materialize(
        scored.select(
            *STORE_KEY,
            "user_id",
            "timestamp",
            "amount",
            "fraud_score",
            "is_flagged_fraud",
        )
    )
    previous_total = reduce("previous.amount", to_exact_total(lit(0.0)), plus)
    return (
        with_lookback_columns(
            txns, ["user_id"], HISTORY_ORDER, lookback_rows, collect_previous_txns
        )
        .filter(is_flagged())
        .select(
            *STORE_KEY,
            "user_id",
            "fraud_score",
            concat_ws(",", "previous.transaction_id").alias("previous_ids"),
            size("previous").cast("long").alias("previous_count"),
            round_to_cents(previous_total).alias("previous_amount"),
            array_max("previous.timestamp").alias("previous_at"),
        )
    )


def compute_detection_delays(scored: DataFrame) -> DataFrame:
    """Compute the delay between each defrauded user's first confirmed fraud and their next alert.

    ``missed_txns`` and ``missed_amount`` cover fraud before that alert, which blocking the card
    would not have prevented. If there is no alert, they cover all of the user's fraud.
    """
    fraud_or_flagged = scored.filter("is_fraud_label OR is_flagged_fraud")
    txns = materialize(
        fraud_or_flagged.select(
            "user_id", "timestamp", "amount", "is_fraud_label", "is_flagged_fraud"
        )
    )
    fraud_txns = txns.filter("is_fraud_label")
    first_frauds = fraud_txns.groupBy("user_id").agg(F.min("timestamp").alias("onset"))
    first_alerts = (
        attach(txns.filter("is_flagged_fraud"), first_frauds, ["user_id"])
        .filter("timestamp >= onset")
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("first_alert_at"))
    )
    before_alert_sql = "first_alert_at IS NULL OR timestamp < first_alert_at"
    return (
        attach(fraud_txns, first_alerts, ["user_id"], "left")
        .groupBy("user_id")
        .agg(
            F.min("timestamp").alias("first_fraud_at"),
            F.min("first_alert_at").alias("first_alert_at"),
            count("*").alias("fraud_txns"),
            total_amount().alias("fraud_amount"),
            count_if(expr(before_alert_sql)).alias("missed_txns"),
            total_amount(before_alert_sql).alias("missed_amount"),
        )
        .withColumn(
            "delay_seconds",
            unix_seconds("first_alert_at") - unix_seconds("first_fraud_at"),
        )
    )


def sample_for_review(
    scored: DataFrame, rows_per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample stratified by day and score, with weights for extrapolating to the population.

    Rows with the lowest key hashes are selected, so the sample is deterministic for a given input
    and seed, regardless of row order or partitioning.
    """
    stratum_keys = ["date_partition", "fraud_score"]
    txns = scored.select(*STORE_KEY, "user_id", "timestamp", "amount", "fraud_score")
    hashed_txns = txns.withColumn("lot", xxhash64(lit(seed), *STORE_KEY))
    sampled_txns = top_n_per_group(
        hashed_txns,
        stratum_keys,
        ["lot", "transaction_id"],
        rows_per_stratum,
        "draw_no",
    )
    stratum_sizes = txns.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(rows_per_stratum))
    return attach(sampled_txns, stratum_sizes, stratum_keys).select(
        *txns.columns, "stratum_size", weight.alias("sample_weight")
    )
