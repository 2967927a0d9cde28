"""Trend analyses that compare each day's scored transactions with preceding days.

Each analysis first aggregates to one row per group and day, so window sizes depend on the number
of days rather than on transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log,
    posexplode,
    unix_date,
    when,
    zeroifnull,
)

from chargesift.functions.clock import date_range_from_offsets
from chargesift.functions.money import (
    sum_totals,
    exact_sum,
    percent_sql,
    round_to_cents,
)
from chargesift.functions.rules import is_flagged

DAYS_PER_WEEK = 7
# One bin for each score 0, 10, ... 100, plus one for null scores.
SCORE_BINS = 12


def compute_country_daily_trend(scored: DataFrame) -> DataFrame:
    """Compute daily flag counts, day-over-day change, 7-day rate and running flagged amount per country."""
    daily_df = scored.groupBy("transaction_country", "date_partition").agg(
        count("*").alias("total_txns"),
        count_if(is_flagged()).alias("fraud_count"),
        exact_sum("is_flagged_fraud").alias("flagged_amount"),
    )
    country_window = Window.partitionBy("transaction_country").orderBy(
        unix_date("date_partition")
    )
    prior_day_window = country_window.rangeBetween(-1, -1)
    week_window = country_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    weekly_totals = {
        "week_flags": F.sum("fraud_count").over(week_window),
        "week_txns": F.sum("total_txns").over(week_window),
    }
    return daily_df.withColumns(weekly_totals).select(
        "transaction_country",
        "date_partition",
        "total_txns",
        "fraud_count",
        (col("fraud_count") - F.sum("fraud_count").over(prior_day_window)).alias(
            "fraud_count_change"
        ),
        expr(percent_sql("week_flags", "week_txns")).alias("rate_7d_pct"),
        round_to_cents(
            sum_totals(
                "flagged_amount",
                lambda component: F.sum(component).over(country_window),
            )
        ).alias("running_fraud_amount"),
    )


def detect_merchant_spikes(
    scored: DataFrame, min_flags: int = 3, spike_factor: int = 3
) -> DataFrame:
    """Find days when a merchant's flag count exceeds ``spike_factor`` times its prior-week daily average."""
    daily_df = (
        scored.filter(is_flagged() & col("merchant").isNotNull())
        .groupBy("merchant", "date_partition")
        .agg(
            count("*").alias("fraud_count"),
            count_distinct("user_id").alias("flagged_users"),
        )
    )
    prior_week_window = (
        Window.partitionBy("merchant")
        .orderBy(unix_date("date_partition"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    flag_count = col("fraud_count")
    return (
        daily_df.withColumn(
            "prior_week_count", zeroifnull(F.sum(flag_count).over(prior_week_window))
        )
        .filter(
            (flag_count >= min_flags)
            & (flag_count * DAYS_PER_WEEK > col("prior_week_count") * spike_factor)
        )
        .select(
            "merchant",
            "date_partition",
            "fraud_count",
            "prior_week_count",
            "flagged_users",
        )
    )


def compute_score_drift(scored: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each day's scores against the prior week's.

    Add-one smoothing prevents an empty bin from making the index infinite.
    """
    # Each day's counts contribute to that day and to the baselines of the next seven days.
    target_dates = posexplode(
        date_range_from_offsets("date_partition", 0, DAYS_PER_WEEK)
    ).alias("days_later", "date_partition")
    bins_df = (
        scored.groupBy("date_partition", "fraud_score")
        .agg(count("*").alias("txns"))
        .select(target_dates, "fraud_score", "txns")
        .groupBy("date_partition", "fraud_score")
        .agg(
            expr("sum(if(days_later = 0, txns, 0))").alias("in_day"),
            expr("sum(if(days_later > 0, txns, 0))").alias("in_baseline"),
        )
    )

    def compute_bin_psi(day_count: Column, baseline_count: Column) -> Column:
        day_share = (day_count + 1) / (col("total_txns") + SCORE_BINS)
        baseline_share = (baseline_count + 1) / (col("baseline_txns") + SCORE_BINS)
        return (day_share - baseline_share) * log(day_share / baseline_share)

    populated_bins_psi = F.sum(compute_bin_psi(col("in_day"), col("in_baseline")))
    empty_bins_psi = (SCORE_BINS - count("*")) * compute_bin_psi(lit(0), lit(0))
    day_window = Window.partitionBy("date_partition")
    return (
        bins_df.withColumns(
            {
                "total_txns": F.sum("in_day").over(day_window),
                "baseline_txns": F.sum("in_baseline").over(day_window),
            }
        )
        .filter("total_txns > 0")
        .groupBy("date_partition", "total_txns", "baseline_txns")
        .agg(
            when(col("baseline_txns") > 0, populated_bins_psi + empty_bins_psi).alias(
                "stability_index"
            )
        )
    )
