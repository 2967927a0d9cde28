"""Detect per-user behaviour patterns not covered by the four scoring rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lag,
    lead,
    lit,
    sqrt,
    try_divide,
    unix_micros,
    unix_seconds,
    var_pop,
    when,
)

from chargesift.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
)
from chargesift.functions.money import (
    sum_totals,
    to_exact_total,
    exact_sum,
    round_to_cents,
    total_amount,
)
from chargesift.operators.cleaning import has_event_time
from chargesift.operators.ordered import with_earlier_row_count, with_lookback_columns
from chargesift.operators.scoring import with_velocity
from chargesift.operators.sessions import number_sessions, session_pieces
from chargesift.operators.skew import attach, apply_with_skew_handling
from chargesift.operators.trailing import (
    apply_per_period,
    cumulative_sum,
    trailing_sum,
    with_epoch_second,
)
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import HISTORY_ORDER, STORE_KEY
from chargesift.scratch import materialize


def detect_velocity_bursts(
    cleaned: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Sessionize velocity rule hits, counted across midnight, into bursts so each is reviewed once."""
    gap_seconds = rules.velocity_seconds
    hits = with_velocity(cleaned.filter(has_event_time()), rules).filter(
        col("txn_count_10min") > rules.velocity_limit
    )
    agg_exprs = (
        F.count("*").alias("txns"),
        F.max("txn_count_10min").alias("peak"),
        exact_sum().alias("spent"),
    )
    partial_sessions = session_pieces(hits, gap_seconds, *agg_exprs)
    return (
        number_sessions(
            partial_sessions,
            unix_seconds("first_at"),
            unix_seconds("last_at"),
            gap_seconds,
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_at").alias("burst_start"),
            F.max("last_at").alias("burst_end"),
            F.sum("txns").alias("txn_count"),
            F.max("peak").alias("peak_count"),
            round_to_cents(sum_totals("spent")).alias("total_amount"),
        )
        .drop("session_no")
    )


def compute_long_window_velocity(cleaned: DataFrame) -> DataFrame:
    """Compute the user's rolling 1h and 24h count and spend, and 1h distinct merchants, for each dated row."""
    keys = ["user_id"]
    output_cols = [
        *STORE_KEY,
        "user_id",
        "txn_count_1h",
        "amount_1h",
        "merchants_1h",
        "txn_count_24h",
        "amount_24h",
    ]

    def compute_with_windows(df: DataFrame) -> DataFrame:
        # The windows partitioned by user and merchant reuse this single shuffle by user.
        activity = df.repartition(*keys).withColumns(
            {"txns": lit(1), "spent": to_exact_total()}
        )
        return _with_rolling_metrics(
            _mark_merchant_sessions(activity, keys), keys
        ).select(output_cols)

    def compute_period_metrics(
        activity: DataFrame, period_keys: list[str]
    ) -> DataFrame:
        agg_exprs = [
            F.sum(name).alias(name) for name in ("txns", "stays_begun", "stays_ended")
        ]
        agg_exprs.append(sum_totals("spent").alias("spent"))
        return _with_rolling_metrics(
            _mark_merchant_sessions(activity, period_keys)
            .groupBy(*period_keys, "second")
            .agg(*agg_exprs),
            period_keys,
        )

    def compute_with_preaggregation(df: DataFrame) -> DataFrame:
        activity = df.groupBy(*keys, "merchant", "second").agg(
            F.count("*").alias("txns"), exact_sum().alias("spent")
        )
        return attach(
            df,
            apply_per_period(activity, keys, DAY, compute_period_metrics),
            [*keys, "second"],
        ).select(output_cols)

    return apply_with_skew_handling(
        with_epoch_second(cleaned.filter(has_event_time())),
        keys,
        compute_with_windows,
        compute_with_preaggregation,
    )


def _mark_merchant_sessions(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark the first and last row of each session: transactions at one merchant at most an hour apart.

    A merchant appears in a trailing one-hour window if and only if one of its sessions overlaps it,
    and at most one can. The distinct merchant count is therefore sessions started minus sessions expired.
    """
    merchant_window = Window.partitionBy(*keys, "merchant").orderBy("second")

    def is_session_boundary(adjacent_second: Column) -> Column:
        is_within_gap = (F.abs(adjacent_second - col("second")) <= HOUR).eqNullSafe(
            True
        )
        return (col("merchant").isNotNull() & ~is_within_gap).cast("int")

    return activity.withColumns(
        {
            "stays_begun": is_session_boundary(lag("second").over(merchant_window)),
            "stays_ended": is_session_boundary(lead("second").over(merchant_window)),
        }
    )


def _with_rolling_metrics(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    sessions_started = cumulative_sum(col("stays_begun"), keys, 0)
    sessions_expired = cumulative_sum(col("stays_ended"), keys, HOUR + 1)
    return activity.withColumns(
        {
            "txn_count_1h": trailing_sum(col("txns"), keys, HOUR),
            "amount_1h": round_to_cents(
                sum_totals(
                    "spent", lambda component: trailing_sum(component, keys, HOUR)
                )
            ),
            "merchants_1h": sessions_started - sessions_expired,
            "txn_count_24h": trailing_sum(col("txns"), keys, DAY),
            "amount_24h": round_to_cents(
                sum_totals(
                    "spent", lambda component: trailing_sum(component, keys, DAY)
                )
            ),
        }
    )


def detect_amount_outliers(
    cleaned: DataFrame,
    min_history: int = 5,
    min_stddev: float = 0.01,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return transactions whose amount has a high z-score relative to the user's earlier days."""
    dated_txns = cleaned.filter(has_event_time()).select(
        *STORE_KEY, "user_id", "amount"
    )
    daily_stats = dated_txns.groupBy("user_id", "date_partition").agg(
        F.count("*").alias("txns"),
        avg("amount").alias("mean"),
        var_pop("amount").alias("variance"),
    )
    user_window = Window.partitionBy("user_id").orderBy("date_partition")
    prior_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    # Centre the moments on the first day's mean to avoid catastrophic cancellation on large, stable amounts.
    offset = col("mean") - col("origin")
    count = F.sum("txns").over(prior_days_window)
    first_moment = F.sum(col("txns") * offset).over(prior_days_window)
    second_moment = F.sum(col("txns") * (col("variance") + offset * offset)).over(
        prior_days_window
    )
    sum_squared_deviations = greatest(
        second_moment - first_moment * first_moment / count, lit(0.0)
    )
    history_stats = (
        daily_stats.withColumn("origin", first("mean").over(user_window))
        .select(
            "user_id",
            "date_partition",
            count.alias("history_txns"),
            (col("origin") + first_moment / count).alias("history_mean"),
            sqrt(try_divide(sum_squared_deviations, count - 1)).alias("history_stddev"),
        )
        .filter(
            (col("history_txns") >= min_history) & (col("history_stddev") >= min_stddev)
        )
    )
    return (
        attach(dated_txns, history_stats, ["user_id", "date_partition"])
        .withColumn(
            "z_score", expr("try_divide(amount - history_mean, history_stddev)")
        )
        .filter(col("z_score") > min_z_score)
    )


def detect_rapid_country_changes(
    cleaned: DataFrame, within_seconds: int = HOUR
) -> DataFrame:
    """Return transactions made shortly after the user's previous one, but in a different country."""
    txns_with_country = cleaned.filter(
        has_event_time() & col("transaction_country").isNotNull()
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_transaction_id": lag("transaction_id").over(window),
            "previous_country": lag("transaction_country").over(window),
            "gap_seconds": unix_seconds("timestamp")
            - unix_seconds(lag("timestamp").over(window)),
        }

    txns = txns_with_country.select(
        *STORE_KEY, "user_id", "transaction_country", "timestamp"
    )
    return (
        with_lookback_columns(txns, ["user_id"], HISTORY_ORDER, 1, build_lag_columns)
        .filter(
            (col("previous_country") != col("transaction_country"))
            & (col("gap_seconds") <= within_seconds)
        )
        .drop("timestamp")
    )


def detect_new_device_usage(cleaned: DataFrame) -> DataFrame:
    """Return each existing user's first use of a new device, with its prior user count and first-hour spend."""
    user_device_keys = ["user_id", "device_id"]
    device_txns = cleaned.filter(
        has_event_time() & col("device_id").isNotNull()
    ).select(*user_device_keys, "timestamp", "amount")
    # The first hour spans at most two hourly buckets. Joining on them reduces skew from hot user-device pairs.
    first_hour_bucket = period_index(unix_seconds("first_used_at"), HOUR)
    first_uses = (
        device_txns.groupBy(*user_device_keys)
        .agg(F.min("timestamp").alias("first_used_at"))
        .withColumn(
            "clock_hour", explode(array(first_hour_bucket, first_hour_bucket + 1))
        )
    )
    bucketed_txns = device_txns.withColumn(
        "clock_hour", period_index(unix_seconds("timestamp"), HOUR)
    )
    first_hour_stats = materialize(
        attach(bucketed_txns, first_uses, [*user_device_keys, "clock_hour"])
        .filter(
            unix_micros("timestamp") - unix_micros("first_used_at")
            <= HOUR * MICROS_PER_SECOND
        )
        .groupBy(*user_device_keys, "first_used_at")
        .agg(
            F.count("*").alias("first_hour_txns"),
            total_amount().alias("first_hour_amount"),
        )
    )
    prior_device_counts = with_earlier_row_count(
        first_hour_stats, ["user_id"], "first_used_at", "known_devices"
    )
    prior_user_counts = with_earlier_row_count(
        first_hour_stats, ["device_id"], "first_used_at", "earlier_users"
    )
    return (
        prior_device_counts.filter("known_devices > 0")
        .join(
            prior_user_counts.select(*user_device_keys, "earlier_users"),
            user_device_keys,
        )
        .select(
            *user_device_keys,
            "first_used_at",
            "known_devices",
            "earlier_users",
            "first_hour_txns",
            "first_hour_amount"
        )
    )


def detect_card_testing(
    cleaned: DataFrame,
    probe_threshold: float = 5.0,
    large_charge_threshold: float = 500.0,
    min_probes: int = 3,
    within_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Return large charges that follow several small probe charges on the same card, ignoring same-second probes."""
    card_keys = ["user_id", "card_last4"]
    is_probe = (col("amount") > 0) & (col("amount") < probe_threshold)
    is_large_charge = col("amount") > large_charge_threshold
    txns = with_epoch_second(
        cleaned.filter(
            has_event_time()
            & col("card_last4").isNotNull()
            & (is_probe | is_large_charge)
        )
    )
    probes_per_second = txns.groupBy(*card_keys, "second").agg(
        count_if(is_probe).alias("probes"),
        F.min(when(is_probe, col("timestamp"))).alias("probed_at"),
    )

    def with_prior_probe_stats(df: DataFrame, keys: list[str]) -> DataFrame:
        lookback_window = (
            Window.partitionBy(*keys)
            .orderBy("second")
            .rangeBetween(-within_seconds, -1)
        )
        return df.withColumns(
            {
                "probe_count": F.sum("probes").over(lookback_window),
                "first_probe_at": F.min("probed_at").over(lookback_window),
            }
        )

    probe_stats = apply_per_period(
        probes_per_second, card_keys, within_seconds, with_prior_probe_stats
    ).filter(col("probe_count") >= min_probes)
    suspicious_charges = attach(
        txns.filter(is_large_charge), probe_stats, [*card_keys, "second"]
    )
    return suspicious_charges.select(
        *STORE_KEY, *card_keys, "amount", "probe_count", "first_probe_at"
    )
