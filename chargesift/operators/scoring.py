"""Rule-based fraud scoring, including the per-user counts that two of the rules need."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, least, lit, row_number

from chargesift.functions.rules import build_rule_flags, weighted_score
from chargesift.operators.cleaning import has_event_time
from chargesift.operators.ordered import top_n_per_group
from chargesift.operators.shards import SHARD, DayShards
from chargesift.operators.skew import attach, is_broadcastable, apply_with_skew_handling
from chargesift.operators.trailing import (
    apply_per_period,
    trailing_sum,
    with_epoch_second,
)
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import CLEANED, SCORED, STORE_KEY
from chargesift.scratch import materialize

SCORE_COLUMNS = SCORED.names[len(CLEANED) :]

_TRANSACTION_ORDER = ["second", "transaction_id", "date_partition"]


def score(
    cleaned: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    *,
    across_days: bool = False,
    unknown_geo_as_false: bool = False,
    shards: DayShards | None = None,
) -> DataFrame:
    """Add the four flags, the two counts, ``fraud_score`` and ``is_flagged_fraud`` to rows with an event time.

    Counts reset daily, so each day can be scored independently; ``across_days`` computes them over the
    user's whole history. If a missing country makes the geo flag null, the score is null too;
    ``unknown_geo_as_false`` treats the flag as false instead and marks those rows in ``geo_unknown``.
    With ``shards``, the scoring shuffle also partitions the rows for writing by day.
    """
    lookbacks = {"txn_count_10min": rules.velocity_seconds}
    counted = with_rule_counts(
        cleaned, lookbacks, rules.merchant_rows, across_days, shards
    )
    flags = build_rule_flags(
        rules, col("txn_count_10min"), col("merchant_repeat_count")
    )
    indicators = {}
    if unknown_geo_as_false:
        indicators["geo_unknown"] = flags["flag_geo_anomaly"].isNull()
        flags["flag_geo_anomaly"] = flags["flag_geo_anomaly"].eqNullSafe(True)
    fraud_score = weighted_score(rules, flags)
    outputs = {
        "fraud_score": fraud_score,
        "is_flagged_fraud": fraud_score >= rules.flag_score,
    }
    return counted.withColumns(flags | outputs | indicators).selectExpr(
        *cleaned.columns, *SCORE_COLUMNS, *indicators
    )


def with_rule_counts(
    cleaned: DataFrame,
    lookbacks: Mapping[str, int],
    repeat_cap: int,
    across_days: bool = False,
    shards: DayShards | None = None,
) -> DataFrame:
    """Return the rows with an event time, adding ``merchant_repeat_count`` and one count per lookback.

    ``lookbacks`` maps column names to trailing window lengths in seconds, inclusive at both ends.
    The repeat count numbers the user's visits to the merchant, capped at ``repeat_cap``. Non-skewed
    users need one shuffle; a hot user's rows are never gathered in a single task.
    """
    if across_days and shards:
        raise ValueError("Counts across days can't be taken in shards of a single day.")
    keys = ["user_id"] if across_days else ["user_id", "date_partition"]

    def count_ordinary(df: DataFrame) -> DataFrame:
        df, window_keys = (
            (shards.arrange(df, F.hash("user_id")), [*keys, SHARD])
            if shards
            else (df, keys)
        )
        visit_no = row_number().over(
            Window.partitionBy(*window_keys, "merchant").orderBy(*_TRANSACTION_ORDER)
        )
        return _count_by_window(df, window_keys, lookbacks, lit(1)).withColumn(
            "visit_no", visit_no
        )

    def count_hot(df: DataFrame) -> DataFrame:
        # Both summaries use one narrow table. The full rows aren't materialized, so column pruning still applies.
        visits = materialize(df.select("user_id", "merchant", *_TRANSACTION_ORDER))
        first_visits = top_n_per_group(
            visits, [*keys, "merchant"], _TRANSACTION_ORDER, repeat_cap - 1, "visit_no"
        )
        ranks = first_visits.select(*STORE_KEY, "visit_no")
        counts = _counts_per_second(visits, keys, lookbacks)
        if shards:
            # Rows being written keep all their columns, so shuffle joins on them are expensive.
            ranks = _broadcast_if_small(ranks)
            counts = _broadcast_if_small(counts)
        counted = attach(df.join(ranks, STORE_KEY, "left"), counts, [*keys, "second"])
        return shards.arrange(counted, F.hash("transaction_id")) if shards else counted

    counted = apply_with_skew_handling(
        with_epoch_second(cleaned.filter(has_event_time())),
        keys,
        count_ordinary,
        count_hot,
    )
    # least() ignores nulls, so unranked visits beyond the top N get the cap.
    repeat_count = least("visit_no", lit(repeat_cap)).cast("long")
    return counted.withColumn("merchant_repeat_count", repeat_count).drop(
        "second", "visit_no", SHARD
    )


def with_velocity(
    transactions: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Add only ``txn_count_10min``, counted across days. Requires just ``user_id`` and ``timestamp``."""
    keys = ["user_id"]
    lookbacks = {"txn_count_10min": rules.velocity_seconds}
    return apply_with_skew_handling(
        with_epoch_second(transactions),
        keys,
        ordinary=lambda df: _count_by_window(df, keys, lookbacks, lit(1)),
        hot=lambda df: attach(
            df, _counts_per_second(df, keys, lookbacks), [*keys, "second"]
        ),
    ).drop("second")


def _broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize a summary and broadcast it if small. AQE would only know its size after shuffling both sides."""
    materialized = materialize(summary)
    return broadcast(materialized) if is_broadcastable(materialized) else materialized


def _count_by_window(
    df: DataFrame, keys: Sequence[str], lookbacks: Mapping[str, int], weight: Column
) -> DataFrame:
    return df.withColumns(
        {
            name: trailing_sum(weight, keys, seconds)
            for name, seconds in lookbacks.items()
        }
    )


def _counts_per_second(
    df: DataFrame, keys: Sequence[str], lookbacks: Mapping[str, int]
) -> DataFrame:
    """Compute the lookback counts per group and second; all rows in that second share them."""
    return apply_per_period(
        df.groupBy(*keys, "second").agg(count("*").alias("txns")),
        keys,
        max(lookbacks.values()),
        lambda counts, period_keys: _count_by_window(
            counts, period_keys, lookbacks, col("txns")
        ),
    ).drop("txns")
