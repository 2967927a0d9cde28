"""Walk-forward backtest of daily retraining, using only the verdicts reported before each day.

The model is naive Bayes over a few low-cardinality features. Its parameters are counts that are
updated incrementally each day. All daily models are therefore cumulative sums over one small table,
and the history is read once regardless of how many days it spans.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    greatest,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from chargesift.functions.clock import utc_date
from chargesift.models.classifier import (
    AMOUNT_LEVEL,
    FOREIGN_COUNTRY,
    TIME_OF_DAY,
    VELOCITY_LEVEL,
)
from chargesift.operators.skew import attach
from chargesift.operators.verdicts import (
    get_final_verdicts,
    get_verdict_changes,
    with_final_labels,
)
from chargesift.schemas import STORE_KEY
from chargesift.scratch import materialize

# Roughly independent features, as naive Bayes assumes. The first is a constant that counts all rows.
_FEATURES = ("0", AMOUNT_LEVEL, FOREIGN_COUNTRY, TIME_OF_DAY, VELOCITY_LEVEL)
# Fraud pseudo-count that smooths each level's fraud rate towards the daily model's base rate.
_PRIOR_FRAUDS = 2.0


def predict_walk_forward(scored: DataFrame, reports: DataFrame) -> DataFrame:
    """Predict each row's ``fraud_probability`` from all earlier days, using point-in-time labels.

    A training row is fraud if that was its verdict at the start of the prediction day, and legitimate
    otherwise; stored labels are never used. The probability is null if the training data lacks either
    class. ``final_label`` is the row's label after all reports, for evaluating the predictions.
    """
    levels = expr(
        f"array({', '.join(f'bigint({feature})' for feature in _FEATURES)})"
    ).alias("levels")
    txns = materialize(
        scored.select(*STORE_KEY, "fraud_score", "is_fraud_label", levels)
    )
    level_counts = materialize(
        txns.groupBy("date_partition", "levels").agg(count("*").alias("txns"))
    )
    known_date = greatest("date_partition", utc_date("reported_at")).alias(
        "date_partition"
    )
    changes = attach(txns, get_verdict_changes(reports), ["transaction_id"]).select(
        known_date, "levels", "change"
    )
    models = _train_daily_models(
        level_counts.unionByName(changes, allowMissingColumns=True)
    )
    predictions = attach(
        txns, materialize(_predict(level_counts, models)), ["date_partition", "levels"]
    )
    return with_final_labels(predictions, get_final_verdicts(reports)).select(
        *STORE_KEY,
        "fraud_score",
        "training_rows",
        "training_frauds",
        col("is_fraud_label").alias("final_label"),
        "fraud_probability",
    )


def _explode_features(df: DataFrame) -> DataFrame:
    return df.select("*", posexplode("levels").alias("feature", "level"))


def _train_daily_models(events: DataFrame) -> DataFrame:
    """Count the rows ``seen`` before each day and the known ``frauds`` among them, per feature and level."""
    window = (
        Window.partitionBy("feature", "level")
        .orderBy("date_partition")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _explode_features(events)
        .groupBy("date_partition", "feature", "level")
        .agg(F.sum("txns").alias("seen"), F.sum("change").alias("frauds"))
        .withColumns(
            {name: zeroifnull(F.sum(name).over(window)) for name in ("seen", "frauds")}
        )
    )


def _predict(level_counts: DataFrame, models: DataFrame) -> DataFrame:
    """Return the training counts and fraud probability for each day and combination of levels."""
    training_rows = col("counts")[0]["seen"]
    training_frauds = col("counts")[0]["frauds"]
    prior_odds = training_frauds / (training_rows - training_frauds)

    def update_odds(odds: Column, level: Column) -> Column:
        expected_frauds = (level.seen - level.frauds) * prior_odds
        return odds * (level.frauds + _PRIOR_FRAUDS) / (expected_frauds + _PRIOR_FRAUDS)

    probability = aggregate(
        "counts", prior_odds, update_odds, lambda odds: odds / (1 + odds)
    )
    return (
        attach(
            _explode_features(level_counts),
            models,
            ["date_partition", "feature", "level"],
        )
        .groupBy("date_partition", "levels")
        .agg(
            sort_array(collect_list(struct("feature", "seen", "frauds"))).alias(
                "counts"
            )
        )
        .select(
            "date_partition",
            "levels",
            training_rows.alias("training_rows"),
            training_frauds.alias("training_frauds"),
            when(
                (training_frauds > 0) & (training_frauds < training_rows), probability
            ).alias("fraud_probability"),
        )
    )
