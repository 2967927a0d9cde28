"""Evaluate the rules against ground-truth labels and test alternative settings."""

from collections.abc import Sequence
from dataclasses import fields
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    inline_outer,
    least,
    lit,
    rank,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chargesift.functions.money import (
    sum_totals,
    exact_sum,
    round_to_cents,
    total_amount,
)
from chargesift.functions.rules import is_flagged, build_rule_flags, weighted_score
from chargesift.operators.ordered import with_running_totals
from chargesift.operators.scoring import with_rule_counts
from chargesift.rule_set import FLAG_COLUMNS, STANDARD_RULES, RuleSet
from chargesift.sources.tables import create_empty_df

SCORE_THRESHOLDS = range(0, 101, 10)
# Capped so that each pass's aggregation stays within Spark's codegen limits.
RULE_SETS_PER_PASS = 16

_WEIGHT_COLUMNS = ["geo_weight", "amount_weight", "velocity_weight", "merchant_weight"]
_BACKTEST_COUNTS = {
    "alerts": "{alert}",
    "true_positives": "{alert} AND is_fraud_label",
    "false_positives": "{alert} AND NOT is_fraud_label",
    "false_negatives": "NOT {alert} AND is_fraud_label",
    "newly_flagged": "{alert} AND NOT flagged_today",
    "no_longer_flagged": "NOT {alert} AND flagged_today",
}


def evaluate_against_labels(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of the fraud flag against the labels."""
    flagged = is_flagged()
    is_fraud = col("is_fraud_label")
    return scored.agg(
        count_if(flagged & is_fraud).alias("true_positives"),
        count_if(flagged & ~is_fraud).alias("false_positives"),
        count_if(~flagged & is_fraud).alias("false_negatives"),
        count_if(~flagged & ~is_fraud).alias("true_negatives"),
        count_if(is_fraud.isNull()).alias("unlabelled"),
    ).selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS flag_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS flag_recall",
    )


def rule_effectiveness(scored: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Compute each rule's hits, precision and recall, and count the alerts that would not fire without it."""
    is_fraud = col("is_fraud_label")

    def build_rule_metrics(flag_column: str, weight: int) -> Column:
        is_hit = col(flag_column)
        true_positives = count_if(is_hit & is_fraud)
        false_positives = count_if(is_hit & ~is_fraud)
        is_decisive = (
            is_hit & is_flagged() & (col("fraud_score") - weight < rules.flag_score)
        )
        return struct(
            lit(flag_column.removeprefix("flag_")).alias("rule_name"),
            count_if(is_hit).alias("hits"),
            true_positives.alias("fraud_hits"),
            false_positives.alias("legit_hits"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "rule_precision"
            ),
            try_divide(true_positives, count_if(is_fraud)).alias("rule_recall"),
            count_if(is_decisive).alias("decisive_hits"),
        )

    rule_metrics = array(
        [
            build_rule_metrics(flag_column, weight)
            for flag_column, weight in rules.weights.items()
        ]
    )
    return scored.agg(rule_metrics.alias("rules")).select(inline("rules"))


def compute_rule_overlap(scored: DataFrame) -> DataFrame:
    """Aggregate row counts, label counts and labelled fraud amount per combination of flags."""
    is_fraud = col("is_fraud_label")
    return scored.groupBy(*FLAG_COLUMNS, "fraud_score").agg(
        count("*").alias("total_txns"),
        count_if(is_fraud).alias("labelled_fraud"),
        count_if(~is_fraud).alias("labelled_legit"),
        total_amount("is_fraud_label").alias("labelled_fraud_amount"),
    )


def sweep_score_thresholds(
    scored: DataFrame, thresholds: Sequence[int] = SCORE_THRESHOLDS
) -> DataFrame:
    """Compute alert counts, precision, recall and missed fraud amount at each score threshold."""
    is_fraud = col("is_fraud_label")
    per_score_df = scored.groupBy("fraud_score").agg(
        count("*").alias("txns"),
        count_if(is_fraud).alias("frauds"),
        count_if(~is_fraud).alias("legits"),
        exact_sum("is_fraud_label").alias("fraud_amount"),
    )
    is_alert = (col("fraud_score") >= col("cut_off")).eqNullSafe(True)

    def sum_over_alerts(count_column: str) -> Column:
        return zeroifnull(F.sum(when(is_alert, col(count_column))))

    true_positives = sum_over_alerts("frauds")
    false_positives = sum_over_alerts("legits")
    return (
        _collect_to_single_row(per_score_df)
        .withColumn("cut_off", explode(lit(list(thresholds))))
        .select("cut_off", inline_outer("groups"))
        .groupBy("cut_off")
        .agg(
            sum_over_alerts("txns").alias("alerts"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "flag_precision"
            ),
            try_divide(true_positives, F.sum("frauds")).alias("flag_recall"),
            round_to_cents(sum_totals(when(~is_alert, col("fraud_amount")))).alias(
                "missed_amount"
            ),
        )
    )


def compute_amount_threshold_curve(cleaned: DataFrame) -> DataFrame:
    """Compute the high-amount rule's precision-recall curve, using each labelled amount as a threshold."""
    labelled_df = cleaned.filter("is_fraud_label IS NOT NULL")
    is_fraud = col("is_fraud_label")
    per_amount_df = labelled_df.groupBy("amount").agg(
        count_if(is_fraud).alias("frauds"), count_if(~is_fraud).alias("legits")
    )
    running_totals = {
        "frauds_from_here": col("frauds"),
        "legits_from_here": col("legits"),
    }
    true_positives = expr("frauds_from_here - frauds")
    false_positives = expr("legits_from_here - legits")
    return with_running_totals(
        per_amount_df, [], [desc("amount")], running_totals
    ).select(
        col("amount").alias("amount_limit"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, true_positives + false_positives).alias(
            "rule_precision"
        ),
        try_divide(true_positives, lit(labelled_df.filter(is_fraud).count())).alias(
            "rule_recall"
        ),
    )


def count_labels_by_flags(scored: DataFrame) -> DataFrame:
    """Count labelled rows as ``frauds`` and ``legits`` per combination of flags. Returns at most 24 rows."""
    is_fraud = col("is_fraud_label")
    return (
        scored.filter(is_fraud.isNotNull())
        .groupBy(*FLAG_COLUMNS)
        .agg(count_if(is_fraud).alias("frauds"), count_if(~is_fraud).alias("legits"))
    )


def search_rule_weights(scored: DataFrame, step: int = 10) -> DataFrame:
    """Grid-search score thresholds and weights that sum to 100, in multiples of ``step``, and rank by F1.

    Rows with the same flags get the same prediction from any given candidate, so the data is scanned
    once and the candidates are evaluated on the aggregated flag combinations.
    """
    candidates_df = (
        _collect_to_single_row(count_labels_by_flags(scored))
        .selectExpr("*", f"explode(sequence(0, 100, {step})) AS geo_weight")
        .selectExpr(
            "*", f"explode(sequence(0, 100 - geo_weight, {step})) AS amount_weight"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, 100 - geo_weight - amount_weight, {step})) AS velocity_weight",
        )
        .selectExpr(
            "*", "100 - geo_weight - amount_weight - velocity_weight AS merchant_weight"
        )
        .selectExpr("*", f"explode(sequence({step}, 100, {step})) AS cut_off")
    )
    score_sql = " + ".join(
        f"int({flag}) * {weight}" for flag, weight in zip(FLAG_COLUMNS, _WEIGHT_COLUMNS)
    )
    f1_sql = "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives)"
    return (
        candidates_df.select(*_WEIGHT_COLUMNS, "cut_off", inline_outer("groups"))
        .withColumn("alert", expr(f"({score_sql} >= cut_off) IS TRUE"))
        .groupBy(*_WEIGHT_COLUMNS, "cut_off")
        .agg(
            expr("sum(if(alert, frauds, 0))").alias("true_positives"),
            expr("sum(if(alert, legits, 0))").alias("false_positives"),
            expr("zeroifnull(sum(if(alert, 0, frauds)))").alias("false_negatives"),
        )
        .withColumn("f1", zeroifnull(expr(f1_sql)))
        .withColumn("f1_rank", rank().over(Window.orderBy(desc("f1"))))
    )


def backtest(
    cleaned: DataFrame, rule_sets: DataFrame, baseline_rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Compare the alerts of each rule set in ``rule_sets`` with the labels and the baseline flags.

    Rule sets are configuration that determines the query plan. They are evaluated in batches,
    and each batch shares a single shuffle and sort of the transaction history.
    """
    batches = batched(rule_sets.toLocalIterator(), RULE_SETS_PER_PASS)
    counts_ddl = ", ".join(f"{name} bigint" for name in _BACKTEST_COUNTS)
    empty_df = create_empty_df(
        cleaned.sparkSession, f"rule_set_id bigint, rule_set_name string, {counts_ddl}"
    )
    return reduce(
        DataFrame.unionByName,
        (_run_backtest_pass(cleaned, batch, baseline_rules) for batch in batches),
        empty_df,
    )


def _run_backtest_pass(
    cleaned: DataFrame, rule_set_rows: Sequence[Row], baseline_rules: RuleSet
) -> DataFrame:
    rules_by_column = {
        f"alert_{index}": RuleSet.from_settings(
            {field.name: row[field.name] for field in fields(RuleSet)}
        )
        for index, row in enumerate(rule_set_rows)
    }
    all_rule_sets = rules_by_column | {"flagged_today": baseline_rules}
    velocity_windows = sorted(
        {rules.velocity_seconds for rules in all_rule_sets.values()}
    )
    # Cap the merchant repeat count: values above a rule set's limit + 1 don't change its result.
    repeat_cap = max(
        min(rules.merchant_rows, rules.merchant_limit + 1)
        for rules in all_rule_sets.values()
    )
    with_counts_df = with_rule_counts(
        cleaned,
        {f"recent_{index}": seconds for index, seconds in enumerate(velocity_windows)},
        repeat_cap,
    )

    def is_alert(rules: RuleSet) -> Column:
        recent_count = col(f"recent_{velocity_windows.index(rules.velocity_seconds)}")
        repeat_count = least("merchant_repeat_count", lit(rules.merchant_rows))
        return (
            weighted_score(rules, build_rule_flags(rules, recent_count, repeat_count))
            >= rules.flag_score
        ).eqNullSafe(True)

    def build_result_struct(row: Row, alert_column: str) -> Column:
        return struct(
            lit(row.rule_set_id).cast("long").alias("rule_set_id"),
            lit(row.rule_set_name).alias("rule_set_name"),
            *[
                expr(f"count_if({predicate.format(alert=alert_column)}) AS {name}")
                for name, predicate in _BACKTEST_COUNTS.items()
            ],
        )

    return (
        with_counts_df.withColumns(
            {name: is_alert(rules) for name, rules in all_rule_sets.items()}
        )
        .agg(
            array(list(map(build_result_struct, rule_set_rows, rules_by_column))).alias(
                "results"
            )
        )
        .select(inline("results"))
    )


def _collect_to_single_row(df: DataFrame) -> DataFrame:
    """Collect a small aggregated DataFrame into a ``groups`` array. Returns one row even for empty input."""
    return df.agg(collect_list(struct("*")).alias("groups"))
