"""Mine short, interpretable rules for fraud that the current rules miss.

A rule is a SQL predicate of up to three conditions joined by AND, and runs directly on the scored table.
Rules are found by sequential covering: pick the best rule, remove the rows it covers, and repeat.
The most recent 25% of days are held out to evaluate each rule on unseen data.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr

from chargesift.functions.rules import is_flagged
from chargesift.scratch import materialize
from chargesift.sources.day_store import collect_distinct_days, day_partition_filter

_INPUT_COLUMNS = [
    "timestamp",
    "amount",
    "transaction_country",
    "user_home_country",
    "txn_count_10min",
    "merchant_repeat_count",
]
_UTC_HOUR_SQL = "hour(convert_timezone('UTC', timestamp))"
_CANDIDATE_CONDITIONS = [
    *(f"amount BETWEEN 0 AND {limit}" for limit in (1, 2, 3, 5)),
    *(f"amount > {limit}" for limit in (100, 250, 500, 1000, 2000, 3000, 5000, 10000)),
    "amount < 0",
    "transaction_country <> user_home_country",
    *(
        f"{_UTC_HOUR_SQL} BETWEEN {start_hour} AND {start_hour + 5}"
        for start_hour in range(0, 24, 6)
    ),
    *(f"txn_count_10min >= {count}" for count in (2, 3, 4, 6)),
    "txn_count_10min < 10",
    *(f"merchant_repeat_count >= {count}" for count in (2, 3, 4)),
    "merchant_repeat_count = 1",
]
# Each country is also a candidate condition, after normalizing case and padding.
_NORMALIZED_COUNTRY_SQL = "upper(trim(transaction_country))"

# Bitmasks for every subset of a pattern's satisfied conditions, of size 0-2 and 1-3 respectively.
_ITEMSETS_UP_TO_TWO_SQL = "array_prepend(flatten(transform(met, a -> transform(filter(met, b -> b >= a), b -> a | b))), 0L)"
_ITEMSETS_ONE_TO_THREE_SQL = """
    flatten(transform(met, a -> concat(array(a),
        flatten(transform(filter(met, b -> b > a), b -> concat(array(a | b),
            transform(filter(met, c -> c > b), c -> a | b | c)))))))"""
_COUNT_CONDITIONS = {
    "train_hits": "NOT held_out",
    "train_frauds": "NOT held_out AND is_fraud_label",
    "holdout_hits": "held_out",
    "holdout_frauds": "held_out AND is_fraud_label",
}
_RESULT_SCHEMA = pa.schema(
    {
        "rule_no": pa.int32(),
        "rule": pa.string(),
        **dict.fromkeys(_COUNT_CONDITIONS, pa.int64()),
    }
)


def mine_rules(
    scored: DataFrame,
    max_rules: int = 5,
    min_precision: float = 0.25,
    min_frauds: int = 5,
) -> DataFrame:
    """Return rules in discovery order, with each rule's incremental coverage of labelled, unflagged rows.

    A rule's gain is the number of frauds it covers, minus ``min_precision`` per alert raised, minus one
    per condition. ``holdout_recall`` is the fraction of unflagged holdout fraud that the rule newly covers.
    """
    unflagged = scored.filter(~is_flagged() & col("is_fraud_label").isNotNull())
    examples = materialize(
        unflagged.select(*_INPUT_COLUMNS, "date_partition", "is_fraud_label")
    )
    days = sorted(collect_distinct_days(examples))
    examples = examples.withColumn(
        "held_out", day_partition_filter(days[len(days) - len(days) // 4 :])
    )
    uncovered = materialize(_count_condition_patterns(examples))

    num_conditions = bit_count("rule") + col("country").isNotNull().cast("int")
    gain = col("train_frauds") - min_precision * col("train_hits") - num_conditions
    mined_rules = []
    while len(mined_rules) < max_rules:
        candidates = _count_candidate_rules(uncovered).filter(
            (col("train_frauds") >= min_frauds) & (gain > 0)
        )
        best = candidates.orderBy(gain.desc(), "rule", "country").first()
        if best is None:
            break
        mined_rules.append(
            best.asDict()
            | {
                "rule_no": len(mined_rules) + 1,
                "rule": _format_rule(best.rule, best.country),
            }
        )
        matches_country = col("country").eqNullSafe(best.country) | (
            best.country is None
        )
        uncovered = uncovered.filter(
            ~(expr(f"pattern & {best.rule}L = {best.rule}L") & matches_country)
        )

    total_holdout_frauds = examples.filter("held_out AND is_fraud_label").count()
    return scored.sparkSession.createDataFrame(
        pa.Table.from_pylist(mined_rules, _RESULT_SCHEMA)
    ).selectExpr(
        "*",
        "train_frauds / train_hits AS train_precision",
        "try_divide(holdout_frauds, holdout_hits) AS holdout_precision",
        f"try_divide(holdout_frauds, {total_holdout_frauds}) AS holdout_recall",
    )


def _count_condition_patterns(examples: DataFrame) -> DataFrame:
    """Count rows by ``country`` and ``pattern``, a bitmask of satisfied conditions whose bits are listed in ``met``.

    Rows with the same country and pattern match the same rules. The conditions allow only about ten
    thousand patterns, regardless of data volume.
    """
    pattern_sql = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(_CANDIDATE_CONDITIONS)
    )
    bits_sql = f"transform(sequence(0, {len(_CANDIDATE_CONDITIONS) - 1}), bit -> shiftleft(1L, bit))"
    return (
        examples.groupBy(
            expr(_NORMALIZED_COUNTRY_SQL).alias("country"),
            expr(pattern_sql).alias("pattern"),
        )
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ]
        )
        .selectExpr("*", f"filter({bits_sql}, bit -> pattern & bit > 0) AS met")
    )


def _count_candidate_rules(patterns: DataFrame) -> DataFrame:
    """Aggregate counts for every candidate rule, identified by a ``rule`` bitmask and a ``country`` (null for any)."""
    sums = [F.sum(name).alias(name) for name in _COUNT_CONDITIONS]
    global_rules = (
        patterns.groupBy("met")
        .agg(*sums)
        .selectExpr(
            *_COUNT_CONDITIONS, f"explode({_ITEMSETS_ONE_TO_THREE_SQL}) AS rule"
        )
    )
    country_rules = patterns.filter("country IS NOT NULL").selectExpr(
        "country", *_COUNT_CONDITIONS, f"explode({_ITEMSETS_UP_TO_TWO_SQL}) AS rule"
    )
    return (
        country_rules.unionByName(global_rules, allowMissingColumns=True)
        .groupBy("rule", "country")
        .agg(*sums)
    )


def _format_rule(mask: int, country: str | None) -> str:
    conditions = [
        condition
        for bit, condition in enumerate(_CANDIDATE_CONDITIONS)
        if mask >> bit & 1
    ]
    if country is not None:
        # The country is untrusted input, so escape all non-alphanumeric characters.
        escaped_country = "".join(
            char if char.isalnum() else f"\\U{ord(char):08X}" for char in country
        )
        conditions.append(f"{_NORMALIZED_COUNTRY_SQL} = '{escaped_country}'")
    return " AND ".join(conditions)
