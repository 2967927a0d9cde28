"""Column expressions for the four risk rules and the fraud score, based on a row and its precomputed counts.

Rules follow SQL three-valued logic: if a rule can't be evaluated, both its flag and the score are null.
"""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, lit

from chargesift.rule_set import RuleSet


def is_foreign() -> Column:
    """Check whether the transaction country differs from the user's home country; null if either is null."""
    return col("transaction_country") != col("user_home_country")


def in_risky_country(rules: RuleSet) -> Column:
    """Check whether the country is on the static risk list; null for a null country, even if the list is empty."""
    risky_countries = lit(list(rules.risky_countries)).cast("array<string>")
    return array_contains(risky_countries, col("transaction_country"))


def geo_anomaly(is_risky: Column) -> Column:
    """Flag transactions in a risky country other than the user's home country."""
    return is_risky & is_foreign()


def high_amount(rules: RuleSet) -> Column:
    """Flag transactions above the high-amount threshold."""
    return col("amount") > rules.high_amount


def build_rule_flags(
    rules: RuleSet, recent_count: Column, repeat_count: Column
) -> dict[str, Column]:
    """Build all four flags, keyed by column name, from the user's recent transaction and merchant repeat counts."""
    exceeds_merchant_amount = col("amount") > rules.merchant_amount
    return {
        "flag_geo_anomaly": geo_anomaly(in_risky_country(rules)),
        "flag_high_amount": high_amount(rules),
        "flag_velocity": recent_count > rules.velocity_limit,
        "flag_merchant_abuse": (repeat_count > rules.merchant_limit)
        & exceeds_merchant_amount,
    }


def weighted_score(rules: RuleSet, flags: Mapping[str, Column]) -> Column:
    """Sum the weights of the flags that are true."""
    return reduce(
        add,
        (flags[name].cast("int") * weight for name, weight in rules.weights.items()),
    )


def is_flagged() -> Column:
    """Check whether a scored row counts as flagged in reports. A null score is treated as not flagged."""
    return col("is_flagged_fraud").eqNullSafe(True)
