"""Exact, overflow-safe sums and ratios of monetary amounts.

Amounts are stored as doubles, but totals must not depend on task completion order, and half cents
must always round away from zero. Intermediate totals are therefore structs with two components:
``decimal``, the exact sum of all amounts below 10^15, and ``vast``, a double for larger amounts, which
lack cent precision and could overflow a decimal. The ``*_sql`` functions return Spark SQL expressions
shared by the DataFrame and SQL versions of each report.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, zeroifnull

TOTAL_COMPONENTS = ("decimal", "vast")
_DECIMAL_TYPE = "DECIMAL(38, 10)"
EXACT_TOTAL_TYPE = f"STRUCT<decimal: {_DECIMAL_TYPE}, vast: DOUBLE>"

_OVERFLOW_THRESHOLD = 1e15
_IS_WHOLE_CENTS_SQL = "(abs(amount) < 1e10 AND amount = rint(amount * 100) / 100)"
_CENTS_SQL = "try_cast(rint(amount * 100) AS BIGINT)"


def total_amount_sql(condition: str = "true") -> str:
    """Return SQL that sums ``amount`` over rows matching ``condition``, to two decimal places; 0 if none match."""
    decimal_sum, overflow_sum = _component_sums_sql(condition)
    return f"(double(round({decimal_sum}, 2)) + {overflow_sum})"


def mean_amount_sql() -> str:
    """Return SQL for the mean ``amount``, rounded to two decimal places."""
    decimal_sum, overflow_sum = _component_sums_sql("true")
    return f"if({overflow_sum} = 0, {quotient_sql(decimal_sum, 'count(*)')}, round((double({decimal_sum}) + {overflow_sum}) / count(*), 2))"


def quotient_sql(dividend: str, divisor: str) -> str:
    """Return SQL that divides an integer or decimal by a count, rounded to two decimal places.

    Plain decimal division causes double rounding, which can round up a value just below the
    midpoint. Truncating to three decimal places first avoids this.
    """
    return f"double(round((({dividend}) * 1000 div ({divisor})) * 0.001, 2))"


def percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for one count as a percentage of another, rounded to two decimal places."""
    return quotient_sql(f"({numerator}) * 100", denominator)


def total_amount(condition: str = "true") -> Column:
    """Return :func:`total_amount_sql` as a column expression."""
    return expr(total_amount_sql(condition))


def to_exact_total(amount: Column | str = "amount") -> Column:
    """Convert a double amount to an exact-total struct."""
    is_overflow = F.abs(amount) >= _OVERFLOW_THRESHOLD
    components = when(~is_overflow, _to_column(amount)).try_cast(_DECIMAL_TYPE), when(
        is_overflow, _to_column(amount)
    )
    return _build_total_struct(*map(zeroifnull, components))


def exact_sum(condition: str = "true") -> Column:
    """Sum ``amount`` over rows matching ``condition`` into an exact-total struct for further aggregation."""
    return _build_total_struct(*map(expr, _component_sums_sql(condition)))


def sum_totals(
    totals: Column | str, sum_fn: Callable[[Column], Column] = F.sum
) -> Column:
    """Sum exact totals by applying ``sum_fn``, such as an aggregate or window sum, to each component."""
    return _build_total_struct(
        *(sum_fn(_to_column(totals)[component]) for component in TOTAL_COMPONENTS)
    )


def plus(total: Column | str, amount: Column) -> Column:
    """Add an amount to an exact total."""
    return _build_total_struct(
        *(
            _to_column(total)[component] + to_exact_total(amount)[component]
            for component in TOTAL_COMPONENTS
        )
    )


def round_to_cents(total: Column | str) -> Column:
    """Convert an exact total to a double rounded to two decimal places. A null from an empty sum becomes 0."""
    return zeroifnull(
        F.round(_to_column(total)["decimal"], 2).cast("double")
        + _to_column(total)["vast"]
    )


def _component_sums_sql(condition: str) -> tuple[str, str]:
    """Return SQL for the decimal and overflow components of a sum.

    Decimal arithmetic costs several times as much as scanning the rows, so it is reserved for rare
    amounts that are very large or have fractional cents. All others are summed as integer cents, split
    into high and low six-digit parts that can each be summed over nine trillion rows without overflow.
    """

    def build_sum_sql(value: str, predicate: str) -> str:
        return f"zeroifnull(sum({value}) FILTER (WHERE ({condition}) AND {predicate}))"

    high_sum, low_sum = (
        f"{build_sum_sql(f'{_CENTS_SQL} {op} 1000000', _IS_WHOLE_CENTS_SQL)}::DECIMAL(19, 0)"
        for op in ("div", "%")
    )
    fallback_sum = build_sum_sql(
        f"try_cast(amount AS {_DECIMAL_TYPE})",
        f"NOT {_IS_WHOLE_CENTS_SQL} AND abs(amount) < {_OVERFLOW_THRESHOLD}D",
    )
    return (
        f"({high_sum} * 10000 + {low_sum} * 0.01 + {fallback_sum})::{_DECIMAL_TYPE}",
        build_sum_sql("amount", f"abs(amount) >= {_OVERFLOW_THRESHOLD}D"),
    )


def _build_total_struct(decimal_sum: Column, overflow_sum: Column) -> Column:
    return struct(
        decimal_sum.cast(_DECIMAL_TYPE).alias("decimal"), overflow_sum.alias("vast")
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
