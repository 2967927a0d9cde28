"""Trailing time window aggregations. Input rows must have their epoch second in the ``second`` column."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, unix_seconds

from chargesift.functions.clock import HOUR, period_index

_PERIOD = "_period"


def with_epoch_second(df: DataFrame) -> DataFrame:
    """Add ``second``: the timestamp floored to seconds since the epoch."""
    return df.withColumn("second", unix_seconds("timestamp"))


def cumulative_sum(value: Column, keys: Sequence[str], seconds_ago: int) -> Column:
    """Return the running sum of ``value`` per key, up to and including ``seconds_ago`` before the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("second")
        .rangeBetween(Window.unboundedPreceding, -seconds_ago)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def trailing_sum(value: Column, keys: Sequence[str], lookback_seconds: int) -> Column:
    """Sum ``value`` per key from ``lookback_seconds`` before the current row through the row's own second.

    Subtracting two running sums takes a single pass regardless of row density, whereas
    a sliding window frame would be re-aggregated in full at every step.
    """
    return cumulative_sum(value, keys, 0) - cumulative_sum(
        value, keys, max(lookback_seconds + 1, 0)
    )


def apply_per_period(
    per_second_df: DataFrame,
    keys: Sequence[str],
    lookback_seconds: int,
    transform: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Apply a trailing window transform separately to each key and time period.

    ``per_second_df`` must be aggregated by second, which bounds the rows per period regardless of volume.
    The last ``lookback_seconds`` of each period are replicated into the next as overlap. ``transform``
    receives the rows and the extended partition keys, and must preserve those columns and ``second``.
    """
    period_seconds = max(lookback_seconds, HOUR)
    row_period = period_index(col("second"), period_seconds)
    last_period = period_index(col("second") + max(lookback_seconds, 0), period_seconds)
    exploded_df = per_second_df.withColumn(
        _PERIOD, explode(sequence(row_period, last_period))
    )
    return (
        transform(exploded_df, [*keys, _PERIOD])
        .filter(col(_PERIOD) == row_period)
        .drop(_PERIOD)
    )
