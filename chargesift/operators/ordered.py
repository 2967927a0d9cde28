"""Ranks, running totals and lookbacks over ordered groups of any size.

A group that is too large for one task is range-partitioned into slices of consecutive rows.
The state each slice needs from earlier slices is prepended as carryover rows, and a regular
window is then evaluated per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    flatten,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from chargesift.operators.skew import attach, apply_with_skew_handling
from chargesift.scratch import materialize

# Up to this limit, Spark pushes a row-number filter down to each task before the shuffle.
_MAX_PUSHED_LIMIT = 1000

_SLICE = "_slice"
_IS_CARRYOVER = "_carried"

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    if limit <= _MAX_PUSHED_LIMIT:
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_running_totals(df, keys, order, {rank_col: lit(1)})
    return ranked.filter(col(rank_col) <= limit)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum per group for each of ``totals``, including the current row.

    If ``keys`` is empty, the whole table is one group. Ties in ``order`` are broken
    nondeterministically.
    """
    sliced = _slice(df.withColumns(dict(totals)), keys, order)
    earlier_slices = _slice_summary_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*[F.sum(name).alias(name) for name in totals])
        .withColumns({name: F.sum(name).over(earlier_slices) for name in totals})
    )

    def build_running_totals(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {name: F.sum(name).over(cumulative_window) for name in totals}

    return _apply_window_per_slice(sliced, carryover, keys, order, build_running_totals)


def with_earlier_row_count(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the number of rows in the group whose ``order_col`` is strictly lower."""

    def apply_window(group_df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(order_col))
        return group_df.withColumn(output_col, rank.cast("long") - 1)

    def apply_sliced_window(group_df: DataFrame) -> DataFrame:
        tie_counts = group_df.groupBy(*keys, order_col).agg(count("*").alias("ties"))
        running_counts = with_running_totals(
            tie_counts, keys, [order_col], {output_col: col("ties")}
        )
        earlier_counts = running_counts.select(
            *keys, order_col, (col(output_col) - col("ties")).alias(output_col)
        )
        return attach(group_df, earlier_counts, [*keys, order_col])

    return apply_with_skew_handling(df, keys, apply_window, apply_sliced_window)


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_lag: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``max_lag`` rows. ``order`` must be ascending with no ties."""

    def apply_window(group_df: DataFrame) -> DataFrame:
        return group_df.withColumns(
            dict(build_columns(Window.partitionBy(*keys).orderBy(*order)))
        )

    def apply_sliced_window(group_df: DataFrame) -> DataFrame:
        sliced = _slice(group_df, keys, order)
        payload_cols = [
            name for name in group_df.columns if name not in (*keys, *order)
        ]
        tails = (
            top_n_per_group(
                sliced,
                [*keys, _SLICE],
                [desc(name) for name in order],
                max_lag,
                "_from_end",
            )
            .groupBy(*keys, _SLICE)
            .agg(collect_list(struct(*order, *payload_cols)).alias("tail"))
        )
        # No slice is empty, so the tails of the previous `max_lag` slices contain the `max_lag` rows needed.
        earlier_tails = collect_list("tail").over(
            _slice_summary_window(keys).rowsBetween(-max_lag, -1)
        )
        carryover = tails.withColumn("tail", flatten(earlier_tails)).select(
            *keys, _SLICE, inline("tail")
        )
        return _apply_window_per_slice(sliced, carryover, keys, order, build_columns)

    return apply_with_skew_handling(df, keys, apply_window, apply_sliced_window)


def _slice(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition into numbered slices. Bounds are sampled, so the result is materialized to keep them stable."""
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, spark_partition_id())
    )


def _slice_summary_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over one summary row per slice; its size is bounded by the shuffle partition count."""
    return Window.partitionBy(*keys).orderBy(_SLICE)


def _apply_window_per_slice(
    sliced: DataFrame,
    carryover: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Prepend each slice's carryover rows, evaluate the window columns, then drop the carryover rows."""
    window = Window.partitionBy(*keys, _SLICE).orderBy(
        desc_nulls_last(_IS_CARRYOVER), *order
    )
    return (
        sliced.unionByName(
            carryover.withColumn(_IS_CARRYOVER, lit(True)), allowMissingColumns=True
        )
        .withColumns(dict(build_columns(window)))
        .filter(col(_IS_CARRYOVER).isNull())
        .drop(_SLICE, _IS_CARRYOVER)
    )
