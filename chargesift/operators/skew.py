"""Utilities for handling data skew caused by hot keys.

Aggregations tolerate skew because they partially aggregate before the shuffle. Window functions
don't: all rows for a key go to one task. Joins only do when adaptive query execution (AQE) can
split the skewed partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, xxhash64

# Session config: a key with more rows than this is hot, i.e. too large for a single task.
HOT_KEY_THRESHOLD_CONF = "spark.chargesift.hotGroupRows"
DEFAULT_HOT_KEY_THRESHOLD = 1_000_000
MAX_COLLECTED_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 100_000

# A key with this share of all rows would cause a straggler task, so it is hot above a tenth of the threshold.
_STRAGGLER_SHARE = 0.05
_STRAGGLER_DISCOUNT = 10
# Expected number of sampled rows for the smallest possible hot key. A key twice
# that size is missed with a probability below 10^-20.
_SAMPLED_ROWS_PER_KEY = 200
# On-disk size of a transaction. Used to skip detection on inputs too small to contain a hot key.
_BYTES_PER_ROW = 64

Transform = Callable[[DataFrame], DataFrame]


def apply_with_skew_handling(
    rows: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest.

    Both transforms must produce identical results: ``ordinary`` is cheap but processes each key in one
    task, while ``hot`` distributes it at the cost of extra shuffles. Hot keys are detected eagerly by
    sampling the key columns, which only affects performance. ``rows`` should be cheap to rescan.
    """
    key_hash = xxhash64(*keys)
    hot_key_hashes = _find_hot_keys(rows, key_hash)
    if not hot_key_hashes:
        return ordinary(rows)
    if len(hot_key_hashes) > MAX_COLLECTED_HOT_KEYS:
        return hot(rows)
    is_hot = key_hash.isin(hot_key_hashes)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    AQE only splits a skewed partition if both sides of the join come directly from a shuffle.
    With plain equality, a lookup just aggregated by ``keys`` would not be reshuffled.
    Null-safe equality forces that shuffle, so skew join optimization still applies.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(
        lookup.withColumnsRenamed(aliases), expr(join_condition), how
    ).drop(*aliases.values())


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the session's limit on the number of rows per key processed in a single task."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` has few enough rows to broadcast, assuming the rows are narrow."""
    return df.count() <= MAX_BROADCAST_ROWS


def is_large(rows: DataFrame) -> bool:
    """Return whether ``rows`` may be large enough to justify scanning its keys before a full shuffle."""
    return (
        _estimate_size_bytes(rows)
        > get_hot_key_threshold(rows.sparkSession)
        // _STRAGGLER_DISCOUNT
        * _BYTES_PER_ROW
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> list[int]:
    """Return the hot ``key_hash`` values, capped at ``MAX_COLLECTED_HOT_KEYS + 1`` to signal overflow."""
    threshold = get_hot_key_threshold(rows.sparkSession)
    min_hot_rows = max(threshold // _STRAGGLER_DISCOUNT, 1)
    if _estimate_size_bytes(rows) <= min_hot_rows * _BYTES_PER_ROW:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / min_hot_rows)
    sample_df = rows.sample(fraction, seed=0).select(key_hash.alias("group"))
    key_sizes_df = (
        sample_df.rollup("group")
        .agg((count("*") / fraction).alias("size"))
        .filter(col("size") > min_hot_rows)
    )
    top_key_sizes = dict(
        key_sizes_df.orderBy(desc("size")).take(MAX_COLLECTED_HOT_KEYS + 2)
    )
    total_rows = top_key_sizes.pop(None, 0)
    return sorted(
        value
        for value, size in top_key_sizes.items()
        if size > min(threshold, _STRAGGLER_SHARE * total_rows)
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
