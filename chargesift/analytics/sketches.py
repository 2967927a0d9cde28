"""Metrics computed from fixed-size sketches, where exact aggregation would shuffle every value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from chargesift.analytics.trends import DAYS_PER_WEEK
from chargesift.functions.clock import date_range_from_offsets

# 2^14 registers give a standard error of 0.8% with sketches of at most 16 KB.
_HLL_PRECISION = 14
# Gives a rank error of 0.02% of a group's rows.
_QUANTILE_ACCURACY = 5000
# Hash buckets per field for heavy-hitter detection. This also bounds the broadcast size.
_NUM_HASH_BUCKETS = 8192

_SKETCHED_FIELDS = {"user": "user_id", "device": "device_id", "ip": "ip_address"}
_QUANTILES = {"amount_p50": 0.5, "amount_p90": 0.9, "amount_p99": 0.99}


def build_activity_sketches(cleaned: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of users, devices and IP addresses."""
    # HLL sketches ignore empty strings, which are valid values here. Add a prefix so they are counted.
    sketches = [
        hll_sketch_agg(concat(lit(":"), field), _HLL_PRECISION).alias(f"{name}_sketch")
        for name, field in _SKETCHED_FIELDS.items()
    ]
    dated_df = cleaned.filter("date_partition IS NOT NULL")
    return dated_df.groupBy("date_partition").agg(
        count("*").alias("total_txns"), *sketches
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct counts using only :func:`build_activity_sketches` output."""
    daily_df = sketches.select(
        "date_partition",
        "total_txns",
        *[
            hll_sketch_estimate(f"{name}_sketch").alias(f"{name}_estimate")
            for name in _SKETCHED_FIELDS
        ],
    )
    weekly_estimates = [
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
            f"{name}_estimate_7d"
        )
        for name in ("user", "device")
    ]
    window_end_dates = explode(
        date_range_from_offsets("date_partition", 0, DAYS_PER_WEEK - 1)
    )
    weekly_df = (
        sketches.withColumn("date_partition", window_end_dates)
        .groupBy("date_partition")
        .agg(*weekly_estimates)
    )
    return daily_df.join(weekly_df, "date_partition")


def estimate_amount_quantiles(cleaned: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts for each merchant."""
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return cleaned.groupBy("merchant").agg(
        count("*").alias("total_txns"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def find_heavy_hitters(raw: DataFrame, frequency_threshold: float = 0.002) -> DataFrame:
    """Find users, devices and IP addresses whose fraction of all rows exceeds ``frequency_threshold``.

    The first pass counts rows by hash bucket, as in Fang et al., "Computing Iceberg Queries
    Efficiently". A value can exceed the threshold only if its bucket does, so the second pass counts
    only the values in those buckets. Neither pass shuffles the long tail, and the counts are exact.
    """
    bucket_keys = ["field_name", "bucket"]
    values_df = (
        raw.unpivot([], list(_SKETCHED_FIELDS.values()), "field_name", "field_value")
        .filter("field_value IS NOT NULL")
        .withColumn("bucket", pmod(xxhash64("field_value"), lit(_NUM_HASH_BUCKETS)))
    )
    exceeds_threshold = col("count") > raw.count() * frequency_threshold
    candidate_buckets_df = (
        values_df.groupBy(bucket_keys).count().filter(exceeds_threshold)
    )
    return (
        values_df.join(broadcast(candidate_buckets_df), bucket_keys, "left_semi")
        .groupBy("field_name", "field_value")
        .count()
        .filter(exceeds_threshold)
        .withColumnRenamed("count", "row_estimate")
    )
