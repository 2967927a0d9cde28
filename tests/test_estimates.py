"""Tests comparing sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt
from statistics import mean

import pytest

from chargesift.analytics import casework, sketches
from chargesift.queries import behaviour as behaviour_queries
from chargesift.queries import sketches as sketch_queries
from chargesift.queries.common import scored, read_stored_transactions
from tests.support import assert_same_rows, records, collect_tuples


def assert_close_to_distinct_counts(estimates_df, rows):
    dated_rows = [row for row in rows if row["date_partition"]]

    def approx_distinct_count(field, day, window_days):
        values = {
            row[field]
            for row in dated_rows
            if 0 <= (day - row["date_partition"]).days < window_days
        }
        return pytest.approx(len(values - {None}), rel=0.05, abs=2)

    row_counts = Counter(row["date_partition"] for row in dated_rows)
    assert sorted(collect_tuples(estimates_df)) == [
        (
            day,
            row_counts[day],
            *(
                approx_distinct_count(field, day, 1)
                for field in ("user_id", "device_id", "ip_address")
            ),
            *(
                approx_distinct_count(field, day, 7)
                for field in ("user_id", "device_id")
            ),
        )
        for day in sorted(row_counts)
    ]


def assert_close_to_quantiles(estimates_df, rows):
    amounts_by_merchant = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["amount"]):
        amounts_by_merchant[row["merchant"]].append(row["amount"])
    result = collect_tuples(estimates_df)
    assert len(result) == len(amounts_by_merchant)
    for merchant, count, *quantiles in result:
        amounts = amounts_by_merchant[merchant]
        rank_tolerance = 0.002 * count + 1
        assert count == len(amounts)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in amounts
            assert (
                bisect_left(amounts, value) + 1 - rank_tolerance
                <= q * count
                <= bisect_right(amounts, value) + rank_tolerance
            )


def test_distinct_activity(spark, data_dir):
    rows = records(read_stored_transactions(spark, data_dir))
    assert_close_to_distinct_counts(
        sketch_queries.approx_distinct_activity(spark, data_dir), rows
    )


def test_amount_quantiles(spark, data_dir):
    rows = records(read_stored_transactions(spark, data_dir))
    assert_close_to_quantiles(
        sketch_queries.approx_amount_quantiles(spark, data_dir), rows
    )


def test_estimates_stay_accurate_beyond_sketch_capacity(spark):
    large_df = spark.range(120_000).selectExpr(
        "date_add(date '2026-03-01', int(id % 3 * 4)) AS date_partition",
        "string(id % 70001) AS user_id",
        "string(id) AS device_id",
        "string(nullif(id % 5, 0)) AS ip_address",
        "string(id % 2) AS merchant",
        "exp(hash(id) / 3e8) AS amount",
    )
    rows = records(large_df)
    assert_close_to_distinct_counts(
        sketches.estimate_distinct_counts(sketches.build_activity_sketches(large_df)),
        rows,
    )
    assert_close_to_quantiles(sketches.estimate_amount_quantiles(large_df), rows)


def test_finds_heavy_hitters_just_above_threshold_in_long_tail(spark):
    df = spark.range(100_000).selectExpr(
        "if(id % 490 = 0, 'spread out', string(id)) AS user_id",
        "if(id < 201, 'early', if(id > 99900, 'too rare', string(id))) AS device_id",
        "string(NULL) AS ip_address",
    )
    assert set(collect_tuples(sketches.find_heavy_hitters(df))) == {
        ("user_id", "spread out", 205),
        ("device_id", "early", 201),
    }


def test_stratified_sample_fills_each_stratum_without_bias(spark, data_dir):
    strata = defaultdict(list)
    for row in records(scored(spark, data_dir)):
        strata[row["date_partition"], row["fraud_score"]].append(row)
    sample = records(behaviour_queries.review_sample(spark, data_dir))

    assert len(
        {(row["date_partition"], row["transaction_id"]) for row in sample}
    ) == len(sample)
    sample_counts = Counter(
        (row["date_partition"], row["fraud_score"]) for row in sample
    )
    assert sample_counts == {
        stratum: min(len(rows), 20) for stratum, rows in strata.items()
    }
    percentile_ranks = defaultdict(list)
    for row in sample:
        rows = strata[row["date_partition"], row["fraud_score"]]
        assert (row["stratum_size"], row["sample_weight"]) == (
            len(rows),
            len(rows) / min(len(rows), 20),
        )
        for column in ("timestamp", "amount", "transaction_id"):
            sorted_keys = sorted(
                (other[column], other["transaction_id"]) for other in rows
            )
            percentile_ranks[column].append(
                (sorted_keys.index((row[column], row["transaction_id"])) + 0.5)
                / len(rows)
            )
    assert all(
        abs(mean(ranks) - 0.5) <= 1.5 / sqrt(len(sample))
        for ranks in percentile_ranks.values()
    )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    scored_df = scored(spark, awkward_dir)
    sample = collect_tuples(casework.sample_for_review(scored_df))
    assert_same_rows(
        collect_tuples(casework.sample_for_review(scored_df.repartition(7))), sample
    )
    assert set(collect_tuples(casework.sample_for_review(scored_df, seed=1))) != set(
        sample
    )
