"""Tests comparing monetary sums and ratios with exact decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations
from random import Random

from pyspark.sql.functions import expr

from chargesift import score
from chargesift.analytics import behaviour, casework, disputes, reports
from chargesift.functions.money import mean_amount_sql, percent_sql, total_amount
from tests.support import (
    collect_by_id,
    make_cleaned_df,
    make_df,
    collect_tuples,
    make_raw_row,
)


def round_to_cents(value):
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_totals_and_means_are_exact(spark):
    rng = Random(0)
    groups = [
        [1.005],
        [-1.005],
        [0.1] * 1000,
        [0.0025, 0.0025],
        [0.004999],
        [1e12, 0.01, -1e12],
        [0.01, 0.02],
    ]
    groups += [
        [round(rng.uniform(-9e6, 9e6), rng.choice([2, 2, 3])) for _ in range(8)]
        for _ in range(200)
    ]
    groups += [
        *permutations([1e14, 0.01, -1e14]),
        *permutations([1e30, 0.01, -1e30]),
        [9_999_999_999.99] * 10_000,
    ]
    rows = [
        (group_id, amount)
        for group_id, amounts in enumerate(groups)
        for amount in amounts
    ]
    mean_expr = expr(mean_amount_sql())
    result_df = (
        make_df(spark, rows, "number int, amount double")
        .groupBy("number")
        .agg(total_amount(), mean_expr)
    )

    totals = [
        sum(sorted(map(Decimal, map(str, amounts)), key=abs, reverse=True))
        for amounts in groups
    ]
    assert sorted(collect_tuples(result_df)) == [
        (group_id, round_to_cents(total), round_to_cents(total / len(groups[group_id])))
        for group_id, total in enumerate(totals)
    ]


def test_extreme_amounts_do_not_break_reports_or_affect_other_totals(spark):
    amounts = {"2026-03-10": "1e30", "2026-03-12": "0.01", "2026-03-14": "-2e30"}
    df = make_cleaned_df(
        spark,
        [
            make_raw_row(day, day, amounts[day], transaction_country="NG")
            for day in amounts
        ],
    )
    daily_df = reports.daily_summary(score(df)).select("total_amount")
    assert collect_tuples(daily_df) == [(-2e30,), (0.01,), (1e30,)]
    assert collect_tuples(
        reports.merchant_summary(score(df)).select("avg_txn_amount")
    ) == [(-1e30 / 3,)]
    assert collect_by_id(behaviour.compute_long_window_velocity(df), "amount_24h") == {
        day: float(amounts[day]) for day in amounts
    }
    assert sorted(
        collect_by_id(
            casework.collect_alert_evidence(score(df)), "previous_amount"
        ).values()
    ) == [0, 1e30, 1e30]
    assert collect_by_id(disputes.detect_excess_refunds(df), "uncovered_amount") == {
        "2026-03-14": 1e30
    }


def test_total_is_zero_when_no_rows_match(spark):
    df = make_df(spark, [(5.0, False), (7.125, None)], "amount double, wanted boolean")
    assert collect_tuples(df.agg(total_amount("wanted"))) == [(0.0,)]


def test_percent_rounds_half_up_to_two_decimals(spark):
    df = make_df(
        spark,
        [(1, 800), (10**11, 8 * 10**13 + 1), (0, 3), (2, 3)],
        "part bigint, whole bigint",
    )
    assert collect_tuples(df.selectExpr(percent_sql("part", "whole"))) == [
        (0.13,),
        (0.12,),
        (0.0,),
        (66.67,),
    ]
