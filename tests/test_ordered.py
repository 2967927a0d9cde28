"""Check running totals, ranks and lookbacks against plain Python, for both single-task and sliced execution."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, desc

from chargesift.operators.ordered import (
    with_earlier_row_count,
    top_n_per_group,
    with_lookback_columns,
    with_running_totals,
)
from tests.support import make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("either_group_size")


def generate_skewed_rows(count):
    rng = Random(count)
    return [
        (rng.choice(["hot"] * 8 + ["small", None]), position, rng.randrange(9))
        for position in range(count)
    ]


def table(spark, rows):
    return make_df(spark, rows[::-1], "key string, place int, value int")


def collect_in_order(df, column):
    return [value for _, value in sorted(collect_tuples(df.select("place", column)))]


def test_running_totals_per_group(spark):
    rows = generate_skewed_rows(200)
    result = with_running_totals(
        table(spark, rows), ["key"], ["place"], {"total": col("value")}
    )
    expected = [
        sum(value for other_key, _, value in rows[: position + 1] if other_key == key)
        for key, position, _ in rows
    ]
    assert collect_in_order(result, "total") == expected


def test_global_running_totals_in_descending_order(spark):
    rows = generate_skewed_rows(200)
    result = with_running_totals(
        table(spark, rows), [], [desc("place")], {"total": col("value")}
    )
    assert collect_in_order(result, "total")[::-1] == list(
        accumulate(value for _, _, value in reversed(rows))
    )


def test_earlier_row_count_excludes_ties(spark):
    rows = generate_skewed_rows(40)
    result = with_earlier_row_count(table(spark, rows), ["key"], "value", "earlier")
    expected = [
        sum(
            other_key == key and other_value < value
            for other_key, _, other_value in rows
        )
        for key, _, value in rows
    ]
    assert collect_in_order(result, "earlier") == expected


def test_lookback_spans_multiple_slices(spark):
    def build_lookback_columns(window):
        return {"before": collect_list("place").over(window.rowsBetween(-7, -1))}

    rows = generate_skewed_rows(16)
    result = with_lookback_columns(
        table(spark, rows), ["key"], ["place"], 7, build_lookback_columns
    )
    expected = [
        [
            prior_position
            for other_key, prior_position, _ in rows[:position]
            if other_key == key
        ][-7:]
        for key, position, _ in rows
    ]
    assert collect_in_order(result, "before") == expected


@pytest.mark.parametrize("limit", [3, 1100])
def test_top_n_per_group(spark, limit):
    rows = generate_skewed_rows(1500)
    result = top_n_per_group(table(spark, rows), ["key"], ["place"], limit, "rank")
    groups = [
        [position for other_key, position, _ in rows if other_key == key]
        for key in ("hot", "small", None)
    ]
    expected = [
        (rank, position)
        for positions in groups
        for rank, position in enumerate(positions[:limit], 1)
    ]
    assert sorted(collect_tuples(result.select("rank", "place"))) == sorted(expected)
