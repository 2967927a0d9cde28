"""Check the four scoring rules against hand-computed examples and brute-force counts."""

from datetime import datetime, timedelta
from random import Random

import pytest

from chargesift import RuleSet, clean, score
from chargesift.operators.scoring import SCORE_COLUMNS
from tests.support import (
    collect_by_id,
    make_cleaned_df,
    make_df,
    records,
    collect_tuples,
    make_raw_row,
)

T, F = True, False
# Each entry pairs (user, time on 15 March, amount, merchant, country, home country) with the expected SCORE_COLUMNS.
WORKED_EXAMPLES = [
    (("u1", "10:00:00", "600.00", "Games", "US", "US"), (F, F, 1, F, 1, F, 0, F)),
    (("u1", "10:02:00", "600.00", "Games", "US", "US"), (F, F, 2, F, 2, F, 0, F)),
    (("u1", "10:04:00", "600.00", "Games", "US", "US"), (F, F, 3, F, 3, F, 0, F)),
    (("u1", "10:06:00", "500.00", "Games", "US", "US"), (F, F, 4, F, 4, F, 0, F)),
    (("u1", "10:08:00", "500.01", "Games", "US", "US"), (F, F, 5, F, 5, T, 10, F)),
    (("u1", "10:10:00.9", "20.00", "Taxi", "US", "US"), (F, F, 6, T, 1, F, 20, F)),
    (("u1", "10:10:01", "3000.01", "Games", "US", "US"), (F, T, 6, T, 6, T, 60, T)),
    (("u1", "10:30:00.7", "3500.00", "Games", "US", "US"), (F, T, 2, F, 6, T, 40, T)),
    (("u1", "10:30:00.2", "700.00", "Games", "RU", "US"), (T, F, 2, F, 6, T, 50, T)),
    (("u2", "11:00:00", "10.00", "Phones", "NG", "US"), (T, F, 1, F, 1, F, 40, T)),
    (("u2", "12:00:00", "10.00", "Phones", "NG", "NG"), (F, F, 1, F, 2, F, 0, F)),
    (("u2", "13:00:00", "10.00", "Phones", "LU", "US"), (F, F, 1, F, 3, F, 0, F)),
    (("u2", "14:00:00", "9000.00", "Phones", "KP", "US"), (T, T, 1, F, 4, T, 80, T)),
    (("u3", "11:00:00", "3000.00", "Taxi", "US", "US"), (F, F, 1, F, 1, F, 0, F)),
    (("u3", "12:00:00", "3000.01", "Taxi", "US", "US"), (F, T, 1, F, 2, F, 30, F)),
    (
        ("u4", "11:00:00", "4000.00", "Taxi", None, "US"),
        (None, T, 1, F, 1, F, None, None),
    ),
    (
        ("u4", "12:00:00", "4000.00", "Taxi", "NG", None),
        (None, T, 1, F, 2, F, None, None),
    ),
    (("u4", "13:00:00", "4000.00", "Taxi", "US", None), (F, T, 1, F, 3, F, 30, F)),
    (("u5", "11:00:00", "5500.00", "Films", "BR", "SG"), (T, T, 1, F, 1, F, 70, T)),
    (("u5", "12:00:00", "5500.00", "Films", "br", "SG"), (F, T, 1, F, 2, F, 30, F)),
]


def make_example_raw_rows():
    return [
        make_raw_row(f"r{i:02}", f"2026-03-15T{time}", amount, user, merchant=merchant)
        | {"transaction_country": country, "user_home_country": home_country}
        for i, ((user, time, amount, merchant, country, home_country), _) in enumerate(
            WORKED_EXAMPLES
        )
    ]


@pytest.mark.usefixtures("either_group_size")
def test_scores_match_worked_examples(spark):
    ignored_rows = [
        make_example_raw_rows()[9],
        make_raw_row("undated", None),
        make_raw_row("invalid", amount="abc"),
        make_raw_row(None),
    ]
    scored_df = score(clean(make_df(spark, make_example_raw_rows() + ignored_rows)))
    assert collect_tuples(
        scored_df.orderBy("transaction_id").select(SCORE_COLUMNS)
    ) == [expected for _, expected in WORKED_EXAMPLES]


def test_unknown_country_can_be_treated_as_non_anomalous(spark):
    scored_df = score(
        make_cleaned_df(spark, make_example_raw_rows()[15:18]),
        unknown_geo_as_false=True,
    )
    result = scored_df.orderBy("transaction_id").select(
        "flag_geo_anomaly", "fraud_score", "geo_unknown"
    )
    assert collect_tuples(result) == [
        (False, 30, True),
        (False, 30, True),
        (False, 30, False),
    ]


@pytest.mark.parametrize("across_days", [False, True])
@pytest.mark.usefixtures("either_group_size")
def test_window_counts_match_brute_force(spark, across_days):
    rng = Random(1)
    rules = RuleSet(velocity_seconds=900, merchant_rows=9)
    timestamps = [
        datetime(2026, 3, 15) + timedelta(seconds=rng.randrange(-30, 30) * 150.01)
        for _ in range(300)
    ]
    raw_rows = [
        make_raw_row(
            f"t{i}",
            timestamp.isoformat(),
            user_id=rng.choice("aaab"),
            merchant=rng.choice([*"xyz", None]),
        )
        for i, timestamp in enumerate(timestamps)
    ]
    rows = records(
        score(make_cleaned_df(spark, raw_rows), rules, across_days=across_days)
    )

    def sort_key(row):
        return row["timestamp"].replace(microsecond=0), row["transaction_id"]

    def partition_key(row):
        return row["user_id"], across_days or row["date_partition"]

    assert len(rows) == len(raw_rows)
    for row in rows:
        partition_rows = [
            other for other in rows if partition_key(other) == partition_key(row)
        ]
        recent_rows = [
            other
            for other in partition_rows
            if 0 <= (sort_key(row)[0] - sort_key(other)[0]).total_seconds() <= 900
        ]
        merchant_rows = [
            other
            for other in partition_rows
            if other["merchant"] == row["merchant"] and sort_key(other) <= sort_key(row)
        ]
        assert (row["txn_count_10min"], row["merchant_repeat_count"]) == (
            len(recent_rows),
            min(len(merchant_rows), 9),
        )


def test_rules_load_from_settings(spark):
    rules = RuleSet.from_settings(
        {"risky_countries": ["LU", None, "LU"], "geo_weight": 7, "flag_score": 7}
    )
    scored_df = score(make_cleaned_df(spark, make_example_raw_rows()[9:12]), rules)
    assert collect_by_id(scored_df.filter("is_flagged_fraud"), "fraud_score") == {
        "r11": 7
    }


def test_unknown_setting_is_rejected():
    with pytest.raises(TypeError):
        RuleSet.from_settings({"hihg_amount": 1})
