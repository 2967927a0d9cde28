"""Tests for type casting, validation and deduplication. The malformed values are synthetic."""

from datetime import date, datetime
from random import Random

import pytest

from chargesift.operators.cleaning import (
    DAILY_DEDUP_KEY,
    clean,
    merge,
    get_rejected_rows,
    cast_fields,
    get_valid_rows,
)
from tests.support import (
    collect_by_id,
    make_cleaned_df,
    make_df,
    collect_tuples,
    make_raw_row,
)

PARSING_CASES = {
    "amount": {
        "12.50": 12.5,
        " -3 ": -3.0,
        "+.5": 0.5,
        "125e-2": 1.25,
        "1e300": 1e300,
        **dict.fromkeys(
            [None, "", "NaN", "Infinity", "-inf", "1e999", "n/a", "$12.50", "12,50"]
        ),
    },
    "timestamp": {
        "2026-03-15T10:11:12.123456": datetime(2026, 3, 15, 10, 11, 12, 123456),
        "2026-03-15T10:11:12.123456999": datetime(2026, 3, 15, 10, 11, 12, 123456),
        " 2026-03-15 10:11:12 ": datetime(2026, 3, 15, 10, 11, 12),
        "2026-03-15T10:11": datetime(2026, 3, 15, 10, 11),
        "2026-03-15T10:11:12Z": datetime(2026, 3, 15, 10, 11, 12),
        "2026-03-15T01:00:00+05:30": datetime(2026, 3, 14, 19, 30),
        "2026-03-15": datetime(2026, 3, 15),
        **dict.fromkeys(
            [
                None,
                "",
                "soon",
                "now",
                "10:11:12",
                "15/03/2026",
                "2026-02-30",
                "2026-03-15T25:00:00",
            ]
        ),
    },
    "is_fraud_label": {
        **dict.fromkeys(["true", " TRUE ", "t", "Yes", "y", "1"], True),
        **dict.fromkeys(["false", "F", "no", "N", "0"], False),
        **dict.fromkeys([None, "", "unknown", "2"]),
    },
}


@pytest.mark.parametrize("field", PARSING_CASES)
@pytest.mark.usefixtures("distant_time_zone")
def test_cast_fields_parses_strings_or_returns_null(spark, field):
    expected = PARSING_CASES[field]
    raw_df = make_df(spark, [make_raw_row(text) | {field: text} for text in expected])
    assert collect_by_id(cast_fields(raw_df), field) == expected


@pytest.mark.usefixtures("distant_time_zone")
def test_date_and_hour_partitions_use_utc(spark):
    timestamps = [
        "2026-03-15T23:59:59.999999",
        "2026-03-16T01:00:00+02:00",
        "1969-12-31T23:59:59.5",
        None,
    ]
    typed_df = cast_fields(
        make_df(spark, [make_raw_row("a", ts) for ts in timestamps]), with_hour=True
    )
    assert collect_tuples(typed_df.select("date_partition", "hour_partition")) == [
        (date(2026, 3, 15), 23),
        (date(2026, 3, 15), 23),
        (date(1969, 12, 31), 23),
        (None, None),
    ]


def test_rows_are_valid_or_rejected_with_first_failed_check(spark):
    raw_df = make_df(
        spark,
        [
            make_raw_row(None, user_id=None),
            make_raw_row("no user", user_id=None, amount=None),
            make_raw_row("no amount", amount=None),
            make_raw_row("not a number", amount="NaN"),
            make_raw_row("", user_id="", amount="0"),
            make_raw_row("undated refund", "soon", "-5"),
        ],
    )
    assert collect_by_id(get_rejected_rows(raw_df), "reason") == {
        None: "missing_id",
        "no user": "missing_user",
        "no amount": "missing_amount",
        "not a number": "bad_amount",
    }
    assert collect_by_id(get_valid_rows(raw_df), "amount") == {
        "": 0.0,
        "undated refund": -5.0,
    }


@pytest.mark.parametrize("seed", range(3))
def test_deduplication_is_independent_of_row_order(spark, seed):
    duplicates = [
        make_raw_row("latest", "2026-03-15T10:00:00", "9", "u9"),
        make_raw_row("latest", "2026-03-16T10:00:00", "1", "u1"),
        make_raw_row("latest", None, "9", "u9"),
        make_raw_row("tied", amount="9", user_id="u1"),
        make_raw_row("tied", amount="2", user_id="u2"),
        make_raw_row("tied", amount="10", user_id="u2"),
        make_raw_row("valid", "2026-03-15T10:00:00", "3"),
        make_raw_row("valid", "2026-03-15T11:00:00", "n/a"),
        make_raw_row("VALID", amount="4"),
    ] * 2
    Random(seed).shuffle(duplicates)
    deduplicated = collect_tuples(
        clean(make_df(spark, duplicates)).select("transaction_id", "user_id", "amount")
    )
    assert sorted(deduplicated) == [
        ("VALID", "u1", 4),
        ("latest", "u1", 1),
        ("tied", "u2", 10),
        ("valid", "u1", 3),
    ]


def test_daily_dedup_key_keeps_one_row_per_id_and_day(spark):
    raw_df = make_df(
        spark,
        [
            make_raw_row("a", ts)
            for ts in ("2026-03-15", "2026-03-15T09:00:00", "2026-03-16", None)
        ],
    )
    timestamps = {
        ts
        for [ts] in collect_tuples(clean(raw_df, DAILY_DEDUP_KEY).select("timestamp"))
    }
    assert timestamps == {datetime(2026, 3, 15, 9), datetime(2026, 3, 16), None}


def test_merge_keeps_latest_record_from_either_side(spark):
    early = "2026-03-15T09:00:00"
    late = "2026-03-15T11:00:00"
    stored_df = make_cleaned_df(
        spark,
        [
            make_raw_row("a", early, "1"),
            make_raw_row("b", late, "1"),
            make_raw_row("c", None, "1"),
        ],
    )
    batch_df = make_cleaned_df(
        spark,
        [
            make_raw_row("a", late, "2"),
            make_raw_row("b", early, "2"),
            make_raw_row("c", None, "2"),
        ],
    )
    assert collect_by_id(
        merge(stored_df, batch_df.select(sorted(batch_df.columns))), "amount"
    ) == {"a": 2, "b": 1, "c": 2}
