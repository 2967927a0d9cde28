"""Tests for late-arriving labels, withdrawn uploads and point-in-time correctness of backtests."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from chargesift import clean, score
from chargesift.analytics.blocklist import find_blocklist_hits
from chargesift.models.walk_forward import predict_walk_forward
from chargesift.plans import runs
from chargesift.plans.labelling import (
    LabellingResult,
    apply_reports,
    read_labelled_rows,
    get_report_store,
)
from chargesift.plans.withdrawal import WithdrawalResult, withdraw
from chargesift.queries.common import scored
from chargesift.queries.corrections import TRAINING_COUNTS_SQL, walk_forward_backtest
from chargesift.schemas import INPUT_TABLE_SCHEMAS
from chargesift.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    auc,
    collect_by_id,
    make_cleaned_df,
    read_data_files,
    read_partition_files,
    make_df,
    records,
    run_sql,
    collect_tuples,
    make_raw_row,
)


def format_march_date(day):
    return f"2026-03-{day:02}"


def reports(spark, *rows):
    """Build fraud reports from (report ID, transaction ID, day of March, label) tuples, timestamped at midnight UTC."""
    report_rows = [
        (report_id, txn_id, datetime(2026, 3, day, tzinfo=UTC), label)
        for report_id, txn_id, day, label in rows
    ]
    return make_df(spark, report_rows, INPUT_TABLE_SCHEMAS["fraud_reports"])


def test_out_of_order_and_early_reports_update_both_stores(spark, stores):
    rows = [
        make_raw_row("a", format_march_date(1)),
        make_raw_row("open", format_march_date(2), is_fraud_label="1"),
        make_raw_row("undated", None),
    ]
    runs.clean_and_score(make_df(spark, rows), stores)
    files_before = [
        read_partition_files(store, format_march_date(2))
        for store in (stores.cleaned, stores.scored)
    ]
    first_batch = [
        (2, "a", 9, True),
        (1, "a", 9, False),
        (3, "open", 9, None),
        (4, "undated", 9, False),
        (5, "new", 9, True),
    ]
    assert apply_reports(
        reports(spark, *first_batch, *first_batch), stores
    ) == LabellingResult(labels_changed=2, reports_waiting=1)

    runs.clean_and_score(
        make_df(spark, [make_raw_row("new", format_march_date(3))]), stores
    )
    assert apply_reports(reports(spark, (6, "a", 5, False)), stores) == LabellingResult(
        labels_changed=1, reports_waiting=0
    )
    assert collect_by_id(stores.cleaned.read(), "is_fraud_label") == {
        "a": True,
        "open": True,
        "undated": False,
        "new": True,
    }
    assert_same_rows(
        collect_tuples(stores.scored.read()),
        collect_tuples(score(stores.cleaned.read())),
    )
    assert collect_by_id(
        read_labelled_rows(stores).filter("label_known_at IS NULL"), "amount"
    ) == {"open": 10}
    assert [
        read_partition_files(store, format_march_date(2))
        for store in (stores.cleaned, stores.scored)
    ] == files_before
    assert sorted(
        collect_tuples(get_report_store(stores).read().select("report_id"))
    ) == [(report_id,) for report_id in range(1, 7)]


def test_withdrawal_rolls_back_uploads_in_both_stores(spark, stores, monkeypatch):
    uploads = {
        "good": [
            make_raw_row("moved", format_march_date(1)),
            make_raw_row("neighbour", format_march_date(1)),
            make_raw_row("resent", format_march_date(5)),
        ],
        "bad": [
            make_raw_row("moved", format_march_date(3)),
            make_raw_row("undated", None),
            make_raw_row("resent", format_march_date(5)),
        ],
        "worse": [
            make_raw_row("moved", format_march_date(2)),
            make_raw_row("neighbour", format_march_date(9), amount=None),
        ],
    }
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, batch in uploads.items()
        for row in batch
    ]
    raw_df = make_df(spark, rows, INPUT_TABLE_SCHEMAS["raw_transactions"])
    runs.clean_and_score(raw_df, stores)
    files_before = [
        read_partition_files(store, format_march_date(5))
        for store in (stores.cleaned, stores.scored)
    ]

    assert withdraw(raw_df, stores, ["bad"]) == WithdrawalResult(
        rows_removed=2, rows_restored=1
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("chargesift.plans.withdrawal.score", None)
        withdraw(raw_df, stores, ["worse"])
    withdraw(raw_df, stores, ["worse"])

    expected_df = clean(make_df(spark, uploads["good"]))
    assert_same_rows(collect_tuples(stores.cleaned.read()), collect_tuples(expected_df))
    assert_same_rows(
        collect_tuples(stores.scored.read()), collect_tuples(score(expected_df))
    )
    assert (
        stores.cleaned.days()
        == stores.scored.days()
        == {format_march_date(1), format_march_date(5)}
    )
    assert [
        read_partition_files(store, format_march_date(5))
        for store in (stores.cleaned, stores.scored)
    ] == files_before
    files_after = read_data_files(stores.cleaned), read_data_files(stores.scored)
    assert withdraw(raw_df, stores, ["bad", "worse"]) == WithdrawalResult(0, 0)
    assert (
        read_data_files(stores.cleaned),
        read_data_files(stores.scored),
    ) == files_after


def test_blocklist_entry_applies_after_report_until_overturned(spark):
    rows = [
        make_raw_row(
            f"day {day}", format_march_date(day), card_last4="0042", device_id="phone"
        )
        for day in (1, 2, 3, 4, 6, 7)
    ]
    rows += [
        make_raw_row(
            "stranger",
            format_march_date(4),
            user_id="u2",
            card_last4="0042",
            device_id="phone",
            ip_address="192.0.2.1",
        )
    ]
    rows += [
        make_raw_row(
            f"neighbour {day}",
            format_march_date(day),
            user_id="u3",
            ip_address="192.0.2.1",
        )
        for day in (4, 5)
    ]
    report_rows = [
        (1, "day 1", 3, True),
        (2, "day 1", 5, None),
        (3, "day 1", 6, False),
        (4, "stranger", 2, True),
    ]
    hits_df = find_blocklist_hits(
        score(make_cleaned_df(spark, rows)), reports(spark, *report_rows)
    )
    counts_df = hits_df.select(
        "transaction_id", "final_label", "card_frauds", "device_frauds", "ip_frauds"
    )
    assert sorted(collect_tuples(counts_df)) == [
        ("day 4", None, 1, 1, 0),
        ("day 6", None, 1, 2, 0),
        ("day 7", None, 0, 1, 0),
        ("neighbour 5", None, 0, 0, 1),
        ("stranger", True, 0, 1, 0),
    ]


def test_walk_forward_trains_on_point_in_time_labels_and_outperforms_rules(
    spark, data_dir, sample_dir
):
    result_df = walk_forward_backtest(spark, data_dir)
    columns, expected = run_sql(data_dir, TRAINING_COUNTS_SQL)
    assert_same_rows(collect_tuples(result_df.select(columns)), expected)
    rows = records(result_df)
    for row in rows:
        is_trained = 0 < row["training_frauds"] < row["training_rows"]
        assert (
            0 <= row["fraud_probability"] <= 1
            if is_trained
            else row["fraud_probability"] is None
        )

    # Only the sample tables have learnable labels; labels in the edge-case tables are random.
    if data_dir == sample_dir:
        eval_rows = [row for row in rows if row["training_frauds"] >= 20]
        assert (
            auc(eval_rows, "fraud_probability", "final_label")
            > auc(eval_rows, "fraud_score", "final_label") + 0.03
        )


def test_walk_forward_does_not_leak_stored_labels_or_future_data(spark, sample_dir):
    history_df = scored(spark, sample_dir)
    reports_df = read_table(spark, sample_dir, "fraud_reports")
    day = "2026-05-14"
    as_of_df = history_df.filter(col("date_partition") <= day).withColumn(
        "is_fraud_label", lit(True)
    )
    prediction_dfs = predict_walk_forward(history_df, reports_df), predict_walk_forward(
        as_of_df, reports_df.filter(col("reported_at") < day)
    )
    full_scores, as_of_scores = (
        collect_by_id(df.filter(col("date_partition") == day), "fraud_probability")
        for df in prediction_dfs
    )
    assert full_scores == as_of_scores and len(set(full_scores.values())) > 10
