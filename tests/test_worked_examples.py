"""Analytics tests on small synthetic datasets, with hand-computed results on both sides of each threshold."""

from datetime import UTC, date, datetime, timedelta
from math import log

import pytest

from chargesift import RuleSet, score
from chargesift.analytics import (
    behaviour,
    casework,
    disputes,
    networks,
    operations,
    quality,
    trends,
    tuning,
)
from chargesift.schemas import INPUT_TABLE_SCHEMAS
from tests.support import (
    assert_same_rows,
    make_cleaned_df,
    make_df,
    collect_tuples,
    make_raw_row,
)

MIDNIGHT, DAY = datetime(2026, 3, 15), 86_400


def paid(name, seconds, amount=10, **fields):
    """Build a raw transaction offset from MIDNIGHT by `seconds`. None gives a null timestamp."""
    timestamp = (
        None if seconds is None else (MIDNIGHT + timedelta(seconds=seconds)).isoformat()
    )
    return make_raw_row(name, timestamp, str(amount), **fields)


def make_polls_df(spark, *rows):
    """Build a job_polls DataFrame from (run ID, event ID, job, seconds from MIDNIGHT, state) tuples."""
    timestamped_rows = [
        (*row[:3], MIDNIGHT.replace(tzinfo=UTC) + timedelta(seconds=row[3]), row[4])
        for row in rows
    ]
    return make_df(spark, timestamped_rows, INPUT_TABLE_SCHEMAS["job_polls"])


def assert_column_values(result_df, columns, expected):
    assert_same_rows(collect_tuples(result_df.select(columns.split())), expected)


def test_duplicate_charges(spark):
    offsets = {
        "first": -300,
        "at limit": 300.9,
        "past limit": 901,
        "tie": 901,
        "undated": None,
    }
    rows = [
        paid(transaction_id, seconds, card_last4="0042")
        for transaction_id, seconds in offsets.items()
    ]
    rows += [
        paid("other card", 0, card_last4="42"),
        paid("other amount", 0, 10.01, card_last4="0042"),
    ]
    rows += [paid("no card", 0), paid("no card again", 1)]
    rows += [
        paid("refund", 0, -5, card_last4="1"),
        paid("refund again", 1, -5, card_last4="1"),
    ]
    result_df = disputes.detect_duplicate_charges(make_cleaned_df(spark, rows))
    expected = [("at limit", "first", 600), ("tie", "past limit", 0)]
    assert_column_values(
        result_df, "transaction_id previous_transaction_id gap_seconds", expected
    )


def test_excess_refunds(spark):
    rows = [
        paid("a", 0, 0.1),
        paid("b", 1, 0.2),
        paid("covered", 2, -0.3),
        paid("c", DAY, 50),
    ]
    rows += [
        paid("a cent over", 2 * DAY, -50.01),
        paid("all over", 2 * DAY, -5),
        paid("undated", None, 99),
    ]
    rows += [
        paid("elsewhere", 5, -7, merchant="Florist"),
        paid("nowhere", 5, -7, merchant=None),
    ]
    assert_column_values(
        disputes.detect_excess_refunds(make_cleaned_df(spark, rows)),
        "transaction_id prior_balance uncovered_amount earlier_purchases history_days",
        [
            ("a cent over", 50.0, 0.01, 3, 2),
            ("all over", -0.01, 5.0, 3, 2),
            ("elsewhere", 0.0, 7.0, 0, 0),
        ],
    )


def test_detection_delays(spark):
    fraud = {"is_fraud_label": "true"}
    alert = {"transaction_country": "NG"}
    rows = [
        paid("alert too early", -1, **alert),
        paid("first", 0, 1, **fraud),
        paid("second", 50, 2, **fraud),
    ]
    rows += [
        paid("unsure", 60, transaction_country=None),
        paid("alert", 90, **alert),
        paid("tie", 90, 4, **fraud),
    ]
    rows += [
        paid("unseen", 0, 8, user_id="u2", **fraud),
        paid("at once", 0, 16, user_id="u3", **fraud, **alert),
    ]
    assert_column_values(
        casework.compute_detection_delays(
            score(
                make_cleaned_df(
                    spark, [*rows, paid("false alarm", 0, user_id="u4", **alert)]
                )
            )
        ),
        "user_id fraud_txns fraud_amount missed_txns missed_amount delay_seconds",
        [
            ("u1", 3, 7.0, 2, 3.0, 90),
            ("u2", 1, 8.0, 1, 8.0, None),
            ("u3", 1, 16.0, 0, 0.0, 0),
        ],
    )


def test_alerts_changed_by_normalization(spark):
    rows = [
        paid(f"visit {i}", i, 4000, user_id=user)
        for i, user in enumerate(["a", "A", " a", "a"])
    ]
    rows += [
        paid("next day", DAY, 4000, user_id="a"),
        paid("lower case", 0, transaction_country="ng "),
    ]
    rows += [
        paid(
            "at home", 0, user_id="b", transaction_country="NG", user_home_country="ng"
        )
    ]
    rows += [
        paid("even", 0, user_id="c", transaction_country="NG"),
        paid("open", 0, transaction_country=None),
    ]
    assert_column_values(
        quality.preview_normalization_changes(make_cleaned_df(spark, rows)),
        "transaction_id fraud_score tidy_score effect",
        [
            ("visit 3", 30, 40, "missed"),
            ("lower case", 0, 40, "missed"),
            ("at home", 40, 0, "spurious"),
        ],
    )


@pytest.mark.usefixtures("either_group_size")
def test_card_testing(spark):
    probes = [
        (-600, 0.01),
        (-300, 4.99),
        (-1, 1),
        (-2, 5),
        (-2, 0),
        (0.2, 1),
        (None, 1),
    ]
    charges = {
        "three": (0.9, 500.01),
        "too small": (0, 500),
        "shifted": (1, 900),
        "two": (301, 900),
        "tie": (-1, 900),
    }
    rows = [
        paid(f"probe {i}", *probe, card_last4="1") for i, probe in enumerate(probes)
    ]
    rows += [
        paid(transaction_id, *charge, card_last4="1")
        for transaction_id, charge in charges.items()
    ]
    rows += [paid("other card", 0, 900, card_last4="01"), paid("no card", 0, 900)]
    assert_column_values(
        behaviour.detect_card_testing(make_cleaned_df(spark, rows)),
        "transaction_id probe_count first_probe_at",
        [
            ("three", 3, datetime(2026, 3, 14, 23, 50)),
            ("shifted", 3, datetime(2026, 3, 14, 23, 55)),
        ],
    )


@pytest.mark.usefixtures("either_group_size")
def test_long_window_velocity(spark):
    rows = [
        paid("a", 0, 1, merchant="Florist"),
        paid("b", 3600, 2),
        paid("tie", 3600.9, -0.005, merchant=None),
    ]
    rows += [
        paid("c", 3601, 4),
        paid("d", DAY, 8),
        paid("e", DAY + 1, 16, merchant=""),
        paid("undated", None),
    ]
    assert_column_values(
        behaviour.compute_long_window_velocity(make_cleaned_df(spark, rows)),
        "transaction_id txn_count_1h amount_1h merchants_1h txn_count_24h amount_24h",
        [
            ("a", 1, 1.0, 1, 1, 1.0),
            ("b", 3, 3.0, 2, 3, 3.0),
            ("tie", 3, 3.0, 2, 3, 3.0),
            ("c", 3, 6.0, 1, 4, 7.0),
            ("d", 1, 8.0, 1, 5, 15.0),
            ("e", 2, 24.0, 2, 5, 30.0),
        ],
    )


def test_new_device_usage(spark):
    device_txns = [
        ("a", 0, 1, "old"),
        ("tie", 0, 1, "twin"),
        ("b", 100, 2, "new"),
        ("c", 3700, 4, "new"),
    ]
    device_txns += [
        ("too late", 3700.000001, 8, "new"),
        ("no device", 50, 1, None),
        ("undated", None, 1, "other"),
    ]
    rows = [paid(*txn[:3], device_id=txn[3]) for txn in device_txns]
    rows += [
        paid("before", 99, user_id="u2", device_id="new"),
        paid("same time", 100, user_id="u3", device_id="new"),
    ]
    assert_column_values(
        behaviour.detect_new_device_usage(make_cleaned_df(spark, rows)),
        "user_id device_id known_devices earlier_users first_hour_txns first_hour_amount",
        [("u1", "new", 2, 1, 2, 6.0)],
    )


def test_amount_outliers(spark):
    history = {"u1": [8, 8, 10, 12, 12], "short": [8, 8, 12, 12], "steady": [10] * 5}
    rows = [
        paid(f"{user} {i}", -1, amount, user_id=user)
        for user in history
        for i, amount in enumerate(history[user])
    ]
    rows += [paid(user, 0, 18, user_id=user) for user in history]
    rows += [
        paid("at limit", 1, 16),
        paid("far below", 2, -90),
        paid("undated", None, 900),
    ]
    assert_column_values(
        behaviour.detect_amount_outliers(make_cleaned_df(spark, rows)),
        "transaction_id history_txns history_mean history_stddev z_score",
        [("u1", 5, 10.0, 2.0, 4.0)],
    )


def test_run_outcomes(spark):
    detail = {
        "bucket": {"name": "uploads"},
        "object": {"key": "raw/transactions/a.json", "size": 1},
    }
    events = [
        (event_id, MIDNIGHT, detail if event_id < 6 else None)
        for event_id in (1, 1, 2, 3, 4, 5, 6)
    ]
    polls_df = make_polls_df(
        spark,
        *[
            (10, 1, "clean", 0, "STOPPED"),
            (11, 1, "clean", 1, "SUCCEEDED"),
            (12, 1, "score", 2, "SUCCEEDED"),
        ],
        *[
            (21, 2, "clean", 0, "SUCCEEDED"),
            (20, 2, "clean", 0, "TIMEOUT"),
            (22, 2, "score", 1, "SUCCEEDED"),
        ],
        *[
            (30, 3, "clean", 0, "SUCCEEDED"),
            (32, 3, "score", 1, "ERROR"),
            (31, 3, "score", 2, "SUCCEEDED"),
        ],
        *[
            (40, 4, "clean", 0, "SUCCEEDED"),
            (41, 4, "score", 1, "RUNNING"),
            (90, 9, "clean", 0, "FAILED"),
        ],
    )
    assert_column_values(
        operations.get_run_outcomes(
            make_df(spark, events, INPUT_TABLE_SCHEMAS["arrival_events"]), polls_df
        ),
        "event_id status failed_job job_status clean_run_id score_run_id",
        [
            (1, "success", None, None, 11, 12),
            (2, "failed", "clean", "TIMEOUT", 20, None),
            (3, "failed", "score", "ERROR", 30, 32),
            (4, "waiting", None, None, 40, None),
            (5, "waiting", None, None, None, None),
        ],
    )


def test_overlapping_runs(spark):
    intervals = {1: (0, 10), 2: (10, 20), 3: (15, 15), 4: (20.000001, 30), 5: (0, 10)}
    polls = [
        (run_id, 1, "clean", seconds, "RUNNING")
        for run_id, interval in intervals.items()
        for seconds in interval
    ]
    result_df = operations.count_overlapping_runs(
        make_polls_df(spark, *polls, (6, 1, "score", 10, "RUNNING"))
    )
    assert_column_values(
        result_df,
        "run_id overlap_count",
        [(1, 2), (2, 3), (3, 1), (4, 0), (5, 2), (6, 0)],
    )


def test_rule_set_backtest(spark):
    rows = [paid("abroad", 0, transaction_country="NG", is_fraud_label="1")]
    rows += [paid("large", 1, 100.01, is_fraud_label="0")]
    rows += [
        paid("at limit", 2, 100, is_fraud_label="1"),
        paid("open", 700, 900, transaction_country=None),
    ]
    candidates = {
        "today": RuleSet(),
        "amounts": RuleSet(risky_countries=(), high_amount=100, flag_score=30),
        "bursts": RuleSet(velocity_seconds=2, velocity_limit=2, velocity_weight=40),
    }
    rule_sets = [
        vars(rules) | {"rule_set_id": len(name), "rule_set_name": name}
        for name, rules in candidates.items()
    ]
    assert_column_values(
        tuning.backtest(
            make_cleaned_df(spark, rows),
            make_df(spark, rule_sets, INPUT_TABLE_SCHEMAS["rule_sets"]),
        ),
        "rule_set_name alerts true_positives false_positives false_negatives newly_flagged no_longer_flagged",
        [
            ("today", 1, 1, 0, 1, 0, 0),
            ("amounts", 1, 0, 1, 2, 1, 1),
            ("bursts", 2, 2, 0, 0, 1, 0),
        ],
    )


def test_score_drift(spark):
    rows = [paid("plain", 0), paid("open", 7 * DAY, transaction_country=None)]
    rows += [
        paid("open again", 8 * DAY, transaction_country=None),
        paid("after a gap", 16 * DAY),
    ]
    assert_column_values(
        trends.compute_score_drift(score(make_cleaned_df(spark, rows))),
        "date_partition baseline_txns stability_index",
        [
            (date(2026, 3, 15), 0, None),
            (date(2026, 3, 22), 1, 2 / 13 * log(2)),
            (date(2026, 3, 23), 1, 0.0),
            (date(2026, 3, 31), 0, None),
        ],
    )


def test_risk_propagation(spark):
    alert = {"transaction_country": "NG"}
    rows = [
        paid("a", 0, user_id="thief", device_id="shared", **alert),
        paid("b", 0, user_id="apart", device_id="own"),
    ]
    rows += [
        paid(
            transaction_id,
            0,
            user_id="friend",
            device_id="shared",
            transaction_country=None,
        )
        for transaction_id in "cde"
    ]
    rows += [
        paid("f", 0, user_id="no device", **alert),
        paid("g", 0, user_id="no device"),
    ]
    assert_column_values(
        networks.propagate_risk(score(make_cleaned_df(spark, rows))),
        "user_id own_risk propagated_risk",
        [
            ("thief", 1.0, 0.75),
            ("friend", 0.0, 0.25),
            ("apart", 0.0, 0.0),
            ("no device", 0.5, 0.5),
        ],
    )
