"""Tests for model invariants and accuracy on held-out data."""

from collections import defaultdict
from math import ceil, isfinite, log, log1p
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from chargesift import score
from chargesift.models import anomalies, classifier, rule_mining, rule_weights, segments
from chargesift.queries import models, streams
from chargesift.queries.common import scored, read_stored_transactions
from chargesift.queries.ingest import VALID_ROWS_SQL
from chargesift.queries.scoring import RELOADED_SQL
from chargesift.rule_set import FLAG_COLUMNS
from tests.support import (
    assert_same_rows,
    auc,
    make_cleaned_df,
    make_df,
    records,
    run_sql,
    collect_tuples,
    make_raw_row,
)


def test_learned_weights_minimize_loss(spark, data_dir):
    rows = records(scored(spark, data_dir).filter("is_fraud_label IS NOT NULL"))
    terms, coefficients, row_counts = zip(
        *collect_tuples(models.learn_rule_weights(spark, data_dir))
    )
    features = np.array(
        [[True, *(bool(row[flag]) for flag in FLAG_COLUMNS)] for row in rows],
        dtype=float,
    )
    errors = 1 / (1 + np.exp(-features @ coefficients)) - [
        row["is_fraud_label"] for row in rows
    ]
    gradient = features.T @ errors / len(rows) + 0.001 * np.array(
        [0, *coefficients[1:]]
    )

    assert terms == (
        "intercept",
        "geo_anomaly",
        "high_amount",
        "velocity",
        "merchant_abuse",
    )
    assert set(row_counts) == {len(rows)}
    assert np.abs(gradient).max() < 1e-10


def test_models_handle_single_class_labels(spark, tmp_path):
    scored_df = score(
        make_cleaned_df(
            spark, [make_raw_row("a", is_fraud_label="false"), make_raw_row("b")]
        )
    )
    classifier.train(scored_df, classifier.SCORED_FEATURES, str(tmp_path / "model"))
    predictions_df = classifier.FraudModel.load(spark, str(tmp_path / "model")).predict(
        scored_df
    )

    assert collect_tuples(predictions_df.select("fraud_probability")) == [
        (0.0,),
        (0.0,),
    ]
    assert rule_weights.learn_rule_weights(scored_df).isEmpty()
    assert rule_mining.mine_rules(scored_df).isEmpty()


def test_classifier_scores_all_new_transactions_and_outperforms_rules(
    spark, data_dir, sample_dir
):
    rows = records(models.fraud_classifier(spark, data_dir))
    unseen_sql = f"""
        SELECT transaction_id, date_partition, fraud_score, is_fraud_label
        FROM ({RELOADED_SQL}) ANTI JOIN stored_transactions USING (transaction_id)"""
    assert_same_rows(
        [tuple(row.values())[:-1] for row in rows], run_sql(data_dir, unseen_sql)[1]
    )
    assert all(0 <= row["fraud_probability"] <= 1 for row in rows)

    # Only the sample tables have learnable labels; labels in the edge-case tables are random.
    if data_dir == sample_dir:
        labelled_rows = [row for row in rows if row["is_fraud_label"] is not None]
        predicted, actual = (
            sum(row[column] for row in labelled_rows)
            for column in ("fraud_probability", "is_fraud_label")
        )
        assert auc(rows, "fraud_probability") >= auc(rows, "fraud_score") + 0.03
        assert 1 / 1.5 <= predicted / actual <= 1.5


def test_saved_model_scores_all_valid_streaming_rows(spark, data_dir, sample_dir):
    rows = records(streams.stream_model_scoring(spark, data_dir))
    valid_sql = f"SELECT batch_id, transaction_id, user_id, timestamp, amount, is_fraud_label FROM ({VALID_ROWS_SQL})"
    assert_same_rows(
        [tuple(row.values())[:-1] for row in rows], run_sql(data_dir, valid_sql)[1]
    )
    assert all(0 <= row["fraud_probability"] <= 1 for row in rows)
    if data_dir == sample_dir:
        assert auc(rows, "fraud_probability") >= 0.75


def test_reported_auc_matches_pairwise_auc(spark):
    rng = Random(0)
    rows = [
        (rng.choice([True, False, False, None]), rng.choice([None, 0.1, 0.25, 0.9]))
        for _ in range(200)
    ]
    df = make_df(spark, rows, "is_fraud_label boolean, guess double")
    [metrics] = records(classifier.compute_ranking_metrics(df, ["guess"]))
    assert metrics["auc"] == pytest.approx(auc(records(df), "guess"))


def test_flags_exactly_the_top_scoring_rows_as_anomalies(spark, data_dir, sample_dir):
    rows = records(models.anomaly_scores(spark, data_dir))
    rows.sort(
        key=lambda row: (
            -row["anomaly_score"],
            row["date_partition"],
            row["transaction_id"],
        )
    )

    assert len(rows) == scored(spark, data_dir).count()
    assert all(isfinite(row["anomaly_score"]) for row in rows)
    assert [row["is_anomaly"] for row in rows] == [
        rank < ceil(len(rows) / 50) for rank in range(len(rows))
    ]
    if data_dir == sample_dir:
        assert auc(rows, "anomaly_score") >= 0.75


def test_anomaly_scores_ignore_labels(spark, awkward_dir):
    history_df = read_stored_transactions(spark, awkward_dir)
    relabelled_df = history_df.withColumn("is_fraud_label", col("amount") < 5)
    assert_same_rows(
        *(
            collect_tuples(anomalies.score_anomalies(df).drop("is_fraud_label"))
            for df in (history_df, relabelled_df)
        )
    )


def test_segments_are_compact_clusters_of_expected_features(
    spark, data_dir, sample_dir
):
    def is_foreign(row):
        return len({row["transaction_country"], row["user_home_country"]} - {None}) == 2

    rows_by_user = defaultdict(list)
    for row in records(read_stored_transactions(spark, data_dir)):
        rows_by_user[row["user_id"]].append(row)
    expected = [
        (
            user,
            log(len(rows)),
            log1p(mean(abs(row["amount"]) for row in rows)),
            float(mean(map(is_foreign, rows))),
        )
        for user, rows in rows_by_user.items()
    ]
    result = collect_tuples(models.user_segments(spark, data_dir))
    assert_same_rows([row[:-1] for row in result], expected)

    points, labels = np.array([row[1:-1] for row in result]), np.array(
        [row[-1] for row in result]
    )
    assert set(labels) == set(range(5))
    if data_dir == sample_dir:
        points /= points.std(axis=0)
        distances = np.array(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(5)
            ]
        )
        assert (distances.argmin(axis=0) == labels).mean() >= 0.97
        assert np.choose(labels, distances).mean() <= points.var(axis=0).sum() / 2


def test_users_with_identical_features_share_a_segment(spark):
    df = make_cleaned_df(
        spark, [make_raw_row(user_id, user_id=user_id) for user_id in "abc"]
    )
    assert collect_tuples(segments.segment_users(df).select("segment")) == [(0,)] * 3


def test_rule_mining_finds_injected_pattern_of_missed_fraud(spark):
    rng, rows = Random(0), []
    for i in range(1500):
        amount = rng.choice([20, 700, 1500])
        country = rng.choice(["US", "US", "XA", "FR", None])
        label = rng.choice([str(amount > 1000 and country == "XA")] * 9 + [None])
        timestamp = f"2026-03-{10 + i % 8}T{rng.randrange(24):02}:00:00"
        rows.append(
            make_raw_row(
                f"t{i}", timestamp, str(amount), f"u{i}", transaction_country=country
            )
        )
        rows[-1]["is_fraud_label"] = label
    [mined_rule] = records(rule_mining.mine_rules(score(make_cleaned_df(spark, rows))))
    assert (
        mined_rule["rule"]
        == "amount > 1000 AND upper(trim(transaction_country)) = 'XA'"
    )
    assert (mined_rule["holdout_precision"], mined_rule["holdout_recall"]) == (1.0, 1.0)


def test_mined_rules_run_as_sql_and_match_reported_counts(spark, data_dir):
    rules = records(models.mine_new_rules(spark, data_dir).orderBy("rule_no"))
    unflagged_df = scored(spark, data_dir).filter(
        "is_flagged_fraud IS NOT TRUE AND is_fraud_label IS NOT NULL"
    )
    assert rules
    for rule in rules:
        labels = [
            label
            for [label] in collect_tuples(
                unflagged_df.filter(rule["rule"]).select("is_fraud_label")
            )
        ]
        assert len(labels) == rule["train_hits"] + rule["holdout_hits"]
        assert sum(labels) == rule["train_frauds"] + rule["holdout_frauds"]
        unflagged_df = unflagged_df.filter(f"({rule['rule']}) IS NOT TRUE")


def test_rule_mining_finds_rare_high_fraud_countries_across_spelling_variants(spark):
    payments = [(f"C{country}", i < 10) for country in range(50) for i in range(200)]
    payments += [(spelling, True) for spelling in ("xq", " XQ", "xq", "Xq") * 2] + [
        ("d'${x}\\", True)
    ] * 6
    rows = [
        make_raw_row(
            str(i),
            user_id=str(i),
            transaction_country=country,
            is_fraud_label=str(is_fraud),
        )
        for i, (country, is_fraud) in enumerate(payments)
    ]
    history_df = score(make_cleaned_df(spark, rows))
    rules = collect_tuples(
        rule_mining.mine_rules(history_df).select("rule", "train_hits", "train_frauds")
    )
    assert rules[0] == ("upper(trim(transaction_country)) = 'XQ'", 8, 8)
    assert [history_df.filter(rule).count() for rule, *_ in rules] == [8, 6]
