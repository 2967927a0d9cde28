"""Tests for the toxicity and quality classifiers on held-out labels. All insults are synthetic."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chargesift.llm import grading, queries, toxicity
from chargesift.llm.corpus import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, records, collect_tuples


def generate_noisy_text(seed, noise_words, noise_rate, n_words=150):
    rng = random.Random(seed)
    clean_words = generate_text(n_words, seed).split()
    return " ".join(
        rng.choice(noise_words) if rng.random() < noise_rate else word
        for word in clean_words
    )


def collect_held_out_rows(result, data_dir):
    return records(
        result.filter("held_out").join(
            read_table(result.sparkSession, data_dir, "labels"), "doc_id"
        )
    )


def test_toxicity_recall_and_precision_on_full_corpus(spark, corpus_dir, corpus_texts):
    result = queries.score_toxicity(spark, corpus_dir)
    assert result.filter(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.7)"
    ).count() == len(corpus_texts)
    rows = collect_held_out_rows(result, corpus_dir)
    true_positives = sum(row["toxic"] and row["predicted"] for row in rows)
    assert true_positives >= 0.8 * sum(
        row["toxic"] for row in rows
    ) and true_positives >= 0.9 * sum(row["predicted"] for row in rows)


@pytest.mark.usefixtures("tiny_batches")
def test_toxicity_generalizes_to_unseen_word_forms_and_edge_cases(spark):
    insults = ["blockwit", "blockwits", "snarfhead"]
    labelled = [
        generate_noisy_text(seed, insults, 0.05 * (seed % 4 == 0)) for seed in range(80)
    ]
    toxic = [
        generate_noisy_text(100, ["Blockwitted!", "SNARFY"], 0.05),
        generate_noisy_text(101, insults, 0.05, 100_000),
    ] * 2
    non_toxic = [*EDGE_CASE_TEXTS, generate_text(100_000, 102)]
    docs = documents(
        spark, [*labelled, *toxic, *non_toxic], [*range(80), *[None] * 4, *[-1] * 99]
    )
    labels = [
        *((seed, int(seed % 4 == 0)) for seed in range(80)),
        (0, 1),
        (None, 1),
        (-1, None),
        (500, 1),
    ]
    scored = toxicity.classify(
        docs.withColumn("hits", lit("x")),
        make_df(spark, labels, "doc_id bigint, label int"),
    )
    unlabelled = collect_tuples(
        scored.filter("doc_id IS NULL OR doc_id < 0")
        .orderBy("doc_id")
        .select("doc_id", "predicted")
    )
    assert unlabelled == [(None, 1)] * len(toxic) + [(-1, 0)] * len(non_toxic)


def test_toxicity_without_labels_or_documents(spark):
    empty_labels = make_df(spark, [], "doc_id bigint, label int")
    assert (
        collect_tuples(
            toxicity.classify(documents(spark, ["text", None]), empty_labels).select(
                "score"
            )
        )
        == [(0.5,)] * 2
    )
    assert toxicity.classify(documents(spark, []), empty_labels).collect() == []


def test_quality_selection_accuracy_on_full_corpus(spark, corpus_dir):
    rows = collect_held_out_rows(
        queries.predict_quality_grades(spark, corpus_dir), corpus_dir
    )
    assert sum(row["selected"] == bool(row["quality"]) for row in rows) >= 0.97 * len(
        rows
    )


def test_ordinal_model_fits_unevenly_spaced_grades(spark):
    spam_rate_by_grade = {1: 0.8, 2: 0.45, 5: 0.15, 10: 0.0}
    grades = list(spam_rate_by_grade) * 60
    texts = [
        generate_noisy_text(seed, ["BUY!", "$$$"], spam_rate_by_grade[grade])
        for seed, grade in enumerate(grades)
    ]
    docs = documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, generate_text(100_000, 1)],
        [*range(240), *[None] * 99],
    )
    ratings = make_df(
        spark,
        [*enumerate(grades[:160]), (0, 1), (None, 1), (200, None)],
        "doc_id bigint, grade int",
    )
    model = grading.fit(docs, ratings, max_documents=150)
    assert model.grades == (1, 2, 5, 10) and (np.diff(model.thresholds) > 0).all()

    rows = records(
        grading.grade(docs.withColumn("selected", lit("x")), model, min_grade=5)
    )
    assert len(rows) == 248 and all(1 <= row["expected_grade"] <= 10 for row in rows)
    held_out = [
        (row, grades[row["doc_id"]]) for row in rows if (row["doc_id"] or 0) >= 160
    ]
    assert (
        np.mean([abs(row["expected_grade"] - grade) for row, grade in held_out]) < 0.5
    )
    assert np.mean([row["selected"] == (grade >= 5) for row, grade in held_out]) >= 0.95


def test_ordinal_loss_gradient_matches_finite_difference():
    features, feature_values = grading.extract_hashed_features(
        pa.array([generate_text(12, seed) for seed in range(8)])
    )
    levels = np.arange(8) % 4
    n_params = (1 << grading.FEATURE_BITS) + 3
    loss = partial(
        grading.penalized_loss,
        features=features,
        strengths=feature_values.astype(float),
        levels=levels,
        ridge=0,
    )
    params, direction = np.random.default_rng(1).normal(0, 0.3, (2, n_params))
    finite_difference = (
        loss(params + 1e-5 * direction)[0] - loss(params - 1e-5 * direction)[0]
    ) / 2e-5
    assert loss(params)[1] @ direction == pytest.approx(finite_difference, rel=1e-5)


def test_grading_with_single_grade_or_empty_input(spark):
    docs = documents(spark, ["text", None])
    ratings = make_df(spark, [(0, 3)], "doc_id bigint, grade int")
    for train_docs, expected in (
        (docs, (3.0, 1.0, True)),
        (docs.limit(0), (0.0, 0.0, False)),
    ):
        model = grading.fit(train_docs, ratings)
        assert [
            row[-3:] for row in collect_tuples(grading.grade(docs, model, min_grade=1))
        ] == [expected] * 2
    assert grading.grade(docs.limit(0), model, min_grade=1).collect() == []
