"""Tests for the language model against the textbook recursion, and for the rules on text of known quality."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chargesift.llm import kneser_ney, queries
from chargesift.llm.corpus import read_table, with_struct_fields
from chargesift.llm.quality_rules import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    compute_text_counts,
)
from chargesift.llm.ragged import build_struct_array
from chargesift.llm.workers import make_arrow_udf
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
)
from tests.support import make_df, records, collect_tuples


def extract_ngrams(text, order):
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def fit_reference_kneser_ney(texts, order):
    """Fit interpolated modified Kneser-Ney and return a function giving the probability of an n-gram's last byte."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for ngram, count in counts[n + 1].items():
            counts[n][ngram[1:]] += count if ngram[1] == 0xFE else 1
    counts_by_context = defaultdict(dict)
    discounts = {}
    for n, ngram_counts in counts.items():
        count_of_counts, discounts[n] = Counter(ngram_counts.values()), [0]
        for k in (1, 2, 3):
            ratio = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2] or math.nan
            )
            estimate = k - (k + 1) * ratio * count_of_counts[k + 1] / (
                count_of_counts[k] or math.nan
            )
            discounts[n].append(estimate if 0 < estimate < k else k / 2)
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    def probability(ngram):
        if not ngram:
            return 1 / 256
        next_counts = counts_by_context.get(ngram[:-1])
        discount = discounts[len(ngram)]
        if not next_counts:
            return probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in next_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(next_counts.values())

    return probability


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(("order", "max_broadcast_entries"), [(4, 10**6), (3, 150)])
def test_scores_match_reference_with_full_or_partial_broadcast(
    spark, order, max_broadcast_entries
):
    corpus = {
        "north": [*(generate_text(60, seed) for seed in range(5)), *EDGE_CASE_TEXTS],
        None: [generate_text(80, 1, "south")] * 2,
    }
    train_rows = [(text, lang) for lang, texts in corpus.items() for text in texts]
    docs = make_df(spark, train_rows, "text string, lang string")
    held_out = make_df(
        spark, [(generate_text(40, 9, "south"), "north"), ("kalo", "east")], docs.schema
    )
    model = kneser_ney.fit(docs, order, max_broadcast_entries)
    head = model.head
    score_udf = make_arrow_udf(
        spark,
        lambda *columns: build_struct_array(**head.value.score(*columns)),
        kneser_ney.SCORE_SCHEMA,
    )
    scored = collect_tuples(
        model.complete(
            with_struct_fields(
                docs.union(held_out), score_udf("text", kneser_ney.language_seed())
            )
        )
    )

    assert (
        model.head_is_complete == (order == 4)
        and len(head.value.keys) - 1 <= max_broadcast_entries
    )
    assert len(scored) == len(train_rows) + 2
    for text, lang, log_probability in scored:
        probability = fit_reference_kneser_ney(corpus.get(lang, []), order)
        assert sum(
            probability(b" ka"[1 - order :] + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)
        assert log_probability == pytest.approx(
            sum(math.log(probability(ngram)) for ngram in extract_ngrams(text, order))
        )


def test_applies_lower_and_upper_entropy_bounds_per_language(spark):
    clean = [
        (generate_text(300, seed, lang), lang)
        for seed in range(20)
        for lang in ("north", "south")
    ]
    clean += [
        (generate_text(200_000, "long"), "north"),
        (generate_text(300, "nameless"), None),
        *[clean[0]] * 30,
    ]
    low_entropy = " ".join(
        word for word in generate_text(3000, "easy").split() if len(word) < 5
    )
    high_entropy = " ".join(f"{i * 2654435761 % 2**32:x}" for i in range(300))
    low_quality = [
        (low_entropy, "north"),
        (high_entropy, "north"),
        ("again and " * 99, "north"),
    ]
    low_quality += [(text, "rare") for text in EDGE_CASE_TEXTS]
    texts, langs = zip(*clean, *low_quality)
    docs = documents(spark, texts, [None] * len(texts), langs).withColumns(
        {"kept": lit(7), "entropy": lit(8)}
    )
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(
        collect_tuples(filtered.select("text", "lang", "kept", "entropy"))
    ) == Counter((*row, 7, 8) for row in clean)


@pytest.mark.parametrize("model_per_language", [False, True])
def test_rejects_mixed_language_text_only_with_per_language_models(
    spark, model_per_language
):
    # The second language is the first reversed. With a small corpus, the model would memorize the quoted text.
    monolingual = [
        (generate_text(9000, seed)[::step], lang)
        for seed in range(20)
        for lang, step in [("north", 1), ("mirror", -1)]
    ]
    mixed_language = (
        f"{generate_text(30, 'own')} {generate_text(30, 'quoted')[::-1]}",
        "north",
    )
    texts, langs = zip(*monolingual, mixed_language)
    result = assess_quality(
        documents(spark, texts, langs=langs),
        QualityRules(model_per_language=model_per_language),
    )
    assert (
        collect_tuples(result.filter("NOT kept").select("text", "lang"))
        == [mixed_language] * model_per_language
    )


def test_spelt_word_count_requires_letter_or_digit():
    texts = ["a | b • c — …", "漢字 ж 42 (x) 😀 --", "| | |", "", None]
    assert compute_text_counts(pa.array(texts))["n_spelt_words"].tolist() == [
        3,
        4,
        0,
        0,
        0,
    ]
    # Deliberately invalid UTF-8.
    assert compute_text_counts(pa.array([b"\xff\xfe a\xff"]))[
        "n_spelt_words"
    ].tolist() == [1]
    assert compute_text_counts(pa.array([None], pa.string()))[
        "n_spelt_words"
    ].tolist() == [0]


def test_drops_rare_word_lists_despite_separators(spark):
    clean = [generate_text(300, seed) for seed in range(40)]
    long_words = [
        [word for word in generate_text(600, -seed).split() if len(word) > 7]
        for seed in range(1, 7)
    ]
    word_lists = [
        separator.join(words)
        for words, separator in zip(long_words, [" | ", " • "] * 3)
    ]
    filtered = drop_low_quality(documents(spark, clean + word_lists))
    assert {text for [text] in collect_tuples(filtered.select("text"))} == set(clean)


def test_quality_rules_match_sql_and_labels_on_full_corpus(spark, corpus_dir):
    result = queries.evaluate_quality_rules(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, queries.TEXT_COUNTS_SQL)
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    labelled = records(
        result.filter("NOT base_failed").join(
            read_table(spark, corpus_dir, "labels"), "doc_id"
        )
    )
    high_quality_passed, low_quality_passed = (
        [row["kept"] for row in labelled if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert sum(high_quality_passed) >= 0.99 * len(high_quality_passed) and sum(
        low_quality_passed
    ) <= 0.05 * len(low_quality_passed)


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
