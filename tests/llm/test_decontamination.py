"""Tests comparing the q-gram filter and banded alignment with a full dynamic programming reference."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from chargesift.llm import queries
from chargesift.llm.decontamination import (
    MatchConfig,
    ProbeIndex,
    drop_contaminated,
    find_leaks,
)
from chargesift.llm.ragged import Ragged
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, records, collect_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"


def fewest_edits(probe, text):
    """Return the minimum edit distance between the probe and any substring of the text."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in probe:
        costs = np.concatenate(
            [
                [costs[0] + 1],
                np.minimum(costs[:-1] + (code_points != ord(character)), costs[1:] + 1),
            ]
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def apply_random_edits(text, n_edits, rng):
    operations = rng.choice(
        [[("x", 1)], [("x", 0)], [("", 1)], [("x", 1), ("é", 0), ("", 1)]]
    )
    for _ in range(n_edits):
        offset, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(operations)
        text = text[:offset] + inserted + text[offset + n_deleted :]
    return text


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(edit_rate=0.2, gram_chars=4), MatchConfig(edit_rate=0)],
)
def test_probe_index_has_no_false_negatives_or_false_positives(matching, monkeypatch):
    monkeypatch.setattr("chargesift.llm.decontamination._HITS_AT_ONCE", 40)
    rng = random.Random(1)
    probes = [
        generate_text(30, seed)[: rng.choice([32, 40, 51, 64])] for seed in range(5)
    ] + ["ab" * 32]
    index = ProbeIndex(range(len(probes)), probes, matching)
    n_matched = 0
    for trial in range(80):
        source_id = rng.randrange(len(probes))
        edited_probe = apply_random_edits(
            probes[source_id], rng.randint(0, 2) + int(index.budgets[source_id]), rng
        )
        text = (
            generate_text(rng.randint(0, 9), -trial)
            + edited_probe
            + generate_text(rng.randint(0, 2), trial + 9)
        )
        matches = index.occurrences(
            Ragged.of_code_points(pa.array([text])).framed([0] * 99, [0] * 99).values
        )
        distances = {
            probe_id: fewest_edits(probe, text) for probe_id, probe in enumerate(probes)
        }
        expected = {
            probe_id: n_edits
            for probe_id, n_edits in distances.items()
            if n_edits <= index.budgets[probe_id]
        }
        assert {
            probe_id: matches[matches[:, 0] == probe_id, 2].min()
            for probe_id in matches[:, 0]
        } == expected
        n_matched += source_id in expected
    assert 10 < n_matched < 80


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("block_probes", [50_000, 12])
def test_finds_full_partial_and_reworded_leaks_among_edge_cases(spark, block_probes):
    item = generate_text(45, "item", "south")
    other_item = generate_text(8, "other")
    words = item.split()
    prefix = generate_text(100_000, 1) + " 😀 "
    reworded = " ".join("new" if i % 9 == 8 else word for i, word in enumerate(words))
    leaks = [
        prefix + item + ". End",
        "!!\n".join(words).upper(),
        "So " + item[70:150],
        reworded,
        f"{other_item}, {item}",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(500, 2, "south"),
        "So " + item[:45],
        item[45:90],
        "yes",
    ]
    docs = documents(
        spark,
        [*leaks, leaks[1], item, *clean],
        [0, 1, 2, 3, 4, 1, None, *range(10, 99)],
    )
    items = [(7, item), (7, item), (None, other_item), (8, "yes"), (9, None), (10, "")]
    matches = records(
        find_leaks(
            docs,
            make_df(spark, items, BENCHMARK_SCHEMA),
            MatchConfig(block_probes=block_probes),
        )
    )

    matches_by_pair = {(row["doc_id"], row["item_id"]): row for row in matches}
    assert len(matches) == 7 and set(matches_by_pair) == {
        *((doc_id, 7) for doc_id in (0, 1, 2, 3, 4, None)),
        (4, None),
    }
    full_match = matches_by_pair[0, 7]
    assert (full_match["start"], full_match["end"], full_match["fewest_edits"]) == (
        len(prefix),
        len(prefix + item),
        0,
    )
    assert full_match["n_probes"] == len(
        {*range(0, len(item) - 63, 16), len(item) - 64}
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    item = generate_text(30, "item")
    docs = documents(
        spark, [item, *EDGE_CASE_TEXTS, "twice", "twice"], [1] * 99
    ).withColumn("matches", lit("mine"))
    benchmark = make_df(spark, [(1, item)], BENCHMARK_SCHEMA)
    assert records(drop_contaminated(docs, benchmark)) == records(docs)[1:]
    assert records(drop_contaminated(docs, benchmark.limit(0))) == records(docs)
    assert find_leaks(docs.limit(0), benchmark).collect() == []


def test_finds_benchmark_leaks_in_full_corpus(spark, corpus_dir, corpus_texts):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    upper_docs = {doc_id: text.upper() for doc_id, text in corpus_texts.items()}
    exact_matches = {
        (doc_id, item["item_id"])
        for item in items
        for doc_id in upper_docs
        if item["text"].upper() in upper_docs[doc_id]
    }
    matches = set(
        collect_tuples(
            queries.find_benchmark_leaks(spark, corpus_dir).select("doc_id", "item_id")
        )
    )
    assert exact_matches and exact_matches <= matches
    upper_items = {item["item_id"]: item["text"].upper() for item in items}
    assert all(
        fewest_edits(upper_items[item_id], upper_docs[doc_id])
        < len(upper_items[item_id]) / 3
        for doc_id, item_id in matches - exact_matches
    )


def test_rejects_edit_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="q-grams"):
        MatchConfig(edit_rate=0.2)
