"""Tests comparing SimHash and its index with a brute-force reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from chargesift.llm import gray_index, queries, simhash
from chargesift.session import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_executed_plan, make_df, records, collect_tuples


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints).astype(np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right)
        for left, right in edges
        if component_ids[left] != component_ids[right]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def generate_clustered_fingerprints(seed):
    """Generate chains of signed fingerprints with steps below, at and above four bits, plus one dense cluster."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1}
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5]))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {
        fingerprint ^ sum(1 << 4 * bit for bit in rng.sample(range(16), 6))
        for _ in range(200)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def test_fingerprints_match_reference_on_edge_cases_and_long_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "one Two",
        "a b c d",
        "a b c d e",
        "É é",
        "w " * 600,
        generate_text(100_000, 1),
    ]
    actual = simhash.fingerprints(pa.array(texts), 4).to_numpy().view(np.uint64)
    assert actual.tolist() == list(map(plain_fingerprint, texts))
    assert simhash.fingerprints(pa.array([None], pa.string()), 4).to_pylist() == [0]


@pytest.mark.parametrize(
    ("size", "max_distance", "page_size"),
    [(500, 4, 10_000), (500, 4, 7), (10**9, 3, 40)],
)
def test_index_connected_components_match_brute_force(
    spark, size, max_distance, page_size
):
    fingerprints = generate_clustered_fingerprints(page_size)
    df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_tuples(
        gray_index.find_spanning_edges(df, size, max_distance, page_size)
    )
    reference_edges = [
        (fingerprints[left], fingerprints[right])
        for left, right in find_near_duplicate_pairs(fingerprints, max_distance)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges
    )
    assert all(high > low for high, low in edges)


def test_near_duplicate_groups_match_brute_force_on_full_corpus(
    spark, corpus_dir, corpus_texts
):
    ids = list(corpus_texts)
    fingerprints = np.array(
        list(map(plain_fingerprint, corpus_texts.values())), np.uint64
    )
    component_ids = find_connected_components(
        ids,
        [
            (ids[left], ids[right])
            for left, right in find_near_duplicate_pairs(fingerprints, 4)
        ],
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]
    assert sorted(
        collect_tuples(queries.find_near_duplicate_groups(spark, corpus_dir))
    ) == sorted(expected)


@pytest.mark.usefixtures("tiny_batches")
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text, other_text, null_id_text, duplicate_text = (
        generate_text(3000, seed) for seed in range(4)
    )
    rows = [
        (5, long_text),
        (3, long_text.upper() + " more"),
        (None, long_text),
        (3, other_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [(9, duplicate_text), (9, duplicate_text), (12, None), (11, ""), (13, " ")]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    docs = docs.withColumns(
        {name: lit(name) for name in ("fingerprint", "first", "row", "own")}
    )
    deduplicated = records(simhash.drop_near_duplicates(docs))
    assert len(deduplicated) == 5 and all(row in records(docs) for row in deduplicated)
    assert {(row["doc_id"], row["text"]) for row in deduplicated} == {
        rows[i] for i in (1, 3, 4, 6, 9)
    }


def test_drop_near_duplicates_shuffles_rows_once(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            simhash.drop_near_duplicates(documents(spark, ["one", "two", "one"]))
        )
    assert plan.count("Exchange") == 2


def test_empty_input(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []
