"""Tests comparing repeated substring removal with a brute-force reference."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from chargesift.llm import queries
from chargesift.llm.prefix_doubling import find_shared_prefixes
from chargesift.llm.repeats import remove_repeated_substrings
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, records, collect_tuples


def remove_repeats_brute_force(texts, length):
    """Return a mapping from each text to its removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[hash(data[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results[text] = spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
    return results


def generate_overlapping_texts(length, seed):
    """Generate texts that share substrings of about ``length`` bytes, including short-period repeats."""
    rng = random.Random(seed)
    source = generate_text(length * 3, seed, "south")

    def sample_fragment():
        start = rng.randrange(len(source))
        size = rng.randint(length // 2, length * 3 // 2)
        periodic = (source[start : start + rng.randint(1, 9)] * size)[:size]
        return rng.choice(
            [source[start : start + size]] * 3
            + [periodic, generate_text(length // 8, rng.random())]
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randint(1, 5))) for _ in range(40)
    ]


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize(("length", "max_compared"), [(200, 20_000), (12, 3)])
def test_removed_bytes_match_brute_force(spark, length, max_compared):
    source = generate_text(200, "edge")
    exact_length = source[:length]
    too_short = source[300 : 299 + length]
    split_text = source[600 : 600 + length]
    texts = [
        *generate_overlapping_texts(length, length),
        *EDGE_CASE_TEXTS,
        "tiny",
        "tiny",
        generate_text(90, "copy"),
        generate_text(90, "copy"),
    ]
    texts += [
        exact_length,
        f"1{exact_length}2",
        f"3{too_short}4",
        f"5{too_short}6",
        split_text,
        split_text[:5],
        split_text[5:],
    ]
    texts += [
        "=" * length,
        "~" * (length + 1),
        generate_text(60_000 if length > 100 else 50, "long") + exact_length,
    ]
    docs = documents(spark, texts, ids=[None, 7] * len(texts)).withColumns(
        {"digest": lit(1), "kept": lit(2)}
    )
    expected = remove_repeats_brute_force(texts, length)

    rows = records(remove_repeated_substrings(docs, length, max_compared))
    assert Counter(row["text"] for row in rows) == Counter(texts)
    for row in rows:
        spans, remaining = expected[row["text"]]
        assert (
            [(span["start"], span["end"]) for span in row["spans"]],
            row["kept"],
        ) == (spans, remaining)
        assert (row["n_bytes"] - row["n_removed"], row["digest"]) == (len(remaining), 1)
        assert row["kept_text"].replace("�", "") == remaining.decode(errors="ignore")


def test_counts_and_digests_match_brute_force_on_full_corpus(
    spark, corpus_dir, corpus_texts
):
    expected = remove_repeats_brute_force(list(corpus_texts.values()), 200)
    rows = collect_tuples(queries.find_repeated_passages(spark, corpus_dir))
    assert len(rows) == len(corpus_texts)
    for doc_id, *actual in rows:
        n_bytes, (spans, remaining) = (
            len(corpus_texts[doc_id].encode()),
            expected[corpus_texts[doc_id]],
        )
        assert actual == [
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        ]


def test_prefix_doubling_gives_equal_prefixes_same_rank_in_logarithmic_steps(spark):
    symbols = b"abcabXabcabYabcaZ"
    rows = [
        (position, symbol, min(5, len(symbols) - position), 1)
        for position, symbol in enumerate(symbols)
    ]
    steps = find_shared_prefixes(
        make_df(spark, rows, "position bigint, rank bigint, threshold int, uses bigint")
    )
    resolved = [
        row
        for step in steps
        for row in collect_tuples(
            step.filter("settled").select("position", "rank", "copies")
        )
    ]
    assert (len(steps), sorted(resolved)) == (3, [(0, 0, 2), (6, 0, 2)])


def test_task_retries_do_not_change_results(spark, monkeypatch):
    map_in_arrow = type(spark.range(0)).mapInArrow

    def flaky_map_in_arrow(df, kernel, schema):
        def fail_once(batches):
            yield from kernel(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

        return map_in_arrow(df, fail_once, schema)

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", flaky_map_in_arrow)
    texts = [
        generate_text(80, seed) + generate_text(40, seed % 7 - 9) for seed in range(10)
    ]
    actual = dict(
        collect_tuples(
            remove_repeated_substrings(documents(spark, texts)).select("text", "kept")
        )
    )
    assert actual == {
        text: remaining
        for text, (_, remaining) in remove_repeats_brute_force(texts, 200).items()
    }


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
