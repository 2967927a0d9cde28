"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference implementation."""

import os
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from chargesift.llm import bpe, queries
from chargesift.llm.ragged import Ragged
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_executed_plan, records, collect_tuples

FRAGMENTS = [
    *"'stdm aA1.\n\t 　\x85\x1cé漢😀²",
    "re",
    "ve",
    "ll",
    "  ",
    "aaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def expected_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_reference_and_round_trips(library, vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_list_array().to_pylist() == [
        expected_ids(library, text) for text in texts
    ]
    assert vocabulary.decode(ids) == texts


@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_reference_for_invalid_and_unknown_ids(
    library, vocabulary, id_sequences
):
    decoded = vocabulary.decode(
        Ragged.of_lists(pa.array(id_sequences, pa.list_(pa.int32())))
    )
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]


def test_corpus_token_digests_match_reference(spark, library, corpus_dir, corpus_texts):
    def compute_expected_digests(text):
        ids = expected_ids(library, text)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = queries.compute_token_digests(spark, corpus_dir)
    assert sorted(collect_tuples(result_df)) == sorted(
        (doc_id, *compute_expected_digests(text))
        for doc_id, text in corpus_texts.items()
    )
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)


def test_tokenize_handles_edge_cases_long_words_and_column_collisions(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        "a" * 100_001,
        generate_text(3000, 1).replace(" ", ""),
        generate_text(400_000, 2),
    ]
    docs = documents(spark, texts, ids=[None] * len(texts)).withColumn(
        "n_tokens", lit("stale")
    )
    rows = records(bpe.tokenize(docs))
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == expected_ids(library, row["text"])
        assert row["n_tokens"] == len(row["token_ids"]) and row["round_trips"]
    assert bpe.tokenize(docs.limit(0)).collect() == []


def test_encode_and_decode_column_functions_round_trip(spark):
    tokenizer = bpe.Tokenizer(spark)
    decoded = tokenizer.decode(tokenizer.encode(col("text")))
    rows = collect_tuples(
        documents(spark, EDGE_CASE_TEXTS).select(
            "text", decoded, tokenizer.decode(lit(None).cast("array<int>"))
        )
    )
    assert [row[1:] for row in rows] == [(row[0] or "", "") for row in rows]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
