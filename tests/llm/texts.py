"""Test helpers for building synthetic text and small document DataFrames with edge-case rows."""

import random

import duckdb

from chargesift.llm.corpus import TABLE_SCHEMAS
from tests.support import assert_same_rows, make_df, collect_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "Ünïcödé 漢字 😀 x y z",
    "nul\x00byte\x7f",
    "A\r\nb\vC\fd",
]

_SYLLABLES = {
    "north": "ka lo mi ren to sa vel du na pe or ith",
    "south": "zu bé qua xo gri fa yo wu jé ch",
}


def generate_text(n_words, seed, lang="north"):
    """Generate ``n_words`` synthetic words with a skewed frequency distribution, as in real text."""
    rng = random.Random(f"{lang}{seed}")
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts, ids=None, langs=None):
    """Build a DataFrame with the ``documents`` schema in up to three partitions. IDs count from 0 by default."""
    rows = [
        (doc_id, text, lang, "web", text and len(text) or None)
        for doc_id, text, lang in zip(
            ids or range(len(texts)), texts, langs or ["north"] * len(texts)
        )
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["documents"]).coalesce(3)


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` matches DuckDB's output on every column the query returns."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert_same_rows(
            collect_tuples(result.select(expected.columns)), expected.fetchall()
        )
