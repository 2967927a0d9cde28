"""Fixtures for corpus table directories and for tiny Arrow batches that exercise batch boundaries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from chargesift.llm.corpus import TABLE_SCHEMAS
from chargesift.session import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS

settings.register_profile("repeatable", derandomize=True, database=None, deadline=None)
settings.load_profile("repeatable")

# The credentials in these texts are fake test values.
_EDGE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "CC-BY-NC cc_by.nc écc by nc; UNDER\nthe MIT License; under the mit licensed; Apache License, Version 2.0",
    "token=token = abcdefghij 😀 Api_Key' : 'abcd1234 passwd=short AKIA012345678901 AKIA01234567890 "
    + "0f" * 16,
    "one two\n\n \none two\none two \n \n#*$ a b c a b c a b\r\none two",
    "x " * 49,
    " ".join(map(str, range(50))),
]


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory):
    """Return a directory with the sample corpus plus documents that cover the rules' edge cases."""
    output_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in TABLE_SCHEMAS
    }
    edge_case_docs = [
        {"doc_id": -i, "text": text} for i, text in enumerate(_EDGE_TEXTS, 1)
    ]
    docs = tables["documents"]
    tables["documents"] = pa.concat_tables(
        [docs, pa.Table.from_pylist(edge_case_docs, docs.schema)]
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    """Return the corpus texts by document ID, with nulls replaced by empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def tiny_batches(spark):
    """Simulate large tables by limiting Arrow batches to five rows and disabling partition coalescing."""
    arrow_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    with session_settings(
        spark,
        arrow_settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield
