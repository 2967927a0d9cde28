"""Tests for the corpus pipeline, where each stage processes the output of the previous stage."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from chargesift.llm import bpe, queries, secret_scan
from chargesift.llm.corpus import TABLE_SCHEMAS, read_table
from chargesift.llm.ragged import Ragged
from chargesift.scratch import materialize
from chargesift.session import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, records, collect_tuples

CONFLICTING_COLUMNS = [
    "kept",
    "n_words",
    "fingerprint",
    "matches",
    "findings",
    "blob_id",
]


def test_each_stage_produces_expected_output_on_edge_cases(spark, tmp_path):
    item = generate_text(40, "item")
    clean = [generate_text(2000, seed) for seed in range(12)]
    make_df(spark, [(1, item)], TABLE_SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    # Fake password, used only for testing.
    secret, redacted = (
        f"{generate_text(2000, 'secret')} password={value}"
        for value in ("kalomirento", "[REDACTED]")
    )
    valid_rows = [
        *enumerate(clean),
        (None, generate_text(2000, "nameless")),
        (20, generate_text(100_000, "long")),
        (21, secret),
    ]
    leak = (30, f"{generate_text(2000, 'leak')} {item}")
    duplicates = [(0, clean[0]), (40, clean[1]), (41, clean[2] + " ka")]
    low_quality = [(50, text) for text in [*EDGE_CASE_TEXTS, "again and " * 99]]
    ids, texts = zip(*valid_rows, leak, *duplicates, *low_quality)
    docs = documents(spark, texts, ids).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    docs = docs.withColumn("source", lit(None).cast("string"))
    input_dtypes, row_counts = docs.dtypes, []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        row_counts.append(docs.count())
        assert docs.dtypes == input_dtypes and collect_tuples(
            docs.select(CONFLICTING_COLUMNS).distinct()
        ) == [tuple(CONFLICTING_COLUMNS)]
    assert row_counts == [
        len(valid_rows) + 4,
        len(valid_rows) + 1,
        len(valid_rows),
        len(valid_rows),
    ]

    rows = records(corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)))
    decoded = bpe.Vocabulary.load().decode(
        Ragged.of_lists(pa.array([row["token_ids"] for row in rows]))
    )
    assert {row["doc_id"]: text for row, text in zip(rows, decoded)} == dict(
        valid_rows
    ) | {21: redacted}
    assert all(
        row["round_trips"] and row["n_chars"] == len(text)
        for row, text in zip(rows, decoded)
    )


def test_keeps_high_quality_documents_and_drops_duplicates_and_leaks(
    spark, corpus_dir, corpus_texts
):
    def collect_ids(df):
        return {doc_id for [doc_id] in collect_tuples(df.select("doc_id"))}

    output_ids = collect_ids(
        corpus_pipeline.run(spark, corpus_dir).filter("round_trips")
    )
    contaminated_ids = collect_ids(queries.find_benchmark_leaks(spark, corpus_dir))
    canonical_ids = collect_ids(
        queries.find_near_duplicate_groups(spark, corpus_dir).filter(
            "doc_id = component_id"
        )
    )
    base_failed_ids = collect_ids(
        queries.evaluate_quality_rules(spark, corpus_dir).filter("base_failed")
    )
    expected_ids = (
        collect_ids(read_table(spark, corpus_dir, "labels").filter("quality = 1"))
        & canonical_ids - contaminated_ids - base_failed_ids
    )
    assert (
        len({corpus_texts[doc_id] for doc_id in output_ids}) == len(output_ids)
        and not output_ids & contaminated_ids
    )
    assert len(expected_ids & output_ids) >= 0.99 * len(expected_ids)


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    item = generate_text(40, "item")
    texts = [generate_text(500, seed) for seed in range(6)]
    make_df(spark, [(1, item)], TABLE_SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rejected_texts = [texts[0], f"{generate_text(500, 'leak')} {item}", "too short"]
    documents(spark, texts + rejected_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_stages = corpus_pipeline.STAGES
    dirs = (str(tmp_path), str(tmp_path / "work"))

    def fail_while_writing(spark, docs, data_dir):
        return docs.withColumn("text", raise_error("stopped").cast("string"))

    failing_stages = [(name, fail_while_writing) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_with_checkpoints(spark, *dirs)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    tokens = corpus_pipeline.run_with_checkpoints(spark, *dirs)
    assert sorted(collect_tuples(tokens.select("doc_id", "round_trips"))) == [
        (doc_id, True) for doc_id in range(6)
    ]


def test_persisted_ledger_avoids_rescanning_texts(spark, tmp_path):
    # Fake password, used only for testing.
    initial_texts = ["password=kalomirento", "plain"]
    ledger_path = str(tmp_path / "ledger")
    with session_settings(spark, {corpus_pipeline.LEDGER_SETTING: ledger_path}):
        corpus_pipeline.redact_secrets(
            spark, documents(spark, initial_texts), str(tmp_path)
        )
        redacted = corpus_pipeline.redact_secrets(
            spark, documents(spark, [*initial_texts, "new"]), str(tmp_path)
        )
    assert sorted(collect_tuples(redacted.select("doc_id", "text"))) == [
        (0, "password=[REDACTED]"),
        (1, "plain"),
        (2, "new"),
    ]
    assert secret_scan.ScanLedger(spark, ledger_path).read().count() == 3


def test_empty_input(spark, tmp_path):
    for name in ("documents", "benchmark"):
        make_df(spark, [], TABLE_SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "tokens")]
    )
    tokens = spark.read.parquet(str(tmp_path / "tokens"))
    assert tokens.isEmpty() and "token_ids" in tokens.columns
