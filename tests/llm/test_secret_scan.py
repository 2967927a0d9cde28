"""Tests for secret scanning, using Python regular expressions as a reference. All credentials are fake."""

import re
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql.functions import explode, lit

from chargesift.llm import queries
from chargesift.llm.secret_scan import (
    BASE_RULES,
    STANDARD_RULES,
    ScanLedger,
    redact,
    scan_secrets,
)
from tests.llm.texts import EDGE_CASE_TEXTS, assert_matches_sql, documents
from tests.support import make_df, records, collect_tuples

HEX = "0123456789abcdef" * 2
FILLER = "Made0Up1For2Tests" * 3
SAMPLE_SECRETS = {
    "assign": "Password: 'madeup-1",
    "access": "AKIA" + "MADEUP" * 2,
    "hex": HEX,
    "private_key": f"-----BEGIN EC PRIVATE KEY-----\n{FILLER}\n-----END EC PRIVATE KEY-----",
    "session_access": "ASIA" + "TEST" * 4,
    "github": f"ghp_{FILLER}",
    "gitlab": f"glpat-{FILLER}",
    "slack": f"xoxb-{FILLER}",
    "stripe": f"sk_live_{FILLER}",
    "google": f"AIza{FILLER[:35]}",
    "jwt": f"eyJ{FILLER}.eyJ{FILLER}.{FILLER}",
    "bearer": f"Bearer {FILLER}",
    "url_password": "://user:madeup",
}
VERSIONS_SCHEMA = "path string, revision int, text string"


@pytest.fixture
def ledger(spark, tmp_path):
    return ScanLedger(spark, str(tmp_path / "ledger"))


def find_base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(findings)]


def test_secret_spans_match_reference_on_full_corpus(spark, corpus_dir, corpus_texts):
    result = queries.find_secret_spans(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, queries.SECRET_COUNTS_SQL)
    for row in records(result):
        spans = find_base_spans(corpus_texts[row["doc_id"]])
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row["spans"].split(","))


def test_each_rule_reports_correct_kind_and_code_point_offsets(spark, ledger):
    assert list(SAMPLE_SECRETS) == [rule.kind for rule in STANDARD_RULES]
    text = "".join(f"😀é {sample}@ " for sample in SAMPLE_SECRETS.values()) * 2
    [row] = records(
        scan_secrets(documents(spark, [text]).withColumn("findings", lit(1)), ledger)
    )
    assert [
        (finding["kind"], text[finding["start"] : finding["end"]])
        for finding in row["findings"]
    ] == [*SAMPLE_SECRETS.items()] * 2


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, ledger):
    leaked = f"key {HEX} token=madeup12"
    fixed = "key withdrawn"
    history = [("a", 1, leaked), ("a", 2, fixed), ("copy", 1, leaked)]
    assert ledger.update(make_df(spark, history, VERSIONS_SCHEMA), BASE_RULES) == 2
    extended_history = make_df(
        spark,
        [*history, ("renamed", 3, leaked), ("b", 3, "secret=short")],
        VERSIONS_SCHEMA,
    )
    assert [
        ledger.update(extended_history, BASE_RULES),
        ledger.update(extended_history, BASE_RULES),
    ] == [1, 0]

    stricter_rules = [replace(BASE_RULES[0], min_length=5), *BASE_RULES[1:]]
    findings = scan_secrets(extended_history, ledger, stricter_rules).select(
        "path", "revision", "findings.kind"
    )
    leaked_kinds = ["hex", "assign"]
    expected = [
        ("a", 1, leaked_kinds),
        ("a", 2, []),
        ("b", 3, ["assign"]),
        ("copy", 1, leaked_kinds),
        ("renamed", 3, leaked_kinds),
    ]
    assert sorted(collect_tuples(findings)) == expected
    blob_rule_pairs = collect_tuples(
        ledger.read().select("blob_id", explode("rule_versions"))
    )
    assert len(blob_rule_pairs) == len(set(blob_rule_pairs)) == 3 * 4

    ledger.read().write.mode("append").parquet(ledger.path)
    assert (
        sorted(
            collect_tuples(
                scan_secrets(extended_history, ledger, stricter_rules).select(
                    "path", "revision", "findings.kind"
                )
            )
        )
        == expected
    )


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark, ledger):
    cases = [(text, text) for text in EDGE_CASE_TEXTS] + [(HEX, "[REDACTED]")] * 2
    cases += [
        (f'😀 token = "X{HEX}Y{HEX}" é {HEX}!', '😀 token = "[REDACTED]" é [REDACTED]!')
    ]
    cases += [(f"\ufeff{HEX}\ufeff", "\ufeff[REDACTED]\ufeff")]
    cases += [
        (f"{HEX}{SAMPLE_SECRETS['access']} z", "[REDACTED] z"),
        (f"é {HEX} " * 20_000, "é [REDACTED] " * 20_000),
    ]
    docs = documents(
        spark, [text for text, _ in cases], [None, *range(1, 99)]
    ).withColumn("blob_id", lit(1))
    redacted = redact(docs, ledger)
    assert redacted.columns == docs.columns
    assert collect_tuples(redacted.orderBy("doc_id").select("text", "blob_id")) == [
        (expected, 1) for _, expected in cases
    ]


def test_empty_input(spark, ledger):
    assert scan_secrets(documents(spark, []), ledger).collect() == []
