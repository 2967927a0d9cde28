"""End-to-end tests for the CLI commands, from uploaded files to reports."""

import json
from datetime import datetime

import pytest

from chargesift.cli import main
from chargesift.schemas import INPUT_TABLE_SCHEMAS
from tests.support import (
    collect_by_id,
    make_df,
    run_reports,
    collect_tuples,
    make_raw_row,
    write_lines,
)


@pytest.fixture
def zone(tmp_path):
    rows = [
        make_raw_row("a", "2026-03-15", "4000"),
        make_raw_row("b", "2026-03-16", transaction_country="NG"),
    ]
    write_lines(tmp_path / "zone/raw/transactions/first.json", rows)
    return tmp_path / "zone"


@pytest.fixture
def run(stores):
    """Return a function that runs a CLI command against the test's stores."""
    stores_dir = stores.cleaned.path.removesuffix("/cleaned")
    return lambda *args: main([*map(str, args), "--stores", stores_dir])


def test_clean_then_score_then_report(spark, run, stores, zone, tmp_path):
    run("clean", "--zone", zone)
    run("score", "--day", "2026-03-15")
    assert collect_by_id(stores.scored.read(), "fraud_score") == {"a": 30}
    run("audit", "--output", tmp_path / "audit")
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "audit"))
        .filter("is_stale")
        .select("unscored_rows")
    ) == [(1,)]
    run("score", "--stale-days")
    run("compact")
    run(
        "report",
        "country_summary",
        "--first-day",
        "2026-03-16",
        "--output",
        tmp_path / "report",
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "report"))) == [
        ("NG", 1, 1, 100.0, 10.0)
    ]


def test_custom_rules_apply_only_to_rescored_partitions(run, stores, zone, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"amount_weight": 3, "geo_weight": 4}))
    run("reload", "--zone", zone)
    run(
        "backfill",
        "--zone",
        zone,
        "--first-day",
        "2026-03-16",
        "--last-day",
        "2026-03-16",
        "--rules",
        rules_path,
    )
    assert collect_by_id(stores.scored.read(), "fraud_score") == {"a": 30, "b": 4}
    run("score", "--all-days", "--rules", rules_path)
    assert collect_by_id(stores.scored.read(), "fraud_score") == {"a": 3, "b": 4}


def test_stream_reads_each_file_once(run, stores, zone):
    run("stream", "--zone", zone)
    row = make_raw_row("c", "2026-03-16")
    write_lines(
        zone / "raw/transactions/second.csv",
        [",".join(row), ",".join(value or "" for value in row.values())],
    )
    run("stream", "--zone", zone)
    assert collect_by_id(stores.scored.read(), "txn_count_10min") == {
        "a": 1,
        "b": 2,
        "c": 2,
    }
    assert run_reports(stores, "rows_read") == [(2,), (1,)]


def test_files_command_reports_file_lineage(spark, run, zone, tmp_path):
    write_lines(
        zone / "raw/transactions/a+b 100%.json",
        [make_raw_row("c"), make_raw_row(None), "cut off {"],
    )
    run("stream", "--zone", zone)
    run("files", "--output", tmp_path / "files")
    lineage_df = spark.read.parquet(str(tmp_path / "files"))
    assert sorted(
        (f"/{key}".removeprefix(f"{zone}/raw/transactions/"), *rest)
        for key, *rest in collect_tuples(lineage_df)
    ) == [
        ("a+b 100%.json", None, "portion-0", "success", None, 3, 1, 1),
        ("first.json", None, "portion-0", "success", None, 2, 0, 2),
    ]


def test_labels_and_withdrawals_update_published_tables(spark, run, tmp_path):
    uploads = [
        make_raw_row("a") | {"batch_id": "good"},
        make_raw_row("b") | {"batch_id": "bad"},
    ]
    make_df(
        spark, uploads, INPUT_TABLE_SCHEMAS["raw_transactions"]
    ).createOrReplaceTempView("all_uploads")
    reports_df = make_df(
        spark,
        [(1, "a", datetime(2026, 4, 1), True)],
        INPUT_TABLE_SCHEMAS["fraud_reports"],
    )
    reports_df.write.parquet(str(tmp_path / "verdicts"))
    common_args = "--with-hour", "--publish", "published_cleaned", "published_scored"
    run("reload", "--raw-table", "all_uploads", *common_args)
    run("label", "--reports", tmp_path / "verdicts", *common_args)
    run("withdraw", "bad", "--raw-table", "all_uploads", *common_args)
    for table in common_args[-2:]:
        df = spark.table(table).select(
            "transaction_id", "is_fraud_label", "hour_partition"
        )
        assert collect_tuples(df) == [("a", True, 10)]


def test_stream_splits_backlog_into_micro_batches(run, stores, zone):
    write_lines(
        zone / "raw/transactions/second.json", [make_raw_row("c", "2026-03-16")]
    )
    run("stream", "--zone", zone, "--portion-bytes", 1)
    assert sorted(run_reports(stores, "rows_read")) == [(1,), (2,)]


def test_rejects_command_prints_rejection_reason(spark, zone, capsys):
    write_lines(
        zone / "raw/transactions/second.json", [make_raw_row("c", amount="n/a")]
    )
    main(["rejects", "--zone", str(zone)])
    assert capsys.readouterr().out.count("bad_amount") == 1


def test_query_command_runs_named_query(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "rule_effectiveness",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "rules"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "rules")).count() == 4


def test_reload_requires_source(run):
    with pytest.raises(SystemExit):
        run("reload")
