"""Tests for the batch jobs' store updates and run reports."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from chargesift import RuleSet
from chargesift.plans import audit, runs
from chargesift.plans.stages import Stores, clean_into_store
from chargesift.schemas import RAW_SCHEMA
from tests.support import (
    collect_by_id,
    make_cleaned_df,
    read_data_files,
    read_partition_files,
    make_df,
    run_reports,
    collect_tuples,
    make_raw_row,
)

SATURDAY = "2026-03-14"
SUNDAY = "2026-03-15"
MONDAY = "2026-03-16"


@pytest.fixture
def filled(spark, stores):
    """Return stores populated with two date partitions and one row with a null timestamp."""
    history = [
        make_raw_row("a", f"{SATURDAY}T10:00:00"),
        make_raw_row("b", f"{SATURDAY}T10:05:00"),
        make_raw_row("c", SUNDAY),
    ]
    runs.clean_and_score(make_df(spark, [*history, make_raw_row("n", None)]), stores)
    return stores


def test_late_rows_are_merged_without_changing_other_partitions(spark, filled):
    sunday_files = [
        read_partition_files(store, SUNDAY) for store in (filled.cleaned, filled.scored)
    ]
    late_row = make_raw_row("late", f"{SATURDAY}T10:01:00")
    batch_df = make_df(
        spark,
        [
            late_row,
            late_row,
            make_raw_row("e", MONDAY),
            make_raw_row("z", None),
            make_raw_row("invalid", amount=None),
        ],
    )
    for _ in range(2):
        runs.clean_and_score(batch_df, filled)
        assert set(collect_by_id(filled.cleaned.read(), "amount")) == {
            "a",
            "b",
            "late",
            "c",
            "e",
            "n",
            "z",
        }
        assert collect_by_id(filled.scored.read(), "txn_count_10min") == {
            "a": 1,
            "late": 2,
            "b": 3,
            "c": 1,
            "e": 1,
        }

    assert [
        read_partition_files(store, SUNDAY) for store in (filled.cleaned, filled.scored)
    ] == sunday_files
    assert (
        len(read_data_files(filled.cleaned)),
        len(read_data_files(filled.scored)),
    ) == (4, 3)
    count_fields = (
        "rows_read",
        "rows_invalid",
        "rows_loaded",
        "rows_existing",
        "rows_merged",
        "rows_scored",
        "rows_undated",
    )
    assert run_reports(filled, "status", *count_fields) == [
        ("success", 4, 0, 4, 0, 4, 3, 1),
        ("success", 5, 1, 3, 3, 6, 4, 2),
        ("success", 5, 1, 3, 6, 6, 4, 2),
    ]


def test_initial_load_writes_rows_once(spark, stores, written_plans):
    raw_rows = [
        make_raw_row("a", SATURDAY),
        make_raw_row("a", SUNDAY),
        make_raw_row("b", SUNDAY),
        make_raw_row("n", None),
        make_raw_row(None),
    ]
    metrics = clean_into_store(
        make_df(spark, [*raw_rows, make_raw_row("invalid", MONDAY, amount=None)]),
        stores.cleaned,
    )

    assert len(written_plans) == 1 and len(read_data_files(stores.cleaned)) == 2
    assert (
        metrics.rows_read,
        metrics.rows_invalid,
        metrics.rows_loaded,
        metrics.rows_merged,
    ) == (6, 2, 3, 3)
    assert metrics.day_sizes == {SUNDAY: 2, None: 1}


@pytest.mark.parametrize(
    "rows", [[], [make_raw_row(None)]], ids=["no rows", "only invalid rows"]
)
def test_empty_load_succeeds_without_writes(spark, stores, rows):
    runs.clean_and_score(make_df(spark, rows), stores)
    assert (
        not Path(stores.cleaned.path).exists() and not Path(stores.scored.path).exists()
    )
    assert run_reports(stores, "status", "rows_read", "days_touched") == [
        ("success", len(rows), 0)
    ]


@pytest.mark.parametrize("stage", ["clean", "score"])
def test_corrupt_partition_fails_stage_instead_of_reading_as_empty(
    spark, filled, stage
):
    store = filled.cleaned if stage == "clean" else filled.scored
    # Simulate a corrupt Parquet file.
    Path(store.path, f"date_partition={SUNDAY}", "damaged.parquet").write_bytes(
        b"not a Parquet file"
    )
    files_before = read_data_files(store), read_data_files(filled.scored)
    with pytest.raises(Exception, match="damaged.parquet"):
        runs.clean_and_score(make_df(spark, [make_raw_row("d", SUNDAY)]), filled)

    assert (read_data_files(store), read_data_files(filled.scored)) == files_before
    assert run_reports(filled, "status", "failed_stage") == [
        ("success", None),
        ("failed", stage),
    ]


def test_task_retry_does_not_lose_or_duplicate_rows(spark, stores):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    raw_df = make_df(
        spark, [make_raw_row(f"t{i % 40}", user_id=f"u{i % 40}") for i in range(50)]
    )
    report = runs.clean_and_score(raw_df.mapInArrow(fail_once, RAW_SCHEMA), stores)
    assert (report.cleaning.rows_read, report.cleaning.rows_merged) == (50, 40)
    assert collect_by_id(stores.scored.read(), "txn_count_10min") == {
        f"t{i}": 1 for i in range(40)
    }


def test_daily_run_defaults_to_today_and_skips_empty_day(spark, stores):
    stores.cleaned.replace_days(
        make_cleaned_df(
            spark,
            [make_raw_row("old", SUNDAY), make_raw_row("new", str(datetime.now(UTC)))],
        )
    )
    assert "nothing written" in runs.score_day(stores, MONDAY).message
    assert not Path(stores.scored.path).exists()
    runs.score_day(stores)
    assert set(collect_by_id(stores.scored.read(), "fraud_score")) == {"new"}


def test_score_day_upserts_scores_and_keeps_orphaned_rows(filled):
    filled.cleaned.replace_days(
        filled.cleaned.read([SATURDAY]).filter(col("transaction_id") == "b")
    )
    runs.score_day(filled, SATURDAY, RuleSet(high_amount=5))
    assert collect_by_id(filled.scored.read(), "fraud_score") == {
        "a": 0,
        "b": 30,
        "c": 0,
    }
    assert sorted(
        collect_tuples(audit.compare_stores(filled).select("orphaned_rows", "is_stale"))
    ) == [(0, False), (1, False)]


def test_clean_and_score_keeps_orphaned_rows(spark, filled):
    filled.cleaned.replace_days(
        filled.cleaned.read([SATURDAY]).replace("a", "x", "transaction_id")
    )
    report = runs.clean_and_score(make_df(spark, [make_raw_row("y", SATURDAY)]), filled)
    assert (
        set(collect_by_id(filled.scored.read(), "amount")),
        report.scoring.rows_scored,
    ) == ({*"abcxy"}, 3)


def test_batch_runs_refresh_catalog_tables_with_hour_column(spark, tmp_path):
    stores = Stores.under(spark, str(tmp_path), with_hour=True).published_as(
        "hourly_cleaned", "hourly_scored"
    )
    assert spark.table("hourly_scored").isEmpty()
    runs.clean_and_score(
        make_df(
            spark, [make_raw_row("a", f"{SUNDAY}T23:59:59"), make_raw_row("n", None)]
        ),
        stores,
    )
    assert collect_by_id(spark.table("hourly_cleaned"), "hour_partition") == {
        "a": 23,
        "n": None,
    }
    assert collect_by_id(spark.table("hourly_scored"), "hour_partition") == {"a": 23}
    runs.backfill(
        make_df(
            spark, [make_raw_row("b", SUNDAY), make_raw_row("c", f"{MONDAY}T01:00:00")]
        ),
        stores,
        SUNDAY,
        MONDAY,
    )
    assert collect_by_id(spark.table("hourly_scored"), "hour_partition") == {
        "a": 23,
        "b": 0,
        "c": 1,
    }


def test_backfill_changes_only_requested_date_range(spark, filled):
    saturday_files = [
        read_partition_files(store, SATURDAY)
        for store in (filled.cleaned, filled.scored)
    ]
    raw_rows = [
        make_raw_row("early", SATURDAY),
        make_raw_row("d", SUNDAY),
        make_raw_row("moved", SUNDAY),
        make_raw_row("moved", MONDAY),
    ]
    runs.backfill(
        make_df(spark, [*raw_rows, make_raw_row("undated", None)]),
        filled,
        SUNDAY,
        SUNDAY,
    )

    assert set(collect_by_id(filled.cleaned.read(), "amount")) == {
        "a",
        "b",
        "c",
        "d",
        "n",
    }
    assert collect_by_id(filled.scored.read(), "txn_count_10min") == {
        "a": 1,
        "b": 2,
        "c": 2,
        "d": 2,
    }
    assert [
        read_partition_files(store, SATURDAY)
        for store in (filled.cleaned, filled.scored)
    ] == saturday_files


def test_stale_partitions_are_detected_and_scored(spark, filled):
    saturday_files = read_partition_files(filled.scored, SATURDAY)
    runs.clean_only(
        make_df(spark, [make_raw_row("c", SUNDAY, "4000"), make_raw_row("e", MONDAY)]),
        filled,
    )
    assert runs.score_stale_days(filled).scoring.days == {SUNDAY, MONDAY}

    assert collect_by_id(filled.scored.read(), "fraud_score") == {
        "a": 0,
        "b": 0,
        "c": 30,
        "e": 0,
    }
    assert read_partition_files(filled.scored, SATURDAY) == saturday_files
    assert audit.stale_days(filled) == set()
