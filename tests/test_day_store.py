"""Tests for reading, overwriting, upserting, compacting and registering date partitions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from chargesift.plans.compaction import compact, summarize_file_layout
from chargesift.sources import files
from chargesift.sources.catalog import read_raw_table, register_store
from chargesift.sources.day_store import DayStore
from tests.support import (
    assert_same_rows,
    collect_by_id,
    read_data_files,
    read_partition_files,
    make_df,
    records,
    collect_tuples,
    make_raw_row,
)

MONDAY = date(2026, 3, 16)
TUESDAY = date(2026, 3, 17)
FRIDAY = date(2026, 3, 20)


@pytest.fixture
def store(spark, tmp_path):
    schema = StructType.fromDDL(
        "transaction_id string, amount double, date_partition date"
    )
    return DayStore(spark, str(tmp_path / "100% a store"), schema)


def make_store_df(store, *rows):
    return make_df(store.spark, rows, store.schema)


def test_missing_store_reads_as_empty(store):
    assert store.days() == set()
    assert store.read().schema == store.schema
    assert store.read().isEmpty()


def test_replace_days_overwrites_only_written_partitions(store):
    store.replace_days(
        make_store_df(store, ("a", 1, MONDAY), ("b", 1, TUESDAY), ("c", 1, None))
    )
    monday_files = read_partition_files(store, MONDAY)
    assert (
        store.replace_days(make_store_df(store, ("d", 2, TUESDAY), ("e", 2, None))) == 2
    )

    assert store.days() == {"2026-03-16", "2026-03-17", None}
    assert collect_by_id(store.read(), "amount") == {"a": 1, "d": 2, "e": 2}
    assert (
        len(monday_files) == 1 and read_partition_files(store, MONDAY) == monday_files
    )


def test_read_lists_only_requested_partitions(store):
    store.replace_days(
        make_store_df(store, ("a", 1, MONDAY), ("b", 1, TUESDAY), ("c", 1, None))
    )
    df = store.read(["2026-03-16", "2026-01-01", None])
    assert collect_by_id(df, "date_partition") == {"a": MONDAY, "c": None}
    assert len(df.inputFiles()) == 2


def test_failed_write_leaves_partitions_unchanged(store):
    store.replace_days(make_store_df(store, ("a", 1, MONDAY), ("b", 1, TUESDAY)))
    files_before = read_data_files(store)
    failing_expr = when(
        col("transaction_id") == "b", raise_error("disk full")
    ).otherwise(2.0)
    with pytest.raises(Exception, match="disk full"):
        store.replace_days_as_arranged(store.read().withColumn("amount", failing_expr))
    assert read_data_files(store) == files_before


@pytest.mark.parametrize(
    "step", ["opening", "overwriting", "midway", "setting aside", "closing", "tidying"]
)
def test_partition_swap_is_atomic_when_interrupted(store, monkeypatch, tmp_path, step):
    old_rows = [
        ("a", 1.0, MONDAY),
        ("b", 1.0, TUESDAY),
        ("c", 1.0, None),
        ("d", 1.0, FRIDAY),
    ]
    new_rows = [("a", 2.0, MONDAY), ("c", 2.0, None)]
    store.replace_days(make_store_df(store, *old_rows))
    original_write = DayStore._write
    original_move = files.move

    def fail(*_):
        raise InterruptedError

    def write_or_fail(self, df, root, mode, *args, **options):
        if mode == "overwrite" and step == "midway":
            # Simulate Spark failing between deleting a partition and renaming its replacement.
            Path(root, f"date_partition={MONDAY}").rename(tmp_path / "lost")
        should_fail = mode == "overwrite" and step in ("overwriting", "midway")
        return (
            fail()
            if should_fail
            else original_write(self, df, root, mode, *args, **options)
        )

    def move_or_fail(spark, source, target):
        should_fail = step == (
            "closing" if source.endswith(".open") else "setting aside"
        )
        return fail() if should_fail else original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayStore, "_write", write_or_fail)
        patch.setattr(files, "move", move_or_fail)
        patch.setattr(files, "write_bytes" if step == "opening" else "discard", fail)
        store.replace_days(
            make_store_df(store, *new_rows), [str(MONDAY), str(TUESDAY), None]
        )

    expected = old_rows if step == "opening" else [*new_rows, old_rows[-1]]
    assert_same_rows(collect_tuples(store.read()), expected)
    store.upsert(make_store_df(store, ("e", 3.0, MONDAY)), ["transaction_id"])
    for df in (store.read(), store.spark.read.parquet(store.path)):
        assert_same_rows(collect_tuples(df), [*expected, ("e", 3.0, MONDAY)])


def test_add_to_set_keeps_file_count_bounded(store):
    for i in range(12):
        store.add_to_set(make_store_df(store, (f"t{i // 2}", 1, MONDAY)))
    assert len(read_data_files(store)) <= 4
    assert set(collect_by_id(store.read().distinct(), "amount")) == {
        f"t{i}" for i in range(6)
    }


def test_upsert_preserves_unmatched_rows_in_partition(store):
    store.replace_days(
        make_store_df(store, ("a", 1, MONDAY), ("b", 1, MONDAY), (None, 1, MONDAY))
    )
    store.upsert(
        make_store_df(store, ("b", 2, MONDAY), (None, 2, MONDAY), ("c", 2, TUESDAY)),
        ["transaction_id"],
    )
    assert collect_by_id(store.read(), "amount") == {"a": 1, "b": 2, None: 2, "c": 2}


def test_upsert_matches_keys_within_each_partition(store):
    store.replace_days(make_store_df(store, ("a", 1, MONDAY), ("a", 1, TUESDAY)))
    store.upsert(
        make_store_df(store, ("a", 2, MONDAY), ("b", 2, TUESDAY)), ["transaction_id"]
    )
    assert_same_rows(
        collect_tuples(store.read()),
        [("a", 2.0, MONDAY), ("a", 1.0, TUESDAY), ("b", 2.0, TUESDAY)],
    )


def test_micro_batch_append_is_idempotent(store):
    for batch_id, txn_id in [(0, "a"), (1, "b"), (1, "b")]:
        store.add_portion(make_store_df(store, (txn_id, 1, MONDAY)), batch_id)
    assert collect_by_id(store.read(), "amount") == {"a": 1, "b": 1}


@pytest.mark.usefixtures("hot_groups")
def test_compaction_minimizes_file_count_within_row_limit(store):
    row_counts = {MONDAY: 100, TUESDAY: 731, None: 101}
    rows = [
        (f"t{i}", float(i), day)
        for day, count in row_counts.items()
        for i in range(count)
    ]
    store.replace_days_as_arranged(make_store_df(store, *rows).repartition(12))
    store.replace_days(make_store_df(store, ("tidy", 1.0, FRIDAY)))
    friday_files = read_partition_files(store, FRIDAY)

    assert compact(store, max_rows_per_file=100) == {"2026-03-16", "2026-03-17", None}
    assert set(collect_tuples(summarize_file_layout(store))) == {
        (MONDAY, 100, 1),
        (TUESDAY, 731, 8),
        (None, 101, 2),
        (FRIDAY, 1, 1),
    }
    assert all(
        0 < pq.read_metadata(Path(store.path, name)).num_rows <= 100
        for name in read_data_files(store)
    )
    assert_same_rows(collect_tuples(store.read()), [*rows, ("tidy", 1.0, FRIDAY)])
    assert read_partition_files(store, FRIDAY) == friday_files
    assert compact(store, max_rows_per_file=100) == set()


def test_registered_table_reflects_partition_changes_after_refresh(spark, store):
    table = register_store(store, "growing_store")
    for rows in ([("a", 1, MONDAY)], [("a", 2, MONDAY), ("b", 2, TUESDAY)]):
        store.replace_days(make_store_df(store, *rows))
        table.refresh()
        assert sorted(collect_tuples(spark.table("growing_store"))) == rows
    store.replace_days(make_store_df(store), [str(MONDAY)])
    table.refresh()
    assert collect_tuples(spark.table("growing_store")) == [("b", 2, TUESDAY)]


def test_register_store_rejects_table_name_used_by_another_store(
    spark, store, tmp_path
):
    register_store(store, "first_store")
    register_store(store, "first_store")
    with pytest.raises(ValueError, match="first_store"):
        register_store(
            DayStore(spark, str(tmp_path / "other"), store.schema), "first_store"
        )


def test_read_raw_table_selects_columns_by_name_as_strings(spark):
    row = make_raw_row("a", amount="12.5")
    df = make_df(spark, [row]).select(*sorted(row), lit(2026).alias("year"))
    df.withColumn("amount", col("amount").cast("double")).createOrReplaceTempView(
        "crawled_uploads"
    )
    assert records(read_raw_table(spark, "crawled_uploads")) == [row]
