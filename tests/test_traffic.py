"""Tests that jobs on large stores shuffle full rows only when necessary and compress their output."""

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from chargesift import clean, score
from chargesift.operators.cleaning import merge
from chargesift.operators.skew import HOT_KEY_THRESHOLD_CONF
from chargesift.plans import labelling, runs, withdrawal
from chargesift.plans.stages import Stores
from chargesift.queries.quality import scored_store_audit
from chargesift.schemas import INPUT_TABLE_SCHEMAS
from chargesift.scratch import materialize
from chargesift.session import session_settings
from chargesift.sources.day_store import DayStore
from chargesift.sources.raw_zone import TRANSACTION_DIR, write_landed, read_uploads
from chargesift.streaming.arrivals import (
    DAILY_REPORT_SCHEMA,
    process_micro_batch,
    score_arrivals,
)
from chargesift.streaming.lateness import Closing, score_open_days
from chargesift.streaming.replay import Replay, run_replay
from tests.support import collect_by_id, read_data_files, make_df, collect_tuples

ROWS = 12_000
SMALL_ROW_COUNT = ROWS // 20
SUNDAY = date(2026, 3, 15)
MONDAY = date(2026, 3, 16)


def uploads(spark, start_id=0, count=ROWS, day=SUNDAY, amount=10, batch="first"):
    """Generate synthetic raw transactions from sequential IDs and materialize them to disk."""
    derived_columns = {
        "transaction_id": expr("md5(string(id))"),
        "user_id": expr("md5(string(id % 4000))"),
        "timestamp": expr(f"format_string('{day}T10:%02d:00', id % 60)"),
    }
    literals = {
        "amount": amount,
        "year": day.year,
        "month": f"{day:%m}",
        "day": f"{day:%d}",
        "batch_id": batch,
    }
    column_names = INPUT_TABLE_SCHEMAS["raw_transactions"].names
    columns = [
        derived_columns.get(name, lit(literals.get(name))).cast("string").alias(name)
        for name in column_names
    ]
    return materialize(
        spark.range(start_id, start_id + count, numPartitions=2).select(columns)
    )


def assert_same(actual_df, expected_df):
    actual, expected = (
        df.select(actual_df.columns).toArrow().sort_by("transaction_id")
        for df in (actual_df, expected_df)
    )
    assert [name for name in actual_df.columns if actual[name] != expected[name]] == []


def count_shuffled_full_rows(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_full_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_full_rows(plan.plan())
    is_full_row_shuffle = (
        node_type == "ShuffleExchangeExec" and "ip_address" in plan.schema().json()
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if is_full_row_shuffle
        else 0
    )
    return records_written + sum(
        count_shuffled_full_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the number of full rows shuffled per Parquet write, with small tables treated as large."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        if "ip_address" in writer._df.columns:
            execution = writer._df._jdf.queryExecution()
            execution.toRdd().count()
            counts.append(count_shuffled_full_rows(execution.executedPlan()))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    with session_settings(
        spark,
        {HOT_KEY_THRESHOLD_CONF: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield counts


def test_merge_shuffles_only_rows_with_matching_keys(spark, stores, shuffled):
    history_df = uploads(spark)
    batch_df = uploads(spark, ROWS - 100, amount=20)
    stores.cleaned.replace_days(clean(history_df))
    shuffled.clear()
    stats = runs.clean_only(batch_df, stores).cleaning
    assert 0 < sum(shuffled) < SMALL_ROW_COUNT
    assert (stats.rows_loaded, stats.rows_existing, stats.rows_merged) == (
        ROWS,
        ROWS,
        2 * ROWS - 100,
    )
    assert_same(stores.cleaned.read(), merge(clean(history_df), clean(batch_df)))


@pytest.mark.usefixtures("shuffled")
def test_merge_is_correct_with_saturated_prefilter(spark, stores, monkeypatch):
    monkeypatch.setattr("chargesift.operators.sieve._WORDS", 1)
    history_df = uploads(spark)
    batch_df = uploads(spark, ROWS // 2, amount=20)
    for raw_df in (history_df, batch_df.union(batch_df)):
        runs.clean_only(raw_df, stores)
    assert_same(stores.cleaned.read(), merge(clean(history_df), clean(batch_df)))


def test_replayed_json_files_are_compressed_and_round_trip(spark):
    raw_df = uploads(spark)
    replay = Replay(raw_df, lit(0), 1, "json", TRANSACTION_DIR, numbered=True)
    replay.deliver()
    contents = [
        path.read_bytes()
        for path in Path(replay.inbox.removeprefix("file:")).rglob("part-*")
    ]
    assert 3 * sum(map(len, contents)) < sum(
        len(gzip.decompress(content)) for content in contents
    )
    assert_same(read_uploads(spark.read, replay.inbox, "json").drop("bad_line"), raw_df)


def test_published_micro_batch_shuffles_only_for_scoring_and_keeps_hour_partition(
    spark, tmp_path, shuffled
):
    stores = Stores.under(spark, str(tmp_path), with_hour=True).published_as(
        "bulk_cleaned", "bulk_scored"
    )
    process_micro_batch(uploads(spark), 0, stores)
    assert sum(shuffled) == ROWS
    for table_name in ("bulk_cleaned", "bulk_scored"):
        assert collect_tuples(
            spark.table(table_name).groupBy("hour_partition").count()
        ) == [(10, ROWS)]


def test_streaming_with_daily_report_writes_stores_with_zstd(spark, stores, tmp_path):
    replay = Replay(uploads(spark, count=10), lit(0), 1, numbered=True)
    report = DayStore(spark, str(tmp_path / "report"), DAILY_REPORT_SCHEMA)
    run_replay(
        spark, score_arrivals(replay.stream(), stores, daily_report=report), replay
    )
    paths = [
        Path(store.path, name)
        for store in (stores.cleaned, stores.scored)
        for name in read_data_files(store)
    ]
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in paths
    } == {"ZSTD"}
    assert collect_tuples(
        report.read().select("date_partition", "total_txns", "total_amount")
    ) == [(SUNDAY, 10, 100.0)]


def test_rows_within_all_user_watermarks_are_routed_without_join(
    spark, stores, tmp_path, shuffled
):
    raw_df = uploads(spark, count=100, day=MONDAY).union(uploads(spark, 100))
    replay = Replay(raw_df, (col("day") == "15").cast("int"), 2, numbered=True)
    run_replay(
        spark,
        score_open_days(replay.stream(), stores, Closing.under(spark, str(tmp_path))),
        replay,
    )
    assert sum(shuffled) < ROWS + SMALL_ROW_COUNT
    assert_same(stores.scored.read(), score(clean(raw_df)))


def test_merge_and_score_shuffle_partition_rows_once(spark, stores, shuffled):
    history_df = uploads(spark)
    late_df = uploads(spark, ROWS - 50, 100, amount=4000)
    runs.clean_and_score(history_df, stores)
    shuffled.clear()
    runs.clean_and_score(late_df, stores)
    assert ROWS < sum(shuffled) < ROWS + SMALL_ROW_COUNT
    assert_same(stores.scored.read(), score(clean(history_df.union(late_df))))


def test_hot_key_rows_are_shuffled_once(spark, stores, shuffled):
    skewed_df = uploads(spark).withColumn(
        "user_id", expr("if(user_id < '8', 'hot', user_id)")
    )
    runs.clean_only(skewed_df, stores)
    shuffled.clear()
    runs.score_day(stores, SUNDAY)
    assert sum(shuffled) == ROWS
    with session_settings(spark, {HOT_KEY_THRESHOLD_CONF: "1000000"}):
        assert_same(stores.scored.read(), score(clean(skewed_df)))


def test_audit_store_setup_shuffles_once(spark, tmp_path, shuffled):
    clean(uploads(spark)).write.parquet(str(tmp_path / "stored_transactions.parquet"))
    uploads(spark, ROWS - 50, 100, amount=20).write.parquet(
        str(tmp_path / "raw_transactions.parquet")
    )
    shuffled.clear()
    assert collect_tuples(scored_store_audit(spark, str(tmp_path))) == [
        (SUNDAY, ROWS - 50, 50, 50, 0, True)
    ]
    assert sum(shuffled) < ROWS + SMALL_ROW_COUNT


def test_cleaning_shuffles_only_duplicates_and_small_partitions(
    spark, stores, shuffled
):
    redated_df = uploads(spark, count=100, day=MONDAY)
    invalid_df = uploads(spark, 100, 10, amount=None)
    raw_df = uploads(spark).union(redated_df).union(invalid_df)
    stats = runs.clean_only(raw_df, stores).cleaning
    assert 0 < sum(shuffled) < SMALL_ROW_COUNT
    assert (
        stats.rows_read,
        stats.rows_invalid,
        stats.rows_loaded,
        stats.rows_merged,
    ) == (ROWS + 110, 10, ROWS, ROWS)
    assert stores.cleaned.file_counts([str(MONDAY)]) == {str(MONDAY): 1}
    assert_same(stores.cleaned.read(), clean(raw_df))


def test_labelling_shuffles_only_reported_rows(spark, stores, shuffled):
    runs.clean_and_score(uploads(spark), stores)
    row = stores.cleaned.read().first()
    reports_df = make_df(
        spark,
        [(1, row.transaction_id, row.timestamp, True)],
        INPUT_TABLE_SCHEMAS["fraud_reports"],
    )
    shuffled.clear()
    assert labelling.apply_reports(reports_df, stores).labels_changed == 1
    labelled_df = materialize(labelling.read_labelled_rows(stores))
    assert 0 < sum(shuffled) < SMALL_ROW_COUNT
    for df in (labelled_df, stores.scored.read()):
        assert df.count() == ROWS
        assert collect_by_id(
            df.filter("is_fraud_label IS NOT NULL"), "is_fraud_label"
        ) == {row.transaction_id: True}


def test_withdrawal_shuffles_remaining_rows_only_for_scoring(spark, stores, shuffled):
    retained_df = uploads(spark)
    raw_df = retained_df.union(uploads(spark, ROWS - 50, 100, amount=20, batch="bad"))
    runs.clean_and_score(raw_df, stores)
    shuffled.clear()
    assert withdrawal.withdraw(raw_df, stores, ["bad"]) == withdrawal.WithdrawalResult(
        100, 50
    )
    assert sum(shuffled) < ROWS + SMALL_ROW_COUNT
    assert_same(stores.scored.read(), score(clean(retained_df)))


def test_reload_reads_all_rows_from_compressed_uploads(spark, stores, tmp_path):
    raw_df = uploads(spark, count=100)
    raw_zone_dir = tmp_path / "zone"
    write_landed(raw_df, str(raw_zone_dir), compressed=True)
    assert {path.suffix for path in raw_zone_dir.rglob("part-*")} == {".gz"}
    runs.reload(str(raw_zone_dir), stores)
    assert_same(stores.scored.read(), score(clean(raw_df)))
