"""Check that the data each task sorts during scoring stays bounded as the store grows."""

import pytest

from chargesift import clean, score
from chargesift.operators.shards import DayShards
from chargesift.plans import runs
from chargesift.session import session_settings
from chargesift.sources.day_store import MAX_ROWS_PER_FILE, DayStore
from tests.test_traffic import assert_same, uploads


@pytest.mark.parametrize("rows", [4_000_000, 40_000_000, 400_000_000])
def test_shard_size_stays_within_file_limit_with_few_shuffle_partitions(spark, rows):
    assert (
        rows / DayShards.for_session(spark, {"2026-03-15": rows}).per_day["2026-03-15"]
        <= MAX_ROWS_PER_FILE
    )


def test_scoring_uses_small_scan_partitions_regardless_of_session_config(
    spark, stores, monkeypatch
):
    cleaned_df = clean(uploads(spark, count=40))
    stores.cleaned.replace_days_as_arranged(cleaned_df, max_rows_per_file=1)
    partition_counts = []
    original_write = DayStore._write

    def spy_write(*args):
        partition_counts.append(stores.cleaned.read().rdd.getNumPartitions())
        original_write(*args)

    monkeypatch.setattr(DayStore, "_write", spy_write)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        runs.score_table(stores.cleaned.read(), stores)
    assert min(partition_counts) > 1
    assert_same(stores.scored.read(), score(cleaned_df))
