"""Tests for cluster scalability: shuffle counts, column pruning and spreading hot keys across tasks."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from chargesift import clean, score
from chargesift.operators.shards import DayShards
from chargesift.operators.skew import (
    HOT_KEY_THRESHOLD_CONF,
    attach,
    apply_with_skew_handling,
)
from chargesift.queries.behaviour import user_risk_profiles
from chargesift.queries.common import read_raw_transactions, scored
from chargesift.queries.quality import alerts_changed_by_spelling
from chargesift.queries.reports import daily_summary
from chargesift.scratch import (
    SHARED_DIR_CONF,
    materialize,
    release,
    releasing,
    get_shared_dir,
)
from chargesift.session import session_settings
from tests.support import get_executed_plan, collect_tuples

# Make Spark plan small tables like large ones: disable broadcast joins and split skewed partitions.
LARGE_SCALE_CONF = {
    HOT_KEY_THRESHOLD_CONF: "10000",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def lopsided(spark):
    """Yield a day of skewed data: one user makes a third of all transactions, at one merchant within one second."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 60_000, numPartitions=8).selectExpr(
            "md5(string(id)) AS transaction_id",
            "if(id % 3 = 0, 'hot', string(id % 5000)) AS user_id",
            "timestamp_seconds(if(id % 3 = 0, 0, id)) AS timestamp",
            "date '1970-01-01' AS date_partition",
            "10D AS amount",
            "'Kiosk' AS merchant",
            "'US' AS transaction_country",
            "'US' AS user_home_country",
        )


def get_max_task_share(df):
    rows_per_task = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_cleaning_and_scoring_each_shuffle_once_without_python_udfs(spark, sample_dir):
    for df in (
        clean(read_raw_transactions(spark, sample_dir)),
        scored(spark, sample_dir),
    ):
        plan = get_executed_plan(df)
        assert plan.count("Exchange") == 1
        assert "Python" not in plan


def test_report_prunes_unused_columns(spark, sample_dir):
    [columns] = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(daily_summary(spark, sample_dir)),
    )
    assert not re.search(
        "merchant_category|device_id|ip_address|card_last4|currency|is_fraud_label",
        columns,
    )


@pytest.mark.usefixtures("hot_groups")
@pytest.mark.parametrize(
    ("query", "scans"),
    [(daily_summary, 3), (user_risk_profiles, 3), (alerts_changed_by_spelling, 2)],
)
def test_skew_handling_limits_history_scans(
    spark, sample_dir, written_plans, query, scans
):
    result = query(spark, sample_dir)
    plans = [*written_plans, result._jdf.queryExecution().executedPlan().toString()]
    assert sum(plan.count("stored_transactions") for plan in plans) == scans


def test_only_hot_keys_use_skew_handling_path(lopsided):
    def make_path_tagger(path):
        return lambda df: df.select(col("user_id") == "hot", lit(path).alias("path"))

    routed_df = apply_with_skew_handling(
        lopsided, ["user_id"], make_path_tagger("ordinary"), make_path_tagger("hot")
    )
    assert Counter(collect_tuples(routed_df)) == {
        (True, "hot"): 20_000,
        (False, "ordinary"): 40_000,
    }


def test_scoring_spreads_hot_key_across_tasks(lopsided):
    result = score(lopsided)
    assert get_max_task_share(result) < 0.1
    hot_counts_df = (
        result.filter("user_id = 'hot'")
        .groupBy("txn_count_10min", "merchant_repeat_count")
        .count()
    )
    assert sorted(collect_tuples(hot_counts_df)) == [
        *((20_000, repeat_count, 1) for repeat_count in range(1, 6)),
        (20_000, 6, 19_995),
    ]


def test_join_with_aggregate_splits_skewed_partition(lopsided):
    assert (
        get_max_task_share(
            attach(lopsided, lopsided.groupBy("user_id").count(), ["user_id"])
        )
        < 0.1
    )


def test_only_large_date_partitions_are_sharded(spark):
    date_expr = "CASE WHEN id < 10 THEN date '2026-03-14' WHEN id >= 20 THEN date '2026-03-15' END AS date_partition"
    shards = DayShards.for_session(
        spark, {"2026-03-14": 10, None: 10, "2026-03-15": 300_000}
    )
    sharded_df = shards.arrange(
        spark.range(300_020).selectExpr("id", date_expr), F.hash("id")
    )
    task_days = collect_tuples(
        sharded_df.selectExpr(
            "spark_partition_id() AS task", "string(date_partition)"
        ).distinct()
    )
    assert len(task_days) == len(dict(task_days))
    assert Counter(day for _, day in task_days) == {
        "2026-03-14": 1,
        None: 1,
        "2026-03-15": 3,
    }


def test_materialize_writes_to_shared_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(SHARED_DIR_CONF) in file


def test_scratch_tables_are_released_explicitly_or_on_context_exit(spark):
    def get_input_path(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    retained_df = materialize(spark.range(1))
    released_df = materialize(spark.range(1))
    with releasing(spark):
        paths = [
            get_input_path(df)
            for df in (retained_df, released_df, materialize(spark.range(1)))
        ]
        release(released_df, retained_df.select("id"))
    assert [path.exists() for path in paths] == [True, False, False]


def test_shared_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
