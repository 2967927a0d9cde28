"""Tests for splitting a table into batches for stream replay."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from chargesift.streaming.replay import Replay
from tests.support import collect_tuples


def test_splits_rows_into_batches_without_sorting(spark, monkeypatch):
    spark.sql(
        "CREATE TABLE portioned (id BIGINT, portion INT) USING json PARTITIONED BY (portion)"
    )
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer, *args, **kwargs):
        plans.extend(
            spark.sql(
                "EXPLAIN INSERT INTO portioned SELECT * FROM {rows}", rows=writer._df
            ).first()
        )
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    monkeypatch.setattr("chargesift.streaming.replay._ROWS_PER_FILE", 4)
    replay = Replay(
        spark.range(30, numPartitions=1),
        col("id") % 3,
        file_format="json",
        numbered=True,
    )
    spark.sql("DROP TABLE portioned")
    [plan] = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    for batch_index in range(3):
        replay.deliver()
        delivered_df = spark.read.json(
            replay.inbox, "id BIGINT", recursiveFileLookup=True
        )
        assert sorted(collect_tuples(delivered_df)) == [
            (i,) for i in range(30) if i % 3 <= batch_index
        ]
