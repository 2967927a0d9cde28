"""Sharding by day, so that one shuffle serves both daily processing and the partitioned write."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod

SHARD = "_shard"

_MIN_ROWS_PER_SHARD = 100_000
# Scoring sorts each shard three times, and a task can sort this many full-width rows without spilling.
_MAX_ROWS_PER_SHARD = 500_000
# Sentinel map key for a null date; no real date is that far from the epoch.
_NULL_DAY_NUMBER = -(2**31)


@dataclass(frozen=True)
class DayShards:
    """The number of shards that each day is divided into.

    Each shard is one task and holds rows from a single day. A small day is therefore written as one file,
    and a large one as no more files than its size requires, without an extra shuffle for the write.
    """

    per_day: Mapping[str | None, int]

    @classmethod
    def of_size(
        cls, rows_by_day: Mapping[str | None, int], rows_per_shard: float
    ) -> "DayShards":
        """Allocate the fewest shards per day for a target size of ``rows_per_shard`` rows."""
        return cls(
            {
                day: ceil(num_rows / rows_per_shard)
                for day, num_rows in rows_by_day.items()
            }
        )

    @classmethod
    def for_session(
        cls, spark: SparkSession, rows_by_day: Mapping[str | None, int]
    ) -> "DayShards":
        """Allocate about one shard per shuffle partition, subject to the shard size limits."""
        rows_per_partition = sum(rows_by_day.values()) / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return cls.of_size(
            rows_by_day,
            min(max(rows_per_partition, _MIN_ROWS_PER_SHARD), _MAX_ROWS_PER_SHARD),
        )

    def arrange(self, df: DataFrame, shard_key: Column) -> DataFrame:
        """Repartition rows into their day's shards by ``shard_key`` modulo that day's shard count.

        Windows and aggregations need no further shuffle if their keys include :data:`SHARD`.
        """
        map_entries, num_shards = [], 0
        for day, size in self.per_day.items():
            epoch_day = f"unix_date(date('{day}'))" if day else _NULL_DAY_NUMBER
            map_entries.append(
                f"{epoch_day}, named_struct('first', {num_shards}, 'size', {size})"
            )
            num_shards += size
        shard_range = expr(
            f"map({', '.join(map_entries)})[coalesce(unix_date(date_partition), {_NULL_DAY_NUMBER})]"
        )
        shard_id = shard_range["first"] + pmod(shard_key, shard_range["size"]).cast(
            "int"
        )
        return df.withColumn(SHARD, shard_id).repartitionById(num_shards, SHARD)
