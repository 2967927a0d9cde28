"""A day-partitioned Parquet table with partition-level reads and overwrites.

Spark overwrites a partition by deleting its directory and then renaming the new one, so a crash in between
would lose data. Existing partitions are therefore replaced by a *swap*: stage the new rows in a hidden
directory, write an open marker file, overwrite the partitions from staging, then mark the swap closed. While
a swap is open, its partitions are read from staging, and the next writer completes it. This keeps the
replacement atomic for readers of the store, regardless of when the job is interrupted.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.types import LongType, StringType, StructType

from chargesift.operators.skew import attach, is_large
from chargesift.schemas import build_schema
from chargesift.scratch import cached
from chargesift.session import session_settings
from chargesift.sources import files
from chargesift.sources.tables import create_empty_df

# A partition value as an ISO date string, since uploads can contain dates outside Python's range.
# None is the partition for rows with a null date.
Day = str | None

MAX_ROWS_PER_FILE = 500_000
# Transactions consist mostly of random string IDs, which Snappy fails to compress.
COMPRESSION = "zstd"
# Tasks sort their input by day for writes or by target partition for shuffles. Splits this small sort in memory.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_SWAP_PREFIX = "_swap-"
_OPEN = ".open"
_CLOSED = ".closed"
_MAX_UNCOMPACTED_FILES = 8
_MIN_ROWS_PER_FILE = 10_000
# Preserve the file layout when copying staged partitions.
_ONE_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def format_day(column: str = "date_partition") -> Column:
    """Cast a date column to a :data:`Day` string aliased as ``day``."""
    return col(column).cast("string").alias("day")


def count_rows_by_day(
    df: DataFrame, day_column: Column | str = "date_partition"
) -> Counter[Day]:
    """Collect row counts per day. The result size depends on the number of days, not the data volume."""
    counts_df = (
        df.select(day_column).toDF("date_partition").groupBy("date_partition").count()
    )
    return Counter(dict(counts_df.select(format_day(), "count").collect()))


def collect_distinct_days(
    df: DataFrame, day_column: Column | str = "date_partition"
) -> set[Day]:
    """Return the distinct days in ``df``."""
    return set(count_rows_by_day(df, day_column))


def day_partition_filter(days: Collection[Day]) -> Column:
    """Build a predicate for ``date_partition`` in ``days``. It is never null and supports partition pruning."""
    date_literals = ", ".join(f"date('{day}')" for day in sorted(filter(None, days)))
    predicate = (
        f"date_partition IS NOT NULL AND date_partition IN ({date_literals})"
        if date_literals
        else "false"
    )
    return expr(f"{predicate} OR date_partition IS NULL" if None in days else predicate)


def _find_well_partitioned_days(df: DataFrame) -> set[Day]:
    """Return the days that span few enough tasks, relative to their row count, to write without a shuffle."""
    grouped = df.select("date_partition", spark_partition_id().alias("task")).groupBy(
        "date_partition", "task"
    )
    stats = (
        grouped.count()
        .groupBy(format_day())
        .agg(F.sum("count"), F.count("*"))
        .collect()
    )
    return {
        day
        for day, n_rows, n_tasks in stats
        if n_rows >= _MIN_ROWS_PER_FILE * max(n_tasks - _MAX_UNCOMPACTED_FILES, 1)
    }


@dataclass(frozen=True)
class DayStore:
    """A Parquet table partitioned by ``day_column``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "date_partition"

    def in_session(self, spark: SparkSession) -> "DayStore":
        """Return a copy bound to another session, such as that of a streaming micro-batch."""
        return replace(self, spark=spark)

    def days(self) -> set[Day]:
        """Return the days that have a partition, or an empty set if the store doesn't exist yet."""
        return set(self._roots())

    def read(
        self, days: Iterable[Day] | None = None, with_origin: bool = False
    ) -> DataFrame:
        """Read the partitions for ``days`` (all by default) without listing the files of other partitions.

        ``with_origin`` adds each row's source ``file`` name and zero-based ``row_in_file`` index.
        """
        root_by_day = self._roots()
        days_to_read = (
            set(root_by_day) if days is None else set(root_by_day) & set(days)
        )
        if not days_to_read:
            schema = (
                build_schema(self.schema, file=StringType(), row_in_file=LongType())
                if with_origin
                else self.schema
            )
            return create_empty_df(self.spark, schema)
        origin_columns = (
            ["_metadata.file_name AS file", "_metadata.row_index AS row_in_file"]
            if with_origin
            else []
        )

        def read_partitions(root: str) -> DataFrame:
            partition_dirs = sorted(
                self._folder(root, day)
                for day in days_to_read
                if root_by_day[day] == root
            )
            reader = self.spark.read.schema(self.schema).option("basePath", root)
            return reader.parquet(*partition_dirs).selectExpr(
                *self.schema.names, *origin_columns
            )

        return reduce(
            DataFrame.unionByName,
            map(read_partitions, {root_by_day[day] for day in days_to_read}),
        )

    def file_counts(self, days: Iterable[Day]) -> dict[Day, int]:
        """Count the data files in each given partition, including empty files."""
        root_by_day = self._roots()
        return {
            day: files.count_data_files(self.spark, self._folder(root_by_day[day], day))
            for day in days
        }

    def replace_days(self, df: DataFrame, days: Collection[Day] | None = None) -> int:
        """Atomically overwrite the partitions present in ``df`` and return the number of rows written.

        Small partitions become a single file; large ones are split across tasks. ``df`` may read from
        this store. If given, ``days`` must include every day in ``df``, and listed partitions with no
        rows in ``df`` are dropped. The swap is skipped when all partitions are known to be new.
        """
        return self.replace_days_as_arranged(
            df.to(self.schema).hint("rebalance", self.day_column), days
        )

    def replace_days_from_scans(
        self,
        scan_dfs: Sequence[DataFrame],
        computed_df: DataFrame | None = None,
        days: Collection[Day] | None = None,
    ) -> int:
        """Like :meth:`replace_days`, for transactions that mostly come from direct file scans (``scan_dfs``).

        Scanned rows are only shuffled for days that would otherwise produce many small files, while
        ``computed_df`` is always shuffled. Files are sorted by user to improve compression.
        """
        with session_settings(self.spark, SMALL_SPLIT_SETTINGS):
            passthrough_dfs, dfs_to_shuffle = [], (
                [] if computed_df is None else [computed_df.to(self.schema)]
            )
            for scan_df in (scan_df.to(self.schema) for scan_df in scan_dfs):
                passthrough_days = (
                    _find_well_partitioned_days(scan_df) if is_large(scan_df) else set()
                )
                passthrough_dfs += (
                    [scan_df.filter(day_partition_filter(passthrough_days))]
                    if passthrough_days
                    else []
                )
                dfs_to_shuffle.append(
                    scan_df.filter(~day_partition_filter(passthrough_days))
                )
            rebalanced_df = reduce(DataFrame.unionByName, dfs_to_shuffle).hint(
                "rebalance", "date_partition"
            )
            output_df = reduce(DataFrame.unionByName, passthrough_dfs, rebalanced_df)
            return self.replace_days_as_arranged(
                output_df.sortWithinPartitions("date_partition", "user_id"), days
            )

    def replace_days_as_arranged(
        self,
        df: DataFrame,
        days: Collection[Day] | None = None,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> int:
        """Like :meth:`replace_days`, but keep the existing partitioning of ``df`` instead of shuffling."""
        self.complete_swap()
        observation = Observation()
        observed_df = df.to(self.schema).observe(
            observation, F.count("*").alias("rows")
        )
        existing_days = self.days() if days is None else self.days() & set(days)
        if existing_days:
            staging_dir = f"{self.path}/{_SWAP_PREFIX}{uuid4().hex}"
            self._write(observed_df, staging_dir, "append", max_rows_per_file)
            self._swap_in(
                staging_dir,
                emptied=existing_days & set(days or ()) - self._days_under(staging_dir),
            )
        else:
            self._write(observed_df, self.path, "overwrite", max_rows_per_file)
        return observation.get["rows"]

    def complete_swap(self) -> None:
        """Complete the open swap, if any. This is idempotent.

        The files of dropped partitions are retained in a hidden directory.
        """
        if staging_dir := self._open_swap(files.list_dir(self.spark, self.path)):
            staging_store = replace(self, path=staging_dir)
            non_empty_days = {
                day
                for day, count in staging_store.file_counts(
                    staging_store.days()
                ).items()
                if count
            }
            with session_settings(self.spark, _ONE_TASK_PER_FILE_SETTINGS):
                self._write(
                    staging_store.read(non_empty_days),
                    self.path,
                    "overwrite",
                    max_rows_per_file=0,
                )
            for day in (
                self._days_under(self.path) & staging_store.days() - non_empty_days
            ):
                files.create_dir(self.spark, f"{staging_dir}.emptied")
                files.move(
                    self.spark,
                    self._folder(self.path, day),
                    self._folder(f"{staging_dir}.emptied", day),
                )
            files.move(self.spark, staging_dir + _OPEN, staging_dir + _CLOSED)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on the day and ``key_columns``."""
        with cached(df.to(self.schema)) as updates_df:
            days = collect_distinct_days(updates_df, self.day_column)
            if days:
                join_keys = list(dict.fromkeys([self.day_column, *key_columns]))
                unchanged_df = attach(
                    self.read(days),
                    updates_df.select(join_keys),
                    join_keys,
                    "left_anti",
                )
                self.replace_days(unchanged_df.unionByName(updates_df), days)

    def add_to_set(self, df: DataFrame) -> None:
        """Append to a store with set semantics. Duplicates may be stored, so readers must apply ``distinct``.

        This makes it safe to replay a micro-batch. Partitions that accumulate many small files are
        compacted. ``df`` should be cheap to scan twice.
        """
        self.complete_swap()
        existing_days = self.days() & collect_distinct_days(df, self.day_column)
        self._write(
            df.to(self.schema).hint("rebalance", self.day_column), self.path, "append"
        )
        if n_files := {
            day: n
            for day, n in self.file_counts(existing_days).items()
            if n > _MAX_UNCOMPACTED_FILES
        }:
            n_rows = count_rows_by_day(self.read(n_files), self.day_column)
            if to_compact := {
                day
                for day in n_files
                if n_files[day]
                > _MAX_UNCOMPACTED_FILES + 2 * n_rows[day] / MAX_ROWS_PER_FILE
            }:
                self.replace_days(self.read(to_compact).distinct(), to_compact)

    def add_portion(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own subpartitions, so that a replay overwrites the earlier write.

        Don't mix this with other write methods on one store. The schema may end with ``portion``, the micro-batch ID.
        """
        batch_df = (
            df.to(self.schema)
            .hint("rebalance", self.day_column)
            .withColumn("portion", lit(batch_id))
        )
        self._write(batch_df, self.path, "overwrite", levels=["portion"])

    def _swap_in(self, staging_dir: str, emptied: Iterable[Day]) -> None:
        """Swap in a directory staged by this run. Partitions to drop (``emptied``) are staged as empty directories."""
        for day in emptied:
            files.create_dir(self.spark, self._folder(staging_dir, day))
        files.write_bytes(self.spark, staging_dir + _OPEN, b"")
        # New partitions have nothing to overwrite, so move them into place instead of rewriting them.
        for day in self._days_under(staging_dir) - self._days_under(self.path):
            files.move(
                self.spark, self._folder(staging_dir, day), self._folder(self.path, day)
            )
        self.complete_swap()
        files.discard(self.spark, staging_dir)
        files.discard(self.spark, staging_dir + _CLOSED)

    def _write(
        self,
        df: DataFrame,
        root: str,
        mode: str,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
        levels: Sequence = (),
    ) -> None:
        writer = df.write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=max_rows_per_file
        )
        writer.mode(mode).partitionBy(self.day_column, *levels).parquet(
            root, compression=COMPRESSION
        )

    def _roots(self) -> dict[Day, str]:
        """Map each day to its base path: the store path, or the staging directory of the open swap."""
        entries = files.list_dir(self.spark, self.path)
        root_by_day = dict.fromkeys(self._days_named(entries), self.path)
        if staging_dir := self._open_swap(entries):
            for day in self._days_under(staging_dir):
                root_by_day[day] = (
                    staging_dir
                    if files.count_data_files(
                        self.spark, self._folder(staging_dir, day)
                    )
                    else None
                )
        return {day: root for day, root in root_by_day.items() if root}

    def _open_swap(self, entries: Iterable[str]) -> str | None:
        markers = (
            name
            for name in entries
            if name.startswith(_SWAP_PREFIX) and name.endswith(_OPEN)
        )
        return next(
            (f"{self.path}/{name.removesuffix(_OPEN)}" for name in markers), None
        )

    def _days_under(self, root: str) -> set[Day]:
        return self._days_named(files.list_dir(self.spark, root))

    def _days_named(self, entries: Iterable[str]) -> set[Day]:
        specs = (name.partition("=") for name in entries)
        return {
            None if day == _NULL_PARTITION_NAME else day
            for column, _, day in specs
            if column == self.day_column
        }

    def _folder(self, root: str, day: Day) -> str:
        return f"{root}/{self.day_column}={day or _NULL_PARTITION_NAME}"
