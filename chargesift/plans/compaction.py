"""Compact each day partition of a store into the fewest files allowed by a per-file row limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from chargesift.operators.shards import DayShards
from chargesift.operators.skew import attach
from chargesift.scratch import materialize
from chargesift.sources.day_store import MAX_ROWS_PER_FILE, Day, DayStore, format_day


def compact(store: DayStore, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> set[Day]:
    """Rewrite day partitions with too many or oversized files, and return the rewritten days.

    Rows are numbered within each day by adding their source file's cumulative row offset to their index
    in that file. The row number determines the output file, so compaction needs a single shuffle,
    avoids sorting a whole day, and runs one task per output file.
    """
    file_key = ["date_partition", "file"]
    file_row_counts_df = materialize(
        store.read(with_origin=True).groupBy(file_key).count()
    )
    day_stats = (
        file_row_counts_df.groupBy(format_day())
        .agg(F.sum("count").alias("rows"), F.max("count").alias("largest"))
        .collect()
    )
    target_file_counts = DayShards.of_size(
        {row.day: row.rows for row in day_stats}, max_rows_per_file
    ).per_day
    file_counts = store.file_counts(target_file_counts)
    days_to_compact = {
        row.day
        for row in day_stats
        if row.largest > max_rows_per_file
        or file_counts[row.day] > target_file_counts[row.day]
    }
    if days_to_compact:
        row_offset = F.sum("count").over(
            Window.partitionBy("date_partition").orderBy("file")
        ) - col("count")
        offsets_df = file_row_counts_df.select(
            *file_key, row_offset.alias("rows_before")
        )
        with_offsets_df = attach(
            store.read(days_to_compact, with_origin=True), offsets_df, file_key
        )
        output_file_index = expr(f"(rows_before + row_in_file) div {max_rows_per_file}")
        repartitioned_df = DayShards(
            {day: target_file_counts[day] for day in days_to_compact}
        ).arrange(with_offsets_df, output_file_index)
        store.replace_days_as_arranged(
            repartitioned_df, days_to_compact, max_rows_per_file
        )
    return days_to_compact


def summarize_file_layout(store: DayStore, *extra_aggs: Column) -> DataFrame:
    """Return ``row_count``, ``file_count`` and any extra aggregates for each day partition."""
    return (
        store.read(with_origin=True)
        .groupBy("date_partition")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file").alias("file_count"),
            *extra_aggs,
        )
    )
