"""Sessionization by inactivity gap.

Rows are pre-aggregated into partial sessions, one per user and time bucket. A bucket is as long as the
gap, so it can't contain a session boundary. The window that merges partial sessions then processes a
bounded number of rows per user and day (144 for a ten-minute gap), regardless of transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_seconds

from chargesift.functions.clock import period_index


def session_pieces(df: DataFrame, gap_seconds: int, *aggregates: Column) -> DataFrame:
    """Group each user's rows into partial sessions with ``first_at``, ``last_at`` and the given aggregates."""
    period = period_index(unix_seconds("timestamp"), gap_seconds).alias("period")
    bounds = F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    return df.groupBy("user_id", period).agg(*bounds, *aggregates).drop("period")


def number_sessions(
    partial_sessions: DataFrame, start: Column, end: Column, gap: int
) -> DataFrame:
    """Add ``session_no``, incremented when a partial session starts more than ``gap`` after all earlier ones end.

    ``start``, ``end`` and ``gap`` are integers in the same time unit. Partial sessions may overlap.
    """
    user_window = Window.partitionBy("user_id").orderBy("_start")
    max_previous_end = F.max(end).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn("_start", start)
        .withColumn("_opens", col("_start") - max_previous_end > gap)
        .withColumn("session_no", count_if("_opens").over(user_window))
        .drop("_start", "_opens")
    )
