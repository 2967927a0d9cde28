"""File-level lineage: record each run's input files to trace failures to uploads and uploads to runs."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, max_by
from pyspark.sql.types import LongType, StringType, StructType

from chargesift.operators.cleaning import is_valid, cast_fields
from chargesift.plans.stages import Stores
from chargesift.schemas import RUN_REPORT_SCHEMA, build_schema
from chargesift.sources.tables import append_to_table, read_table_or_empty

_COUNT_COLUMNS = ["rows_read", "rows_broken", "rows_valid"]
_OUTCOME_SCHEMA = StructType(
    [
        RUN_REPORT_SCHEMA[name]
        for name in ("run_id", "status", "failed_stage", "ended_at")
    ]
)
_ATTEMPTS_SCHEMA = build_schema(
    _OUTCOME_SCHEMA,
    object_key=StringType(),
    bucket_name=StringType(),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
)


def count_rows_per_file(
    uploads_df: DataFrame, notifications_df: DataFrame | None = None
) -> DataFrame:
    """Count the total, malformed and valid rows per ``object_key`` in parsed uploads.

    A file's bucket comes from the ``bucket_name`` of its rows, falling back to the minimum bucket name
    among the file arrival notifications for its key.
    """
    counts_df = (
        cast_fields(uploads_df)
        .groupBy("object_key")
        .agg(
            F.min("bucket_name").alias("bucket_name"),
            count("*").alias("rows_read"),
            count("bad_line").alias("rows_broken"),
            count_if(is_valid()).alias("rows_valid"),
        )
    )
    if notifications_df is None:
        return counts_df
    notifications_by_key = notifications_df.groupBy(
        col("detail.object.key").alias("object_key")
    )
    joined_df = counts_df.join(
        notifications_by_key.agg(F.min("detail.bucket.name").alias("announced")),
        "object_key",
        "left",
    )
    return joined_df.withColumn(
        "bucket_name", coalesce("bucket_name", "announced")
    ).drop("announced")


def record_attempt(
    stores: Stores, counts_df: DataFrame, report: Mapping[str, Any]
) -> None:
    """Append the output of :func:`count_rows_per_file` to the attempts table, along with the run's outcome."""
    outcome_columns = {
        field.name: lit(report[field.name]).cast(field.dataType)
        for field in _OUTCOME_SCHEMA
    }
    append_to_table(
        counts_df.withColumns(outcome_columns).to(_ATTEMPTS_SCHEMA),
        _attempts_path(stores),
    )


def read_attempts(stores: Stores) -> DataFrame:
    """Return one row per file and run attempt, including failed attempts."""
    return read_table_or_empty(
        stores.cleaned.spark, _attempts_path(stores), _ATTEMPTS_SCHEMA
    )


def get_file_outcomes(stores: Stores) -> DataFrame:
    """Return the latest attempt for each file, with the ``failed_stage`` of its most recent failure, if any."""

    def get_latest_values(*names: str) -> list:
        return [max_by(name, "ended_at").alias(name) for name in names]

    last_failed_stage = expr(
        "max_by(failed_stage, ended_at) FILTER (WHERE failed_stage IS NOT NULL) AS failed_stage"
    )
    attempts_by_file = read_attempts(stores).groupBy("object_key")
    return attempts_by_file.agg(
        *get_latest_values("bucket_name", "run_id", "status"),
        last_failed_stage,
        *get_latest_values(*_COUNT_COLUMNS),
    )


def _attempts_path(stores: Stores) -> str:
    return f"{stores.records}/run_files"
