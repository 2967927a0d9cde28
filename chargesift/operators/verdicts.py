"""Derive final and point-in-time transaction verdicts from fraud reports.

Reports with a null ``is_fraud`` are ignored. The latest remaining report for a transaction determines
its verdict, with ties broken by the highest ``report_id``.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, struct

from chargesift.operators.ordered import with_lookback_columns
from chargesift.operators.skew import attach


def get_final_verdicts(reports_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` per ``transaction_id``, with its report time as ``label_known_at``."""
    latest_df = _get_latest_reports(reports_df, "transaction_id")
    return latest_df.selectExpr(
        "transaction_id",
        "latest.is_fraud AS verdict",
        "latest.reported_at AS label_known_at",
    )


def with_final_labels(df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Overwrite ``is_fraud_label`` with the verdict from :func:`get_final_verdicts`, where one exists."""
    joined_df = attach(df, verdicts_df, ["transaction_id"], "left")
    return joined_df.withColumn(
        "is_fraud_label", coalesce("verdict", "is_fraud_label")
    ).drop("verdict")


def get_verdict_changes(reports_df: DataFrame) -> DataFrame:
    """Return each ``reported_at`` at which a transaction is marked as fraud (``change`` 1) or cleared again (-1)."""

    def build_change_column(window: WindowSpec) -> dict[str, Column]:
        return {"change": col("is_fraud") - lag("is_fraud", 1, 0).over(window)}

    history_df = _get_latest_reports(reports_df, "transaction_id", "reported_at")
    history_df = history_df.selectExpr(
        "transaction_id", "reported_at", "int(latest.is_fraud) AS is_fraud"
    )
    changes_df = with_lookback_columns(
        history_df, ["transaction_id"], ["reported_at"], 1, build_change_column
    )
    return changes_df.filter("change <> 0").drop("is_fraud")


def _get_latest_reports(reports_df: DataFrame, *keys: str) -> DataFrame:
    conclusive_df = reports_df.filter("is_fraud IS NOT NULL")
    return conclusive_df.groupBy(*keys).agg(
        F.max(struct("reported_at", "report_id", "is_fraud")).alias("latest")
    )
