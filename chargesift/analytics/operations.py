"""Report the processing status of uploaded files from file notifications and job status polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, struct, when

from chargesift.operators.ordered import with_running_totals
from chargesift.schemas import UPLOAD_PARTITION_COLUMNS
from chargesift.sources.raw_zone import is_transaction_upload, upload_key

# Terminal run states. Any other state, including STOPPED, leaves the job pending.
SUCCEEDED = "SUCCEEDED"
FINAL_STATES = [SUCCEEDED, "FAILED", "ERROR", "TIMEOUT"]


def is_scoring_success() -> Column:
    """Return whether a status poll reports a successful scoring run."""
    return (col("job_name") == "score") & (col("run_state") == SUCCEEDED)


def parse_notifications(events: DataFrame) -> DataFrame:
    """Flatten each delivered notification and assign its ``action``: process, skipped or invalid."""
    bucket = col("detail.bucket.name")
    key = col("detail.object.key")
    action = (
        when(bucket.isNull() | key.isNull(), "invalid")
        .when(is_transaction_upload(key), "process")
        .otherwise("skipped")
    )
    return events.select(
        "event_id",
        "event_time",
        bucket.alias("bucket_name"),
        key.alias("object_key"),
        action.alias("action"),
    )


def route_notifications(events: DataFrame) -> DataFrame:
    """Return one row per notification with its action and delivery count."""
    notification_cols = ["event_id", "event_time", "bucket_name", "object_key"]
    delivery_counts = (
        parse_notifications(events)
        .groupBy(*notification_cols, "action")
        .agg(count("*").alias("deliveries"))
    )
    return delivery_counts.select(*notification_cols, "deliveries", "action")


def get_run_outcomes(events: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the outcome of each transaction file notification: success, waiting, or the job that failed.

    The earliest terminal state determines a job's outcome. Scoring counts only if cleaning succeeded.
    """

    def get_first_terminal_poll(job_name: str) -> Column:
        poll = struct("polled_at", "run_id", "run_state", "job_name")
        return F.min(when(col("job_name") == job_name, poll))

    clean_poll = get_first_terminal_poll("clean")
    job_outcomes = (
        polls.filter(col("run_state").isin(FINAL_STATES))
        .groupBy("event_id")
        .agg(
            clean_poll.alias("clean"),
            when(
                clean_poll.run_state == SUCCEEDED, get_first_terminal_poll("score")
            ).alias("score"),
        )
    )
    last_outcome = coalesce("score", "clean")
    has_failed = last_outcome.run_state != SUCCEEDED
    notifications = (
        parse_notifications(events)
        .filter("action = 'process'")
        .select("event_id", "object_key")
        .distinct()
    )
    return notifications.join(job_outcomes, "event_id", "left").select(
        "event_id",
        "object_key",
        when(has_failed, "failed")
        .when(col("score").isNotNull(), "success")
        .otherwise("waiting")
        .alias("status"),
        when(has_failed, last_outcome.job_name).alias("failed_job"),
        when(has_failed, last_outcome.run_state).alias("job_status"),
        col("clean.run_id").alias("clean_run_id"),
        col("score.run_id").alias("score_run_id"),
    )


def find_unprocessed_uploads(
    raw: DataFrame, events: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return uploads with no successful scoring run, along with their row count and the reason."""
    uploads = (
        raw.groupBy(*UPLOAD_PARTITION_COLUMNS, "batch_id")
        .count()
        .groupBy(upload_key().alias("object_key"))
        .agg(F.sum("count").alias("row_count"))
    )
    event_status = polls.groupBy("event_id").agg(
        bool_or(is_scoring_success()).alias("is_scored")
    )
    file_status = (
        parse_notifications(events)
        .select("event_id", "object_key")
        .distinct()
        .join(event_status, "event_id", "left")
        .groupBy("object_key")
        .agg(count("*").alias("notices"), bool_or("is_scored").alias("is_scored"))
    )
    reason = (
        when(col("notices").isNull(), "no_event")
        .when(col("is_scored").isNull(), "no_run")
        .when(~col("is_scored"), "not_scored")
    )
    uploads_with_reason = uploads.join(file_status, "object_key", "left").select(
        "object_key", "row_count", reason.alias("reason")
    )
    return uploads_with_reason.filter("reason IS NOT NULL")


def count_overlapping_runs(polls: DataFrame) -> DataFrame:
    """For each run, count the other runs of the same job that overlap it in time.

    Uses a sweep line to avoid a self-join. A run's overlap count is the number of runs started by
    its end, minus those that ended before its start, minus one for the run itself.
    """
    run_cols = ["job_name", "run_id", "started_at", "last_seen_at"]
    run_boundaries = (
        polls.groupBy("job_name", "run_id")
        .agg(
            F.min("polled_at").alias("started_at"),
            F.max("polled_at").alias("last_seen_at"),
        )
        .selectExpr(
            *run_cols,
            "stack(2, started_at, false, last_seen_at, true) AS (moment, is_end)"
        )
    )
    running_total_exprs = {
        "starts": expr("int(NOT is_end)"),
        "ends": expr("int(is_end)"),
    }
    return (
        with_running_totals(
            run_boundaries,
            ["job_name"],
            ["moment", "is_end", "run_id"],
            running_total_exprs,
        )
        .groupBy(*run_cols)
        .agg(expr("sum(if(is_end, starts, -ends)) - 1").alias("overlap_count"))
    )
