"""Monitoring of file arrivals and job runs."""

from pyspark.sql import DataFrame, SparkSession

from chargesift.analytics import operations
from chargesift.queries.common import read_raw_transactions
from chargesift.scratch import create_scratch_dir
from chargesift.sources.tables import create_table, read_table


def route_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each file arrival event and determine whether it triggers the transaction jobs."""
    return operations.route_notifications(read_table(spark, data_dir, "arrival_events"))


ROUTED_NOTICES_SQL = """
    SELECT *, CASE WHEN bucket_name IS NULL OR object_key IS NULL THEN 'invalid'
                   WHEN contains(object_key, 'raw/transactions') THEN 'process' ELSE 'skipped' END AS action
    FROM (SELECT event_id, event_time AT TIME ZONE 'UTC' AS event_time, detail.bucket.name AS bucket_name,
                 detail.object.key AS object_key, count(*) AS deliveries
          FROM arrival_events GROUP BY ALL)"""


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pipeline status for each transaction file arrival, including which job failed, if any."""
    events = read_table(spark, data_dir, "arrival_events")
    polls = read_table(spark, data_dir, "job_polls")
    return create_table(
        operations.get_run_outcomes(events, polls),
        f"{create_scratch_dir(spark, 'runs')}/outcomes",
    )


def _terminal_polls_sql(job_name: str) -> str:
    return f"""(
        FROM job_polls WHERE job_name = '{job_name}' AND run_state IN ('SUCCEEDED', 'FAILED', 'ERROR', 'TIMEOUT')
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY polled_at, run_id) = 1)"""


RUN_OUTCOMES_SQL = f"""
    SELECT notice.event_id, object_key,
           CASE WHEN clean.run_state <> 'SUCCEEDED' OR score.run_state <> 'SUCCEEDED' THEN 'failed'
                WHEN score.run_state = 'SUCCEEDED' THEN 'success' ELSE 'waiting' END AS status,
           CASE WHEN clean.run_state <> 'SUCCEEDED' THEN 'clean'
                WHEN score.run_state <> 'SUCCEEDED' THEN 'score' END AS failed_job,
           CASE failed_job WHEN 'clean' THEN clean.run_state WHEN 'score' THEN score.run_state END AS job_status,
           clean.run_id AS clean_run_id, score.run_id AS score_run_id
    FROM ({ROUTED_NOTICES_SQL}) AS notice
    LEFT JOIN {_terminal_polls_sql("clean")} AS clean ON clean.event_id = notice.event_id
    LEFT JOIN {_terminal_polls_sql("score")} AS score
        ON score.event_id = notice.event_id AND clean.run_state = 'SUCCEEDED'
    WHERE action = 'process'"""


def unprocessed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with no successful scoring run."""
    events = read_table(spark, data_dir, "arrival_events")
    polls = read_table(spark, data_dir, "job_polls")
    return operations.find_unprocessed_uploads(
        read_raw_transactions(spark, data_dir), events, polls
    )


UNPROCESSED_UPLOADS_SQL = """
    SELECT object_key, row_count,
           CASE WHEN count(event_time) = 0 THEN 'no_event' WHEN count(run_id) = 0 THEN 'no_run'
                ELSE 'not_scored' END AS reason
    FROM (SELECT format('raw/transactions/year={}/month={}/day={}/batch_{}.json', year, month, day, batch_id)
                     AS object_key, count(*) AS row_count
          FROM raw_transactions GROUP BY ALL)
    LEFT JOIN arrival_events ON detail.object.key = object_key LEFT JOIN job_polls USING (event_id)
    GROUP BY object_key, row_count HAVING count(*) FILTER (job_name = 'score' AND run_state = 'SUCCEEDED') = 0"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run, count concurrent runs of the same job, which could overwrite its date partitions."""
    return operations.count_overlapping_runs(read_table(spark, data_dir, "job_polls"))


OVERLAPPING_RUNS_SQL = """
    WITH runs AS (
        SELECT job_name, run_id, min(polled_at) AT TIME ZONE 'UTC' AS started_at,
               max(polled_at) AT TIME ZONE 'UTC' AS last_seen_at
        FROM job_polls GROUP BY ALL)
    SELECT runs.*, count(*) - 1 AS overlap_count
    FROM runs JOIN runs AS other ON other.job_name = runs.job_name
        AND other.started_at <= runs.last_seen_at AND runs.started_at <= other.last_seen_at
    GROUP BY ALL"""
