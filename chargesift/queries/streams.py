"""Streaming jobs driven by replaying the input tables in micro-batches.

Every job is stopped after each micro-batch and resumed from its checkpoint for the next.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, pmod, when, xxhash64

from chargesift.models.classifier import ROW_FEATURES, train
from chargesift.operators.cleaning import HOUR_COLUMN, DAILY_DEDUP_KEY, clean
from chargesift.operators.scoring import SCORE_COLUMNS
from chargesift.plans.run_files import get_file_outcomes
from chargesift.plans.runs import RunStopped
from chargesift.queries.behaviour import sessions_sql
from chargesift.queries.cleaning import merged_sql
from chargesift.queries.common import (
    DATED_SQL,
    STORED_SQL,
    create_empty_stores,
    read_raw_transactions,
    read_stored_transactions,
    create_stores_with_history,
    total_sql,
    unregistering,
    generate_unique_table_name,
)
from chargesift.queries.ingest import FILE_ROWS_SQL, IS_VALID_SQL, VALID_ROWS_SQL
from chargesift.queries.operations import ROUTED_NOTICES_SQL
from chargesift.queries.reports import FLAGGED_COUNT_SQL, daily_summary_sql
from chargesift.queries.scoring import SCORED_ACROSS_DAYS_SQL, listed_sql, scores_sql
from chargesift.schemas import STORE_KEY
from chargesift.scratch import materialize, create_scratch_dir
from chargesift.sources.day_store import DayStore
from chargesift.sources.raw_zone import TRANSACTION_DIR, parse_lines, read_uploads
from chargesift.sources.tables import read_table
from chargesift.streaming import feeds
from chargesift.streaming.arrivals import DAILY_REPORT_SCHEMA, score_arrivals
from chargesift.streaming.latency import read_latencies, track_latency
from chargesift.streaming.lateness import Closing, score_open_days
from chargesift.streaming.merchant_windows import (
    read_merchant_windows,
    track_merchant_windows,
)
from chargesift.streaming.replay import (
    Replay,
    simulate_arrival_time,
    run_replay,
    upload_time,
)
from chargesift.streaming.runner import run_available_now
from chargesift.streaming.user_sessions import read_sessions, track_sessions
from chargesift.streaming.velocity import read_velocity_alerts, track_velocity


def stream_clean_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event-driven job: clean incoming files, merge them by date and score the affected partitions."""
    stores = create_empty_stores(spark)
    replay, uploads_df = _create_upload_stream(spark, data_dir)
    run_replay(spark, score_arrivals(uploads_df, stores), replay)
    return stores.scored.read()


STREAMED_SCORES_SQL = scores_sql(merged_sql(VALID_ROWS_SQL))


def stream_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the event-driven job between cleaning and scoring its second micro-batch, then restart from the checkpoint."""
    stores = create_stores_with_history(spark, data_dir)
    checkpoint_dir = create_scratch_dir(spark, "progress")
    replay, uploads_df = _create_upload_stream(spark, data_dir)
    batch_counter = count(1)
    interrupted_job = score_arrivals(
        uploads_df, stores, stop_requested=lambda: next(batch_counter) == 2
    )
    with _suppress_expected_stop():
        for _ in range(2):
            replay.deliver()
            run_available_now(spark, interrupted_job, checkpoint_dir)
    while replay.has_more:
        replay.deliver()
    run_available_now(spark, score_arrivals(uploads_df, stores), checkpoint_dir)
    return stores.scored.read()


HISTORY_AND_STREAMED_SCORES_SQL = scores_sql(merged_sql(STORED_SQL, VALID_ROWS_SQL))


def stream_file_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's bucket, run and row counts after one simulated run failure and retry."""
    lines_df = read_table(spark, data_dir, "landed_lines")
    stores = create_empty_stores(spark)
    [first_file] = parse_lines(lines_df).agg(F.min("object_key")).first()
    batch_index = when(col("object_key") == first_file, 0).otherwise(
        pmod(xxhash64("object_key"), lit(3))
    )
    replay = Replay(lines_df, batch_index, numbered=True)
    checkpoint_dir = create_scratch_dir(spark, "progress")
    attempt_counter = count(1)
    events_df = read_table(spark, data_dir, "arrival_events")
    uploads_df = parse_lines(replay.stream())
    job = score_arrivals(
        uploads_df,
        stores,
        notices=events_df,
        stop_requested=lambda: next(attempt_counter) == 1,
    )
    while replay.has_more:
        replay.deliver()
        with _suppress_expected_stop():
            run_available_now(spark, job, checkpoint_dir)
    run_available_now(spark, job, checkpoint_dir)
    return get_file_outcomes(stores)


FILE_COUNTS_SQL = f"""
    SELECT object_key, (SELECT min(detail.bucket.name) FROM arrival_events WHERE detail.object.key = object_key)
           AS bucket_name, count(*) AS rows_read, count(bad_line) AS rows_broken,
           count(*) FILTER ({IS_VALID_SQL}) AS rows_valid
    FROM ({FILE_ROWS_SQL}) GROUP BY object_key"""


def stream_publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into both stores, published as catalog tables with an hour column, and aggregate each table by hour."""
    table_names = {
        store_name: generate_unique_table_name(store_name)
        for store_name in ("cleaned", "scored")
    }
    stores = create_empty_stores(spark, with_hour=True).published_as(
        *table_names.values()
    )

    def aggregate_by_hour(store_name: str, fraud_count: Column) -> DataFrame:
        by_hour = spark.table(table_names[store_name]).groupBy(
            lit(store_name).alias("store_name"), "date_partition", HOUR_COLUMN
        )
        metrics = {
            "row_count": F.count("*"),
            "latest_at": F.max("timestamp"),
            "fraud_count": fraud_count,
        }
        return by_hour.agg(*(metric.alias(name) for name, metric in metrics.items()))

    with unregistering(*stores.named_tables):
        replay, uploads_df = _create_upload_stream(spark, data_dir)
        run_replay(spark, score_arrivals(uploads_df, stores), replay)
        cleaned_hourly_df = aggregate_by_hour("cleaned", lit(None).cast("long"))
        return materialize(
            cleaned_hourly_df.unionByName(
                aggregate_by_hour("scored", count_if("is_flagged_fraud"))
            )
        )


HOURS_OF_STORES_SQL = " UNION ALL ".join(
    f"""SELECT '{store}' AS store_name, date_partition, hour(timestamp) AS hour_partition, count(*) AS row_count,
               max(timestamp) AS latest_at, {fraud_count} AS fraud_count FROM ({source}) GROUP BY 1, 2, 3"""
    for store, source, fraud_count in [
        ("cleaned", merged_sql(VALID_ROWS_SQL), "NULL"),
        ("scored", STREAMED_SCORES_SQL, FLAGGED_COUNT_SQL),
    ]
)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily report incrementally as files arrive, correcting it for late-arriving rows."""
    report_store = DayStore(
        spark, create_scratch_dir(spark, "daily-report"), DAILY_REPORT_SCHEMA
    )
    replay, uploads_df = _create_upload_stream(spark, data_dir)
    run_replay(
        spark,
        score_arrivals(
            uploads_df, create_empty_stores(spark), daily_report=report_store
        ),
        replay,
    )
    return report_store.read().orderBy(desc("date_partition"))


STREAMED_DAILY_SUMMARY_SQL = daily_summary_sql(STREAMED_SCORES_SQL)


def stream_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the days that are still open for each user, and route late rows to a backfill.

    Returns one row per ``route``, date and transaction. ``scored`` rows include their scores.
    ``backfill`` rows arrived after their day was closed or have no date, and their scores are null.
    A scored transaction with a late duplicate appears under both routes.
    """
    stores = create_empty_stores(spark)
    closing = Closing.under(spark, create_scratch_dir(spark, "closing"))
    replay = _create_raw_replay(spark, data_dir)
    run_replay(spark, score_open_days(replay.stream(), stores, closing), replay)
    on_time_df = stores.scored.read().withColumn("route", lit("scored"))
    backfill_df = clean(closing.diverted.read(), DAILY_DEDUP_KEY).withColumn(
        "route", lit("backfill")
    )
    routed_df = on_time_df.unionByName(backfill_df, allowMissingColumns=True)
    return routed_df.select(
        "route", *STORE_KEY, "user_id", "timestamp", "amount", *SCORE_COLUMNS
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each valid transaction exactly once on arrival."""
    replay = _create_raw_replay(spark, data_dir)
    return _run_feed(feeds.deduplicate_stream(replay.stream()), replay)


def stream_row_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit geo anomaly and high-amount alerts as transactions arrive."""
    replay = _create_raw_replay(spark, data_dir)
    return _run_feed(
        feeds.detect_row_rule_alerts(
            replay.stream(), read_table(spark, data_dir, "risk_listings")
        ),
        replay,
    )


ROW_RULE_ALERTS_SQL = f"""
    SELECT batch_id, transaction_id, user_id, timestamp, amount, transaction_country, flag_geo_anomaly,
           amount > 3000 AS flag_high_amount
    FROM ({listed_sql(VALID_ROWS_SQL)}) WHERE timestamp IS NOT NULL AND (flag_geo_anomaly OR flag_high_amount)"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical transactions, save it and apply it to transactions as they arrive."""
    model_path = f"{create_scratch_dir(spark, 'classifier')}/model"
    train(read_stored_transactions(spark, data_dir), ROW_FEATURES, model_path)
    replay = _create_raw_replay(spark, data_dir)
    return _run_feed(feeds.predict_fraud(replay.stream(), model_path), replay)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 10-minute velocity rule across micro-batch and date boundaries, including late-arriving rows."""
    replay = _create_history_replay(spark, data_dir, "user_id")
    output_dir = create_scratch_dir(spark, "velocity")
    run_replay(spark, track_velocity(replay.stream(), output_dir), replay)
    return read_velocity_alerts(spark, output_dir)


VELOCITY_ALERTS_SQL = f"""
    SELECT date_partition, transaction_id, user_id, timestamp, txn_count_10min
    FROM ({SCORED_ACROSS_DAYS_SQL}) WHERE flag_velocity"""


def stream_merchant_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions per merchant over 10-minute windows that slide every 5 minutes."""
    replay = _create_history_replay(spark, data_dir, "merchant", "amount")
    output_dir = create_scratch_dir(spark, "windows")
    run_replay(spark, track_merchant_windows(replay.stream(), output_dir), replay)
    return read_merchant_windows(spark, output_dir)


MERCHANT_WINDOWS_SQL = f"""
    SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, merchant, count(*) AS txn_count,
           count(*) FILTER (amount > 3000) AS high_amount_count, {total_sql()} AS total_amount
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, timestamp) - to_minutes(unnest([0, 5])) AS window_start
          FROM ({DATED_SQL}))
    GROUP BY ALL"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's transactions with a 10-minute inactivity gap."""
    replay = _create_history_replay(spark, data_dir, "user_id", "amount")
    output_dir = create_scratch_dir(spark, "sessions")
    run_replay(spark, track_sessions(replay.stream(), output_dir), replay)
    return read_sessions(spark, output_dir)


USER_SESSIONS_SQL = f"""
    SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS txn_count,
           max(amount) AS max_amount, {total_sql()} AS total_amount
    FROM ({sessions_sql(DATED_SQL, "epoch_us(timestamp)", 600_000_000)}) GROUP BY user_id, session_no"""


def stream_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from each file's arrival event until it is scored, and flag overdue files."""
    event_replay = Replay(
        read_table(spark, data_dir, "arrival_events"),
        simulate_arrival_time("event_time", "event_id"),
    )
    poll_replay = Replay(
        read_table(spark, data_dir, "job_polls"),
        simulate_arrival_time("polled_at", "run_id"),
    )
    output_dir = create_scratch_dir(spark, "latency")
    run_replay(
        spark,
        track_latency(event_replay.stream(), poll_replay.stream(), output_dir),
        event_replay,
        poll_replay,
    )
    return read_latencies(spark, output_dir)


ARRIVAL_LATENCY_SQL = f"""
    SELECT *, (epoch_us(scored_at) - epoch_us(event_time)) // 1000000 AS latency_seconds,
           scored_at IS NULL AS is_overdue
    FROM (SELECT event_id, object_key, event_time, (
              SELECT min(polled_at AT TIME ZONE 'UTC') FROM job_polls
              WHERE job_polls.event_id = notice.event_id AND job_name = 'score' AND run_state = 'SUCCEEDED'
                AND polled_at AT TIME ZONE 'UTC' BETWEEN event_time AND event_time + INTERVAL 15 MINUTES) AS scored_at
          FROM ({ROUTED_NOTICES_SQL}) AS notice WHERE action = 'process')"""


@contextmanager
def _suppress_expected_stop() -> Iterator[None]:
    """Suppress a streaming query failure caused by ``RunStopped``. Any other exception propagates."""
    try:
        yield
    except StreamingQueryException as error:
        if RunStopped.__name__ not in str(error):
            raise


def _create_raw_replay(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay of the raw table in upload order."""
    return Replay(read_raw_transactions(spark, data_dir), upload_time())


def _create_upload_stream(
    spark: SparkSession, data_dir: str
) -> tuple[Replay, DataFrame]:
    """Return a replay that writes the raw table to a raw zone as JSON files, and a stream that reads them."""
    replay = Replay(
        read_raw_transactions(spark, data_dir),
        upload_time(),
        file_format="json",
        subfolder=TRANSACTION_DIR,
    )
    return replay, read_uploads(spark.readStream, replay.inbox, "json")


def _create_history_replay(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    """Create a replay of the stored rows (key, timestamp and ``columns``), each arriving up to a day late."""
    history_df = read_stored_transactions(spark, data_dir).select(
        *STORE_KEY, "timestamp", *columns
    )
    return Replay(history_df, simulate_arrival_time("timestamp", "transaction_id"))


def _run_feed(stream_df: DataFrame, replay: Replay) -> DataFrame:
    """Append each micro-batch of ``stream_df`` to a new Parquet table and return its contents."""
    output_dir = create_scratch_dir(replay.spark, "feed")
    run_replay(replay.spark, feeds.create_append_writer(stream_df, output_dir), replay)
    return replay.spark.read.schema(stream_df.schema).parquet(output_dir)
