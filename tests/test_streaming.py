"""Tests for streaming jobs under failures, micro-batch replays and late-arriving data."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chargesift import clean, score
from chargesift.operators.cleaning import DAILY_DEDUP_KEY
from chargesift.queries.ingest import FIELDS_SQL, VALID_ROWS_SQL
from chargesift.queries.streams import (
    FILE_COUNTS_SQL,
    STREAMED_SCORES_SQL,
    stream_bounded_lateness,
    stream_deduplicate,
    stream_file_run_report,
)
from chargesift.schemas import CLEANED, INPUT_TABLE_SCHEMAS, LANDED_SCHEMA, RAW_SCHEMA
from chargesift.sources.day_store import DayStore
from chargesift.streaming import feeds
from chargesift.streaming.arrivals import DAILY_REPORT_SCHEMA, score_arrivals
from chargesift.streaming.latency import read_latencies, track_latency
from chargesift.streaming.lateness import Closing, backfill_late_rows, score_open_days
from chargesift.streaming.merchant_windows import (
    read_merchant_windows,
    track_merchant_windows,
)
from chargesift.streaming.runner import run_available_now
from chargesift.streaming.user_sessions import read_sessions, track_sessions
from chargesift.streaming.velocity import read_velocity_alerts, track_velocity
from tests.support import (
    assert_same_rows,
    collect_by_id,
    make_cleaned_df,
    read_data_files,
    read_partition_files,
    make_df,
    records,
    run_reports,
    run_sql,
    collect_tuples,
    make_raw_row,
)


class FileStreamSource:
    """A Parquet streaming source directory and the checkpoint of the job that reads it."""

    def __init__(self, spark, base_dir, schema):
        self._spark = spark
        self._files = base_dir / "files"
        self._checkpoint = base_dir / "checkpoint"
        self._numbers = count()
        self._files.mkdir(parents=True)
        self.stream = spark.readStream.schema(schema).parquet(str(self._files))

    def deliver(self, df):
        pq.write_table(df.toArrow(), self._files / f"{next(self._numbers)}.parquet")

    def run(self, job):
        run_available_now(self._spark, job, str(self._checkpoint))

    def run_with_crash(self, job):
        """Run the job, simulate a crash between its writes and its checkpoint commit, then restart it."""
        self.run(job)
        last_batch_id = max(
            int(path.name) for path in (self._checkpoint / "commits").glob("[0-9]*")
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (self._checkpoint / "commits" / name).unlink(missing_ok=True)
        self.run(job)


def at(minute, second=0, **fields):
    """Build a raw row at an offset from midnight, using the offset as its transaction ID."""
    event_time = datetime(2026, 3, 15) + timedelta(minutes=minute, seconds=second)
    return make_raw_row(f"{minute}:{second:02}", event_time.isoformat(), **fields)


def test_restart_between_stages_does_not_lose_or_duplicate_rows(
    spark, stores, tmp_path
):
    source = FileStreamSource(spark, tmp_path, RAW_SCHEMA)
    batches = [
        [at(-5), at(3), make_raw_row("n", None)],
        [at(-7), at(3, amount="4000")],
        [at(1), make_raw_row("z", None)],
    ]
    job = score_arrivals(source.stream, stores)
    source.deliver(make_df(spark, batches[0]))
    source.run(job)
    source.deliver(make_df(spark, batches[1]))
    with pytest.raises(StreamingQueryException, match="RunStopped"):
        source.run(score_arrivals(source.stream, stores, stop_requested=lambda: True))
    assert (stores.cleaned.read().count(), stores.scored.read().count()) == (4, 2)
    source.deliver(make_df(spark, batches[2]))
    source.run(job)

    expected_df = clean(make_df(spark, sum(batches, [])), DAILY_DEDUP_KEY)
    assert_same_rows(collect_tuples(stores.cleaned.read()), collect_tuples(expected_df))
    assert_same_rows(
        collect_tuples(stores.scored.read()), collect_tuples(score(expected_df))
    )

    files_before = read_data_files(stores.cleaned), read_data_files(stores.scored)
    source.run(job)
    source.deliver(make_df(spark, []))
    source.run(job)
    assert (
        read_data_files(stores.cleaned),
        read_data_files(stores.scored),
    ) == files_before
    assert run_reports(stores, "run_id", "status", "failed_stage", "rows_read") == [
        ("portion-0", "success", None, 3),
        ("portion-1", "failed", "score", 2),
        ("portion-1", "success", None, 2),
        ("portion-2", "success", None, 2),
        ("portion-3", "success", None, 0),
    ]


def test_crash_during_partition_overwrite_does_not_lose_rows(
    spark, stores, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, RAW_SCHEMA)
    original_write = DayStore._write
    job = score_arrivals(source.stream, stores)
    source.deliver(make_df(spark, [at(1)]))
    source.run(job)

    def fail_during_overwrite(store, df, root, mode, *args, **kwargs):
        if mode == "overwrite":
            Path(root, "date_partition=2026-03-15").rename(tmp_path / "lost")
            raise InterruptedError
        original_write(store, df, root, mode, *args, **kwargs)

    source.deliver(make_df(spark, [at(2)]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(DayStore, "_write", fail_during_overwrite)
        source.run(job)
    source.run(job)
    assert collect_by_id(spark.read.parquet(stores.scored.path), "txn_count_10min") == {
        "1:00": 1,
        "2:00": 2,
    }


def test_extreme_amount_does_not_block_next_micro_batch(spark, stores, tmp_path):
    source = FileStreamSource(spark, tmp_path, RAW_SCHEMA)
    report = DayStore(spark, str(tmp_path / "report"), DAILY_REPORT_SCHEMA)
    for batch in (
        [at(-1, amount="1e30"), at(1, amount="1e14")],
        [at(2, amount="0.01"), at(3, amount="-1e14")],
    ):
        source.deliver(make_df(spark, batch))
        source.run(score_arrivals(source.stream, stores, daily_report=report))
    assert sorted(collect_tuples(report.read().select("total_amount"))) == [
        (0.01,),
        (1e30,),
    ]


def test_catalog_tables_reflect_new_and_rewritten_partitions_after_each_micro_batch(
    spark, stores, tmp_path
):
    source = FileStreamSource(spark, tmp_path, RAW_SCHEMA)
    expected_ids = set()
    job = score_arrivals(
        source.stream, stores.published_as("live_cleaned", "live_scored")
    )
    for batch in ([at(-1)], [at(-2), at(1)]):
        source.deliver(make_df(spark, batch))
        source.run(job)
        expected_ids |= {row["transaction_id"] for row in batch}
        assert [
            set(collect_by_id(spark.table(name), "amount"))
            for name in ("live_cleaned", "live_scored")
        ] == [expected_ids] * 2


def test_file_run_report_maps_files_to_runs_and_failures(spark, data_dir):
    result_df = stream_file_run_report(spark, data_dir)
    columns, expected = run_sql(data_dir, FILE_COUNTS_SQL)
    assert_same_rows(collect_tuples(result_df.select(columns)), expected)
    files = sorted(
        collect_tuples(
            result_df.select("object_key", "run_id", "status", "failed_stage")
        )
    )
    retried_run_id = files[0][1]
    assert all(
        outcome == ["success", "score" if run_id == retried_run_id else None]
        for _, run_id, *outcome in files
    )
    assert len({run_id for _, run_id, *_ in files}) > 1


def sent(transaction_id, event_date, upload_day, user_id="u1"):
    """Build a landed row uploaded on the given day of March 2026. The event date may be None."""
    return make_raw_row(transaction_id, event_date, user_id=user_id) | {
        "year": "2026",
        "month": "03",
        "day": str(upload_day),
    }


@pytest.mark.parametrize("size", [10, 100, 1000])
def test_future_dated_row_does_not_mark_other_users_rows_late(
    spark, stores, tmp_path, size
):
    source = FileStreamSource(spark, tmp_path, LANDED_SCHEMA)
    closing = Closing.under(spark, str(tmp_path / "closing"))
    first_batch = [sent(f"a{i}", "2026-03-10", 14, f"v{i}") for i in range(size - 1)]
    second_batch = [sent(f"b{i}", "2026-03-10", 14, f"v{i}") for i in range(size - 2)]
    first_batch.append(sent("misdated", "2026-09-10", 14))
    second_batch += [
        sent("in time", "2026-03-13", 14),
        sent("too late", "2026-03-12", 14),
    ]
    for batch in (first_batch, second_batch):
        source.deliver(make_df(spark, batch, LANDED_SCHEMA))
        source.run(score_open_days(source.stream, stores, closing))
    assert set(collect_by_id(closing.waiting(), "amount")) == {"too late"}
    assert stores.scored.read().count() == 2 * size - 1


def test_closed_partitions_are_unchanged_until_backfill(spark, stores, tmp_path):
    source = FileStreamSource(spark, tmp_path, LANDED_SCHEMA)
    closing = Closing.under(spark, str(tmp_path / "closing"))
    job = score_open_days(source.stream, stores, closing)
    first_batch = [
        sent("a", "2026-03-10", 13),
        sent("b", "2026-03-13", 13),
        sent("wrong year", "2999-01-01", 13),
    ]
    second_batch = [
        sent("too late", "2026-03-10", 14),
        sent("in time", "2026-03-12", 14),
        sent("undated", None, 14),
    ]
    second_batch += [
        sent("a week old", "2026-03-07", 14, "u2"),
        sent("older", "2026-03-06", 14, "u2"),
    ]
    source.deliver(make_df(spark, first_batch, LANDED_SCHEMA))
    source.run_with_crash(job)
    closed_partition_files = read_partition_files(stores.scored, "2026-03-10")
    source.deliver(make_df(spark, second_batch, LANDED_SCHEMA))
    source.run_with_crash(job)

    assert set(collect_by_id(stores.scored.read(), "amount")) == {
        "a",
        "b",
        "wrong year",
        "in time",
        "a week old",
    }
    assert set(collect_by_id(closing.waiting(), "amount")) == {
        "too late",
        "undated",
        "older",
    }
    assert read_partition_files(stores.scored, "2026-03-10") == closed_partition_files
    backfilled_counts = [
        backfill_late_rows(stores, closing, days).cleaning.rows_read
        for days in (["2026-03-10"], None, None)
    ]
    assert backfilled_counts == [1, 2, 0]
    assert_same_rows(
        collect_tuples(stores.scored.read()),
        collect_tuples(score(clean(make_df(spark, first_batch + second_batch)))),
    )


def test_bounded_lateness_routes_every_row_to_scoring_or_backfill(spark, data_dir):
    rows = records(stream_bounded_lateness(spark, data_dir))
    _, valid_rows = run_sql(
        data_dir,
        f"SELECT date_partition, transaction_id, user_id FROM ({VALID_ROWS_SQL})",
    )
    assert {(row["date_partition"], row["transaction_id"]) for row in rows} == {
        valid_row[:2] for valid_row in valid_rows
    }

    columns = list(rows[0])[1:]
    _, unbounded_rows = run_sql(
        data_dir, f"SELECT {', '.join(columns)} FROM ({STREAMED_SCORES_SQL})"
    )
    backfill_keys = {
        (row["date_partition"], row["transaction_id"])
        for row in rows
        if row["route"] == "backfill"
    }
    incomplete_groups = {
        (day, user_id)
        for day, transaction_id, user_id in valid_rows
        if (day, transaction_id) in backfill_keys
    }
    complete_group_rows = [
        tuple(row.values())[1:]
        for row in rows
        if (row["date_partition"], row["user_id"]) not in incomplete_groups
    ]
    assert complete_group_rows and incomplete_groups
    assert_same_rows(
        complete_group_rows,
        [row for row in unbounded_rows if (row[0], row[2]) not in incomplete_groups],
    )


def test_deduplicate_stream_emits_first_valid_record_exactly_once(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, RAW_SCHEMA)
    output_path = str(tmp_path / "feed")
    job = feeds.create_append_writer(
        feeds.deduplicate_stream(source.stream), output_path
    )
    source.deliver(
        make_df(
            spark,
            [make_raw_row("a", amount="1")] * 50
            + [make_raw_row("b", amount=None), make_raw_row("c", None, "1")],
        )
    )
    source.run_with_crash(job)
    source.deliver(
        make_df(
            spark,
            [
                make_raw_row(transaction_id, "2027-01-01", "2")
                for transaction_id in "abcA"
            ],
        )
    )
    source.run_with_crash(job)
    assert collect_by_id(spark.read.parquet(output_path), "amount") == {
        "a": 1,
        "b": 2,
        "c": 1,
        "A": 2,
    }


def test_deduplicated_feed_has_one_intact_record_per_transaction(spark, data_dir):
    rows_by_id = defaultdict(set)
    for row in run_sql(
        data_dir, f"SELECT {FIELDS_SQL}, date_partition FROM ({VALID_ROWS_SQL})"
    )[1]:
        rows_by_id[row[0]].add(row)
    output_rows = collect_tuples(stream_deduplicate(spark, data_dir))
    assert sorted(row[0] for row in output_rows) == sorted(rows_by_id)
    assert all(row in rows_by_id[row[0]] for row in output_rows)


def test_late_rows_trigger_velocity_alerts_on_processed_rows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, CLEANED)
    output_path = str(tmp_path / "velocity")
    job = track_velocity(source.stream, output_path)
    source.deliver(
        make_cleaned_df(
            spark, [at(1), at(2), at(3), at(4), at(8), at(8, 1), at(5, user_id="other")]
        )
    )
    source.run(job)
    assert collect_by_id(
        read_velocity_alerts(spark, output_path), "txn_count_10min"
    ) == {"8:01": 6}
    source.deliver(make_cleaned_df(spark, [at(-2), at(-1)]))
    source.run_with_crash(job)
    assert collect_by_id(
        read_velocity_alerts(spark, output_path), "txn_count_10min"
    ) == {"4:00": 6, "8:00": 7, "8:01": 7}


def test_late_row_merges_two_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, CLEANED)
    output_path = str(tmp_path / "sessions")
    job = track_sessions(source.stream, output_path)

    def collect_sessions():
        return collect_tuples(
            read_sessions(spark, output_path)
            .orderBy("session_start")
            .select("txn_count", "total_amount")
        )

    source.deliver(make_cleaned_df(spark, [at(-12), at(-10), at(10), at(20, 1)]))
    source.run(job)
    assert collect_sessions() == [(2, 20.0), (1, 10.0), (1, 10.0)]
    source.deliver(make_cleaned_df(spark, [at(0)]))
    source.run_with_crash(job)
    assert collect_sessions() == [(4, 40.0), (1, 10.0)]


def test_very_late_row_rewrites_only_its_session_partitions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, CLEANED)
    output_path = tmp_path / "sessions"
    job = track_sessions(source.stream, str(output_path))
    long_session_rows = [at(minute) for minute in range(30, 3 * 24 * 60, 10)]
    source.deliver(
        make_cleaned_df(
            spark, [*long_session_rows, make_raw_row("apart", "2026-03-25")]
        )
    )
    source.run(job)
    unrelated_files = set(output_path.glob("last_day=2026-03-25/*"))
    source.deliver(
        make_cleaned_df(spark, [at(20), make_raw_row("ancient", "1970-01-01")])
    )
    source.run_with_crash(job)

    counts_df = (
        read_sessions(spark, str(output_path))
        .orderBy("session_start")
        .select("txn_count")
    )
    assert collect_tuples(counts_df) == [(1,), (len(long_session_rows) + 1,), (1,)]
    assert (
        unrelated_files
        and set(output_path.glob("last_day=2026-03-25/*")) == unrelated_files
    )


@pytest.mark.parametrize(
    ("track", "unrelated"),
    [(track_sessions, "last_day=2026-03-20"), (track_velocity, "seen/*2")],
)
def test_micro_batch_prunes_unrelated_partitions(spark, tmp_path, track, unrelated):
    source = FileStreamSource(spark, tmp_path, CLEANED)
    state_dir = tmp_path / "state"
    job = track(source.stream, str(state_dir))
    source.deliver(
        make_cleaned_df(
            spark, [at(30), at(270), make_raw_row("later", "2026-03-20T04:30:00")]
        )
    )
    source.run(job)
    corrupt_files = list(state_dir.glob(f"{unrelated}/*.parquet"))
    # Corrupt these files so the job fails if it reads any of them.
    for file in corrupt_files:
        file.write_bytes(b"not a Parquet file")
    source.deliver(
        make_cleaned_df(spark, [at(31), make_raw_row("ancient", "1970-01-01")])
    )
    source.run(job)
    assert corrupt_files and all(file.exists() for file in corrupt_files)


@pytest.mark.parametrize(
    ("allowed_lateness", "counts"), [(None, [2, 2, 1, 1]), ("1 hour", [1, 1, 1, 1])]
)
def test_late_row_updates_windows_unless_closed_by_watermark(
    spark, tmp_path, allowed_lateness, counts
):
    source = FileStreamSource(spark, tmp_path, CLEANED)
    output_path = str(tmp_path / "windows")
    job = track_merchant_windows(
        source.stream, output_path, allowed_lateness=allowed_lateness
    )
    source.deliver(
        make_cleaned_df(spark, [at(0, merchant=None), at(600, merchant=None)])
    )
    source.run(job)
    source.deliver(make_cleaned_df(spark, [at(4, 59, merchant=None)]))
    source.run_with_crash(job)
    assert [
        row["txn_count"]
        for row in records(
            read_merchant_windows(spark, output_path).orderBy("window_start")
        )
    ] == counts


def test_latency_handles_job_poll_received_before_arrival_event(spark, tmp_path):
    def make_timestamp(seconds):
        return datetime(2026, 3, 15, 23, 55, tzinfo=UTC) + timedelta(seconds=seconds)

    def write_inputs(event_ids, successful_polls):
        detail = {
            "bucket": {"name": "uploads"},
            "object": {"key": "raw/transactions/a.json", "size": 1},
        }
        poll_rows = [
            (1, event_id, "score", make_timestamp(seconds), "SUCCEEDED")
            for event_id, seconds in successful_polls
        ]
        events.deliver(
            make_df(
                spark,
                [(event_id, make_timestamp(0), detail) for event_id in event_ids],
                events.stream.schema,
            )
        )
        polls.deliver(make_df(spark, poll_rows, polls.stream.schema))

    events, polls = (
        FileStreamSource(spark, tmp_path / name, INPUT_TABLE_SCHEMAS[name])
        for name in ("arrival_events", "job_polls")
    )
    output_path = str(tmp_path / "latency")
    job = track_latency(events.stream, polls.stream, output_path)
    write_inputs([1, 3], [(1, 800), (2, 900), (3, -1)])
    events.run(job)
    write_inputs([2, 3], [(1, 30.9), (3, 900.001)])
    events.run_with_crash(job)
    latencies_df = read_latencies(spark, output_path).select(
        "event_id", "latency_seconds", "is_overdue"
    )
    assert sorted(collect_tuples(latencies_df)) == [
        (1, 30, False),
        (2, 900, False),
        (3, None, True),
    ]
