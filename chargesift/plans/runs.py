"""Pipeline orchestration: run the stages in order and record the outcome in a run report."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from chargesift.operators.cleaning import GLOBAL_DEDUP_KEY
from chargesift.plans import run_files
from chargesift.plans.audit import stale_days
from chargesift.plans.stages import (
    CleaningResult,
    ScoringResult,
    Stores,
    clean_into_store,
    score_after_cleaning,
    score_into_store,
    upsert_scores,
)
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import RUN_REPORT_SCHEMA
from chargesift.scratch import materialize, releasing
from chargesift.sources.raw_zone import FORMATS, read_zone
from chargesift.sources.tables import create_single_row_df

log = logging.getLogger(__name__)


class RunStopped(RuntimeError):
    """Raised when a stop is requested between stages. Rerun the job to complete it."""


@dataclass
class RunReport:
    """Outcome and metrics of a run. ``status`` is ``success`` or ``failed``."""

    run_id: str = field(default_factory=lambda: uuid4().hex)
    status: str = "success"
    failed_stage: str | None = None
    message: str | None = None
    cleaning: CleaningResult = CleaningResult()
    scoring: ScoringResult = ScoringResult()
    files_read: DataFrame | None = None

    def note(self, **metrics: int) -> None:
        """Set the report message to the given job-specific metrics."""
        self.message = ", ".join(f"{name}={value}" for name, value in metrics.items())

    def trace(self, raw_df: DataFrame, notices: DataFrame | None = None) -> None:
        """Capture per-file row counts for lineage if ``raw_df`` has an ``object_key`` column."""
        if "object_key" in raw_df.columns:
            self.files_read = materialize(
                run_files.count_rows_per_file(raw_df, notices)
            )

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Record any exception in the block as a failure of this stage, then re-raise it."""
        try:
            yield
        except BaseException as error:
            self.status, self.failed_stage = "failed", name
            self.message = f"{type(error).__name__}: {error}".splitlines()[0]
            raise

    def as_record(self) -> dict[str, str | int | None]:
        """Return a record for the run reports table, with ``ended_at`` set to the current time."""
        outcome = {
            name: getattr(self, name)
            for name in ("run_id", "status", "failed_stage", "message")
        }
        metrics = vars(self.cleaning) | vars(self.scoring)
        counts = {
            name: value
            for name, value in metrics.items()
            if name in RUN_REPORT_SCHEMA.names
        }
        days_touched = len(self.cleaning.days | self.scoring.days)
        return (
            outcome
            | counts
            | {"days_touched": days_touched, "ended_at": datetime.now(UTC).isoformat()}
        )


@contextmanager
def reporting(stores: Stores, run_id: str | None = None) -> Iterator[RunReport]:
    """Manage a run's lifecycle. On entry, complete any interrupted partition swaps. On exit, even after
    a failure, write the run report and file lineage, refresh catalog tables and release scratch tables.
    """
    spark = stores.cleaned.spark
    report = RunReport(run_id) if run_id else RunReport()
    with releasing(spark):
        try:
            with report.stage("recover"):
                stores.cleaned.complete_swap()
                stores.scored.complete_swap()
            yield report
            if not (report.message or report.cleaning.days or report.scoring.days):
                report.message = "no rows to process; nothing written"
        finally:
            record = report.as_record()
            log.info("run ended: %s", record)
            create_single_row_df(spark, record, RUN_REPORT_SCHEMA).write.mode(
                "append"
            ).parquet(stores.run_reports)
            if report.files_read is not None:
                run_files.record_attempt(stores, report.files_read, record)
                report.files_read = None
            stores.refresh_tables()


def clean_and_score(
    raw_df: DataFrame,
    stores: Stores,
    rules: RuleSet = STANDARD_RULES,
    *,
    key: Sequence[str] = GLOBAL_DEDUP_KEY,
    run_id: str | None = None,
    stop_requested: Callable[[], bool] | None = None,
    notices: DataFrame | None = None,
) -> RunReport:
    """Merge raw rows into the cleaned store and, on success, score the affected days.

    ``stop_requested`` is checked between stages so that scoring doesn't start on a cluster about to be
    terminated. ``notices`` holds file arrival notifications, used to fill in missing bucket names.
    """
    with reporting(stores, run_id) as report:
        with report.stage("clean"):
            report.trace(raw_df, notices)
            report.cleaning = clean_into_store(raw_df, stores.cleaned, key)
        with report.stage("score"):
            if stop_requested and stop_requested():
                raise RunStopped("stopped after cleaning and before scoring")
            report.scoring = score_after_cleaning(report.cleaning, stores, rules)
    return report


def clean_only(raw_df: DataFrame, stores: Stores) -> RunReport:
    """Merge raw rows into the cleaned store, and leave scoring to a later run."""
    with reporting(stores) as report, report.stage("clean"):
        report.trace(raw_df)
        report.cleaning = clean_into_store(raw_df, stores.cleaned)
    return report


def score_table(
    cleaned_df: DataFrame, stores: Stores, rules: RuleSet = STANDARD_RULES
) -> RunReport:
    """Score complete cleaned day partitions (e.g. the entire cleaned store) and upsert into the scored store."""
    with reporting(stores) as report, report.stage("score"):
        report.scoring = upsert_scores(cleaned_df, stores.scored, rules)
    return report


def reload(
    raw_zone_path: str,
    stores: Stores,
    rules: RuleSet = STANDARD_RULES,
    formats: Sequence[str] = FORMATS,
) -> RunReport:
    """Clean and score every upload in the raw zone. Malformed lines count as invalid rows."""
    return clean_and_score(
        read_zone(stores.cleaned.spark.read, raw_zone_path, formats), stores, rules
    )


def backfill(
    raw_df: DataFrame,
    stores: Stores,
    start_date: date | str,
    end_date: date | str,
    rules: RuleSet = STANDARD_RULES,
) -> RunReport:
    """Merge raw rows within an inclusive date range and rescore every day in it. Other days are unchanged."""
    date_range = str(start_date), str(end_date)
    with reporting(stores) as report:
        with report.stage("clean"):
            report.trace(raw_df)
            report.cleaning = clean_into_store(
                raw_df, stores.cleaned, date_range=date_range
            )
        with report.stage("score"):
            days = [
                day
                for day in stores.cleaned.days()
                if day and date_range[0] <= day <= date_range[1]
            ]
            report.scoring = score_into_store(stores, days, rules)
    return report


def score_day(
    stores: Stores, run_date: date | str | None = None, rules: RuleSet = STANDARD_RULES
) -> RunReport:
    """Score one day (default: today in UTC). If it has no cleaned rows, the run succeeds without writing scores."""
    day = str(run_date or datetime.now(UTC).date())
    with reporting(stores) as report, report.stage("score"):
        report.scoring = score_into_store(stores, [day], rules)
    return report


def score_stale_days(stores: Stores, rules: RuleSet = STANDARD_RULES) -> RunReport:
    """Score days with missing or outdated scores, such as those that received late-arriving rows."""
    with reporting(stores) as report, report.stage("score"):
        report.scoring = score_into_store(stores, stale_days(stores), rules)
    return report
