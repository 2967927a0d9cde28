"""Labelling job: merge late-arriving fraud verdicts into the cleaned and scored stores."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, DateType

from chargesift.functions.clock import utc_date
from chargesift.operators.sieve import Sieve
from chargesift.operators.skew import attach
from chargesift.operators.verdicts import get_final_verdicts, with_final_labels
from chargesift.plans.runs import reporting
from chargesift.plans.stages import CleaningResult, ScoringResult, Stores
from chargesift.schemas import INPUT_TABLE_SCHEMAS, build_schema
from chargesift.scratch import materialize, materialize_and_count, release
from chargesift.sources.day_store import Day, DayStore, count_rows_by_day

_REPORT_SCHEMA = INPUT_TABLE_SCHEMAS["fraud_reports"]
_JOIN_KEY = ["transaction_id"]


@dataclass(frozen=True)
class LabellingResult:
    """Metrics from a labelling run."""

    labels_changed: int
    reports_waiting: int


def get_report_store(stores: Stores) -> DayStore:
    """Return the store of all fraud reports received so far.

    A report is flagged ``is_waiting`` and retried on every run until its transaction is stored.
    """
    schema = build_schema(
        _REPORT_SCHEMA, is_waiting=BooleanType(), report_day=DateType()
    )
    return DayStore(
        stores.cleaned.spark, f"{stores.records}/fraud_reports", schema, "report_day"
    )


def apply_reports(reports_df: DataFrame, stores: Stores) -> LabellingResult:
    """Label all stored rows of each reported transaction with its verdict, leaving scores and flags unchanged.

    Reports from previous runs are included, so arrival order doesn't matter. Only partitions with
    label changes are rewritten, and an interrupted run is completed by the next one.
    """
    report_store = get_report_store(stores)
    with reporting(stores) as run, run.stage("label"):
        pending_df = (
            report_store.read().filter("is_waiting").select(_REPORT_SCHEMA.names)
        )
        batch_df = materialize(
            reports_df.select(_REPORT_SCHEMA.names).unionByName(pending_df).distinct()
        )
        history_df = (
            report_store.read()
            .join(batch_df, _JOIN_KEY, "left_semi")
            .select(_REPORT_SCHEMA.names)
        )
        ids_df = batch_df.select(_JOIN_KEY).distinct()
        verdicts_df = materialize(
            ids_df.join(
                get_final_verdicts(batch_df.unionByName(history_df)), _JOIN_KEY, "left"
            )
        )

        key_filter = Sieve.of_keys(verdicts_df, _JOIN_KEY)
        cleaned_matches_df = materialize(
            _locate_transactions(stores.cleaned, verdicts_df, key_filter)
        )
        changed_counts = _relabel(
            stores.cleaned, cleaned_matches_df, verdicts_df, key_filter
        )
        run.cleaning = CleaningResult(frozenset(changed_counts))
        scored_matches_df = _locate_transactions(stores.scored, verdicts_df, key_filter)
        run.scoring = ScoringResult(
            frozenset(
                _relabel(stores.scored, scored_matches_df, verdicts_df, key_filter)
            )
        )

        matched_ids_df = (
            cleaned_matches_df.select(_JOIN_KEY)
            .distinct()
            .withColumn("is_waiting", lit(False))
        )
        report_status_df = attach(batch_df, matched_ids_df, _JOIN_KEY, "left").fillna(
            {"is_waiting": True}
        )
        report_status_df, pending_count = materialize_and_count(
            report_status_df, "is_waiting"
        )
        report_store.upsert(
            report_status_df.withColumn("report_day", utc_date("reported_at")),
            ["report_id"],
        )
        release(batch_df, verdicts_df, cleaned_matches_df, report_status_df)
        result = LabellingResult(sum(changed_counts.values()), pending_count)
        run.note(**asdict(result))
    return result


def read_labelled_rows(stores: Stores) -> DataFrame:
    """Read the cleaned store and add ``label_known_at``, the time each row's verdict (if any) was reported."""
    reports_df = get_report_store(stores).read()
    candidates_df, unreported_df = Sieve.of_keys(reports_df, _JOIN_KEY).split(
        stores.cleaned.read()
    )
    with_label_time_df = attach(
        candidates_df, get_final_verdicts(reports_df).drop("verdict"), _JOIN_KEY, "left"
    )
    return with_label_time_df.unionByName(unreported_df, allowMissingColumns=True)


def _locate_transactions(
    store: DayStore, verdicts_df: DataFrame, key_filter: Sieve
) -> DataFrame:
    """Join verdicts to stored rows. Reports lack the transaction date, so this scans three columns of every partition."""
    return attach(
        key_filter.caught(
            store.read().select(*_JOIN_KEY, "date_partition", "is_fraud_label")
        ),
        verdicts_df,
        _JOIN_KEY,
    )


def _relabel(
    store: DayStore, matches_df: DataFrame, verdicts_df: DataFrame, key_filter: Sieve
) -> dict[Day, int]:
    changed_counts = count_rows_by_day(
        matches_df.filter("verdict IS NOT NULL AND NOT verdict <=> is_fraud_label")
    )
    if changed_counts:
        candidates_df, unreported_df = key_filter.split(store.read(changed_counts))
        store.replace_days_from_scans(
            [unreported_df],
            with_final_labels(candidates_df, verdicts_df),
            changed_counts,
        )
    return changed_counts
