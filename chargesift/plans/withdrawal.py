"""Roll back bad uploads from the cleaned and scored stores, as if they had never been ingested."""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from chargesift.operators.cleaning import (
    GLOBAL_DEDUP_KEY,
    clean,
    has_event_time,
    get_valid_rows,
)
from chargesift.operators.scoring import score
from chargesift.operators.shards import DayShards
from chargesift.operators.sieve import Sieve
from chargesift.operators.skew import attach
from chargesift.plans.runs import reporting
from chargesift.plans.stages import (
    CleaningResult,
    ScoringResult,
    Stores,
    align_to_store_schema,
)
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import CLEANED
from chargesift.scratch import materialize, release
from chargesift.sources.day_store import (
    Day,
    DayStore,
    day_partition_filter,
    count_rows_by_day,
)
from chargesift.sources.tables import append_to_table

_JOIN_KEY = ["transaction_id"]


@dataclass(frozen=True)
class WithdrawalResult:
    """Counts of cleaned rows removed and of replacement rows restored from other uploads."""

    rows_removed: int
    rows_restored: int


def withdraw(
    raw_df: DataFrame,
    stores: Stores,
    batch_ids: Collection[str],
    rules: RuleSet = STANDARD_RULES,
    dedup_key: Sequence[str] = GLOBAL_DEDUP_KEY,
) -> WithdrawalResult:
    """Withdraw the uploads in ``batch_ids`` from stores loaded from ``raw_df`` and deduplicated by ``dedup_key``.

    Only the transactions in those uploads are reprocessed, using their versions from uploads that have
    never been withdrawn. Each store is diffed against that result independently and only differing
    partitions are rewritten, so the job is idempotent and a rerun completes an interrupted run.
    """
    with reporting(stores) as run:
        with run.stage("clean"):
            batch_id_col = explode(lit(list(batch_ids)).cast("array<string>")).alias(
                "batch_id"
            )
            batch_ids_df = raw_df.sparkSession.range(1, numPartitions=1).select(
                batch_id_col
            )
            withdrawn_df = append_to_table(
                batch_ids_df, f"{stores.records}/withdrawn_uploads"
            )
            ids_df = materialize(
                get_valid_rows(raw_df.filter(col("batch_id").isin(*batch_ids)))
                .select(_JOIN_KEY)
                .distinct()
            )
            key_filter = Sieve.of_keys(ids_df, _JOIN_KEY)
            remaining_versions_df = attach(
                key_filter.caught(raw_df), ids_df, _JOIN_KEY, "left_semi"
            ).join(withdrawn_df, "batch_id", "left_anti")
            replacements_df = materialize(clean(remaining_versions_df, dedup_key))
            removed_counts, restored_counts = _count_row_differences(
                stores.cleaned, ids_df, key_filter, replacements_df
            )
            if days := set(removed_counts + restored_counts):
                candidates_df, unaffected_df = key_filter.split(
                    stores.cleaned.read(days)
                )
                false_positives_df = attach(
                    candidates_df, ids_df, _JOIN_KEY, "left_anti"
                )
                corrected_df = false_positives_df.unionByName(
                    align_to_store_schema(
                        stores.cleaned,
                        replacements_df.filter(day_partition_filter(days)),
                    )
                )
                stores.cleaned.replace_days_from_scans(
                    [unaffected_df], corrected_df, days
                )
            run.cleaning = CleaningResult(frozenset(days))
        with run.stage("score"):
            if days := set().union(
                *_count_row_differences(
                    stores.scored,
                    ids_df,
                    key_filter,
                    replacements_df.filter(has_event_time()),
                )
            ):
                run.scoring = ScoringResult(
                    frozenset(days), _rescore_days(stores, days, rules)
                )
        release(ids_df, replacements_df)
        result = WithdrawalResult(removed_counts.total(), restored_counts.total())
        run.note(**asdict(result))
    return result


def _rescore_days(stores: Stores, days: Collection[Day], rules: RuleSet) -> int:
    """Rescore the remaining cleaned rows for ``days`` and overwrite the scored partitions, using a single shuffle."""
    cleaned_df = stores.cleaned.read(days)
    rows_per_day = count_rows_by_day(cleaned_df)
    shards = (
        DayShards.for_session(cleaned_df.sparkSession, rows_per_day)
        if rows_per_day
        else None
    )
    return stores.scored.replace_days_as_arranged(
        score(cleaned_df, rules, shards=shards), days
    )


def _count_row_differences(
    store: DayStore, ids_df: DataFrame, key_filter: Sieve, expected_df: DataFrame
) -> tuple[Counter[Day], Counter[Day]]:
    """Diff the stored rows for the given IDs against ``expected_df``, returning per-day counts of extra and missing rows."""
    existing_df = attach(
        key_filter.caught(store.read().select(CLEANED.names)),
        ids_df,
        _JOIN_KEY,
        "left_semi",
    )
    signed_df = existing_df.withColumn("side", lit(-1)).unionByName(
        expected_df.withColumn("side", lit(1))
    )
    net_counts_df = signed_df.groupBy(CLEANED.names).agg(F.sum("side").alias("side"))
    unmatched_df = materialize(
        net_counts_df.select("date_partition", "side").filter("side <> 0")
    )
    diff_counts = count_rows_by_day(unmatched_df.filter("side < 0")), count_rows_by_day(
        unmatched_df.filter("side > 0")
    )
    release(unmatched_df)
    return diff_counts
