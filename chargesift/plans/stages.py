"""The two pipeline stages: cleaning (raw rows to cleaned store) and scoring (cleaned store to scored store).

Both are idempotent and overwrite only the affected day partitions, each in full.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, when, xxhash64
from pyspark.sql.types import IntegerType

from chargesift.operators.cleaning import (
    HOUR_COLUMN,
    GLOBAL_DEDUP_KEY,
    DAILY_DEDUP_KEY,
    add_hour,
    clean_with_counts,
    deduplicate,
    has_event_time,
    is_valid,
    merge,
    cast_fields,
    get_valid_rows,
)
from chargesift.operators.scoring import score
from chargesift.operators.shards import DayShards
from chargesift.operators.sieve import Sieve
from chargesift.operators.skew import is_large
from chargesift.rule_set import STANDARD_RULES, RuleSet
from chargesift.schemas import CLEANED, SCORED, STORE_KEY, build_schema
from chargesift.scratch import materialize, release, releasing
from chargesift.session import session_settings
from chargesift.sources.catalog import RegisteredTable, register_store
from chargesift.sources.day_store import (
    COMPRESSION,
    SMALL_SPLIT_SETTINGS,
    Day,
    DayStore,
    format_day,
    day_partition_filter,
    count_rows_by_day,
)


@dataclass(frozen=True)
class Stores:
    """Output stores for the jobs. ``records`` is the directory for run reports and metadata."""

    cleaned: DayStore
    scored: DayStore
    records: str
    named_tables: tuple[RegisteredTable, ...] = ()

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        cleaned_path: str,
        scored_path: str,
        records_path: str,
        with_hour: bool = False,
    ) -> "Stores":
        """Create stores from three separate paths. ``with_hour`` adds a UTC hour column to both stores."""
        hour_field = {HOUR_COLUMN: IntegerType()} if with_hour else {}
        schemas = build_schema(CLEANED, **hour_field), build_schema(
            SCORED, **hour_field
        )
        return cls(
            DayStore(spark, cleaned_path, schemas[0]),
            DayStore(spark, scored_path, schemas[1]),
            records_path,
        )

    @classmethod
    def under(
        cls, spark: SparkSession, base_path: str, with_hour: bool = False
    ) -> "Stores":
        """Create stores that keep their data and metadata under one base path."""
        return cls.at(
            spark, f"{base_path}/cleaned", f"{base_path}/scored", base_path, with_hour
        )

    @property
    def run_reports(self) -> str:
        return f"{self.records}/run_reports"

    def in_session(self, spark: SparkSession) -> "Stores":
        """Return a copy bound to another session, such as that of a streaming micro-batch."""
        return replace(
            self,
            cleaned=self.cleaned.in_session(spark),
            scored=self.scored.in_session(spark),
        )

    def published_as(self, cleaned_table: str, scored_table: str) -> "Stores":
        """Register both stores as catalog tables. Every run that uses the returned copy refreshes them."""
        tables = register_store(self.cleaned, cleaned_table), register_store(
            self.scored, scored_table
        )
        return replace(self, named_tables=tables)

    def refresh_tables(self) -> None:
        """Refresh any registered catalog tables."""
        for table in self.named_tables:
            table.refresh()


@dataclass(frozen=True)
class CleaningResult:
    """Affected days and metrics from the cleaning stage."""

    days: frozenset[Day] = frozenset()
    rows_read: int = 0
    rows_invalid: int = 0
    # Row counts for the deduplicated batch, and for the affected partitions before and after the merge.
    rows_loaded: int = 0
    rows_existing: int = 0
    rows_merged: int = 0
    # Per-day statistics reused by scoring: an upper bound on the row count and a checksum of the pre-merge IDs.
    day_sizes: Mapping[Day, int] = field(default_factory=dict)
    earlier_ids: Mapping[Day, int] = field(default_factory=dict)


@dataclass(frozen=True)
class ScoringResult:
    """Affected days and metrics from the scoring stage."""

    days: frozenset[str] = frozenset()
    rows_scored: int = 0
    rows_undated: int = 0


def clean_into_store(
    raw_df: DataFrame,
    store: DayStore,
    dedup_key: Sequence[str] = GLOBAL_DEDUP_KEY,
    date_range: tuple[str, str] | None = None,
) -> CleaningResult:
    """Clean raw rows and merge them into their day partitions, including the null partition.

    ``date_range`` is an inclusive filter applied after deduplication, so a record superseded by
    a version outside the range is not reintroduced.
    """
    if is_large(raw_df):
        return _bulk_load(raw_df, store, dedup_key, date_range)
    if not (date_range or store.days() or get_valid_rows(raw_df).isEmpty()):
        return _run_initial_load(store, clean_with_counts(raw_df, dedup_key))
    should_load = col("rows_valid") > 0
    if date_range:
        should_load &= col("date_partition").between(*date_range)
    with_counts_df = materialize(clean_with_counts(raw_df, dedup_key))
    count_aggs = [F.sum("rows_read").alias("read"), F.sum("rows_valid").alias("valid")]
    day_stats = (
        with_counts_df.groupBy(format_day())
        .agg(*count_aggs, count_if(should_load).alias("loaded"))
        .collect()
    )
    batch_counts = Counter({row.day: row.loaded for row in day_stats if row.loaded})
    result = (
        _merge_into_store(
            store, with_counts_df.filter(should_load).to(CLEANED), batch_counts
        )
        if batch_counts
        else CleaningResult()
    )
    release(with_counts_df)
    rows_read = sum(row.read for row in day_stats)
    return replace(
        result,
        rows_read=rows_read,
        rows_invalid=rows_read - sum(row.valid for row in day_stats),
    )


def _bulk_load(
    raw_df: DataFrame,
    store: DayStore,
    dedup_key: Sequence[str],
    date_range: tuple[str, str] | None,
) -> CleaningResult:
    """Clean and load a large batch. Most transactions are unique and skip the deduplication shuffle."""
    with releasing(store.spark):
        typed_df = materialize(cast_fields(raw_df).to(CLEANED), COMPRESSION)
        rows_read, rows_invalid = typed_df.agg(
            F.count("*"), count_if(~is_valid())
        ).first()
        valid_df = typed_df.filter(is_valid())
        possible_duplicates_df, unique_df = Sieve.of_repeated_keys(
            valid_df, dedup_key
        ).split(valid_df)
        batch_df = unique_df.unionByName(
            materialize(deduplicate(possible_duplicates_df, dedup_key), COMPRESSION)
        )
        if date_range:
            batch_df = batch_df.filter(col("date_partition").between(*date_range))
        batch_counts = count_rows_by_day(batch_df)
        result = (
            _merge_into_store(store, batch_df, batch_counts)
            if batch_counts
            else CleaningResult()
        )
    return replace(result, rows_read=rows_read, rows_invalid=rows_invalid)


def _run_initial_load(store: DayStore, with_counts_df: DataFrame) -> CleaningResult:
    """Load an empty store. With no merge, the affected days aren't needed up front, which avoids materializing the batch."""
    observation = Observation()
    # Observe metrics after the last shuffle, since earlier stages may be rerun if an executor is lost.
    observed_df = with_counts_df.hint("rebalance", "date_partition").observe(
        observation,
        F.sum("rows_read").alias("read"),
        F.sum("rows_valid").alias("valid"),
    )
    rows_loaded = store.replace_days_as_arranged(
        align_to_store_schema(store, observed_df.filter("rows_valid > 0").to(CLEANED))
    )
    rows_per_day = count_rows_by_day(store.read())
    return CleaningResult(
        days=frozenset(rows_per_day),
        rows_read=observation.get["read"],
        rows_invalid=observation.get["read"] - observation.get["valid"],
        rows_loaded=rows_loaded,
        rows_merged=rows_loaded,
        day_sizes=rows_per_day,
    )


def _merge_into_store(
    store: DayStore, batch_df: DataFrame, batch_counts: Counter[Day]
) -> CleaningResult:
    if store.days() & set(batch_counts):
        existing_df = store.read(batch_counts).select(CLEANED.names)
        existing_counts, existing_checksums = _compute_counts_and_checksums(existing_df)
        rows_merged = _write_merged(
            store, existing_df, batch_df, existing_counts + batch_counts
        )
    else:
        existing_counts = Counter()
        existing_checksums = {}
        rows_merged = store.replace_days_from_scans(
            [align_to_store_schema(store, batch_df)], days=batch_counts
        )
    return CleaningResult(
        days=frozenset(batch_counts),
        rows_loaded=batch_counts.total(),
        rows_existing=existing_counts.total(),
        rows_merged=rows_merged,
        day_sizes=existing_counts + batch_counts,
        earlier_ids=existing_checksums,
    )


def _write_merged(
    store: DayStore,
    existing_df: DataFrame,
    batch_df: DataFrame,
    rows_per_day: Mapping[Day, int],
) -> int:
    """Merge the batch and overwrite its partitions. For large inputs, only possible duplicates are shuffled."""
    if not is_large(existing_df.unionByName(batch_df)):
        merged_df = merge(
            existing_df, batch_df, DayShards.for_session(store.spark, rows_per_day)
        )
        return store.replace_days_as_arranged(
            align_to_store_schema(store, merged_df), rows_per_day
        )
    with releasing(store.spark):
        overlapping_batch_df = batch_df.filter(
            day_partition_filter(store.days() & set(rows_per_day))
        )
        key_filter = Sieve.of_repeated_keys(
            existing_df.unionByName(overlapping_batch_df), DAILY_DEDUP_KEY
        )
        possible_duplicate_dfs, unique_dfs = zip(
            key_filter.split(existing_df), key_filter.split(batch_df)
        )
        scan_dfs = [align_to_store_schema(store, df) for df in unique_dfs]
        return store.replace_days_from_scans(
            scan_dfs,
            align_to_store_schema(store, merge(*possible_duplicate_dfs)),
            rows_per_day,
        )


def score_into_store(
    stores: Stores, days: Iterable[Day] | None = None, rules: RuleSet = STANDARD_RULES
) -> ScoringResult:
    """Score the given cleaned days (default: all) and upsert the results. Days without rows are skipped."""
    available_days = (
        stores.cleaned.days() if days is None else stores.cleaned.days() & set(days)
    )
    return (
        upsert_scores(stores.cleaned.read(available_days), stores.scored, rules)
        if available_days
        else ScoringResult()
    )


def score_after_cleaning(
    cleaning_result: CleaningResult, stores: Stores, rules: RuleSet = STANDARD_RULES
) -> ScoringResult:
    """Score the days just cleaned, with fewer scans than :func:`score_into_store`.

    A merge never deletes an ID, so a scored partition whose IDs match the pre-merge cleaned partition
    cannot contain orphaned rows and is not checked for them.
    """
    rows_per_day = {
        day: count for day, count in cleaning_result.day_sizes.items() if day
    }
    if not rows_per_day:
        return ScoringResult(rows_undated=cleaning_result.rows_merged)
    scored_checksums = (
        _compute_counts_and_checksums(stores.scored.read(rows_per_day))[1]
        if stores.scored.days() & set(rows_per_day)
        else {}
    )
    days_to_check = {
        day
        for day, checksum in scored_checksums.items()
        if checksum != cleaning_result.earlier_ids.get(day)
    }
    rows_scored = _write_scores(
        stores.cleaned.read(rows_per_day),
        stores.scored,
        rules,
        rows_per_day,
        days_to_check,
    )
    return ScoringResult(
        frozenset(rows_per_day), rows_scored, cleaning_result.rows_merged - rows_scored
    )


def upsert_scores(
    cleaned_df: DataFrame, store: DayStore, rules: RuleSet = STANDARD_RULES
) -> ScoringResult:
    """Score complete cleaned day partitions and upsert the results into a scored store.

    New scores always overwrite existing ones, since a late-arriving row changes the window counts of
    nearby rows. Scored rows whose ID is no longer in the cleaned partition are retained.
    """
    rows_per_day = count_rows_by_day(
        cleaned_df, when(has_event_time(), col("date_partition"))
    )
    rows_undated = rows_per_day.pop(None, 0)
    if not rows_per_day:
        return ScoringResult(rows_undated=rows_undated)
    return ScoringResult(
        frozenset(rows_per_day),
        _write_scores(
            cleaned_df, store, rules, rows_per_day, store.days() & set(rows_per_day)
        ),
        rows_undated,
    )


def align_to_store_schema(store: DayStore, df: DataFrame) -> DataFrame:
    """Add the hour column if the store's schema includes it."""
    return add_hour(df) if HOUR_COLUMN in store.schema.names else df


def _write_scores(
    cleaned_df: DataFrame,
    store: DayStore,
    rules: RuleSet,
    rows_per_day: Mapping[Day, int],
    days_to_check: Collection[Day],
) -> int:
    """Overwrite the scored partitions, retaining any orphaned rows (no new version) in ``days_to_check``."""
    scored_df = align_to_store_schema(
        store,
        score(
            cleaned_df, rules, shards=DayShards.for_session(store.spark, rows_per_day)
        ),
    )
    orphaned_count = 0
    if days_to_check:
        existing_df = store.read(days_to_check)
        # Orphaned rows are rare, so anti-join on keys alone before shuffling full rows.
        orphaned_keys_df = existing_df.select(STORE_KEY).join(
            cleaned_df.filter(has_event_time() & day_partition_filter(days_to_check)),
            STORE_KEY,
            "left_anti",
        )
        if orphaned_count := orphaned_keys_df.count():
            orphaned_df = existing_df.join(orphaned_keys_df, STORE_KEY, "left_semi")
            scored_df = scored_df.select(store.schema.names).unionByName(
                orphaned_df.hint("rebalance", "date_partition")
            )
    with session_settings(store.spark, SMALL_SPLIT_SETTINGS):
        return store.replace_days_as_arranged(scored_df, rows_per_day) - orphaned_count


def _compute_counts_and_checksums(df: DataFrame) -> tuple[Counter[Day], dict[Day, int]]:
    """Return the row count and an order-independent checksum of transaction IDs for each day."""
    day_stats = (
        df.groupBy(format_day())
        .agg(F.count("*"), bit_xor(xxhash64("transaction_id")))
        .collect()
    )
    return Counter({day: count for day, count, _ in day_stats}), {
        day: checksum for day, _, checksum in day_stats
    }
