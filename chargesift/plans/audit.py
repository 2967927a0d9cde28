"""Reconcile the scored store against the cleaned store to find stale partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chargesift.operators.cleaning import has_event_time
from chargesift.plans.stages import Stores
from chargesift.schemas import STORE_KEY, TRANSACTION_FIELDS
from chargesift.sources.day_store import (
    Day,
    collect_distinct_days,
    day_partition_filter,
)

# xxhash64 skips nulls, so include a null indicator for each field.
_FINGERPRINT_SQL = (
    f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in TRANSACTION_FIELDS)})"
)


def compare_stores(stores: Stores) -> DataFrame:
    """Count the rows per day whose score is current, missing, outdated or orphaned (no cleaned row).

    Rows are compared by a 64-bit fingerprint, so only the fingerprint and key are shuffled. Partitions
    that exist in only one store skip the join and are counted directly from the scan.
    """
    cleaned_df = (
        stores.cleaned.read()
        .filter(has_event_time())
        .selectExpr(*STORE_KEY, f"{_FINGERPRINT_SQL} AS cleaned")
    )
    scored_df = stores.scored.read().selectExpr(
        *STORE_KEY, f"{_FINGERPRINT_SQL} AS scored"
    )
    in_both_stores = day_partition_filter(stores.cleaned.days() & stores.scored.days())
    return (
        cleaned_df.filter(in_both_stores)
        .join(scored_df.filter(in_both_stores), STORE_KEY, "full")
        .unionByName(cleaned_df.filter(~in_both_stores), allowMissingColumns=True)
        .unionByName(scored_df.filter(~in_both_stores), allowMissingColumns=True)
        .groupBy("date_partition")
        .agg(
            expr("count_if(cleaned = scored) AS current_rows"),
            expr("count_if(scored IS NULL) AS unscored_rows"),
            expr("count_if(cleaned <> scored) AS outdated_rows"),
            expr("count_if(cleaned IS NULL) AS orphaned_rows"),
        )
        .withColumn("is_stale", expr("unscored_rows + outdated_rows > 0"))
    )


def stale_days(stores: Stores) -> set[Day]:
    """Return the days with missing or outdated scores."""
    return collect_distinct_days(compare_stores(stores).filter("is_stale"))
