"""Full and incremental runs of the cleaning job, and compaction of the cleaned store."""

from pyspark.sql import DataFrame, SparkSession

from chargesift.functions.money import total_amount
from chargesift.plans import compaction, runs
from chargesift.queries.common import (
    STORED_SQL,
    create_empty_stores,
    read_raw_transactions,
    read_stored_transactions,
    create_stores_with_history,
    total_sql,
)
from chargesift.queries.ingest import FIELDS_SQL, VALID_ROWS_SQL
from chargesift.schemas import TRANSACTION_FIELDS
from chargesift.sources.catalog import read_raw_table

_RAW_VIEW = "chargesift_raw_transactions"
_FRAGMENTS_PER_DAY = 4


def deduplicate_sql(key: str, *sources: str) -> str:
    """Build SQL that unions the validated ``sources`` and keeps the latest row per ``key``."""
    union_sql = " UNION ALL ".join(
        f"SELECT {FIELDS_SQL}, date_partition FROM ({source})" for source in sources
    )
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["timestamp", *TRANSACTION_FIELDS]
    )
    return f"SELECT * FROM ({union_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def merged_sql(*sources: str) -> str:
    """Build SQL that merges ``sources``, deduplicating by date partition and transaction ID."""
    return deduplicate_sql("date_partition, transaction_id", *sources)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate and deduplicate the registered raw table, and load it into an empty store."""
    read_raw_transactions(spark, data_dir).createOrReplaceTempView(_RAW_VIEW)
    stores = create_empty_stores(spark)
    runs.clean_only(read_raw_table(spark, _RAW_VIEW), stores)
    return stores.cleaned.read()


CLEANED_SQL = deduplicate_sql("transaction_id", VALID_ROWS_SQL)


def merge_cleaned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the uploads and upsert them into a store seeded with historical transactions."""
    stores = create_stores_with_history(spark, data_dir, with_scores=False)
    runs.clean_only(read_raw_transactions(spark, data_dir), stores)
    return stores.cleaned.read()


MERGED_SQL = merged_sql(STORED_SQL, CLEANED_SQL)


def compact_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store as many small files, compact it, and summarize the file layout per date partition."""
    store = create_empty_stores(spark).cleaned
    history = read_stored_transactions(spark, data_dir)
    num_partitions = max(_FRAGMENTS_PER_DAY, len(history.inputFiles()))
    store.replace_days_as_arranged(
        history.repartition(num_partitions, "transaction_id")
    )
    compaction.compact(store)
    return compaction.summarize_file_layout(store, total_amount().alias("total_amount"))


COMPACT_LAYOUT_SQL = f"""
    SELECT date_partition, count(*) AS row_count, ceil(count(*) / 500000)::BIGINT AS file_count,
           {total_sql()} AS total_amount
    FROM stored_transactions GROUP BY ALL"""
