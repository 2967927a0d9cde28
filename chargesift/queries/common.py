"""Input readers, store setup helpers and SQL fragments shared across queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chargesift.operators.scoring import score
from chargesift.plans.stages import Stores, score_into_store
from chargesift.scratch import create_scratch_dir
from chargesift.sources.catalog import RegisteredTable
from chargesift.sources.tables import read_table


def read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded transactions with their fields as strings."""
    return read_table(spark, data_dir, "raw_transactions")


def read_stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned transactions written by previous runs."""
    return read_table(spark, data_dir, "stored_transactions")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored transactions lazily so that Spark can prune unused columns."""
    return score(read_stored_transactions(spark, data_dir))


def create_empty_stores(spark: SparkSession, with_hour: bool = False) -> Stores:
    """Create empty stores in a new scratch directory."""
    return Stores.under(spark, create_scratch_dir(spark, "stores"), with_hour)


def create_stores_with_history(
    spark: SparkSession, data_dir: str, with_scores: bool = True
) -> Stores:
    """Create stores seeded with the stored transactions and, optionally, their scores."""
    stores = create_empty_stores(spark)
    stores.cleaned.replace_days_from_scans([read_stored_transactions(spark, data_dir)])
    if with_scores:
        score_into_store(stores)
    return stores


def generate_unique_table_name(store_name: str) -> str:
    """Generate a table name for a scratch store that is unique across runs."""
    return f"{store_name}_transactions_{uuid4().hex}"


@contextmanager
def unregistering(*tables: RegisteredTable) -> Iterator[None]:
    """Unregister scratch tables from the catalog on exit, since their files are temporary."""
    try:
        yield
    finally:
        for table in tables:
            table.unregister()


STORED_SQL = "SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM stored_transactions"
DATED_SQL = f"SELECT * FROM ({STORED_SQL}) WHERE timestamp IS NOT NULL AND date_partition IS NOT NULL"
EPOCH_SECOND_SQL = "epoch(date_trunc('second', timestamp))::BIGINT"
EXACT_AMOUNT_SQL = "amount::VARCHAR::DECIMAL(28, 6)"


def round_amount_sql(amount_expr: str) -> str:
    """Build SQL that rounds a decimal to two places and casts it to double, treating null as 0."""
    return f"coalesce(round({amount_expr}, 2), 0)::DOUBLE"


def total_sql(where: str = "true", over: str = "") -> str:
    """Build SQL for the rounded sum of amounts, as an aggregate or over a window."""
    return round_amount_sql(
        f"sum({EXACT_AMOUNT_SQL}) FILTER ({where}) {over and f'OVER {over}'}"
    )


def quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL for exact division to two decimal places, rounding half away from zero."""
    scaled_dividend = f"(({dividend}) * 1000000)::HUGEINT"
    return f"(sign({scaled_dividend}) * ((abs({scaled_dividend}) + 5000 * {divisor}) // (10000 * {divisor}))) / 100"
