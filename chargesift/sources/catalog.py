"""Read and register catalog tables for SQL jobs and users."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargesift.schemas import TRANSACTION_FIELDS
from chargesift.sources import files
from chargesift.sources.day_store import DayStore


@dataclass(frozen=True)
class RegisteredTable:
    """A store's catalog table name and the session used to query it."""

    spark: SparkSession
    name: str

    def refresh(self) -> None:
        """Sync the catalog metadata after partitions are added, replaced or removed."""
        self.spark.sql(
            "REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS", args={"table": self.name}
        )

    def unregister(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self.spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": self.name})


def read_raw_table(
    spark: SparkSession, table_name: str, *extra_columns: str
) -> DataFrame:
    """Select the transaction fields and ``extra_columns`` from a catalog table by name, cast to strings."""
    return spark.table(table_name).select(
        [col(name).cast("string") for name in (*TRANSACTION_FIELDS, *extra_columns)]
    )


def register_store(store: DayStore, table_name: str) -> RegisteredTable:
    """Register a store as an external table partitioned by day. Dropping the table keeps the files.

    Registering again only syncs the partitions. Raises ``ValueError`` if the name is in use for another location.
    """
    spark = store.spark
    sql_args = {
        "table": table_name,
        "path": files.qualify_path(store.spark, store.path),
    }
    files.create_dir(spark, store.path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({store.schema.toDDL()}) "
        f"USING parquet PARTITIONED BY ({store.day_column}) LOCATION :path",
        args=sql_args,
    )
    [metadata_json] = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", args=sql_args
    ).first()
    location = json.loads(metadata_json).get("location")
    if not location or files.qualify_path(spark, location) != sql_args["path"]:
        raise ValueError(
            f"The name {table_name} is taken by a table that isn't at {store.path}."
        )
    registered_table = RegisteredTable(spark, table_name)
    registered_table.refresh()
    return registered_table
