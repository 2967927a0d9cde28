"""Unpartitioned Parquet tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chargesift.schemas import INPUT_TABLE_SCHEMAS
from chargesift.sources import files


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<table_name>.parquet`` with its predefined schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return it. Fails without overwriting if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_to_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to a table, creating it if needed, and return the full table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by :func:`append_to_table`, or return an empty DataFrame if it doesn't exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.list_dir(spark, path)
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, Any], schema: StructType
) -> DataFrame:
    """Create a single-row DataFrame from literals, so it is written as one file and needs no Python worker."""
    columns = [
        lit(values[field.name]).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.range(1, numPartitions=1).select(columns)
