"""Helpers for building small test inputs and comparing results. All transactions are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargesift.operators.cleaning import cast_fields
from chargesift.schemas import INPUT_TABLE_SCHEMAS, RAW_SCHEMA


def make_raw_row(
    transaction_id,
    timestamp="2026-03-15T10:00:00",
    amount="10.00",
    user_id="u1",
    **overrides,
):
    """Build a raw row, using defaults for any unspecified fields."""
    defaults = {
        "currency": "USD",
        "merchant": "Kiosk",
        "transaction_country": "US",
        "user_home_country": "US",
    }
    core_fields = {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "timestamp": timestamp,
        "amount": amount,
    }
    return dict.fromkeys(RAW_SCHEMA.names) | defaults | core_fields | overrides


def make_df(spark, rows, schema=RAW_SCHEMA):
    """Create a DataFrame from dicts or tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def make_cleaned_df(spark, rows):
    """Create a DataFrame from raw rows, cast to the cleaned store's schema."""
    return cast_fields(make_df(spark, rows))


def write_lines(path: Path, lines):
    """Write lines to a text file, serializing dicts as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(
            json.dumps(line) if isinstance(line, dict) else line for line in lines
        ),
        "utf-8",
    )


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps as naive UTC."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples, with timestamps as naive UTC."""
    return [tuple(row.values()) for row in records(df)]


def collect_by_id(df, column):
    """Collect one column into a dict keyed by transaction ID, asserting that the IDs are unique."""
    pairs = collect_tuples(df.select("transaction_id", column))
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def assert_same_rows(actual, expected, in_order=False):
    """Assert that two lists of tuples match within float tolerance, ignoring order unless ``in_order`` is set."""

    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    if not in_order:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(value, rel=1e-10) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == tuple(approx_row)


def auc(rows, score_column, label_column="is_fraud_label"):
    """Compute ROC AUC by comparing the scores of every fraud/legitimate pair of rows."""
    positives, negatives = (
        [row[score_column] or 0 for row in rows if row[label_column] is label]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def run_sql(data_dir, sql):
    """Run SQL in DuckDB over the input tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_data_files(store):
    """Return the bytes of each Parquet file in a store, keyed by relative path."""
    root = Path(store.path)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*.parquet")
    }


def read_partition_files(store, day):
    """Return the entries of :func:`read_data_files` for one date partition."""
    return {
        name: content
        for name, content in read_data_files(store).items()
        if f"={day}/" in name
    }


def run_reports(stores, *columns):
    """Collect the given columns of the run reports, oldest first."""
    return collect_tuples(
        stores.cleaned.spark.read.parquet(stores.run_reports)
        .orderBy("ended_at")
        .select(*columns)
    )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
