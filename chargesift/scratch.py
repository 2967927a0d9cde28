"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from chargesift.session import session_settings
from chargesift.sources import files

SHARED_DIR_CONF = "spark.checkpoint.dir"

_STEP_SETTINGS = {
    # A step's shuffle files are unused once its table is written, so clean them up without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_scratch_dir_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_block")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/chargesift-{label}-{uuid4().hex}"
    fs, path = files.get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    Besides truncating the lineage, this gives downstream plans column pruning and accurate size
    statistics. Otherwise, size estimates multiply with every join in an iterative algorithm.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    with session_settings(spark, _STEP_SETTINGS):
        rows.write.mode("append").parquet(scratch_dir, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _scratch_dir_by_table[materialized_df] = scratch_dir
    return materialized_df


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching the SQL ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(expr(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files behind :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _scratch_dir_by_table.pop(df, None):
            files.discard(df.sparkSession, scratch_dir)


@contextmanager
def releasing(spark: SparkSession) -> Iterator[Callable[[DataFrame], None]]:
    """On exit, delete the tables this thread materialized in the block, so long-running jobs don't leak storage.

    Yields a function that excludes a table from the cleanup.
    """
    token = _scoped_scratch_dirs.set(scratch_dirs := [])
    try:
        yield lambda df: scratch_dirs.remove(_scratch_dir_by_table[df])
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            files.discard(spark, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost cache blocks are recomputed."""
    # ID-heavy rows compress poorly, and compression would account for most of the caching cost.
    with session_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
