"""Run NumPy kernels over columns of text in Spark's Python workers, within bounded memory."""

import io
import zipfile
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chargesift.llm.ragged import find_run_offsets
from chargesift.scratch import create_scratch_dir
from chargesift.sources import files

# Kernels need some tens of bytes per byte of text, and are fastest while their arrays stay in cache.
CHUNK_SIZE = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Let the workers import this library, and keep their batches small unless the session says otherwise."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")
    # A library that isn't a folder came as an archive, which Spark has handed out already.
    if spark.sparkContext not in _prepared_contexts and _PACKAGE_DIR.is_dir():
        spark.sparkContext.addPyFile(_archive_package(spark))
        _prepared_contexts.add(spark.sparkContext)


def split_into_chunks(column: pa.Array, size: int = CHUNK_SIZE) -> list[slice]:
    """Cut a column of texts or lists into runs of whole rows with about ``size`` bytes or items each."""
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    ends = np.cumsum(length(column).fill_null(0).to_numpy(), dtype=np.int64)
    return [
        slice(start, end)
        for start, end in pairwise(find_run_offsets(ends // size).tolist())
    ]


def make_arrow_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    result_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Callable[..., Column]:
    """A function of Columns that applies ``kernel`` to their Arrow arrays, in :func:`chunks` of the first."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def in_chunks(*columns):
        parts = [
            kernel(*(column[rows] for column in columns))
            for rows in split_into_chunks(columns[0], chunk_size)
        ]
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(part.cast(arrow_type) for part in parts)]
        )

    in_chunks.__name__ = getattr(kernel, "func", kernel).__name__.lstrip("_")
    return arrow_udf(in_chunks, spark_type)


def _archive_package(spark: SparkSession) -> str:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as members:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            members.write(source, source.relative_to(_PACKAGE_DIR.parent))
    location = files.qualify_path(
        spark, f"{create_scratch_dir(spark, 'code')}/{_PACKAGE_DIR.name}-workers.zip"
    )
    files.write_bytes(spark, location, archive.getvalue())
    return location
