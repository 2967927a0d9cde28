"""Read and write the raw zone, which holds unmodified newline-delimited JSON and CSV uploads.

All fields are read as strings and cast during cleaning. An upload is either a file such as ``batch.json``
or, if written by multiple tasks, a directory of that name containing ``part-`` files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    format_string,
    from_csv,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType

from chargesift.schemas import (
    LANDED_SCHEMA,
    RAW_SCHEMA,
    TRANSACTION_FIELDS,
    UPLOAD_PARTITION_COLUMNS,
    build_schema,
)

# Only files whose path contains this substring hold transactions.
TRANSACTION_DIR = "raw/transactions"
FORMATS = ("json", "csv")

_CORRUPT_RECORD_COLUMN = "_broken_line"
_PARSED_SCHEMA = build_schema(RAW_SCHEMA, **{_CORRUPT_RECORD_COLUMN: StringType()})
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_URI_PATTERN = "^[^:/]+:(?://([^/]*))?/(.*)$"
_FORMAT_OPTIONS = {
    "json": {},
    # Quotes are escaped by doubling. Column pruning is disabled because it hides records with the wrong field count.
    "csv": {"header": "true", "escape": '"', "columnPruning": "false"},
}
# Gzip isn't splittable, so keep each file small enough for a single task to read.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "100000"}
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_TASK_MASK = 2**33 - 1


def is_transaction_upload(path: Column) -> Column:
    """Check whether a file path or object key refers to a transaction upload (case-sensitive)."""
    return path.contains(TRANSACTION_DIR)


def upload_key() -> Column:
    """Build the object key of a raw row's source JSON upload."""
    key_template = f"{TRANSACTION_DIR}/year=%s/month=%s/day=%s/batch_%s.json"
    return format_string(key_template, *UPLOAD_PARTITION_COLUMNS, "batch_id")


def write_landed(
    uploads_df: DataFrame, zone_path: str, compressed: bool = False
) -> None:
    """Append rows to the raw zone as JSON, partitioned by upload date. Existing files are unchanged.

    If ``compressed`` is set, files are gzipped. This module's readers decompress them transparently.
    """
    writer = (
        uploads_df.select(LANDED_SCHEMA.names)
        .write.mode("append")
        .partitionBy(*UPLOAD_PARTITION_COLUMNS)
    )
    writer.options(**_GZIP_OPTIONS if compressed else {}).json(
        f"{zone_path}/{TRANSACTION_DIR}", ignoreNullFields=False
    )


def read_landed(reader: DataFrameReader, zone_path: str) -> DataFrame:
    """Read the output of :func:`write_landed`, with string partition columns that support partition pruning."""
    return reader.schema(LANDED_SCHEMA).json(f"{zone_path}/{TRANSACTION_DIR}")


def read_uploads(
    reader: DataFrameReader | DataStreamReader,
    zone_path: str,
    file_format: str,
    with_origin: bool = False,
) -> DataFrame:
    """Read the raw zone's transaction uploads in one format, returning one row per non-blank line.

    Pass ``spark.read`` to read all files, or ``spark.readStream`` to read each file once as it arrives.
    Other files are pruned from the listing and never opened. Malformed lines produce null fields,
    with the raw text in ``bad_line``. ``with_origin`` adds the source ``object_key`` and
    ``bucket_name``, which a run uses to report its input files.
    """
    path = col("_metadata.file_path")
    is_gzipped_part = path.contains("/part-") & path.endswith(f".{file_format}.gz")
    matches_format = (
        path.endswith(f".{file_format}")
        | path.contains(f".{file_format}/part-")
        | is_gzipped_part
    )
    parsed_df = (
        reader.format(file_format)
        .schema(_PARSED_SCHEMA)
        .options(
            **_PERMISSIVE_OPTIONS,
            **_FORMAT_OPTIONS[file_format],
            recursiveFileLookup="true",
        )
        .load(zone_path)
        .filter(is_transaction_upload(path) & matches_format)
    )
    # A plus sign is literal in a file URI, so escape it or url_decode would turn it into a space.
    key = url_decode(
        replace(regexp_extract(path, _URI_PATTERN, 2), lit("+"), lit("%2B"))
    )
    origin_columns = [
        key.alias("object_key"),
        nullif(regexp_extract(path, _URI_PATTERN, 1), lit("")).alias("bucket_name"),
    ]
    return parsed_df.select(
        *_fields_or_bad_line(), *(origin_columns if with_origin else [])
    )


def read_zone(
    reader: DataFrameReader | DataStreamReader,
    zone_path: str,
    formats: Sequence[str] = FORMATS,
    with_origin: bool = False,
) -> DataFrame:
    """Union the results of :func:`read_uploads` for each of ``formats``."""
    return reduce(
        DataFrame.unionByName,
        (read_uploads(reader, zone_path, fmt, with_origin) for fmt in formats),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse transactions from a table or stream of ``object_key``, ``line_no`` and ``line_text``.

    The output matches :func:`read_zone` with ``with_origin``, but ``bucket_name`` is null as the input has no bucket.
    """
    key = col("object_key")
    text = col("line_text")
    is_json = key.endswith(".json")
    is_record = (is_json | key.endswith(".csv") & (col("line_no") != 1)) & text.rlike(
        r"\S"
    )
    parsed_csv = from_csv(
        text, _PARSED_SCHEMA.toDDL(), _PERMISSIVE_OPTIONS | _FORMAT_OPTIONS["csv"]
    )
    parsed_record = when(
        is_json, from_json(text, _PARSED_SCHEMA, _PERMISSIVE_OPTIONS)
    ).otherwise(parsed_csv)
    return (
        lines_df.filter(is_transaction_upload(key) & is_record)
        .select("object_key", inline(array(parsed_record)))
        .select(
            *_fields_or_bad_line(),
            "object_key",
            lit(None).cast("string").alias("bucket_name"),
        )
    )


def _fields_or_bad_line() -> list[Column]:
    is_parsed = col(_CORRUPT_RECORD_COLUMN).isNull()
    # Spark disallows scans that reference only the corrupt record column, so bad_line also references a data field.
    bad_line = when(
        ~is_parsed | col("transaction_id").isNull(), col(_CORRUPT_RECORD_COLUMN)
    )
    return [
        *(when(is_parsed, col(name)).alias(name) for name in TRANSACTION_FIELDS),
        bad_line.alias("bad_line"),
    ]


def restore_uploads(
    lines_df: DataFrame, zone_path: str, formats: Sequence[str] = FORMATS
) -> None:
    """Restore archived transaction upload lines to a raw zone for reprocessing.

    ``lines_df`` has ``object_key``, ``line_no`` and ``line_text``. Uploads of the same format are
    restored together, one file per task. This avoids a shuffle, writes large uploads in
    parallel and combines small ones. Each CSV file starts with a single header.
    """
    key = col("object_key")
    text = col("line_text")
    for file_format in formats:
        matching_df = lines_df.filter(
            is_transaction_upload(key) & key.endswith(f".{file_format}")
        )
        if file_format == "csv":
            is_first_row = (
                monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) == 0
            )
            header = when(is_first_row, ",".join(TRANSACTION_FIELDS))
            output_df = matching_df.filter("line_no <> 1").select(
                concat_ws("\n", header, text)
            )
        else:
            output_df = matching_df.select(text)
        output_path = f"{zone_path}/{TRANSACTION_DIR}/restored.{file_format}"
        output_df.write.option("maxRecordsPerFile", 0).text(output_path)
