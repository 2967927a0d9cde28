"""Corpus table schemas and shared helpers for enriching, filtering and sampling documents."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    inline,
    lit,
    sha2,
    unhex,
    xxhash64,
)

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return the SHA-256 of :func:`text_or_empty`, for use where carrying the full text is too expensive."""
    return unhex(sha2(text_or_empty(), 256))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names.

    The struct is expanded with a generator so that a downstream filter on a field doesn't recompute it.
    """
    inlined = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(inlined).columns}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, inlined)


def apply_with_isolated_columns(
    df: DataFrame,
    input_cols: Collection[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``operator`` with all columns except ``input_cols`` temporarily renamed to avoid name collisions.

    The original names are restored afterwards. A column added by the operator replaces any original of that name.
    """
    alias_to_name = {
        f"_carried_{i}": name
        for i, name in enumerate(df.columns)
        if name not in input_cols
    }
    temp_names = [
        name if name in input_cols else f"_carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    result_df = operator(df.toDF(*temp_names))
    output_cols = {
        name.lower() for name in result_df.columns if name not in alias_to_name
    }
    result_df = result_df.drop(
        *(alias for alias, name in alias_to_name.items() if name.lower() in output_cols)
    )
    return result_df.toDF(
        *(alias_to_name.get(name, name) for name in result_df.columns)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_documents`` of the (``doc_id``, ``label``) rows in ``labels``.

    Sampling is hash-based and deterministic. The bounded sample is broadcast, so only the sampled texts are
    shuffled. Results are deduplicated by text and label, and rows with a null id or label are dropped.
    """
    valid_labels_df = labels.select("doc_id", "label").dropna().distinct()
    sampled_labels_df = valid_labels_df.orderBy(
        xxhash64("doc_id"), "doc_id", "label"
    ).limit(max_documents)
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    return (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .select("text", "label")
        .distinct()
    )
