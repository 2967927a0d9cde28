"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from chargesift.llm.corpus import text_or_empty
from chargesift.llm.gray_index import PAGE_SIZE, find_spanning_edges
from chargesift.llm.ragged import (
    WHITESPACE,
    Ragged,
    Words,
    build_normalization_table,
    lengths_to_offsets,
    concat_ranges,
)
from chargesift.llm.workers import make_arrow_udf
from chargesift.operators.components import connected_components
from chargesift.operators.skew import attach
from chargesift.scratch import materialize, materialize_and_count, release

SEED = 42

_NORMALIZATION_TABLE = build_normalization_table(WHITESPACE, lower_case=True)
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest
    ``doc_id`` in the row's connected component, including its own, and is null only if all of them are null.
    Texts without words, including nulls, have fingerprint 0 and are matched like any other.
    Rows are matched on text alone, never on a duplicate id.
    """
    fingerprinted, num_rows = materialize_and_count(
        with_fingerprint(docs, shingle_words).select("doc_id", "fingerprint")
    )
    min_ids = _find_component_minimums(
        fingerprinted, num_rows, "doc_id", max_distance, page_size
    )
    return fingerprinted.join(min_ids, "fingerprint").select(
        "doc_id", "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` cluster, with all its columns unchanged.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken by a hash of the text, then
    a hash of the other columns, so exact duplicates are also reduced to one row.
    """
    key_exprs = {
        "no_id": isnull("doc_id"),
        "id": zeroifnull("doc_id"),
        "text_hash": xxhash64(text_or_empty()),
    }
    key_columns = [column.alias(name) for name, column in key_exprs.items()]
    fingerprinted = with_fingerprint(docs, shingle_words).select(
        struct(*key_columns).alias("identity"), "fingerprint"
    )
    fingerprinted, num_rows = materialize_and_count(fingerprinted)
    representatives = _find_component_minimums(
        fingerprinted, num_rows, "identity", max_distance, PAGE_SIZE
    ).filter("own = first")
    release(fingerprinted)
    # Exact deduplication and the semi join with the representatives share one shuffle.
    return (
        docs.select(*key_columns, struct("*").alias("row"))
        .groupBy(*key_exprs)
        .agg(
            min_by("row", xxhash64(to_json(col("row").dropFields("text")))).alias("row")
        )
        .join(representatives.select("first.*"), list(key_exprs), "left_semi")
        .select("row.*")
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add the SimHash of each text as ``fingerprint``. See :func:`fingerprints`."""
    kernel = partial(fingerprints, shingle_words=shingle_words)
    return docs.withColumn(
        "fingerprint", make_arrow_udf(docs.sparkSession, kernel, "bigint")("text")
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its shingles.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with spaces. Every occurrence
    of a shingle is counted. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    tokenized = Words.split(Ragged.of_bytes(texts).translate(_NORMALIZATION_TABLE))
    shingle_counts = np.maximum(
        tokenized.counts - shingle_words + 1, np.minimum(tokenized.counts, 1)
    )
    start_words = concat_ranges(tokenized.first_word[:-1], shingle_counts)
    end_words = start_words + np.repeat(
        np.minimum(tokenized.counts, shingle_words), shingle_counts
    )
    data = tokenized.words.values.tobytes()
    starts = tokenized.words.offsets[start_words]
    ends = tokenized.words.offsets[end_words] - 1
    hashes = [
        xxh64_intdigest(data[start:end], SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    majority_bits = (
        2
        * _count_set_bits(
            Ragged(np.array(hashes, np.uint64), lengths_to_offsets(shingle_counts))
        )
        > shingle_counts[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _count_set_bits(hashes: Ragged) -> np.ndarray:
    """Count how often each bit is set per row. Each 64-bit sum packs eight one-byte counters, for up to 255 hashes."""
    block_offsets = np.union1d(hashes.offsets, np.arange(0, len(hashes.values), 255))
    lanes = [
        Ragged(hashes.values >> bit & _LOW_BIT_OF_EACH_BYTE, block_offsets).sums(
            np.uint64
        )
        for bit in range(8)
    ]
    block_counts = np.stack(
        [lane.astype("<u8").view(np.uint8) for lane in lanes], axis=1
    ).reshape(-1, 64)
    running_counts = np.concatenate(
        [np.zeros((1, 64), np.int64), np.cumsum(block_counts, axis=0, dtype=np.int64)]
    )
    return np.diff(
        running_counts[np.searchsorted(block_offsets, hashes.offsets)], axis=0
    )


def _find_component_minimums(
    fingerprinted: DataFrame,
    num_rows: int,
    column: str,
    max_distance: int,
    page_size: int,
) -> DataFrame:
    """For each ``fingerprint``, return the minimum of ``column`` over its rows (``own``) and its component (``first``)."""
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(column).alias("own"))
    )
    edges = find_spanning_edges(nodes, num_rows, max_distance, page_size)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    component_minimums = (
        nodes.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("own").alias("first"))
    )
    connected_nodes = attach(components, component_minimums, ["component"])
    result = nodes.join(connected_nodes, "fingerprint", "left")
    result = materialize(
        result.select("fingerprint", "own", coalesce("first", "own").alias("first"))
    )
    release(nodes, edges)
    return result
