"""Find all 64-bit fingerprints within a given Hamming distance, using a hierarchical Gray-order index.

Neighbours in Gray order share most bits, so a run of them can be summarized by a *mask* of the shared
bits and a *pattern* of their values. These bits are factored out into a parent node at each level. The
distance between two nodes can only grow as the search descends, so their subtrees are pruned once it
exceeds the threshold. This is the index of Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce".

To distribute the work, the bits are divided into blocks. Close fingerprints match on some whole blocks,
so each combination of blocks defines a hash *table* in which only members of the same *bucket* need to
be compared. Spark sorts the tables by bucket and Gray rank and splits them into *pages* of bounded size.
A bucket that spans several pages is searched starting from its page-level nodes, so no search loads
more than two pages of fingerprints, regardless of skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from chargesift.llm.ragged import (
    Ragged,
    build_list_array,
    find_run_offsets,
    build_struct_array,
)
from chargesift.llm.workers import make_arrow_udf, prepare_workers
from chargesift.scratch import materialize, release

PAGE_SIZE = 10_000

_TARGET_BUCKET_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 14
_PAGE_SCHEMA = "table bigint, bucket bigint, rank bigint, mask bigint, pattern bigint, fingerprints array<bigint>"


def find_spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as all pairs within ``max_distance`` bits.

    ``num_fingerprints`` is the approximate distinct count of the ``fingerprint`` column. Each search emits
    a spanning forest of its matches, so a dense cluster produces about one edge per member per table.
    """
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    pages = materialize(
        _with_gray_rank(fingerprints.select("fingerprint"))
        .withColumn(
            "table",
            explode(
                lit(build_table_masks(num_fingerprints, max_distance)).cast(
                    "array<bigint>"
                )
            ),
        )
        .withColumn("bucket", col("fingerprint").bitwiseAND(col("table")))
        .orderBy("table", "bucket", "rank")
        .mapInArrow(partial(_split_into_pages, page_size=page_size), _PAGE_SCHEMA)
    )
    search_inputs = pages.select("table", "fingerprints", lit(0).alias("split"))
    search_inputs = search_inputs.unionByName(
        _find_candidate_page_pairs(pages, max_distance)
    )
    kernel = partial(_search_pages, max_distance=max_distance)
    search_udf = make_arrow_udf(
        spark, kernel, "array<struct<high: bigint, low: bigint>>"
    )
    edges = materialize(
        search_inputs.select(inline(search_udf("fingerprints", "table", "split")))
    )
    release(pages)
    return edges


def build_table_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` bits match under at least one.

    Larger inputs use more and wider masks to keep the buckets small.
    """
    key_blocks = 1
    while (
        key_blocks < 4
        and num_fingerprints >> 64 * key_blocks // (key_blocks + max_distance)
        > _TARGET_BUCKET_SIZE
    ):
        key_blocks += 1
    offsets = [
        64 * block // (key_blocks + max_distance)
        for block in range(key_blocks + max_distance + 1)
    ]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(offsets)]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def find_close_pairs(
    masks: np.ndarray,
    patterns: np.ndarray,
    max_distance: int,
    exact_match_mask: int = 0,
    split: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``left < right`` for nodes within ``max_distance`` bits.

    Pairs must not differ on any bit in ``exact_match_mask``. The nodes, ideally sorted in Gray order,
    form the leaves of a binary tree that is searched against itself. If ``split`` is nonzero, only pairs
    with ``left < split <= right`` are considered.
    """
    levels = [(masks, patterns)]
    while len(masks) > 1:
        starts = np.arange(0, len(masks), 2)
        and_bits = np.bitwise_and.reduceat(patterns, starts)
        or_bits = np.bitwise_or.reduceat(patterns, starts)
        masks = np.bitwise_and.reduceat(masks, starts) & ~(and_bits ^ or_bits)
        patterns = and_bits
        levels.append((masks, patterns))
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left, right = stack.pop()
        masks, patterns = levels[level]
        is_candidate = (left < right if level == 0 else left <= right) & (
            right < len(masks)
        )
        if split:
            is_candidate &= (left << level < split) & ((right + 1) << level > split)
        left, right = left[is_candidate], right[is_candidate]
        diff_bits = (patterns[left] ^ patterns[right]) & masks[left] & masks[right]
        is_close = (np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance) & (
            diff_bits & exact_match_mask == 0
        )
        left, right = left[is_close], right[is_close]
        if level == 0:
            yield left, right
            continue
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            left_base, right_base = (
                2 * side[start : start + _PAIR_BATCH_SIZE, None]
                for side in (left, right)
            )
            stack.append(
                (
                    level - 1,
                    (left_base + [0, 0, 1, 1]).ravel(),
                    (right_base + [0, 1, 0, 1]).ravel(),
                )
            )


def _with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add each fingerprint's ``rank`` in the reflected Gray code by XORing every bit with all higher bits."""
    ranked = fingerprints.withColumn("rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return ranked


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into pages of at most ``page_size`` fingerprints.

    The first and last buckets of a slice may continue in other slices, so each gets its own page
    with a non-null ``bucket``.
    """
    for rows in (
        batch.slice(start, page_size)
        for batch in batches
        for start in range(0, len(batch), page_size)
    ):
        tables, buckets, ranks, codes = (
            rows[name].to_numpy() for name in ("table", "bucket", "rank", "fingerprint")
        )
        table_offsets = find_run_offsets(tables)
        page_offsets = np.union1d(
            table_offsets, np.union1d(table_offsets, find_run_offsets(buckets))[[1, -2]]
        )
        starts = page_offsets[:-1]
        and_bits = np.bitwise_and.reduceat(codes, starts)
        or_bits = np.bitwise_or.reduceat(codes, starts)
        yield pa.record_batch(
            {
                "table": tables[starts],
                "bucket": pa.array(
                    buckets[starts], mask=(starts > 0) & (page_offsets[1:] < len(rows))
                ),
                "rank": ranks[starts],
                "mask": ~(and_bits ^ or_bits),
                "pattern": and_bits,
                "fingerprints": Ragged(codes, page_offsets).to_list_array(),
            }
        )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the concatenated fingerprints of each same-bucket page pair that the upper index levels can't prune."""
    kernel = partial(_find_node_pairs, max_distance=max_distance)
    node_pairs_udf = make_arrow_udf(
        pages.sparkSession, kernel, "array<struct<left: bigint, right: bigint>>"
    )
    boundary_pages = pages.filter("bucket IS NOT NULL")
    return (
        boundary_pages.groupBy("table", "bucket")
        .agg(sort_array(collect_list(struct("rank", "mask", "pattern"))).alias("nodes"))
        .filter("size(nodes) > 1")
        .select("table", inline(node_pairs_udf("nodes")))
        .join(
            boundary_pages.selectExpr(
                "`table`", "rank AS left", "fingerprints AS earlier"
            ),
            ["table", "left"],
        )
        .join(
            boundary_pages.selectExpr(
                "`table`", "rank AS right", "fingerprints AS later"
            ),
            ["table", "right"],
        )
        .selectExpr(
            "`table`",
            "concat(earlier, later) AS fingerprints",
            "size(earlier) AS split",
        )
    )


def _find_node_pairs(buckets: pa.Array, max_distance: int) -> pa.Array:
    rank_pairs = []
    for nodes in buckets:
        ranks, masks, patterns = (field.to_numpy() for field in nodes.values.flatten())
        index_pairs = [
            np.zeros((2, 0), np.int64),
            *find_close_pairs(masks, patterns, max_distance),
        ]
        rank_pairs.append(ranks[np.concatenate(index_pairs, axis=1)])
    return _build_pair_lists(rank_pairs, "left", "right")


def _search_pages(
    pages: pa.Array, tables: pa.Array, splits: pa.Array, max_distance: int
) -> pa.Array:
    edges = []
    for page, table_mask, split in zip(pages, tables.to_pylist(), splits.to_pylist()):
        codes = page.values.to_numpy()
        roots = np.arange(len(codes))
        for left, right in find_close_pairs(
            np.full(len(codes), -1), codes, max_distance, table_mask, split
        ):
            roots = _union_components(roots, left, right)
        component_min = codes.copy()
        np.minimum.at(component_min, roots, codes)
        edges.append(
            np.stack([codes, component_min[roots]])[:, codes != component_min[roots]]
        )
    return _build_pair_lists(edges, "high", "low")


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair with union-find and return the root of every element."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_pair_lists(row_pairs: list[np.ndarray], *names: str) -> pa.Array:
    row_ids = np.repeat(
        np.arange(len(row_pairs)), [pairs.shape[1] for pairs in row_pairs]
    )
    return build_list_array(
        row_ids,
        build_struct_array(**dict(zip(names, np.concatenate(row_pairs, axis=1)))),
        len(row_pairs),
    )
