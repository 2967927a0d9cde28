"""Exact substring deduplication: remove every byte covered by a long substring that repeats in the corpus.

A suffix array over every byte would shuffle hundreds of times the corpus size, so it is built over a sample
of suffixes that still detects every repeat:

1. *Anchors* are the minimizers of the text, about six per window, and split it into *phrases*. They depend
   only on nearby bytes, so equal windows have their first anchor at the same offset, followed by the same
   phrases for a length that is known in advance.
2. Prefix doubling over the phrases ranks the suffixes at all anchors up to that length. If a suffix is
   unique, so are its windows; any other window can only match windows of the same rank.
3. The windows of each rank are compared byte for byte, which finds the exact boundaries of every repeat and
   eliminates false positives from hash collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substring,
    when,
)

from chargesift.llm.corpus import (
    apply_with_isolated_columns,
    text_digest,
    text_or_empty,
    with_struct_fields,
)
from chargesift.llm.prefix_doubling import find_shared_prefixes
from chargesift.llm.ragged import (
    Ragged,
    hash_ngrams,
    dictionary_encode,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    build_struct_array,
)
from chargesift.llm.workers import split_into_chunks, make_arrow_udf, prepare_workers
from chargesift.scratch import materialize, materialize_and_count, release

# An anchor represents ``windows`` consecutive windows from byte ``start`` and is located at ``start + lead``.
_ANCHOR_SCHEMA = "text_id bigint, start int, windows int, lead int, threshold int, rank bigint, uses bigint"
_SEGMENT_SCHEMA = "text_id bigint, start int, lead int, rank bigint, content binary"
# Consecutive windows that are repeated (sign 1), or that are excluded from such a run (sign -1).
_RUN_SCHEMA = "text_id bigint, start int, windows int, sign int"
_SEGMENT_BATCH_SIZE = 10_000
_SAMPLING_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class SamplingConfig:
    """Suffix sampling parameters for windows of ``length`` bytes."""

    length: int

    @property
    def gram(self) -> int:
        """The size in bytes of the n-gram hashed at each position."""
        return max(self.length // 12, 1)

    @property
    def choices(self) -> int:
        """The number of positions per minimizer window. The leftmost with the lowest hash is an anchor."""
        return self.length // 3

    @property
    def reach(self) -> int:
        """The distance past a window's first anchor over which the window alone determines its anchors.

        This extends to the first anchor at or beyond that distance.
        """
        return self.length - self.gram - 2 * self.choices + 2


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, max_compared: int = 20_000
) -> DataFrame:
    """Remove from each text all UTF-8 bytes covered by a ``length``-byte substring that also occurs elsewhere.

    Every occurrence is removed, including overlapping ones and repeats within a document. Substrings are
    matched against the original input and never cross documents. Adds ``n_bytes``, ``n_removed``, ``spans``
    (maximal removed byte ranges, end-exclusive), ``kept`` (the remaining bytes) and ``kept_text``, in which
    partially removed characters become U+FFFD.

    Null texts are treated as empty. A duplicate row counts as a second occurrence, so both rows are emptied
    unless they are shorter than ``length``. Document ids aren't used. ``max_compared`` limits how many suffixes
    of one rank are compared in a single task; larger groups are distributed across the cluster, with the same
    result.
    """
    if length < 4:
        raise ValueError("The length must be at least 4 bytes.")
    prepare_workers(docs.sparkSession)
    repeated_windows = _find_repeated_windows(
        docs.select("text"), SamplingConfig(length), max_compared
    )
    result_schema = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, partial(_remove_spans, length=length), result_schema
    )

    def remove_repeats(df: DataFrame) -> DataFrame:
        docs_with_runs = df.withColumn("digest", text_digest()).join(
            repeated_windows, "digest", "left"
        )
        kept_text = make_valid_utf8(col("kept").cast("string"))
        return (
            with_struct_fields(docs_with_runs, remove_spans_udf("text", "runs"))
            .drop("digest", "runs")
            .withColumn("kept_text", kept_text)
        )

    return apply_with_isolated_columns(docs, ["text"], remove_repeats)


def find_anchors(texts: Ragged, sampling: SamplingConfig) -> dict[str, np.ndarray]:
    """Return each anchor's ``row``, windows and phrase hash. Texts must be at least one window long.

    ``threshold`` is the number of phrases that every window of the anchor is guaranteed to contain.
    """
    hashes = hash_ngrams(texts.values, sampling.gram).astype(np.uint64)
    minimizers = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < sampling.choices:
        step = min(width, sampling.choices - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    run_offsets = find_run_offsets(minimizers)
    positions = (minimizers[run_offsets[:-1]] & 0xFFFFFFFF).astype(np.int64)

    text_starts = texts.offsets[:-1]
    text_ends = texts.offsets[1:]
    first_anchors = np.searchsorted(run_offsets, text_starts, side="right") - 1
    last_anchors = (
        np.searchsorted(
            run_offsets, text_ends - sampling.choices - sampling.gram + 1, side="right"
        )
        - 1
    )
    anchor_ids = concat_ranges(first_anchors, last_anchors - first_anchors)
    rows = np.repeat(np.arange(len(texts)), last_anchors - first_anchors)
    window_starts = np.maximum(run_offsets[anchor_ids], text_starts[rows])
    window_counts = (
        np.minimum(run_offsets[anchor_ids + 1], text_ends[rows] - sampling.length + 1)
        - window_starts
    )
    phrase_hashes = (
        np.add.reduceat(hashes * hashes, positions)[anchor_ids]
        + hashes[positions[anchor_ids + 1]]
    )
    return {
        "row": rows,
        "start": window_starts - text_starts[rows],
        "windows": np.maximum(window_counts, 0),
        "lead": positions[anchor_ids] - window_starts,
        "threshold": np.minimum(
            np.searchsorted(positions, positions[anchor_ids] + sampling.reach),
            last_anchors[rows],
        )
        - anchor_ids,
        "rank": phrase_hashes.view(np.int64),
    }


def _find_repeated_windows(
    docs: DataFrame, sampling: SamplingConfig, max_compared: int
) -> DataFrame:
    """Return the ``digest`` and ``runs`` of each text with repeated windows. Duplicate texts are searched once."""
    texts = materialize(
        docs.filter(octet_length("text") >= sampling.length)
        .groupBy(text_digest().alias("digest"))
        .agg(first(text_or_empty()).alias("text"), count("*").alias("text_copies"))
        .select(
            "*",
            octet_length("text").alias("size"),
            monotonically_increasing_id().alias("text_id"),
        ),
        compression="zstd",
    )
    suffixes = texts.select("text_id", "text").mapInArrow(
        partial(_sample_suffixes, sampling=sampling), _ANCHOR_SCHEMA
    )
    # A retried task reads the same files in the same order, so the generated ids are deterministic.
    iteration_dfs = find_shared_prefixes(
        suffixes.withColumn("position", monotonically_increasing_id())
    )
    candidates, n_skewed = materialize_and_count(
        reduce(DataFrame.unionByName, iteration_dfs)
        .filter("settled AND windows > 0")
        .groupBy("text_id", (col("copies") > max_compared).alias("crowded"))
        .agg(collect_list(struct("start", "windows", "lead", "rank")).alias("wanted")),
        "crowded",
    )
    release(*iteration_dfs)

    runs = (
        _extract_segments(candidates.filter("NOT crowded"), texts, sampling.length)
        .repartition("rank")
        .sortWithinPartitions("rank")
        .mapInArrow(
            partial(_compare_segments_by_rank, length=sampling.length), _RUN_SCHEMA
        )
    )
    if n_skewed:
        runs = runs.unionByName(
            _compare_skewed_ranks(candidates.filter("crowded"), texts, sampling.length)
        )
    full_text_run = expr(
        f"array(named_struct('start', 0, 'windows', size - {sampling.length - 1}, 'sign', 1))"
    )
    repeated_windows = materialize(
        runs.groupBy("text_id")
        .agg(collect_list(struct("start", "windows", "sign")).alias("runs"))
        .join(texts.drop("text"), "text_id", "right")
        .select(
            "digest",
            when(col("text_copies") > 1, full_text_run)
            .otherwise(col("runs"))
            .alias("runs"),
        )
        .filter("runs IS NOT NULL")
    )
    release(texts, candidates)
    return repeated_windows


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        anchor_batches = []
        for chunk in split_into_chunks(batch["text"], _SAMPLING_CHUNK_BYTES):
            anchors = find_anchors(Ragged.of_bytes(batch["text"][chunk]), sampling)
            text_ids = batch["text_id"][chunk].take(anchors.pop("row"))
            ranks = anchors.pop("rank")
            int32_columns = {
                name: values.astype(np.int32) for name, values in anchors.items()
            }
            anchor_batches.append(
                pa.record_batch({"text_id": text_ids, **int32_columns, "rank": ranks})
            )
        suffixes = pa.concat_batches(anchor_batches)
        codes, _ = dictionary_encode(suffixes["rank"])
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        yield suffixes.append_column(
            "uses", pa.array(np.bincount(codes)[codes] * is_first)
        )


def _extract_segments(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes covered by the windows of each candidate anchor in the ``wanted`` column."""
    candidates_with_text = candidates.join(texts.select("text_id", "text"), "text_id")
    return candidates_with_text.mapInArrow(
        partial(_slice_segments, length=length), _SEGMENT_SCHEMA
    )


def _slice_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Ragged.of_bytes(batch["text"])
        parent_indices = batch["wanted"].value_parent_indices().to_numpy()
        text_bytes, anchors = texts.values.tobytes(), batch["wanted"].flatten()
        for offset in range(0, len(anchors), _SEGMENT_BATCH_SIZE):
            rows = parent_indices[offset : offset + _SEGMENT_BATCH_SIZE]
            starts, window_counts, leads, ranks = anchors.slice(
                offset, _SEGMENT_BATCH_SIZE
            ).flatten()
            buffer_starts = texts.offsets[rows] + starts.to_numpy()
            buffer_ends = buffer_starts + window_counts.to_numpy() + length - 1
            content = pa.array(
                [
                    text_bytes[start:end]
                    for start, end in zip(buffer_starts.tolist(), buffer_ends.tolist())
                ],
                pa.binary(),
            )
            text_ids = batch["text_id"].take(rows)
            yield pa.record_batch(
                {
                    "text_id": text_ids,
                    "start": starts,
                    "lead": leads,
                    "rank": ranks,
                    "content": content,
                }
            )


def _compare_segments_by_rank(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Compare segments sorted by rank. Each batch's last rank is buffered, as it may continue in the next batch."""
    pending = []
    for batch in filter(len, batches):
        segments = pa.concat_batches([*pending, batch])
        last_rank_start = find_run_offsets(segments["rank"].to_numpy())[-2]
        pending = [segments.slice(last_rank_start)]
        if last_rank_start:
            yield _find_duplicate_runs(segments.slice(0, last_rank_start), length)
    yield from (_find_duplicate_runs(segments, length) for segments in pending)


def _find_duplicate_runs(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of windows that occur more than once in ``segments``."""
    content = Ragged.of_bytes(segments["content"])
    leads = segments["lead"].to_numpy()
    window_counts = content.lengths - length + 1
    codes, _ = dictionary_encode(segments["content"])
    has_duplicate = np.bincount(codes)[codes] > 1
    is_repeated = has_duplicate[:, None] & (
        np.arange(window_counts.max() + 1) < window_counts[:, None]
    )

    # Only ranks with a unique segment still need checking. Equal windows start the same distance before their anchors.
    ranks = segments["rank"].to_numpy()
    unresolved_rows = np.flatnonzero(np.isin(ranks, ranks[~has_duplicate]))
    all_windows = sliding_window_view(content.values, length)
    for distance in range(leads.max() + 1):
        window_offsets = leads[unresolved_rows] - distance
        in_bounds = (window_offsets >= 0) & (
            window_offsets < window_counts[unresolved_rows]
        )
        rows = unresolved_rows[in_bounds]
        window_offsets = window_offsets[in_bounds]
        substrings = Ragged(
            all_windows[content.offsets[rows] + window_offsets].ravel(),
            np.arange(len(rows) + 1) * length,
        )
        codes, _ = dictionary_encode(substrings.to_binary_array())
        is_repeated[rows, window_offsets] |= np.bincount(codes)[codes] > 1

    boundaries = np.flatnonzero(np.diff(is_repeated.ravel(), prepend=False))
    rows, window_offsets = np.divmod(boundaries[::2], is_repeated.shape[1])
    return pa.record_batch(
        {
            "text_id": segments["text_id"].take(rows),
            "start": (segments["start"].to_numpy()[rows] + window_offsets).astype(
                np.int32
            ),
            "windows": (boundaries[1::2] - boundaries[::2]).astype(np.int32),
            "sign": np.ones(len(rows), np.int32),
        }
    )


def _compare_skewed_ranks(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Handle ranks too large for one task: emit all their windows, then subtract unique ones found by aggregation."""
    agg_exprs = [
        F.sum("uses").alias("uses"),
        F.min("text_id").alias("text_id"),
        F.min("start").alias("start"),
    ]
    unique_windows = (
        _extract_segments(candidates, texts, length)
        .withColumn("uses", lit(1))
        .groupBy("content")
        .agg(*agg_exprs)
        .withColumn("step", explode(sequence(lit(0), F.length("content") - length)))
        .withColumn("start", col("start") + col("step"))
        .groupBy(substring("content", col("step") + 1, length))
        .agg(*agg_exprs)
        .filter("uses = 1")
        .selectExpr("text_id", "start", "1 AS windows", "-1 AS sign")
    )
    candidate_runs = candidates.select("text_id", inline("wanted")).selectExpr(
        "text_id", "start", "windows", "1 AS sign"
    )
    return candidate_runs.unionByName(unique_windows)


def _merge_covered_spans(
    rows: np.ndarray, runs: pa.StructArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each maximal span covered by repeated windows.

    The row index is packed into the high 32 bits of each position, so one sweep handles all rows independently.
    """
    starts, window_counts, signs = (field.to_numpy() for field in runs.flatten())
    starts = (rows.astype(np.int64) << 32) + starts
    boundaries, inverse_indices = np.unique(
        np.concatenate([starts, starts + window_counts]), return_inverse=True
    )
    covered_indices = np.flatnonzero(
        np.cumsum(np.bincount(inverse_indices, np.concatenate([signs, -signs]))) > 0
    )
    span_starts = boundaries[covered_indices]
    span_ends = boundaries[covered_indices + 1] + length - 1
    has_gap = np.ones(len(span_starts) + 1, bool)
    has_gap[1:-1] = span_starts[1:] > span_ends[:-1]
    span_starts = span_starts[has_gap[:-1]]
    span_ends = span_ends[has_gap[1:]]
    return span_starts >> 32, span_starts & 0xFFFFFFFF, span_ends & 0xFFFFFFFF


def _remove_spans(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    text_bytes = Ragged.of_bytes(texts)
    parent_indices = np.repeat(
        np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy()
    )
    rows, starts, ends = _merge_covered_spans(parent_indices, runs.flatten(), length)
    boundaries = (
        np.column_stack([starts, ends]) + text_bytes.offsets[rows, None]
    ).ravel()
    interval_lengths = np.diff(boundaries, prepend=0, append=len(text_bytes.values))
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    remaining_bytes = text_bytes.values[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ]
    return build_struct_array(
        n_bytes=text_bytes.lengths,
        n_removed=n_removed,
        spans=build_list_array(
            rows, build_struct_array(start=starts, end=ends), len(texts)
        ),
        kept=Ragged(
            remaining_bytes, text_bytes.offsets - lengths_to_offsets(n_removed)
        ).to_binary_array(),
    )
