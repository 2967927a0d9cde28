"""Detect benchmark contamination: documents that contain benchmark passages, even with small edits.

Text is case-folded, and each run of non-alphanumeric characters is collapsed to one space. Benchmark items
are split into overlapping *probes*. By the q-gram lemma, a probe of ``n`` characters that occurs with ``k``
edits shares at least ``n + 1 - q * (k + 1)`` q-grams with the text, on at most ``k + 1`` adjacent
diagonals. Shared q-grams are therefore counted in overlapping bands of diagonals, as in Rasmussen et al.,
"Efficient q-Gram Filters for Finding All epsilon-Matches over a Given Length", and only the bands that
reach this threshold are aligned. The filter has no false negatives.

The probes are broadcast in blocks of bounded size, and the corpus is scanned once per block and never
shuffled.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, concat, explode, expr, struct

from chargesift.llm.corpus import apply_with_isolated_columns, with_struct_fields
from chargesift.llm.ragged import (
    SPACE,
    Ragged,
    Words,
    hash_ngrams,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    build_struct_array,
)
from chargesift.llm.workers import make_arrow_udf
from chargesift.scratch import materialize, release

_MATCHES_SCHEMA = "array<struct<item_id: bigint, start: bigint, end: bigint, n_probes: bigint, fewest_edits: bigint>>"
_HITS_AT_ONCE = 1 << 21
_ALIGNMENT_BATCH_SIZE = 1 << 12
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings that define a benchmark leak.

    Any ``probe_chars + stride - 1`` consecutive characters of an item contain a full probe (79 by default,
    about 13 words). An item shorter than ``probe_chars`` is a single probe. Items shorter than ``min_chars``,
    such as "yes", are not evidence of a leak and are skipped. ``edit_rate`` is the maximum edit distance as
    a fraction of probe length. ``gram_chars`` and ``block_probes`` (about 1 KB per probe) affect only speed
    and memory.
    """

    probe_chars: int = 64
    stride: int = 16
    min_chars: int = 32
    edit_rate: float = 0.1
    gram_chars: int = 8
    block_probes: int = 50_000

    def __post_init__(self):
        if self.shared_grams(np.arange(self.min_chars, self.probe_chars + 1)).min() < 1:
            raise ValueError(
                "With q-grams this long, so many edits could leave none intact."
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each probe length."""
        return lengths + 1 - self.gram_chars * (self.edit_budget(lengths) + 1)


STANDARD_MATCH_CONFIG = MatchConfig()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = STANDARD_MATCH_CONFIG
) -> DataFrame:
    """Return one row per ``doc_id`` and matching ``item_id`` from ``benchmark`` (``item_id``, ``text``).

    ``start`` and ``end`` are the code point offsets spanning the matched words. ``n_probes`` is the number of
    distinct probes matched, and ``fewest_edits`` is their minimum edit distance. Clean documents, including
    null and empty texts, yield no rows, as does an empty benchmark. Duplicate rows in either input count
    once, and null ids are reported as null.
    """
    matched_df = with_matches(docs.select("doc_id", "text"), benchmark, matching)
    item_matches = F.filter(
        "matches", lambda match: match.item_id.eqNullSafe(col("found.item_id"))
    )
    return (
        matched_df.selectExpr("doc_id", "matches", "explode(matches) AS found")
        .groupBy("doc_id", "found.item_id")
        .agg(
            F.min("found.start").alias("start"),
            F.max("found.end").alias("end"),
            F.max(
                aggregate(
                    item_matches, expr("0L"), lambda acc, match: acc + match.n_probes
                )
            ).alias("n_probes"),
            F.min("found.fewest_edits").alias("fewest_edits"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = STANDARD_MATCH_CONFIG
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` passage, leaving all columns unchanged."""
    return apply_with_isolated_columns(
        docs,
        ["text"],
        lambda df: with_matches(df, benchmark, matching)
        .filter("size(matches) = 0")
        .drop("matches"),
    )


def with_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = STANDARD_MATCH_CONFIG
) -> DataFrame:
    """Add a ``matches`` array with one entry per matched item. An item spanning two probe blocks can appear twice."""
    spark = docs.sparkSession
    matched_df = previous_df = docs.withColumn("matches", array().cast(_MATCHES_SCHEMA))
    broadcast_index = None
    for block in batched(
        _build_probe_table(benchmark, matching).toLocalIterator(), matching.block_probes
    ):
        # Materialize the previous block's results first so only one block is in memory at a time.
        if broadcast_index:
            matched_df = materialize(matched_df)
            release(previous_df)
            broadcast_index.destroy()
            previous_df = matched_df
        broadcast_index = spark.sparkContext.broadcast(
            ProbeIndex(*zip(*block), matching)
        )
        block_matches = make_arrow_udf(
            spark,
            partial(_match_probes, shared=broadcast_index),
            _MATCHES_SCHEMA,
            _CHUNK_BYTES,
        )("text")
        matched_df = with_struct_fields(
            matched_df, struct(concat("matches", block_matches).alias("matches"))
        )
    return matched_df


class ProbeIndex:
    """Inverted index of q-gram hashes for a block of probes. Collisions only inflate counts, so no match is missed."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        probes: Sequence[str],
        matching: MatchConfig,
    ):
        self.matching = matching
        encoded_ids = pa.array(item_ids, pa.int64()).dictionary_encode(
            null_encoding="encode"
        )
        self.items = encoded_ids.indices.to_numpy()
        self.item_ids = encoded_ids.dictionary
        self.probes = Ragged.of_code_points(pa.array(probes))
        self.lengths = self.probes.lengths
        self.budgets, self.bounds = matching.edit_budget(
            self.lengths
        ), matching.shared_grams(self.lengths)
        self.max_edits = int(self.budgets.max())
        # A band spans two adjacent cells of diagonals, so any max_edits + 1 consecutive diagonals fit in one band.
        self.cell_bits = self.max_edits.bit_length()
        self.band_width = (2 << self.cell_bits) + 2 * self.max_edits

        counts = self.lengths - matching.gram_chars + 1
        hashes = hash_ngrams(self.probes.values, matching.gram_chars)[
            concat_ranges(self.probes.offsets[:-1], counts)
        ]
        self.slot_shift = 32 - min(len(np.unique(hashes)).bit_length() + 5, 22)
        slots = hashes >> self.slot_shift
        # Adding a text position to a posting gives the probe id in the high 32 bits and the diagonal in the low 32.
        postings = (
            (np.repeat(np.arange(len(counts)), counts) << 32)
            + matching.probe_chars
            - concat_ranges(0, counts)
        )
        self.postings = postings[np.argsort(slots, kind="stable")]
        self.slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << 32 - self.slot_shift)
        ).astype(np.int32)
        self.slot_used = np.diff(self.slot_offsets) > 0

    def occurrences(self, text: np.ndarray) -> np.ndarray:
        """Return (probe id, end offset in ``text``, edit distance) for every occurrence within the edit budget."""
        matches = [np.zeros((0, 3), np.int64)]
        for bands in self._promising_bands(text):
            for start in range(0, len(bands), _ALIGNMENT_BATCH_SIZE):
                matches.append(
                    self._align(text, bands[start : start + _ALIGNMENT_BATCH_SIZE])
                )
        return np.concatenate(matches)

    def _promising_bands(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate bands that meet their probe's q-gram threshold, packed as probe id and lowest diagonal."""
        slots = hash_ngrams(text, self.matching.gram_chars) >> self.slot_shift
        positions = np.flatnonzero(self.slot_used.take(slots))
        slots = slots[positions].astype(np.int64)
        posting_starts = self.slot_offsets[slots]
        counts = self.slot_offsets[slots + 1] - posting_starts
        # Repetitive text can produce many q-gram hits, so count them in chunks that overlap by the max match length.
        hit_offsets = lengths_to_offsets(counts)
        chunk_offsets = np.unique(
            np.searchsorted(
                hit_offsets,
                [*range(0, hit_offsets[-1], _HITS_AT_ONCE), hit_offsets[-1]],
            )
        )
        min_hits = int(self.bounds.min())
        overlap = self.matching.probe_chars + self.max_edits
        for start, end in zip(chunk_offsets, chunk_offsets[1:] + overlap):
            hits = self.postings[
                concat_ranges(posting_starts[start:end], counts[start:end])
            ]
            hits += np.repeat(positions[start:end], counts[start:end])
            cells = np.sort(hits >> self.cell_bits)
            end_cells = cells[min_hits - 1 :]
            start_cells = np.unique(
                cells[np.flatnonzero(end_cells - cells[: len(end_cells)] <= 1)]
            )
            band_hit_counts = np.searchsorted(cells, start_cells + 2) - np.searchsorted(
                cells, start_cells
            )
            bands = start_cells << self.cell_bits
            yield bands[band_hit_counts >= self.bounds[bands >> 32]]

    def _align(self, text: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Align full probes to substrings of the text by banded edit distance, one DP row at a time for all bands."""
        probe_ids = bands >> 32
        window_starts = (
            (bands & 0xFFFFFFFF) - self.matching.probe_chars - self.max_edits
        )
        window_offsets = np.arange(self.matching.probe_chars + self.band_width)
        windows = text.take(window_starts + window_offsets[:, None], mode="clip")
        costs = np.zeros((self.band_width, len(bands)), np.int16)
        matches = []
        for row in range(self.matching.probe_chars):
            expected_chars = self.probes.values.take(
                self.probes.offsets[probe_ids] + row, mode="clip"
            )
            deletion_costs = costs[1:] + 1
            costs += windows[row : row + self.band_width] != expected_chars
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for n_insertions in (1 << bit for bit in range(self.cell_bits)):
                np.minimum(
                    costs[n_insertions:],
                    costs[:-n_insertions] + n_insertions,
                    out=costs[n_insertions:],
                )
            min_costs = costs.min(axis=0)
            within_budget = min_costs <= self.budgets[probe_ids]
            matched_idx = np.flatnonzero(
                within_budget & (self.lengths[probe_ids] == row + 1)
            )
            ends = (
                window_starts[matched_idx]
                + costs[:, matched_idx].argmin(axis=0)
                + row
                + 1
            )
            matches.append(
                np.column_stack([probe_ids[matched_idx], ends, min_costs[matched_idx]])
            )
            if 2 * np.count_nonzero(within_budget) < len(within_budget):
                probe_ids = probe_ids[within_budget]
                window_starts = window_starts[within_budget]
                windows = windows.compress(within_budget, axis=1)
                costs = costs.compress(within_budget, axis=1)
                if not len(probe_ids):
                    break
        return np.concatenate(matches)


def normalize_texts(texts: pa.Array) -> Ragged:
    """Return case-folded code points, replacing any that is not a letter, digit or mark with a space."""
    code_points = Ragged.of_code_points(texts)
    return Ragged(
        _build_normalization_table().take(code_points.values), code_points.offsets
    )


@cache
def _build_normalization_table() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    # Higher Unicode planes hold ideographs and private-use characters, which are left unchanged.
    table[:0x20000] = [
        ord(char.casefold()[0]) if unicodedata.category(char)[0] in "LNM" else SPACE
        for char in map(chr, range(0x20000))
    ]
    return table


def _extract_probes(texts: pa.Array, matching: MatchConfig) -> pa.Array:
    def split_into_probes(item: str) -> list[str]:
        last_start = max(len(item) - matching.probe_chars, 0)
        starts = (
            [*range(0, last_start, matching.stride), last_start]
            if len(item) >= matching.min_chars
            else []
        )
        return [item[start : start + matching.probe_chars] for start in starts]

    return pa.array(
        [
            split_into_probes(row.decode("utf-32-le")[:-1])
            for row in Words.split(normalize_texts(texts)).texts.to_bytes()
        ]
    )


def _build_probe_table(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    probes_udf = make_arrow_udf(
        benchmark.sparkSession,
        partial(_extract_probes, matching=matching),
        "array<string>",
    )
    return materialize(
        benchmark.select(
            "item_id", explode(probes_udf("text")).alias("probe")
        ).distinct()
    )


def _match_probes(texts: pa.Array, shared: Broadcast) -> pa.Array:
    index = shared.value
    normalized = normalize_texts(texts)
    tokenized = Words.split(normalized)
    # Zero-pad each text so that no band spans two texts.
    padding = [0] * index.band_width
    padded = tokenized.texts.framed(padding, padding)
    probe_ids, ends, edit_distances = index.occurrences(padded.values).T
    if not len(probe_ids):
        return pa.array([[]] * len(texts))
    rows = (
        np.searchsorted(
            padded.offsets, ends - index.lengths[probe_ids] // 2, side="right"
        )
        - 1
    )

    # Map offsets in the padded buffer to word indices, then to offsets in the original text.
    ends = ends - (2 * rows + 1) * len(padding)
    word_indices = (
        np.searchsorted(
            tokenized.words.offsets,
            [ends - index.lengths[probe_ids] + 1, ends - 1],
            side="right",
        )
        - 1
    )
    first_words, last_words = np.clip(
        word_indices, tokenized.first_word[rows], tokenized.first_word[rows + 1] - 1
    )
    space_prefixed = normalized.framed(before=[SPACE])
    word_starts = np.flatnonzero(
        (space_prefixed.values[:-1] == SPACE) & (space_prefixed.values[1:] != SPACE)
    )
    starts = word_starts[first_words] - space_prefixed.offsets[rows]
    ends = (
        word_starts[last_words]
        + tokenized.words.lengths[last_words]
        - 1
        - space_prefixed.offsets[rows]
    )

    row_item_keys = rows * len(index.item_ids) + index.items[probe_ids]
    order = np.lexsort([probe_ids, row_item_keys])
    group_offsets = find_run_offsets(row_item_keys[order])
    first_in_group = order[group_offsets[:-1]]
    matches = build_struct_array(
        item_id=index.item_ids.take(index.items[probe_ids[first_in_group]]),
        start=np.minimum.reduceat(starts[order], group_offsets[:-1]),
        end=np.maximum.reduceat(ends[order], group_offsets[:-1]),
        n_probes=np.diff(
            np.searchsorted(
                find_run_offsets((rows * len(index.probes) + probe_ids)[order]),
                group_offsets,
            )
        ),
        fewest_edits=np.minimum.reduceat(edit_distances[order], group_offsets[:-1]),
    )
    return build_list_array(rows[first_in_group], matches, len(texts))
