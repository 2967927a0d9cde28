"""Toxicity classification by compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on ordinary text. Each window of a
document is compressed with both, and is a hit if the toxic one saves enough bytes over the other.
That threshold, and the mapping from hits to a probability, are calibrated on all labelled documents.

A toxic document is mostly ordinary prose, and on raw text an insult saves only a byte or two, which is
lost among chance matches. Two steps strengthen the signal. First, text is compressed as a stream of
*prefixes*: the first four to eight bytes of each word, each hashed to eight bytes to avoid partial
matches. Second, each dictionary is trained only on excerpts that are discriminative for its class. For
ordinary text these include hard negatives: harmless words that share a prefix with toxic ones, so that
their savings cancel out.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    log,
    log1p,
    make_valid_utf8,
    posexplode,
    size,
    sqrt,
    struct,
    when,
)

from chargesift.llm.corpus import (
    sample_labelled_documents,
    text_or_empty,
    with_struct_fields,
)
from chargesift.llm.fitting import minimize, sigmoid
from chargesift.llm.ragged import (
    ASCII_SEPARATORS,
    BYTE_MASKS,
    Ragged,
    Words,
    build_normalization_table,
    dictionary_encode,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    build_struct_array,
)
from chargesift.llm.workers import make_arrow_udf
from chargesift.operators.skew import attach
from chargesift.scratch import materialize, release

# A window covers about six words.
PREFIXES_PER_WINDOW = 16
# Calibration picks the hit threshold, in bytes saved, from these candidates.
CANDIDATE_THRESHOLDS = (3, 10, 18, 26)
DICTIONARY_BYTES = 32_768

_NORMALIZATION_TABLE = build_normalization_table(ASCII_SEPARATORS, lower_case=True)
_MIN_PREFIX_LENGTH = 4
# Minimum frequency ratio and log-likelihood ratio for a prefix to be discriminative for a class.
_MIN_RATIO, _MIN_EVIDENCE = 10, 9
# Cap term frequency so that a word repeated in one text doesn't look typical of the whole class.
_MAX_OCCURRENCES_PER_TEXT = 3
# Zstandard leaves a block uncompressed unless it saves a few percent; zero-padding each window ensures it does.
_NUM_PADDING_PREFIXES = 4
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "hash_log": 17,
}
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes


@dataclass(frozen=True)
class Calibration:
    """The hit threshold in bytes saved, and the logistic regression coefficients for a document's hit features."""

    threshold: int
    intercept: float
    density_weight: float
    volume_weight: float


def classify(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    min_score: float = 0.7,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label`` 0 or 1) and score every row of ``docs``.

    Returns only ``doc_id``, ``score`` (0 to 1), ``predicted``, ``n_windows`` and ``n_toxic_windows``.
    Scoring uses only a document's text. The dictionaries are trained on at most ``max_documents``
    labelled documents. Label rows containing a null are ignored. A null or empty text has no windows
    and scores the same as a text without hits. If there are no labels, all scores are 0.5.
    """
    dictionaries = train_dictionaries(docs, labels, max_documents)
    hit_counts = materialize(
        with_window_hits(docs, dictionaries).select("doc_id", "n_windows", "hits")
    )
    return score(hit_counts, calibrate(hit_counts, labels), min_score)


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> CompressionDictionaries:
    """Train the two dictionaries on at most ``max_documents`` labelled documents."""
    extract_udf = make_arrow_udf(
        docs.sparkSession,
        _extract_heads_and_minhash,
        "signature bigint, heads array<bigint>",
    )
    sample = materialize(
        with_struct_fields(
            sample_labelled_documents(docs, labels, max_documents),
            extract_udf(make_valid_utf8("text")),
        )
        .groupBy("signature", "label")
        .agg(F.min("heads").alias("heads"))
    )
    discriminative_prefixes = _select_discriminative_prefixes(sample)
    excerpt_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_build_excerpts, telling=discriminative_prefixes),
        "binary",
    )
    excerpts = (
        with_struct_fields(
            sample, struct(excerpt_udf("heads", "label").alias("excerpt"))
        )
        .drop("heads")
        .orderBy("signature", "label")
        .take(max_documents)
    )
    release(sample)
    return CompressionDictionaries(
        *(
            _train_dictionary(
                [bytes(row.excerpt) for row in excerpts if row.label == label]
            )
            for label in (0, 1)
        )
    )


def with_window_hits(
    docs: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Add ``n_windows`` and ``hits``, the number of windows reaching each of :data:`CANDIDATE_THRESHOLDS`."""
    kernel = partial(_count_hits, dictionaries=dictionaries)
    count_hits_udf = make_arrow_udf(
        docs.sparkSession, kernel, "n_windows bigint, hits array<bigint>"
    )
    return with_struct_fields(docs, count_hits_udf(make_valid_utf8(text_or_empty())))


def calibrate(hit_counts: DataFrame, labels: DataFrame) -> Calibration:
    """Fit the lowest-loss threshold and coefficients on all labels, which Spark first aggregates to a small histogram."""
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    bin_counts = (
        attach(
            hit_counts.select("doc_id", "n_windows", "hits"), valid_labels, ["doc_id"]
        )
        .select("label", "n_windows", posexplode("hits").alias("candidate", "hits"))
        .groupBy("candidate", "label", *_build_hit_features(col("hits")))
        .count()
    )
    histogram = np.array(sorted(bin_counts.collect()), float).reshape(-1, 5)
    fits = [
        _fit_logistic_regression(histogram[histogram[:, 0] == candidate, 1:])
        for candidate in range(len(CANDIDATE_THRESHOLDS))
    ]
    best_index = int(np.argmin([loss for _, loss in fits]))
    return Calibration(CANDIDATE_THRESHOLDS[best_index], *fits[best_index][0].tolist())


def score(
    hit_counts: DataFrame, calibration: Calibration, min_score: float = 0.7
) -> DataFrame:
    """Score the output of :func:`with_window_hits`, returning the columns described in :func:`classify`."""
    hits = col("hits")[CANDIDATE_THRESHOLDS.index(calibration.threshold)]
    density, volume = _build_hit_features(hits)
    log_odds = (
        calibration.intercept
        + calibration.density_weight * density
        + calibration.volume_weight * volume
    )
    probability = 1 / (1 + exp(-log_odds))
    return hit_counts.select(
        "doc_id",
        probability.alias("score"),
        (probability >= min_score).cast("int").alias("predicted"),
        "n_windows",
        hits.alias("n_toxic_windows"),
    )


def compute_window_savings(
    texts: pa.Array, dictionaries: CompressionDictionaries
) -> Ragged:
    """Return the bytes the toxic dictionary saves over the ordinary one, for each window of each text."""
    prefixes = _extract_prefixes(_extract_word_heads(texts))
    window_offsets = lengths_to_offsets(-(-prefixes.lengths // PREFIXES_PER_WINDOW))
    flat_windows = np.zeros(window_offsets[-1] * PREFIXES_PER_WINDOW, np.int64)
    flat_windows[
        concat_ranges(window_offsets[:-1] * PREFIXES_PER_WINDOW, prefixes.lengths)
    ] = prefixes.values
    windows = np.pad(
        flat_windows.reshape(-1, PREFIXES_PER_WINDOW),
        [(0, 0), (0, _NUM_PADDING_PREFIXES)],
    )
    blocks = Ragged(
        windows.ravel(), np.arange(len(windows) + 1) * windows.shape[1]
    ).to_bytes()
    ordinary_sizes, toxic_sizes = (
        np.fromiter(
            map(len, map(_build_compressor(dictionary).compress, blocks)), np.int64
        )
        for dictionary in (dictionaries.ordinary, dictionaries.toxic)
    )
    return Ragged(ordinary_sizes - toxic_sizes, window_offsets)


@lru_cache(maxsize=4)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from raw dictionary content only, as entropy tables would bias sizes regardless of the text."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        1, **_COMPRESSION_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(16, b"\xff"), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _count_hits(texts: pa.Array, dictionaries: CompressionDictionaries) -> pa.Array:
    savings = compute_window_savings(texts, dictionaries)
    hits = np.column_stack(
        [
            savings.count(savings.values >= threshold)
            for threshold in CANDIDATE_THRESHOLDS
        ]
    )
    return build_struct_array(n_windows=savings.lengths, hits=hits.tolist())


def _extract_word_heads(texts: pa.Array) -> Ragged:
    """Return the first eight bytes of each lowercased word long enough for a prefix, including its trailing space."""
    tokenized = Words.split(
        Ragged.of_bytes(pc.utf8_lower(texts)).translate(_NORMALIZATION_TABLE)
    )
    word_indices = np.flatnonzero(tokenized.words.lengths >= _MIN_PREFIX_LENGTH)
    return Ragged(
        tokenized.words.heads()[word_indices].view(np.int64),
        np.searchsorted(word_indices, tokenized.first_word),
    )


def _extract_prefixes(heads: Ragged) -> Ragged:
    """Return the hashed prefixes of each row's words, in word order and shortest first within a word."""
    values = heads.values.view(np.uint64)
    masks = BYTE_MASKS[_MIN_PREFIX_LENGTH:]
    prefix_counts = 1 + sum(values > mask for mask in masks[:-1])
    prefix_hashes = mix64(
        np.repeat(values, prefix_counts) & masks[concat_ranges(0, prefix_counts)]
    )
    return Ragged(
        prefix_hashes.view(np.int64), lengths_to_offsets(prefix_counts)[heads.offsets]
    )


def _extract_heads_and_minhash(texts: pa.Array) -> pa.Array:
    """Return each text's word heads and, for deduplication, a MinHash that its near-duplicates usually share."""
    heads = _extract_word_heads(texts)
    signatures = []
    capped_heads = []
    for row in np.split(heads.values, heads.offsets[1:-1]):
        unique_heads, counts = np.unique(row, return_counts=True)
        capped_heads.append(
            np.repeat(unique_heads, np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT))
        )
        words = row.view(np.uint64)
        trigram_hashes = mix64(
            mix64(mix64(words) + np.roll(words, 1)) + np.roll(words, 2)
        )
        signatures.append(trigram_hashes.view(np.int64).min() if len(row) else 0)
    return build_struct_array(
        signature=pa.array(signatures, pa.int64()),
        heads=pa.array(capped_heads, pa.list_(pa.int64())),
    )


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefixes = _extract_prefixes(Ragged.of_lists(batch["heads"]))
        codes, unique_prefixes = dictionary_encode(prefixes.values)
        labels = np.repeat(batch["label"].to_numpy(), prefixes.lengths)
        ordinary_counts, toxic_counts = (
            np.bincount(codes[labels == label], minlength=len(unique_prefixes))
            for label in (0, 1)
        )
        yield pa.record_batch(
            {
                "opening": unique_prefixes,
                "ordinary": ordinary_counts,
                "toxic": toxic_counts,
            }
        )


def _select_discriminative_prefixes(sample: DataFrame) -> list[np.ndarray]:
    """Return each label's most discriminative prefixes by log-likelihood ratio, limited by the dictionary size."""
    word_counts = dict(sample.groupBy("label").agg(F.sum(size("heads"))).collect())
    toxic_share = (word_counts.get(1, 0) + 1) / (sum(word_counts.values()) + 2)
    own = col("own")
    other = col("other")
    share = col("share")
    llr = own * log(own / (own + other) / share) + other * log(
        (other + 1e-9) / (own + other) / (1 - share)
    )
    top_prefixes = (
        sample.mapInArrow(
            _count_prefixes, "opening bigint, ordinary bigint, toxic bigint"
        )
        .groupBy("opening")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .selectExpr(
            "opening",
            "stack(2, 0, ordinary, toxic, 1, toxic, ordinary) AS (label, own, other)",
        )
        .withColumn(
            "share", when(col("label") == 1, toxic_share).otherwise(1 - toxic_share)
        )
        .filter(
            (own > _MAX_OCCURRENCES_PER_TEXT)
            & (own / share >= _MIN_RATIO * other / (1 - share))
        )
        .filter(llr >= _MIN_EVIDENCE)
        .orderBy(llr.desc(), "opening")
        .take(DICTIONARY_BYTES // 32)
    )
    return [
        np.array([row.opening for row in top_prefixes if row.label == label], np.int64)
        for label in (0, 1)
    ]


def _build_excerpts(
    lists: pa.Array, labels: pa.Array, telling: list[np.ndarray]
) -> pa.Array:
    heads = Ragged.of_lists(lists)
    word_prefixes = _extract_prefixes(
        Ragged(heads.values, np.arange(len(heads.values) + 1))
    )
    doc_prefixes = Ragged(word_prefixes.values, word_prefixes.offsets[heads.offsets])
    is_ordinary, is_toxic = (
        np.isin(doc_prefixes.values, class_prefixes) for class_prefixes in telling
    )
    # The prefixes after a word's last toxic prefix distinguish a hard negative from a toxic word.
    running_toxic_counts = lengths_to_offsets(is_toxic)
    is_after_last_toxic = (
        np.repeat(
            running_toxic_counts[word_prefixes.offsets[1:]], word_prefixes.lengths
        )
        == running_toxic_counts[:-1]
    )
    is_hard_negative = (
        np.repeat(word_prefixes.count(is_toxic) > 0, word_prefixes.lengths)
        & is_after_last_toxic
    )
    keep_mask = np.where(
        np.repeat(labels.to_numpy() == 1, doc_prefixes.lengths),
        is_toxic,
        is_ordinary | is_hard_negative,
    )
    return pa.array(
        Ragged(
            doc_prefixes.values[keep_mask],
            lengths_to_offsets(doc_prefixes.count(keep_mask)),
        ).to_bytes(),
        pa.binary(),
    )


def _train_dictionary(excerpts: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, or concatenate the excerpts if they already fit or are too few to train on."""
    excerpts = [excerpt for excerpt in excerpts if excerpt]
    if sum(map(len, excerpts)) <= DICTIONARY_BYTES or len(excerpts) < 8:
        return b"".join(excerpts)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, excerpts, k=16, d=8, split_point=1.0, level=1
    ).as_bytes()


def _build_hit_features(hits: Column) -> tuple[Column, Column]:
    """Return a document's hit density and volume features, rounded to bound the size of their histogram."""
    density = F.round(sqrt(hits / (col("n_windows") + 2)), 2)
    return density.alias("density"), (F.round(log1p(hits), 1) / 4).alias("volume")


def _fit_logistic_regression(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression on rows of (label, density, volume, count). Return the weights and loss."""
    labels, counts = histogram[:, 0], histogram[:, 3]
    design_matrix = np.column_stack([np.ones(len(histogram)), histogram[:, 1:3]])

    def objective(weights):
        log_odds = design_matrix @ weights
        loss = (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + _RIDGE_PENALTY * weights @ weights / 2
        )
        return (
            loss,
            design_matrix.T @ (counts * (sigmoid(log_odds) - labels))
            + _RIDGE_PENALTY * weights,
        )

    return minimize(objective, np.zeros(3), tolerance=1e-10)
