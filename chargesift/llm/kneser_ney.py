"""Byte n-gram language model, per language or pooled, with interpolated modified Kneser-Ney smoothing.

Spark counts the n-grams of all documents and derives the continuation counts, Chen and Goodman's three
discounts per order, and the back-off masses. The model is stored in additive form: every n-gram and
every context has a weight under a hashed key, and a byte's log-probability is the uniform log-probability
plus the weights of its n-grams and contexts found in the model. The entries can therefore be partitioned
arbitrarily. The most frequent are broadcast as sorted arrays; the rest, if any, are added by a join.

Unlike a word model, a byte model needs no vocabulary, works for any script, and barely memorizes heavily
duplicated texts, which would otherwise get artificially low perplexity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chargesift.llm.ragged import (
    Ragged,
    dictionary_encode,
    build_list_array,
    lengths_to_offsets,
    build_struct_array,
)
from chargesift.llm.workers import split_into_chunks, prepare_workers
from chargesift.operators.skew import attach
from chargesift.scratch import materialize, materialize_and_count, release

# Start- and end-of-text sentinels. Neither byte occurs in valid UTF-8.
BEGIN, END = 0xFE, 0xFF
ALPHABET_SIZE = 256
CHUNK_BYTES = 1 << 20
SCORE_SCHEMA = "log_probability double, missed array<struct<key: bigint, uses: bigint>>"

# An n-gram is packed into an integer, last byte lowest. A key adds the order and a context flag in the high bits.
_ORDER_SHIFT, _CONTEXT_MARK = 56, 1 << 60


@dataclass(frozen=True)
class BroadcastWeights:
    """The broadcast part of a model: sorted ``keys`` and their ``weights``."""

    order: int
    keys: np.ndarray
    weights: np.ndarray
    is_complete: bool

    def score(
        self, texts: pa.Array, language_seeds: pa.Array
    ) -> dict[str, pa.Array | np.ndarray]:
        """Compute each text's ``log_probability`` from the broadcast weights.

        If the broadcast holds only part of the model, ``missed`` lists the keys not found in it.
        """
        ngram_ids, ngrams, seeds = _extract_distinct_ngrams(
            texts, language_seeds, self.order
        )
        keys = np.column_stack(
            [
                key ^ seeds
                for order in range(1, self.order + 1)
                for key in _build_lookup_keys(ngrams, order)
            ]
        )
        key_ids, distinct_keys = dictionary_encode(keys.ravel())
        positions = np.searchsorted(self.keys, distinct_keys)
        is_hit = self.keys[positions] == distinct_keys.to_numpy()
        weights = (
            np.where(is_hit, self.weights[positions], 0)[key_ids]
            .reshape(keys.shape)
            .sum(axis=1, dtype=np.float64)
        )
        totals = Ragged(weights[ngram_ids.values], ngram_ids.offsets).sums(np.float64)
        is_missing = (~is_hit & (not self.is_complete))[key_ids].reshape(keys.shape)
        missing_keys = _collect_missing_keys(
            ngram_ids,
            Ragged(keys[is_missing], lengths_to_offsets(is_missing.sum(axis=1))),
        )
        return {
            "log_probability": totals - ngram_ids.lengths * np.log(ALPHABET_SIZE),
            "missed": missing_keys,
        }


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model: all ``entries`` (``key``, ``weight``, ``uses``) and their :class:`BroadcastWeights`."""

    entries: DataFrame
    head: Broadcast
    head_is_complete: bool

    def complete(self, scored: DataFrame) -> DataFrame:
        """Add any non-broadcast weights to rows scored by :meth:`BroadcastWeights.score` and materialize them."""
        if self.head_is_complete:
            return materialize(scored.drop("missed"))
        scored_with_ids = materialize(
            scored.withColumn("row_number", monotonically_increasing_id())
        )
        missing_weights = (
            scored_with_ids.select("row_number", inline("missed"))
            .join(self.entries.select("key", "weight"), "key")
            .groupBy("row_number")
            .agg(F.sum(col("uses") * col("weight").cast("double")).alias("rest"))
        )
        total = col("log_probability") + coalesce("rest", lit(0.0))
        joined = scored_with_ids.join(missing_weights, "row_number", "left").withColumn(
            "log_probability", total
        )
        result = materialize(joined.drop("row_number", "missed", "rest"))
        release(scored_with_ids)
        return result


def language_seed(language: Column | str = "lang") -> Column:
    """Return the language hash that is XORed into every key. Null is treated as a separate language."""
    return xxhash64(language, isnull(language))


def fit(
    docs: DataFrame, order: int = 4, max_broadcast_entries: int = 4_000_000
) -> KneserNeyModel:
    """Fit a smoothed n-gram model on all of ``docs`` (``text``, ``lang``), without pruning.

    ``max_broadcast_entries`` limits the broadcast size (12 bytes per entry) and does not affect scores.
    """
    if not 1 <= order <= 7:
        raise ValueError("The order must be from 1 to 7.")
    prepare_workers(docs.sparkSession)
    counts = materialize(_compute_adjusted_counts(docs, order))
    estimates = materialize(_apply_discounts(counts))
    entries, num_entries = materialize_and_count(_compute_additive_weights(estimates))
    release(counts, estimates)

    is_complete = num_entries <= max_broadcast_entries
    broadcast_entries = (
        entries
        if is_complete
        else _select_most_frequent(entries, max_broadcast_entries)
    )
    table = broadcast_entries.select("key", "weight").toArrow().sort_by("key")
    # Append a maximum-value sentinel so searchsorted never returns an out-of-bounds index.
    keys = np.append(table["key"].to_numpy(), np.iinfo(np.int64).max)
    weights = BroadcastWeights(
        order, keys, np.append(table["weight"].to_numpy(), np.float32(0)), is_complete
    )
    return KneserNeyModel(
        entries, docs.sparkSession.sparkContext.broadcast(weights), is_complete
    )


def _ngram_suffix_sql(length_expr: str) -> str:
    return f"(gram & (shiftleft(1L, 8 * ({length_expr})) - 1))"


def _compute_adjusted_counts(docs: DataFrame, max_order: int) -> DataFrame:
    """Compute Kneser-Ney adjusted counts for n-grams of every order up to ``max_order``.

    Highest-order n-grams and those that start a text use their raw count. All others use their
    continuation count, the number of distinct preceding bytes.
    """
    use_raw_count = (
        f"`order` = {max_order} OR shiftright(gram, 8 * (`order` - 1)) = {BEGIN}"
    )
    return (
        docs.select("text", language_seed().alias("seed"))
        .mapInArrow(
            partial(_count_ngrams, order=max_order),
            "seed bigint, gram bigint, uses bigint",
        )
        .groupBy("seed", "gram")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("order", explode(sequence(lit(1), lit(max_order))))
        .withColumn("before", expr("shiftright(gram, 8 * `order`) & 255"))
        .groupBy("seed", "order", expr(_ngram_suffix_sql("`order`")).alias("gram"))
        .agg(
            F.sum("uses").alias("uses"), count_distinct("before").alias("continuations")
        )
        .selectExpr(
            "seed",
            "`order`",
            "gram",
            "uses",
            f"if({use_raw_count}, uses, continuations) AS adjusted",
        )
    )


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff`` mass."""
    count_of_counts = {k: count_if(col("adjusted") == k) for k in (1, 2, 3, 4)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    raw_discounts = {
        k: k - (k + 1) * ratio * try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    # Fall back to the conventional half of the count when there are too few n-grams for a valid estimate.
    valid_discounts = [
        when((value > 0) & (value < k), value).otherwise(k / 2)
        for k, value in raw_discounts.items()
    ]
    discounts = counts.groupBy("seed", "order").agg(
        array(*valid_discounts).alias("discounts")
    )

    context_window = Window.partitionBy("seed", "order", "context")
    discount = element_at("discounts", least("adjusted", lit(3)).cast("int"))
    context_total = F.sum("adjusted").over(context_window)
    is_first = col("gram") == F.min("gram").over(context_window)
    return (
        attach(counts, discounts, ["seed", "order"])
        .withColumn("context", shiftright("gram", 8))
        .select(
            "seed",
            "order",
            "gram",
            "uses",
            ((col("adjusted") - discount) / context_total).alias("own"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
            when(is_first, F.sum("uses").over(context_window)).alias("context_uses"),
        )
    )


def _compute_additive_weights(estimates: DataFrame) -> DataFrame:
    """Weight each context by its log back-off mass and each n-gram by its log-probability gain over backing off."""
    suffixes = estimates.selectExpr(
        "seed", "`order`", "gram", "uses", "explode(sequence(1, `order`)) AS length"
    )
    terms = estimates.selectExpr(
        "seed", "`order` AS length", "gram AS suffix", "own", "backoff"
    )
    lower_order_prob = f"aggregate(slice(terms, 1, `order` - 1), 1D / {ALPHABET_SIZE}, (p, term) -> term.own + term.backoff * p)"
    ngram_weights = (
        suffixes.withColumn("suffix", expr(_ngram_suffix_sql("length")))
        .join(terms, ["seed", "length", "suffix"])
        .groupBy("seed", "order", "gram", "uses")
        .agg(
            sort_array(collect_list(struct("length", "own", "backoff"))).alias("terms")
        )
        .selectExpr(
            f"(gram | shiftleft(bigint(`order`), {_ORDER_SHIFT})) ^ seed AS key",
            f"float(log1p(terms[`order` - 1].own / (terms[`order` - 1].backoff * {lower_order_prob}))) AS weight",
            "uses",
        )
    )
    context_weights = estimates.filter("context_uses IS NOT NULL").selectExpr(
        f"(shiftright(gram, 8) | shiftleft(bigint(`order`), {_ORDER_SHIFT}) | {_CONTEXT_MARK}L) ^ seed AS key",
        "float(ln(backoff)) AS weight",
        "context_uses AS uses",
    )
    return ngram_weights.unionByName(context_weights)


def _select_most_frequent(entries: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent entries, using a histogram cutoff to avoid a full sort."""
    frequency_bin = floor(8 * log2("uses"))
    histogram = np.array(
        sorted(entries.groupBy(frequency_bin).count().collect(), reverse=True)
    )
    cutoff_index = np.searchsorted(np.cumsum(histogram[:, 1]), limit, side="right")
    return entries.filter(frequency_bin > int(histogram[cutoff_index, 0]))


def _build_lookup_keys(ngrams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    suffixes = ngrams & (1 << 8 * order) - 1
    return (
        suffixes | order << _ORDER_SHIFT,
        suffixes >> 8 | order << _ORDER_SHIFT | _CONTEXT_MARK,
    )


def _extract_distinct_ngrams(
    texts: pa.Array, language_seeds: pa.Array, order: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Dictionary-encode the n-gram ending at each byte. Return the IDs per text, and each ID's n-gram and seed."""
    text_bytes = Ragged.of_bytes(texts).framed(after=[END])
    padded = np.concatenate([np.zeros(7, np.uint8), text_bytes.values])
    ngrams = np.ndarray(len(text_bytes.values), ">i8", padded, strides=(1,)).astype(
        np.int64
    )
    for length in range(1, order):
        prefix_ends = (text_bytes.offsets[:-1] + length - 1)[
            text_bytes.lengths >= length
        ]
        ngrams[prefix_ends] = (
            ngrams[prefix_ends] & (1 << 8 * length) - 1
            | int.from_bytes([BEGIN] * (order - length)) << 8 * length
        )
    ngrams &= (1 << 8 * order) - 1
    seeds = np.repeat(language_seeds.to_numpy(), text_bytes.lengths)
    ngrams ^= seeds
    ngram_ids, distinct_keys = dictionary_encode(ngrams)
    distinct_seeds = np.empty(len(distinct_keys), np.int64)
    distinct_seeds[ngram_ids] = seeds
    return (
        Ragged(ngram_ids, text_bytes.offsets),
        distinct_keys.to_numpy() ^ distinct_seeds,
        distinct_seeds,
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_into_chunks(batch["text"], CHUNK_BYTES):
            ngram_ids, ngrams, seeds = _extract_distinct_ngrams(
                batch["text"][chunk], batch["seed"][chunk], order
            )
            yield pa.record_batch(
                {"seed": seeds, "gram": ngrams, "uses": np.bincount(ngram_ids.values)}
            )


def _collect_missing_keys(ngram_ids: Ragged, missing_keys: Ragged) -> pa.Array:
    """For each text, list the missing keys of its n-grams along with each n-gram's count in that text."""
    positions = np.flatnonzero((missing_keys.lengths > 0)[ngram_ids.values])
    row_ids = np.searchsorted(ngram_ids.offsets, positions, side="right") - 1
    pairs, counts = np.unique(
        row_ids * len(missing_keys) + ngram_ids.values[positions], return_counts=True
    )
    row_ids, missing_ngram_ids = np.divmod(pairs, len(missing_keys))
    keys = missing_keys.take(missing_ngram_ids)
    items = build_struct_array(key=keys.values, uses=np.repeat(counts, keys.lengths))
    return build_list_array(np.repeat(row_ids, keys.lengths), items, len(ngram_ids))
