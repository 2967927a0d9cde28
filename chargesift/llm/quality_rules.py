"""Filter out documents that are too short, too repetitive, or outliers in language-model perplexity."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, percentile, xxhash64

from chargesift.llm import kneser_ney
from chargesift.llm.corpus import (
    apply_with_isolated_columns,
    text_or_empty,
    with_struct_fields,
)
from chargesift.llm.ragged import (
    WHITESPACE,
    Ragged,
    Words,
    build_normalization_table,
    dictionary_encode,
    concat_ranges,
    build_struct_array,
)
from chargesift.llm.workers import make_arrow_udf
from chargesift.operators.skew import attach
from chargesift.scratch import materialize, release

SYMBOL_CHARS = b"#*$%&|<>"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_COLUMNS = [
    "base_failed",
    "kept",
    "perplexity",
    "min_perplexity",
    "max_perplexity",
]

_NORMALIZATION_TABLE = build_normalization_table(WHITESPACE, lower_case=False)
_IS_SYMBOL = bytes(byte in SYMBOL_CHARS for byte in range(256))
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds and settings for the per-language perplexity bounds.

    The bounds are centered on the median log-perplexity per word. The margin on each side is ``band_ranges``
    times the interquartile range, but at least ``min_margin`` times the median. A clean corpus therefore
    loses almost no documents, whereas fixed percentile cutoffs would always drop some.

    By default one model is trained on all languages, so a text isn't penalized for quoting another language.
    ``model_per_language`` trains one per language, which also rejects texts with the wrong language label.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 4
    band_ranges: float = 3.0
    min_margin: float = 0.2
    model_per_language: bool = False
    max_broadcast_entries: int = 4_000_000


STANDARD_RULES = QualityRules()


def assess_quality(
    docs: DataFrame, rules: QualityRules = STANDARD_RULES, keep_text: bool = True
) -> DataFrame:
    """Add :data:`COUNT_COLUMNS`, ``base_failed``, ``kept``, and the per-word ``perplexity`` with its bounds.

    See :func:`compute_text_counts` for the counts. The model is trained on all of ``docs``. Each language's
    bounds come from its distinct texts that pass the base thresholds, so duplicates don't narrow them; the
    bounds are null if there are no such texts. A null language forms its own group. Null texts and texts
    without words fail the base thresholds. Duplicate rows get identical results.

    Perplexity is normalized by the number of words containing a letter or digit. Pipes and bullets are easy
    to predict, so counting them as words would make a keyword list score like prose.

    Existing columns with the same names are overwritten. ``keep_text=False`` drops ``text``, which avoids
    writing it to the scratch directory.
    """
    return apply_with_isolated_columns(
        docs,
        ["text", "lang"],
        partial(_assess_quality, rules=rules, keep_text=keep_text),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their original columns unchanged."""
    return apply_with_isolated_columns(
        docs,
        ["text", "lang"],
        lambda df: _assess_quality(df, rules)
        .filter("kept")
        .drop(*COUNT_COLUMNS, *VERDICT_COLUMNS),
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the following counts for each text, splitting words on ASCII whitespace.

    - ``n_words``: words.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: occurrences of :data:`SYMBOL_CHARS`.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_spelt_words``: words containing a Unicode letter or digit.
    """
    text_bytes = Ragged.of_bytes(texts)
    tokenized = Words.split(text_bytes.translate(_NORMALIZATION_TABLE))
    word_ids, vocabulary = dictionary_encode(tokenized.words.to_binary_array())
    encoded_texts = Ragged(word_ids, tokenized.first_word)
    has_alphanumeric = pc.match_substring_regex(
        vocabulary.view(pa.large_string()), r"[\pL\pN]"
    ).to_numpy(zero_copy_only=False)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in text_bytes.to_bytes()
    ]
    return {
        "n_words": tokenized.counts,
        "word_chars": tokenized.texts.lengths
        - tokenized.counts
        - text_bytes.count(text_bytes.values >> 6 == 2),
        "n_symbols": text_bytes.count(
            text_bytes.translate(_IS_SYMBOL).values.view(bool)
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": _count_repeated_words(encoded_texts, len(vocabulary)),
        "n_spelt_words": encoded_texts.count(has_alphanumeric[word_ids]),
    }


def _count_repeated_words(word_ids: Ragged, vocabulary_size: int) -> np.ndarray:
    window_counts = np.maximum(word_ids.lengths - _REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(word_ids.offsets[:-1], window_counts)
    group_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    for offset in range(_REPEAT_WINDOW):
        group_ids, _ = dictionary_encode(
            group_ids * vocabulary_size + word_ids.values[starts + offset]
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(word_ids.values), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return word_ids.count(is_covered)


def _compute_text_metrics(
    texts: pa.Array, languages: pa.Array, head: Broadcast
) -> pa.Array:
    return build_struct_array(
        **compute_text_counts(texts), **head.value.score(texts, languages)
    )


def _assess_quality(
    docs: DataFrame, rules: QualityRules, keep_text: bool = True
) -> DataFrame:
    language = col("lang") if rules.model_per_language else lit("all")
    model = kneser_ney.fit(
        docs.select("text", language.alias("lang")),
        rules.order,
        rules.max_broadcast_entries,
    )
    count_columns = [*COUNT_COLUMNS, "n_spelt_words"]
    metrics_schema = ", ".join(
        [*(f"{name} bigint" for name in count_columns), kneser_ney.SCORE_SCHEMA]
    )
    metrics_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_text_metrics, head=model.head),
        metrics_schema,
        kneser_ney.CHUNK_BYTES,
    )
    passthrough_columns = [name for name in docs.columns if keep_text or name != "text"]
    scored = with_struct_fields(
        docs, metrics_udf("text", kneser_ney.language_seed(language))
    )
    scored = scored.select(
        *passthrough_columns,
        *count_columns,
        "log_probability",
        "missed",
        xxhash64(text_or_empty()).alias("text_hash"),
    )

    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = model.complete(scored).withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
            # End-of-text counts as a word. Rounding limits the size of the histogram used to compute quartiles.
            "entropy": F.round(-col("log_probability") / (col("n_spelt_words") + 1), 3),
        }
    )
    release(model.entries)
    return attach(
        metrics,
        materialize(_compute_perplexity_bounds(metrics, rules)),
        ["lang"],
        "left",
    ).select(
        *passthrough_columns,
        *COUNT_COLUMNS,
        "base_failed",
        (
            ~col("base_failed") & col("entropy").between(col("lowest"), col("highest"))
        ).alias("kept"),
        exp("entropy").alias("perplexity"),
        exp("lowest").alias("min_perplexity"),
        exp("highest").alias("max_perplexity"),
    )


def _compute_perplexity_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    margin = greatest(rules.band_ranges * (q3 - q1), rules.min_margin * median)
    return (
        metrics.filter("NOT base_failed")
        .select("lang", "text_hash", "entropy")
        .distinct()
        .groupBy("lang")
        .agg(percentile("entropy", [0.25, 0.5, 0.75]).alias("quartiles"))
        .select(
            "lang",
            (median - margin).alias("lowest"),
            (median + margin).alias("highest"),
        )
    )
