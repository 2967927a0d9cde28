"""Detect licence notices with ordered signature rules.

Texts are normalized to lower-case words, ignoring punctuation, comment markers and line breaks. A keyword
prefilter uses one hash lookup per word to select the rules to run. Overlapping detections are resolved in
favour of the stronger evidence, so "GNU Lesser General Public License" is not also reported as the GPL.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from chargesift.llm.corpus import with_struct_fields
from chargesift.llm.license_rules import SIGNATURES, LicenseSignature
from chargesift.llm.ragged import (
    ASCII_SEPARATORS,
    Ragged,
    Words,
    build_normalization_table,
)
from chargesift.llm.workers import make_arrow_udf

_NORMALIZATION_TABLE = build_normalization_table(ASCII_SEPARATORS, lower_case=True)
_DETECTIONS_SCHEMA = "array<struct<label: string, first_word: bigint, end_word: bigint, priority: bigint, pinned: boolean>>"


class Detection(NamedTuple):
    """A rule match spanning ``first_word`` (inclusive) to ``end_word`` (exclusive)."""

    label: str
    first_word: int
    end_word: int
    priority: int
    pinned: bool


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseSignature] = SIGNATURES
) -> DataFrame:
    """Add ``n_words``, the ``detections`` retained by :func:`resolve`, their sorted ``labels`` and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. The score is the highest
    priority divided by 100. Texts without a notice, including null or empty ones, get no labels and score 0.
    """
    kernel = partial(_detect_licenses, signatures=tuple(signatures))
    detect_udf = make_arrow_udf(
        docs.sparkSession, kernel, f"n_words bigint, detections {_DETECTIONS_SCHEMA}"
    )
    max_priority = coalesce(array_max("detections.priority"), lit(0))
    scanned = with_struct_fields(docs, detect_udf("text"))
    return scanned.withColumns(
        {"labels": extract_labels(col("detections")), "score": max_priority / 100}
    )


def extract_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return sort_array(array_distinct(detections["label"]))


def resolve(detections: Sequence[Detection]) -> list[Detection]:
    """Resolve overlapping detections. Pinned detections are always retained.

    A detection is dropped if it is contained in a longer one, which matches more context, or has the same
    span as an earlier one of equal or higher priority. Any remaining detection is dropped if it overlaps a
    retained one of higher priority.
    """
    outermost, max_end = [], 0
    for detection in sorted(
        detections, key=lambda d: (d.first_word, -d.end_word, -d.priority)
    ):
        if detection.pinned or detection.end_word > max_end:
            outermost.append(detection)
        max_end = max(max_end, detection.end_word)
    priority_by_position, retained = {}, []
    for detection in sorted(outermost, key=lambda d: -d.priority):
        span = range(detection.first_word, detection.end_word)
        if detection.pinned or all(
            priority_by_position.get(position, 0) <= detection.priority
            for position in span
        ):
            retained.append(detection)
            for position in span:
                priority_by_position.setdefault(position, detection.priority)
    return sorted(retained, key=lambda d: (d.first_word, d.end_word, d.label))


@lru_cache(maxsize=4)
def _compile_signatures(
    signatures: tuple[LicenseSignature, ...],
) -> tuple[pa.Array, list[list[int]], list[re.Pattern]]:
    """Return the keywords, the rule IDs for each keyword, and whole-word regexes that allow overlapping matches."""
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, signature in enumerate(signatures):
        for keyword in signature.keywords.split():
            rule_ids_by_keyword[f"{keyword} ".encode()].append(rule_id)
    patterns = [
        re.compile(f" (?=({signature.pattern}) )".encode()) for signature in signatures
    ]
    return (
        pa.array(list(rule_ids_by_keyword), pa.large_binary()),
        list(rule_ids_by_keyword.values()),
        patterns,
    )


def _detect_licenses(
    texts: pa.Array, signatures: tuple[LicenseSignature, ...]
) -> pa.Array:
    keywords, rule_ids_by_keyword, patterns = _compile_signatures(signatures)
    tokens = Words.split(Ragged.of_bytes(texts).translate(_NORMALIZATION_TABLE))
    keyword_ids = (
        pc.index_in(tokens.words.to_binary_array(), keywords).fill_null(-1).to_numpy()
    )
    positions = np.flatnonzero(keyword_ids >= 0)
    rule_ids_by_row = defaultdict(set)
    for row, keyword_id in set(
        zip(
            np.searchsorted(tokens.first_word, positions, side="right") - 1,
            keyword_ids[positions],
        )
    ):
        rule_ids_by_row[row].update(rule_ids_by_keyword[keyword_id])

    results = [{"n_words": count, "detections": []} for count in tokens.counts.tolist()]
    for row, rule_ids in rule_ids_by_row.items():
        offsets = tokens.words.offsets[
            tokens.first_word[row] : tokens.first_word[row + 1] + 1
        ]
        text, word_starts = (
            b" " + tokens.words.values[offsets[0] : offsets[-1]].tobytes(),
            offsets - offsets[0] + 1,
        )
        detections = [
            Detection(
                rule.label,
                *word_starts.searchsorted(match.span(1)).tolist(),
                rule.priority,
                rule.pinned,
            )
            for rule, pattern in (
                (signatures[rule_id], patterns[rule_id]) for rule_id in sorted(rule_ids)
            )
            for match in pattern.finditer(text)
        ]
        results[row]["detections"] = [
            detection._asdict() for detection in resolve(detections)
        ]
    return pa.array(results)
