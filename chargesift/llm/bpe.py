"""Vectorized byte-level byte-pair encoding (BPE) and decoding over batches of texts.

Texts are pre-tokenized into words, and each distinct word in a batch is encoded once. The symbols of all
those words are stored in one flat array. In each iteration, every word merges its lowest-ranked pair, and
the ranks of the resulting pairs are looked up by binary search over the sorted pair keys.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from chargesift.llm.corpus import text_or_empty, with_struct_fields
from chargesift.llm.ragged import (
    SPACE,
    Ragged,
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    build_struct_array,
)
from chargesift.llm.workers import make_arrow_udf

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Suffixes that form a separate word together with a leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _DIGIT, _BLANK, _OTHER = range(4)
_NO_MERGE = np.iinfo(np.int32).max
# Larger batches benefit more from word deduplication.
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. ``pair_ranks`` aligns with the sorted ``pair_keys``; ``merged_ids`` is indexed by rank."""

    tokens: Ragged
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a byte-level BPE file in ``tokenizers`` format. Defaults to the file in ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_text("utf-8")
        )
        _validate_tokenizer_spec(spec)
        ids = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in ids.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        vocab_size = max(id_to_bytes) + 1
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        # Append a sentinel larger than any pair key so binary search stays in bounds.
        keys = np.array(
            [
                *(ids[left] * vocab_size + ids[right] for left, right in pairs),
                vocab_size * vocab_size,
            ]
        )
        order = np.argsort(keys)
        return cls(
            tokens=Ragged.of_bytes(
                pa.array(
                    [id_to_bytes.get(token_id, b"") for token_id in range(vocab_size)]
                )
            ),
            byte_ids=np.array([ids[char] for char in byte_chars], np.int32),
            pair_keys=keys[order],
            pair_ranks=order.astype(np.int32),
            merged_ids=np.array([ids[left + right] for left, right in pairs], np.int32),
            special_ids=special_ids,
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text. Special token strings are encoded as their special token ids."""
        text_bytes = Ragged.of_bytes(texts)
        word_offsets = _find_word_boundaries(text_bytes, list(self.special_ids))
        word_indices, unique_words = dictionary_encode(
            Ragged(text_bytes.values, word_offsets).to_binary_array()
        )
        encoded = self._encode_words(unique_words).take(word_indices)
        return Ragged(
            encoded.values,
            encoded.offsets[np.searchsorted(word_offsets, text_bytes.offsets)],
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.tokens))
        token_bytes = self.tokens.take(ids.values[in_vocab].astype(np.int64))
        rows = Ragged(
            token_bytes.values,
            token_bytes.offsets[ids.offsets - lengths_to_offsets(ids.count(~in_vocab))],
        )
        return [row.decode(errors="replace") for row in rows.to_bytes()]

    def _encode_words(self, unique_words: pa.Array) -> Ragged:
        words = Ragged.of_bytes(unique_words)
        ids = self._merge(self.byte_ids[words.values], words.offsets)
        for token, token_id in self.special_ids.items():
            if (word_idx := pc.index(unique_words, token).as_py()) >= 0:
                ids[words.offsets[word_idx] : words.offsets[word_idx + 1]] = [
                    token_id
                ] + [-1] * (len(token) - 1)
        return Ragged(ids[ids >= 0], lengths_to_offsets(words.count(ids >= 0)))

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges, returning each token's id at its first byte position and -1 elsewhere.

        Fully merged words are removed from the working arrays in each iteration.
        """
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, positions)
        while len(symbols):
            ranks[offsets[1:] - 1] = _NO_MERGE
            lengths = np.diff(offsets)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            finished_idx = concat_ranges(offsets[:-1][~can_merge], lengths[~can_merge])
            result[positions[finished_idx]] = symbols[finished_idx]
            merge_idx = np.flatnonzero(
                ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
            )
            # Pairs overlap in a run like "aaa", so merge every other pair, starting from the left.
            merge_idx = merge_idx[
                concat_ranges(
                    0, np.diff(find_run_offsets(merge_idx - np.arange(len(merge_idx))))
                )
                % 2
                == 0
            ]
            symbols[merge_idx], ranks[merge_idx] = self.merged_ids[ranks[merge_idx]], -1
            keep = np.ones(len(symbols), bool)
            keep[finished_idx] = keep[merge_idx + 1] = False
            keep = np.flatnonzero(keep)
            symbols = symbols[keep]
            ranks = ranks[keep]
            positions = positions[keep]
            offsets = lengths_to_offsets(
                (lengths - np.diff(np.searchsorted(merge_idx, offsets)))[can_merge]
            )
            new_symbol_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([new_symbol_idx - 1, new_symbol_idx])
            ranks[changed_idx] = self._ranks(symbols, changed_idx)
        return result

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        keys = symbols[positions].astype(np.int64) * len(self.tokens) + symbols.take(
            positions + 1, mode="clip"
        )
        key_indices, unique_keys = dictionary_encode(keys)
        idx = np.searchsorted(self.pair_keys, unique_keys)
        return np.where(
            self.pair_keys[idx] == unique_keys.to_numpy(),
            self.pair_ranks[idx],
            _NO_MERGE,
        )[key_indices]


class Tokenizer:
    """Column functions backed by a vocabulary that is broadcast once. Nested calls run in one Python worker."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self._shared = spark.sparkContext.broadcast(Vocabulary.load(path))

    def encode(self, text: Column) -> Column:
        """Encode text to token ids without adding tokens, truncating or padding. Null text yields no tokens."""
        return self.function(_encode, "array<int>")(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to text, including special tokens. A null array yields an empty string."""
        return self.function(_decode, "string")(ids)

    def function(
        self, kernel: Callable[[Vocabulary, pa.Array], pa.Array], return_type: str
    ) -> Callable[..., Column]:
        """Create an Arrow UDF that calls ``kernel`` with the broadcast vocabulary."""
        bound_kernel = partial(
            _apply_with_vocabulary, kernel=kernel, shared=self._shared
        )
        return make_arrow_udf(self._spark, bound_kernel, return_type, _CHUNK_BYTES)


def tokenize(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding the ids reproduces the text).

    Null or empty text yields no tokens.
    """
    tokenizer = Tokenizer(docs.sparkSession, path)
    tokenize_udf = tokenizer.function(
        _encode_and_verify, "token_ids array<int>, n_tokens bigint, round_trips boolean"
    )
    return with_struct_fields(docs, tokenize_udf(make_valid_utf8(text_or_empty())))


def _apply_with_vocabulary(
    column: pa.Array, kernel: Callable, shared: Broadcast
) -> pa.Array:
    return kernel(shared.value, column)


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return vocabulary.encode(texts).to_list_array()


def _decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    return pa.array(vocabulary.decode(Ragged.of_lists(ids)), pa.string())


def _encode_and_verify(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = vocabulary.encode(texts)
    round_trips = pc.equal(pa.array(vocabulary.decode(ids), texts.type), texts)
    return build_struct_array(
        token_ids=ids.to_list_array(), n_tokens=ids.lengths, round_trips=round_trips
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        spec["normalizer"],
        model.get("ignore_merges"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in tokenizer files: visible Latin-1 is unchanged, the rest start at U+0100."""
    remapped = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


@cache
def _classify_code_point(code_point: int) -> int:
    """Return the character class according to ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    samples = {_LETTER: "a", _DIGIT: "1", _BLANK: "\n", _OTHER: "!"}
    return next(
        char_class
        for char_class, prefix in samples.items()
        if len(pre_tokenizer.pre_tokenize_str(prefix + chr(code_point))) == 1
    )


def _classify_bytes(text_bytes: Ragged) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = text_bytes.translate(
        bytes(map(_classify_code_point, range(256)))
    ).values.copy()
    non_ascii_idx = np.flatnonzero(text_bytes.values >= 0x80)
    code_points = np.frombuffer(
        text_bytes.values[non_ascii_idx].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    indices, unique_code_points = dictionary_encode(code_points)
    non_ascii_classes = np.array(
        [_classify_code_point(cp) for cp in unique_code_points.to_pylist()], np.uint8
    )[indices]
    char_classes[non_ascii_idx] = np.repeat(
        non_ascii_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes


def _find_word_boundaries(
    text_bytes: Ragged, special_tokens: list[bytes]
) -> np.ndarray:
    """Return word offsets. A word is a run of one character class with an optional leading space."""
    size = len(text_bytes.values)
    char_classes = _classify_bytes(text_bytes)
    padded = np.concatenate([text_bytes.values, np.zeros(3, np.uint8)])
    special_spans = _find_special_tokens(text_bytes, special_tokens)
    is_hard_boundary = np.zeros(size + 3, bool)
    is_hard_boundary[text_bytes.offsets] = is_hard_boundary[
        np.array(special_spans, np.int64)
    ] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:size] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word: a space prefixes that word, any other is its own word.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_hard_boundary[1:size]
    )
    is_boundary[last_whitespace + 1] = padded[last_whitespace] != SPACE
    while (is_continuation_byte := padded[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((padded == ord("'")) & is_boundary)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == letter)
                & ~is_hard_boundary[matches + offset]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _find_special_tokens(
    text_bytes: Ragged, tokens: list[bytes]
) -> list[tuple[int, int]]:
    buffer = text_bytes.values.tobytes()
    offsets = text_bytes.offsets.tolist()
    present_tokens = sorted(
        (token for token in tokens if token in buffer), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(buffer, start, end)
    ]
