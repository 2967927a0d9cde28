"""Ragged arrays: variable-length sequences in one flat array, for vectorized NumPy operations on text batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

SPACE = 32
WHITESPACE = b" \t\n\v\f\r"
ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# BYTE_MASKS[n] selects the first n bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def build_normalization_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a :meth:`Ragged.translate` table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of each complete n-gram of ``length`` symbols. The high bits are the best mixed."""
    hashes = symbols.astype(np.uint32)
    ngram_length = 1
    while ngram_length < length:
        step = min(ngram_length, length - ngram_length)
        combined = hashes[:-step] * np.uint32(0x85EBCA6B)
        combined ^= combined >> 15
        combined += hashes[step:]
        hashes = combined
        ngram_length = ngram_length + step
    return hashes * np.uint32(0x9E3779B1)


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values, in order of first appearance."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def build_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    arrays = [
        field if isinstance(field, pa.Array) else pa.array(field)
        for field in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def build_list_array(
    row_indices: np.ndarray, items: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``items`` into ``n_rows`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), items
    )


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """Build rows of bytes from a string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> Self:
        """Build rows of code points from strings. Nulls become empty rows, and invalid UTF-8 becomes U+FFFD."""
        strings = [
            row.decode(errors="replace") for row in cls.of_bytes(texts).to_bytes()
        ]
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        return cls(
            code_points, lengths_to_offsets(np.fromiter(map(len, strings), np.int64))
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build rows from an Arrow array of numeric lists. Nulls become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row."""
        totals = np.zeros(len(self), dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[row_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def translate(self, table: bytes) -> "Ragged":
        """Return the rows with each byte replaced by its entry in ``table``."""
        return Ragged(
            np.frombuffer(self.values.tobytes().translate(table), np.uint8),
            self.offsets,
        )

    def octets_at(self, positions: np.ndarray) -> np.ndarray:
        """Read eight bytes at each position as a little-endian uint64, zero-padded past the last row."""
        padded = np.concatenate([self.values, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.values) + 1, "<u8", padded, strides=(1,))[positions]

    def heads(self) -> np.ndarray:
        """Read the first eight bytes of each row as a little-endian uint64, zero-padding shorter rows."""
        return (
            self.octets_at(self.offsets[:-1]) & BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def framed(self, before: Sequence[int] = (), after: Sequence[int] = ()) -> "Ragged":
        """Return the rows with ``before`` prepended and ``after`` appended to each."""
        prefix, suffix = (
            np.array(part, self.values.dtype).tobytes() for part in (before, after)
        )
        data = b"".join(
            [part for row in self.to_bytes() for part in (prefix, row, suffix)]
        )
        offset_shifts = (len(before) + len(after)) * np.arange(len(self.offsets))
        return Ragged(
            np.frombuffer(data, self.values.dtype), self.offsets + offset_shifts
        )

    def to_bytes(self) -> list[bytes]:
        data = self.values.tobytes()
        itemsize = self.values.itemsize
        return [
            data[start:end]
            for start, end in pairwise((self.offsets * itemsize).tolist())
        ]

    def to_binary_array(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list_array(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored contiguously with a single space after each word."""

    words: Ragged
    first_word: np.ndarray

    @classmethod
    def split(cls, texts: Ragged) -> Self:
        """Split texts into words. All separators must already be normalized to spaces."""
        padded = texts.framed(after=[SPACE])
        keep_mask = padded.values != SPACE
        keep_mask[1:] |= padded.values[:-1] != SPACE
        symbols = padded.values[keep_mask]
        text_offsets = padded.offsets - np.searchsorted(
            np.flatnonzero(~keep_mask), padded.offsets
        )
        word_offsets = np.concatenate([[0], np.flatnonzero(symbols == SPACE) + 1])
        return cls(
            Ragged(symbols, word_offsets), np.searchsorted(word_offsets, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_word)

    @property
    def texts(self) -> Ragged:
        """A view of the same values with one row per text."""
        return Ragged(self.words.values, self.words.offsets[self.first_word])
