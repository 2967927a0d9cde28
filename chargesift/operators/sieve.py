"""Bloom filtering to separate the few rows that need a shuffle from those that can skip it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from chargesift.scratch import materialize

# Bloom filter size in 64-bit words, independent of the number of keys.
_WORDS = 2**18


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of keys, stored as a broadcast table of bounded size.

    It has no false negatives, but its false positive rate approaches 100% as it saturates. Matching
    rows are still joined or grouped exactly, so the filter affects only performance, not correctness.
    """

    words: DataFrame
    key: Sequence[str]

    @classmethod
    def of_keys(cls, df: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a filter of all keys in ``df``."""
        return cls._of_digests(df.select(xxhash64(*key).alias("digest")), key)

    @classmethod
    def of_repeated_keys(cls, df: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a filter of the duplicate keys in ``df``, shuffling only the key hashes."""
        return cls._of_digests(
            df.groupBy(xxhash64(*key).alias("digest")).count().filter("count > 1"), key
        )

    @classmethod
    def _of_digests(cls, digests: DataFrame, key: Sequence[str]) -> "Sieve":
        word_index, mask = _bloom_word_and_mask(col("digest"))
        return cls(
            materialize(
                digests.groupBy(word_index.alias("_word")).agg(
                    bit_or(mask).alias("_bits")
                )
            ),
            key,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Each result scans ``df`` separately."""
        word_index, mask = _bloom_word_and_mask(xxhash64(*self.key))
        probed = df.join(broadcast(self.words), word_index == col("_word"), "left")
        might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(might_match).select(df.columns), probed.filter(
            ~might_match
        ).select(df.columns)

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(df)[0]


def _bloom_word_and_mask(digest: Column) -> tuple[Column, Column]:
    """Derive a word index from the low bits of a key's hash, and a mask of up to three bits from its high bits."""
    positions = (
        shiftright(digest, offset).bitwiseAND(63).cast("int") for offset in (40, 48, 56)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return pmod(digest, lit(_WORDS)), first.bitwiseOR(second).bitwiseOR(third)
