"""Bloom filter pre-filtering, to avoid shuffling rows of a large table that cannot match.

The keys of interest are added to a broadcast Bloom filter whose size is bounded regardless of key
count. Rows that it rejects skip the shuffle. The remaining candidates go through an exact join or
window, so false positives from a saturated filter affect performance but never correctness.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filter size in 64-bit words. With ten million keys, the false positive rate is about 5%.
_WORDS = 1 << 20
_BITS_PER_KEY = 3


class BloomSplit(NamedTuple):
    """Rows split into possible matches (``candidates``) and definite non-matches (``rest``)."""

    candidates: DataFrame
    rest: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split rows by whether their keys may exist in ``other_df``, using null-safe matching.

    Each output reads both inputs, so pass stored tables or materialized DataFrames.
    """
    cast_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    return _probe_bloom_filter(
        rows, keys, other_df.select(F.xxhash64(*cast_keys).alias("_hash"))
    )


def split_possible_duplicates(rows: DataFrame, keys: Sequence[str]) -> BloomSplit:
    """Split stored rows by whether their keys may be duplicated. Only key hashes are shuffled."""
    hash_counts = rows.groupBy(F.xxhash64(*keys).alias("_hash")).count()
    return _probe_bloom_filter(rows, keys, hash_counts.where("count > 1"))


def bloom_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left anti join two stored DataFrames, shuffling only the rows that may match."""
    candidates, unmatched = split_by_bloom_filter(rows, other_df, keys)
    return unmatched.unionByName(candidates.join(other_df, list(keys), "left_anti"))


def _probe_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> BloomSplit:
    word_index, bitmask = _get_bloom_position(F.col("_hash"))
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    word_index, bitmask = _get_bloom_position(F.xxhash64(*keys))
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return BloomSplit(
        *(
            probed.where(cond).drop("_word", "_bits")
            for cond in (might_match, ~might_match)
        )
    )


def _get_bloom_position(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a hash."""
    shifts = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % _WORDS
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
