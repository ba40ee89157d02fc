"""Filter rows by membership in a key set that is too large to broadcast.

The set is summarised as a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a
few bits in one of a fixed number of 64-bit words. The filter is an ordinary DataFrame, built by an
aggregation and probed by a broadcast join, so the rows being filtered are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The filter has at most this many rows of two bigints (32 MB), regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**21
_BITS_PER_KEY = 4


def possibly_among(
    rows: DataFrame, keys: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all ``rows`` that match ``keys`` on its columns, plus some false positives.

    At the default size, the false positive rate is about 1% for 10 million keys and 15% for
    30 million.
    """
    return _probe_bloom_filter(rows, keys, words, "left_semi")


def filter_definitely_absent(
    rows: DataFrame, keys: DataFrame, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return exactly the ``rows`` that :func:`possibly_among` drops."""
    return _probe_bloom_filter(rows, keys, words, "left_anti")


def _probe_bloom_filter(
    rows: DataFrame, keys: DataFrame, words: int, how: str
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    # Cast the keys, since equal values of different types can hash differently.
    key_cols = [col(name).try_cast(dtypes[name]) for name in keys.columns]
    word_index, bitmask = _word_index_and_bitmask(xxhash64(*key_cols), words)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    all_bits_set = (word_index == col("_word")) & (
        col("_bits").bitwiseOR(bitmask) == col("_bits")
    )
    return rows.join(broadcast(bloom_filter), all_bits_set, how)


def _word_index_and_bitmask(key_hash: Column, words: int) -> tuple[Column, Column]:
    """Derive the word index from the hash's high bits, and one mask bit per six low bits."""
    one = lit(1).cast("long")
    bitmask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(call_function("shiftleft", one, bit_index))
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % words, bitmask
