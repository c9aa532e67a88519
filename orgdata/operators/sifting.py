"""Shuffle-free pre-filtering of rows for a join against a relatively small set of keys.

The key hashes form a Bloom filter, stored as a broadcast table of 64-bit words with a fixed maximum
size. More keys raise the false positive rate, but there are never false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_WORD_NUMBER_BITS = 20


def key_hash(*keys: Column | str) -> Column:
    """Hash a key for ``split_by_key_hash``. Equal numbers of different types hash differently."""
    return xxhash64(*keys).alias("key_hash")


def split_by_key_hash(
    df: DataFrame, hash_col: Column, key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``key_hashes``.

    ``key_hashes`` must have a ``key_hash`` column. Rows with the same key go to the same output.
    Both outputs read ``df``, so it should be materialized.
    """
    word_index, bitmask = _place(col("key_hash"))
    bloom_filter = key_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    word_index, bitmask = _place(hash_col)
    probes = df.withColumns({"_word": word_index, "_own": bitmask})
    joined = probes.join(broadcast(bloom_filter), "_word", "left")
    may_match = expr("(nvl(_bits, 0) & _own) = _own")
    candidates = joined.where(may_match)
    unmatched = joined.where(~may_match)
    return candidates.select(*df.columns), unmatched.select(*df.columns)


def _place(hash_col: Column) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index and the mask of its three bits in that word."""
    first, second, third = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(hash_col, offset).bitwiseAND(63).cast("int"),
        )
        for offset in (0, 6, 12)
    )
    word_index = shiftrightunsigned(hash_col, 64 - _WORD_NUMBER_BITS)
    return word_index, first.bitwiseOR(second).bitwiseOR(third)
