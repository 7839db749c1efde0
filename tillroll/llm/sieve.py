"""Join per-document results to documents, using a Bloom filter to avoid shuffling unmatched rows.

A lookup table of results quickly becomes too large to broadcast, but a Bloom filter of its keys is
far smaller. Rows rejected by the filter skip the shuffle, and only the rest go through the exact
join. The filter is a table of eight-word blocks, and each key sets one bit in every word of its
block, following Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillroll.operators.skew import fits_broadcast, salted_join
from tillroll.workspace import materialize

# A block is a row of nine longs, so the broadcast has at most 40 MB of rows.
MAX_BLOCKS = 1 << 19

# The false positive rate is about 1 in 1,000 at the default load and 1 in 3 at the maximum load.
KEYS_PER_BLOCK = 32
MAX_KEYS_PER_BLOCK = 128

_BLOOM_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, for a wide `df` that is cheap to rescan and mostly unmatched.

    The join keys must have the same types on both sides. If `lookup` has too many keys for the
    filter to be selective, all rows are joined without pre-filtering, with the same result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if df.select(keys).dtypes != lookup.select(keys).dtypes:
        raise ValueError(f"The keys {keys} must have the same types on both sides")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    key_count = lookup.count()
    if key_count > MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        return salted_join(df, lookup, keys, how)

    blocks = min(key_count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    candidates, unmatched = split_by_bloom_filter(df, lookup, keys, blocks)
    joined = salted_join(candidates, lookup, keys, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `lookup` and rows whose keys definitely are not."""
    one = lit(1).cast("long")
    word_aggs = [
        bit_or(call_function("shiftleft", one, bit_index)).alias(word)
        for word, bit_index in _bloom_bits().items()
    ]
    bloom_filter = materialize(
        _with_bloom_hashes(lookup, keys, blocks).groupBy("_block").agg(*word_aggs)
    )
    probed = _with_bloom_hashes(df, keys, blocks).join(
        broadcast(bloom_filter), "_block", "left"
    )
    bit_checks = [
        getbit(word, bit_index).eqNullSafe(1)
        for word, bit_index in _bloom_bits().items()
    ]
    might_match = reduce(and_, bit_checks)
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def _with_bloom_hashes(df: DataFrame, keys: Sequence[str], blocks: int) -> DataFrame:
    key_hash = xxhash64(*keys)
    return df.withColumns(
        {"_block": pmod(key_hash, lit(blocks)), "_bits": xxhash64(key_hash)}
    )


def _bloom_bits() -> dict[str, Column]:
    """Map each word column to the index of the bit that a hashed key sets in it."""
    return {
        word: shiftrightunsigned("_bits", 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
