"""Join a corpus to a table that matches only some of its documents, without shuffling the whole corpus.

The table's join keys are inserted into a blocked Bloom filter (Putze, Sanders and Singler, "Cache-,
Hash- and Space-Efficient Bloom Filters", 2007), which is broadcast as a table of 64-bit words. Only
rows that pass the filter are shuffled for the exact join.
"""

from functools import reduce
from typing import NamedTuple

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

from halfstar.operators.joins import LookupTable
from halfstar.sources.sizes import get_max_row_count

# These settings give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4

# Caps the broadcast hash table at about 170 MB. If the filter is over capacity, more false
# positives are shuffled, but the join result is unchanged.
MAX_WORDS = 1 << 22


class BloomFilterSplit(NamedTuple):
    """Rows that pass the Bloom filter (all matches plus false positives) and rows that it rejects."""

    possible: DataFrame
    ruled_out: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str, n_keys: int
) -> BloomFilterSplit:
    """Split ``rows``, without shuffling them, by whether their ``key`` might be in ``table``.

    The join key must have the same type on both sides. ``n_keys`` is only used to size the filter.
    """
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        _bitwise_or,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % n_words

    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return BloomFilterSplit(
        *(
            probed.filter(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        )
    )


def join_sparse(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Compute ``rows.join(table, key, how)``, optimized for many wide rows with no match in a materialized table.

    Args:
        how: Join type: 'inner', 'left', 'semi' or 'anti'.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"{how!r} is not a kind of sparse join.")
    if LookupTable(table, [key]).fits_broadcast():
        return rows.join(broadcast(table), key, how)
    candidates, unmatched = split_by_bloom_filter(
        rows, table, key, get_max_row_count(table)
    )
    joined = candidates.join(table, key, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _bitwise_or(bits: Column, other: Column) -> Column:
    return bits.bitwiseOR(other)
