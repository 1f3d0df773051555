"""Deterministic, exact-size random sampling that depends only on the data and a seed.

Randomness comes from hashing rather than a random number generator, so samples are reproducible
regardless of row order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from halfstar.operators.quantiles import (
    RankTarget,
    as_fraction,
    compute_order_statistics,
)
from halfstar.operators.skew import repartition_for_parallelism

DEFAULT_SEED = 1
ROW_KEY = "_row_key"
MAX_RANDOM_KEY = 2**63 - 1

# Duplicates of a row are exploded in chunks of this size, distributed across the cluster.
COPIES_PER_CHUNK = 50_000


def with_row_keys(rows: DataFrame) -> DataFrame:
    """Add ``_row_key``, a 64-bit hash that distinguishes every row, including exact duplicates.

    Duplicates are counted, then exploded with a sequence number. Unlike a window function, this
    avoids the skew of sending all copies of a heavily duplicated row to one task.
    """
    columns = rows.columns
    n_copies = col("_copies")
    chunk_start = col("_first")
    chunk_size = lit(COPIES_PER_CHUNK)
    row_counts = rows.groupBy(*columns).agg(count("*").alias("_copies"))
    small_groups = row_counts.filter(n_copies <= chunk_size).withColumn(
        "_first", lit(1)
    )
    chunk_starts = explode(sequence(lit(1), n_copies, chunk_size))
    large_groups = row_counts.filter(n_copies > chunk_size).withColumn(
        "_first", chunk_starts
    )
    large_groups = repartition_for_parallelism(large_groups, *columns, "_first")
    numbered = small_groups.unionByName(large_groups).withColumn(
        "_copy",
        explode(sequence(chunk_start, least(chunk_start + chunk_size - 1, n_copies))),
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    key = xxhash64(*columns, *(isnull(column) for column in columns), "_copy")
    return numbered.select(*columns, key.alias(ROW_KEY))


def ticket(seed: int, salt: str, *keys: str) -> Column:
    """Hash the key columns to a uniform random key. Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), *keys), 1)


def random_vector(seed: int, salt: str, key: str, length: int) -> Column:
    """Generate a per-key array of uniform values in [-0.5, 0.5] to initialize an iterative solver."""
    repeated_keys = array_repeat(ticket(seed, salt, key), length)
    return transform(
        repeated_keys, lambda random_key, index: xxhash64(random_key, index) / 2.0**64
    )


def deal(
    rows: DataFrame,
    random_key: Column,
    boundaries: Sequence[float | Fraction],
    name: str,
    group_size_hint: int,
    by: str | None = None,
) -> DataFrame:
    """Assign the rows of each ``by`` group to splits numbered from 1, in ``random_key`` order.

    ``boundaries`` are cumulative fractions: in a group of n rows, the first
    ``ceil(n * boundaries[0])`` form split 1, those up to ``ceil(n * boundaries[1])`` split 2, and
    so on. Only the key at each boundary is searched for; the rows are neither ranked nor shuffled.
    They are scanned more than once, so should be materialized. ``group_size_hint`` speeds up the
    search without affecting the result.
    """
    ratios = [as_fraction(boundary) for boundary in boundaries]
    if not ratios or min(ratios) == 0:
        raise ValueError(
            "A draw needs at least two parts, and a share above 0 for the first."
        )
    targets = [
        RankTarget(share_of_n_sql(p), _estimate_random_key_bounds(p, group_size_hint))
        for p in ratios
    ]
    keyed_rows = rows.withColumn("_ticket", random_key)
    split_id = lit(None).cast("int")
    for group, stats in compute_order_statistics(
        keyed_rows, "_ticket", targets, by
    ).items():
        group_split_id = 1 + sum(
            (col("_ticket") > cutoff).cast("int") for cutoff in stats.values
        )
        split_id = (
            when(col(by) == group, group_split_id).otherwise(split_id)
            if by
            else group_split_id
        )
    return keyed_rows.withColumn(name, split_id).drop("_ticket")


def equal_split_boundaries(n_splits: int) -> list[Fraction]:
    """Return boundaries for :func:`deal` that give splits differing in size by at most one row."""
    return [Fraction(i, n_splits) for i in range(1, n_splits)]


def share_of_n_sql(proportion: float | Fraction) -> str:
    """Build an SQL expression for ``ceil(n * proportion)`` using exact integer arithmetic."""
    numerator, denominator = as_fraction(proportion).as_integer_ratio()
    return f"(n * {numerator} + {denominator - 1}) div {denominator}"


def _estimate_random_key_bounds(boundary: Fraction, size: int) -> tuple[int, int]:
    """Estimate the range of the random key at a split boundary.

    Keys are uniform, so allow ten standard errors on either side of that fraction of the key range.
    """
    margin = Fraction(5, math.isqrt(size) + 1)
    return int(max(boundary - margin, 0) * MAX_RANDOM_KEY), int(
        min(boundary + margin, 1) * MAX_RANDOM_KEY
    )
